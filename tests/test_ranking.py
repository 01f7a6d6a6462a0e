"""Check ranking metrics, AUC and the popularity fallback against manual and brute-force results."""

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from reelrank.operators import metrics, validation
from reelrank.operators.popular import popular_unseen
from reelrank.queries import ranking, ranking_sql
from reelrank.session import stored
from tests.support import (
    configured,
    reference_auc,
    reference_mean_metrics,
    run_sql,
    collect_sorted_tuples,
)

SCORED_SCHEMA = (
    "row_id long, user_id long, video_id long, liked tinyint, watch_ratio_clipped double, "
    "first double, second double"
)


@pytest.fixture(scope="module")
def worked_example(table):
    rows = [
        (1, 1, 10, 1, 1.5, 0.9, 1.0),
        (2, 1, 11, 0, 0.5, 0.8, 2.0),
        (3, 1, 12, 1, 3.0, 0.7, 3.0),
        (4, 1, 13, 1, 2.0, 0.1, 4.0),
        (5, 2, 10, 0, 0.2, 0.6, 0.3),
        (6, 2, 11, 0, 1.0, 0.5, 0.9),
        (7, 3, 10, 1, 2.0, 0.4, 1.1),
    ]
    return metrics.evaluate_ranking(
        table(SCORED_SCHEMA, rows), "first", "second", [2, 3, 10]
    )


def test_metrics_match_hand_computed_values(worked_example):
    expected_user_1 = [
        [1, 2, 4, 3, 1, 0.5, 0.333333, 0.630930, 0.166667],
        [1, 3, 4, 3, 2, 0.666667, 0.666667, 0.950234, 0.555556],
        [1, 10, 4, 3, 3, 0.75, 1.0, 0.905613, 0.916667],
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(worked_example)[:3], expected_user_1, atol=1e-6
    )
    expected_means = [
        [2, 3, 0.5, 0.444444, 0.543643, 0.388889],
        [3, 3, 0.555556, 0.555556, 0.650078, 0.518519],
        [10, 3, 0.583333, 0.666667, 0.635204, 0.638889],
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(metrics.compute_mean_metrics(worked_example)),
        expected_means,
        atol=1e-6,
    )


@pytest.mark.parametrize("rerank_by", [None, "second"])
def test_metrics_with_tied_scores_match_reference(table, rerank_by):
    rng, rows = random.Random(3), []
    for row_id in range(600):
        ratio = rng.expovariate(1)
        user = rng.choice([0, rng.randrange(40)])
        scores = float(rng.randrange(4)), float(rng.randrange(3))
        rows.append((row_id, user, rng.randrange(9), int(ratio > 1), ratio, *scores))
    scored_df = table(SCORED_SCHEMA, rows)
    means_df = metrics.compute_mean_metrics(
        metrics.evaluate_ranking(scored_df, "first", rerank_by, [1, 5, 100])
    )
    candidates = scored_df.toArrow().to_pylist()
    for k, _, *actual in means_df.collect():
        expected = reference_mean_metrics(candidates, "first", rerank_by or "first", k)
        assert actual == pytest.approx(expected)


def test_compare_variants_prefers_first_variant_on_ties(table):
    metric_fields = ", ".join(f"{name} double" for name in metrics.METRICS.values())
    schema = f"k int, users long, {metric_fields}"
    variants = {
        "old": table(schema, [(10, 5, 0.5, 0.5, 0.5, 0.5)]),
        "new": table(schema, [(10, 5, 0.5 + 1e-12, 0.5, 0.6, 0.4)]),
    }
    best_variants = dict(
        metrics.compare_variants(variants).select("metric", "best_variant").collect()
    )
    assert best_variants == {
        "Precision": "old",
        "Recall": "old",
        "NDCG": "new",
        "MAP": "old",
    }


def test_metrics_from_sampled_users_are_within_tolerance(spark, small_folder):
    exact = run_sql(ranking_sql.MEAN_METRICS, small_folder).to_pandas().set_index("k")
    estimates = ranking.approx_ranking_metrics(spark, small_folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert (row.users, row.sampled_users) == (
            exact.users[row.k],
            math.ceil(0.4 * row.users),
        )
        for name in metrics.METRICS.values():
            assert abs(row[name] - exact[name][row.k]) <= 2 / math.sqrt(
                row.sampled_users
            )


class TestAuc:
    @pytest.fixture
    def scored(self, table):
        rng, rows = random.Random(4), []
        for _ in range(3000):
            score = rng.random()
            rows.append(
                (int(rng.random() < score), score, round(score, 1), 0.5 + score * 1e-9)
            )
        return table("liked tinyint, spread double, tied double, packed double", rows)

    def test_exact_auc_matches_reference_across_range_partitions(self, spark, scored):
        pdf = scored.toPandas()
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            actual = validation.compute_auc_by_scorer(
                scored, ["spread", "tied"]
            ).collect()
        assert {row.scorer: row.auc for row in actual} == {
            name: pytest.approx(reference_auc(pdf.liked, pdf[name]))
            for name in ("spread", "tied")
        }

    @pytest.mark.parametrize("score", ["spread", "tied", "packed"])
    def test_estimated_bounds_are_tight_and_contain_exact_auc(self, scored, score):
        pdf = scored.toPandas()
        estimate = validation.estimate_auc(scored, score)
        assert (
            estimate.auc_low
            <= reference_auc(pdf.liked, pdf[score])
            <= estimate.auc_high
        )
        assert estimate.auc_low <= estimate.approx_auc <= estimate.auc_low + 0.005
        assert estimate.auc_high - estimate.auc_low <= 0.005

    def test_undefined_without_both_classes(self, table):
        one_class_df = table("liked tinyint, score double", [(1, 0.3)])
        assert collect_sorted_tuples(
            validation.compute_auc_by_scorer(one_class_df, ["score"])
        ) == [("score", 1, 0, None)]
        empty_df = one_class_df.limit(0)
        assert collect_sorted_tuples(
            validation.compute_auc_by_scorer(empty_df, ["score"])
        ) == [("score", 0, 0, None)]
        assert validation.estimate_auc(one_class_df, "score") == (
            1,
            0,
            None,
            None,
            None,
        )

    def test_estimated_bounds_contain_exact_auc_on_sample_logs(
        self, spark, small_folder
    ):
        exact = (
            run_sql(ranking_sql.VALIDATION_AUC, small_folder)
            .to_pandas()
            .set_index("scorer")
        )
        estimate = ranking.approx_validation_auc(spark, small_folder).first()
        assert estimate.positives == exact.positives["like_rate"]
        assert estimate.auc_low <= exact.auc["like_rate"] <= estimate.auc_high


def test_popular_unseen_considers_entire_catalogue(table):
    seen = {
        1: range(60),
        2: range(57),
        3: range(0, 60, 2),
        4: [*range(25), *range(26, 50)],
        5: [],
    }
    pairs = [(user, video) for user, videos in seen.items() for video in videos]
    view_counts = Counter(video for _, video in pairs)
    ranked_videos = sorted(view_counts, key=lambda video: (-view_counts[video], video))
    expected = [
        (user, rank, video, view_counts[video])
        for user in seen
        for rank, video in enumerate(
            [v for v in ranked_videos if v not in seen[user]][:10], start=1
        )
    ]
    users_df = table("user_id long", [(user,) for user in seen])
    assert (
        collect_sorted_tuples(
            popular_unseen(users_df, table("user_id long, video_id long", pairs))
        )
        == expected
    )


def test_popular_unseen_prunes_candidates_correctly_for_long_histories(table):
    unseen = [63, 64, *range(127, 640, 2)]
    pairs = [
        (0, video) for video in range(640) for _ in range(2 if video in unseen else 1)
    ]
    pairs += [(1, video) for video in range(640) if video not in unseen]
    users_df = table("user_id long", [(0,), (1,)])
    train_df = table("user_id long, video_id long", pairs)
    with mock.patch("reelrank.operators.popular.stored", wraps=stored) as stored_spy:
        recommendations_df = popular_unseen(users_df, train_df)
    assert collect_sorted_tuples(recommendations_df) == [
        (1, rank, video, 2) for rank, video in enumerate(unseen[:10], start=1)
    ]
    candidates_df, _ = stored_spy.call_args.args
    assert candidates_df.count() <= 100
