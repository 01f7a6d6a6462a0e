"""Tests for the factor model and catalogue retrieval against a dense matrix reference."""

import math
import random

import numpy as np
import pytest
from reelrank.models.alternating import run_als
from reelrank.models.factors import ConfidenceMatrix, Factors
from reelrank.operators.interactions import prepare_log
from reelrank.settings import FactorSettings
from tests.support import LOG_SCHEMA, get_physical_plan, collect_sorted_tuples

SMALL_MODEL = FactorSettings(factor_count=4, iterations=5)
LARGE_ID = 2**40


@pytest.fixture(scope="module")
def two_camps(table):
    """Build a log with two disjoint clusters: even users and videos, and odd users and videos."""
    rng = random.Random(8)
    pairs = [
        (user, 2 * rng.randrange(8) + user % 2) for user in range(20) for _ in range(9)
    ]
    rows = [
        (n, LARGE_ID + user, -video, f"{rng.uniform(0, 2):.2f}", None, None)
        for n, (user, video) in enumerate(pairs)
    ]
    return table(LOG_SCHEMA, rows)


@pytest.fixture(scope="module")
def matrix(two_camps):
    return ConfidenceMatrix(prepare_log(two_camps))


@pytest.fixture(scope="module")
def factors(matrix, tmp_path_factory):
    return matrix.factorise(SMALL_MODEL).save(str(tmp_path_factory.mktemp("factors")))


def test_factors_separate_clusters_and_cold_start_rows_score_zero(table, factors):
    pairs = [(LARGE_ID + user, -video) for user in range(21) for video in range(17)]
    df = table(
        "row_id long, user_id long, video_id long",
        [(n, *p) for n, p in enumerate(pairs)],
    )
    scored = factors.score(df).toPandas()
    assert len(scored) == len(pairs)
    assert (
        scored.cold == ((scored.user_id == LARGE_ID + 20) | (scored.video_id == -16))
    ).all()
    assert (scored[scored.cold].als_score == 0).all()

    known = scored[~scored.cold]
    same_cluster = (known.user_id - known.video_id) % 2 == 0
    assert (
        known[same_cluster].als_score.mean()
        > 0.6
        > 0.1
        > known[~same_cluster].als_score.abs().mean()
    )


def test_weighted_errors_match_dense_reference(matrix, factors):
    dense = matrix.pairs.toPandas().pivot(
        index="user_id", columns="video_id", values="confidence"
    )
    users = dict(factors.users.collect())
    videos = dict(factors.videos.collect())
    scores = np.inner(
        [users[u] for u in dense.index], [videos[v] for v in dense.columns]
    )
    viewed = dense.notna().to_numpy()
    weight = dense.fillna(1).to_numpy()

    def expected_error(predicted):
        return pytest.approx((weight * (viewed - predicted) ** 2).sum())

    assert matrix.weighted_error(factors) == expected_error(scores)
    assert matrix.plain_errors() == (
        expected_error(0.0),
        expected_error(np.average(viewed, 0, weight)),
    )


def test_view_with_zero_watch_ratio_counts_as_preference(table):
    log = prepare_log(
        table(LOG_SCHEMA, [(n, n % 2, n % 2, "0", None, None) for n in range(2)])
    )
    scored = ConfidenceMatrix(log).factorise(SMALL_MODEL).score(log)
    assert all(row.als_score > 0.5 for row in scored.collect())


def test_invalid_external_vectors_are_treated_as_cold_start(table):
    vectors = [(1, [1.0, 2.0]), (2, [1.0]), (3, [1.0, math.nan]), (4, None)]
    factors = Factors.from_tables(
        table("user_id long, user_factors array<float>", vectors),
        table("video_id long, video_factors array<float>", vectors),
        size=2,
    )
    pairs = table(
        "row_id long, user_id long, video_id long", [(n, n, 1) for n in range(1, 5)]
    )
    scored = factors.score(pairs).select("row_id", "cold", "als_score")
    assert collect_sorted_tuples(scored) == [
        (1, False, 5.0),
        (2, True, 0.0),
        (3, True, 0.0),
        (4, True, 0.0),
    ]


def test_scoring_uses_shuffled_hash_join_instead_of_sort_merge(
    two_camps, factors, nothing_is_small
):
    plan = get_physical_plan(factors.score(two_camps))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.fixture(scope="module")
def level_catalogue(table):
    """Return retrieval inputs and each user's expected top three videos.

    All video vectors have the same norm, so none are pruned and many scores tie.
    """
    rng = np.random.default_rng(4)
    users = rng.integers(-2, 3, (30, 4)).astype(float)
    videos = rng.choice([-1.0, 1.0], (200, 4))
    seen = {(user, int(video)) for user in range(30) for video in rng.choice(200, 20)}
    factors = Factors(
        table("user_id long, user_factors array<float>", enumerate(users.tolist())),
        table("video_id long, video_factors array<float>", enumerate(videos.tolist())),
        size=4,
    )
    expected = []
    for user, vector in enumerate(users):
        ranked = sorted(
            (-(vector @ videos[v]), v) for v in range(200) if (user, v) not in seen
        )
        expected += [
            (user, pos, v, -score) for pos, (score, v) in enumerate(ranked[:3], start=1)
        ]
    return (
        factors,
        factors.users,
        table("user_id long, video_id long", sorted(seen)),
    ), expected
