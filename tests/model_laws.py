"""Invariants for the results of model-based queries, independent of the learned parameters.

Each check takes the query result and the joined logs, both as pandas DataFrames.
"""

import math

import numpy as np
from reelrank.settings import CUTOFFS

METRIC_COLUMNS = ["precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k"]
KEY_COLUMNS = ["row_id", "profile_row"]


def split(joined):
    return joined[joined.log_name == "train"], joined[joined.log_name == "test"]


def keys(df, columns):
    return sorted(df[columns].itertuples(index=False, name=None))


def check_metric_bounds(result):
    assert sorted(result.k) == list(CUTOFFS)
    assert ((result[METRIC_COLUMNS] >= 0) & (result[METRIC_COLUMNS] <= 1)).all(
        axis=None
    )
    assert (result.sort_values("k").recall_at_k.diff().dropna() >= -1e-12).all()
    assert (result.map_at_k <= result.recall_at_k + 1e-12).all()


def check_mean_metrics(result, joined):
    check_metric_bounds(result)
    assert (result.users == split(joined)[1].user_id.nunique()).all()


def check_sampled_metrics(result, joined):
    check_metric_bounds(result)
    train, test = split(joined)
    assert (result.train_rows == round(0.2 * train.row_id.nunique())).all()
    assert (result.test_rows == round(0.4 * test.row_id.nunique())).all()


def check_metrics_without_side_tables(result, joined):
    check_mean_metrics(result, joined)
    assert (result.candidates == split(joined)[1].row_id.nunique()).all()


def check_single_models(result, joined):
    assert set(result.model_name) == {"classifier", "regressor"}
    for _, group in result.groupby("model_name"):
        check_mean_metrics(group, joined)
        assert (
            group[["best_round", "rounds_fitted", "holdout_value"]].nunique() == 1
        ).all()
        assert group.rounds_fitted.between(
            group.best_round, group.best_round + 100
        ).all()


def check_variants(result, joined):
    variants = ["classifier_only", "regressor_only", "hybrid"]
    for variant in variants:
        pivoted = result.pivot(index=["k", "users"], columns="metric", values=variant)
        metrics = pivoted[["Precision", "Recall", "NDCG", "MAP"]]
        check_mean_metrics(
            metrics.set_axis(METRIC_COLUMNS, axis=1).reset_index(), joined
        )
    precision_recall = result[result.metric.isin(["Precision", "Recall"])]
    np.testing.assert_allclose(
        precision_recall.classifier_only, precision_recall.hybrid
    )
    assert (result.best_variant == result[variants].round(10).idxmax(axis=1)).all()


def check_cold_start_rows(result, joined):
    train = split(joined)[0]
    is_known = result.user_id.isin(train.user_id) & result.video_id.isin(train.video_id)
    assert (result.get("cold", ~is_known) == ~is_known).all()
    assert (result.als_score[~is_known] == 0).all() and np.isfinite(
        result.als_score
    ).all()


def check_pair_scores(result, joined):
    check_cold_start_rows(result, joined)
    assert keys(result, ["log_name", "row_id"]) == sorted(
        {*keys(joined, ["log_name", "row_id"])}
    )
    assert result.groupby(["user_id", "video_id"]).als_score.nunique().max() == 1


def check_scores(result, joined):
    check_cold_start_rows(result, joined)
    assert len(result) and result.classifier_score.between(0, 1).all()
    assert np.isfinite(result.regressor_score).all()


def check_candidate_scores(result, joined):
    check_scores(result, joined)
    columns = [*KEY_COLUMNS, "user_id", "video_id"]
    assert keys(result, columns) == keys(split(joined)[1], columns)


def check_ranked_lists(result, joined):
    candidate_counts = split(joined)[1].user_id.value_counts()
    assert result.groupby(["user_id", "k"]).ngroups == len(candidate_counts) * len(
        CUTOFFS
    )
    for (user, k), group in result.groupby(["user_id", "k"]):
        ranks = list(range(1, min(k, candidate_counts[user]) + 1))
        assert (
            sorted(group.select_rank) == ranks
            and not group.duplicated(KEY_COLUMNS).any()
        )
        reranked = group.sort_values(
            ["regressor_score", "select_rank"], ascending=[False, True]
        )
        assert list(reranked.pos) == ranks


def check_stage_counts(result, joined):
    counts = result.set_index("stage_name").row_count
    assert list(result.sort_values("stage_no").reused) == [True] * 4 + [False] * 3
    train, test = split(joined)
    assert counts["interactions"] == train.row_id.nunique() + test.row_id.nunique()
    assert counts["factors"] == train.user_id.nunique() + train.video_id.nunique()
    assert (counts["scores"], counts["metrics"]) == (len(test), len(CUTOFFS))
    assert counts["lists"] == sum(
        test.user_id.value_counts().clip(upper=k).sum() for k in CUTOFFS
    )


def check_factor_tables(result, joined):
    for side in ("user", "video"):
        ids = result[result.side == side].entity_id
        assert sorted(ids) == sorted(set(split(joined)[0][f"{side}_id"]))
    vectors = np.stack(result.factors)
    assert vectors.shape[1] == 64 and np.isfinite(vectors).all()


def check_convergence(result, joined):
    errors = result.set_index("iterations").weighted_error
    assert sorted(errors.index) == [1, 2, 5, 10, 20] and 0 <= errors[20] < errors[1]
    unique_views = split(joined)[0].drop_duplicates("row_id")
    np.testing.assert_allclose(
        result.zero_error, (unique_views.watch_ratio_clipped + 1).sum()
    )


def check_tuning(result, joined):
    assert len(result) == 6 and result.users.nunique() == 1
    assert (
        result.holdout_rows == math.ceil(0.15 * split(joined)[0].row_id.nunique())
    ).all()
    assert list(result[result.chosen].precision_at_10) == [result.precision_at_10.max()]


def check_retrieval(result, joined):
    train, test = split(joined)
    common_users = set(train.user_id) & set(test.user_id)
    assert set(result.user_id) <= common_users
    catalogue = set(train.video_id)
    seen = train.groupby("user_id").video_id.agg(set)
    for user in common_users:
        eligible = catalogue - seen[user]
        ranked = result[result.user_id == user].sort_values("pos")
        assert list(ranked.pos) == list(range(1, min(10, len(eligible)) + 1))
        assert set(ranked.video_id) <= eligible and ranked.video_id.is_unique
        assert ranked.als_score.is_monotonic_decreasing


def check_feeds(result, joined):
    train = split(joined)[0]
    check_scores(result, joined)
    catalogue = set(train.video_id)
    seen = train.groupby("user_id").video_id.agg(set)
    assert {user for user in seen.index if catalogue - seen[user]} <= set(
        result.user_id
    )
    for user, group in result.groupby("user_id"):
        eligible = catalogue - seen.get(user, set())
        ranked = group.sort_values(
            ["regressor_score", "video_id"], ascending=[False, True]
        )
        assert list(ranked.pos) == list(range(1, min(10, len(eligible)) + 1))
        assert set(ranked.video_id) <= eligible and ranked.video_id.is_unique


def check_refreshed_factors(result, joined):
    is_new = (result.side == "user") & ~result.entity_id.isin(split(joined)[0].user_id)
    check_factor_tables(result[~is_new], joined)
    assert (
        result.new_views[is_new].all()
        and not result.new_views[result.side == "video"].any()
    )


def check_fitted_rows(result, joined):
    train = split(joined)[0]
    assert keys(result, KEY_COLUMNS) == keys(train, KEY_COLUMNS)
    assert result.in_holdout.sum() == math.ceil(0.15 * len(train))
    assert np.isfinite(result.filter(like="_score")).all(axis=None)


def curve(result, _):
    rounds = result.sort_values("round_no")
    scores = (
        rounds.holdout_auc if "holdout_auc" in rounds else -rounds.holdout_mae
    ).to_numpy()
    assert list(rounds.round_no) == list(range(1, rounds.round_budget.max() + 1))
    assert list(rounds.best_round) == [
        scores[:end].argmax() + 1 for end in rounds.round_no
    ]
    assert list(rounds[rounds.kept].round_no) == [scores.argmax() + 1]


def check_feature_importance(result, _):
    assert result.model_name.value_counts().to_dict() == {
        "classifier": 98,
        "regressor": 98,
    }
    assert (result.in_top_15 == (result.importance_rank <= 15)).all()
