"""Tests for boosted trees: holdout curves, early stopping, learning rate and persistence."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from reelrank.models import boosting
from reelrank.models.boosting import MODEL_REGISTRY, LikeClassifier, track_best_rounds
from reelrank.session import checkpointed
from reelrank.settings import (
    SETTINGS_ENV_VAR,
    Settings,
    TreeSettings,
    load_default_settings,
)
from tests.support import reference_auc

# A high learning rate and tiny leaves cause overfitting within a few rounds.
OVERFITTING_SETTINGS = TreeSettings(
    round_budget=1000, patience=3, learning_rate=0.5, max_depth=3, min_leaf_rows=1
)


def held_out():
    return F.col("row_id") >= 100


@pytest.fixture(scope="module")
def rows(table):
    """Feature 0 is constant, feature 1 predicts the watch ratio, and features 2 and 3 are noise."""
    rng = np.random.default_rng(6)
    features = rng.random((400, 4)) * [0, 2, 1, 1]
    ratios = features[:, 1] + rng.normal(0, 0.6, 400)
    records = [
        (n, -1, int(ratios[n] > 1), ratios[n], features[n].tolist()) for n in range(400)
    ]
    base_schema = (
        "row_id long, profile_row long, liked tinyint, watch_ratio_clipped double"
    )
    df = table(f"{base_schema}, x array<double>", records).coalesce(2)
    return checkpointed(df.withColumn("features", array_to_vector("x")))


@pytest.fixture(scope="module", params=MODEL_REGISTRY.values())
def fitted(request, rows):
    """Return a trained model and the number of trees fitted during training."""
    with (
        mock.patch.object(boosting, "ROUNDS_PER_CHECKPOINT", 2),
        mock.patch.object(boosting, "ROUNDS_PER_PASS", 2),
        mock.patch.object(
            boosting, "_fit_tree", wraps=boosting._fit_tree
        ) as mock_fit_tree,
    ):
        return (
            request.param.fit(rows, held_out(), OVERFITTING_SETTINGS),
            mock_fit_tree.call_count,
        )


@pytest.fixture(scope="module")
def model(fitted):
    return fitted[0]


def compute_holdout_metric(model, df):
    scored = model.score(df.where(held_out())).drop("features").toPandas()
    if isinstance(model, LikeClassifier):
        return reference_auc(scored.liked, scored.classifier_score)
    return (scored.watch_ratio_clipped - scored.regressor_score).abs().mean()


@pytest.mark.parametrize(
    ("curve", "higher_is_better", "expected"),
    [
        ([1, 2, 3], True, [1, 2, 3]),
        ([1, 3, 3, 2, 9], True, [1, 2, 2, 2]),
        ([1, 3, 2, 4, 0], True, [1, 2, 2, 4, 4]),
        ([5, 6, 7, 0], False, [1, 1, 1]),
    ],
    ids=["keeps gaining", "equal is no gain", "recovers in time", "lower is better"],
)
def test_tracks_best_round_until_patience_is_exhausted(
    curve, higher_is_better, expected
):
    assert track_best_rounds(curve, 2, higher_is_better) == expected


def test_model_predicts_with_best_round(model, rows):
    assert (
        model.ensemble.getNumTrees
        == model.best_round
        < OVERFITTING_SETTINGS.round_budget
    )
    assert len(model.curve) == min(
        model.best_round + OVERFITTING_SETTINGS.patience, model.round_budget
    )
    best = max(model.curve) if model.higher_is_better else min(model.curve)
    assert (
        compute_holdout_metric(model, rows)
        == pytest.approx(best)
        == model.summary()[model.metric]
    )


def test_early_stopping_ends_training_before_max_rounds(fitted):
    model, trees_fitted = fitted
    assert (
        trees_fitted
        == len(model.curve)
        == model.best_round + OVERFITTING_SETTINGS.patience
        < 30
    )


@pytest.mark.parametrize("kind", MODEL_REGISTRY.values())
def test_first_tree_update_to_base_score_scales_with_learning_rate(rows, kind):
    def compute_first_updates(rate):
        model = kind.fit(
            rows,
            held_out(),
            replace(OVERFITTING_SETTINGS, round_budget=1, learning_rate=rate),
        )
        scored = model.score(rows.where(~held_out())).drop("features").toPandas()
        target = scored[kind.target]
        score = scored[f"{kind.name}_score"]
        if kind is LikeClassifier:
            assert 1 / (1 + np.exp(-model.start)) == pytest.approx(
                target.mean(), abs=0.01
            )
            return np.log(score / (1 - score)) - model.start
        assert model.start == pytest.approx(target.median())
        return score - model.start

    unscaled_updates = compute_first_updates(1.0)
    assert unscaled_updates.abs().max() > 0.1
    np.testing.assert_allclose(
        compute_first_updates(0.03), 0.03 * unscaled_updates, atol=1e-12
    )


def test_split_counts_sum_to_internal_node_count(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    counts = model.split_counts(spark, str(tmp_path))
    assert counts.total() == sum(tree.numNodes // 2 for tree in model.ensemble.trees)
    assert counts[0] == 0 < counts[1]


def test_save_and_load_preserves_scores(spark, model, rows, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = type(model).load(spark, str(tmp_path))
    assert loaded.summary() == model.summary()
    assert loaded.score(rows).collect() == model.score(rows).collect()


def test_single_class_training_keeps_one_tree(rows):
    all_negative_df = rows.withColumn("liked", F.lit(0))
    model = LikeClassifier.fit(
        all_negative_df, held_out(), replace(OVERFITTING_SETTINGS, round_budget=2)
    )
    assert (model.best_round, model.curve) == (1, [0.5, 0.5])


@pytest.mark.parametrize(
    "changes",
    [
        {"trees": {"round_budget": 1001}},
        {"trees": {"models": ["ranker"]}},
        {"train_fraction": 0},
        {"cutoffs": [5, 5]},
        {"cutoffs": []},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError, match="must"):
        Settings().changed(changes)


def test_env_var_overrides_default_settings(monkeypatch):
    monkeypatch.delenv(SETTINGS_ENV_VAR, raising=False)
    assert load_default_settings().trees.round_budget == 1000
    monkeypatch.setenv(
        SETTINGS_ENV_VAR, '{"trees": {"round_budget": 7, "models": ["regressor"]}}'
    )
    assert load_default_settings() == Settings(
        trees=TreeSettings(("regressor",), round_budget=7)
    )
