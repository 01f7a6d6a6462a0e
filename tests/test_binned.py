"""Tests for histogram-based trees: parity with Spark ML and save/load round trips."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.models import binned, boosting
from reelrank.models.binned import BinnedRows, Bins
from reelrank.models.boosting import MODEL_REGISTRY, EngagementRegressor
from reelrank.models.layout import FeatureLayout
from reelrank.settings import TreeSettings

SETTINGS = TreeSettings(
    round_budget=2, learning_rate=0.5, max_depth=3, min_leaf_rows=20, feature_fraction=1
)
LAYOUT = FeatureLayout(
    ["constant", "length", "rare", "kind"], {"kind": list("abcde")}, {}, {}
)


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(8)
    sparse = rng.integers(1, 4, 900) * (rng.random(900) < 0.2)
    return np.c_[
        np.zeros(900), rng.integers(-20, 20, 900) / 8, sparse, rng.integers(0, 6, 900)
    ]


@pytest.fixture(scope="module")
def rows(table, values):
    noise = np.random.default_rng(9).normal(0, 0.5, 900)
    ratios = values[:, 1] / 4 + values[:, 2] / 2 + values[:, 3] % 2 + noise
    records = [
        (n, int(ratios[n] > 1), ratios[n], n >= 700, values[n].tolist())
        for n in range(900)
    ]
    base_schema = (
        "row_id long, liked tinyint, watch_ratio_clipped double, held_out boolean"
    )
    return table(f"{base_schema}, features array<double>", records).coalesce(1)


@pytest.fixture
def store(values, tmp_path_factory):
    bins = Bins.learn(values, LAYOUT.level_counts(), SETTINGS.max_bins)
    return lambda df: BinnedRows.store(df, bins, str(tmp_path_factory.mktemp("bins")))


def collect_scores(model, df):
    return [
        row[f"{model.name}_score"]
        for row in sorted(df.collect(), key=lambda r: r.row_id)
    ]


@pytest.mark.parametrize("kind", MODEL_REGISTRY.values())
def test_trees_match_spark_ml_with_one_bin_per_value(
    spark, rows, store, kind, tmp_path
):
    vector_df = rows.withColumn("features", LAYOUT.as_vector(F.col("features")))
    expected = kind.fit(vector_df, F.col("held_out"), SETTINGS)
    model, fitted = kind.fit_binned(store(rows), "held_out", SETTINGS)
    scores = collect_scores(
        model, model.with_score(fitted.table(["row_id"]), F.col("margin_0"))
    )
    np.testing.assert_allclose(
        scores[:700], collect_scores(model, expected.score(vector_df))[:700], atol=1e-4
    )
    assert model.curve == pytest.approx(expected.curve, abs=5e-3)

    model.save(spark, str(tmp_path))
    loaded = kind.load(spark, str(tmp_path))
    np.testing.assert_allclose(
        collect_scores(model, loaded.score(vector_df)), scores, atol=1e-12
    )
    assert set(kind.split_counts(spark, str(tmp_path))) == {1, 2, 3}


def test_trees_are_independent_of_partitioning_and_margin_checkpointing(rows, store):
    def fit_trees(df):
        settings = replace(SETTINGS, round_budget=3, max_depth=2, feature_fraction=0.7)
        _, fitted = EngagementRegressor.fit_binned(store(df), "held_out", settings)
        return [(splits, leaf_values.tolist()) for splits, leaf_values in fitted.added]

    with (
        mock.patch.multiple(boosting, ROUNDS_PER_CHECKPOINT=1, ROUNDS_PER_PASS=1),
        mock.patch.multiple(binned, MAX_COLLECTED_SUMS=1, ROWS_PER_BLOCK=1),
    ):
        repartitioned_trees = fit_trees(rows.repartition(3))
    assert repartitioned_trees == fit_trees(rows) and len(repartitioned_trees) == 3


def test_high_cardinality_feature_uses_equal_frequency_bins():
    sample = np.arange(1000.0)[:, None] ** 3
    [edges] = Bins.learn(sample, {}, max_bins=8).edges.values()
    assert np.bincount(np.searchsorted(edges, sample[:, 0])).tolist() == [125] * 8


def test_packed_sums_are_exact_at_max_gradient(rows, store, values):
    max_gradient = 2.0**binned.GRADIENT_BITS

    def compute_gradients(_, margins):
        return margins - max_gradient, margins + max_gradient

    with mock.patch.object(binned, "COUNT_BITS", 6):
        [histograms] = store(rows)._histograms(
            "liked", "held_out", compute_gradients, [], [0]
        )
    for histogram, column in zip(histograms, values[:700].T, strict=True):
        counts = np.unique(column, return_counts=True)[1]
        assert (
            histogram[histogram.any(axis=1)].tolist()
            == np.outer(counts, [1, -max_gradient, max_gradient]).tolist()
        )
