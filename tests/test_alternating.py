"""Tests for blocked ALS: factor correctness and shuffle file cleanup."""

import time
from dataclasses import replace
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from reelrank.models import alternating
from reelrank.operators.interactions import prepare_log
from reelrank.plans.training import store_factors
from reelrank.session import ensure_shared_folder
from reelrank.settings import FactorSettings, Settings
from tests.support import LOG_SCHEMA

ALS_SETTINGS = FactorSettings(factor_count=6, iterations=3)
NUM_BLOCKS = 3


@pytest.fixture(scope="module")
def pairs(table):
    """Build ratings with per-ID counts above and below the ALS rank, and one empty video block."""
    rng = np.random.default_rng(3)
    videos = [video for video in range(60) if video % NUM_BLOCKS]
    rows = [
        (user, int(video), rng.uniform(0.01, 5))
        for user in range(30)
        for video in rng.choice(videos, 1 + user % 15, replace=False)
    ]
    return table("user_index int, video_index int, rating float", rows)


def test_factors_match_spark_ml_when_split_into_small_jobs(pairs):
    spark_model = ALS(
        implicitPrefs=True,
        rank=ALS_SETTINGS.factor_count,
        regParam=ALS_SETTINGS.regularisation,
        maxIter=ALS_SETTINGS.iterations,
        seed=ALS_SETTINGS.seed,
        numUserBlocks=NUM_BLOCKS,
        numItemBlocks=NUM_BLOCKS,
        userCol="user_index",
        itemCol="video_index",
    ).fit(pairs)
    small_limits = {
        "SHUFFLE_BYTES_PER_JOB": 1,
        "MIN_PAIRS_PER_BLOCK": 1,
        "PAIRS_PER_BATCH": 8,
    }
    with mock.patch.multiple(alternating, **small_limits):
        [fitted] = alternating.run_als(
            pairs, NUM_BLOCKS, ALS_SETTINGS, [ALS_SETTINGS.iterations]
        )
    for actual, expected in zip(
        fitted, (spark_model.userFactors, spark_model.itemFactors), strict=True
    ):
        actual, expected = dict(actual.collect()), dict(expected.collect())
        assert actual.keys() == expected.keys()
        np.testing.assert_allclose(
            [actual[key] for key in expected], list(expected.values()), atol=1e-6
        )


def test_shuffle_files_do_not_accumulate_across_iterations(spark, pairs):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_ids():
        paths = (
            path
            for root in disk_manager.localDirs()
            for path in Path(str(root)).rglob("*.index")
        )
        return {path.name.split("_")[1] for path in paths}

    baseline_ids = get_shuffle_ids()
    settings = replace(ALS_SETTINGS, iterations=12)
    with mock.patch.object(alternating, "SHUFFLE_BYTES_PER_JOB", 1):
        snapshots = alternating.run_als(
            pairs, NUM_BLOCKS, settings, [1, settings.iterations]
        )
        next(snapshots)
        baseline_ids |= get_shuffle_ids()
        next(snapshots)
    time.sleep(1)
    assert len(get_shuffle_ids() - baseline_ids) <= settings.iterations


def test_large_iteration_is_checkpointed_after_each_half_step(pairs):
    with (
        mock.patch.object(alternating, "SHUFFLE_BYTES_PER_JOB", 1),
        mock.patch.object(alternating, "release_shuffles") as mock_release,
    ):
        list(alternating.run_als(pairs, NUM_BLOCKS, ALS_SETTINGS, [2]))
    assert mock_release.call_count == 4


def test_store_factors_cleans_up_intermediate_tables(spark, table, tmp_path):
    log = table(LOG_SCHEMA, [(n, n % 3, n % 4, "2", None, None) for n in range(9)])
    train = prepare_log(log)
    shared_dir = Path(ensure_shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    factors = store_factors(
        train, str(tmp_path), Settings(factors=replace(ALS_SETTINGS, iterations=1))
    )
    assert set(shared_dir.iterdir()) == initial_paths
    assert factors.stacked().count() == 7


def collect_factors(snapshots):
    return [[sorted(df.collect()) for df in snapshot] for snapshot in list(snapshots)]


def test_task_waves_match_single_job_and_retain_one_copy_per_snapshot(
    spark, pairs, tmp_path
):
    with mock.patch.object(alternating, "MIN_PAIRS_PER_BLOCK", 1):
        expected = collect_factors(
            alternating.run_als(pairs, NUM_BLOCKS, ALS_SETTINGS, [1, 3])
        )
        with (
            mock.patch.object(alternating, "SHUFFLE_BYTES_PER_JOB", 1),
            mock.patch.object(type(spark.sparkContext), "defaultParallelism", 2),
            mock.patch.object(alternating, "release_shuffles") as mock_release,
        ):
            actual = collect_factors(
                alternating.run_als(
                    pairs, NUM_BLOCKS, ALS_SETTINGS, [1, 3], str(tmp_path)
                )
            )
    assert actual == expected
    assert mock_release.call_count == 3 * 2 * 2
    remaining_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert remaining_df.filter("kind = 'user'").count() == 2 * NUM_BLOCKS


def test_store_factors_deletes_pair_tables_before_iterating(spark, table, tmp_path):
    log = table(LOG_SCHEMA, [(n, n % 3, n % 4, "2", None, None) for n in range(9)])
    train = prepare_log(log)
    shared_dir = Path(ensure_shared_folder(spark))
    initial_paths = set(shared_dir.glob("*/*"))
    observed_tables = set()

    def record_tables(_):
        observed_tables.update(
            path.name for path in set(shared_dir.glob("*/*")) - initial_paths
        )

    with mock.patch.multiple(
        alternating, SHUFFLE_BYTES_PER_JOB=1, release_shuffles=record_tables
    ):
        store_factors(
            train, str(tmp_path), Settings(factors=replace(ALS_SETTINGS, iterations=1))
        )
    assert "user_index" in observed_tables and not observed_tables & {
        "pairs",
        "ratings",
    }


def test_video_factors_are_initialised_only_when_iteration_zero_is_requested(pairs):
    with mock.patch.object(ALS, "fit", autospec=True, side_effect=ALS.fit) as mock_fit:
        [factors] = collect_factors(
            alternating.run_als(pairs, NUM_BLOCKS, ALS_SETTINGS, [1])
        )
    assert (
        mock_fit.call_args.args[1].select("video_index").distinct().count()
        == NUM_BLOCKS
    )
    initial_factors, updated_factors = collect_factors(
        alternating.run_als(pairs, NUM_BLOCKS, ALS_SETTINGS, [0, 1])
    )
    assert factors == updated_factors
    for initial_rows, fitted_rows in zip(initial_factors, factors, strict=True):
        assert [row.id for row in initial_rows] == [row.id for row in fitted_rows]
