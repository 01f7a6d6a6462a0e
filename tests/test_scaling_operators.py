"""Tests for scalable alternatives to global sorts, exact percentiles and skewed shuffles."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators import quantiles, sampling, skew
from reelrank.operators.numbering import add_row_number
from tests.support import assert_same_rows, configured, collect_sorted_tuples

HOT_KEY = 2**40


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 90,000 rows, a third of which share one hot key."""
    key = F.when(F.col("id") % 3 == 0, HOT_KEY).otherwise(F.col("id") % 2000)
    score = F.xxhash64("id") % 50
    return spark.range(90_000).select("id", key, score).toDF("row_id", "key", "score")


@pytest.mark.usefixtures("nothing_is_small")
class TestHotKeys:
    def test_only_hot_key_is_salted(self, skewed):
        salt_counts = skew.hot_keys(skewed, "key")
        assert list(salt_counts) == [HOT_KEY] and salt_counts[HOT_KEY] >= 5

    def test_salted_join_matches_unsalted_join(self, skewed, table):
        name_rows = [(HOT_KEY, "a"), (HOT_KEY, "b"), (5, "c"), (None, "d")]
        names_df = table("key long, name string", name_rows)
        sizes_df = table("key long, size long", [(HOT_KEY, 1), (7, 2)])
        joined_df = skew.star_join(skewed, ("key", names_df), ("key", sizes_df))
        assert_same_rows(
            joined_df,
            skewed.join(names_df, "key", "left").join(sizes_df, "key", "left"),
        )

    def test_salted_join_distributes_hot_key_across_partitions(self, spark, skewed):
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            joined_df = skew.star_join(skewed, ("key", skewed.groupBy("key").count()))
            pdf = joined_df.select(
                F.spark_partition_id().alias("task"), "key", "count"
            ).toPandas()
        assert pdf[pdf.key == HOT_KEY].task.nunique() >= 3
        assert pdf.task.value_counts().max() < len(pdf) / 3

    def test_top_n_per_key_is_exact_with_hot_key(self, skewed):
        order_by = [F.desc("score"), "row_id"]
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
        expected_df = skewed.withColumn("place", row_number).where("place <= 20")
        assert_same_rows(
            skew.top_n_per_key(skewed, "key", order_by, 20, "place"), expected_df
        )


class TestNumbering:
    @pytest.mark.parametrize("adaptive", ["true", "false"])
    def test_groups_spanning_multiple_range_partitions(self, spark, table, adaptive):
        words = [f"{number:x}" for number in random.Random(1).sample(range(10**6), 900)]
        groups = {"big": words[:800], "one": words[800:801], "rest": words[801:]}
        df = table(
            "name string, word string", [(g, w) for g in groups for w in groups[g]]
        )
        with configured(spark, {"spark.sql.adaptive.enabled": adaptive}):
            numbered_df = add_row_number(df, ["word"], "number", within="name")
        expected = [
            (g, word, i) for g in groups for i, word in enumerate(sorted(groups[g]))
        ]
        assert collect_sorted_tuples(numbered_df) == expected

    def test_descending_order_without_groups(self, spark):
        numbered_df = add_row_number(spark.range(50), [F.desc("id")], "number")
        assert collect_sorted_tuples(numbered_df) == [
            (value, 49 - value) for value in range(50)
        ]

    def test_empty_input(self, spark):
        assert add_row_number(spark.range(0), ["id"], "number").collect() == []


class TestExactQuantile:
    @pytest.mark.parametrize("quantile", [0.0, 0.5, 0.99, 1.0])
    @pytest.mark.parametrize(
        "value",
        [
            "exp(xxhash64(id) / 1e18)",
            "if(id % 3 = 0, 0, xxhash64(id) % 1000)",
            "id % 2",
        ],
        ids=["long tail", "a third tied", "two values"],
    )
    def test_matches_numpy(self, spark, value, quantile):
        df = spark.range(60_000).selectExpr(f"double({value}) AS x")
        expected = pytest.approx(np.quantile(df.toArrow()["x"], quantile), rel=1e-12)
        assert quantiles.compute_exact_quantile(df, F.col("x"), quantile) == expected

    @settings(max_examples=25, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(st.integers(-50, 50).map(float), min_size=1, max_size=300),
        st.floats(0, 1),
        st.sampled_from([20, 10_000]),
    )
    def test_matches_numpy_on_arbitrary_small_inputs(
        self, table, numbers, quantile, accuracy
    ):
        df = table("x double", [(number,) for number in numbers])
        actual = quantiles.compute_exact_quantile(
            df, F.col("x"), quantile, accuracy, max_sorted=4
        )
        assert actual == pytest.approx(np.quantile(numbers, quantile))

    def test_refines_bounds_when_row_count_exceeds_sort_limit(self, spark):
        df = spark.range(200_000).selectExpr("double(xxhash64(id) % 1000000) AS x")
        actual = quantiles.compute_exact_quantile(
            df, F.col("x"), 0.37, accuracy=100, max_sorted=500
        )
        assert actual == pytest.approx(np.quantile(df.toArrow()["x"], 0.37), rel=1e-12)

    @pytest.mark.parametrize(
        ("numbers", "median"),
        [
            ([], None),
            ([None], None),
            ([4.0], 4.0),
            ([4.0, None, 1.0], 2.5),
            ([math.inf, math.inf], math.inf),
        ],
    )
    def test_median_edge_cases(self, table, numbers, median):
        df = table("x double", [(number,) for number in numbers])
        assert quantiles.compute_exact_quantile(df, F.col("x"), 0.5) == median


class TestDraws:
    @staticmethod
    def ids(df, condition):
        return set(df.where(condition).toArrow()["row_id"].to_pylist())

    @pytest.mark.parametrize(
        ("size", "sampled", "held"), [(0, 0, 0), (1, 0, 1), (3, 1, 1), (20, 4, 3)]
    )
    def test_sample_and_holdout_sizes_are_exact(self, spark, size, sampled, held):
        df = spark.range(size).toDF("row_id")
        assert sampling.sample_rows(df, 0.2, 42).count() == sampled
        assert df.where(sampling.in_holdout(df, ["row_id"], 0.15, 123)).count() == held

    def test_sample_is_independent_of_partitioning(self, skewed, monkeypatch):
        expected_ids = self.ids(
            skewed, sampling.build_sample_flag(skewed, ["row_id"], 0.4, 42)
        )
        monkeypatch.setattr(sampling, "MAX_SORTED_TICKETS", 3)
        shuffled_df = skewed.repartition(5, "score")
        assert (
            self.ids(
                shuffled_df,
                sampling.build_sample_flag(shuffled_df, ["row_id"], 0.4, 42),
            )
            == expected_ids
        )
        assert len(expected_ids) == 36_000

    def test_stratification_preserves_class_ratio_and_seeds_are_independent(
        self, skewed
    ):
        df = skewed.withColumn("liked", (F.col("row_id") % 7 == 0).cast("tinyint"))
        stratified_ids = self.ids(
            df, sampling.in_holdout(df, ["row_id"], 0.15, 42, "liked")
        )
        assert Counter(row_id % 7 == 0 for row_id in stratified_ids) == {
            True: 1929,
            False: 11571,
        }

        random_ids = self.ids(df, sampling.in_holdout(df, ["row_id"], 0.15, 123))
        for subset in (stratified_ids, set(range(45_000)), set(range(0, 90_000, 3))):
            assert (
                abs(len(random_ids & subset) - 0.15 * len(subset))
                <= 2 * math.sqrt(len(subset)) + 2
            )

    def test_bernoulli_sample_is_stable_when_rows_are_added(self, skewed):
        is_sampled = sampling.by_chance(["row_id"], 0.15, 42)
        sampled_ids = self.ids(skewed, is_sampled)
        assert self.ids(skewed.where("row_id < 500"), is_sampled) == sampled_ids & set(
            range(500)
        )
        assert abs(len(sampled_ids) - 13_500) <= 2 * math.sqrt(90_000) + 2

    def test_rejects_invalid_fraction_and_duplicate_keys(self, skewed):
        with pytest.raises(ValueError, match="between 0 and 1"):
            sampling.sample_rows(skewed, 1.5, 42)
        with pytest.raises(ValueError, match="unique"):
            sampling.build_sample_flag(
                skewed.where(F.col("key") == HOT_KEY), ["key"], 0.5, 42
            )
