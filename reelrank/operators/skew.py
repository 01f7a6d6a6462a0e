"""Skew-aware joins and per-key rankings that salt hot keys to keep partitions balanced."""

import math
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.values import array_literal
from reelrank.operators.sampling import by_chance

# Fraction of rows sampled to detect hot keys, and the minimum sample count for a key to qualify.
SKEW_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_SAMPLES = 50

# Hot keys are salted so that no bucket exceeds half of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 2

# Maximum stored size of a dimension partition that a task may hold in memory.
LOOKUP_BYTES_PER_PARTITION = 8 << 20


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size from the leaves of the logical plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def _get_sql_conf(rows: DataFrame) -> Any:
    return rows.sparkSession._jsparkSession.sessionState().conf()


def is_broadcast(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the auto-broadcast join threshold."""
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def as_lookup(dimension: DataFrame, *expressions: str) -> DataFrame:
    """Project a dimension for a hash join, which avoids sorting and spilling wide fact rows.

    Fall back to a sort-merge join if its partitions would not fit in memory, or if only the
    projection makes it look broadcastable: the planner sizes any array as a single element.
    """
    lookup_df = dimension.selectExpr(*expressions) if expressions else dimension
    if is_broadcast(dimension):
        return lookup_df
    max_bytes = (
        LOOKUP_BYTES_PER_PARTITION * _get_sql_conf(dimension).numShufflePartitions()
    )
    use_shuffle_hash = _estimate_input_bytes(
        dimension
    ) <= max_bytes and not is_broadcast(lookup_df)
    return lookup_df.hint("shuffle_hash" if use_shuffle_hash else "merge")


def has_low_parallelism(rows: DataFrame) -> bool:
    """Return whether the input is too small to give every core a full scan partition."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        _estimate_input_bytes(rows)
        < cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    )


def repartition_if_small(
    rows: DataFrame, *spread_by: str, at_least: int = 1
) -> DataFrame:
    """Repartition a small table across all cores before costly per-row work; skip large tables."""
    num_partitions = max(rows.sparkSession.sparkContext.defaultParallelism, at_least)
    return (
        rows.repartition(num_partitions, *spread_by)
        if has_low_parallelism(rows)
        else rows
    )


def hot_keys(rows: DataFrame, key: str, spread_by: str = "row_id") -> dict[Any, int]:
    """Map each key that would skew a shuffle partition to the number of salt buckets it needs.

    At most two keys per shuffle partition can qualify, which bounds the result size. The result
    affects only partitioning, never the output rows, so an estimate is enough.
    """
    conf = _get_sql_conf(rows)
    if _estimate_input_bytes(rows) <= conf.autoBroadcastJoinThreshold():
        return {}
    total_buckets = SALT_BUCKETS_PER_PARTITION * conf.numShufflePartitions()
    counts = (
        rows.filter(by_chance([key, spread_by], SKEW_SAMPLE_FRACTION, seed=0))
        .rollup(key)
        .agg(F.count("*").alias("hits"))
        .filter(F.col("hits") >= MIN_HOT_KEY_SAMPLES)
        .orderBy(F.desc("hits"))
        .take(total_buckets + 1)
    )
    sample_size = max((count for _, count in counts), default=0)
    return {
        value: math.ceil(count * total_buckets / sample_size)
        for value, count in counts
        if value is not None and count * total_buckets > sample_size
    }


def _salt_bucket_count(
    rows: DataFrame, key: str, hot_key_buckets: Mapping[Any, int]
) -> Column:
    key_values = array_literal(
        list(hot_key_buckets), rows.schema[key].dataType.simpleString()
    )
    bucket_counts = F.map_from_arrays(
        key_values, array_literal(list(hot_key_buckets.values()), "long")
    )
    return F.when(
        F.col(key).isin(list(hot_key_buckets)), bucket_counts[F.col(key)]
    ).otherwise(1)


def star_join(
    facts: DataFrame, *dimensions: tuple[str, DataFrame], spread_by: str = "row_id"
) -> DataFrame:
    """Left-join the fact table to each dimension, given as a (join key, DataFrame) pair.

    The planner broadcasts small dimensions. For the rest, fact rows with a hot key are salted by
    ``spread_by``, and only that key's dimension rows are replicated across the salt buckets.
    Consecutive dimensions with the same join key share one shuffle.
    """
    joined_df = facts
    for key, entries in groupby(dimensions, key=itemgetter(0)):
        tables = [table for _, table in entries]
        hot_key_buckets = (
            {} if all(map(is_broadcast, tables)) else hot_keys(facts, key, spread_by)
        )
        if hot_key_buckets:
            num_buckets = _salt_bucket_count(facts, key, hot_key_buckets)
            all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
            joined_df = joined_df.withColumn(
                "_salt", F.pmod(F.xxhash64(spread_by), num_buckets)
            )
            tables = [table.withColumn("_salt", all_salts) for table in tables]
        for table in tables:
            joined_df = joined_df.join(
                table, [key, "_salt"] if hot_key_buckets else key, "left"
            )
        joined_df = joined_df.drop("_salt")
    return joined_df


def top_n_per_bounded_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Rank and keep the top ``limit`` rows per group, assuming group sizes are bounded."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def top_n_per_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
    spread_by: str = "row_id",
) -> DataFrame:
    """Keep the top ``limit`` rows per key under a total order, ranked from 1 in ``rank_col``.

    Hot keys are first salted and reduced to the top rows of each bucket. These include the key's
    overall top rows, so the result is exact, and only hot keys need a second shuffle.
    """
    hot_key_buckets = hot_keys(rows, key, spread_by)
    if hot_key_buckets:
        num_buckets = _salt_bucket_count(rows, key, hot_key_buckets)
        salted_df = rows.filter(num_buckets > 1).withColumn(
            "_salt", F.pmod(F.xxhash64(spread_by), num_buckets)
        )
        top_per_bucket = top_n_per_bounded_group(
            salted_df, [key, "_salt"], order_by, limit, rank_col
        ).drop("_salt", rank_col)
        rows = rows.filter(num_buckets == 1).unionByName(top_per_bucket)
    return top_n_per_bounded_group(rows, [key], order_by, limit, rank_col)
