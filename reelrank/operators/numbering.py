"""Consecutive, globally ordered row numbers without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.values import array_literal
from reelrank.session import checkpointed


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add zero-based row numbers as ``output_col``, following the total order ``order_by``.

    If ``within`` names a low-cardinality string column, such as feature names, numbering restarts
    for each value. Rows are range-partitioned and checkpointed, so a retried task sees the same
    partitions. Only one count per partition and group is collected, to offset the local positions.
    """
    group = F.col(within) if within else F.lit("")
    sorted_df = checkpointed(
        df.orderBy(*([within] if within else []), *order_by).select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    partition_stats = sorted_df.groupBy("_range", group.alias("group")).agg(
        F.min("_place").alias("first_place"), F.count("*").alias("size")
    )

    partition_offsets = {}
    group_starts = {}
    rows_before = 0
    for row in sorted(partition_stats.collect(), key=lambda row: row.first_place):
        partition_offsets.setdefault(row["_range"], rows_before - row.first_place)
        group_starts.setdefault(row.group, rows_before)
        rows_before += row.size

    offsets = [
        partition_offsets.get(i, 0)
        for i in range(max(partition_offsets, default=0) + 1)
    ]
    group_start_map = F.map_from_arrays(
        array_literal(list(group_starts), "string"),
        array_literal(list(group_starts.values()), "long"),
    )
    row_number = (
        F.col("_place")
        + array_literal(offsets, "long")[F.col("_range")]
        - group_start_map[group]
    )
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_place")
