"""Exact quantiles in bounded memory.

Spark's ``percentile`` collects every distinct value in one task. Here a sketch finds bounds around
the target ranks, a second pass counts the values below them, and only the few values in between
are sorted. A range that is still too large is narrowed recursively. No pass shuffles the rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# One task merges all sketches, so their number scales with cluster size rather than data size.
SKETCHES_PER_CORE = 4

# Maximum number of values sorted in a single task.
MAX_SORTED_VALUES = 100_000


def compute_exact_quantile(
    df: DataFrame,
    value: Column,
    quantile: float,
    accuracy: int = SKETCH_ACCURACY,
    max_sorted: int = MAX_SORTED_VALUES,
) -> float | None:
    """Return the linearly interpolated quantile of non-null values, or None if there are none."""
    num_partitions = SKETCHES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    values = df.select(value.cast("double").alias("value")).coalesce(num_partitions)
    search = _QuantileSearch(accuracy, max_sorted)
    count, bounds = values.agg(
        F.count("value"), search.bracket(quantile, quantile)
    ).first()
    if count == 0:
        return None
    position = quantile * (count - 1)
    lower_rank = math.floor(position)
    upper_rank = math.ceil(position)
    values_by_rank = search.values_at(values, count, [lower_rank, upper_rank], bounds)
    lower = values_by_rank[lower_rank]
    upper = values_by_rank[upper_rank]
    return (
        lower if lower == upper else lower + (upper - lower) * (position - lower_rank)
    )


@dataclass(frozen=True)
class _QuantileSearch:
    accuracy: int
    max_sorted: int

    def bracket(self, lower_quantile: float, upper_quantile: float) -> Column:
        """Return an aggregate for bounds on the quantiles, padded by twice the sketch's error."""
        margin = 2 / self.accuracy
        quantiles = [
            max(lower_quantile - margin, 0.0),
            min(upper_quantile + margin, 1.0),
        ]
        return F.percentile_approx("value", quantiles, self.accuracy)

    def values_at(
        self,
        values: DataFrame,
        count: int,
        ranks: Sequence[int],
        bounds: Sequence[float],
    ) -> dict[int, float]:
        """Return the exact values at zero-based ``ranks``, given their approximate ``bounds``.

        Values equal to either bound are only counted, so the sketch's error limits how many lie
        in between. On small inputs, rounding can leave a rank one position outside the bounds.
        """
        (low, high), value = bounds, F.col("value")
        in_range = (value > low) & (value < high)
        can_sort = 8 * count / self.accuracy <= self.max_sorted
        stats = values.agg(
            F.count_if(value < low).alias("below_low"),
            F.count_if(value <= low).alias("up_to_low"),
            F.count_if(in_range).alias("between"),
            F.count_if(value <= high).alias("up_to_high"),
            F.max(F.when(value < low, value)).alias("before_low"),
            F.min(F.when(value > high, value)).alias("after_high"),
            F.sort_array(
                F.collect_list(F.when(in_range & F.lit(can_sort), value))
            ).alias("in_order"),
        ).first()

        offsets = [rank - stats.up_to_low for rank in ranks]
        offsets = [offset for offset in offsets if 0 <= offset < stats.between]
        range_values = stats.in_order
        if offsets and not can_sort:
            range_df = values.filter(in_range)
            size = stats.between
            new_bounds = range_df.agg(
                self.bracket(offsets[0] / size, offsets[-1] / size)
            ).first()[0]
            range_values = self.values_at(range_df, size, offsets, new_bounds)

        def get_value_at(rank: int) -> float:
            if rank < stats.up_to_low:
                return low if rank >= stats.below_low else stats.before_low
            if rank < stats.up_to_low + stats.between:
                return range_values[rank - stats.up_to_low]
            return high if rank < stats.up_to_high else stats.after_high

        return {rank: get_value_at(rank) for rank in ranks}
