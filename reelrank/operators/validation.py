"""Evaluation metrics for held-out views: ROC AUC and mean absolute error."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import create_small_dataframe

# Number of equal-width histogram bins over [0, 1] used to approximate the AUC.
AUC_BINS = 4096

# Pads the bounds of an AUC estimate to cover floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-12


class AucEstimate(NamedTuple):
    """An AUC estimate with guaranteed bounds; all three are None if either class is missing."""

    positives: int
    negatives: int
    approx_auc: float | None = None
    auc_low: float | None = None
    auc_high: float | None = None


def _class_counts() -> list[Column]:
    liked = F.col("liked") == 1
    return [F.count_if(liked).alias("positives"), F.count_if(~liked).alias("negatives")]


def compute_roc_auc(df: DataFrame, score_col: str, group_col: str) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group, counting ties as 0.5.

    Rows are aggregated by score and then range-partitioned. Each partition counts its concordant
    pairs locally, so the final aggregation only shuffles one row per group and partition.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    sum_exprs = [F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]

    def count_preceding_negatives(*partition_cols: str, order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        running_total = F.sum(negatives).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (running_total - negatives).cast("double")

    partition_totals = (
        df.groupBy(group_col, score_col)
        .agg(*_class_counts())
        .repartitionByRange(group_col, score_col)
        .withColumn("range", F.spark_partition_id())
        .withColumn(
            "beaten",
            count_preceding_negatives(group_col, "range", order_col=score_col)
            + negatives / 2,
        )
        .withColumn("wins", positives * F.col("beaten"))
        .groupBy(group_col, "range")
        .agg(*sum_exprs)
    )
    return (
        partition_totals.withColumn(
            "beaten", count_preceding_negatives(group_col, order_col="range")
        )
        .withColumn("wins", F.col("wins") + positives * F.col("beaten"))
        .groupBy(group_col)
        .agg(*sum_exprs)
        .withColumn("auc", F.try_divide("wins", positives.cast("double") * negatives))
        .drop("wins")
    )


def compute_auc_by_scorer(scored_df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute the exact AUC of each score column against the ``liked`` label."""
    scores = scored_df.unpivot("liked", list(score_cols), "scorer", "score")
    auc_df = compute_roc_auc(scores, "score", "scorer")
    return _ensure_row_per_name(score_cols, "scorer", auc_df).fillna(
        0, ["positives", "negatives"]
    )


def compute_mae_by_predictor(
    scored_df: DataFrame, prediction_cols: Sequence[str]
) -> DataFrame:
    """Compute each prediction column's mean absolute error against the clipped watch ratio."""
    target_col = "watch_ratio_clipped"
    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col(target_col))).alias(name)
        for name in prediction_cols
    ]
    summary = scored_df.agg(F.count("*").alias("row_count"), *mae_exprs)
    mae_df = summary.unpivot("row_count", None, "predictor", "mae")
    return mae_df.select("predictor", "row_count", "mae")


def estimate_auc(
    scored_df: DataFrame,
    score_col: str,
    tolerance: float = 0.005,
    num_bins: int = AUC_BINS,
) -> AucEstimate:
    """Estimate the AUC of scores in [0, 1] from a histogram, with bounds at most ``tolerance`` apart.

    The only source of error is positive-negative pairs within a bin that contains distinct scores.
    Falls back to the exact AUC if there are too many such pairs, as with tightly clustered scores.
    """
    bin_index = F.floor(
        F.least(F.greatest(score_col, F.lit(0.0)), F.lit(1.0)) * num_bins
    )
    histogram = scored_df.groupBy(bin_index).agg(
        *_class_counts(), F.min(score_col) < F.max(score_col)
    )

    positives = negatives = concordant_pairs = ambiguous_pairs = 0
    for _, bin_positives, bin_negatives, has_distinct_scores in sorted(
        histogram.collect()
    ):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        ambiguous_pairs += bin_positives * bin_negatives * has_distinct_scores
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    if not (total_pairs := positives * negatives):
        return AucEstimate(positives, negatives)

    auc = concordant_pairs / total_pairs
    margin = ambiguous_pairs / total_pairs / 2 + _ROUNDING_TOLERANCE
    if 2 * margin > tolerance:
        auc = compute_auc_by_scorer(scored_df, [score_col]).first().auc
        margin = _ROUNDING_TOLERANCE
    return AucEstimate(
        positives, negatives, auc, max(auc - margin, 0.0), min(auc + margin, 1.0)
    )


def _ensure_row_per_name(
    names: Sequence[str], key_col: str, metrics_df: DataFrame
) -> DataFrame:
    names_df = create_small_dataframe(
        metrics_df.sparkSession, [(name,) for name in names], f"{key_col} string"
    )
    return names_df.join(metrics_df, key_col, "left")
