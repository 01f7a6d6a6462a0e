"""Smoothed out-of-fold target encoding for high-cardinality features.

Each training row is encoded from the other folds to avoid target leakage. Rows scored at inference
time have the fold ``INFERENCE_FOLD`` and are encoded from all folds. Every level has its own means.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.values import array_literal, named, quoted
from reelrank.operators.levels import SMOOTHING_ROWS, unpivot_levels
from reelrank.operators.skew import star_join
from reelrank.session import create_small_dataframe

NUM_FOLDS = 5
INFERENCE_FOLD = -1


def compute_target_means(
    train: DataFrame, feature_cols: Sequence[str], targets: Mapping[str, str]
) -> DataFrame:
    """Compute an array of out-of-fold means for each target, per ``feature`` and ``level_value``.

    ``targets`` maps an alias to its column. Each array has one mean per fold, starting with
    ``INFERENCE_FOLD``. An extra row with a null feature holds the global means for unseen levels.
    """

    def mask_each_fold(value: Column) -> list[Column]:
        return [
            F.when(F.col("fold") != fold, value)
            for fold in range(INFERENCE_FOLD, NUM_FOLDS)
        ]

    def compute_priors(target: str) -> Column:
        return F.array(
            *(
                F.coalesce(F.avg(oof_target), F.lit(0.0))
                for oof_target in mask_each_fold(F.col(target))
            )
        )

    def compute_smoothed_mean(oof_target: Column, prior: float) -> Column:
        total = F.coalesce(F.sum(oof_target), F.lit(0))
        return (total + SMOOTHING_ROWS * prior) / (F.count(oof_target) + SMOOTHING_ROWS)

    priors = train.agg(*map(compute_priors, targets.values())).first()
    mean_arrays = (
        F.array(
            *map(compute_smoothed_mean, mask_each_fold(F.col(target)), prior)
        ).alias(alias)
        for (alias, target), prior in zip(targets.items(), priors, strict=True)
    )
    levels = unpivot_levels(train, feature_cols, "fold", *targets.values())
    means = levels.groupBy("feature", "level_value").agg(*mean_arrays)
    schema = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in means.dtypes)
    return means.union(
        create_small_dataframe(train.sparkSession, [(None, None, *priors)], schema)
    )


def apply_target_encoding(
    df: DataFrame, feature_cols: Sequence[str], means: DataFrame
) -> DataFrame:
    """Replace each feature column with its ``<feature>_<target>`` means for the row's ``fold``."""
    priors = (
        means.filter(F.col("feature").isNull())
        .drop("feature", "level_value")
        .first()
        .asDict()
    )
    lookups, encoded_cols = {}, {}
    for name in feature_cols:
        mean_arrays = (named(alias).alias(f"{name}_{alias}") for alias in priors)
        feature_means = means.filter(F.col("feature") == name)
        lookups[name] = feature_means.select(
            F.col("level_value").alias(name), *mean_arrays
        )
        for alias, prior in priors.items():
            fold_means = F.coalesce(
                named(f"{name}_{alias}"), array_literal(prior, "double")
            )
            encoded_cols[f"{name}_{alias}"] = fold_means[F.col("fold") - INFERENCE_FOLD]
    string_df = df.withColumns(
        {name: named(name).cast("string") for name in feature_cols}
    )
    return (
        star_join(string_df, *lookups.items())
        .withColumns(encoded_cols)
        .drop(*feature_cols)
    )
