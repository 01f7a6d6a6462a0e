"""Index, summarize and encode the levels of categorical features in the joined rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.values import quoted
from reelrank.operators.cleaning import (
    fill_missing_by_type,
    default_fill_value,
    get_non_numeric_columns,
)
from reelrank.operators.encoding import UNSEEN_CODE, LabelEncoder
from reelrank.operators.enrichment import (
    TIME_FEATURES,
    fill_missing_features,
    join_feature_arrays,
    get_categorical_side_features,
    join_profile_rows,
)
from reelrank.operators.numbering import add_row_number
from reelrank.session import checkpointed, stored

# Prior weight, in rows, used to smooth a level's mean towards the global mean.
SMOOTHING_ROWS = 10


def unpivot_levels(
    df: DataFrame, feature_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot features into ``feature`` and string ``level_value`` rows, filling missing values."""
    string_casts = (f"string({name}) AS {name}" for name in map(quoted, feature_cols))
    string_df = fill_missing_by_type(df, feature_cols).selectExpr(
        *id_cols, *string_casts
    )
    return string_df.unpivot(list(id_cols), None, "feature", "level_value")


def get_default_levels(df: DataFrame) -> dict[str, str]:
    """Map each categorical feature to the level assigned to unmatched rows."""
    categorical_cols = get_categorical_side_features(df)
    return {
        name: str(default_fill_value(df.schema[name].dataType))
        for name in categorical_cols
    }


def aggregate_by_level(
    views: DataFrame, users: DataFrame, videos: DataFrame, **measures: Column
) -> DataFrame:
    """Compute additive aggregates of the joined rows per categorical ``feature`` and ``level_value``.

    Views are pre-aggregated by user, video and time, so only the totals are joined to the features.
    """
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    joined = join_profile_rows(views, users)

    def aggregate_dimension(
        fact_df: DataFrame, key: str, dim_df: DataFrame
    ) -> DataFrame:
        categorical_cols = get_categorical_side_features(dim_df)
        features = dim_df.selectExpr(key, *map(quoted, categorical_cols))
        totals = fact_df.groupBy(key).agg(*aggregates)
        return unpivot_levels(
            totals.join(features, key, "left"), categorical_cols, *measures
        )

    partial_dfs = [
        aggregate_dimension(views, "user_id", users),
        aggregate_dimension(joined, "video_id", videos),
        unpivot_levels(
            joined.groupBy(*TIME_FEATURES).agg(*aggregates), TIME_FEATURES, *measures
        ),
    ]
    sums = (F.sum(name).alias(name) for name in measures)
    return (
        reduce(DataFrame.unionByName, partial_dfs)
        .groupBy("feature", "level_value")
        .agg(*sums)
    )


def build_level_index(
    views: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Count train and test rows per level, and index each feature's training levels by value.

    ``log_name`` identifies the log of each row in ``views``. Test-only levels get index -1.
    """
    is_train = F.col("log_name") == "train"
    counts = aggregate_by_level(
        views,
        users,
        videos,
        train_rows=F.count_if(is_train),
        test_rows=F.count_if(~is_train),
    )
    non_numeric_cols = get_non_numeric_columns(users) + get_non_numeric_columns(videos)
    numeric_level = F.when(
        ~F.col("feature").isin(non_numeric_cols), F.col("level_value")
    )
    is_unseen = F.col("train_rows") == 0
    sort_keys = [
        is_unseen,
        numeric_level.try_cast("double"),
        numeric_level.try_cast("long"),
        "level_value",
    ]
    return add_row_number(counts, sort_keys, "place", within="feature").select(
        "feature",
        "level_value",
        F.when(is_unseen, UNSEEN_CODE).otherwise(F.col("place")).alias("level_index"),
        "train_rows",
        "test_rows",
    )


def feature_vectors(
    views: DataFrame, users: DataFrame, videos: DataFrame, level_index: DataFrame
) -> DataFrame:
    """Add the ``features`` array, ordered by feature name, encoding levels with ``level_index``."""
    train_levels = level_index.filter(F.col("level_index") != UNSEEN_CODE)
    codebook = train_levels.selectExpr(
        "feature AS column_name", "level_value AS label", "level_index AS code"
    )
    encoder = LabelEncoder(codebook)

    def encode_dimension(dim_df: DataFrame, spread_by: str) -> DataFrame:
        categorical_cols = get_categorical_side_features(dim_df)
        return stored(
            encoder.apply(fill_missing_features(dim_df), categorical_cols, spread_by),
            "encoded",
        )

    default_levels = get_default_levels(users) | get_default_levels(videos)
    default_rows = codebook.filter(
        F.col("label").isin(*set(default_levels.values()))
    ).collect()
    codes = {(name, label): code for name, label, code in default_rows}
    return join_feature_arrays(
        encoder.apply(views, TIME_FEATURES).fillna({"video_duration": 0.0}),
        encode_dimension(users, "row_id"),
        encode_dimension(videos, "video_id"),
        {
            name: codes.get((name, label), UNSEEN_CODE)
            for name, label in default_levels.items()
        },
    )


def compute_level_engagement(
    interactions: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Compute each level's like rate, mean clipped watch ratio and lift over the overall like rate."""
    measures = {
        "row_count": F.count("*"),
        "likes": F.sum("liked"),
        "ratios": F.sum("watch_ratio_clipped"),
    }
    levels = checkpointed(aggregate_by_level(interactions, users, videos, **measures))
    overall_rate = levels.agg(F.sum("likes") / F.sum("row_count")).first()[0]
    like_rate = F.col("likes") / F.col("row_count")
    return levels.select(
        "feature",
        "level_value",
        "row_count",
        like_rate.alias("like_rate"),
        (F.col("ratios") / F.col("row_count")).alias("mean_ratio"),
        F.try_divide(like_rate, F.lit(overall_rate)).alias("like_lift"),
    )
