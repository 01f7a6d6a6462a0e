"""Feature order and encoding for the tree models, fitted once and shared by all scoring paths.

Spark trees cannot handle a categorical feature with more levels than bins. Such high-cardinality
(*wide*) features are target encoded instead: each level becomes its lift, the difference between
its smoothed like rate and the overall rate. The lifts are stored in a table, so cardinality is
unbounded. Only levels with too few training rows are pooled with unseen levels.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from reelrank.functions.engagement import UNKNOWN_TIME_PART
from reelrank.functions.values import named, quoted
from reelrank.operators.encoding import label_position
from reelrank.operators.enrichment import (
    get_feature_names,
    get_categorical_side_features,
)
from reelrank.operators.levels import SMOOTHING_ROWS, get_default_levels, unpivot_levels
from reelrank.operators.skew import star_join

TIME_LEVELS = {
    "hour_of_day": [str(hour) for hour in range(UNKNOWN_TIME_PART, 24)],
    "day_of_week": [str(day) for day in range(UNKNOWN_TIME_PART, 7)],
}


def compute_level_lifts(
    train_df: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    like_rate: float,
    min_rows: int,
) -> DataFrame:
    """Compute ``rows`` and ``lift`` per categorical side ``feature`` and ``level_value``.

    ``lift`` is null for levels with fewer than ``min_rows`` rows. ``train_df`` needs
    ``profile_row``, ``video_id`` and ``liked``, and should exclude holdout rows to avoid leakage.
    """

    def get_level_stats(join_key: str, dim_df: DataFrame) -> DataFrame:
        categorical_cols = get_categorical_side_features(dim_df)
        totals_df = train_df.groupBy(join_key).agg(
            F.count("*").alias("rows"), F.sum("liked").alias("likes")
        )
        joined_df = totals_df.join(
            dim_df.selectExpr(join_key, *map(quoted, categorical_cols)),
            join_key,
            "left",
        )
        return unpivot_levels(joined_df, categorical_cols, "rows", "likes")

    row_count = F.col("rows")
    lift = (F.col("likes") - like_rate * row_count) / (row_count + SMOOTHING_ROWS)
    return (
        get_level_stats("profile_row", users.withColumnRenamed("row_id", "profile_row"))
        .unionByName(get_level_stats("video_id", videos))
        .groupBy("feature", "level_value")
        .agg(F.sum("rows").alias("rows"), F.sum("likes").alias("likes"))
        .withColumn("lift", F.when(row_count >= min_rows, lift))
    )


@dataclass(frozen=True)
class FeatureLayout:
    """Feature ``names`` in vector order, and the encoding of the categorical features.

    The ``levels`` of a low-cardinality feature are indexed from 1; any other value maps to 0.
    ``wide`` maps each high-cardinality feature to its default lift for unknown users or videos.
    ``pooled_shares`` holds each side feature's fraction of training rows with a rare level.
    """

    names: Sequence[str]
    levels: Mapping[str, Sequence[str]]
    wide: Mapping[str, float]
    pooled_shares: Mapping[str, float]

    @classmethod
    def learn(
        cls, users: DataFrame, videos: DataFrame, lifts_df: DataFrame, max_bins: int
    ) -> "FeatureLayout":
        """Fit the layout, classifying features as low or high cardinality given ``max_bins``."""
        defaults = get_default_levels(users) | get_default_levels(videos)
        is_frequent = F.col("lift").isNotNull()
        default_map = F.create_map(
            *(F.lit(item) for entry in defaults.items() for item in entry)
        )
        is_default = F.col("level_value") == default_map[F.col("feature")]
        feature_stats = lifts_df.groupBy("feature").agg(
            F.count_if(is_frequent & ~is_default).alias("levels"),
            F.coalesce(F.max(F.when(is_default, F.col("lift"))), F.lit(0.0)).alias(
                "gap_lift"
            ),
            (
                F.sum(F.when(is_frequent, 0).otherwise(F.col("rows"))) / F.sum("rows")
            ).alias("pooled"),
        )
        feature_stats = sorted(feature_stats.collect())
        wide = {
            row.feature: row.gap_lift
            for row in feature_stats
            if row.levels + 2 > max_bins
        }

        levels = {
            name: values
            for name, values in TIME_LEVELS.items()
            if len(values) < max_bins
        }
        levels |= {
            name: [default] for name, default in defaults.items() if name not in wide
        }
        frequent_df = lifts_df.filter(
            is_frequent & ~is_default & F.col("feature").isin(list(levels))
        )
        for name, level in sorted(
            frequent_df.select("feature", "level_value").collect()
        ):
            levels[name].append(level)
        pooled_shares = {row.feature: row.pooled for row in feature_stats}
        return cls(
            [*get_feature_names(users, videos), "als_score"],
            levels,
            wide,
            pooled_shares,
        )

    def encode(self, df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
        """Encode the given features as finite numbers, skipping high-cardinality ones."""
        encoded_cols = {}
        for name in feature_names:
            data_type = df.schema[name].dataType
            if name in self.levels:
                encoded_cols[name] = label_position(self.levels[name], name, data_type)
            elif isinstance(data_type, FractionalType) and name not in self.wide:
                encoded_cols[name] = F.expr(
                    "if(abs({0}) < double('inf'), {0}, 0)".format(quoted(name))
                )
        return df.withColumns(encoded_cols)

    def encode_wide(
        self, df: DataFrame, lifts_df: DataFrame, key_col: str
    ) -> DataFrame:
        """Replace high-cardinality features with their lifts. ``key_col`` must be a unique key."""
        join_keys, lookups, encoded_cols = {}, {}, {}
        for i, name in enumerate(name for name in self.wide if name in df.columns):
            level_col, lift_col = f"_level_{i}", f"_lift_{i}"
            lookup_df = lifts_df.filter(F.col("feature") == name)
            lookups[level_col] = lookup_df.selectExpr(
                f"level_value AS {level_col}", f"lift AS {lift_col}"
            )
            join_keys[level_col], encoded_cols[name] = named(name).cast(
                "string"
            ), F.coalesce(lift_col, F.lit(0.0))
        joined_df = star_join(
            df.withColumns(join_keys), *lookups.items(), spread_by=key_col
        )
        return joined_df.withColumns(encoded_cols).selectExpr(*map(quoted, df.columns))

    def gaps(self) -> dict[str, float]:
        """Return the encoded default values for an unknown user or video.

        A low-cardinality feature lists its default level first, so it encodes to 1.
        """
        return dict.fromkeys(self.levels, 1) | dict(self.wide)

    def level_counts(self) -> dict[int, int]:
        """Return each low-cardinality feature's number of categories, keyed by feature index."""
        indexed_names = enumerate(self.names)
        return {
            index: len(self.levels[name]) + 1
            for index, name in indexed_names
            if name in self.levels
        }

    def as_vector(self, array_col: Column) -> Column:
        """Convert encoded features to a vector whose ML metadata marks the categorical ones."""
        return array_to_vector(array_col).alias(
            "features", metadata={"ml_attr": self._attributes()}
        )

    def _attributes(self) -> dict[str, Any]:
        nominal, numeric = [], []
        for index, name in enumerate(self.names):
            if name in self.levels:
                nominal.append(
                    {"idx": index, "name": name, "num_vals": len(self.levels[name]) + 1}
                )
            else:
                numeric.append({"idx": index, "name": name})
        return {
            "num_attrs": len(self.names),
            "attrs": {"nominal": nominal, "numeric": numeric},
        }
