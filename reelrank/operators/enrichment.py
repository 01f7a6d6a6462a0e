"""Star-join interactions to the user and video feature tables, and classify the feature columns."""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.columns import MISSING_ID
from reelrank.functions.values import array_literal, quoted
from reelrank.operators.cleaning import fill_missing_by_type, get_non_numeric_columns
from reelrank.operators.interactions import median_duration
from reelrank.operators.packing import Packing
from reelrank.operators.skew import (
    as_lookup,
    repartition_if_small,
    is_broadcast,
    star_join,
)

TIME_FEATURES = ("hour_of_day", "day_of_week")
VIEW_FEATURES = (*TIME_FEATURES, "video_duration")

# Keys, targets and log columns. Side table columns with these names are never used as features.
RESERVED_NAMES = (
    "log_name",
    "row_id",
    "profile_row",
    "user_id",
    "video_id",
    "time",
    "view_time",
    "watch_ratio",
    "watch_ratio_original",
    "watch_ratio_clipped",
    "liked",
    "als_score",
    "cold",
    *VIEW_FEATURES,
)

# A side feature is categorical if its name contains one of these substrings or it is non-numeric.
CATEGORICAL_NAME_MARKERS = (
    "_range",
    "degree",
    "onehot_feat",
    "category_name",
    "author_id",
)


def side_features(table: DataFrame) -> list[str]:
    """Return the columns of a user or video feature table that can be used as model inputs."""
    return [name for name in table.columns if name not in RESERVED_NAMES]


def get_categorical_side_features(table: DataFrame) -> list[str]:
    """Return the names of the categorical side features."""
    non_numeric_cols = get_non_numeric_columns(table)
    return [
        name
        for name in side_features(table)
        if name in non_numeric_cols
        or any(marker in name for marker in CATEGORICAL_NAME_MARKERS)
    ]


def get_feature_names(users: DataFrame, videos: DataFrame) -> list[str]:
    """Return all feature names of a joined row, sorted in code point order."""
    user_cols = side_features(users)
    video_cols = side_features(videos)
    if duplicates := sorted(set(user_cols) & set(video_cols)):
        raise ValueError(
            f"User and video features share the names: {', '.join(duplicates)}."
        )
    return sorted([*VIEW_FEATURES, *user_cols, *video_cols])


def join_profile_rows(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rows of the feature join without the features: one per matching ``profile_row``."""
    profiles = users.select("user_id", F.col("row_id").alias("profile_row"))
    return star_join(interactions, ("user_id", profiles)).fillna(
        {"profile_row": MISSING_ID}
    )


def fill_duration(interactions: DataFrame, duration: float | None) -> DataFrame:
    """Replace null video durations with ``duration``."""
    return interactions.withColumn(
        "video_duration", F.coalesce("video_duration", F.lit(duration))
    )


def impute_duration(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Fill null durations with the median over the joined rows, counting duplicate profiles."""
    return fill_duration(
        interactions, median_duration(join_profile_rows(interactions, users))
    )


def fill_missing_features(table: DataFrame) -> DataFrame:
    """Fill missing values in the side features of a feature table."""
    return fill_missing_by_type(table, side_features(table))


def join_side_features(
    interactions: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Add ``profile_row`` and one column per side feature, and fill missing values.

    An unmatched user or video gets 0 in every numeric feature, even where 0 is also a valid code.
    """
    side_cols = [
        name for name in get_feature_names(users, videos) if name not in VIEW_FEATURES
    ]
    packing = _build_user_packing(users, videos)
    video_cols = map(quoted, side_features(videos))
    joined = _parallel_star_join(
        interactions,
        (
            "user_id",
            as_lookup(users, "user_id", "row_id AS profile_row", *packing.carried),
        ),
        ("video_id", as_lookup(videos, "video_id", *video_cols)),
    )
    joined = joined.selectExpr(
        *map(quoted, joined.columns[: joined.columns.index("profile_row") + 1]),
        *(
            f"{packing.restored[name]} AS {quoted(name)}"
            for name in side_features(users)
        ),
        *map(quoted, side_features(videos)),
    )
    return fill_missing_by_type(joined, side_cols).fillna({"profile_row": MISSING_ID})


def join_feature_arrays(
    interactions: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    gaps: Mapping[str, float],
    user_extras: Sequence[DataFrame] = (),
    video_extras: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add ``profile_row`` and the ``features`` array. Features in all three tables must be numeric.

    An unmatched user or video gets the fill values in ``gaps``, defaulting to 0. Extra tables are
    joined in the same shuffles.
    """
    feature_groups = {
        "view_part": sorted(VIEW_FEATURES),
        "user_part": sorted(side_features(users)),
        "video_part": sorted(side_features(videos)),
    }
    packing = _build_user_packing(users, videos)

    def build_array_sql(group: str) -> str:
        values = (
            packing.restored.get(name, quoted(name)) for name in feature_groups[group]
        )
        return f"array({', '.join(f'double({value})' for value in values)})"

    user_key_exprs = ("user_id", "row_id AS profile_row", "true AS _listed")
    user_lookup = as_lookup(users, *user_key_exprs, *packing.carried)
    video_lookup = as_lookup(
        videos, "video_id", f"{build_array_sql('video_part')} AS video_part"
    )
    joined = _parallel_star_join(
        interactions,
        *(("user_id", table) for table in (user_lookup, *map(as_lookup, user_extras))),
        *(
            ("video_id", table)
            for table in (video_lookup, *map(as_lookup, video_extras))
        ),
    )
    # ``forall`` keeps the unpacking out of whole-stage codegen, where it is too large to compile.
    user_matched = F.forall(F.array("_listed"), lambda matched: matched)
    user_array = F.when(user_matched, F.expr(build_array_sql("user_part")))
    joined = joined.withColumn("user_part", user_array).drop(*user_lookup.columns[2:])
    filled_arrays = {
        group: F.coalesce(
            group,
            array_literal(
                [gaps.get(name, 0) for name in feature_groups[group]], "double"
            ),
        )
        for group in ("user_part", "video_part")
    }
    return (
        joined.withColumn("view_part", F.expr(build_array_sql("view_part")))
        .withColumns(
            filled_arrays
            | {"profile_row": F.coalesce("profile_row", F.lit(MISSING_ID))}
        )
        .withColumn(
            "features",
            _merge_feature_arrays(feature_groups, get_feature_names(users, videos)),
        )
        .drop(*feature_groups)
    )


def _parallel_star_join(
    interactions: DataFrame, *dimensions: tuple[str, DataFrame]
) -> DataFrame:
    """Run a star join on all cores, repartitioning small inputs only if every join is broadcast."""
    if all(is_broadcast(table) for _, table in dimensions):
        interactions = repartition_if_small(interactions, "row_id")
    return star_join(interactions, *dimensions)


def _build_user_packing(users: DataFrame, videos: DataFrame) -> Packing:
    """Bit-pack user features to shrink the video join's shuffle, unless that join is broadcast."""
    user_cols = side_features(users)
    return (
        Packing.plain(user_cols)
        if is_broadcast(videos)
        else Packing.learn(users, user_cols)
    )


def _merge_feature_arrays(
    feature_groups: Mapping[str, Sequence[str]], feature_names: Sequence[str]
) -> Column:
    """Merge array columns, each sorted by feature name, into one array in ``feature_names`` order."""
    group_by_feature = {
        name: group for group, names in feature_groups.items() for name in names
    }
    runs = (
        (group, list(run))
        for group, run in groupby(feature_names, group_by_feature.get)
    )
    slices = (
        f"slice({group}, {feature_groups[group].index(run[0]) + 1}, {len(run)})"
        for group, run in runs
    )
    return F.expr(f"concat({', '.join(slices)})")
