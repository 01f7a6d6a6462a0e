"""Downcast numeric columns to the smallest types that fit their values."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.values import named, nan_to_null

FLOAT_MAX = 3.4028234663852886e38

# Candidate target types and their ranges for each source type, smallest first.
DOWNCAST_TYPES = {
    "bigint": (
        ("tinyint", -(2**7), 2**7 - 1),
        ("smallint", -(2**15), 2**15 - 1),
        ("int", -(2**31), 2**31 - 1),
    ),
    "double": (("float", -FLOAT_MAX, FLOAT_MAX),),
}


class DowncastChoice(NamedTuple):
    """The target type chosen for a column, with the observed min and max it is based on."""

    column_name: str
    source_type: str
    narrowed_type: str
    min_value: float | None
    max_value: float | None


def choose_downcast_types(
    df: DataFrame, keep: Collection[str] = ()
) -> list[DowncastChoice]:
    """Choose, in one pass, the smallest type whose range strictly contains each column's values."""
    wide_cols = [
        (name, dtype)
        for name, dtype in df.drop(*keep).dtypes
        if dtype in DOWNCAST_TYPES
    ]
    if not wide_cols:
        return []
    values = [
        nan_to_null(named(name)) if dtype == "double" else named(name)
        for name, dtype in wide_cols
    ]
    bounds = df.agg(*(F.array(F.min(value), F.max(value)) for value in values)).first()

    choices = []
    for (name, dtype), (low, high) in zip(wide_cols, bounds, strict=True):
        if low is None:
            choices.append(DowncastChoice(name, dtype, dtype, None, None))
            continue
        valid_types = (
            target
            for target, type_min, type_max in DOWNCAST_TYPES[dtype]
            if type_min < low <= high < type_max
        )
        choices.append(
            DowncastChoice(
                name, dtype, next(valid_types, dtype), float(low), float(high)
            )
        )
    return choices


def downcast_columns(df: DataFrame, choices: Sequence[DowncastChoice]) -> DataFrame:
    """Cast the columns to their chosen types."""
    target_types = {choice.column_name: choice.narrowed_type for choice in choices}
    return df.withColumns(
        {name: named(name).cast(dtype) for name, dtype in target_types.items()}
    )
