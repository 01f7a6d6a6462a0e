"""Cleaning steps that prepare side tables for use as features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from reelrank.columns import MISSING_ID, MISSING_TEXT
from reelrank.functions.values import (
    prevent_inlining,
    parse_id_column,
    named,
    parse_numeric_column,
    quoted,
)


def drop_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Parse the key column as an id and drop rows where it is null or invalid."""
    return df.withColumn(key, prevent_inlining(parse_id_column(df, key))).filter(
        F.col(key).isNotNull()
    )


def fill_invalid_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Parse the key columns as ids, replacing null or invalid values with -1."""
    return df.withColumns(
        {key: F.coalesce(parse_id_column(df, key), F.lit(MISSING_ID)) for key in keys}
    )


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], default: int = 0
) -> DataFrame:
    """Replace missing or unparsable numbers with ``default``. Integer columns keep their type."""
    non_integer_cols = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, IntegralType)
    ]
    parsed_df = df.withColumns(
        {name: parse_numeric_column(df, name) for name in non_integer_cols}
    )
    return parsed_df.fillna(default, list(map(quoted, columns))) if columns else df


def ensure_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each missing column with its default value."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: defaults[name] for name in defaults if name not in existing_cols}
    )


def deduplicate_keep_first(
    df: DataFrame, key: str, order_by: str = "row_id"
) -> DataFrame:
    """Keep the first row per key. Map-side partial aggregation prevents skew from hot keys."""
    value_cols = [name for name in df.columns if name != key]
    return df.groupBy(key).agg(
        *(F.min_by(named(name), order_by).alias(name) for name in value_cols)
    )


def default_fill_value(data_type: DataType) -> int | float | str:
    """Return the fill value for a missing side feature: 0 if numeric, else a placeholder string."""
    if isinstance(data_type, NumericType):
        return 0 if isinstance(data_type, IntegralType) else 0.0
    return MISSING_TEXT


def get_non_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-numeric columns, which are all treated as string features."""
    return [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]


def fill_missing_by_type(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in the given columns, casting the non-numeric ones to string."""
    string_casts = {
        name: named(name).cast("string")
        for name in get_non_numeric_columns(df)
        if name in columns
    }
    fill_values = {
        quoted(name): default_fill_value(df.schema[name].dataType) for name in columns
    }
    return df.withColumns(string_casts).fillna(fill_values) if fill_values else df
