"""Strict parsers for numbers, ids and timestamps that arrive as strings.

Spark's casts are too permissive (``1d``, ``NaN``, a bare date), so each parser validates the
format first. Unparseable values become null, with or without ANSI mode.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
PLAIN_DECIMAL_PATTERN = r"\A *[+-]?[0-9]++(?:\.[0-9]*+)? *\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

# CSV field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Column types from narrowest to widest; each holds every value of the ones before it.
INFERRED_TYPES = ("bigint", "double", "string")


def quoted(name: str) -> str:
    """Quote a data-derived column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return a column reference for a name that needs quoting."""
    return F.col(quoted(name))


def prevent_inlining(expr: Column) -> Column:
    """Stop downstream filters from each inlining and re-evaluating an expensive expression."""
    return F.explode(F.array(expr))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array, sent to Spark as a single JSON literal regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def nan_to_null(value: Column) -> Column:
    """Replace NaN, which Spark sorts above every number, with null."""
    return F.nanvl(value, F.lit(None))


def non_finite_to_null(value: Column) -> Column:
    """Replace NaN and infinities with null; ``x - x`` is NaN for these and zero otherwise."""
    return nan_to_null(value + (value - value))


def as_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, fraction, exponent and surrounding spaces."""
    return non_finite_to_null(
        F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    )


def as_id(text: Column) -> Column:
    """Parse a number as a 64-bit id, truncating any fraction without losing integer precision."""
    magnitude = F.abs(as_number(text))
    return (
        F.when(
            text.rlike(PLAIN_DECIMAL_PATTERN),
            F.substring_index(text, ".", 1).try_cast("long"),
        )
        .when(magnitude < 1, F.lit(0))
        .when(magnitude < 1e19, text.try_cast("decimal(38,18)").try_cast("long"))
    )


def as_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with up to six fractional digits as ``timestamp_ntz``."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def missing_tokens_to_null(text: Column) -> Column:
    """Replace CSV missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_numeric_column(df: DataFrame, name: str) -> Column:
    """Convert a column to finite doubles, parsing it only if it is not already numeric."""
    if isinstance(df.schema[name].dataType, NumericType):
        return non_finite_to_null(named(name).cast("double"))
    return as_number(named(name).cast("string"))


def parse_id_column(df: DataFrame, name: str) -> Column:
    """Convert a column to 64-bit ids, parsing it only if it is not already an integer type."""
    if isinstance(df.schema[name].dataType, IntegralType):
        return named(name).cast("long")
    return as_id(named(name).cast("string"))


def infer_column_type(text: Column) -> Column:
    """Aggregate to the narrowest type that fits all non-null values, or ``double`` if none."""
    type_index = (
        F.when(text.rlike(INTEGER_PATTERN) & text.try_cast("long").isNotNull(), 0)
        .when(as_number(text).isNotNull(), 1)
        .when(text.isNotNull(), 2)
    )
    return F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), F.max(type_index)), F.lit("double")
    )
