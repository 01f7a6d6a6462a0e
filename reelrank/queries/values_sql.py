"""DuckDB SQL expressions for parsing numbers, IDs and timestamps from strings."""

from collections.abc import Iterable


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def entity_id(expr: str) -> str:
    """Return SQL that parses a string as a 64-bit ID, or null if invalid."""
    integer_part = f"try_cast(split_part(trim({expr}), '.', 1) AS BIGINT)"
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+\.?[0-9]* *') THEN {integer_part}
        ELSE try_cast(trunc({parse_double_sql(expr)}) AS BIGINT) END"""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a timestamp without time zone, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN try_cast({expr} AS TIMESTAMP) END"


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", str(name)) for name in names)
