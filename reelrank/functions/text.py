"""Unicode-aware normalization and tokenization of captions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \w and \s match ASCII only, so both character classes are defined explicitly.
WORD_CHARACTERS = r"\p{L}\p{N}_"
WHITESPACE_CHARACTERS = r"\p{Z}\t-\r\x1c-\x1f\x85"


def concat_text_fields(*fields: Column) -> Column:
    """Concatenate the fields with single spaces, treating nulls as empty strings."""
    return F.concat_ws(" ", *(F.coalesce(field, F.lit("")) for field in fields))


def normalize_text(text: Column) -> Column:
    """Lowercase, then keep only word characters and whitespace: ``a,b`` becomes ``ab``."""
    return F.regexp_replace(
        F.lower(text), f"[^{WORD_CHARACTERS}{WHITESPACE_CHARACTERS}]+", ""
    )


def words(clean_text: Column) -> Column:
    """Extract words of two or more characters, preserving order and duplicates."""
    return F.regexp_extract_all(clean_text, F.lit(f"[{WORD_CHARACTERS}]{{2,}}+"), 0)
