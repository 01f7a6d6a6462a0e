"""Label encoding of categorical columns using codebooks.

A codebook has one row per ``column_name`` and ``label``, with a zero-based ``code`` within each
column. Codebooks are DataFrames, so there is no limit on a column's cardinality.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from reelrank.columns import MISSING_LABEL
from reelrank.functions.values import array_literal, named, quoted
from reelrank.operators.numbering import add_row_number
from reelrank.operators.skew import star_join
from reelrank.session import create_small_dataframe, stored

CODEBOOK_SCHEMA = "column_name string, label string, code int, row_count long"

UNSEEN_CODE = -1

# Maximum number of labels to inline per column. Also bounds what is collected to the driver.
MAX_INLINE_LABELS = 1024


def label_book(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Build a codebook with label counts and codes in code point order; null becomes ``nan``."""
    if not names:
        return create_small_dataframe(rows.sparkSession, [], CODEBOOK_SCHEMA)
    counts = (
        _cast_to_labels(rows, names)
        .unpivot([], list(names), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("row_count"))
    )
    return add_row_number(counts, ["label"], "code", within="column_name").select(
        "column_name", "label", F.col("code").cast("int"), "row_count"
    )


def label_encode(
    rows: DataFrame, names: Sequence[str], spread_by: str = "row_id"
) -> DataFrame:
    """Label-encode the given columns using a codebook built from the same data."""
    return LabelEncoder(label_book(rows, names)).apply(
        _cast_to_labels(rows, names), names, spread_by
    )


class LabelEncoder:
    """Applies a codebook, using an array literal for low-cardinality columns and a join otherwise."""

    def __init__(
        self, codebook: DataFrame, max_inline: int = MAX_INLINE_LABELS
    ) -> None:
        self._book = codebook
        self._max_inline = max_inline
        self._first_labels = defaultdict(list)
        first_labels_df = codebook.filter(F.col("code") <= max_inline).select(
            "code", "column_name", "label"
        )
        for _, name, label in sorted(first_labels_df.collect()):
            self._first_labels[name].append(label)
        if any(map(self._needs_join, self._first_labels)):
            self._book = stored(codebook, "code_book")

    def apply(
        self, rows: DataFrame, names: Sequence[str], spread_by: str = "row_id"
    ) -> DataFrame:
        """Replace the given columns with their codes; labels not in the codebook get -1."""
        codes, join_keys, lookups = {}, {}, {}
        for i, name in enumerate(names):
            if self._needs_join(name):
                key, code = f"_label_{i}", f"_code_{i}"
                column_codebook = self._book.filter(F.col("column_name") == name)
                lookups[key] = column_codebook.selectExpr(
                    f"label AS {key}", f"code AS {code}"
                )
                join_keys[key] = named(name).cast("string")
                codes[name] = F.coalesce(code, F.lit(UNSEEN_CODE))
            else:
                data_type = rows.schema[name].dataType
                codes[name] = (
                    label_position(self._first_labels[name], name, data_type) - 1
                )

        code_type = self._book.schema["code"].dataType
        joined = star_join(
            rows.withColumns(join_keys), *lookups.items(), spread_by=spread_by
        )
        encoded = joined.withColumns(
            {name: code.cast(code_type) for name, code in codes.items()}
        )
        return encoded.selectExpr(*map(quoted, rows.columns))

    def _needs_join(self, name: str) -> bool:
        return len(self._first_labels[name]) > self._max_inline


def label_position(labels: Sequence[str], col_name: str, data_type: DataType) -> Column:
    """Return the 1-based position of a column's value in the string ``labels``, or 0 if absent."""
    return F.array_position(
        array_literal(labels, "string").cast(ArrayType(data_type)), named(col_name)
    )


def _cast_to_labels(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    return rows.withColumns(
        {
            name: F.coalesce(named(name).cast("string"), F.lit(MISSING_LABEL))
            for name in names
        }
    )
