"""Reader for CSV source tables of any size whose files share the same header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.values import infer_column_type, named, missing_tokens_to_null
from reelrank.session import stored
from reelrank.sources.csv_splits import parse_csv_splits


def read_csv_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read ``columns`` (default: all) as strings, converting missing values to null.

    Requested columns that are not in the header are ignored. Unless ``row_id`` is read from the
    files, it is assigned from 1 in file name and line order. The CSV is parsed once and
    materialized as a work table. Line breaks in quoted fields require ``multi_line``, which costs
    an extra pass, or falls back to one task per file if the quoting is malformed.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', multiLine=multi_line
    )
    names = [name for name in raw_df.columns if columns is None or name in columns]
    fields = [missing_tokens_to_null(named(name)).alias(name) for name in names]
    indexed_df = parse_csv_splits(raw_df, path, names) if multi_line else None
    if "row_id" in names:
        df = (
            raw_df.select(*fields)
            if indexed_df is None
            else indexed_df.select(*map(named, names))
        )
        return stored(df.withColumn("row_id", F.col("row_id").cast("long")), "csv")

    if indexed_df is None:
        position_columns = (
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_place"),
        )
        indexed_df = stored(raw_df.select(*fields, *position_columns), "csv")
    return _assign_row_ids(indexed_df).select("row_id", *map(named, names))


def _assign_row_ids(df: DataFrame) -> DataFrame:
    """Assign ``row_id`` by offsetting in-split positions by the record count of earlier splits."""
    splits_df = df.groupBy("_file", "_block").agg(
        F.min("_place").alias("first_place"), F.count("*").alias("size")
    )
    window = Window.partitionBy(F.lit(0)).orderBy("_file", "_block")
    offset = F.sum("size").over(window) - F.col("size") + 1 - F.col("first_place")
    offsets_df = stored(
        splits_df.select("_file", "_block", offset.alias("_shift")), "splits"
    )
    return df.join(offsets_df, ["_file", "_block"]).withColumn(
        "row_id", F.expr("_place + _shift")
    )


def cast_to_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to the narrowest type that fits all its values."""
    if not columns:
        return df
    dtypes = df.agg(*(infer_column_type(named(name)) for name in columns)).first()
    return df.withColumns(
        {
            name: named(name).cast(dtype)
            for name, dtype in zip(columns, dtypes, strict=True)
        }
    )
