"""Shared helpers for reading documents, building row keys and materializing intermediate results.

A document is a row with an integer ``doc_id`` and a ``text``. Operators read only these two
columns, so other columns may have any name. Both are nullable, and duplicate rows are allowed.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import new_work_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a document join key that also works when ids are null or not unique.

    The fields are nullable to match the schema of a materialized key. Otherwise, joining the two
    would add a cast and reshuffle rows that are already partitioned by the key.
    """
    key_struct = F.struct("doc_id", F.xxhash64(text_or_empty()))
    return key_struct.cast("struct<doc_id: long, text_hash: long>").alias("key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the row ``key`` and ``text``, replacing null texts with empty strings."""
    return documents.select(row_key(), text_or_empty().alias("text"))


def pack_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the row ``key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(row_key(), F.struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the id string modulo ``num_folds`` is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return documents.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Enable cleanup of a write's shuffle files as soon as it finishes, as they are not reused."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss."""
    spark = df.sparkSession
    path = new_work_folder(spark, name)
    with shuffles_dropped(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
