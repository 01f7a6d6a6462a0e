"""A run's source tables, resolved by name to Parquet or CSV files in one folder."""

import logging
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.columns import (
    CATEGORY_NAME_COLUMNS,
    DAILY_COUNT_COLUMNS,
    LOG_COLUMNS,
    TEXT_COLUMNS,
)
from reelrank.functions.values import parse_id_column, parse_numeric_column
from reelrank.session import create_small_dataframe
from reelrank.sources import files
from reelrank.sources.csv_tables import read_csv_table, cast_to_inferred_types

logger = logging.getLogger(__name__)

LOG_TABLES = ("train_views", "test_views")
SIDE_TABLES = ("user_profiles", "video_captions", "video_daily", "stop_words")
TABLES = (*LOG_TABLES, *SIDE_TABLES, "csv_deliveries")


class SourceError(ValueError):
    """Raised when a required table or column is missing."""


class DataFolder:
    """Reads ``<folder>/<table>.parquet`` by column name, falling back to ``<folder>/<table>.csv``.

    ``paths`` overrides the location of individual tables; None marks a table as missing. The logs
    are required. A missing side table logs a warning and is read as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: Mapping[str, str | None] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._paths = dict(paths or {})
        if unknown := sorted(set(self._paths) - set(TABLES)):
            raise SourceError(
                f"Unknown tables {unknown}; the tables are {list(TABLES)}."
            )

    def without(self, *tables: str) -> "DataFolder":
        """Return a copy that treats the given tables as missing."""
        return DataFolder(self.spark, self.folder, self._paths | dict.fromkeys(tables))

    def locate(self, table: str) -> str | None:
        """Return the table's path, or None if it is missing."""
        default_paths = [
            f"{self.folder}/{table}.{extension}" for extension in ("parquet", "csv")
        ]
        candidates = [self._paths[table]] if table in self._paths else default_paths
        return next(
            (path for path in candidates if path and files.exists(self.spark, path)),
            None,
        )

    @cached_property
    def train_views(self) -> DataFrame:
        """The raw view log used for training."""
        return self._log("train_views")

    @cached_property
    def test_views(self) -> DataFrame:
        """The raw view log of candidates to rank and evaluate."""
        return self._log("test_views")

    @property
    def logs(self) -> dict[str, DataFrame]:
        """Both raw logs, keyed by ``train`` and ``test``."""
        return {"train": self.train_views, "test": self.test_views}

    @cached_property
    def user_profiles(self) -> DataFrame:
        """User profiles with all columns; types are inferred for CSV sources."""
        profiles_df = self._side("user_profiles", "row_id long, user_id long")
        if not _is_csv(self.locate("user_profiles")):
            return profiles_df
        attributes = [
            name for name in profiles_df.columns if name not in ("row_id", "user_id")
        ]
        return cast_to_inferred_types(profiles_df, attributes)

    @cached_property
    def video_captions(self) -> DataFrame:
        """Each video's three text fields and three category names."""
        columns = ("video_id", *TEXT_COLUMNS, *CATEGORY_NAME_COLUMNS)
        schema = ", ".join(["row_id long", *(f"{name} string" for name in columns)])
        return self._side(
            "video_captions", schema, ("row_id", *columns), multi_line=True
        )

    @cached_property
    def video_daily(self) -> DataFrame:
        """Daily video statistics; the author and counter columns are optional."""
        columns = ("row_id", "video_id", "author_id", *DAILY_COUNT_COLUMNS)
        return self._side("video_daily", "row_id long, video_id long", columns)

    @cached_property
    def stop_words(self) -> DataFrame:
        """Stop words for text features; Spark's English list is used if the table is missing."""
        if self.locate("stop_words"):
            return self._read("stop_words", ["word"], ["word"])
        defaults = StopWordsRemover.loadDefaultStopWords("english")
        return create_small_dataframe(
            self.spark, [(word,) for word in defaults], "word string"
        )

    @cached_property
    def csv_deliveries(self) -> DataFrame:
        """One row per CSV file delivery; a redelivered file appears as a duplicate row."""
        columns = ("file_id", "feed", "body")
        return self._read("csv_deliveries", columns, columns)

    def _log(self, table: str) -> DataFrame:
        return read_log(self.spark, self.require(table))

    def _side(
        self,
        table: str,
        schema: str,
        columns: Sequence[str] | None = None,
        multi_line: bool = False,
    ) -> DataFrame:
        if self.locate(table):
            return self._read(
                table, StructType.fromDDL(schema).names, columns, multi_line
            )
        logger.warning(
            "The optional table %s is absent; carrying on without it.", table
        )
        return create_small_dataframe(self.spark, [], schema)

    def _read(
        self,
        table: str,
        required_columns: Sequence[str],
        columns: Sequence[str] | None,
        multi_line: bool = False,
    ) -> DataFrame:
        path = self.require(table)
        df = _read_columns(self.spark, path, columns, multi_line)
        require_columns(df, required_columns, path)
        return df

    def require(self, table: str) -> str:
        """Return the path of a required table, raising ``SourceError`` if it is missing."""
        path = self.locate(table)
        if path is None:
            search_path = self._paths.get(table) or self.folder
            raise SourceError(
                f"The required table {table} was not found at {search_path}."
            )
        return path


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw view log, accepting ``time`` as an alias for ``view_time``.

    Ratios and timestamps are left unchanged. Every row must have parseable IDs; logs that cannot
    guarantee this should go through the ingest job, which quarantines invalid records.
    """
    log_df = _read_columns(spark, path, (*LOG_COLUMNS, "time"))
    if "view_time" not in log_df.columns:
        log_df = log_df.withColumnRenamed("time", "view_time")
    require_columns(log_df, LOG_COLUMNS, path)

    dtypes = dict(log_df.dtypes)
    casts = {
        key: F.coalesce(
            parse_id_column(log_df, key),
            F.raise_error(f"{path} has an unreadable {key}."),
        )
        for key in ("user_id", "video_id")
        if dtypes[key] != "bigint"
    }
    if dtypes["video_duration"] != "double":
        casts["video_duration"] = parse_numeric_column(log_df, "video_duration")
    return log_df.withColumns(casts).select(*LOG_COLUMNS)


def _is_csv(path: str | None) -> bool:
    return bool(path) and path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def _read_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None,
    multi_line: bool = False,
) -> DataFrame:
    if _is_csv(path):
        return read_csv_table(spark, path, columns, multi_line)
    df = spark.read.parquet(path)
    extra_columns = [
        name for name in df.columns if columns is not None and name not in columns
    ]
    return df.drop(*extra_columns)


def require_columns(df: DataFrame, required_columns: Sequence[str], path: str) -> None:
    """Raise ``SourceError`` if the table read from ``path`` is missing any required column."""
    if missing := [name for name in required_columns if name not in df.columns]:
        raise SourceError(f"{path} lacks the required columns: {', '.join(missing)}.")
