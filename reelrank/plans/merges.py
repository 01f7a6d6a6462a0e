"""Per-video tables initialised from a source table and updated incrementally from delivered files.

Each merge writes its changes and the merged file ids in a single commit. This makes merges
idempotent: an interrupted run can be retried, and a redelivered file is a no-op.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.columns import CATEGORY_NAME_COLUMNS, DAILY_COUNT_COLUMNS
from reelrank.functions.engagement import safe_divide
from reelrank.operators.cleaning import ensure_columns
from reelrank.operators.dimensions import clean_daily_stats, get_first_video_categories
from reelrank.plans.ingest import unknown_files
from reelrank.sources import feeds
from reelrank.sources.batch_store import KeyedTable


class DeliveryMerge(ABC):
    """A persisted table keyed by ``video_id`` and updated incrementally from one feed."""

    feed: ClassVar[feeds.Feed]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, self._combine)

    def start(self, source: DataFrame) -> None:
        """Run the initial load from a source table, unless a batch is already committed."""
        if self.table.store.last_batch() < 0:
            self.table.upsert(0, self._combined(self._starting_parts(source)))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert records from the unprocessed files in ``deliveries`` (``file_id``, ``body``)."""
        new_files = unknown_files(deliveries, self.table.store)
        if not new_files.isEmpty():
            changes = self._combined(self._changed_parts(self.feed.records(new_files)))
            batch_id = self.table.store.last_batch() + 1
            self.table.upsert(
                batch_id, changes, files=new_files.select("file_id").distinct()
            )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current table with all committed merges applied."""

    @abstractmethod
    def _starting_parts(self, source: DataFrame) -> DataFrame:
        """Convert source rows to the stored schema."""

    @abstractmethod
    def _changed_parts(self, records: DataFrame) -> DataFrame:
        """Convert delivered records to the stored schema."""

    @abstractmethod
    def _combine(self, partial_aggs: DataFrame) -> DataFrame:
        """Reduce partial aggregates, each tagged with its ``batch`` id, to one row per key."""

    def _combined(self, partial_aggs: DataFrame) -> DataFrame:
        return self._combine(partial_aggs.withColumn("batch", F.lit(0)))


def _merge_action(total: str, delivered: str) -> Column:
    return (
        F.when(F.col(delivered) == 0, "unchanged")
        .when(F.col(delivered) == F.col(total), "inserted")
        .otherwise("updated")
        .alias("merge_action")
    )


def _source_position(file_id: Column, record_no: Column) -> Column:
    """Build a sortable source position. Initial-load rows have a null file id, so they sort first."""
    position = F.struct(
        file_id.cast("long").alias("file_id"), record_no.cast("long").alias("number")
    )
    return position.alias("origin")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


class PopularityMerge(DeliveryMerge):
    """View counts and exact distinct viewer counts, derived from counts stored per video and user."""

    feed = feeds.VIEWS

    def read(self) -> DataFrame:
        total_views, added_views = _sum_columns("video_agg_views", "added_views")
        unique_viewers = F.count("*").alias("video_agg_unique_users")
        video_stats = (
            self.table.read()
            .groupBy("video_id")
            .agg(total_views, unique_viewers, added_views)
        )
        return video_stats.select("*", _merge_action("video_agg_views", "added_views"))

    def _starting_parts(self, source: DataFrame) -> DataFrame:
        return source.selectExpr(
            "video_id", "user_id", "1 AS video_agg_views", "0 AS added_views"
        )

    def _changed_parts(self, records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "video_id", "user_id", "1 AS video_agg_views", "1 AS added_views"
        )

    def _combine(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("video_id", "user_id").agg(
            *_sum_columns("video_agg_views", "added_views")
        )


class DailyMerge(DeliveryMerge):
    """First author and mean daily counters, with means stored as additive sums and counts."""

    feed = feeds.DAILY

    def read(self) -> DataFrame:
        means = (
            safe_divide(F.col(f"{name}_sum"), F.col(f"{name}_days")).alias(
                f"avg_daily_{name}"
            )
            for name in DAILY_COUNT_COLUMNS
        )
        action = _merge_action("daily_rows", "delivered_rows")
        return self.table.read().select(
            "video_id", "author_id", "daily_rows", *means, action
        )

    def _starting_parts(self, source: DataFrame) -> DataFrame:
        daily_stats = ensure_columns(
            clean_daily_stats(source), dict.fromkeys(DAILY_COUNT_COLUMNS, F.lit(None))
        )
        return self._parts(
            daily_stats, _source_position(F.lit(None), F.col("row_id")), delivered=0
        )

    def _changed_parts(self, records: DataFrame) -> DataFrame:
        source_position = _source_position(F.col("file_id"), F.col("record_no"))
        return self._parts(records, source_position, delivered=1)

    def _parts(
        self, daily_stats: DataFrame, source_position: Column, delivered: int
    ) -> DataFrame:
        return daily_stats.select(
            "video_id",
            "author_id",
            source_position,
            F.lit(1).alias("daily_rows"),
            F.lit(delivered).alias("delivered_rows"),
            *(F.expr(f"double({name}) AS {name}_sum") for name in DAILY_COUNT_COLUMNS),
            *(
                F.expr(f"int({name} IS NOT NULL) AS {name}_days")
                for name in DAILY_COUNT_COLUMNS
            ),
        )

    def _combine(self, partial_aggs: DataFrame) -> DataFrame:
        additive_cols = partial_aggs.drop(
            "video_id", "author_id", "origin", "batch"
        ).columns
        return partial_aggs.groupBy("video_id").agg(
            F.min_by("author_id", "origin").alias("author_id"),
            F.min("origin").alias("origin"),
            *_sum_columns(*additive_cols),
        )


class CategoryMerge(DeliveryMerge):
    """Category names from each video's first row. Later rows are counted but never overwrite them."""

    feed = feeds.CAPTIONS

    def read(self) -> DataFrame:
        source_file_id = F.col("origin.file_id")
        ignored_count = F.col("delivered_records") - source_file_id.isNotNull().cast(
            "long"
        )
        return self.table.read().select(
            "video_id",
            *CATEGORY_NAME_COLUMNS,
            source_file_id.alias("source_file_id"),
            ignored_count.alias("ignored_records"),
        )

    def _starting_parts(self, source: DataFrame) -> DataFrame:
        source_position = _source_position(F.lit(None), F.lit(0))
        return self._parts(
            get_first_video_categories(source), source_position, delivered=0
        )

    def _changed_parts(self, records: DataFrame) -> DataFrame:
        source_position = _source_position(F.col("file_id"), F.col("record_no"))
        return self._parts(records, source_position, delivered=1)

    def _parts(
        self, df: DataFrame, source_position: Column, delivered: int
    ) -> DataFrame:
        delivered_count = F.lit(delivered).cast("long").alias("delivered_records")
        return df.select(
            "video_id", *CATEGORY_NAME_COLUMNS, source_position, delivered_count
        )

    def _combine(self, partial_aggs: DataFrame) -> DataFrame:
        arrival_order = F.struct("batch", "origin")
        first_values = (
            F.min_by(name, arrival_order).alias(name)
            for name in (*CATEGORY_NAME_COLUMNS, "origin")
        )
        return partial_aggs.groupBy("video_id").agg(
            *first_values, *_sum_columns("delivered_records")
        )
