"""Queries that audit, ingest and merge delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import tfidf
from reelrank.plans.ingest import FeedTable
from reelrank.plans.merges import (
    CategoryMerge,
    DailyMerge,
    DeliveryMerge,
    PopularityMerge,
)
from reelrank.session import resolve_output_folder, write_table
from reelrank.sources import feeds
from reelrank.sources.data_folder import DataFolder
from reelrank.sources.deliveries import feed_deliveries, land_files


def audit_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every delivered file against its feed's required columns and keys."""
    return feeds.audit_files(DataFolder(spark, folder).csv_deliveries)


def infer_user_file_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the columns and types of the user feed's open schema from all delivered user files."""
    deliveries = feed_deliveries(
        DataFolder(spark, folder).csv_deliveries, feeds.USERS.name
    )
    return feeds.infer_columns(deliveries, feeds.USERS)


def ingest_view_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the view files into a typed table, quarantining invalid files and records."""
    return _ingest_feed(DataFolder(spark, folder), feeds.VIEWS, output)


def ingest_caption_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the caption files into a typed table, preserving multi-line Unicode text."""
    return _ingest_feed(DataFolder(spark, folder), feeds.CAPTIONS, output)


def ingest_user_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the user files into an entity-attribute-value table to preserve unknown columns."""
    return _ingest_feed(DataFolder(spark, folder), feeds.USERS, output)


def ingest_daily_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the daily counter files into a typed table, allowing missing columns."""
    return _ingest_feed(DataFolder(spark, folder), feeds.DAILY, output)


def merge_view_deliveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered views into the popularity table, keeping distinct viewer counts exact."""
    data = DataFolder(spark, folder)
    return _merge_feed(data, PopularityMerge, data.train_views, output)


def merge_daily_deliveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered daily counters into the table of video authors and daily means."""
    data = DataFolder(spark, folder)
    return _merge_feed(data, DailyMerge, data.video_daily, output)


def merge_caption_deliveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert delivered videos into the category table, keeping the first row for each video."""
    data = DataFolder(spark, folder)
    return _merge_feed(data, CategoryMerge, data.video_captions, output)


def text_features_for_new_captions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Vectorise delivered captions with the stored vocabulary for compatibility with trained models."""
    data = DataFolder(spark, folder)
    vocabulary = tfidf.build_vocabulary(
        tfidf.tokenize_captions(data.video_captions), data.stop_words
    )
    idf = tfidf.collect_idf_weights(
        write_table(vocabulary, resolve_output_folder(spark, output), "vocabulary")
    )

    deliveries = feed_deliveries(data.csv_deliveries, feeds.CAPTIONS.name)
    captions = feeds.with_row_id(feeds.CAPTIONS.records(deliveries).filter("id_valid"))
    vectors = tfidf.compute_video_text_vectors(tfidf.tokenize_captions(captions), idf)
    return vectors.select(
        "video_id", "documents", F.array(*tfidf.get_tfidf_columns()).alias("tfidf")
    )


def _ingest_feed(data: DataFolder, feed: feeds.Feed, output: str | None) -> DataFrame:
    output_folder = resolve_output_folder(data.spark, output)
    land_files(
        feed_deliveries(data.csv_deliveries, feed.name), f"{output_folder}/landing"
    )
    table = FeedTable(data.spark, feed, f"{output_folder}/table")
    table.load_folder(f"{output_folder}/landing")
    return table.records()


def _merge_feed(
    data: DataFolder, kind: type[DeliveryMerge], source: DataFrame, output: str | None
) -> DataFrame:
    table = kind(data.spark, resolve_output_folder(data.spark, output))
    table.start(source)
    table.merge(feed_deliveries(data.csv_deliveries, kind.feed.name))
    return table.read()
