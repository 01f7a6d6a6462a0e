"""Streaming ingestion of CSV view logs from a landing folder."""

from pyspark.sql import SparkSession

from reelrank.plans.ingest import FeedTable
from reelrank.sources.deliveries import stream_landed
from reelrank.sources.feeds import VIEWS
from reelrank.streaming.job import StreamJob, build_batch_writer


def build_view_ingest_job(
    spark: SparkSession, landing_folder: str, folder: str, files_per_batch: int = 10_000
) -> StreamJob:
    """Build a job that appends records from incoming files to a table partitioned by ``view_day``.

    Loads are idempotent: the table's file ledger skips redelivered files and replayed batches.
    """
    table = FeedTable(spark, VIEWS, folder, by_day=True)
    files_df = stream_landed(spark, landing_folder, files_per_batch)
    writer = build_batch_writer(
        files_df, table.store, lambda batch_df, _: table.load(batch_df)
    )
    return StreamJob(writer, table.records)
