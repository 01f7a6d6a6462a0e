"""Helpers for writing a stream to a stored table with exactly-once semantics across restarts."""

import math
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.operators.skew import repartition_if_small, has_low_parallelism
from reelrank.session import new_work_folder, shuffle_partitions, write_table
from reelrank.sources import files
from reelrank.sources.batch_store import BatchStore

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function to ``read`` its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def build_batch_writer(
    stream_df: DataFrame,
    store: BatchStore,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer for ``write_batch``, checkpointed in the store's folder."""
    checkpoint = f"{store.folder}/_stream"
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )


def build_exactly_once_writer(
    stream_df: DataFrame, store: BatchStore, commit: Callable[[int, DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that commits micro-batch n as store batch n + 1, unless already committed.

    Batch 0 is reserved for the table's initial rows. The writer uses update mode, so aggregations
    emit only changed rows.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 > store.last_batch():
            commit(batch_id + 1, batch_df)
        else:
            # A replayed batch must still be computed, or its streaming state would not be saved.
            batch_df.write.format("noop").mode("append").save()

    return build_batch_writer(stream_df, store, write_batch).outputMode("update")


def replay_as_stream(
    df: DataFrame, folder: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write a DataFrame to a folder and stream it back in about ``num_batches`` micro-batches."""
    write_table(
        repartition_if_small(df, "row_id", at_least=num_batches), folder, "arrivals"
    )
    num_data_files = files.count_files(df.sparkSession, f"{folder}/arrivals") - 1
    files_per_batch = max(math.ceil(num_data_files / num_batches), 1)
    reader = df.sparkSession.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{folder}/arrivals"
    )


def backfill(df: DataFrame, make_job: Callable[..., StreamJob]) -> DataFrame:
    """Replay a DataFrame through a new job in a work folder and return the job's output table.

    A streaming query commits every state partition in every micro-batch and never coalesces small
    ones. Small inputs therefore use one partition per core, regardless of the session's shuffle
    partition count.
    """
    spark = df.sparkSession
    work_folder = new_work_folder(spark, "stream")
    num_cores = spark.sparkContext.defaultParallelism
    job = make_job(replay_as_stream(df, work_folder), folder=f"{work_folder}/table")
    with (
        shuffle_partitions(spark, num_cores)
        if has_low_parallelism(df)
        else nullcontext()
    ):
        query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return job.read()
