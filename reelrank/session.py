"""Helpers for Spark session setup, shared work folders, lineage truncation and concurrent jobs."""

import atexit
import gc
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    LISTING_PARALLELISM_KEY: "32",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The defaults only tune performance; the jobs run in any session."""
    builder = SparkSession.builder.appName("reelrank").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the number of shuffle partitions, e.g. while starting a stream."""
    config_key = "spark.sql.shuffle.partitions"
    with _settings_lock:
        previous_count = spark.conf.get(config_key)
        spark.conf.set(config_key, count)
        try:
            yield
        finally:
            spark.conf.set(config_key, previous_count)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism to avoid one task per path, unless it is already configured.

    The limit is not reset, because a stream lists its input folder for every micro-batch.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY, SESSION_DEFAULTS[LISTING_PARALLELISM_KEY]
        )


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if needed.

    On a cluster, ``spark.checkpoint.dir`` must be set. A local session without that setting
    falls back to a temporary folder, which is deleted on process exit.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _settings_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                configured_folder or create_local_temp_folder(sc.master)
            )
    return configured_folder or sc.getCheckpointDir()


def create_local_temp_folder(master: str) -> str:
    """Create a temporary folder that is deleted on exit. Raise if the master is not local."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="reelrank-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{ensure_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a work folder for temporary tables and delete it when the context exits."""
    folder = new_work_folder(spark, purpose)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, defaulting to a new work folder."""
    return output.rstrip("/") if output else new_work_folder(spark, "output")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder so its rows, partitions and order are stable."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_table(
    rows: DataFrame, folder: str, name: str, compact: bool = False
) -> DataFrame:
    """Write the DataFrame as the Parquet table ``name`` in ``folder`` and read it back.

    ``compact`` uses zstd, trading write time for smaller files on large, long-lived tables.
    """
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path, compression="zstd" if compact else None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialise the DataFrame as a work table so that join planning uses its actual size."""
    return write_table(rows, new_work_folder(rows.sparkSession, "work"), name)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger shuffle file cleanup for completed jobs whose plans are no longer referenced.

    Spark only deletes these files after a driver GC, which rarely runs on an idle driver.
    A plan stays reachable while its listener events are queued, and until Py4J reports the objects
    released by Python, which it does once a second. Both queues are therefore drained before the
    JVM GC. A trivial job runs first, because Spark's threads may still reference the latest job.
    """
    spark.range(0, 1, numPartitions=1).collect()
    with suppress(Py4JJavaError):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
    gc.collect()
    finalizer_queue = getattr(
        spark.sparkContext._gateway._gateway_client, "finalizer_deque", []
    )
    with suppress(IndexError):
        while True:
            client, target_id = finalizer_queue.pop()
            client.garbage_collect_object(target_id, enqueue=False)
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame for reuse across writes. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently to improve core utilisation."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
