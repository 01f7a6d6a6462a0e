"""Parquet tables written as numbered batches with atomic commits.

A batch writes ``<folder>/<table>/batch=<n>`` for each of its tables, then the manifest
``_commits/<n>``, which lists the live batches. Files from an interrupted attempt are not listed
and are overwritten on retry. Each folder supports only one writer at a time.

Commit cost scales with batch size: changes are appended and merged on read. Compaction is
size-tiered, so large old batches are rarely rewritten.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.session import create_small_dataframe, run_concurrently
from reelrank.sources import files

# Once a table has MAX_LIVE_BATCHES batches, the newest are compacted into one. An older batch is
# included if it is at most COMPACTION_SIZE_RATIO times their combined size.
MAX_LIVE_BATCHES = 16
COMPACTION_SIZE_RATIO = 2

DataFrameTransform = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    """Compact an append-only table by keeping every row and dropping the ``batch`` column."""
    return rows.drop("batch")


class BatchStore:
    """A set of append-only tables that share a folder and are committed atomically."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._partition_by = dict(partition_by or {})

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if the store has not been created."""
        return self._latest_commit()["batch"]

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Commit empty tables as batch 0, unless the store already exists."""
        if self.last_batch() < 0:
            entries = {
                name: _build_table_entry(schema, []) for name, schema in schemas.items()
            }
            self._record({"batch": 0, "tables": entries}, after=-1)

    def commit(
        self,
        batch: int,
        tables: Mapping[str, DataFrame],
        compactions: Mapping[str, DataFrameTransform] | None = None,
    ) -> None:
        """Append each DataFrame to its table in a single atomic commit.

        A table's optional compaction function runs when the table has too many batches. It takes
        the rows of the newest batches, with a ``batch`` column, and returns their replacement.
        """
        latest_commit = self._latest_commit()
        if batch <= latest_commit["batch"]:
            raise ValueError(f"Batch {batch} of {self.folder} is already committed.")

        entries, writes = latest_commit["tables"], []
        for name, df in tables.items():
            live_batches = entries[name]["batches"] if name in entries else []
            if name in (compactions or {}) and len(live_batches) >= MAX_LIVE_BATCHES:
                live_batches, to_compact = self._split_by_size(name, live_batches)
                stored_df = self._read(name, entries[name] | {"batches": to_compact})
                df = compactions[name](
                    df.withColumn("batch", F.lit(batch)).unionByName(stored_df)
                )
            entries[name] = _build_table_entry(df.schema, [*live_batches, batch])
            writes.append(partial(self._write, batch, name, df))
        run_concurrently(self.spark, *writes)
        self._record({"batch": batch, "tables": entries}, after=latest_commit["batch"])

    def batches(self, name: str) -> list[int]:
        """Return the IDs of a table's live batches."""
        return self._table(name)["batches"]

    def read(self, name: str, with_batch: bool = False) -> DataFrame:
        """Read a table's committed rows, optionally including the ``batch`` column."""
        df = self._read(name, self._table(name))
        return df if with_batch else df.drop("batch")

    def superseded(self, name: str) -> list[str]:
        """List superseded batch folders, which can be deleted once in-flight reads finish."""
        live = self.batches(name)
        batch_ids = (int(entry.removeprefix("batch=")) for entry in self._list(name))
        return [
            self._path(name, n)
            for n in sorted(batch_ids)
            if n < max(live) and n not in live
        ]

    def _path(self, name: str, batch: int) -> str:
        return f"{self.folder}/{name}/batch={batch}"

    def _list(self, name: str) -> list[str]:
        return files.list_names(self.spark, f"{self.folder}/{name}")

    def _split_by_size(
        self, name: str, batches: list[int]
    ) -> tuple[list[int], list[int]]:
        sizes = [
            files.get_total_bytes(self.spark, self._path(name, batch))
            for batch in batches
        ]
        start = len(batches) - 1
        while start and sizes[start - 1] <= COMPACTION_SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        return batches[:start], batches[start:]

    def _read(self, name: str, entry: Mapping[str, Any]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"]).add("batch", "long")
        if paths := [self._path(name, batch) for batch in entry["batches"]]:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.folder}/{name}"
            )
            return reader.parquet(*paths).select(*schema.names)
        return create_small_dataframe(self.spark, [], schema.toDDL())

    def _write(self, batch: int, name: str, rows: DataFrame) -> None:
        column = self._partition_by.get(name)
        writer = (
            rows.hint("rebalance", column).write.partitionBy(column)
            if column
            else rows.write
        )
        path = self._path(name, batch)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )

    def _table(self, name: str) -> dict[str, Any]:
        tables = self._latest_commit()["tables"]
        if name not in tables:
            raise LookupError(f"No table {name} has been committed in {self.folder}.")
        return tables[name]

    def _record(self, commit: Mapping[str, Any], after: int) -> None:
        """Write the ``latest`` pointer, then the commit manifest.

        The pointer lists both the new and the previous commit, so it stays valid after a crash.
        """
        files.write_json(
            self.spark, f"{self.folder}/_commits/latest", [commit["batch"], after]
        )
        files.write_json(
            self.spark, f"{self.folder}/_commits/{commit['batch']}", commit
        )

    def _latest_commit(self) -> dict[str, Any]:
        batch_ids = files.read_json(self.spark, f"{self.folder}/_commits/latest")
        if batch_ids is None:
            batch_ids = sorted(
                map(int, filter(str.isdigit, self._list("_commits"))), reverse=True
            )
        for batch_id in batch_ids:
            if commit := files.read_json(
                self.spark, f"{self.folder}/_commits/{batch_id}"
            ):
                return commit
        return {"batch": -1, "tables": {}}


def _build_table_entry(schema: StructType, batches: Sequence[int]) -> dict[str, Any]:
    return {"schema": schema.jsonValue(), "batches": list(batches)}


class KeyedTable:
    """A merge-on-read table whose upserts do not look up existing rows.

    ``combine`` merges the rows of any consecutive batches, given with a ``batch`` column. For
    example, it may sum them, keep the top-ranked rows, or keep the latest version of each key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, combine: DataFrameTransform
    ) -> None:
        self.store = BatchStore(spark, folder)
        self._combine = combine

    def create(self, schema: StructType) -> None:
        """Create an empty table, unless it already exists."""
        self.store.create({"rows": schema})

    def read(self) -> DataFrame:
        """Return the current rows for every key."""
        df = self.store.read("rows", with_batch=True)
        return (
            self._combine(df) if len(self.store.batches("rows")) > 1 else keep_all(df)
        )

    def upsert(self, batch: int, rows: DataFrame, **side_tables: DataFrame) -> None:
        """Atomically upsert ``rows``, which must already be combined, and append to side tables."""
        compactions = dict.fromkeys(side_tables, keep_all) | {"rows": self._combine}
        self.store.commit(batch, {"rows": rows, **side_tables}, compactions)


def make_keep_latest_combiner(key: Sequence[str]) -> DataFrameTransform:
    """Return a combiner that keeps only the rows from each key's latest batch."""

    def keep_latest(df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("batch")))
        return (
            df.withColumn("age", batch_rank)
            .filter(F.col("age") == 1)
            .drop("age", "batch")
        )

    return keep_latest
