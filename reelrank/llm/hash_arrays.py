"""Sums keyed by 64-bit hash, aggregated in Spark and stored as memory-mapped sorted arrays.

Keys are sharded by the leading bits of their hash, so shards stay balanced regardless of key skew.
Each task pre-aggregates its rows and shuffles one compressed block to each shard. A shard stores
the next 48 bits of each hash in sorted order: 16 as a directory index and 32 in a suffix array.
Few rows of sums are distinct, so they are dictionary-encoded and each hash stores only a row index.
This takes five to six bytes per key, with about one false positive per hundred million lookups.
"""

import io
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    run_start_mask,
    iter_text_chunks,
)
from reelrank.llm.tables import shuffles_dropped
from reelrank.session import new_work_folder

DIRECTORY_BITS = 16
SUFFIX_BITS = 32

# Partial sums are shuffled as float32. Rounding recovers small totals exactly; large totals keep
# seven significant digits.
ROUNDING_DECIMALS = 3

# Bytes of text that a task pre-aggregates before emitting blocks, or looks up in one batch.
BLOCK_TEXT_BYTES = 3 << 20

# Maps a batch of texts to its hashes and one array of addends per sum column.
AddendsFn = Callable[[pa.Array], tuple[np.ndarray, list[np.ndarray]]]


class Shard(NamedTuple):
    """The arrays of one shard, stored consecutively in a single file in NumPy's ``.npy`` format."""

    rows: np.ndarray
    directory: np.ndarray
    suffixes: np.ndarray
    row_numbers: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each 48-bit key's row by binary search within its bucket, or zeros if missing."""
        bucket = (keys >> np.uint64(SUFFIX_BITS)).view(np.int64)
        suffix = keys.astype(np.uint32)
        pos = self.directory[bucket]
        last = self.directory[bucket + 1] - 1
        non_empty = pos <= last
        for power in reversed(range(int((last - pos).max()).bit_length())):
            next_pos = np.minimum(pos + (1 << power), last)
            pos += (next_pos - pos) * (self.suffixes[next_pos] <= suffix)
        pos = np.minimum(pos, last)
        found = non_empty & (self.suffixes[pos] == suffix)
        return self.rows.take(self.row_numbers[pos] * found, axis=0)


@dataclass(frozen=True)
class ShardedHashTable:
    """Metadata for a stored table: the paths of its non-empty shards and its number of sum columns."""

    files: dict[int, str]
    shard_bits: int
    width: int


class MappedHashTable:
    """A worker's memory-mapped view of a table. All workers on a machine share its pages."""

    def __init__(self, table: ShardedHashTable):
        self.table, self._mapped = table, {}

    def shard(self, shard_id: int) -> Shard:
        """Return a shard, memory-mapping it on first access."""
        if shard_id not in self._mapped:
            path = self.table.files[shard_id]
            self._mapped[shard_id] = _mmap_shard(
                path if os.path.isabs(path) else SparkFiles.get(path)
            )
        return self._mapped[shard_id]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sums with shape ``(width, len(hashes))``, using zeros for missing hashes."""
        shard_ids, keys = _split_hashes(hashes, self.table.shard_bits)
        order = np.argsort(shard_ids, kind="stable")
        keys = keys[order]
        sums = np.zeros((len(hashes), self.table.width))
        for shard_id, shard_slice in _iter_shard_slices(shard_ids[order]):
            if shard_id in self.table.files:
                sums[shard_slice] = self.shard(shard_id).look_up(keys[shard_slice])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return sums.take(inverse_order, axis=0).T


def sum_by_hash(
    texts: DataFrame, addends_fn: AddendsFn, width: int, shard_bits: int
) -> ShardedHashTable:
    """Sum the addends of all ``text`` values by hash and store them, rounded to ``ROUNDING_DECIMALS``."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(
            (batch["text"] for batch in batches), BLOCK_TEXT_BYTES
        ):
            yield _build_shard_blocks(*addends_fn(batch), shard_bits)

    def merge_blocks(blocks: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": blocks["shard"][:1], "file": [_serialize_shard(blocks, width)]}
        )

    spark = texts.sparkSession
    output_dir = new_work_folder(spark, "hash-arrays")
    shards = (
        texts.select("text")
        .mapInArrow(
            pre_aggregate, "shard long, gaps binary, row_numbers binary, rows binary"
        )
        .groupBy("shard")
        .applyInArrow(merge_blocks, "shard long, file binary")
    )
    # The text writer preserves raw bytes, works on any file system and is safe under task retries.
    shards_as_text = shards.select("shard", F.col("file").cast("string"))
    with shuffles_dropped(spark):
        shards_as_text.write.partitionBy("shard").text(output_dir, compression="none")
    return ShardedHashTable(_resolve_shard_files(spark, output_dir), shard_bits, width)


def count_distinct_sums(spark: SparkSession, table: ShardedHashTable) -> DataFrame:
    """Return each shard's distinct ``sums`` rows and the number of ``hashes`` mapped to each."""

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in table.files.keys() & batch["id"].to_pylist():
                shard = MappedHashTable(table).shard(shard_id)
                sums = build_list_array(
                    shard.rows.ravel(), np.arange(len(shard.rows) + 1) * table.width
                )
                yield pa.record_batch(
                    {"sums": sums, "hashes": np.bincount(shard.row_numbers)}
                )

    return spark.range(1 << table.shard_bits).mapInArrow(
        count_hashes, "sums array<double>, hashes long"
    )


def _resolve_shard_files(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Return the file path for each shard ID.

    Files on a mounted file system are memory-mapped in place. Any others are distributed to each
    executor's local disk with ``addFile``.
    """
    uris = [urlparse(name) for name in spark.read.text(table_dir).inputFiles()]
    paths = [unquote(uri.path) for uri in uris]
    if any(uri.scheme != "file" for uri in uris):
        spark.sparkContext.addFile(table_dir, recursive=True)
        paths = ["/".join(path.split("/")[-3:]) for path in paths]
    return {int(re.findall(r"shard=(\d+)", path)[-1]): path for path in paths}


def _split_hashes(hashes: np.ndarray, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    shard_ids = (hashes >> np.uint64(64 - shard_bits)).astype(
        np.min_scalar_type(1 << shard_bits)
    )
    return shard_ids, hashes << np.uint64(shard_bits) >> np.uint64(
        64 - DIRECTORY_BITS - SUFFIX_BITS
    )


def _iter_shard_slices(shard_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    offsets = [*np.flatnonzero(run_start_mask(shard_ids)).tolist(), len(shard_ids)]
    return (
        (int(shard_ids[start]), slice(start, end)) for start, end in pairwise(offsets)
    )


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows, returning the distinct rows in first-seen order and each row's index."""
    row_type = pa.binary(rows.itemsize * rows.shape[1])
    encoded = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows)]
    ).dictionary_encode()
    num_values = len(encoded.dictionary) * rows.shape[1]
    distinct = np.frombuffer(encoded.dictionary.buffers()[1], rows.dtype, num_values)
    return distinct.reshape(-1, rows.shape[1]), encoded.indices.to_numpy()


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress an array, so that unused high bytes take almost no space."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress_array(compressed: pa.Scalar, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed.as_buffer()), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)


def _build_shard_blocks(
    hashes: np.ndarray, columns: list[np.ndarray], shard_bits: int
) -> pa.RecordBatch:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    sums = np.stack(
        [np.bincount(inverse, column) for column in columns], 1, dtype=np.float32
    )
    shard_ids, keys = _split_hashes(unique_hashes, shard_bits)
    blocks = []
    for shard_id, shard_slice in _iter_shard_slices(shard_ids):
        rows, row_numbers = _factorize_rows(sums[shard_slice])
        deltas = np.diff(keys[shard_slice], prepend=np.uint64(0))
        arrays = {"gaps": deltas, "row_numbers": row_numbers, "rows": rows}
        blocks.append(
            {"shard": shard_id}
            | {name: _compress_array(array) for name, array in arrays.items()}
        )
    return pa.RecordBatch.from_pylist(blocks)


def _serialize_shard(blocks: pa.Table, width: int) -> bytes:
    block_keys = [
        np.cumsum(_decompress_array(deltas, np.uint64)) for deltas in blocks["gaps"]
    ]
    offsets = lengths_to_offsets([len(keys) for keys in block_keys])
    keys, inverse = np.unique(np.concatenate(block_keys), return_inverse=True)

    # Row 0 is reserved as the all-zero default for missing keys.
    sums = np.zeros((len(keys) + 1, width))
    for block_idx, (start, end) in enumerate(pairwise(offsets)):
        rows = _decompress_array(blocks["rows"][block_idx], np.float32).reshape(
            -1, width
        )
        sums[inverse[start:end] + 1] += rows[
            _decompress_array(blocks["row_numbers"][block_idx], np.int32)
        ]
    rows, row_numbers = _factorize_rows(sums.round(ROUNDING_DECIMALS, out=sums))

    buckets = (keys >> np.uint64(SUFFIX_BITS)).view(np.int64)
    directory = lengths_to_offsets(np.bincount(buckets, minlength=1 << DIRECTORY_BITS))
    row_numbers = row_numbers[1:].astype(np.min_scalar_type(len(rows)))
    buffer = io.BytesIO()
    for array in Shard(rows, directory, keys.astype(np.uint32), row_numbers):
        np.lib.format.write_array(buffer, array, version=(1, 0))
    return buffer.getvalue()


def _mmap_shard(path: str) -> Shard:
    mapped, arrays = np.memmap(path, mode="r"), []
    with open(path, "rb") as file:
        for _ in Shard._fields:
            np.lib.format.read_magic(file)
            shape, _, dtype = np.lib.format.read_array_header_1_0(file)
            arrays.append(np.ndarray(shape, dtype, mapped, file.tell()))
            file.seek(arrays[-1].nbytes, os.SEEK_CUR)
    return Shard(*arrays)
