"""Byte-level BPE encoding and decoding using a supplied rank file.

Each text is split into pre-tokens, which are resolved in two tiers. A minimal perfect hash
resolves those already in the vocabulary. The rest are merged in O(n log n) using a heap over a
linked list of their bytes, taking the lowest-ranked adjacent pair first and the leftmost on ties.

Encoding and decoding each take one pass with no shuffle. A null text encodes to no tokens, and a
null id list decodes to empty bytes. All rows are preserved, including duplicates and rows with a
null id. Special-token strings are treated as ordinary text, and malformed UTF-8 is replaced with
U+FFFD. Decoding an out-of-vocabulary id raises an error.
"""

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    build_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from reelrank.llm.perfect_hash import PerfectHash
from reelrank.llm.pretokens import PreTokenizer
from reelrank.llm.tables import select_texts

# Per-worker merge cache limits: approximate entry count and maximum pre-token length.
MAX_CACHED_PRETOKENS = 600_000
MAX_CACHED_PRETOKEN_BYTES = 32

# Target bytes of text per batch. Each distinct pre-token is looked up once per batch.
BATCH_BYTES = 2 << 20


def load_bpe_ranks(filename: str, directory: str | None = None) -> dict[bytes, int]:
    """Load ``<base64 token> <rank>`` lines. The directory defaults to ``$TOKENIZER_DIR``."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def byte_pair_encode(
    pretoken: bytes, get_rank: Callable[[bytes], int | None]
) -> list[int]:
    """Encode one pre-token as token ids.

    Segments are identified by their start offset. Each heap entry is a candidate merge of a
    segment with the next, and is stale unless it equals that segment's ``latest_entry``. Rank and
    offset are packed into one integer to keep the heap small for very long pre-tokens.
    """
    size = len(pretoken)
    prev_start = list(range(-1, size + 1))
    next_start = prev_start[2:]
    latest_entry = [None] * size
    heap = []
    for start in range(size - 1):
        if (rank := get_rank(pretoken[start : start + 2])) is not None:
            latest_entry[start] = entry = rank * size + start
            heap.append(entry)
    heapify(heap)
    while heap:
        entry = heappop(heap)
        start = entry % size
        if latest_entry[start] != entry:
            continue
        middle = next_start[start]
        end = next_start[start] = next_start[middle]
        prev_start[end], latest_entry[start], latest_entry[middle] = start, None, None
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_start[end]])) is not None
        ):
            latest_entry[start] = entry = rank * size + start
            heappush(heap, entry)
        if start:
            left_start = prev_start[start]
            latest_entry[left_start] = None
            if (rank := get_rank(pretoken[left_start:end])) is not None:
                latest_entry[left_start] = entry = rank * size + left_start
                heappush(heap, entry)

    ids, start = [], 0
    while start < size:
        end = next_start[start]
        ids.append(get_rank(pretoken[start:end]))
        start = end
    return ids


class BatchCodec:
    """Encodes and decodes Arrow batches inside one worker."""

    def __init__(self, ranks: Mapping[bytes, int]):
        ids = np.fromiter(ranks.values(), np.int32)
        tokens = pa.array(ranks, pa.binary())
        self.whole_tokens = PerfectHash(tokens, ids)
        self.splitter = PreTokenizer()
        self.rank_of = ranks.get
        self.remembered = {}

        id_to_index = np.full(ids.max() + 1, -1)
        id_to_index[ids] = np.arange(len(ids))
        self.token_bytes = tokens.take(pa.array(id_to_index, mask=id_to_index < 0))

    def encode(self, batch: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pretokens, text_offsets = self.splitter.split(batch)
        pretokens = pretokens.dictionary_encode()
        ids, starts, lengths = self._look_up(pretokens.dictionary)

        codes = pretokens.indices.to_numpy()
        ordered_ids = ids[concat_ranges(starts[codes], lengths[codes])]
        return build_list_array(
            ordered_ids, lengths_to_offsets(lengths[codes])[text_offsets]
        )

    def _look_up(
        self, pretokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of ids, and each distinct pre-token's start and length within it."""
        vocab_ids = self.whole_tokens.get(pretokens, default=-1)
        misses = np.flatnonzero(vocab_ids < 0)
        merged = self._merge_all(
            pretokens.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        starts = np.arange(len(pretokens))
        lengths = np.ones(len(pretokens), dtype=np.int64)
        lengths[misses] = np.fromiter(map(len, merged), np.int64) // vocab_ids.itemsize
        starts[misses] = len(pretokens) + lengths_to_offsets(lengths[misses])[:-1]
        return (
            np.append(vocab_ids, np.frombuffer(b"".join(merged), np.int32)),
            starts,
            lengths,
        )

    def _merge_all(self, pretokens: list[bytes]) -> list[bytes]:
        """Return each pre-token's ids as packed int32 bytes, using the merge cache."""
        cache, get_rank = self.remembered, self.rank_of
        merged = list(map(cache.get, pretokens))
        if len(cache) > MAX_CACHED_PRETOKENS:
            cache.clear()
        for i in [i for i, ids in enumerate(merged) if ids is None]:
            pretoken = pretokens[i]
            merged[i] = array("i", byte_pair_encode(pretoken, get_rank)).tobytes()
            if len(pretoken) <= MAX_CACHED_PRETOKEN_BYTES:
                cache[pretoken] = merged[i]
        return merged

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self.token_bytes.take(id_lists.flatten())
        if tokens.null_count:
            raise IndexError("A token id is not in the vocabulary.")
        data, offsets = get_bytes_and_offsets(tokens)
        return build_binary_array(
            data, offsets[lengths_to_offsets(list_lengths(id_lists))]
        )


class Tokenizer:
    """BPE column functions backed by a broadcast vocabulary, whose size is fixed by its file."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        broadcast = spark.sparkContext.broadcast({"ranks": dict(ranks)})

        def get_codec() -> BatchCodec:
            """Return the codec, stored on the broadcast value so its cache outlives each task."""
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = BatchCodec(broadcast.value["ranks"])
            return broadcast.value["codec"]

        self._codec = get_codec

    def encode(self, text: Column) -> Column:
        """Encode a text column as token ids."""
        get_codec = self._codec

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(get_codec().encode, iter_text_chunks(batches, BATCH_BYTES))

        return encode(F.make_valid_utf8(text))

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes, which are valid UTF-8 if the ids came from encoding a text."""
        get_codec = self._codec

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(get_codec().decode, batches)

        return decode(token_ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each row, returning ``doc_id``, ``token_ids`` and ``decoded`` bytes."""
        get_codec = self._codec

        @F.arrow_udf("token_ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(get_codec().encode, iter_text_chunks(batches, BATCH_BYTES)):
                field_arrays = [ids, get_codec().decode(ids)]
                yield pa.StructArray.from_arrays(field_arrays, ["token_ids", "decoded"])

        result_col = round_trip(F.make_valid_utf8("text")).alias("coded")
        return (
            select_texts(docs).select("doc_id", result_col).select("doc_id", "coded.*")
        )
