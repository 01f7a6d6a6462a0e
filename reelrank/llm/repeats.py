"""Remove passages that occur more than once in a corpus, using Aho-Corasick automata.

A word is removed if it falls in a window of ``width`` words that also occurs elsewhere, in the
same document or another. All occurrences are removed, and windows are matched against the original
input.

1. *Generate candidates.* Each window has an anchor: its n-gram with the smallest hash (a
   minimizer). Identical windows have the same anchor, and adjacent windows usually share one, so
   counting about one anchor per dozen words filters out nearly all unique text. The remaining text
   is extracted as candidate spans.
2. *Verify.* Candidate spans are deduplicated across documents. Their windows are counted by
   128-bit digest, and the repeated ones are covered by phrases of ``width`` words.
3. *Match.* Documents are hash-partitioned into shards. Each shard compiles the phrases from its
   own candidate spans into automata and scans all of its documents with them.

Counts are partially aggregated before each shuffle, and a passage is sent once to each shard that
needs it, so frequent passages do not cause skew. Words are runs of non-whitespace characters,
compared without normalization. A null text has no words. Every row is returned, including rows
with a null id, and duplicate rows count as repeats of each other. If a row has enough duplicates
to overflow a shard (a hot key), only one copy takes part in the search, and all copies have their
windows removed without being shuffled into shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.arrays import (
    build_binary_array,
    build_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    iter_row_chunks,
    run_start_mask,
)
from reelrank.llm.tables import (
    select_keyed_texts,
    get_shuffle_partitions,
    materialize_table,
)
from reelrank.llm.words import WordBatch, ngram_hashes

WINDOW_WORDS = 35
ANCHOR_FRACTION = 0.3

# Target text size per shard, and limit on the total phrase length per automaton.
SHARD_BYTES = 4 << 20
MAX_AUTOMATON_BYTES = 2 << 20

# Per-row overhead added to the text size when sizing shards.
ROW_OVERHEAD_BYTES = 32

OUTPUT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, "
    "text string"
)


class WindowSignatures(NamedTuple):
    """Runs of ``count`` windows starting at ``first``, each with a (``high``, ``low``) signature.

    Identical windows have the same signature.
    """

    high: np.ndarray
    low: np.ndarray
    first: np.ndarray
    count: np.ndarray


def remove_repeated_passages(
    documents: DataFrame,
    width: int = WINDOW_WORDS,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove repeated passages from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and the remaining ``text``
    for each row. Spans are zero-based word offsets with exclusive ends. The remaining words are
    joined by single spaces.
    """
    keyed = select_keyed_texts(documents)
    total_bytes, hot_keys = _estimate_size_and_hot_keys(keyed, shard_bytes)
    shards = max(
        math.ceil(total_bytes / shard_bytes),
        4 * get_shuffle_partitions(documents.sparkSession),
    )

    def remove_all_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_chunks(batches):
            words = WordBatch(rows["text"])
            columns = _remove_windows(words, words.windows(width), width)
            yield pa.record_batch({"doc_id": rows["doc_id"]} | columns)

    search_input = keyed.withColumn("returned", F.lit(True))
    if hot_keys.isEmpty():
        cleaned = _search(search_input, shards, width, automaton_bytes)
    else:
        hot_rows = keyed.join(hot_keys, "key", "semi")
        representatives = hot_rows.dropDuplicates(["key"]).withColumn(
            "returned", F.lit(False)
        )
        search_input = search_input.join(hot_keys, "key", "anti").unionByName(
            representatives
        )
        cleaned_hot_rows = hot_rows.select("key.doc_id", "text").mapInArrow(
            remove_all_windows, OUTPUT_SCHEMA
        )
        cleaned = _search(search_input, shards, width, automaton_bytes).unionByName(
            cleaned_hot_rows
        )
    return cleaned.withColumn("text", F.rtrim("text"))


def _estimate_size_and_hot_keys(
    keyed: DataFrame, shard_bytes: int
) -> tuple[int, DataFrame]:
    """Return the estimated total bytes and each ``key`` whose duplicates would overflow a shard."""
    size_bytes = F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES).alias("bytes")
    key_sizes = materialize_table(
        keyed.groupBy("key").agg(F.count("*").alias("copies"), size_bytes), "weights"
    )
    hot_keys = key_sizes.filter(
        (F.col("copies") > 1) & (F.col("bytes") > shard_bytes)
    ).select("key")
    return key_sizes.agg(F.sum("bytes")).first()[0] or 0, materialize_table(
        hot_keys, "masses"
    )


def _search(
    keyed: DataFrame, shards: int, width: int, automaton_bytes: int
) -> DataFrame:
    """Find repeated passages across all rows and remove them from the rows flagged ``returned``."""
    sharded = keyed.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    candidates = materialize_table(_find_candidate_spans(sharded, width), "stretches")
    candidate_shards = candidates.select("key", "shard").distinct()
    phrases = candidate_shards.join(
        _find_repeated_phrases(candidates, width), "key"
    ).drop("key")

    def clean_shard(shard: pa.Table, shard_phrases: pa.Table) -> pa.Table:
        distinct_phrases = dict.fromkeys(
            chain.from_iterable(shard_phrases["phrases"].to_pylist())
        )
        words = WordBatch(shard["text"].combine_chunks())
        match_starts = _find_occurrences(
            words, distinct_phrases, width, automaton_bytes
        )
        cleaned = pa.table(
            {"doc_id": shard["doc_id"]} | _remove_windows(words, match_starts, width)
        )
        return cleaned.filter(shard["returned"])

    by_shard = sharded.select("shard", "key.doc_id", "text", "returned").groupBy(
        "shard"
    )
    return by_shard.cogroup(phrases.groupBy("shard")).applyInArrow(
        clean_shard, OUTPUT_SCHEMA
    )


def _find_candidate_spans(sharded: DataFrame, width: int) -> DataFrame:
    """Return ``shard``, ``text`` and ``key`` per maximal run of windows with repeated anchors."""
    unique_runs = _find_unique_runs(
        sharded.withColumn("copies", F.lit(1)), _anchor_signatures, width
    )
    spans = _extract_phrases(
        sharded.join(unique_runs, "key", "left"), "shard", _runs_to_word_spans, width
    )
    key = F.struct(
        *(F.xxhash64(F.lit(salt), "text").alias(salt) for salt in ("left", "right"))
    )
    return spans.select("shard", F.explode("phrases").alias("text")).withColumn(
        "key", key
    )


def _find_repeated_phrases(candidates: DataFrame, width: int) -> DataFrame:
    """Return each distinct candidate's ``key`` and the ``phrases`` covering its repeated windows."""
    distinct_spans = candidates.groupBy("key", "text").agg(F.count("*").alias("copies"))
    distinct_spans = materialize_table(distinct_spans, "distinct-stretches")
    unique_runs = _find_unique_runs(
        distinct_spans.hint("rebalance"), _window_signatures, width
    )
    phrases = _extract_phrases(
        distinct_spans.join(unique_runs, "key", "left"), "key", _covering_windows, width
    )
    return materialize_table(phrases.filter(F.size("phrases") > 0), "phrases")


def _anchor_signatures(words: WordBatch, width: int) -> WindowSignatures:
    """Return one signature per run of windows sharing an anchor position (leftmost on ties)."""
    anchor_words = max(1, int(ANCHOR_FRACTION * width))
    anchor_hashes = ngram_hashes(words.hashes(), anchor_words).view(np.int64)
    sliding_min = anchor_hashes >> 32 << 32 | np.arange(len(anchor_hashes))
    covered = 1
    while (step := min(covered, width - anchor_words + 1 - covered)) > 0:
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        covered = covered + step

    windows = words.windows(width)
    positions = sliding_min[windows] & 0xFFFFFFFF
    run_starts = np.flatnonzero(run_start_mask(positions))
    counts = np.diff(run_starts, append=len(windows))
    return WindowSignatures(
        anchor_hashes[positions[run_starts]],
        np.zeros_like(run_starts),
        windows[run_starts],
        counts,
    )


def _window_signatures(words: WordBatch, width: int) -> WindowSignatures:
    """Return one signature per window: the 128-bit digest of its bytes."""
    starts = words.windows(width)
    digests = b"".join(map(xxhash.xxh3_128_digest, words.spans(starts, starts + width)))
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return WindowSignatures(high, low, starts, np.ones_like(starts))


def _find_unique_runs(
    texts: DataFrame,
    signature_fn: Callable[[WordBatch, int], WindowSignatures],
    width: int,
) -> DataFrame:
    """Collect into ``lone``, per ``key``, the window runs whose signature occurs exactly once.

    Occurrences are weighted by ``copies``. The aggregation keeps a single location per signature,
    so the locations of frequent signatures are never collected.
    """
    key_fields = texts.schema["key"].dataType.names

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_chunks(batches):
            words = WordBatch(rows["text"])
            signatures = signature_fn(words, width)
            row_indices = np.searchsorted(words.bounds, signatures.first, "right") - 1
            packed_runs = (
                signatures.first - words.bounds[row_indices]
            ) << 32 | signatures.count
            copies = rows["copies"].to_numpy().astype(np.int64)[row_indices]
            columns = {
                "high": signatures.high,
                "low": signatures.low,
                "copies": copies,
                "run": packed_runs,
            }
            keys = {
                name: rows["key"].field(name).take(row_indices) for name in key_fields
            }
            yield pa.record_batch(columns | keys)

    location_cols = ["run", *key_fields]
    schema = ", ".join(
        f"`{name}` long" for name in ["high", "low", "copies", *location_cols]
    )
    return (
        texts.select("key", "text", "copies")
        .mapInArrow(compute_signatures, schema)
        .groupBy("high", "low")
        .agg(
            F.sum("copies").alias("copies"),
            *(F.min(name).alias(name) for name in location_cols),
        )
        .filter(F.col("copies") == 1)
        .groupBy(F.struct(*key_fields).alias("key"))
        .agg(F.collect_list("run").alias("lone"))
    )


def _find_flag_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true flags, splitting runs at ``bounds``."""
    continues = np.zeros(len(flags) + 1, dtype=bool)
    continues[1:-1] = flags[:-1] & flags[1:]
    continues[bounds] = False
    return (
        np.flatnonzero(flags & ~continues[:-1]),
        np.flatnonzero(flags & ~continues[1:]) + 1,
    )


def _runs_to_word_spans(
    start: np.ndarray, end: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each run of windows to the span of words it covers."""
    return start, end - 1 + width


def _covering_windows(
    start: np.ndarray, end: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of windows that covers all words of each run."""
    counts = (end - 2 - start) // width + 2
    window_starts = np.repeat(start, counts) + width * concat_ranges(
        np.zeros_like(counts), counts
    )
    window_starts = np.minimum(window_starts, np.repeat(end - 1, counts))
    return window_starts, window_starts + width


def _extract_phrases(
    texts: DataFrame, label: str, span_fn: Callable, width: int
) -> DataFrame:
    """Return each row's ``label`` column and the ``phrases`` from its non-unique windows.

    Windows listed in ``lone`` are skipped, and ``span_fn`` maps the remaining runs to word spans.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_chunks(batches):
            words = WordBatch(rows["text"])
            unique_runs = rows["lone"].flatten().to_numpy()
            unique_starts = np.repeat(words.bounds[:-1], list_lengths(rows["lone"])) + (
                unique_runs >> 32
            )
            remaining = np.zeros(len(words), dtype=bool)
            remaining[words.windows(width)] = True
            remaining[concat_ranges(unique_starts, unique_runs & 0xFFFFFFFF)] = False
            start, end = span_fn(*_find_flag_runs(remaining, words.bounds), width)
            phrases = build_list_array(
                words.phrases(start, end), np.searchsorted(start, words.bounds)
            )
            yield pa.record_batch({label: rows[label], "phrases": phrases})

    schema = texts.select(label).schema.toDDL() + ", phrases array<string>"
    return texts.select(label, "text", "lone").mapInArrow(extract, schema)


def _build_automata(
    phrases: Iterable[str], limit: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata over UTF-8 bytes, one at a time.

    Phrases are padded with spaces so that they match only on word boundaries.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    size = 0
    for phrase in phrases:
        pattern = f" {phrase} ".encode().decode("latin-1")
        automaton.add_word(pattern)
        size += len(pattern)
        if size >= limit:
            automaton.make_automaton()
            yield automaton
            automaton.clear()
            size = 0
    if size:
        automaton.make_automaton()
        yield automaton


def _find_occurrences(
    words: WordBatch, phrases: Iterable[str], width: int, limit: int
) -> np.ndarray:
    """Return the starting word index of each phrase match that does not cross a text boundary."""
    haystack = " " + words.data.decode("latin-1")
    matches = chain.from_iterable(
        automaton.iter(haystack) for automaton in _build_automata(phrases, limit)
    )
    end = np.searchsorted(
        words.starts, np.fromiter(map(itemgetter(0), matches), np.int64)
    )
    start = end - width
    return start[end <= words.bounds[np.searchsorted(words.bounds, start, "right")]]


def _remove_windows(
    words: WordBatch, window_starts: np.ndarray, width: int
) -> dict[str, pa.Array | np.ndarray]:
    edge_counts = [
        np.bincount(edge, minlength=len(words) + 1)
        for edge in (window_starts, window_starts + width)
    ]
    removed = np.cumsum(edge_counts[0] - edge_counts[1])[:-1] > 0

    start, end = _find_flag_runs(removed, words.bounds)
    text_start = words.bounds[np.searchsorted(words.bounds, start, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start], ["start", "end"]
    )

    sizes = np.diff(words.starts)
    remaining_bytes = np.frombuffer(words.data, np.uint8)[np.repeat(~removed, sizes)]
    return {
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(removed)[words.bounds]),
        "spans": build_list_array(spans, np.searchsorted(start, words.bounds)),
        "text": build_binary_array(
            remaining_bytes, lengths_to_offsets(sizes * ~removed)[words.bounds]
        ).view(pa.string()),
    }
