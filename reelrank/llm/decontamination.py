"""Benchmark decontamination using a set-similarity join with prefix filtering.

Each benchmark item, or each sliding window of its words, is a *probe*: a set of word shingles. A
document matches a probe if some span of the probe's length contains enough of those shingles. The
join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008):

1. A single scan finds the positions where documents may contain a benchmark shingle. It uses a
   size-capped Bloom filter, which has no false negatives; all later steps compare the actual words.
2. Shingles are sorted by ascending corpus frequency. A probe with n shingles and a minimum overlap
   of m shares one of its first n - m + 1 with every match, so only that prefix is joined.
3. Documents are split into overlapping tiles. A tile is pruned if it has too few shingles in total
   (length filter), or too few after the shared shingle in sort order (positional filter).
4. The remaining candidates are verified by computing exact containment in each probe-sized window.

The benchmark is never collected or broadcast, and document text is never shuffled. Words are runs
of digits, letters and non-ASCII characters, with A-Z lowercased. Null texts have no words, and
items without words match nothing. An item with a null ID still counts as contamination, but is not
listed. Duplicate items count once. Duplicate documents and those with a null ID each keep their row.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.arrays import build_list_array, iter_text_chunks
from reelrank.llm.tables import (
    pack_keyed_rows,
    select_keyed_texts,
    text_or_empty,
    materialize_table,
)
from reelrank.llm.words import (
    ALPHANUMERIC_PATTERN,
    WordBatch,
    lower_ascii,
    ngram_hashes,
    word_ngrams,
)

# The Bloom filter uses roughly this many bits per benchmark shingle, capped at 32 MB in total.
BLOOM_BITS_PER_SHINGLE = 256
MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document against a benchmark item.

    Each window of ``window_words`` words in an item is a probe. If the item is shorter, or
    ``window_words`` is None, the whole item is one probe. A document span matches if it contains at
    least the fraction ``containment`` of the probe's distinct shingles. With ``verbatim``, it must
    also have exactly the probe's words in order.
    """

    window_words: int | None = None
    shingle_words: int = 5
    containment: float = 0.8
    verbatim: bool = False


TEN_GRAM_EXACT_MATCH = MatchConfig(window_words=10, containment=1.0, verbatim=True)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per match.

    Columns: ``doc_id``, ``item_id``, ``start`` and ``end`` (word offsets), and ``containment``.
    """
    _, overlaps = _match_documents(documents, benchmark, config)
    return overlaps.select("key.doc_id", "item_id", "start", "end", "containment")


def compute_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return contamination statistics for each input row.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words covered by matches), and sorted ``item_ids``.
    """
    scanned, overlaps = _match_documents(documents, benchmark, config)
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.col("end") - F.greatest(
        "start", F.max("end").over(preceding_rows)
    )
    totals = (
        overlaps.withColumn("new_words", F.greatest(newly_covered, F.lit(0)))
        .groupBy("key")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    empty_item_ids = F.array().cast(totals.schema["item_ids"].dataType)
    return scanned.join(totals, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.array_sort(F.coalesce("item_ids", empty_item_ids)).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Drop documents that match any benchmark item and return the other rows unchanged."""
    _, overlaps = _match_documents(documents, benchmark, config)
    contaminated_keys = materialize_table(
        overlaps.select("key").distinct(), "contaminated"
    )
    return (
        pack_keyed_rows(documents)
        .join(contaminated_keys, "key", "anti")
        .select("row.*")
    )


def _match_documents(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the scan results (including each document's key and word count) and all matches."""
    item_probes = materialize_table(_build_item_probes(benchmark, config), "probes")
    probes = item_probes.drop("item_id").dropDuplicates(["probe"])
    max_probe_shingles, widths, shingle_count = item_probes.agg(
        F.max(F.size("shingles")), F.collect_set("width"), F.sum(F.size("shingles"))
    ).first()

    shingles = item_probes.select(F.explode("shingles").alias("shingle"))
    bloom_filter = _build_bloom_filter(shingles, shingle_count or 1)
    scanned = materialize_table(
        _scan(documents, bloom_filter, sorted(widths)), "shingle-hits"
    )

    hit_documents = scanned.filter(F.size("hits") > 0).dropDuplicates(["key"])
    hits = hit_documents.select("key", F.inline("hits"))
    tile_stride = max_probe_shingles or 1
    tile_index = F.floor(F.col("place") / tile_stride)
    tiled_hits = hits.withColumn(
        "tile", F.explode(F.array(tile_index - 1, tile_index))
    ).filter("tile >= 0")
    frequencies = hits.groupBy("shingle").agg(F.count("*").alias("frequency"))

    candidates = _generate_candidates(tiled_hits, probes, frequencies)
    matches = _verify_candidates(
        candidates, tiled_hits, probes, tile_stride, config.verbatim
    )
    return scanned, matches.join(
        item_probes.select("probe", "item_id").distinct(), "probe"
    )


def _build_item_probes(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's probes, with their ordered shingles and minimum distinct-shingle overlap."""
    words = F.regexp_extract_all(
        lower_ascii(text_or_empty()), F.lit(f"{ALPHANUMERIC_PATTERN}+"), 0
    )
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    if config.window_words:
        windows = word_ngrams(
            F.col("words"), F.least(F.size("words"), F.lit(config.window_words))
        )
        items = items.select("item_id", F.explode(windows).alias("window"))
        items = items.select("item_id", F.split("window", " ").alias("words"))

    width = F.least(F.size("words"), F.lit(config.shingle_words))
    threshold = F.lit(config.containment).cast("decimal(7, 6)")
    return items.select(
        "item_id",
        F.unhex(F.sha2(F.array_join("words", " "), 256)).alias("probe"),
        width.alias("width"),
        word_ngrams(F.col("words"), width).alias("shingles"),
        F.size(F.array_distinct("shingles")).alias("size"),
        F.greatest(F.ceil(threshold * F.col("size")), F.lit(1))
        .cast("int")
        .alias("needed"),
    )


def _bloom_bit_positions(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two Bloom filter bit positions for each hash. ``size`` must be a power of two."""
    mask = np.uint64(size - 1)
    return (hashes & mask).view(np.int64), (hashes >> np.uint64(32) & mask).view(
        np.int64
    )


def _build_bloom_filter(shingles: DataFrame, shingle_count: int) -> np.ndarray:
    """Build a Bloom filter of the shingles as an array of 64-bit cells.

    A saturated filter gives more false positives, which only adds rows to the join.
    """
    size = min(
        1 << math.ceil(math.log2(shingle_count * BLOOM_BITS_PER_SHINGLE)),
        MAX_FILTER_BITS,
    )

    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordBatch(batch["shingle"])
            for width in np.unique(words.counts):
                starts = words.bounds[:-1][words.counts == width]
                hashes = ngram_hashes(words.hashes(), width)[starts]
                yield pa.record_batch(
                    {"bit": np.concatenate(_bloom_bit_positions(hashes, size))}
                )

    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")
    )
    nonzero_cells = (
        shingles.mapInArrow(compute_bit_positions, "bit long")
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(bit_mask).alias("flags"))
        .toArrow()
    )
    bloom_filter = np.zeros(size // 64, dtype=np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["flags"].to_numpy()
    return bloom_filter


def _find_bloom_hits(
    words: WordBatch, bloom_filter: np.ndarray, widths: Sequence[int]
) -> pa.Array:
    """Return each text's shingles that pass the Bloom filter, with their starting word offsets."""
    word_hashes = words.hashes()
    spans = [np.empty((3, 0), dtype=np.int64)]
    for width in widths:
        hashes = ngram_hashes(word_hashes, width)
        starts = np.arange(len(hashes))
        for bits in _bloom_bit_positions(hashes, 64 * len(bloom_filter)):
            bits = bits[starts]
            starts = starts[bloom_filter[bits >> 6] >> (bits & 63) & 1 == 1]
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        within_text = starts + width <= words.bounds[text_idx + 1]
        spans.append(np.stack([text_idx, starts, starts + width])[:, within_text])

    spans = np.concatenate(spans, axis=1)
    text_idx, starts, ends = spans[:, np.argsort(spans[1], kind="stable")]
    fields = {
        "place": pa.array(starts - words.bounds[text_idx]),
        "shingle": words.phrases(starts, ends),
    }
    hits = pa.StructArray.from_arrays(fields.values(), list(fields))
    return build_list_array(hits, np.searchsorted(starts, words.bounds))


def _scan(
    documents: DataFrame, bloom_filter: np.ndarray, widths: Sequence[int]
) -> DataFrame:
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    @F.arrow_udf("n_words long, hits array<struct<place: long, shingle: string>>")
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_chunks(batches):
            words = WordBatch(batch, ALPHANUMERIC_PATTERN, lower=True)
            columns = [
                pa.array(words.counts),
                _find_bloom_hits(words, broadcast_filter.value, widths),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_words", "hits"])

    return (
        select_keyed_texts(documents)
        .select("key", scan_udf("text").alias("scan"))
        .select("key", "scan.*")
    )


def _generate_candidates(
    tiled_hits: DataFrame, probes: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return the (tile, probe) pairs that pass the prefix, length and positional filters."""
    probe_window = Window.partitionBy("probe").orderBy(
        F.asc_nulls_first("frequency"), "shingle"
    )
    prefixes = (
        probes.withColumn("shingle", F.explode(F.array_distinct("shingles")))
        .join(frequencies, "shingle", "left")
        .withColumn("probe_left", F.col("size") - F.row_number().over(probe_window) + 1)
        .filter(F.col("probe_left") >= F.col("needed"))
        .select("shingle", "probe", "needed")
    )
    tile_window = Window.partitionBy("key", "tile")
    rank = F.row_number().over(tile_window.orderBy("frequency", "shingle"))
    tile_shingles = (
        tiled_hits.select("key", "tile", "shingle")
        .distinct()
        .join(frequencies, "shingle")
        .withColumn("tile_size", F.count("*").over(tile_window))
        .withColumn("tile_left", F.col("tile_size") - rank + 1)
    )
    length_filter = F.col("tile_size") >= F.col("needed")
    positional_filter = F.col("tile_left") >= F.col("needed")
    candidates = tile_shingles.join(prefixes, "shingle").filter(
        length_filter & positional_filter
    )
    return candidates.select("key", "tile", "probe").distinct()


def _verify_candidates(
    candidates: DataFrame,
    tiled_hits: DataFrame,
    probes: DataFrame,
    tile_stride: int,
    verbatim: bool,
) -> DataFrame:
    """Check exact containment in each window starting at a shared shingle in a tile's first half."""
    sorted_hits = F.array_sort(F.collect_list(F.struct("place", "shingle")))
    tiles = tiled_hits.groupBy("key", "tile").agg(sorted_hits.alias("hits"))
    probe_hits = F.filter("hits", lambda hit: F.array_contains("shingles", hit.shingle))
    last_start = F.col("start") + F.size("shingles") - 1
    window_hits = F.filter(
        "shared", lambda hit: hit.place.between(F.col("start"), last_start)
    )
    windows = (
        candidates.join(tiles, ["key", "tile"])
        .join(probes, "probe")
        .withColumn("shared", probe_hits)
        .withColumn("start", F.explode("shared.place"))
        .filter(F.floor(F.col("start") / tile_stride) == F.col("tile"))
        .withColumn("held", window_hits)
        .withColumn("overlap", F.size(F.array_distinct("held.shingle")))
        .filter(F.col("overlap") >= F.col("needed"))
    )
    if verbatim:
        windows = windows.filter(F.col("held.shingle") == F.col("shingles"))
    end = F.array_max("held.place") + F.col("width")
    containment = F.col("overlap") / F.col("size")
    return windows.select(
        "key", "probe", "start", end.alias("end"), containment.alias("containment")
    )
