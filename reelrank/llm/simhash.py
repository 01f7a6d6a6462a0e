"""Near-duplicate detection using SimHash fingerprints and a similarity join on a binary trie.

Texts are split on whitespace, with A-Z lowercased. A text's shingles are all of its n-grams of
``shingle_words`` words, including repeats, or the whole text if it is shorter. A fingerprint bit is
set if it is set in more than half of the shingles' XXH64 hashes. Groups are the connected
components of the graph linking fingerprints within a Hamming distance of ``max_distance``.

Fingerprints are deduplicated before the join, so the cost of a large group of copies is linear in
its size. Null, empty and blank texts have fingerprint 0 and are linked like any other text. Rows
with a null id are grouped, but are ignored when choosing the group id. Duplicate rows belong to
the same group.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.arrays import concat_ranges, iter_text_chunks
from reelrank.llm.components import find_connected_components
from reelrank.llm.hamming_trie import find_spanning_edges
from reelrank.llm.tables import pack_keyed_rows, select_keyed_texts, materialize_table
from reelrank.llm.words import WordBatch
from reelrank.operators.skew import star_join

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42


def compute_batch_fingerprints(batch: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the unsigned 64-bit SimHash fingerprint of each text."""
    words = WordBatch(batch, lower=True)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = concat_ranges(words.bounds[:-1], counts)
    shingles = words.spans(shingle_starts, shingle_starts + np.repeat(widths, counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
        np.uint64,
        len(shingle_starts),
    )

    fingerprints = np.zeros(len(batch), dtype=np.uint64)
    non_empty = np.flatnonzero(counts)
    offsets = (np.cumsum(counts) - counts)[non_empty]
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat(hashes >> bit & np.uint64(1), offsets)
        fingerprints[non_empty] |= (2 * bit_counts > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text column as a signed long."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_chunks(batches):
            yield pa.array(
                compute_batch_fingerprints(batch, shingle_words).view(np.int64)
            )

    return simhash(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id)."""
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representatives = materialize_table(
        _find_group_representatives(fingerprints, max_distance), "group-leaders"
    )
    grouped = star_join(fingerprints, ("fingerprint", representatives), spread_by="key")
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all of its columns.

    Exact duplicates are dropped before the shuffle, so a heavily repeated row does not cause skew.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    keys_to_keep = representatives.select(F.col("leader").alias("key")).distinct()
    return (
        pack_keyed_rows(documents)
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key", "semi")
        .select("row.*")
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    return materialize_table(
        select_keyed_texts(documents).select("key", fingerprint_col), "fingerprints"
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, its group's minimum key (null ids last)."""
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    distinct = materialize_table(
        fingerprints.groupBy("fingerprint").agg(min_key.alias("key")), "distinct"
    )
    components = find_connected_components(find_spanning_edges(distinct, max_distance))
    with_roots = distinct.join(
        components, distinct.fingerprint == components.node, "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = with_roots.groupBy("root").agg(min_key.alias("leader"))
    return with_roots.join(representatives, "root").select("fingerprint", "leader")
