"""Interpolated modified Kneser-Ney n-gram language model for scoring document perplexity.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
All n-grams in the training texts are counted, with no pruning. Each order has its own table of
sorted hash arrays, built in one pass over the texts, highest order first. Lower orders use
continuation counts, the number of *distinct* longer n-grams. Each of an n-gram's c occurrences
contributes 1 / c, so these are plain sums too, and no task has to collect all the words that
follow or precede a frequent n-gram.

Texts are split on whitespace, with A-Z lowercased, and an end token is appended. Contexts before
the first word are padded with start tokens. Out-of-vocabulary words share one vocabulary entry. A
null text is treated as empty and has only its end token. Every row is counted and scored, including
duplicates and rows with a null ID. A model trained on no texts assigns probability 1 to every text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.arrays import combine_hashes, iter_text_chunks
from reelrank.llm.hash_arrays import (
    BLOCK_TEXT_BYTES,
    ROUNDING_DECIMALS,
    AddendsFn,
    ShardedHashTable,
    MappedHashTable,
    count_distinct_sums,
    sum_by_hash,
)
from reelrank.llm.tables import get_shuffle_partitions, total_text_bytes, select_texts
from reelrank.llm.words import WordBatch

NGRAM_ORDER = 3

# Each table has at least one shard per this many bytes of training text.
SHARD_TEXT_BYTES = 12 << 20

# Arbitrary hash values for the start and end tokens.
START = np.uint64(0x243F6A8885A308D3)
END = np.uint64(0x13198A2E03707344)

# Column indices into an n-gram's sums. ADJUSTED is its continuation count (distinct preceding
# words) and COUNT its raw count. CONTEXT_TOTAL and CONTEXT_DISCOUNT sum the adjusted counts and
# discounts of all n-grams that have it as their context. The highest order has a single column,
# which serves as both ADJUSTED and COUNT.
ADJUSTED = 0
CONTEXT_TOTAL = 1
CONTEXT_DISCOUNT = 2
COUNT = -1

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramOrderStats:
    """The count table, discounts (for counts of 1, 2 and 3+) and totals of one n-gram order."""

    table: ShardedHashTable
    discounts: tuple[float, ...]
    ngrams: int
    tokens: int
    adjusted_total: float
    discount_total: float

    def discount(self, adjusted_counts: np.ndarray) -> np.ndarray:
        """Return each adjusted count's discount: the mass redistributed to the next lower order."""
        return np.array([0.0, *self.discounts])[
            np.minimum(adjusted_counts, 3).astype(np.intp)
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Per-order statistics, unigrams first. The tables are stored in the session's shared directory."""

    orders: tuple[NgramOrderStats, ...]

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.orders[0].tokens


class TokenBatch:
    """A tokenized batch of texts. Each text begins with a start token, which is not predicted."""

    def __init__(self, batch: pa.Array):
        words = WordBatch(batch, lower=True)
        offsets = words.bounds + 2 * np.arange(len(batch) + 1)
        self.starts = offsets[:-1]
        self.counts = words.counts + 1
        self.hashes = np.full(offsets[-1], END)
        self.hashes[self.starts] = START
        self.hashes[np.arange(len(words)) + 2 * words.owners() + 1] = words.hashes()
        self.predicted = np.ones(offsets[-1])
        self.predicted[self.starts] = 0

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the hashes of the n-grams ending at each token, for each n from 1 to ``order``."""
        hashes_by_order = [self.hashes]
        while len(hashes_by_order) < order:
            hashes_by_order.append(
                combine_hashes(np.roll(hashes_by_order[-1], 1), self.hashes)
            )
            hashes_by_order[-1][self.starts] = START
        return hashes_by_order

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding start tokens."""
        return np.add.reduceat(values * self.predicted, self.starts)


def fit_language_model(documents: DataFrame, order: int = NGRAM_ORDER) -> LanguageModel:
    """Fit a model by counting all n-grams in the documents, up to the given order."""
    spark = documents.sparkSession
    train_texts = select_texts(documents)
    min_shards = max(
        total_text_bytes(train_texts) / SHARD_TEXT_BYTES,
        min(get_shuffle_partitions(spark), 64),
        2,
    )
    shard_bits = math.ceil(math.log2(min_shards))

    order_stats = [
        _compute_order_stats(
            spark, sum_by_hash(train_texts, _raw_count_addends(order), 1, shard_bits)
        )
    ]
    for n in range(order - 1, 0, -1):
        table = sum_by_hash(
            train_texts, _lower_order_addends(n, order_stats[0]), 4, shard_bits
        )
        order_stats.insert(0, _compute_order_stats(spark, table))
    return LanguageModel(tuple(order_stats))


def _raw_count_addends(order: int) -> AddendsFn:
    def compute_addends(batch: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        tokens = TokenBatch(batch)
        return tokens.ngrams(order)[-1], [tokens.predicted]

    return compute_addends


def _lower_order_addends(order: int, higher_stats: NgramOrderStats) -> AddendsFn:
    higher_table = MappedHashTable(higher_stats.table)

    def compute_addends(batch: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        tokens = TokenBatch(batch)
        *_, hashes, higher_hashes = tokens.ngrams(order + 1)
        sums = higher_table.look_up(higher_hashes)
        weight = tokens.predicted / np.maximum(sums[COUNT], 1)
        context_terms = sums[ADJUSTED], higher_stats.discount(sums[ADJUSTED])
        return hashes, [
            weight,
            *(np.roll(weight * term, -1) for term in context_terms),
            tokens.predicted,
        ]

    return compute_addends


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1 to 4.

    Return ``FALLBACK_DISCOUNTS`` if any input is zero or any estimate is not positive.
    """
    count_of_counts = (None, n1, n2, n3, n4)
    if not all(count_of_counts[1:]):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    unrounded = (
        k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
        for k in (1, 2, 3)
    )
    discounts = tuple(round(discount, ROUNDING_DECIMALS) for discount in unrounded)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _compute_order_stats(
    spark: SparkSession, table: ShardedHashTable
) -> NgramOrderStats:
    adjusted = F.col("sums")[ADJUSTED].cast("long")
    count = F.element_at("sums", COUNT).cast("long")
    terms = [adjusted, count, adjusted > 0, *(adjusted == k for k in (1, 2, 3, 4))]
    totals = count_distinct_sums(spark, table).agg(
        *(
            F.coalesce(F.sum(term.cast("long") * F.col("hashes")), F.lit(0))
            for term in terms
        )
    )
    adjusted_total, num_tokens, num_ngrams, n1, n2, n3, n4 = totals.first()
    discounts = estimate_discounts(n1, n2, n3, n4)
    discount_total = float(np.dot(discounts, (n1, n2, num_ngrams - n1 - n2)))
    return NgramOrderStats(
        table, discounts, num_ngrams, num_tokens, adjusted_total, discount_total
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each document in a single pass, without a shuffle.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
    probability), ``perplexity``, and ``base_score`` (an add-one smoothed unigram baseline).
    """

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = [MappedHashTable(stats.table) for stats in model.orders]
        for batch in iter_text_chunks(batches, BLOCK_TEXT_BYTES):
            columns = _score_tokens(TokenBatch(batch), model.orders, tables)
            yield pa.StructArray.from_arrays(
                list(map(pa.array, columns.values())), list(columns)
            )

    scored = select_texts(documents).select("doc_id", score_udf("text").alias("scores"))
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scored.select("doc_id", "scores.*").withColumn("perplexity", perplexity)


def _score_tokens(
    tokens: TokenBatch,
    order_stats: tuple[NgramOrderStats, ...],
    tables: list[MappedHashTable],
) -> dict[str, np.ndarray]:
    unigram_stats = order_stats[0]
    probability = np.full(len(tokens.hashes), 1 / (unigram_stats.ngrams + 1))
    context_total = unigram_stats.adjusted_total
    backoff_mass = unigram_stats.discount_total
    for stats, table, hashes in zip(
        order_stats, tables, tokens.ngrams(len(order_stats)), strict=True
    ):
        sums = table.look_up(hashes)
        numerator = (
            sums[ADJUSTED] - stats.discount(sums[ADJUSTED]) + backoff_mass * probability
        )
        np.divide(
            numerator,
            context_total,
            out=probability,
            where=np.greater(context_total, 0),
        )
        if stats is unigram_stats:
            unigram_counts = sums[COUNT].copy()
        if stats is not order_stats[-1]:
            context_total = np.roll(sums[CONTEXT_TOTAL], 1)
            backoff_mass = np.roll(sums[CONTEXT_DISCOUNT], 1)

    add_one_probability = (unigram_counts + 1) / (
        unigram_stats.tokens + unigram_stats.ngrams + 1
    )
    return {
        "n_tokens": tokens.counts,
        "n_known": tokens.sum_by_text(unigram_counts > 0).astype(np.int64),
        "base_score": tokens.sum_by_text(np.log10(add_one_probability)),
        "score": tokens.sum_by_text(np.log10(probability)),
    }
