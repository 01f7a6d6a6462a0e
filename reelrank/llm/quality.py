"""A weakly supervised text quality classifier that needs no labelled data.

Overlapping heuristic labelling functions each vote *good* or *bad* on a text, or abstain. From the
corpus-wide frequency of each vote pattern, expectation-maximisation (Dawid and Skene, 1979)
estimates how each function votes on good and on bad texts. The posteriors serve as soft labels for
a linear scorer over hashed words and word shapes, which generalises to texts on which the
labelling functions give little signal.

Null, empty and blank texts score 0. Every row is counted and scored, including duplicates and rows
with a null id. With no training texts, the label model falls back to its prior.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import linear
from reelrank.llm.arrays import combine_hashes, run_start_mask, iter_text_chunks
from reelrank.llm.linear import (
    SparseFeatures,
    FeatureSpace,
    FtrlSettings,
    LinearModel,
    hashes_to_slots,
    count_features,
)
from reelrank.llm.tables import select_keyed_texts, select_texts, materialize_table
from reelrank.llm.words import NON_SPACE_PATTERN, WordBatch

ABSTAIN, GOOD, BAD = range(3)


class LabellingFunction(NamedTuple):
    """Votes good if its signal is within ``good``, bad if outside ``fair``, and else abstains."""

    signal: str
    good: tuple[float, float]
    fair: tuple[float, float]


# Expected signal ranges for natural prose. Ratios are relative to a text's characters or words.
LABELLING_FUNCTIONS = (
    LabellingFunction("word_count", (50, math.inf), (8, math.inf)),
    LabellingFunction("mean_word_length", (3.5, 8), (2.5, 12)),
    LabellingFunction("plain_words", (0.85, 1), (0.65, 1)),
    LabellingFunction("lower_case_characters", (0.8, 1), (0.6, 1)),
    LabellingFunction("symbol_characters", (0, 0.01), (0, 0.05)),
    LabellingFunction("symbol_words", (0, 0.03), (0, 0.2)),
    LabellingFunction("digit_characters", (0, 0.03), (0, 0.25)),
    LabellingFunction("capital_characters", (0, 0.08), (0, 0.3)),
    LabellingFunction("capital_words", (0, 0.3), (0, 0.6)),
    LabellingFunction("repeated_neighbours", (0, 0.04), (0, 0.2)),
    LabellingFunction("repeated_trigrams", (0, 0.1), (0, 0.45)),
    LabellingFunction("commonest_word", (0, 0.12), (0, 0.3)),
)

# Prior probabilities of abstaining, voting good and voting bad, given a bad text (row 0) or a good
# text (row 1). The pseudo-count is the weight of the prior, measured in texts.
PRIOR_VOTE_PROBABILITIES = np.array([[0.2, 0.5, 0.3], [0.15, 0.845, 0.005]])
PRIOR_PSEUDO_COUNT = 10.0
MAX_EM_ITERATIONS = 200

LOWER, CAPITAL, DIGIT, PUNCTUATION, SYMBOL, CONTINUATION, SEPARATOR = range(7)
NUM_BYTE_CLASSES = 8

WORD_HASH_BITS = 20
WORD_FEATURE_VALUE = 0.2
NUM_WORD_SHAPES = 2 * NUM_BYTE_CLASSES * NUM_BYTE_CLASSES

QUALITY_THRESHOLD = 0.5
DEFAULT_FTRL_SETTINGS = FtrlSettings(alpha=2.0, beta=0.5, l1=0.3)


def _build_byte_classes() -> bytes:
    """Map each UTF-8 byte to its class. A non-ASCII character counts as one lower-case letter."""
    byte_classes = bytearray([SYMBOL] * 0x80 + [CONTINUATION] * 0x40 + [LOWER] * 0x40)
    ascii_classes = {
        ascii_lowercase: LOWER,
        ascii_uppercase: CAPITAL,
        digits: DIGIT,
        " ": SEPARATOR,
    }
    for characters, byte_class in (
        ascii_classes | {".,;:!?'\"()-": PUNCTUATION}
    ).items():
        for character in characters:
            byte_classes[ord(character)] = byte_class
    return bytes(byte_classes)


BYTE_CLASSES = _build_byte_classes()


class WordShapeBatch:
    """A batch's words, their first and last byte classes, and flags for consecutive repeats."""

    def __init__(self, batch: pa.Array):
        self.words = words = WordBatch(batch)
        self.hashes = words.hashes()
        self.owners = words.owners()
        self.kinds = np.frombuffer(words.data.translate(BYTE_CLASSES), np.uint8)
        self.first, last = (
            self.kinds[words.starts[:-1]],
            self.kinds[words.starts[1:] - 2],
        )
        self.last = np.where(last == CONTINUATION, LOWER, last)
        self.opening = run_start_mask(self.owners)
        self.repeats = ~(run_start_mask(self.hashes) | self.opening)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, filling with 0 at the start of each text."""
        return np.roll(values, 1) * ~self.opening

    def signals(self) -> dict[str, np.ndarray]:
        """Compute the per-text signals used by the labelling functions."""
        counts = self.words.counts
        text_offsets = self.words.starts[self.words.bounds]
        non_empty = np.flatnonzero(counts)
        num_words = np.maximum(counts, 1)

        def count_chars(mask: np.ndarray) -> np.ndarray:
            totals = np.zeros(len(counts))
            totals[non_empty] = np.add.reduceat(
                mask, text_offsets[non_empty], dtype=np.int32
            )
            return totals

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return np.bincount(self.owners[mask], minlength=len(counts)) / num_words

        trigrams = combine_hashes(
            self.before(combine_hashes(self.before(self.hashes), self.hashes)),
            self.hashes,
        )
        trigrams = count_features(self.owners, hashes_to_slots(trigrams, 32), None)
        distinct_trigrams = np.bincount(trigrams.owners, minlength=len(counts))
        term_counts = count_features(
            self.owners, hashes_to_slots(self.hashes, 32), None
        )
        max_repeats = np.zeros(len(counts), dtype=np.int64)
        np.maximum.at(max_repeats, term_counts.owners, term_counts.values - 1)

        num_chars = np.maximum(count_chars(self.kinds <= SYMBOL), 1)
        has_plain_end = (self.last == LOWER) | (self.last == PUNCTUATION)
        return {
            "word_count": counts,
            "mean_word_length": num_chars / num_words,
            "plain_words": word_fraction(
                (self.first <= CAPITAL) & has_plain_end & ~self.repeats
            ),
            "lower_case_characters": count_chars(self.kinds == LOWER) / num_chars,
            "symbol_characters": count_chars(self.kinds == SYMBOL) / num_chars,
            "symbol_words": word_fraction(
                (self.first == SYMBOL) | (self.last == SYMBOL)
            ),
            "digit_characters": count_chars(self.kinds == DIGIT) / num_chars,
            "capital_characters": count_chars(self.kinds == CAPITAL) / num_chars,
            "capital_words": word_fraction(self.first == CAPITAL),
            "repeated_neighbours": word_fraction(self.repeats),
            "repeated_trigrams": (counts - distinct_trigrams) / num_words,
            "commonest_word": max_repeats / num_words,
        }


def compute_vote_patterns(batch: pa.Array) -> np.ndarray:
    """Encode each text's votes as a base-3 integer, in ``LABELLING_FUNCTIONS`` order."""
    signals = WordShapeBatch(batch).signals()
    patterns = np.zeros(len(batch), dtype=np.int64)
    for position, (name, good_range, fair_range) in enumerate(LABELLING_FUNCTIONS):
        signal = signals[name]
        is_good = signal == signal.clip(*good_range)
        is_bad = signal != signal.clip(*fair_range)
        patterns += 3**position * np.select([is_good, is_bad], [GOOD, BAD], ABSTAIN)
    return patterns


def style_features(batch: pa.Array, wanted: np.ndarray | None) -> SparseFeatures:
    """Extract word, word shape and shape bigram features, weighted by sqrt(relative frequency)."""
    shape_batch = WordShapeBatch(batch)
    shapes = (shape_batch.first * NUM_BYTE_CLASSES + shape_batch.last).astype(
        np.int64
    ) * 2 + shape_batch.repeats
    shape_bigrams = (shape_batch.before(shapes) + 1) * NUM_WORD_SHAPES + shapes
    word_slots = hashes_to_slots(
        shape_batch.hashes, WORD_HASH_BITS
    ) + NUM_WORD_SHAPES * (NUM_WORD_SHAPES + 1)
    features = count_features(
        np.tile(shape_batch.owners, 3),
        np.concatenate([shapes, shape_bigrams, word_slots]),
        wanted,
    )
    values = np.sqrt(features.values / shape_batch.words.counts[features.owners])
    return features._replace(
        values=values
        * np.where(features.slots < NUM_WORD_SHAPES**2, 1.0, WORD_FEATURE_VALUE)
    )


STYLE_FEATURE_SPACE = FeatureSpace(
    NUM_WORD_SHAPES * (NUM_WORD_SHAPES + 1) + (1 << WORD_HASH_BITS), style_features
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts and the vote probabilities, ``votes[labeller, is_good, vote]``."""

    good_share: float
    votes: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each vote pattern."""
        log_likelihood_ratios = np.log(self.votes[:, 1] / self.votes[:, 0])
        log_odds = (
            _one_hot_votes(patterns, len(self.votes)) * log_likelihood_ratios
        ).sum(axis=(1, 2))
        return 1 / (1 + (1 - self.good_share) / self.good_share * np.exp(-log_odds))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function when it does not abstain."""
        joint = self.votes * np.array([[1 - self.good_share], [self.good_share]])
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        return correct / (correct + joint[:, 0, GOOD] + joint[:, 1, BAD])


def _one_hot_votes(patterns: np.ndarray, labellers: int) -> np.ndarray:
    return np.eye(3)[patterns[:, None] // 3 ** np.arange(labellers) % 3]


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, labellers: int = len(LABELLING_FUNCTIONS)
) -> LabelModel:
    """Fit the label model to vote pattern counts using expectation-maximisation.

    A text with no *bad* votes is assumed to be good. This prevents label switching, and keeps a
    clean corpus from being split in two on an irrelevant attribute such as length.
    """
    one_hot = _one_hot_votes(patterns, labellers)
    num_bad_votes = one_hot[:, :, BAD].sum(axis=1)
    p_good = 0.5**num_bad_votes
    for _ in range(MAX_EM_ITERATIONS):
        weights = np.stack([counts * (1 - p_good), counts * p_good])
        vote_counts = (
            np.einsum("cp,plv->lcv", weights, one_hot)
            + PRIOR_PSEUDO_COUNT * PRIOR_VOTE_PROBABILITIES
        )
        good_share = (weights[1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            good_share, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        p_good, prev_p_good = (
            np.where(num_bad_votes > 0, model.posterior(patterns), 1.0),
            p_good,
        )
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
            break
    return model


class QualityModel(NamedTuple):
    """The fitted label model and the linear scorer trained on its posteriors."""

    labellers: LabelModel
    scorer: LinearModel


def fit_quality_model(
    documents: DataFrame, settings: FtrlSettings = DEFAULT_FTRL_SETTINGS
) -> QualityModel:
    """Fit the label model on all texts, and the scorer on at most ``settings.max_examples``."""

    @F.arrow_udf("long")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(compute_vote_patterns(batch))
            for batch in iter_text_chunks(batches)
        )

    non_blank = select_keyed_texts(documents).filter(
        F.col("text").rlike(NON_SPACE_PATTERN)
    )
    votes = materialize_table(
        non_blank.select("key", vote("text").alias("pattern")), "votes"
    )
    pattern_counts = votes.groupBy("pattern").count().toArrow().sort_by("pattern")
    label_model = fit_label_model(
        *(column.to_numpy() for column in pattern_counts.columns)
    )

    @F.arrow_udf("double")
    def posterior(patterns: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(patterns.to_numpy()))

    hash_ordered = (
        votes.distinct().withColumn("draw", F.xxhash64("key")).orderBy("draw")
    )
    labelled_sample = hash_ordered.limit(settings.max_examples).withColumn(
        "label", posterior("pattern")
    )
    examples = non_blank.join(F.broadcast(labelled_sample), "key").dropDuplicates(
        ["draw"]
    )
    return QualityModel(
        label_model, linear.fit(examples, STYLE_FEATURE_SPACE, settings)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, probability of being good (``score``) and ``keep`` flag."""
    score = model.scorer.probability(documents.sparkSession, F.col("text"))
    score = F.when(F.col("text").rlike(NON_SPACE_PATTERN), score).otherwise(0.0)
    scored = select_texts(documents).select("doc_id", score.alias("score"))
    return scored.withColumn("keep", F.col("score") >= threshold)
