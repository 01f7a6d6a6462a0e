"""Toxicity scoring with an FTRL-proximal model over hashed word n-grams and skip-grams.

The features are a text's distinct unigrams, bigrams and 1-skip bigrams. Weights are constrained to
be non-negative, so benign words cannot offset toxic ones, and L1 regularization leaves only a few
hundred non-zero. Scoring takes a single pass over the texts with no shuffle.

Null and empty texts get the same score as a text with no toxic words. Every row is scored,
including duplicates and rows with a null id. Labels with a null id or value are ignored, and
multiple labels for one document are averaged. A model trained without labels filters out nothing.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import linear
from reelrank.llm.arrays import combine_hashes
from reelrank.llm.linear import (
    SparseFeatures,
    FeatureSpace,
    FtrlSettings,
    LinearModel,
    hashes_to_slots,
    count_features,
)
from reelrank.llm.tables import select_texts, text_or_empty
from reelrank.llm.words import ALPHANUMERIC_PATTERN, WordBatch

WORD_HASH_BITS = 23
PAIR_HASH_BITS = 22
PAIR_DISTANCES = (1, 2)

# Most word pairs occur only once. A lower feature value regularizes them more than unigrams.
PAIR_FEATURE_VALUE = 0.3

# The length normalization factor is 1 at this word count. It decays only with the fourth root of
# the text length, so that a toxic passage still affects the score of a long text.
TYPICAL_WORD_COUNT = 100

TOXICITY_THRESHOLD = 0.5
DEFAULT_FTRL_SETTINGS = FtrlSettings(only_positive=True)


def ngram_features(batch: pa.Array, wanted: np.ndarray | None) -> SparseFeatures:
    """Extract the distinct hashed unigrams, bigrams and skip-grams of each text."""
    words = WordBatch(batch, ALPHANUMERIC_PATTERN, lower=True)
    hashes, word_rows = words.hashes(), words.owners()
    feature_rows = [word_rows]
    slots = [hashes_to_slots(hashes, WORD_HASH_BITS)]
    for distance in PAIR_DISTANCES:
        within_text = word_rows[:-distance] == word_rows[distance:]
        pair_hashes = combine_hashes(
            hashes[:-distance] + np.uint64(distance), hashes[distance:]
        )
        feature_rows.append(word_rows[distance:][within_text])
        slots.append(
            hashes_to_slots(pair_hashes[within_text], PAIR_HASH_BITS)
            + (1 << WORD_HASH_BITS)
        )

    features = count_features(
        np.concatenate(feature_rows), np.concatenate(slots), wanted
    )
    scale = (2 * TYPICAL_WORD_COUNT / (words.counts + TYPICAL_WORD_COUNT)) ** 0.25
    values = scale[features.owners] * np.where(
        features.slots >> WORD_HASH_BITS, PAIR_FEATURE_VALUE, 1.0
    )
    return features._replace(values=values)


NGRAM_FEATURE_SPACE = FeatureSpace(
    (1 << WORD_HASH_BITS) + (1 << PAIR_HASH_BITS), ngram_features
)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = DEFAULT_FTRL_SETTINGS,
) -> LinearModel:
    """Train a model on up to ``settings.max_examples`` of ``labels`` (``doc_id``, ``toxic``)."""
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(settings.max_examples)
    )
    labelled = select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    examples = labelled.groupBy("draw", "label").agg(F.max("text").alias("text"))
    return linear.fit(examples, NGRAM_FEATURE_SPACE, settings)


def score_toxicity(
    documents: DataFrame, model: LinearModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if >= threshold)."""
    score = model.probability(documents.sparkSession, F.col("text"))
    scored = select_texts(documents).select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: LinearModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, with all of their columns."""
    return documents.filter(
        model.probability(documents.sparkSession, text_or_empty()) < threshold
    )
