"""Logistic regression over hashed text features, trained with FTRL-proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.arrays import iter_row_chunks, run_start_mask, iter_text_chunks

BIAS_LEARNING_RATE = 0.5
MAX_MARGIN = 35.0


class SparseFeatures(NamedTuple):
    """Non-zero features of a batch of texts in COO format, sorted by row index (``owners``)."""

    owners: np.ndarray
    slots: np.ndarray
    values: np.ndarray


class FeatureSpace(NamedTuple):
    """The number of hash slots and a function that extracts features from a batch of texts.

    The second argument of ``extract`` is a boolean mask of the slots to keep, or None to keep all.
    """

    size: int
    extract: Callable[[pa.Array, np.ndarray | None], SparseFeatures]


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters and training sample limits.

    The per-slot learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. ``l1`` keeps
    a weight at zero until its accumulated gradient exceeds that threshold. ``only_positive``
    constrains weights to be non-negative. Training uses a hash-based sample of at most
    ``max_examples`` untruncated texts, with at most ``max_features`` features in total.
    """

    alpha: float = 3.0
    beta: float = 0.5
    l1: float = 1.5
    l2: float = 0.0
    only_positive: bool = False
    epochs: int = 3
    max_examples: int = 20_000
    max_features: int = 25_000_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. Stores only non-zero weights, so its size is bounded by the feature space."""

    space: FeatureSpace
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 per full text; featureless texts use only the bias."""
        space, bias = self.space, self.bias
        broadcast_weights = spark.sparkContext.broadcast((self.slots, self.weights))

        @F.arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            slots, weights = broadcast_weights.value
            slot_mask = np.zeros(space.size, dtype=bool)
            slot_mask[slots] = True
            for texts in iter_text_chunks(batches):
                features = space.extract(texts, slot_mask)
                terms = (
                    features.values * weights[np.searchsorted(slots, features.slots)]
                )
                margins = bias + np.bincount(features.owners, terms, len(texts))
                yield pa.array(1 / (1 + np.exp(-margins.clip(-MAX_MARGIN, MAX_MARGIN))))

        return probability(text)


def count_features(
    row_indices: np.ndarray, slots: np.ndarray, slot_mask: np.ndarray | None
) -> SparseFeatures:
    """Count the occurrences of each slot in each text, optionally filtered by ``slot_mask``."""
    if slot_mask is not None:
        selected = np.flatnonzero(slot_mask[slots])
        row_indices = row_indices[selected]
        slots = slots[selected]
    pairs = np.sort(row_indices << 32 | slots)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    counts = np.diff(run_starts, append=len(pairs))
    return SparseFeatures(
        pairs[run_starts] >> 32, pairs[run_starts] & 0xFFFFFFFF, counts
    )


def hashes_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to slots in ``[0, 2**bits)``."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def fit(
    examples: DataFrame, space: FeatureSpace, settings: FtrlSettings
) -> LinearModel:
    """Fit a model on rows of ``text`` and ``label`` (0 to 1), ordered by ``draw``.

    The caller must limit the input to ``max_examples`` rows. Updates are sequential, so training
    runs in a single task. With no examples, the model has no weights and always predicts 0.25.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = train_ftrl(
            _load_examples(batches, space, settings), space.size, settings
        )
        slots = np.flatnonzero(weights)
        yield pa.record_batch(
            {"slots": [slots], "weights": [weights[slots]], "bias": [bias]}
        )

    ordered = (
        examples.repartition(1).sortWithinPartitions("draw").select("text", "label")
    )
    schema = "slots array<long>, weights array<float>, bias double"
    model_rows = ordered.mapInArrow(fit_partition, schema).collect()
    slots, weights, bias = (
        model_rows[0] if model_rows else ([], [], _prior_log_odds([]))
    )
    return LinearModel(
        space, np.array(slots, np.int64), np.array(weights, np.float64), bias
    )


class TrainingExample(NamedTuple):
    """The distinct feature slots, feature values and label of one text."""

    slots: np.ndarray
    values: np.ndarray
    label: float


def _load_examples(
    batches: Iterator[pa.RecordBatch], space: FeatureSpace, settings: FtrlSettings
) -> list[TrainingExample]:
    examples = []
    feature_budget = settings.max_features
    for rows in iter_row_chunks(batches):
        features = space.extract(rows["text"], None)
        offsets = np.searchsorted(features.owners, np.arange(len(rows) + 1))
        for start, end, label in zip(
            offsets, offsets[1:], rows["label"].to_pylist(), strict=False
        ):
            if end - start <= feature_budget:
                feature_budget -= end - start
                slots = features.slots[start:end]
                values = features.values[start:end]
                examples.append(
                    TrainingExample(
                        slots.astype(np.int32), values.astype(np.float16), label
                    )
                )
    return examples


def _prior_log_odds(examples: Sequence[TrainingExample]) -> float:
    positives = sum(example.label for example in examples)
    return math.log((positives + 0.5) / (len(examples) - positives + 1.5))


def train_ftrl(
    examples: Sequence[TrainingExample], num_slots: int, settings: FtrlSettings
) -> tuple[np.ndarray, float]:
    """Run FTRL-proximal over the examples; return the dense weights and the unregularised bias."""
    z_sums = np.zeros(num_slots, np.float32)
    grad_norms = np.zeros(num_slots, np.float32)
    bias, bias_norm = _prior_log_odds(examples), 0.0

    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        clipped_z = z.clip(
            -settings.l1, None if settings.only_positive else settings.l1
        )
        return (clipped_z - z) / ((settings.beta + norm) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for example in examples:
            slots = example.slots.astype(np.intp)
            values = example.values.astype(np.float32)
            z, norm = z_sums[slots], grad_norms[slots]
            weights = compute_weights(z, norm)
            margin = max(-MAX_MARGIN, bias + float(weights @ values))
            error = 1 / (1 + math.exp(-margin)) - example.label

            gradient = error * values
            new_norm = np.sqrt(norm * norm + gradient * gradient)
            z_sums[slots] = z + gradient - (new_norm - norm) / settings.alpha * weights
            grad_norms[slots] = new_norm
            bias_norm = math.hypot(bias_norm, error)
            bias -= BIAS_LEARNING_RATE / (1 + bias_norm) * error

    weights = np.zeros(num_slots, np.float32)
    active_slots = np.flatnonzero(np.abs(z_sums) > settings.l1)
    weights[active_slots] = compute_weights(
        z_sums[active_slots], grad_norms[active_slots]
    )
    return weights, bias
