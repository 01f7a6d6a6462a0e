"""Gradient-boosted trees with early stopping: the like classifier and the engagement regressor.

A model is initialised with the constant that minimises the loss. Each round, Spark ML's tree
learner fits one weighted tree to the Newton steps of the loss at the current margin, and the tree
is added, scaled by the learning rate. Spark's built-in GBT cannot do this: it gives its first tree
full weight and has no early-stopping patience. Datasets too large to re-bin for every tree are
fitted from pre-binned features instead.
"""

import logging
import math
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any, ClassVar, Self

import numpy as np
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.columns import CANDIDATE_KEY
from reelrank.models.binned import BinnedRows, GradientFn
from reelrank.operators.quantiles import compute_exact_quantile
from reelrank.operators.sampling import in_holdout
from reelrank.operators.validation import compute_roc_auc
from reelrank.session import cached, checkpointed, scratch_folder
from reelrank.settings import TreeSettings
from reelrank.sources import files

logger = logging.getLogger(__name__)

Tree = DecisionTreeRegressionModel

# Maximum number of boosting rounds evaluated in one pass over the holdout set.
ROUNDS_PER_PASS = 10

# Checkpoint the margins once this many trees have been added since the last checkpoint.
ROUNDS_PER_CHECKPOINT = 40

# Lower bound on the Hessian; keeps Newton steps bounded for probabilities near 0 or 1.
MIN_HESSIAN = 0.01


def track_best_rounds(
    metrics: Sequence[float], patience: int, higher_is_better: bool
) -> list[int]:
    """Return the best round so far after each round, preferring the earliest on ties.

    Stops after ``patience`` rounds without improvement.
    """
    sign = 1 if higher_is_better else -1
    best_round, best_rounds = 1, []
    for round_num, value in enumerate(metrics, start=1):
        if sign * value > sign * metrics[best_round - 1]:
            best_round = round_num
        best_rounds.append(best_round)
        if round_num - best_round >= patience:
            break
    return best_rounds


@dataclass(frozen=True)
class Loss:
    """A loss function's initial margin, and its negative gradient and Hessian at ``margin``.

    ``slopes`` computes the same two derivatives for NumPy arrays of targets and margins.
    """

    start: float
    gradient: Column
    curvature: Column
    slopes: GradientFn
    max_curvature: float


@dataclass(frozen=True)
class BoostedTrees(ABC):
    """A boosted model: its initial margin, retained trees and per-round holdout metric."""

    start: float
    ensemble: GBTRegressionModel
    curve: Sequence[float]
    best_so_far: Sequence[int]
    round_budget: int

    name: ClassVar[str]
    target: ClassVar[str]
    metric: ClassVar[str]
    higher_is_better: ClassVar[bool]

    @staticmethod
    @abstractmethod
    def holdout(rows: DataFrame, settings: TreeSettings) -> Column:
        """Return a boolean column flagging this model's holdout rows in the joined training set."""

    @classmethod
    @abstractmethod
    def _loss(cls, rows: DataFrame) -> Loss:
        """Build this model's loss function from its training rows."""

    @classmethod
    @abstractmethod
    def _judge(cls, holdout_df: DataFrame, margins: Sequence[Column]) -> list[float]:
        """Compute the holdout metric for each margin column."""

    @staticmethod
    @abstractmethod
    def _prediction(margin: Column) -> Column:
        """Convert a raw margin to a prediction."""

    @classmethod
    def fit(cls, rows: DataFrame, is_holdout: Column, settings: TreeSettings) -> Self:
        """Fit on the non-holdout rows until early stopping triggers or the round limit is reached.

        Rounds are evaluated in batches that never overshoot the stopping point. Caching is left
        to the caller, so that models can share one cached copy or skip caching.
        """
        loss = cls._loss(rows.filter(~is_holdout))
        rate = settings.learning_rate
        seed = getattr(settings, f"{cls.name}_seed")
        keep_cached = rows.is_cached
        rows = rows.select(
            cls.target,
            "features",
            is_holdout.alias("held_out"),
            F.lit(loss.start).alias("margin"),
        )
        trees = []
        metrics = []
        best_rounds = [1]
        last_checkpoint = 0
        with ExitStack() as cache_stack:
            while remaining := min(
                best_rounds[-1] + settings.patience, settings.round_budget
            ) - len(trees):
                if len(trees) - last_checkpoint >= ROUNDS_PER_CHECKPOINT:
                    rows, last_checkpoint = checkpointed(
                        _update_margins(rows, trees[last_checkpoint:], rate)
                    ), len(trees)
                    cache_stack.close()
                    if keep_cached:
                        cache_stack.enter_context(cached(rows))
                for _ in range(min(remaining, ROUNDS_PER_PASS)):
                    train_df = _update_margins(
                        rows.filter("not held_out"), trees[last_checkpoint:], rate
                    )
                    trees.append(_fit_tree(train_df, loss, settings, seed + len(trees)))

                holdout_df = _update_margins(
                    rows.filter("held_out"), trees[last_checkpoint : len(metrics)], rate
                )
                metrics += cls._judge(
                    *_margins_by_round(holdout_df, trees[len(metrics) :], rate)
                )
                best_rounds = track_best_rounds(
                    metrics, settings.patience, cls.higher_is_better
                )
                logger.info(
                    "%s, round %d: %s %.6f",
                    cls.name,
                    len(metrics),
                    cls.metric,
                    metrics[-1],
                )

        ensemble = _build_gbt_model(rows.sparkSession, trees[: best_rounds[-1]], rate)
        model = cls(loss.start, ensemble, metrics, best_rounds, settings.round_budget)
        logger.info("Fitted the %s: %s", cls.name, model.summary())
        return model

    @classmethod
    def fit_binned(
        cls, rows: BinnedRows, holdout_col: str, settings: TreeSettings
    ) -> tuple[Self, BinnedRows]:
        """Like ``fit``, for binned rows; also return the rows with the fitted model's margins.

        ``holdout_col`` names the boolean column that flags the holdout rows.
        """
        targets_df = rows.table([cls.target, holdout_col]).filter(~F.col(holdout_col))
        spark = targets_df.sparkSession
        loss = cls._loss(targets_df)
        rate = settings.learning_rate
        seed = getattr(settings, f"{cls.name}_seed")
        columns = (cls.target, holdout_col)
        rows = initial_rows = replace(rows, start=loss.start)
        gradient_args = loss.slopes, loss.max_curvature
        trees = []
        metrics = []
        best_rounds = [1]
        num_checkpoints = 0
        with scratch_folder(spark, "margins") as folder:
            while remaining := min(
                best_rounds[-1] + settings.patience, settings.round_budget
            ) - len(trees):
                if len(rows.added) >= ROUNDS_PER_CHECKPOINT:
                    num_checkpoints += 1
                    rows = rows.with_stored_margins(
                        columns, f"{folder}/{num_checkpoints % 2}"
                    )
                for _ in range(min(remaining, ROUNDS_PER_PASS)):
                    trees.append(
                        rows.grow(*columns, *gradient_args, settings, seed + len(trees))
                    )
                    rows = rows.advanced(trees[-1:], rate)

                holdout_df = rows.table(
                    [cls.target], len(trees) - len(metrics), holdout_col
                )
                metrics += cls._judge(
                    holdout_df, [F.col(name) for name in holdout_df.columns[1:]]
                )
                best_rounds = track_best_rounds(
                    metrics, settings.patience, cls.higher_is_better
                )
                logger.info(
                    "%s, round %d: %s %.6f",
                    cls.name,
                    len(metrics),
                    cls.metric,
                    metrics[-1],
                )

        best_trees = trees[: best_rounds[-1]]
        ensemble = _build_gbt_model(
            spark, [tree.as_model(spark, rows.bins) for tree in best_trees], rate
        )
        model = cls(loss.start, ensemble, metrics, best_rounds, settings.round_budget)
        logger.info("Fitted the %s: %s", cls.name, model.summary())
        return model, initial_rows.advanced(best_trees, rate)

    @property
    def best_round(self) -> int:
        """The best boosting round, which is also the number of trees retained."""
        return self.best_so_far[-1]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add this model's ``<name>_score`` column to rows with a ``features`` column."""
        score_col = f"{self.name}_score"
        scored_df = self.ensemble.transform(
            rows, {self.ensemble.predictionCol: score_col}
        )
        return self.with_score(scored_df, F.col(score_col) + self.start)

    def with_score(self, rows: DataFrame, margin: Column) -> DataFrame:
        """Add the ``<name>_score`` column from this model's precomputed margin."""
        return rows.withColumn(f"{self.name}_score", self._prediction(margin))

    def summary(self) -> dict[str, Any]:
        """Return the round limit, the rounds fitted, and the best round with its holdout metric."""
        return {
            "round_budget": self.round_budget,
            "rounds_fitted": len(self.curve),
            "best_round": self.best_round,
            self.metric: self.curve[self.best_round - 1],
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the ensemble and its training metadata to ``folder``, under the model's name."""
        self.ensemble.write().overwrite().save(f"{folder}/{self.name}")
        metadata = {name: getattr(self, name) for name in _PERSISTED_FIELDS}
        files.write_json(spark, f"{folder}/{self.name}.json", metadata | self.summary())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        ensemble = GBTRegressionModel.load(f"{folder}/{cls.name}")
        metadata = files.read_json(spark, f"{folder}/{cls.name}.json")
        return cls(
            ensemble=ensemble, **{name: metadata[name] for name in _PERSISTED_FIELDS}
        )

    @classmethod
    def split_counts(cls, spark: SparkSession, folder: str) -> Counter[int]:
        """Count the splits per feature index in the trees saved in ``folder``."""
        nodes_df = spark.read.parquet(f"{folder}/{cls.name}/data")
        internal_nodes_df = nodes_df.filter(F.col("nodeData.leftChild") >= 0)
        return Counter(
            dict(
                internal_nodes_df.groupBy("nodeData.split.featureIndex")
                .count()
                .collect()
            )
        )


_PERSISTED_FIELDS = ("start", "curve", "best_so_far", "round_budget")


class LikeClassifier(BoostedTrees):
    """Predicts the like probability with log loss; evaluated by AUC on a stratified holdout."""

    name = "classifier"
    target = "liked"
    metric = "holdout_auc"
    higher_is_better = True

    @staticmethod
    def holdout(rows: DataFrame, settings: TreeSettings) -> Column:
        fraction = settings.holdout_fraction
        seed = settings.classifier_seed
        return in_holdout(rows, CANDIDATE_KEY, fraction, seed, label="liked")

    @classmethod
    def _loss(cls, rows: DataFrame) -> Loss:
        like_count, row_count = rows.agg(
            F.count_if(F.col(cls.target) == 1), F.count("*")
        ).first()
        prob = cls._prediction(F.col("margin"))
        hessian = F.greatest(prob * (1 - prob), F.lit(MIN_HESSIAN))
        log_odds = math.log((like_count + 0.5) / (row_count - like_count + 0.5))

        def compute_gradients(
            labels: np.ndarray, margins: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            probs = 1 / (1 + np.exp(-margins))
            return labels - probs, np.maximum(probs * (1 - probs), MIN_HESSIAN)

        return Loss(
            log_odds, F.col(cls.target) - prob, hessian, compute_gradients, 0.25
        )

    @classmethod
    def _judge(cls, holdout_df: DataFrame, margins: Sequence[Column]) -> list[float]:
        """Compute the exact AUC per round, or 0.5 if it is undefined (single-class holdout)."""
        exploded_margins = F.posexplode(F.array(*margins)).alias("round", "margin")
        margins_df = holdout_df.select("liked", exploded_margins)
        auc_by_round = dict(
            compute_roc_auc(margins_df, "margin", "round")
            .dropna()
            .select("round", "auc")
            .collect()
        )
        return [auc_by_round.get(i, 0.5) for i in range(len(margins))]

    @staticmethod
    def _prediction(margin: Column) -> Column:
        return 1 / (1 + F.exp(-margin))


class EngagementRegressor(BoostedTrees):
    """Predicts the clipped watch ratio with absolute loss; evaluated by MAE on its own holdout."""

    name = "regressor"
    target = "watch_ratio_clipped"
    metric = "holdout_mae"
    higher_is_better = False

    @staticmethod
    def holdout(rows: DataFrame, settings: TreeSettings) -> Column:
        return in_holdout(
            rows, CANDIDATE_KEY, settings.holdout_fraction, settings.regressor_seed
        )

    @classmethod
    def _loss(cls, rows: DataFrame) -> Loss:
        """Build the absolute loss. Its Hessian is zero, so use that of a quadratic upper bound.

        Each leaf then moves towards the median of its residuals, faster when they are larger.
        """
        target = F.col(cls.target)
        median = compute_exact_quantile(rows, target, 0.5)
        mean_abs_dev = (
            rows.agg(F.avg(F.abs(target - median)).cast("float")).first()[0] or 1.0
        )
        residual = target - F.col("margin")
        hessian = 1 / F.greatest(F.abs(residual), F.lit(mean_abs_dev))

        def compute_gradients(
            labels: np.ndarray, margins: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return np.sign(labels - margins), 1 / np.maximum(
                np.abs(labels - margins), mean_abs_dev
            )

        return Loss(
            median, F.signum(residual), hessian, compute_gradients, 1 / mean_abs_dev
        )

    @classmethod
    def _judge(cls, holdout_df: DataFrame, margins: Sequence[Column]) -> list[float]:
        mae_exprs = (F.avg(F.abs(F.col(cls.target) - margin)) for margin in margins)
        return list(holdout_df.agg(*mae_exprs).first())

    @staticmethod
    def _prediction(margin: Column) -> Column:
        return margin


MODEL_REGISTRY = {
    model_cls.name: model_cls for model_cls in (LikeClassifier, EngagementRegressor)
}


def _fit_tree(rows: DataFrame, loss: Loss, settings: TreeSettings, seed: int) -> Tree:
    """Fit one tree by weighted least squares, so each leaf is sum(gradient) / sum(Hessian)."""
    newton_step = (loss.gradient / loss.curvature).alias("label")
    estimator = RandomForestRegressor(
        weightCol="weight",
        numTrees=1,
        bootstrap=False,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=seed,
    )
    return estimator.fit(
        rows.select(newton_step, loss.curvature.alias("weight"), "features")
    ).trees[0]


def _update_margins(rows: DataFrame, trees: Sequence[Tree], rate: float) -> DataFrame:
    """Add the trees' predictions, scaled by the learning rate, to the ``margin`` column."""
    if not trees:
        return rows
    predictions_df = _build_gbt_model(rows.sparkSession, trees, rate).transform(rows)
    return predictions_df.withColumn("margin", F.expr("margin + prediction")).drop(
        "prediction"
    )


def _margins_by_round(
    rows: DataFrame, trees: Sequence[Tree], rate: float
) -> tuple[DataFrame, list[Column]]:
    """Return the rows with a prediction column per tree, and the margin after each tree."""
    for i, tree in enumerate(trees):
        rows = tree.transform(rows).withColumnRenamed("prediction", f"step_{i}")
    steps = (rate * F.col(f"step_{i}") for i in range(len(trees)))
    return rows, list(accumulate(steps, initial=F.col("margin")))[1:]


def _build_gbt_model(
    spark: SparkSession, trees: Sequence[Tree], rate: float
) -> GBTRegressionModel:
    """Combine the trees into one model via a public JVM constructor that has no Python wrapper."""
    gateway = spark.sparkContext._gateway
    package = gateway.jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(package.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        java_trees[i], weights[i] = tree._java_obj, float(rate)
    return GBTRegressionModel(
        package.GBTRegressionModel("boosted_trees", java_trees, weights)
    )
