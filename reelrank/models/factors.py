"""Implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008) and ALS scoring."""

import math
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot_product, is_valid_vector
from reelrank.models.alternating import SIDES, run_als
from reelrank.operators.interactions import build_confidence_matrix, union_with_labels
from reelrank.operators.skew import as_lookup, star_join
from reelrank.session import (
    new_work_folder,
    release_shuffles,
    create_small_dataframe,
    run_concurrently,
    write_table,
)
from reelrank.settings import FactorSettings

# ALS partitions the matrix into blocks x blocks tiles, so the block count scales with the square
# root of the pair count, unless one block's factor vectors would then not fit in a task.
PAIRS_PER_TILE = 100_000
IDS_PER_BLOCK = 500_000

# Number of hash buckets used to assign integer indexes to IDs.
ID_BUCKETS = 1021

# A pair's confidence weight is 1 + rating, and an observed pair must have a positive rating.
MIN_RATING = 1e-6


@dataclass(frozen=True)
class Factors:
    """Latent factors of rank ``size``: ``user_id, user_factors``; ``video_id, video_factors``."""

    users: DataFrame
    videos: DataFrame
    size: int

    @classmethod
    def from_tables(cls, users: DataFrame, videos: DataFrame, size: int) -> "Factors":
        """Wrap externally trained factors. IDs with incomplete vectors are treated as unknown."""
        return cls(
            users.filter(is_valid_vector(F.col("user_factors"), size)),
            videos.filter(is_valid_vector(F.col("video_factors"), size)),
            size,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, size: int) -> "Factors":
        """Load the user and video factor tables written by ``save``."""
        tables = (
            spark.read.parquet(f"{folder}/{side}_factors") for side in ("user", "video")
        )
        return cls(*tables, size)

    def save(self, folder: str) -> "Factors":
        """Write both tables to ``folder`` and return factors backed by the written files."""
        tables = run_concurrently(
            self.users.sparkSession,
            partial(write_table, self.users, folder, "user_factors"),
            partial(write_table, self.videos, folder, "video_factors"),
        )
        return Factors(*tables, self.size)

    def stacked(self) -> DataFrame:
        """Union both tables into the columns ``side``, ``entity_id`` and ``factors``."""
        tables_by_side = {"user": self.users, "video": self.videos}
        renamed = {
            side: table.toDF("entity_id", "factors")
            for side, table in tables_by_side.items()
        }
        return union_with_labels(renamed, "side")

    def score(self, pairs: DataFrame, spread_by: str = "row_id") -> DataFrame:
        """Add the ``cold`` (cold-start) and ``als_score`` columns to user-video pairs."""
        lookups = ("user_id", as_lookup(self.users)), (
            "video_id",
            as_lookup(self.videos),
        )
        return self.score_joined(star_join(pairs, *lookups, spread_by=spread_by))

    def score_joined(self, joined_df: DataFrame) -> DataFrame:
        """Replace the joined factor vectors with their dot product.

        Rows missing either vector are flagged as ``cold`` and score 0.
        """
        is_cold_start = F.col("user_factors").isNull() | F.col("video_factors").isNull()
        score = F.coalesce(
            dot_product("user_factors", "video_factors", self.size), F.lit(0.0)
        )
        scored_df = joined_df.withColumns({"cold": is_cold_start, "als_score": score})
        return scored_df.drop("user_factors", "video_factors")


class ConfidenceMatrix:
    """The user-video confidence matrix that ALS factorises, built once and reused across fits.

    Spark's ALS only accepts 32-bit IDs, so user and video IDs are mapped to integer indexes.
    Intermediate tables, which back unsaved factors, are written to ``folder`` (a new work folder
    by default). The two pair-level tables can be written to a separate ``pair_folder``, which a
    fit no longer reads once it has started.
    """

    def __init__(
        self,
        interactions: DataFrame,
        folder: str | None = None,
        pair_folder: str | None = None,
    ) -> None:
        self.spark = interactions.sparkSession
        self._folder = folder = folder or new_work_folder(self.spark, "matrix")
        pair_folder = pair_folder or folder
        pairs = write_table(
            build_confidence_matrix(interactions).drop("views"), pair_folder, "pairs"
        )
        self.pairs = pairs.withColumn("pair", F.xxhash64("user_id", "video_id"))
        self.pair_count, *index_dfs = run_concurrently(
            self.spark,
            pairs.count,
            *(partial(_index_ids, pairs, side, folder) for side in SIDES),
        )
        self._indexes = dict(zip(SIDES, index_dfs, strict=True))
        release_shuffles(self.spark)

        lookups = ((f"{side}_id", index_df) for side, index_df in self._indexes.items())
        rating = F.greatest(F.col("confidence") - 1, F.lit(MIN_RATING)).cast("float")
        indexed_df = star_join(self.pairs, *lookups, spread_by="pair").withColumn(
            "rating", rating
        )
        ratings_df = indexed_df.select("user_index", "video_index", "rating")
        self._ratings = write_table(ratings_df, pair_folder, "ratings")

    def block_count(self, settings: FactorSettings) -> int:
        """Return the number of ALS blocks, used for both users and videos."""
        max_id_count = max(
            run_concurrently(self.spark, *(df.count for df in self._indexes.values()))
        )
        required_blocks = max(
            math.sqrt(self.pair_count / PAIRS_PER_TILE), max_id_count / IDS_PER_BLOCK
        )
        return max(settings.min_blocks, math.ceil(required_blocks))

    def factorise(self, settings: FactorSettings) -> Factors:
        """Fit the factors. The seed fixes initialisation; an empty matrix gives empty factors."""
        return next(self.factorise_in_steps(settings, [settings.iterations]))

    def factorise_in_steps(
        self, settings: FactorSettings, iteration_counts: Collection[int]
    ) -> Iterator[Factors]:
        """Start a fit that yields its factors at each of ``iteration_counts``, ascending."""
        if self.pair_count == 0:
            empty_df = create_small_dataframe(
                self.spark, [], "id int, features array<float>"
            )
            snapshots = [(empty_df, empty_df)] * len(iteration_counts)
        else:
            folder = f"{self._folder}/fit-{uuid.uuid4().hex}"
            snapshots = run_als(
                self._ratings,
                self.block_count(settings),
                settings,
                iteration_counts,
                folder,
            )
        return (
            self._with_original_ids(*snapshot, settings.factor_count)
            for snapshot in snapshots
        )

    def weighted_error(self, factors: Factors) -> float:
        """Compute the confidence-weighted squared error of all cells, reading only observed pairs.

        The sum of all squared scores equals the inner product of the two Gram matrices. A
        correction term then replaces each observed pair's squared score with its actual error.
        """
        score = F.col("als_score")
        correction = F.sum(F.col("confidence") * (1 - score) ** 2 - score**2)
        user_gram, video_gram, correction_row = run_concurrently(
            self.spark,
            partial(gram_matrix, factors.users, "user_factors", factors.size),
            partial(gram_matrix, factors.videos, "video_factors", factors.size),
            factors.score(self.pairs, spread_by="pair").agg(correction).first,
        )
        return max(
            float(np.vdot(user_gram, video_gram)) + (correction_row[0] or 0.0), 0.0
        )

    def plain_errors(self) -> tuple[float, float]:
        """Return the errors of two baselines: all-zero scores, and the best constant per video."""
        total = F.col("total")
        non_viewers = self._indexes["user"].count() - F.col("viewers")
        zero_error, baseline_error = (
            self.pairs.groupBy("video_id")
            .agg(F.sum("confidence").alias("total"), F.count("*").alias("viewers"))
            .agg(
                F.sum(total),
                F.sum(F.try_divide(total * non_viewers, total + non_viewers)),
            )
            .first()
        )
        return zero_error or 0.0, baseline_error or 0.0

    def _with_original_ids(
        self, users: DataFrame, videos: DataFrame, size: int
    ) -> Factors:
        def restore_ids(side: str, factors_df: DataFrame) -> DataFrame:
            vectors_df = factors_df.toDF(f"{side}_index", f"{side}_factors")
            return (
                self._indexes[side]
                .join(vectors_df, f"{side}_index")
                .drop(f"{side}_index")
            )

        return Factors(restore_ids("user", users), restore_ids("video", videos), size)


def _index_ids(pairs: DataFrame, side: str, folder: str) -> DataFrame:
    """Map each user or video ID to a 32-bit index that depends only on the set of distinct IDs."""
    id_col = f"{side}_id"
    bucket = F.pmod(F.xxhash64(id_col), F.lit(ID_BUCKETS))
    offset = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(id_col)).cast("long") - 1
    )
    overflow_error = F.raise_error(f"ALS takes at most about 2^31 distinct {side}s.")
    index = F.coalesce((offset * ID_BUCKETS + bucket).try_cast("int"), overflow_error)
    index_df = pairs.select(id_col).distinct().withColumn(f"{side}_index", index)
    return write_table(index_df, folder, f"{side}_index")


def gram_matrix(table: DataFrame, vector: str, size: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each vector's outer product with itself."""
    products_sql = ", ".join(f"sum(double(value) * {vector}[{i}])" for i in range(size))
    elements_df = table.select(vector, F.posexplode(vector).alias("place", "value"))
    gram = np.zeros((size, size))
    for i, sums in (
        elements_df.groupBy("place").agg(F.expr(f"array({products_sql})")).collect()
    ):
        gram[i] = sums
    return gram
