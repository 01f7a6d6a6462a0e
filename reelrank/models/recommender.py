"""Training, scoring and persistence for the recommender, which bundles all trained artifacts."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import batched
from operator import or_

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.columns import CANDIDATE_KEY, TARGET_COLUMNS
from reelrank.models.binned import MAX_BINS, BinnedRows, Bins
from reelrank.models.boosting import MODEL_REGISTRY, BoostedTrees
from reelrank.models.factors import Factors
from reelrank.models.layout import FeatureLayout, compute_level_lifts
from reelrank.operators.enrichment import (
    VIEW_FEATURES,
    fill_duration,
    fill_missing_features,
    impute_duration,
    join_feature_arrays,
    side_features,
    join_profile_rows,
)
from reelrank.operators.interactions import median_duration
from reelrank.operators.sampling import by_chance
from reelrank.operators.tiles import join_in_tiles
from reelrank.session import (
    cached,
    checkpointed,
    new_work_folder,
    release_shuffles,
    create_small_dataframe,
    stored,
    run_concurrently,
    write_table,
)
from reelrank.settings import TreeSettings
from reelrank.sources import files

MANIFEST_FILE = "recommender.json"
SUMMARY_FILE = "summary.json"

# Feature table names, before and after encoding for the tree models.
FEATURE_TABLES = ("user_features", "video_features")
ENCODED_TABLES = ("models/user_inputs", "models/video_inputs")

# Target partition size for training rows. Small datasets use smaller partitions for parallelism.
ROWS_PER_PARTITION = 200_000
FEW_ROWS, FEW_PARTITIONS = 10_000, 8

# The join and repartition shuffle each full-width row twice. Large datasets are therefore built in
# waves (sequential batches of partitions), with shuffle files released between waves. The
# trade-off is that every wave reshuffles the feature tables.
PARTITIONS_PER_WAVE, MAX_WAVES = 24, 8

# Above this row count, a cache would spill to disk and just duplicate the checkpoint.
MAX_CACHED_ROWS = 5_000_000

# Larger training sets are stored as binned features instead of vectors. No rows are dropped; only
# the bin edges come from a sample, about the size of the one Spark ML draws for 128 bins.
MAX_VECTOR_ROWS = 500_000
BIN_EDGE_SAMPLE_ROWS = 20_000

# Above this row count, scoring joins features with a tiled join instead of a star join.
MAX_STAR_JOIN_ROWS = 500_000

IMPORTANCE_SCHEMA = "model_name string, feature string, split_count long, importance_rank int, trees int"


@dataclass(frozen=True)
class FeatureTables:
    """User and video features and ALS factors, stored as tables in ``folder``."""

    folder: str
    users: DataFrame
    videos: DataFrame
    factors: Factors

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        factor_count: int,
        table_names: Sequence[str] = FEATURE_TABLES,
    ) -> "FeatureTables":
        """Load the two feature tables and the two factor tables from ``folder``."""
        users, videos = (spark.read.parquet(f"{folder}/{name}") for name in table_names)
        return cls(folder, users, videos, Factors.load(spark, folder, factor_count))

    def encoded(self, layout: FeatureLayout, lifts_df: DataFrame) -> "FeatureTables":
        """Encode all features numerically, then write and return the encoded tables."""

        def encode_and_write(df: DataFrame, key_col: str, table_name: str) -> DataFrame:
            encoded_df = layout.encode(fill_missing_features(df), side_features(df))
            return write_table(
                layout.encode_wide(encoded_df, lifts_df, key_col),
                self.folder,
                table_name,
            )

        specs = zip(
            (self.users, self.videos),
            ("row_id", "video_id"),
            ENCODED_TABLES,
            strict=True,
        )
        users, videos = run_concurrently(
            lifts_df.sparkSession, *(partial(encode_and_write, *spec) for spec in specs)
        )
        return replace(self, users=users, videos=videos)

    def vectorise(
        self, views: DataFrame, layout: FeatureLayout, tiled: bool = False
    ) -> DataFrame:
        """Add ``profile_row``, ``cold``, ``als_score`` and ``features``; needs encoded tables."""
        df = (
            self.in_tiles(views, layout)
            if tiled
            else self.with_feature_arrays(views, layout)
        )
        return df.withColumn("features", layout.as_vector(F.col("features")))

    def with_feature_arrays(self, views: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Like ``vectorise``, but return ``features`` as a plain array."""
        joined_df = join_feature_arrays(
            layout.encode(views, VIEW_FEATURES),
            self.users,
            self.videos,
            layout.gaps(),
            user_extras=[self.factors.users],
            video_extras=[self.factors.videos],
        )
        scored_df = self.factors.score_joined(joined_df).drop(*VIEW_FEATURES)
        return scored_df.withColumn(
            "features", F.concat("features", F.array("als_score"))
        )

    def in_tiles(
        self, views: DataFrame, layout: FeatureLayout, bins: Bins | None = None
    ) -> DataFrame:
        """Like ``with_feature_arrays``, but use a tiled join suited to large logs.

        If ``bins`` is given, each feature is binned into a single byte.
        """
        return join_in_tiles(
            layout.encode(views, VIEW_FEATURES),
            (self.users, self.videos),
            (self.factors.users, self.factors.videos),
            self.factors.size,
            layout.gaps(),
            bins.coder() if bins else None,
        )


@dataclass(frozen=True)
class Recommender:
    """Encoded feature tables, layout and tree models. Each training run gets a new ``version``."""

    tables: FeatureTables
    layout: FeatureLayout
    models: Sequence[BoostedTrees]
    training_duration: float | None
    version: str

    @property
    def score_columns(self) -> list[str]:
        """The names of the score columns added during scoring."""
        return ["als_score", *(f"{model.name}_score" for model in self.models)]

    def score_log(
        self,
        views: DataFrame,
        columns: Sequence[str] = ("*",),
        folder: str | None = None,
    ) -> DataFrame:
        """Score a complete parsed log, imputing missing durations with that log's median.

        For a large log, the selected ``columns`` are materialised as intermediate tables in
        ``folder`` (a new work folder by default).
        """
        return self._score(impute_duration(views, self.tables.users), columns, folder)

    def score_arrivals(
        self,
        views: DataFrame,
        columns: Sequence[str] = ("*",),
        folder: str | None = None,
    ) -> DataFrame:
        """Score parsed views independently, imputing missing durations with the training median."""
        return self._score(
            fill_duration(views, self.training_duration), columns, folder
        )

    def _score(
        self, views: DataFrame, columns: Sequence[str], folder: str | None
    ) -> DataFrame:
        row_count = views.count()
        num_waves = _wave_count(row_count)
        tiled = row_count > MAX_STAR_JOIN_ROWS
        if num_waves == 1:
            return self._score_wave(views, tiled).select(*columns)
        folder = folder or new_work_folder(views.sparkSession, "scores")
        scored_dfs = (
            write_table(
                self._score_wave(wave_df, tiled).select(*columns),
                folder,
                f"wave_{wave_id}",
            )
            for wave_id, wave_df in enumerate(_iter_user_waves(views, num_waves))
        )
        return reduce(DataFrame.union, scored_dfs)

    def _score_wave(self, views: DataFrame, tiled: bool) -> DataFrame:
        df = self.tables.vectorise(views, self.layout, tiled)
        for model in self.models:
            df = model.score(df)
        return df.drop("features")

    def feature_importance(self) -> DataFrame:
        """Rank each model's features by split count, including unused features."""
        spark, rows = self.tables.users.sparkSession, []
        for model in self.models:
            counts = model.split_counts(spark, f"{self.tables.folder}/models")
            ranked = sorted(
                (-counts[index], name) for index, name in enumerate(self.layout.names)
            )
            for rank, (neg_count, name) in enumerate(ranked, start=1):
                rows.append((model.name, name, -neg_count, rank, model.best_round))
        return create_small_dataframe(spark, rows, IMPORTANCE_SCHEMA)

    def save(self) -> None:
        """Save the models and layout alongside the feature tables, writing the manifest last."""
        spark = self.tables.users.sparkSession
        folder = self.tables.folder
        run_concurrently(
            spark,
            *(partial(model.save, spark, f"{folder}/models") for model in self.models),
        )
        manifest = {
            "version": self.version,
            "models": [model.name for model in self.models],
            "factor_count": self.tables.factors.size,
            "training_duration": self.training_duration,
            "layout": asdict(self.layout),
        }
        files.write_json(spark, f"{folder}/{MANIFEST_FILE}", manifest)

    @staticmethod
    def withdraw(spark: SparkSession, folder: str) -> None:
        """Invalidate the manifest before modifying a folder, so old and new artifacts never mix."""
        if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
            files.write_json(spark, f"{folder}/{MANIFEST_FILE}", None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Recommender":
        """Load a saved recommender. The folder is self-contained."""
        manifest = files.read_json(spark, f"{folder}/{MANIFEST_FILE}")
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no completely saved recommender.")
        tables, *models = run_concurrently(
            spark,
            partial(
                FeatureTables.load,
                spark,
                folder,
                manifest["factor_count"],
                ENCODED_TABLES,
            ),
            *(
                partial(MODEL_REGISTRY[name].load, spark, f"{folder}/models")
                for name in manifest["models"]
            ),
        )
        layout = FeatureLayout(**manifest["layout"])
        return cls(
            tables, layout, models, manifest["training_duration"], manifest["version"]
        )


class TrainingSet:
    """The joined training rows as feature vectors, checkpointed once and shared by all models.

    A large dataset stores binned features instead, and its ``rows`` hold only keys and targets.
    The binned data is written to ``folder`` (a new work folder by default). A fitted recommender
    does not depend on it.
    """

    def __init__(
        self,
        train: DataFrame,
        tables: FeatureTables,
        settings: TreeSettings,
        folder: str | None = None,
    ) -> None:
        spark = train.sparkSession
        joined_df = join_profile_rows(train, tables.users)
        row_count, duration, *holdout_flags = run_concurrently(
            spark,
            joined_df.count,
            partial(median_duration, joined_df),
            *(
                partial(model_cls.holdout, joined_df, settings)
                for model_cls in MODEL_REGISTRY.values()
            ),
        )
        fit_row_count = int(row_count * (1 - settings.holdout_fraction))
        if fit_row_count < 2:
            raise ValueError(
                f"Trees cannot be fitted and validated on {row_count} training rows."
            )
        self._settings = settings
        self._duration = duration
        self._holdouts = dict(zip(MODEL_REGISTRY.values(), holdout_flags, strict=True))

        Recommender.withdraw(spark, tables.folder)
        dim_dfs = (tables.users, tables.videos)
        non_holdout_df = joined_df.filter(~reduce(or_, holdout_flags))
        like_rate = non_holdout_df.agg(F.avg("liked")).first()[0] or 0.0
        lifts_df = compute_level_lifts(
            non_holdout_df, *dim_dfs, like_rate, settings.min_level_rows
        )
        lifts_df = write_table(lifts_df, tables.folder, "models/level_lifts")

        # Spark caps a tree's bin count at its number of training rows.
        self._layout = FeatureLayout.learn(
            *dim_dfs, lifts_df, min(settings.max_bins, fit_row_count)
        )
        self._tables = tables.encoded(self._layout, lifts_df)
        views = fill_duration(train, duration)
        self._row_count = row_count
        self._binned: BinnedRows | None = None
        self._margins: dict[str, BinnedRows] = {}
        if row_count > MAX_VECTOR_ROWS and settings.max_bins <= MAX_BINS:
            self.rows = joined_df.select(*CANDIDATE_KEY, *TARGET_COLUMNS)
            self._binned = self._bin(views, folder or new_work_folder(spark, "binned"))
        else:
            self.rows = self._pinned(views, row_count)

    def _bin(self, views: DataFrame, folder: str) -> BinnedRows:
        """Join the views to their features and write them binned, with per-model holdout flags."""
        # Spark cannot prune columns through the tiled join, so it would otherwise shuffle them all.
        views = views.select(
            "row_id", "user_id", "video_id", *VIEW_FEATURES, *TARGET_COLUMNS
        )
        bins = self._learn_bins(views)
        holdout_flags = [
            flag.alias(model_cls.name) for model_cls, flag in self._holdouts.items()
        ]

        def write_wave(wave_id: int, wave_df: DataFrame) -> BinnedRows:
            binned_df = self._tables.in_tiles(wave_df, self._layout, bins)
            binned_df = binned_df.select(
                *CANDIDATE_KEY, *TARGET_COLUMNS, *holdout_flags, "features"
            )
            return BinnedRows.store(binned_df, bins, f"{folder}/{wave_id}")

        waves = enumerate(_iter_user_waves(views, _wave_count(self._row_count)))
        return reduce(BinnedRows.union, (write_wave(*wave) for wave in waves))

    def _learn_bins(self, views: DataFrame) -> Bins:
        if self._row_count > BIN_EDGE_SAMPLE_ROWS:
            views = views.filter(
                by_chance(["row_id"], BIN_EDGE_SAMPLE_ROWS / self._row_count, seed=0)
            )
        arrow_table = (
            self._tables.with_feature_arrays(views, self._layout)
            .select("features")
            .toArrow()
        )
        values = arrow_table["features"].combine_chunks().flatten().to_numpy()
        sample = values.reshape(-1, len(self._layout.names))
        return Bins.learn(sample, self._layout.level_counts(), self._settings.max_bins)

    def _pinned(self, views: DataFrame, row_count: int) -> DataFrame:
        """Join the views to their features, then repartition deterministically and checkpoint.

        Spark trees choose bin edges by sampling each partition. Partitioning and row order thus
        depend only on the keys and row count, not on the file layout, join plan or cluster.
        """
        min_partitions = min(math.ceil(row_count / FEW_ROWS), FEW_PARTITIONS)
        num_partitions = max(math.ceil(row_count / ROWS_PER_PARTITION), min_partitions)
        wave_size = max(PARTITIONS_PER_WAVE, math.ceil(num_partitions / MAX_WAVES))
        partition_id = F.pmod(F.hash(*CANDIDATE_KEY), F.lit(num_partitions))

        def checkpoint_wave(
            vectors_df: DataFrame, partition_ids: Sequence[int]
        ) -> DataFrame:
            df = _compress_features(vectors_df).select(
                *CANDIDATE_KEY, *TARGET_COLUMNS, "features"
            )
            partitioned_df = df.repartitionById(
                len(partition_ids), partition_id - partition_ids[0]
            )
            return checkpointed(partitioned_df.sortWithinPartitions(*CANDIDATE_KEY))

        if num_partitions <= wave_size:
            return checkpoint_wave(
                self._tables.vectorise(views, self._layout), range(num_partitions)
            )

        keyed_df = join_profile_rows(views, self._tables.users).withColumn(
            "_partition", partition_id
        )
        keyed_df = stored(
            keyed_df.withColumnRenamed("profile_row", "_profile"), "views"
        )
        checkpointed_dfs = []
        for partition_ids in batched(range(num_partitions), wave_size):
            wave_df = keyed_df.filter(
                F.col("_partition").between(partition_ids[0], partition_ids[-1])
            )
            vectors_df = self._tables.vectorise(wave_df, self._layout).filter(
                "profile_row = _profile"
            )
            release_shuffles(views.sparkSession)
            checkpointed_dfs.append(checkpoint_wave(vectors_df, partition_ids))
            del vectors_df
        release_shuffles(views.sparkSession)
        return reduce(DataFrame.union, checkpointed_dfs)

    def fit(self) -> Recommender:
        """Fit the configured models concurrently and save them with a training summary."""
        spark = self.rows.sparkSession
        settings = self._settings
        fit_tasks = [
            partial(self._fit, model_cls)
            for model_cls in self._holdouts
            if model_cls.name in settings.models
        ]
        should_cache = self._binned is None and self._row_count <= MAX_CACHED_ROWS
        with cached(self.rows) if should_cache else nullcontext():
            models = run_concurrently(spark, *fit_tasks)
        summary = {model.name: model.summary() for model in models}
        pooling = {
            "min_level_rows": settings.min_level_rows,
            "shares": self._layout.pooled_shares,
        }
        files.write_json(
            spark,
            f"{self._tables.folder}/{SUMMARY_FILE}",
            summary | {"pooling": pooling},
        )

        version = uuid.uuid4().hex
        recommender = Recommender(
            self._tables, self._layout, models, self._duration, version
        )
        recommender.save()
        return recommender

    def _fit(self, model_cls: type[BoostedTrees]) -> BoostedTrees:
        name = model_cls.name
        is_holdout = self._holdouts[model_cls]
        settings = self._settings
        if self._binned is None:
            return model_cls.fit(self.rows, is_holdout, settings)
        model, self._margins[name] = model_cls.fit_binned(self._binned, name, settings)
        return model

    def held_out(self, model: BoostedTrees) -> DataFrame:
        """Return the holdout rows that the model was validated on."""
        return self.rows.filter(self._holdouts[type(model)])

    def scored_by(self, model: BoostedTrees) -> DataFrame:
        """Return the key, target, ``in_holdout`` flag and model score of every training row."""
        is_holdout = self._holdouts[type(model)].alias("in_holdout")
        if self._binned is None:
            scored_df = model.score(self.rows)
        else:
            margins_df = self._margins[model.name].table(
                [*CANDIDATE_KEY, *TARGET_COLUMNS]
            )
            scored_df = model.with_score(margins_df, F.col("margin_0"))
        return scored_df.select(
            *CANDIDATE_KEY, model.target, is_holdout, f"{model.name}_score"
        )


def _wave_count(row_count: int) -> int:
    num_waves = math.ceil(row_count / (ROWS_PER_PARTITION * PARTITIONS_PER_WAVE))
    return min(max(num_waves, 1), MAX_WAVES)


def _iter_user_waves(views: DataFrame, num_waves: int) -> Iterator[DataFrame]:
    """Split views into waves by ``user_id`` hash, releasing shuffle files between waves."""
    for wave_id in range(num_waves):
        release_shuffles(views.sparkSession)
        yield views.filter(F.pmod(F.xxhash64("user_id"), F.lit(num_waves)) == wave_id)
    release_shuffles(views.sparkSession)


def _compress_features(df: DataFrame) -> DataFrame:
    """Make ``features`` sparse where smaller, as every boosting round checks each stored value."""
    assembler = VectorAssembler(inputCols=["dense"], outputCol="features")
    return assembler.transform(df.withColumnRenamed("features", "dense")).drop("dense")
