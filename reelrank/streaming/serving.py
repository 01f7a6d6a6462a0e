"""Streaming jobs for the models: confidence updates, top-k lists, enrichment and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.models.recommender import Recommender
from reelrank.operators.enrichment import fill_duration, join_side_features
from reelrank.operators.interactions import (
    build_confidence_matrix,
    parse_views,
    prepare_log,
    ratio_cap,
)
from reelrank.operators.ranking import (
    mean_ratio,
    rerank,
    build_score_table,
    select_top,
    view_count,
    join_scores,
)
from reelrank.session import scratch_folder, create_small_dataframe
from reelrank.sources import files
from reelrank.sources.batch_store import BatchStore, KeyedTable
from reelrank.streaming.job import StreamJob, build_exactly_once_writer

_LIST_SCHEMA = (
    "user_id long, row_id long, video_id long, select_score long, rerank_score double, "
    "select_rank int, pos int"
)
_SCORED_SCHEMA = (
    "row_id long, profile_row long, user_id long, video_id long, cold boolean, "
    "als_score double, classifier_score double, regressor_score double"
)


def confidence_job(views: DataFrame, train_log: DataFrame, folder: str) -> StreamJob:
    """Build a job that merges incoming views into the confidence matrix of a raw training log.

    The log's watch ratio cap is stored with the initial matrix and applied to all later views.
    """
    spark = views.sparkSession
    key_columns = ["user_id", "video_id"]

    def sum_by_key(df: DataFrame) -> DataFrame:
        measures = ("views", "new_views", "confidence")
        return df.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    table = KeyedTable(spark, folder, sum_by_key)
    if table.store.last_batch() < 0:
        cap = ratio_cap(parse_views(train_log))
        matrix_df = build_confidence_matrix(prepare_log(train_log, cap))
        initial_df = matrix_df.selectExpr(
            *key_columns, "views", "0L AS new_views", "confidence"
        )
        table.upsert(
            0, initial_df, cap=create_small_dataframe(spark, [(cap,)], "cap double")
        )
    else:
        cap = table.store.read("cap").first().cap

    def commit(batch_id: int, batch_df: DataFrame) -> None:
        table.upsert(
            batch_id,
            sum_by_key(
                build_confidence_matrix(batch_df).withColumn(
                    "new_views", F.col("views")
                )
            ),
        )

    stream_df = prepare_log(views, cap).select(*key_columns, "watch_ratio_clipped")
    return StreamJob(
        build_exactly_once_writer(stream_df, table.store, commit), table.read
    )


def top_candidates_job(
    candidates: DataFrame, train_log: DataFrame, folder: str, count: int = 10
) -> StreamJob:
    """Build a job that maintains each user's top ``count`` candidates.

    Candidates are selected by training popularity and reranked by mean watch ratio. Scores are
    fixed at initialization, so an evicted candidate can never re-enter a list, and the stored
    lists are the only state needed.
    """
    spark = candidates.sparkSession

    def select_and_rerank(scored_df: DataFrame) -> DataFrame:
        top_df = rerank(
            select_top(scored_df, "select_score", count), "rerank_score", ["user_id"]
        )
        return top_df.select(*StructType.fromDDL(_LIST_SCHEMA).names)

    table = KeyedTable(spark, folder, select_and_rerank)
    if table.store.last_batch() < 0:
        train_scores_df = build_score_table(
            prepare_log(train_log),
            "video_id",
            select_score=view_count(),
            rerank_score=mean_ratio(),
        )
        table.upsert(
            0, create_small_dataframe(spark, [], _LIST_SCHEMA), scores=train_scores_df
        )
    scores_df = table.store.read("scores")

    def commit(batch_id: int, batch_df: DataFrame) -> None:
        table.upsert(batch_id, select_and_rerank(join_scores(batch_df, scores_df)))

    stream_df = candidates.select("row_id", "user_id", "video_id")
    return StreamJob(
        build_exactly_once_writer(stream_df, table.store, commit), table.read
    )


def enrichment_job(
    views: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    duration: float | None,
    folder: str,
) -> StreamJob:
    """Build a job that joins incoming views to stored feature tables and appends the result.

    Missing durations are filled with the fixed default ``duration``.
    """
    spark = views.sparkSession
    stream_df = fill_duration(parse_views(views), duration).drop(
        "view_time", "watch_ratio_original"
    )
    empty_df = create_small_dataframe(spark, [], stream_df.schema.toDDL())
    store = BatchStore(spark, folder)
    store.create({"rows": join_side_features(empty_df, users, videos).schema})

    def commit(batch_id: int, batch_df: DataFrame) -> None:
        store.commit(batch_id, {"rows": join_side_features(batch_df, users, videos)})

    return StreamJob(
        build_exactly_once_writer(stream_df, store, commit), lambda: store.read("rows")
    )


def scoring_job(views: DataFrame, model_folder: str, folder: str) -> StreamJob:
    """Build a job that scores incoming views with a saved recommender and appends the scores.

    Missing durations are imputed with the training median, so scores do not depend on batch
    boundaries. Restarting with a different model version raises ``ValueError``, so a table never
    mixes scores from different versions.
    """
    spark = views.sparkSession
    schema = StructType.fromDDL(_SCORED_SCHEMA)
    recommender = Recommender.load(spark, model_folder)
    stored_version = files.read_json(spark, f"{folder}/_model_version")
    if stored_version is None:
        files.write_json(spark, f"{folder}/_model_version", recommender.version)
    elif stored_version != recommender.version:
        raise ValueError(
            f"{folder} holds the scores of other models; score into a new folder."
        )
    store = BatchStore(spark, folder)
    store.create({"scores": schema})

    def commit(batch_id: int, batch_df: DataFrame) -> None:
        with scratch_folder(spark, "scores") as scratch:
            store.commit(
                batch_id,
                {"scores": recommender.score_arrivals(batch_df, schema.names, scratch)},
            )

    return StreamJob(
        build_exactly_once_writer(parse_views(views), store, commit),
        lambda: store.read("scores"),
    )
