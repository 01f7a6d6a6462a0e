"""Two-stage ranking: select each user's top k by one score, then rerank them by another."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.engagement import discounted_gain, relevance_gain
from reelrank.functions.values import array_literal
from reelrank.operators.skew import star_join, top_n_per_key

LIST_KEY = ("user_id", "k")

# Score ties are broken by whichever of these columns are present.
TIE_BREAKERS = ("video_id", "row_id", "profile_row")

# Round mean scores so that floating-point summation order cannot affect tie-breaking.
SCORE_DECIMALS = 9


def view_count() -> Column:
    """Return an aggregate that scores a video's popularity by its view count."""
    return F.count("*")


def mean_ratio() -> Column:
    """Return an aggregate that scores a video's engagement by its mean clipped watch ratio."""
    return F.round(F.avg("watch_ratio_clipped"), SCORE_DECIMALS)


def build_score_table(train: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Compute model-free scores as named aggregates of the training rows per user or video."""
    return train.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def join_scores(candidates: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left-join each score table on its first column, filling missing scores with 0."""
    score_cols = [name for table in tables for name in table.columns[1:]]
    return star_join(
        candidates, *((table.columns[0], table) for table in tables)
    ).fillna(0, score_cols)


def select_top(scored_df: DataFrame, score_col: str, limit: int) -> DataFrame:
    """Return each user's top ``limit`` candidates, ranked from 1 in ``select_rank``."""
    order_by = [
        F.desc(score_col),
        *(name for name in TIE_BREAKERS if name in scored_df.columns),
    ]
    return top_n_per_key(scored_df, "user_id", order_by, limit, "select_rank")


def expand_by_cutoff(selected_df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Expand the selected candidates into one top-k list per user and cutoff ``k``."""
    cutoff = F.explode(array_literal(cutoffs, "int"))
    return selected_df.withColumn("k", cutoff).filter(
        F.col("select_rank") <= F.col("k")
    )


def rerank(
    df: DataFrame, score_col: str | None, list_key: Sequence[str] = LIST_KEY
) -> DataFrame:
    """Add ``pos``, the rank by ``score_col``, or the selection rank if no score is given."""
    if score_col is None:
        return df.withColumn("pos", F.col("select_rank"))
    window = Window.partitionBy(*list_key).orderBy(F.desc(score_col), "select_rank")
    return df.withColumn("pos", F.row_number().over(window))


def build_ranked_lists(
    scored_df: DataFrame, select_by: str, rerank_by: str | None, cutoffs: Sequence[int]
) -> DataFrame:
    """Build reranked top-k lists. Only selection shuffles; after it, rows per user are bounded."""
    return rerank(
        expand_by_cutoff(select_top(scored_df, select_by, max(cutoffs)), cutoffs),
        rerank_by,
    )


def with_running_gains(df: DataFrame) -> DataFrame:
    """Add ``hits``, the cumulative like count by position, and each row's ``discounted_gain``."""
    window = (
        Window.partitionBy(*LIST_KEY)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    gain = relevance_gain(F.col("liked"), F.col("watch_ratio_clipped"))
    return df.withColumns(
        {
            "hits": F.sum("liked").over(window),
            "discounted_gain": discounted_gain(gain, F.col("pos")),
        }
    )
