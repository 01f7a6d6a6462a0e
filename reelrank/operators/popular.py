"""Fallback recommendations: the most-watched videos that a user has not seen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.numbering import add_row_number
from reelrank.operators.skew import star_join, top_n_per_key
from reelrank.session import stored

# Ranks per page of the popularity ranking. A user's seen videos on a page fit in one 64-bit mask.
PAGE_SIZE = 64


def popular_unseen(users: DataFrame, train_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most popular unseen videos for each of the distinct ``users``.

    Avoids a cross join with the full catalogue. A user who has seen n videos only needs the first
    n + ``top_n`` ranks, each tracked as one bit. The cost therefore scales with the log size,
    and the result is still exact.
    """
    view_counts = train_df.groupBy("video_id").agg(F.count("*").alias("views"))
    ranking = add_row_number(view_counts, [F.desc("views"), "video_id"], "place")
    rank_limit = F.least(
        F.coalesce("count", F.lit(0)) + top_n, F.lit(ranking.count())
    ).alias("reach")
    activity = users.select("user_id").join(
        train_df.groupBy("user_id").count(), "user_id", "left"
    )
    user_limits = stored(
        activity.select("user_id", rank_limit).filter("reach > 0"), "reaches"
    )
    within_limit = F.col("place") < (user_limits.agg(F.max("reach")).first()[0] or 0)
    ranking = stored(ranking.filter(within_limit), "chart")

    pairs = train_df.select(
        "user_id", "video_id", F.xxhash64("user_id", "video_id").alias("pair")
    )
    video_ranks = ranking.select("video_id", "place")
    seen_bits = (
        star_join(
            pairs, ("video_id", video_ranks), ("user_id", user_limits), spread_by="pair"
        )
        .filter("place < reach")
        .selectExpr(
            "user_id",
            f"place div {PAGE_SIZE}",
            f"shiftleft(1L, int(place % {PAGE_SIZE}))",
            "reach",
        )
    )
    page_index = F.explode(F.expr(f"sequence(0L, (reach - 1) div {PAGE_SIZE})")).alias(
        "page"
    )
    page_bitmasks = (
        user_limits.select("user_id", page_index, F.lit(0).alias("seen"), "reach")
        .union(seen_bits)
        .groupBy("user_id", "page", "reach")
        .agg(F.bit_or("seen").alias("seen"))
    )
    page_start = F.col("page") * PAGE_SIZE
    page_ranks = F.sequence(page_start, F.least(page_start + PAGE_SIZE, "reach") - 1)
    unseen_ranks = F.filter(
        page_ranks, lambda rank: F.getbit("seen", (rank - page_start).cast("int")) == 0
    )
    first_unseen = F.explode(F.slice(unseen_ranks, 1, top_n)).alias("place")
    candidates = stored(page_bitmasks.select("user_id", first_unseen), "open_places")
    top_ranks = top_n_per_key(
        candidates, "user_id", ["place"], top_n, "pos", spread_by="place"
    )
    recommendations = star_join(top_ranks, ("place", ranking), spread_by="user_id")
    return recommendations.select("user_id", "pos", "video_id", "views")
