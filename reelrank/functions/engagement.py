"""Column expressions for view events: time features, like labels and relevance gains."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A view counts as a like if its watch time exceeds the video's duration.
LIKE_THRESHOLD = 1.0

UNKNOWN_TIME_PART = -1


def hour_of_day(time: Column) -> Column:
    """Return the hour (0 to 23), or -1 for a null timestamp."""
    return F.coalesce(F.hour(time), F.lit(UNKNOWN_TIME_PART)).cast("tinyint")


def day_of_week(time: Column) -> Column:
    """Return the weekday (0 for Monday to 6 for Sunday), or -1 for a null timestamp."""
    return F.coalesce(F.weekday(time), F.lit(UNKNOWN_TIME_PART)).cast("tinyint")


def hour_start(time: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    return F.make_timestamp_ntz(
        F.year(time),
        F.month(time),
        F.dayofmonth(time),
        F.hour(time),
        F.lit(0),
        F.lit(0),
    )


def like_label(watch_ratio: Column, threshold: float = LIKE_THRESHOLD) -> Column:
    """Return 1 if the watch ratio is strictly above the threshold, else 0."""
    return F.when(watch_ratio > threshold, 1).otherwise(0).cast("tinyint")


def clip_watch_ratio(watch_ratio: Column, cap: float) -> Column:
    """Clip the watch ratio to ``[0, cap]``, applying the lower bound first."""
    return F.least(F.greatest(watch_ratio, F.lit(0.0)), F.lit(cap))


def relevance_gain(liked: Column, watch_ratio: Column) -> Column:
    """Return the already clipped watch ratio as the gain for a liked view, else 0."""
    return F.when(liked == 1, watch_ratio).otherwise(0.0)


def discounted_gain(gain: Column, position: Column) -> Column:
    """Apply the DCG log discount to a gain at a 1-based rank position."""
    return gain / F.log2(position + 1)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
