"""Rating trends and sessionization.

All window functions run over daily, monthly or per-period aggregates, so the partition size for a
movie, genre or user is bounded by the time range rather than the number of ratings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    month,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from starword.operators.aggregates import mean_and_count, pooled_aggregates
from starword.plans.rating_steps import join_genres, filter_dated_ratings

SESSION_GAP_SECONDS = 1800
# Period length for the first merge stage, in multiples of the session gap (one week by default).
GAPS_PER_PERIOD = 336


def genre_daily_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count, sum and average of ratings per genre and UTC date."""
    daily_totals = join_genres(_daily_movie_totals(ratings), movies)
    return daily_totals.groupBy("genre", "rating_date").agg(*pooled_aggregates())


def genre_monthly_trend(
    ratings: DataFrame, movies: DataFrame, months: int = 3
) -> DataFrame:
    """Return each genre's average rating per calendar month.

    Also includes the previous month's average and the average over the trailing ``months``.
    """
    month_start = trunc("rating_date", "month").alias("month_start")
    per_movie = mean_and_count(filter_dated_ratings(ratings), ["movie_id", month_start])
    monthly = (
        join_genres(per_movie, movies)
        .groupBy("genre", "month_start")
        .agg(*pooled_aggregates())
    )

    month_index = year("month_start") * 12 + month("month_start")
    genre_window = Window.partitionBy("genre").orderBy(month_index)
    trailing_window = genre_window.rangeBetween(1 - months, 0)
    trailing_avg = F.sum("rating_sum").over(trailing_window) / F.sum(
        "total_ratings"
    ).over(trailing_window)
    return monthly.select(
        "genre",
        "month_start",
        "total_ratings",
        "avg_rating",
        F.max("avg_rating")
        .over(genre_window.rangeBetween(-1, -1))
        .alias("previous_avg"),
        trailing_avg.alias("trailing_avg"),
    )


def movie_running_average(ratings: DataFrame) -> DataFrame:
    """Return each movie's cumulative rating count and average through each day it was rated."""
    return _daily_totals_with_window(
        ratings, Window.unboundedPreceding, 0, "total_ratings", "avg_rating"
    )


def rating_burst_days(
    ratings: DataFrame, min_count: int = 10, factor: int = 5, prior_days: int = 30
) -> DataFrame:
    """Find days on which a movie's rating count spikes.

    A spike has at least ``min_count`` ratings and more than ``factor`` times the movie's average
    daily count over the preceding ``prior_days``.
    """
    daily_totals = _daily_totals_with_window(
        ratings, -prior_days, -1, "prior_ratings", "prior_avg"
    )
    is_spike = col("day_ratings") * prior_days > col("prior_ratings") * factor
    return daily_totals.filter((col("day_ratings") >= min_count) & is_spike)


def single_rating_sessions(ratings: DataFrame) -> DataFrame:
    """Convert each dated rating with a user ID to a one-rating session for ``merge_sessions``."""
    return (
        filter_dated_ratings(ratings)
        .filter(col("user_id").isNotNull())
        .select(
            "user_id",
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            lit(1).cast("bigint").alias("total_ratings"),
            col("rating").alias("rating_sum"),
            col("rating").alias("avg_rating"),
        )
    )


def merge_sessions(sessions: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap`` seconds apart.

    Sessions are first merged within each user and period. Only sessions at a period boundary can
    extend into another period, so only those are shuffled to a single task per user.
    """
    period_seconds = gap * GAPS_PER_PERIOD
    period_start = col("period") * period_seconds
    merged = _merge_sessions(
        _split_sessions_by_period(sessions, period_seconds, gap),
        ["user_id", "period"],
        gap,
    )
    at_boundary = (col("first_ts") < period_start + gap) | (
        col("last_ts") >= period_start + period_seconds - gap
    )
    boundary_sessions = _merge_sessions(merged.filter(at_boundary), ["user_id"], gap)
    return merged.filter(~at_boundary).drop("period").unionByName(boundary_sessions)


def _split_sessions_by_period(
    sessions: DataFrame, period_seconds: int, gap: int
) -> DataFrame:
    """Split each session into one fragment per ``period`` it spans, with the totals on the first.

    Fragments that start in the same ``gap``-second bucket always belong to the same session, so
    they are pre-aggregated.
    """
    periods = sequence(
        *[floor(col(name) / period_seconds) for name in ("first_ts", "last_ts")]
    )
    period_start = col("period") * period_seconds
    is_first = col("first_ts") >= period_start
    totals = {
        name: when(is_first, col(name)) for name in ("total_ratings", "rating_sum")
    }
    period_end = period_start + period_seconds
    bounds = {
        "first_ts": greatest("first_ts", period_start),
        "last_ts": least("last_ts", period_end),
    }
    fragments = sessions.withColumn("period", explode(periods)).withColumns(
        totals | bounds
    )
    time_bucket = floor(col("first_ts") / gap).alias("stretch")
    return fragments.groupBy("user_id", "period", time_bucket).agg(
        *_session_merge_aggregates()
    )


def _merge_sessions(sessions: DataFrame, keys: list[str], gap: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_ts")
    max_prior_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("after_break", col("first_ts") - max_prior_end > gap)
        .withColumn("session", count_if("after_break").over(window))
        .groupBy(*keys, "session")
        .agg(*_session_merge_aggregates())
        .drop("session")
    )


def _session_merge_aggregates() -> list[Column]:
    bounds = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    return bounds + pooled_aggregates()


def _daily_movie_totals(ratings: DataFrame) -> DataFrame:
    return mean_and_count(filter_dated_ratings(ratings), ["movie_id", "rating_date"])


def _daily_totals_with_window(
    ratings: DataFrame, start: int, end: int, count: str, mean: str
) -> DataFrame:
    """Return each movie's rating count and average, per day and over a window of days.

    ``start`` and ``end`` are day offsets from the current row. ``count`` and ``mean`` name the
    output columns for the window aggregates.
    """
    window = Window.partitionBy("movie_id").orderBy(unix_date("rating_date"))
    window_count, window_sum = (
        F.sum(column).over(window.rangeBetween(start, end))
        for column in ("total_ratings", "rating_sum")
    )
    return _daily_movie_totals(ratings).select(
        "movie_id",
        "rating_date",
        col("total_ratings").alias("day_ratings"),
        col("avg_rating").alias("day_avg"),
        coalesce(window_count, lit(0)).alias(count),
        (window_sum / window_count).alias(mean),
    )
