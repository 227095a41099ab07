"""Streaming rating metrics. Each function starts its stream and returns immediately."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starword.functions.parsing import is_finite
from starword.operators.aggregates import pooled_aggregates
from starword.plans import audiences, trends
from starword.plans.rating_steps import attach_titles, movie_totals
from starword.runtime.filesystem import join_path
from starword.runtime.sizing import shuffle_partitions
from starword.sources.records import parse_ratings
from starword.sources.stored_tables import AppendTable, KeyedTable
from starword.streaming.runner import (
    StreamingResult,
    append_to_parquet,
    deduplicate_stream,
    start_table_updates,
)
from starword.streaming.votes import VOTE_DELTA_SCHEMA, compute_vote_deltas

TOTALS_SCHEMA = "total_ratings bigint, rating_sum double, avg_rating double"
RATING_DEDUP_COLUMNS = ("user_id", "movie_id", "rating", "ts")
# With typical 128 MB partitions, each vote bucket holds about 1 MB.
VOTE_BUCKETS_PER_PARTITION = 128


def movie_rating_stats(
    lines: DataFrame, movies: DataFrame, output: str, every: str | None = None
) -> StreamingResult:
    """Maintain each movie's title, rating count and average from a stream of raw rating lines.

    The totals are kept in Spark's state store, and each micro-batch emits only the updated movies.
    """
    schema = "movie_id bigint, title string, total_ratings bigint, avg_rating double"
    stats_table = KeyedTable(
        lines.sparkSession, join_path(output, "movies"), schema, ("movie_id",)
    )

    def upsert_batch(step: str, updated_totals: DataFrame) -> None:
        stats_table.merge(step, attach_titles(updated_totals, movies))

    totals = movie_totals(parse_ratings(lines))
    return StreamingResult(
        [start_table_updates(totals, stats_table, upsert_batch, every)],
        stats_table.read,
    )


def distinct_ratings(
    ratings: DataFrame, output: str, every: str | None = None
) -> StreamingResult:
    """Deduplicate ratings and append each one once, no matter how late its duplicates arrive.

    A rating with a null or non-finite value cannot be reliably deduplicated, so it is written to
    ``quarantine`` instead.
    """
    is_valid = is_finite(col("rating")).eqNullSafe(True)
    for column in RATING_DEDUP_COLUMNS:
        is_valid &= col(column).isNotNull()
    schema = "user_id bigint, movie_id bigint, rating double, ts bigint"
    table = AppendTable(ratings.sparkSession, join_path(output, "ratings"), schema)
    new_ratings = deduplicate_stream(
        ratings.filter(is_valid).select(*RATING_DEDUP_COLUMNS)
    )
    queries = [
        start_table_updates(new_ratings, table, table.append, every),
        append_to_parquet(
            ratings.filter(~is_valid), join_path(output, "quarantine"), every
        ),
    ]
    return StreamingResult(queries, table.read)


def genre_daily_ratings(
    ratings: DataFrame, movies: DataFrame, output: str, every: str | None = None
) -> StreamingResult:
    """Maintain the rating count and average per genre and UTC day, including late ratings."""
    table = _create_totals_table(
        ratings.sparkSession,
        join_path(output, "genre_days"),
        "genre string, rating_date date",
    )
    return _start_totals_stream(
        ratings, table, partial(trends.genre_daily_ratings, movies=movies), every
    )


def segment_ratings(
    ratings: DataFrame, users: DataFrame, output: str, every: str | None = None
) -> StreamingResult:
    """Maintain the count and average per movie, gender and age group, excluding unknown users."""
    key_schema = "movie_id bigint, gender string, age_group string"
    table = _create_totals_table(
        ratings.sparkSession, join_path(output, "segments"), key_schema
    )
    return _start_totals_stream(
        ratings, table, partial(audiences.segment_totals, users=users), every
    )


def rating_sessions(
    ratings: DataFrame, output: str, every: str | None = None
) -> StreamingResult:
    """Maintain each user's rating sessions. A late rating may extend a session or merge two."""
    schema = f"user_id bigint, first_ts bigint, last_ts bigint, {TOTALS_SCHEMA}"
    path = join_path(output, "sessions")
    table = KeyedTable(
        ratings.sparkSession, path, schema, ("user_id",), trends.merge_sessions
    )
    return _start_totals_stream(ratings, table, trends.single_rating_sessions, every)


def current_movie_ratings(
    ratings: DataFrame, output: str, every: str | None = None
) -> StreamingResult:
    """Maintain each movie's average rating with one vote per user: their latest rating.

    The votes are kept in Spark's state store. The table stores vote counts per movie and rating
    value, so retracting even an extreme vote leaves no floating-point error in the average.
    """
    spark = ratings.sparkSession
    keys = ("movie_id", "rating")
    table = KeyedTable(
        spark, join_path(output, "tallies"), VOTE_DELTA_SCHEMA, keys, _merge_vote_deltas
    )

    def read_movie_stats() -> DataFrame:
        avg_rating = F.sum(col("rating") * col("votes")) / F.sum("votes")
        aggregates = [F.sum("votes"), avg_rating, F.sum("changed_users")]
        movie_stats = table.read().groupBy("movie_id").agg(*aggregates)
        return movie_stats.toDF("movie_id", "num_users", "avg_rating", "changed_users")

    deltas = compute_vote_deltas(
        ratings, *_get_bucket_and_partition_counts(spark, join_path(output, "layout"))
    )
    return StreamingResult(
        [start_table_updates(deltas, table, table.merge, every)], read_movie_stats
    )


def _get_bucket_and_partition_counts(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the bucket and state partition counts. Both are persisted on the first run."""
    layout_table = AppendTable(spark, path, "buckets bigint, partitions int")
    buckets = lit(VOTE_BUCKETS_PER_PARTITION * shuffle_partitions(spark)).alias(
        "buckets"
    )
    partitions = lit(spark.conf.get("spark.sql.shuffle.partitions")).alias("partitions")
    layout_table.append(
        "first-start", spark.range(0, 1, numPartitions=1).select(buckets, partitions)
    )
    layout = layout_table.read().first()
    # Earlier versions stored only the bucket count.
    return (
        layout.buckets,
        layout.partitions or layout.buckets // VOTE_BUCKETS_PER_PARTITION,
    )


def _merge_vote_deltas(tallies: DataFrame) -> DataFrame:
    aggregates = [F.sum(name).alias(name) for name in ("votes", "changed_users")]
    merged_df = tallies.groupBy("movie_id", "rating").agg(*aggregates)
    return merged_df.filter("votes <> 0 OR changed_users <> 0")


def _create_totals_table(spark: SparkSession, path: str, key_schema: str) -> KeyedTable:
    """Create a table that merges rating counts, sums and averages by key."""
    keys = tuple(StructType.fromDDL(key_schema).fieldNames())

    def merge_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*keys).agg(*pooled_aggregates())

    return KeyedTable(spark, path, f"{key_schema}, {TOTALS_SCHEMA}", keys, merge_totals)


def _start_totals_stream(
    ratings: DataFrame,
    table: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingResult:
    """Aggregate each micro-batch and merge it into a table.

    ``rating_sum`` is only needed for merging, so it is dropped from the result.
    """
    query = start_table_updates(
        ratings,
        table,
        lambda step, batch_df: table.merge(step, aggregate(batch_df)),
        every,
    )
    return StreamingResult([query], lambda: table.read().drop("rating_sum"))
