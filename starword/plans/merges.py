"""Upsert and merge logic for combining incoming rows with stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from starword.operators.aggregates import pooled_aggregates
from starword.plans.rating_steps import filter_ratings_with_user

STORED = "stored"
DELIVERED = "delivered"


def merge_catalogs(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming movies into the stored catalogue and tag each row with a ``change_kind``."""
    old, new = col("old"), col("new")
    attributes = struct("title", "genres")
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        stored.select("movie_id", attributes.alias("old"))
        .join(incoming.select("movie_id", attributes.alias("new")), "movie_id", "full")
        .withColumns({"entry": coalesce(new, old), "change_kind": change_kind})
        .select("movie_id", "entry.*", "change_kind")
    )


def rating_candidates(ratings: DataFrame, source: str) -> DataFrame:
    """Select the ratings eligible to be a user's latest and tag them with their ``source``."""
    tagged = filter_ratings_with_user(ratings).withColumn("source", lit(source))
    return tagged.select("user_id", "movie_id", "rating", "ts", "source")


def latest_ratings(candidates: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user and movie, treating null timestamps as oldest.

    Ties go to the higher rating and then the stored row, so arrival order does not matter.
    """
    precedence = struct(
        "ts", "rating", (col("source") == STORED).alias("is_stored"), "source"
    )
    latest = candidates.groupBy("user_id", "movie_id").agg(
        F.max(precedence).alias("winner")
    )
    return latest.select(
        "user_id", "movie_id", "winner.rating", "winner.ts", "winner.source"
    )


def pooled_shard_totals(totals: DataFrame) -> DataFrame:
    """Merge each movie's totals from different shards."""
    return totals.groupBy("movie_id").agg(
        *pooled_aggregates(),
        F.sum("num_shards").alias("num_shards"),
        F.max("last_shard").alias("last_shard"),
    )


def added_word_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add incoming word counts to the stored counts, per category and word.

    ``freq_before`` is the stored count and ``freq`` is the new total.
    """
    combined = stored.withColumn("freq_before", col("freq")).unionByName(
        incoming.withColumn("freq_before", lit(0))
    )
    return combined.groupBy("category", "word").agg(
        F.sum("freq_before").alias("freq_before"), F.sum("freq").alias("freq")
    )
