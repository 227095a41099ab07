"""Data quality checks for input that the reports silently drop, misparse or double-count."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    split,
    when,
)

from starword.functions.numbers import RATING_SCALE
from starword.functions.parsing import (
    comma_fields,
    is_finite,
    to_integer,
    to_number,
    trim,
)
from starword.functions.text import tokens
from starword.functions.times import is_valid_timestamp
from starword.operators.joins import lookup_join
from starword.operators.rows import union_shards, with_columns_once
from starword.plans.review_labels import NEGATIVE, POSITIVE
from starword.plans.review_words import keep_stopwords, tokenize_reviews
from starword.sources import records
from starword.sources.records import field


def malformed_lines(lines_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return the malformed lines of sources in ``LINE_CHECKS``, each with its first error."""
    malformed_dfs = []
    for source, lines in lines_by_source.items():
        fields, reason = LINE_CHECKS[source](col("line"))
        validated = with_columns_once(
            lines.withColumn("fields", fields), {"reason": reason}
        )
        results = validated.select(
            lit(source).alias("source"), "line_no", "line", "reason"
        )
        malformed_dfs.append(results.dropna(subset="reason"))
    return union_shards(*malformed_dfs)


def _check_blank_or_short(line: Column, min_fields: int) -> Column:
    return when(line == "", "blank").when(size("fields") < min_fields, "too_few_fields")


def _check_rating_line(line: Column) -> tuple[Column, Column]:
    return comma_fields(line), (
        _check_blank_or_short(trim(line), records.MIN_RATING_FIELDS)
        .when(to_integer(field(1)).isNull(), "bad_id")
        .when(to_number(field(2)).isNull(), "bad_rating")
    )


def _check_movie_line(line: Column) -> tuple[Column, Column]:
    reason = _check_blank_or_short(trim(line), records.MIN_MOVIE_FIELDS)
    return split(line, ","), reason.when(to_integer(field(0)).isNull(), "bad_id")


def _check_user_line(line: Column) -> tuple[Column, Column]:
    return comma_fields(line), (
        _check_blank_or_short(trim(line), records.MIN_USER_FIELDS)
        .when(to_integer(field(0)).isNull(), "bad_id")
        .when(to_integer(field(2), "int").isNull(), "bad_age")
    )


def _check_review_line(line: Column) -> tuple[Column, Column]:
    num_fields = len(records.REVIEW_FIELDS)
    reason = _check_blank_or_short(line, num_fields)
    return split(line, ";"), reason.when(size("fields") > num_fields, "too_many_fields")


# Validator per source. Each returns the expressions for a line's ``fields`` and its error reason.
LINE_CHECKS: dict[str, Callable[[Column], tuple[Column, Column]]] = {
    "rating_lines": _check_rating_line,
    "movie_lines": _check_movie_line,
    "user_lines": _check_user_line,
    "review_lines": _check_review_line,
}


def rating_shard_audit(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count the rows that fail each data quality check, per shard.

    ``users`` and ``movies`` may contain duplicates. Among identical rating rows, one in the lowest
    shard is treated as the original and the rest count as ``repeated_rows``.
    """
    dedup_keys = ["user_id", "movie_id", "rating", "ts"]
    rows = ratings.groupBy(*dedup_keys, "shard").count()
    rows = rows.withColumn(
        "first_shard", F.min("shard").over(Window.partitionBy(*dedup_keys))
    )
    for key, dimension in {"movie_id": movies, "user_id": users}.items():
        known_ids = (
            dimension.select(key).distinct().withColumn(f"known_{key}", lit(True))
        )
        rows = lookup_join(rows, known_ids, [key], "left", hot_keys_from=ratings)

    rating = col("rating")
    has_finite_rating = is_finite(rating).eqNullSafe(True)
    checks = {
        "total_rows": lit(True),
        "null_user": isnull("user_id"),
        "null_movie": isnull("movie_id"),
        "unusable_rating": ~has_finite_rating,
        "off_scale": has_finite_rating & ~rating.isin(RATING_SCALE),
        "bad_time": ~is_valid_timestamp(col("ts")).eqNullSafe(True),
        "unknown_user": isnotnull("user_id") & isnull("known_user_id"),
        "unknown_movie": isnotnull("movie_id") & isnull("known_movie_id"),
    }
    counts = [
        F.sum(col("count") * flag.cast("int")).alias(name)
        for name, flag in checks.items()
    ]
    num_unique = count_if(col("shard").eqNullSafe(col("first_shard")))
    return rows.groupBy("shard").agg(
        *counts, (F.sum("count") - num_unique).alias("repeated_rows")
    )


def unmatched_ids(
    ratings: DataFrame, user_rows: DataFrame, movie_rows: DataFrame
) -> DataFrame:
    """Return ids found only in the ratings or only in a dimension table, with their row counts."""

    def find_unmatched(
        key: str, dimension: DataFrame, orphan_kind: str, unused_kind: str
    ) -> DataFrame:
        combined = ratings.select(key, lit(True).alias("rated")).unionByName(
            dimension.select(key, lit(False).alias("rated"))
        )
        kind = when(bool_and("rated"), orphan_kind).when(~bool_or("rated"), unused_kind)
        by_id = combined.groupBy(col(key).alias("id"))
        return by_id.agg(kind.alias("kind"), count("*").alias("num_rows")).dropna()

    return union_shards(
        find_unmatched("movie_id", movie_rows, "unknown_movie", "unrated_movie"),
        find_unmatched("user_id", user_rows, "unknown_user", "silent_user"),
    ).select("kind", "id", "num_rows")


def annotation_conflicts(reviews: DataFrame) -> DataFrame:
    """Find reviews with conflicting sentiment labels for the same category and aspect."""
    sentiments = col("sentiments")
    is_opposed = array_contains(sentiments, POSITIVE) & array_contains(
        sentiments, NEGATIVE
    )
    return (
        reviews.dropna(subset=["id", "sentiment"])
        .groupBy("id", "category", "aspect")
        .agg(
            sort_array(collect_set("sentiment")).alias("sentiments"),
            count("*").alias("num_rows"),
        )
        .filter(size(sentiments) > 1)
        .withColumn("opposed", is_opposed)
    )


def stopword_list_audit(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count how often each stopword is listed and how many tokens it removes.

    ``can_match`` is true only if the entry tokenizes to a single token equal to itself.
    """
    stopword = col("stopword")
    entry_counts = (
        stopwords.dropna().groupBy(stopword).agg(count("*").alias("times_listed"))
    )
    stopword_tokens = keep_stopwords(tokenize_reviews(reviews), stopwords)
    removed_counts = stopword_tokens.groupBy(col("word").alias("stopword")).count()
    return entry_counts.join(removed_counts, "stopword", "left").select(
        "stopword",
        "times_listed",
        (tokens(stopword) == array(stopword)).alias("can_match"),
        coalesce("count", lit(0)).alias("tokens_removed"),
    )
