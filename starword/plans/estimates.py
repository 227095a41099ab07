"""Approximate aggregations using bounded-size sketches, for when an exact shuffle is too costly."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
    year,
)

from starword.operators.ordered import with_row_number
from starword.plans.rating_steps import (
    filter_ratings_with_user,
    filter_dated_ratings,
    enrich_ratings,
    explode_genres,
    genre_lists,
)
from starword.plans.review_words import clean_review_tokens

# Distinct-count sketches have 2 ** 14 buckets, for a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14
# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
TIMELINE_QUANTILES = {"ts_p10": 0.1, "ts_p50": 0.5, "ts_p90": 0.9}


def genre_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` (up to 16 KB) of user ids for each genre and UTC year."""
    genre_ratings = _ratings_with_genre(filter_dated_ratings(ratings), movies)
    by_genre_year = genre_ratings.groupBy(
        "genre", year("rating_date").alias("rating_year")
    )
    return by_genre_year.agg(hll_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("sketch"))


def genre_audience(sketches: DataFrame) -> DataFrame:
    """Estimate each genre's distinct users per year and overall from yearly sketches.

    The all-years row has a null ``rating_year``. The standard error is about 0.8%.
    """
    grouped = sketches.groupingSets(
        [["genre", "rating_year"], ["genre"]], "genre", "rating_year"
    )
    return grouped.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users")
    )


def genre_audience_overlap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate, for each genre pair, how many users rated either genre and how many rated both.

    Each genre is aggregated into one theta sketch, so the self-join runs on sketches instead of
    users. Both estimates have a standard error of about 0.8% of the union size.
    """
    sketches = (
        _ratings_with_genre(ratings, movies)
        .groupBy("genre")
        .agg(theta_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("sketch"))
    )
    indexed = with_row_number(sketches, [], ["genre"], "number")
    preceding_indices = explode(sequence(lit(0), col("number") - 1))
    sketches_b = indexed.select("genre", "sketch", preceding_indices).toDF(
        "genre_b", "b", "number"
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", LOG_SKETCH_SIZE))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    pairs = sketches_b.join(indexed.toDF("genre_a", "a", "number"), "number")
    return pairs.withColumn("approx_either", union_size).select(
        "genre_a",
        "genre_b",
        "approx_either",
        least(intersection_size, "approx_either").alias("approx_both"),
    )


def review_counts(reviews: DataFrame) -> DataFrame:
    """Count rows and estimate distinct reviews per category, aspect and sentiment in one pass.

    Row counts are exact; distinct review counts have a standard error of about 0.8%.
    """
    # Hash the id, because the sketch would skip an empty string.
    review_key = when(col("id").isNotNull(), xxhash64("id")).alias("review_key")
    labels = reviews.unpivot(
        review_key, ["category", "aspect", "sentiment"], "label_kind", "label"
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("review_key", LOG_SKETCH_SIZE))
    return labels.groupBy("label_kind", "label").agg(
        count("*").alias("num_rows"), estimate.alias("approx_reviews")
    )


def frequent_words(
    reviews: DataFrame,
    stopwords: DataFrame,
    min_share: float = 0.001,
    error: float = 0.0001,
) -> DataFrame:
    """Find the words above ``min_share`` of all occurrences, using a frequent-items sketch.

    There are no false negatives, and each count is overestimated by at most ``error`` times the
    total word count. Memory usage depends only on ``error``, not on the vocabulary size.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be positive and less than half of min_share")
    # The sketch overestimates by at most 3.5 / num_counters of the total count.
    num_counters = math.ceil(3.5 / error)
    max_words = math.ceil(1 / (min_share - error))

    words = clean_review_tokens(reviews.dropna(subset="id"), stopwords)
    partial_sketches = (
        words.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            count("*").alias("words"),
        )
    )
    # Group by a constant: without a grouping key, approx_top_k_combine fails on an empty partition.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    estimates = merged_sketch.select(
        inline(expr(f"approx_top_k_estimate(sketch, {max_words})")), "total_words"
    ).toDF("word", "approx_freq", "total_words")
    return estimates.filter(col("approx_freq") > min_share * col("total_words"))


def movie_rating_timeline(
    ratings: DataFrame,
    min_count: int = 5,
    quantiles: Mapping[str, float] = TIMELINE_QUANTILES,
) -> DataFrame:
    """Estimate quantiles of each movie's rating timestamps (p10, p50 and p90 by default).

    Each value is one of the movie's actual timestamps, with a rank error of at most 0.1%.
    """
    ts_quantiles = percentile_approx("ts", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        filter_dated_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            count("*").alias("total_ratings"),
            *[ts_quantiles[index].alias(name) for index, name in enumerate(quantiles)],
        )
        .filter(col("total_ratings") >= min_count)
    )


def _ratings_with_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    genres = genre_lists(movies, distinct=True)
    return explode_genres(
        enrich_ratings(filter_ratings_with_user(ratings), genres, "movie_id")
    )
