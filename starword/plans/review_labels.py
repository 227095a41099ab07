"""Review counts by label and overall review sentiment, computed from annotations without the text.

IDs and labels are matched exactly, and null labels form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    nullif,
    sort_array,
    when,
)

from starword.operators.ranking import order_by_count, rows_at_max
from starword.runtime.scratch import materialize

LABELS = ("category", "aspect", "sentiment")
POSITIVE = "positive"
NEGATIVE = "negative"


def filter_sentiment(df: DataFrame, *sentiments: str) -> DataFrame:
    """Keep rows whose sentiment is in ``sentiments``. Matching is case and whitespace sensitive."""
    return df.filter(col("sentiment").isin(*sentiments))


def distinct_annotations(
    reviews: DataFrame, label_columns: Sequence[str] = LABELS
) -> DataFrame:
    """Return the distinct combinations of ``id`` and the label columns, without the text."""
    return reviews.select("id", *label_columns).distinct()


def count_distinct_reviews(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact count of distinct non-null IDs per group as ``num_reviews``."""
    return reviews.groupBy(*keys).agg(count_distinct("id").alias("num_reviews"))


def reviews_per_category(reviews: DataFrame) -> DataFrame:
    """Count reviews per category, sorted by descending count."""
    return order_by_count(
        count_distinct_reviews(reviews, ["category"]), "num_reviews", "category"
    )


def reviews_per_aspect(reviews: DataFrame) -> DataFrame:
    """Count reviews per aspect, sorted by descending count."""
    return order_by_count(
        count_distinct_reviews(reviews, ["aspect"]), "num_reviews", "aspect"
    )


def top_negative_aspect(reviews: DataFrame) -> DataFrame:
    """Return the aspect with the most negative reviews (``negative_count``), including ties."""
    return _top_aspect(reviews, NEGATIVE)


def top_positive_aspect(reviews: DataFrame) -> DataFrame:
    """Return the aspect with the most positive reviews (``positive_count``), including ties."""
    return _top_aspect(reviews, POSITIVE)


def aspect_sentiment_leaders(reviews: DataFrame) -> DataFrame:
    """Find the top positive and top negative aspects in a single pass, including ties."""
    polar_reviews = filter_sentiment(reviews, POSITIVE, NEGATIVE)
    counts = count_distinct_reviews(polar_reviews, ["sentiment", "aspect"])
    return rows_at_max(counts, "num_reviews", ["sentiment"])


def aspect_category_sentiment_rollup(reviews: DataFrame) -> DataFrame:
    """Count total, positive and negative reviews by aspect and category and at each coarser grain.

    Counts are distinct per group and not additive, so a subtotal can be less than the sum of its
    subgroups.
    """
    label_columns = ["aspect", "category"]
    grouped_labels = [when(grouping(column) == 0, column) for column in label_columns]
    grain = coalesce(nullif(concat_ws("_", *grouped_labels), lit("")), lit("all"))
    grouping_sets = [
        ["id", *keys] for keys in (label_columns, ["aspect"], ["category"], [])
    ]
    per_review = (
        reviews.dropna(subset="id")
        .groupingSets(grouping_sets, "id", *label_columns)
        .agg(
            grain.alias("grain"),
            _has_sentiment(POSITIVE).alias(POSITIVE),
            _has_sentiment(NEGATIVE).alias(NEGATIVE),
        )
    )
    return per_review.groupBy("grain", *label_columns).agg(
        count("*").alias("num_reviews"),
        count_if(POSITIVE).alias("positive_reviews"),
        count_if(NEGATIVE).alias("negative_reviews"),
        (count_if(NEGATIVE) / count("*")).alias("negative_share"),
    )


def review_verdicts(reviews: DataFrame) -> DataFrame:
    """Return one row per review with its positive and negative aspects and overall sentiment."""

    def collect_aspects(sentiment: str) -> Column:
        return sort_array(
            collect_set(when(col("sentiment") == sentiment, col("aspect")))
        )

    overall_sentiment = (
        when(_has_sentiment(POSITIVE) & _has_sentiment(NEGATIVE), "mixed")
        .when(_has_sentiment(POSITIVE), POSITIVE)
        .when(_has_sentiment(NEGATIVE), NEGATIVE)
        .otherwise("none")
    )
    return (
        distinct_annotations(reviews.dropna(subset="id"))
        .groupBy("id")
        .agg(
            count("*").alias("num_annotations"),
            collect_aspects(POSITIVE).alias("praised"),
            collect_aspects(NEGATIVE).alias("criticised"),
            overall_sentiment.alias("verdict"),
        )
    )


def aspect_cooccurrence(reviews: DataFrame) -> DataFrame:
    """Compute association metrics for aspects that co-occur in a review with the same sentiment.

    ``confidence`` is the fraction of an aspect's reviews that also have the other aspect. ``lift``
    is the confidence divided by the other aspect's support among all reviews with that sentiment.
    Reviews are pre-aggregated by aspect set, so pairs are generated only once per distinct set.
    """
    polar_reviews = filter_sentiment(reviews, POSITIVE, NEGATIVE).dropna(
        subset=["id", "aspect"]
    )
    per_review = polar_reviews.groupBy("sentiment", "id").agg(
        sort_array(collect_set("aspect")).alias("aspects")
    )
    aspect_set_counts = materialize(per_review.groupBy("sentiment", "aspects").count())

    def count_reviews(output_column: str, *aspect_columns: str) -> DataFrame:
        exploded = aspect_set_counts
        for column in aspect_columns:
            exploded = exploded.withColumn(column, explode("aspects"))
        return exploded.groupBy("sentiment", *aspect_columns).agg(
            F.sum("count").alias(output_column)
        )

    confidence = col("num_reviews") / col("with_aspect")
    return (
        count_reviews("num_reviews", "aspect", "other_aspect")
        .filter(col("aspect") != col("other_aspect"))
        .join(count_reviews("with_aspect", "aspect"), ["sentiment", "aspect"])
        .join(
            count_reviews("with_other", "other_aspect"), ["sentiment", "other_aspect"]
        )
        .join(count_reviews("with_sentiment"), "sentiment")
        .select(
            "sentiment",
            "aspect",
            "other_aspect",
            "num_reviews",
            confidence.alias("confidence"),
            (confidence * col("with_sentiment") / col("with_other")).alias("lift"),
        )
    )


def _top_aspect(reviews: DataFrame, sentiment: str) -> DataFrame:
    counts = count_distinct_reviews(filter_sentiment(reviews, sentiment), ["aspect"])
    return rows_at_max(counts, "num_reviews").toDF("aspect", f"{sentiment}_count")


def _has_sentiment(sentiment: str) -> Column:
    return bool_or(col("sentiment").eqNullSafe(sentiment))
