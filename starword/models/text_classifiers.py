"""Sentiment and aspect classifiers trained on annotated reviews.

Training examples are deduplicated and soft-labelled with the fraction of their duplicates in each
class. Otherwise a single text repeated under many ids would dominate training.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    lit,
    log,
    map_from_arrays,
    monotonically_increasing_id,
    sqrt,
    transform,
    when,
)

from starword.functions.text import alphanumeric_tokens, ngram_structs
from starword.models.stored import TableModel
from starword.operators.joins import lookup_join
from starword.plans.review_labels import NEGATIVE, POSITIVE, filter_sentiment
from starword.plans.review_words import distinct_texts
from starword.runtime.scratch import materialize
from starword.runtime.sizing import repartition_small_input

# Pseudocount added to each feature, split between classes according to the base rate.
SMOOTHING = 2.0
# Minimum absolute z-score of a feature's class count, against the base rate, to get a weight.
MIN_SIGNIFICANCE = 3.0


@dataclass(frozen=True)
class SentimentClassifier(TableModel):
    """Naive Bayes classifier over an annotation's unigrams, bigrams, category and aspect.

    Both classes get equal priors, so that the rarer negative class has comparable recall.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame) -> Self:
        """Train on the annotations labelled positive or negative."""
        labelled = filter_sentiment(reviews, POSITIVE, NEGATIVE)
        is_positive = col("sentiment") == POSITIVE
        examples = _deduplicate_examples(
            labelled, ["review", "category", "aspect"], [is_positive]
        )
        return cls(_fit_feature_weights(_with_annotation_features(examples), 1))

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Replace ``review`` with ``predicted_sentiment``, which defaults to positive."""
        passthrough_cols = [column for column in reviews.columns if column != "review"]
        indexed = materialize(
            repartition_small_input(reviews).withColumn(
                "_row", monotonically_increasing_id()
            )
        )
        scores = _sum_feature_weights(
            _with_annotation_features(indexed),
            self.weights,
            ["_row", *passthrough_cols],
            1,
        )
        sentiment = when(col("evidence")[0] < 0, NEGATIVE).otherwise(POSITIVE)
        return scores.select(*passthrough_cols, sentiment.alias("predicted_sentiment"))


@dataclass(frozen=True)
class AspectTagger(TableModel):
    """One-vs-rest naive Bayes tagger over review tokens, with all aspects trained in one pass."""

    tags: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame, min_share: float = 0.05) -> Self:
        """Train on the aspects that appear in at least ``min_share`` of the reviews."""
        annotated = reviews.dropna(subset=["id", "review", "aspect"])
        review_aspects = materialize(annotated.select("id", "aspect").distinct())
        share = col("count") / review_aspects.agg(count_distinct("id")).scalar()
        frequent_aspects = (
            review_aspects.groupBy("aspect")
            .count()
            .filter(share >= min_share)
            .select("aspect")
        )
        tags = materialize(frequent_aspects)

        tag_names = _collect_tag_names(tags)
        tag_list = collect_list(when(col("aspect").isin(tag_names), col("aspect")))
        labels = review_aspects.groupBy("id").agg(tag_list.alias("tags"))
        labelled = lookup_join(annotated.select("id", "review"), labels, ["id"])
        has_tag = [array_contains("tags", name) for name in tag_names]
        examples = _deduplicate_examples(labelled, ["review"], has_tag)
        return cls(
            tags, _fit_feature_weights(_with_text_features(examples), len(tag_names))
        )

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Return a boolean ``predicted`` per ``id`` and ``aspect``, for reviews that have text."""
        tag_names = _collect_tag_names(self.tags)
        examples = _with_text_features(distinct_texts(reviews))
        scores = _sum_feature_weights(examples, self.weights, ["id"], len(tag_names))
        score_by_tag = map_from_arrays(lit(tag_names).cast("array<string>"), "evidence")
        tag_scores = scores.select(
            "id", explode(score_by_tag).alias("aspect", "evidence")
        )
        return tag_scores.select(
            "id", "aspect", (col("evidence") > 0).alias("predicted")
        )


def _collect_tag_names(tags: DataFrame) -> list[str]:
    """Collect the sorted tag names to the driver.

    The list is small: each tag covers a minimum share of reviews, and a review has only a few tags.
    """
    return sorted(row.aspect for row in tags.collect())


def _with_text_features(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn(
        "features", array_distinct(alphanumeric_tokens(col("review")))
    )


def _with_annotation_features(reviews: DataFrame) -> DataFrame:
    unigrams = col("_words")
    bigrams = transform(
        ngram_structs(unigrams, 2),
        lambda bigram: concat_ws(" ", bigram["0"], bigram["1"]),
    )
    categorical_features = array(
        *[concat_ws("=", lit(name), name) for name in ("category", "aspect")]
    )
    tokenized = reviews.withColumn("_words", alphanumeric_tokens(col("review")))
    return tokenized.withColumn(
        "features", array_distinct(concat(unigrams, bigrams, categorical_features))
    )


def _explode_features() -> Column:
    """Explode ``features``, keeping examples that have none.

    Filtering those out would make Spark compute all features twice.
    """
    return explode_outer("features").alias("feature")


def _deduplicate_examples(
    df: DataFrame, input_cols: list[str], class_conditions: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``input_cols``, with the fraction of rows in each class as ``shares``."""
    shares = array(
        *[avg(condition.cast("int")) for condition in class_conditions]
    ).cast("array<double>")
    return repartition_small_input(df.groupBy(*input_cols).agg(shares.alias("shares")))


def _fit_feature_weights(examples: DataFrame, num_classes: int) -> DataFrame:
    """Return each significant ``feature`` with its per-class log-odds ``weights``."""
    class_cols = [f"class_{i}" for i in range(num_classes)]
    class_counts = [
        F.sum(col("shares")[i]).alias(name) for i, name in enumerate(class_cols)
    ]
    counts = materialize(
        examples.select("shares", _explode_features())
        .groupBy("feature")
        .agg(count("*").alias("seen"), *class_counts)
    )
    totals = counts.agg(
        *[F.sum(name).alias(name) for name in ["seen", *class_cols]]
    ).first()

    def compute_weight(class_col: str) -> Column:
        base_rate = (totals[class_col] or 0) / (totals["seen"] or 1)
        if base_rate in (0, 1):
            return lit(0.0)
        class_count = col(class_col)
        feature_count = col("seen")
        log_odds = log(
            (class_count / base_rate + SMOOTHING)
            / ((feature_count - class_count) / (1 - base_rate) + SMOOTHING)
        )
        z_score = F.abs(class_count - feature_count * base_rate) / sqrt(
            feature_count * base_rate * (1 - base_rate)
        )
        return when(z_score >= MIN_SIGNIFICANCE, log_odds).otherwise(0.0)

    weights = (
        array(*map(compute_weight, class_cols)).cast("array<double>").alias("weights")
    )
    return counts.select("feature", weights).filter(
        exists("weights", lambda weight: weight != 0)
    )


def _sum_feature_weights(
    examples: DataFrame, weights: DataFrame, keys: list[str], num_classes: int
) -> DataFrame:
    """Sum the feature weights for each key into the per-class array column ``evidence``."""
    features = examples.select(*keys, _explode_features())
    sums = [
        coalesce(F.sum(col("weights")[index]), lit(0.0)) for index in range(num_classes)
    ]
    weighted = lookup_join(features, weights, ["feature"], "left")
    return weighted.groupBy(*keys).agg(
        array(*sums).cast("array<double>").alias("evidence")
    )
