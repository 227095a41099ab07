"""Streaming review metrics. Each function starts its stream and returns immediately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starword.operators.ranking import top_k_per_group
from starword.plans.review_labels import NEGATIVE, POSITIVE, filter_sentiment
from starword.plans.review_words import TOP_WORDS, clean_review_tokens, word_counts
from starword.runtime.filesystem import join_path
from starword.runtime.scratch import cached
from starword.sources.records import parse_delimited
from starword.sources.stored_tables import KeyedTable
from starword.streaming.runner import (
    StreamingResult,
    append_to_parquet,
    deduplicate_stream,
    start_table_updates,
)


def review_tokens(
    lines: DataFrame, stopwords: DataFrame, output: str, every: str | None = None
) -> StreamingResult:
    """Tokenize a stream of raw review lines and append the cleaned words to the ``words`` table."""
    words = clean_review_tokens(parse_delimited(lines), stopwords)
    path = join_path(output, "words")
    query = append_to_parquet(words, path, every)
    return StreamingResult(
        [query], lambda: lines.sparkSession.read.schema(words.schema).parquet(path)
    )


def top_words(
    reviews: DataFrame,
    stopwords: DataFrame,
    output: str,
    every: str | None = None,
    k: int = TOP_WORDS,
) -> StreamingResult:
    """Maintain the ``k`` most frequent positive and negative words per category.

    All counts are kept in Spark's state store. They only increase, so each micro-batch ranks just
    the previous top words and the words it updated, rather than the full vocabulary.
    """
    group_cols = ("sentiment", "category")
    schema = "sentiment string, category string, word string, freq bigint, place int"
    table = KeyedTable(
        reviews.sparkSession, join_path(output, "top_words"), schema, group_cols
    )

    def update_top_words(step: str, updated_counts: DataFrame) -> None:
        candidates = table.read().drop("place").unionByName(updated_counts)
        latest_counts = candidates.groupBy(*group_cols, "word").agg(
            F.max("freq").alias("freq")
        )
        table.replace(
            step, top_k_per_group(latest_counts, group_cols, "freq", k, "word")
        )

    counts = word_counts(
        clean_review_tokens(_filter_polar_reviews(reviews), stopwords), *group_cols
    )
    return StreamingResult(
        [start_table_updates(counts, table, update_top_words, every)], table.read
    )


def aspect_sentiment_leaders(
    reviews: DataFrame, output: str, every: str | None = None
) -> StreamingResult:
    """Maintain distinct positive and negative review counts per aspect.

    ``is_leader`` flags the aspects with the highest count for each sentiment.
    """
    group_cols = ("sentiment", "aspect")
    schema = "sentiment string, aspect string, num_reviews bigint, is_leader boolean"
    table = KeyedTable(
        reviews.sparkSession, join_path(output, "aspects"), schema, group_cols
    )

    def update_aspect_counts(step: str, new_reviews: DataFrame) -> None:
        increments = new_reviews.select(*group_cols, lit(1).alias("num_reviews"))
        combined_df = table.read().drop("is_leader").unionByName(increments)
        totals = combined_df.groupBy(*group_cols).agg(
            F.sum("num_reviews").alias("num_reviews")
        )
        with cached(totals) as counts:
            max_counts = counts.groupBy("sentiment").agg(
                F.max("num_reviews").alias("highest")
            )
            is_leader = col("num_reviews") == col("highest")
            table.replace(
                step,
                counts.join(max_counts, "sentiment").withColumn("is_leader", is_leader),
            )

    distinct_reviews = deduplicate_stream(
        _filter_polar_reviews(reviews).select(*group_cols, "id")
    )
    return StreamingResult(
        [start_table_updates(distinct_reviews, table, update_aspect_counts, every)],
        table.read,
    )


def _filter_polar_reviews(reviews: DataFrame) -> DataFrame:
    return filter_sentiment(reviews, POSITIVE, NEGATIVE).filter(col("id").isNotNull())
