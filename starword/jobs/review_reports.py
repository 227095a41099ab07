"""Jobs that build semicolon-delimited reports from a review file and a stopword list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starword.operators.ranking import order_by_count
from starword.plans import review_labels, review_words
from starword.plans.review_labels import NEGATIVE, POSITIVE, filter_sentiment
from starword.runtime.filesystem import check_paths, join_path, require_inputs
from starword.runtime.scratch import materialize, spooled_in_small_splits
from starword.sources.sinks import (
    to_delimited_lines,
    is_published,
    filter_pending_outputs,
    write_delimited,
    write_lines,
    write_outputs,
)
from starword.sources.text_files import (
    read_reports,
    read_reviews,
    read_stopwords,
    read_words,
)

CLEAN_WORDS_FOLDER = "clean_words"
# Parquet encodes a word in about 2 bytes; an exploded row with its id and labels takes about 50.
WORD_ROW_EXPANSION_FACTOR = 25


def clean_reviews(
    spark: SparkSession,
    review_file: str,
    stopword_file: str,
    output: str,
    *,
    already_read: DataFrame | None = None,
) -> DataFrame:
    """Write each review's lowercased words with their labels, excluding stopwords.

    Python callers that have already loaded the review file can pass it as ``already_read``.
    """
    check_paths(spark, [review_file, stopword_file], output)
    write_delimited(
        _read_clean_words(spark, review_file, stopword_file, already_read), output
    )
    return read_words(spark, output)


def review_statistics_report(
    spark: SparkSession,
    review_file: str,
    stopword_file: str,
    output: str,
    *,
    threshold: int = review_words.FREQUENT_WORD_THRESHOLD,
) -> DataFrame:
    """Write frequent words and review counts per category and per aspect, by descending count.

    The reports are written to the ``words``, ``category`` and ``aspect`` subfolders of ``output``.
    """
    check_paths(spark, [review_file, stopword_file], output)
    reviews = read_reviews(spark, review_file)
    stopwords = read_stopwords(spark, stopword_file)
    totals = materialize(review_words.review_statistics(reviews, stopwords, threshold))

    def format_report(name: str) -> DataFrame:
        rows = totals.filter(col("report") == name).drop("report")
        return to_delimited_lines(order_by_count(rows, "total", "item"))

    write_outputs(
        {name: format_report(name) for name in review_words.STATISTICS}, output
    )
    return totals


def aspect_leaders_report(
    spark: SparkSession, review_file: str, output: str
) -> DataFrame:
    """Write the aspects with the most negative and the most positive reviews.

    The reports are written to the ``top_negative`` and ``top_positive`` subfolders of ``output``.
    """
    check_paths(spark, [review_file], output)
    top_aspects = materialize(
        review_labels.aspect_sentiment_leaders(read_reviews(spark, review_file))
    )
    write_outputs(_build_top_sentiment_reports(top_aspects), output)
    return top_aspects


def sentiment_words_report(
    spark: SparkSession,
    review_file: str,
    stopword_file: str,
    output: str,
    *,
    k: int = review_words.TOP_WORDS,
) -> DataFrame:
    """Write each category's most frequent words in positive and in negative annotations.

    The reports are written to the ``positive_words`` and ``negative_words`` subfolders of
    ``output``.
    """
    check_paths(spark, [review_file, stopword_file], output)
    words = _read_clean_words(spark, review_file, stopword_file)
    top_words = materialize(review_words.top_sentiment_words(words, k))
    write_outputs(_build_sentiment_word_reports(top_words), output)
    return top_words


def related_words_report(
    spark: SparkSession,
    review_file: str,
    stopword_file: str,
    output: str,
    *,
    k: int = review_words.TOP_WORDS,
) -> DataFrame:
    """Write each category's most frequent words, regardless of sentiment."""
    check_paths(spark, [review_file, stopword_file], output)
    words = _read_clean_words(spark, review_file, stopword_file)
    top_words = materialize(review_words.top_related_words(words, k))
    write_lines(_format_top_words(top_words), output)
    return top_words


def all_review_reports(
    spark: SparkSession, review_file: str, stopword_file: str, output: str
) -> DataFrame:
    """Clean the reviews once, and write the cleaned words and all eight review reports.

    The job is resumable: a rerun with the same ``output`` skips completed outputs and writes the
    rest. Returns the report lines as written.
    """
    require_inputs(spark, review_file, stopword_file)
    words_folder = join_path(output, CLEAN_WORDS_FOLDER)
    reviews = read_reviews(spark, review_file)
    if is_published(spark, words_folder):
        return _write_missing_reports(reviews, read_words(spark, words_folder), output)

    # This table has one row per annotation, so it is much cheaper to reread than the exported words.
    with spooled_in_small_splits(
        review_words.to_token_arrays(reviews), WORD_ROW_EXPANSION_FACTOR
    ) as tokenized:
        clean_reviews(
            spark, review_file, stopword_file, words_folder, already_read=tokenized
        )
        words = _read_clean_words(spark, review_file, stopword_file, tokenized)
        return _write_missing_reports(tokenized, words, output)


def _write_missing_reports(
    reviews: DataFrame, words: DataFrame, output: str
) -> DataFrame:
    counts = review_words.word_counts(words, "sentiment", "category")
    annotations = review_labels.distinct_annotations(reviews)
    statistics = _build_statistics_reports(
        annotations, counts, review_words.FREQUENT_WORD_THRESHOLD
    )
    reports = {
        **{name: to_delimited_lines(df) for name, df in statistics.items()},
        **_build_top_sentiment_reports(
            review_labels.aspect_sentiment_leaders(annotations)
        ),
        **_build_sentiment_word_reports(review_words.top_sentiment_words(counts)),
        "related_words": _format_top_words(review_words.top_related_words(counts)),
    }
    pending_reports = filter_pending_outputs(reports, output)
    shared_inputs = {
        counts if name.endswith("words") else annotations for name in pending_reports
    }
    write_outputs(pending_reports, output, shared=list(shared_inputs))
    return read_reports(reviews.sparkSession, output, list(reports))


def _read_clean_words(
    spark: SparkSession,
    review_file: str,
    stopword_file: str,
    already_read: DataFrame | None = None,
) -> DataFrame:
    reviews = read_reviews(spark, review_file) if already_read is None else already_read
    return review_words.clean_review_tokens(
        reviews, read_stopwords(spark, stopword_file)
    )


def _build_statistics_reports(
    reviews: DataFrame, words: DataFrame, threshold: int
) -> dict[str, DataFrame]:
    return {
        "words": review_words.frequent_words(words, threshold),
        "category": review_labels.reviews_per_category(reviews),
        "aspect": review_labels.reviews_per_aspect(reviews),
    }


def _build_top_sentiment_reports(top_aspects: DataFrame) -> dict[str, DataFrame]:
    def format_report(sentiment: str) -> DataFrame:
        rows = filter_sentiment(top_aspects, sentiment).drop("sentiment")
        return to_delimited_lines(rows.orderBy("aspect"))

    return {
        f"top_{sentiment}": format_report(sentiment)
        for sentiment in (NEGATIVE, POSITIVE)
    }


def _build_sentiment_word_reports(top_words: DataFrame) -> dict[str, DataFrame]:
    return {
        f"{sentiment}_words": _format_top_words(filter_sentiment(top_words, sentiment))
        for sentiment in (NEGATIVE, POSITIVE)
    }


def _format_top_words(top_words: DataFrame) -> DataFrame:
    return to_delimited_lines(
        top_words.orderBy("category", "place").select("category", "word", "freq")
    )
