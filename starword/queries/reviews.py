"""Analytical queries over the stored reviews table."""

from pyspark.sql import DataFrame, SparkSession

from starword.jobs import publishing
from starword.plans import (
    audits,
    estimates,
    keywords,
    phrases,
    retrieval,
    review_labels,
    review_words,
    vocabulary,
)
from starword.runtime.scratch import scratch_path
from starword.sources.dataset import Dataset


def clean_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercased tokens of each annotation, with stop words removed."""
    dataset = Dataset(spark, data_dir)
    return review_words.clean_review_tokens(dataset.review_texts, dataset.stopwords)


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur more than 500 times."""
    return review_words.frequent_words(clean_review_tokens(spark, data_dir))


def top_positive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in positive annotations per category."""
    return review_words.top_positive_words(clean_review_tokens(spark, data_dir))


def top_negative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in negative annotations per category."""
    return review_words.top_negative_words(clean_review_tokens(spark, data_dir))


def top_related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per category."""
    return review_words.top_related_words(clean_review_tokens(spark, data_dir))


def reviews_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviews per category."""
    return review_labels.reviews_per_category(Dataset(spark, data_dir).reviews)


def reviews_per_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviews per aspect."""
    return review_labels.reviews_per_aspect(Dataset(spark, data_dir).reviews)


def top_negative_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aspect with the most negative reviews."""
    return review_labels.top_negative_aspect(Dataset(spark, data_dir).reviews)


def top_positive_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aspect with the most positive reviews."""
    return review_labels.top_positive_aspect(Dataset(spark, data_dir).reviews)


def aspect_category_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative reviews by aspect and category, with subtotals."""
    return review_labels.aspect_category_sentiment_rollup(
        Dataset(spark, data_dir).reviews
    )


def review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review with its positive and negative labels and an overall verdict."""
    return review_labels.review_verdicts(Dataset(spark, data_dir).reviews)


def aspect_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often aspects co-occur with the same sentiment, relative to chance."""
    return review_labels.aspect_cooccurrence(Dataset(spark, data_dir).reviews)


def distinctive_words_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per category, down-weighting words common across reviews."""
    dataset = Dataset(spark, data_dir)
    return keywords.distinctive_words_per_category(dataset.reviews, dataset.stopwords)


def polar_words_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative words per category, by polarity."""
    dataset = Dataset(spark, data_dir)
    return keywords.polar_words_per_category(dataset.review_texts, dataset.stopwords)


def category_keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most central words per category in the word co-occurrence graph."""
    dataset = Dataset(spark, data_dir)
    return keywords.category_keyword_centrality(dataset.reviews, dataset.stopwords)


def top_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five bigrams and top five trigrams in each aspect's negative reviews."""
    dataset = Dataset(spark, data_dir)
    return phrases.top_complaint_phrases(dataset.reviews, dataset.stopwords)


def compound_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return syllable pairs that may form a compound word."""
    dataset = Dataset(spark, data_dir)
    return phrases.compound_word_candidates(dataset.reviews, dataset.stopwords)


def word_counts_without_stop_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after removing both stop words and multi-word stop phrases."""
    dataset = Dataset(spark, data_dir)
    return phrases.word_counts_without_stop_phrases(dataset.reviews, dataset.stopwords)


def word_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose counts are split across spelling variants."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.word_spelling_variants(dataset.review_texts, dataset.stopwords)


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return widely used words that are candidates for the stop word list."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.stopword_candidates(dataset.reviews, dataset.stopwords)


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five reviews that best match each category's most frequent words."""
    dataset = Dataset(spark, data_dir)
    return retrieval.representative_reviews(dataset.reviews, dataset.stopwords)


def word_review_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each word to the reviews and positions where it occurs."""
    return publishing.word_index(spark, data_dir, scratch_path(spark, "index"))


def approx_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct review counts per category, aspect and sentiment."""
    return estimates.review_counts(Dataset(spark, data_dir).reviews)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that exceed 0.1% of all occurrences, with approximate counts."""
    dataset = Dataset(spark, data_dir)
    return estimates.frequent_words(dataset.review_texts, dataset.stopwords)


def annotation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with conflicting sentiments for the same category and aspect."""
    return audits.annotation_conflicts(Dataset(spark, data_dir).reviews)


def stopword_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each stop word entry removes, and flag duplicate or unmatchable entries."""
    dataset = Dataset(spark, data_dir)
    return audits.stopword_list_audit(dataset.review_texts, dataset.stopwords)
