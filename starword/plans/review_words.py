"""Review tokenization and word frequencies, overall and per category.

``reviews`` has one row per annotation, and each row repeats the review text. Word counts therefore
include a text once per annotation. Rows with a null ID are not counted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    when,
)

from starword.functions import text
from starword.operators.aggregates import count_occurrences
from starword.operators.joins import lookup_join
from starword.operators.ranking import order_by_count, top_k_per_group
from starword.operators.rows import filter_above
from starword.plans.review_labels import NEGATIVE, POSITIVE, filter_sentiment
from starword.runtime.sizing import estimated_bytes, repartition_small_input

FREQUENT_WORD_THRESHOLD = 500
TOP_WORDS = 5
# Report names for ``review_statistics``: the two label columns first, then the word report.
STATISTICS = ("category", "aspect", "words")
# Broadcast threshold. Fits several thousand stop words; typical lists have a few hundred.
SHORT_LIST_BYTES = 64 * 1024


def to_token_arrays(reviews: DataFrame) -> DataFrame:
    """Replace the ``review`` text with an array of its tokens.

    ``split_reviews`` also accepts this schema, so a job that persists the result tokenizes each
    text only once.
    """
    return reviews.withColumn("review", text.tokens(col("review")))


def split_reviews(reviews: DataFrame) -> DataFrame:
    """Lowercase and split ``review``, exploding it into one ``word`` row per raw token."""
    is_tokenized = ("review", "array<string>") in reviews.dtypes
    word = explode(col("review") if is_tokenized else text.pieces(col("review"))).alias(
        "word"
    )
    return reviews.select(
        *[word if name == "review" else name for name in reviews.columns]
    )


def drop_empty_tokens(tokens: DataFrame) -> DataFrame:
    """Drop rows whose ``word`` is null or empty."""
    return tokens.filter(col("word") != "")


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Return one row per review token, preserving the other columns."""
    return drop_empty_tokens(split_reviews(reviews))


def remove_stopwords(
    tokens: DataFrame, stopwords: DataFrame, column: str = "word"
) -> DataFrame:
    """Drop rows whose word exactly matches a stop word. Duplicate rows are preserved."""
    return _join_stopwords(tokens, stopwords, column, "left_anti")


def keep_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return the rows that ``remove_stopwords`` drops."""
    return _join_stopwords(tokens, stopwords, "word", "left_semi")


def can_broadcast_stopwords(stopwords: DataFrame) -> bool:
    """Return whether the stop word list's estimated size is small enough to broadcast."""
    return estimated_bytes(stopwords) <= SHORT_LIST_BYTES


def clean_review_tokens(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Lowercase and tokenize reviews and remove stop words, returning one row per token."""
    return remove_stopwords(tokenize_reviews(reviews), stopwords)


def distinct_texts(reviews: DataFrame, *label_columns: str) -> DataFrame:
    """Select ``id``, the label columns and ``review``, dropping duplicates and rows with nulls."""
    return repartition_small_input(
        reviews.select("id", *label_columns, "review").dropna().distinct()
    )


def word_sequences(
    texts: DataFrame,
    stopwords: DataFrame,
    tokenize: Callable[[Column], Column] = text.tokens,
) -> DataFrame:
    """Replace ``review`` with ``words``, an ordered array of its tokens without stop words.

    The input rows must be distinct.
    """
    keys = [column for column in texts.columns if column != "review"]
    all_tokens = tokenize(col("review"))
    if can_broadcast_stopwords(stopwords):
        stopword_list = [row.stopword for row in stopwords.dropna().collect()]
        words = F.filter(all_tokens, lambda token: ~token.isin(stopword_list))
        return texts.select(*keys, words.alias("words"))

    keyed = texts.withColumn("text_key", sha2("review", 256))
    exploded = keyed.select(
        *keys, "text_key", posexplode(all_tokens).alias("position", "word")
    )
    ordered_words = sort_array(collect_list(struct("position", "word")))["word"]
    grouped = remove_stopwords(exploded, stopwords).groupBy(*keys, "text_key")
    return grouped.agg(ordered_words.alias("words")).drop("text_key")


def word_counts(tokens: DataFrame, *label_columns: str) -> DataFrame:
    """Compute each word's ``freq``, grouped by the label columns.

    Accepts either tokens or finer-grained counts from this function, which are rolled up. This lets
    multiple reports share a single pass over the text.
    """
    if "freq" in tokens.columns:
        return tokens.groupBy(*label_columns, "word").agg(F.sum("freq").alias("freq"))
    return count_occurrences(tokens, [*label_columns, "word"])


def frequent_words(
    tokens: DataFrame, threshold: int = FREQUENT_WORD_THRESHOLD
) -> DataFrame:
    """Return words that occur more than ``threshold`` times, sorted by descending frequency."""
    return order_by_count(
        filter_above(word_counts(tokens), "freq", threshold), "freq", "word"
    )


def review_statistics(
    reviews: DataFrame, stopwords: DataFrame, threshold: int = FREQUENT_WORD_THRESHOLD
) -> DataFrame:
    """Count reviews per label and frequent words in a single pass, as ``report, item, total``.

    Labels and tokens are exploded and aggregated together. Only label rows keep the review ID,
    which they need for the distinct count.
    """
    *label_columns, _ = STATISTICS
    tokens = coalesce(text.tokens(col("review")), array())
    exploded_items = posexplode(concat(array(*label_columns), tokens)).alias(
        "place", "item"
    )
    report_index = least("place", lit(len(label_columns))).alias("report")
    label_id = when(col("place") < len(label_columns), col("id")).alias("label_id")
    counts = count_occurrences(
        reviews.select("id", exploded_items), [report_index, "item", label_id]
    )

    is_word = col("report") == len(label_columns)
    total = when(is_word, F.sum("freq")).otherwise(count("label_id")).alias("total")
    totals = counts.groupBy("report", "item").agg(total)
    totals = totals.filter(~is_word | (col("total") > threshold))
    filtered = remove_stopwords(
        totals.withColumn("word", when(is_word, col("item"))), stopwords
    )
    return filtered.select(
        lit(list(STATISTICS))[col("report")].alias("report"), "item", "total"
    )


def top_related_words(tokens: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the ``k`` most frequent words per category, regardless of sentiment."""
    return top_k_per_group(
        word_counts(tokens, "category"), ["category"], "freq", k, "word"
    )


def top_positive_words(tokens: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the ``k`` most frequent words per category in positive annotations."""
    return top_related_words(filter_sentiment(tokens, POSITIVE), k)


def top_negative_words(tokens: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the ``k`` most frequent words per category in negative annotations."""
    return top_related_words(filter_sentiment(tokens, NEGATIVE), k)


def top_sentiment_words(tokens: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Find each category's top positive and negative words in one pass, keyed by ``sentiment``."""
    group_keys = ["sentiment", "category"]
    counts = word_counts(filter_sentiment(tokens, POSITIVE, NEGATIVE), *group_keys)
    return top_k_per_group(counts, group_keys, "freq", k, "word")


def _join_stopwords(
    tokens: DataFrame, stopwords: DataFrame, column: str, how: str
) -> DataFrame:
    """Filter tokens with a semi or anti join against the stop word list.

    Stop words are heavily skewed join keys, so a small list is broadcast explicitly, even when
    automatic broadcast joins are disabled for the session.
    """
    stopword_keys = stopwords.select(col("stopword").alias(column))
    if can_broadcast_stopwords(stopwords):
        filtered = tokens.join(broadcast(stopword_keys), column, how)
    else:
        filtered = lookup_join(tokens, stopword_keys, [column], how)
    return filtered.select(*tokens.columns)
