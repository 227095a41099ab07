"""N-gram analyses: complaint phrases, compound words and stop phrases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    size,
    when,
)

from starword.functions.text import ngram_structs, tokens
from starword.operators.joins import lookup_join
from starword.operators.ranking import top_k_per_group
from starword.operators.rows import with_columns_once
from starword.plans.review_labels import (
    NEGATIVE,
    count_distinct_reviews,
    filter_sentiment,
)
from starword.plans.review_words import (
    distinct_texts,
    can_broadcast_stopwords,
    remove_stopwords,
)
from starword.runtime.scratch import materialize


def top_complaint_phrases(
    reviews: DataFrame,
    stopwords: DataFrame,
    k: int = 5,
    lengths: Sequence[int] = (2, 3),
) -> DataFrame:
    """Return the top ``k`` phrases by negative review count for each aspect and phrase length.

    A phrase may contain a stopword, but cannot start or end with one.
    """
    texts = distinct_texts(filter_sentiment(reviews, NEGATIVE), "aspect")
    ngram = F.slice("tokens", col("position") + 1, col("num_tokens"))
    phrases = (
        _explode_tokens_with_position(texts)
        .withColumn("num_tokens", explode(lit(list(lengths))))
        .filter(col("position") + col("num_tokens") <= size("tokens"))
        .select(
            "id",
            "aspect",
            "num_tokens",
            "word",
            array_join(ngram, " ").alias("phrase"),
            get("tokens", col("position") + col("num_tokens") - 1).alias("last_word"),
        )
    )
    group_keys = ["aspect", "num_tokens"]
    valid_phrases = remove_stopwords(
        remove_stopwords(phrases, stopwords), stopwords, "last_word"
    )
    counts = count_distinct_reviews(valid_phrases, [*group_keys, "phrase"])
    return top_k_per_group(counts, group_keys, "num_reviews", k, "phrase")


def compound_word_candidates(
    reviews: DataFrame, stopwords: DataFrame, min_freq: int = 5
) -> DataFrame:
    """Return frequent bigrams with their pointwise mutual information as ``pmi``.

    A high value indicates two syllables that nearly always co-occur and so form a compound word.
    """
    word_cols = ["first_word", "second_word"]
    bigrams = distinct_texts(reviews).select(tokens(col("review")).alias("tokens"))
    bigrams = bigrams.select(inline(ngram_structs(col("tokens"), 2))).toDF(*word_cols)
    for word_col in word_cols:
        bigrams = remove_stopwords(bigrams, stopwords, word_col)
    counts = materialize(bigrams.groupBy(*word_cols).agg(count("*").alias("freq")))

    frequent = counts.filter(col("freq") >= min_freq)
    for word_col in word_cols:
        marginals = counts.groupBy(word_col).agg(
            F.sum("freq").cast("double").alias(f"{word_col}_freq")
        )
        frequent = lookup_join(frequent, marginals, [word_col], hot_keys_from=counts)
    total_bigrams = counts.agg(F.sum("freq").cast("double")).scalar()
    marginal_product = col("first_word_freq") * col("second_word_freq")
    return frequent.select(
        *word_cols,
        "freq",
        log(col("freq") * total_bigrams / marginal_product).alias("pmi"),
    )


def word_counts_without_stop_phrases(
    reviews: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Count each word in total (``plain_freq``) and outside multi-word stop phrases (``freq``)."""
    phrases = with_columns_once(stopwords, {"phrase": tokens(col("stopword"))})
    phrase_words = phrases.filter(size("phrase") > 1).select(
        "phrase", posexplode("phrase").alias("offset", "phrase_word")
    )
    if can_broadcast_stopwords(stopwords):
        phrase_words = broadcast(phrase_words)
    texts = (
        reviews.dropna(subset="id").groupBy("review").agg(count("*").alias("copies"))
    )
    max_offset = phrase_words.agg(F.max("offset")).first()[0] or 0
    words = remove_stopwords(
        _with_context_window(_explode_tokens_with_position(texts), max_offset),
        stopwords,
    )
    in_stop_phrase = phrase_words.filter(_phrase_covers_word()).exists()
    return (
        words.withColumn(
            "free_copies", when(in_stop_phrase, 0).otherwise(col("copies"))
        )
        .groupBy("word")
        .agg(F.sum("copies").alias("plain_freq"), F.sum("free_copies").alias("freq"))
    )


def _explode_tokens_with_position(texts: DataFrame) -> DataFrame:
    """Explode each text to one row per ``word``, with its ``position`` in the ``tokens`` array."""
    tokenized = with_columns_once(texts, {"tokens": tokens(col("review"))}).drop(
        "review"
    )
    return tokenized.select("*", posexplode("tokens").alias("position", "word"))


def _with_context_window(words: DataFrame, radius: int) -> DataFrame:
    """Trim ``tokens`` to ``radius`` on each side of the word, so joins do not carry full texts."""
    position = least("position", lit(radius))
    context = F.slice("tokens", col("position") - position + 1, position + radius + 1)
    return words.withColumns({"tokens": context, "position": position})


def _phrase_covers_word() -> Column:
    start = col("position").outer() - col("offset")
    span = F.slice(col("tokens").outer(), greatest(start, lit(0)) + 1, size("phrase"))
    word_matches = col("word").outer() == col("phrase_word")
    return word_matches & (start >= 0) & (span == col("phrase"))
