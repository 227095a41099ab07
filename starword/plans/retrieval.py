"""Inverted index and BM25 retrieval for finding the reviews that match a word report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    length,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    when,
)

from starword.functions.text import tokens
from starword.operators.joins import lookup_join
from starword.operators.ranking import top_k_per_group
from starword.plans.review_words import (
    clean_review_tokens,
    distinct_texts,
    remove_stopwords,
    top_related_words,
)
from starword.runtime.scratch import materialize, materialize_to_parquet
from starword.runtime.sizing import repartition_small_input

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def word_review_index(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Build an inverted index with the 1-based token positions of each word in each review.

    If a review has multiple texts, only the longest is indexed.
    """
    longest_text = F.min(struct(-length("review"), "review"))["review"]
    texts = (
        reviews.dropna(subset=["id", "review"])
        .groupBy("id")
        .agg(longest_text.alias("review"))
    )
    exploded = texts.select(
        "id", posexplode(tokens(col("review"))).alias("offset", "word")
    )
    positions = sort_array(collect_list(col("offset") + 1))
    return (
        remove_stopwords(exploded, stopwords)
        .groupBy("word", "id")
        .agg(count("*").alias("freq"), positions.alias("positions"))
    )


def representative_reviews(
    reviews: DataFrame, stopwords: DataFrame, k: int = 5
) -> DataFrame:
    """Return each category's top ``k`` reviews by BM25 score against its most frequent words."""
    labeled = reviews.dropna(subset=["id", "category"])
    top_words = top_related_words(
        clean_review_tokens(repartition_small_input(labeled), stopwords)
    )
    query_terms = materialize_to_parquet(top_words.select("category", "word"))
    term_scores = bm25_word_scores(
        reviews, stopwords, query_terms.select("word").distinct()
    )
    review_scores = (
        lookup_join(term_scores, query_terms, ["word"])
        .join(
            labeled.select("id", "category").distinct(), ["id", "category"], "left_semi"
        )
        .groupBy("category", "id")
        .agg(F.sum("score").alias("score"))
    )
    return top_k_per_group(review_scores, ["category"], F.round("score", 9), k, "id")


def bm25_word_scores(
    reviews: DataFrame, stopwords: DataFrame, query_terms: DataFrame
) -> DataFrame:
    """Compute the BM25 ``score`` of each query term in each review that contains it.

    ``query_terms`` must be distinct. A document consists of all distinct texts of a review. Other
    words only affect document length, so they are aggregated under a null word, which bounds the
    row count per review regardless of its length.
    """
    words = clean_review_tokens(distinct_texts(reviews), stopwords)
    flagged = lookup_join(
        words, query_terms.select("word", lit(True).alias("wanted")), ["word"], "left"
    )
    query_term = when(col("wanted"), col("word")).alias("word")
    term_counts = materialize(
        flagged.groupBy("id", query_term).agg(count("*").alias("freq"))
    )
    doc_lengths = term_counts.groupBy("id").agg(F.sum("freq").alias("length"))
    num_docs, avg_doc_length = doc_lengths.agg(count("*"), avg("length")).first()

    matches = term_counts.dropna(subset="word")
    doc_freq = count("*")
    idf = log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    term_freq = col("freq")
    relative_length = col("length") / lit(avg_doc_length)
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    score = col("rarity") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    return (
        lookup_join(matches, matches.groupBy("word").agg(idf), ["word"])
        .join(doc_lengths, "id")
        .select("id", "word", score.alias("score"))
    )
