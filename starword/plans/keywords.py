"""Keyword extraction per category using TF-IDF, sentiment log ratios and TextRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    when,
)

from starword.functions.text import ngram_structs
from starword.operators.graphs import symmetrize_edges, iterate
from starword.operators.joins import RepeatedLookup, lookup_join
from starword.operators.ranking import top_k_per_group
from starword.plans.review_labels import NEGATIVE, POSITIVE, filter_sentiment
from starword.plans.review_words import (
    TOP_WORDS,
    clean_review_tokens,
    distinct_texts,
    word_counts,
    word_sequences,
)
from starword.plans.vocabulary import reviews_per_word
from starword.runtime.scratch import materialize, materialize_to_parquet
from starword.runtime.sizing import repartition_small_input


def distinctive_words_per_category(
    reviews: DataFrame, stopwords: DataFrame, k: int = TOP_WORDS
) -> DataFrame:
    """Return each category's top ``k`` words by TF-IDF, which downweights widely used words."""
    valid_reviews = reviews.dropna(subset=["id", "category"])
    doc_freqs = reviews_per_word(valid_reviews, stopwords)
    total_reviews = (
        doc_freqs.filter(col("word").isNull()).select("num_reviews").scalar()
    )
    tf_idf = col("freq") * log(total_reviews / col("num_reviews"))
    scored = (
        word_counts(
            clean_review_tokens(repartition_small_input(valid_reviews), stopwords),
            "category",
        )
        .join(doc_freqs, "word")
        .select("category", "word", "freq", "num_reviews", tf_idf.alias("score"))
    )
    return top_k_per_group(scored, ["category"], F.round("score", 6), k, "word")


def polar_words_per_category(
    reviews: DataFrame, stopwords: DataFrame, k: int = TOP_WORDS, min_freq: int = 5
) -> DataFrame:
    """Return each category's ``k`` most positive and ``k`` most negative words.

    ``log_ratio`` compares a word's add-one smoothed rates in positive and negative annotations.
    """
    polar_reviews = filter_sentiment(reviews, POSITIVE, NEGATIVE).dropna(
        subset=["id", "category"]
    )
    labels = (POSITIVE, NEGATIVE)
    counts = materialize(
        clean_review_tokens(polar_reviews, stopwords)
        .groupBy("category", "word")
        .agg(
            *[
                count_if(col("sentiment") == label).alias(f"{label}_freq")
                for label in labels
            ]
        )
    )
    smoothed_totals = counts.groupBy("category").agg(
        *[F.sum(col(f"{label}_freq") + 1).alias(f"{label}_total") for label in labels]
    )

    def log_rate(label: str) -> Column:
        return log((col(f"{label}_freq") + 1) / col(f"{label}_total"))

    frequent = counts.filter(col("positive_freq") + col("negative_freq") >= min_freq)
    candidates = lookup_join(frequent, smoothed_totals, ["category"]).select(
        "category",
        explode(lit(list(labels))).alias("polarity"),
        "word",
        "positive_freq",
        "negative_freq",
        (log_rate(POSITIVE) - log_rate(NEGATIVE)).alias("log_ratio"),
    )
    score = F.round("log_ratio", 9) * when(col("polarity") == POSITIVE, 1).otherwise(-1)
    return top_k_per_group(candidates, ["category", "polarity"], score, k, "word")


def category_keyword_centrality(
    reviews: DataFrame,
    stopwords: DataFrame,
    k: int = TOP_WORDS,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each category's top ``k`` words by TextRank over the word adjacency graph."""
    nodes, edges = _build_indexed_graph(adjacent_word_counts(reviews, stopwords))

    def build_score_columns(score: Column, total_weight: Column) -> list[Column]:
        return [score.alias("score"), (score / total_weight).alias("score_per_weight")]

    # Edges are symmetric, so a node's total incoming weight equals its total outgoing weight.
    incoming_score = F.sum(col("score_per_weight") * col("weight"))
    update_exprs = build_score_columns(
        (1 - damping) + damping * incoming_score, F.sum("weight")
    )
    with RepeatedLookup(edges, ["node"]) as graph:

        def update_scores(scores: DataFrame) -> DataFrame:
            return (
                graph.join(scores)
                .groupBy(col("to_node").alias("node"))
                .agg(*update_exprs)
            )

        initial_scores = nodes.select(
            "node", *build_score_columns(lit(1.0), col("total_weight"))
        )
        scores = iterate(initial_scores, update_scores, iterations)
    scored = nodes.join(scores, "node").select("category", "word", "score")
    return top_k_per_group(scored, ["category"], F.round("score", 6), k, "word")


def adjacent_word_counts(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count adjacent pairs of different words per category, after stopword removal.

    Each pair appears once, with ``word`` before ``neighbour`` in sort order.
    """
    texts = word_sequences(distinct_texts(reviews, "category"), stopwords)
    return (
        texts.select(
            "category",
            inline(ngram_structs(col("words"), 2)).alias("word", "next_word"),
        )
        .filter(col("word") != col("next_word"))
        .groupBy(
            "category",
            least("word", "next_word").alias("word"),
            greatest("word", "next_word").alias("neighbour"),
        )
        .agg(count("*").alias("weight"))
    )


def _build_indexed_graph(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each category's words a numeric ``node`` id; return the nodes and symmetric edges.

    In every iteration, a numeric id costs half as much to join and shuffle as two string keys.
    """
    pairs = materialize(pairs)
    edges_by_word = symmetrize_edges(pairs, "word", "neighbour").groupBy(
        "category", "word"
    )
    totals = edges_by_word.agg(F.sum("weight").alias("total_weight"))
    nodes = materialize_to_parquet(
        totals.withColumn("node", monotonically_increasing_id())
    )
    edges = pairs
    for word_col, node_col in [("word", "node"), ("neighbour", "to_node")]:
        node_ids = nodes.drop("total_weight").toDF("category", word_col, node_col)
        edges = lookup_join(
            edges, node_ids, ["category", word_col], hot_keys_from=pairs
        )
    return nodes, symmetrize_edges(
        edges.select("node", "to_node", "weight"), "node", "to_node"
    )
