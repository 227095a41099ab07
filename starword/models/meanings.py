"""Word similarity from co-occurrence: words are similar if they appear in similar contexts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sqrt,
    struct,
)

from starword.functions.text import normal_tokens
from starword.operators.graphs import symmetrize_edges
from starword.operators.joins import lookup_join
from starword.operators.ordered import with_row_number
from starword.operators.sparse_search import top_k_dot_products
from starword.plans.review_words import distinct_texts, word_sequences
from starword.runtime.scratch import materialize_to_parquet


def word_vectors(texts: DataFrame, window: int = 2, min_count: int = 2) -> DataFrame:
    """Build a unit vector for each word in the ``words`` arrays, as ``word, context, value`` rows.

    The vector holds the word's positive pointwise mutual information (PPMI) with every word that
    co-occurs within ``window`` positions at least ``min_count`` times (Levy, Goldberg and Dagan,
    TACL 2015). ``strength`` is the PPMI weighted by ``log1p`` of the co-occurrence count.
    """
    right_context = explode(F.slice("words", col("position") + 2, window)).alias(
        "context"
    )
    tokens = texts.select("words", posexplode("words").alias("position", "word"))
    # Count each pair once, in sorted order, and symmetrize afterwards.
    sorted_pair = least("word", "context"), greatest("word", "context")
    pairs = (
        tokens.select("word", right_context)
        .select(*sorted_pair)
        .toDF("word", "context")
    )
    pair_counts = materialize_to_parquet(pairs.groupBy("word", "context").count())
    is_self_pair = col("word") == col("context")
    self_pairs = pair_counts.filter(is_self_pair).withColumn("count", 2 * col("count"))
    counts = symmetrize_edges(
        pair_counts.filter(~is_self_pair), "word", "context"
    ).unionByName(self_pairs)

    total_count = counts.agg(F.sum("count")).scalar()
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    marginals = materialize_to_parquet(
        word_totals.withColumn("share", col("total") / total_count)
    )
    contexts = marginals.select(col("word").alias("context"), "share")
    frequent_pairs = lookup_join(
        counts.filter(col("count") >= min_count), marginals.drop("share"), ["word"]
    )

    pmi = log(col("count") / col("total") / col("share"))
    entries = materialize_to_parquet(
        lookup_join(frequent_pairs, contexts, ["context"], hot_keys_from=counts)
        .filter(pmi > 0)
        .select("word", "context", pmi, pmi * log1p("count"))
        .toDF("word", "context", "value", "strength")
    )
    norms = materialize_to_parquet(
        entries.groupBy("word").agg(sqrt(F.sum(col("value") ** 2)).alias("norm"))
    )
    normalized = lookup_join(entries, norms, ["word"]).withColumn(
        "value", col("value") / col("norm")
    )
    return materialize_to_parquet(normalized.drop("norm"))


def related_words(
    reviews: DataFrame, stopwords: DataFrame, k: int = 5, frequent_from: int = 20
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each word seen at least ``frequent_from`` times.

    ``similarity`` is the cosine similarity of the full vectors, and ties go to the word that sorts
    first. Words with no shared context are not related. The search is exhaustive over all words.
    """
    texts = materialize_to_parquet(
        word_sequences(distinct_texts(reviews), stopwords, normal_tokens).select(
            "words"
        )
    )
    word_counts = texts.select(explode("words").alias("word")).groupBy("word").count()
    frequent_words = materialize_to_parquet(
        word_counts.filter(col("count") >= frequent_from).select("word")
    )
    vectors = word_vectors(texts)

    vocabulary = vectors.select(
        explode(array("word", "context")).alias("word")
    ).distinct()
    word_ids = materialize_to_parquet(
        with_row_number(vocabulary, [], ["word"], "number")
    )
    neighbours = materialize_to_parquet(
        top_k_dot_products(_pack_vectors(vectors, word_ids, frequent_words), k)
    )
    with_related_word = lookup_join(
        neighbours, word_ids.toDF("related_word", "other"), ["other"]
    )
    return with_related_word.join(word_ids, "number").select(
        "word", "related_word", "similarity", "place"
    )


def _pack_vectors(
    vectors: DataFrame, word_ids: DataFrame, query_words: DataFrame
) -> DataFrame:
    """Pack each vector into one row, replacing words with ids. ``asks`` flags the query words."""
    contexts = word_ids.select("word", col("number").cast("int")).toDF(
        "context", "dimension"
    )
    entries = collect_list(struct("dimension", "value")).alias("entries")
    return materialize_to_parquet(
        lookup_join(vectors, contexts, ["context"])
        .groupBy("word")
        .agg(entries)
        .join(word_ids, "word")
        .join(query_words.withColumn("asks", lit(True)), "word", "left")
        .select("number", col("asks").isNotNull(), "entries.dimension", "entries.value")
        .toDF("number", "asks", "dimensions", "values")
    )
