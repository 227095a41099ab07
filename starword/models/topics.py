"""Discover review topics beyond the fixed categories with probabilistic latent semantic analysis.

Each text is a mixture of topics, and each topic is a distribution over words (Hofmann, UAI 1999).
Both are DataFrames with one column per topic, fitted to all texts by expectation-maximisation (EM).
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    tanh,
    when,
)

from starword.functions.numbers import hash_fraction
from starword.functions.text import normal_tokens
from starword.operators.joins import BLOCK, FactJoin, alternating_lookups
from starword.operators.ranking import top_k_per_group
from starword.plans.review_words import distinct_texts, remove_stopwords
from starword.runtime.scratch import materialize, materialize_to_parquet

# Ranges from 0 (rank a topic's words by probability) to 1 (rank them by lift).
COMMON_WORD_DISCOUNT = 0.6
# Additive smoothing for the word-topic counts and the text-topic weights, respectively.
WORD_PSEUDOCOUNT = 0.01
TOPIC_WEIGHT_PRIOR = 0.001
# Raising a text's topic weights to this power encourages sparse mixtures.
SHARPENING_EXPONENT = 1.2
RANDOM_WALK_STEPS = 6


class Topics(NamedTuple):
    """The top words per topic (``themes``) and normalized topic weights per review (``mixes``)."""

    themes: DataFrame
    mixes: DataFrame


def discover_topics(
    reviews: DataFrame,
    stopwords: DataFrame,
    topics: int = 8,
    top_words: int = 10,
    iterations: int = 8,
    seed: int = 1,
) -> Topics:
    """Fit a topic model to all distinct review texts, using the full vocabulary minus stopwords.

    A review with several texts gets the mean of their mixtures. Only reviews with no remaining
    words are omitted.
    """
    if topics < 2 or iterations < 1:
        raise ValueError("fitting takes at least two topics and one iteration")
    topic_cols = [f"topic_{i}" for i in range(topics)]
    texts = materialize(
        distinct_texts(reviews).withColumn("text", monotonically_increasing_id())
    )
    words = texts.select(
        "text", explode_outer(normal_tokens(col("review"))).alias("word")
    )
    # Use sublinear term frequency so that one repetitive review cannot dominate a topic.
    sublinear_tf = (1 + log(count("*"))).alias("count")
    term_counts = materialize_to_parquet(
        remove_stopwords(words.dropna(), stopwords)
        .groupBy("text", "word")
        .agg(sublinear_tf)
    )

    with alternating_lookups(term_counts, "word", "text", topics) as (
        word_join,
        text_join,
    ):
        mixtures = _initialize_mixtures(word_join, text_join, topic_cols, seed)
        word_topic_counts = materialize(
            _aggregate_topic_weights(
                text_join.grouped(mixtures), topic_cols, mean=False
            )
        )
        for _ in range(iterations):
            word_topic_counts, mixtures = _run_em_step(
                word_join, text_join, word_topic_counts, mixtures, topic_cols
            )

    text_weights = texts.join(mixtures, "text").select(
        "id", _explode_topics(topic_cols, "weight")
    )
    review_weights = text_weights.groupBy("id", "topic").agg(
        avg("weight").alias("weight")
    )
    return Topics(
        _top_words_per_topic(word_topic_counts, topic_cols, top_words), review_weights
    )


def _initialize_mixtures(
    word_join: FactJoin, text_join: FactJoin, topic_cols: list[str], seed: int
) -> DataFrame:
    """Initialize topic mixtures so that texts with related words start out similar.

    With purely random initialization, each text's rare words would only reinforce its initial
    mixture. Instead, random embeddings are repeatedly averaged over the text-word graph until only
    the coarse structure remains, and are then whitened.
    """
    random_weights = [
        hash_fraction(struct("word", lit(name)), seed).alias(name)
        for name in topic_cols
    ]
    text_embeddings = _aggregate_topic_weights(
        word_join.facts.select("*", *random_weights).groupBy(*word_join.opposite),
        topic_cols,
    )
    for _ in range(RANDOM_WALK_STEPS):
        word_embeddings = materialize(
            _aggregate_topic_weights(text_join.grouped(text_embeddings), topic_cols)
        )
        text_embeddings = _aggregate_topic_weights(
            word_join.grouped(word_embeddings), topic_cols
        )
    text_embeddings = materialize(text_embeddings.drop(BLOCK))

    covariance_rows = [
        array(*[covar_pop(a, b) for b in topic_cols]) for a in topic_cols
    ]
    moments = text_embeddings.agg(
        array(*map(avg, topic_cols)), array(*covariance_rows)
    ).first()
    means, covariance = (np.nan_to_num(np.array(moment, float)) for moment in moments)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    whitening_matrix = (
        2
        * eigenvectors
        / np.sqrt(np.abs(eigenvalues) + 0.02 * eigenvalues.max() + 1e-30)
        @ eigenvectors.T
    )
    centred = [col(name) - mean for name, mean in zip(topic_cols, means.tolist())]
    logits = [
        sum(map(Column.__mul__, centred, coefficients))
        for coefficients in whitening_matrix.tolist()
    ]
    unnormalized = text_embeddings.select(
        "text", *[exp(tanh(logit / 10) * 10) for logit in logits]
    )
    return materialize(
        _normalize_rows(unnormalized.toDF("text", *topic_cols), topic_cols)
    )


def _word_probabilities(
    word_topic_counts: DataFrame, topic_cols: list[str]
) -> DataFrame:
    """Convert word-topic counts to smoothed P(word | topic), in columns named ``in_<topic>``."""
    smoothed = {name: col(name) + WORD_PSEUDOCOUNT for name in topic_cols}
    totals = word_topic_counts.agg(*map(F.sum, smoothed.values())).first()
    probabilities = [
        (smoothed[name] / total).alias(f"in_{name}")
        for name, total in zip(topic_cols, totals)
    ]
    return word_topic_counts.select("word", *probabilities)


def _run_em_step(
    word_join: FactJoin,
    text_join: FactJoin,
    word_topic_counts: DataFrame,
    mixtures: DataFrame,
    topic_cols: list[str],
) -> tuple[DataFrame, DataFrame]:
    """Run one EM iteration and return the updated word-topic counts and text mixtures.

    Each occurrence's topic responsibilities are summed by word and averaged by text. The word and
    text parameters are both joined onto the occurrences, which are not shuffled.
    """
    sharpened = mixtures.withColumns(
        {
            name: (col(name) + TOPIC_WEIGHT_PRIOR) ** SHARPENING_EXPONENT
            for name in topic_cols
        }
    )
    joined = word_join.attach(
        text_join.in_blocks(sharpened),
        _word_probabilities(word_topic_counts, topic_cols),
    )
    joint_weights = {name: col(name) * col(f"in_{name}") for name in topic_cols}
    responsibilities = _normalize_rows(joined.withColumns(joint_weights), topic_cols)
    exploded = responsibilities.withColumn("is_word", explode(lit([True, False])))
    is_word = col("is_word")
    group_keys = {
        "word": when(is_word, col("word")),
        "text": when(~is_word, col("text")),
    }
    block_sums = materialize(
        _aggregate_topic_weights(
            exploded.withColumns(group_keys).groupBy(BLOCK, *group_keys),
            topic_cols,
            mean=False,
        )
    )

    totals = [F.sum(name).alias(name) for name in topic_cols]
    by_word, by_text = (
        block_sums.select(key, *topic_cols).dropna(subset=key) for key in group_keys
    )
    if BLOCK not in word_join.opposite:
        # At least one text is long enough to span several blocks, so merge the partial sums.
        by_text = by_text.groupBy("text").agg(*totals)
    return materialize(by_word.groupBy("word").agg(*totals)), _normalize_rows(
        by_text, topic_cols
    )


def _top_words_per_topic(
    word_topic_counts: DataFrame, topic_cols: list[str], top_words: int
) -> DataFrame:
    """Return each topic's most relevant words (Sievert and Shirley, 2014) and their probabilities.

    Ranking by probability alone would put globally frequent words at the top of every topic.
    """
    word_totals = word_topic_counts.select(
        "word", sum(map(col, topic_cols)).alias("overall")
    )
    word_stats = _word_probabilities(word_topic_counts, topic_cols).join(
        word_totals, "word"
    )
    topic_words = word_stats.select(
        "word",
        "overall",
        _explode_topics([f"in_{name}" for name in topic_cols], "probability"),
    )
    relevance = F.round(log("probability") - COMMON_WORD_DISCOUNT * log("overall"), 9)
    ranked_words = sort_array(collect_list(struct("place", "word", "probability")))
    return (
        top_k_per_group(topic_words, ["topic"], relevance, top_words, "word")
        .groupBy("topic")
        .agg(
            ranked_words["word"].alias("top_words"),
            ranked_words["probability"].alias("word_weights"),
        )
    )


def _aggregate_topic_weights(
    grouped: GroupedData, topic_cols: list[str], mean: bool = True
) -> DataFrame:
    """Compute the ``count``-weighted mean or sum of each topic column per group."""
    divisor = F.sum("count") if mean else 1
    agg_exprs = [
        (F.sum(col("count") * col(name)) / divisor).alias(name) for name in topic_cols
    ]
    return grouped.agg(*agg_exprs)


def _normalize_rows(df: DataFrame, topic_cols: list[str]) -> DataFrame:
    normalized = {name: col(name) / col("total") for name in topic_cols}
    return (
        df.withColumn("total", sum(map(col, topic_cols)))
        .withColumns(normalized)
        .drop("total")
    )


def _explode_topics(topic_cols: list[str], value_col: str) -> Column:
    return posexplode(array(*topic_cols)).alias("topic", value_col)
