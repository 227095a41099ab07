"""Tests that topic model fitting does not reshuffle word occurrences on every iteration."""

import random

from starword.models.topics import discover_topics
from tests.support import create_df
from tests.traffic import measure_io


def test_word_occurrences_are_not_shuffled_every_iteration(spark, no_broadcast):
    # Synthetic reviews: 1,000 texts, each with 50 words from a 100-word vocabulary.
    rng = random.Random(1)
    texts = [
        " ".join(f"word{n}" for n in rng.sample(range(100), 50)) for _ in range(1000)
    ]
    reviews = create_df(
        spark, [(str(n), t, None, None, None) for n, t in enumerate(texts)], "reviews"
    )
    stopwords = create_df(spark, [], "stopwords")
    io_metrics = measure_io(
        spark, lambda: discover_topics(reviews, stopwords, topics=2, iterations=4)
    )
    assert io_metrics.rows < 5 * 50 * len(texts)
