"""Tests for the iterative graph algorithms against pure Python reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from statistics import fmean

import pytest

from starword.plans import rating_graph, review_words
from starword.queries import ratings, reviews
from starword.sources.dataset import Dataset
from tests import plain
from tests.support import assert_same_rows, create_df, collect_tuples


def test_debiased_scores(spark, odd_data):
    rating_rows = plain.read_ratings_with_user(odd_data)
    mean = fmean(row.rating for row in rating_rows)
    by_movie = plain.grouped(rating_rows, "movie_id")
    by_user = plain.grouped(rating_rows, "user_id")
    user_bias = dict.fromkeys(by_user, 0.0)
    for _ in range(10):
        movie_bias = {
            movie: sum(row.rating - mean - user_bias[row.user_id] for row in rows)
            / (len(rows) + 5)
            for movie, rows in by_movie.items()
        }
        user_bias = {
            user: sum(r.rating - mean - movie_bias[r.movie_id] for r in rows)
            / (len(rows) + 5)
            for user, rows in by_user.items()
        }
    expected = [
        (movie, len(rows), fmean(row.rating for row in rows), mean + movie_bias[movie])
        for movie, rows in by_movie.items()
    ]
    assert_same_rows(ratings.debiased_movie_scores(spark, odd_data), expected)


def test_walk_centrality_matches_reference_pagerank(spark, odd_data):
    rating_rows = [
        row
        for row in plain.read_ratings_with_timestamp(odd_data)
        if row.user_id is not None
    ]
    events = sorted((row.user_id, row.ts, row.movie_id) for row in rating_rows)
    edges = Counter(
        (a[2], b[2]) for a, b in pairwise(events) if a[0] == b[0] and a[2] != b[2]
    )
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in edges.items():
        out_weights[source] += weight
        in_weights[target] += weight
    movies = {movie for *_, movie in events}
    assert movies - set(out_weights), "the data must have dead ends"

    scores = dict.fromkeys(movies, 1 / len(movies))
    for _ in range(20):
        dangling_mass = sum(
            scores[movie] for movie in movies if movie not in out_weights
        )
        prev_scores, scores = scores, dict.fromkeys(
            movies, (0.15 + 0.85 * dangling_mass) / len(movies)
        )
        for (source, target), weight in edges.items():
            scores[target] += 0.85 * prev_scores[source] * weight / out_weights[source]
    expected = [(movie, in_weights[movie], score) for movie, score in scores.items()]
    assert_same_rows(ratings.movie_walk_centrality(spark, odd_data), expected)


def test_connected_components(spark, odd_data):
    neighbours = defaultdict(set)
    for row in plain.read_ratings_with_user(odd_data):
        neighbours["user", row.user_id].add(("movie", row.movie_id))
        neighbours["movie", row.movie_id].add(("user", row.user_id))
    expected, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := set().union(*[neighbours[node] for node in frontier])
            - component
        ):
            component = component | frontier
        unvisited -= component
        movies = [node_id for node_type, node_id in component if node_type == "movie"]
        expected += [
            (m, min(movies), len(movies), len(component) - len(movies)) for m in movies
        ]
    assert len({row[1] for row in expected}) > 3
    assert_same_rows(ratings.rating_graph_components(spark, odd_data), expected)


def test_movies_without_common_users_form_separate_components(spark):
    ratings_df = create_df(
        spark, [(1, 2, 3.0, 0, 1), (2, 1, 3.0, 0, 1), (3, 1, 3.0, 0, 1)], "ratings"
    )
    assert_same_rows(
        rating_graph.rating_graph_components(ratings_df), [(1, 1, 1, 2), (2, 2, 1, 1)]
    )


def test_keyword_centrality_matches_reference_textrank(spark, odd_data):
    stopwords = plain.stopwords(odd_data)
    texts = {
        (row.id, row.category, row.review) for row in plain.table(odd_data, "reviews")
    }
    adjacency = defaultdict(Counter)
    for _, category, review in (text for text in texts if None not in text):
        for a, b in pairwise(plain.words(review, stopwords)):
            if a != b:
                adjacency[category, a][category, b] += 1
                adjacency[category, b][category, a] += 1
    degrees = {word: weights.total() for word, weights in adjacency.items()}
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(20):
        scores = {
            word: 0.15
            + 0.85
            * sum(scores[n] * weight / degrees[n] for n, weight in weights.items())
            for word, weights in adjacency.items()
        }
    ranked = sorted(scores, key=lambda key: (key[0], -round(scores[key], 6), key[1]))
    expected = [
        (*key, scores[key], rank)
        for _, keys in groupby(ranked, lambda key: key[0])
        for rank, key in zip(range(1, 6), keys)
    ]
    assert_same_rows(reviews.category_keyword_centrality(spark, odd_data), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_word_sequences_match_when_stopwords_are_too_large_to_broadcast(
    spark, odd_data, monkeypatch
):
    dataset = Dataset(spark, odd_data)
    texts_df = review_words.distinct_texts(dataset.reviews)
    expected = [
        row
        for row in collect_tuples(
            review_words.word_sequences(texts_df, dataset.stopwords)
        )
        if row[1]
    ]
    monkeypatch.setattr(review_words, "SHORT_LIST_BYTES", 0)
    assert_same_rows(review_words.word_sequences(texts_df, dataset.stopwords), expected)
