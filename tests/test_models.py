"""Test that models beat baselines on held-out rows, never train on them, and work after loading."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from starword.jobs import learning
from starword.models.clusters import cluster_profiles
from starword.models.demographics import DemographicModel
from starword.models.meanings import related_words
from starword.models.text_classifiers import AspectTagger
from starword.queries import learned
from starword.sources.dataset import SCHEMAS, Dataset
from tests import odd_rows, plain
from tests.support import (
    assert_same_rows,
    create_df,
    collect_tuples,
    write_dataset,
    write_text,
)

PAIR_SCHEMA = "user_id bigint, movie_id bigint"


def last_digit(value) -> str:
    return str(value)[-1:]


def rmse(errors) -> float:
    return math.sqrt(fmean(error**2 for error in errors))


def read_metrics(output) -> list[dict]:
    return pq.read_table(output / "metrics").to_pylist()


def write_modified_dataset(
    output_dir, data_dir: str, table_name: str, modify_row
) -> str:
    """Write a copy of a dataset with ``modify_row`` applied in place to each row of one table."""
    tables = {table: plain.table(data_dir, table) for table in SCHEMAS}
    for row in tables[table_name]:
        modify_row(row)
    values = {
        table: [vars(row).values() for row in rows] for table, rows in tables.items()
    }
    return write_dataset(output_dir, **values)


def assert_beats_movie_mean_baseline(
    predictions, output, data_dir, is_held_out, max_rmse_ratio
):
    ratings_by_pair = defaultdict(list)
    for row in plain.read_ratings_with_user(data_dir):
        ratings_by_pair[row.user_id, row.movie_id].append(row.rating)
    held_out, training = {}, defaultdict(list)
    for (user, movie), values in ratings_by_pair.items():
        if is_held_out(user, movie):
            held_out[user, movie] = fmean(values)
        else:
            training[movie].append(fmean(values))
    means = {movie: fmean(values) for movie, values in training.items()}
    global_mean = fmean(value for values in training.values() for value in values)

    assert_same_rows(
        [row[:3] for row in predictions], [(*pair, v) for pair, v in held_out.items()]
    )
    assert all(0.5 <= predicted <= 5 for *_, predicted in predictions)
    baseline_rmse = rmse(
        value - means.get(movie, global_mean) for (_, movie), value in held_out.items()
    )
    model_rmse = rmse(actual - predicted for *_, actual, predicted in predictions)
    assert model_rmse <= max_rmse_ratio * baseline_rmse
    expected = {
        "held_out_pairs": len(held_out),
        "model_rmse": model_rmse,
        "baseline_rmse": baseline_rmse,
    }
    assert read_metrics(output) == [pytest.approx(expected)]


def test_rating_prediction_model(spark, medium_data, tmp_path):
    def is_held_out(user, movie):
        return last_digit(user) == last_digit(movie)

    def invert_held_out_rating(row):
        if is_held_out(row.user_id, row.movie_id) and row.rating is not None:
            row.rating = 5.5 - row.rating

    output = tmp_path / "out"
    predictions = collect_tuples(
        learning.train_taste_model(spark, medium_data, str(output))
    )
    assert_beats_movie_mean_baseline(
        predictions, output, medium_data, is_held_out, 0.92
    )
    expected = [(user, movie, predicted) for user, movie, _, predicted in predictions]

    modified_dir = write_modified_dataset(
        tmp_path / "spoilt", medium_data, "ratings", invert_held_out_rating
    )
    assert_same_rows(
        learned.rating_prediction(spark, modified_dir).drop("actual_rating"), expected
    )

    pairs_path = str(tmp_path / "pairs")
    create_df(spark, [row[:2] for row in expected], PAIR_SCHEMA).write.parquet(
        pairs_path
    )
    actual_df = learning.predict_ratings(
        spark, str(output / "model"), pairs_path, str(tmp_path / "again")
    )
    assert_same_rows(actual_df, expected)


def test_cold_start_model(spark, medium_data, tmp_path):
    def is_held_out(user, _):
        return last_digit(user) == "0"

    def invert_held_out_rating(row):
        if is_held_out(row.user_id, row.movie_id) and row.rating is not None:
            row.rating = 5.5 - row.rating

    output = tmp_path / "out"
    predictions = collect_tuples(
        learning.train_newcomer_model(spark, medium_data, str(output))
    )
    assert_beats_movie_mean_baseline(
        predictions, output, medium_data, is_held_out, 0.96
    )
    expected = [(user, movie, predicted) for user, movie, _, predicted in predictions]

    modified_dir = write_modified_dataset(
        tmp_path / "spoilt", medium_data, "ratings", invert_held_out_rating
    )
    retrained_df = learned.new_user_rating_prediction(spark, modified_dir)
    assert_same_rows(retrained_df.drop("actual_rating"), expected)

    pairs_df = create_df(spark, [row[:2] for row in expected], PAIR_SCHEMA)
    model = DemographicModel.load(spark, str(output / "model"))
    assert_same_rows(
        model.predict(pairs_df, Dataset(spark, medium_data).users), expected
    )


def test_recommender(spark, medium_data, tmp_path):
    rated = plain.movies_by_user(medium_data)
    training = {
        u: {m for m in seen if last_digit(u) != last_digit(m)}
        for u, seen in rated.items()
    }
    rater_counts = Counter(movie for seen in training.values() for movie in seen)
    popular = sorted(rater_counts, key=lambda movie: (-rater_counts[movie], movie))
    active_users = [user for user, seen in training.items() if len(seen) >= 5]

    output = tmp_path / "out"
    actual = collect_tuples(learning.train_recommender(spark, medium_data, str(output)))
    assert sorted(row[:2] for row in actual) == sorted(
        (u, r) for u in active_users for r in range(1, 11)
    )
    assert len({(user, movie) for user, _, movie in actual}) == len(actual)
    assert all(
        movie in rater_counts and movie not in training[user]
        for user, _, movie in actual
    )

    model_hits = sum(movie in rated[user] for user, _, movie in actual)
    baseline_hits = sum(
        len(
            rated[user]
            & set([movie for movie in popular if movie not in training[user]][:10])
        )
        for user in active_users
    )
    assert model_hits > 1.2 * baseline_hits
    assert read_metrics(output) == [
        {"model_hits": model_hits, "baseline_hits": baseline_hits}
    ]

    def clear_held_out_rating(row):
        if last_digit(row.user_id) == last_digit(row.movie_id):
            row.rating = None

    modified_dir = write_modified_dataset(
        tmp_path / "erased", medium_data, "ratings", clear_held_out_rating
    )
    assert_same_rows(
        learned.personal_movie_recommendations(spark, modified_dir), actual
    )


def test_user_clustering(spark, medium_data, tmp_path):
    genres = plain.genres_by_movie(medium_data)
    genre_names = sorted(set().union(*genres.values()))
    profiles = {}
    for user, seen in plain.movies_by_user(medium_data).items():
        genre_counts = Counter(genre for movie in seen for genre in genres[movie])
        if (count := sum(bool(genres[movie]) for movie in seen)) >= 5:
            profiles[user] = count, [
                genre_counts[name] / genre_counts.total() for name in genre_names
            ]

    actual = collect_tuples(
        learning.cluster_users(spark, medium_data, str(tmp_path / "out"))
    )
    assert_same_rows(
        [row[:2] for row in actual], [(u, count) for u, (count, _) in profiles.items()]
    )
    vectors = np.array([profiles[user][1] for user, *_ in actual])
    clusters = np.array([cluster for *_, cluster in actual])
    assert set(clusters) == set(range(8))
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((vectors - centroids[clusters]) ** 2).mean() <= 0.6 * vectors.var(
        axis=0
    ).mean()

    for cluster, size, centroid in collect_tuples(
        pq.read_table(tmp_path / "out" / "centres")
    ):
        assert size == (clusters == cluster).sum()
        assert [dict(centroid).get(name, 0) for name in genre_names] == pytest.approx(
            centroids[cluster]
        )


def test_sentiment_classifier(spark, medium_data, tmp_path):
    opposite = {"positive": "negative", "negative": "positive"}

    def is_held_out(row):
        return last_digit(row.id) in ("0", "5") and row.sentiment in opposite

    valid_rows = [
        row
        for row in plain.table(medium_data, "reviews")
        if None not in (row.id, row.review)
    ]
    rows_to_predict = [
        row for row in valid_rows if is_held_out(row) or row.sentiment is None
    ]
    output = tmp_path / "out"
    actual = collect_tuples(
        learning.train_sentiment_classifier(spark, medium_data, str(output))
    )
    labels = [
        (row.id, row.category, row.aspect, row.sentiment) for row in rows_to_predict
    ]
    assert_same_rows([row[:4] for row in actual], labels)
    recall = {
        label: fmean(row[4] == label for row in actual if row[3] == label)
        for label in opposite
    }
    assert fmean(recall.values()) >= 0.75
    assert {
        row["sentiment"]: row["recall"] for row in read_metrics(output)
    } == pytest.approx(recall)

    def perturb_review(row):
        row.review = row.review and row.review.lower()
        if is_held_out(row):
            row.sentiment = opposite[row.sentiment]

    modified_dir = write_modified_dataset(
        tmp_path / "spoilt", medium_data, "reviews", perturb_review
    )
    retrained_df = learned.review_sentiment_classifier(spark, modified_dir).drop(
        "sentiment"
    )
    assert_same_rows(retrained_df, [(*row[:3], row[4]) for row in actual])

    unlabelled_path = write_text(tmp_path / "fresh.txt", ["1;neverseenbefore", "2"])
    labelled_df = learning.label_reviews(
        spark, str(output / "model"), unlabelled_path, str(tmp_path / "labels")
    )
    assert_same_rows(labelled_df, [(key, None, None, None, "positive") for key in "12"])


def test_aspect_tagger(spark, medium_data, tmp_path):
    annotations = plain.table(medium_data, "reviews")
    valid_rows = [
        row for row in annotations if None not in (row.id, row.review, row.aspect)
    ]
    aspects = {
        key: {row.aspect for row in rows}
        for key, rows in plain.grouped(valid_rows, "id").items()
    }
    held_out = {key for key in aspects if last_digit(key) in ("0", "5")}
    tag_counts = Counter(
        aspect for key in aspects.keys() - held_out for aspect in aspects[key]
    )
    tags = [
        tag
        for tag, count in tag_counts.items()
        if 20 * count >= len(aspects) - len(held_out)
    ]

    output = tmp_path / "out"
    actual = collect_tuples(
        learning.train_aspect_tagger(spark, medium_data, str(output))
    )
    expected = [(key, tag, tag in aspects[key]) for key in held_out for tag in tags]
    assert_same_rows([row[:3] for row in actual], expected)
    f1_scores = {}
    for tag in tags:
        outcomes = [row[2:] for row in actual if row[1] == tag]
        f1_scores[tag] = 2 * outcomes.count((True, True)) / sum(map(sum, outcomes))
    assert fmean(f1_scores.values()) >= 0.7
    assert {row["aspect"]: row["f1"] for row in read_metrics(output)} == pytest.approx(
        f1_scores
    )

    texts = [
        f"{row.id};{row.review.replace(';', ' ')}"
        for row in valid_rows
        if row.id in held_out
    ]
    unlabelled_path = write_text(tmp_path / "unlabelled.txt", texts)
    tagged_df = learning.tag_reviews(
        spark, str(output / "model"), unlabelled_path, str(tmp_path / "tags")
    )
    assert_same_rows(
        tagged_df, [(key, tag, predicted) for key, tag, _, predicted in actual]
    )


def test_duplicate_texts_do_not_dominate_training(spark):
    # Synthetic data: 60 distinct reviews per aspect, plus 500 mislabelled duplicates of one text.
    words = {"POOL": "swim", "MEALS": "soup"}
    rows = [
        (f"{a}{n}", f"{words[a]} w{n}", None, a, None) for a in words for n in range(60)
    ]
    rows += [(f"copy{n}", "swim", None, "MEALS", None) for n in range(500)]
    tagger = AspectTagger.fit(create_df(spark, rows, "reviews"))
    predicted_df = tagger.predict(
        create_df(spark, [("new", "Swim!", None, None, None)], "reviews")
    )
    assert_same_rows(predicted_df, [("new", "POOL", True), ("new", "MEALS", False)])


@pytest.fixture(scope="module")
def themed_data(spark, tmp_path_factory) -> str:
    """Write synthetic reviews, each sampled from one of three disjoint topic vocabularies."""
    rng = random.Random(1)
    reviews = []
    for i in range(300):
        topic = ("pool", "meal", "desk")[i % 3]
        words = [
            f"{topic}{rng.randrange(12)}{rng.choice(['', '.'])}" for _ in range(25)
        ]
        text = " the ".join(words)
        reviews += [(f"{topic}-{i}", text, None, None, None)] * 2
    data_dir = tmp_path_factory.mktemp("themed")
    return write_dataset(
        data_dir, reviews=reviews + odd_rows.REVIEWS, stopwords=[("the",), (None,)]
    )


def test_topic_model_recovers_synthetic_topics(spark, themed_data, tmp_path):
    actual = learning.find_topics(
        spark, themed_data, str(tmp_path / "out"), k=3
    ).collect()
    distributions = plain.grouped(actual, "id")
    valid_rows = [
        row for row in plain.table(themed_data, "reviews") if row.id is not None
    ]
    valid_rows = [row for row in valid_rows if row.review]
    assert distributions.keys() == {
        row.id
        for row in valid_rows
        if set(re.findall(r"[^\W_]+", row.review.lower())) - {"the"}
    }
    assert_recovers_topics(distributions, ("pool", "meal", "desk"), reviews=300)


def assert_recovers_topics(
    distributions: dict, topics: tuple[str, ...], reviews: int
) -> None:
    assert all(
        sum(row.weight for row in rows) == pytest.approx(1)
        for rows in distributions.values()
    )
    synthetic_ids = [
        review_id for review_id in distributions if review_id.startswith(topics)
    ]
    assert len(synthetic_ids) == reviews
    for review_id in synthetic_ids:
        dominant_topic = max(distributions[review_id], key=lambda row: row.weight)
        assert dominant_topic.weight > 0.8
        assert {word[:4] for word in dominant_topic.top_words} == {review_id[:4]}


def test_topic_model_recovers_rare_word_topic_in_large_vocabulary(spark, tmp_path):
    # Synthetic data: 21,000 words that occur in five texts each, and 6,000 that occur in four.
    rng, texts = random.Random(1), ["lonely"]
    for topic, vocab_size, doc_freq in [("main", 21_000, 5), ("rare", 6000, 4)]:
        words = [
            f"{topic}{n}"
            for _ in range(doc_freq)
            for n in rng.sample(range(vocab_size), vocab_size)
        ]
        texts += [
            " ".join(words[start : start + 75]) for start in range(0, len(words), 75)
        ]
    rows = [(f"{text[:4]}-{i}", text, None, None, None) for i, text in enumerate(texts)]
    data_dir = write_dataset(tmp_path / "data", reviews=rows)
    actual = learning.find_topics(spark, data_dir, str(tmp_path / "out"), k=2).collect()
    distributions = plain.grouped(actual, "id")
    assert len(distributions) == len(texts)
    assert_recovers_topics(distributions, ("main", "rare"), reviews=len(texts) - 1)


def test_related_words_finds_rare_synonym_of_frequent_word(spark):
    # Synthetic data: "lido" occurs three times in the context where "pool" occurs 10,000 times.
    texts = ["warm clean pool deep blue"] * 10_000 + ["warm clean lido deep blue"] * 3
    texts += [f"warm tasty dish{n % 50} with rice" for n in range(10_000)]
    rows = [(str(i), text, None, None, None) for i, text in enumerate(texts)]
    reviews = create_df(spark, rows, "reviews")
    actual = related_words(
        reviews, create_df(spark, [], "stopwords"), k=1, frequent_from=100
    ).collect()
    nearest = {row.word: row.related_word for row in actual}
    assert nearest["pool"] == "lido" and "lido" not in nearest


def reference_related_words(
    texts: list[tuple[str, str]], k: int, frequent_from: int
) -> dict:
    """Return brute-force cosine similarities for two-word texts by (word, rank, related word)."""
    cooccurrences = Counter(texts) + Counter(text[::-1] for text in texts)
    word_counts = Counter(word for text in texts for word in text)
    words = sorted(word_counts)
    word_index = {word: i for i, word in enumerate(words)}
    vectors = np.zeros((len(words), len(words)))
    for (word, context), count in cooccurrences.items():
        pmi = math.log(
            count * word_counts.total() / word_counts[word] / word_counts[context]
        )
        vectors[word_index[word], word_index[context]] = (
            max(pmi, 0) if count >= 2 else 0
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (vectors @ vectors.T).round(9)
    np.fill_diagonal(cosines, 0)
    return {
        (word, rank, words[other]): row[other]
        for word, row in zip(words, cosines)
        for rank, other in enumerate(np.argsort(-row, kind="stable")[:k], 1)
        if word_counts[word] >= frequent_from and row[other] > 0
    }


def test_related_words_matches_brute_force_on_skewed_contexts(spark, no_broadcast):
    # Synthetic data: each of 12 context words co-occurs with about 600 words, exceeding one tile.
    rng, texts = random.Random(1), []
    for word in range(1200):
        for context in rng.sample(range(12), 6):
            texts += [(f"word{word}", f"near{context}")] * rng.randint(2, 4)
    # Add 80 words with tied similarities, and two words that are similar only to each other.
    texts += [(f"twin{n}", "same") for n in range(80) for _ in range(2 + n // 4)]
    texts += [("pool", "deep")] * 20 + [("lido", "deep")] * 2
    rows = [(str(i), " ".join(text), None, None, None) for i, text in enumerate(texts)]
    actual = related_words(
        create_df(spark, rows, "reviews"), create_df(spark, [], "stopwords")
    ).collect()
    expected = reference_related_words(texts, k=5, frequent_from=20)
    assert sorted((row.word, row.place, row.related_word) for row in actual) == sorted(
        expected
    )
    for row in actual:
        assert row.similarity == pytest.approx(
            expected[row.word, row.place, row.related_word]
        )


def test_clustering_handles_high_cardinality_genres(spark):
    # Eight user segments whose dominant genres are 1,024 apart in name order, out of 8,192 genres.
    rows = []
    for user in range(1024):
        shares = {f"g{8 * user + offset:04}": 0.02 for offset in range(8)}
        rows.append((user, 5, [*(shares | {f"g{user % 8 * 1024:04}": 0.84}).items()]))
    profiles_df = create_df(
        spark, rows, "user_id bigint, num_movies bigint, shares map<string, double>"
    )
    actual = {
        (user % 8, cluster)
        for user, *_, cluster in collect_tuples(cluster_profiles(profiles_df))
    }
    assert sorted(cluster for _, cluster in actual) == list(range(8))


def test_related_words_belong_to_same_topic(spark, themed_data):
    actual = learned.related_words_by_meaning(spark, themed_data).collect()
    neighbours = plain.grouped(actual, "word")
    for word in (
        f"{topic}{n}" for topic in ("pool", "meal", "desk") for n in range(12)
    ):
        rows = sorted(
            neighbours[word], key=lambda row: (-row.similarity, row.related_word)
        )
        assert [row.place for row in rows] == [1, 2, 3, 4, 5]
        assert all(
            row.related_word[:4] == word[:4] and row.related_word != word
            for row in rows
        )
