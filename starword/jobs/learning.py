"""Jobs for training models on historical data and running batch inference with saved models.

A training job writes ``model``, ``predictions`` for its held-out rows, and their ``metrics`` to
its output directory, and returns the predictions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from starword.models import clusters, evaluation
from starword.models.demographics import DemographicModel
from starword.models.recommender import AudienceRecommender
from starword.models.taste import MatrixFactorizationModel
from starword.models.text_classifiers import AspectTagger, SentimentClassifier
from starword.models.topics import discover_topics
from starword.plans.rating_steps import mean_rating_per_pair, distinct_user_movie_pairs
from starword.plans.review_labels import NEGATIVE, POSITIVE
from starword.runtime.filesystem import check_paths, join_path
from starword.runtime.scratch import materialize, materialize_to_parquet
from starword.runtime.session import run_concurrently
from starword.sources.dataset import Dataset
from starword.sources.sinks import write_table
from starword.sources.text_files import read_reviews, read_users


def train_taste_model(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Train a matrix factorization model and evaluate it on held-out user-movie pairs."""
    dataset = Dataset(spark, data_dir).checked(["ratings"], output)
    pairs = materialize_to_parquet(mean_rating_per_pair(dataset.ratings))
    training, held_out = evaluation.split(pairs, evaluation.is_held_out_pair())
    model = MatrixFactorizationModel.fit(training).save(join_path(output, "model"))
    return _report_rating_predictions(model.predict(held_out), training, output)


def train_newcomer_model(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Train a cold-start model on gender, age and occupation, and evaluate it on held-out users."""
    dataset = Dataset(spark, data_dir).checked(["ratings", "users", "movies"], output)
    pairs = materialize(mean_rating_per_pair(dataset.ratings))
    users = materialize(dataset.users)
    training, held_out = evaluation.split(pairs, evaluation.is_held_out_user())
    model = DemographicModel.fit(training, users, dataset.movies).save(
        join_path(output, "model")
    )
    return _report_rating_predictions(model.predict(held_out, users), training, output)


def train_recommender(
    spark: SparkSession, data_dir: str, output: str, *, k: int = 10
) -> DataFrame:
    """Recommend unrated movies to every active user, and count the hits among held-out pairs."""
    dataset = Dataset(spark, data_dir).checked(["ratings"], output)
    pairs = materialize_to_parquet(distinct_user_movie_pairs(dataset.ratings))
    training, held_out = evaluation.split(pairs, evaluation.is_held_out_pair())

    def fit_and_recommend() -> DataFrame:
        model = AudienceRecommender.fit(training).save(join_path(output, "model"))
        return write_table(
            model.recommend(training, k), join_path(output, "predictions")
        )

    def recommend_popular() -> DataFrame:
        return materialize(
            AudienceRecommender.most_popular(training).recommend(training, k)
        )

    recommendations, baseline = run_concurrently(
        spark, [fit_and_recommend, recommend_popular]
    )
    hits = evaluation.recommendation_hits(recommendations, baseline, held_out)
    write_table(hits, join_path(output, "metrics"))
    return recommendations


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """Train a binary sentiment classifier and predict labels for held-out and unlabelled rows."""
    dataset = Dataset(spark, data_dir).checked(["reviews"], output)
    reviews = dataset.reviews.dropna(subset=["id", "review"])
    is_held_out = evaluation.is_held_out_review()
    model = SentimentClassifier.fit(reviews.filter(~is_held_out)).save(
        join_path(output, "model")
    )

    sentiment = col("sentiment")
    to_score = reviews.filter(
        sentiment.isNull() | (is_held_out & sentiment.isin(POSITIVE, NEGATIVE))
    )
    predictions = write_table(model.predict(to_score), join_path(output, "predictions"))
    write_table(evaluation.sentiment_recall(predictions), join_path(output, "metrics"))
    return predictions


def train_aspect_tagger(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Train a multi-label aspect tagger and evaluate it on held-out reviews."""
    dataset = Dataset(spark, data_dir).checked(["reviews"], output)
    reviews = dataset.reviews.dropna(subset=["id", "review", "aspect"])
    training, held_out = evaluation.split(reviews, evaluation.is_held_out_review())
    model = AspectTagger.fit(training).save(join_path(output, "model"))

    labels = held_out.select("id", "aspect", lit(True).alias("actual")).distinct()
    with_actuals = (
        model.predict(held_out).join(labels, ["id", "aspect"], "left").fillna(False)
    )
    predictions = write_table(
        with_actuals.select("id", "aspect", "actual", "predicted"),
        join_path(output, "predictions"),
    )
    write_table(evaluation.tag_scores(predictions), join_path(output, "metrics"))
    return predictions


def cluster_users(
    spark: SparkSession, data_dir: str, output: str, *, k: int = 8
) -> DataFrame:
    """Cluster users by genre profile; write assignments (``members``) and centroids (``centres``)."""
    dataset = Dataset(spark, data_dir).checked(["ratings", "movies"], output)
    profiles = clusters.genre_profiles(dataset.ratings, dataset.movies)
    assignments = write_table(
        clusters.cluster_profiles(profiles, k), join_path(output, "members")
    )
    write_table(clusters.cluster_centroids(assignments), join_path(output, "centres"))
    return assignments.drop("shares")


def find_topics(
    spark: SparkSession, data_dir: str, output: str, *, k: int = 8
) -> DataFrame:
    """Fit a topic model; write topics (``themes``) and per-review topic weights (``mixes``)."""
    dataset = Dataset(spark, data_dir).checked(["reviews", "stopwords"], output)
    result = discover_topics(dataset.reviews, dataset.stopwords, k)
    topics = write_table(result.themes, join_path(output, "themes"))
    topic_weights = write_table(result.mixes, join_path(output, "mixes"))
    topic_lookup = broadcast(topics.select("topic", "top_words"))
    return topic_weights.join(topic_lookup, "topic").select(
        "id", "topic", "weight", "top_words"
    )


def predict_ratings(
    spark: SparkSession, model: str, pair_table: str, output: str
) -> DataFrame:
    """Score a Parquet table of ``user_id`` and ``movie_id`` with a matrix factorization model."""
    check_paths(spark, [model, pair_table], output)
    pairs = spark.read.parquet(pair_table)
    return write_table(
        MatrixFactorizationModel.load(spark, model).predict(pairs), output
    )


def predict_newcomer_ratings(
    spark: SparkSession, model: str, pair_table: str, user_file: str, output: str
) -> DataFrame:
    """Score a Parquet table of ``user_id`` and ``movie_id`` using demographics from a user file."""
    check_paths(spark, [model, pair_table, user_file], output)
    pairs = spark.read.parquet(pair_table).select("user_id", "movie_id").distinct()
    predictions = DemographicModel.load(spark, model).predict(
        pairs, read_users(spark, user_file)
    )
    return write_table(predictions, output)


def label_reviews(
    spark: SparkSession, model: str, review_file: str, output: str
) -> DataFrame:
    """Predict the sentiment of every annotation in a review file with a saved classifier."""
    check_paths(spark, [model, review_file], output)
    classifier = SentimentClassifier.load(spark, model)
    return write_table(classifier.predict(read_reviews(spark, review_file)), output)


def tag_reviews(
    spark: SparkSession, model: str, review_file: str, output: str
) -> DataFrame:
    """Predict the aspects of every review in a review file with a saved tagger."""
    check_paths(spark, [model, review_file], output)
    tagger = AspectTagger.load(spark, model)
    return write_table(tagger.predict(read_reviews(spark, review_file)), output)


def _report_rating_predictions(
    scored: DataFrame, training: DataFrame, output: str
) -> DataFrame:
    with_actuals = scored.withColumnRenamed("rating", "actual_rating")
    predictions = write_table(with_actuals, join_path(output, "predictions"))
    write_table(
        evaluation.rating_errors(predictions, training), join_path(output, "metrics")
    )
    return predictions
