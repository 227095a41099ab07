"""Iterative algorithms on the user-movie rating graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starword.operators.aggregates import mean_and_count, pooled_aggregates
from starword.operators.graphs import connected_components, iterate
from starword.operators.joins import alternating_lookups, lookup_join
from starword.operators.ordered import consecutive_pairs
from starword.operators.page_rank import page_rank
from starword.plans.rating_steps import filter_ratings_with_user, filter_dated_ratings
from starword.runtime.scratch import materialize, materialize_to_parquet


def debiased_movie_scores(
    ratings: DataFrame, iterations: int = 10, prior_ratings: int = 5
) -> DataFrame:
    """Compute each movie's mean rating, adjusted for user bias.

    A rating is modelled as the global mean plus a movie bias and a user bias. The biases are fitted
    by alternating least squares, movies first, and regularized toward 0 with a weight equivalent
    to ``prior_ratings`` additional ratings.
    """
    pair_totals = materialize(
        mean_and_count(filter_ratings_with_user(ratings), ["user_id", "movie_id"])
    )
    global_mean = lit(pair_totals.agg(*pooled_aggregates()).first()["avg_rating"]).cast(
        "double"
    )
    pair_totals = pair_totals.drop("avg_rating")

    def estimate_bias(other_bias: Column) -> Column:
        residual = col("rating_sum") - col("total_ratings") * (global_mean + other_bias)
        return (F.sum(residual) / (F.sum("total_ratings") + prior_ratings)).alias(
            "bias"
        )

    bias = estimate_bias(col("bias"))
    lookups = alternating_lookups(pair_totals, "movie_id", "user_id", numbers_per_key=1)
    with lookups as (movie_lookup, user_lookup):

        def update_biases(movie_biases: DataFrame) -> DataFrame:
            user_biases = movie_lookup.grouped(movie_biases).agg(bias)
            return user_lookup.grouped(user_biases).agg(bias)

        initial_biases = pair_totals.groupBy("movie_id").agg(estimate_bias(lit(0.0)))
        biases = iterate(
            initial_biases, update_biases, iterations - 1, checkpoint_every=3
        )

    totals = pair_totals.groupBy("movie_id").agg(*pooled_aggregates())
    adjusted_rating = (global_mean + col("bias")).alias("adjusted_rating")
    return totals.join(biases, "movie_id").select(
        "movie_id", "total_ratings", "avg_rating", adjusted_rating
    )


def movie_transitions(ratings: DataFrame) -> DataFrame:
    """Count how often users rated ``next_movie_id`` directly after ``movie_id``, as ``weight``.

    Self-transitions are excluded.
    """
    events = _rating_events(ratings)
    pairs = consecutive_pairs(
        events, ["user_id"], ["ts", "movie_id"], "movie_id", distinct=True
    )
    transitions = pairs.filter(col("movie_id") != col("next_movie_id"))
    return transitions.groupBy("movie_id", "next_movie_id").agg(
        count("*").alias("weight")
    )


def movie_walk_centrality(
    ratings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each movie's PageRank over the ``movie_transitions`` graph."""
    nodes = _rating_events(ratings).select(col("movie_id").alias("node"))
    edges = movie_transitions(ratings).toDF("node", "to_node", "weight")
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "movie_id"
    )


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Return each movie's connected component in the user-movie graph, with the component's size.

    The graph is first reduced to movie nodes. Linking each of a user's movies to their lowest movie
    id (the anchor) preserves connectivity, with one edge per rating instead of one per movie pair.
    """
    user_movies = filter_ratings_with_user(ratings).select("user_id", "movie_id")
    anchors = materialize_to_parquet(
        user_movies.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
    )
    edges = (
        lookup_join(user_movies, anchors, ["user_id"])
        .select("movie_id", "anchor")
        .toDF("a", "b")
    )
    labels = connected_components(edges).withColumnRenamed("node", "movie_id")

    users_per_anchor = anchors.groupBy(col("anchor").alias("movie_id")).agg(
        count("*").alias("users")
    )
    movies = materialize_to_parquet(
        user_movies.select("movie_id")
        .distinct()
        .join(users_per_anchor, "movie_id", "left")
        .join(labels, "movie_id", "left")
        .withColumn("component", coalesce("component", "movie_id"))
    )
    components = movies.groupBy("component").agg(
        F.min("movie_id").alias("component_id"),
        count("*").alias("component_movies"),
        F.sum("users").alias("component_users"),
    )
    return lookup_join(movies.drop("users"), components, ["component"]).drop(
        "component"
    )


def _rating_events(ratings: DataFrame) -> DataFrame:
    return filter_dated_ratings(filter_ratings_with_user(ratings)).select(
        "user_id", "ts", "movie_id"
    )
