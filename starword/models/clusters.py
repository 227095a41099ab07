"""Cluster users into audience segments by the genres they rate."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    map_entries,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform_values,
    xxhash64,
)

from starword.operators.joins import BLOCK, FactJoin, alternating_lookups
from starword.operators.regrouping import lookup_join_by_owner
from starword.plans.rating_steps import (
    filter_ratings_with_user,
    genre_lists,
    distinct_user_movie_pairs,
)
from starword.runtime.scratch import materialize
from starword.runtime.sizing import partitions_for

# The initial centroids come from the best of several k-means runs on a sample of profiles.
INIT_SAMPLE_SIZE = 1000
INIT_ATTEMPTS = 10
INIT_ITERATIONS = 15
# Stop iterating once at most this fraction of users would change cluster.
CONVERGENCE_TOLERANCE = 0.01


def genre_profiles(
    ratings: DataFrame, movies: DataFrame, min_movies: int = 5
) -> DataFrame:
    """Return ``num_movies`` and ``shares``, a map from genre to fraction, for each ``user_id``.

    Only distinct rated movies with a genre count. Users with fewer than ``min_movies`` are dropped.
    """
    num_partitions = partitions_for(ratings.sparkSession, ratings.count())
    user_ratings = filter_ratings_with_user(ratings)
    pairs = distinct_user_movie_pairs(
        user_ratings.repartition(num_partitions, "user_id", "movie_id")
    )
    genres = genre_lists(movies, distinct=True)
    rated_movies = lookup_join_by_owner(
        pairs, genres, "movie_id", "user_id", num_partitions, user_ratings
    )
    user_genres = rated_movies.select(
        "user_id", posexplode("genres").alias("entry", "genre")
    )
    genre_counts = user_genres.groupBy("user_id", "genre").agg(
        F.count("*").alias("votes"), count_if(col("entry") == 0).alias("first_entries")
    )
    users = genre_counts.groupBy("user_id").agg(
        F.sum("first_entries").alias("num_movies"),
        F.sum("votes").alias("all_votes"),
        map_from_entries(collect_list(struct("genre", "votes"))).alias("votes"),
    )
    shares = transform_values("votes", lambda _, count: count / col("all_votes"))
    active_users = users.filter(col("num_movies") >= min_movies)
    return active_users.select("user_id", "num_movies", shares.alias("shares"))


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 8, max_iterations: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster the profiles with k-means and add a ``cluster_id`` column.

    Each genre is a dimension. Centroids are a table keyed by genre, so any number of genres works.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    shares = profiles.select("user_id", explode("shares").alias("genre", "share"))
    with alternating_lookups(shares, "genre", "user_id", num_clusters) as joins:
        assignments = _reassign_clusters(
            _initialize_clusters(profiles, num_clusters, seed), num_clusters, *joins
        )
        max_reassigned = CONVERGENCE_TOLERANCE * assignments.count()
        for _ in range(max_iterations):
            new_assignments = _reassign_clusters(assignments, num_clusters, *joins)
            if (
                new_assignments.join(
                    assignments, assignments.columns, "left_anti"
                ).count()
                <= max_reassigned
            ):
                break
            assignments = new_assignments
    return profiles.join(assignments, "user_id")


def cluster_centroids(members: DataFrame) -> DataFrame:
    """Return each cluster's ``num_users`` and ``centre``, its members' mean share of each genre."""
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("num_users"))
    shares = members.select("cluster_id", explode("shares").alias("genre", "share"))
    entry = struct("genre", col("share") / col("num_users"))
    return (
        shares.groupBy("cluster_id", "genre")
        .agg(F.sum("share").alias("share"))
        .join(sizes, "cluster_id")
        .groupBy("cluster_id", "num_users")
        .agg(map_from_entries(sort_array(collect_list(entry))).alias("centre"))
    )


def _reassign_clusters(
    assignments: DataFrame, num_clusters: int, genre_join: FactJoin, user_join: FactJoin
) -> DataFrame:
    """Recompute the centroids and assign each user the ``cluster_id`` of the nearest one."""
    sizes = dict(assignments.groupBy("cluster_id").count().collect())
    centroid_cols = {
        cluster: f"centre_{cluster}"
        for cluster in range(num_clusters)
        if cluster in sizes
    }
    means = [
        (
            F.sum(col("share") * (col("cluster_id") == cluster).cast("int"))
            / sizes[cluster]
        )
        for cluster in centroid_cols
    ]
    centroids = (
        user_join.grouped(assignments)
        .agg(*means)
        .toDF("genre", *centroid_cols.values())
    )
    centroids = materialize(centroids)
    squared_norms = centroids.agg(
        *[F.sum(col(name) ** 2) for name in centroid_cols.values()]
    ).first()
    # Squared distance, omitting the user's squared norm, which is the same for every centroid.
    candidates = [
        struct(
            F.round(squared_norm - 2 * F.sum(col("share") * col(name)), 12).alias(
                "distance"
            ),
            lit(cluster).alias("cluster_id"),
        )
        for (cluster, name), squared_norm in zip(centroid_cols.items(), squared_norms)
    ]
    nearest = array_min(array(*candidates))["cluster_id"].alias("cluster_id")
    return materialize(genre_join.grouped(centroids).agg(nearest).drop(BLOCK))


def _initialize_clusters(
    profiles: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Cluster a sample of distinct profiles on the driver, using their Gram matrix."""
    entries = sort_array(map_entries("shares")).alias("entries")
    distinct_profiles = profiles.groupBy(entries).agg(F.min("user_id").alias("user_id"))
    sample = distinct_profiles.orderBy(xxhash64(lit(seed), "user_id")).take(
        INIT_SAMPLE_SIZE
    )
    shares_by_genre = defaultdict(dict)
    for index, user in enumerate(sample):
        for genre, share in user.entries:
            shares_by_genre[genre][index] = share
    gram_matrix = np.zeros((len(sample), len(sample)))
    for shares in shares_by_genre.values():
        gram_matrix[np.ix_(*[list(shares)] * 2)] += np.outer(
            *[list(shares.values())] * 2
        )

    rng = np.random.default_rng(seed)
    _, labels = min(
        _kmeans(gram_matrix, num_clusters, rng) for _ in range(INIT_ATTEMPTS)
    )
    assignments = pa.table(
        {"user_id": [user.user_id for user in sample], "cluster_id": labels}
    )
    return profiles.sparkSession.createDataFrame(
        assignments, "user_id bigint, cluster_id int"
    )


def _kmeans(
    gram_matrix: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run k-means with k-means++ seeding. Return the sum of squared distances and the labels."""
    squared_norms = gram_matrix.diagonal()[:, None]
    pairwise_distances = np.maximum(
        squared_norms + squared_norms.T - 2 * gram_matrix, 0
    )
    seed_indices = [rng.integers(len(gram_matrix))]
    while (
        len(seed_indices) < num_clusters
        and (min_distances := pairwise_distances[seed_indices].min(axis=0)).any()
    ):
        seed_indices.append(
            rng.choice(len(gram_matrix), p=min_distances / min_distances.sum())
        )
    distances = pairwise_distances[:, seed_indices]
    for _ in range(INIT_ITERATIONS):
        labels = distances.argmin(axis=1)
        membership = labels[:, None] == np.unique(labels)
        weights = membership / membership.sum(axis=0)
        centroid_dots = gram_matrix @ weights
        distances = (
            squared_norms - 2 * centroid_dots + (weights * centroid_dots).sum(axis=0)
        )
    return distances.min(axis=1).sum(), distances.argmin(axis=1).tolist()
