"""Predict users' movie ratings with matrix factorisation."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    get,
    lit,
    size,
    zip_with,
)

from starword.functions.numbers import hash_fraction, clamp_rating, global_mean_rating
from starword.models.stored import TableModel
from starword.operators.graphs import iterate
from starword.operators.joins import BLOCK, alternating_lookups, lookup_join
from starword.runtime.scratch import materialize, materialize_to_parquet

# Ridge (L2) penalties that shrink biases and factors towards 0, as equivalent numbers of ratings.
BIAS_REGULARIZATION = 4.0
FACTOR_REGULARIZATION = 8.0


@dataclass(frozen=True)
class MatrixFactorizationModel(TableModel):
    """Biased matrix factorisation (Koren, Bell and Volinsky, IEEE Computer, 2009).

    Each user and movie has a ``vector`` holding its bias followed by its latent factors. The
    predicted rating is the global mean, plus both biases, plus the dot product of the factors.
    """

    overall: DataFrame
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, factors: int = 4, iterations: int = 4) -> Self:
        """Fit by alternating least squares, given one ``rating`` per ``user_id, movie_id`` pair."""
        global_mean = materialize(
            ratings.agg(global_mean_rating(col("rating")).alias("mean"))
        )
        centred = ratings.withColumn(
            "rating", col("rating") - global_mean.first()["mean"]
        )
        initial_bias = F.sum("rating") / (count("*") + BIAS_REGULARIZATION)
        initial_factors = [
            hash_fraction(col("movie_id"), seed) - 0.5 for seed in range(factors)
        ]
        initial_movies = centred.groupBy("movie_id").agg(
            array(initial_bias, *initial_factors).alias("vector")
        )
        fitted_vector = _ridge_regression(factors).alias("vector")

        joins = alternating_lookups(
            centred, "movie_id", "user_id", numbers_per_key=factors + 1
        )
        with joins as (movie_join, user_join):

            def fit_users(movies: DataFrame) -> DataFrame:
                # Spark loses partitioning after a Python UDF, so drop BLOCK to force a repartition.
                return movie_join.grouped(movies).agg(fitted_vector).drop(BLOCK)

            def fit_movies(users: DataFrame) -> DataFrame:
                return user_join.grouped(users).agg(fitted_vector)

            def run_als_step(movies: DataFrame) -> DataFrame:
                return fit_movies(fit_users(movies))

            movies = iterate(
                initial_movies, run_als_step, iterations - 1, checkpoint_every=1
            )
            users = materialize_to_parquet(fit_users(movies))
            return cls(global_mean, users, materialize_to_parquet(fit_movies(users)))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``. Terms for a user or movie unseen in training default to 0."""
        users = self.users.toDF("user_id", "_user")
        movies = self.movies.toDF("movie_id", "_movie")
        joined = lookup_join(pairs, users, ["user_id"], "left")
        joined = lookup_join(joined, movies, ["movie_id"], "left", hot_keys_from=pairs)
        products = zip_with("_user", "_movie", lambda user, movie: user * movie)
        dot_product = aggregate(
            F.slice(products, 2, size("_user")), lit(0.0), lambda acc, x: acc + x
        )
        terms = [get("_user", 0), get("_movie", 0), dot_product]
        rating = self.overall.scalar() + sum(coalesce(term, lit(0.0)) for term in terms)
        return joined.select(
            *pairs.columns, clamp_rating(rating).alias("predicted_rating")
        )


def _ridge_regression(factors: int) -> Column:
    """Build an aggregate that fits a vector to ``rating``, holding the joined ``vector`` fixed.

    Spark aggregates the normal equations, and NumPy solves them in batches.
    """
    dim = factors + 1
    features = [lit(1.0), *[col("vector")[index] for index in range(1, dim)]]
    target = col("rating") - col("vector")[0]
    rows, columns = np.triu_indices(dim)
    sums = [F.sum(feature * target) for feature in features]
    sums += [
        F.sum(features[row] * features[column]) for row, column in zip(rows, columns)
    ]
    penalty = np.diag([BIAS_REGULARIZATION] + [FACTOR_REGULARIZATION] * factors)

    @arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        values = equations.flatten().to_numpy().reshape(len(equations), dim + len(rows))
        gram_matrices = np.empty((len(values), dim, dim))
        gram_matrices[:, rows, columns] = gram_matrices[:, columns, rows] = values[
            :, dim:
        ]
        vectors = np.linalg.solve(
            gram_matrices + penalty, values[:, :dim, None]
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, vectors.size + 1, dim, np.int32), vectors
        )

    return solve(array(*sums))
