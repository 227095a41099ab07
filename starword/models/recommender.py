"""Recommend unrated movies from implicit feedback, without a user-movie cross join."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    exp,
    greatest,
    lit,
    log,
    posexplode,
)

from starword.functions.numbers import hash_fraction
from starword.models.stored import TableModel
from starword.operators.joins import FactJoin, alternating_lookups
from starword.operators.ordered import with_row_number
from starword.operators.unseen import top_k_unseen
from starword.runtime.scratch import materialize, materialize_to_parquet

# Smoothing: each (movie, audience) rater count is increased by a pseudocount plus a fraction of
# the movie's mean count across audiences.
RATER_PSEUDOCOUNT = 0.5
SHRINKAGE_WEIGHT = 0.1


@dataclass(frozen=True)
class AudienceRecommender(TableModel):
    """Recommender that assigns each user to an audience (cluster) and ranks movies per audience.

    ``members`` has columns ``user_id, audience, num_movies``, and ``ranking`` has ``audience,
    movie_id, rank``. Users are recommended their audience's top movies that they have not rated.
    """

    members: DataFrame
    ranking: DataFrame

    @classmethod
    def fit(
        cls, interactions: DataFrame, audiences: int = 12, iterations: int = 6
    ) -> Self:
        """Fit a multinomial mixture of audiences to distinct ``user_id, movie_id`` pairs.

        Expectation-maximisation alternates between each user's audience probabilities (E-step) and
        each movie's rater count per audience (M-step). Both are linear in the number of pairs.
        """
        if audiences < 2 or iterations < 1:
            raise ValueError("fitting takes at least two audiences and one iteration")
        audience_cols = [f"audience_{i}" for i in range(audiences)]
        initial_counts = [
            count("*") * hash_fraction(col("movie_id"), seed)
            for seed in range(audiences)
        ]
        rater_counts = materialize(
            interactions.groupBy("movie_id")
            .agg(*initial_counts)
            .toDF("movie_id", *audience_cols)
        )
        sums = [F.sum(name) for name in audience_cols]
        smoothing = RATER_PSEUDOCOUNT + SHRINKAGE_WEIGHT * count("*") / audiences
        smoothed_counts = [
            (total + smoothing).alias(name) for total, name in zip(sums, audience_cols)
        ]

        joins = alternating_lookups(
            interactions, "movie_id", "user_id", numbers_per_key=audiences
        )
        with joins as (movie_join, user_join):
            for _ in range(iterations):
                memberships = _softmax(
                    _log_likelihoods(movie_join, rater_counts, audience_cols),
                    audience_cols,
                )
                rater_counts = materialize(
                    user_join.grouped(memberships).agg(*smoothed_counts)
                )
            best_audience = (
                array_position(array(*audience_cols), greatest(*audience_cols)) - 1
            ).cast("int")
            members = materialize_to_parquet(
                _log_likelihoods(movie_join, rater_counts, audience_cols).select(
                    "user_id", best_audience.alias("audience"), "num_movies"
                )
            )
        exploded_counts = posexplode(array(*audience_cols)).alias("audience", "raters")
        return cls(
            members, _rank_movies(rater_counts.select("movie_id", exploded_counts))
        )

    @classmethod
    def most_popular(cls, interactions: DataFrame) -> Self:
        """Build a popularity baseline: a single audience with movies ranked by rater count."""
        single_audience = lit(0).alias("audience")
        members = interactions.groupBy("user_id", single_audience).agg(
            count("*").alias("num_movies")
        )
        rater_counts = interactions.groupBy("movie_id", single_audience).agg(
            count("*").alias("raters")
        )
        return cls(materialize_to_parquet(members), _rank_movies(rater_counts))

    def recommend(self, seen: DataFrame, k: int = 10, min_movies: int = 5) -> DataFrame:
        """Return ``k`` movies not in ``seen`` per user with at least ``min_movies`` in training."""
        active_users = self.members.filter(col("num_movies") >= min_movies)
        return top_k_unseen(
            active_users,
            self.ranking,
            seen,
            k,
            person="user_id",
            group="audience",
            item="movie_id",
        ).select("user_id", "place", "movie_id")


def _log_likelihoods(
    movie_join: FactJoin, rater_counts: DataFrame, audience_cols: list[str]
) -> DataFrame:
    """Compute the log-likelihood of each user's movies under each audience."""
    totals = rater_counts.agg(
        *[F.sum(name).alias(name) for name in audience_cols]
    ).first()
    log_probs = [log(col(name) / totals[name]).alias(name) for name in audience_cols]
    by_user = movie_join.grouped(rater_counts.select("movie_id", *log_probs))
    return by_user.agg(
        count("*").alias("num_movies"),
        *[F.sum(name).alias(name) for name in audience_cols],
    )


def _softmax(users: DataFrame, audience_cols: list[str]) -> DataFrame:
    exponentials = {name: exp(col(name) - col("best")) for name in audience_cols}
    probabilities = {name: col(name) / col("total") for name in audience_cols}
    return (
        users.withColumn("best", greatest(*audience_cols))
        .withColumns(exponentials)
        .withColumn("total", sum(map(col, audience_cols)))
        .withColumns(probabilities)
        .drop("num_movies", "best", "total")
    )


def _rank_movies(rater_counts: DataFrame) -> DataFrame:
    # Round so that floating-point summation order cannot affect tie-breaking.
    rounded = rater_counts.withColumn("raters", F.round("raters", 6))
    ranked = with_row_number(
        rounded, ["audience"], [desc("raters"), "movie_id"], "rank"
    )
    return materialize_to_parquet(ranked.drop("raters"))
