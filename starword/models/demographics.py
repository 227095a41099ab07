"""Predict ratings for cold-start users from their gender, age and occupation."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    size,
    try_divide,
)

from starword.functions.numbers import clamp_rating, global_mean_rating
from starword.functions.people import age_group, gender_code
from starword.models.stored import TableModel
from starword.operators.aggregates import mean_and_count
from starword.operators.joins import lookup_join
from starword.plans.rating_steps import explode_genres, genre_lists
from starword.runtime.scratch import materialize

# Prior weights, in number of ratings, that shrink the bias estimates toward 0.
MOVIE_PRIOR = 3
TRAIT_BIAS_PRIOR = 50


@dataclass(frozen=True)
class DemographicModel(TableModel):
    """Predicts a rating as the global mean plus the movie bias plus the user's trait biases.

    A trait is a gender, an age group or an occupation. Its bias for a genre (``leaning``) is how
    far above the global mean and movie bias its users rate that genre's movies. Its bias for a
    movie is the mean over the movie's genres.
    """

    overall: DataFrame
    movies: DataFrame
    leanings: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame, users: DataFrame, movies: DataFrame) -> Self:
        """Fit the model. Expects one ``rating`` per ``user_id`` and ``movie_id``."""
        global_mean = materialize(
            pairs.agg(global_mean_rating(col("rating")).alias("mean"))
        )
        centred = pairs.withColumn(
            "rating", col("rating") - global_mean.first()["mean"]
        )
        movie_bias = (F.sum("rating") / (count("*") + MOVIE_PRIOR)).alias("bias")
        movie_features = materialize(
            centred.groupBy("movie_id")
            .agg(movie_bias)
            .join(genre_lists(movies, distinct=True), "movie_id", "full")
        )

        by_trait = lookup_join(centred, _extract_user_traits(users), ["user_id"])
        by_trait = by_trait.withColumn("trait", explode("traits"))
        movie_trait_stats = mean_and_count(by_trait, ["movie_id", "trait"]).join(
            movie_features, "movie_id"
        )
        by_genre = explode_genres(movie_trait_stats.withColumn("parts", size("genres")))
        residual = (col("rating_sum") - col("total_ratings") * col("bias")) / col(
            "parts"
        )
        weight = col("total_ratings") / col("parts")
        trait_bias = (F.sum(residual) / (F.sum(weight) + TRAIT_BIAS_PRIOR)).alias(
            "leaning"
        )
        return cls(
            global_mean,
            movie_features,
            by_genre.groupBy("trait", "genre").agg(trait_bias),
        )

    def predict(self, pairs: DataFrame, users: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to distinct rows. Unknown movies, traits and genres add 0."""
        enriched = lookup_join(pairs, _extract_user_traits(users), ["user_id"], "left")
        enriched = lookup_join(
            enriched, self.movies, ["movie_id"], "left", hot_keys_from=pairs
        )
        exploded = enriched.withColumn("trait", explode_outer("traits")).select(
            *pairs.columns,
            "bias",
            "trait",
            size("genres").alias("parts"),
            explode_outer("genres").alias("genre"),
        )
        bias_terms = [F.max("bias"), F.sum(try_divide("leaning", "parts"))]
        offsets = (
            lookup_join(exploded, self.leanings, ["trait", "genre"], "left")
            .groupBy(*pairs.columns)
            .agg(sum(coalesce(term, lit(0.0)) for term in bias_terms).alias("offset"))
        )
        rating = clamp_rating(self.overall.scalar() + col("offset"))
        return offsets.select(*pairs.columns, rating.alias("predicted_rating"))


def _extract_user_traits(users: DataFrame) -> DataFrame:
    """Return each ``user_id`` with its non-null traits, such as ``[gender=F, age=18-35]``."""
    trait_cols = {
        "gender": gender_code(col("gender")),
        "age": age_group(col("age")),
        "occupation": col("occupation").cast("string"),
    }
    traits = [concat(lit(f"{name}="), value) for name, value in trait_cols.items()]
    return users.select("user_id", array_compact(array(*traits)).alias("traits"))
