"""Rating behaviour by gender, age group, occupation and individual user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    size,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from starword.functions.movies import release_decade
from starword.operators.aggregates import mean_and_count, pooled_aggregates
from starword.operators.ranking import top_k_per_group
from starword.operators.regrouping import lookup_join_by_owner
from starword.operators.rows import explode_with_total
from starword.plans.rating_steps import (
    SEGMENT_FALLBACKS,
    filter_ratings_with_user,
    join_genres,
    enrich_ratings,
    genre_lists,
    movie_totals,
    user_segments,
)
from starword.runtime.scratch import materialize, materialize_to_parquet
from starword.runtime.sizing import partitions_for


def segment_totals(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of each movie's ratings by gender and age group.

    Ratings from users missing from ``users`` are dropped.
    """
    segments = user_segments(users).fillna(SEGMENT_FALLBACKS)
    enriched = enrich_ratings(filter_ratings_with_user(ratings), segments, "user_id")
    return mean_and_count(enriched, ["movie_id", "gender", "age_group"])


def genre_demographic_cube(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build a cube of rating count, mean and distinct users by genre, gender and age group.

    Rolled-up columns are null. Each user belongs to exactly one segment, so user counts are
    additive across segments and only the finest grain needs a distinct count. Genres overlap, so
    the all-genres total is computed as an extra genre that includes every rating once.
    """
    movie_genres = genre_lists(movies).filter(size("genres") > 0)
    enriched = enrich_ratings(
        filter_ratings_with_user(ratings), movie_genres, "movie_id"
    )
    genre_ratings = enriched.select(
        "user_id", "rating", explode_with_total(col("genres")).alias("genre")
    )
    base_totals = (
        mean_and_count(genre_ratings, ["user_id", "genre"])
        .join(user_segments(users).fillna(SEGMENT_FALLBACKS), "user_id")
        .groupBy("genre", "gender", "age_group")
        .agg(*pooled_aggregates(), count("*").alias("num_users"))
    )
    subtotal_sets = [["genre", *keys] for keys in ([], ["gender"], ["age_group"])]
    dimensions = ["genre", "gender", "age_group"]
    return (
        base_totals.groupingSets([dimensions, *subtotal_sets], *dimensions)
        .agg(*pooled_aggregates(), F.sum("num_users").alias("num_users"))
        .drop("rating_sum")
    )


def movie_gender_gap(
    ratings: DataFrame, users: DataFrame, min_count: int = 5
) -> DataFrame:
    """Compute each movie's male minus female mean rating, with Welch's t-statistic.

    Only movies with at least ``min_count`` ratings from each gender are included. ``t_value`` is
    null when both groups have zero variance.
    """
    enriched = enrich_ratings(
        filter_ratings_with_user(ratings), user_segments(users), "user_id"
    )
    male_rating, female_rating = (
        when(col("gender") == code, col("rating")) for code in "MF"
    )
    gap = avg(male_rating) - avg(female_rating)
    standard_error = sqrt(
        _variance_of_mean(male_rating) + _variance_of_mean(female_rating)
    )
    return (
        enriched.groupBy("movie_id")
        .agg(
            count(male_rating).alias("male_ratings"),
            count(female_rating).alias("female_ratings"),
            avg(male_rating).alias("male_avg"),
            avg(female_rating).alias("female_avg"),
            gap.alias("gap"),
            try_divide(gap, standard_error).alias("t_value"),
        )
        .filter(least("male_ratings", "female_ratings") >= min_count)
    )


def occupation_favourite_genres(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = 5,
    min_count: int = 5,
) -> DataFrame:
    """Return the top ``k`` genres by lift for each occupation.

    ``lift`` is the genre's share of the occupation's ratings divided by its overall share.
    """
    occupations = users.select("user_id", "occupation").dropna()
    enriched = enrich_ratings(filter_ratings_with_user(ratings), occupations, "user_id")
    per_movie = mean_and_count(enriched, ["movie_id", "occupation"])
    totals = materialize(
        join_genres(per_movie, movies)
        .groupBy("occupation", "genre")
        .agg(*pooled_aggregates())
    )

    def count_ratings_by(key: str) -> DataFrame:
        return totals.groupBy(key).agg(F.sum("total_ratings").alias(f"{key}_votes"))

    occupation_share = col("total_ratings") / col("occupation_votes")
    global_share = col("genre_votes") / totals.agg(F.sum("total_ratings")).scalar()
    candidates = (
        totals.filter(col("total_ratings") >= min_count)
        .join(count_ratings_by("genre"), "genre")
        .join(count_ratings_by("occupation"), "occupation")
        .withColumn("lift", occupation_share / global_share)
        .select("occupation", "genre", "total_ratings", "avg_rating", "lift")
    )
    return top_k_per_group(candidates, ["occupation"], F.round("lift", 9), k, "genre")


def release_decade_by_age_group(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Aggregate ratings by release decade and age group. Titles with no year get a null decade."""
    users_with_age = user_segments(users).filter(col("age_group").isNotNull())
    enriched = enrich_ratings(
        filter_ratings_with_user(ratings), users_with_age, "user_id"
    )
    decades = movies.select("movie_id", release_decade(col("title")).alias("decade"))
    return (
        mean_and_count(enriched, ["movie_id", "age_group"])
        .join(decades, "movie_id")
        .groupBy("decade", "age_group")
        .agg(count("*").alias("num_movies"), *pooled_aggregates())
        .drop("rating_sum")
    )


def user_rating_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each user's rating and movie counts, mean rating and most-rated genre.

    ``crowd_avg`` is the user's mean with each rating replaced by that movie's overall mean.
    """
    movie_means = movie_totals(ratings).select(
        "movie_id", col("avg_rating").alias("movie_avg")
    )
    movie_lookup = materialize_to_parquet(
        movie_means.join(genre_lists(movies), "movie_id", "left")
    )
    num_partitions = partitions_for(ratings.sparkSession, ratings.count())
    valid_ratings = filter_ratings_with_user(ratings)
    pair_keys = ["user_id", "movie_id"]
    pair_totals = mean_and_count(
        valid_ratings.repartition(num_partitions, *pair_keys), pair_keys
    )
    per_genre = (
        lookup_join_by_owner(
            pair_totals,
            movie_lookup,
            "movie_id",
            "user_id",
            num_partitions,
            valid_ratings,
        )
        .select("*", explode_with_total(col("genres")).alias("genre"))
        .groupBy("user_id", "genre")
        .agg(
            *pooled_aggregates(),
            count("*").alias("num_movies"),
            F.sum(col("movie_avg") * col("total_ratings")).alias("crowd_sum"),
        )
    )

    def get_overall(column: str) -> Column:
        return F.max(when(col("genre").isNull(), col(column)))

    genre_sort_key = struct(-col("total_ratings"), "genre")
    return per_genre.groupBy("user_id").agg(
        *[
            get_overall(name).alias(name)
            for name in ("total_ratings", "num_movies", "avg_rating")
        ],
        (get_overall("crowd_sum") / get_overall("total_ratings")).alias("crowd_avg"),
        F.min(when(col("genre").isNotNull(), genre_sort_key))["genre"].alias(
            "top_genre"
        ),
    )


def _variance_of_mean(value: Column) -> Column:
    """Return the variance of the sample mean.

    Constant input gives exactly 0, since merging partial variances could leave rounding error.
    """
    has_variance = F.min(value) < F.max(value)
    return when(has_variance, try_divide(var_samp(value), count(value))).otherwise(0.0)
