"""Average ratings by movie, genre, gender and age group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from starword.functions.movies import display_title
from starword.functions.people import age_group_labels
from starword.operators.aggregates import (
    pooled_aggregates,
    segment_means,
    total_aggregates,
)
from starword.operators.joins import lookup_join
from starword.operators.ordered import with_running_totals
from starword.plans.rating_steps import (
    attach_titles,
    filter_ratings_with_user,
    join_genres,
    enrich_ratings,
    genre_lists,
    movie_totals,
    filter_valid_ratings,
    user_segments,
)

# Map each average rating output column to its segment label.
GENDER_MEANS = {"male_avg": "M", "female_avg": "F"}
AGE_MEANS = dict(
    zip(["avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus"], age_group_labels())
)


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the average rating and rating count per rated movie, even if not in ``movies``."""
    totals = movie_totals(ratings).select("movie_id", "avg_rating", "total_ratings")
    return attach_titles(totals, movies)


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the average rating and rating count per genre.

    A rating is counted once for each entry in its movie's genre list.
    """
    return roll_up_by_genre(movie_totals(ratings), movies)


def roll_up_by_genre(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Roll up per-movie totals by genre, which avoids joining or exploding individual ratings."""
    genre_totals = (
        join_genres(totals, movies).groupBy("genre").agg(*pooled_aggregates())
    )
    return genre_totals.select("genre", "avg_rating", "total_ratings")


def movie_rating_by_gender(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each movie's average rating from male and from female users.

    Ratings with no match in ``users`` are dropped. Ratings from other genders are excluded from
    both averages but still produce a row for the movie.
    """
    enriched = enrich_ratings(
        filter_ratings_with_user(ratings), user_segments(users), "user_id"
    )
    means = segment_means(
        enriched, ["movie_id"], _segment_conditions("gender", GENDER_MEANS)
    )
    return attach_titles(means, movies)


def movie_rating_by_age_group(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each movie's average rating in the four age groups, excluding users with no age."""
    users_with_age = user_segments(users).filter(col("age_group").isNotNull())
    enriched = enrich_ratings(
        filter_ratings_with_user(ratings), users_with_age, "user_id"
    )
    means = segment_means(
        enriched, ["movie_id"], _segment_conditions("age_group", AGE_MEANS)
    )
    return attach_titles(means, movies)


def movie_breakdown(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each rated movie's totals and gender and age group averages in a single pass.

    ``listed_ratings`` counts the ratings that have a match in ``users``.
    """
    user_lookup = user_segments(users).withColumn("listed", lit(True))
    enriched = lookup_join(
        filter_valid_ratings(ratings), user_lookup, ["user_id"], "left"
    )
    segments = _segment_conditions("gender", GENDER_MEANS) | _segment_conditions(
        "age_group", AGE_MEANS
    )
    total_aggs = [
        *total_aggregates("rating"),
        F.count("listed").alias("listed_ratings"),
    ]
    return segment_means(enriched, ["movie_id"], segments, also=total_aggs)


def movie_scorecard(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return overall, gender and age group averages for every cataloged or rated movie."""
    titles = movies.select("movie_id", "title")
    return (
        movie_breakdown(ratings, users)
        .join(titles, "movie_id", "full")
        .select(
            "movie_id",
            display_title(col("movie_id"), col("title")).alias("title"),
            coalesce("total_ratings", lit(0)).alias("total_ratings"),
            "avg_rating",
            *GENDER_MEANS,
            *AGE_MEANS,
        )
    )


def genre_pair_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movie count, rating count and average rating per genre pair of rated movies.

    Movies are pre-aggregated by genre set, so pairs are generated only once per distinct set.
    """
    genre_set_totals = (
        movie_totals(ratings)
        .join(genre_lists(movies, distinct=True), "movie_id")
        .groupBy("genres")
        .agg(F.count("*").alias("num_movies"), *pooled_aggregates())
    )
    return (
        genre_set_totals.withColumn("genre_a", explode("genres"))
        .withColumn("genre_b", explode("genres"))
        .filter(col("genre_a") < col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("num_movies").alias("num_movies"), *pooled_aggregates())
        .drop("rating_sum")
    )


def movie_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute the exact quartiles, mode and sample standard deviation of each movie's ratings.

    The statistics come from a cumulative histogram, which avoids shuffling all of a movie's
    ratings to a single task.
    """
    rating, count = col("rating"), col("count")
    histogram = filter_valid_ratings(ratings).groupBy("movie_id", "rating").count()
    cumulative = with_running_totals(
        histogram.withColumn("sum", rating * count),
        ["movie_id"],
        ["rating"],
        ["count", "sum"],
    )
    deviation = rating - col("sum_overall") / col("count_overall")
    variance = try_divide(F.sum(count * deviation * deviation), F.sum(count) - 1)
    return cumulative.groupBy("movie_id").agg(
        F.sum(count).alias("total_ratings"),
        F.min(rating).alias("min_rating"),
        _quantile(0.25).alias("lower_quartile"),
        _quantile(0.5).alias("median_rating"),
        _quantile(0.75).alias("upper_quartile"),
        F.max(rating).alias("max_rating"),
        min_by(rating, struct(-count, rating)).alias("mode_rating"),
        sqrt(variance).alias("stddev_rating"),
    )


def _quantile(probability: float) -> Column:
    """Compute a rating quantile from a cumulative histogram using linear interpolation."""
    position = (col("count_overall") - 1) * probability

    def rating_at(index: Column) -> Column:
        return F.min(when(col("count_so_far") > index, col("rating")))

    lower = rating_at(floor(position))
    upper = rating_at(ceil(position))
    return lower + F.max(position - floor(position)) * (upper - lower)


def _segment_conditions(
    column: str, segment_labels: dict[str, str]
) -> dict[str, Column]:
    return {name: col(column) == label for name, label in segment_labels.items()}
