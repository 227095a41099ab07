"""User-user Jaccard similarity and movie-movie cosine similarity based on ratings."""

from pyspark.sql import DataFrame

from starword.operators.cosines import HEAVY_USER_THRESHOLD, nearest_by_cosine
from starword.operators.similar_sets import find_similar_sets
from starword.plans.rating_steps import mean_rating_per_pair, distinct_user_movie_pairs


def similar_raters(
    ratings: DataFrame, min_jaccard: float = 0.6, min_movies: int = 10
) -> DataFrame:
    """Find pairs of users who rated nearly the same movies and may be duplicate accounts.

    There are no false positives and the metrics are exact, but about 1% of the pairs near
    ``min_jaccard`` are missed. Users with fewer than ``min_movies`` movies are excluded because
    they have too little data for a reliable match.
    """
    pairs = find_similar_sets(
        distinct_user_movie_pairs(ratings).toDF("owner", "item"),
        min_jaccard,
        min_movies,
    )
    return pairs.toDF("user_a", "user_b", "common_movies", "jaccard")


def similar_movies(
    ratings: DataFrame,
    k: int = 5,
    min_common: int = 5,
    busy_above: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbors by exact cosine similarity of their ratings.

    A pair needs at least ``min_common`` users in common. All users are included, but movie pairs
    from heavy users (more than ``busy_above`` movies) are ranked at an earlier stage.
    """
    scores = mean_rating_per_pair(ratings).toDF("person", "item", "score")
    neighbors = nearest_by_cosine(scores, k, min_common, busy_above)
    return neighbors.toDF(
        "movie_id", "similar_movie_id", "common_users", "similarity", "place"
    )
