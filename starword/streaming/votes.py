"""Track each user's latest vote for each movie in Spark's keyed state.

Votes are hashed into buckets, and each bucket is stored as one state value. A micro-batch therefore
reads and writes only the affected buckets, and processes each with vectorized array operations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starword.plans.rating_steps import filter_ratings_with_user
from starword.runtime.session import make_importable

# The latest vote is the one with the highest (``has_ts``, ``ts``, ``rating``). ``changed`` is true
# if the user has given the movie more than one distinct rating.
_VOTE_DTYPE = np.dtype(
    [
        ("bucket", "<i8"),
        ("user_id", "<i8"),
        ("movie_id", "<i8"),
        ("has_ts", "?"),
        ("ts", "<i8"),
        ("rating", "<f8"),
        ("changed", "?"),
    ]
)
VOTE_DELTA_SCHEMA = "movie_id bigint, rating double, votes bigint, changed_users bigint"


def compute_vote_deltas(
    ratings: DataFrame, num_buckets: int, num_partitions: int
) -> DataFrame:
    """Compute each micro-batch's deltas to ``votes`` and ``changed_users`` by movie and rating.

    A replaced vote emits -1 for its old rating and +1 for its new one. ``num_buckets`` must not
    change for the lifetime of the checkpoint. ``num_partitions`` should match the state's partition
    count; any other value gives the same result, at the cost of a second shuffle.
    """
    make_importable(ratings.sparkSession)
    # Keep low-cardinality columns adjacent so that they compress as one run in the shuffle.
    votes_df = filter_ratings_with_user(ratings).select(
        col("ts").isNotNull().alias("has_ts"),
        lit(False).alias("changed"),
        "rating",
        "movie_id",
        "user_id",
        coalesce("ts", lit(0)).alias("ts"),
    )
    # Recompute the bucket after the shuffle to avoid shuffling an extra column.
    # Spark detects that the partitioning already matches the state's and adds no second shuffle.
    bucket = pmod(xxhash64("user_id", "movie_id"), lit(num_buckets))
    partitioned_df = votes_df.mapInPandas(
        _pre_deduplicate_votes, votes_df.schema
    ).repartition(num_partitions, bucket)
    by_bucket = partitioned_df.withColumn("bucket", bucket).groupBy("bucket")
    return by_bucket.applyInPandasWithState(
        _update_vote_state,
        VOTE_DELTA_SCHEMA,
        "votes binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _pre_deduplicate_votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate votes before the shuffle to limit skew from one user's repeated votes."""
    for pdf in frames:
        yield pd.DataFrame(_get_latest_votes(_to_vote_array(pdf)))[pdf.columns]


def _update_vote_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    new_votes = old_votes = np.frombuffer(
        state.get[0] if state.exists else b"", _VOTE_DTYPE
    )
    for pdf in frames:
        new_votes = _get_latest_votes(np.concatenate([new_votes, _to_vote_array(pdf)]))
    state.update((new_votes.tobytes(),))

    all_votes = np.concatenate([old_votes, new_votes])
    _, indices, counts = np.unique(
        all_votes.view(f"V{_VOTE_DTYPE.itemsize}"), True, return_counts=True
    )
    indices = indices[counts == 1]
    delta_votes = all_votes[indices]
    signs = np.where(indices < len(old_votes), -1, 1)
    yield pd.DataFrame(
        {
            "movie_id": delta_votes["movie_id"],
            "rating": delta_votes["rating"],
            "votes": signs,
            "changed_users": signs * delta_votes["changed"],
        }
    )


def _to_vote_array(pdf: pd.DataFrame) -> np.ndarray:
    votes = np.zeros(len(pdf), _VOTE_DTYPE)
    for name in pdf.columns:
        votes[name] = pdf[name].to_numpy()
    return votes


def _get_latest_votes(votes: np.ndarray) -> np.ndarray:
    """Return the latest vote for each user and movie, breaking ties by the highest rating."""
    if not len(votes):
        return votes
    votes = votes[np.lexsort([votes[name] for name in _VOTE_DTYPE.names[5:0:-1]])]
    key_changes = [
        votes[name][1:] != votes[name][:-1] for name in ("user_id", "movie_id")
    ]
    group_starts = np.flatnonzero(np.append(True, key_changes[0] | key_changes[1]))
    latest_votes = votes[np.append(group_starts[1:], len(votes)) - 1]
    min_rating, max_rating = (
        ufunc.reduceat(votes["rating"], group_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    latest_votes["changed"] = np.logical_or.reduceat(votes["changed"], group_starts) | (
        min_rating < max_rating
    )
    return latest_votes
