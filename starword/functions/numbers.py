"""Rating scale helpers and deterministic pseudo-random numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, greatest, least, lit, pmod, xxhash64

# Valid ratings: 0.5 to 5 in steps of 0.5.
RATING_SCALE = [step / 2 for step in range(1, 11)]

_HASH_BUCKETS = 2**32


def clamp_rating(value: Column) -> Column:
    """Clamp a value to the range of the rating scale."""
    return least(greatest(value, lit(RATING_SCALE[0])), lit(RATING_SCALE[-1]))


def global_mean_rating(rating: Column) -> Column:
    """Aggregate to the mean rating, defaulting to the scale midpoint if there are no ratings."""
    return coalesce(avg(rating), lit(sum(RATING_SCALE) / len(RATING_SCALE)))


def hash_fraction(key: Column, seed: int) -> Column:
    """Hash a key and seed to a deterministic pseudo-random number between 0 and 1."""
    return (pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS)) + 0.5) / _HASH_BUCKETS
