"""Join facts on one key and repartition them for aggregation by another, with bounded task size."""

from pyspark.sql import DataFrame

from starword.operators.joins import lookup_join
from starword.operators.skew import SALT, Lanes


def lookup_join_by_owner(
    facts: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    owner_key: str,
    partitions: int,
    hot_keys_from: DataFrame,
) -> DataFrame:
    """Run ``lookup_join`` on ``join_key``, then repartition the result by ``owner_key``.

    The join scatters each owner's rows across partitions, so partial aggregation would combine very
    little and hold nearly every row in memory. Hot owners are salted and still span partitions.
    """
    joined_df = lookup_join(
        facts, lookup_df, [join_key], hot_keys_from=hot_keys_from, partitions=partitions
    )
    salting = Lanes.measure(hot_keys_from, [owner_key], partitions)
    return salting.split(joined_df).repartition(partitions, *salting.columns).drop(SALT)
