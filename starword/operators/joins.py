"""Skew-tolerant joins of fact tables (many rows per key) with lookup tables (few rows per key)."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from starword.operators.skew import SALT, Lanes
from starword.runtime.scratch import cached
from starword.runtime.session import with_defaults
from starword.runtime.sizing import (
    broadcast_limit,
    fits_broadcast,
    partitions_for,
    shuffle_partitions,
)

BLOCK = "_block"

LOOKUP_TYPES = ("inner", "left", "left_semi", "left_anti")
# Estimated size of a row's key and serialization overhead. Each numeric value adds eight bytes.
ROW_OVERHEAD_BYTES = 48
# Approximate per-block limits on the fact row count and the in-memory lookup table size.
BLOCK_ROWS = 24_000_000
BLOCK_TABLE_BYTES = 384 * 1024 * 1024
# Above this per-block size, use sort-based aggregation, which is slower but needs no hash table.
BLOCK_TOTALS_BYTES = 128 * 1024 * 1024
_SORT_AGG_SETTINGS = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys_from: DataFrame | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Join facts with a lookup table that has few rows per key.

    A lookup table within the session's broadcast threshold is broadcast to avoid shuffling the
    facts. Otherwise both sides are shuffled and the facts' hot keys are salted. Streaming facts
    cannot be sampled in advance, so they are shuffled without salting.

    Detecting hot keys scans the key columns. If the facts are expensive to compute, pass a cheaper
    DataFrame with the same keys as ``hot_keys_from``. ``partitions`` sets the number of tasks in a
    shuffle join. Both options affect only performance, never the result.
    """
    if how not in LOOKUP_TYPES:
        raise ValueError(f"a lookup is one of {', '.join(LOOKUP_TYPES)}, not {how!r}")
    if fits_broadcast(lookup_df):
        return facts.join(broadcast(lookup_df), list(keys), how)
    if facts.isStreaming:
        return facts.join(lookup_df, list(keys), how)
    salting = Lanes.measure(
        facts if hot_keys_from is None else hot_keys_from, keys, partitions
    )
    facts, lookup_df = salting.split(facts), salting.copy(lookup_df)
    if partitions:
        facts, lookup_df = (
            df.repartition(partitions, *salting.columns) for df in (facts, lookup_df)
        )
    return facts.join(lookup_df, salting.columns, how).drop(SALT)


class RepeatedLookup:
    """Cached facts that an iterative job joins with a new lookup table in every iteration.

    The facts are salted, partitioned, sorted and cached once, so each join shuffles only the lookup
    table. Use this as a context manager, and materialize the result before exiting it.
    ``partitions`` overrides the session's number of shuffle partitions.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str], partitions: int = 0):
        self._partitions = partitions or shuffle_partitions(facts.sparkSession)
        self._lanes = Lanes.measure(facts, keys, self._partitions)
        self.facts = (
            self._lanes.split(facts)
            .repartition(self._partitions, *self._lanes.columns)
            .sortWithinPartitions(*self._lanes.columns)
        )

    def __enter__(self) -> Self:
        # Spark uses a cache's partitioning and sort order only once the cache is materialized.
        self.facts.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self.facts.unpersist()

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join the facts with a lookup table that has one row per key."""
        salted_df = self._lanes.copy(lookup_df).repartition(
            self._partitions, *self._lanes.columns
        )
        return self.facts.join(salted_df.hint("merge"), self._lanes.columns).drop(SALT)


@dataclass(frozen=True)
class FactJoin:
    """One of the two joins from ``alternating_lookups``, for lookup tables with one row per key."""

    attach: Callable[[DataFrame, DataFrame], DataFrame]
    facts: DataFrame
    opposite: tuple[str, ...]

    def __call__(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join the facts with the lookup table."""
        return self.in_blocks(lookup_df).drop(BLOCK)

    def in_blocks(self, lookup_df: DataFrame) -> DataFrame:
        """Join and keep ``BLOCK``, so the result can be passed to the other join's ``attach``."""
        return self.attach(self.facts, lookup_df)

    def grouped(self, lookup_df: DataFrame) -> GroupedData:
        """Join and group the result by the opposite key."""
        return self.in_blocks(lookup_df).groupBy(*self.opposite)


@contextmanager
def alternating_lookups(
    facts: DataFrame, rarer_key: str, other_key: str, numbers_per_key: int
) -> Iterator[tuple[FactJoin, FactJoin]]:
    """Yield a reusable join on each of two keys, for alternately fitting each side's parameters.

    The facts are partitioned into a few large blocks by ``other_key`` and never shuffled again. A
    lookup table keyed by ``rarer_key`` is broadcast if it fits; otherwise each row is replicated to
    the blocks that need it.

    Aggregating by ``other_key`` through ``grouped`` needs no shuffle unless a key is hot. The
    result's ``BLOCK`` column allows a co-partitioned join back to the facts; drop it before saving.
    """
    spark = facts.sparkSession
    row_bytes = ROW_OVERHEAD_BYTES + 8 * numbers_per_key
    num_blocks, can_broadcast = _choose_blocks(facts, rarer_key, row_bytes)
    salting = Lanes.measure(facts, [other_key], num_blocks)

    def partition_by_block(df: DataFrame) -> DataFrame:
        block_id = pmod(xxhash64(*salting.columns), lit(num_blocks)).cast("int")
        return (
            df.withColumn(BLOCK, block_id).drop(SALT).repartitionById(num_blocks, BLOCK)
        )

    with ExitStack() as stack:

        def cache_eagerly(df: DataFrame) -> DataFrame:
            # Spark uses a cache's partitioning and sort order only once the cache is materialized.
            stack.enter_context(cached(df)).count()
            return df

        cached_facts = cache_eagerly(
            partition_by_block(salting.split(facts)).sortWithinPartitions(
                BLOCK, other_key
            )
        )
        keys_per_block = (
            cached_facts.agg(approx_count_distinct(other_key)).first()[0] / num_blocks
        )
        if keys_per_block * row_bytes > BLOCK_TOTALS_BYTES:
            stack.enter_context(with_defaults(spark, _SORT_AGG_SETTINGS))
        if not can_broadcast:
            key_blocks = cached_facts.select(rarer_key, BLOCK).distinct()
            by_key = key_blocks.repartition(num_blocks, rarer_key).groupBy(rarer_key)
            routing_table = by_key.agg(collect_list(BLOCK).alias(BLOCK))
            routing_table = cache_eagerly(routing_table.sortWithinPartitions(rarer_key))

        def join_on_rarer_key(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
            if can_broadcast:
                return df.join(broadcast(lookup_df), rarer_key)
            replicated_df = routing_table.join(
                lookup_df.hint("merge"), rarer_key
            ).withColumn(BLOCK, explode(BLOCK))
            partitioned_df = replicated_df.repartitionById(num_blocks, BLOCK)
            return df.join(partitioned_df.hint("shuffle_hash"), [BLOCK, rarer_key])

        def join_on_other_key(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
            if BLOCK not in lookup_df.columns:
                # Cast to the facts' key type, as equal values of different types hash differently.
                key = col(other_key).try_cast(facts.schema[other_key].dataType)
                lookup_df = partition_by_block(
                    salting.copy(lookup_df.withColumn(other_key, key))
                )
                if salting.hot_keys is not None:
                    lookup_df = lookup_df.dropDuplicates([BLOCK, other_key])
            return df.join(lookup_df.hint("merge"), [BLOCK, other_key])

        grouping_keys = (BLOCK, other_key) if salting.hot_keys is None else (other_key,)
        yield (
            FactJoin(join_on_rarer_key, cached_facts, grouping_keys),
            FactJoin(join_on_other_key, cached_facts, (rarer_key,)),
        )


def _choose_blocks(facts: DataFrame, key: str, row_bytes: int) -> tuple[int, bool]:
    """Return the block count and whether a lookup table with one row per key can be broadcast.

    Without a broadcast, each extra block replicates more lookup rows. The count therefore starts at
    one block per core and grows only as needed to keep blocks within their size limits.
    """
    spark = facts.sparkSession
    cores = max(spark.sparkContext.defaultParallelism, 2)
    candidates = [math.ceil(cores * 1.5**step) for step in range(24)]
    keys_per_block = [
        F.sum(1 - F.pow(1 - 1 / num_blocks, col("count"))) for num_blocks in candidates
    ]
    key_counts = facts.groupBy(key).count()
    num_keys, num_rows, *estimates = key_counts.agg(
        count("*"), F.sum("count"), *keys_per_block
    ).first()
    if not num_keys or num_keys * row_bytes <= broadcast_limit(spark):
        return partitions_for(spark, num_rows or 0), True
    feasible = (
        n
        for n, block_keys in zip(candidates, estimates)
        if block_keys * row_bytes <= BLOCK_TABLE_BYTES
    )
    return max(next(feasible, candidates[-1]), math.ceil(num_rows / BLOCK_ROWS)), False
