"""Tiled self-joins that pair the members of each group while keeping task size bounded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starword.operators.joins import lookup_join
from starword.runtime.scratch import materialize_to_parquet
from starword.runtime.sizing import shuffle_partitions

TILE_SIZE = 512


def with_large_group_size(
    members: DataFrame, keys: Sequence[str], above: int = TILE_SIZE
) -> DataFrame:
    """Add ``group_size``, which is null unless the group has more than ``above`` rows."""
    group_sizes = members.groupBy(*keys).agg(count("*").alias("group_size"))
    return lookup_join(
        members,
        materialize_to_parquet(group_sizes.filter(col("group_size") > above)),
        keys,
        "left",
    )


def tiled_self_join(
    members: DataFrame, keys: Sequence[str], member_col: str, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Self-join on the keys, returning each pair once with the lower member on side ``a``.

    ``members`` must come from ``with_large_group_size``. Its other columns appear twice in the
    result, suffixed ``_a`` and ``_b``. Large groups are hashed into blocks of about ``tile_side``
    members, and each pair of blocks is joined as a separate tile, so no task holds a whole group.
    The output is still quadratic in group size, so callers should filter their groups first.
    """
    value_cols = [
        column for column in members.columns if column not in (*keys, "group_size")
    ]
    num_blocks = coalesce(ceil(col("group_size") / tile_side), lit(1))
    block_id = pmod(xxhash64(member_col), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    tile_keys = [*keys, "_row", "_column"]
    partitions = shuffle_partitions(members.sparkSession)

    def build_join_side(
        suffix: str, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        renamed_cols = [col(name).alias(f"{name}_{suffix}") for name in value_cols]
        tiled_df = members.select(
            *keys, tile_row.alias("_row"), tile_column.alias("_column"), *renamed_cols
        )
        tiled_df = tiled_df.filter(col("_row") <= col("_column"))
        # The join output far exceeds its input, so AQE must not coalesce partitions by input size.
        return tiled_df.repartition(partitions, *tile_keys)

    left = build_join_side("a", block_id, all_block_ids)
    right = build_join_side("b", all_block_ids, block_id)
    in_order = col(f"{member_col}_a") < col(f"{member_col}_b")
    off_diagonal = col("_row") < col("_column")
    pairs = left.join(right.hint("merge"), tile_keys).filter(in_order | off_diagonal)
    ordered_cols = [
        when(in_order, col(f"{name}_{suffix}"))
        .otherwise(col(f"{name}_{other_suffix}"))
        .alias(f"{name}_{suffix}")
        for suffix, other_suffix in ("ab", "ba")
        for name in value_cols
    ]
    return pairs.select(*keys, *ordered_cols)
