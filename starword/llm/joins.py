"""Joins that avoid shuffling most rows, implemented with DataFrame functions only."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starword.runtime.scratch import materialize_to_parquet
from starword.runtime.sizing import broadcast_limit, fits_broadcast

FREQUENT_KEYS = 20_000
# Each key sets a few bits in one word of a blocked Bloom filter. This is the minimum number of
# words; more are used if they fit within the session's broadcast threshold.
FILTER_WORDS = 1 << 20
BYTES_PER_WORD = 32
BITS_PER_KEY = 3


def skew_aware_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Inner join a fact table to a lookup table that has one fixed-width row per key.

    ``frequency_col`` is the lookup column holding the number of fact rows per key. A lookup table
    within the session's broadcast threshold is broadcast whole. Otherwise only the rows for the top
    ``FREQUENT_KEYS`` hot keys are broadcast. The remaining fact rows are shuffled, and none of
    their keys accounts for more than 1 / ``FREQUENT_KEYS`` of the fact table.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), key)
    hot_keys_df = broadcast(
        materialize_to_parquet(
            lookup_df.orderBy(desc(frequency_col), key).limit(FREQUENT_KEYS)
        )
    )
    remaining_df = fact_df.join(hot_keys_df, key, "left_anti")
    return fact_df.join(hot_keys_df, key).unionByName(remaining_df.join(lookup_df, key))


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and rows whose key definitely isn't.

    This lets a join avoid shuffling wide rows that cannot match. The Bloom filter's size is
    bounded, so the false positive rate climbs beyond roughly ten keys per word.
    """
    key_hash = xxhash64(key)
    max_broadcast_words = broadcast_limit(df.sparkSession) // BYTES_PER_WORD
    word_index = pmod(key_hash, lit(max(FILTER_WORDS, max_broadcast_words)))
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    ]
    bitmask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return tuple(
        df.join(broadcast(bloom_df), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in ``lookup_df``, plus any Bloom filter false positives."""
    return split_by_bloom_filter(df, lookup_df, key)[0]


def unpack_row(df: DataFrame, extra_columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, overwriting fields of the same name.

    Operators wrap their input in this struct to avoid name collisions with their internal columns.
    """
    columns = {
        name.lower() if name.lower() in extra_columns else name: col("row")[name]
        for name in df.schema["row"].dataType.names
    } | extra_columns
    return df.select(*[column.alias(name) for name, column in columns.items()])
