"""Row-level transformations that need no shuffle."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    inline,
    lit,
    size,
    struct,
)


def union_shards(*shards: DataFrame) -> DataFrame:
    """Union the inputs by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), shards)


def filter_above(df: DataFrame, measure: str, threshold: float) -> DataFrame:
    """Return the rows whose measure is strictly greater than the threshold."""
    return df.filter(col(measure) > threshold)


def explode_with_total(values: Column) -> Column:
    """Explode a string array into one row per element, plus a null row for the grand total.

    When grouping by the result, the null group counts each input row once, whatever its array size.
    """
    return explode(array_append(coalesce(values, array()), lit(None).cast("string")))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark pushes filters below a regular projection and inlines the expression into every predicate
    that uses it. It does not push these filters below a generator, so this uses one as a barrier.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def drop_malformed(
    records: DataFrame, min_fields: int, casts: Mapping[str, Column]
) -> DataFrame:
    """Add typed columns to records that have a ``fields`` array, dropping malformed records.

    A record is malformed if it has too few fields or any cast returns null.
    """
    complete_records = records.filter(size("fields") >= min_fields)
    return with_columns_once(complete_records, casts).dropna(subset=list(casts))
