"""Grouped aggregations. All use map-side partial aggregation, so hot keys cause no skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, struct, try_divide, when

Keys = Sequence[str | Column]


def mean_and_count(df: DataFrame, keys: Keys, value_col: str = "rating") -> DataFrame:
    """Compute the count, sum and mean of ``value_col`` for each key.

    For ``rating`` the output columns are ``total_ratings``, ``rating_sum`` and ``avg_rating``.
    """
    return df.groupBy(*keys).agg(*total_aggregates(value_col))


def total_aggregates(value_col: str = "rating") -> list[Column]:
    """Return the three expressions of ``mean_and_count``, for use alongside other aggregates."""
    count_col, sum_col, mean_col = _total_column_names(value_col)
    return [
        count(value_col).alias(count_col),
        F.sum(value_col).alias(sum_col),
        try_divide(F.sum(value_col), count(value_col)).alias(mean_col),
    ]


def pooled_aggregates(value_col: str = "rating") -> list[Column]:
    """Return expressions that roll up ``mean_and_count`` rows, weighting the mean by count."""
    count_col, sum_col, mean_col = _total_column_names(value_col)
    return [
        F.sum(count_col).alias(count_col),
        F.sum(sum_col).alias(sum_col),
        try_divide(F.sum(sum_col), F.sum(count_col)).alias(mean_col),
    ]


def segment_means(
    df: DataFrame,
    keys: Keys,
    segments: Mapping[str, Column],
    value_col: str = "rating",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute one conditional mean column per segment in a single pass. Empty segments are null.

    Every key appears in the output, even if none of its rows match any segment.
    """
    means = [
        avg(when(condition, col(value_col))).alias(name)
        for name, condition in segments.items()
    ]
    return df.groupBy(*keys).agg(*also, *means)


def count_occurrences(df: DataFrame, keys: Keys, value_col: str = "id") -> DataFrame:
    """Count the non-null values of ``value_col`` per key as ``freq``, which may be 0."""
    return df.groupBy(*keys).agg(count(value_col).alias("freq"))


def global_max(df: DataFrame, value_col: str) -> DataFrame:
    """Return one row with the maximum of ``value_col``, or no rows if it has no non-null values."""
    return df.agg(F.max(value_col).alias(value_col)).filter(col(value_col).isNotNull())


def last_record_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the last record by ``order_col`` for each non-null key, dropping ``order_col``."""
    value_cols = [column for column in df.columns if column not in (key, order_col)]
    last_record = max_by(struct(*value_cols), order_col).alias("last")
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(last_record)
        .select(key, "last.*")
    )


def _total_column_names(value_col: str) -> tuple[str, str, str]:
    return f"total_{value_col}s", f"{value_col}_sum", f"avg_{value_col}"
