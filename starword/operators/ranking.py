"""Top-k selection per group and sort orders for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from starword.operators.aggregates import global_max


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], measure: str | Column, k: int, tiebreaker: str
) -> DataFrame:
    """Return the ``k`` rows per group with the highest measure, ranked from 1 in ``place``.

    Ties are broken by ascending ``tiebreaker``. Spark also applies the limit before the shuffle, so
    each task emits at most ``k`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(desc(measure), tiebreaker)
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= k)


def rows_at_max(df: DataFrame, measure: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return all rows tied for the highest measure, overall or within each group."""
    if not keys:
        return df.join(global_max(df, measure), measure, "left_semi").select(
            *df.columns
        )
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(measure)))
    ranked = df.filter(col(measure).isNotNull()).withColumn("_rank", rank)
    return ranked.filter(col("_rank") == 1).drop("_rank")


def order_by_count(df: DataFrame, measure: str, tiebreaker: str) -> DataFrame:
    """Sort by descending measure, then by ascending ``tiebreaker`` for a deterministic order."""
    return df.orderBy(desc(measure), tiebreaker)
