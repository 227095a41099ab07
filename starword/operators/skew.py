"""Salting for skewed joins, so that each hot key is spread across multiple tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    grouping_id,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starword.runtime.sizing import shuffle_partitions

SALT = "_lane"
_SALT_COUNT = "_lane_count"

SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are too small to need salting, whatever their share.
MIN_SAMPLED_ROWS = 50
# Salted keys are hashed to partitions and can collide, so keep each well below the partition size.
SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class Lanes:
    """A salting plan: the keys larger than an average shuffle partition, and their salt counts.

    ``split`` assigns a salt to each row on the skewed side, and ``copy`` replicates the other
    side's matching rows for every salt. Joining the two on ``columns`` returns the same rows as the
    unsalted join. All other keys have a single salt and are not replicated.
    """

    keys: tuple[str, ...]
    hot_keys: DataFrame | None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], partitions: int = 0
    ) -> "Lanes":
        """Detect hot keys. There are fewer than shuffle partitions, so collecting them is cheap.

        Detection uses a sample, which affects only how rows are partitioned, never the result.
        ``partitions`` overrides the session's number of shuffle partitions.
        """
        spark = df.sparkSession
        partitions = partitions or shuffle_partitions(spark)
        hot_columns = [_hot_key_column_name(key) for key in keys]
        sample = df.select(*keys).toDF(*hot_columns).sample(SAMPLE_FRACTION, seed=0)
        counts = sample.groupingSets([hot_columns, []], *hot_columns).agg(
            F.count("*").alias("count"), (grouping_id() > 0).alias("is_total")
        )
        top_counts = (
            counts.orderBy(desc("is_total"), desc("count")).limit(partitions).toArrow()
        )

        total, *key_counts = top_counts["count"].to_pylist() or [0]
        salt_counts = [
            math.ceil(SALTS_PER_PARTITION * partitions * count / total)
            for count in key_counts
            if count >= MIN_SAMPLED_ROWS and count * partitions > total
        ]
        if not salt_counts:
            return cls(tuple(keys), None)
        hot_keys = top_counts.slice(1, len(salt_counts)).select(hot_columns)
        hot_keys = hot_keys.append_column(_SALT_COUNT, [salt_counts])
        return cls(tuple(keys), spark.createDataFrame(hot_keys))

    @property
    def columns(self) -> list[str]:
        """The columns to join or partition on."""
        return list(self.keys) if self.hot_keys is None else [*self.keys, SALT]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt is a hash of the row and its partition ID. This also spreads out exact duplicates,
        and stays deterministic when a failed task is retried.
        """
        if self.hot_keys is None:
            return df
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        salt = pmod(xxhash64(*hashable_cols, spark_partition_id()), col(_SALT_COUNT))
        return self._with_lane_count(df).select(*df.columns, salt.alias(SALT))

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        if self.hot_keys is None:
            return lookup_df
        salt = explode(sequence(lit(0), col(_SALT_COUNT) - 1))
        return self._with_lane_count(lookup_df).select(
            *lookup_df.columns, salt.alias(SALT)
        )

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows with regular keys and the rows with hot keys (None if no key is hot)."""
        if self.hot_keys is None:
            return df, None
        with_salt_count = self._with_lane_count(df)
        is_hot = col(_SALT_COUNT) > 1
        return tuple(
            with_salt_count.filter(condition).select(*df.columns)
            for condition in (~is_hot, is_hot)
        )

    def _with_lane_count(self, df: DataFrame) -> DataFrame:
        join_condition = [
            col(key).eqNullSafe(col(_hot_key_column_name(key))) for key in self.keys
        ]
        return df.join(broadcast(self.hot_keys), join_condition, "left").fillna(
            {_SALT_COUNT: 1}
        )


def _hot_key_column_name(key: str) -> str:
    return f"_hot_{key}"
