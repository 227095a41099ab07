"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starword.runtime.filesystem import join_path, make_temporary_folder
from starword.runtime.session import is_single_machine, with_setting
from starword.runtime.sizing import max_partition_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _local_temp_folder())
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new shared directory that is deleted on application exit."""
    scratch_dir = join_path(get_scratch_root(spark), f"starword-{uuid.uuid4().hex}")
    make_temporary_folder(spark, scratch_dir)
    return join_path(scratch_dir, name)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for reuse across several steps."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    Slightly more expensive than ``materialize``, but gives Spark accurate size statistics and
    enables column pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def spooled_in_small_splits(df: DataFrame, growth: int) -> Iterator[DataFrame]:
    """Materialize ``df`` to Parquet for actions that expand it to ``growth`` times its stored size.

    Within the context, the session's file split size is divided by ``growth``, so each task
    processes no more data than usual.
    """
    spark = df.sparkSession
    split_bytes = str(math.ceil(max_partition_bytes(spark) / growth))
    with with_setting(spark, "parquet.block.size", split_bytes):
        materialized_df = materialize_to_parquet(df)
    with with_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        yield materialized_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Leaves no files behind, so it suits streaming."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="starword-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
