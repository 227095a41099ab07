"""Persistence for models backed by DataFrames."""

from dataclasses import dataclass, fields
from functools import partial
from typing import Self

from pyspark.sql import SparkSession

from starword.runtime.filesystem import join_path
from starword.runtime.session import run_concurrently
from starword.sources.sinks import write_table


@dataclass(frozen=True)
class TableModel:
    """Base class for models whose fields are all DataFrames, each saved as a Parquet table."""

    def save(self, model_dir: str) -> Self:
        """Write the model to ``model_dir`` and return a copy backed by the saved tables."""
        tables = {field.name: getattr(self, field.name) for field in fields(self)}
        write_tasks = [
            partial(write_table, df, join_path(model_dir, name))
            for name, df in tables.items()
        ]
        spark = next(iter(tables.values())).sparkSession
        return type(self)(*run_concurrently(spark, write_tasks))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model from ``model_dir``."""
        return cls(
            *[
                spark.read.parquet(join_path(model_dir, field.name))
                for field in fields(cls)
            ]
        )
