"""A directory of Parquet tables with historical data and the raw lines of the latest batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from starword.runtime.filesystem import check_paths, is_file, join_path
from starword.runtime.scratch import scratch_path, get_scratch_root
from starword.runtime.session import run_concurrently
from starword.runtime.sizing import repartition_small_input
from starword.sources.records import deduplicate_movies, deduplicate_users
from starword.sources.text_files import BYTE_ORDER_MARK

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint, shard int",
    "movies": "line_no bigint, movie_id bigint, title string, genres string",
    "users": "line_no bigint, user_id bigint, gender string, age int, occupation int, zip string",
    "reviews": "id string, review string, category string, aspect string, sentiment string",
    "stopwords": "stopword string",
    "rating_lines": "line_no bigint, shard int, line string",
    "movie_lines": "line_no bigint, line string",
    "user_lines": "line_no bigint, line string",
    "review_lines": "line_no bigint, line string",
}

FILE_SCHEMA = "path string, length bigint, modified timestamp"

# Later lines override earlier ones in these files, so unpacking must preserve line order.
ORDER_SENSITIVE_TABLES = ("movie_lines", "user_lines")


@dataclass(frozen=True)
class Dataset:
    """The tables in ``SCHEMAS``, each a ``<table>.parquet`` file or directory under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return join_path(str(self.folder), f"{name}.parquet")

    def checked(self, names: Sequence[str], output: str) -> Self:
        """Validate that the named tables exist and the output does not, then return ``self``."""
        check_paths(self.spark, [self.path(name) for name in names], output)
        return self

    def files(self, name: str) -> DataFrame:
        """List a table's files with ``FILE_SCHEMA`` metadata, without opening them."""
        listing = self.spark.read.format("binaryFile").load(self.path(name))
        return listing.select(
            "path", "length", col("modificationTime").alias("modified")
        )

    def table(self, name: str, files: Sequence[str] = ()) -> DataFrame:
        """Read a table, or a subset of its files, as stored, including nulls and duplicates."""
        reader = self.spark.read.schema(SCHEMAS[name])
        if not files or is_file(self.spark, self.path(name)):
            return reader.parquet(self.path(name))
        return reader.option("basePath", self.path(name)).parquet(*files)

    @property
    def ratings(self) -> DataFrame:
        """All stored ratings."""
        return self.table("ratings")

    @property
    def movies(self) -> DataFrame:
        """The movie catalog, deduplicated to one row per movie."""
        return deduplicate_movies(self.table("movies"))

    @property
    def users(self) -> DataFrame:
        """The users table, deduplicated to one row per user."""
        return deduplicate_users(self.table("users"))

    @property
    def reviews(self) -> DataFrame:
        """All stored annotations."""
        return self.table("reviews")

    @property
    def review_texts(self) -> DataFrame:
        """The same rows as ``reviews``, repartitioned if small to parallelize text processing."""
        return repartition_small_input(self.reviews)

    @property
    def stopwords(self) -> DataFrame:
        """The stop word list."""
        return self.table("stopwords")

    def unpack(self, *names: str) -> list[str]:
        """Export archived raw-line tables to their original text format, for file-based jobs.

        Returns one scratch directory per table.
        """
        get_scratch_root(self.spark)
        return run_concurrently(
            self.spark, [partial(self._unpack, name) for name in names]
        )

    def _unpack(self, name: str) -> str:
        lines_df = (
            self.table(name).withColumnRenamed("stopword", "line").fillna({"line": ""})
        )
        if name in ORDER_SENSITIVE_TABLES:
            lines_df = lines_df.orderBy("line_no")
        # Readers strip a BOM at the start of a file, so preserve it by prepending a blank line,
        # which they skip.
        line = col("line")
        text = when(
            line.startswith(BYTE_ORDER_MARK), concat(lit("\n"), line)
        ).otherwise(line)
        partition_cols = [column for column in lines_df.columns if column == "shard"]
        path = scratch_path(self.spark, name)
        lines_df.select(*partition_cols, text.alias("line")).write.partitionBy(
            *partition_cols
        ).text(path)
        return path
