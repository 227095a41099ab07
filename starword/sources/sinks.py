"""Writers for reports and tables.

Each output is written to a hidden staging directory next to its final path, then renamed once
complete. On an object store the rename is a copy that can be interrupted, so the success marker is
committed last. Writers never overwrite or delete data.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starword.functions.formatting import concat_delimited, format_template
from starword.runtime import filesystem
from starword.runtime.filesystem import SUCCESS_MARKER, join_path
from starword.runtime.scratch import cached
from starword.runtime.session import run_concurrently

# Some clusters disable the success marker, but restarts depend on it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class ReportLayout:
    """Report format: a line template for ``format_template`` and the column to sort by."""

    template: str
    key: str

    def order_by_key(self, df: DataFrame) -> DataFrame:
        """Sort rows by the report key. Range partitioning distributes the sort across tasks."""
        return df.orderBy(self.key)

    def with_line(self, df: DataFrame) -> DataFrame:
        """Add a ``line`` column containing each row formatted with the template."""
        return df.withColumn("line", format_template(self.template))

    def lines(self, df: DataFrame) -> DataFrame:
        """Return only the formatted lines, sorted by the report key."""
        return self.with_line(self.order_by_key(df)).select("line")


def to_delimited_lines(df: DataFrame, sep: str = ";") -> DataFrame:
    """Format each row as a delimited ``line``, without quoting and with nulls as empty strings."""
    return df.select(concat_delimited(df.columns, sep).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write one string column as text. Sort order is preserved across files in file name order."""
    _publish(lines.sparkSession, lines.write.format("text"), path)


def write_report(df: DataFrame, layout: ReportLayout, path: str) -> None:
    """Write a DataFrame as a text report with the given layout."""
    write_lines(layout.lines(df), path)


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write rows as delimited text without a header."""
    write_lines(to_delimited_lines(df, sep), path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    _publish(spark, df.write.format("parquet").partitionBy(*partition_by), path)
    return spark.read.schema(df.schema).parquet(path)


def write_outputs(
    outputs: Mapping[str, DataFrame], root: str, shared: Sequence[DataFrame] = ()
) -> None:
    """Write several text outputs concurrently, each to ``<root>/<name>``.

    ``shared`` lists intermediate DataFrames used by more than one output. They are cached for the
    duration of the writes, so their input is read only once.
    """
    if not outputs:
        return
    spark = next(iter(outputs.values())).sparkSession
    targets = {join_path(root, name): lines for name, lines in outputs.items()}
    filesystem.require_absent(spark, *targets)
    with ExitStack() as stack:
        for df in shared:
            stack.enter_context(cached(df))
        # Materialize the caches first, or each write would launch its own job to populate them.
        run_concurrently(
            spark, [df.write.format("noop").mode("append").save for df in shared]
        )
        run_concurrently(
            spark,
            [partial(write_lines, lines, path) for path, lines in targets.items()],
        )


def is_output_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the output directory contains a success marker."""
    return filesystem.exists(spark, join_path(path, SUCCESS_MARKER))


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the output is published, first completing any interrupted commit."""
    if is_output_complete(spark, path):
        return True
    pending_markers = filesystem.glob(
        spark, _sibling_path(path, f"_pending-*/{_pending_marker_path(path)}")
    )
    if marker := next(pending_markers, None):
        _commit_output(spark, posixpath.dirname(marker), path)
    return marker is not None


def filter_pending_outputs(
    outputs: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Return the outputs that no previous run has published under ``root``."""
    return {
        name: lines
        for name, lines in outputs.items()
        if not is_published(lines.sparkSession, join_path(root, name))
    }


def _publish(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    filesystem.require_absent(spark, path)
    staging_dir = _sibling_path(path, f"_pending-{uuid.uuid4().hex}")
    writer.options(**dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")).save(
        join_path(staging_dir, "data")
    )
    filesystem.require_absent(spark, path)
    filesystem.touch(spark, join_path(staging_dir, _pending_marker_path(path)))
    _commit_output(spark, staging_dir, path)
    filesystem.remove_empty_folder(spark, staging_dir)


def _commit_output(spark: SparkSession, staging_dir: str, path: str) -> None:
    if not filesystem.exists(spark, path):
        filesystem.rename(spark, join_path(staging_dir, "data"), path)
    _move_missing_files(spark, join_path(staging_dir, "data"), path)
    marker = join_path(staging_dir, _pending_marker_path(path))
    filesystem.rename(spark, marker, join_path(path, SUCCESS_MARKER))


def _move_missing_files(spark: SparkSession, source: str, target: str) -> None:
    for entry in filesystem.glob(spark, join_path(source, "*")):
        destination = join_path(target, posixpath.basename(entry))
        if filesystem.exists(spark, destination):
            _move_missing_files(spark, entry, destination)
        else:
            filesystem.rename(spark, entry, destination)


def _pending_marker_path(path: str) -> str:
    """Return the name of the marker file that flags an output's staged data as complete."""
    return (
        "for-"
        + hashlib.sha256(posixpath.basename(path.rstrip("/")).encode()).hexdigest()
    )


def _sibling_path(path: str, name: str) -> str:
    return posixpath.join(posixpath.dirname(path.rstrip("/")), name)
