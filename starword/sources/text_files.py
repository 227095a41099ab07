"""Readers for input text files: UTF-8, LF or CRLF line endings, plain or compressed.

A path may be a file, a directory or a glob pattern.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    element_at,
    isnull,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    split,
    struct,
    when,
)

from starword.operators.ordered import with_row_number
from starword.runtime.filesystem import join_path, starts_with
from starword.sources import records

Paths = str | Sequence[str]

# The shard number comes from the directory (shard=2/part-0.txt) or file name (ratings_2.txt).
SHARD_PATH_PATTERN = r"(?<=/shard=)-?[0-9]+(?=/[^/]+\z)|[0-9]+(?=(\.[A-Za-z]\w*)*\z)"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Up to this many files, checking each one for a BOM is cheaper than a second scan.
FILE_COUNT_THRESHOLD = 64


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files into a ``line`` column, in no particular order."""
    return _scan(spark, paths).select(col("value").alias("line"))


def read_ordered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines with a ``line_no`` sort key that orders them by file name, then by position.

    The key is a struct of file, split and position within the split, so it requires no shuffle.
    """
    line_no = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
    )
    return _scan(spark, paths).select(
        line_no.alias("line_no"), col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines with a sequential 1-based ``line_no``, taking files in name order."""
    return renumber_lines(read_ordered_lines(spark, paths))


def renumber_lines(ordered_lines: DataFrame) -> DataFrame:
    """Replace the ``line_no`` sort key with a sequential 1-based row number."""
    lines = ordered_lines.withColumnRenamed("line_no", "origin")
    return with_row_number(lines, [], ["origin"], "line_no").select("line_no", "line")


def read_output_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read this library's own outputs losslessly, in the format of ``read_ordered_lines``.

    Spark strips a leading U+FEFF from a file as a byte order mark (BOM), but here it is data. It is
    restored when the file size exceeds the size of the lines read by exactly the BOM's length.
    """
    lines = read_ordered_lines(spark, paths)
    bom = BYTE_ORDER_MARK.encode()
    input_files = list(map(unquote, lines.inputFiles()))
    if len(input_files) <= FILE_COUNT_THRESHOLD and not any(
        starts_with(spark, file, bom) for file in input_files
    ):
        return lines
    by_file = lines.groupBy("line_no.file", col("_metadata.file_size").alias("size"))
    missing_bytes = (col("size") - F.sum(octet_length("line") + 1)).alias("lost")
    first_position = F.min(
        when(col("line_no.split") == 0, col("line_no.position"))
    ).alias("first")
    file_stats = by_file.agg(first_position, missing_bytes)
    # Safe to broadcast: at most one row per file, and Spark already holds the file listing.
    bom_files = broadcast(file_stats.filter(col("lost") == len(bom)))
    line = concat(when(isnull("first"), "").otherwise(BYTE_ORDER_MARK), "line").alias(
        "line"
    )
    is_first_line = col("line_no.position") == col("first")
    return lines.join(bom_files, is_first_line, "left").select("line_no", line)


def read_reports(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """Read the named report directories under ``root``, numbering each report's lines from 1."""
    lines = read_output_lines(spark, [join_path(root, name) for name in names])
    report_name = element_at(split("line_no.file", "/"), -2)
    report_lines = lines.select(report_name.alias("report"), "line_no.*", "line")
    numbered_lines = with_row_number(
        report_lines, ["report"], ["file", "split", "position"], "line_no"
    )
    return numbered_lines.select("report", "line_no", "line")


def read_ratings(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the valid records from rating files: ``shard, user_id, movie_id, rating, ts``.

    ``shard`` is the number in the file or directory name, or null if there is none.
    """
    shard = regexp_extract("_metadata.file_path", SHARD_PATH_PATTERN, 0).try_cast("int")
    lines = _scan(spark, paths).select(shard.alias("shard"), col("value").alias("line"))
    return records.parse_ratings(lines)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read the movie catalogue, one row per movie: ``movie_id, title, genres``."""
    return records.parse_movies(read_ordered_lines(spark, path))


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read the user file, one row per user: ``user_id, gender, age, occupation, zip``."""
    return records.parse_users(read_ordered_lines(spark, path))


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the review file, one row per annotation: ``id, review, category, aspect, sentiment``."""
    return records.parse_delimited(read_lines(spark, path))


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """Read an export of cleaned words: ``id, word, category, aspect, sentiment``."""
    lines = read_output_lines(spark, path).select("line")
    return records.parse_delimited(lines, records.WORD_FIELDS)


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read the stopword list, one ``stopword`` per line."""
    return records.parse_stopwords(read_lines(spark, path))


def _scan(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.text(
        paths if isinstance(paths, str) else [*paths], recursiveFileLookup=True
    )
