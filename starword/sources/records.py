"""Parsers that convert raw text lines to typed records.

Each parser takes a DataFrame with a ``line`` column, whether it comes from files, a table or a
stream. The formats have no header and no quoting, and a malformed line never fails a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    element_at,
    get,
    max_by,
    size,
    split,
    substring_index,
    when,
)

from starword.functions.parsing import (
    comma_fields,
    null_if_empty,
    to_integer,
    to_number,
    trim,
)
from starword.operators.aggregates import last_record_per_key
from starword.operators.rows import drop_malformed, with_columns_once

MIN_RATING_FIELDS = 4
MIN_MOVIE_FIELDS = 3
MIN_USER_FIELDS = 2
REVIEW_FIELDS = ("id", "review", "category", "aspect", "sentiment")
WORD_FIELDS = ("id", "word", "category", "aspect", "sentiment")


def field(index: int) -> Column:
    """Return the element of ``fields`` at a zero-based index, or null if it is out of range."""
    return get("fields", index)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user, movie, rating, time`` lines, keeping any other columns.

    A line needs four fields, an integer movie and a numeric rating. A user or time that is not an
    integer becomes null, because most reports need neither.
    """
    records = with_columns_once(lines, {"fields": comma_fields(col("line"))})
    casts = {"movie_id": to_integer(field(1)), "rating": to_number(field(2))}
    return drop_malformed(records, MIN_RATING_FIELDS, casts).select(
        *[column for column in lines.columns if column != "line"],
        to_integer(field(0)).alias("user_id"),
        "movie_id",
        "rating",
        to_integer(field(3)).alias("ts"),
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse ``id, title, genres`` lines, keeping the latest record per movie by ``line_no``.

    The title is everything between the first and the last comma, so it may contain commas.
    """
    records = with_columns_once(lines, {"fields": split("line", ",")})
    title = array_join(F.slice("fields", 2, size("fields") - 2), ",")
    valid_df = drop_malformed(
        records, MIN_MOVIE_FIELDS, {"movie_id": to_integer(field(0))}
    ).select(
        "line_no",
        "movie_id",
        trim(title).alias("title"),
        trim(element_at("fields", -1)).alias("genres"),
    )
    return deduplicate_movies(valid_df)


def parse_users(lines: DataFrame) -> DataFrame:
    """Parse ``id, gender, age, occupation, zip`` lines into one row per user.

    A valid line has an integer ID and a second field. ``deduplicate_users`` resolves duplicate IDs.
    """
    records = with_columns_once(lines, {"fields": comma_fields(col("line"))})
    valid_df = drop_malformed(
        records, MIN_USER_FIELDS, {"user_id": to_integer(field(0))}
    ).select(
        "line_no",
        "user_id",
        trim(field(1)).alias("gender"),
        to_integer(field(2), "int").alias("age"),
        to_integer(field(3), "int").alias("occupation"),
        null_if_empty(trim(field(4))).alias("zip"),
    )
    return deduplicate_users(valid_df)


def parse_delimited(
    lines: DataFrame, columns: tuple[str, ...] = REVIEW_FIELDS
) -> DataFrame:
    """Split non-empty lines on semicolons into string columns, by default the review columns.

    Empty and missing fields are null, and extra fields are ignored. Values are not trimmed.
    """
    records = with_columns_once(
        lines.filter(col("line") != ""), {"fields": split("line", ";")}
    )
    return records.select(
        *[null_if_empty(field(index)).alias(name) for index, name in enumerate(columns)]
    )


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Parse one ``stopword`` per line: the verbatim text before any tab, or null if empty."""
    return lines.select(
        null_if_empty(substring_index("line", "\t", 1)).alias("stopword")
    )


def deduplicate_movies(records: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_no`` for each ``movie_id``."""
    return last_record_per_key(records, "movie_id", "line_no")


def deduplicate_users(records: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_no`` for each ``user_id``.

    ``age`` takes the latest non-null value, so a later null does not overwrite an earlier age.
    """
    line_no_with_age = when(col("age").isNotNull(), col("line_no"))
    return (
        records.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            max_by("gender", "line_no").alias("gender"),
            max_by("age", line_no_with_age).alias("age"),
            max_by("occupation", "line_no").alias("occupation"),
            max_by("zip", "line_no").alias("zip"),
        )
    )
