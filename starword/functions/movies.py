"""Column expressions for movie catalogue fields: genres, release decade and display title."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    format_string,
    lit,
    regexp_extract,
    rtrim,
    split,
    transform,
    when,
)

from starword.functions.parsing import trim

# Placeholder title for movies missing from the catalogue.
UNKNOWN_TITLE = "UnknownMovie(%s)"


def genre_entries(genres: Column) -> Column:
    """Split a pipe-separated genre list into trimmed entries, preserving order and duplicates.

    Trailing pipes are ignored. An empty string yields one empty entry; null or pipe-only input
    yields an empty array.
    """
    trimmed = trim(genres)
    without_trailing_pipes = rtrim(trimmed, lit("|"))
    entries = transform(split(without_trailing_pipes, r"\|"), trim)
    return when((without_trailing_pipes != "") | (trimmed == ""), entries).otherwise(
        array()
    )


def display_title(movie_id: Column, title: Column) -> Column:
    """Return the title, or a placeholder containing the movie id if the title is null."""
    return coalesce(title, format_string(UNKNOWN_TITLE, movie_id))


def release_decade(title: Column) -> Column:
    """Extract the decade from a title's trailing ``(YYYY)``, or return null if it has none."""
    leading_digits = regexp_extract(trim(title), r"\(([0-9]{3})[0-9]\)\z", 1)
    return leading_digits.try_cast("int") * 10
