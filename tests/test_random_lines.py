"""Fuzz the parsers with random synthetic lines, most of which are deliberately malformed."""

import random

import pytest
from pyspark.sql.functions import col

from starword.plans.rating_stats import movie_rating_stats
from starword.queries import deliveries
from starword.sources import text_files
from starword.sources.dataset import Dataset
from tests import plain
from tests.support import (
    assert_same_rows,
    collect_tuples,
    write_dataset,
    write_text,
)

NUMBER_OF_LINES = 4000
CHARACTERS = " \t\x00\x7f\x85012.+-eEd|;"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    rng = random.Random(1)

    def generate_field() -> str:
        noise = "".join(rng.choices(CHARACTERS, k=rng.randrange(5)))
        return rng.choice([noise, str(rng.randrange(300))])

    lines = [
        ",".join(generate_field() for _ in range(rng.randrange(8)))
        for _ in range(NUMBER_OF_LINES)
    ]
    numbered_lines = rng.sample(list(enumerate(lines)), len(lines))
    return write_dataset(
        tmp_path_factory.mktemp("random"),
        rating_lines=[(line_no, line_no % 3, line) for line_no, line in numbered_lines],
        movie_lines=numbered_lines,
        user_lines=numbered_lines,
        review_lines=numbered_lines,
    )


def test_every_rating_line_is_counted_or_reported_regardless_of_file_split(
    spark, data, tmp_path
):
    stats = collect_tuples(deliveries.movie_rating_report(spark, data).drop("line"))
    malformed_df = deliveries.malformed_lines_audit(spark, data).filter(
        col("source") == "rating_lines"
    )
    assert sum(total for *_, total in stats) + malformed_df.count() == NUMBER_OF_LINES

    lines = [row.line for row in plain.table(data, "rating_lines")]
    files = [
        write_text(tmp_path / f"{start}.txt", lines[start::7], "\r\n")
        for start in range(7)
    ]
    movies_df = text_files.read_movies(
        spark, *Dataset(spark, data).unpack("movie_lines")
    )
    assert_same_rows(
        movie_rating_stats(text_files.read_ratings(spark, files), movies_df), stats
    )
