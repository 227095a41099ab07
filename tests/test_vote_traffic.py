"""Tests that votes reach the stateful operator in a single shuffle, without derived columns."""

import math
import random

import pytest

from starword.jobs.following import follow_votes
from starword.sources.stored_tables import AppendTable
from tests.support import assert_same_rows
from tests.test_streams import write_input_batch
from tests.traffic import measure_io

NUM_VOTES = 20_000


@pytest.fixture
def follow(spark, tmp_path):
    """Return a function that writes and processes ratings with a given shuffle partition count."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_batch(rows, partitions=2):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        write_input_batch(input_dir, [(*row, 1) for row in rows])
        return follow_votes(session, str(input_dir), str(tmp_path / "out"))

    return process_batch


def generate_random_votes(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.randrange(10**6),
            rng.randrange(20),
            rng.randint(1, 10) / 2,
            rng.randrange(2**31),
        )
        for _ in range(NUM_VOTES)
    ]


def test_votes_are_shuffled_without_bucket_column(spark, follow):
    assert (
        measure_io(spark, lambda: follow(generate_random_votes(1))).bytes
        < 19 * NUM_VOTES
    )


def test_votes_are_shuffled_once_after_restart_with_different_partition_count(
    spark, follow
):
    assert (
        measure_io(spark, lambda: follow(generate_random_votes(1), partitions=2)).rows
        < 1.1 * NUM_VOTES
    )
    assert (
        measure_io(spark, lambda: follow(generate_random_votes(2), partitions=3)).rows
        < 1.1 * NUM_VOTES
    )


def test_resumes_from_layout_with_only_bucket_count(spark, follow, tmp_path):
    layout = AppendTable(spark, str(tmp_path / "out" / "layout"), "buckets bigint")
    layout.append("first-start", spark.sql("SELECT 256 AS buckets"))
    assert (
        measure_io(spark, lambda: follow(generate_random_votes(1))).rows
        < 1.1 * NUM_VOTES
    )


def test_handles_incomplete_duplicate_and_null_timestamp_ratings(follow):
    incomplete = [
        (None, 1, 4.0, 1),
        (1, None, 4.0, 1),
        (1, 1, None, 9),
        (1, 1, math.nan, 9),
    ]
    assert_same_rows(follow([]), [])
    assert_same_rows(follow(incomplete), [])
    assert_same_rows(
        follow([(1, 1, 5.0, None), *[(2, 1, 2.0, 0)] * 2]), [(1, 2, 3.5, 0)]
    )
    next_batch = [(1, 1, 1.0, -(2**63)), (2, 1, 2.0, None), *incomplete]
    assert_same_rows(follow(next_batch, partitions=3), [(1, 2, 1.5, 1)])
