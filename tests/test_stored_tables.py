"""Tests for incrementally updated tables and the jobs that maintain them."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from starword.jobs import upkeep
from starword.sources.stored_tables import AppendTable, KeyedTable
from tests.support import assert_same_rows, create_df, write_dataset, write_text

SCHEMA = "key string, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def list_commit_types(path: Path) -> list[str]:
    return [
        marker.parent.name.split(".")[1] for marker in sorted(path.glob("*/_SUCCESS"))
    ]


@pytest.mark.parametrize(
    ("rewrite_bytes", "expected_kinds"),
    [
        (10**9, ["snapshot"] * 5),
        (0, ["snapshot", "changes", "changes", "snapshot", "changes"]),
    ],
    ids=["small table", "large table"],
)
def test_merge_accumulates_totals_and_is_idempotent(
    spark, tmp_path, rewrite_bytes, expected_kinds
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), add_up, 2, rewrite_bytes)
    batches = [["a", "a", "b", None], ["a", "c"], [None, "c", "d"], ["b"], ["a", None]]
    totals = Counter()
    for batch_id, keys in enumerate(batches):
        df = create_df(spark, [(key, 1) for key in keys], SCHEMA)
        table.merge(f"step-{batch_id}", df)
        table.merge("step-0", df)
        totals.update(keys)
        assert_same_rows(table.read(), totals.items())
    assert list_commit_types(tmp_path) == expected_kinds


def test_default_merge_upserts_and_writes_only_affected_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), rewrite_bytes=0)
    table.merge("first", create_df(spark, [("a", 1), ("a", 2), ("b", 3)], SCHEMA))
    table.merge("second", create_df(spark, [("a", 4), ("a", 5)], SCHEMA))
    assert_same_rows(table.read(), [("a", 4), ("a", 5), ("b", 3)])
    assert spark.read.parquet(str(next(tmp_path.glob("*.second.*")))).count() == 2


@pytest.mark.usefixtures("no_broadcast")
def test_merges_changes_too_large_to_broadcast(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), add_up, rewrite_bytes=0)
    table.merge("first", create_df(spark, [("a", 1), (None, 2)], SCHEMA))
    table.merge("second", create_df(spark, [(None, 4), ("b", 5)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1), (None, 6), ("b", 5)])


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), add_up)
    df = create_df(spark, [("a", 1)], SCHEMA)
    table.replace("first", df)
    failing_df = spark.range(2).select(
        lit("a").alias("key"), raise_error("stop").alias("n")
    )
    with pytest.raises(PySparkException):
        table.replace("second", failing_df)
    table.merge("second", df)
    # Simulate a writer crash after the last data file but before the _SUCCESS marker.
    next(tmp_path.glob("*.second.*/_SUCCESS")).unlink()
    assert table.has_applied("first") and not table.has_applied("second")
    assert_same_rows(table.read(), [("a", 1)])

    table.merge("second", df)
    assert_same_rows(table.read(), [("a", 2)])
    assert [".first." in folder for folder in table.superseded_folders()] == [True]


def test_detects_concurrent_writers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append("mine", create_df(spark, [("a", 1)], SCHEMA))
    (commit_dir,) = tmp_path.iterdir()
    shutil.copytree(
        commit_dir, commit_dir.with_name(commit_dir.name.replace("mine", "theirs"))
    )
    with pytest.raises(RuntimeError, match="two writers"):
        table.read()


def test_rejects_path_as_commit_name(spark, tmp_path):
    with pytest.raises(ValueError, match="named by letters"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(
            "../other", create_df(spark, [], SCHEMA)
        )


def test_merge_catalog_is_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "catalog")
    initial_rows = [(1, 1, "Kept", None), (2, 2, "Null Genres", None)]
    upkeep.start_catalog(
        spark, write_dataset(tmp_path / "data", movies=initial_rows), table_path
    )
    movies_path = write_text(
        tmp_path / "movies.txt", ["2, Null Genres,", "3, New, Drama"]
    )
    merged = [
        (1, "Kept", None, "kept"),
        (2, "Null Genres", "", "updated"),
        (3, "New", "Drama", "inserted"),
    ]
    for _ in range(2):
        assert_same_rows(
            upkeep.merge_catalog(spark, movies_path, table_path, "monday"), merged
        )
    unchanged = [merged[0], *[(*row[:3], "unchanged") for row in merged[1:]]]
    assert_same_rows(
        upkeep.merge_catalog(spark, movies_path, table_path, "tuesday"), unchanged
    )


def test_late_arriving_older_rating_does_not_overwrite_newer(spark, tmp_path):
    table_path = str(tmp_path / "current")
    initial_rows = [(1, 1, 3.0, 50, 1), (1, 2, 3.0, 50, 1)]
    upkeep.start_current_ratings(
        spark, write_dataset(tmp_path / "data", ratings=initial_rows), table_path
    )
    newer_path = write_text(tmp_path / "newer.txt", ["1, 1, 1.0, 60", "1, 2, 3.0, 50"])
    older_path = write_text(
        tmp_path / "older.txt", ["1, 1, 5.0, 55", "1, 1, 5.0, never"]
    )
    upkeep.merge_current_ratings(spark, [newer_path], table_path, "newer")
    current = upkeep.merge_current_ratings(spark, [older_path], table_path, "older")
    assert_same_rows(current, [(1, 1, 1.0, 60, "delivered"), (1, 2, 3.0, 50, "stored")])


def test_movie_totals_accumulate_without_earlier_input_files(spark, tmp_path):
    table_path = str(tmp_path / "totals")
    ratings_path = tmp_path / "ratings.txt"
    for shard, lines in [
        (1, ["1, 7, 2.0, 0"]),
        (3, ["2, 7, 5.0, 0"] * 2),
        (1, ["9, 9, 1.0, 0"]),
    ]:
        totals = upkeep.merge_movie_totals(
            spark, write_text(ratings_path, lines), table_path, shard
        )
    assert_same_rows(totals, [(7, 3, 12.0, 4.0, 2, 3)])


def test_replayed_review_batch_is_counted_once(spark, tmp_path):
    reviews_path = write_text(
        tmp_path / "reviews.txt", ["1;the view the VIEW;;ROOMS;positive"]
    )
    stopwords_path = write_text(tmp_path / "stop.txt", ["the"])
    table_path = str(tmp_path / "counts")
    for batch_id in ("monday", "tuesday", "monday"):
        counts = upkeep.merge_word_counts(
            spark, reviews_path, stopwords_path, table_path, batch_id
        )
    assert_same_rows(counts, [(None, "view", 2, 4)])
