"""Tests for file readers and sinks."""

import gzip
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, md5, raise_error

from starword.sources import sinks, text_files
from starword.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    create_df,
    collect_tuples,
    write_dataset,
    write_text,
    read_output_lines,
)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_shard_is_parsed_from_file_or_directory_name(spark, tmp_path):
    gzip_file = tmp_path / "ratings_3.txt.gz"
    gzip_file.write_bytes(gzip.compress(b"3,30,3.0,300\n"))
    write_text(tmp_path / "inbox" / "shard=12" / "part-00007.txt", ["2,20,2.0,200"])
    paths = [
        write_text(
            tmp_path / "2024" / "ratings_1.txt", ["1, 10, 1.0, 100", "bad"], "\r\n"
        ),
        write_text(tmp_path / "2025" / "latest.txt", ["4,40,4.0,400"]),
        str(tmp_path / "inbox"),
        str(gzip_file),
    ]
    assert_same_rows(
        text_files.read_ratings(spark, paths),
        [
            (1, 1, 10, 1.0, 100),
            (12, 2, 20, 2.0, 200),
            (3, 3, 30, 3.0, 300),
            (None, 4, 40, 4.0, 400),
        ],
    )


@pytest.mark.usefixtures("small_splits")
def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path):
    lines = [f"{i % 7}, Cut {i}, Drama" for i in range(500)]
    write_text(tmp_path / "a.txt", lines[:20])
    write_text(tmp_path / "b.txt", lines[20:497], "\r\n")
    write_text(tmp_path / "c.txt", lines[497:])
    latest_movies = [(i % 7, f"Cut {i}", "Drama") for i in range(493, 500)]
    assert_same_rows(text_files.read_movies(spark, str(tmp_path)), latest_movies)
    assert_same_rows(
        text_files.read_numbered_lines(spark, str(tmp_path)), enumerate(lines, 1)
    )


def test_stopwords_are_read_without_normalization(spark, tmp_path):
    path = write_text(tmp_path / "stop.txt", ["The ", "", "so so", "word\tcomment"])
    expected = [("The ",), (None,), ("so so",), ("word",)]
    assert_same_rows(text_files.read_stopwords(spark, path), expected)


def test_reviews_round_trip_through_delimited_files(spark, tmp_path):
    rows = [
        ("1", ' "quoted\\ ', None, "A&B", "positive "),
        (None, None, None, None, None),
        ("#2", "é", "x", None, None),
    ]
    path = str(tmp_path / "reviews")
    sinks.write_delimited(create_df(spark, rows, "reviews"), path)
    assert_same_rows(text_files.read_reviews(spark, path), rows)


def test_unpack_preserves_leading_byte_order_mark(spark, tmp_path):
    dataset = Dataset(
        spark, write_dataset(tmp_path, review_lines=[(1, "\ufeff1;text")])
    )
    reviews = text_files.read_reviews(spark, *dataset.unpack("review_lines"))
    assert collect_tuples(reviews.select("id")) == [("\ufeff1",)]


def test_report_is_sorted_by_key_across_part_files(spark, tmp_path):
    numbers = spark.range(0, 300_000, numPartitions=4).select(
        (299_999 - col("id")).alias("n")
    )
    padded = numbers.withColumn("text", md5(col("n").cast("string")))
    sinks.write_report(
        padded, sinks.ReportLayout("{n} {text}", "n"), str(tmp_path / "report")
    )
    assert len(list((tmp_path / "report").glob("part-*"))) > 1
    keys = [int(line.split()[0]) for line in read_output_lines(tmp_path / "report")]
    assert keys == list(range(300_000))


def test_failed_write_leaves_no_output_and_can_be_retried(spark, tmp_path):
    path = tmp_path / "report"
    failing_df = spark.range(3).select(raise_error("stopped on purpose").alias("value"))
    with pytest.raises(PySparkException, match="stopped on purpose"):
        sinks.write_delimited(failing_df, str(path))
    assert not path.exists()
    sinks.write_delimited(spark.range(1), str(path))
    assert read_output_lines(path) == ["0"]


def test_interrupted_rename_leaves_no_success_marker_and_is_recovered(
    spark, tmp_path, monkeypatch
):
    def copy_one_file_then_fail(spark, source, target):
        Path(target).mkdir()
        shutil.copy(min(Path(source).glob("part-*")), target)
        raise InterruptedError

    reports = {"report": sinks.to_delimited_lines(spark.range(6, numPartitions=3))}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks.filesystem, "rename", copy_one_file_then_fail)
        sinks.write_outputs(reports, str(tmp_path))
    assert not sinks.is_output_complete(spark, str(tmp_path / "report"))
    assert sinks.filter_pending_outputs(reports, str(tmp_path)) == {}
    assert sinks.is_output_complete(spark, str(tmp_path / "report"))
    assert read_output_lines(tmp_path / "report") == list("012345")


def test_write_outputs_writes_nothing_if_any_output_exists(spark, tmp_path):
    (tmp_path / "second").mkdir()
    lines = sinks.to_delimited_lines(spark.range(1))
    with pytest.raises(FileExistsError, match="second"):
        sinks.write_outputs({"first": lines, "second": lines}, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["second"]


def test_shared_dataframe_is_evaluated_once_and_unpersisted(spark, tmp_path):
    uuids = spark.range(20).select(
        expr("reflect('java.util.UUID', 'randomUUID')").alias("line")
    )
    sinks.write_outputs(
        {"a": uuids, "b": uuids.orderBy("line")}, str(tmp_path), shared=[uuids]
    )
    assert sorted(read_output_lines(tmp_path / "a")) == read_output_lines(
        tmp_path / "b"
    )
    assert not uuids.storageLevel.useMemory
