"""Tests that jobs scan their input once and incremental updates skip processed files."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from starword.jobs import review_reports, upkeep
from starword.plans.review_words import review_statistics
from starword.queries.ratings import rating_shard_audit
from starword.runtime.scratch import spooled_in_small_splits
from starword.sources.dataset import SCHEMAS
from starword.sources.text_files import read_reviews
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_tuples,
    write_text,
)
from tests.traffic import measure_io


def test_shard_audit_scans_ratings_once(spark, small_data):
    scans = get_physical_plan(rating_shard_audit(spark, small_data)).split("FileScan")[
        1:
    ]
    assert (
        len(scans) == 3 and sum("shard#" in scan.splitlines()[0] for scan in scans) == 1
    )


def test_review_statistics_use_single_scan(spark, tmp_path):
    lines = ["1;the pool pool;the;A", "1;pool bar the;the;B", ";bar bar;X", "2"]
    reviews = read_reviews(spark, write_text(tmp_path / "reviews.txt", lines))
    statistics = review_statistics(
        reviews, create_df(spark, [("the",)], "stopwords"), threshold=1
    )
    assert get_physical_plan(statistics).count("FileScan") == 1
    assert_same_rows(
        statistics,
        [
            ("words", "pool", 3),
            *[("category", "the", 1), ("category", "X", 0), ("category", None, 1)],
            *[("aspect", "A", 1), ("aspect", "B", 1), ("aspect", None, 1)],
        ],
    )


def test_clean_reviews_reads_words_back_from_output_unchanged(spark, tmp_path):
    reviews_path = write_text(tmp_path / "reviews.txt", ["", "\ufeff1;A b;;X"])
    stopwords_path = write_text(tmp_path / "stop.txt", ["the"])
    words = review_reports.clean_reviews(
        spark, reviews_path, stopwords_path, str(tmp_path / "out")
    )
    assert {Path(file).parent.name for file in words.inputFiles()} == {"out"}
    assert_same_rows(words, [("\ufeff1", word, None, "X", None) for word in "ab"])


def test_all_review_reports_does_not_rescan_word_export(spark, tmp_path):
    lines = [
        f"{review_id};{'pool bar the ' * 50};C;A;positive" for review_id in range(200)
    ]
    reviews_path = write_text(tmp_path / "reviews.txt", lines)
    stopwords_path = write_text(tmp_path / "stop.txt", ["the"])
    paths = reviews_path, stopwords_path, str(tmp_path / "out")
    io_metrics = measure_io(
        spark, lambda: review_reports.all_review_reports(spark, *paths)
    )
    assert io_metrics.rows_scanned < 5 * len(lines)


@pytest.mark.parametrize(
    ("lines", "related_words"),
    [
        (
            # Synthetic annotations with duplicates, missing ids, text or labels, and extra fields.
            ["", "\ufeff1;Pool, the (pool);C;A;positive", *["2;bar;C;A;negative;x"] * 2]
            + [";spa;C;A;negative", "3;;D;A;positive", "4;the;D", "5;gym", ";;;;", "6"],
            [";gym;1", "C;bar;2", "C;pool;2", "C;spa;0"],
        ),
        ([], []),
    ],
    ids=["odd", "empty"],
)
def test_restart_from_word_export_matches_full_run(
    spark, tmp_path, lines, related_words
):
    inputs = write_text(tmp_path / "reviews.txt", lines), write_text(
        tmp_path / "stop.txt", ["the"]
    )
    full_run_dir = tmp_path / "unbroken"
    restart_dir = tmp_path / "restarted"
    rows = sorted(
        collect_tuples(
            review_reports.all_review_reports(spark, *inputs, str(full_run_dir))
        )
    )
    assert [
        line for report, _, line in rows if report == "related_words"
    ] == related_words
    shutil.copytree(full_run_dir / "clean_words", restart_dir / "clean_words")
    assert_same_rows(
        review_reports.all_review_reports(spark, *inputs, str(restart_dir)), rows
    )


@pytest.mark.parametrize("chosen", [None, "64m"])
def test_spooling_uses_small_splits_and_restores_config(spark, chosen):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    if chosen:
        session.conf.set(conf_key, chosen)
    numbers = session.range(0, 100_000, numPartitions=1).select(
        xxhash64("id").alias("number")
    )
    with spooled_in_small_splits(numbers, growth=2000) as df:
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 20_000
    assert session.conf.get(conf_key, None) == chosen


def test_update_movie_totals_reads_only_new_files(spark, tmp_path):
    def write_shard(shard: int, rating: float) -> Path:
        file = tmp_path / "my data" / "ratings.parquet" / f"{shard}.parquet"
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table([(1, 7, rating, 0, shard)], SCHEMAS["ratings"]), file
        )
        return file

    def update_totals():
        return upkeep.update_movie_totals(
            spark, f"{tmp_path}/my data", f"{tmp_path}/totals"
        )

    first_file = write_shard(1, 2.0)
    update_totals()
    # Corrupt the file but preserve its size and timestamps, so any attempt to reread it fails.
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_shard(2, 5.0)
    for _ in range(2):
        assert_same_rows(update_totals(), [(7, 2, 7.0, 3.5, 2, 2)])
