"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starword.jobs import following
from starword.sources.dataset import SCHEMAS
from starword.sources.stored_tables import KeyedTable
from starword.streaming import ratings
from starword.streaming.runner import read_parquet_stream
from tests.support import create_arrow_table, assert_same_rows, write_text

# Query name -> (streaming job that must match it, streamed table, static side input).
STREAM_CASES = {
    "stream_movie_rating_stats": (
        following.follow_movie_ratings,
        "rating_lines",
        "movie_lines",
    ),
    "stream_distinct_ratings": (following.follow_distinct_ratings, "ratings", None),
    "stream_genre_daily_ratings": (following.follow_genre_days, "ratings", "dataset"),
    "stream_segment_ratings": (following.follow_segments, "ratings", "dataset"),
    "stream_current_movie_ratings": (following.follow_votes, "ratings", None),
    "stream_rating_sessions": (following.follow_sessions, "ratings", None),
    "stream_review_tokens": (
        following.follow_review_words,
        "review_lines",
        "stopwords",
    ),
    "stream_top_words": (following.follow_top_words, "reviews", "dataset"),
    "stream_aspect_sentiment_leaders": (
        following.follow_aspect_leaders,
        "reviews",
        None,
    ),
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def write_input_batch(input_dir: Path, rows) -> None:
    file = input_dir / f"file-{len(list(input_dir.iterdir()))}"
    if isinstance(rows, list):
        rows = create_arrow_table(rows, SCHEMAS["ratings"])
    if "line" in rows.column_names:
        write_text(file, ["", *rows["line"].to_pylist()])
    else:
        pq.write_table(rows, file)


def simulate_crash_before_first_commit(output_dir: Path) -> None:
    """Delete checkpoint commit files to simulate a crash between the table write and the commit."""
    commit_files = list(output_dir.glob("*_checkpoint/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def test_late_rating_merges_two_sessions_in_running_stream(spark, inbox, out):
    write_input_batch(
        inbox, [(1, 1, 1.0, 0, 1), (1, 2, 2.0, 3600, 1), (1, 3, 5.0, 5401, 1)]
    )
    stream = read_parquet_stream(spark, str(inbox), SCHEMAS["ratings"])
    job = ratings.rating_sessions(stream, str(out), every="100 milliseconds")
    try:
        job.queries[0].processAllAvailable()
        assert job.read().count() == 3
        late_file = inbox.with_name("late")
        pq.write_table(
            create_arrow_table([(1, 4, 3.0, 1800, 2)], SCHEMAS["ratings"]), late_file
        )
        late_file.rename(inbox / "late")
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_same_rows(job.read(), [(1, 0, 3600, 3, 2.0), (1, 5401, 5401, 1, 5.0)])


def test_backlog_is_committed_in_multiple_micro_batches(spark, inbox, out):
    for copies in (1, 2, 3):
        write_input_batch(
            inbox, [(user, 1, 4.0, 0, copies) for user in range(copies)] * copies
        )
    stream = read_parquet_stream(
        spark, str(inbox), SCHEMAS["ratings"], files_per_batch=1
    )
    deduplicated = ratings.distinct_ratings(stream, str(out)).wait()
    assert_same_rows(deduplicated, [(user, 1, 4.0, 0) for user in range(3)])
    assert len(list(out.glob("ratings/*/_SUCCESS"))) == 3


def test_resume_fails_if_table_has_no_checkpoint(spark, inbox, out, tmp_path):
    write_input_batch(inbox, [(1, 1, 1.0, 0, 1)])
    following.follow_sessions(spark, str(inbox), str(out))
    shutil.copytree(out / "sessions", tmp_path / "copy" / "sessions")
    with pytest.raises(FileNotFoundError, match="cannot be continued"):
        following.follow_sessions(spark, str(inbox), str(tmp_path / "copy"))


@pytest.mark.parametrize("tallies_are_written", [False, True])
def test_vote_is_retracted_exactly_once_after_crash_in_merge(
    spark, inbox, out, monkeypatch, tallies_are_written
):
    def run_stream():
        return following.follow_votes(spark, str(inbox), str(out))

    original_merge = KeyedTable.merge

    def failing_merge(table, step, rows):
        original_merge(table, step, rows) if tallies_are_written else rows.count()
        raise InterruptedError

    write_input_batch(inbox, [(1, 1, 1.0, 10, 1), (2, 1, 2.0, 10, 1)])
    run_stream()
    write_input_batch(
        inbox, [(1, 1, 5.0, 20, 2), (2, 1, 4.0, 5, 2), (3, 1, 2.0, None, 2)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", failing_merge)
        run_stream()
    assert_same_rows(run_stream(), [(1, 3, 3.0, 2)])


def test_retracting_outlier_preserves_precision_and_updates_one_bucket(
    spark, inbox, out
):
    def run_stream():
        stream = read_parquet_stream(spark, str(inbox), SCHEMAS["ratings"])
        job = ratings.current_movie_ratings(stream, str(out))
        return job.wait(), job.queries[0].lastProgress.stateOperators[0].numRowsUpdated

    other_ratings = [(user, 2, 1.0, 0, 1) for user in range(2000)]
    write_input_batch(
        inbox, [(1, 1, 1e17, 2**62, 1), (2, 1, 4.0, 10, 1), *other_ratings]
    )
    assert run_stream()[1] > 500
    write_input_batch(inbox, [(1, 1, 3.0, 2**62 + 1, 2)])
    movies, buckets_updated = run_stream()
    assert_same_rows(movies, [(1, 2, 3.5, 1), (2, 2000, 1.0, 0)])
    assert buckets_updated == 1


@pytest.mark.parametrize("chosen", [None, "HDFSBacked"])
def test_state_store_defaults_to_rocksdb_unless_configured(spark, inbox, out, chosen):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    package = "org.apache.spark.sql.execution.streaming.state"
    provider = f"{package}.{chosen or 'RocksDB'}StateStoreProvider"
    if chosen:
        session.conf.set(conf_key, provider)
    write_input_batch(inbox, [(1, 1, 0.0, 0, 1), (1, 1, -0.0, 0, 2)])
    assert following.follow_distinct_ratings(session, str(inbox), str(out)).count() == 1
    assert provider in (out / "ratings_checkpoint" / "offsets" / "0").read_text()
    assert session.conf.get(conf_key, None) == (chosen and provider)


def test_incomplete_ratings_are_quarantined_without_deduplication(spark, inbox, out):
    incomplete = [
        (None, 1, 1.0, 1, 1),
        (1, 1, float("nan"), 1, 1),
        *[(1, 1, 1.0, None, 1)] * 2,
    ]
    write_input_batch(inbox, [*incomplete, (1, 1, 1.0, -1, 1), (1, 1, 1.0, -1, 2)])
    valid_df = following.follow_distinct_ratings(spark, str(inbox), str(out))
    assert_same_rows(valid_df, [(1, 1, 1.0, -1)])
    assert_same_rows(spark.read.parquet(str(out / "quarantine")), incomplete)
