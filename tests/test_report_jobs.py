"""Test the report commands end to end against hand-computed output.

The inputs are synthetic, and some lines are deliberately malformed.
"""

from pathlib import Path

import pytest

from starword.cli import JOBS, build_parser, main
from starword.jobs import publishing
from starword.queries import deliveries
from starword.sources import sinks
from tests.support import (
    get_physical_plan,
    collect_tuples,
    write_dataset,
    write_text,
    read_output_lines,
)

INPUT_FILES = {
    "movies": [
        "1, Old Cut (1990), Drama",
        "2, Salt, Sand and Sky (2001), Drama| War",
        "1, New Cut (1991), Comedy|Drama|",
        "3, Only One Comma",
        "x, Bad Id, Drama",
        "4, Never Rated (2005), Horror",
    ],
    "users": [
        "10, M, 18, 1, 00501",
        "11, f, 35, 1, 00502",
        "12, X, 50, 1, 00503",
        "13, M, 51, 1, 00504",
        "13, F, old",
        "14, M",
    ],
    "ratings_1": [
        "10, 1, 4.0, 100",
        "11, 1, 3.5, 101",
        "13, 1, 3.0, not-a-time",
        "12, 2, 5.0, 103",
        "",
        "10, 2, 1.0,",
        "10, 2, high, 104",
    ],
    "ratings_2": [
        "10, 1, 4.0, 100",
        "guest, 2, 2.0, 105",
        "99, 2, 3.5, 106",
        "14, 10, 2.5, 107",
    ],
    "reviews": [
        "1;Phòng ĐẸP, và (sạch);GENERAL;ROOMS;positive",
        "1;Phòng ĐẸP, và (sạch);CLEANLINESS;ROOMS;positive",
        '2;"đẹp" đẹp. hôm nay;GENERAL;HOTEL;positive',
        "3;phòng ồn*ồn;GENERAL;ROOMS;negative",
        "4;;PRICES;HOTEL;neutral",
        "5;phòng;GENERAL;SERVICE;Negative",
        ";phòng;GENERAL;ROOMS;negative",
    ],
    "stopwords": ["và", "và", "hôm nay"],
}

EXPECTED_RATING_REPORTS = {
    "movie": [
        "New Cut (1991)\tAverageRating: 3.62 (TotalRatings: 4)",
        "Salt, Sand and Sky (2001)\tAverageRating: 3.50 (TotalRatings: 3)",
        "UnknownMovie(10)\tAverageRating: 2.50 (TotalRatings: 1)",
    ],
    "genre": [
        "Comedy\tAverageRating: 3.62 (TotalRatings: 4)",
        "Drama\tAverageRating: 3.57 (TotalRatings: 7)",
        "War\tAverageRating: 3.50 (TotalRatings: 3)",
    ],
    "gender": [
        "New Cut (1991)\tMale_Avg: 4.00, Female_Avg: 3.25",
        "Salt, Sand and Sky (2001)\tMale_Avg: N/A, Female_Avg: N/A",
        "UnknownMovie(10)\tMale_Avg: 2.50, Female_Avg: N/A",
    ],
    "age_group": [
        "New Cut (1991)\t[0-18: 4.00, 18-35: 3.50, 35-50: N/A, 50+: 3.00]",
        "Salt, Sand and Sky (2001)\t[0-18: N/A, 18-35: N/A, 35-50: 5.00, 50+: N/A]",
    ],
}

CLEANLINESS_WORDS = ["CLEANLINESS;phòng;1", "CLEANLINESS;sạch;1", "CLEANLINESS;đẹp;1"]
EXPECTED_REVIEW_REPORTS = {
    "words": [],
    "category": ["GENERAL;4", "CLEANLINESS;1", "PRICES;1"],
    "aspect": ["HOTEL;2", "ROOMS;2", "SERVICE;1"],
    "top_negative": ["ROOMS;1"],
    "top_positive": ["HOTEL;1", "ROOMS;1"],
    "negative_words": ["GENERAL;ồn;2", "GENERAL;phòng;1"],
    "positive_words": [
        *CLEANLINESS_WORDS,
        *[
            "GENERAL;đẹp;2",
            "GENERAL;hôm;1",
            "GENERAL;nay;1",
            "GENERAL;phòng;1",
            "GENERAL;sạch;1",
        ],
    ],
    "related_words": [
        *CLEANLINESS_WORDS,
        *[
            "GENERAL;phòng;3",
            "GENERAL;đẹp;2",
            "GENERAL;ồn;2",
            "GENERAL;hôm;1",
            "GENERAL;nay;1",
        ],
    ],
}


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def run(spark, tmp_path, out):
    """Return a CLI runner that replaces ``INPUT_FILES`` keys and ``out`` with their paths."""
    paths = {
        name: write_text(tmp_path / f"{name}.txt", INPUT_FILES[name], "\r\n")
        for name in INPUT_FILES
    }
    paths["out"] = str(out)
    return lambda command: main([paths.get(arg, arg) for arg in command.split()])


@pytest.mark.parametrize(
    ("report", "side_files"),
    [
        ("movie", "movies"),
        ("genre", "movies"),
        ("gender", "users movies"),
        ("age_group", "users movies"),
    ],
)
def test_rating_report(run, out, report, side_files):
    assert (
        run(f"{report.replace('_', '-')}-report ratings_1 ratings_2 out {side_files}")
        == 0
    )
    assert read_output_lines(out) == EXPECTED_RATING_REPORTS[report]


def test_top_movie_report_is_empty_below_default_min_count(run, out):
    assert run("top-movie-report ratings_1 ratings_2 out movies") == 0
    assert read_output_lines(out) == []


def test_top_movie_report_includes_min_count(run, out):
    run("top-movie-report ratings_1 ratings_2 out movies --min-count 3")
    assert read_output_lines(out) == [
        "New Cut (1991) is the highest rated movie with an average rating of 3.62 "
        "among movies with at least 3 ratings."
    ]


def test_clean_reviews(run, out):
    run("clean-reviews reviews stopwords out")
    lines = read_output_lines(out)
    assert len(lines) == 15
    assert {"2;đẹp.;GENERAL;HOTEL;positive", ";phòng;GENERAL;ROOMS;negative"} <= set(
        lines
    )


def test_frequent_words_are_strictly_above_threshold(run, out):
    run("review-statistics-report reviews stopwords out --threshold 2")
    assert read_output_lines(out / "words") == ["phòng;4", "đẹp;3"]
    assert all(
        read_output_lines(out / name) == EXPECTED_REVIEW_REPORTS[name]
        for name in ("category", "aspect")
    )


@pytest.mark.parametrize(
    ("command", "folders"),
    [
        ("aspect-leaders-report reviews out", ["top_negative", "top_positive"]),
        (
            "sentiment-words-report reviews stopwords out",
            ["negative_words", "positive_words"],
        ),
    ],
)
def test_both_sentiments_are_reported_in_one_run(run, out, command, folders):
    run(command)
    actual = {
        report_dir.name: read_output_lines(report_dir) for report_dir in out.iterdir()
    }
    assert actual == {name: EXPECTED_REVIEW_REPORTS[name] for name in folders}


def test_related_words(run, out):
    run("related-words-report reviews stopwords out")
    assert read_output_lines(out) == EXPECTED_REVIEW_REPORTS["related_words"]


@pytest.mark.parametrize(
    ("command", "expected", "interrupted"),
    [
        (
            "all-rating-reports ratings_1 ratings_2 out users movies",
            EXPECTED_RATING_REPORTS,
            "gender",
        ),
        (
            "all-review-reports reviews stopwords out",
            EXPECTED_REVIEW_REPORTS,
            "positive_words",
        ),
    ],
    ids=["ratings", "reviews"],
)
def test_restart_skips_completed_reports_and_writes_remaining(
    run, out, monkeypatch, command, expected, interrupted
):
    original_rename = sinks.filesystem.rename

    def fail_before_commit(spark, source, target):
        if target.endswith(interrupted):
            raise InterruptedError
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks.filesystem, "rename", fail_before_commit)
        run(command)
    assert not (out / interrupted).exists()
    mtimes = {file: file.stat().st_mtime_ns for file in out.glob("[!_]*/part-*")}

    assert run(command) == 0
    assert {name: read_output_lines(out / name) for name in expected} == expected
    assert mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items()
    )


def test_returned_lines_preserve_leading_zero_width_no_break_space(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        rating_lines=[(1, 1, "1, 1, 4.0, 0")],
        movie_lines=[(1, "1,\ufeffTitle, Drama")],
        review_lines=[(1, "1;text;\ufeffC;A;positive")],
    )
    movie_line = ("movie", 1, "\ufeffTitle\tAverageRating: 4.00 (TotalRatings: 1)")
    assert movie_line in collect_tuples(
        deliveries.all_rating_reports_run(spark, data_dir)
    )
    lines = collect_tuples(deliveries.all_review_reports_run(spark, data_dir))
    assert ("category", 1, "\ufeffC;1") in lines and ("aspect", 1, "A;1") in lines


def test_audit_quarantines_malformed_lines_with_line_numbers(spark, run, out):
    run("audit-delivery ratings_1 ratings_2 out users movies reviews")
    quarantine_df = spark.read.parquet(str(out / "quarantine")).orderBy(
        "source", "line_no"
    )
    assert collect_tuples(quarantine_df.drop("line")) == [
        ("movie_lines", 4, "too_few_fields"),
        ("movie_lines", 5, "bad_id"),
        ("rating_lines", 5, "blank"),
        ("rating_lines", 6, "too_few_fields"),
        ("rating_lines", 7, "bad_rating"),
        ("user_lines", 5, "bad_age"),
        ("user_lines", 6, "bad_age"),
    ]
    assert read_output_lines(out / "counts")[-1] == "user_lines;bad_age;2"


def test_word_index_lookup_uses_partition_pruning(spark, tmp_path, out):
    reviews = [
        ("1", "Pool, the pool", None, None, None),
        ("2", "no pool", None, None, None),
    ]
    data_dir = write_dataset(tmp_path / "data", reviews=reviews, stopwords=[("the",)])
    assert main(["word-index", data_dir, str(out)]) == 0
    actual_df = publishing.find_word(spark, str(out), "POOL")
    assert sorted(collect_tuples(actual_df)) == [
        ("pool", "1", 2, [1, 3]),
        ("pool", "2", 1, [2]),
    ]
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(actual_df)


def test_query_command_writes_named_query_to_parquet(spark, small_data, out):
    assert main(["query", "top_negative_aspect", small_data, str(out)]) == 0
    assert spark.read.parquet(str(out)).columns == ["aspect", "negative_count"]


@pytest.mark.parametrize(
    "command", ["", "movie-report out movies", "query nonsense movies out"]
)
def test_invalid_arguments_exit_with_usage_message(run, capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: starword")


def test_existing_output_is_not_overwritten(run, out, capsys):
    write_text(out / "part-00000", ["precious"])
    assert run("movie-report ratings_1 out movies") == 1
    assert "exists already" in capsys.readouterr().err
    assert [file.read_text() for file in out.iterdir()] == ["precious"]


def test_missing_input_fails_without_writing_output(run, out, capsys):
    assert run("all-rating-reports ratings_1 absent.txt out users movies") == 1
    assert "input not found: absent.txt" in capsys.readouterr().err
    assert not out.exists()


def test_every_command_has_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit):
            build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
