import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starword.runtime.session import build_session
from tests import odd_rows
from tests.support import collect_tuples, write_dataset

SPARK_CONFIG = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    # The tables are tiny, so fast JIT compilation matters more than highly optimised code.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    # Deliberately far from UTC: results must not depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

FIRST_ADDED_LINE_NO = 10**9


def sample(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(scale: str, name: str) -> list[tuple]:
    return collect_tuples(pq.read_table(Path(sample(scale), f"{name}.parquet")))


def write_edge_case_dataset(scale: str, folder: Path) -> str:
    def add_line_numbers(rows):
        return [
            (line_no, *row) for line_no, row in enumerate(rows, FIRST_ADDED_LINE_NO)
        ]

    edge_cases = {
        "ratings": odd_rows.RATINGS,
        "movies": add_line_numbers(odd_rows.MOVIES),
        "users": add_line_numbers(odd_rows.USERS),
        "reviews": odd_rows.REVIEWS,
        "stopwords": list(zip(odd_rows.STOPWORDS)),
        "rating_lines": add_line_numbers((2, line) for line in odd_rows.RATING_LINES),
        "movie_lines": add_line_numbers(zip(odd_rows.MOVIE_LINES)),
        "user_lines": add_line_numbers(zip(odd_rows.USER_LINES)),
        "review_lines": add_line_numbers(zip(odd_rows.REVIEW_LINES)),
    }
    return write_dataset(
        folder,
        **{
            name: read_sample_rows(scale, name) + edge_cases[name]
            for name in edge_cases
        },
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session("starword tests", SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """The smallest sample dataset, unmodified."""
    return sample("sf0.001")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    """The smallest sample dataset, with edge-case rows added."""
    return write_edge_case_dataset("sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def medium_data(spark, tmp_path_factory) -> str:
    """A sample dataset large enough for model training, with edge-case rows added."""
    return write_edge_case_dataset("sf0.01", tmp_path_factory.mktemp("medium"))


@pytest.fixture(scope="session")
def skewed_data(spark, tmp_path_factory) -> str:
    """A skewed dataset: one user has a third of the ratings, and one movie has another third."""
    ratings = [
        (1 if index % 3 == 0 else user_id, 1 if index % 3 == 1 else movie_id, *rest)
        for index, (user_id, movie_id, *rest) in enumerate(
            read_sample_rows("sf0.01", "ratings")
        )
    ]
    return write_dataset(
        tmp_path_factory.mktemp("skewed"),
        ratings=ratings,
        movies=[
            *read_sample_rows("sf0.01", "movies"),
            (FIRST_ADDED_LINE_NO, 1, "Hit (2020)", "A|B"),
        ],
        users=[
            *read_sample_rows("sf0.01", "users"),
            (FIRST_ADDED_LINE_NO, 1, "F", 30, 1, "0"),
        ],
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate full-scale tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, so groups span partitions and some partitions are empty."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
