"""Command-line interface. Each job is a subcommand whose arguments come from its signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starword.jobs import (
    following,
    learning,
    loading,
    publishing,
    rating_reports,
    review_reports,
    upkeep,
)
from starword.queries import named_queries
from starword.runtime.filesystem import check_paths
from starword.runtime.session import build_session
from starword.sources.sinks import write_table


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a named query over a directory of tables and write the result as Parquet."""
    check_paths(spark, [data_dir], output)
    return write_table(named_queries()[name](spark, data_dir), output)


JOBS: list[Callable[..., DataFrame]] = [
    rating_reports.movie_report,
    rating_reports.genre_report,
    rating_reports.gender_report,
    rating_reports.age_group_report,
    rating_reports.top_movie_report,
    rating_reports.all_rating_reports,
    review_reports.clean_reviews,
    review_reports.review_statistics_report,
    review_reports.aspect_leaders_report,
    review_reports.sentiment_words_report,
    review_reports.related_words_report,
    review_reports.all_review_reports,
    loading.load_ratings,
    loading.load_movies,
    loading.load_users,
    loading.load_reviews,
    loading.audit_delivery,
    upkeep.start_catalog,
    upkeep.merge_catalog,
    upkeep.start_current_ratings,
    upkeep.merge_current_ratings,
    upkeep.update_movie_totals,
    upkeep.merge_movie_totals,
    upkeep.start_word_counts,
    upkeep.merge_word_counts,
    publishing.movie_scorecard,
    publishing.genre_audience_sketches,
    publishing.word_index,
    following.follow_movie_ratings,
    following.follow_distinct_ratings,
    following.follow_genre_days,
    following.follow_segments,
    following.follow_votes,
    following.follow_sessions,
    following.follow_review_words,
    following.follow_top_words,
    following.follow_aspect_leaders,
    learning.train_taste_model,
    learning.train_newcomer_model,
    learning.train_recommender,
    learning.train_sentiment_classifier,
    learning.train_aspect_tagger,
    learning.cluster_users,
    learning.find_topics,
    learning.predict_ratings,
    learning.predict_newcomer_ratings,
    learning.label_reviews,
    learning.tag_reviews,
    query,
]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "starword", description="Spark jobs for ratings and reviews."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.split("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            # DataFrame arguments can only be passed through the Python API.
            if parameter.annotation != DataFrame | None:
                _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Exits with 2 on invalid arguments and returns 1 on path errors."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    try:
        job(build_session(f"starword {job.__name__}"), **arguments)
    except (FileNotFoundError, FileExistsError) as error:
        print(f"starword: {error}", file=sys.stderr)
        return 1
    return 0


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    value_type = int if parameter.annotation is int else str
    if parameter.kind is parameter.KEYWORD_ONLY:
        option = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            option,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )
    elif parameter.name == "name":
        subparser.add_argument(
            "name", choices=named_queries(), metavar="name", help="%(choices)s"
        )
    else:
        is_sequence = parameter.annotation == Sequence[str]
        subparser.add_argument(
            parameter.name, type=value_type, nargs="+" if is_sequence else None
        )
