"""Command-line interface that runs a job on a folder of tables and writes the result as Parquet."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starword.llm import queries
from starword.runtime.filesystem import check_paths
from starword.runtime.session import build_session
from starword.sources.sinks import write_table

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "languages": queries.document_languages,
    "url-verdicts": queries.url_verdicts,
    "near-duplicates": queries.near_duplicates,
    "fingerprints": queries.document_fingerprints,
    "personal-data": queries.personal_data_findings,
    "secrets": queries.secret_findings,
    "token-counts": queries.token_counts,
    "source-mix": queries.source_mix,
    "packing": queries.packed_pieces,
    "neighbours": queries.nearest_embeddings,
}


def main(
    jobs: Mapping[str, Job] = JOBS, arguments: Sequence[str] | None = None
) -> None:
    """Parse the arguments and run the selected job. Existing output is never overwritten."""
    parser = argparse.ArgumentParser()
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument("folder", help="a folder of Parquet tables")
        subparser.add_argument("output", help="where to write the result")
    args = parser.parse_args(arguments)

    spark = build_session(f"starword {args.job}")
    try:
        check_paths(spark, [args.folder], args.output)
    except OSError as error:
        parser.exit(1, f"{error}\n")
    write_table(jobs[args.job](spark, args.folder), args.output)
