"""Command-line interface that runs one corpus operator on the tables in a data directory and writes the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from plumecast.llm import queries
from plumecast.session import build_session
from plumecast.sources.exports import write_table

JOBS = (
    queries.page_articles,
    queries.url_verdicts,
    queries.document_languages,
    queries.quality_grades,
    queries.license_findings,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.corpus_mix,
    queries.token_manifest,
    queries.nearest_embeddings,
    queries.best_matches,
    queries.source_divergences,
    queries.token_alignments,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and save its result as the Parquet table ``<output_dir>/<job>``."""
    parser = argparse.ArgumentParser(
        prog="plumecast.llm", description="Training data for language models on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument("output_dir", help="folder for the results")
        subparser.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine, not where spark-submit points",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    extra_args = (
        [args.output_dir]
        if "output_dir" in inspect.signature(args.job).parameters
        else []
    )
    result_df = args.job(build_session(args.local_cores), args.data_dir, *extra_args)
    write_table(result_df, f"{args.output_dir}/{args.job.__name__}").read().show()


if __name__ == "__main__":
    main()
