"""Command-line interface for the corpus jobs: ``python -m tillhouse.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session

_JOBS = (
    queries.byte_bpe_round_trip,
    queries.range_coded_tokens,
    queries.token_length_histogram,
    queries.repeated_passages,
    queries.shingle_similarity_classes,
    queries.embedding_near_duplicates,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.secret_ledger_scan,
    queries.page_main_text,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm",
        description="Corpus preparation on Apache Spark.",
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--out", required=True, help="new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
