"""Run a corpus job over a folder of tables and save its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from triagekit.llm import queries
from triagekit.session import build_session
from triagekit.workspace import scratch

JOBS = (
    queries.license_scan,
    queries.simhash_near_duplicates,
    queries.minhash_near_duplicates,
    queries.embedding_near_duplicates,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.length_bucket_batches,
    queries.bpe_round_trip,
    queries.token_file_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and clean up its intermediate results. Fails if ``output`` already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m triagekit.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument("tables", help="the folder of <table>.parquet data")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch(spark):
        args.job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
