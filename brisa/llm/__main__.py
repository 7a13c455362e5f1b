"""``python -m brisa.llm``: apply one corpus operator to a data folder and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from brisa.llm import jobs
from brisa.runtime import build_session

JOBS = (
    jobs.page_texts,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.text_fingerprints,
    jobs.simhash_groups,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.packed_pieces,
    jobs.balanced_shards,
    jobs.best_matches,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job given in ``argv`` (default: the command-line arguments). Existing output is never overwritten."""
    parser = argparse.ArgumentParser(
        prog="brisa.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__.partition("\n")[0]
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of documents, labels and pages"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session("brisa.llm"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
