"""Command-line entry point: ``python -m metric_windows.llm JOB --corpus FOLDER --output TABLE``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from metric_windows.llm import jobs

_JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_ratings,
        jobs.url_verdicts,
        jobs.license_report,
        jobs.deduplicated_lines,
        jobs.deduplicated_substrings,
        jobs.simhash_classes,
        jobs.document_fingerprints,
        jobs.benchmark_contamination,
        jobs.packed_pieces,
        jobs.token_file_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="metric_windows.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.add_argument(
            "--corpus", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new Parquet table for the report"
        )
    args = parser.parse_args(argv)
    _JOBS[args.job](SparkSession.builder.getOrCreate(), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
