"""Command-line interface to load, audit and maintain the dimension defined in a job file."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.errors import BatchRefused
from dimledger.job_file import JobFile
from dimledger.sources.folder_store import FolderStore


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 if a batch is rejected or an audit finds problems, else 0."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    if args.command == "adopt":
        FolderStore(spark, args.store).adopt({args.table: args.location})
        return 0
    job = JobFile.read(spark, args.job)
    match args.command:
        case "load":
            try:
                job.load(args.batch, args.load_date, args.batch_id)
            except BatchRefused as exc:
                print("The batch was refused and nothing was written.")
                return _print_findings_summary(
                    exc.findings, job.dimension.delivered_keys
                )
        case "audit":
            return _print_findings_summary(job.audit(), job.dimension.keys)
        case "repair":
            job.repair()
        case "compact":
            job.compact()
        case "roll-back":
            job.roll_back(args.first_bad_day)
    return 0


def _print_findings_summary(findings: DataFrame, keys: Sequence[str]) -> int:
    """Print the row count and an example key for each problem type, and return the exit code."""
    example_key = F.to_json(F.min(F.struct(*keys)))
    summary = sorted(
        findings.groupBy("problem").agg(F.sum("n_rows"), example_key).collect()
    )
    for problem, n_rows, key in summary:
        print(f"{problem}: {n_rows} rows, as with the key {key}")
    return 1 if summary else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dimledger", description="Keep slowly changing dimensions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_command(name: str, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("job", help="a TOML file that describes the dimension")
        return subparser

    adopt = subparsers.add_parser(
        "adopt", help="take a Parquet table into a store without a copy"
    )
    adopt.add_argument("store")
    adopt.add_argument("table")
    adopt.add_argument("location")
    load = add_job_command("load", "load one batch")
    load.add_argument(
        "batch", help="a Parquet table, or a folder of CSV files if the job says so"
    )
    load.add_argument("--load-date", type=date.fromisoformat, help="today by default")
    load.add_argument("--batch-id", help="makes it harmless to submit the batch again")
    add_job_command("audit", "check the invariants of a type 2 or type 4 dimension")
    add_job_command("repair", "give every key of a type 2 table one unbroken timeline")
    add_job_command("compact", "merge the type 2 versions that changed nothing")
    roll_back = add_job_command(
        "roll-back", "undo the type 2 or type 4 loads from a day on"
    )
    roll_back.add_argument("first_bad_day", type=date.fromisoformat)
    return parser
