"""Run one job and publish its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from creditloom.config import parse_config
from creditloom.jobs import JOBS
from creditloom.plans.run import Run
from creditloom.session import build_session
from creditloom.sources.inputs import Inputs
from creditloom.streaming.batches import TriggerOptions

# Maps each job-specific option to the parameter a job must declare to support it.
_REQUIRED_PARAMETER_BY_OPTION = {
    "files_per_batch": "pace",
    "every": "pace",
    "from_sheets": "from_sheets",
}


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="creditloom",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--input", help="folder that holds the inputs as <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder under which tables are published"
    )
    parser.add_argument(
        "--config", type=Path, help="TOML file with settings and other input locations"
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="for streams, the most files in one micro-batch",
    )
    parser.add_argument(
        "--every",
        help='for streams, keep running and look for files this often, as in "5 minutes"',
    )
    parser.add_argument(
        "--from-sheets",
        action="store_true",
        help="read grades from the spreadsheets, not the table",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job_params = inspect.signature(JOBS[args.job]).parameters
    for option, required_param in _REQUIRED_PARAMETER_BY_OPTION.items():
        if (
            getattr(args, option) is not parser.get_default(option)
            and required_param not in job_params
        ):
            parser.error(f"{args.job} has no use for --{option.replace('_', '-')}")
    settings, locations = parse_config(args.config.read_text() if args.config else "")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)

    spark = build_session(args.master)
    inputs = Inputs(args.input, locations)
    job = JOBS[args.job]
    available_kwargs = {
        "output": args.output,
        "settings": settings,
        "pace": TriggerOptions(args.files_per_batch, args.every),
        "from_sheets": args.from_sheets,
    }
    result = job(
        spark,
        inputs,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in job_params
        },
    )
    if "output" not in job_params:
        result = Run(spark, inputs, args.output).publish(args.job, result)
    if args.show:
        result.show(args.show, truncate=False)
