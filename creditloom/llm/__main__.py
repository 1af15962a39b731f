"""Write one report on a text corpus as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from creditloom.llm import jobs
from creditloom.session import build_session

REPORTS = (
    jobs.benchmark_contamination,
    jobs.simhash_groups,
    jobs.token_round_trip,
    jobs.repeated_passages,
    jobs.secret_findings,
    jobs.quality_grades,
    jobs.balanced_shards,
    jobs.quality_verdicts,
    jobs.url_verdicts,
    jobs.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and write the requested report."""
    reports_by_name = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="creditloom.llm", description=__doc__)
    parser.add_argument("report", choices=reports_by_name)
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds the corpus's tables as <table>.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the report")
    args = parser.parse_args(argv)
    reports_by_name[args.report](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
