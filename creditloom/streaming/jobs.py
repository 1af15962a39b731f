"""Streaming jobs. Results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.bank import statements
from creditloom.bank.features import compute_bank_features
from creditloom.bureau.entries import LOAN_FEED, find_unusable_reports
from creditloom.bureau.features import summarise_reports
from creditloom.bureau.reports import PERSON_ID, parse_headers, parse_reports
from creditloom.financials.lines import (
    LINE_KEYS_NOT_NULL,
    LINE_KEYS,
    STATEMENT_TABLES,
    get_latest_versions,
    union_statements,
)
from creditloom.operators.grouping import sum_by_key, union_all
from creditloom.operators.lineage import materialise
from creditloom.operators.lookback import CALENDAR_HALVES
from creditloom.operators.parallel import repartition_small_scan
from creditloom.plans.run import Run, Source
from creditloom.settings import DEFAULT_SETTINGS, Settings
from creditloom.streaming import enquiries
from creditloom.streaming.batches import (
    MicroBatch,
    TriggerOptions,
    run_stream,
    run_aggregate_stream,
)
from creditloom.workbooks import accounts
from creditloom.workbooks.features import (
    merge_partial_sums,
    sum_by_borrower_month,
    with_shares,
)
from creditloom.workbooks.jobs import build_workbook_rejects


def _get_dated_reports(feed: DataFrame) -> DataFrame:
    """Return the distinct enquiries that have a timestamp and identify a person."""
    parsed_df = parse_headers(
        repartition_small_scan(feed.filter("created_time IS NOT NULL"))
    )
    return (
        parsed_df.filter("status = 'ok'")
        .select(PERSON_ID, *LOAN_FEED.enquiry)
        .distinct()
    )


def stream_bank_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally update the cohort's 21 bank features as statements arrive.

    Sums are stored per loan and date, so rows for the same date are combined even if they arrive in different batches.
    """
    run = Run(spark, source, output, settings)
    daily_keys = ["loan_code", "date"]

    def merge_daily_sums(daily_df: DataFrame) -> DataFrame:
        return sum_by_key(
            daily_df,
            daily_keys,
            {name: name for name in statements.MEASURES},
            "sum(n_rows) AS n_rows",
        )

    def process_batch(batch: MicroBatch) -> None:
        pre_decision_df = statements.filter_before_decision(
            statements.observations(batch.rows, settings.rates), run.cohort
        )
        new_df = materialise(pre_decision_df.filter(CALENDAR_HALVES.either))
        batch.accumulate(
            "stream_bank_observations", new_df, daily_keys, merge_daily_sums
        )
        history_df = batch.history("stream_bank_observations", new_df, "loan_code")
        features_df = compute_bank_features(
            run.cohort, history_df, settings.on_zero
        ).drop("n_observations")
        batch.upsert("stream_bank_features", features_df, ["loan_code"])

    return run_stream(
        run,
        "stream_bank_features",
        pace.open(run, "bank_statements"),
        process_batch,
        pace,
    )


def stream_statement_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Upsert the latest version of each statement line; a late-arriving older version is only counted."""
    run = Run(spark, source, output)
    lines_df = union_statements(
        {
            statement: pace.open(run, table)
            for statement, table in STATEMENT_TABLES.items()
        }
    )
    rejects = "stream_lines_without_key", lines_df.filter(f"NOT ({LINE_KEYS_NOT_NULL})")
    return run_aggregate_stream(
        run,
        "stream_statement_upsert",
        get_latest_versions(lines_df),
        LINE_KEYS,
        rejects,
        pace,
    )


def stream_workbook_intake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Merge each new workbook into its borrower's monthly sums, decoding it only once."""
    run = Run(spark, source, output, settings)

    def merge_monthly_sums(months_df: DataFrame) -> DataFrame:
        return with_shares(merge_partial_sums(months_df), settings.on_zero)

    def process_batch(batch: MicroBatch) -> None:
        validated_df, months_df = accounts.extract_files_and_months(batch.rows)
        for name, rejects_df in build_workbook_rejects(run, validated_df).items():
            batch.append(f"stream_{name}", rejects_df)
        sums_df = sum_by_borrower_month(months_df, run.read("aliases"), settings.rates)
        batch.accumulate(
            "stream_workbook_intake",
            sums_df,
            ["borrower_id", "date"],
            merge_monthly_sums,
        )

    return run_stream(
        run,
        "stream_workbook_intake",
        pace.open(run, "bank_workbooks"),
        process_batch,
        pace,
        files="bank_workbooks",
    )


def stream_bureau_behaviour(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally update partial payments, cash advances and delinquency per loan and person as reports arrive."""
    run = Run(spark, source, output)
    feed_df = pace.open(run, LOAN_FEED.table)
    conduct_df = enquiries.aggregate_conduct(summarise_reports(parse_reports(feed_df)))
    rejects = "stream_rejected_reports", find_unusable_reports(
        parse_headers(feed_df), LOAN_FEED
    )
    return run_aggregate_stream(
        run, "stream_bureau_behaviour", conduct_df, LOAN_FEED.subject, rejects, pace
    )


def stream_enquiry_bursts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Detect people with several bureau enquiries at most 30 days apart, a sign of repeated borrowing.

    A late-arriving enquiry can merge two bursts, so all bursts are recomputed for each person in the batch.
    """
    run = Run(spark, source, output)

    def process_batch(batch: MicroBatch) -> None:
        new_df = materialise(_get_dated_reports(batch.rows))
        batch.append("stream_enquiries", new_df, sorted_by=PERSON_ID)
        history_df = materialise(
            batch.history("stream_enquiries", new_df, PERSON_ID).distinct()
        )
        batch.upsert(
            "stream_enquiry_bursts", enquiries.find_bursts(history_df), [PERSON_ID]
        )

    return run_stream(
        run,
        "stream_enquiry_bursts",
        pace.open(run, LOAN_FEED.table),
        process_batch,
        pace,
    )


def stream_loan_enquiry_match(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Match loan decisions to bureau reports from the preceding 30 days, regardless of which arrives first."""
    run = Run(spark, source, output)

    def get_decisions(events_df: DataFrame) -> DataFrame:
        return (
            events_df.filter("created_at IS NOT NULL")
            .select("loan_id", "created_at")
            .distinct()
        )

    def process_batch(batch: MicroBatch) -> None:
        new_df = materialise(
            union_all([get_decisions(batch.rows), _get_dated_reports(batch.rows)])
        )
        batch.append("stream_loan_events", new_df, sorted_by="loan_id")
        history_df = materialise(batch.history("stream_loan_events", new_df, "loan_id"))
        reports_df = history_df.filter("created_time IS NOT NULL").drop("created_at")
        batch.upsert(
            "stream_loan_enquiry_match",
            enquiries.count_recent_reports(get_decisions(history_df), reports_df),
            ["loan_id"],
        )

    loans_df = pace.open(run, "loans").selectExpr("id AS loan_id", "created_at")
    events_df = union_all([loans_df, pace.open(run, LOAN_FEED.table)]).filter(
        "loan_id IS NOT NULL"
    )
    return run_stream(run, "stream_loan_enquiry_match", events_df, process_batch, pace)


def stream_feed_quality(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Count the bureau feed's missing, corrupt and unattributable reports per week as they arrive."""
    run = Run(spark, source, output)

    def process_batch(batch: MicroBatch) -> None:
        counts_df = enquiries.count_per_loan_week(
            parse_headers(repartition_small_scan(batch.rows)), run.read("loans")
        )
        batch.accumulate(
            "stream_feed_quality", counts_df, ["week_start"], enquiries.add_up_weeks
        )

    return run_stream(
        run, "stream_feed_quality", pace.open(run, LOAN_FEED.table), process_batch, pace
    )
