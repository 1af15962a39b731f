"""Transformations on parsed enquiries for the bureau streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.bureau.entries import LOAN_FEED
from creditloom.bureau.features import CONDUCT_FEATURES, KEY_CONDUCT_FEATURES
from creditloom.bureau.reports import PERSON_ID
from creditloom.functions.dates import to_day
from creditloom.operators.grouping import aggregate
from creditloom.operators.joins import salted_join

# The maximum gap between a person's enquiries in one burst, and the maximum age of a report at decision time.
BURST_GAP = "INTERVAL 720 HOURS"
REPORT_VALIDITY = "INTERVAL 720 HOURS"

STATUSES = ("ok", "no_report", "bad_json", "no_individual")
WEEKLY_COUNT_COLUMNS = ("n_rows", *(f"n_{status}" for status in STATUSES), "n_no_loan")


def aggregate_conduct(summaries_df: DataFrame) -> DataFrame:
    """Aggregate conduct features per loan and person over all reports attributable to them."""
    return aggregate(
        summaries_df.filter(LOAN_FEED.has_subject),
        LOAN_FEED.subject,
        "count(*) AS n_enquiries",
        "max(created_time) AS last_enquiry_time",
        **{name: CONDUCT_FEATURES[name] for name in KEY_CONDUCT_FEATURES},
    )


def find_bursts(enquiries_df: DataFrame) -> DataFrame:
    """Sessionise each person's distinct enquiries into bursts of two or more, with no gap above ``BURST_GAP``.

    A day is shorter than the gap, so the window can run over daily aggregates, which bounds each partition's size.
    """
    dated_df = enquiries_df.selectExpr("*", f"{to_day('created_time')} AS day")
    over_clause = f"OVER (PARTITION BY {PERSON_ID} ORDER BY day)"
    daily_df = (
        aggregate(
            dated_df,
            [PERSON_ID, "day"],
            "min(created_time) AS earliest",
            "max(created_time) AS latest",
        )
        .selectExpr(
            "*", f"earliest <= lag(latest) {over_clause} + {BURST_GAP} AS continues"
        )
        .selectExpr(
            PERSON_ID,
            "day",
            f"max(IF(continues, NULL, earliest)) {over_clause} AS first_time",
        )
    )
    return aggregate(
        salted_join(dated_df, daily_df, [PERSON_ID, "day"]),
        [PERSON_ID, "first_time"],
        "max(created_time) AS last_time",
        "count(*) AS n_enquiries",
        "count(DISTINCT loan_id) AS n_loans",
    ).filter("n_enquiries > 1")


def count_recent_reports(decisions_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """For each decision, return the number of people with a valid report at that time and the latest report time."""
    valid_df = salted_join(reports_df, decisions_df, ["loan_id"]).filter(
        f"created_time BETWEEN created_at - {REPORT_VALIDITY} AND created_at"
    )
    matches_df = aggregate(
        valid_df,
        ["loan_id"],
        f"count(DISTINCT {PERSON_ID}) AS n_individuals",
        "max(created_time) AS last_enquiry_time",
    )
    return decisions_df.join(matches_df, "loan_id", "left").fillna({"n_individuals": 0})


def count_per_loan_week(enquiries_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Compute ``WEEKLY_COUNT_COLUMNS`` per week and loan id, aggregating before the join to avoid key skew."""
    counts_df = aggregate(
        enquiries_df.filter("created_time IS NOT NULL"),
        [f"trunc({to_day('created_time')}, 'week') AS week_start", "loan_id"],
        "count(*) AS n_rows",
        *(f"count_if(status = '{status}') AS n_{status}" for status in STATUSES),
    )
    joined_df = counts_df.join(
        loans_df.selectExpr("id AS loan_id", "TRUE AS is_loan"), "loan_id", "left"
    )
    return joined_df.selectExpr("*", "IF(is_loan, 0L, n_rows) AS n_no_loan")


def add_up_weeks(counts: DataFrame) -> DataFrame:
    """Sum ``WEEKLY_COUNT_COLUMNS`` per week."""
    return aggregate(
        counts,
        ["week_start"],
        **{name: f"sum({name})" for name in WEEKLY_COUNT_COLUMNS},
    )
