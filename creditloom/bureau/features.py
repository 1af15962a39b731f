"""Unsecured debt and repayment conduct features per person, aggregated to the worst value per loan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, expr

from creditloom.bureau.entries import (
    LOAN_FEED,
    OPEN_ACCOUNTS,
    Feed,
    parse_balance_entry,
)
from creditloom.bureau.reports import BALANCE, parse_reports
from creditloom.functions.dates import to_day
from creditloom.functions.numbers import OnZero
from creditloom.functions.text import contains_flag, month_flag
from creditloom.operators.grouping import aggregate, first_per_group, top_n_per_group
from creditloom.operators.joins import asof_join, join_features, salted_join
from creditloom.operators.lookback import (
    NEWEST_FIRST,
    OLDEST_FIRST,
    WINDOW_MONTHS,
    average_exprs,
    trend_exprs,
)
from creditloom.operators.projection import compute_once

# Severity of each bureau delinquency code. Histories with none of these codes have level 1.
DELINQUENCY_LEVELS = {"d": 4, "r": 4, "s": 4, "w": 4, "c": 3, "b": 2}

# Adverse conduct flags for an open account. Histories are ordered newest first, so month 6 is the first character.
PARTIAL_PAYMENTS = {
    f"month{WINDOW_MONTHS - offset}_pp": month_flag(
        "account.full_payment_l6m", offset + 1, "n"
    )
    for offset in range(WINDOW_MONTHS)
}
CONDUCT_FLAGS = {
    **PARTIAL_PAYMENTS,
    "cash_advance": contains_flag("account.cash_advance_bt_l6m", "y"),
    **{
        f"delinquent_{code}": contains_flag("account.payment_behaviour_l6m", code)
        for code in DELINQUENCY_LEVELS
    },
}


def _any_conduct_flag(sign: str) -> str:
    """Build an aggregate expression that is 1 if any row's ``conduct`` bitmask has the flag named ``sign`` set."""
    return f"int(bit_get(bit_or(conduct), {list(CONDUCT_FLAGS).index(sign)}))"


_DELINQUENCY_LEVEL_EXPRS = ", ".join(
    f"{level - 1} * {_any_conduct_flag(f'delinquent_{code}')}"
    for code, level in DELINQUENCY_LEVELS.items()
)

# Each month is counted once, even if it is flagged in multiple accounts or reports.
CONDUCT_FEATURES = {
    **{month: _any_conduct_flag(month) for month in PARTIAL_PAYMENTS},
    "partial_payment_count_l6m": " + ".join(map(_any_conduct_flag, PARTIAL_PAYMENTS)),
    "cash_adv_ind_l6m": _any_conduct_flag("cash_advance"),
    "worst_dq_status_l6m": f"1 + greatest({_DELINQUENCY_LEVEL_EXPRS})",
}

KEY_CONDUCT_FEATURES = (
    "partial_payment_count_l6m",
    "cash_adv_ind_l6m",
    "worst_dq_status_l6m",
)
KEY_FEATURES = (f"{BALANCE}_avg_l6m", f"{BALANCE}_trend_l6m", *KEY_CONDUCT_FEATURES)
FEATURES = (*average_exprs(BALANCE), *trend_exprs(BALANCE), *CONDUCT_FEATURES)


def summarise_reports(reports_df: DataFrame) -> DataFrame:
    """Reduce parsed reports to the data needed for features and rejects.

    Replaces ``accounts`` with ``conduct``, a bitmask of the ``CONDUCT_FLAGS`` set on any open account (null if
    there are no open accounts). The raw ``blob`` is kept only for unusable reports.
    """
    bitmask_expr = " | ".join(
        f"shiftleft({flag}, {bit})" for bit, flag in enumerate(CONDUCT_FLAGS.values())
    )
    conduct_expr = f"aggregate({OPEN_ACCOUNTS}, int(NULL), (seen, account) -> coalesce(seen, 0) | {bitmask_expr})"
    summaries_df = compute_once(reports_df, conduct=conduct_expr).drop("accounts")
    return summaries_df.withColumn("blob", expr("IF(status = 'ok', NULL, blob)"))


def compute_person_features(
    summaries_df: DataFrame,
    feed: Feed,
    on_zero: OnZero = "inf",
    newest: bool = False,
    keep_blank: bool = False,
) -> DataFrame:
    """Compute the 13 features for each subject with a balance or an open account, across all its enquiries.

    By default the window is the subject's six oldest balances, matching the lender's existing feature definitions.
    If ``newest`` is set, the six most recent balances with a non-null month are used instead. If ``keep_blank`` is
    set, subjects with no balances and no open accounts are also included.
    """
    # Explode each report into one conduct row (entry_no 0) and one row per balance, so both aggregate in one pass.
    entries_df = parse_balance_entry(
        summaries_df.filter(feed.has_subject).selectExpr(
            *feed.subject,
            *feed.newer_first,
            "conduct",
            "posexplode(concat(array(NULL), balances)) AS (entry_no, entry)",
        )
    )
    entry_filter = feed.keeps_entry
    sort_order = feed.oldest_month_first()
    window_halves = OLDEST_FIRST
    if newest:
        entry_filter += " AND year_month IS NOT NULL"
        sort_order = [desc("year_month"), desc_nulls_last(BALANCE)]
        window_halves = NEWEST_FIRST
    valid_df = entries_df.filter(
        f"IF(entry_no = 0, conduct IS NOT NULL OR {keep_blank}, {entry_filter})"
    ).selectExpr(
        *feed.subject,
        *feed.newer_first,
        "IF(entry_no = 0, conduct, NULL) AS conduct",
        "year_month",
        BALANCE,
    )
    # For conduct rows, the top-N limit only drops duplicate bitmasks, which do not affect the result.
    top_n_df = top_n_per_group(
        valid_df,
        [*feed.subject, "conduct"],
        sort_order,
        WINDOW_MONTHS,
        "month_position",
    )
    return aggregate(
        top_n_df,
        feed.subject,
        **average_exprs(BALANCE),
        **trend_exprs(BALANCE, window_halves, on_zero),
        **CONDUCT_FEATURES,
    )


def aggregate_worst_features(
    person_features_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_individuals`` and the maximum of each feature per key. The maxima may come from different people."""
    return aggregate(
        person_features_df,
        keys,
        "count(*) AS n_individuals",
        *(f"max({name}) AS {name}" for name in FEATURES),
    )


def with_bureau_features(cohort: DataFrame, person_features_df: DataFrame) -> DataFrame:
    """Join the worst feature values among each loan's people onto the cohort, renaming ``id`` to ``loan_id``."""
    loans_df = cohort.withColumnRenamed("id", "loan_id")
    return join_features(
        loans_df, aggregate_worst_features(person_features_df, ["loan_id"]), ["loan_id"]
    ).fillna({"n_individuals": 0})


def filter_received_by_decision(
    cohort: DataFrame, loan_feed_df: DataFrame
) -> DataFrame:
    """Keep reports for cohort loans that were received at or before the decision time."""
    decisions_df = cohort.selectExpr("id AS loan_id", "created_at")
    return (
        salted_join(loan_feed_df, decisions_df, ["loan_id"])
        .filter("created_time <= created_at")
        .drop("created_at")
    )


def get_latest_report_summaries(
    cohort: DataFrame, loan_feed_df: DataFrame
) -> DataFrame:
    """Return the summary of the latest valid report as of the decision time for each person on a cohort loan."""
    valid_df = (
        parse_reports(filter_received_by_decision(cohort, loan_feed_df))
        .filter("status = 'ok'")
        .selectExpr("*", "blob AS tiebreak")
    )
    return first_per_group(
        summarise_reports(valid_df),
        LOAN_FEED.subject,
        [desc("created_time"), desc("tiebreak")],
    )


def with_latest_request_features(
    cohort: DataFrame, person_features_df: DataFrame
) -> DataFrame:
    """As-of join the cohort to the worst feature values from each borrower's latest request up to the decision date."""
    requests_df = aggregate_worst_features(
        person_features_df, ["borrower_id", "cbs_request_date"]
    )
    decision_date = to_day("created_at")
    joined_df = asof_join(
        cohort, requests_df, "borrower_id", decision_date, "cbs_request_date"
    )
    return joined_df.selectExpr(
        "*", f"datediff({decision_date}, cbs_request_date) AS age_days"
    ).fillna({"n_individuals": 0})
