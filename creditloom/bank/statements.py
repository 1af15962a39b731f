"""Convert bank statements to SGD, aggregate them across a loan's accounts, and align them to its decision date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.dates import (
    month_start,
    calendar_months_between,
    not_after,
    to_day,
)
from creditloom.functions.literals import case_when, literal
from creditloom.functions.numbers import exchange_rate, nan_to_null, to_sgd
from creditloom.operators.grouping import aggregate, sum_by_key
from creditloom.operators.joins import join_features, prefilter_by_keys, salted_join
from creditloom.operators.lookback import CALENDAR_HALVES, WINDOW_MONTHS

AMOUNTS = ("deposit", "withdrawal", "balance")
MEASURES = tuple(f"{amount}_sgd" for amount in AMOUNTS)

OUTLIER_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def _replace_nan_with_null(statements: DataFrame) -> DataFrame:
    return statements.withColumns(
        {amount: expr(nan_to_null(amount)) for amount in AMOUNTS}
    )


def enrich_statements(
    statements: DataFrame,
    loans_df: DataFrame,
    members_df: DataFrame,
    rates: Mapping[str, float],
) -> DataFrame:
    """Add loan, company and SGD amount columns, dropping statements dated after the loan's decision date."""
    decisions_df = loans_df.selectExpr(
        "loan_code", "id", "borrower_id", f"{to_day('created_at')} AS created_at_date"
    )
    loan_details_df = salted_join(
        decisions_df,
        members_df.withColumnRenamed("id", "borrower_id"),
        ["borrower_id"],
        "left",
    )
    return (
        salted_join(
            _replace_nan_with_null(statements), loan_details_df, ["loan_code"], "left"
        )
        .filter(not_after("date", "created_at_date"))
        .selectExpr(
            "company_name",
            "id",
            "borrower_id",
            "dms_id",
            "loan_code",
            "bank",
            "created_at_date",
            "date AS bank_statement_date",
            *AMOUNTS,
            "currency",
            "source",
            f"{exchange_rate('currency', rates)} AS rate",
            *(
                f"{to_sgd(amount, 'currency', rates)} AS {amount}_sgd"
                for amount in AMOUNTS
            ),
        )
    )


def observations(statements: DataFrame, rates: Mapping[str, float]) -> DataFrame:
    """Aggregate to one row per loan code and statement date, with ``n_rows`` and SGD totals across accounts.

    Aggregating before any join limits each loan to one row per day, regardless of how many accounts it has.
    """
    sgd_exprs = {
        f"{amount}_sgd": to_sgd(amount, "currency", rates) for amount in AMOUNTS
    }
    return sum_by_key(
        statements, ["loan_code", "date"], sgd_exprs, "count(*) AS n_rows"
    )


def prefilter_to_lookback_range(
    statements: DataFrame, loans_df: DataFrame
) -> DataFrame:
    """Coarsely filter ``statements`` to the loan codes and overall lookback range of ``loans_df``.

    The date predicate is pushed down to the scan.
    """
    start_expr = f"add_months({month_start('min(created_at)')}, -{WINDOW_MONTHS})"
    start, end = loans_df.selectExpr(start_expr, month_start("max(created_at)")).first()
    return prefilter_by_keys(
        statements.filter(f"date >= {literal(start)} AND date < {literal(end)}"),
        loans_df.select("loan_code"),
    )


def filter_entered_by_decision(
    statements: DataFrame, documents_df: DataFrame, loans_df: DataFrame
) -> DataFrame:
    """Keep statements for ``loans_df`` whose source document was first entered at or before the decision time."""
    first_entered_df = aggregate(documents_df, ["dms_id"], entered_at="min(entered_at)")
    timestamped_df = salted_join(statements, first_entered_df, ["dms_id"])
    joined_df = salted_join(
        timestamped_df,
        loans_df.select("loan_code", "created_at"),
        ["loan_code"],
        census=statements,
    )
    return joined_df.filter("entered_at <= created_at").select(*statements.columns)


def monthly_observations(
    statements: DataFrame, rates: Mapping[str, float]
) -> DataFrame:
    """Like ``observations``, but deduplicate resent rows and aggregate by calendar month."""
    deduplicated_df = _replace_nan_with_null(statements).distinct()
    return observations(
        deduplicated_df.withColumn("date", expr(month_start("date"))), rates
    )


def filter_before_decision(
    observations_df: DataFrame, loans_df: DataFrame
) -> DataFrame:
    """Keep observations on or before the loan's decision date and add ``month_offset``, the calendar months to it."""
    return (
        observations_df.join(loans_df.select("loan_code", "created_at"), "loan_code")
        .filter(f"date <= {to_day('created_at')}")
        .selectExpr(
            *observations_df.columns,
            f"{calendar_months_between('date', 'created_at')} AS month_offset",
        )
    )


def with_lookback_window(observations_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Return the observations up to each decision date, labelled with their lookback period."""
    period_expr = case_when(
        [
            ("month_offset = 0", "'current'"),
            (CALENDAR_HALVES.newer, "'l3m'"),
            (CALENDAR_HALVES.older, "'f3m'"),
        ],
        "'older'",
    )
    return filter_before_decision(observations_df, loans_df).selectExpr(
        "loan_code",
        "date",
        "month_offset",
        f"{period_expr} AS lookback",
        "n_rows",
        *MEASURES,
    )


def compute_statement_coverage(
    cohort: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Report per cohort loan which lookback months have statements (oldest first) and how many have multiple dates."""
    offsets = range(WINDOW_MONTHS, 0, -1)
    dates_per_month = ", ".join(
        f"count_if(month_offset = {offset})" for offset in offsets
    )
    counts_df = aggregate(
        filter_before_decision(observations_df, cohort),
        ["loan_code"],
        f"array({dates_per_month}) AS n_dates",
    )
    return (
        join_features(cohort.select("loan_code"), counts_df, ["loan_code"])
        .selectExpr(
            "loan_code",
            f"coalesce(n_dates, array_repeat(0L, {WINDOW_MONTHS})) AS n_dates",
        )
        .selectExpr(
            "*",
            "array_join(transform(n_dates, n -> IF(n > 0, '1', '0')), '') AS month_pattern",
        )
        .selectExpr(
            "loan_code",
            "month_pattern",
            "size(filter(n_dates, n -> n > 0)) AS n_months",
            "length(array_max(split(month_pattern, '1'))) AS longest_gap",
            "size(filter(n_dates, n -> n > 1)) AS n_split_months",
        )
    )


def compute_amount_percentiles(
    statements: DataFrame, rates: Mapping[str, float]
) -> DataFrame:
    """Estimate percentiles of each SGD amount per year and overall (period "ALL"), using mergeable sketches."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in OUTLIER_PERCENTILES)
    summary_exprs = [
        f"""named_struct('measure', '{amount}', 'n_values', count({amount}),
            'estimates', percentile_approx({amount}, array({fractions}), {PERCENTILE_ACCURACY}))"""
        for amount in AMOUNTS
    ]
    converted_df = statements.filter("date IS NOT NULL").selectExpr(
        "explode(array(string(year(date)), 'ALL')) AS period",
        *(f"{to_sgd(amount, 'currency', rates)} AS {amount}" for amount in AMOUNTS),
    )
    return (
        aggregate(
            converted_df, ["period"], f"array({', '.join(summary_exprs)}) AS summaries"
        )
        .selectExpr("period", "inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .selectExpr(
            "period",
            "measure",
            f"array{OUTLIER_PERCENTILES}[position] AS percentile",
            "n_values",
            "estimate",
        )
    )
