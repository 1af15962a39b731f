"""Average, trend and volatility of deposits, withdrawals and balances over six calendar months."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.bank.statements import MEASURES, filter_before_decision
from creditloom.functions.dates import month_start
from creditloom.functions.numbers import OnZero, nan_to_null
from creditloom.operators.grouping import aggregate
from creditloom.operators.joins import join_features
from creditloom.operators.lookback import (
    CALENDAR_HALVES,
    WINDOW_MONTHS,
    growth_expr,
    profile_exprs,
    relative_range_expr,
)

# Features used in screening. The underlying half-window averages and min/max values are only explanatory.
KEY_FEATURES = tuple(
    f"{measure}_{kind}_l6m" for measure in MEASURES for kind in ("trend", "vol", "avg")
)


def compute_bank_features(
    cohort: DataFrame, observations_df: DataFrame, on_zero: OnZero = "inf"
) -> DataFrame:
    """Compute the 21 features, plus row and observation counts, for each loan with data in its lookback window."""
    return aggregate(
        filter_before_decision(observations_df, cohort).filter(CALENDAR_HALVES.either),
        ["loan_code"],
        "sum(n_rows) AS n_rows",
        "int(count(*)) AS n_observations",
        **profile_exprs(MEASURES, on_zero),
    )


def with_bank_features(
    cohort: DataFrame, observations_df: DataFrame, on_zero: OnZero = "inf"
) -> DataFrame:
    """Join the 21 features onto the cohort. Loans without statements get nulls."""
    features_df = compute_bank_features(cohort, observations_df, on_zero).drop(
        "n_rows", "n_observations"
    )
    return join_features(cohort, features_df, ["loan_code"])


def compute_rolling_features(
    observations_df: DataFrame, on_zero: OnZero = "inf"
) -> DataFrame:
    """Compute the key features per loan code, as of the month after each month that has a statement.

    Uses sliding window frames over each loan's sorted observations, so a task only holds aggregation state for the
    current month.
    """
    window_spec = "PARTITION BY loan_code ORDER BY month_no"
    max_offset = WINDOW_MONTHS - 1
    half_months = WINDOW_MONTHS // 2
    full_window, older_window, newer_window = (
        f"OVER ({window_spec} RANGE BETWEEN {start} PRECEDING AND {end} PRECEDING)"
        for start, end in (
            (max_offset, 0),
            (max_offset, half_months),
            (half_months - 1, 0),
        )
    )
    window_exprs, feature_exprs = [], []
    for measure in MEASURES:
        window_exprs += [
            f"{nan_to_null(f'avg({measure}) {older_window}')} AS {measure}_f3m",
            f"{nan_to_null(f'avg({measure}) {newer_window}')} AS {measure}_l3m",
            f"{nan_to_null(f'avg({measure}) {full_window}')} AS {measure}_avg_l6m",
            f"max({measure}) {full_window} AS {measure}_max",
            f"min({measure}) {full_window} AS {measure}_min",
        ]
        feature_exprs += [
            f"{growth_expr(f'{measure}_f3m', f'{measure}_l3m', on_zero)} AS {measure}_trend_l6m",
            f"{relative_range_expr(f'{measure}_max', f'{measure}_min', on_zero)} AS {measure}_vol_l6m",
        ]
    windowed_df = observations_df.selectExpr(
        "*", "year(date) * 12 + month(date) AS month_no"
    ).selectExpr(
        "loan_code",
        "date",
        f"NOT (lead(month_no) OVER ({window_spec}) <=> month_no) AS closes_month",
        f"int(count(*) {full_window}) AS n_observations",
        *window_exprs,
    )
    return (
        windowed_df.filter("closes_month")
        .selectExpr(
            "*", f"add_months({month_start('date')}, 1) AS as_of_month", *feature_exprs
        )
        .selectExpr("loan_code", "as_of_month", "n_observations", *KEY_FEATURES)
    )
