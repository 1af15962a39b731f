"""Tests for cohort selection and bank features, using hand-computed cases."""

import math
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.bank.features import (
    KEY_FEATURES,
    compute_rolling_features,
    with_bank_features,
)
from creditloom.bank.statements import monthly_observations, observations
from creditloom.cohort.jobs import development_base
from creditloom.cohort.selection import (
    CohortRule,
    GrainError,
    check_one_row_per_loan,
    select_cohort,
)
from creditloom.operators.lineage import materialise
from tests.support.compare import assert_same_rows, index_by_key
from tests.support.rows import create_input_df, loan

SUFFIXES = ("f3m", "l3m", "trend_l6m", "vol_l6m", "avg_l6m")


def test_cohort_uses_timestamp_cutoff_and_exact_string_matching(spark):
    loans = [
        loan(1, "2019-12-31 00:00", status="SET-DEFAULT"),
        loan(2, "2001-01-01", borrower_id=None),
        loan(3, "2019-12-31 09:00"),
        loan(4, None),
        loan(5, country_code="sg"),
        loan(6, product_id=9),
        loan(7, status="ACTIVE"),
    ]
    loans = create_input_df(spark, "loans", loans)
    assert dict(select_cohort(loans).select("id", "def_ind").collect()) == {1: 1, 2: 0}
    custom_rule = CohortRule(products=(8, 9), start=datetime(2015, 1, 1), cutoff=None)
    assert {row.id for row in select_cohort(loans, custom_rule).collect()} == {1, 3, 6}


def test_published_cohort_is_sorted_across_files(scattered, sample):
    files = sorted(development_base(scattered, sample.folder).inputFiles())
    rows = pa.concat_tables(map(pq.read_table, files)).to_pylist()
    sort_keys = [(row["borrower_id"] or math.inf, row["created_at"]) for row in rows]
    assert len(files) > 1 and sort_keys == sorted(sort_keys, reverse=True)


@pytest.mark.parametrize("numbers", [[1], [1, 2, 2], [1, 2, 3]])
def test_grain_check_rejects_missing_duplicate_and_unexpected_loans(spark, numbers):
    with pytest.raises(GrainError):
        check_one_row_per_loan(
            create_input_df(spark, "loans", map(loan, numbers)),
            create_input_df(spark, "loans", [loan(1), loan(2)]),
        )


def compute_deposit_features(
    spark, deposits, build_observations=observations, rates=None, on_zero="inf"
):
    """Compute deposit features for a loan created on 15 July 2019 from (date, deposit, currency) rows."""
    rows = [
        dict(zip(("loan_code", "date", "deposit", "currency"), ("L1", *deposit)))
        for deposit in deposits
    ]
    observations_df = build_observations(
        create_input_df(spark, "bank_statements", rows), rates or {"USD": 1.35}
    )
    row = with_bank_features(
        select_cohort(create_input_df(spark, "loans", [loan(1)])),
        observations_df,
        on_zero,
    ).first()
    return tuple(row[f"deposit_sgd_{suffix}"] for suffix in SUFFIXES)


def test_window_covers_six_months_before_loan_month(spark):
    in_window = [(date(2019, month, 1), 100 * month) for month in range(1, 7)]
    out_of_window = [
        (day, 9999)
        for day in (date(2018, 12, 31), date(2019, 7, 1), date(2019, 7, 20), None)
    ]
    assert compute_deposit_features(spark, in_window + out_of_window) == (
        200,
        500,
        1.5,
        5 / 6,
        350,
    )


def test_accounts_are_summed_at_given_exchange_rates(spark):
    day = date(2019, 6, 1)
    deposits = [
        (day, 100, "USD"),
        (day, 50, "EUR"),
        (day, 10, None),
        (day, math.nan, "USD"),
    ]
    assert compute_deposit_features(spark, deposits) == (None, None, None, 0, 195)
    assert (
        compute_deposit_features(spark, deposits, rates={"USD": 2, "EUR": 3})[-1] == 360
    )


def test_growth_from_zero_is_infinite_unless_on_zero_is_null(spark):
    deposits = [(date(2019, 1, 1), None), (date(2019, 6, 1), 10)]
    assert compute_deposit_features(spark, deposits) == (0, 10, math.inf, 1, 5)
    assert compute_deposit_features(spark, deposits, on_zero="null") == (
        0,
        10,
        None,
        1,
        5,
    )


def test_dates_in_same_month_are_separate_observations_unless_aggregated_monthly(spark):
    deposits = [
        (date(2019, 6, 1), 100),
        (date(2019, 6, 15), 25),
        (date(2019, 6, 15), 25),
    ]
    assert compute_deposit_features(spark, deposits)[-1] == 75
    assert compute_deposit_features(spark, deposits, monthly_observations)[-1] == 125


@pytest.mark.parametrize("on_zero", ["inf", "null"])
def test_rolling_features_match_features_of_loan_created_next_month(spark, on_zero):
    deposits = {
        date(2018, 1, 31): None,
        date(2018, 4, 1): 10,
        date(2018, 4, 30): -40,
        date(2018, 6, 30): 7,
        date(2018, 7, 1): math.inf,
        date(2018, 12, 31): -math.inf,
        date(2019, 1, 1): math.nan,
        date(2019, 9, 9): 5,
    }
    months = {
        f"{day.year + day.month // 12}-{day.month % 12 + 1:02}-01" for day in deposits
    }
    cohort_df = select_cohort(
        create_input_df(
            spark,
            "loans",
            [loan(loan_id, month) for loan_id, month in enumerate(months)],
        )
    )
    rows = [
        {
            "loan_code": f"L{loan_id}",
            "date": day,
            "deposit": deposit,
            "withdrawal": day.day,
            "balance": loan_id,
        }
        for loan_id in range(len(months))
        for day, deposit in deposits.items()
    ]
    observations_df = observations(
        create_input_df(spark, "bank_statements", rows * 2), {"USD": 1.35}
    )
    rolling_rows = index_by_key(
        compute_rolling_features(observations_df, on_zero), "loan_code", "as_of_month"
    )
    expected_df = with_bank_features(cohort_df, observations_df, on_zero).selectExpr(
        "*", "date(created_at) AS as_of_month"
    )
    assert [rolling_rows[key]["n_observations"] for key in sorted(rolling_rows)] == [
        1,
        3,
        4,
        4,
        2,
        2,
        1,
    ] * len(months)
    for key, expected in index_by_key(expected_df, "loan_code", "as_of_month").items():
        assert_same_rows(
            *(
                [{name: row[name] for name in KEY_FEATURES}]
                for row in (rolling_rows[key], expected)
            )
        )


def test_rolling_features_plan_shuffles_and_sorts_once_without_hash_aggregate_or_explode(
    spark, capsys
):
    statements_df = create_input_df(
        spark,
        "bank_statements",
        [{"loan_code": "L1", "date": date(2019, 1, 1), "deposit": 1}],
    )
    compute_rolling_features(
        materialise(observations(statements_df, {"USD": 1.35}))
    ).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" not in plan and "Generate" not in plan
    assert plan.count("Exchange") == plan.count("Sort ") == 1


@pytest.mark.parametrize("book", ["large", "awkward"])
def test_approx_percentiles_are_within_rank_tolerance(request, book):
    book = request.getfixturevalue(book)
    statements = book.defined("converted_statements").to_pandas().dropna(subset="date")
    statements_by_period = {"ALL": statements} | dict(
        iter(statements.groupby(statements["date"].map(lambda day: str(day.year))))
    )
    estimates = index_by_key(
        book.result("approx_bank_quantiles"), "period", "measure", "percentile"
    )
    assert len(estimates) == len(statements_by_period) * 3 * 7
    for (period, measure, percentile), row in estimates.items():
        amounts = statements_by_period[period][f"{measure}_sgd"].dropna()
        assert row["n_values"] == len(amounts)
        lower_rank = np.mean(amounts < row["estimate"])
        upper_rank = np.mean(amounts <= row["estimate"])
        assert 100 * lower_rank - 0.3 <= percentile <= 100 * upper_rank + 0.3
