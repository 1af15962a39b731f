"""End-to-end job tests on a small loan portfolio, checked against hand-calculated values."""

import math
from datetime import date, datetime

import pytest

from creditloom.financials.ratios import RATIOS
from creditloom.jobs import JOBS
from creditloom.screening.catalogue import Feature
from creditloom.settings import Settings
from tests.support.compare import assert_same_rows, index_by_key
from tests.support.rows import loan, report, write_inputs

EARLY = datetime(2018, 3, 1)
LATE = datetime(2020, 1, 1)
PERIOD = date(2017, 12, 31)
GRADE_SETTINGS = Settings(
    features=(Feature("grade", "brc_credit_payment_grade_score"),)
)

# Three loans from 2018 and three from 2019. Repaid loans score 1, 3 and 5; defaulted loans score 3, 6 and null.
LOANS = [
    loan(1, "2018-07-15", amount=100.0),
    loan(2, "2018-08-15", borrower_id=2, amount=50.0, status="SET-DEFAULT"),
    loan(3, "2018-11-15", borrower_id=3, amount=math.nan, product_id=10),
    loan(4, "2019-07-15", borrower_id=3, amount=30.0),
    loan(5, "2019-07-20", borrower_id=None, amount=20.0, status="SET-DEFAULT"),
    loan(6, "2019-08-15", borrower_id=2, status="SET-DEFAULT"),
]
GRADES = [
    {
        "id": n,
        "loan_code": f"L{n}",
        "brc_credit_payment_grade": grade,
        "entered_at": LATE if n == 5 else EARLY,
    }
    for n, grade in enumerate(["STRONG", "FAIR", "FAIR", "WEAK", "POOR"], start=1)
]
DEPOSITS = [
    (date(2018, 1, 31), 100),
    (date(2018, 5, 1), 200),
    (date(2018, 5, 31), 400),
    (date(2018, 7, 1), 900),
]


def lines(loan_id, line_items, period=PERIOD, entered=EARLY):
    common_fields = {
        "loan_code": f"L{loan_id}",
        "date": period,
        "created_time": entered,
    }
    return [
        common_fields | {"level_2": label, "level_3": label, "value": value}
        for label, value in line_items.items()
    ]


def enquiry(loan_id, created_time, person_id, grade="AA", **report_fields):
    return {
        "loan_id": loan_id,
        "created_time": created_time,
        "blob": report(person_id, cbs_risk_grade=grade, **report_fields),
    }


INPUTS = {
    "loans": LOANS,
    "grades": GRADES,
    "grade_entries": GRADES,
    "bank_statements": [
        {"loan_code": "L1", "dms_id": f"D{day.month}", "date": day, "deposit": amount}
        for day, amount in DEPOSITS
    ],
    "bank_documents": [
        {"id": n, "dms_id": dms_id, "entered_at": entered_at}
        for n, (dms_id, entered_at) in enumerate(
            [("D1", datetime(2018, 7, 15)), ("D1", LATE), ("D5", LATE), ("D5", None)]
        )
    ],
    "balance_sheet": [
        *lines(
            1,
            {
                "current assets": 300,
                "current liabilities": 200,
                "inventory": 60,
                "cash and bank": 50,
            },
        ),
        *lines(
            1,
            {
                "total assets": 1000,
                "total liabilities": 600,
                "trade receivables": 120,
                "total net worth": 390,
            },
        ),
        *lines(1, {"inventory": 40, "trade receivables": 80}, date(2016, 12, 31)),
        *lines(
            2,
            {
                "total assets": 100,
                "total liabilities": 50,
                "current assets": 102,
                "current liabilities": 51,
            },
        ),
        *lines(3, {"total assets": 100, "total liabilities": 20}),
    ],
    "income_statement": [
        *lines(
            1,
            {
                "revenue": 2000,
                "cost of sales": 1500,
                "gross profit": 500,
                "operating profit": 180,
            },
        ),
        *lines(
            1,
            {
                "ebit": 200,
                "ebt": 160,
                "depreciation": 40,
                "net profit": 120,
                "interest expenses": 39,
            },
        ),
        *lines(1, {"revenue": 1600, "net profit": 150}, date(2016, 12, 31)),
    ],
    "bureau_loan_feed": [
        enquiry(
            1,
            datetime(2018, 1, 1),
            "P1",
            accounts=[{"cash_advance": "c"}],
            balances=[("2017-01", "10")],
        ),
        enquiry(
            1,
            datetime(2018, 1, 11),
            "P1",
            "BB",
            balances=[(f"2017-0{n}", f"{n}0") for n in range(2, 9)],
        ),
        enquiry(1, datetime(2018, 1, 11, 9), "P1", "AA"),
        enquiry(
            2,
            datetime(2018, 1, 1),
            "P2",
            accounts=[{"cash_advance": "b"}],
            balances=[("2017-01", "45")],
        ),
        enquiry(2, datetime(2018, 1, 6), "P2"),
        enquiry(2, datetime(2018, 2, 5), "P2", "BB"),
    ],
}
# Data that arrived after all loan decisions: a restatement filed with a later loan, and an extra bureau report.
LATE_ARRIVING_INPUTS = {
    "balance_sheet": INPUTS["balance_sheet"]
    + lines(6, {"total liabilities": 90}, entered=LATE),
    "bureau_loan_feed": [
        *INPUTS["bureau_loan_feed"],
        enquiry(2, LATE, "P3", accounts=[{"cash_advance": "w"}]),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a job by name and returns its sorted rows."""
    input_dir = write_inputs(
        tmp_path_factory.mktemp("worked"), **INPUTS | LATE_ARRIVING_INPUTS
    )
    return lambda name, **options: sorted(
        JOBS[name](spark, input_dir, **options).collect(), key=lambda row: row[:2]
    )


def assert_close(rows, expected):
    assert [tuple(row) for row in rows] == [pytest.approx(row) for row in expected]


def test_all_financial_ratios(result):
    latest = result("financial_ratios")[1]
    assert {name: latest[name] for name in RATIOS} == pytest.approx(
        {
            "current_ratio": 1.5,
            "quick_ratio": 1.2,
            "cash_ratio": 0.25,
            "debt_ratio": 0.6,
            "debt_to_equity_ratio": 1.5,
            "total_net_worth": 400,
            "interest_coverage_ratio_ebitda": 6,
            "interest_coverage_ratio_ebit": 5,
            "interest_coverage_ratio_op": 4.5,
            "net_profit_margin": 0.06,
            "gross_margin": 0.25,
            "ebitda_margin": 0.12,
            "ebit_margin": 0.1,
            "return_on_assets": 0.12,
            "return_on_equity": 0.3,
            "sales_growth": 0.25,
            "profit_growth": -0.2,
            "inventory_turnover": 30,
            "receivables_turnover": 20,
        }
    )


def test_default_rates_by_vintage(result):
    rates = {row[:2]: row[2:] for row in result("cohort_default_rates")}
    assert len(rates) == 14
    assert rates["ALL", "ALL"] == (6, 3, 3, 0.5, 200, 70)
    assert rates["2018", "8"] == rates["2018Q3", "ALL"] == (2, 2, 1, 0.5, 150, 50)
    assert rates["2018Q4", "10"] == (1, 1, 0, 0, 0, 0)
    assert rates["2019Q3", "8"] == (3, 2, 2, 2 / 3, 50, 20)


def test_statement_gaps(result):
    assert result("bank_statement_gaps")[:2] == [
        ("L1", "100010", 2, 3, 1),
        ("L2", "000000", 0, 6, 0),
    ]


def test_rolling_bank_features(result):
    # Columns: observation count, then deposit trend, volatility and average. January is outside the window by August.
    rows = result("bank_rolling_features")
    assert [row.as_of_month for row in rows] == [
        date(2018, month, 1) for month in (2, 6, 8)
    ]
    assert_close(
        [row[2:6] for row in rows],
        [(1, None, 0, 100), (3, 2, 0.75, 700 / 3), (3, None, 7 / 9, 500)],
    )


def test_restatements(result):
    line_key = ("balance", 2, PERIOD, "total liabilities")
    assert result("statement_restatements") == [
        (*line_key, 2, 2, "L2", 50, "L6", 90, 0.8)
    ]


def test_consistency_checks_allow_for_rounding(result):
    assert result("statement_consistency_checks") == [
        (1, PERIOD, "net_worth", 390, 400, -10, 1),
        (2, PERIOD, "current_assets", 102, 100, 2, 2),
    ]


def test_grade_migration(result):
    assert_close(
        result("bureau_grade_migration"),
        [("AA", "AA", 1, 1, 5, 1 / 3), ("AA", "BB", 2, 2, 20, 2 / 3)],
    )


def test_population_stability_index(result):
    # Loan counts per bin are 1, 2, 0 and 0 in the baseline period and 0, 0, 2 and 1 in the recent period.
    assert result("feature_stability", settings=GRADE_SETTINGS)[0][1:] == pytest.approx(
        (3, 3, math.log(9 * 625) / 3)
    )


def test_weight_of_evidence_bins(result):
    woe = math.log(3)
    information_value = 4 * math.log(3) / 3
    bins = [
        (0, None, None, 1, 0, -woe),
        (1, 1, 1, 0, 1, woe),
        (3, 3, 3, 1, 1, 0),
        (7, 5, 5, 0, 1, woe),
    ]
    bins.append((9, 6, 6, 1, 0, -woe))
    assert_close(
        [row[1:] for row in result("feature_evidence_bins", settings=GRADE_SETTINGS)],
        [(*row, information_value) for row in bins],
    )


def test_best_cutoff(result):
    assert result("feature_best_cutoffs", settings=GRADE_SETTINGS)[0][1:] == (
        6,
        0.5,
        1,
        0,
    )


def test_cumulative_accuracy_profile(result):
    shares = {
        row.loan_percent: row.default_share
        for row in result("cumulative_accuracy_profiles", settings=GRADE_SETTINGS)
    }
    assert [shares[percent] for percent in (10, 20, 40, 60, 80, 100)] == pytest.approx(
        [0.25, 0.5, 0.5, 0.75, 1, 1]
    )


def test_accuracy_ratio_standard_error(result):
    # The DeLong placement values are 1/2 and 1 for defaulted loans, and 1, 3/4 and 1/2 for repaid loans.
    standard_error = 2 * math.sqrt(0.125 / 2 + 0.0625 / 3)
    actual = result("accuracy_ratio_standard_errors", settings=GRADE_SETTINGS)[0][1:]
    assert actual == pytest.approx(
        (0.5, standard_error, 0.5 - 1.96 * standard_error, 1)
    )


def test_late_restatement_inflates_accuracy_of_debt_ratio(result):
    audit = result(
        "lookahead_leak_audit",
        settings=Settings(features=(Feature("financial", "debt_ratio"),)),
    )
    assert_close(audit, [("debt_ratio", 0, 0, 2, 3, 1, 1 / 3)])


def test_audit_detects_late_arriving_statements_grades_and_reports(result):
    audit = {row.feature: row[1:] for row in result("late_evidence_audit")}
    assert audit["deposit_sgd_avg_l6m"] == (0, 0, 1, 0, None, None)
    assert audit["deposit_sgd_trend_l6m"] == (1, 0, 0, 0, None, None)
    assert audit["brc_credit_payment_grade_score"] == (1, 0, 0, 4, 0.5, 0)
    assert audit["worst_dq_status_l6m"] == (0, 0, 1, 1, 1, -1)


def test_point_in_time_screening_matches_screening_without_late_arriving_data(
    spark, result, tmp_path
):
    baseline_df = JOBS["screening_report"](spark, write_inputs(tmp_path, **INPUTS))
    assert (
        index_by_key(baseline_df, "feature")["unsecured_bal_int_bearing_avg_l6m"][
            "accuracy_ratio"
        ]
        == 1
    )
    assert_same_rows(
        [row.asDict() for row in result("screening_report_known_at_decision")],
        baseline_df,
    )
