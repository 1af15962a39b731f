"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from creditloom.bank.jobs import build_bank_features
from creditloom.bureau.entries import LOAN_FEED, rank_balances_by_month
from creditloom.bureau.jobs import bureau_individual_features
from creditloom.bureau.reports import parse_reports
from creditloom.financials.jobs import (
    build_financial_features,
    read_figures,
    read_filing_loans,
    read_lines,
    read_periods,
    materialise_cohort_versions,
)
from creditloom.financials.lines import select_borrower_figures
from creditloom.financials.panels import pivot_to_periods
from creditloom.plans.run import Run
from creditloom.screening.accuracy import screen
from creditloom.screening.catalogue import FEATURES, WORKBOOK_FEATURES
from creditloom.screening.matrix import FAMILIES_FROM_STORED, build_matrix
from creditloom.workbooks.accounts import extract_account_months
from creditloom.workbooks.jobs import read_workbooks


@pytest.fixture
def run(scattered, sample):
    return Run(scattered, sample.folder)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text):
    """Return the operator names in a formatted plan, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_cohort_filter_is_pushed_down_to_scan(run, plan):
    pushed_filters = re.search("PushedFilters: .*", plan(run.cohort))[0]
    assert all(
        f"({column}," in pushed_filters
        for column in ("country_code", "product_id", "status", "created_at")
    )


def test_bank_statements_are_pruned_and_aggregated_before_shuffle(run, plan):
    plan_text = plan(build_bank_features(run, run.cohort))
    statement_operators = operators(
        plan_text[plan_text.index("bank_statements.parquet") :]
    )
    assert statement_operators.index("HashAggregate") < statement_operators.index(
        "Exchange"
    )
    assert "dms_id" not in plan_text
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,.*LessThan\(date,2019-12-01\)",
        plan_text,
    )


def test_main_tables_have_bounded_shuffle_counts(run, plan):
    def count_shuffles(df):
        return operators(plan(df)).count("Exchange")

    assert count_shuffles(read_periods(run)) == count_shuffles(read_figures(run)) + 1
    assert count_shuffles(build_financial_features(run, run.cohort)) <= 12
    assert count_shuffles(build_matrix(run, run.cohort, FEATURES)) <= 22
    assert (
        count_shuffles(
            rank_balances_by_month(parse_reports(run.read(LOAN_FEED.table)), LOAN_FEED)[
                0
            ]
        )
        == 1
    )


def test_bureau_reports_are_parsed_once_and_limited_before_shuffle(run, plan):
    plan_text = plan(bureau_individual_features(run.spark, run.inputs))
    assert (
        len(re.findall(r'concat\(\{"reports":\[, blob', plan_text))
        == operators(plan_text).count("Scan")
        == 1
    )
    assert "row_number(), 6, Partial" in plan_text


def test_statement_lines_are_salted_and_deduplicated_before_shuffle(run, plan):
    plan_text = plan(read_figures(run))
    assert re.search(r"hashpartitioning\(loan_code#\d+, _salt", plan_text)
    assert "row_number(), 1, Partial" in plan_text


def test_materialised_versions_pivot_to_periods_in_one_shuffle(run, plan, monkeypatch):
    stored_versions = materialise_cohort_versions(run, run.cohort)

    def explain_periods(skew_threshold):
        monkeypatch.setattr(
            "creditloom.financials.lines.CROWDED_VERSIONS", skew_threshold
        )
        return plan(
            pivot_to_periods(
                select_borrower_figures(
                    read_lines(run),
                    read_filing_loans(run),
                    run.settings.label_rules,
                    stored_versions,
                )
            )
        )

    operator_names = operators(explain_periods(skew_threshold=10**6))
    assert operator_names.count("Scan") == operator_names.count("Exchange") == 1
    assert "row_number(), 1, Partial" in explain_periods(skew_threshold=100)


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_feature_matrix_scans_expensive_sources_once(request, sample, plan, session):
    run = Run(request.getfixturevalue(session), sample.folder)
    plan_text = plan(build_matrix(run, run.cohort, FEATURES + WORKBOOK_FEATURES))
    for table in ("bank_statements", "bureau_loan_feed", "bank_workbooks"):
        assert plan_text.count(f"/{table}.parquet]") == 1
    assert len(re.findall("ReadSchema: .*level_3", plan_text)) == 1


def test_feature_matrix_from_materialised_lines_avoids_shuffle_by_metric(run, plan):
    plan_text = plan(
        build_matrix(run, run.cohort, FEATURES, families=FAMILIES_FROM_STORED)
    )
    assert "level_3" not in plan_text
    assert not re.search(r"hashpartitioning\([^)]*financial_metric", plan_text)


def test_workbook_cells_are_never_shuffled(run, plan):
    operator_names = operators(plan(extract_account_months(read_workbooks(run))))
    assert "Exchange" not in operator_names[operator_names.index("MapInArrow") :]


def test_screening_avoids_python_udfs_and_single_partition_per_feature(run, plan):
    plan_text = plan(screen(build_matrix(run, run.cohort, FEATURES), FEATURES))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text
    )
    risk_window_partitions = re.findall(
        r"windowspecdefinition\(([^)]*), risk#", plan_text
    )
    assert risk_window_partitions and all(
        "_slice" in partition for partition in risk_window_partitions
    )
