"""Tests for statement line items, ratios, point-in-time features, incremental refresh and label suggestions."""

from datetime import date, datetime

import pytest

from creditloom.financials import jobs
from creditloom.financials.labels import LABEL_RULES, build_label_mapping
from creditloom.financials.lines import (
    select_borrower_figures,
    select_filing_loans,
    union_statements,
)
from creditloom.financials.panels import (
    BALANCE_SHEET,
    INCOME_STATEMENT,
    pivot_to_periods,
)
from creditloom.financials.ratios import with_financial_features, with_ratios
from creditloom.financials.refresh import FeatureStore
from creditloom.financials.suggestions import suggest_metrics
from creditloom.plans.run import Run
from creditloom.sources.published import PublishedTable
from tests.support.compare import assert_same_rows, index_by_key, to_records
from tests.support.rows import create_input_df, loan, write_inputs
from tests.support.scans import measure_scan_fraction, record_table_reads


def make_line_item(loan_id, label, value, year=2017, entered="2018-01-01"):
    entered = entered and datetime.fromisoformat(entered)
    period_end = date(year, 12, 31)
    return {
        "loan_code": f"L{loan_id}",
        "date": period_end,
        "level_2": label,
        "value": value,
        "created_time": entered,
    }


def create_stacked_income_df(spark, *lines):
    return union_statements(
        {"income": create_input_df(spark, "income_statement", lines)}
    )


@pytest.fixture
def filers(spark):
    """Return three filing loans: two for one borrower, a year apart, and one for another borrower."""
    loans = [
        loan(1, "2018-06-01"),
        loan(2, "2019-06-01"),
        loan(3, "2019-06-01", borrower_id=2),
    ]
    return select_filing_loans(create_input_df(spark, "loans", loans), "SG")


@pytest.mark.parametrize(
    "loser, winner",
    [
        (
            make_line_item(1, "ebit", 1),
            make_line_item(1, "ebit", 0, entered="2018-02-01"),
        ),
        (
            make_line_item(1, "ebit", 1, entered="2030-01-01"),
            make_line_item(1, "ebit", 0, entered=None),
        ),
        (
            make_line_item(1, "ebit", 1),
            make_line_item(1, "ebit", None, entered="2018-02-01"),
        ),
        (make_line_item(1, "ebit", None), make_line_item(1, "ebit", -1)),
        (make_line_item(1, "adjusted ebit", 1), make_line_item(1, "ebit", 0)),
        (make_line_item(1, "ebitda (group)", 1), make_line_item(1, "ebitda", 0)),
        (
            make_line_item(1, "ebit", 1, entered="2030-01-01"),
            make_line_item(2, "ebitda", 0),
        ),
    ],
)
def test_deduplication_keeps_highest_precedence_version(spark, filers, loser, winner):
    figures_df = select_borrower_figures(
        create_stacked_income_df(spark, loser, winner), filers, LABEL_RULES
    )
    assert [row.value for row in figures_df.collect()] == [winner["value"]]


def test_growth_uses_signed_previous_period_value_regardless_of_gap(spark, filers):
    lines = [
        make_line_item(1, "revenue", 100, 2014),
        make_line_item(1, "net profit", -10, 2014),
    ]
    lines += [make_line_item(1, "revenue", 150), make_line_item(1, "net profit", 10)]
    ratios_df = with_ratios(
        pivot_to_periods(
            select_borrower_figures(
                create_stacked_income_df(spark, *lines), filers, LABEL_RULES
            )
        )
    )
    actual_df = ratios_df.select(
        INCOME_STATEMENT.recency, "sales_growth", "profit_growth", BALANCE_SHEET.recency
    )
    assert sorted(actual_df.collect()) == [(0, 0.5, -2, None), (1, None, None, None)]


def test_loans_with_only_future_periods_are_kept_unless_drop_is_requested(
    spark, filers
):
    periods_df = pivot_to_periods(
        select_borrower_figures(
            create_stacked_income_df(spark, make_line_item(2, "revenue", 5, 2018)),
            filers,
            LABEL_RULES,
        )
    )
    for drop_future_only, expected in (
        (False, {"L1": None, "L2": 5, "L3": None}),
        (True, {"L2": 5, "L3": None}),
    ):
        features_df = with_financial_features(filers, periods_df, drop_future_only)
        assert dict(features_df.select("loan_code", "revenue").collect()) == expected


def test_materialised_versions_keep_edge_case_rows_and_lines_entered_at_last_decision_time(
    spark, tmp_path
):
    latest_loan = loan(2, "2018-12-31")
    loans = [
        loan(1, "2018-06-01"),
        latest_loan,
        latest_loan,
        loan(3, None),
        loan(4, borrower_id=None),
    ]
    loans += [loan(5, borrower_id=2, status="REJECTED")]
    lines = [
        make_line_item(1, "revenue", 1, year=217),
        make_line_item(1, None, 2),
        make_line_item(3, "revenue", 3, entered=None),
    ]
    lines += [
        make_line_item(2, "revenue", 4, 2018, "2018-12-31"),
        make_line_item(2, "revenue", 5, 2018, "2018-12-31 00:00:01"),
    ] * 2
    lines += [
        make_line_item(4, "revenue", 6),
        make_line_item(5, "revenue", 7),
        make_line_item(1, "revenue", 8) | {"loan_code": None},
    ]
    run = Run(spark, write_inputs(tmp_path, loans=loans, income_statement=lines))
    versions_df = jobs.materialise_cohort_versions(run, run.cohort)

    def collect_revenues(build_features):
        return sorted(
            build_features(run, run.cohort, versions_df)
            .select("loan_code", "revenue", "revenue_previous")
            .collect()
        )

    assert {row.borrower_id for row in versions_df.collect()} == {1}
    assert collect_revenues(jobs.build_financial_features) == [
        ("L1", 3, 1),
        *[("L2", 5, 3)] * 2,
        ("L4", None, None),
    ]
    assert collect_revenues(jobs.build_known_financial_features) == [
        ("L1", 1, None),
        *[("L2", 4, 1)] * 2,
        ("L4", None, None),
    ]


def create_feature_store(spark, folder, cohort, filing_loans_df):
    tables = (
        PublishedTable(spark, str(folder / name), "loan_code")
        for name in ("features", "lines")
    )
    return FeatureStore(*tables, cohort, filing_loans_df, LABEL_RULES)


def test_incremental_refresh_is_order_independent_and_idempotent(
    spark, awkward, tmp_path
):
    run = Run(spark, awkward.folder)
    store = create_feature_store(
        spark, tmp_path, run.cohort, jobs.read_filing_loans(run)
    )
    batches = [
        jobs.read_lines(run).filter(f"pmod(hash(created_time), 3) = {batch_id}")
        for batch_id in range(3)
    ]
    store.build(batches[1])
    for batch_id in (2, 0, 2):
        store.refresh(batches[batch_id])
    assert_same_rows(
        store.features.read().drop("date_before"), awkward.defined("financial_features")
    )


def test_refresh_rewrites_only_affected_borrower(spark, filers, tmp_path):
    store = create_feature_store(spark, tmp_path, filers, filers)
    store.build(
        create_stacked_income_df(
            spark, make_line_item(1, "revenue", 1), make_line_item(3, "revenue", 3)
        )
    )
    store.refresh(
        create_stacked_income_df(
            spark, make_line_item(2, "revenue", 2), make_line_item(3, "staff costs", 9)
        )
    )
    rewritten_df = spark.read.parquet(
        f"{store.features.path}/{store.features.version().folders[-1]}"
    )
    assert {row.loan_code for row in rewritten_df.collect()} == {"L1", "L2"}
    assert dict(store.features.read().select("loan_code", "revenue").collect()) == {
        "L1": 2,
        "L2": 2,
        "L3": 3,
    }


def test_refresh_job_is_idempotent_and_ingests_late_arriving_lines_and_loans(
    spark, tmp_path
):
    loans = [loan(1)]
    lines = [
        make_line_item(1, "revenue", 100),
        make_line_item(1, "revenue", 150, 2018, "2019-02-01"),
    ] * 2

    def run_refresh(input_folder):
        run = Run(
            spark,
            write_inputs(tmp_path / input_folder, loans=loans, income_statement=lines),
            tmp_path / "out",
        )
        features_df = jobs.financial_features_refresh(spark, run.inputs, run.output)
        rows = features_df.select(
            "loan_code", "date_before", "date", "sales_growth"
        ).collect()
        return sorted(rows), run.table("refreshed_statement_lines").read().count()

    expected_prefix = ("L1", date(2017, 12, 31), date(2018, 12, 31))
    assert (
        run_refresh("first") == run_refresh("again") == ([(*expected_prefix, 0.5)], 2)
    )
    lines.append(make_line_item(1, "revenue", 50, entered="2018-06-01"))
    loans.append(loan(2, borrower_id=None))
    assert run_refresh("late") == ([(*expected_prefix, 2), ("L2", None, None, None)], 3)


def test_refresh_prunes_line_scan_using_affected_borrower(spark, tmp_path, monkeypatch):
    created_at_expr = "TIMESTAMP_NTZ '2019-06-01' AS created_at"
    filing_loans_df = spark.range(40_000).selectExpr(
        "concat('L', id) AS loan_code", "id AS borrower_id", created_at_expr
    )
    store = create_feature_store(
        spark, tmp_path, filing_loans_df.filter("borrower_id < 9"), filing_loans_df
    )
    store.build(
        filing_loans_df.select("loan_code").crossJoin(
            create_stacked_income_df(spark, make_line_item(0, "revenue", 1)).drop(
                "loan_code"
            )
        )
    )
    reads = record_table_reads(monkeypatch, store.lines.path)
    store.refresh(
        create_stacked_income_df(spark, make_line_item(7, "revenue", 2, 2018))
    )
    assert measure_scan_fraction(*reads[-1]) < 0.1
    assert store.features.read().filter("sales_growth = 1").count() == 1


def test_suggestions_ignore_case_and_are_null_for_dissimilar_labels(spark):
    labels = [
        "revenue",
        "gross profit",
        "net profit",
        " REVENUE ",
        "Revenue",
        "gros profit",
        "staff welfare",
        "",
    ]
    mapping_df = build_label_mapping(
        create_stacked_income_df(
            spark, *(make_line_item(1, label, 1) for label in labels)
        ),
        LABEL_RULES,
    )
    suggestions = index_by_key(suggest_metrics(mapping_df, LABEL_RULES), "label")
    expected = dict(zip(labels[3:], ["revenue", "revenue", "gross_profit", None, None]))
    assert {
        label: row["suggested_metric"] for label, row in suggestions.items()
    } == expected
    assert (
        suggestions[" REVENUE "]["confidence"]
        == suggestions["Revenue"]["confidence"]
        == 1
        > suggestions["gros profit"]["confidence"]
    )
    assert suggestions["staff welfare"]["confidence"] is None


def within_one_edit(left, right):
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        left[prefix_len + left_skip :] == right[prefix_len + right_skip :]
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def test_suggests_correct_metric_for_misspelled_labels(large):
    mapping = to_records(large.defined("label_mappings"))
    mapped_rows = [row for row in mapping if row["outcome"] == "mapped"]
    suggestions = to_records(large.result("statement_label_suggestions"))
    assert len(suggestions) == len(mapping) - len(mapped_rows) - len(
        LABEL_RULES["balance"].excluded
    )

    hits = []
    for row in suggestions:
        label = row["label"].strip().lower()
        candidate_metrics = {
            mapped_row["financial_metric"]
            for mapped_row in mapped_rows
            if mapped_row["statement"] == row["statement"]
            and abs(len(mapped_row["label"].strip()) - len(label)) <= 1
            and within_one_edit(mapped_row["label"].strip().lower(), label)
        }
        if len(label) >= 8 and len(candidate_metrics) == 1:
            hits.append(row["suggested_metric"] in candidate_metrics)
    assert len(hits) > 50 and sum(hits) >= 0.95 * len(hits)
