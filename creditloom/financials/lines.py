"""Deduplicate versioned, per-loan statement lines to one figure per borrower, period and metric.

A salted join with the loans spreads a loan with many versions across tasks. Each task then deduplicates its own
rows, so the shuffle by borrower carries at most one row per task and figure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, desc_nulls_first, desc_nulls_last

from creditloom.financials.labels import RulesByStatement, label_to_metric
from creditloom.functions.literals import literal, is_in
from creditloom.functions.numbers import divide, nan_to_null
from creditloom.operators.grouping import aggregate, first_per_group, union_all
from creditloom.operators.joins import find_hot_keys, salted_join
from creditloom.operators.lineage import stage_to_disk
from creditloom.operators.parallel import repartition_for_sort
from creditloom.operators.projection import compute_once

# The source table and label column for each statement type.
STATEMENT_TABLES = {"balance": "balance_sheet", "income": "income_statement"}
LABEL_COLUMNS = {"balance": "level_3", "income": "level_2"}

LINE_KEYS = ("statement", "loan_code", "date", "label")
FIGURE_KEYS = ("borrower_id", "date", "statement", "financial_metric")
LINE_KEYS_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in LINE_KEYS)

# Hot-key threshold, in versions per borrower. Twenty years of quarterly statements produce fewer figures than this,
# so most versions beyond it are superseded.
CROWDED_VERSIONS = 2_000


def union_statements(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the "balance" and "income" tables into a common schema, counting each row as one version."""
    return union_all(
        table.selectExpr(
            f"{literal(statement)} AS statement",
            "loan_code",
            "date",
            f"{LABEL_COLUMNS[statement]} AS label",
            f"{nan_to_null('value')} AS value",
            "created_time",
            "1L AS n_versions",
        )
        for statement, table in tables.items()
    )


def get_latest_versions(lines: DataFrame) -> DataFrame:
    """Return the latest version of each line by ``created_time``. Null counts as latest; the largest value breaks ties.

    The output has the same columns as the input, so partial results can be unioned and deduplicated again.
    """
    return aggregate(
        lines.filter(LINE_KEYS_NOT_NULL),
        LINE_KEYS,
        "max(struct(created_time IS NULL AS undated, created_time, value)) AS winner",
        "sum(n_versions) AS n_versions",
    ).selectExpr(*LINE_KEYS, "winner.value", "winner.created_time", "n_versions")


def select_filing_loans(loans: DataFrame, country: str) -> DataFrame:
    """Return the loans whose statements are in scope: all in ``country`` that have a borrower, regardless of status."""
    eligible_loans = loans.filter(
        f"country_code = {literal(country)} AND borrower_id IS NOT NULL"
    )
    return eligible_loans.select("loan_code", "borrower_id", "created_at")


def with_metrics(lines: DataFrame, label_rules: RulesByStatement) -> DataFrame:
    """Add ``financial_metric``, dropping lines with a null key or no metric."""
    classified = compute_once(
        lines.filter(LINE_KEYS_NOT_NULL), financial_metric=label_to_metric(label_rules)
    )
    return classified.filter("financial_metric IS NOT NULL")


def join_versions_to_loans(
    lines: DataFrame, filing_loans: DataFrame, label_rules: RulesByStatement
) -> DataFrame:
    """Map line versions to metrics and join them to their loans, adding ``borrower_id`` and ``created_at``."""
    joined = salted_join(
        with_metrics(lines, label_rules), filing_loans, ["loan_code"], census=lines
    )
    return joined.selectExpr(
        "*", "label = replace(financial_metric, '_', ' ') AS spells_metric"
    )


def materialise_versions(
    lines: DataFrame,
    filing_loans: DataFrame,
    cohort: DataFrame,
    label_rules: RulesByStatement,
) -> DataFrame:
    """Materialise ``join_versions_to_loans`` for the cohort's borrowers, adding each borrower's ``last_decision``."""
    borrowers = aggregate(cohort, ["borrower_id"], last_decision="max(created_at)")
    borrower_loans = salted_join(filing_loans, borrowers, ["borrower_id"])
    # Shuffles compress better when the columns shared by all lines of a filing are adjacent.
    line_cols = ["loan_code", "statement", "date", "created_time", "value", "label"]
    joined = join_versions_to_loans(
        lines.select(*line_cols), borrower_loans, label_rules
    )
    return stage_to_disk(
        joined.select(
            "borrower_id",
            "last_decision",
            "created_at",
            *line_cols,
            "financial_metric",
            "spells_metric",
        )
    )


def _partition_by_borrower(
    versions: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Repartition versions by borrower, deduplicating hot keys first to limit skew."""
    hot_borrower_ids = [
        row.borrower_id
        for row in find_hot_keys(versions, ["borrower_id"], CROWDED_VERSIONS).collect()
    ]
    is_hot = is_in("borrower_id", hot_borrower_ids)
    deduplicated = first_per_group(versions.filter(is_hot), FIGURE_KEYS, order_by)
    return repartition_for_sort(
        union_all([versions.filter(f"NOT ({is_hot})"), deduplicated]), "borrower_id"
    )


def select_borrower_figures(
    lines: DataFrame,
    filing_loans: DataFrame,
    label_rules: RulesByStatement,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return one value per borrower, period and metric, with its source loan and label.

    The latest loan takes precedence, with a null ``created_at`` counting as latest. Within a loan, the label that
    matches the metric name is preferred ("ebit" over "ebitda"), then the first in sort order. The latest version
    of that line is used.

    Pass the output of ``materialise_versions`` for these lines as ``stored`` to skip the join. Hot keys are cheap to
    find there, so the result is then partitioned by borrower and ``pivot_to_periods`` needs no extra shuffle.
    """
    loan_order = [desc_nulls_first("created_at"), desc("loan_code")]
    label_order = [desc("spells_metric"), asc("label")]
    version_order = [desc_nulls_first("created_time"), desc_nulls_last("value")]
    order_by = [*loan_order, *label_order, *version_order]
    versions = (
        join_versions_to_loans(lines, filing_loans, label_rules)
        if stored is None
        else _partition_by_borrower(stored, order_by)
    )
    figures = first_per_group(versions, FIGURE_KEYS, order_by)
    return figures.selectExpr(
        "statement",
        "borrower_id",
        "date",
        "financial_metric",
        "loan_code",
        "label",
        "value",
    )


def find_restatements(latest_lines: DataFrame, filing_loans: DataFrame) -> DataFrame:
    """Return the lines whose values differ across a borrower's loans, comparing the earliest with the latest."""
    group_keys = ["statement", "borrower_id", "date", "label"]
    joined = latest_lines.join(filing_loans, "loan_code").filter(
        "value IS NOT NULL AND created_at IS NOT NULL"
    )
    filing_struct = "struct(created_at, loan_code, value)"
    by_value = aggregate(
        joined,
        [*group_keys, "value"],
        "count(*) AS n_loans",
        f"min({filing_struct}) AS earliest",
        f"max({filing_struct}) AS latest",
    )
    restated = aggregate(
        by_value,
        group_keys,
        "sum(n_loans) AS n_loans",
        "count(*) AS n_values",
        "min(earliest).loan_code AS earliest_loan_code",
        "min(earliest).value AS earliest_value",
        "max(latest).loan_code AS latest_loan_code",
        "max(latest).value AS latest_value",
    ).filter("n_values > 1")
    relative_change = divide(
        "latest_value - earliest_value", "abs(earliest_value)", on_zero="null"
    )
    return restated.selectExpr("*", f"{relative_change} AS relative_change")
