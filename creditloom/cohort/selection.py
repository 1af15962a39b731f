"""Cohort selection, default labelling and summary statistics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_first

from creditloom.functions.literals import literal, is_in
from creditloom.functions.numbers import zero_if_missing
from creditloom.operators.grouping import aggregate, union_all

LOAN_TERMS = (
    "applied_amount",
    "amount",
    "applied_tenor",
    "tenor",
    "interest_rate",
    "interest_rate_effective",
    "grade",
    "origination_fee",
)


@dataclass(frozen=True)
class CohortRule:
    """Filter criteria that define a loan cohort. Strings must match exactly.

    ``start`` and ``cutoff`` are inclusive timestamps, so a cutoff at midnight excludes the rest of that day.
    """

    country: str = "SG"
    products: tuple[int, ...] = (8, 10)
    statuses: tuple[str, ...] = ("SET-COMPLETE", "SET-DEFAULT")
    default_statuses: tuple[str, ...] = ("SET-DEFAULT",)
    start: datetime | None = None
    cutoff: datetime | None = datetime(2019, 12, 31)


class GrainError(ValueError):
    """Raised when a loan-level table does not have exactly one row per cohort loan."""


def select_cohort(loans: DataFrame, rule: CohortRule = CohortRule()) -> DataFrame:
    """Return the loans matching ``rule``, with ``def_ind`` set to 1 for a default and 0 otherwise."""
    conditions = [
        f"country_code = {literal(rule.country)}",
        is_in("product_id", rule.products),
        is_in("status", rule.statuses),
        "created_at IS NOT NULL",
    ]
    if rule.start is not None:
        conditions.append(f"created_at >= {literal(rule.start)}")
    if rule.cutoff is not None:
        conditions.append(f"created_at <= {literal(rule.cutoff)}")
    label_expr = f"IF({is_in('status', rule.default_statuses)}, 1, 0) AS def_ind"
    return loans.filter(" AND ".join(conditions)).selectExpr(
        "borrower_id",
        "loan_code",
        "id",
        "product_id",
        "status",
        label_expr,
        "created_at",
        *LOAN_TERMS,
    )


def sort_cohort(cohort: DataFrame) -> DataFrame:
    """Sort the cohort for publishing. ``id`` breaks ties, so the sort can split tied loans across partitions."""
    return cohort.orderBy(
        desc_nulls_first("borrower_id"), desc("created_at"), desc("id")
    )


def borrower_hash(seed: int) -> str:
    """Return a seeded hash expression over ``borrower_id``, falling back to ``loan_code`` when it is null."""
    return f"xxhash64({seed}L, borrower_id, IF(borrower_id IS NULL, loan_code, NULL))"


def check_one_row_per_loan(table: DataFrame, cohort: DataFrame) -> None:
    """Raise ``GrainError`` if ``table`` has missing or duplicate loans, or loans outside the cohort."""
    combined = union_all(
        [
            table.selectExpr("loan_code", "1 AS found"),
            cohort.selectExpr("loan_code", "1 AS wanted"),
        ]
    )
    counts = aggregate(
        combined, ["loan_code"], "count(found) AS found", "count(wanted) AS wanted"
    )
    n_invalid, example = (
        counts.filter("found != 1 OR wanted != 1")
        .selectExpr("count(*)", "min(loan_code)")
        .first()
    )
    if n_invalid:
        raise GrainError(
            f"{n_invalid} loans are missing, repeated or outside the cohort, among them {example}"
        )


def compute_default_rates(cohort: DataFrame) -> DataFrame:
    """Aggregate loans, borrowers, defaults and amounts by vintage (quarter and year) and product, with "ALL" rollups."""
    amount_expr = zero_if_missing("amount")
    borrower_totals = aggregate(
        cohort,
        [
            "year(created_at) AS year",
            "quarter(created_at) AS quarter",
            "product_id",
            "borrower_id",
        ],
        "count(*) AS n_loans",
        "sum(def_ind) AS n_default",
        f"sum({amount_expr}) AS total_amount",
        f"sum(IF(def_ind = 1, {amount_expr}, 0D)) AS defaulted_amount",
    )
    vintage_expr = (
        "explode(array(concat(year, 'Q', quarter), string(year), 'ALL')) AS vintage"
    )
    product_expr = "explode(array(string(product_id), 'ALL')) AS product"
    return aggregate(
        borrower_totals.selectExpr("*", vintage_expr).selectExpr("*", product_expr),
        ["vintage", "product"],
        "sum(n_loans) AS n_loans",
        "count(DISTINCT borrower_id) AS n_borrowers",
        "sum(n_default) AS n_default",
        "sum(n_default) / sum(n_loans) AS default_rate",
        "sum(total_amount) AS total_amount",
        "sum(defaulted_amount) AS defaulted_amount",
    )
