"""Graph analysis of borrowers linked by shared directors.

The graph is stored as a bipartite (borrower, person) edge list, so a nominee director on a million boards produces
a million rows rather than one row per pair of borrowers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.bureau.reports import PERSON_ID
from creditloom.functions.literals import is_in
from creditloom.operators.components import connected_components
from creditloom.operators.grouping import aggregate, union_all
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import materialise
from creditloom.operators.proximity import find_nearest_sources


def build_director_edges(enquiries_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Build the distinct borrower (``node``) to person (``link``) edges from both feeds."""
    enquiry_edges_df = materialise(
        enquiries_df.filter("status = 'ok'")
        .selectExpr("loan_id", "borrower_id AS node", f"{PERSON_ID} AS link")
        .distinct()
    )
    loan_borrowers_df = loans_df.selectExpr("id AS loan_id", "borrower_id AS node")
    loan_edges_df = salted_join(
        enquiry_edges_df.filter("loan_id IS NOT NULL").drop("node"),
        loan_borrowers_df,
        ["loan_id"],
    )
    return materialise(
        union_all([enquiry_edges_df, loan_edges_df])
        .filter("node IS NOT NULL")
        .select("node", "link")
        .distinct()
    )


def _count_loans_by_borrower(
    loans_df: DataFrame, default_statuses: Sequence[str]
) -> DataFrame:
    is_defaulted = is_in("status", default_statuses)
    return aggregate(
        loans_df,
        ["borrower_id AS node"],
        "count(*) AS n_loans",
        f"count_if({is_defaulted}) AS n_default",
    )


def find_borrower_groups(
    edges_df: DataFrame, loans_df: DataFrame, default_statuses: Sequence[str]
) -> DataFrame:
    """Return each borrower in the graph with its connected component and that component's loan and default counts.

    The ``group_id`` is the smallest borrower id in the component.
    """
    components_df = connected_components(edges_df)
    exposure_df = aggregate(
        components_df.join(
            _count_loans_by_borrower(loans_df, default_statuses), "node", "left"
        ),
        ["component"],
        "count(*) AS n_borrowers",
        "coalesce(sum(n_loans), 0) AS n_loans",
        "coalesce(sum(n_default), 0) AS n_default",
    )
    return salted_join(components_df, exposure_df, ["component"]).selectExpr(
        "node AS borrower_id",
        "component AS group_id",
        "n_borrowers",
        "n_loans",
        "n_default",
    )


def compute_hops_to_default(
    edges_df: DataFrame, loans_df: DataFrame, default_statuses: Sequence[str]
) -> DataFrame:
    """Return the nearest defaulted borrower and hop count for each borrower in the graph (null if none is reachable)."""
    defaulted_df = (
        _count_loans_by_borrower(loans_df, default_statuses)
        .filter("n_default > 0")
        .select("node")
    )
    return find_nearest_sources(edges_df, defaulted_df).selectExpr(
        "node AS borrower_id", "hops", "source AS nearest_default_id"
    )
