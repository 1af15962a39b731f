"""Resolve account holder names to borrowers. The name is a workbook's only borrower identifier."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from creditloom.functions.literals import literal, is_in
from creditloom.operators.grouping import aggregate
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import materialise
from creditloom.operators.similarity import find_similar_texts

# Sentinel id used in the alias list for holders with no matching member.
PLACEHOLDER_ID = 9_999_999

# Tokens that denote a company's legal form and do not identify the company.
LEGAL_FORM_WORDS = ("PTE", "LTD", "PRIVATE", "LIMITED", "LLP", "P", "L")
ASCII_SEPARATOR = r"[\p{ASCII}&&[^A-Z0-9]]"
MIN_NAME_SIMILARITY = 0.7


def resolve_aliases(aliases_df: DataFrame) -> DataFrame:
    """Return one row per alias with its ``outcome``; ``borrower_id`` is set if it has exactly one non-placeholder id."""
    valid_id_expr = f"nullif(id, {PLACEHOLDER_ID})"
    return aggregate(
        aliases_df.filter("borrower_name IS NOT NULL"),
        ["borrower_name"],
        f"""CASE WHEN count({valid_id_expr}) = 0 THEN 'placeholder'
            WHEN min({valid_id_expr}) = max({valid_id_expr}) THEN 'resolved' ELSE 'ambiguous' END AS outcome""",
        f"IF(min({valid_id_expr}) = max({valid_id_expr}), min({valid_id_expr}), NULL) AS borrower_id",
    )


def count_holder_names(validated_df: DataFrame) -> DataFrame:
    """Count the valid files per holder name as ``n_files``."""
    return aggregate(
        validated_df.filter("borrower_name IS NOT NULL"),
        ["borrower_name"],
        "count(*) AS n_files",
    )


def resolve_holders(validated_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Look up each holder name in the alias list by exact match; unmatched names are marked "unlisted"."""
    return (
        count_holder_names(validated_df)
        .join(resolve_aliases(aliases_df), "borrower_name", "left")
        .selectExpr(
            "borrower_name",
            "n_files",
            "coalesce(outcome, 'unlisted') AS outcome",
            "borrower_id",
        )
    )


def unresolved_holders(validated_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return the holder names that do not resolve to a borrower."""
    return (
        resolve_holders(validated_df, aliases_df)
        .filter("borrower_id IS NULL")
        .drop("borrower_id")
    )


def with_company_names(resolved_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Add the borrower's registered company name to each resolved holder."""
    companies_df = members_df.withColumnRenamed("id", "borrower_id")
    joined_df = salted_join(
        materialise(resolved_df), companies_df, ["borrower_id"], "left"
    )
    return joined_df.select(*resolved_df.columns, "company_name")


def normalised_name_expr(name: str) -> str:
    """Return a SQL expression that uppercases ``name`` and strips punctuation, spaces and legal form (ASCII only)."""
    upper_expr = (
        f"translate({name}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    tokens_expr = f"split({upper_expr}, {literal(ASCII_SEPARATOR)})"
    return f"array_join(filter({tokens_expr}, word -> NOT {is_in('word', LEGAL_FORM_WORDS)}), '')"


def suggest_members(
    holders_df: DataFrame,
    members_df: DataFrame,
    threshold: float = MIN_NAME_SIMILARITY,
    seed: int = 0,
) -> DataFrame:
    """Fuzzy-match holder names to members, returning each candidate with its trigram ``similarity``."""
    holder_names_df = materialise(
        holders_df.selectExpr(
            "borrower_name", f"{normalised_name_expr('borrower_name')} AS holder"
        )
    )
    companies_df = members_df.selectExpr(
        "id AS member_id", f"{normalised_name_expr('company_name')} AS company"
    )
    matches_df = find_similar_texts(
        holder_names_df, "holder", companies_df, "company", threshold, seed
    )
    holder_matches_df = salted_join(holder_names_df, matches_df, ["holder"])
    return salted_join(companies_df, holder_matches_df, ["company"]).select(
        "borrower_name", "member_id", "similarity"
    )
