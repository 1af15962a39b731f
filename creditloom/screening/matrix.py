"""Build a cohort's feature matrix, a single table of all screened features, from the raw inputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.bank.jobs import build_bank_features, build_known_bank_features
from creditloom.bureau.jobs import build_known_pooled_features, build_pooled_features
from creditloom.financials.jobs import (
    build_financial_features,
    build_known_financial_features,
    materialise_cohort_versions,
)
from creditloom.grades.jobs import (
    build_grade_features,
    build_known_grade_features,
    build_sheet_features,
)
from creditloom.operators.joins import join_features
from creditloom.operators.lineage import materialise
from creditloom.plans.run import Run
from creditloom.screening.catalogue import Feature, filter_by_family
from creditloom.workbooks.jobs import build_plain_workbook_features

LOAN_COLUMNS = ("loan_code", "borrower_id", "product_id", "created_at", "def_ind")


class FeatureFamily(NamedTuple):
    """Build specification for a family of features.

    Attributes:
        inputs: Input tables that the family reads in addition to the loans.
        build: Adds the family's columns to a cohort.
        separately: Whether to build on the base cohort and join the result back. A family reads its cohort twice,
            and the optimizer can prune earlier joins from the second read if keyed by loan, but not by borrower.
    """

    inputs: tuple[str, ...]
    build: Callable[[Run, DataFrame], DataFrame]
    separately: bool = False


# Listed in join order, which lets the two families keyed by loan code share a shuffle.
FAMILIES = {
    "bank": FeatureFamily(("bank_statements",), build_bank_features),
    "grade": FeatureFamily(("grades",), build_grade_features),
    "bureau": FeatureFamily(("bureau_loan_feed",), build_pooled_features),
    "financial": FeatureFamily(
        ("balance_sheet", "income_statement"), build_financial_features
    ),
    "workbook": FeatureFamily(
        ("bank_workbooks", "aliases"), build_plain_workbook_features, separately=True
    ),
}

# Variant that excludes statement lines and bureau reports entered after the decision.
POINT_IN_TIME_FAMILIES = FAMILIES | {
    "bureau": FAMILIES["bureau"]._replace(build=build_known_pooled_features),
    "financial": FAMILIES["financial"]._replace(build=build_known_financial_features),
}

# Also excludes late bank statements and grades, for loan books that record their entry times.
FAMILIES_AS_ENTERED = POINT_IN_TIME_FAMILIES | {
    "bank": FeatureFamily(
        ("bank_statements", "bank_documents"), build_known_bank_features
    ),
    "grade": FeatureFamily(("grade_entries",), build_known_grade_features),
}


def _build_from_sheets(run: Run, cohort: DataFrame) -> DataFrame:
    features_df, rejects = build_sheet_features(run, cohort)
    for name, rejected_df in rejects.items():
        run.publish(name, rejected_df)
    return features_df


# Variant that reads grades directly from the spreadsheets. As a side effect, it publishes the list of rejected sheets.
FAMILIES_FROM_SHEETS = FAMILIES | {
    "grade": FeatureFamily(("grade_sheets",), _build_from_sheets)
}


def _build_from_stored(run: Run, cohort: DataFrame) -> DataFrame:
    return build_financial_features(
        run, cohort, materialise_cohort_versions(run, cohort)
    )


# Variant that reduces shuffling by writing the joined statement lines to the checkpoint directory.
FAMILIES_FROM_STORED = FAMILIES | {
    "financial": FAMILIES["financial"]._replace(build=_build_from_stored)
}


def assemble_matrix(
    cohort: DataFrame,
    family_tables: Mapping[str, DataFrame],
    features: Sequence[Feature],
) -> DataFrame:
    """Left join the cohort's key columns to ``features``, taking each from its family's prebuilt table."""
    matrix_df = cohort.selectExpr(*LOAN_COLUMNS)
    for family, family_df in family_tables.items():
        feature_cols = [feature.name for feature in filter_by_family(features, family)]
        matrix_df = matrix_df.join(
            family_df.selectExpr("loan_code", *feature_cols), "loan_code", "left"
        )
    return matrix_df


def build_matrix(
    run: Run,
    cohort: DataFrame,
    features: Sequence[Feature],
    *extra_cols: str,
    families: Mapping[str, FeatureFamily] = FAMILIES,
) -> DataFrame:
    """Build a matrix of the cohort's key columns, ``extra_cols`` and ``features``, reading only the required inputs."""
    required_families = [
        family for name, family in families.items() if filter_by_family(features, name)
    ]
    run.read_all(*(table for family in required_families for table in family.inputs))
    matrix_df = cohort.selectExpr("id", *LOAN_COLUMNS, *extra_cols)
    for family in required_families:
        if family.separately:
            family_df = family.build(run, cohort.selectExpr(*LOAN_COLUMNS))
            matrix_df = join_features(
                matrix_df, family_df.drop(*LOAN_COLUMNS[1:]), ["loan_code"]
            )
        else:
            matrix_df = family.build(run, matrix_df)
    return matrix_df.selectExpr(
        *LOAN_COLUMNS, *extra_cols, *(feature.name for feature in features)
    )


def build_cohort_matrix(
    run: Run,
    features: Sequence[Feature] | None = None,
    families: Mapping[str, FeatureFamily] = FAMILIES,
) -> DataFrame:
    """Build the matrix for the run's cohort and materialise it for reuse. Defaults to all configured features."""
    return materialise(
        build_matrix(
            run, run.cohort, features or run.settings.features, families=families
        )
    )
