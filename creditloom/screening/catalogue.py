"""Catalogue of the screened features and their expected risk directions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.bank.features import KEY_FEATURES as BANK_FEATURES
from creditloom.bureau.features import KEY_FEATURES as BUREAU_FEATURES
from creditloom.financials.ratios import RATIOS
from creditloom.functions.literals import literal
from creditloom.functions.numbers import nan_to_null, round_for_comparison
from creditloom.grades.scores import SCORE_COLUMNS
from creditloom.sources.inputs import create_literal_df
from creditloom.workbooks.features import build_feature_exprs


class Feature(NamedTuple):
    """A column of a feature table; ``family`` is "bank", "workbook", "financial", "grade" or "bureau"."""

    family: str
    name: str
    higher_is_better: bool = False


# Higher deposits and balances indicate lower risk; higher leverage and bureau feature values indicate higher risk.
_POSITIVE_CASH_FLOW_FEATURES = (
    "deposit_sgd_trend_l6m",
    "deposit_sgd_avg_l6m",
    "balance_sgd_trend_l6m",
    "balance_sgd_avg_l6m",
)
_LEVERAGE_RATIOS = ("debt_ratio", "debt_to_equity_ratio")

FEATURES = (
    *(
        Feature("bank", name, name in _POSITIVE_CASH_FLOW_FEATURES)
        for name in BANK_FEATURES
    ),
    *(Feature("financial", name, name not in _LEVERAGE_RATIOS) for name in RATIOS),
    *(Feature("grade", name) for name in SCORE_COLUMNS),
    Feature("grade", "brc_number_of_employees", higher_is_better=True),
    *(Feature("bureau", name) for name in BUREAU_FEATURES),
)

# Not screened by default because too few loans have workbooks. No risk direction is assumed for these features.
WORKBOOK_FEATURES = tuple(Feature("workbook", name) for name in build_feature_exprs())


def filter_by_family(features: Sequence[Feature], family: str) -> list[Feature]:
    """Return the features that belong to ``family``."""
    return [feature for feature in features if feature.family == family]


def risk_expr(value_expr: str, higher_is_better: str) -> str:
    """Return SQL that rounds ``value_expr`` for comparison and adjusts its sign so that higher is riskier."""
    return f"0D + IF({higher_is_better}, -1D, 1D) * {round_for_comparison(nan_to_null(f'double({value_expr})'))}"


def unpivot_features(
    df: DataFrame, features: Sequence[Feature], *extra_cols: str
) -> DataFrame:
    """Unpivot to one row per loan and feature: ``extra_cols``, family, feature, ``def_ind``, ``value`` and ``risk``."""
    family_expr, name_expr, direction_expr = (
        f"array({', '.join(map(literal, field))})[position]" for field in zip(*features)
    )
    value_exprs = ", ".join(f"double({feature.name})" for feature in features)
    return df.selectExpr(
        *extra_cols, "def_ind", f"posexplode(array({value_exprs})) AS (position, value)"
    ).selectExpr(
        *extra_cols,
        f"{family_expr} AS family",
        f"{name_expr} AS feature",
        "def_ind",
        f"{nan_to_null('value')} AS value",
        f"{risk_expr('value', direction_expr)} AS risk",
    )


def join_feature_catalogue(
    results_df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Left join the catalogue to ``results_df``, adding family and direction. Unmatched features get null results."""
    catalogue_df = create_literal_df(
        results_df.sparkSession,
        features,
        "family string, feature string, higher_is_better boolean",
    )
    return catalogue_df.join(results_df, "feature", "left")
