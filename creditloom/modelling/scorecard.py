"""A logistic regression scorecard on binned features, which can be saved as a table of points.

Binning handles outliers, infinities and missing values in a single step: every loan falls into one bin per
feature, and the model only uses that bin's weight of evidence (WoE).
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from creditloom.functions.literals import literal
from creditloom.functions.numbers import sigmoid
from creditloom.operators.lineage import materialise
from creditloom.operators.logistic import fit_models
from creditloom.operators.projection import compute_once
from creditloom.screening.accuracy import cumulative_counts_by_risk
from creditloom.screening.bins import DECILES, compute_woe_bins
from creditloom.screening.catalogue import Feature, unpivot_features, risk_expr
from creditloom.sources.inputs import create_literal_df

# BASE_SCORE corresponds to repaid-to-defaulted odds of BASE_ODDS:1. Doubling the odds adds POINTS_TO_DOUBLE points.
BASE_SCORE = 600
BASE_ODDS = 50
POINTS_TO_DOUBLE = 20

_POINTS_PER_LOG_ODDS = POINTS_TO_DOUBLE / math.log(2)
_SCORE_AT_EVEN_ODDS = BASE_SCORE - _POINTS_PER_LOG_ODDS * math.log(BASE_ODDS)

_LOOKUP_SCHEMA = "struct<higher_is_better: boolean, missing: double, edges: array<double>, weights: array<double>>"
_SCORECARD_SCHEMA = """family string, feature string, higher_is_better boolean, bin_no int, min_risk double,
    max_risk double, woe double, slope double, intercept double, points double"""


class Bin(NamedTuple):
    """A range of risk values and its weight of evidence. Bin 0 holds missing values and has no boundaries."""

    bin_no: int
    min_risk: float | None
    max_risk: float | None
    woe: float


@dataclass(frozen=True)
class BinnedFeature:
    """A feature with its bins in ascending order."""

    feature: Feature
    bins: tuple[Bin, ...]

    @classmethod
    def from_rows(cls, feature: Feature, rows: Iterable[Row]) -> BinnedFeature:
        """Build an instance from the rows of a bin table that belong to ``feature``."""
        feature_bins = (
            Bin(*(row[name] for name in Bin._fields))
            for row in rows
            if row.feature == feature.name
        )
        return cls(feature, tuple(sorted(feature_bins)))

    def as_lookup(self) -> dict[str, object]:
        """Return the bins in ``_LOOKUP_SCHEMA`` format. Outer bins are open-ended, and unseen bins have a WoE of 0."""
        value_bins = [bin_ for bin_ in self.bins if bin_.bin_no > 0]
        return {
            "higher_is_better": self.feature.higher_is_better,
            "missing": next((bin_.woe for bin_ in self.bins if bin_.bin_no == 0), 0.0),
            "edges": [bin_.min_risk for bin_ in value_bins[1:]],
            "weights": [bin_.woe for bin_ in value_bins] or [0.0],
        }


def fit_bins(
    cumulative_counts: DataFrame, features: Sequence[Feature], n_bins: int = DECILES
) -> list[BinnedFeature]:
    """Fit quantile bins from cumulative counts that include both classes. Only the bins are collected to the driver."""
    rows = compute_woe_bins(cumulative_counts, n_bins).collect()
    return [BinnedFeature.from_rows(feature, rows) for feature in features]


def encode(
    df: DataFrame, woe_columns: Mapping[str, BinnedFeature], *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` plus one WoE-encoded column for each entry in ``woe_columns``."""
    if not woe_columns:
        return df.selectExpr(*keep_cols)
    # Embed the bins in the query plan as one literal. CASE branches would generate too much code to compile.
    lookups = f"from_json({literal(json.dumps([binned.as_lookup() for binned in woe_columns.values()]))}, 'array<{_LOOKUP_SCHEMA}>')"
    values = ", ".join(
        f"double({binned.feature.name})" for binned in woe_columns.values()
    )
    risks = f"zip_with(array({values}), {lookups}, (value, bins) -> {risk_expr('value', 'bins.higher_is_better')})"
    woe_expr = "IF(risk IS NULL, bins.missing, bins.weights[size(filter(bins.edges, edge -> edge <= risk))])"
    encoded_df = compute_once(
        df, _weights=f"zip_with({risks}, {lookups}, (risk, bins) -> {woe_expr})"
    )
    return encoded_df.selectExpr(
        *keep_cols, *(f"_weights[{i}] AS {name}" for i, name in enumerate(woe_columns))
    )


def compute_base_log_odds(df: DataFrame) -> float | None:
    """Return the overall log-odds of default in ``df``, or None if either class is absent."""
    n_defaulted, n_repaid = df.selectExpr(
        "count_if(def_ind = 1)", "count_if(def_ind = 0)"
    ).first()
    return math.log(n_defaulted / n_repaid) if n_defaulted and n_repaid else None


@dataclass(frozen=True)
class Scorecard:
    """A model of the log-odds of default as ``intercept`` plus a slope times each feature's weight of evidence."""

    features: tuple[BinnedFeature, ...] = ()
    slopes: tuple[float, ...] = ()
    intercept: float | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[Feature], penalty: float = 1.0
    ) -> Scorecard:
        """Fit bins and coefficients on a materialised ``df``.

        Returns an empty scorecard if there are no features or either class is absent.
        """
        base_log_odds = compute_base_log_odds(df)
        if base_log_odds is None or not features:
            return cls()
        binned_features = fit_bins(
            cumulative_counts_by_risk(unpivot_features(df, features)), features
        )
        woe_columns = {binned.feature.name: binned for binned in binned_features}
        design_matrix = materialise(encode(df, woe_columns, "def_ind"))
        (fit,) = fit_models(
            design_matrix,
            "def_ind",
            [list(woe_columns)],
            [np.r_[base_log_odds, np.zeros(len(woe_columns))]],
            penalty,
        )
        intercept, *slopes = fit.coefficients.tolist()
        return cls(tuple(binned_features), tuple(slopes), intercept)

    @classmethod
    def from_table(cls, df: DataFrame) -> Scorecard:
        """Load a scorecard from the output of ``to_table``."""
        rows = df.collect()
        slopes = dict(
            sorted(
                (Feature(row.family, row.feature, row.higher_is_better), row.slope)
                for row in rows
            )
        )
        binned_features = tuple(
            BinnedFeature.from_rows(feature, rows) for feature in slopes
        )
        return cls(
            binned_features, tuple(slopes.values()), rows[0].intercept if rows else None
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the scorecard as one row per feature and bin. A loan's ``points`` sum to its score."""
        rows = []
        for binned, slope in zip(self.features, self.slopes):
            base_points = (
                _SCORE_AT_EVEN_ODDS - _POINTS_PER_LOG_ODDS * self.intercept
            ) / len(self.features)
            for bin_ in binned.bins:
                points = base_points - _POINTS_PER_LOG_ODDS * slope * bin_.woe
                rows.append((*binned.feature, *bin_, slope, self.intercept, points))
        return create_literal_df(spark, rows, _SCORECARD_SCHEMA)

    def score(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols``, the missing feature count ``n_missing``, ``score`` and ``default_probability``.

        The score and probability are null if the scorecard is empty.
        """
        woe_columns = {f"woe_{binned.feature.name}": binned for binned in self.features}
        n_missing_expr = " + ".join(
            ["0", *(f"int({binned.feature.name} IS NULL)" for binned in self.features)]
        )
        terms = (
            f"{literal(slope)} * {name}"
            for name, slope in zip(woe_columns, self.slopes)
        )
        log_odds = " + ".join([f"double({literal(self.intercept)})", *terms])
        return (
            encode(
                df.selectExpr("*", f"{n_missing_expr} AS n_missing"),
                woe_columns,
                *keep_cols,
                "n_missing",
            )
            .selectExpr(*keep_cols, "n_missing", f"{log_odds} AS log_odds")
            .selectExpr(
                *keep_cols,
                "n_missing",
                f"{literal(_SCORE_AT_EVEN_ODDS)} - {literal(_POINTS_PER_LOG_ODDS)} * log_odds AS score",
                f"{sigmoid('log_odds')} AS default_probability",
            )
        )
