"""Per-feature performance curves and cutoffs, computed from the counts in ``creditloom.screening.accuracy``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from creditloom.functions.numbers import exact_product
from creditloom.operators.grouping import aggregate
from creditloom.operators.isotonic import fit_isotonic_bands
from creditloom.operators.lineage import materialise
from creditloom.operators.logistic import fit_univariate_models
from creditloom.screening.catalogue import Feature, join_feature_catalogue
from creditloom.sources.inputs import create_literal_df


def compute_cap_curves(cumulative_df: DataFrame) -> DataFrame:
    """Compute the share of defaults captured by the riskiest 1 to 100 percent of loans, splitting ties pro rata."""
    risk_groups_df = cumulative_df.filter(
        "risk IS NOT NULL AND n_default_total > 0"
    ).selectExpr(
        "*",
        "n_present_total - n_present_before - n_present AS riskier_loans",
        "n_default_total - n_default_before - n_default AS riskier_defaults",
    )
    cutoffs_df = risk_groups_df.selectExpr(
        "*",
        "(100 * riskier_loans) div nullif(n_present_total, 0) + 1 AS first_cut",
        "(100 * (riskier_loans + n_present)) div nullif(n_present_total, 0) AS last_cut",
    ).filter("first_cut <= last_cut")
    included_fraction = (
        "(loan_percent * n_present_total - 100 * riskier_loans) / (100 * n_present)"
    )
    return cutoffs_df.selectExpr(
        "*", "explode(sequence(int(first_cut), int(last_cut))) AS loan_percent"
    ).selectExpr(
        "feature",
        "loan_percent",
        f"(riskier_defaults + n_default * ({included_fraction})) / n_default_total AS default_share",
    )


def find_best_cutoffs(
    cumulative_df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Find the inclusive risk threshold that best separates the labels, and its Kolmogorov-Smirnov statistic."""
    candidates_df = cumulative_df.filter(
        "risk IS NOT NULL AND n_default_total > 0 AND n_repaid_total > 0"
    ).selectExpr(
        "*",
        "n_default_total - n_default_before AS n_default_flagged",
        "n_repaid_total - n_repaid_before AS n_repaid_flagged",
    )
    # Scale the true and false positive rates by their common denominator, so that equal separations tie exactly.
    scaled_tpr = exact_product("n_default_flagged", "n_repaid_total")
    scaled_fpr = exact_product("n_repaid_flagged", "n_default_total")
    best_df = aggregate(
        candidates_df,
        ["feature"],
        f"max(struct({scaled_tpr} - {scaled_fpr} AS lead, risk, n_default_flagged, n_repaid_flagged)) AS best",
        "double(max(n_default_total)) * max(n_repaid_total) AS n_pairs",
    )
    return join_feature_catalogue(best_df, features).selectExpr(
        "feature",
        "best.risk AS cutoff_risk",
        "double(best.lead) / n_pairs AS separation",
        "best.n_default_flagged",
        "best.n_repaid_flagged",
    )


def fit_monotonic_bands(counts_df: DataFrame) -> DataFrame:
    """Group each feature's risks into bands with strictly increasing default rates, using isotonic regression."""
    return fit_isotonic_bands(
        counts_df.filter("risk IS NOT NULL"), "feature", "risk", "n_loans", "n_default"
    ).selectExpr(
        "key AS feature",
        "band_no",
        "low AS min_risk",
        "high AS max_risk",
        "trials AS n_loans",
        "events AS n_default",
        "events / trials AS default_rate",
    )


def fit_logistic_curves(
    cumulative_df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Fit one ridge logistic regression per feature, predicting default from the loan's rank scaled to [0, 1]."""
    points_df = materialise(
        cumulative_df.filter("risk IS NOT NULL").selectExpr(
            "feature AS key",
            "(n_present_before + n_present / 2) / n_present_total AS x",
            "n_present AS trials",
            "n_default AS events",
        )
    )
    totals = aggregate(
        points_df, ["key"], "sum(trials) AS trials", "sum(events) AS events"
    ).collect()
    initial_coefs = {
        key: np.array([np.log(events / (trials - events)), 0.0])
        for key, trials, events in totals
        if 0 < events < trials
    }
    fits = fit_univariate_models(points_df, initial_coefs)

    present_counts = {row.key: row.trials for row in totals}
    rows = []
    for name in (feature.name for feature in features):
        fit = fits.get(name)
        fit_stats = (
            (*fit.coefficients, fit.loss / present_counts[name])
            if fit
            else (None, None, None)
        )
        rows.append((name, present_counts.get(name, 0), *fit_stats))
    schema = "feature string, n_present bigint, intercept double, slope double, log_loss double"
    return create_literal_df(cumulative_df.sparkSession, rows, schema)
