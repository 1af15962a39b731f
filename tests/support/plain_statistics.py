"""Naive in-memory reference implementations for verifying the distributed statistics."""

from collections import defaultdict
from fractions import Fraction

import numpy as np

from tests.support.compare import to_records


def group_by_feature(feature_values):
    """Return the risk and label arrays for each feature, excluding loans with a null risk."""
    pairs_by_feature = defaultdict(list)
    for row in to_records(feature_values):
        if row["risk"] is not None:
            pairs_by_feature[row["feature"]].append((row["risk"], row["def_ind"]))
    return {
        feature: tuple(map(np.array, zip(*pairs)))
        for feature, pairs in pairs_by_feature.items()
    }


def compute_concordance_matrix(risks, labels):
    """Compare each defaulted loan (row) with each repaid loan (column): 1 if riskier, -1 if safer, otherwise 0."""
    risks = np.asarray(risks, float)
    labels = np.asarray(labels)
    defaulted_risks = risks[labels == 1, None]
    repaid_risks = risks[labels == 0]
    return (defaulted_risks > repaid_risks).astype(np.int8) - (
        defaulted_risks < repaid_risks
    )


def accuracy_ratio(risks, labels):
    concordance = compute_concordance_matrix(risks, labels)
    return float(concordance.mean()) if concordance.size else None


def compute_monotonic_bands(risks, labels):
    """Yield (low, high, loans, defaults) per band, each the longest remaining prefix with the lowest default rate."""
    points = [
        (float(risk), int((risks == risk).sum()), int(labels[risks == risk].sum()))
        for risk in np.unique(risks)
    ]
    while points:
        cum_loans, cum_defaults = np.cumsum(
            [point[1:] for point in points], axis=0
        ).T.tolist()
        end = min(
            range(len(points)),
            key=lambda n: (Fraction(cum_defaults[n], cum_loans[n]), -n),
        )
        yield points[0][0], points[end][0], cum_loans[end], cum_defaults[end]
        points = points[end + 1 :]


def compute_percentile_ranks(values):
    """Return each value's percentile rank: the fraction of smaller values plus half the fraction of equal values."""
    sorted_values = np.sort(values)
    return (
        (
            np.searchsorted(sorted_values, values, "left")
            + np.searchsorted(sorted_values, values, "right")
        )
        / 2
        / len(values)
    )


def compute_ridge_gradient(predictors, labels, intercept, coefficients):
    """Return the gradient of the total log-loss plus half the sum of squared coefficients; zero only at the optimum."""
    residuals = 1 / (1 + np.exp(-intercept - predictors @ coefficients)) - labels
    return np.r_[residuals.sum(), residuals @ predictors + coefficients]
