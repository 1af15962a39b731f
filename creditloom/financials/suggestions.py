"""Suggest metrics for unmapped labels based on their trigram similarity to mapped labels.

Each metric is profiled by the character trigrams of its labels. A trigram's weight (``typicality``) for a metric
is ``log(1 + lines with it) / log(1 + all lines)``, and a label's confidence for a metric is the mean weight of
its trigrams. Labels are only compared with the small set of metrics, never pairwise with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.financials.labels import RulesByStatement
from creditloom.functions.literals import literal, is_in
from creditloom.functions.text import trigrams
from creditloom.operators.grouping import aggregate
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import materialise

MIN_CONFIDENCE = 0.53

SEPARATORS = r"[^\p{L}\p{N}]+"
_EXCLUDED_METRIC = "(excluded)"


def suggest_metrics(
    mapping: DataFrame,
    rulebook: RulesByStatement,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each unmapped label in ``mapping`` with its best metric, or null if below ``min_confidence``.

    Labels that the rules explicitly exclude were dropped on purpose, so they are omitted. A label that is more
    similar to the excluded labels than to any metric gets no suggestion.
    """
    normalised_label = (
        f"regexp_replace(concat(' ', lower(label), ' '), {literal(SEPARATORS)}, ' ')"
    )
    is_excluded = " OR ".join(
        f"statement = {literal(statement)} AND {is_in('label', rules.excluded)}"
        for statement, rules in rulebook.items()
    )
    # A long label explodes into many trigram rows, so those carry a surrogate key instead of the label itself.
    labels = materialise(
        mapping.selectExpr(
            "statement",
            "label",
            "n_lines",
            f"CASE WHEN {is_excluded} THEN '{_EXCLUDED_METRIC}' WHEN outcome = 'mapped' THEN financial_metric END AS metric",
            "monotonically_increasing_id() AS label_no",
            f"{trigrams(normalised_label)} AS trigrams",
        )
    )
    mapped = labels.filter("metric IS NOT NULL")
    unmapped = labels.filter("metric IS NULL")

    metric_keys = ["statement", "metric"]
    trigram_weights = (
        aggregate(
            mapped.selectExpr("*", "explode(trigrams) AS trigram"),
            [*metric_keys, "trigram"],
            "sum(n_lines) AS seen",
        )
        .join(aggregate(mapped, metric_keys, "sum(n_lines) AS n_lines"), metric_keys)
        .selectExpr(
            *metric_keys, "trigram", "log1p(seen) / log1p(n_lines) AS typicality"
        )
    )
    unmapped_trigrams = unmapped.selectExpr(
        "statement",
        "label_no",
        "size(trigrams) AS n_trigrams",
        "explode(trigrams) AS trigram",
    )
    confidences = aggregate(
        salted_join(unmapped_trigrams, trigram_weights, ["statement", "trigram"]),
        ["label_no", "metric"],
        "round(sum(typicality / n_trigrams), 9) AS confidence",
    )
    best_matches = aggregate(
        confidences, ["label_no"], "max(struct(confidence, metric)) AS best"
    )
    suggestions = best_matches.filter(
        f"best.confidence >= {literal(min_confidence)} AND best.metric != '{_EXCLUDED_METRIC}'"
    )
    return unmapped.join(suggestions, "label_no", "left").selectExpr(
        "statement",
        "label",
        "n_lines",
        "best.metric AS suggested_metric",
        "best.confidence",
    )
