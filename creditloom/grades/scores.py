"""Convert agency grades to per-loan scores and check that default rates are monotonic in them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from creditloom.functions.literals import lookup
from creditloom.functions.numbers import exact_product, to_number, worse_of
from creditloom.operators.grouping import aggregate
from creditloom.operators.joins import join_features

# Agency grades from best to worst, and the bureau's codes for individuals it can't grade.
PAYMENT_GRADES = ("STRONG", "GOOD", "FAIR", "MARGINAL", "WEAK", "POOR")
BUREAU_GRADES = ("AA", "BB", "CC", "DD", "EE", "FF", "GG", "HH")
BUREAU_UNGRADED = ("CX", "GX", "HX", "HZ")

GRADE_SCALE = {
    **{grade: score for score, grade in enumerate(PAYMENT_GRADES, start=1)},
    **{grade: score for score, grade in enumerate(BUREAU_GRADES, start=1)},
    **dict.fromkeys(BUREAU_UNGRADED, len(BUREAU_GRADES) + 1),
}
SCORE_COLUMNS = (
    "brc_credit_payment_grade_score",
    "bri_payment_grade_score",
    "cbs_risk_grade_score",
)


def compute_loan_scores(
    grades: DataFrame,
    scale: Mapping[str, int] = GRADE_SCALE,
    skip_missing: bool = False,
) -> DataFrame:
    """Aggregate the three scores and the employee count per loan code, taking the worst value of each.

    Director scores use the worse of the two directors. They are null for a row with no grade for the first
    director, unless ``skip_missing`` is set.
    """

    def worst_director_score(column_prefix: str) -> str:
        return worse_of(
            lookup(f"{column_prefix}_1", scale),
            lookup(f"{column_prefix}_2", scale),
            skip_missing,
        )

    return aggregate(
        grades.filter("loan_code IS NOT NULL"),
        ["loan_code"],
        f"max(int({lookup('brc_credit_payment_grade', scale)})) AS brc_credit_payment_grade_score",
        f"max(int({worst_director_score('bri_payment_grade')})) AS bri_payment_grade_score",
        f"max(int({worst_director_score('cbs_risk_grade')})) AS cbs_risk_grade_score",
        f"min({to_number('brc_number_of_employees')}) AS brc_number_of_employees",
    )


def with_grade_features(
    cohort: DataFrame, grades: DataFrame, scale: Mapping[str, int] = GRADE_SCALE
) -> DataFrame:
    """Add the four grade features to ``cohort``; they are null for loans without grades."""
    return join_features(cohort, compute_loan_scores(grades, scale), ["loan_code"])


def compute_default_rates(scored_loans: DataFrame) -> DataFrame:
    """Compute the default rate per score (0 if missing), and flag rates below that of the next better score."""
    scores = scored_loans.unpivot("def_ind", list(SCORE_COLUMNS), "feature", "score")
    counts = aggregate(
        scores,
        ["feature", "coalesce(score, 0) AS score"],
        "count(*) AS n_loans",
        "sum(def_ind) AS n_default",
    )
    rate_decreases = f"{exact_product('n_default', 'better.n_loans')} < {exact_product('better.n_default', 'n_loans')}"
    return counts.selectExpr(
        "*",
        "lag(struct(score, n_loans, n_default)) OVER (PARTITION BY feature ORDER BY score) AS better",
    ).selectExpr(
        *counts.columns,
        "n_default / n_loans AS default_rate",
        f"coalesce(better.score > 0 AND {rate_decreases}, FALSE) AS is_inversion",
    )
