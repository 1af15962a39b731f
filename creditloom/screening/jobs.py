"""Jobs that build features from the raw inputs and evaluate them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.bureau.jobs import build_borrower_feed_features
from creditloom.cohort.selection import check_one_row_per_loan
from creditloom.financials.jobs import (
    build_financial_features,
    build_known_financial_features,
    materialise_cohort_versions,
)
from creditloom.operators.lineage import materialise
from creditloom.plans.run import Run, Source
from creditloom.screening import (
    accuracy,
    bins,
    curves,
    quality,
    redundancy,
    uncertainty,
)
from creditloom.screening.approximate import screen_approximately
from creditloom.screening.catalogue import (
    WORKBOOK_FEATURES,
    unpivot_features,
    filter_by_family,
)
from creditloom.screening.matrix import (
    FAMILIES,
    FAMILIES_AS_ENTERED,
    FAMILIES_FROM_SHEETS,
    FAMILIES_FROM_STORED,
    POINT_IN_TIME_FAMILIES,
    build_matrix,
    build_cohort_matrix,
)
from creditloom.settings import DEFAULT_SETTINGS, Settings


def _load_feature_matrix(
    spark: SparkSession, source: Source, settings: Settings, stored: bool = False
) -> DataFrame:
    return build_cohort_matrix(
        Run(spark, source, settings=settings),
        families=FAMILIES_FROM_STORED if stored else FAMILIES,
    )


def _load_cumulative_counts(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return accuracy.cumulative_counts_by_risk(
        unpivot_features(
            _load_feature_matrix(spark, source, settings), settings.features
        )
    )


def screening_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    from_sheets: bool = False,
) -> DataFrame:
    """Publish the accuracy ratio and coverage of every feature.

    A ratio of 1 means perfect separation in the expected direction, 0 is no better than random, and a negative
    ratio means the direction is reversed. Loans with a missing value are counted but not compared.
    With ``from_sheets``, grades are read directly from the spreadsheets instead of the grade table.
    """
    run = Run(spark, source, output, settings)
    matrix_df = build_cohort_matrix(
        run, families=FAMILIES_FROM_SHEETS if from_sheets else FAMILIES
    )
    return run.publish(
        "screening_report", accuracy.screen(matrix_df, settings.features)
    )


def grade_sheet_screening(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the accuracy ratios of the grade features read from the spreadsheets, and list the rejected sheets.

    No grade table is needed. A loan with multiple entries gets its worst values, regardless of which sheet is newer.
    """
    run = Run(spark, source, output, settings)
    features = filter_by_family(settings.features, "grade")
    report_df = accuracy.screen(
        build_cohort_matrix(run, features, FAMILIES_FROM_SHEETS), features
    )
    return run.publish("grade_sheet_screening", report_df.drop("family"))


def screening_report_known_at_decision(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen every feature point-in-time, excluding statement lines and bureau reports entered after the decision.

    Uses the same features as ``screening_report``, built from fewer records; undated records are treated as late.
    This estimates a feature's predictive power on new applications, where post-decision data is not available.
    """
    matrix_df = build_cohort_matrix(
        Run(spark, source, settings=settings), families=POINT_IN_TIME_FAMILIES
    )
    return accuracy.screen(matrix_df, settings.features)


def approx_screening_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen every feature without sorting the loans. Each ratio has an error bound of at most 0.01."""
    return screen_approximately(
        _load_feature_matrix(spark, source, settings), settings.features
    )


def bank_feature_screening(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the six-month bank-statement features by how well they predict default."""
    features = filter_by_family(settings.features, "bank")
    report_df = accuracy.screen(
        build_cohort_matrix(Run(spark, source, settings=settings), features), features
    )
    return accuracy.with_rank(report_df).drop("family", "higher_is_better")


def workbook_feature_screening(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen the workbook features without assuming a direction: a positive ratio means higher is riskier."""
    features = [
        feature for feature in WORKBOOK_FEATURES if feature.name.endswith("_l6m")
    ]
    report_df = accuracy.screen(
        build_cohort_matrix(Run(spark, source, settings=settings), features), features
    )
    return report_df.selectExpr(
        "feature", "accuracy_ratio AS raw_accuracy_ratio", *accuracy.COVERAGE_COLUMNS
    )


def borrower_feed_screening(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen the bureau features built from the borrower-keyed feed, to assess whether that feed is worth using."""
    run = Run(spark, source, settings=settings)
    loans_df = materialise(build_borrower_feed_features(run, run.cohort))
    return accuracy.screen(
        loans_df, filter_by_family(settings.features, "bureau")
    ).drop("family", "higher_is_better")


def screening_by_segment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen every feature per origination year and per product, to check that its predictive power is stable."""
    return accuracy.screen_segments(
        _load_feature_matrix(spark, source, settings, stored=True), settings.features
    )


def loan_feature_matrix(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the modelling table: one row per cohort loan, with its label and untransformed feature values."""
    run = Run(spark, source, output, settings)
    non_null_count_expr = " + ".join(
        f"int({feature.name} IS NOT NULL)" for feature in settings.features
    )
    matrix_df = build_matrix(run, run.cohort, settings.features).selectExpr(
        "*", f"{non_null_count_expr} AS n_features"
    )
    return run.table("loan_feature_matrix").replace(
        matrix_df, check=partial(check_one_row_per_loan, cohort=run.cohort)
    )


def feature_values(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per cohort loan and feature, with the value and a ``risk`` score where higher is worse."""
    run = Run(spark, source, settings=settings)
    return unpivot_features(
        build_matrix(run, run.cohort, settings.features), settings.features, "loan_code"
    )


def cumulative_accuracy_profiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each feature's CAP curve: the share of defaults captured by the riskiest 1 to 100 percent of loans."""
    return curves.compute_cap_curves(_load_cumulative_counts(spark, source, settings))


def feature_best_cutoffs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the single cutoff on each feature that best separates defaulted from repaid loans."""
    return curves.find_best_cutoffs(
        _load_cumulative_counts(spark, source, settings), settings.features
    )


def monotone_default_curves(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group each feature's values into bands with strictly increasing default rates, for monotonic scorecard bins."""
    return curves.fit_monotonic_bands(
        accuracy.count_by_risk(
            unpivot_features(
                _load_feature_matrix(spark, source, settings), settings.features
            )
        )
    )


def single_feature_logistic_fits(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a univariate logistic regression of default on each feature's rank, so that effect sizes are comparable."""
    return curves.fit_logistic_curves(
        _load_cumulative_counts(spark, source, settings), settings.features
    )


def accuracy_ratio_standard_errors(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each accuracy ratio's standard error and 95% confidence interval, treating loans as independent."""
    return uncertainty.compute_delong_errors(
        _load_cumulative_counts(spark, source, settings), settings.features
    )


def bootstrap_accuracy_ratios(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bootstrap each accuracy ratio's confidence interval by resampling borrowers, whose loans share source data."""
    return uncertainty.bootstrap(
        _load_feature_matrix(spark, source, settings), settings.features, settings.seed
    )


def feature_evidence_bins(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bin each feature into deciles plus a missing-value bin, with weight of evidence and information value."""
    return bins.compute_woe_bins(_load_cumulative_counts(spark, source, settings))


def feature_stability(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure each feature's distribution drift (PSI) between the latest period and earlier loans."""
    return bins.compute_psi(
        _load_feature_matrix(spark, source, settings),
        settings.features,
        settings.recent_from,
    )


def feature_rank_correlations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the rank correlation of every pair of features, to identify redundant features."""
    return redundancy.rank_correlations(
        _load_feature_matrix(spark, source, settings, stored=True), settings.features
    )


def feature_shortlist(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the most predictive features, dropping weak ones and those highly correlated with a stronger one."""
    return redundancy.shortlist_features(
        _load_feature_matrix(spark, source, settings), settings.features
    )


def feature_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each feature for defaulted and for repaid loans, to detect missing values, infinities and outliers."""
    return quality.profile(
        _load_feature_matrix(spark, source, settings), settings.features
    )


def evidence_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which data sources cover the cohort's loans, and whether a missing source is associated with default."""
    features = [
        *WORKBOOK_FEATURES,
        *(feature for feature in settings.features if feature.family != "workbook"),
    ]
    run = Run(spark, source, settings=settings)
    return quality.coverage(build_matrix(run, run.cohort, features), features)


def lookahead_leak_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how figures entered after the decision affect each financial ratio and its predictive power."""
    run = Run(spark, source, settings=settings)
    versions = materialise_cohort_versions(run, run.cohort)
    hindsight_df = build_financial_features(run, run.cohort, versions)
    point_in_time_df = build_known_financial_features(run, run.cohort, versions)
    return quality.hindsight_effect(
        hindsight_df, point_in_time_df, filter_by_family(settings.features, "financial")
    )


def late_evidence_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how records entered after the decision affect each bank, grade and bureau feature and its predictive power.

    A statement is available from its document's earliest entry time. Records with no entry time are treated as late.
    """
    run = Run(spark, source, settings=settings)
    features = [
        feature
        for feature in settings.features
        if feature.family in ("bank", "grade", "bureau")
    ]
    hindsight_df, point_in_time_df = (
        build_matrix(run, run.cohort, features, families=families)
        for families in (FAMILIES, FAMILIES_AS_ENTERED)
    )
    return quality.hindsight_effect(hindsight_df, point_in_time_df, features)
