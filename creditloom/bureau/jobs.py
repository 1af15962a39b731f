"""Jobs that process the two credit-bureau feeds: one keyed by loan, the other by borrower and request date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.bureau import entries, features, network, people
from creditloom.bureau.entries import BORROWER_FEED, LOAN_FEED, Feed
from creditloom.bureau.reports import (
    ENQUIRY_KEYS,
    HEADER_FIELDS,
    union_feeds,
    parse_headers,
    parse_reports,
)
from creditloom.operators.joins import prefilter_by_keys
from creditloom.operators.lineage import materialise
from creditloom.operators.parallel import repartition_small_scan
from creditloom.plans.run import Run, Source
from creditloom.settings import DEFAULT_SETTINGS, Settings


def read_report_summaries(run: Run, feed: Feed) -> DataFrame:
    """Read, parse and summarise the reports in ``feed``."""
    return features.summarise_reports(
        parse_reports(repartition_small_scan(run.read(feed.table)))
    )


def read_subject_features(run: Run, feed: Feed) -> DataFrame:
    """Read ``feed`` and compute the features for each subject."""
    return features.compute_person_features(
        read_report_summaries(run, feed), feed, run.settings.on_zero
    )


def read_enquiries(run: Run) -> DataFrame:
    """Read and union the raw rows of both feeds."""
    return repartition_small_scan(
        union_feeds(*run.read_all(LOAN_FEED.table, BORROWER_FEED.table))
    )


def build_person_features(
    run: Run, feed: Feed
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return a feed's per-subject features and its rejects, parsing each report only once."""
    summaries_df = materialise(read_report_summaries(run, feed))
    rejects = {f"{feed.table}_rejects": entries.build_rejects(summaries_df, feed)}
    return (
        features.compute_person_features(summaries_df, feed, run.settings.on_zero),
        rejects,
    )


def build_bureau_features(
    run: Run, cohort: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return ``cohort`` with the loan feed features added, along with the feed's rejects."""
    person_features_df, rejects = build_person_features(run, LOAN_FEED)
    return (
        features.with_bureau_features(cohort, person_features_df).drop("n_individuals"),
        rejects,
    )


def _read_cohort_summaries(run: Run, cohort: DataFrame) -> DataFrame:
    loan_feed_df = prefilter_by_keys(
        repartition_small_scan(run.read(LOAN_FEED.table)),
        cohort.selectExpr("id AS loan_id"),
    )
    return features.summarise_reports(parse_reports(loan_feed_df))


def _with_pooled_features(
    run: Run, cohort: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    return features.with_bureau_features(
        cohort,
        features.compute_person_features(summaries_df, LOAN_FEED, run.settings.on_zero),
    )


def build_pooled_features(run: Run, cohort: DataFrame) -> DataFrame:
    """Like ``build_bureau_features``, but in a single pass and without collecting rejects."""
    return _with_pooled_features(run, cohort, _read_cohort_summaries(run, cohort))


def build_known_pooled_features(run: Run, cohort: DataFrame) -> DataFrame:
    """Add point-in-time bureau features to ``cohort``, using all reports received by each loan's decision time."""
    summaries_df = materialise(_read_cohort_summaries(run, cohort).drop("blob"))
    return _with_pooled_features(
        run, cohort, features.filter_received_by_decision(cohort, summaries_df)
    )


def build_latest_enquiry_features(run: Run, cohort: DataFrame) -> DataFrame:
    """Add features to ``cohort`` from each person's latest report as of the decision time."""
    summaries_df = features.get_latest_report_summaries(
        cohort, repartition_small_scan(run.read(LOAN_FEED.table))
    )
    person_features_df = features.compute_person_features(
        summaries_df, LOAN_FEED, run.settings.on_zero, newest=True, keep_blank=True
    )
    return features.with_bureau_features(cohort, person_features_df)


def build_borrower_feed_features(run: Run, cohort: DataFrame) -> DataFrame:
    """Add features to ``cohort`` from each borrower's latest bureau request as of the decision date."""
    return features.with_latest_request_features(
        cohort, read_subject_features(run, BORROWER_FEED)
    )


def _publish_balances(run: Run, feed: Feed, table_name: str) -> DataFrame:
    balances_df, invalid_months_df = entries.rank_balances_by_month(
        parse_reports(repartition_small_scan(run.read(feed.table))), feed
    )
    return run.publish(
        table_name, balances_df, {f"{feed.table}_junk_months": invalid_months_df}
    )


def bureau_enquiry_intake(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the status and header of every report in both feeds, and write unusable reports to a rejects table."""
    run = Run(spark, source, output)
    enquiries_df = materialise(
        parse_reports(read_enquiries(run)).selectExpr(
            *ENQUIRY_KEYS,
            "status",
            *HEADER_FIELDS,
            "IF(status IN ('no_report', 'bad_json'), NULL, size(accounts)) AS n_accounts",
            "IF(status IN ('no_report', 'bad_json'), NULL, size(balances)) AS n_balances",
            "IF(status = 'ok', NULL, blob) AS blob",
        )
    )
    rejects = {
        "rejected_bureau_reports": enquiries_df.filter("status != 'ok'").select(
            *ENQUIRY_KEYS, "status", "blob"
        )
    }
    return run.publish("bureau_enquiry_intake", enquiries_df.drop("blob"), rejects)


def bureau_open_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """List every open credit account in both feeds with its last six months of history."""
    reports_df = parse_reports(read_enquiries(Run(spark, source)))
    return reports_df.selectExpr(
        *ENQUIRY_KEYS, *HEADER_FIELDS, f"inline({entries.OPEN_ACCOUNTS})"
    )


def bureau_loan_balances(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the loan feed's monthly unsecured balances per person, oldest first, and its invalid-month rejects.

    Placeholders and negative balances are dropped before the months are numbered.
    """
    return _publish_balances(
        Run(spark, source, output), LOAN_FEED, "bureau_loan_balances"
    )


def bureau_borrower_balances(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the borrower feed's monthly unsecured balances per person, oldest first, and its invalid-month rejects.

    Negative balances are kept, and placeholders keep their month position with a null balance.
    """
    return _publish_balances(
        Run(spark, source, output), BORROWER_FEED, "bureau_borrower_balances"
    )


def bureau_individual_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute debt, partial payments, cash advances and worst delinquency for each person on each loan."""
    return read_subject_features(Run(spark, source, settings=settings), LOAN_FEED)


def bureau_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the cohort with 13 bureau features, taking the worst value of each among the loan's directors."""
    run = Run(spark, source, output, settings)
    return run.publish("bureau_features", *build_bureau_features(run, run.cohort))


def bureau_enquiry_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the 13 bureau features per borrower, request date and person from the borrower feed."""
    run = Run(spark, source, output, settings)
    return run.publish(
        "bureau_enquiry_features", *build_person_features(run, BORROWER_FEED)
    )


def bureau_features_latest_enquiry(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the five key bureau features from each director's latest report as of the decision time.

    Unlike ``bureau_features``, this does not pool enquiries or use reports received after the decision.
    """
    run = Run(spark, source, settings=settings)
    loans_df = build_latest_enquiry_features(run, run.cohort)
    return loans_df.selectExpr(
        "loan_code", "def_ind", "n_individuals", *features.KEY_FEATURES
    )


def borrower_feed_loan_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the five key bureau features and the age of the borrower's latest request for each cohort loan."""
    run = Run(spark, source, settings=settings)
    return build_borrower_feed_features(run, run.cohort).selectExpr(
        "loan_code",
        "def_ind",
        "cbs_request_date",
        "age_days",
        "n_individuals",
        *features.KEY_FEATURES,
    )


def bureau_grade_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Count bureau grade transitions between each person's consecutive enquiry dates, across both feeds."""
    return people.count_grade_migrations(
        parse_headers(read_enquiries(Run(spark, source)))
    )


def approx_distinct_individuals(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct people checked per month and over the trailing twelve months."""
    return people.estimate_distinct_people(
        parse_headers(read_enquiries(Run(spark, source)))
    )


def connected_borrower_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group borrowers into connected components by shared directors, with loan and default counts per group."""
    run = Run(spark, source)
    edges_df = network.build_director_edges(
        parse_headers(read_enquiries(run)), run.read("loans")
    )
    return network.find_borrower_groups(
        edges_df, run.read("loans"), settings.cohort.default_statuses
    )


def default_proximity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the shared-director hops from each borrower to the nearest defaulted borrower."""
    run = Run(spark, source)
    edges_df = network.build_director_edges(
        parse_headers(read_enquiries(run)), run.read("loans")
    )
    return network.compute_hops_to_default(
        edges_df, run.read("loans"), settings.cohort.default_statuses
    )
