"""Jobs that process folders of bank-analysis workbooks. Invalid files are reported and never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.bank.features import KEY_FEATURES
from creditloom.bank.jobs import build_bank_features, read_observations
from creditloom.bank.statements import filter_before_decision
from creditloom.operators.joins import join_features
from creditloom.operators.lineage import materialise
from creditloom.plans.run import Run, Source
from creditloom.settings import DEFAULT_SETTINGS, Settings
from creditloom.sources import spreadsheets
from creditloom.sources.inputs import Inputs
from creditloom.sources.locations import OwnedFolders
from creditloom.workbooks import accounts, audits, features, holders, places
from creditloom.workbooks.layout import HEADER_LABELS


def read_workbooks(run: Run) -> DataFrame:
    """Read, decode and validate the run's workbook files."""
    return accounts.decode_workbooks(run.read("bank_workbooks"))


def read_months(run: Run) -> DataFrame:
    """Read the monthly account metrics from the run's workbook files."""
    return accounts.extract_account_months(read_workbooks(run))


def build_borrower_months(run: Run, months: DataFrame) -> DataFrame:
    """Aggregate account ``months`` into totals and shares per borrower and date."""
    totals_df = features.sum_by_borrower_month(
        months, run.read("aliases"), run.settings.rates
    )
    return features.with_shares(totals_df, run.settings.on_zero)


def build_workbook_rejects(run: Run, workbooks_df: DataFrame) -> dict[str, DataFrame]:
    """Build the reject tables that list which files in ``workbooks_df`` are excluded, and why."""
    return {
        "rejected_workbooks": spreadsheets.get_rejected_files(workbooks_df),
        "unresolved_holders": holders.unresolved_holders(
            workbooks_df, run.read("aliases")
        ),
    }


def build_workbook_features(
    run: Run, cohort: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return ``cohort`` with its workbook features, and the reject tables. Each file is decoded only once."""
    workbooks_df, months = accounts.extract_files_and_months(run.read("bank_workbooks"))
    features_df = features.with_workbook_features(
        cohort, build_borrower_months(run, months), run.settings.on_zero
    )
    return features_df, build_workbook_rejects(run, workbooks_df)


def build_plain_workbook_features(run: Run, cohort: DataFrame) -> DataFrame:
    """Build the same features as ``build_workbook_features`` in a single pass, without the reject tables."""
    return features.with_workbook_features(
        cohort, build_borrower_months(run, read_months(run)), run.settings.on_zero
    )


def join_bank_features(
    workbook_features_df: DataFrame, bank_features_df: DataFrame
) -> DataFrame:
    """Join the key bank statement features to the workbook features on ``loan_code``."""
    return join_features(
        workbook_features_df,
        bank_features_df.select("loan_code", *KEY_FEATURES),
        ["loan_code"],
    )


def workbook_cells(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish one row per non-empty workbook cell, and list the unreadable files."""
    run = Run(spark, source, output)
    decoded_df = materialise(spreadsheets.decode(run.read("bank_workbooks")))
    rejects = {"unreadable_workbooks": spreadsheets.get_unreadable_files(decoded_df)}
    return run.publish(
        "workbook_cells", spreadsheets.explode_cells(decoded_df), rejects
    )


def workbook_register(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish one row per file with its credit officer, file number, status and account header."""
    run = Run(spark, source, output)
    numbered_df = read_workbooks(run).join(
        accounts.assign_file_numbers(run.read("bank_workbooks")), "path", "left"
    )
    register_df = numbered_df.selectExpr(
        "path", "credit_officer", "file_no", "status", *HEADER_LABELS.values()
    )
    return run.publish("workbook_register", register_df)


def workbook_account_months(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the 30 metrics of all valid workbooks per account and month, without currency conversion."""
    run = Run(spark, source, output)
    months = accounts.with_file_numbers(read_months(run), run.read("bank_workbooks"))
    return run.publish("workbook_account_months", months)


def _load_places_and_files(
    run: Run, locations: places.Locations | None, in_table: bool
) -> tuple[DataFrame, DataFrame]:
    if locations is not None and in_table:
        locations_df = places.build_locations_df(run.spark, locations, on_disk=False)
        return locations_df, places.filter_files_by_location(
            run.read("bank_workbooks"), locations_df
        )
    input_location = (
        run.inputs.location("bank_workbooks")
        if locations is None
        else OwnedFolders(locations)
    )
    if not isinstance(input_location, OwnedFolders):
        return places.discover_folders(run.read("bank_workbooks"))
    files_df = Inputs(locations={"bank_workbooks": input_location}).read(
        run.spark, "bank_workbooks"
    )
    return (
        places.build_locations_df(run.spark, input_location.places, on_disk=True),
        files_df,
    )


def workbook_folder_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    locations: places.Locations | None = None,
    in_table: bool = False,
) -> DataFrame:
    """Load workbooks from the given folders or individual files, and summarize the load status per folder.

    ``locations`` are (path, owner) pairs. Paths refer to the file system, or to the files table if ``in_table`` is
    set. They default to the configured locations, or else to every folder in that table. Besides the summary, the
    job publishes the account months, the files that were not loaded, and the locations without a valid workbook.
    """
    run = Run(spark, source, output)
    locations_df, files_df = _load_places_and_files(run, locations, in_table)
    workbooks_df, months = accounts.extract_files_and_months(files_df)
    detail_tables = {
        "loaded_account_months": accounts.with_file_numbers(months, files_df),
        "files_not_loaded": workbooks_df.filter("status != 'ok'").select(
            "path", "credit_officer", "status", "reason"
        ),
        "locations_without_workbooks": places.find_unusable_locations(
            locations_df, workbooks_df
        ),
    }
    return run.publish(
        "workbook_folder_load",
        places.summarize_folders(workbooks_df, months),
        detail_tables,
    )


def holder_name_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Report which holder names the alias list resolves, and which are ambiguous, placeholders or unlisted."""
    run = Run(spark, source)
    resolved_df = holders.resolve_holders(read_workbooks(run), run.read("aliases"))
    return holders.with_company_names(resolved_df, run.read("members"))


def holder_name_suggestions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest members with a similar name for each account holder, to avoid manual alias lookups."""
    run = Run(spark, source)
    return holders.suggest_members(
        holders.count_holder_names(read_workbooks(run)),
        run.read("members"),
        seed=settings.seed,
    )


def workbook_borrower_months(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each borrower's workbook accounts per date in SGD, with the cash, cheque and card shares."""
    run = Run(spark, source, settings=settings)
    return build_borrower_months(run, read_months(run))


def workbook_loan_months(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each cohort loan, return all of the borrower's workbook months before the decision month."""
    run = Run(spark, source, settings=settings)
    return features.build_loan_months(
        run.cohort, build_borrower_months(run, read_months(run))
    )


def workbook_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the cohort with 35 six-month workbook features, along with the reject tables.

    Workbooks belong to a borrower, so one file can contribute to several loans.
    """
    run = Run(spark, source, output, settings)
    return run.publish("workbook_features", *build_workbook_features(run, run.cohort))


def combined_bank_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the workbook features with the nine key statement features. Nulls are not filled across sources."""
    run = Run(spark, source, output, settings)
    workbook_features_df, rejects = build_workbook_features(run, run.cohort)
    combined_df = join_bank_features(
        workbook_features_df, build_bank_features(run, run.cohort)
    )
    return run.publish("combined_bank_features", combined_df, rejects)


def repeated_workbook_months(spark: SparkSession, source: Source) -> DataFrame:
    """Find account months that are duplicated across files and therefore counted more than once in the features."""
    return audits.find_duplicate_months(read_months(Run(spark, source)))


def bank_source_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile statement deposits with workbook credits for each lookback month of each cohort loan."""
    run = Run(spark, source, settings=settings)
    loan_months_df = features.build_loan_months(
        run.cohort, build_borrower_months(run, read_months(run))
    )
    return audits.reconcile(
        filter_before_decision(read_observations(run), run.cohort), loan_months_df
    )
