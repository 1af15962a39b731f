"""Tests for the full batch run (outputs, validation and reruns), source snapshots, config parsing and the CLI."""

import shutil
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from creditloom import cli
from creditloom.cohort.selection import CohortRule, GrainError
from creditloom.config import parse_config
from creditloom.financials.labels import LABEL_RULES, Rule
from creditloom.plans.batch import full_batch_run
from creditloom.plans.run import Run
from creditloom.plans.snapshot import (
    RELATIONAL_TABLES,
    IncompleteSnapshotError,
    get_snapshot_locations,
    source_snapshot,
)
from creditloom.screening.catalogue import Feature
from creditloom.settings import DEFAULT_SETTINGS, Settings
from creditloom.sources.inputs import Inputs
from creditloom.sources.locations import Files, Folders
from creditloom.sources.published import PublishedTable
from creditloom.sources.schemas import SchemaError
from tests.support.compare import assert_same_rows, index_by_key
from tests.support.rows import loan, write_inputs

TABLES = (
    "development_base",
    "bank_features",
    "workbook_features",
    "combined_bank_features",
    "financial_features",
    "grade_features",
    "bureau_features",
    "bureau_enquiry_features",
    "screening_report",
)
REJECT_TABLES = (
    "rejected_workbooks",
    "unresolved_holders",
    "bureau_loan_feed_rejects",
    "bureau_borrower_feed_rejects",
)


def run_and_list_updated_tables(run, settings=DEFAULT_SETTINGS):
    """Run the batch and return the names of the tables that have a new version."""
    previous_versions = {name: run.table(name).version() for name in TABLES}
    full_batch_run(run.spark, run.inputs, run.output, settings)
    return {
        name for name in TABLES if run.table(name).version() != previous_versions[name]
    }


def test_batch_resumes_after_failure_and_rebuilds_only_stale_tables(
    spark, awkward, tmp_path, monkeypatch
):
    run = Run(spark, shutil.copytree(awkward.folder, tmp_path / "in"), tmp_path / "out")
    original_commit = PublishedTable._commit

    def fail_on_bank_features(table, *args):
        if table.path == f"{run.output}/bank_features":
            raise OSError("power cut")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(PublishedTable, "_commit", fail_on_bank_features)
        run_and_list_updated_tables(run)
    assert run.table("bank_features").version() is None
    assert run_and_list_updated_tables(run) == {
        "bank_features",
        "combined_bank_features",
        "screening_report",
    }

    summary = index_by_key(full_batch_run(spark, run.inputs, run.output), "table_name")
    assert set(summary) == set(TABLES) and all(
        run.table(name).version().number == 1 for name in TABLES
    )
    for name in TABLES:
        expected = awkward.defined(name)
        assert_same_rows(run.table(name).read(), expected)
        n_defaults = (
            pc.sum(expected["def_ind"]).as_py()
            if "def_ind" in expected.column_names
            else None
        )
        n_nulls = sum(column.null_count for column in expected.columns)
        assert list(summary[name].values()) == [
            name,
            len(expected),
            n_defaults,
            n_nulls,
        ]
    for name in REJECT_TABLES:
        assert not run.table(name).read().isEmpty()

    pq.write_table(awkward.input("grades").slice(5), tmp_path / "in" / "grades.parquet")
    assert run_and_list_updated_tables(run) == {"grade_features", "screening_report"}
    rate_dependent_tables = {
        "bank_features",
        "workbook_features",
        "combined_bank_features",
        "screening_report",
    }
    assert (
        run_and_list_updated_tables(run, Settings(rates={"USD": 1.4}))
        == rate_dependent_tables
    )


def test_batch_writes_nothing_if_any_input_fails_schema_validation(spark, tmp_path):
    folder = write_inputs(tmp_path / "in", loans=[loan(1)])
    shutil.copy(f"{folder}/members.parquet", f"{folder}/aliases.parquet")
    with pytest.raises(SchemaError, match="aliases: borrower_name is missing"):
        full_batch_run(spark, folder, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_cohort_with_duplicate_loan_is_not_published(spark, tmp_path):
    run = Run(
        spark,
        write_inputs(tmp_path / "in", loans=[loan(1), loan(2, loan_code="L1")]),
        tmp_path / "out",
    )
    with pytest.raises(GrainError, match="L1"):
        run_and_list_updated_tables(run)
    assert run.table("development_base").version() is None


def test_snapshot_round_trips_and_counts_nulls_and_nans(awkward, tmp_path):
    counts = index_by_key(
        source_snapshot(awkward.spark, awkward.folder, tmp_path),
        "source_table",
        "column_name",
    )
    snapshot = Inputs(locations=get_snapshot_locations(str(tmp_path)))
    for table in RELATIONAL_TABLES:
        source = awkward.input(table)
        assert_same_rows(snapshot.read(awkward.spark, table), source, tolerance=0)
        for name, column in zip(source.column_names, source.columns):
            n_nan = sum(value != value for value in column.to_pylist())
            assert list(counts.pop((table, name)).values())[2:] == [
                len(source),
                column.null_count,
                n_nan,
            ]
    assert not counts


def test_incomplete_snapshot_is_not_published(spark, tmp_path, monkeypatch):
    run = Run(
        spark, write_inputs(tmp_path / "in", loans=[loan(1), loan(2)]), tmp_path / "out"
    )
    original_write = PublishedTable._write

    def write_truncated(table, df):
        return original_write(
            table, df.limit(1) if table.path.startswith(run.output) else df
        )

    monkeypatch.setattr(PublishedTable, "_write", write_truncated)
    with pytest.raises(
        IncompleteSnapshotError, match="loans has 2 rows, but its copy 1"
    ):
        source_snapshot(spark, run.inputs, run.output)
    assert run.table("snapshot/loans").version() is None


def test_config_overrides_only_specified_settings():
    settings, locations = parse_config("""
        rates = { USD = 1.4 }
        features = [{ family = "bank", name = "balance_sgd_min", higher_is_better = true }]
        cohort = { products = [8], cutoff = 2018-12-31 }
        label_rules.income = { rules = [{ metric = "revenue", fragments = ["turnover"] }] }
        inputs.loans = { path = "loans.csv", format = "csv" }
        inputs.bank_workbooks = { kind = "folders", path = "officers" }
        """)
    assert settings.cohort == CohortRule(products=(8,), cutoff=datetime(2018, 12, 31))
    assert (settings.rates, settings.features) == (
        {"USD": 1.4},
        (Feature("bank", "balance_sgd_min", True),),
    )
    assert settings.label_rules["income"].rules == (Rule("revenue", ("turnover",)),)
    assert settings.label_rules["balance"] == LABEL_RULES["balance"]
    assert locations == {
        "loans": Files("loans.csv", "csv"),
        "bank_workbooks": Folders("officers"),
    }
    assert parse_config("") == (DEFAULT_SETTINGS, {})
    with pytest.raises(TypeError, match="ratez"):
        parse_config("ratez = 1")


@pytest.mark.parametrize(
    "job, n_rows", [("development_base", 1), ("cohort_default_rates", 6)]
)
def test_cli_publishes_job_result(spark, tmp_path, capsys, job, n_rows):
    run = Run(
        spark,
        write_inputs(tmp_path / "in", loans=[loan(1), loan(2, product_id=77)]),
        tmp_path / "out",
    )
    config_path = tmp_path / "study.toml"
    config_path.write_text("cohort.products = [77]")
    cli.main(
        [
            job,
            "--input",
            run.inputs.root,
            "--output",
            run.output,
            "--config",
            str(config_path),
            "--show",
            "9",
        ]
    )
    assert run.table(job).read().count() == n_rows
    assert "|77 " in capsys.readouterr().out


@pytest.mark.parametrize(
    "flag", [["--from-sheets"], ["--every", "5 minutes"], ["--files-per-batch", "1"]]
)
def test_cli_rejects_flag_unsupported_by_job(tmp_path, capsys, flag):
    with pytest.raises(SystemExit):
        cli.main(["bank_features", "--output", str(tmp_path), *flag])
    assert f"bank_features has no use for {flag[0]}" in capsys.readouterr().err
