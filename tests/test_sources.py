"""Test schema enforcement, input locations and published tables."""

import os
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from creditloom.sources.inputs import Inputs, create_literal_df
from creditloom.sources.locations import (
    CatalogTable,
    DatabaseTable,
    Files,
    Folders,
    Published,
)
from creditloom.sources.published import MAX_VERSION_FOLDERS, PublishedTable
from creditloom.sources.schemas import SchemaError, enforce_schema
from tests.support.compare import assert_same_rows, index_by_key
from tests.support.rows import create_input_df, loan

LOANS = [loan(1, amount=2.5), loan(2, None, borrower_id=None, grade='A, "B"')]


def read(spark, table_name, location):
    return Inputs(locations={table_name: location}).read(spark, table_name)


def test_schema_error_lists_all_mismatches(spark):
    with pytest.raises(
        SchemaError, match="members: id is string, not bigint; company_name is missing"
    ):
        enforce_schema(spark.sql("SELECT '1' AS id"), "members")


def test_enforce_schema_widens_types_and_drops_extra_columns(spark):
    source_df = spark.sql(
        """SELECT 0 AS extra, 'L1' AS loan_code, DATE '2019-01-01' AS date, 'x' AS level_3,
        1.25 AS value, TIMESTAMP_NTZ '2019-01-01' AS created_time"""
    )
    conformed_df = enforce_schema(source_df, "balance_sheet")
    assert conformed_df.dtypes == create_input_df(spark, "balance_sheet", []).dtypes
    assert conformed_df.first()[:4] == ("L1", date(2019, 1, 1), "x", 1.25)


def test_input_without_location_raises(spark):
    with pytest.raises(ValueError, match="no location is given for loans"):
        Inputs().read(spark, "loans")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_reads_supported_file_formats(spark, tmp_path, file_format):
    create_input_df(spark, "loans", LOANS).write.save(
        str(tmp_path / "loans"), file_format, header=True
    )
    assert_same_rows(
        read(spark, "loans", Files(str(tmp_path / "loans"), file_format)),
        create_input_df(spark, "loans", LOANS),
    )


@pytest.mark.parametrize(
    "content", ["id,company_name\nseven,Acme\n", "number,company_name\n7,Acme\n"]
)
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "members.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read(spark, "members", Files(str(tmp_path / "members.csv"), "csv")).collect()


def test_catalog_tables_are_read_and_fingerprinted_by_content(spark):
    inputs = Inputs(locations={"loans": CatalogTable("loan_book")})
    fingerprints = []
    for rows in (
        LOANS,
        LOANS[::-1],
        [LOANS[0] | {"amount": None, "applied_amount": 2.5}, LOANS[1]],
    ):
        create_input_df(spark, "loans", rows).createOrReplaceTempView("loan_book")
        assert_same_rows(
            inputs.read(spark, "loans"), create_input_df(spark, "loans", rows)
        )
        fingerprints.append(inputs.fingerprint(spark, "loans"))
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_jdbc_reads_are_partitioned_by_column_range(spark):
    session = Mock(
        **{
            "read.load.side_effect": [
                spark.sql("SELECT 1, 2"),
                create_input_df(spark, "loans", LOANS),
            ]
        }
    )
    # The JDBC URL and password are dummy values; no connection is opened.
    location = DatabaseTable(
        "jdbc:postgresql://db.invalid/x", "loans", "id", 4, {"password": "made-up"}
    )
    assert read(session, "loans", location).count() == 2
    expected_options = {
        "format": "jdbc",
        "partitionColumn": "id",
        "lowerBound": 1,
        "upperBound": 2,
        "numPartitions": 4,
    }
    assert expected_options.items() <= session.read.load.call_args.kwargs.items()
    assert "made-up" not in repr(location)


def test_folders_are_read_with_relative_paths(spark, tmp_path):
    paths = ["Zoë Oré/a b%20 (2).xlsx", "Ann/old/c.xlsx", "Ann/~$d.xlsx", "loose.pdf"]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(path.encode())
    files = index_by_key(read(spark, "bank_workbooks", Folders(f"{tmp_path}/")), "path")
    assert {path: row["content"].decode() for path, row in files.items()} == dict(
        zip(paths, paths)
    )


@pytest.fixture
def table(spark, tmp_path):
    return PublishedTable(spark, str(tmp_path / "table"))


def create_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key int, value string")


def list_files_recursively(folder):
    return {
        os.path.join(parent, name)
        for parent, _, names in os.walk(folder)
        for name in names
    }


def test_read_before_first_version_raises(table):
    assert table.version() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_old_files_for_existing_readers(spark, table):
    first_version_df = table.replace(create_key_value_df(spark, (1, "old")), stamp="a")
    files_before = list_files_recursively(table.path)
    table.replace(create_key_value_df(spark, (2, "new")), stamp="b")
    assert (
        first_version_df.collect(),
        table.read().collect(),
        table.version().stamp,
    ) == ([(1, "old")], [(2, "new")], "b")
    assert files_before < list_files_recursively(table.path)


def test_failed_write_or_check_keeps_previous_version(spark, table):
    def failing_check(written_df):
        raise ValueError(f"{written_df.count()} is too few")

    table.replace(create_key_value_df(spark, (1, "old")))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(9).selectExpr(
                "int(id) AS key", "string(assert_true(id < 8)) AS value"
            ),
            ["key"],
        )
    with pytest.raises(ValueError, match="1 is too few"):
        table.replace(create_key_value_df(spark, (2, "new")), check=failing_check)
    assert table.read().collect() == [(1, "old")]


def test_upsert_replaces_all_rows_with_matching_keys(spark, table):
    table.replace(create_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (2, "d")))
    table.upsert(create_key_value_df(spark, (1, "e"), (3, "f"), (3, "g")), ["key"])
    table.upsert(create_key_value_df(spark, (1, None)), ["key"])
    assert_same_rows(
        table.read(),
        create_key_value_df(spark, (1, None), (2, "c"), (2, "d"), (3, "f"), (3, "g")),
    )
    with pytest.raises(ValueError, match="keyed by"):
        table.append(create_key_value_df(spark, (4, "h")))


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, table):
    table.replace(spark.range(50_000).selectExpr("int(id) AS key", "'first' AS value"))
    base_folder = table.version().folders[0]
    for n in range(MAX_VERSION_FOLDERS + 3):
        table.upsert(create_key_value_df(spark, (0, str(n)), (n + 1, "once")), ["key"])
    folders = table.version().folders
    assert len(folders) <= MAX_VERSION_FOLDERS and folders[0] == base_folder
    assert dict(table.read().groupBy("value").count().collect()) == {
        str(n): 1,
        "once": n + 1,
        "first": 49_998 - n,
    }
    assert len(table.superseded_folders()) == MAX_VERSION_FOLDERS


def test_published_table_can_be_used_as_input(spark, table):
    inputs = Inputs(locations={"loans": Published(table.path)})
    table.replace(create_input_df(spark, "loans", LOANS))
    fingerprint_before = inputs.fingerprint(spark, "loans")
    table.append(create_input_df(spark, "loans", [loan(3)]))
    assert inputs.read(spark, "loans").count() == 3
    assert inputs.fingerprint(spark, "loans") != fingerprint_before
