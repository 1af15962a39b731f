"""Tests that streaming jobs match their reference results regardless of arrival order, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creditloom.jobs import JOBS
from creditloom.plans.run import Run
from creditloom.sources.inputs import Inputs
from creditloom.sources.locations import Files, Folders
from creditloom.sources.published import PublishedTable
from creditloom.streaming import jobs
from creditloom.streaming.batches import TriggerOptions
from tests.support.compare import assert_same_rows, to_records
from tests.support.rows import (
    build_analysis_rows,
    create_arrow_table,
    make_file_row,
    write_files,
    loan,
    report,
    build_xlsx,
    write_inputs,
)
from tests.support.scans import measure_scan_fraction, record_table_reads

STREAMED_INPUTS = {
    "stream_bank_features": ["bank_statements"],
    "stream_statement_upsert": ["balance_sheet", "income_statement"],
    "stream_workbook_intake": ["bank_workbooks"],
    "stream_bureau_behaviour": ["bureau_loan_feed"],
    "stream_enquiry_bursts": ["bureau_loan_feed"],
    "stream_loan_enquiry_match": ["loans", "bureau_loan_feed"],
    "stream_feed_quality": ["bureau_loan_feed"],
}


def append_stream_file(folder, table, rows):
    """Write ``rows`` as a new Parquet file in the source directory of a streamed table."""
    (folder / table).mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        folder / table / f"{len(list((folder / table).iterdir()))}.parquet",
    )
    return Files(str(folder / table))


def bumpy_run(spark, book, name, folder):
    """Run a stream on three shuffled chunks, failing on the second and adding the third before the restart."""
    shuffled_rows = {
        table: to_records(book.input(table)) for table in STREAMED_INPUTS[name]
    }
    for rows in shuffled_rows.values():
        random.Random(0).shuffle(rows)

    def write_chunk(chunk_index):
        return {
            table: append_stream_file(folder, table, rows[chunk_index::3])
            for table, rows in shuffled_rows.items()
        }

    inputs = Inputs(book.folder, write_chunk(0) | write_chunk(1))
    with pytest.raises(StreamingQueryException, match="power cut"):
        JOBS[name](
            spark, inputs, folder / "out", pace=TriggerOptions(files_per_batch=1)
        )
    write_chunk(2)
    return JOBS[name](spark, inputs, folder / "out").toArrow(), Run(
        spark, inputs, folder / "out"
    )


@pytest.fixture(scope="module")
def bumpy_runs(spark, awkward, tmp_path_factory):
    """Return a future of each stream's result and run, injecting a failure after its second micro-batch's first write."""
    original_upsert = PublishedTable.upsert
    failed_outputs = set()

    def upsert_then_fail_once(table, rows, keys, stamp=None):
        written_df = original_upsert(table, rows, keys, stamp)
        output_dir = table.path.rpartition("/")[0]
        if stamp == 1 and output_dir not in failed_outputs:
            failed_outputs.add(output_dir)
            raise OSError("power cut")
        return written_df

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(PublishedTable, "upsert", upsert_then_fail_once)
        folders = {name: tmp_path_factory.mktemp(name) for name in STREAMED_INPUTS}
        return {
            name: pool.submit(bumpy_run, spark, awkward, name, folder)
            for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", STREAMED_INPUTS)
def test_restarted_stream_processes_input_exactly_once(awkward, bumpy_runs, name):
    assert_same_rows(bumpy_runs[name].result()[0], awkward.defined(name))


@pytest.mark.parametrize(
    "name, rejects, query",
    [
        (
            "stream_statement_upsert",
            "stream_lines_without_key",
            "FROM (FROM balance_sheet UNION ALL FROM income_statement) WHERE loan_code || date || level_3 IS NULL",
        ),
        (
            "stream_workbook_intake",
            "stream_rejected_workbooks",
            "FROM workbook_register WHERE status NOT IN ('ok', 'skipped')",
        ),
        (
            "stream_bureau_behaviour",
            "stream_rejected_reports",
            "FROM intake WHERE feed = 'loan' AND status != 'ok'",
        ),
    ],
)
def test_rejected_records_are_written_exactly_once(
    awkward, bumpy_runs, name, rejects, query
):
    awkward.database.register("intake", awkward.defined("bureau_enquiry_intake"))
    assert (
        bumpy_runs[name].result()[1].table(rejects).read().count()
        == len(awkward.database.sql(query))
        > 0
    )


def test_late_arriving_enquiry_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_burst_sizes(*hours):
        timestamps = [datetime(2019, 1, 1) + timedelta(hours=hour) for hour in hours]
        feed = append_stream_file(
            tmp_path,
            "bureau_loan_feed",
            [{"created_time": ts, "blob": report()} for ts in timestamps],
        )
        bursts_df = jobs.stream_enquiry_bursts(
            spark, Inputs(locations={"bureau_loan_feed": feed}), tmp_path / "out"
        )
        return [row.n_enquiries for row in bursts_df.collect()]

    assert ingest_and_get_burst_sizes(0, 720, 720, 1441, 1442) == [2, 2]
    assert ingest_and_get_burst_sizes(1000, 0) == [5]


def test_ingests_new_workbooks_incrementally(spark, tmp_path):
    (tmp_path / "folders" / "Zoë Oré").mkdir(parents=True)
    static_input_dir = write_inputs(
        tmp_path / "in", aliases=[{"borrower_name": "ACME", "id": 1}]
    )
    inputs = Inputs(
        static_input_dir, {"bank_workbooks": Folders(str(tmp_path / "folders"))}
    )

    def ingest_and_count_account_months():
        return [
            row.n_account_months
            for row in jobs.stream_workbook_intake(
                spark, inputs, tmp_path / "out"
            ).collect()
        ]

    assert ingest_and_count_account_months() == []
    content = build_xlsx(Analysis=build_analysis_rows([date(2019, 1, 1)], {}))
    write_files(
        tmp_path / "folders",
        {"Zoë Oré/copy 1.xlsx": content, "Zoë Oré/empty.xlsx": b""},
    )
    assert ingest_and_count_account_months() == [1]
    write_files(
        tmp_path / "folders",
        dict.fromkeys(["Zoë Oré/_a.xlsx", "Zoë Oré/.a.xlsx", "_Bo/a.xlsx"], content),
    )
    assert ingest_and_count_account_months() == ingest_and_count_account_months() == [4]
    rejected_df = (
        Run(spark, inputs, tmp_path / "out").table("stream_rejected_workbooks").read()
    )
    assert [row.path for row in rejected_df.collect()] == ["Zoë Oré/empty.xlsx"]


def test_running_stream_discovers_new_files(spark, tmp_path, monkeypatch):
    content = build_xlsx(Analysis=build_analysis_rows([date(2019, 1, 1)], {}))
    original_upsert = PublishedTable.upsert
    static_input_dir = write_inputs(
        tmp_path / "in", aliases=[{"borrower_name": "ACME", "id": 1}]
    )
    inputs = Inputs(
        static_input_dir,
        {
            "bank_workbooks": Folders(
                write_files(tmp_path / "folders", {"Ann/a.xlsx": content})
            )
        },
    )

    def upsert_then_add_file_and_stop(table, rows, keys, stamp=None):
        written_df = original_upsert(table, rows, keys, stamp)
        if table.path == f"{tmp_path}/out/stream_workbook_intake":
            write_files(tmp_path / "folders", {"Ann/_b.xlsx": content})
            if written_df.first().n_account_months == 2:
                raise OSError("both have arrived")

    monkeypatch.setattr(PublishedTable, "upsert", upsert_then_add_file_and_stop)
    with pytest.raises(StreamingQueryException, match="both have arrived"):
        jobs.stream_workbook_intake(
            spark, inputs, tmp_path / "out", pace=TriggerOptions(every="2 seconds")
        )


def make_source_rows(table, ids):
    """Build source rows for ``table``, with one loan, person or borrower-date pair for each of ``ids``."""
    timestamp = datetime(2019, 6, 30)
    if table == "bank_workbooks":
        dates = [
            date(1980, 1, 1) + timedelta(offset) for offset in range(min(20, len(ids)))
        ]
        return [
            make_file_row(
                f"Ann/{n}.xlsx",
                build_xlsx(Analysis=build_analysis_rows(dates, {}, f"H{n}")),
            )
            for n in ids[::20]
        ]
    common_fields = {
        "date": timestamp.date(),
        "created_time": timestamp,
        "level_2": "revenue",
        "level_3": "inventory",
    }
    return [
        loan(n) | common_fields | {"loan_id": n, "blob": report(f"P{n}")} for n in ids
    ]


@pytest.mark.parametrize(
    "name", [name for name in STREAMED_INPUTS if name != "stream_feed_quality"]
)
def test_small_batch_scans_small_fraction_of_large_tables(
    spark, tmp_path, monkeypatch, name
):
    aliases = [{"borrower_name": f"H{n}", "id": n} for n in range(12_000)]
    static_input_dir = write_inputs(
        tmp_path / "in", loans=make_source_rows("loans", range(12_000)), aliases=aliases
    )

    def ingest_batch(ids):
        stream_sources = {
            table: append_stream_file(tmp_path, table, make_source_rows(table, ids))
            for table in STREAMED_INPUTS[name]
        }
        JOBS[name](spark, Inputs(static_input_dir, stream_sources), tmp_path / "out")

    ingest_batch(range(12_000))
    reads = record_table_reads(monkeypatch, tmp_path / "out")
    ingest_batch([40])
    # Exclude the last read, which is the result returned by the job.
    assert reads.pop()[1].number == 2
    assert all(measure_scan_fraction(*read) < 0.2 for read in reads)
