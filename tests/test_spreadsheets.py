"""Tests for xlsx decoding and the workbook jobs that cannot be expressed in SQL."""

import re
from collections import defaultdict
from datetime import date

import pytest

from creditloom.plans.run import Run
from creditloom.sources import xlsx
from creditloom.sources.inputs import Inputs
from creditloom.sources.locations import Folders, OwnedFolders
from creditloom.workbooks import accounts, jobs
from creditloom.workbooks.holders import LEGAL_FORM_WORDS
from tests.support import plain_workbooks
from tests.support.compare import assert_same_rows, index_by_key, to_records
from tests.support.rows import (
    build_analysis_rows,
    make_file_row,
    create_input_df,
    write_files,
    loan,
    build_xlsx_from_xml,
    build_xlsx,
    write_inputs,
)

CREDITS = "Total Amount of Credit Transactions"
CASH = "Total Amount of Cash Deposits"

ALL_CELL_TYPES_XML = """
<row r="2">
  <c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" s="1"/><c r="D2" t="b"><v>1</v></c>
  <c r="E2" t="e"><v>#DIV/0!</v></c><c r="F2"><f>1+1</f><v>2</v></c><c r="G2" t="str"><f>A2</f><v>7</v></c>
  <c r="H2"><f>NOW()</f></c><c r="AB2" t="d"><v>2019-03-01T12:00:00</v></c>
</row>
<row><c><v>1E3</v></c><c t="inlineStr"><is><t>a_x000D_b</t></is></c></row>"""
SHARED_STRINGS_XML = "<si><r><t> bold</t></r><r><t> plain </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"


@pytest.fixture(params=["sample", "awkward"])
def book(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("streamed", [False, True])
def test_decodes_all_cell_types(monkeypatch, streamed):
    if streamed:
        monkeypatch.setattr(xlsx, "_STREAM_ABOVE_BYTES", 0)
    expected_cells = [
        (2, 1, " bold plain ", None),
        (2, 4, None, 1.0),
        (2, 5, "#DIV/0!", None),
        (2, 6, None, 2.0),
        (2, 7, "7", None),
        (2, 28, None, 43525.5),
        (3, 1, None, 1000.0),
        (3, 2, "a\rb", None),
    ]
    content = build_xlsx_from_xml(
        {"Second": ALL_CELL_TYPES_XML, "First": ""}, SHARED_STRINGS_XML
    )
    assert xlsx.read_sheets(content) == [("Second", expected_cells), ("First", [])]


def test_corrupt_files_do_not_fail_the_job(spark):
    original = build_xlsx(Analysis=build_analysis_rows([date(2019, 1, 1)], {}))
    # Deliberately corrupted copies: truncated, with a flipped byte, and with invalid cells.
    corrupted = [original[:n] for n in range(0, len(original), 97)]
    corrupted += [
        original[:n] + bytes([original[n] ^ 0xFF]) + original[n + 1 :]
        for n in range(len(original))
    ]
    invalid_cells = [
        '<c t="s"><v>9</v></c>',
        "<c><v>many</v></c>",
        '<c r="ZZZZZZZZ1"><v>1</v></c>',
    ]
    corrupted += [
        build_xlsx_from_xml({"Analysis": f"<row>{cell}</row>"})
        for cell in invalid_cells
    ]
    files_df = create_input_df(
        spark,
        "bank_workbooks",
        [
            make_file_row(f"Ann/{n}.xlsx", content)
            for n, content in enumerate(corrupted)
        ],
    )
    statuses = [
        row.status
        for row in accounts.decode_workbooks(files_df).select("status").collect()
    ]
    assert len(statuses) == len(corrupted) and set(statuses) == {"ok", "unreadable"}


def test_cells_match_reference_implementation(book):
    expected = [
        {
            "path": row["path"],
            "sheet": sheet,
            "row_no": row_no,
            "col_no": col_no,
            "text_value": value if isinstance(value, str) else None,
            "number_value": value if isinstance(value, float) else None,
        }
        for row in to_records(book.input("bank_workbooks"))
        if plain_workbooks.is_eligible(row["path"])
        for sheet, grid in (plain_workbooks.read_grids(row["content"]) or {}).items()
        for (row_no, col_no), value in grid.items()
    ]
    assert_same_rows(book.result("workbook_cells"), expected)


@pytest.mark.parametrize("name", ["workbook_register", "workbook_account_months"])
def test_reshaped_tables_match_reference_implementation(book, name):
    assert_same_rows(
        book.result(name), book.database.sql(f"FROM {name}").to_arrow_table()
    )


def test_locates_data_block_by_labels(spark):
    rows = build_analysis_rows(
        [date(2019, 1, 1), "TOTAL", date(2019, 3, 1)],
        {f"{CREDITS} ": [10, 99, "-"]},
        account=1e10,
    )
    rows[6][-1] = date(2019, 4, 1)
    rows = [[None, CREDITS, 111], *rows, [None, CREDITS, 222, 222, 222]]
    files_df = create_input_df(
        spark,
        "bank_workbooks",
        [make_file_row("Ann/a.xlsx", build_xlsx(Analysis=rows))],
    )
    months_df = accounts.extract_account_months(accounts.decode_workbooks(files_df))
    assert sorted(
        months_df.select(
            "date", "period_order", "total_amt_credit_txn", "account_number"
        ).collect()
    ) == [
        (date(2019, 1, 1), 2, 10, "10000000000"),
        (date(2019, 3, 1), 0, None, "10000000000"),
    ]


def test_computes_features_from_folders_and_records_rejects(spark, tmp_path):
    months = [date(2019, 2, 1), date(2019, 6, 1)]
    valid_xlsx = build_xlsx(
        Analysis=build_analysis_rows(
            months, {CREDITS: [100, 0], CASH: [50, 10]}, currency="USD"
        )
    )
    files = {
        "Ann/a.xlsx": valid_xlsx,
        "Bo/copy of a.xlsx": valid_xlsx,
        "Ann/~$a.xlsx": valid_xlsx,
        "Ann/old/a.xlsx": valid_xlsx,
        "Ann/cut.xlsx": valid_xlsx[:100],
        "Ann/other.xlsx": build_xlsx(Summary=[["x"]]),
        "Bo/stranger.xlsx": build_xlsx(
            Analysis=build_analysis_rows(months, {}, holder="STRANGER")
        ),
    }
    tables = {
        "loans": [loan(1), loan(2, borrower_id=2)],
        "aliases": [{"borrower_name": "ACME", "id": 1}],
    }
    folders = Folders(write_files(tmp_path / "folders", files))
    inputs = Inputs(
        write_inputs(tmp_path / "in", **tables), {"bank_workbooks": folders}
    )

    features = index_by_key(
        jobs.workbook_features(spark, inputs, tmp_path / "out"), "loan_code"
    )
    assert features["L1"]["total_amt_credit_txn_sgd_f3m"] == 270
    assert features["L1"]["total_amt_credit_txn_sgd_trend_l6m"] == -1
    assert features["L1"]["pct_cash_deposit_to_total_credit_avg_l6m"] == float("inf")
    assert features["L2"]["total_no_inward_cheque_bounces_sum_l6m"] is None

    run = Run(spark, inputs, tmp_path / "out")
    rejected_df = run.table("rejected_workbooks").read().filter("reason IS NOT NULL")
    expected = {"Ann/cut.xlsx": "unreadable", "Ann/other.xlsx": "no_sheet"}
    assert dict(rejected_df.select("path", "status").collect()) == expected
    assert run.table("unresolved_holders").read().collect() == [
        ("STRANGER", 1, "unlisted")
    ]


def test_folder_and_table_sources_match_including_empty_and_hidden_files(
    spark, tmp_path
):
    valid_xlsx = build_xlsx(
        Analysis=build_analysis_rows([date(2019, 6, 1)], {CREDITS: [10]})
    )
    files = dict.fromkeys(
        [
            "Ann/a.xlsx",
            "Ann/_a.xlsx",
            "Ann/.a.xlsx",
            "_Bo/[c]%20.xlsx",
            "Ann/_old/a.xlsx",
        ],
        valid_xlsx,
    )
    files |= {"Ann/Empty.xlsx": b"", "loose.xlsx": valid_xlsx}
    tables = {"loans": [loan(1)], "aliases": [{"borrower_name": "ACME", "id": 1}]}
    input_dir = write_inputs(
        tmp_path / "in",
        bank_workbooks=[make_file_row(*item) for item in files.items()],
        **tables,
    )
    folder_inputs = Inputs(
        input_dir, {"bank_workbooks": Folders(write_files(tmp_path / "folders", files))}
    )
    runs = [
        Run(spark, input_dir, tmp_path / "from_table"),
        Run(spark, folder_inputs, tmp_path / "from_folders"),
    ]
    for job in (jobs.workbook_register, jobs.workbook_cells, jobs.workbook_features):
        assert_same_rows(*(job(spark, run.inputs, run.output) for run in runs))
    assert_same_rows(*(run.table("rejected_workbooks").read() for run in runs))
    assert [
        row.path for row in runs[1].table("rejected_workbooks").read().collect()
    ] == ["Ann/Empty.xlsx"]
    assert (
        index_by_key(runs[1].table("workbook_register").read(), "path")["Ann/a.xlsx"][
            "file_no"
        ]
        == 4
    )
    assert (
        runs[1]
        .table("workbook_features")
        .read()
        .first()
        .total_amt_credit_txn_sgd_avg_l6m
        == 40
    )

    original_fingerprint = folder_inputs.fingerprint(spark, "bank_workbooks")
    write_files(tmp_path / "folders", {"_Bo/.new.xlsx": b""})
    assert folder_inputs.fingerprint(spark, "bank_workbooks") != original_fingerprint


def test_corrupt_extra_sheet_raises_only_when_validating_whole_workbook():
    # The second sheet is deliberately truncated.
    content = build_xlsx_from_xml(
        {"Analysis": "<row><c><v>1</v></c></row>", "Notes": "<row><c>"}
    )
    assert xlsx.read_sheets(content, 0, whole=False) == [
        ("Analysis", [(1, 1, None, 1.0)])
    ]
    for sheet in (None, "Analysis"):
        with pytest.raises(Exception, match="mismatched tag"):
            xlsx.read_sheets(content, sheet)


@pytest.mark.parametrize("in_table", [False, True])
def test_loads_specified_folders_and_files_with_owners(spark, tmp_path, in_table):
    valid_xlsx = build_xlsx(
        Analysis=build_analysis_rows([date(2019, 2, 1), date(2019, 6, 1)], {})
    )
    files = dict.fromkeys(
        ["a/_x/1.xlsx", "a/_x/.2.xlsx", "a/_x/sub/3.xlsx", "b/1.xlsx", "b/2.xlsx"],
        valid_xlsx,
    )
    files |= {"a/_x/0.xlsx": b"", "c/~$1.xlsx": valid_xlsx}
    root = "" if in_table else write_files(tmp_path / "disk", files) + "/"
    locations = [
        ("a/_x/", "Ann"),
        ("b/1.xlsx", "Ann"),
        ("a/_x/1.xlsx", "Bo"),
        ("c", "Bo"),
        ("gone", "Cy"),
    ]
    run = Run(
        spark,
        write_inputs(
            tmp_path / "in",
            bank_workbooks=[make_file_row(*item) for item in files.items()],
        ),
        tmp_path,
    )
    summary_df = jobs.workbook_folder_load(
        spark,
        run.inputs,
        run.output,
        [(root + path, owner) for path, owner in locations],
        in_table,
    )
    assert sorted(summary_df.collect()) == [
        (f"{root}a/_x", "Ann", 3, 0, 1, 2, 4, date(2019, 2, 1), date(2019, 6, 1)),
        (f"{root}b", "Ann", 1, 0, 0, 1, 2, date(2019, 2, 1), date(2019, 6, 1)),
        (f"{root}c", "Bo", 1, 1, 0, 0, 0, None, None),
    ]
    file_numbers = (
        run.table("loaded_account_months").read().select("path", "file_no").collect()
    )
    assert dict(file_numbers) == {
        f"{root}a/_x/.2.xlsx": 1,
        f"{root}a/_x/1.xlsx": 3,
        f"{root}b/1.xlsx": 1,
    }
    excluded_files = (
        run.table("files_not_loaded")
        .read()
        .filter("reason IS NOT NULL")
        .select("path", "status")
        .collect()
    )
    assert dict(excluded_files) == {
        f"{root}a/_x/0.xlsx": "unreadable",
        f"{root}c/~$1.xlsx": "skipped",
    }
    empty_locations = run.table("locations_without_workbooks").read().collect()
    assert sorted(empty_locations) == [
        (f"{root}c", "Bo", "no_workbook"),
        (f"{root}gone", "Cy", "missing"),
    ]


def test_single_owner_folder_can_be_used_as_job_input(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.xlsx": build_xlsx(Analysis=build_analysis_rows([date(2019, 2, 1)], {}))},
    )
    register_df = jobs.workbook_register(
        spark, Inputs(locations={"bank_workbooks": OwnedFolders([(folder, "Ann")])})
    )
    assert [row[:4] for row in register_df.collect()] == [
        (f"{folder}/a.xlsx", "Ann", 1, "ok")
    ]


def test_folder_load_matches_reference_implementation(book):
    files_by_folder = defaultdict(list)
    for row in to_records(book.input("bank_workbooks")):
        folder, _, name = row["path"].rpartition("/")
        files_by_folder[folder].append((f"owner/{name}", row["content"]))
    expected = []
    for folder, files in files_by_folder.items():
        register, months = plain_workbooks.read_folders(files)
        skipped_count, loaded_count = map(
            register["status"].to_pylist().count, ("skipped", "ok")
        )
        dates = months["date"].drop_null().to_pylist()
        counts = (
            len(files),
            skipped_count,
            len(files) - skipped_count - loaded_count,
            loaded_count,
            len(months),
        )
        expected.append(
            (
                folder,
                folder.split("/")[0],
                *counts,
                min(dates, default=None),
                max(dates, default=None),
            )
        )
    assert sorted(
        tuple(row.values()) for row in to_records(book.result("workbook_folder_load"))
    ) == sorted(expected)


def name_trigrams(name):
    words = re.split(
        r"(?![A-Z0-9])[\x00-\x7f]",
        re.sub("[a-z]", lambda match: match[0].upper(), name),
    )
    normalized = "".join(word for word in words if word not in LEGAL_FORM_WORDS)
    return {normalized[n : n + 3] for n in range(len(normalized) - 2)}


def test_name_suggestions_match_brute_force_jaccard_similarity(book):
    holders = {
        row["borrower_name"] for row in to_records(book.result("workbook_register"))
    } - {None}
    trigrams_by_member = {
        row["id"]: name_trigrams(row["company_name"] or "")
        for row in to_records(book.input("members"))
    }
    expected = [
        {
            "borrower_name": holder,
            "member_id": member_id,
            "similarity": len(holder_trigrams & member_trigrams)
            / len(holder_trigrams | member_trigrams),
        }
        for holder, holder_trigrams in zip(holders, map(name_trigrams, holders))
        for member_id, member_trigrams in trigrams_by_member.items()
        if holder_trigrams
        and len(holder_trigrams & member_trigrams)
        / len(holder_trigrams | member_trigrams)
        >= 0.7
    ]
    assert expected
    assert_same_rows(book.result("holder_name_suggestions"), expected)
