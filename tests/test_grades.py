"""Tests for grade scoring (hand-computed cases), grade sheet parsing and upserts into the grades table."""

import pytest

from creditloom import cli
from creditloom.grades import jobs
from creditloom.grades.scores import compute_loan_scores
from creditloom.grades.store import GRADE_COLUMNS, initialise, merge_sheets
from creditloom.plans.run import Run
from creditloom.screening.jobs import grade_sheet_screening
from creditloom.sources.inputs import Inputs
from creditloom.sources.locations import OwnedFolders, Published
from tests.support import plain_workbooks
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    defined,
    index_by_key,
    to_records,
)
from tests.support.rows import (
    make_file_row,
    create_input_df,
    write_files,
    loan,
    build_xlsx_from_xml,
    rows_to_xml,
    build_xlsx,
    write_inputs,
)


@pytest.fixture(params=["sample", "awkward"])
def book(request):
    return request.getfixturevalue(request.param)


def test_risk_grade_score_uses_worse_of_two_director_grades(spark):
    grades_by_loan = {
        "a": ("AA", "CC"),
        "b": ("BB", None),
        "c": (None, "HH"),
        "d": ("HX", "AA"),
        "e": ("aa", "AA"),
    }
    rows = [
        {"loan_code": code, "cbs_risk_grade_1": grade_1, "cbs_risk_grade_2": grade_2}
        for code, (grade_1, grade_2) in grades_by_loan.items()
    ]

    def collect_scores(**options):
        scores_df = compute_loan_scores(
            create_input_df(spark, "grades", rows), **options
        )
        return [row.cbs_risk_grade_score for row in sorted(scores_df.collect())]

    assert collect_scores() == [3, 2, None, 9, None]
    assert collect_scores(skip_missing=True) == [3, 2, 8, 9, 1]
    assert collect_scores(scale={"AA": 20, "aa": 10}) == [20, None, None, None, 20]


def read_grade_sheet_rows(book):
    files = [
        (row["path"], row["content"]) for row in to_records(book.input("grade_sheets"))
    ]
    return list(plain_workbooks.read_table_rows(files, GRADE_COLUMNS))


def merge_grade_rows(book):
    modified_at_by_path = {
        row["path"]: row["modified_at"]
        for row in to_records(book.input("grade_sheets"))
    }
    sorted_rows = sorted(
        read_grade_sheet_rows(book),
        key=lambda row: (modified_at_by_path[row["path"]], row["path"], row["row_no"]),
    )
    latest_by_loan = {
        row["loan_code"]: (*(row[name] for name in GRADE_COLUMNS), row["path"])
        for row in sorted_rows
    }
    unchanged_rows = {
        (*row.values(), None)
        for row in to_records(book.input("grades"))
        if row["loan_code"] not in latest_by_loan
    }
    return [
        dict(zip([*GRADE_COLUMNS, "source_path"], row))
        for row in [*unchanged_rows, *latest_by_loan.values()]
        if row[0] is not None
    ]


def test_sheet_rows_match_reference_reader(book):
    assert_same_rows(book.result("grade_sheet_rows"), read_grade_sheet_rows(book))


def test_upsert_replaces_loan_grades_with_latest_sheet_row(book):
    assert_same_rows(book.result("grade_sheet_upsert"), merge_grade_rows(book))


def test_merge_sheets_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    run = Run(spark, awkward.folder, tmp_path)
    grades_table, (sheet_rows_df, _) = run.table("grades"), jobs.read_sheets(run)
    initialise(grades_table, run.read("grades"))
    for batch_id in (2, 0, 1, 0):
        merge_sheets(
            grades_table, sheet_rows_df.filter(f"pmod(hash(path), 3) = {batch_id}")
        )
    assert_same_rows(
        grades_table.read().select(*GRADE_COLUMNS, "source_path"),
        merge_grade_rows(awkward),
    )


def test_features_from_sheets_match_features_from_published_table(spark, tmp_path):
    sheets = [
        make_file_row(
            "Ann/good.xlsx",
            build_xlsx(Grades=[GRADE_COLUMNS, ["L1", "FAIR", 12], [None, "POOR"]]),
        ),
        make_file_row(
            "Ann/narrow.xlsx", build_xlsx(Grades=[GRADE_COLUMNS[:-1], ["L1", "POOR"]])
        ),
        make_file_row("Ann/empty.xlsx", b""),
    ]
    run = Run(
        spark,
        write_inputs(tmp_path / "in", loans=[loan(1)], grade_sheets=sheets),
        tmp_path / "out",
    )
    sheet_features_df = jobs.grade_features(spark, run.inputs, from_sheets=True)
    assert sheet_features_df.first()[-4:] == (3, None, None, 12)

    jobs.grade_sheet_rows(spark, run.inputs, run.output)
    published_inputs = Inputs(
        run.inputs.root, {"grades": Published(run.table("grade_sheet_rows").path)}
    )
    assert_same_rows(jobs.grade_features(spark, published_inputs), sheet_features_df)

    jobs.grade_sheet_upsert(spark, run.inputs, run.output)
    rejected_sheets = index_by_key(run.table("rejected_grade_sheets").read(), "path")
    assert rejected_sheets["Ann/narrow.xlsx"]["reason"] == "cbs_risk_grade_2"
    assert rejected_sheets["Ann/empty.xlsx"]["status"] == "unreadable"
    assert run.table("grade_rows_without_loan").read().select(
        "path", "row_no"
    ).collect() == [("Ann/good.xlsx", 3)]


def test_screening_from_sheets_matches_screening_from_table(book):
    conn = connect_duckdb(book.folder)
    conn.register("typed", book.result("grade_sheet_rows"))
    conn.execute("CREATE OR REPLACE VIEW grades AS FROM typed")
    report = to_records(defined(conn, "screening_report"))
    assert_same_rows(
        book.result("grade_sheet_screening"),
        [row for row in report if row.pop("family") == "grade"],
    )


@pytest.fixture
def one_sheet(tmp_path):
    """Return an input folder with no grade data and the path of a workbook with a deliberately truncated second tab."""
    sheet_rows = [
        GRADE_COLUMNS,
        ["L1", "STRONG", 9],
        ["L2", "GOOD", 5],
        ["L2", "POOR", 20],
        ["L3", "POOR", 3],
    ]
    write_files(
        tmp_path,
        {
            "typed.xlsx": build_xlsx_from_xml(
                {"Grades": rows_to_xml(sheet_rows), "Notes": "<row><c>"}
            )
        },
    )
    loans = [loan(1), loan(2, status="SET-DEFAULT"), loan(3), loan(4)]
    return write_inputs(tmp_path / "in", loans=loans), str(tmp_path / "typed.xlsx")


def test_single_sheet_is_screened_despite_corrupt_second_tab(spark, one_sheet):
    folder, sheet_path = one_sheet
    inputs = Inputs(folder, {"grade_sheets": OwnedFolders([(sheet_path, "Ann")])})
    report = index_by_key(grade_sheet_screening(spark, inputs), "feature")
    assert list(report["brc_credit_payment_grade_score"].values())[1:] == [
        False,
        0.5,
        1,
        3,
        4,
    ]
    assert list(report["brc_number_of_employees"].values())[1:] == [True, 0, 1, 3, 4]
    assert list(report["cbs_risk_grade_score"].values())[1:] == [False, None, 0, 0, 4]


@pytest.mark.parametrize("job", ["screening_report", "full_batch_run"])
def test_end_to_end_jobs_read_grades_from_sheets(spark, one_sheet, tmp_path, job):
    (folder, sheet_path), config_path = one_sheet, tmp_path / "study.toml"
    config_path.write_text(
        f'inputs.grade_sheets = {{ kind = "owned", places = [["{sheet_path}", "Ann"]] }}'
    )
    run = Run(spark, folder, tmp_path / "out")
    cli.main(
        [
            job,
            "--input",
            folder,
            "--output",
            run.output,
            "--config",
            str(config_path),
            "--from-sheets",
        ]
    )
    report = index_by_key(run.table("screening_report").read(), "feature")
    assert report["brc_credit_payment_grade_score"]["accuracy_ratio"] == 0.5
    assert run.table("rejected_grade_sheets").read().isEmpty()
