"""Tests for bureau report parsing and features, using hand-computed cases. All reports, valid or corrupt, are synthetic."""

import math
from collections import defaultdict
from datetime import date

import pytest

from creditloom.bureau import jobs
from creditloom.bureau.entries import BORROWER_FEED, LOAN_FEED, rank_balances_by_month
from creditloom.bureau.features import (
    KEY_CONDUCT_FEATURES,
    summarise_reports,
    compute_person_features,
)
from creditloom.bureau.reports import (
    HEADER_FIELDS,
    PERSON_ID,
    parse_headers,
    parse_reports,
)
from creditloom.plans.run import Run
from tests.support.compare import assert_same_rows, index_by_key, to_records
from tests.support.rows import create_input_df, loan, report, write_inputs

ID_NUMBER_JSON_FIELD = '"cbs_individual_id_number": "P1"'


def create_loan_feed_df(spark, blobs):
    return create_input_df(
        spark, "bureau_loan_feed", [{"loan_id": 1, "blob": blob} for blob in blobs]
    )


@pytest.mark.parametrize("parse", [parse_headers, parse_reports])
def test_report_must_be_single_well_formed_json_object(spark, parse):
    valid_json = f"{{{ID_NUMBER_JSON_FIELD}}}"
    cases = {
        "ok": [
            valid_json,
            f"\n {valid_json}\t",
            f'{{"malformed": "x", "complete": false, "cbs_account_status": 5, {ID_NUMBER_JSON_FIELD}}}',
        ],
        "no_individual": [
            "{}",
            '{"cbs_individual_id_number": null}',
            f'{{"nested": {valid_json}}}',
        ],
        "no_report": [None, "", "   "],
        "bad_json": [
            *(
                valid_json + suffix
                for suffix in (
                    " x",
                    "}",
                    "]",
                    ",",
                    valid_json,
                    f",{valid_json}",
                    ', "a": 1',
                )
            ),
            *(
                valid_json + suffix
                for suffix in (
                    '],"x":[',
                    '],"x":[{}',
                    '],"complete":true}',
                    f'],"reports":[{valid_json}',
                )
            ),
            *(
                valid_json[:-1],
                valid_json[:-1] + ', "a": [',
                valid_json[:-1] + ', "a": NaN}',
                valid_json.replace('"', "'"),
            ),
            *(f"[{valid_json}]", "[]", "null", "7", '""', "\n"),
        ],
    }
    expected = {
        blob: (status, "P1" if status == "ok" else None)
        for status, blobs in cases.items()
        for blob in blobs
    }
    assert {
        row.blob: (row.status, row[PERSON_ID])
        for row in parse(create_loan_feed_df(spark, expected)).collect()
    } == expected


@pytest.mark.parametrize("parse", [parse_headers, parse_reports])
def test_json_numbers_are_preserved_verbatim(spark, parse):
    blob = """{"cbs_individual_id_number": 12345678901234567890123,
        "cbs_risk_grade": 1e3, "cbs_number_of_accounts" : 2.50}"""
    assert parse(create_loan_feed_df(spark, [blob])).select(*HEADER_FIELDS).first() == (
        "12345678901234567890123",
        "1e3",
        "2.50",
    )


def test_negative_zero_keeps_its_sign(spark):
    blobs = [
        report(balances=[("jan 2019", "-0")]).replace('"-0"', "-0"),
        f'{{{ID_NUMBER_JSON_FIELD}, "cbs_number_of_accounts":-0}}',
    ]
    parsed_df = parse_reports(create_loan_feed_df(spark, blobs)).select(
        "balances.unsecured_bal_int_bearing", "cbs_number_of_accounts"
    )
    assert parsed_df.collect() == [(["-0"], None), ([], "-0")]


def test_array_like_string_is_not_parsed_as_array(spark):
    parsed_df = parse_reports(
        create_loan_feed_df(
            spark, [report(cbs_account_status="[{},{}]", balances=[("jan 2019", "1")])]
        )
    )
    assert parsed_df.selectExpr(
        "status", "size(accounts)", "size(balances)"
    ).first() == ("ok", 0, 1)


def test_hot_key_handling_preserves_month_ranks(awkward):
    reports_df = parse_reports(Run(awkward.spark, awkward.folder).read(LOAN_FEED.table))
    assert_same_rows(
        rank_balances_by_month(reports_df, LOAN_FEED, hot_above=20)[0],
        awkward.defined("bureau_loan_balances"),
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    blobs = [
        report(
            accounts=[7, {"full_payment": "n"}, None, []],
            balances=[("jan 2019", 12345678.5)],
        ),
        report(cbs_account_status={"full_payment": "n"}, balances=[("jan 2019", "1")]),
        report(balances=[("jan 2019", 12345678.5)]),
    ]
    parsed_df = parse_reports(create_loan_feed_df(spark, blobs)).select(
        "accounts.full_payment", "balances.unsecured_bal_int_bearing"
    )
    assert parsed_df.collect() == [
        ([None, "n", None, None], ["12345678.5"]),
        ([], ["1"]),
        ([], ["12345678.5"]),
    ]


def test_conduct_features_take_worst_value_across_open_accounts_over_six_months(spark):
    blobs = [
        report(
            "overlap",
            [
                {"full_payment": "nnyyyyn", "balance_transfer": "nnnnnny"},
                {"full_payment": "ynnyyy"},
            ],
        ),
        report(
            "seventh",
            [
                {
                    "cash_advance": "aabaaaw",
                    "balance_transfer": "nynnnn",
                    "date_closed": " ",
                }
            ],
        ),
        report(
            "pooled",
            [{"cash_advance": "acb", "full_payment": "n"}, {"cash_advance": "D"}],
        ),
        report("pooled", [{"cash_advance": "", "full_payment": "yn"}]),
        report(
            "closed",
            [
                {"cash_advance": "aar", "date_closed": date_closed}
                for date_closed in ("01/02/2019", "01/02/2019xx")
            ],
        ),
    ]
    features_df = compute_person_features(
        summarise_reports(parse_reports(create_loan_feed_df(spark, blobs))), LOAN_FEED
    ).select(PERSON_ID, *KEY_CONDUCT_FEATURES)
    assert sorted(features_df.collect()) == [
        ("overlap", 3, 0, 1),
        ("pooled", 2, 0, 3),
        ("seventh", 0, 1, 2),
    ]


def test_balance_window_starts_at_oldest_month_unless_newest_is_set(spark):
    summaries_df = summarise_reports(
        parse_reports(
            create_loan_feed_df(
                spark,
                [report(balances=[(f"2019-0{n}", str(n)) for n in range(8, 0, -1)])],
            )
        )
    )
    assert compute_person_features(summaries_df, LOAN_FEED).first()[2:6] == (
        3.5,
        2,
        5,
        1.5,
    )
    assert compute_person_features(summaries_df, LOAN_FEED, newest=True).first()[
        2:6
    ] == (5.5, 4, 7, 0.75)


def test_feeds_handle_placeholders_and_negative_balances_differently(spark):
    blob = report(
        balances=zip(
            [f"2019-0{n}" for n in range(1, 7)], ["-", "-3", "3", "0", "0", "9"]
        )
    )
    borrower_feed_df = create_input_df(
        spark,
        "bureau_borrower_feed",
        [{"borrower_id": 1, "cbs_request_date": date.max, "blob": blob}],
    )
    assert compute_person_features(
        summarise_reports(parse_reports(create_loan_feed_df(spark, [blob]))), LOAN_FEED
    ).first()[2:6] == (3, 1, 9, 8)
    assert compute_person_features(
        summarise_reports(parse_reports(borrower_feed_df)), BORROWER_FEED
    ).first()[3:7] == (1.8, 0, 3, math.inf)


def test_bureau_features_returns_one_row_per_loan_and_publishes_rejects(
    spark, tmp_path
):
    blobs = [
        report("P1", [{"cash_advance": "b"}], [("page 2", "1")]),
        report("P2", [{"cash_advance": "w"}]),
        "{",
        None,
    ]
    folder = write_inputs(
        tmp_path / "in",
        loans=[loan(1)],
        bureau_loan_feed=[{"loan_id": 1, "blob": b} for b in blobs],
    )
    assert [
        row.worst_dq_status_l6m
        for row in jobs.bureau_features(spark, folder, tmp_path / "out").collect()
    ] == [4]
    rejects_df = (
        Run(spark, folder, tmp_path / "out").table("bureau_loan_feed_rejects").read()
    )
    invalid_month_entry = '{"year_month":"page 2","unsecured_bal_int_bearing":"1"}'
    expected = {"bad_json": "{", "no_report": None, "junk_month": invalid_month_entry}
    assert dict(rejects_df.select("reason", "content").collect()) == expected


@pytest.mark.parametrize("book", ["large", "awkward"])
def test_approx_distinct_individuals_is_close_to_exact_counts(request, book):
    book = request.getfixturevalue(book)
    person_ids_by_month = defaultdict(list)
    for row in to_records(book.defined("bureau_enquiry_intake")):
        enquiry_date = row["created_time"] or row["cbs_request_date"]
        if row["status"] == "ok" and enquiry_date:
            person_ids_by_month[enquiry_date.year * 12 + enquiry_date.month].append(
                row[PERSON_ID]
            )
    estimates = index_by_key(book.result("approx_distinct_individuals"), "month_start")
    assert len(estimates) == len(person_ids_by_month)
    for month_start, row in estimates.items():
        month = month_start.year * 12 + month_start.month
        person_ids_12m = {
            person_id
            for window_month in range(month - 11, month + 1)
            for person_id in person_ids_by_month.get(window_month, ())
        }
        assert row["n_enquiries"] == len(person_ids_by_month[month])
        assert row["people_month"] == pytest.approx(
            len(set(person_ids_by_month[month])), rel=0.03
        )
        assert row["people_12m"] == pytest.approx(len(person_ids_12m), rel=0.03)
