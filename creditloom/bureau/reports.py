"""Parse each credit bureau JSON report once and assign it a validation status."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from creditloom.functions.literals import case_when, literal
from creditloom.functions.text import is_blank
from creditloom.operators.grouping import union_all
from creditloom.operators.projection import compute_once

PERSON_ID = "cbs_individual_id_number"
BALANCE = "unsecured_bal_int_bearing"
HEADER_FIELDS = (PERSON_ID, "cbs_risk_grade", "cbs_number_of_accounts")
ENQUIRY_KEYS = ("feed", "loan_id", "created_time", "borrower_id", "cbs_request_date")

# The array fields of a report, as output column -> (JSON key, element schema).
ARRAY_FIELDS = {
    "accounts": (
        "cbs_account_status",
        "struct<product_bank_type: string, date_closed: string, "
        "cash_advance: string, full_payment: string, balance_transfer: string>",
    ),
    "balances": (
        "cbs_unsecured_balances_interest_bearing_l6m",
        "struct<year_month: string, unsecured_bal_int_bearing: string>",
    ),
}

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'malformed')"""

# Matches a number in a string field. Unless it is quoted first, the parser normalises it: 1.50 to "1.5", -0 to "0".
_UNQUOTED_NUMBER_PATTERN = (
    rf'("(?:{"|".join(HEADER_FIELDS)}|{BALANCE})"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
)
_NEGATIVE_ZERO_PATTERN = r":\s*-0"


def _parse_envelope(json_expr: str, array_types: Mapping[str, str]) -> str:
    """Return an expression that parses the header fields of ``json_expr`` and the arrays in ``array_types``.

    The parser stops after one value and ignores the rest, so the report is wrapped in an envelope. Truncated
    JSON and trailing text then both prevent the parser from reaching the ``complete`` marker.
    """
    fields = ", ".join(
        f"{key}: {dtype}"
        for key, dtype in {
            **dict.fromkeys(HEADER_FIELDS, "string"),
            **array_types,
        }.items()
    )
    schema = f"reports array<struct<{fields}>>, complete boolean, malformed string"
    return f"""from_json(concat('{{"reports":[', {json_expr}, '],"complete":true}}'), '{schema}', {_STRICT_JSON_OPTIONS})"""


def _extract_single_report(envelope: str) -> str:
    # A blob could close the envelope's array and open another. Parsing it as an object member rejects that case,
    # because a bracket cannot follow a value inside an object.
    is_single_value = (
        """json_object_keys(concat('{"report":', blob, '}')) IS NOT NULL"""
    )
    is_valid = f"{envelope}.malformed IS NULL AND {envelope}.complete AND size({envelope}.reports) = 1 AND {is_single_value}"
    return f"IF({is_valid}, get({envelope}.reports, 0), NULL)"


def _parse_per_entry(entry_schemas: Mapping[str, str]) -> str:
    """Return an expression that parses ``blob`` while preserving the original formatting of numbers.

    Array entries are parsed individually, so a malformed entry does not affect the others.
    """
    quoted_json = (
        f"""regexp_replace(blob, {literal(_UNQUOTED_NUMBER_PATTERN)}, '$1"$2"')"""
    )
    envelope = _parse_envelope(quoted_json, {})
    fields = [f"texts.{key}" for key in HEADER_FIELDS] + [
        f"transform(from_json({quoted_json}, '{key} array<string>').{key}, entry -> from_json(entry, '{schema}')) AS {key}"
        for key, schema in entry_schemas.items()
    ]
    # transform() over a single-element array binds an intermediate value to a name.
    header_array = f"array_compact(transform(array({envelope}), envelope -> {_extract_single_report('envelope')}))"
    return f"get(transform({header_array}, texts -> struct({', '.join(fields)})), 0)"


def _parse_with_fallback(
    feed: DataFrame, array_fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Parse reports against the schema, falling back to per-entry parsing for the few that don't match it."""
    entry_schemas = dict(array_fields.values())
    typed = compute_once(
        feed,
        typed=_parse_envelope(
            "blob", {key: f"array<{schema}>" for key, schema in entry_schemas.items()}
        ),
    )
    # Detect numbers the parser normalised: a decimal point in the header, an exponent in a balance, or -0 read as 0.
    header_exprs = [f"get(typed.reports, 0).{key}" for key in HEADER_FIELDS]
    reformat_checks = [f"contains({expr}, '.')" for expr in header_exprs]
    zero_checks = [f"{expr} = '0'" for expr in header_exprs]
    if "balances" in array_fields:
        amounts = f"get(typed.reports, 0).{array_fields['balances'][0]}.{BALANCE}"
        reformat_checks.append(f"contains(array_join({amounts}, ''), 'E')")
        zero_checks.append(f"array_contains({amounts}, '0')")
    reformat_checks.append(
        f"IF({' OR '.join(zero_checks)}, blob RLIKE {literal(_NEGATIVE_ZERO_PATTERN)}, FALSE)"
    )
    needs_fallback = " OR ".join(["typed.malformed IS NOT NULL", *reformat_checks])
    parsed = compute_once(
        typed,
        report=f"IF({needs_fallback}, {_parse_per_entry(entry_schemas)}, {_extract_single_report('typed')})",
    )
    status = case_when(
        [
            (is_blank("blob"), "'no_report'"),
            ("report IS NULL", "'bad_json'"),
            (f"report.{PERSON_ID} IS NULL", "'no_individual'"),
        ],
        "'ok'",
    )
    return parsed.selectExpr(
        *feed.columns,
        f"{status} AS status",
        *(f"report.{key}" for key in HEADER_FIELDS),
        *(
            f"coalesce(report.{key}, array()) AS {name}"
            for name, (key, _) in array_fields.items()
        ),
    )


def parse_headers(feed: DataFrame) -> DataFrame:
    """Add each report's ``status`` and header fields, skipping its arrays.

    The status is "no_report" for a blank ``blob``, "bad_json" unless it is one complete JSON object,
    "no_individual" if the person ID is null, and otherwise "ok". Invalid JSON yields no partial results.
    """
    return _parse_with_fallback(feed, {})


def parse_reports(feed: DataFrame) -> DataFrame:
    """Add the ``parse_headers`` columns plus the ``accounts`` and ``balances`` arrays, which default to empty."""
    return _parse_with_fallback(feed, ARRAY_FIELDS)


def union_feeds(loan_feed: DataFrame, borrower_feed: DataFrame) -> DataFrame:
    """Union both feeds, recording the source in ``feed``. Columns missing from a feed are null."""
    return union_all(
        [
            loan_feed.selectExpr("'loan' AS feed", "*"),
            borrower_feed.selectExpr("'borrower' AS feed", "*"),
        ]
    )
