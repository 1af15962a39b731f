"""Declared input schemas and fail-fast schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

_FILE_SCHEMA = {"path": "string", "modified_at": "timestamp_ntz", "content": "binary"}
_GRADES_SCHEMA = {
    "loan_code": "string",
    "brc_credit_payment_grade": "string",
    "brc_number_of_employees": "string",
    "bri_payment_grade_1": "string",
    "bri_payment_grade_2": "string",
    "cbs_risk_grade_1": "string",
    "cbs_risk_grade_2": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "loans": {
        "id": "bigint",
        "loan_code": "string",
        "borrower_id": "bigint",
        "country_code": "string",
        "product_id": "int",
        "status": "string",
        "created_at": "timestamp_ntz",
        "applied_amount": "double",
        "amount": "double",
        "applied_tenor": "int",
        "tenor": "int",
        "interest_rate": "double",
        "interest_rate_effective": "double",
        "grade": "string",
        "origination_fee": "double",
    },
    "members": {"id": "bigint", "company_name": "string"},
    "bank_statements": {
        "dms_id": "string",
        "loan_code": "string",
        "bank": "string",
        "date": "date",
        "deposit": "double",
        "withdrawal": "double",
        "balance": "double",
        "currency": "string",
        "source": "string",
    },
    "balance_sheet": {
        "loan_code": "string",
        "date": "date",
        "level_3": "string",
        "value": "double",
        "created_time": "timestamp_ntz",
    },
    "income_statement": {
        "loan_code": "string",
        "date": "date",
        "level_2": "string",
        "value": "double",
        "created_time": "timestamp_ntz",
    },
    "grades": _GRADES_SCHEMA,
    "grade_entries": {"id": "bigint", **_GRADES_SCHEMA, "entered_at": "timestamp_ntz"},
    "bank_documents": {
        "id": "bigint",
        "dms_id": "string",
        "entered_at": "timestamp_ntz",
    },
    "bureau_loan_feed": {
        "loan_id": "bigint",
        "created_time": "timestamp_ntz",
        "blob": "string",
    },
    "bureau_borrower_feed": {
        "borrower_id": "bigint",
        "cbs_request_date": "date",
        "blob": "string",
    },
    "aliases": {"borrower_name": "string", "id": "bigint"},
    "bank_workbooks": _FILE_SCHEMA,
    "grade_sheets": _FILE_SCHEMA,
}

# Source types that may be cast to each declared type, since databases commonly return them.
_WIDENED_FROM = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float", "decimal"},
    "string": {"char", "varchar"},
}


class SchemaError(ValueError):
    """Raised when a declared input column is missing or has an incompatible type."""


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table``, or raise a ``SchemaError`` listing every mismatch.

    File tables may include an optional ``owner`` column; without it, the owner is derived from the file path.
    """
    actual_types, expected_types = dict(df.dtypes), SCHEMAS[table]
    if expected_types is _FILE_SCHEMA and "owner" in actual_types:
        expected_types = expected_types | {"owner": "string"}
    errors = []
    for name, dtype in expected_types.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name].partition("(")[0] not in {
            dtype,
            *_WIDENED_FROM.get(dtype, ()),
        }:
            errors.append(f"{name} is {actual_types[name]}, not {dtype}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in expected_types.items()
        )
    )
