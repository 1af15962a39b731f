"""Generate a random loan book from low-cardinality values to cover nearly all tie-breaking and missing-data cases.

All data is synthetic, including the corrupt reports and files.
"""

import random
from datetime import date, datetime, timedelta

from creditloom.grades.store import GRADE_COLUMNS
from creditloom.workbooks.layout import METRIC_LABELS
from tests.support.rows import (
    build_analysis_rows,
    make_file_row,
    loan,
    report,
    build_xlsx,
)

N_LOANS = 70
NUMBERS = [0.0, 0.0, 1.0, 2.0, 4.0, 16.0, -8.0, 100.0, 250.0, None, float("nan")]
CURRENCIES = ["SGD", "SGD", "USD", "usd", "USD ", "", None]
NAMES = [
    "ACME TRADING PTE LTD",
    "Acme Trading Pte. Ltd.",
    "ACME TRADINGS",
    "BÉTA WORKS",
    "P L",
    "GAMMA",
    None,
]
BALANCE_LABELS = (
    "current assets, current assets (net), total current assets, current liabilities, inventory, inventories, "
    "trade receivables, trade creditors, total liabilities, total assets, non-current assets, cash and bank, Goodwill"
).split(", ")
INCOME_LABELS = (
    "revenue, other revenue, ebit, ebitda, adjusted ebit, ebt, bad debts, net profit, gross profit, depreciation, "
    "cost of sales, operating profit, interest income, Revenue"
).split(", ")
MALFORMED_REPORTS = [
    None,
    "",
    "  ",
    "[]",
    "null",
    '{"cbs_individual_id_number": "P1"',
    "{}",
    '{"a": 1} and more',
]


class _RandomDataGenerator(random.Random):
    def hot(self, values):
        """Return the first value (the hot key) a third of the time, otherwise sample uniformly from ``values``."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def code(self):
        return self.hot([*(f"L{n}" for n in range(N_LOANS + 3)), "l0", None])

    def borrower(self):
        return self.hot([*range(1, 20), None])

    def day(self):
        return date(2018, 9, 30) + timedelta(
            self.choice([0, 1, 31, 32, 62, 92, 93, 123, 151, 152, 182, 212, 243])
        )

    def time(self):
        return datetime.fromordinal(self.day().toordinal()) + timedelta(
            hours=self.choice([0, 0, 12])
        )

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def repeated(self, count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 8)


def _generate_loans(draw):
    yield loan(0, "2019-04-30 12:00", amount=1.0)
    for loan_id in range(1, N_LOANS):
        yield loan(
            loan_id,
            draw.maybe(draw.time().isoformat()),
            borrower_id=draw.borrower(),
            country_code=draw.choice(["SG"] * 12 + ["MY", "sg"]),
            product_id=draw.choice([8, 10] * 6 + [9, None]),
            status=draw.choice(["SET-COMPLETE"] * 4 + ["SET-DEFAULT"] * 2 + ["ACTIVE"]),
            amount=draw.choice(NUMBERS),
        )


def _generate_bank_statement(draw):
    amounts = {
        name: draw.choice(NUMBERS) for name in ("deposit", "withdrawal", "balance")
    }
    return {
        "loan_code": draw.code(),
        "date": draw.maybe(draw.day()),
        "currency": draw.choice(CURRENCIES),
        **amounts,
    }


def _generate_line_item(draw, label_column, labels):
    periods = [
        date(2016, 12, 31),
        date(2017, 12, 31),
        date(2018, 12, 31),
        date(2019, 3, 1),
    ]
    return {
        "loan_code": draw.code(),
        "date": draw.maybe(draw.choice(periods)),
        label_column: draw.maybe(draw.choice(labels)),
        "value": draw.choice(NUMBERS),
        "created_time": draw.maybe(draw.time()),
    }


def _generate_line_items(draw, label_column, labels, count):
    """Generate random line items, plus a few filings with a value for every label so that all ratios are covered."""
    complete_filing_rows = [
        _generate_line_item(draw, label_column, labels)
        | {
            "loan_code": f"L{loan_id}",
            "date": date(2018, 12, 31),
            label_column: label,
            "value": draw.randrange(1, 9),
        }
        for loan_id in range(1, N_LOANS, 5)
        for label in labels
    ]
    return (
        draw.repeated(count, lambda: _generate_line_item(draw, label_column, labels))
        + complete_filing_rows
    )


def _generate_grade_row(draw):
    grades = [
        draw.choice(["STRONG", "POOR", "FAIR", "AA", "DD", "HX", "aa", "AA ", None])
        for _ in range(5)
    ]
    employee_count = draw.choice(
        ["3", " 12 ", "+4.5", "-", "", "12d", "1,200", "NaN", "7\n", None]
    )
    return dict(
        zip(GRADE_COLUMNS, [draw.code(), grades[0], employee_count, *grades[1:]])
    )


def _generate_bureau_report(draw):
    if draw.random() < 0.1:
        return draw.choice(MALFORMED_REPORTS)

    def generate_history(status_codes):
        return draw.maybe("".join(draw.choices(status_codes, k=draw.choice([0, 3, 8]))))

    accounts = [
        {
            "product_bank_type": draw.choice(
                ["unsecured credit card x", "UNSECURED CREDIT CARD", None]
            ),
            "date_closed": draw.choice(["", "", " ", None, "01/02/2018", "-"]),
            "cash_advance": generate_history("aaaaaaaaabbcdrswD*"),
            "full_payment": generate_history("yyyyynN*"),
            "balance_transfer": generate_history("nnnnnnnnnnyY"),
        }
        for _ in range(draw.randrange(3))
    ]
    months = [
        "jan 2018",
        "February 2018",
        " MAR 2018 ",
        "2018-04",
        "may 2018",
        "2018-13",
        "sept 2018",
        "n/a",
        "",
        None,
    ]
    amounts = ["0", "0", "10", " 20.5 ", "300", "-", "-4", "nil", "1,000", "", None]
    balances = [
        (draw.choice(months), draw.choice(amounts))
        for _ in range(draw.choice([0, 4, 12]))
    ]
    grade = draw.choice(["AA", "BB", "HH", "CX", "HZ", "aa", None])
    return report(
        draw.maybe(f"P{draw.hot(range(60))}"), accounts, balances, cbs_risk_grade=grade
    )


def _generate_workbook(draw):
    months = [
        draw.choice([draw.day(), draw.day(), draw.day(), "TOTAL", None])
        for _ in range(5)
    ]
    values = [0, 0, 1, 2, 40, -8, 0.5, "-", None]
    metrics = {
        f"{label} ": draw.choices(values, k=5)
        for label in METRIC_LABELS
        if draw.random() < 0.9
    }
    rows = build_analysis_rows(
        months,
        metrics,
        draw.hot(NAMES),
        draw.choice([7, "A-1", None]),
        draw.choice(CURRENCIES),
    )
    malformed_workbooks = [
        build_xlsx(Summary=rows),
        build_xlsx(Analysis=rows[1:]),
        build_xlsx(Analysis=rows + rows[:1]),
        build_xlsx(Analysis=rows[:6]),
        build_xlsx(Analysis=rows)[:200],
        b"",
    ]
    return (
        draw.choice(malformed_workbooks)
        if draw.random() < 0.3
        else build_xlsx(Notes=[["x"]], Analysis=rows)
    )


def _generate_grade_sheet(draw):
    columns = [
        *draw.sample(GRADE_COLUMNS, k=draw.choice([7, 7, 7, 6])),
        "notes",
        "loan_code",
    ]
    rows = [
        _generate_grade_row(draw)
        | {"brc_number_of_employees": draw.choice([12, 2.5, 1e-5, 3e20, "-"])}
        for _ in range(6)
    ]
    return build_xlsx(
        Grades=[
            columns,
            [],
            *([row.get(name) for name in columns[:-1]] + ["L1"] for row in rows),
        ]
    )


def _files(draw, count, content_factory):
    path_templates = (
        ["Ann/{}.xlsx"] * 8
        + ["Zoë/ü {}.xlsx"] * 4
        + ["Ann/~${}.xlsx", "Ann/old/{}.xlsx", "Bo/{}.XLSX", "{}.xlsx"]
    )
    return [
        make_file_row(
            draw.choice(path_templates).format(n),
            content_factory(draw),
            draw.time().isoformat(),
        )
        for n in range(count)
    ]


def generate_edge_case_inputs(seed):
    """Generate rows for every input table, keyed by table name."""
    draw = _RandomDataGenerator(seed)
    aliases = [
        (0, 1),
        (0, 1),
        (0, 9999999),
        (1, 2),
        (1, 3),
        (2, 4),
        (3, None),
        (3, 9999999),
        (6, 5),
    ]
    inputs = {
        "loans": list(_generate_loans(draw)),
        "members": [
            {"id": n, "company_name": draw.choice(NAMES)} for n in range(2, 25)
        ],
        "aliases": [
            {"borrower_name": NAMES[name_index], "id": borrower_id}
            for name_index, borrower_id in aliases
        ],
        "bank_statements": draw.repeated(900, lambda: _generate_bank_statement(draw)),
        "balance_sheet": _generate_line_items(draw, "level_3", BALANCE_LABELS, 1200),
        "income_statement": _generate_line_items(draw, "level_2", INCOME_LABELS, 900),
        "grades": draw.repeated(120, lambda: _generate_grade_row(draw)),
        "bureau_loan_feed": draw.repeated(
            260,
            lambda: {
                "loan_id": draw.maybe(draw.hot(range(N_LOANS + 3))),
                "created_time": draw.maybe(draw.time()),
                "blob": _generate_bureau_report(draw),
            },
        ),
        "bureau_borrower_feed": draw.repeated(
            60,
            lambda: {
                "borrower_id": draw.borrower(),
                "cbs_request_date": draw.maybe(draw.day()),
                "blob": _generate_bureau_report(draw),
            },
        ),
        "bank_workbooks": _files(draw, 45, _generate_workbook),
        "grade_sheets": _files(draw, 12, _generate_grade_sheet),
    }
    document_ids = [*(f"D{n}" for n in range(12)), None]
    return inputs | {
        "bank_statements": [
            row | {"dms_id": _RandomDataGenerator(repr(row)).hot(document_ids)}
            for row in inputs["bank_statements"]
        ],
        "bank_documents": [
            {
                "id": n,
                "dms_id": draw.choice(document_ids),
                "entered_at": draw.maybe(draw.time()),
            }
            for n in range(30)
        ],
        "grade_entries": [
            row | {"id": entry_id, "entered_at": draw.maybe(draw.time())}
            for entry_id, row in enumerate(inputs["grades"])
        ],
    }
