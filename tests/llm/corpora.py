"""Small test corpora. All text, including the insults and credentials, is synthetic."""

import random

import pyarrow.parquet as pq

from creditloom.sources.inputs import create_literal_df

WORDS = (
    "the a of and to in river stone garden window letter morning market bridge winter little quiet green long "
    "walks opens carries follows remembers café straße niño"
).split()
INSULTS = ("idiot", "stupid", "moron", "loser")

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "found",
        "findings",
        "columns",
        "copy",
        "copies",
        "fingerprint",
        "component_id",
        "text_hash",
        "ids",
    ),
    *(
        "checksum",
        "matches",
        "kept",
        "secrets",
        "size",
        "shard",
        "slot",
        "point",
        "node",
        "label",
        "score",
        "toxic",
    ),
    *("grade", "n_words", "host", "site", "verdict", "_salt", "_rows", "odd.name here"),
)


def generate_text(seed, n_words):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


LONG_TEXT = generate_text("long", 220_000)

# Null and blank texts; null, duplicate and extreme ids; duplicate rows; special characters; and one text over 1 MB.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, generate_text(5, 80)),
    (5, generate_text(5, 80)),
    (6, generate_text(5, 80)),
    (6, generate_text(6, 80)),
    (None, generate_text(6, 80)),
    (None, generate_text(7, 80)),
    (None, None),
    (8, "É\x00 \u00a0\U0001f600 漢字 İ\r\n" * 9),
    (-(2**63), generate_text(9, 80)),
    (2**63 - 1, generate_text(9, 80)),
    (10, LONG_TEXT),
]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (id, text) rows, with some null metadata and all conflicting columns."""
    rows = [
        (
            doc_id,
            text,
            ["en", "fr", None][n % 3],
            None if n % 4 == 0 else "web",
            len(text) if text else None,
        )
        for n, (doc_id, text) in enumerate(rows)
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_conflicting_columns(create_literal_df(spark, rows, schema).coalesce(3))


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
