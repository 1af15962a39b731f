"""Clean the credit accounts and monthly balances listed in bureau reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc_nulls_first,
    monotonically_increasing_id,
    row_number,
)

from creditloom.bureau.reports import BALANCE, PERSON_ID
from creditloom.functions.dates import parse_month
from creditloom.functions.numbers import to_number
from creditloom.functions.text import contains_flag, is_blank, recent_history
from creditloom.operators.grouping import union_all
from creditloom.operators.joins import find_hot_keys
from creditloom.operators.lineage import materialise
from creditloom.operators.lookback import WINDOW_MONTHS
from creditloom.operators.ordered import add_row_numbers
from creditloom.operators.projection import compute_once

# A subject with more balance entries than this is a hot key, too large for a single task's window partition.
HOT_KEY_THRESHOLD = 100_000


@dataclass(frozen=True)
class Feed:
    """Configuration for one of the two bureau feeds.

    Attributes:
        table: Name of the input table.
        enquiry: Key columns that identify an enquiry.
        subject: Key columns used to group enquiries.
        usable_balance: SQL predicate that selects the balance entries to keep.
        newer_first: Tie-breaker columns for entries in the same month, sorted descending with nulls first.
    """

    table: str
    enquiry: tuple[str, ...]
    subject: tuple[str, ...]
    usable_balance: str = "TRUE"
    newer_first: tuple[str, ...] = ()

    @property
    def has_subject(self) -> str:
        """SQL predicate that is true when all subject key columns are non-null."""
        return " AND ".join(f"{name} IS NOT NULL" for name in self.subject)

    @property
    def keeps_entry(self) -> str:
        """SQL predicate that selects valid entries from the output of ``parse_balance_entry``."""
        return f"NOT junk_month AND {self.usable_balance}"

    def oldest_month_first(self) -> list[Column]:
        """Return the sort order for a subject's balance entries, oldest month first."""
        tie_breakers = [desc_nulls_first(name) for name in self.newer_first]
        return [asc_nulls_last("year_month"), *tie_breakers, asc_nulls_last(BALANCE)]


LOAN_FEED = Feed(
    table="bureau_loan_feed",
    enquiry=("loan_id", "created_time"),
    subject=("loan_id", PERSON_ID),
    usable_balance=f"NOT contains(entry.{BALANCE}, '-')",
    newer_first=("created_time",),
)
BORROWER_FEED = Feed(
    table="bureau_borrower_feed",
    enquiry=("borrower_id", "cbs_request_date"),
    subject=("borrower_id", "cbs_request_date", PERSON_ID),
)

# An account is open if its closing date is blank; a malformed date counts as closed. The bureau mislabels two
# history fields: "cash_advance" holds the delinquency codes and "balance_transfer" holds the cash advances.
OPEN_ACCOUNTS = f"""transform(filter(accounts, account -> {is_blank('account.date_closed')}), account -> struct(
    coalesce(account.product_bank_type, '') AS product_bank_type,
    {contains_flag('account.product_bank_type', 'unsecured credit card')} AS cc_ind,
    {recent_history('account.cash_advance', WINDOW_MONTHS)} AS payment_behaviour_l6m,
    {recent_history('account.full_payment', WINDOW_MONTHS)} AS full_payment_l6m,
    {recent_history('account.balance_transfer', WINDOW_MONTHS)} AS cash_advance_bt_l6m))"""


def parse_balance_entry(entries_df: DataFrame) -> DataFrame:
    """Parse each row's ``entry`` into ``year_month`` and balance columns, flagging invalid months as ``junk_month``."""
    parse_exprs = {
        "year_month": parse_month("trim(entry.year_month)"),
        BALANCE: to_number(f"entry.{BALANCE}"),
    }
    invalid_month_expr = (
        f"year_month IS NULL AND NOT {is_blank('entry.year_month')} AS junk_month"
    )
    return compute_once(entries_df, **parse_exprs).selectExpr("*", invalid_month_expr)


def explode_balance_entries(reports_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode reports into one row per parsed balance entry."""
    return parse_balance_entry(
        reports_df.selectExpr(*feed.enquiry, PERSON_ID, "explode(balances) AS entry")
    )


def find_invalid_months(entries_df: DataFrame, feed: Feed) -> DataFrame:
    """Return balance entries whose month is unparseable text picked up from the scanned page."""
    return entries_df.filter("junk_month").selectExpr(
        *feed.enquiry, PERSON_ID, "'junk_month' AS reason", "to_json(entry) AS content"
    )


def find_unusable_reports(reports_df: DataFrame, feed: Feed) -> DataFrame:
    """Return reports that are missing, corrupt or have no person ID."""
    return reports_df.filter("status != 'ok'").selectExpr(
        *feed.enquiry, PERSON_ID, "status AS reason", "blob AS content"
    )


def build_rejects(reports_df: DataFrame, feed: Feed) -> DataFrame:
    """Union unusable reports and entries with invalid months, each with its ``reason`` and raw ``content``."""
    return union_all(
        [
            find_unusable_reports(reports_df, feed),
            find_invalid_months(explode_balance_entries(reports_df, feed), feed),
        ]
    )


def rank_balances_by_month(
    reports_df: DataFrame, feed: Feed, hot_above: int = HOT_KEY_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the valid balances, numbered per subject as ``month_position``, and the entries with invalid months.

    Most subjects are numbered with a single window function. To handle skew, those with more than ``hot_above``
    entries are split across partitions.
    """
    reports_df = materialise(reports_df.select(*feed.enquiry, PERSON_ID, "balances"))
    keyed_df = reports_df.filter(feed.has_subject)
    hot_keys_df = broadcast(
        materialise(
            find_hot_keys(keyed_df, feed.subject, hot_above, size="sum(size(balances))")
        )
    )

    def get_valid_entries(join_type: str) -> DataFrame:
        entries_df = explode_balance_entries(
            keyed_df.join(hot_keys_df, list(feed.subject), join_type), feed
        )
        return entries_df.filter(feed.keeps_entry).drop("entry", "junk_month")

    window_spec = Window.partitionBy(*feed.subject).orderBy(*feed.oldest_month_first())
    ranked_dfs = [
        get_valid_entries("left_anti").withColumn(
            "month_position", row_number().over(window_spec) - 1
        )
    ]
    if not hot_keys_df.isEmpty():
        # Add a unique tie-breaker so that identical entries can also be split across partitions.
        skewed_df = materialise(
            get_valid_entries("left_semi").withColumn(
                "entry_no", monotonically_increasing_id()
            )
        )
        ranked_dfs.append(
            add_row_numbers(
                skewed_df,
                feed.subject,
                [*feed.oldest_month_first(), "entry_no"],
                "month_position",
            )
        )
    balances_df = union_all(ranked_dfs).select(
        *feed.subject, "month_position", "year_month", BALANCE
    )
    return balances_df, find_invalid_months(
        explode_balance_entries(reports_df, feed), feed
    )
