"""Incrementally refresh the financial feature table from new and corrected statement lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.financials.labels import RulesByStatement
from creditloom.financials.lines import LINE_KEYS, select_borrower_figures, with_metrics
from creditloom.financials.panels import pivot_to_periods
from creditloom.financials.ratios import with_financial_features
from creditloom.operators.grouping import union_all
from creditloom.operators.joins import join_features, salted_join
from creditloom.operators.lineage import stage_to_disk
from creditloom.operators.pruning import build_range_predicate
from creditloom.sources.published import PublishedTable

_VERSION_COLUMNS = (*LINE_KEYS, "value", "created_time")
_VERSION_HASH = f"unhex(md5(to_json(struct({', '.join(LINE_KEYS)}, value, string(created_time) AS created_time)))) AS digest"


@dataclass(frozen=True)
class FeatureStore:
    """A cohort's ``features`` table and the ``lines`` it was computed from, both sorted by loan code.

    Each line version is stored once and only unseen versions count as new, so lines can be replayed or arrive
    late or out of order. Lines are written after the features, so a refresh that fails between the two writes
    is safe to retry. ``date_before`` holds the period a loan had in the first version of the table.
    """

    features: PublishedTable
    lines: PublishedTable
    cohort: DataFrame
    filers: DataFrame
    rulebook: RulesByStatement

    def build(self, lines: DataFrame) -> None:
        """Rebuild the whole table from ``lines``."""
        stored_lines = self.lines.replace(self._versions(lines))
        self.features.replace(
            self._compute(self.cohort, stored_lines, self.filers).selectExpr(
                "*", "date AS date_before"
            )
        )

    def refresh(self, lines: DataFrame) -> None:
        """Recompute features for borrowers with a new line version or a new loan, and upsert them by loan code.

        All loans of an affected borrower are recomputed, since a line filed with one loan also applies to the
        others. For unaffected borrowers, only the digests of the stored lines are read.
        """
        new_lines = stage_to_disk(
            self._versions(lines).join(
                self.lines.read().select("digest"), "digest", "left_anti"
            )
        )
        new_loans = self.cohort.join(self.features.read(), "loan_code", "left_anti")
        changed_keys = stage_to_disk(
            union_all(
                [new_lines.select("loan_code"), new_loans.select("loan_code")]
            ).distinct()
        )
        if changed_keys.isEmpty():
            return
        borrowers = (
            self.filers.join(changed_keys, "loan_code").select("borrower_id").distinct()
        )
        filers = stage_to_disk(
            salted_join(self.filers, borrowers, ["borrower_id"], "left_semi")
        )
        affected_keys = union_all([filers.select("loan_code"), changed_keys])
        range_filter = build_range_predicate(affected_keys, "loan_code")

        loans = self.cohort.join(affected_keys, "loan_code", "left_semi").selectExpr(
            *self.cohort.columns
        )
        recomputed = self._compute(
            loans, union_all([self.lines.read(range_filter), new_lines]), filers
        )
        original_dates = self.features.read(range_filter).select(
            "loan_code", "date_before"
        )
        self.features.upsert(
            join_features(recomputed, original_dates, ["loan_code"]), ["loan_code"]
        )
        self.lines.append(new_lines.select(*_VERSION_COLUMNS, "digest"))

    def _versions(self, lines: DataFrame) -> DataFrame:
        """Return the distinct line versions that can affect a feature.

        Lines for unknown loans are dropped, so they still count as new once the loan arrives.
        """
        mapped_lines = with_metrics(lines, self.rulebook).select(*_VERSION_COLUMNS)
        matched_lines = salted_join(
            mapped_lines,
            self.filers.select("loan_code"),
            ["loan_code"],
            "left_semi",
            census=lines,
        )
        return matched_lines.distinct().selectExpr(*_VERSION_COLUMNS, _VERSION_HASH)

    def _compute(
        self, loans: DataFrame, lines: DataFrame, filers: DataFrame
    ) -> DataFrame:
        return with_financial_features(
            loans,
            pivot_to_periods(select_borrower_figures(lines, filers, self.rulebook)),
        )
