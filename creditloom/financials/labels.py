"""Rules that map the free-text label of a statement line to a standard metric."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.literals import case_when, literal, is_in
from creditloom.operators.grouping import aggregate


@dataclass(frozen=True)
class Rule:
    """Maps a label to ``metric`` if it contains any of ``fragments``, or starts with one when ``at_start`` is set."""

    metric: str
    fragments: tuple[str, ...]
    at_start: bool = False


@dataclass(frozen=True)
class LabelRules:
    """Label rules for one statement type. Matching is case-sensitive, and the first matching rule wins.

    Attributes:
        rules: Label-to-metric rules, in priority order.
        excluded: Exact labels to drop even if a rule matches.
        passed: Substrings of unmapped labels to pass through unchanged. These labels get no output column, but
            still mark a period as reported.
    """

    rules: tuple[Rule, ...]
    excluded: tuple[str, ...] = ()
    passed: tuple[str, ...] = ()

    def classify(self, label_col: str, pass_through: bool = True) -> str:
        """Return a CASE expression that maps ``label_col`` to its metric, or to null if the line is dropped."""
        branches = [(is_in(label_col, self.excluded), "NULL")]
        for rule in self.rules:
            match_fn = "startswith" if rule.at_start else "contains"
            branches += [
                (f"{match_fn}({label_col}, {literal(text)})", literal(rule.metric))
                for text in rule.fragments
            ]
        if pass_through:
            branches += [
                (f"contains({label_col}, {literal(text)})", label_col)
                for text in self.passed
            ]
        return case_when(branches)


# The lender's established label rules. Their known quirks are kept, so that features stay comparable with
# earlier studies: "trade creditors" maps to receivables, "ebitda" to ebit and "bad debts" to ebt.
LABEL_RULES = {
    "balance": LabelRules(
        rules=(
            Rule("current_assets", ("current asset",), at_start=True),
            Rule("current_liabilities", ("current liabilities",), at_start=True),
            Rule("trade_receivables", ("trade receivables", "trade creditors")),
            Rule("trade_payables", ("trade payables",)),
            Rule("inventory", ("inventor",)),
            Rule("total_liabilities", ("total liabil",)),
            Rule("total_assets", ("total asset",)),
            Rule("total_net_worth", ("total net worth",)),
            Rule("property_plant_equipment", ("propert", "plant & equipment")),
            Rule("cash_and_cash_equivalent", ("cash and bank",)),
            Rule("retained_earnings", ("retained profits",)),
            Rule("share_capital", ("share capital",)),
        ),
        excluded=(
            "non-current assets",
            "non-current liabilities",
            "total liabilities & equities",
            "total liabilities and equity",
            "investment property",
        ),
        passed=("current asset", "current liabil"),
    ),
    "income": LabelRules(
        rules=(
            Rule("revenue", ("revenue",)),
            Rule("ebit", ("ebit",)),
            Rule("ebt", ("ebt",)),
            Rule("operating_profit", ("operating profit",)),
            Rule("cost_of_sales", ("cost of sales",)),
            Rule("depreciation_and_or_amortisation", ("depreciation",)),
            Rule("gross_profit", ("gross profit",)),
            Rule("interest_and_taxes", ("interest & taxes", "interest and taxes")),
            Rule("interest_expenses", ("interest expenses",)),
            Rule("net_profit_or_loss", ("net profit",)),
            Rule("taxes", ("income taxes",)),
        ),
        passed=("interest",),
    ),
}

RulesByStatement = Mapping[str, LabelRules]


def label_to_metric(label_rules: RulesByStatement, pass_through: bool = True) -> str:
    """Return an expression that derives the metric from the ``statement`` and ``label`` columns."""
    return case_when(
        (f"statement = {literal(statement)}", rules.classify("label", pass_through))
        for statement, rules in label_rules.items()
    )


def build_label_mapping(lines: DataFrame, label_rules: RulesByStatement) -> DataFrame:
    """Return each distinct label with its metric, its ``outcome`` (mapped, passed or dropped) and ``n_lines``."""
    outcome = case_when(
        [
            (
                f"{label_to_metric(label_rules, pass_through=False)} IS NOT NULL",
                "'mapped'",
            ),
            (f"{label_to_metric(label_rules)} IS NOT NULL", "'passed'"),
        ],
        "'dropped'",
    )
    return aggregate(
        lines.filter("label IS NOT NULL"), ["statement", "label"], "count(*) AS n_lines"
    ).selectExpr(
        "statement",
        "label",
        f"{label_to_metric(label_rules)} AS financial_metric",
        f"{outcome} AS outcome",
        "n_lines",
    )
