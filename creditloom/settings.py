"""Configurable business parameters for a pipeline run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from creditloom.cohort.selection import CohortRule
from creditloom.financials.labels import LABEL_RULES, LabelRules
from creditloom.functions.numbers import OnZero
from creditloom.grades.scores import GRADE_SCALE
from creditloom.screening.catalogue import FEATURES, Feature


@dataclass(frozen=True)
class Settings:
    """Parameters shared across jobs.

    Attributes:
        cohort: Criteria for including loans in the cohort and labelling them as defaulted.
        rates: Exchange rates, in SGD per unit of each foreign currency.
        on_zero: Whether division by zero in a trend, volatility or share yields infinity or null.
        grade_scale: Mapping from agency grade to score; higher is worse.
        label_rules: Rules that map free-text line items to metrics, per statement type.
        features: The features to screen and model, with their risk directions.
        recent_from: Start of the most recent period, used for model testing and drift measurement.
        refresh_from: Cutoff from which statement lines count as new when refreshing the stored financial features.
        seed: Seed for all random operations, so that runs are reproducible.
    """

    cohort: CohortRule = CohortRule()
    rates: Mapping[str, float] = field(default_factory=lambda: {"USD": 1.35})
    on_zero: OnZero = "inf"
    grade_scale: Mapping[str, int] = field(default_factory=GRADE_SCALE.copy)
    label_rules: Mapping[str, LabelRules] = field(default_factory=LABEL_RULES.copy)
    features: tuple[Feature, ...] = FEATURES
    recent_from: datetime = datetime(2019, 1, 1)
    refresh_from: datetime = datetime(2019, 1, 1)
    seed: int = 42


DEFAULT_SETTINGS = Settings()
