"""Parse settings and input locations from a TOML file. See the README for an example."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from datetime import date, datetime, time
from typing import Any

from creditloom.cohort.selection import CohortRule
from creditloom.financials.labels import LABEL_RULES, LabelRules, Rule
from creditloom.screening.catalogue import Feature
from creditloom.settings import Settings
from creditloom.sources.locations import (
    CatalogTable,
    DatabaseTable,
    Files,
    Folders,
    Location,
    OwnedFolders,
    Published,
)

LOCATION_KINDS = {
    "files": Files,
    "folders": Folders,
    "owned": OwnedFolders,
    "published": Published,
    "catalog": CatalogTable,
    "database": DatabaseTable,
}


def _normalise_toml_value(value: Any) -> Any:
    """Recursively convert TOML values to the types settings use: lists to tuples, dates to midnight datetimes."""
    if isinstance(value, dict):
        return {key: _normalise_toml_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return tuple(map(_normalise_toml_value, value))
    if isinstance(value, date) and not isinstance(value, datetime):
        return datetime.combine(value, time())
    return value


def _parse_label_rules(
    rules: tuple[Mapping[str, Any], ...], **kwargs: Any
) -> LabelRules:
    return LabelRules(tuple(Rule(**rule) for rule in rules), **kwargs)


def _parse_location(kind: str = "files", **kwargs: Any) -> Location:
    if kind not in LOCATION_KINDS:
        raise ValueError(
            f"unknown kind of input {kind!r}; choose from {', '.join(LOCATION_KINDS)}"
        )
    return LOCATION_KINDS[kind](**kwargs)


def parse_config(text: str) -> tuple[Settings, dict[str, Location]]:
    """Parse TOML into settings and input locations. Omitted keys keep their defaults; unknown keys raise an error."""
    config = _normalise_toml_value(tomllib.loads(text))
    locations = {
        table: _parse_location(**entry)
        for table, entry in config.pop("inputs", {}).items()
    }
    if "cohort" in config:
        config["cohort"] = CohortRule(**config["cohort"])
    if "features" in config:
        config["features"] = tuple(Feature(**feature) for feature in config["features"])
    if "label_rules" in config:
        overrides = {
            statement: _parse_label_rules(**rules)
            for statement, rules in config["label_rules"].items()
        }
        config["label_rules"] = LABEL_RULES | overrides
    return Settings(**config), locations
