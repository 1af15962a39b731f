"""Resolve input locations (folders or individual files, each with an owner) and report their load status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc

from creditloom.operators.grouping import aggregate, first_per_group, union_all
from creditloom.operators.joins import salted_join
from creditloom.sources import listing
from creditloom.sources.inputs import create_literal_df
from creditloom.sources.spreadsheets import FOLDER_EXPR

Locations = Sequence[tuple[str, str]]

# A file matches a location on either its parent folder or its full path.
_LOCATION_EXPR = f"explode(array({FOLDER_EXPR}, path)) AS location"


def build_locations_df(
    spark: SparkSession, locations: Locations, on_disk: bool
) -> DataFrame:
    """Build a DataFrame of ``locations``, numbered in input order. Existence is only checked if ``on_disk``."""
    rows = []
    for position, (path, owner) in enumerate(locations):
        location = listing.qualify_path(spark, path) if on_disk else path.rstrip("/")
        rows.append(
            (position, location, owner, on_disk and listing.exists(spark, path))
        )
    return create_literal_df(
        spark, rows, "place int, location string, owner string, is_there boolean"
    )


def discover_folders(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct folders as locations, and the files, both with the first path segment as ``owner``."""
    with_owner_df = files_df.selectExpr(
        "path",
        "modified_at",
        "content",
        f"substring_index({FOLDER_EXPR}, '/', 1) AS owner",
    )
    return (
        with_owner_df.selectExpr(
            f"{FOLDER_EXPR} AS location", "owner", "TRUE AS is_there"
        ).distinct(),
        with_owner_df,
    )


def filter_files_by_location(files_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Keep the files that match a location, taking ``owner`` from the first matching location."""
    matched_df = salted_join(
        files_df.selectExpr("path", _LOCATION_EXPR), locations_df, ["location"]
    )
    return files_df.drop("owner").join(
        first_per_group(matched_df, ["path"], [asc("place")]).select("path", "owner"),
        "path",
    )


def find_unusable_locations(
    locations_df: DataFrame, workbooks_df: DataFrame
) -> DataFrame:
    """Return the locations without a valid workbook, with ``reason`` set to "missing" or "no_workbook"."""
    status_df = aggregate(
        workbooks_df.selectExpr("status", _LOCATION_EXPR),
        ["location"],
        loaded="bool_or(status = 'ok')",
    )
    reason_expr = (
        "IF(is_there OR loaded IS NOT NULL, 'no_workbook', 'missing') AS reason"
    )
    unusable_df = locations_df.join(status_df, "location", "left").filter(
        "loaded IS NOT TRUE"
    )
    return unusable_df.selectExpr("location", "owner AS credit_officer", reason_expr)


def summarize_folders(workbooks_df: DataFrame, months_df: DataFrame) -> DataFrame:
    """Summarize file statuses and month coverage per folder. With several owners, use the first alphabetically."""
    return aggregate(
        union_all(
            [
                workbooks_df.select("path", "credit_officer", "status"),
                months_df.select("path", "date"),
            ]
        ),
        [f"{FOLDER_EXPR} AS folder"],
        credit_officer="min(credit_officer)",
        n_files="count(status)",
        n_skipped="count_if(status = 'skipped')",
        n_rejected="count_if(status NOT IN ('skipped', 'ok'))",
        n_loaded="count_if(status = 'ok')",
        n_account_months="count_if(status IS NULL)",
        first_date="min(date)",
        last_date="max(date)",
    )
