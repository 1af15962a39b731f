"""Exact isotonic regression of a rate on an ordered value, for many groups at once.

The pool adjacent violators algorithm (PAVA) gives the same result in any pooling order. Consecutive runs are
therefore pooled within each task first, and the few remaining bands are merged with a tree reduction.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.operators.ordered import SLICE_COLUMN, assign_range_slices

SLICES_PER_MERGE = 16

_COLUMNS = ["key", SLICE_COLUMN, "low", "high", "trials", "events"]


def _pool_adjacent_violators(runs: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent runs within each key until rates are strictly increasing, comparing them as exact fractions."""
    bands: list[tuple] = []
    for key, slice_id, low, high, trials, events in runs.sort_values(["key", "low"])[
        _COLUMNS
    ].itertuples(index=False):
        while bands:
            prev_key, _, prev_low, _, prev_trials, prev_events = bands[-1]
            if prev_key != key or prev_events * trials < events * prev_trials:
                break
            low = prev_low
            trials = trials + prev_trials
            events = events + prev_events
            bands.pop()
        bands.append((key, slice_id, low, high, trials, events))
    return pd.DataFrame(bands, columns=_COLUMNS)


def fit_isotonic_bands(
    df: DataFrame, key_col: str, value_col: str, trials_col: str, events_col: str
) -> DataFrame:
    """Pool ``df``, with one row per key and value, into bands whose event rate strictly increases with the value.

    Returns ``key``, a one-based ``band_no``, the inclusive bounds ``low`` and ``high``, ``trials`` and ``events``.
    """
    runs = df.selectExpr(
        f"{key_col} AS key",
        f"{value_col} AS low",
        f"{value_col} AS high",
        f"{trials_col} AS trials",
        f"{events_col} AS events",
    )
    sliced_df = (
        assign_range_slices(runs, ["key"], ["low"])
        .select(*_COLUMNS)
        .sortWithinPartitions("key", "low")
    )
    bands = sliced_df.mapInPandas(
        lambda batches: map(_pool_adjacent_violators, batches), sliced_df.schema
    )

    slices_per_group = SLICES_PER_MERGE
    while slices_per_group < int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        bands = bands.groupBy(
            "key", expr(f"{SLICE_COLUMN} div {slices_per_group}")
        ).applyInPandas(_pool_adjacent_violators, sliced_df.schema)
        slices_per_group *= SLICES_PER_MERGE
    band_no_expr = "row_number() OVER (PARTITION BY key ORDER BY low) AS band_no"
    bands = bands.groupBy("key").applyInPandas(
        _pool_adjacent_violators, sliced_df.schema
    )
    return bands.selectExpr("key", band_no_expr, "low", "high", "trials", "events")
