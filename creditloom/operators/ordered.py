"""Running totals, running maxima and ranks for groups too large for one task.

A window partitioned by the group key would send a whole group to one task. Instead, rows are range-partitioned
by group and sort order into consecutive slices. Window functions run within each slice, and groups that span a
slice boundary get the aggregates of their other slices from a broadcast table with at most two rows per slice.

Callers that already handle large groups separately can pass ``split=False`` to use a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from creditloom.operators.bands import BAND, split_bands, value_bands
from creditloom.operators.grouping import aggregate, union_all
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import materialise, stage_to_disk

SLICE_COLUMN = "_slice"

Order = Sequence[Column | str]


@dataclass(frozen=True)
class _ScanAggregate:
    """An associative aggregate, defined by SQL expression templates.

    Attributes:
        running: Aggregates a ``column`` over an ordered window.
        summary: Computes the same aggregate over a whole slice, regardless of row order.
        merge: Combines an ``earlier`` and a ``later`` partial result.
        with_totals: Whether to also add the aggregate of the whole group to each row.
    """

    running: str
    summary: str
    merge: str
    with_totals: bool = False

    def over(
        self, window: WindowSpec, columns: Sequence[str], prefix: str = ""
    ) -> dict[str, Column]:
        """Build ``<column>_before`` and, if ``with_totals`` is set, ``<column>_total`` for each column."""
        frame_ends = (
            {"before": -1, "total": Window.unboundedFollowing}
            if self.with_totals
            else {"before": -1}
        )
        frames = {
            suffix: window.rowsBetween(Window.unboundedPreceding, end)
            for suffix, end in frame_ends.items()
        }
        return {
            f"{prefix}{name}_{suffix}": F.expr(self.running.format(column=name)).over(
                frame
            )
            for suffix, frame in frames.items()
            for name in columns
        }


def assign_range_slices(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Range-partition ``rows`` into slices of similar size and store the partition ID in ``SLICE_COLUMN``.

    Range boundaries are sampled, so a plan that reads the result twice must materialise it first. Rows that
    tie on ``by`` and ``order`` land in the same slice; add a tiebreaker column if there can be many ties.
    """
    return rows.repartitionByRange(*by, *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def _prefix_scan(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    scan_agg: _ScanAggregate,
    columns: Sequence[str],
    split: bool,
) -> DataFrame:
    if not split:
        return rows.withColumns(
            scan_agg.over(Window.partitionBy(*by).orderBy(*order), columns)
        )

    sliced_df = materialise(assign_range_slices(rows, by, order))
    group_key = f"struct({', '.join(by)}) AS _group"
    cross_slice_df = (
        aggregate(
            sliced_df,
            [*by, SLICE_COLUMN],
            **{name: scan_agg.summary.format(column=name) for name in columns},
        )
        .selectExpr(
            "*", group_key, f"count(*) OVER (PARTITION BY {', '.join(by)}) AS _slices"
        )
        .withColumns(
            scan_agg.over(
                Window.partitionBy(*by).orderBy(SLICE_COLUMN),
                columns,
                prefix="_across_",
            )
        )
        .filter("_slices > 1")
        .drop(*by, *columns)
    )
    output_exprs = {
        f"{name}_before": scan_agg.merge.format(
            earlier=f"_across_{name}_before", later=f"{name}_before"
        )
        for name in columns
    }
    if scan_agg.with_totals:
        output_exprs |= {
            f"{name}_total": f"coalesce(_across_{name}_total, {name}_total)"
            for name in columns
        }
    return (
        sliced_df.withColumns(
            scan_agg.over(
                Window.partitionBy(*by, SLICE_COLUMN).orderBy(*order), columns
            )
        )
        .selectExpr("*", group_key)
        .join(broadcast(cross_slice_df), [SLICE_COLUMN, "_group"], "left")
        .selectExpr(
            *rows.columns, *(f"{expr} AS {name}" for name, expr in output_exprs.items())
        )
    )


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    counts: Sequence[str],
    split: bool = True,
) -> DataFrame:
    """For each count column, add ``<count>_before``, its sum over the group's preceding rows, and ``<count>_total``."""
    scan_agg = _ScanAggregate(
        "sum({column})",
        "sum({column})",
        "coalesce({earlier}, 0) + coalesce({later}, 0)",
        with_totals=True,
    )
    return _prefix_scan(rows, by, order, scan_agg, counts, split).fillna(
        0, [f"{name}_before" for name in counts]
    )


def running_maxima(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    columns: Sequence[str],
    split: bool = True,
) -> DataFrame:
    """For each column, add ``<column>_before``, its maximum over the group's preceding rows."""
    scan_agg = _ScanAggregate(
        "max({column})", "max({column})", "greatest({earlier}, {later})"
    )
    return _prefix_scan(rows, by, order, scan_agg, columns, split)


def carry_forward(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    split: bool = True,
) -> DataFrame:
    """For each column, add ``<column>_before``, its last non-null value in the group's preceding rows.

    Within a group, the first column of ``order`` must be unique among the rows with a non-null value.
    """
    last_non_null = "max_by({column}, IF({column} IS NULL, NULL, " + order[0] + "))"
    return _prefix_scan(
        rows,
        by,
        order,
        _ScanAggregate(
            "last({column}, TRUE)", last_non_null, "coalesce({later}, {earlier})"
        ),
        columns,
        split,
    )


def add_row_numbers(
    rows: DataFrame, by: Sequence[str], order: Order, output_column: str, start: int = 0
) -> DataFrame:
    """Add ``output_column`` with each row's number within its group, counting from ``start``."""
    counted_df = running_totals(
        rows.selectExpr("*", "1 AS _rows"), by, order, ["_rows"]
    )
    return counted_df.selectExpr(
        *rows.columns, f"int(_rows_before + {start}) AS {output_column}"
    )


def add_mid_ranks(rows: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Rank the rows with a non-null ``value_column``, adding ``mid_rank`` (1-based, ties averaged) and ``n_ranked``.

    Each rank is the row's rank within its value band plus the row count of all lower bands, so only the band sizes
    are joined back. ``rows`` is read more than once and should be cheap to recompute.
    """
    band_keys = [BAND, *by]
    banded_df = value_bands(
        rows.filter(f"{value_column} IS NOT NULL"), by, value_column
    )
    # Stage to disk so that the joins are planned with this small table's actual size.
    band_sizes = stage_to_disk(
        running_totals(
            aggregate(banded_df, band_keys, "count(*) AS _n"), by, [BAND], ["_n"]
        )
    )
    tied_df, mixed_df = split_bands(banded_df, by)
    band_window = f"OVER (PARTITION BY {', '.join(band_keys)} ORDER BY {value_column})"
    ranked_dfs = [
        salted_join(tied_df, band_sizes, band_keys, exploded=True).selectExpr(
            "*", "(1 + _n) / 2 AS _place"
        ),
        mixed_df.selectExpr(
            "*", f"(rank() {band_window} + count(*) {band_window}) / 2 AS _place"
        ).join(band_sizes, band_keys),
    ]
    return union_all(ranked_dfs).selectExpr(
        *rows.columns, "_n_before + _place AS mid_rank", "_n_total AS n_ranked"
    )
