"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from creditloom.operators.grouping import aggregate, union_all
from creditloom.operators.lineage import materialise

ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int, size: str = "count(*)"
) -> DataFrame:
    """Return the keys with more than ``threshold`` rows, with their row counts in ``_rows``.

    The result is capped at ``MAX_HOT_KEYS`` keys, so it is safe to broadcast or collect. Any key beyond the cap
    holds less than ``1 / MAX_HOT_KEYS`` of the rows, and callers treat it as not skewed.
    """
    key_counts = aggregate(df, keys, _rows=size).filter(f"_rows > {threshold}")
    return key_counts.orderBy(desc("_rows"), *keys).limit(MAX_HOT_KEYS)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _row_hash(df: DataFrame) -> str:
    """Build a row hash expression that is stable across retries but differs for duplicates in different partitions.

    Double columns are excluded because a recomputed sum may differ in its last digit.
    """
    stable_columns = [name for name, dtype in df.dtypes if "double" not in dtype]
    return f"xxhash64(spark_partition_id(), {', '.join(stable_columns)})"


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    census: DataFrame | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``fact_df`` to spread them across tasks.

    A first pass counts the keys of ``fact_df``, or of ``census``, an optional DataFrame that is cheaper to read and
    has a similar key distribution. Only the ``lookup_df`` rows with hot keys are replicated, once per salt.

    Set ``exploded`` if ``fact_df`` comes from an explode. Spark estimates its size from the row count before the
    explode, so it must be prevented from broadcasting it.
    """
    keys = list(keys)
    if _is_broadcastable(lookup_df):
        # A broadcast join does not shuffle the fact table, so key skew does not matter.
        return fact_df.join(broadcast(lookup_df) if exploded else lookup_df, keys, how)
    hot_keys = find_hot_keys(fact_df if census is None else census, keys, rows_per_salt)
    salt_counts = broadcast(
        hot_keys.selectExpr(
            *keys, f"least(ceil(_rows / {rows_per_salt}), {MAX_SALTS}) AS _salts"
        )
    )
    # Null keys never match, so they can be salted without replicating any lookup rows.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = expr(
        f"IF(_salts IS NOT NULL OR {has_null_key}, pmod({_row_hash(fact_df)}, coalesce(_salts, {MAX_SALTS})), 0)"
    )
    all_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    salted_df = (
        fact_df.join(salt_counts, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = (
        lookup_df.join(salt_counts, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted_df.join(
        replicated_df.hint("merge") if exploded else replicated_df,
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` if that can be done without a shuffle.

    This is only an optimisation, so a downstream join must still drop the unmatched rows.
    """
    if not _is_broadcastable(keys_df):
        return df
    # The keys often come from a table with a large query plan, which would otherwise be copied into this one.
    return df.join(materialise(keys_df), keys_df.columns, "left_semi")


def join_features(
    spine_df: DataFrame,
    features_df: DataFrame,
    keys: Sequence[str],
    shared: bool = False,
) -> DataFrame:
    """Left-join ``features_df``, which has one row per key, preserving the spine's column order.

    Set ``shared`` if many spine rows can have the same key. The join is then salted unless the spine is small.
    """
    if shared and not _is_broadcastable(spine_df.selectExpr(*keys)):
        joined_df = salted_join(spine_df, features_df, keys, "left")
    else:
        joined_df = spine_df.join(features_df, list(keys), "left")
    return joined_df.selectExpr(
        *spine_df.columns, *(name for name in features_df.columns if name not in keys)
    )


def asof_join(
    left: DataFrame, right: DataFrame, by: str, left_day: str, right_day: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key dated on or before ``left_day``.

    ``right`` must have at most one row per key and day. Unmatched left rows are kept, with nulls. To avoid a
    range join, the distinct left dates and the right rows are unioned into one timeline per key and forward-filled.
    Its size is bounded by the number of calendar days, regardless of how many left rows the key has.
    """
    value_columns = ", ".join(name for name in right.columns if name != by)
    dated_left = left.withColumn("_day", expr(left_day))
    timeline = union_all(
        [
            right.selectExpr(
                by,
                f"{right_day} AS _day",
                f"struct({value_columns}) AS _match",
                "FALSE AS _asked",
            ),
            dated_left.selectExpr(by, "_day", "TRUE AS _asked").distinct(),
        ]
    ).filter(f"{by} IS NOT NULL AND _day IS NOT NULL")
    window_spec = f"PARTITION BY {by} ORDER BY _day, _asked ROWS UNBOUNDED PRECEDING"
    filled_df = timeline.selectExpr(
        by, "_day", "_asked", f"last(_match, TRUE) OVER ({window_spec}) AS _match"
    )
    return join_features(
        dated_left, filled_df.filter("_asked"), [by, "_day"], shared=True
    ).selectExpr(*left.columns, "_match.*")
