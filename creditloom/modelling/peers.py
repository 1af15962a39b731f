"""Peer groups of borrowers with similar liquidity, leverage and profitability."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, lit

from creditloom.operators.grouping import aggregate, first_per_group, build_pivot_exprs
from creditloom.operators.lineage import materialise
from creditloom.operators.ordered import add_mid_ranks

PEER_RATIOS = ("current_ratio", "debt_ratio", "net_profit_margin", "return_on_assets")
POSITION_COLUMNS = tuple(f"{ratio}_position" for ratio in PEER_RATIOS)
NUM_PEER_GROUPS = 8


def compute_percentile_ranks(ratios: DataFrame) -> DataFrame:
    """Return percentile ranks (0 to 1) across borrowers, using each one's latest period with all four ratios.

    Unlike the raw ratios, percentile ranks have no outliers and share a common scale.
    """
    period_keys = ["borrower_id", "date"]
    complete_df = ratios.select(*period_keys, *PEER_RATIOS).dropna()
    latest_df = materialise(
        first_per_group(complete_df, ["borrower_id"], [desc("date")])
    )
    ranked_df = add_mid_ranks(
        latest_df.unpivot(period_keys, list(PEER_RATIOS), "ratio", "value"),
        ["ratio"],
        "value",
    )
    return aggregate(
        ranked_df,
        period_keys,
        *build_pivot_exprs(
            "concat(ratio, '_position')",
            "(mid_rank - 0.5D) / n_ranked",
            POSITION_COLUMNS,
        ),
    )


def assign_peer_groups(
    ratios: DataFrame, seed: int, n_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Return each borrower's percentile ranks and the ``peer_group`` assigned by k-means."""
    # Initial centroids are sampled by row position, so sort the rows to make the clusters reproducible.
    sorted_df = compute_percentile_ranks(ratios).sortWithinPartitions("borrower_id")
    features_df = materialise(
        sorted_df.withColumn("features", array_to_vector(array(*POSITION_COLUMNS)))
    )
    if features_df.isEmpty():
        return features_df.drop("features").withColumn("peer_group", lit(0))
    model = KMeans(
        k=n_groups, seed=seed, maxIter=40, tol=0.003, predictionCol="peer_group"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
