"""A cross-validated random forest challenger, used to benchmark how much signal an additive scorecard misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from creditloom.cohort.selection import borrower_hash
from creditloom.modelling.scorecard import compute_base_log_odds
from creditloom.operators.grouping import aggregate, union_all
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import materialise
from creditloom.operators.ordered import running_totals
from creditloom.operators.parallel import run_concurrently
from creditloom.screening.catalogue import Feature

NUM_FOLDS = 3
RANDOM_FOREST_PARAMS = {
    "numTrees": 60,
    "maxDepth": 6,
    "minInstancesPerNode": 30,
    "featureSubsetStrategy": "sqrt",
}

# A borrower with more than this share of the loans could unbalance the folds if assigned at random.
LARGE_BORROWER_SHARE = 0.02

# Trees need finite values but only use their order, so clip infinities and impute nulls below the clipped range.
_CLIP_LIMIT = "1e30"
_MISSING_SENTINEL = "-2e30"


def assign_folds(df: DataFrame, seed: int, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Add a ``fold`` column that keeps each borrower's loans together and roughly balances the fold sizes.

    Borrowers are sorted with the large ones first and the rest in random order, then split by cumulative loan count.
    """
    loans = df.selectExpr("*", f"{borrower_hash(seed)} AS unit")
    large_borrower_expr = (
        f"IF(count(*) > {int(LARGE_BORROWER_SHARE * df.count())}, count(*), 0) AS bulk"
    )
    borrower_counts = aggregate(
        loans, ["unit"], "count(*) AS n", large_borrower_expr, "'all' AS book"
    )
    cumulative_counts = running_totals(
        borrower_counts, ["book"], [desc("bulk"), "unit"], ["n"]
    )
    borrower_folds = cumulative_counts.selectExpr(
        "unit", f"int(({n_folds} * (2 * n_before + n)) div (2 * n_total)) AS fold"
    )
    return salted_join(loans, borrower_folds, ["unit"]).drop("unit")


def cross_validate(df: DataFrame, features: Sequence[Feature], seed: int) -> DataFrame:
    """Return each loan's out-of-fold ``default_probability``, or null if the training folds lack either class."""
    feature_exprs = ", ".join(
        f"IF({name} IS NULL, {_MISSING_SENTINEL}, greatest(least({name}, {_CLIP_LIMIT}), -{_CLIP_LIMIT}))"
        for _, name, _ in features
    )
    feature_vector = array_to_vector(expr(f"array({feature_exprs})")).alias("features")
    # Bagging samples by row position, so fix the partitioning and sort order to make the forests reproducible.
    loans = materialise(
        assign_folds(df, seed)
        .select("loan_code", "def_ind", "fold", feature_vector)
        .repartition("loan_code")
        .sortWithinPartitions("loan_code")
    )

    def predict_fold(fold: int) -> DataFrame:
        train_df = loans.filter(f"fold != {fold}")
        holdout_df = loans.filter(f"fold = {fold}")
        if compute_base_log_odds(train_df) is None:
            return holdout_df.withColumn("default_probability", expr("double(NULL)"))
        # Regression tree leaves hold default rates. A classifier would merge leaves whose majority class is repaid.
        forest = RandomForestRegressor(
            labelCol="def_ind",
            predictionCol="default_probability",
            seed=seed,
            **RANDOM_FOREST_PARAMS,
        )
        return forest.fit(train_df).transform(holdout_df)

    fold_predictions = run_concurrently(df.sparkSession, predict_fold, range(NUM_FOLDS))
    return union_all(
        fold_df.select("loan_code", "def_ind", "fold", "default_probability")
        for fold_df in fold_predictions
    )
