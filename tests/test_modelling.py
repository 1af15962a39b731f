"""Test scorecards against their optimality conditions and evaluate models on held-out loans."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from creditloom.modelling import jobs, stepwise
from creditloom.modelling.challenger import cross_validate, assign_folds
from creditloom.modelling.peers import PEER_RATIOS, POSITION_COLUMNS
from creditloom.modelling.scorecard import Bin, BinnedFeature, Scorecard
from creditloom.plans.run import Run
from creditloom.screening.catalogue import Feature
from creditloom.screening.jobs import feature_values
from creditloom.settings import DEFAULT_SETTINGS, Settings
from creditloom.sources.inputs import Inputs, create_literal_df
from creditloom.sources.locations import CatalogTable
from tests.support import plain_statistics
from tests.support.compare import assert_same_rows, index_by_key, to_records

X = Feature("bank", "x", higher_is_better=True)


def compute_accuracy_ratio(predictions):
    return plain_statistics.accuracy_ratio(
        *zip(*((row["default_probability"], row["def_ind"]) for row in predictions))
    )


def find_bin(risk, bins):
    lower_bounds = sorted(
        (row["min_risk"], row["bin_no"]) for row in bins if row["bin_no"]
    )
    return (
        0
        if risk is None
        else max(
            (bin_no for lower, bin_no in lower_bounds if lower <= risk),
            default=lower_bounds[0][1],
        )
    )


def get_scorecard_rows_per_loan(book, values):
    """Return each loan's scorecard rows keyed by feature name, with None if the bin is not in the scorecard."""
    scorecard = index_by_key(book.result("scorecard_points"), "feature", "bin_no")
    bins_by_feature = defaultdict(list)
    for row in to_records(book.result("feature_evidence_bins")):
        if (row["feature"], row["bin_no"]) in scorecard:
            bins_by_feature[row["feature"]].append(row)
    rows_by_loan = defaultdict(dict)
    for row in to_records(values):
        if row["feature"] in bins_by_feature:
            feature = row["feature"]
            rows_by_loan[row["loan_code"]][feature] = scorecard.get(
                (feature, find_bin(row["risk"], bins_by_feature[feature]))
            )
    return rows_by_loan


@pytest.mark.parametrize("book", ["sample", "awkward"])
def test_scorecard_fit_is_optimal_on_shortlisted_bins(request, book):
    book = request.getfixturevalue(book)
    scorecard = book.result("scorecard_points")
    selected = [
        row["feature"]
        for row in to_records(book.result("feature_shortlist"))
        if row["decision"] == "selected"
    ]
    bins = to_records(
        book.result("feature_evidence_bins").select(["feature", "bin_no", "woe"])
    )
    assert_same_rows(
        scorecard.select(["feature", "bin_no", "woe"]),
        [row for row in bins if row["feature"] in selected],
    )

    rows_by_loan = get_scorecard_rows_per_loan(book, book.result("feature_values"))
    cohort = index_by_key(book.result("development_base"), "loan_code")
    woe, slopes, points = (
        np.array(
            [
                [rows[name][column] for name in selected]
                for rows in rows_by_loan.values()
            ]
        )
        for column in ("woe", "slope", "points")
    )
    labels = np.array([cohort[code]["def_ind"] for code in rows_by_loan])
    intercept = scorecard["intercept"][0].as_py()
    assert (
        np.abs(
            plain_statistics.compute_ridge_gradient(woe, labels, intercept, slopes[0])
        ).max()
        < 1e-6
    )
    assert 50 * 2 ** ((points.sum(axis=1) - 600) / 20) == pytest.approx(
        np.exp(-intercept - woe @ slopes[0])
    )


def test_active_loan_score_equals_sum_of_points(sample):
    active_settings = Settings(
        cohort=replace(DEFAULT_SETTINGS.cohort, statuses=("ACTIVE",), cutoff=None)
    )
    expected = []
    for code, rows in get_scorecard_rows_per_loan(
        sample, feature_values(sample.spark, sample.folder, active_settings)
    ).items():
        score = sum(row["points"] for row in rows.values())
        n_missing = sum(row["bin_no"] == 0 for row in rows.values())
        probability = 1 / (1 + 50 * 2 ** ((score - 600) / 20))
        expected.append(
            {
                "loan_code": code,
                "n_missing": n_missing,
                "score": score,
                "default_probability": probability,
            }
        )
    assert_same_rows(sample.result("active_loan_scoring"), expected)


def test_unseen_values_use_nearest_lower_bin_or_neutral_woe(spark):
    scorecard = Scorecard(
        (BinnedFeature(X, (Bin(2, -5.0, -4.0, 1.0), Bin(7, 0.0, 1.0, -2.0))),),
        (-1.0,),
        0.0,
    )
    assert Scorecard.from_table(scorecard.to_table(spark)) == scorecard
    loans_df = create_literal_df(
        spark, zip([math.inf, 4.5, 2, 0, -math.inf, None]), "x double"
    )
    log_odds = [math.log(p / (1 - p)) for *_, p in scorecard.score(loans_df).collect()]
    assert log_odds == pytest.approx([-1, -1, -1, 2, 2, 0])


def test_scoring_uses_saved_scorecard(sample, tmp_path):
    constant_scorecard = Scorecard(
        (
            BinnedFeature(
                Feature("grade", "cbs_risk_grade_score"), (Bin(1, 1.0, 9.0, 0.0),)
            ),
        ),
        (1.0,),
        0.0,
    )
    Run(sample.spark, sample.folder, tmp_path).publish(
        "scorecard", constant_scorecard.to_table(sample.spark)
    )
    scores_df = jobs.active_loan_scoring(sample.spark, sample.folder, tmp_path)
    assert {row.default_probability for row in scores_df.collect()} == {0.5}


def test_predictions_are_null_when_no_loans_defaulted(spark):
    loans_df = spark.range(30).selectExpr(
        "string(id) AS loan_code", "id AS borrower_id", "0 AS def_ind", "id * 1D AS x"
    )
    assert set(Scorecard.fit(loans_df, [X]).score(loans_df).collect()) == {
        (0, None, None)
    }
    assert [
        row.default_probability
        for row in cross_validate(loans_df, [X], seed=0).collect()
    ] == [None] * 30


def test_logistic_model_is_calibrated_and_outperforms_single_features(large, tmp_path):
    predictions = to_records(
        jobs.logistic_default_model(large.spark, large.folder, tmp_path)
    )
    train, test = (
        [row for row in predictions if row["split"] == split]
        for split in ("train", "test")
    )
    segments = to_records(large.defined("screening_by_segment"))
    best_feature_ratio = max(
        row["accuracy_ratio"] for row in segments if row["segment"] == "2019"
    )
    assert all(0 < row["default_probability"] < 1 for row in predictions)
    assert sum(
        row["default_probability"] - row["def_ind"] for row in train
    ) == pytest.approx(0, abs=1e-5)
    assert compute_accuracy_ratio(test) > best_feature_ratio

    run = Run(large.spark, large.folder, tmp_path)
    metrics_by_split = index_by_key(
        run.table("logistic_model_validation").read(), "split"
    )
    assert metrics_by_split["test"]["accuracy_ratio"] == pytest.approx(
        compute_accuracy_ratio(test), abs=1e-4
    )
    saved_model = Scorecard.from_table(run.table("logistic_model").read())
    rescored_df = saved_model.score(large.matrix, "loan_code").select(
        "loan_code", "default_probability"
    )
    assert_same_rows(
        rescored_df,
        [{name: row[name] for name in rescored_df.columns} for row in predictions],
    )


def test_holdout_labels_do_not_leak_into_logistic_model(sample):
    flipped_status_sql = (
        "IF(created_at >= '2019-01-01' AND status LIKE 'SET-%', 'SET-DEFAULT', status)"
    )
    loans_df = Run(sample.spark, sample.folder).read("loans")
    loans_df.withColumn("status", expr(flipped_status_sql)).createOrReplaceTempView(
        "flipped"
    )
    predictions_df = jobs.logistic_default_model(
        sample.spark, Inputs(sample.folder, {"loans": CatalogTable("flipped")})
    )
    assert_same_rows(
        predictions_df.drop("def_ind"),
        sample.result("logistic_default_model").drop_columns("def_ind"),
    )


def test_challenger_model_is_calibrated_and_outperforms_single_features(
    large, tmp_path
):
    predictions = to_records(
        jobs.challenger_default_model(large.spark, large.folder, tmp_path)
    )
    assert (
        abs(
            np.mean(
                [row["default_probability"] - row["def_ind"] for row in predictions]
            )
        )
        < 0.01
    )
    assert compute_accuracy_ratio(predictions) > max(
        large.defined("screening_report")["accuracy_ratio"].to_pylist()
    )
    folds = index_by_key(
        Run(large.spark, large.folder, tmp_path)
        .table("challenger_model_validation")
        .read(),
        "fold",
    )
    assert [
        folds[fold]["n_total"] / len(predictions) for fold in range(3)
    ] == pytest.approx([1 / 3] * 3, abs=0.02)


def test_folds_are_grouped_by_borrower_and_balanced_under_skew(scattered):
    borrower_id_sql = (
        "CASE WHEN id % 10 < 3 THEN 0 WHEN id % 10 < 9 THEN id div 4 END AS borrower_id"
    )
    loans = assign_folds(
        scattered.range(900).selectExpr("string(id) AS loan_code", borrower_id_sql),
        seed=0,
    ).collect()
    borrower_folds = {
        (row.borrower_id, row.fold) for row in loans if row.borrower_id is not None
    }
    assert len(borrower_folds) == len(dict(borrower_folds))
    assert sorted(Counter(row.fold for row in loans).values()) == pytest.approx(
        [300] * 3, abs=5
    )


def test_stepwise_selection_finds_predictive_features_and_bin_counts(spark):
    names = ["steady", "tail", "noise", "more_noise"]
    uniform_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}"
        for name in [*names, "luck"]
    ]
    loans_df = (
        spark.range(30_000)
        .selectExpr("*", *uniform_exprs)
        .selectExpr(
            "*",
            "steady + 0.001 * noise AS copy",
            "string(id) AS loan_code",
            "id AS borrower_id",
            "IF(id % 5 = 0, TIMESTAMP_NTZ '2019-06-01', TIMESTAMP_NTZ '2018-06-01') AS created_at",
            "int(luck < 0.3 * steady + IF(tail >= 0.9, 0.6, 0)) AS def_ind",
        )
    )
    steps, scorecard = stepwise.run_stepwise_selection(
        loans_df,
        [Feature("bank", name) for name in [*names, "copy"]],
        DEFAULT_SETTINGS.recent_from,
        0,
    )
    steps = steps.collect()
    bin_counts = {
        binned.feature.name: len(binned.bins) for binned in scorecard.features
    }
    assert (
        set(bin_counts) in ({"steady", "tail"}, {"copy", "tail"})
        and bin_counts["tail"] == 10
    )
    assert all(
        a.validation_accuracy_ratio < b.validation_accuracy_ratio
        for a, b in zip(steps, steps[1:])
    )
    assert steps[-1].test_accuracy_ratio == pytest.approx(
        steps[-1].validation_accuracy_ratio, abs=0.05
    )


def test_peer_groups_are_compact_clusters_of_exact_percentile_ranks(large):
    complete_ratios = (
        large.defined("financial_ratios").to_pandas().dropna(subset=PEER_RATIOS)
    )
    latest_ratios = (
        complete_ratios.sort_values("date")
        .groupby("borrower_id")
        .tail(1)
        .sort_values("borrower_id")
    )
    peers = large.result("borrower_peer_groups").to_pandas().sort_values("borrower_id")
    points = peers[list(POSITION_COLUMNS)].to_numpy()
    groups = peers["peer_group"].to_numpy()
    assert (
        peers[["borrower_id", "date"]].values.tolist()
        == latest_ratios[["borrower_id", "date"]].values.tolist()
    )
    assert points == pytest.approx(
        np.column_stack(
            [
                plain_statistics.compute_percentile_ranks(latest_ratios[name])
                for name in PEER_RATIOS
            ]
        )
    )

    centroids = np.array([points[groups == group].mean(axis=0) for group in range(8)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == groups).mean() > 0.98
    assert ((points - centroids[groups]) ** 2).sum() < 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("book", ["sample", "awkward"])
def test_cutoff_strategy_approves_bands_at_or_above_cutoff(request, book):
    book, loans = request.getfixturevalue(book), []
    cohort = index_by_key(book.result("development_base"), "loan_code")
    for code, rows in get_scorecard_rows_per_loan(
        book, book.result("feature_values")
    ).items():
        score = sum(row["points"] for row in rows.values())
        amount = np.nan_to_num(cohort[code]["amount"] or 0)
        probability = 1 / (1 + 50 * 2 ** ((score - 600) / 20))
        loans.append(
            (round(score, 6) // 20 * 20, probability, cohort[code]["def_ind"], amount)
        )
    bands, probabilities, labels, amounts = np.array(loans).T
    actual = index_by_key(book.result("score_cutoff_strategy"), "cutoff")
    assert set(actual) == set(bands)
    for cutoff, row in actual.items():
        in_band = bands == cutoff
        approved = bands >= cutoff
        band_stats = [
            in_band.sum(),
            labels[in_band].sum(),
            labels[in_band].mean(),
            probabilities[in_band].mean(),
        ]
        approval_stats = [approved.sum(), approved.mean(), labels[approved].mean()]
        amount_totals = [amounts[approved].sum(), (amounts * labels)[approved].sum()]
        assert list(row.values()) == pytest.approx(
            [cutoff, *band_stats, *approval_stats, *amount_totals]
        )
