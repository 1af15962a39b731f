"""Test accuracy ratios against brute-force pair counts, and the diagnostics that can't be expressed in SQL."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.screening import jobs
from creditloom.screening.accuracy import accuracy_ratios_from_runs, screen
from creditloom.screening.approximate import screen_approximately
from creditloom.screening.catalogue import FEATURES, Feature
from creditloom.screening.uncertainty import bootstrap
from creditloom.settings import Settings
from creditloom.sources.inputs import create_literal_df
from tests.support import plain_statistics
from tests.support.compare import assert_same_rows, index_by_key, to_records

X = Feature("bank", "x")


@pytest.fixture(params=["sample", "awkward"])
def book(request):
    return request.getfixturevalue(request.param)


def screen_feature(spark, values, labels, feature=X):
    return screen(
        create_literal_df(spark, zip(values, labels), "x double, def_ind int"),
        [feature],
    ).first()


@pytest.mark.parametrize(
    "values, ratio",
    [
        ([1, 2, 3, 4], 1),
        ([1, 2, 2, 3], 0.75),
        ([1, 1.0000001, 1.0000004, 1], 0),
        ([math.inf, 9, 1, 2], -1),
    ],
)
def test_accuracy_ratio_matches_known_values(spark, values, ratio):
    assert screen_feature(spark, values, [0, 0, 1, 1]).accuracy_ratio == ratio
    assert (
        screen_feature(
            spark, values, [0, 0, 1, 1], X._replace(higher_is_better=True)
        ).accuracy_ratio
        == -ratio
    )


def test_missing_values_are_counted_but_excluded_from_accuracy_ratio(spark):
    assert screen_feature(spark, [1, 2, math.nan, None], [0, 0, 1, 1])[3:] == (
        None,
        0,
        2,
        4,
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-9, 9) | st.sampled_from([math.inf, -math.inf]),
            st.integers(0, 1),
        ),
        min_size=30,
    )
)
def test_accuracy_ratio_matches_brute_force_pair_count(scattered, loans):
    values, labels = zip(*loans)
    expected = plain_statistics.accuracy_ratio(values, labels)
    assert screen_feature(scattered, values, labels).accuracy_ratio == pytest.approx(
        expected
    )


def test_pair_counts_beyond_64_bits_do_not_overflow(spark):
    scale = 10**12
    runs = [
        ("x", 1, 4 * scale, scale, 3 * scale, 0),
        ("x", 2, 4 * scale, 3 * scale, scale, 0),
    ]
    schema = "feature string, risk double, n_loans bigint, n_default bigint, n_repaid bigint, net_pairs bigint"
    assert (
        accuracy_ratios_from_runs(create_literal_df(spark, runs, schema), ["feature"])
        .first()
        .accuracy_ratio
        == 0.5
    )


def test_features_and_directions_are_configurable(sample):
    features = (
        Feature("grade", "cbs_risk_grade_score", True),
        Feature("workbook", "total_no_debit_txn_avg_l6m"),
    )
    report = index_by_key(
        jobs.screening_report(
            sample.spark, sample.folder, settings=Settings(features=features)
        ),
        "feature",
    )
    baseline_report = index_by_key(sample.result("screening_report"), "feature")
    assert set(report) == {feature.name for feature in features}
    assert (
        report["cbs_risk_grade_score"]["accuracy_ratio"]
        == -baseline_report["cbs_risk_grade_score"]["accuracy_ratio"]
    )


def assert_within_bounds(approximate, exact):
    exact = index_by_key(exact, "feature")
    for row in to_records(approximate):
        expected = exact.pop(row["feature"])
        assert all(
            row[name] == expected[name]
            for name in ("n_default", "n_present", "n_total")
        )
        if expected["accuracy_ratio"] is None:
            assert row["accuracy_ratio"] is row["error_bound"] is None
        else:
            assert (
                abs(row["accuracy_ratio"] - expected["accuracy_ratio"]) - 1e-12
                <= row["error_bound"]
                <= 0.01
            )
    assert not exact


def test_approximate_ratios_are_within_error_bound(book):
    assert_within_bounds(
        book.result("approx_screening_report"), book.result("screening_report")
    )


def test_error_bound_holds_for_adversarial_distributions(spark):
    distributions = {
        "crowded_defaults": "IF(def_ind = 1, 30000.5 + id / 1e6, id)",
        "heavy_tie": "IF(id % 3 = 0, 0, id - 20000)",
        "long_tail": "exp(id / 300) * (1 + def_ind)",
        "infinite": "IF(id % 4 = 0, double('inf'), IF(id % 5 = 0, double('-inf'), id + 999 * def_ind))",
        "constant": "1",
        "defaults_only": "IF(def_ind = 1, id, NULL)",
    }
    df = spark.range(60_000).selectExpr("*", "int(hash(id) % 7 = 0) AS def_ind")
    df = df.selectExpr(
        "def_ind", *(f"{expr} AS {name}" for name, expr in distributions.items())
    )
    features = [Feature("bank", name) for name in distributions]
    assert_within_bounds(screen_approximately(df, features), screen(df, features))


def test_monotonic_bands_match_reference_isotonic_fit(book):
    expected = [
        (feature, band_no, *band, band[3] / band[2])
        for feature, loans in plain_statistics.group_by_feature(
            book.result("feature_values")
        ).items()
        for band_no, band in enumerate(
            plain_statistics.compute_monotonic_bands(*loans), start=1
        )
    ]
    bands = book.result("monotone_default_curves")
    assert_same_rows(bands, [dict(zip(bands.column_names, row)) for row in expected])


def test_single_feature_fits_converge_to_optimum(book):
    loans_by_feature = plain_statistics.group_by_feature(book.result("feature_values"))
    for fit in to_records(book.result("single_feature_logistic_fits")):
        risks, labels = loans_by_feature.get(fit["feature"], ([], []))
        assert fit["n_present"] == len(risks)
        if len(set(labels)) < 2:
            assert fit["intercept"] is fit["slope"] is fit["log_loss"] is None
            continue
        x = plain_statistics.compute_percentile_ranks(risks)
        gradient = plain_statistics.compute_ridge_gradient(
            x[:, None], labels, fit["intercept"], np.array([fit["slope"]])
        )
        log_odds = fit["intercept"] + fit["slope"] * x
        assert np.abs(gradient).max() < 1e-6
        assert fit["log_loss"] == pytest.approx(
            np.mean(np.logaddexp(0, log_odds) - labels * log_odds), abs=1e-9
        )


def test_bootstrap_point_estimate_equals_exact_ratio(book):
    columns = ["feature", "accuracy_ratio"]
    exact = book.result("screening_report").select(columns)
    assert_same_rows(book.result("bootstrap_accuracy_ratios").select(columns), exact)


def test_bootstrap_matches_reference_borrower_resampling(sample):
    loans = sample.result("loan_feature_matrix").to_pandas()
    cluster_ids = (
        loans["borrower_id"].astype(object).fillna(loans["loan_code"]).factorize()[0]
    )
    n_clusters = cluster_ids.max() + 1
    weights = (
        np.random.default_rng(0).multinomial(
            n_clusters, np.full(n_clusters, 1 / n_clusters), size=1500
        )[:, cluster_ids]
        * 1.0
    )
    actual = index_by_key(sample.result("bootstrap_accuracy_ratios"), "feature")
    for feature in FEATURES:
        is_present = loans[feature.name].notna().to_numpy()
        risks = loans[feature.name][is_present].round(6) * (
            -1 if feature.higher_is_better else 1
        )
        labels = loans["def_ind"][is_present].to_numpy()
        bad_weights, good_weights = (
            weights[:, is_present][:, labels == label] for label in (1, 0)
        )
        ratios = (
            (
                bad_weights
                @ plain_statistics.compute_concordance_matrix(risks, labels)
                * good_weights
            ).sum(1)
            / bad_weights.sum(1)
            / good_weights.sum(1)
        )
        row = actual[feature.name]
        assert row["standard_error"] == pytest.approx(ratios.std(), rel=0.25)
        expected_interval = np.quantile(ratios, [0.025, 0.975])
        assert [row["lower_95"], row["upper_95"]] == pytest.approx(
            expected_interval, abs=ratios.std()
        )


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, scattered):
    rows = [
        (f"L{n}", n % 40 or None, int(n % 3 == 0), n * 7 % 11 + n % 3)
        for n in range(300)
    ]

    def compute_intervals(session, seed):
        df = create_literal_df(
            session, rows, "loan_code string, borrower_id bigint, def_ind int, x double"
        )
        return to_records(bootstrap(df, [X], seed))

    assert_same_rows(compute_intervals(spark, 1), compute_intervals(scattered, 1))
    assert compute_intervals(spark, 1) != compute_intervals(spark, 2)
