"""Test operators against reference implementations, with low thresholds so small inputs use the large-scale paths."""

import random
from collections import Counter, defaultdict
from datetime import date
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import asc, count, desc_nulls_first, expr, spark_partition_id

from creditloom.operators import proximity
from creditloom.operators.components import connected_components
from creditloom.operators.grouping import top_n_per_group, sum_by_key
from creditloom.operators.isotonic import fit_isotonic_bands
from creditloom.operators.joins import asof_join, find_hot_keys, salted_join
from creditloom.operators.lineage import materialise, get_checkpoint_dir, stage_to_disk
from creditloom.operators.logistic import fit_univariate_models, fit_models
from creditloom.operators.ordered import (
    SLICE_COLUMN,
    carry_forward,
    add_mid_ranks,
    add_row_numbers,
    assign_range_slices,
    running_maxima,
    running_totals,
)
from creditloom.operators.proximity import find_nearest_sources
from creditloom.operators.similarity import (
    MAX_FALSE_NEGATIVE_RATE,
    choose_lsh_params,
    find_candidate_pairs,
    find_similar_texts,
)
from creditloom.sources.inputs import create_literal_df
from tests.support import plain_statistics
from tests.support.compare import assert_same_rows, to_records

PRECEDING_ROWS_WINDOW = "OVER (PARTITION BY key ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@pytest.fixture(scope="module")
def skewed(scattered):
    """Return 600 rows skewed towards key 0, including some with a null key."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0] * 20 + [1, 2, 3, 4, None]),
            n,
            rng.choice([None, None, 1, 5, 9]),
        )
        for n in range(600)
    ]
    return materialise(
        create_literal_df(
            scattered, rng.sample(rows, len(rows)), "key int, n int, amount bigint"
        )
    )


def get_largest_task_fraction(df):
    partition_sizes = Counter(
        row.task for row in df.select(spark_partition_id().alias("task")).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(scattered, skewed, how):
    lookup_df = create_literal_df(
        scattered,
        [(0, "a"), (0, "b"), (1, "c"), (7, "d"), (None, "e")],
        "key int, name string",
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how, rows_per_salt=10),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(scattered, skewed):
    lookup_df = create_literal_df(scattered, [(0,)], "key int")
    assert get_largest_task_fraction(skewed.join(lookup_df, "key")) == 1
    assert (
        get_largest_task_fraction(
            salted_join(skewed, lookup_df, ["key"], rows_per_salt=5)
        )
        < 0.35
    )


def test_find_hot_keys_returns_keys_above_threshold(skewed):
    assert [row.key for row in find_hot_keys(skewed, ["key"], 100).collect()] == [0]


def test_range_slices_split_skewed_group(skewed):
    slice_sizes = Counter(
        row[SLICE_COLUMN]
        for row in assign_range_slices(skewed, ["key"], ["n"]).collect()
    )
    assert max(slice_sizes.values()) < 0.3 * slice_sizes.total()


@pytest.mark.parametrize("split", [True, False])
@pytest.mark.parametrize(
    "operator, windows",
    [
        (
            running_totals,
            [
                f"coalesce(sum(amount) {PRECEDING_ROWS_WINDOW}, 0)",
                "sum(amount) OVER (PARTITION BY key)",
            ],
        ),
        (running_maxima, [f"max(amount) {PRECEDING_ROWS_WINDOW}"]),
        (carry_forward, [f"last(amount, TRUE) {PRECEDING_ROWS_WINDOW}"]),
    ],
)
def test_prefix_scans_match_window_functions(skewed, operator, windows, split):
    actual_df = operator(skewed, ["key"], ["n"], ["amount"], split)
    assert_same_rows(
        actual_df, skewed.selectExpr("*", *windows).toDF(*actual_df.columns)
    )


def test_add_row_numbers_supports_mixed_sort_directions(skewed):
    numbered_df = add_row_numbers(
        skewed, ["key"], [desc_nulls_first("amount"), "n"], "place", start=1
    )
    row_number_sql = "row_number() OVER (PARTITION BY key ORDER BY amount DESC NULLS FIRST, n) AS place"
    assert_same_rows(numbered_df, skewed.selectExpr("*", row_number_sql))


@pytest.mark.parametrize("adaptive", [True, False])
def test_tied_values_get_average_rank(spark, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = create_literal_df(
        session,
        [("a", x) for x in (1, 5, 5, float("inf"), None)],
        "key string, x double",
    )
    ranks = sorted(
        tuple(row)
        for row in add_mid_ranks(df, ["key"], "x")
        .select("mid_rank", "n_ranked")
        .collect()
    )
    assert ranks == [(1, 4), (2.5, 4), (2.5, 4), (4, 4)]


def test_top_n_per_group_numbers_rows_from_zero(skewed):
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY n) - 1 AS place"
    ).filter("place < 3")
    assert_same_rows(
        top_n_per_group(skewed, ["key"], [asc("n")], 3, "place"), expected_df
    )


def test_sum_by_key_treats_missing_as_zero_and_drops_null_keys(spark):
    df = create_literal_df(
        spark,
        [(1, None), (1, float("nan")), (2, 3), (2, 4), (None, 9)],
        "key int, x double",
    )
    assert dict(sum_by_key(df, ["key"], {"total": "x"}).collect()) == {1: 0, 2: 7}


def test_asof_join_matches_entire_latest_row_on_or_before_date(scattered):
    days = [date(2019, 1, day) for day in range(1, 6)]
    left_rows = [(n, 1, day) for n, day in enumerate(days)] + [
        (5, 2, days[4]),
        (6, None, days[4]),
        (7, 1, None),
    ]
    right_rows = [(1, days[1], "old"), (1, days[3], None), (None, days[0], "nobody's")]
    joined_df = asof_join(
        create_literal_df(scattered, left_rows, "n int, key int, asked date"),
        create_literal_df(scattered, right_rows, "key int, dated date, note string"),
        "key",
        "asked",
        "dated",
    )
    matches = [(row.dated, row.note) for row in sorted(joined_df.collect())]
    assert matches == [
        (None, None),
        *[(days[1], "old")] * 2,
        *[(days[3], None)] * 2,
        *[(None, None)] * 3,
    ]


def test_asof_join_distributes_hot_key_and_date_across_partitions(scattered):
    left_df = materialise(
        scattered.range(300_000).selectExpr(
            "id", "0 AS key", "DATE '2019-06-01' AS asked"
        )
    )
    joined_df = asof_join(
        left_df,
        scattered.sql("SELECT 0 AS key, DATE '2019-01-01' AS dated"),
        "key",
        "asked",
        "dated",
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id())
        .agg(count("dated"))
        .collect()
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 120_000


@pytest.fixture(scope="module")
def ties():
    """Return (node, link) edges: a shuffled 14-node chain, a 30-node hub, random edges and an isolated node."""
    rng = random.Random(2)
    chain = rng.sample(range(14), 14)
    edges = {
        (node, f"chain{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    }
    edges |= {(node, "nominee") for node in range(20, 50)}
    edges |= {(rng.randrange(40, 90), f"person{rng.randrange(40)}") for _ in range(60)}
    return sorted(edges | {(-(2**62), "loner")})


def compute_shortest_distances(origin, edges):
    nodes_by_link = defaultdict(set)
    for node, link in edges:
        nodes_by_link[link].add(node)
    distances, frontier = {origin: 0}, {origin}
    while frontier:
        hops = distances[min(frontier)] + 1
        frontier = {
            neighbour
            for nodes in nodes_by_link.values()
            if nodes & frontier
            for neighbour in nodes
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.mark.parametrize("ties_per_block", [5, 1000])
def test_connected_components_are_labelled_by_min_node_id(spark, ties, ties_per_block):
    components_df = connected_components(
        create_literal_df(spark, ties, "node bigint, link string"), ties_per_block
    )
    assert dict(components_df.collect()) == {
        node: min(compute_shortest_distances(node, ties)) for node, _ in ties
    }


@pytest.mark.parametrize("ties_per_block", [20, 1000])
def test_nearest_source_minimises_distance_then_node_id(spark, ties, ties_per_block):
    sources = [3, 9, 25, 22, 71, 999]
    actual_df = find_nearest_sources(
        create_literal_df(spark, ties, "node bigint, link string"),
        create_literal_df(spark, [(node,) for node in sources], "node bigint"),
        ties_per_block,
    )
    expected = {
        node: min(
            (
                (hops, other)
                for other, hops in compute_shortest_distances(node, ties).items()
                if other in sources
            ),
            default=(None, None),
        )
        for node, _ in ties
    }
    assert {row.node: (row.hops, row.source) for row in actual_df.collect()} == expected


def test_long_multi_block_chain_needs_far_fewer_iterations_than_hops(
    spark, monkeypatch
):
    search_spy = Mock(wraps=proximity._search)
    nodes = random.Random(0).sample(range(10**12), 3000)
    monkeypatch.setattr(proximity, "_search", search_spy)
    chain = [
        (node, index + offset) for index, node in enumerate(nodes) for offset in (0, 1)
    ]
    edges_df = create_literal_df(spark, chain, "node bigint, link int")
    source_df = create_literal_df(spark, [nodes[:1]], "node bigint")
    actual = find_nearest_sources(edges_df, source_df, ties_per_block=2000).collect()
    assert sorted(actual) == sorted(
        (node, hops, nodes[0]) for hops, node in enumerate(nodes)
    )
    assert 2 < search_spy.call_count < 30


@pytest.mark.parametrize("broadcast_limit", ["10m", "2k"])
def test_exploded_facts_are_never_broadcast(spark, capsys, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    facts_df = session.range(2).selectExpr("explode(sequence(id, id + 4999)) AS key")
    joined_df = salted_join(
        facts_df, session.range(3000).toDF("key"), ["key"], exploded=True
    )
    assert len(joined_df.collect()) == 5999
    joined_df.explain()
    assert "BuildLeft" not in capsys.readouterr().out


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.7, 0.95, 1])
def test_lsh_params_satisfy_max_false_negative_rate(threshold):
    n_bands, rows_per_band = choose_lsh_params(threshold)
    assert (1 - threshold**rows_per_band) ** n_bands <= MAX_FALSE_NEGATIVE_RATE


def test_find_similar_texts_has_exact_scores_and_high_recall(scattered):
    rng = random.Random(3)
    stems = [
        "".join(rng.choices("ABCDEFGHÉ", k=rng.randrange(12, 40))) for _ in range(40)
    ]
    left, right = (
        [stem[: rng.randrange(8, 40)] for stem in stems * 3] + ["AB", "ABC", None]
        for _ in range(2)
    )

    def jaccard_similarity(*texts):
        left_trigrams, right_trigrams = (
            {text[n : n + 3] for n in range(len(text or "") - 2)} for text in texts
        )
        return len(left_trigrams & right_trigrams) / max(
            len(left_trigrams | right_trigrams), 1
        )

    expected = {
        (a, b): jaccard_similarity(a, b)
        for a in left
        for b in right
        if jaccard_similarity(a, b) >= 0.7
    }
    input_dfs = [
        create_literal_df(scattered, zip(texts), f"{name} string")
        for name, texts in (("a", left), ("b", right))
    ]
    actual = {
        (a, b): score
        for a, b, score in find_similar_texts(
            input_dfs[0], "a", input_dfs[1], "b", 0.7
        ).collect()
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected) > 100


def test_candidate_pairs_scale_linearly_when_all_names_share_words(spark):
    rng, pair_counts = random.Random(5), []
    for n_names in (300, 2400):
        names = [
            "".join(rng.choices("BCDFHJKMPQSUVWXYZ", k=9)) + "INTERNATIONALTRADING"
            for _ in range(n_names)
        ]
        input_dfs = (
            create_literal_df(
                spark, [(name + suffix,) for name in names], "text string"
            )
            for suffix in ("", "CO")
        )
        pairs = find_candidate_pairs(*input_dfs, 0.7).collect()
        assert (
            len({left for left, right in pairs if right == left + "CO"})
            >= 0.99 * n_names
        )
        pair_counts.append(len(pairs))
    assert pair_counts[1] < 1.5 * 8 * pair_counts[0]


def test_candidate_pairs_scale_linearly_when_all_trigrams_are_frequent(spark):
    # Generate synthetic company names from a small shared set of syllables.
    rng, pair_counts = random.Random(6), []
    syllables = ["".join(rng.choices("ABCDEFHJKLMOPQSUVWXYZ", k=3)) for _ in range(20)]
    for n_names in (500, 4000):
        names = {
            "".join(rng.choices(syllables, k=6)) + "ENGINEERING" for _ in range(n_names)
        }
        input_dfs = (
            create_literal_df(
                spark, [(name + suffix,) for name in names], "text string"
            )
            for suffix in ("", "CO")
        )
        pairs = find_candidate_pairs(*input_dfs, 0.7).distinct().collect()
        assert {left for left, right in pairs if right == left + "CO"} == names
        assert len(pairs) < 3 * len(names)
        pair_counts.append(len(pairs))
    assert pair_counts[1] < 2 * 8 * pair_counts[0]


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_blocking_on_two_or_three_frequent_trigrams_finds_all_pairs(
    scattered, monkeypatch, threshold
):
    monkeypatch.setattr("creditloom.operators.similarity._COMMON_ABOVE", 2)
    monkeypatch.setattr(
        "creditloom.operators.similarity._band_keys",
        lambda *_: lambda _: expr("array(0L)"),
    )
    rng = random.Random(7)
    left, right = (
        {"".join(rng.choices("AB贸", k=rng.randrange(3, 22))) for _ in range(300)}
        for _ in range(2)
    )
    trigrams = {
        text: {text[n : n + 3] for n in range(len(text) - 2)} for text in left | right
    }
    similarities = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a in left
        for b in right
    }
    input_dfs = [
        create_literal_df(scattered, zip(texts), f"{name} string")
        for name, texts in (("a", left), ("b", right))
    ]
    actual = find_similar_texts(
        input_dfs[0], "a", input_dfs[1], "b", threshold
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, score) for pair, score in similarities.items() if score >= threshold
    )
    assert threshold in similarities.values()


@pytest.mark.parametrize("slices", [3, 40])
def test_isotonic_bands_are_independent_of_partition_count(scattered, slices):
    session = scattered.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", slices)
    rng = np.random.default_rng(4)
    risks = np.r_[rng.integers(300, size=900), np.inf, -np.inf]
    labels = (rng.random(len(risks)) < np.clip(risks / 400, 0.05, 0.9)).astype(int)
    points = [
        ("a", risk, (risks == risk).sum(), labels[risks == risk].sum())
        for risk in np.unique(risks)
    ]
    bands_df = fit_isotonic_bands(
        create_literal_df(session, points, "k string, x double, n bigint, y bigint"),
        "k",
        "x",
        "n",
        "y",
    )
    assert [tuple(row)[2:] for row in sorted(bands_df.collect())] == list(
        plain_statistics.compute_monotonic_bands(risks, labels)
    )


def test_logistic_fits_converge_with_poor_initial_values_and_separable_data(scattered):
    rng = np.random.default_rng(5)
    noise = rng.normal(size=200)
    labels = (rng.normal(size=200) < noise).astype(int)
    columns = {"noise": noise, "giveaway": labels * 1.0}
    design_df = create_literal_df(
        scattered,
        zip(labels, *columns.values()),
        "y int, noise double, giveaway double",
    )
    feature_sets = [["noise"], ["noise", "giveaway"], []]
    fits = fit_models(
        design_df, "y", feature_sets, [np.array([2.0, -3.0]), np.zeros(3), np.zeros(1)]
    )
    for names, (coefficients, _) in zip(feature_sets, fits):
        predictors = (
            np.array([columns[name] for name in names]).reshape(len(names), 200).T
        )
        gradient = plain_statistics.compute_ridge_gradient(
            predictors, labels, coefficients[0], coefficients[1:]
        )
        assert np.abs(gradient).max() < 1e-7

    points_df = design_df.selectExpr(
        "'noise' AS key", "noise AS x", "1 AS trials", "y AS events"
    )
    univariate_fit = fit_univariate_models(points_df, {"noise": np.zeros(2)})["noise"]
    assert univariate_fit.coefficients == pytest.approx(
        fits[0].coefficients
    ) and univariate_fit.loss == pytest.approx(fits[0].loss)


def test_stage_to_disk_writes_to_checkpoint_dir(spark):
    staged_df = stage_to_disk(spark.range(3))
    assert len(to_records(staged_df)) == 3
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master, named, chosen",
    [
        ("yarn", "hdfs:///scratch", "hdfs:///scratch"),
        ("local[2]", None, "/creditloom-"),
    ],
)
def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    master, named, chosen
):
    spark_context = Mock(
        master=master, **{"getCheckpointDir.side_effect": [None, "set"]}
    )
    get_checkpoint_dir(
        Mock(sparkContext=spark_context, conf={"spark.checkpoint.dir": named})
    )
    assert chosen in spark_context.setCheckpointDir.call_args.args[0]


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(Mock(sparkContext=spark_context, conf={}))
