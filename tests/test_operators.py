"""Tests comparing skew-resistant operators with plain Python, in a session that splits groups across tasks."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests.comparing import collect_sorted_rows
from tests.shuffles import count_shuffled_rows
from ticketlake.operators.components import with_component
from ticketlake.operators.overlap import count_shared_members
from ticketlake.operators.pagerank import pagerank
from ticketlake.operators.quantiles import exact_percentiles
from ticketlake.operators.ranking import rank_unseen_items
from ticketlake.operators.running import (
    group_sum,
    max_before,
    sum_before,
    with_running_aggregates,
)
from ticketlake.operators.typos import find_typo_links


def make_skewed_rows(count=600):
    """Generate (key, position, value) rows where about half share a hot key. Some keys and values are null."""
    rng = Random(1)
    keys = ["hot"] * 20 + [None] * 6 + [f"cold-{i}" for i in range(14)]
    return [
        (rng.choice(keys), position, rng.choice([None, *range(-5, 40)]))
        for position in range(count)
    ]


def reference_components(nodes, edges):
    """Return each node's connected component by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def within_one_edit(a, b):
    """Return whether the Levenshtein distance between two strings is at most 1."""
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_partitions(split_spark, keys):
    rows = make_skewed_rows()
    result = with_running_aggregates(
        split_spark.createDataFrame(rows, "key string, position int, value int"),
        keys,
        [desc("position")],
        earlier_sum=sum_before("value"),
        earlier_max=max_before("value"),
        total=group_sum("value"),
    )
    expected = []
    for key, position, _ in rows:
        group = [
            (other_position, value)
            for other_key, other_position, value in rows
            if value is not None and (not keys or other_key == key)
        ]
        preceding = [
            value for other_position, value in group if other_position > position
        ]
        expected.append(
            (
                position,
                sum(preceding),
                max(preceding, default=None),
                sum(value for _, value in group),
            )
        )
    assert (
        collect_sorted_rows(result, "position", "earlier_sum", "earlier_max", "total")
        == expected
    )


def test_running_aggregates_distribute_hot_key_across_tasks(split_spark):
    df = split_spark.range(7000).withColumn("key", lit("only"))
    result = with_running_aggregates(df, ["key"], ["id"], earlier=sum_before("id"))
    partition_stats = (
        result.groupBy(spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("earlier"))
        .collect()
    )
    assert (
        len(partition_stats) == 7
        and max(stats.rows for stats in partition_stats) < 1500
    )


def make_close_large_values():
    """Generate tightly clustered values that take multiple passes to distinguish, plus bigint boundary values."""
    rng = Random(5)
    extremes = [
        ("extremes", value)
        for value in (-(2**63), 1 - 2**63, 2 - 2**63, 0, 2**63 - 2, 2**63 - 1)
    ]
    base_values = {"seconds": 10**7, "hours": 10**10, None: 2**62, "negative": -(2**62)}
    return extremes + [
        (key, base + rng.randrange(1 + (abs(base) >> rng.choice([14, 14, 31, 48, 60]))))
        for key, base in base_values.items()
        for _ in range(500)
    ]


@pytest.mark.parametrize(
    ("kind", "rows"),
    [
        (
            "int",
            [(key, value) for key, _, value in make_skewed_rows() if value is not None]
            + [("single", 3)],
        ),
        ("bigint", make_close_large_values()),
    ],
)
def test_exact_percentiles_match_nearest_rank(split_spark, kind, rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    df = split_spark.createDataFrame(rows, f"key string, value {kind}")
    result = exact_percentiles(df, ["key"], "value", **percentiles)
    assert dict(result.dtypes)["p50"] == kind
    assert {row[0]: row[1:] for row in collect_sorted_rows(result)} == {
        key: (
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    }


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = Random(2)
    shuffled = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(shuffled),
        *itertools.pairwise(range(100, 140)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    edges += [(250, leaf) for leaf in range(200, 250)]
    nodes = range(310)
    result = with_component(
        spark.range(len(nodes)).toDF("node"),
        spark.createDataFrame(edges, "source bigint, target bigint"),
    )
    assert dict(collect_sorted_rows(result)) == reference_components(nodes, edges)


def test_typo_links_match_brute_force_edit_distance_components(split_spark):
    rng = Random(3)
    texts = ["".join(rng.choices("abé𝒳\n", k=rng.randint(1, 7))) for _ in range(400)]
    long_text = "".join(rng.choices("ab", k=20_000))
    texts += [
        long_text,
        long_text[:9000] + long_text[9001:],
        long_text + "c",
        "cc" + long_text[2:],
        "ba" * 50,
        "ab" * 50,
    ]
    edges = collect_sorted_rows(
        find_typo_links(
            split_spark.createDataFrame(
                list(enumerate(texts)), "node bigint, text string"
            )
        )
    )
    nodes = range(len(texts))
    matching_pairs = [
        (a, b)
        for a, b in itertools.combinations(nodes, 2)
        if abs(len(texts[a]) - len(texts[b])) <= 1
        and within_one_edit(texts[a], texts[b])
    ]
    assert {tuple(sorted(edge)) for edge in edges} <= set(matching_pairs)
    assert reference_components(nodes, edges) == reference_components(
        nodes, matching_pairs
    )


@pytest.mark.parametrize(
    ("items_per_tile", "rows_per_block"), [(1024, 1_000_000), (7, 4000)]
)
def test_count_shared_members_matches_brute_force(
    split_spark, items_per_tile, rows_per_block
):
    rng = Random(4)
    items = [f"item {i}" for i in range(30)]
    baskets = [items, *(rng.sample(items, rng.randint(1, 4)) for _ in range(5000))]
    rows = [
        (str(member), item) for member, basket in enumerate(baskets) for item in basket
    ]
    expected = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    memberships = split_spark.createDataFrame(rows, "member string, item string")
    result = count_shared_members(
        memberships, len(items), len(rows), items_per_tile, rows_per_block
    )
    assert collect_sorted_rows(result) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_count_shared_members_shuffles_rows_once_regardless_of_catalogue_size(spark):
    memberships = spark.range(20_000).selectExpr(
        "id div 2 AS member", "if(id < 200, id, id % 2) AS item"
    )
    result = count_shared_members(memberships, 200, 20_000, items_per_tile=10)
    assert count_shuffled_rows(result) < 21_000
    assert collect_sorted_rows(result) == [
        (0, 1, 9901),
        *((item, item + 1, 1) for item in range(2, 200, 2)),
    ]


@pytest.mark.parametrize(
    ("members", "boost_count", "rows_per_shard", "boosts_per_tile"),
    [
        (1500, 900, 250_000, 2_000_000),
        (200, 40, 400, 30),
        (200, 0, 400, 2_000_000),
        (0, 5, 10, 2_000_000),
    ],
)
def test_rank_unseen_items_matches_brute_force(
    split_spark, members, boost_count, rows_per_shard, boosts_per_tile
):
    rng = Random(5)
    base_scores = sorted((rng.randint(-8, 8) / 4 for _ in range(40)), reverse=True)
    pairs = rng.sample(list(itertools.permutations(range(40), 2)), boost_count)
    boosts = {pair: rng.randint(1, 16) / 4 for pair in pairs}
    baskets = [
        range(40),
        range(38),
        *(rng.sample(range(40), rng.randint(1, 8)) for _ in range(members)),
    ]
    expected = []
    for member, basket in enumerate(baskets):
        scores = [
            base_score + sum(boosts.get((seen_item, item), 0) for seen_item in basket)
            for item, base_score in enumerate(base_scores)
        ]
        ranking = sorted(
            (-score, item) for item, score in enumerate(scores) if item not in basket
        )
        expected += [
            (str(member), rank, item, -score)
            for rank, (score, item) in enumerate(ranking[:3], 1)
        ]
    rows = [
        (str(member), item) for member, basket in enumerate(baskets) for item in basket
    ]
    input_dfs = (
        split_spark.createDataFrame(rows, "member string, item bigint"),
        split_spark.createDataFrame(
            list(enumerate(base_scores)), "item bigint, appeal double"
        ),
        split_spark.createDataFrame(
            [(*pair, boosts[pair]) for pair in pairs],
            "source long, item long, boost double",
        ),
    )
    assert collect_sorted_rows(
        rank_unseen_items(*input_dfs, 3, rows_per_shard, boosts_per_tile)
    ) == sorted(expected)


def test_rank_unseen_items_finds_boosted_low_score_item_after_empty_tiles(split_spark):
    memberships = split_spark.createDataFrame(
        [("a", 0), ("b", 1)], "member string, item bigint"
    )
    items = split_spark.range(100).selectExpr("id AS item", "double(-id) AS appeal")
    boosts = split_spark.createDataFrame(
        [(1, 96, 97.0)], "source bigint, item bigint, boost double"
    )
    top_items = rank_unseen_items(memberships, items, boosts, 1, boosts_per_tile=1)
    assert collect_sorted_rows(top_items) == [("a", 1, 1, -1.0), ("b", 1, 96, 1.0)]


def test_pagerank_redistributes_dangling_node_scores_uniformly(split_spark):
    nodes = "abcde"
    weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "c"): 2,
        ("c", "a"): 1,
        ("c", "d"): 5,
    }
    out_weights = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 5)
    for _ in range(4):
        transition_probs = {
            (a, b): weights.get((a, b), 0) / out_weights[a] if out_weights[a] else 1 / 5
            for a in nodes
            for b in nodes
        }
        scores = {
            b: 0.15 / 5 + 0.85 * sum(scores[a] * transition_probs[a, b] for a in nodes)
            for b in nodes
        }
    edges = [(*pair, weight) for pair, weight in weights.items()] + [
        (node, node, 0) for node in nodes
    ]
    result = pagerank(
        split_spark.createDataFrame(
            edges, "source string, target string, weight bigint"
        ),
        iterations=4,
    )
    assert dict(collect_sorted_rows(result)) == pytest.approx(scores, rel=1e-12)
