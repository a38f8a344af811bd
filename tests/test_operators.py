"""Test that operators which split large groups match a plain Python loop over each group."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from gridlens.operators.components import connected_components
from gridlens.operators.quantiles import exact_quantiles, interpolated
from gridlens.operators.sequences import with_neighbours, with_offsets
from gridlens.operators.spells import sessionize
from gridlens.sources.scratch import Scratch
from tests.compare import assert_same_rows, collect_sorted


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return {key: sorted(members) for key, members in groups.items()}


@pytest.mark.parametrize("block_size", [1, 10, 10_000])
def test_neighbours_and_positions_are_independent_of_block_size(spark, block_size):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (rng.choice(keys), n, rng.choice([None, n]))
        for n in rng.sample(range(900), 400)
    ]
    result = with_neighbours(
        spark.createDataFrame(rows, "key STRING, n INT, value INT"),
        keys=["key"],
        order=["n"],
        block=f"n DIV {block_size}",
        carry=["n", "value"],
    )
    expected = []
    for key, members in group_by_key(rows).items():
        padded = [(None, None), *members, (None, None)]
        expected += [
            (key, padded[i][0], i, *padded[i - 1], *padded[i + 1])
            for i in range(1, len(members) + 1)
        ]
    assert_same_rows(
        result.select("key", "n", "position", "previous.*", "next.*").collect(),
        expected,
    )


def test_offsets_are_exclusive_prefix_sums_across_partitions(spark, uncoalesced):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), n, rng.randrange(5)) for n in rng.sample(range(5000), 1000)
    ]
    with Scratch(spark) as scratch:
        source_df = spark.createDataFrame(rows, "key STRING, n INT, size INT")
        result = collect_sorted(
            with_offsets(source_df, scratch, order=["key", "n"], size="size")
        )
    offsets = accumulate((size for _, _, size in sorted(rows)), initial=0)
    assert result == [(*row, offset) for row, offset in zip(sorted(rows), offsets)]


@pytest.mark.parametrize("max_gap", [timedelta(hours=3), timedelta(days=2)])
def test_sessions_span_midnight(spark, max_gap):
    rng = random.Random(4)
    timestamps = [datetime(2026, 9, 1) + timedelta(hours=n) for n in range(1500)]
    rows = [
        (key, timestamp, rng.random() < member_rate, 1)
        for key, count, member_rate in [
            ("dense", 1400, 0.98),
            ("mixed", 700, 0.6),
            ("sparse", 60, 0.8),
        ]
        for timestamp in rng.sample(timestamps, count)
    ]
    expected = []
    for key, points in group_by_key(rows).items():
        session = None
        for timestamp, is_member, _ in points:
            if is_member and session and timestamp - session[2] <= max_gap:
                session[2:] = [timestamp, session[3] + 1]
            elif is_member:
                expected.append(session := [key, timestamp, timestamp, 1])
            else:
                session = None
    source_df = spark.createDataFrame(
        rows, "key STRING, stamp TIMESTAMP_NTZ, low BOOLEAN, n INT"
    )
    sessions = sessionize(
        source_df,
        keys=["key"],
        stamp="stamp",
        max_gap=max_gap,
        member="low",
        totals={"n": "sum(n)"},
    )
    assert_same_rows(collect_sorted(sessions), expected)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {
        "one": [3.5],
        "ties": [rng.choice([-0.0, 0.0, 1.0]) for _ in range(101)],
        "narrow": [50 + rng.random() / 100 for _ in range(500)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(1000)],
    }
    quantiles = {
        "low": Fraction(0),
        "tenth": Fraction(1, 10),
        "half": Fraction(1, 2),
        "high": Fraction(1),
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key STRING, v DOUBLE",
    )
    result = exact_quantiles(df, keys=["key"], value="v", quantiles=quantiles)
    assert_same_rows(
        result.selectExpr("key", "points", *map(interpolated, quantiles)).collect(),
        [
            (key, len(values), *np.quantile(values, [0, 0.1, 0.5, 1]))
            for key, values in groups.items()
        ],
    )


def test_connected_components_handle_long_chains_and_hubs_per_graph(spark):
    chain = [(1, n, n + 1) for n in range(200)]
    hub = [(1, 1000, n) for n in range(1001, 1300)]
    other_graph = [(2, 0, 1000), (2, 1000, 0), (2, 7, 7)]
    edges = spark.createDataFrame(
        chain + hub + other_graph, "graph INT, node BIGINT, neighbour BIGINT"
    )
    with Scratch(spark) as scratch:
        labelled = connected_components(edges, scratch, keys=["graph"]).collect()
    components = group_by_key(
        ((row.graph, row.component), row.node) for row in labelled
    )
    assert sorted(
        (graph, [node for (node,) in nodes]) for (graph, _), nodes in components.items()
    ) == [
        (1, list(range(201))),
        (1, list(range(1000, 1300))),
        (2, [0, 1000]),
        (2, [7]),
    ]
