"""Test physical plan properties that matter at scale."""

import re

import pytest

from gridlens.catalog import ready_made_queries
from gridlens.operators import sizing

QUERIES = ready_made_queries()
LAZY_PACKAGES = ("reports", "ingest", "audit", "quality", "analysis")
QUERIES_REQUIRING_PYTHON = {"payload_field_drift", "label_variants"}


@pytest.fixture
def plan_of(spark, data_root, capsys, monkeypatch):
    """Yield a function that returns a query's formatted plan as if its tables were too large to broadcast."""

    def explain(name):
        QUERIES[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(sizing, "MIN_BYTES_PER_CORE", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def get_node_input_columns(node, plan):
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(rf"\) {node}\nInput \[\d+\]: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        n
        for n, query in QUERIES.items()
        if query.__module__.split(".")[1] in LAZY_PACKAGES
    ],
)
def test_plan_avoids_cross_joins_forced_broadcasts_and_row_wise_udfs(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    assert all(
        columns == {"_word", "_bits"}
        for columns in get_node_input_columns("BroadcastExchange", plan)
    ), "only sieves"
    assert ("ArrowEvalPython" in plan) == (name in QUERIES_REQUIRING_PYTHON)
    if QUERIES[name].__module__.split(".")[1] != "reports":
        assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    ("name", "tables"), [("emission_intensity", 2), ("load_lag", 5)]
)
def test_each_table_is_scanned_once(plan_of, name, tables):
    assert len(get_scanned_columns(plan_of(name))) == tables


def test_body_is_parsed_once_and_dataset_filter_is_pushed_down(plan_of):
    plan = plan_of("flatten_prices")
    assert plan.count("from_json(") == 1
    assert "EqualTo(dataset,prices)" in plan


def test_only_duplicate_payloads_are_shuffled_with_their_body(plan_of):
    plan = plan_of("flatten_prices")
    assert (
        sum(
            "body" in columns or "first" in columns
            for columns in get_node_input_columns("Exchange", plan)
        )
        == 1
    )
    unique_branch, duplicate_branch = (
        plan.split("\n\n")[0].split("Union")[1].split("SortAggregate", 1)
    )
    assert (
        unique_branch.index("LeftAnti") < unique_branch.index("Exchange")
        and "LeftSemi" in duplicate_branch
    )


def test_quantile_sketches_are_aggregated_per_area(plan_of):
    plan = plan_of("approx_price_quantiles")
    keys = re.findall(r"Keys \[\d+\]: (.*)\nFunctions.*percentile_approx", plan)
    assert (
        keys and all("area_id" in columns for columns in keys) and "Expand" not in plan
    )


@pytest.mark.parametrize(
    "name", ["pending_ranges", "backfill_request_plan", "missing_day_ranges"]
)
def test_request_planning_prunes_body_column(plan_of, name):
    assert not any("body" in columns for columns in get_scanned_columns(plan_of(name)))


def test_sample_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 100, Partial", plan_of("price_sample"))


def test_labels_are_normalized_after_aggregation(plan_of):
    tree = plan_of("label_variants").split("\n\n")[0]
    assert tree.count("ArrowEvalPython") == 1 and tree.index(
        "ArrowEvalPython"
    ) < tree.index("HashAggregate")
