"""Tests for the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, repeat, spark_partition_id

from ticketlake.operators.gold import compute_totals
from ticketlake.operators.joins import BROADCAST_LIMIT_SETTING, prepare_lookup
from ticketlake.operators.layers import to_bronze, to_silver
from ticketlake.plans.feeds import BOOKINGS, EVENTS
from ticketlake.plans.gold import GOLD_TABLES
from ticketlake.quality.sampling import stratified_booking_sample
from ticketlake.reports.gold import top_artists_by_revenue
from ticketlake.reports.revenue import top_movies_per_city
from ticketlake.session import tune_session
from ticketlake.streaming.sessions import stream_user_sessions
from ticketlake.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, data_dir)


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_silver_pushes_down_filters_and_avoids_shuffle(tables, plan_of):
    plan = plan_of(to_silver(tables.bronze(BOOKINGS), BOOKINGS))
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "IsNotNull(booking_id)",
            "GreaterThan(seats,0)",
            "GreaterThan(price,0)",
        )
    )
    assert "msg_key" not in re.search(r"ReadSchema: (.*)", plan)[1]
    assert count_plan_nodes(plan, "Exchange") == 0


def test_validation_does_not_reparse_json(tables, plan_of):
    bronze = to_bronze(tables.landed(EVENTS), EVENTS)
    assert (
        plan_of(to_silver(bronze, EVENTS)).count("from_json")
        == plan_of(bronze).count("from_json")
        > 0
    )


def test_gold_tables_share_one_scan_and_one_shuffle(tables, plan_of):
    plan = plan_of(compute_totals(tables.sales(EVENTS), GOLD_TABLES[EVENTS]))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        1,
    )
    assert "partial_try_sum" in plan


def test_sessions_are_materialized_not_aggregated_on_read(spark, awkward_dir, plan_of):
    assert "Aggregate" not in plan_of(stream_user_sessions(spark, awkward_dir))


def test_top_n_avoids_global_sort(spark, data_dir, plan_of):
    plan = plan_of(top_artists_by_revenue(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("job", [top_movies_per_city, stratified_booking_sample])
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, data_dir)))


@pytest.mark.parametrize(
    ("limit", "join"), [(2_000_000, "BroadcastHashJoin"), (1_000_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(split_spark, plan_of, limit, join):
    session = split_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_LIMIT_SETTING, limit)
    one_mb_lookup = session.range(1000).withColumn("text", repeat(lit("x"), 1000))
    assert join in plan_of(session.range(10).join(prepare_lookup(one_mb_lookup), "id"))


def test_hot_key_is_split_when_lookup_is_too_large_to_broadcast(spark):
    session = tune_session(spark.newSession())
    settings = {
        BROADCAST_LIMIT_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    ids = session.range(300_000, numPartitions=20)
    skewed_df = ids.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS x"
    )
    joined_df = skewed_df.join(prepare_lookup(skewed_df.groupBy("key").count()), "key")
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("x"))
        .collect()
    )
    assert sum(stats.rows for stats in partition_stats) == 300_000
    assert max(stats.rows for stats in partition_stats) < 30_000
