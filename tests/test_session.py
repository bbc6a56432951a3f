"""Tests for the Spark session configuration applied by the jobs."""

from __future__ import annotations

import pytest

from ticketlake import session
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.plans.layers import BRONZE
from ticketlake.session import tune_shuffle_partitions, tune_session
from ticketlake.tables import Tables

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_tuning_preserves_user_settings(spark):
    user_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        INITIAL_PARTITIONS: "5",
    }
    configured_session = spark.newSession()
    for name, value in user_settings.items():
        configured_session.conf.set(name, value)
    tune_shuffle_partitions(tune_session(configured_session), lambda: 1 << 40)
    assert {
        name: configured_session.conf.get(name) for name in user_settings
    } == user_settings


@pytest.mark.parametrize(
    ("stored_bytes", "partitions"),
    [(1 << 20, None), (1 << 35, "1024"), (100 << 40, "65536")],
)
def test_initial_shuffle_partitions_scale_with_input_size(
    spark, stored_bytes, partitions
):
    new_session = spark.newSession()
    tune_shuffle_partitions(new_session, lambda: stored_bytes)
    assert new_session.conf.get(INITIAL_PARTITIONS, None) == partitions


def test_shuffle_partitions_are_sized_for_largest_input_seen(spark):
    new_session = spark.newSession()
    for stored_bytes in (1 << 35, 1 << 36, 1 << 34):
        tune_shuffle_partitions(new_session, stored_bytes.__int__)
    assert new_session.conf.get(INITIAL_PARTITIONS) == "2048"


def test_shuffle_tuning_measures_only_accessed_tables(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", 1000)
    tables = Tables(spark.newSession(), awkward_dir)
    assert tables.spark.conf.get(INITIAL_PARTITIONS, None) is None
    bronze = tables.source(BRONZE, BOOKINGS)
    assert int(tables.spark.conf.get(INITIAL_PARTITIONS)) == bronze.size() // 1000
