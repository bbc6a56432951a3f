"""Tests for KafkaBroker, using a fake data source that has the Kafka connector's schema and records its usage."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import make_df, make_sale
from tests.comparing import collect_sorted_rows
from ticketlake.maintenance.broker_export import BrokerSnapshot
from ticketlake.maintenance.publishing import publish_rows
from ticketlake.monitoring.partitions import compute_topic_stats
from ticketlake.plans.feeds import MATCHES
from ticketlake.sources.broker import KafkaBroker
from ticketlake.sources.lake import StreamTarget
from ticketlake.sources.pace import Pace
from ticketlake.streaming.layers import start_landing
from ticketlake.streaming.runner import StreamGroup


@pytest.fixture
def broker(spark, tmp_path):
    """Return a broker that serves one synthetic record and captures its options and published messages in `tmp_path`."""
    capture_dir = str(tmp_path)

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"next": 1}), {"next": 1}

        def readBetweenOffsets(self, start, end):
            return iter(
                [
                    (
                        b"key",
                        b"value",
                        "ipl2026",
                        2,
                        2**40,
                        datetime.fromtimestamp(0),
                        0,
                    )
                ][start["next"] :]
            )

    class FakeBatchReader(DataSourceReader):
        def read(self, partition):
            return FakeStreamReader().readBetweenOffsets({"next": 0}, None)

    class FakeWriter(DataSourceWriter):
        def write(self, rows):
            for row in rows:
                Path(capture_dir, "sent").write_text(
                    json.dumps([row.topic, row.key.decode(), json.loads(row.value)])
                )
            return WriterCommitMessage()

    class FakeKafkaSource(DataSource):
        def schema(self):
            Path(capture_dir, "options").write_text(json.dumps(dict(self.options)))
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def simpleStreamReader(self, schema):
            return FakeStreamReader()

        def reader(self, schema):
            return FakeBatchReader()

        def writer(self, schema, overwrite):
            return FakeWriter()

    spark.dataSource.register(FakeKafkaSource)
    return KafkaBroker(
        spark,
        "broker.invalid:9092",
        {"kafka.client.id": "trial"},
        connector=FakeKafkaSource.name(),
    )


def test_landing_subscribes_to_one_topic_from_earliest_offset(spark, broker, tmp_path):
    target = StreamTarget.under(f"{tmp_path}/landing")
    with StreamGroup(
        [start_landing(broker, MATCHES, target, Pace(seconds=0, max_records=500))]
    ) as streams:
        streams.catch_up()
    landed_df = spark.read.parquet(target.table).drop("kafka_timestamp")
    assert collect_sorted_rows(landed_df) == [("key", "value", "ipl2026", 2, 2**40)]
    expected_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "trial",
        "subscribe": "ipl2026",
        "startingoffsets": "earliest",
        "failondataloss": "false",
        "maxoffsetspertrigger": "500",
    }
    assert (
        expected_options.items()
        <= json.loads((tmp_path / "options").read_text()).items()
    )


@pytest.mark.parametrize(
    ("topics", "option"),
    [(None, ("subscribepattern", ".*")), (["a", "b"], ("subscribe", "a,b"))],
)
def test_multiple_topics_share_one_subscription(broker, tmp_path, topics, option):
    broker.subscribe(topics)
    assert option in json.loads((tmp_path / "options").read_text()).items()


def test_topic_stats_and_snapshot_export_cover_all_topics(spark, broker, tmp_path):
    assert collect_sorted_rows(compute_topic_stats(broker.read()), "topic", "feed") == [
        ("ipl2026", "matches")
    ]
    expected_options = {
        "subscribepattern": ".*",
        "startingoffsets": "earliest",
        "endingoffsets": "latest",
    }
    assert (
        expected_options.items()
        <= json.loads((tmp_path / "options").read_text()).items()
    )
    snapshot = BrokerSnapshot(spark, f"{tmp_path}/copy")
    snapshot.export(broker)
    assert collect_sorted_rows(snapshot.summary()) == [
        (1, "ipl2026", 2, 2**40, 2**40 + 1, 1, 3, 5, 0)
    ]


def test_publishing_sends_topic_key_and_value(spark, broker, tmp_path):
    publish_rows(
        {
            MATCHES: make_df(
                spark, "bronze_matches", [make_sale(MATCHES, team1="A", team2="b")]
            )
        },
        broker,
    )
    topic, key, payload = json.loads((tmp_path / "sent").read_text())
    assert (topic, key, payload["tickets_sold"]) == ("ipl2026", "A_vs_b", 2)
