"""Tests for the message log and broker snapshot export. All messages, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import logging
from datetime import timedelta

import pytest

from tests.builders import NOON, append_table_file, message
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.crashes import remove_last_commit
from ticketlake.maintenance.broker_export import BrokerSnapshot
from ticketlake.sources.broker import FolderBroker
from ticketlake.sources.pace import DRAIN
from ticketlake.streaming.message_log import MessageLog, consumer_message_log
from ticketlake.tables import Tables


def test_consumer_logs_messages_warns_on_unknown_topics_and_resumes(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "ticketlake")
    broker = FolderBroker(spark, f"{tmp_path}/records")
    consumer = MessageLog(spark, f"{tmp_path}/log")
    first_batch = [
        message(msg_value=b'{"a": 1,\n "a": "\\u00e9"}'),
        message(msg_value=b"null"),
        message(msg_value=b"{\xff"),
    ]
    for records in (
        first_batch,
        [message(topic="parking", msg_value=b"[ 1 ]"), message(msg_value=None)],
    ):
        append_table_file(broker.path, "broker_records", records)
        consumer.start(broker.subscribe(None), DRAIN).awaitTermination()
        remove_last_commit(consumer.target)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            consumer.entries.read(), "msg_offset", "log_level", "message", "raw_text"
        )
    ] == [
        ("INFO", '{"a":"é"}', None),
        ("INFO", "null", None),
        ("ERROR", None, "{�"),
        ("WARNING", "[1]", None),
        ("ERROR", None, None),
    ]
    assert 'MOVIE BOOKING  {"a":"é"}' in caplog.text
    assert "1 records of the unknown topic 'parking'" in caplog.text


def test_logged_messages_match_original_payloads(spark, data_dir):
    entries_df = consumer_message_log(spark, data_dir).filter("message IS NOT NULL")
    joined_df = entries_df.join(
        Tables(spark, data_dir).records(), ["topic", "msg_partition", "msg_offset"]
    )
    for logged_message, payload in collect_sorted_rows(
        joined_df, "message", "msg_value"
    ):
        assert (
            json.loads(logged_message) == json.loads(payload)
            and "\n" not in logged_message
        )


def test_export_stops_at_end_offset_and_resumes_incrementally_after_failure(
    spark, tmp_path, monkeypatch
):
    def fail_append(*_):
        raise OSError("disk gone")

    broker = FolderBroker(spark, f"{tmp_path}/records")
    snapshot = BrokerSnapshot(spark, f"{tmp_path}/copy")
    before_cutoff = NOON - timedelta(seconds=1)
    records = [
        message(msg_offset=offset, kafka_timestamp=ts)
        for offset, ts in ((1, before_cutoff), (4, NOON), (5, before_cutoff))
    ]
    append_table_file(broker.path, "broker_records", records)
    snapshot.export(broker, until=NOON)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(snapshot.records, "append", fail_append)
        snapshot.export(broker)
    assert collect_sorted_rows(snapshot.records.read(), "msg_offset") == [(1,)]

    append_table_file(
        broker.path, "broker_records", [message(msg_partition=7, msg_offset=0)]
    )
    for _ in range(2):
        snapshot.export(broker)
    exports = collect_sorted_rows(
        snapshot.summary(),
        "export_number",
        "msg_partition",
        "first_offset",
        "end_offset",
    )
    assert exports == [(1, 0, 1, 2), (2, 0, 4, 6), (3, 7, 0, 1)]
    assert_same_rows(Tables(spark, f"{tmp_path}/copy").records(), broker.read())
