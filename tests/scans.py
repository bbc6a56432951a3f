"""Test helper for counting the rows a Spark action reads from storage."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action with a dedicated event log and return the total number of rows its tasks read from files."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )
