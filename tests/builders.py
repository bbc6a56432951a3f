"""Builders for test rows and tables. All names and messages are synthetic."""

from __future__ import annotations

import itertools
import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators.layers import clean_sales
from ticketlake.plans.feeds import BOOKINGS, FEEDS, Feed
from ticketlake.plans.layers import (
    BRONZE,
    COMMIT_COLUMNS,
    LANDING,
    RECORD_COLUMNS,
    layer_columns,
)

Values = dict[str, Any]

TABLE_COLUMNS = {
    "broker_records": RECORD_COLUMNS,
    "consumer_commits": COMMIT_COLUMNS,
    **{f"landed_{feed.name}": layer_columns(LANDING, feed) for feed in FEEDS},
    **{f"bronze_{feed.name}": layer_columns(BRONZE, feed) for feed in FEEDS},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_offsets = itertools.count()
_file_numbers = itertools.count()


def utc(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


NOON = utc("2026-03-02T12:00:00")


def make_sale(feed: Feed = BOOKINGS, **changes: Any) -> Values:
    """Build a valid bronze row with a unique id and offset, overriding fields with `changes`."""
    offset = next(_offsets)
    return {
        "msg_key": None,
        "topic": feed.topic,
        "msg_partition": 0,
        "msg_offset": offset,
        feed.id_column: f"id-{offset}",
        **dict(zip(feed.name_columns, ("Ada", "Nebula", "Port Ash"))),
        feed.quantity: 2,
        "price": 100,
        **dict.fromkeys((feed.event_time, "kafka_timestamp", "ingested_at"), NOON),
        **changes,
    }


def make_payload(row: Values, feed: Feed = BOOKINGS) -> Values:
    """Build the JSON payload fields that a producer would send for a bronze row."""
    fields = {feed.json_name(column): row[column] for column in feed.payload_types}
    return {
        **fields,
        "timestamp": fields["timestamp"]
        and fields["timestamp"].replace(tzinfo=None).isoformat(),
    }


def message(feed: Feed = BOOKINGS, **changes: Any) -> Values:
    """Build a landed message or broker record with a valid sale as its payload."""
    row = make_sale(feed, **changes)
    return {"msg_value": json.dumps(make_payload(row, feed)), **row}


def make_arrow_table(columns: Mapping[str, str], rows: Sequence[Values]) -> pa.Table:
    """Build an Arrow table from rows using the given column names and types."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[Values]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(TABLE_COLUMNS[table_name], rows))


def make_sales_df(
    spark: SparkSession, rows: Sequence[Values], feed: Feed = BOOKINGS
) -> DataFrame:
    """Create a DataFrame of valid, cleaned sales from bronze rows."""
    return clean_sales(make_df(spark, f"bronze_{feed.name}", rows), feed)


def append_table_file(
    table_dir: Path | str, table_name: str, rows: Sequence[Values]
) -> str:
    """Write rows to a new Parquet file in `table_dir` using the input table's schema, and return the directory."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    file_name = f"part-{next(_file_numbers):05d}.parquet"
    pq.write_table(
        make_arrow_table(TABLE_COLUMNS[table_name], rows), f"{table_dir}/_{file_name}"
    )
    Path(table_dir, f"_{file_name}").rename(Path(table_dir, file_name))
    return str(table_dir)


def write_tables(data_dir: Path, files: int = 1, **tables: Sequence[Values]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_COLUMNS:
        for part in range(files):
            append_table_file(
                data_dir / f"{table_name}.parquet",
                table_name,
                tables.get(table_name, [])[part::files],
            )
    return str(data_dir)
