"""Sources and sinks: the message broker, Parquet tables, the lake layout and scratch storage."""
