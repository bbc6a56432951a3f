"""Detect matches that break their stadium's ticket sales record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, row_number, struct, zeroifnull

from ticketlake.operators.running import max_before, with_running_aggregates
from ticketlake.plans.feeds import MATCHES
from ticketlake.sources.staged import SnapshotTable
from ticketlake.streaming.job import AppendJob
from ticketlake.tables import Tables

_ARRIVAL_ORDER_COLUMNS = ("ingested_at", "msg_partition", "msg_offset")
_CANDIDATE_COLUMNS = ("stadium", "standing_record", "records_so_far", "tickets_sold")


class StadiumRecords(AppendJob):
    """Appends each batch's record-breaking matches. The `standing` table holds each stadium's sales record as state."""

    feeds = (MATCHES,)
    reads_in_order = ("stadium", "match_id", "tickets_sold", *_ARRIVAL_ORDER_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.standing = SnapshotTable(spark, f"{self.folder}/standing")

    def changes(self, matches_df: DataFrame) -> DataFrame:
        """Select the columns needed to detect and report a sales record."""
        return matches_df.select(*self.reads_in_order)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the matches that outsell both their stadium's current record and its earlier matches in the batch."""
        # Among matches tied on tickets sold, only the first to arrive can set a record.
        first_arrival = F.min(struct(*_ARRIVAL_ORDER_COLUMNS, "match_id")).alias(
            "first"
        )
        candidates_df = (
            self._above_standing_record(batch_df, batch_id)
            .groupBy(*_CANDIDATE_COLUMNS)
            .agg(first_arrival)
        )
        running_max_df = with_running_aggregates(
            candidates_df,
            ["stadium"],
            ["first"],
            best_before=max_before("tickets_sold"),
        )
        previous_record = greatest("best_before", "standing_record")
        # Sales records strictly increase, so the stadium's seat count bounds the size of each window partition.
        stadium_window = Window.partitionBy("stadium").orderBy("tickets_sold")
        records_df = running_max_df.filter(
            previous_record.isNull() | (col("tickets_sold") > previous_record)
        ).select(
            "stadium",
            (zeroifnull("records_so_far") + row_number().over(stadium_window)).alias(
                "record_number"
            ),
            "first.match_id",
            "tickets_sold",
            previous_record.alias("previous_record"),
            "first.ingested_at",
        )
        self.table.append(records_df, batch_id)

    def _above_standing_record(self, matches_df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return matches_df.withColumns(
                dict.fromkeys(
                    ("standing_record", "records_so_far"), lit(None).cast("int")
                )
            )
        joined_df = matches_df.join(self._standing_before(batch_id), "stadium", "left")
        return joined_df.filter(col("tickets_sold") > zeroifnull("standing_record"))

    def _standing_before(self, batch_id: int) -> DataFrame:
        """Merge the previous batch's sales records into the state table and return the updated state."""
        records_df = self.table.read_batch(batch_id - 1).select(
            "stadium",
            col("tickets_sold").alias("standing_record"),
            col("record_number").alias("records_so_far"),
        )
        if self.standing.exists():
            records_df = records_df.unionByName(self.standing.read())
        max_exprs = (
            F.max(col_name).alias(col_name)
            for col_name in ("standing_record", "records_so_far")
        )
        self.standing.replace(records_df.groupBy("stadium").agg(*max_exprs), batch_id)
        return self.standing.read()


def stream_stadium_records(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream matches in arrival order and return those that outsold all earlier matches at the same stadium."""
    return StadiumRecords(spark, keep_in).backfill(Tables(spark, data_dir))
