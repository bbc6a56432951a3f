"""Star schema for reporting tools: one sales fact table for all feeds, with conformed dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    inline,
    lit,
    struct,
    try_sum,
    zeroifnull,
)

from ticketlake.errors import VerificationError
from ticketlake.operators.frames import union_all
from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.layers import clean_sales, to_bronze
from ticketlake.operators.running import sum_before, with_running_aggregates
from ticketlake.plans.feeds import FEEDS, Feed
from ticketlake.sources.scratch import materialize, create_scratch_folder, store
from ticketlake.sources.staged import BatchTable
from ticketlake.tables import Tables

# Maps each name column of a sale to its foreign key column in the fact table and its dimension.
_DIMENSION_REFERENCES = {
    "user_name": ("user_key", "user"),
    "movie": ("movie_key", "movie"),
    "artist": ("artist_key", "artist"),
    "event_type": ("event_type_key", "event_type"),
    "team1": ("team1_key", "team"),
    "team2": ("team2_key", "team"),
    **dict.fromkeys(("city", "location_name", "stadium"), ("place_key", "place")),
}
_DIMENSION_BY_KEY = dict(_DIMENSION_REFERENCES.values())
_MEMBER_KEYS = ["dimension", "member_name"]


class StarSchema:
    """Dimension `members` and the `facts` that reference them. Both tables are append-only."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.members = BatchTable(spark, f"{folder}/members")
        self.facts = BatchTable(spark, f"{folder}/facts")

    def load(self, load_id: int, sales_by_feed: Mapping[Feed, DataFrame]) -> None:
        """Append valid, cleaned sales. Idempotent for a given `load_id`."""
        if self.facts.has(load_id):
            return
        with create_scratch_folder(self.facts.spark, "sales") as folder:
            staged_facts = store(
                union_all(
                    _build_natural_key_facts(df, feed)
                    for feed, df in sales_by_feed.items()
                ),
                folder,
                "feed",
            )
            self.members.append(
                self._new_members(staged_facts).withColumn("first_load", lit(load_id)),
                load_id,
            )
            dimension_lookups = {
                dimension: prepare_lookup(
                    self.members.read().filter(col("dimension") == dimension)
                )
                for dimension in set(_DIMENSION_BY_KEY.values())
            }
            self.facts.append(
                union_all(
                    _resolve_surrogate_keys(staged_facts, feed, dimension_lookups)
                    for feed in sales_by_feed
                ),
                load_id,
            )

    def member_totals(self) -> DataFrame:
        """Return every member with its fact count and revenue. Raises unless each key maps to exactly one member."""
        references = self.facts.read().select(
            "amount", inline(array_distinct(_dimension_references("member_key")))
        )
        totals = (
            references.dropna()
            .groupBy("dimension", "member_key")
            .agg(
                count("*").alias("fact_rows"), try_sum("amount").alias("total_revenue")
            )
        )
        members_with_totals = materialize(
            self.members.read().join(totals, ["dimension", "member_key"], "full")
        )
        members_per_key = members_with_totals.groupBy("dimension", "member_key").agg(
            count("member_name").alias("members")
        )
        if violation := members_per_key.filter("members != 1").first():
            raise VerificationError(
                f"key {violation.member_key} has {violation.members} members in {violation.dimension}"
            )
        return members_with_totals

    def _new_members(self, staged_facts: DataFrame) -> DataFrame:
        new_members = (
            staged_facts.select(inline(_dimension_references("member_name")))
            .dropna()
            .distinct()
        )
        max_key = 0
        if self.members.exists():
            new_members = new_members.join(self.members.read(), _MEMBER_KEYS, "anti")
            (max_key,) = (
                self.members.read().agg(zeroifnull(F.max("member_key"))).first()
            )
        numbered_df = with_running_aggregates(
            new_members, [], _MEMBER_KEYS, before=sum_before(lit(1))
        )
        return numbered_df.select(
            *_MEMBER_KEYS, (col("before") + max_key + 1).alias("member_key")
        )


def _build_natural_key_facts(sales: DataFrame, feed: Feed) -> DataFrame:
    """Build fact rows whose foreign key columns still hold natural keys (names)."""
    natural_keys = {
        _DIMENSION_REFERENCES[name][0]: col(name) for name in feed.name_columns
    }
    return sales.select(
        lit(feed.name).alias("feed"),
        col(feed.id_column).alias("sale_id"),
        *(
            natural_keys.get(column, lit(None).cast("string")).alias(column)
            for column in _DIMENSION_BY_KEY
        ),
        col(feed.quantity).alias("quantity"),
        "price",
        col(feed.amount).alias("amount"),
        col(feed.event_time).alias("event_time"),
    )


def _resolve_surrogate_keys(
    staged_facts: DataFrame, feed: Feed, dimension_lookups: Mapping[str, DataFrame]
) -> DataFrame:
    facts = staged_facts.filter(col("feed") == feed.name)
    for column, dimension in map(_DIMENSION_REFERENCES.get, feed.name_columns):
        members = dimension_lookups[dimension].select(
            col("member_name").alias(column), "member_key"
        )
        facts = (
            facts.join(members, column, "left")
            .withColumn(column, col("member_key"))
            .select(staged_facts.columns)
        )
    return facts.withColumns(
        {column: col(column).cast("bigint") for column in _DIMENSION_BY_KEY}
    )


def _dimension_references(field_name: str) -> Column:
    return array(
        *(
            struct(lit(dimension).alias("dimension"), col(column).alias(field_name))
            for column, dimension in _DIMENSION_BY_KEY.items()
        )
    )


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and then the landed messages into a star schema, and return its members with keys and totals."""
    tables = Tables(spark, data_dir)
    star_schema = StarSchema(spark, create_scratch_folder(spark, "star-schema").path)
    star_schema.load(1, {feed: tables.sales(feed) for feed in FEEDS})
    initial_keys = materialize(
        star_schema.members.read().select(
            *_MEMBER_KEYS, col("member_key").alias("earlier_key")
        )
    )
    star_schema.load(
        2,
        {
            feed: clean_sales(to_bronze(tables.landed(feed), feed), feed)
            for feed in FEEDS
        },
    )
    members = star_schema.member_totals().join(initial_keys, _MEMBER_KEYS, "left")
    return members.select(
        *_MEMBER_KEYS,
        "member_key",
        "earlier_key",
        "first_load",
        "fact_rows",
        "total_revenue",
    )
