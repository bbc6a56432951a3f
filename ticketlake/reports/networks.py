"""Graph analysis of movies connected by shared audiences and locations connected by shared artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    struct,
    substr,
)

from ticketlake.functions.numbers import sum_or_zero
from ticketlake.operators.components import with_component
from ticketlake.operators.joins import (
    broadcast_if_small,
    prepare_lookup,
    estimate_total_bytes,
)
from ticketlake.operators.overlap import count_shared_members
from ticketlake.operators.pagerank import pagerank
from ticketlake.operators.running import max_before, with_running_aggregates
from ticketlake.plans.feeds import BOOKINGS, EVENTS
from ticketlake.sources.scratch import materialize, materialize_with_metrics
from ticketlake.tables import Tables

_MESSAGE_ORDER = ("kafka_timestamp", "msg_partition", "msg_offset", "ingested_at")

# Node ID prefixes for the touring graph, chosen so that locations sort before artists.
_LOCATION, _ARTIST = "0", "1"


def compute_audience_overlap(bookings: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return movie pairs with at least `min_shared` users in common, with their Jaccard index and lift."""
    user_movies = materialize(
        bookings.select(
            col("user_name").alias("member"), col("movie").alias("item")
        ).distinct()
    ).filter((col("member") != "") & (col("item") != ""))
    total_users = user_movies.select("member").distinct().count()
    audiences = (
        user_movies.groupBy("item")
        .agg(count("*").alias("users"))
        .filter(col("users") >= min_shared)
    )
    audiences, metrics = materialize_with_metrics(
        audiences,
        items=count("*"),
        rows=sum_or_zero("users"),
        size=estimate_total_bytes(audiences),
    )
    audiences = broadcast_if_small(audiences, metrics["size"])

    pairs = count_shared_members(
        user_movies.join(audiences, "item", "left_semi"),
        metrics["items"],
        metrics["rows"],
    )
    shared = col("shared")
    users_a = col("users_a")
    users_b = col("users_b")
    return (
        pairs.filter(shared >= min_shared)
        .join(audiences.toDF("item_a", "users_a"), "item_a")
        .join(audiences.toDF("item_b", "users_b"), "item_b")
        .select(
            col("item_a").alias("movie_a"),
            col("item_b").alias("movie_b"),
            shared.alias("shared_users"),
            (shared / (users_a + users_b - shared)).alias("jaccard"),
            (shared * float(total_users) / (users_a.cast("double") * users_b)).alias(
                "lift"
            ),
        )
    )


def compute_audience_flows(bookings: DataFrame) -> DataFrame:
    """Count transitions from movie `source` to movie `target` across each user's consecutive bookings.

    Every movie also has a self-loop with weight 0.
    """
    messages = bookings.select("user_name", "movie", *_MESSAGE_ORDER).distinct()
    previous = max_before(struct(*_MESSAGE_ORDER, "movie"))
    transitions = with_running_aggregates(
        messages, ["user_name"], [*_MESSAGE_ORDER, "movie"], previous=previous
    )
    sources = array("movie", coalesce("previous.movie", "movie"))
    return (
        transitions.select(
            explode(sources).alias("source"), col("movie").alias("target")
        )
        .groupBy("source", "target")
        .agg(count_if(col("source") != col("target")).alias("weight"))
    )


def rank_movies_by_flow(bookings: DataFrame) -> DataFrame:
    """Compute each movie's weighted in-degree (`inflow`) and PageRank `score` in the transition graph."""
    edges = materialize(compute_audience_flows(bookings))
    inflow = edges.groupBy(col("target").alias("movie")).agg(
        F.sum("weight").alias("inflow")
    )
    return inflow.join(pagerank(edges).withColumnRenamed("node", "movie"), "movie")


def find_circuits(events: DataFrame) -> DataFrame:
    """Assign each location to a circuit: its connected component in the artist-location graph."""

    def build_node_id(prefix: str, column: str) -> Column:
        return concat(lit(prefix), column)

    artist_locations = materialize(events.select("artist", "location_name").distinct())
    edges = artist_locations.filter(
        (col("artist") != "") & (col("location_name") != "")
    ).select(
        build_node_id(_ARTIST, "artist").alias("source"),
        build_node_id(_LOCATION, "location_name").alias("target"),
    )
    nodes = with_component(
        edges.select(explode(array("source", "target")).alias("node")).distinct(), edges
    )
    is_location = col("node").startswith(_LOCATION)
    component_sizes = nodes.groupBy("component").agg(
        count_if(is_location).alias("circuit_locations"),
        count_if(~is_location).alias("circuit_artists"),
    )
    return (
        nodes.filter(is_location)
        .join(prepare_lookup(component_sizes), "component")
        .select(
            substr("node", lit(2)).alias("location_name"),
            substr("component", lit(2)).alias("circuit"),
            "circuit_locations",
            "circuit_artists",
        )
    )


def movie_audience_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with overlapping audiences for cross-promotion."""
    return compute_audience_overlap(Tables(spark, data_dir).sales(BOOKINGS))


def movie_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by PageRank over transitions between users' consecutive bookings."""
    return rank_movies_by_flow(Tables(spark, data_dir).sales(BOOKINGS))


def touring_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group live-event locations into touring circuits connected by shared artists."""
    return find_circuits(Tables(spark, data_dir).sales(EVENTS))
