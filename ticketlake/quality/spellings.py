"""Spelling variants merged by name normalization, and place name typos that it does not resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, monotonically_increasing_id

from ticketlake.functions.text import clean_name, name_with_highest
from ticketlake.operators.components import with_component
from ticketlake.operators.frames import union_all
from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.typos import find_typo_links
from ticketlake.plans.feeds import FEEDS
from ticketlake.sources.scratch import materialize
from ticketlake.tables import Tables


def find_spelling_variants(names: DataFrame) -> DataFrame:
    """Return the variant count and most frequent spelling per column and normalized name with multiple variants."""
    spelling_counts = (
        names.filter(col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .count()
    )
    return (
        spelling_counts.groupBy(
            "column_name", clean_name("spelling").alias("clean_name")
        )
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            name_with_highest(col("count"), col("spelling")).alias("usual_spelling"),
            F.max("count").alias("usual_rows"),
        )
        .filter(col("spellings") > 1)
    )


def cluster_place_names(raw_places: DataFrame) -> DataFrame:
    """Map each normalized `place` to the most frequent name in its cluster.

    Clusters are connected components, with an edge between names that differ by a single typo.
    """
    places = materialize(
        raw_places.groupBy("place")
        .count()
        .groupBy(clean_name("place").alias("place"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn("node", monotonically_increasing_id())
    ).filter(col("place") != "")
    edges = find_typo_links(places.select("node", lower("place").alias("text")))
    clustered = with_component(places, edges)
    cluster_stats = clustered.groupBy("component").agg(
        name_with_highest(col("row_count"), col("place")).alias("usual_place"),
        count("*").alias("cluster_size"),
    )
    return clustered.join(prepare_lookup(cluster_stats), "component").select(
        "place", "row_count", "usual_place", "cluster_size"
    )


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver names that have multiple raw spellings, with the most frequent one for display."""
    tables = Tables(spark, data_dir)
    names = (
        tables.bronze(feed).unpivot(
            [], list(feed.name_columns), "column_name", "spelling"
        )
        for feed in FEEDS
    )
    return find_spelling_variants(union_all(names))


def place_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster place names that differ by typos across all feeds, and map each to its most frequent spelling."""
    tables = Tables(spark, data_dir)
    return cluster_place_names(
        union_all(
            tables.bronze(feed).select(col(feed.place_column).alias("place"))
            for feed in FEEDS
        )
    )
