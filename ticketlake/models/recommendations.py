"""Per-user movie recommendations from item co-occurrence.

A movie's score for a user is the log of its current demand, plus the log lift (observed over
expected shared users) for every related movie that the user has booked. Both demand and lift are
computed as tables over all movies.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_distinct, desc, lit, sqrt

from ticketlake.functions.numbers import sum_or_zero
from ticketlake.models.holdout import DEFAULT_CUTOFF, age_in_days, sent_before
from ticketlake.operators.joins import (
    broadcast_if_small,
    prepare_lookup,
    estimate_total_bytes,
)
from ticketlake.operators.overlap import count_shared_members
from ticketlake.operators.ranking import rank_unseen_items
from ticketlake.operators.running import sum_before, with_running_aggregates
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.sources.scratch import (
    resolve_output_folder,
    materialize,
    materialize_with_metrics,
)
from ticketlake.sources.staged import SnapshotTable
from ticketlake.tables import Tables

log = logging.getLogger(__name__)

_DEMAND_HALF_LIFE_IN_DAYS = 4
_MIN_DEMAND = 1e-300
# Additive smoothing for a pair's observed and expected user counts, so that rare pairs have little effect.
_PRIOR_USERS = 5


class Recommender:
    """Recommend movies from the bookings before a cutoff, excluding those the user has already booked."""

    def __init__(self, bookings: DataFrame, cutoff: datetime, count: int = 10) -> None:
        self._count = count
        weight = F.pow(0.5, age_in_days(cutoff) / _DEMAND_HALF_LIFE_IN_DAYS)
        seen = (
            bookings.filter(sent_before(cutoff))
            .groupBy("user_name", "movie")
            .agg(F.max(weight).alias("weight"))
        )
        self._seen = materialize(seen).filter(
            (col("user_name") != "") & (col("movie") != "")
        )

    def by_taste(self) -> DataFrame:
        """Return each user's top movies by recent demand and co-occurrence lift."""
        return self._best(F.log(F.sum("weight") + _MIN_DEMAND), self.related_movies())

    def by_audience(self) -> DataFrame:
        """Return the popularity baseline: each user's top movies by distinct user count."""
        empty_pairs = self._seen.select(
            col("movie").alias("liked"), "movie", lit(0.0).alias("taste")
        ).limit(0)
        return self._best(F.count("*").cast("double"), empty_pairs)

    def related_movies(self) -> DataFrame:
        """Return (`liked`, `movie`) pairs whose co-occurrence is over one standard deviation above expected."""
        counts = self._seen.agg(count_distinct("movie"), F.count("*")).first()
        pairs = materialize(
            count_shared_members(
                self._seen.select("user_name", "movie").toDF("member", "item"), *counts
            )
        )
        pairs = pairs.union(pairs.select("item_b", "item_a", "shared")).toDF(
            "liked", "movie", "shared"
        )
        marginals = pairs.groupBy("movie").agg(
            F.sum("shared").cast("double").alias("reach")
        )
        marginals, metrics = materialize_with_metrics(
            marginals, total=sum_or_zero("reach"), size=estimate_total_bytes(marginals)
        )
        marginals = broadcast_if_small(marginals, metrics["size"])
        observed = col("shared") + _PRIOR_USERS
        expected = (
            col("reach") * col("liked_reach") / max(metrics["total"], 1) + _PRIOR_USERS
        )
        return (
            pairs.join(marginals, "movie")
            .join(marginals.toDF("liked", "liked_reach"), "liked")
            .filter(observed > expected + sqrt(expected))
            .select("liked", "movie", F.log(observed / expected).alias("taste"))
        )

    def _best(self, base_score: Column, related_pairs: DataFrame) -> DataFrame:
        """Return each user's exact top N of all movies. The base score rank is the item ID and tie-breaker."""
        movies = self._seen.groupBy("movie").agg(base_score.alias("appeal"))
        movies = with_running_aggregates(
            movies, [], [desc("appeal"), asc("movie")], item=sum_before(lit(1))
        )
        movies = prepare_lookup(movies)
        seen = self._seen.join(movies, "movie").select(
            col("user_name").alias("member"), "item"
        )
        source_items = movies.select(
            col("movie").alias("liked"), col("item").alias("source")
        )
        boosts = (
            related_pairs.join(movies, "movie")
            .join(source_items, "liked")
            .withColumnRenamed("taste", "boost")
        )
        top_items = rank_unseen_items(
            seen, movies.select("item", "appeal"), boosts, self._count
        )
        return top_items.join(movies, "item").select(
            col("member").alias("user_name"), "row_rank", "movie", "score"
        )


def count_hits(recommendations: DataFrame, bookings: DataFrame) -> int:
    """Count the users who booked at least one movie that was recommended to them."""
    return (
        recommendations.join(bookings, ["user_name", "movie"], "left_semi")
        .select("user_name")
        .distinct()
        .count()
    )


def movie_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Save the top ten movies for every user known at the cutoff and log hits against the popularity baseline."""
    bookings = Tables(spark, data_dir).sales(BOOKINGS)
    recommender = Recommender(bookings, cutoff)
    output_table = SnapshotTable(
        spark, resolve_output_folder(spark, keep_in, "recommendations")
    )
    output_table.replace(recommender.by_taste())
    test_df = materialize(
        bookings.filter(~sent_before(cutoff)).select("user_name", "movie").distinct()
    )
    hits = count_hits(output_table.read(), test_df), count_hits(
        recommender.by_audience(), test_df
    )
    log.info(
        "users who booked a recommended movie: %d by taste, %d by audience alone", *hits
    )
    return output_table.read()
