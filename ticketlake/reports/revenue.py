"""Revenue reports by date, place, team and movie. Window functions run on aggregates, never on individual sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    dayofmonth,
    desc,
    grouping,
    inline,
    lit,
    month,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from ticketlake.functions.numbers import sum_or_zero, sum_where
from ticketlake.functions.text import clean_name, name_with_highest
from ticketlake.functions.times import utc_date
from ticketlake.operators.frames import top_rows_per_group
from ticketlake.operators.layers import filter_valid_sales
from ticketlake.plans.feeds import BOOKINGS, FEEDS, MATCHES, Feed
from ticketlake.sources.scratch import materialize, materialize_with_metrics
from ticketlake.tables import Tables, union_across_feeds

_DATE_PARTS = {"sale_year": year, "sale_month": month, "sale_day": dayofmonth}


def common_sales(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Project a feed's valid sales onto the schema shared by all feeds. Place names are not normalized."""
    return filter_valid_sales(bronze, feed).select(
        utc_date(feed.event_time).alias("sale_date"),
        col(feed.place_column).alias("place"),
        col(feed.quantity).alias("quantity"),
        col(feed.amount).alias("amount"),
    )


def build_calendar_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales per feed at the "day", "month", "year", "undated" and "all" grains."""
    aggs = {
        "total_rows": count("*"),
        "total_quantity": F.sum("quantity"),
        "total_revenue": F.sum("amount"),
    }
    daily_totals = sales.groupBy("feed", "sale_date").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    daily_totals = daily_totals.withColumns(
        {name: extract("sale_date") for name, extract in _DATE_PARTS.items()}
    )
    grouping_sets = [
        ["feed", *list(_DATE_PARTS)[:depth]] for depth in range(len(_DATE_PARTS) + 1)
    ]
    is_day = grouping("sale_day") == 0
    grain = (
        when(grouping("sale_year") == 1, "all")
        .when(col("sale_year").isNull(), when(is_day, "undated"))
        .when(is_day, "day")
        .when(grouping("sale_month") == 0, "month")
        .otherwise("year")
    )
    rollup = daily_totals.groupingSets(grouping_sets, "feed", *_DATE_PARTS).agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in aggs)
    )
    return rollup.filter(col("grain").isNotNull()).select(
        "feed", "grain", *_DATE_PARTS, *aggs
    )


def compute_place_revenue(sales: DataFrame) -> DataFrame:
    """Compute per-feed revenue, total revenue and share of overall revenue for each normalized place name."""
    feed_aggs = {
        f"{feed.time_prefix}_revenue": sum_where(col("feed") == feed.name, "amount")
        for feed in FEEDS
    }
    raw_place_totals = sales.groupBy("feed", "place").agg(
        F.sum("amount").alias("amount")
    )
    place_totals = raw_place_totals.groupBy(clean_name("place").alias("place")).agg(
        *(revenue.alias(name) for name, revenue in feed_aggs.items()),
        F.sum("amount").alias("total_revenue"),
    )
    place_totals, metrics = materialize_with_metrics(
        place_totals, revenue=sum_or_zero("total_revenue")
    )
    return place_totals.withColumn(
        "revenue_share", col("total_revenue") / metrics["revenue"]
    )


def compute_team_stats(matches: DataFrame) -> DataFrame:
    """Compute each team's home (`team1`) and away match counts and revenue, and its highest-revenue opponent."""
    matchup_totals = matches.groupBy("team1", "team2").agg(
        count("*").alias("matches"), F.sum("total_revenue").alias("revenue")
    )

    def build_side(team: str, opponent: str, at_home: bool) -> Column:
        return struct(
            col(team).alias("team"),
            col(opponent).alias("opponent"),
            lit(at_home).alias("at_home"),
        )

    sides = inline(
        array(build_side("team1", "team2", True), build_side("team2", "team1", False))
    )
    aggs = {
        f"{venue}_{measure}": sum_where(condition, measure)
        for measure in ("matches", "revenue")
        for venue, condition in (("home", col("at_home")), ("away", ~col("at_home")))
    }
    opponent_totals = (
        matchup_totals.select("matches", "revenue", sides)
        .groupBy("team", "opponent")
        .agg(
            F.sum("revenue").alias("revenue"),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
    )
    return opponent_totals.groupBy("team").agg(
        *(F.sum(name).alias(name) for name in aggs),
        name_with_highest(col("revenue"), col("opponent")).alias("best_opponent"),
        F.max("revenue").alias("best_opponent_revenue"),
    )


def get_top_movies_per_city(bookings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top movies by revenue for each non-null city, with their share of the city's revenue."""
    movie_revenue = materialize(
        bookings.filter(col("city").isNotNull())
        .groupBy("city", "movie")
        .agg(F.sum("total_amount").alias("total_revenue"))
    )
    city_revenue = movie_revenue.groupBy("city").agg(
        F.sum("total_revenue").alias("city_revenue")
    )
    top_movies = top_rows_per_group(
        movie_revenue, ["city"], [desc("total_revenue"), asc("movie")], top_n
    )
    share = col("total_revenue") / col("city_revenue")
    return top_movies.join(city_revenue, "city").select(
        "city", "row_rank", "movie", "total_revenue", share.alias("city_share")
    )


def compute_daily_trend(bookings: DataFrame) -> DataFrame:
    """Compute each movie's daily, rolling 7-day and cumulative revenue, and its day-over-day change."""
    daily_revenue = (
        bookings.filter(col("booking_timestamp").isNotNull())
        .groupBy("movie", utc_date("booking_timestamp").alias("booking_date"))
        .agg(F.sum("total_amount").alias("day_revenue"))
        .withColumn("day_number", unix_date("booking_date"))
    )
    movie_window = Window.partitionBy("movie").orderBy("day_number")

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return zeroifnull(
            F.sum("day_revenue").over(
                movie_window.rangeBetween(start_offset, end_offset)
            )
        )

    return daily_revenue.withColumns(
        {
            "week_revenue": sum_revenue_between(-6, 0),
            "revenue_to_date": sum_revenue_between(Window.unboundedPreceding, 0),
            "day_change": col("day_revenue") - sum_revenue_between(-1, -1),
        }
    ).drop("day_number")


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue and tickets of all feeds by day, with monthly, yearly and overall subtotals."""
    return build_calendar_rollup(
        union_across_feeds(Tables(spark, data_dir).bronze, common_sales)
    )


def revenue_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cinema, event and match revenue for every place."""
    return compute_place_revenue(
        union_across_feeds(Tables(spark, data_dir).bronze, common_sales)
    )


def team_revenue_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each match to both teams, unlike the gold layer, which attributes it to `team1` only."""
    return compute_team_stats(Tables(spark, data_dir).sales(MATCHES))


def top_movies_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three movies by revenue in each city."""
    return get_top_movies_per_city(Tables(spark, data_dir).sales(BOOKINGS))


def movie_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily revenue trend for each movie."""
    return compute_daily_trend(Tables(spark, data_dir).sales(BOOKINGS))
