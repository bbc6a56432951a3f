"""Two-week forecast of daily bookings per city.

A single city has too few bookings to estimate weekly seasonality or a trend, so both are fitted on
the total across cities and scaled by each city's share of the bookings.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    lit,
    posexplode,
    zeroifnull,
)

from ticketlake.functions.numbers import sum_where
from ticketlake.functions.times import utc_date
from ticketlake.models.holdout import DEFAULT_CUTOFF, HORIZON
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.sources.scratch import materialize, materialize_with_metrics
from ticketlake.tables import Tables

log = logging.getLogger(__name__)

Day = TypeVar("Day", np.ndarray, Column)

_BASELINE_DAYS = 70
# The model uses the full history, with weights that decay exponentially at this half-life.
_HALF_LIFE_IN_DAYS = 140
# Relative deviation from the weekday median is clipped to this, so spikes and outages don't distort the trend.
_MAX_DEVIATION = 0.25


def forecast_daily_totals(history: np.ndarray, days_ahead: int) -> np.ndarray:
    """Forecast total bookings for the next `days_ahead` days from the daily totals since the first booking."""
    past_days = np.arange(-len(history), 0)
    future_days = np.arange(days_ahead)
    weights = _recency_weight(past_days)
    medians = np.zeros(7)
    if len(history) >= 7:
        for weekday in range(7):
            mask = past_days % 7 == weekday
            medians[weekday] = np.quantile(
                history[mask], 0.5, weights=weights[mask], method="inverted_cdf"
            )
    if not medians.any():
        return np.full(days_ahead, np.average(history, weights=weights))
    ratios = np.divide(
        history,
        medians[past_days % 7],
        out=np.ones(len(past_days)),
        where=medians[past_days % 7] > 0,
    )
    trend = np.polyfit(
        past_days,
        ratios.clip(1 - _MAX_DEVIATION, 1 + _MAX_DEVIATION),
        1,
        w=np.sqrt(weights),
    )
    return medians[future_days % 7] * np.polyval(trend, future_days).clip(0)


def _recency_weight(day: Day) -> Day:
    return 2 ** (day / _HALF_LIFE_IN_DAYS)


def forecast_by_city(bookings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return forecast, actual and flat `baseline` bookings per known city and day, from the cutoff's UTC date."""
    start_date = utc_date(lit(cutoff))
    day = col("day")
    daily_counts = materialize(
        bookings.filter(col("city").isNotNull())
        .groupBy("city", datediff(utc_date("kafka_timestamp"), start_date).alias("day"))
        .agg(count("*").alias("bookings"))
    )
    train_df = daily_counts.filter(day < 0)
    # Collects at most one row per calendar day to the driver.
    totals = dict(train_df.groupBy(day).agg(F.sum("bookings")).collect()) or {-1: 1}
    past_days = np.arange(min(totals), 0)
    history = np.array([totals.get(day_offset, 0) for day_offset in past_days], float)
    factors = forecast_daily_totals(history, HORIZON.days) / (
        history @ _recency_weight(past_days)
    )

    city_levels = train_df.groupBy("city").agg(
        F.sum(col("bookings") * _recency_weight(day)).alias("level"),
        (sum_where(day >= -_BASELINE_DAYS, "bookings") / _BASELINE_DAYS).alias(
            "baseline"
        ),
    )
    forecast_grid = city_levels.select(
        "*", posexplode(lit(factors.tolist())).alias("day", "factor")
    )
    return forecast_grid.join(daily_counts, ["city", "day"], "left").select(
        "city",
        date_add(start_date, day).alias("forecast_date"),
        zeroifnull("bookings").alias("actual_bookings"),
        (col("level") * col("factor")).alias("forecast_bookings"),
        "baseline",
    )


def daily_bookings_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each city's bookings for 14 days from the cutoff and log the error against a flat mean baseline."""
    actual = col("actual_bookings")
    forecast, metrics = materialize_with_metrics(
        forecast_by_city(Tables(spark, data_dir).sales(BOOKINGS), cutoff),
        model=F.sum((actual - col("forecast_bookings")) ** 2),
        baseline=F.sum((actual - col("baseline")) ** 2),
    )
    log.info(
        "summed squared error in bookings: forecast %(model)s, flat ten-week mean %(baseline)s",
        metrics,
    )
    return forecast.drop("baseline")
