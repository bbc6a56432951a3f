"""Price elasticity of ticket demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from ticketlake.plans.feeds import EVENTS
from ticketlake.tables import Tables

_EPSILON = 1e-9


def fit_price_elasticity(events: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a least-squares regression of log tickets on log price per event type. The slope is the elasticity.

    Event types with fewer than `min_rows` events or only one distinct price are excluded. `r_squared`
    is null when the ticket count is constant.
    """
    log_tickets = log("tickets")
    log_price = log("price")
    r_squared = when(
        F.min("tickets") < F.max("tickets"),
        _zero_if_negligible(regr_r2(log_tickets, log_price)),
    )
    regressions = events.groupBy("event_type").agg(
        count("*").alias("row_count"),
        _zero_if_negligible(regr_slope(log_tickets, log_price)).alias("elasticity"),
        _zero_if_negligible(regr_intercept(log_tickets, log_price)).alias("intercept"),
        r_squared.alias("r_squared"),
        (F.min("price") < F.max("price")).alias("price_varies"),
    )
    return regressions.filter(
        (col("row_count") >= min_rows) & col("price_varies")
    ).drop("price_varies")


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def event_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage change in ticket sales for a 1% price increase, per event type."""
    return fit_price_elasticity(Tables(spark, data_dir).sales(EVENTS))
