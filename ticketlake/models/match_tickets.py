"""Predict a match's ticket sales from its teams, stadium, price and time."""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    floor,
    least,
    lit,
    log2,
    pmod,
    weekday,
    zeroifnull,
)

from ticketlake.functions.times import utc_date, utc_hour
from ticketlake.models.holdout import DEFAULT_CUTOFF, sent_before
from ticketlake.models.storing import stored
from ticketlake.plans.feeds import MATCHES
from ticketlake.sources.scratch import materialize_with_metrics
from ticketlake.tables import Tables

log = logging.getLogger(__name__)

# Hash buckets per name column. Each feature has its own buckets, so features never collide at any cardinality.
_NAME_HASH_BUCKETS = {"team1": 1 << 14, "team2": 1 << 14, "stadium": 1 << 17}
_BANDS_PER_DOUBLING = 6
# Shrink each coefficient towards zero with a prior worth this many average matches, to avoid overfitting rare names.
_PRIOR_MATCHES = 3
_MAX_LOG_TICKETS = math.log(2**31)


def fit_ticket_model(
    matches: DataFrame, keep_in: str | None = None
) -> PipelineModel | None:
    """Fit and save a ridge regression of log tickets on one-hot features. Return None if there are no matches.

    Names are hashed, which bounds the model size at any cardinality; an unseen name is very unlikely to hit a
    trained bucket. Matches with identical features are aggregated into one weighted row before the iterative fit.
    """
    train_df = _with_categorical_features(matches).groupBy("traits")
    train_df = train_df.agg(
        avg(F.log("tickets_sold")).alias("label"), count("*").alias("weight")
    )
    train_df, metrics = materialize_with_metrics(train_df, matches=F.sum("weight"))
    if not metrics["matches"]:
        return None
    penalty = _PRIOR_MATCHES / metrics["matches"]
    # The vocabulary is large enough for every hash bucket plus all price bands, weekdays and day parts.
    one_hot = CountVectorizer(
        inputCol="traits",
        outputCol="features",
        vocabSize=2 * sum(_NAME_HASH_BUCKETS.values()),
    )
    ridge = LinearRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        tol=1e-4,
        solver="l-bfgs",
    )
    return stored(
        matches.sparkSession, Pipeline(stages=[one_hot, ridge]).fit(train_df), keep_in
    )


def with_predicted_tickets(
    matches: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add a `predicted_tickets` column, which is 0 if there is no model."""
    if model is None:
        return matches.withColumn("predicted_tickets", lit(0.0))
    predicted = exp(least("prediction", lit(_MAX_LOG_TICKETS))).alias(
        "predicted_tickets"
    )
    return model.transform(_with_categorical_features(matches)).select(
        *matches.columns, predicted
    )


def _with_categorical_features(matches: DataFrame) -> DataFrame:
    match_time = coalesce("match_timestamp", "kafka_timestamp")
    features = {
        **{
            name: pmod(F.hash(name), lit(num_buckets))
            for name, num_buckets in _NAME_HASH_BUCKETS.items()
        },
        "price_band": floor(log2("price") * _BANDS_PER_DOUBLING),
        "weekday": weekday(utc_date(match_time)),
        "day_part": floor(utc_hour(match_time) / 6),
    }
    tokens = (concat_ws("=", lit(name), value) for name, value in features.items())
    return matches.withColumn("traits", array(*tokens))


def match_ticket_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Fit and save a ticket model on matches before the cutoff, score the rest and log the mean absolute error."""
    matches = Tables(spark, data_dir).sales(MATCHES)
    train_df = matches.filter(sent_before(cutoff))
    predictions = with_predicted_tickets(
        matches.filter(~sent_before(cutoff)), fit_ticket_model(train_df, keep_in)
    )
    actual = col("tickets_sold")
    train_mean = train_df.agg(zeroifnull(avg("tickets_sold"))).first()[0]
    predictions, metrics = materialize_with_metrics(
        predictions.select(
            "match_id", "msg_partition", "msg_offset", actual, "predicted_tickets"
        ),
        model=avg(F.abs(actual - col("predicted_tickets"))),
        baseline=avg(F.abs(actual - train_mean)),
    )
    log.info(
        "mean absolute error in tickets: model %(model)s, always the earlier mean %(baseline)s",
        metrics,
    )
    return predictions
