"""Predict the probability that each user books again within two weeks."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, log1p, when

from ticketlake.models.holdout import DEFAULT_CUTOFF, HORIZON, age_in_days, sent_before
from ticketlake.models.storing import stored
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.sources.scratch import materialize_with_metrics
from ticketlake.tables import Tables

log = logging.getLogger(__name__)

_HALF_LIVES_IN_DAYS = (7, 28)


def build_user_features(bookings: DataFrame, as_of: datetime) -> DataFrame:
    """Build point-in-time `features` and the `booked_again` label for every user who booked before `as_of`."""
    age = when(sent_before(as_of), age_in_days(as_of))
    features = {
        "log_bookings": log1p(count(age)),
        "days_since_last": F.min(age),
        "log_days_since_last": log1p(F.min(age)),
        "log_days_since_first": log1p(F.max(age)),
        **{
            f"log_recent_{days}": log1p(F.sum(F.pow(0.5, age / days)))
            for days in _HALF_LIVES_IN_DAYS
        },
    }
    users = (
        bookings.filter(sent_before(as_of + HORIZON))
        .groupBy("user_name")
        .agg(
            count(age).alias("past_bookings"),
            bool_or(age.isNull()).alias("booked_again"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter(col("past_bookings") > 0)
    )
    return (
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(users)
        .drop(*features)
    )


def fit_return_model(
    bookings: DataFrame, cutoff: datetime, keep_in: str | None = None
) -> LogisticRegressionModel | None:
    """Fit and save a logistic regression on the latest period labelled by the cutoff. Return None if no users."""
    users = build_user_features(bookings, cutoff - HORIZON)
    train_df = users.select(
        "features", col("booked_again").cast("double").alias("label")
    )
    train_df, metrics = materialize_with_metrics(train_df, users=count("*"))
    if not metrics["users"]:
        return None
    regression = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    return stored(bookings.sparkSession, regression.fit(train_df), keep_in)


def with_return_probability(
    users: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Replace the `features` column with `return_probability`, which is 0.5 if there is no model."""
    if model is None:
        return users.drop("features").withColumn("return_probability", lit(0.5))
    probability = vector_to_array("probability")[1].alias("return_probability")
    return model.transform(users).select(*users.drop("features").columns, probability)


def user_return_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Fit and save a return model, score every user known at the cutoff and log the ROC AUC."""
    bookings = Tables(spark, data_dir).sales(BOOKINGS)
    model = fit_return_model(bookings, cutoff, keep_in)
    scores = with_return_probability(build_user_features(bookings, cutoff), model)
    scores, metrics = materialize_with_metrics(
        scores, both_outcomes=F.min("booked_again") < F.max("booked_again")
    )
    if metrics["both_outcomes"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="return_probability", numBins=0
        )
        auc = evaluator.evaluate(
            scores.withColumn("label", col("booked_again").cast("double"))
        )
        log.info(
            "area under the ROC curve for the two weeks after the cutoff: %.3f", auc
        )
    return scores
