"""User segmentation by booking count, average seats and average price."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    log,
    stddev_pop,
    when,
    zeroifnull,
)

from ticketlake.models.storing import next_version_path
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.sources.files import FileSystems
from ticketlake.sources.scratch import materialize
from ticketlake.tables import Tables

_FEATURE_COLUMNS = ("total_bookings", "avg_seats", "avg_price")


def compute_user_features(bookings: DataFrame) -> DataFrame:
    """Compute each user's booking count, average seats and average price."""
    return bookings.groupBy("user_name").agg(
        count("*").alias("total_bookings"),
        avg("seats").alias("avg_seats"),
        avg("price").alias("avg_price"),
    )


@dataclass(frozen=True)
class Segmentation:
    """Standardisation parameters for the log-transformed user features, and the cluster centres on that scale."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, user_features: DataFrame, num_segments: int = 5, seed: int = 0
    ) -> Segmentation:
        """Standardise the log features and cluster users with k-means. Constant features are scaled to 0."""
        means = (zeroifnull(avg(log(name))) for name in _FEATURE_COLUMNS)
        scales = (
            when(F.min(name) < F.max(name), 1 / stddev_pop(log(name))).otherwise(0.0)
            for name in _FEATURE_COLUMNS
        )
        means, scales = user_features.agg(array(*means), array(*scales)).first()
        single_cluster = cls(means, scales, [[0.0] * len(_FEATURE_COLUMNS)])
        if not any(scales):
            return single_cluster
        train_df = user_features.select(
            array_to_vector(array(*single_cluster.point())).alias("features")
        )
        # There cannot be more clusters than distinct feature vectors.
        num_clusters = (
            user_features.select(*_FEATURE_COLUMNS)
            .distinct()
            .limit(num_segments)
            .count()
        )
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, initSteps=3
        ).fit(train_df)
        return cls(
            means, scales, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        """Load a segmentation written by :meth:`save`."""
        return cls(**json.loads(FileSystems(spark).read_text(path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the segmentation as a new JSON file."""
        FileSystems(spark).create_text(path, json.dumps(asdict(self)))

    def point(self) -> list[Column]:
        """Return column expressions for the standardised log features."""
        return [
            (log(name) - mean) * scale
            for name, mean, scale in zip(_FEATURE_COLUMNS, self.means, self.scales)
        ]

    def place(self, user_features: DataFrame) -> DataFrame:
        """Assign known or new users to the `segment` with the nearest centre. Segment 0 books least often."""
        distances = array(
            *(
                sum(
                    (feature - coord) ** 2
                    for feature, coord in zip(self.point(), centre)
                )
                for centre in self.centres
            )
        )
        return user_features.withColumn(
            "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
        )


def user_segments(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Fit and save a model of up to five user segments, then assign every user to a segment."""
    user_features = materialize(
        compute_user_features(Tables(spark, data_dir).sales(BOOKINGS))
    )
    path = f"{next_version_path(spark, keep_in, 'segments')}/segmentation.json"
    Segmentation.fit(user_features).save(spark, path)
    return Segmentation.load(spark, path).place(user_features)
