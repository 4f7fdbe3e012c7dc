"""K-means segmentation of businesses by issued and received invoice activity."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from ledgerlake.functions.money import amount_total
from ledgerlake.operators.parties import explode_non_null_parties
from ledgerlake.workspace import ScratchTable

FEATURE_COLUMNS = ("issued_count", "received_count", "issued_volume", "received_volume")
POINTS_PER_TASK = 500_000
MIN_TASKS = 4
MAX_ITERATIONS = 100
# K-means converges when no centroid moves further than this, in standard deviations.
TOLERANCE = 0.01
MAX_ATTEMPTS = 10

_log = logging.getLogger(__name__)


def _log_transform(column: str) -> Column:
    return log1p(col(column).cast("double"))


def _activity(invoices: DataFrame) -> ScratchTable:
    is_issuer = col("is_issuer")
    volume = F.abs("amount_usd")
    businesses = (
        explode_non_null_parties(invoices)
        .groupBy("business_id")
        .agg(
            count_if(is_issuer).alias("issued_count"),
            count_if(~is_issuer).alias("received_count"),
            amount_total(is_issuer, volume).alias("issued_volume"),
            amount_total(~is_issuer, volume).alias("received_volume"),
        )
    )
    # Round to nine decimals so the statistics do not depend on summation order.
    means = {
        f"mean_{name}": F.round(avg(_log_transform(name)), 9)
        for name in FEATURE_COLUMNS
    }
    stddevs = {
        f"spread_{name}": F.round(stddev_pop(_log_transform(name)), 9)
        for name in FEATURE_COLUMNS
    }
    return ScratchTable(businesses, "activity", count=count("*"), **means, **stddevs)


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means on distinct, weighted points, retrying if any cluster is empty."""
    for attempt in range(MAX_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=seed + attempt,
            # On very small datasets k-means|| initialisation can miss points; sampling k points at random avoids this.
            initMode="random" if attempt else "k-means||",
        ).fit(points)
        sizes = model.summary.clusterSizes
        if sum(size > 0 for size in sizes) == min(num_segments, sum(sizes)):
            break
    else:
        _log.warning("a segment was still empty after %d attempts", MAX_ATTEMPTS)
    if model.summary.numIter >= MAX_ITERATIONS:
        _log.warning(
            "the segments were still moving after %d iterations", MAX_ITERATIONS
        )
    return model


def segment_businesses(
    invoices: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each business's issued and received counts and absolute volumes, with its assigned ``segment``.

    The four features are log-transformed and standardised before clustering.
    """
    activity = _activity(invoices)
    if not any(activity[f"spread_{name}"] for name in FEATURE_COLUMNS):
        return activity.rows.withColumn("segment", lit(0))

    def standardise(name: str) -> Column:
        stddev = activity[f"spread_{name}"]
        return (
            (_log_transform(name) - activity[f"mean_{name}"]) / stddev
            if stddev
            else lit(0.0)
        )

    features = array_to_vector(array(*map(standardise, FEATURE_COLUMNS))).alias(
        "features"
    )
    # K-means samples initial centroids per partition, so partitioning and row order must depend only on the data.
    num_partitions = max(MIN_TASKS, activity["count"] // POINTS_PER_TASK)
    points = (
        activity.rows.groupBy(*FEATURE_COLUMNS)
        .count()
        .repartition(num_partitions, *FEATURE_COLUMNS)
        .sortWithinPartitions(*FEATURE_COLUMNS)
    )
    model = _fit_kmeans(points.select(features, "count"), num_segments, seed)
    return model.transform(activity.rows.select("*", features)).drop("features")
