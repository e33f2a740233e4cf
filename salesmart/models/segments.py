"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from salesmart.reports.customers import compute_customer_totals
from salesmart.session import materialize

_TOTALS = ("recency_days", "order_count", "gross_revenue")


def customer_segments(
    fact: DataFrame, num_segments: int = 4, restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Return each customer's totals and `segment`. Segments are numbered from 0 in ascending order of spend.

    k-means can converge to a poor local optimum, so the best of several `restarts` is kept.
    """
    totals = materialize(compute_customer_totals(fact).select("customer_id", *_TOTALS))
    if totals.isEmpty():
        return totals.withColumn("segment", lit(0))
    points = totals.withColumn("point", _standardized_features(totals))
    model = _fit_best_model(points, num_segments, seeds=range(seed, seed + restarts))
    # Sort the cluster centres by spend, which is the last feature.
    centres = sorted(
        (centre.tolist() for centre in model.clusterCenters()),
        key=lambda centre: centre[::-1],
    )
    with_distances = points.withColumn(
        "distances", array(*map(_squared_distance_to, centres))
    )
    return with_distances.selectExpr(
        *totals.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment"
    )


def _standardized_features(totals: DataFrame) -> Column:
    """Return an array of features standardized to zero mean and unit variance. Constant features are set to 0.

    Features are log-transformed first so that a few very large accounts do not dominate the clustering.
    """
    features = [log1p(greatest(col(name).cast("double"), lit(0))) for name in _TOTALS]
    moments = totals.select(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    scaled_features = []
    for feature, (mean, stddev, has_variance) in zip(features, moments, strict=True):
        scaled_features.append((feature - mean) / stddev if has_variance else lit(0.0))
    return array(*scaled_features)


def _fit_best_model(points: DataFrame, num_segments: int, seeds: range) -> KMeansModel:
    """Fit one model per seed and return the one with the lowest training cost.

    The fits run concurrently because each is a long sequence of short Spark jobs.
    """
    vectors = points.select(array_to_vector("point").alias("features"))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        return KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row"
        ).fit(vectors)

    with ThreadPoolExecutor(len(seeds)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(points.sparkSession)(fit), seed)
            for seed in seeds
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )


def _squared_distance_to(centre: list[float]) -> Column:
    return sum((col("point")[axis] - value) ** 2 for axis, value in enumerate(centre))
