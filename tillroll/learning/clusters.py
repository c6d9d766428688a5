"""K-means customer segmentation by order count, spend and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_not_blank, blank_to_null
from tillroll.functions.dates import order_day
from tillroll.sources.scratch import materialize

MEASURES = ("total_orders", "total_spend", "recency_days")

Point = tuple[float, ...]


def customer_clusters(lines: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Return each customer's `MEASURES` and `cluster`, numbered from 0 by ascending spend.

    Uses order lines with a valid date and positive sales. The measures are heavily skewed, so they
    are log1p-transformed and standardised. With at least `k` distinct points, no cluster is empty.
    """
    customers = _aggregate_customer_measures(lines)
    points = _with_scaled_features(customers)
    if points is None:
        return customers.withColumn("cluster", F.lit(0))
    kmeans = KMeans(k=k, seed=seed, maxIter=50, tol=0.01)
    model = kmeans.fit(points.select(array_to_vector("point").alias("features")))
    centroids = _fill_empty_clusters(
        points, [tuple(c.tolist()) for c in model.clusterCenters()], k
    )
    centroids.sort(
        key=lambda centroid: (centroid[MEASURES.index("total_spend")], centroid)
    )
    return points.withColumn("cluster", _nearest_centroid(centroids)["cluster"]).drop(
        "point"
    )


def _aggregate_customer_measures(lines: DataFrame) -> DataFrame:
    totals = materialize(
        lines.withColumn("day", order_day())
        .filter(
            F.col("day").isNotNull()
            & (F.col("sales") > 0)
            & is_not_blank("customer_id")
        )
        .groupBy("customer_id")
        .agg(
            F.count_distinct(blank_to_null("order_id")).alias("total_orders"),
            F.sum("sales").cast("double").alias("total_spend"),
            F.max("day").alias("last_day"),
        )
    )
    latest_date = F.lit(totals.select(F.max("last_day")).first()[0]).cast("date")
    return totals.withColumn("recency_days", F.datediff(latest_date, "last_day")).drop(
        "last_day"
    )


def _with_scaled_features(customers: DataFrame) -> DataFrame | None:
    """Add standardised log features as `point` (0 if constant). Return `None` for empty input."""
    log_cols = [F.log1p(name) for name in MEASURES]
    stats = customers.select(
        *(
            F.array(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
            for x in log_cols
        )
    ).first()
    if stats[0][0] is None:
        return None
    scaled_cols = (
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_cols, stats)
    )
    return customers.withColumn("point", F.array(*scaled_cols))


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared `distance` and `cluster` of the centroid nearest `point`."""
    candidates = [
        F.struct(
            sum((F.col("point")[i] - x) ** 2 for i, x in enumerate(centroid)).alias(
                "distance"
            ),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _fill_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed each cluster left empty by k-means with the point farthest from its centroid."""
    while True:
        assigned = points.select("point", _nearest_centroid(centroids).alias("nearest"))
        farthest_agg = F.max(F.struct("nearest.distance", "point"))
        farthest_by_cluster = dict(
            assigned.groupBy("nearest.cluster").agg(farthest_agg).collect()
        )
        centroids = [centroids[cluster] for cluster in sorted(farthest_by_cluster)]
        distance, point = max(farthest_by_cluster.values())
        if len(centroids) == k or distance == 0:
            return centroids
        centroids.append(tuple(point))
