"""Customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import ONLINE
from cardmart.sources.scratch import stage


def segment_customers(
    payments: DataFrame, customers: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster known customers by purchase count, mean amount and online share using k-means.

    Segments are numbered in ascending order of purchase frequency.
    """
    purchase_stats = stage(
        payments.filter(F.col("amount") > 0)
        .groupBy(F.col("client_id").alias("customer_id"))
        .agg(
            F.count("*").alias("purchase_count"),
            (F.sum("amount").cast("double") / F.count("*")).alias("mean_amount"),
            (F.count_if(F.col("use_chip") == ONLINE) / F.count("*")).alias(
                "online_share"
            ),
        )
        .join(customers, "customer_id", "left_semi")
    )
    feature_array = F.array(
        F.log("purchase_count"), F.log("mean_amount"), "online_share"
    )
    num_clusters = min(
        num_segments, purchase_stats.select(feature_array).distinct().count()
    )
    if num_clusters < 2:
        return purchase_stats.withColumn("segment", F.lit(0))

    unscaled = purchase_stats.withColumn("unscaled", array_to_vector(feature_array))
    scaler = StandardScaler(withMean=True, inputCol="unscaled", outputCol="features")
    points = scaler.fit(unscaled).transform(unscaled)
    model = KMeans(k=num_clusters, seed=0, maxIter=100, tol=5e-3).fit(points)

    points = points.withColumn("point", vector_to_array("features"))
    centroids = reseed_empty_clusters(
        points, [c.tolist() for c in model.clusterCenters()], num_clusters
    )
    return points.select(
        *purchase_stats.columns,
        _nearest_centroid(sorted(centroids))["segment"].alias("segment")
    )


def reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Replace each empty cluster's centroid with the ``point`` farthest from all centroids.

    A reseeded cluster always retains that point, so the loop terminates. Returning ``num_clusters``
    centroids requires at least that many distinct points.
    """
    while True:
        assignments = points.select(
            "point", _nearest_centroid(centroids).alias("nearest")
        )
        farthest_agg = F.max(F.struct("nearest.distance", "point"))
        farthest_by_segment = dict(
            assignments.groupBy("nearest.segment").agg(farthest_agg).collect()
        )
        max_distance, farthest_point = max(farthest_by_segment.values())
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        if len(centroids) == num_clusters or max_distance == 0:
            return centroids
        centroids.append(farthest_point)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the squared ``distance`` and ``segment`` of the centroid nearest to ``point``."""

    def build_distance_struct(segment: int, centroid: list[float]) -> Column:
        squared_distance = sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(segment).alias("segment")
        )

    return F.array_min(
        F.array(*(build_distance_struct(*indexed) for indexed in enumerate(centroids)))
    )
