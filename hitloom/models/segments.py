"""Cluster clients by behaviour to distinguish shoppers, crawlers and scanners without labels."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
)

from hitloom.functions import measures, requests
from hitloom.functions.columns import alias_columns
from hitloom.operators.raw_keys import filter_complete_keys
from hitloom.workspace import materialize, temporary_folder

FEATURES = ("error_share", "direct_share", "url_variety")


def build_client_profiles(records: DataFrame) -> DataFrame:
    """Compute each client's error rate, share of requests without a referrer, and distinct URL ratio."""
    counts = {
        "error_share": expr(measures.ERROR_COUNT),
        "direct_share": count_if(requests.is_direct(col("referrer"))),
        "url_variety": count_distinct("url"),
    }
    shares = {name: count / F.count("*") for name, count in counts.items()}
    return (
        filter_complete_keys(records)
        .groupBy("ip")
        .agg(*alias_columns(request_count=measures.REQUEST_COUNT, **shares))
    )


def segment_clients(
    records: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return client profiles with a k-means ``segment_id``. Segments are numbered by ascending error share.

    Many clients have identical features, so the model is fitted on distinct points weighted by client count.
    """
    clients = materialize(build_client_profiles(records))
    with temporary_folder(records.sparkSession, "segments") as folder:
        points = materialize(
            clients.groupBy(*FEATURES).agg(F.count("*").alias("weight")),
            f"{folder}/points",
        )
        # With no more points than segments, each point is its own centroid.
        centroids = [
            list(point) for point in points.select(*FEATURES).take(num_segments + 1)
        ]
        if len(centroids) > num_segments:
            vectors = VectorAssembler(
                inputCols=list(FEATURES), outputCol="features"
            ).transform(points)
            model = KMeans(
                k=num_segments, weightCol="weight", seed=seed, tol=1e-3, solver="row"
            ).fit(vectors)
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return clients.withColumn(
        "segment_id", _nearest_centroid(sorted(centroids)) if centroids else lit(0)
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum((col(name) - value) ** 2 for name, value in zip(FEATURES, centroid))

    candidates = (
        struct(*alias_columns(distance=squared_distance(centroid), number=lit(i)))
        for i, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))["number"]
