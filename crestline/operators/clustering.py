"""K-means over an array column."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

MAX_ITERATIONS = 100
NUM_RESTARTS = 10


def with_cluster(df: DataFrame, features_col: str, num_clusters: int) -> DataFrame:
    """Add a k-means ``cluster`` column, numbered from 0 by descending sum of centroid coordinates.

    No cluster is empty unless there are fewer distinct points than ``num_clusters``: a fit that
    leaves one empty is retried with another seed. Materialize ``df`` first; it is read repeatedly.
    """
    k = min(num_clusters, df.select(features_col).distinct().count())
    if k < 2:
        return df.withColumn("cluster", lit(0))
    points = df.withColumn("_point", array_to_vector(col(features_col)))
    kmeans = KMeans(k=k, featuresCol="_point", initSteps=k, maxIter=MAX_ITERATIONS)
    for seed in range(NUM_RESTARTS):
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            centroids = model.clusterCenters()
            cluster_order = sorted(range(k), key=lambda index: -centroids[index].sum())
            cluster = (
                array_position(lit(cluster_order), col("prediction")).cast("int") - 1
            )
            return model.transform(points).select(*df.columns, cluster.alias("cluster"))
    raise RuntimeError(
        f"K-means left a cluster empty in each of {NUM_RESTARTS} attempts."
    )
