"""Cluster partners by the similarity of their import baskets."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    transform,
    when,
)

from sectorflow.operators.allocation import sum_allocated
from sectorflow.operators.tariffs import filter_imports
from sectorflow.sources.scratch import materialize

MAX_ITERATIONS = 200
# Baskets that match to this many decimal places are treated as identical.
SHARE_DECIMALS = 12

CENTROID_DISTANCE_SQL = "sqrt(aggregate(zip_with(basket, mean, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b))"


def build_import_baskets(
    trade: DataFrame, links: DataFrame, sectors: list[str], min_sectors: int = 5
) -> DataFrame:
    """Build each partner's ``basket``: an array of positive import shares in ``sectors`` order."""
    values = sum_allocated(
        filter_imports(trade), links, ["partner_name"], value=F.sum("value")
    )
    share = col("value") / F.sum("value").over(Window.partitionBy("partner_name"))
    basket = transform(
        lit(sectors).cast("array<string>"),
        lambda sam: coalesce(col("shares")[sam], lit(0.0)),
    )
    return (
        values.where("value > 0")
        .withColumn("share", share)
        .groupBy("partner_name")
        .agg(
            expr("count(*) AS n_sectors"),
            expr("map_from_entries(collect_list((sam, share))) AS shares"),
        )
        .where(f"n_sectors >= {min_sectors:d}")
        .select("partner_name", "n_sectors", basket.alias("basket"))
    )


def mean_baskets(assignments: DataFrame) -> DataFrame:
    """Return each cluster's centroid (unweighted mean basket) as ``cluster, position, share``."""
    shares = assignments.selectExpr(
        "cluster", "posexplode(basket) AS (position, share)"
    )
    return shares.groupBy("cluster", "position").agg(expr("avg(share) AS share"))


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    means = mean_baskets(assignments).groupBy("cluster")
    centroids = means.agg(
        expr("sort_array(collect_list((position, share))).share AS mean")
    )
    return (
        assignments.join(centroids, "cluster")
        .withColumn("distance", expr(CENTROID_DISTANCE_SQL))
        .drop("mean")
    )


def _fill_empty_cluster(assignments: DataFrame, cluster_id: int) -> DataFrame:
    """Reassign the basket farthest from its centroid to the empty cluster ``cluster_id``.

    Only baskets from clusters with more than one distinct basket are candidates.
    """
    splittable = (
        assignments.groupBy("cluster")
        .agg(count_distinct("shape").alias("n"))
        .where("n > 1")
    )
    candidates = _with_centroid_distance(
        assignments.join(splittable, "cluster", "left_semi")
    )
    farthest = candidates.selectExpr("max_by(shape, (distance, shape))").scalar()
    new_cluster = when(col("shape") == farthest, cluster_id).otherwise(col("cluster"))
    return materialize(assignments.withColumn("cluster", new_cluster))


def cluster_baskets(baskets: DataFrame, n_groups: int = 6, seed: int = 0) -> DataFrame:
    """Add a k-means ``cluster`` and the ``distance`` to its centroid. No cluster is left empty.

    Returns fewer than ``n_groups`` clusters only if there are fewer distinct baskets.
    """
    rounded_basket = transform("basket", lambda share: F.round(share, SHARE_DECIMALS))
    assignments = materialize(
        baskets.withColumns({"shape": rounded_basket, "cluster": lit(0)})
    )
    n_groups = assignments.select("shape").distinct().limit(n_groups).count()
    if n_groups > 1:
        points = assignments.drop("cluster").withColumn(
            "features", array_to_vector(col("shape"))
        )
        k_means = KMeans(
            k=n_groups,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=1e-9,
            predictionCol="cluster",
        )
        assignments = materialize(
            k_means.fit(points).transform(points).drop("features")
        )
        used_ids = {
            cluster for (cluster,) in assignments.select("cluster").distinct().collect()
        }
        for empty_id in sorted(set(range(n_groups)) - used_ids):
            assignments = _fill_empty_cluster(assignments, empty_id)
    return _with_centroid_distance(assignments).selectExpr(
        *baskets.columns, "cast(cluster AS bigint) AS cluster", "distance"
    )
