"""Cluster municipalities by the mix of vaccines that their residents received."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dosetally.operators.aggregates import group_count
from dosetally.operators.filters import drop_empty
from dosetally.operators.joins import lookup_join
from dosetally.operators.numbering import number_rows
from dosetally.sources.sinks import publish_table
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)

CLUSTERS = 4
MIN_DOSES = 10

_MAX_ITERATIONS = 500


def municipality_mix_clusters(
    doses: DataFrame, folder: str, k: int = CLUSTERS, num_seeds: int = 3
) -> DataFrame:
    """Return ``(municipality_code, doses, cluster, distance)`` for municipalities with at least ten doses.

    Runs k-means to convergence from ``num_seeds`` seeds and selects the best fit. Each cluster's centroid
    (the mean share of every product among its members) is written to ``cluster_centres``.
    """
    shares = checkpoint(_product_shares(doses))
    members = checkpoint(
        _assign_clusters(shares, k, num_seeds).join(shares, "municipality_code")
    )
    sizes = members.groupBy("cluster").agg(
        F.count_distinct("municipality_code").alias("municipalities")
    )
    sums = members.groupBy("cluster", "vaccine_code").agg(
        F.sum("share").alias("centre")
    )
    means = sums.join(sizes, "cluster").withColumn(
        "centre", F.col("centre") / F.col("municipalities")
    )
    centroids = publish_table(means, f"{folder}/cluster_centres")
    log.info(
        "Municipalities per cluster: %s. The centres are in %s/cluster_centres",
        dict(sizes.collect()),
        folder,
    )

    # A product missing from a municipality still adds the square of its centroid share to the squared distance.
    share, centroid = F.col("share"), F.col("centre")
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(centroid * centroid).alias("centre_square")
    )
    squared_distance = F.col("centre_square") + F.sum(share * (share - 2 * centroid))
    return (
        lookup_join(
            members,
            centroids.join(squared_norms, "cluster"),
            ["cluster", "vaccine_code"],
        )
        .groupBy("municipality_code", "doses", "cluster", "centre_square")
        .agg(F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("distance"))
        .drop("centre_square")
    )


def _product_shares(doses: DataFrame) -> DataFrame:
    columns = ["paciente_municipio_codigo", "vacina_codigo"]
    return (
        group_count(drop_empty(doses, columns), columns)
        .toDF("municipality_code", "vaccine_code", "count")
        .withColumn(
            "doses", F.sum("count").over(Window.partitionBy("municipality_code"))
        )
        .filter(F.col("doses") >= MIN_DOSES)
        .select(
            "municipality_code",
            "doses",
            "vaccine_code",
            (F.col("count") / F.col("doses")).alias("share"),
        )
    )


def _assign_clusters(shares: DataFrame, k: int, num_seeds: int) -> DataFrame:
    products = number_rows(shares.select("vaccine_code").distinct(), ["vaccine_code"])
    num_features = products.count()
    if num_features < 2:
        return shares.select("municipality_code", F.lit(0).alias("cluster"))
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("position") - 1).alias("index"), "share"))
    )
    vectors = checkpoint(
        lookup_join(shares, products, "vaccine_code")
        .groupBy("municipality_code")
        .agg(
            _sparse_vector(num_features, entries["index"], entries["share"]).alias(
                "features"
            )
        )
        .sortWithinPartitions("municipality_code")
    )
    models = [
        KMeans(
            k=k,
            seed=seed,
            initSteps=4,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
            predictionCol="cluster",
        ).fit(vectors)
        for seed in range(num_seeds)
    ]
    best_model = min(models, key=_model_selection_key)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "The clusters had not converged after %d iterations", _MAX_ITERATIONS
        )
    return best_model.transform(vectors).select("municipality_code", "cluster")


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest sum of squared distances."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON. Spark has no SQL function for this, and ``from_json`` stays in the JVM."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType([StructField("vector", VectorUDT())])
    )["vector"]
