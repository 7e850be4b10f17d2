"""Groups of restaurant customers with similar taste."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from ordermill.sources.storage import materialize


def customer_taste_segments(
    purchases: DataFrame, menu: DataFrame, segments: int = 6, attempts: int = 4
) -> DataFrame:
    """Cluster customers by k-means on their purchase counts per product, scaled to length 1.

    The scaling makes the mix of products matter and not their amount. A single start often merges
    two tastes and splits a third, so the tightest of several ``attempts`` is kept.
    """
    position = row_number().over(Window.orderBy("product_id")) - 1
    positions = menu.select("product_id", position.alias("position"))
    count = col("count").cast("double")
    customers = (
        purchases.filter(col("customer_id").isNotNull())
        .join(positions, "product_id")
        .groupBy("customer_id", "position")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("n_items"),
            sqrt(F.sum(count * count)).alias("length"),
            sort_array(collect_list(struct("position", "count"))).alias("bought"),
        )
    )
    scaled = transform("bought.count", lambda bought: bought / col("length"))
    profile = _sparse_vector(menu.count(), col("bought.position"), scaled)
    profiles = materialize(
        customers.select("customer_id", "n_items", profile.alias("features"))
    )
    if profiles.isEmpty():
        return profiles.drop("features").withColumn("segment", lit(0))

    @inheritable_thread_target(profiles.sparkSession)
    def fit_from(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=segments, maxIter=100, tol=1e-3, predictionCol="segment", seed=seed
        )
        return k_means.fit(profiles)

    # Every iteration waits for its slowest task, and the other attempts use the idle cores.
    with ThreadPoolExecutor(attempts) as pool:
        fits = list(pool.map(fit_from, range(attempts)))
    return (
        min(fits, key=lambda fit: fit.summary.trainingCost)
        .transform(profiles)
        .drop("features")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib vector in the JVM, which has no such function, from its stored form."""
    stored = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    holder = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(stored.alias("vector"))), holder)["vector"]
