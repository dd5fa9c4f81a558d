"""K-means clustering of product embeddings into cells of similar products."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import add_scaled, length, vector_sum
from shelfrank.sources.workspace import materialize

DEFAULT_N_CELLS = 32
MAX_ITERATIONS = 30
# K-means stops once no centroid moves further than this. The vectors have unit length.
CONVERGENCE_TOLERANCE = 0.02


def cluster(
    vectors: DataFrame, n_cells: int = DEFAULT_N_CELLS, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on materialized vectors. Return the centroids and the vectors with ``cell`` and ``distance`` added.

    Centroids are recomputed from the final assignments, so each is exactly the mean of its cell.
    """
    first_row = vectors.select("embedding").first()
    if first_row is None:
        assigned = vectors.withColumn("cell", F.lit(0))
        dimensions = 1
    else:
        # The block solver, which Spark would choose, fails if there are fewer distinct vectors than cells.
        k_means = KMeans(
            k=n_cells,
            predictionCol="cell",
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
            seed=seed,
            solver="row",
        )
        features = vectors.withColumn("features", array_to_vector(F.col("embedding")))
        assigned = k_means.fit(features).transform(features).drop("features")
        dimensions = len(first_row.embedding)
    cell_sums = assigned.groupBy("cell").agg(
        F.count("*").alias("n_products"),
        vector_sum("embedding", dimensions).alias("centre"),
    )
    centroids = materialize(
        cell_sums.withColumn(
            "centre", F.transform("centre", lambda x: x / F.col("n_products"))
        )
    )
    distance = length(add_scaled(F.col("embedding"), F.col("centre"), -1.0))
    return centroids, assigned.join(F.broadcast(centroids), "cell").select(
        *assigned.columns, distance.alias("distance")
    )
