"""Clusters of vectors around centroids, with distances by dictionary.

Every assignment is exact. The dimensions are taken two at a time: the different
pairs of values in a batch form a dictionary, from which the batch can be read back
without loss. In each round the squared distances of every different pair to all
centroids are computed once, and a vector's distances are the sums of its pairs'
distances, looked up by dictionary code. Values that repeat, and copies of whole
vectors, thus cost a lookup instead of arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mosaico.llm.vectors import matrix, refine, whole_numbers
from mosaico.session import written

CLUSTERS = 40
ROUNDS = 5
SEED = 2


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row, the first of equally near ones, and its
    squared distance. Both arguments have one part."""
    rows, centroids = rows[:, 0], centroids[0]
    distances = np.zeros((len(rows), len(centroids)), np.int64)
    for d in range(0, rows.shape[1], 2):
        pair, centre = rows[:, d:d + 2], centroids[:, d:d + 2]
        # Components have at most 27 bits, so a pair fits in one integer.
        _, first, codes = np.unique(pair @ np.array([1 << 28, 1])[:pair.shape[1]], return_index=True,
                                    return_inverse=True)
        distances += np.square(pair[first][:, None] - centre).sum(axis=2)[codes]
    return distances.argmin(axis=1)[:, None], distances.min(axis=1)[:, None]


def cluster(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64,
            clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Every vector's ``cluster`` and squared ``distance`` to its centroid, with
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all) and ``centroid`` (the centroid's components).

    Vectors that are null, hold a null or non-finite component or have another
    length than ``dims`` are dropped. Centroids start as the vectors whose id and
    ``seed`` hash lowest (of rows that repeat an id, smaller vectors first; null ids
    last); with fewer vectors than ``clusters`` there are fewer. Columns other than
    ``id_col`` are not kept. An empty table gives an empty result.
    """
    vectors = whole_numbers(df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")),
                            "vector", dims, ["id"])
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "numbers").limit(clusters).collect()
    start = np.array([r["numbers"] for r in first], np.int64).reshape(1, len(first), dims)
    centroids = refine(vectors, start, nearest_centroids, rounds)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, distance = nearest_centroids(matrix(batch["numbers"]), centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(chosen[:, 0], pa.int32()),
                                              pa.array(distance[:, 0])], ["id", "cluster", "distance"])

    assigned = written(vectors.mapInArrow(
        assign, f"id {dict(vectors.dtypes)['id']}, cluster int, distance bigint"), "clusters")
    # One row for each cluster: as many as there are centroids at most.
    totals = {r["cluster"]: r["inertia"] for r in
              assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = df.sparkSession.createDataFrame(
        [(c, n, sum(totals.values()), centroids[0, c].tolist()) for c, n in totals.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.withColumnRenamed("id", id_col).join(F.broadcast(about), "cluster")
