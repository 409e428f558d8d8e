"""K-means that skips most distances and still gives the exact clusters.

Every vector keeps, for each centroid, the last distance computed and the round
it was computed in. The triangle inequality loosens such a distance by how far the
centroid has moved since. All earlier centroids are kept, so that is the length of
the whole displacement, which is never more than its steps added up. Only where
the loosened bounds leave the nearest centroid open are distances computed again.
Components are whole numbers, so distances, sums and ties are exact.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rounds after which vectors and bounds are written to the checkpoint folder.
CHECKPOINT_ROUNDS = 5
# Relative room for rounding when bounds are compared.
ROOM = 1e-12

STATE = {"vector": "array<int>", "before": "int", "cluster": "int", "squares": "array<bigint>",
         "computed": "array<smallint>"}


def whole_vector(vector: Column, dimensions: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that cannot be clustered.

    Those are null, have another number of components, or one that is null, not
    finite or so large that a squared distance might not fit 64 bits.
    """
    largest = math.isqrt(2**62 // dimensions) // 2
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * scale) < largest), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def assign(vectors: np.ndarray, cluster: np.ndarray, squares: np.ndarray, computed: np.ndarray,
           history: np.ndarray) -> None:
    """Move vectors to their nearest newest centroid (the first on a tie), changing the arrays.

    ``history`` holds the centroids of every round. ``squares`` has the squared
    distances last computed and ``computed`` their rounds, a row per vector and a
    column per centroid. A cluster of -1 is a vector not seen before.
    """
    now, numbers, rows = len(history) - 1, np.arange(history.shape[1]), np.arange(len(vectors))

    def compute(wanted: np.ndarray) -> None:
        wanted &= computed != now
        for k in numbers:
            at = np.flatnonzero(wanted[:, k])
            apart = vectors[at] - history[now, k]
            squares[at, k] = np.einsum("ij,ij->i", apart, apart)
            computed[at, k] = now

    new = cluster < 0
    computed[new] = -1
    compute(np.repeat(new[:, None], len(numbers), axis=1))
    cluster[new] = 0
    moved = np.sqrt(np.square(history - history[now], dtype=np.float64).sum(axis=2))[computed, numbers]
    distance = np.sqrt(squares)
    highest = (distance + moved)[rows, cluster][:, None]
    room = ROOM * (distance + moved + highest)
    own = cluster[:, None] == numbers
    rivals = (distance - moved <= highest + room) & ~own
    # The exact distance to the own centroid alone settles many cases.
    compute(own & rivals.any(axis=1)[:, None])
    highest = np.where(computed[rows, cluster] == now, np.sqrt(squares[rows, cluster]), highest[:, 0])[:, None]
    rivals &= distance - moved <= highest + room
    compute(rivals.copy())
    doubted = np.flatnonzero(rivals.any(axis=1))
    exact = np.where(computed[doubted] == now, squares[doubted], np.iinfo(np.int64).max)
    cluster[doubted] = exact.argmin(axis=1)


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Equally long lists as the rows of a matrix that may be changed."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(matrix.ravel(), kind))


Batches = Iterator[pa.RecordBatch]


def _reassigner(history: Broadcast) -> Callable[[Batches], Batches]:
    """One round's step for a table of ``id`` and the columns of ``STATE``."""
    def reassign(batches: Batches) -> Batches:
        for batch in batches:
            if not len(batch):
                continue
            before = batch["cluster"].to_numpy()
            cluster, vectors = before.astype(np.int64), _matrix(batch["vector"], np.int64)
            squares, computed = _matrix(batch["squares"], np.int64), _matrix(batch["computed"], np.int64)
            assign(vectors, cluster, squares, computed, history.value)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.array(before), pa.array(cluster, pa.int32()),
                 _lists(squares, pa.int64()), _lists(computed, pa.int16())], ["id", *STATE])
    return reassign


def _sum_moves(batches: Batches) -> Batches:
    """What the moved vectors add to each cluster's count (place 0) and component sums."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        vectors = _matrix(batch["vector"], np.int64)
        vectors = np.column_stack((np.ones(len(vectors), np.int64), vectors))
        for column, sign in (("cluster", 1), ("before", -1)):
            at = batch[column].to_numpy()
            for k in np.unique(at[at >= 0]).tolist():
                totals[k] = totals.get(k, 0) + sign * vectors[at == k].sum(axis=0)
    for k, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(total), k)), pa.array(np.arange(len(total))), pa.array(total)],
            ["cluster", "place", "total"])


def cluster_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int = 64,
                    centroids: int = 8, rounds: int = 10, scale: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Each vector's id, ``cluster`` and squared ``distance`` to its centroid, and the centroids.

    Components are taken as ``floor(scale * x)``; vectors for which that is not
    possible (see :func:`whole_vector`) are left out. Centroids start as the
    vectors with the smallest hashes of ``seed`` and id, fewer if there are fewer vectors,
    and become the floor of their vectors' mean in every round; empty ones stay. Repeated
    rows count as often as they occur. Other columns are not used.

    The table is never shuffled: a round brings a count and a sum per centroid
    component to the driver. Every round's centroids go to each task.
    """
    spark = vectors.sparkSession
    points = vectors.select(
        F.col(f"`{id_column}`").alias("id"),
        whole_vector(F.col(f"`{vector_column}`"), dimensions, scale).alias("vector")).where("vector IS NOT NULL")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "vector").limit(centroids).select("vector").collect()
    history = [np.array([r.vector for r in first], np.int64).reshape(len(first), dimensions)]
    state = points.select(
        "id", "vector", F.lit(-1).alias("before"), F.lit(-1).alias("cluster"),
        F.array_repeat(F.lit(0).cast("bigint"), len(first)).alias("squares"),
        F.array_repeat(F.lit(0).cast("smallint"), len(first)).alias("computed"))
    schema = ", ".join([f"id {points.schema['id'].dataType.simpleString()}",
                        *(f"{name} {kind}" for name, kind in STATE.items())])

    def reassigned() -> DataFrame:
        return state.mapInArrow(_reassigner(spark.sparkContext.broadcast(np.array(history))), schema)

    sums = np.zeros((len(first), dimensions + 1), object)
    for number in range(1, rounds + 1):
        after = reassigned()
        after = (after.persist(StorageLevel.MEMORY_AND_DISK) if number % CHECKPOINT_ROUNDS
                 else after.checkpoint())
        moves = (after.where("before <> cluster").select("vector", "before", "cluster")
                 .mapInArrow(_sum_moves, "cluster bigint, place bigint, total bigint")
                 .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
        state.unpersist()
        state = after
        if not moves:
            break
        for k, place, total in moves:
            sums[k, place] += int(total)
        history.append(np.array([total[1:] // total[0] if total[0] else old
                                 for total, old in zip(sums, history[-1], strict=True)], np.int64))
    own = F.lit(history[-1].tolist())[F.col("cluster")] if len(first) else F.col("vector")
    apart = F.zip_with("vector", own, lambda x, c: (x - c) * (x - c))
    found = reassigned().select(
        F.col("id").alias(id_column), "cluster",
        F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, x: total + x).alias("distance")).checkpoint()
    state.unpersist()
    return found, history[-1]


def clusters_of_embeddings(spark: SparkSession, src_dir: str) -> DataFrame:
    """Cluster and distance of every usable embedding, with the clusters' and the whole inertia."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{src_dir}/embeddings.parquet"), "vec_id", "embedding")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()),
          hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for k, centroid in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "distance", *clusters.columns)
