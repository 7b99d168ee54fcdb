"""Exact Lloyd clustering of vectors whose columns are spread over tasks.

Vectors are stored as blocks: a run of columns of a few thousand vectors. A task
measures its blocks against the same columns of the centroids, and the partial squared
distances of a vector's blocks are added up, which gives its nearest centroid. The
numbers of the nearest centroids go back to the blocks, where each run of columns adds up
its part of the new centroids. No task needs whole vectors, and only the centroids,
whose size is fixed, pass through the driver. All numbers are whole, so results
do not depend on the order of additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.documents import stored
from keyflow.sources.tables import read_table

#: Components beyond this count as this much, so that squared distances fit 64 bits.
LARGEST = 2 ** 26
BLOCK_COLUMNS = 16
#: Stands for a missing id inside blocks, where ids are plain numbers.
NO_ID = -2 ** 63
#: Partial distances of one block of vectors take about this many numbers.
BLOCK_DISTANCES = 160_000


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, vector``: the vectors of just ``size`` finite components, each ``floor(scale * x)``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return vectors.filter((F.size("embedding") == size) & finite).select("vec_id", whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes with ``seed``, in that order.

    Vectors without an id are never taken; of rows that repeat an id, each may be.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.filter("vec_id is not null").orderBy(order, "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def column_blocks(vectors: DataFrame, size: int, k: int) -> DataFrame:
    """Stored blocks ``pack, block, ids, vectors``: the vectors of a pack, one run of columns in each row.

    ``ids`` stands in the first block only.
    """
    pack_rows = max(1, BLOCK_DISTANCES // k)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), pack_rows):
                part = batch.iloc[start:start + pack_rows]
                matrix = np.stack(part["vector"].to_numpy()).astype("<i4")
                yield pd.DataFrame([
                    (int(part["row"].iloc[0]), b, None if b else part["vec_id"].tolist(), matrix[:, at:at + BLOCK_COLUMNS].tobytes())
                    for b, at in enumerate(range(0, size, BLOCK_COLUMNS))], columns=["pack", "block", "ids", "vectors"])

    # The number of a pack is that of its first row; it is settled once the blocks are stored.
    numbered = vectors.select(F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"), "vector",
                              F.monotonically_increasing_id().alias("row"))
    return stored(numbered.mapInPandas(cut, "pack long, block int, ids array<long>, vectors binary"), "vector-blocks")


def _columns(block: int, data: bytes, size: int) -> tuple[slice, np.ndarray]:
    """The place of a block's columns in a vector, and their numbers."""
    place = slice(block * BLOCK_COLUMNS, min(size, (block + 1) * BLOCK_COLUMNS))
    return place, np.frombuffer(data, "<i4").reshape(-1, place.stop - place.start).astype(np.int64)


def nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``pack, clusters, distances``: the nearest centroid of each vector of a pack and its squared distance.

    Of equally near centroids the one with the smallest number is taken.
    """
    k, size = centroids.shape

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack, block, data in zip(batch["pack"], batch["block"], batch["vectors"]):
                place, own = _columns(block, data, size)
                there = centroids[:, place]
                partial = (own ** 2).sum(axis=1)[:, None] - 2 * (own @ there.T) + (there ** 2).sum(axis=1)
                yield pd.DataFrame({"pack": [pack], "partial": [partial.astype("<i8").tobytes()]})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, "<i8") for p in parts["partial"]).reshape(-1, k)
        return pd.DataFrame({"pack": parts["pack"].iloc[:1], "clusters": [total.argmin(axis=1).astype("<i4").tobytes()],
                             "distances": [total.min(axis=1).tolist()]})

    return (blocks.select("pack", "block", "vectors").mapInPandas(measure, "pack long, partial binary")
            .groupBy("pack").applyInPandas(add_up, "pack long, clusters binary, distances array<long>"))


def moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of its vectors, rounded down; one without vectors stays."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data, clusters in zip(batch["block"], batch["vectors"], batch["clusters"]):
                place, own = _columns(block, data, size)
                cluster = np.frombuffer(clusters, "<i4")
                order = np.argsort(cluster, kind="stable")
                present, start = np.unique(cluster[order], return_index=True)
                into = sums.setdefault(block, np.zeros((k, place.stop - place.start), np.int64))
                into[present] += np.add.reduceat(own[order], start, axis=0)
                counts[block] = counts.get(block, 0) + np.bincount(cluster, minlength=k)
        rows = [(b, c, int(counts[b][c]), sums[b][c].tolist()) for b in sums for c in np.flatnonzero(counts[b])]
        yield pd.DataFrame(rows, columns=["block", "cluster", "n", "sums"])

    parts = (blocks.select("pack", "block", "vectors").join(assigned.select("pack", "clusters"), "pack")
             .mapInPandas(add_up, "block int, cluster int, n long, sums array<long>"))
    total = parts.select("block", "cluster", "n", F.posexplode("sums").alias("col", "part")).groupBy(
        "block", "cluster", "col").agg(F.sum("part").alias("s"), F.sum("n").alias("n"))
    out = centroids.copy()
    # As many rows as the centroids have components.
    for block, cluster, col, mean in total.select("block", "cluster", "col", F.expr("(s - pmod(s, n)) div n")).collect():
        out[cluster, block * BLOCK_COLUMNS + col] = mean
    return out


def clusters(vectors: DataFrame, size: int = 64, scale: int = 256, k: int = 40, seed: int = 2, rounds: int = 5) -> DataFrame:
    """The cluster of every vector of ``vectors`` (``vec_id, embedding``) after ``rounds`` of Lloyd's algorithm.

    Vectors of another length, and those with a null or non-finite component, are left
    out. Returns ``vec_id, cluster, distance`` (squared, to the centroid),
    ``cluster_inertia`` and ``inertia`` (the distance summed over its cluster and over all)
    and ``centroid_sha256``. Rows that repeat an id are vectors of their own, other columns
    do not matter, and with fewer vectors than ``k`` each starts a centroid. Without any
    the result is empty.
    """
    kept = whole_vectors(vectors, size, scale)
    centroids = first_centroids(kept, k, seed)
    spark = vectors.sparkSession
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    blocks = column_blocks(kept, size, k)
    for _ in range(rounds):
        centroids = moved(blocks, nearest(blocks, centroids), centroids)

    def numbers(packs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in packs:
            for ids, own, distances in zip(batch["ids"], batch["clusters"], batch["distances"]):
                yield pd.DataFrame({"vec_id": ids, "cluster": np.frombuffer(own, "<i4"), "distance": distances})

    found = stored(blocks.filter("block = 0").select("pack", "ids").join(nearest(blocks, centroids), "pack")
                   .mapInPandas(numbers, "vec_id long, cluster int, distance long"), "vector-clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # At most one row for each centroid.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    of_cluster = spark.createDataFrame([(c, s, sum(r[1] for r in sums), digests[c]) for c, s in sums],
                                       "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(of_cluster), "cluster").select(
        F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the stored embeddings."""
    return clusters(read_table(spark, data_dir, "embeddings"))
