"""Documents linked by the Jaccard similarity of their word shingles.

The shingles of a document are hashed into groups, and the counts of the groups
are a point. Two sets cannot share more shingles than the sum of the smaller
count of each group, so an R-tree over such points rules out whole boxes of
documents before any pair is compared; pairs that survive are verified on
their full sets.

An R-tree works within one task, so documents are first brought together:
those whose smallest shingle hashes agree in one of ``BANDS`` bands form blocks.
A pair at 80 per cent misses all bands with a probability of about 3 in 10**8. Blocks
chain documents that have little in common, so a heavy block is taken apart
into the documents of each band value. Where even those are heavy, they are cut
into chunks of bounded weight: the smallest document goes to every chunk, and then only
documents that were not linked to it, even through others, are compared with
all other chunks. Links inside one component add nothing, so a chunk returns
at most one link for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.documents import documents, stored, without
from keyflow.llm.graph import components
from keyflow.llm.hashing import mixed, run_hashes, slices, word_hashes

BANDS, BAND_ROWS = 24, 3
GROUPS = 64
LEAF = 32
#: Shingles that one task compares at a time.
CHUNK_SHINGLES = 1_000_000


def shingle_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    hashes, counts = word_hashes(texts, lower=True)
    start = 0
    for n in counts:
        own = hashes[start:start + n]
        start += n
        yield np.unique(run_hashes(own, min(n, words))) if n else own


def _profiles(words: int):
    """Set size, set digest and band keys of every document."""
    rng = np.random.default_rng(5)
    factors = rng.integers(1, 2 ** 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"], words))
            size = np.array([len(s) for s in sets])
            held = np.flatnonzero(size)
            out = pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n_shingles": size, "digest": None, "keys": None})
            if len(held):
                every = np.concatenate(sets)
                starts = (np.cumsum(size) - size)[held]
                lows = np.stack([np.minimum.reduceat(every * f, starts) for f in factors], axis=1).reshape(-1, BANDS, BAND_ROWS)
                keys = mixed(lows[..., 0] + mixed(lows[..., 1] + mixed(lows[..., 2] + np.arange(BANDS, dtype=np.uint64))))
                sums = [np.add.reduceat(mixed(every ^ f), starts) for f in factors[:2]]
                out["digest"] = out["digest"].astype(object)
                out.loc[held, "digest"] = [f"{a:x}.{b:x}" for a, b in zip(*(s.tolist() for s in sums))]
                out["keys"] = [[] for _ in size]
                for row, own in zip(held.tolist(), keys.view(np.int64)):
                    out.at[row, "keys"] = own
            yield out

    return profile


class CountTree:
    """An R-tree of two levels over the shingle counts of documents, which are ordered by set size."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.points = np.stack([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)
        edges = np.arange(0, len(sets), LEAF)
        self.upper = np.maximum.reduceat(self.points, edges)
        self.least = np.minimum.reduceat(self.sizes, edges)
        self.percent = percent

    def near(self, i: int) -> np.ndarray:
        """Documents before ``i`` whose counts allow the similarity."""
        def possible(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            shared = np.minimum(points, self.points[i]).sum(axis=1)
            return (100 + self.percent) * shared >= self.percent * (sizes + self.sizes[i])

        boxes = np.flatnonzero(possible(self.upper[:i // LEAF + 1], self.least[:i // LEAF + 1]))
        rows = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
        rows = rows[rows < i]
        return rows[possible(self.points[rows], self.sizes[rows])]


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents as all pairs above the similarity would.

    Each document but the smallest of its group has one, to that smallest: the fewer steps
    lie between documents, the fewer turns it takes to join the links of all tasks.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[k] for k in order]
    tree = CountTree(sets, percent)
    offsets = np.concatenate([[0], np.cumsum(tree.sizes)])
    vocabulary, places = np.unique(np.concatenate(sets), return_inverse=True)
    seen = np.zeros(len(vocabulary), np.int64)
    group = np.arange(len(ids))
    for i in range(1, len(ids)):
        near = tree.near(i)
        if not len(near):
            continue
        seen[places[offsets[i]:offsets[i + 1]]] = 1
        cells = np.concatenate([places[offsets[j]:offsets[j + 1]] for j in near])
        shared = np.add.reduceat(seen[cells], np.concatenate([[0], np.cumsum(tree.sizes[near])[:-1]]))
        seen[places[offsets[i]:offsets[i + 1]]] = 0
        for j in near[100 * shared >= percent * (tree.sizes[near] + tree.sizes[i] - shared)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
    smallest = pd.Series(ids).groupby(group).transform("min")
    return [(int(a), int(b)) for a, b in zip(ids, smallest) if a != b]


def _links(texts: DataFrame, blocks: DataFrame, everywhere: Column, percent: int, words: int, chunk_shingles: int) -> DataFrame:
    """Links ``a, b`` between documents of the same block; ``blocks`` has ``doc_id, n_shingles, block, weight``.

    Blocks above the weight of a chunk are cut. A document meets its own chunk, or
    the whole block where ``everywhere`` is true.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id")
        sets = [s for part in slices([rows]) for s in shingle_sets(part["text"], words)]
        return pd.DataFrame(linked(rows["doc_id"].to_numpy(), sets, percent), columns=["a", "b"], dtype="int64")

    chunks = F.ceil(F.col("weight") / chunk_shingles).cast("int")
    own = F.array(F.pmod(F.xxhash64("doc_id"), chunks).cast("int"))
    placed = blocks.select("doc_id", "n_shingles", "block", F.explode(
        F.when(everywhere, F.sequence(F.lit(0), chunks - 1)).otherwise(own)).alias("chunk"))
    shards = int((placed.agg(F.sum("n_shingles")).first()[0] or 0) // chunk_shingles) * 2 + 12
    places = placed.select("doc_id", F.pmod(F.xxhash64("block", "chunk"), F.lit(shards)).alias("shard")).distinct()
    # A shuffle at every size: how many documents have near copies is not known in advance.
    return stored(texts.join(places.hint("merge"), "doc_id").groupBy("shard").applyInPandas(compare, "a long, b long"), "similar")


def similar_groups(docs: DataFrame, percent: int = 80, words: int = 5, chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """The group of near duplicates of every row: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` per cent of their union; ``component_id`` is the smallest id
    that can be reached over links. A text of fewer words is one shingle; null
    texts and texts without words have none and are linked with nothing. Rows that
    repeat an id should repeat its text; rows without an id form no group and have
    a null component.
    """
    texts = docs.select("doc_id", "text")
    profiles = stored(texts.mapInPandas(
        _profiles(words), "doc_id long, n_shingles long, digest string, keys array<long>"), "similar")
    same = profiles.filter("doc_id is not null and digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"), F.first("n_shingles").alias("n_shingles"))
    same = stored(same, "similar")

    keyed = same.select("first_id", F.explode("keys").alias("key"))
    met = keyed.join(keyed.groupBy("key").agg(F.min("first_id").alias("low")), "key").filter("first_id > low")
    chained = components(met.select(F.col("first_id").alias("a"), F.col("low").alias("b")))
    members = (chained.select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
               .union(chained.select("component", "component").distinct())
               .join(same.select(F.col("first_id").alias("doc_id"), "n_shingles", "keys"), "doc_id"))
    weights = members.groupBy("block").agg(F.sum("n_shingles").alias("weight"))
    sized = stored(members.join(weights, "block"), "similar")

    heavy = F.col("weight") > chunk_shingles
    by_key = sized.filter(heavy).select("doc_id", "n_shingles", F.explode("keys").alias("block"))
    blocks = sized.filter(~heavy).select("doc_id", "n_shingles", "block").union(by_key)
    firsts = blocks.groupBy("block").agg(
        F.min("doc_id").alias("first"), F.sum("n_shingles").alias("weight"), F.count("*").alias("docs")).filter("docs > 1")
    blocks = stored(blocks.join(firsts, "block"), "similar")
    links = _links(texts, blocks, F.col("doc_id") == F.col("first"), percent, words, chunk_shingles)
    groups = components(links)

    cut = blocks.filter(heavy)
    if not cut.isEmpty():
        reached = cut.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        open_blocks = reached.groupBy("block").agg(
            F.min_by("component", "doc_id").alias("of_first"), F.count_distinct("component").alias("parts")).filter("parts > 1")
        more = _links(texts, reached.join(open_blocks, "block"), F.col("component") != F.col("of_first"),
                      percent, words, chunk_shingles)
        groups = components(links.union(more))

    return (profiles.join(same.select("digest", "first_id"), "digest", "left")
            .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component", "first_id", "doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are equal to at least 85 per cent."""
    return similar_groups(documents(spark, data_dir), percent=85, words=4)


def drop_similar(docs: DataFrame) -> DataFrame:
    """The documents less all but the smallest id of each group of near duplicates."""
    return without(docs, lambda rows: similar_groups(rows).filter("doc_id <> component_id"))
