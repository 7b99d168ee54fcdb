"""Count-Min sketches as tables, and Misra-Gries heavy-hitter summaries.

A Count-Min sketch here is a DataFrame ``(row_idx, bucket, cnt)`` holding only
the non-zero cells. Building it is an aggregation keyed by the cell, so the
map-side partial aggregate of each task holds at most ``width * depth`` keys
whatever the data volume; two sketches of the same shape merge by union and
sum; point estimates are an equi-join on the cell followed by a ``min``.

Cell ``(r, b)`` counts the rows whose item hashes to bucket ``b`` in row ``r``.
Two cell hashes are offered, both taking the row number with the item so the
rows are independent:

* ``md5`` (default): ``b = md5_u32(str(r) + ':' + item) mod width``. Any engine
  with MD5 can rebuild or probe such a sketch, so it is the choice for sketch
  tables that are published, merged or compared elsewhere.
* ``xxhash64``: ``b = pmod(xxhash64(r, item), width)``, Spark's built-in
  64-bit hash with its fixed seed, several times cheaper per cell. Sketches
  built this way merge with each other, but only Spark can probe them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.hashing import md5_u32


CELL_HASHES = ("md5", "xxhash64")


@dataclass(frozen=True)
class SketchShape:
    width: int
    depth: int
    cell_hash: str = "md5"

    def __post_init__(self) -> None:
        if self.width < 1 or self.depth < 1:
            raise ValueError("sketch width and depth must be positive")
        if self.cell_hash not in CELL_HASHES:
            raise ValueError(f"cell_hash must be one of {CELL_HASHES}")

    @staticmethod
    def from_error(eps: float, confidence: float, cell_hash: str = "md5") -> SketchShape:
        """Width ``ceil(e / eps)`` and depth ``ceil(ln(1 / (1 - confidence)))``."""
        if not 0 < eps < 1 or not 0 < confidence < 1:
            raise ValueError("eps and confidence must lie strictly between 0 and 1")
        return SketchShape(math.ceil(math.e / eps), math.ceil(math.log(1.0 / (1.0 - confidence))), cell_hash)


def cell_bucket(row_idx: Column, item: Column, width: int, cell_hash: str = "md5") -> Column:
    """Bucket of ``item`` in sketch row ``row_idx``."""
    if cell_hash == "xxhash64":
        return F.pmod(F.xxhash64(row_idx, item), F.lit(width)).cast("int")
    return F.pmod(md5_u32(F.concat(row_idx.cast("string"), F.lit(":"), item)), F.lit(width)).cast("int")


def _exploded(df: DataFrame, item_col: str, shape: SketchShape, keep: Sequence[str]) -> DataFrame:
    """One row per (input row, sketch row) with its cell; rows with a null item are dropped.

    Build and estimate share this step, so when both start from the same
    counts their plans agree and the counts are computed once.
    """
    rows = F.explode(F.sequence(F.lit(0), F.lit(shape.depth - 1))).alias("row_idx")
    src = df.filter(F.col(item_col).isNotNull())
    out = src.select(*keep, F.col(item_col).alias("_item"), rows)
    return out.withColumn("bucket", cell_bucket(F.col("row_idx"), F.col("_item"), shape.width, shape.cell_hash))


def build(df: DataFrame, item_col: str, shape: SketchShape, groups: Sequence[str] = (),
          weight_col: str | None = None) -> DataFrame:
    """Sketch table of the items of ``df``, one sketch per ``groups`` value.

    Each input row adds one (or ``weight_col``) to one cell per sketch row.
    Rows with a null item are ignored.
    """
    keep = list(groups) + ([weight_col] if weight_col else [])
    cells = _exploded(df, item_col, shape, keep)
    weight = F.sum(weight_col).cast("bigint") if weight_col else F.count(F.lit(1))
    return cells.groupBy(*groups, "row_idx", "bucket").agg(weight.alias("cnt"))


def build_from_counts(counts: DataFrame, item_col: str, count_col: str, shape: SketchShape,
                      groups: Sequence[str] = ()) -> DataFrame:
    """Sketch table from exact per-item counts ``(groups…, item, count)``.

    Equal to :func:`build` over the rows the counts were taken from, but the
    cell hash runs once per distinct item and sketch row instead of once per
    input row; under a Zipf-like item mix that is far fewer hashes.
    """
    return build(counts, item_col, shape, groups, weight_col=count_col)


def merge(*sketches: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Cell-wise sum of sketches of the same shape."""
    if not sketches:
        raise ValueError("nothing to merge")
    union = sketches[0]
    for s in sketches[1:]:
        union = union.unionByName(s)
    return union.groupBy(*groups, "row_idx", "bucket").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def estimate(sketch: DataFrame, items: DataFrame, item_col: str, shape: SketchShape,
             groups: Sequence[str] = (), est_col: str = "est", carry: Sequence[str] = ()) -> DataFrame:
    """Point estimate (minimum over the sketch rows) for each row of ``items``.

    ``items`` should hold each (group, item) once; null items get no row. An
    item none of whose cells was hit gets 0. ``carry`` columns of ``items`` (one value per item, such as
    its exact count) are passed through; when the sketch was built from the
    same counts, both sides then share one plan and its shuffle is reused.
    """
    probes = _exploded(items, item_col, shape, [*groups, *carry])
    joined = probes.join(sketch, on=[*groups, "row_idx", "bucket"], how="left")
    return (joined.groupBy(*groups, "_item", *carry)
            .agg(F.min(F.coalesce(F.col("cnt"), F.lit(0))).cast("bigint").alias(est_col))
            .withColumnRenamed("_item", item_col))


def misra_gries(df: DataFrame, item_col: str, counters: int, est_col: str = "est") -> DataFrame:
    """Mergeable Misra-Gries summary: candidate heavy items with upper-bound counts.

    Every task streams its Arrow batches through a summary of at most
    ``counters`` entries (plus one batch of transient counts), so memory per
    task is bounded whatever the skew. The task summaries are then added per
    item. ``est`` is the summed counter plus the total amount all summaries
    subtracted, so ``true <= est <= true + n / (counters + 1)``; an item absent
    from the output has a true count of at most ``n / (counters + 1)``.
    """
    if counters < 1:
        raise ValueError("counters must be at least 1")
    k = int(counters)
    schema = T.StructType([
        T.StructField("item", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("dec", T.LongType()),
    ])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[str, int] = {}
        dec = 0
        for pdf in batches:
            for item, c in pdf["item"].value_counts(dropna=True).items():
                summary[item] = summary.get(item, 0) + int(c)
            if len(summary) > k:
                cut = sorted(summary.values(), reverse=True)[k]
                summary = {i: v - cut for i, v in summary.items() if v > cut}
                dec += cut
        items = list(summary)
        yield pd.DataFrame({"item": items + [None],
                            "cnt": [summary[i] for i in items] + [0],
                            "dec": [0] * len(items) + [dec]})

    # Row order inside a shuffled partition is not fixed, so the summaries are
    # materialized once (at most counters rows per task) before both uses.
    parts = df.select(F.col(item_col).alias("item")).mapInPandas(summarize, schema).checkpoint()
    slack = parts.select(F.sum("dec")).scalar()
    return (parts.filter(F.col("item").isNotNull())
            .groupBy("item").agg(F.sum("cnt").alias("_c"))
            .select(F.col("item").alias(item_col), (F.col("_c") + slack).cast("bigint").alias(est_col)))
