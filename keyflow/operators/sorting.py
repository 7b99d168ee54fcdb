"""Total order and positions over integer values, computed in parallel.

Positions in a total order are a running count, which a window without
partitioning would compute in a single task. Instead the value range is cut
into ``buckets`` ranges with explicit bounds taken once from approximate
quantiles: each row falls in one range (a binary search in the JVM), rows are
numbered inside their range, and per-range counts give the offsets. The
bounds are a fixed list, so every pass over the data sees the same ranges.

Many rows may share one value (0, -1, the extremes). The order key therefore
appends 20 bits of a hash of each row's identity below the value, so a
frequent value spreads over many ranges; rows with equal values still take
consecutive positions, in an arbitrary order among themselves.

Positions within groups (e.g. one run per source file) use the same global
ranges: counts per (group, range) give each group's offsets, so one huge
group is still spread over all ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIE_BITS = 20
VALUE_OFFSET = 2 ** 31


def order_key(value: Column, identity: Sequence[Column]) -> Column:
    """Non-negative long below 2**52 ordering by value, then by a hash of ``identity``."""
    tie = F.xxhash64(*identity).bitwiseAND(F.lit((1 << TIE_BITS) - 1))
    return F.shiftleft(value.cast("bigint") + F.lit(VALUE_OFFSET), TIE_BITS) + tie


def range_splits(keyed: DataFrame, key: str, buckets: int) -> list[float]:
    """Bucketizer splits from approximate quantiles of ``key`` (at most ``buckets`` ranges)."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    inner: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        row = keyed.select(F.percentile_approx(key, probs, max(10_000, 20 * buckets)).alias("q")).first()
        if row is not None and row["q"] is not None:
            inner = sorted({float(q) for q in row["q"]})
    # Keys are non-negative; a split at 0 keeps the list valid for one range.
    return [float("-inf")] + (inner or [0.0]) + [float("inf")]


def with_positions(df: DataFrame, value: str, identity: Sequence[str], groups: Sequence[str] = (),
                   buckets: int | None = None, out: str = "position", range_out: str | None = None) -> DataFrame:
    """Adds ``out``: 1-based place of each row in ascending ``value`` order within ``groups``.

    Positions run 1..n per group without gaps; equal values take consecutive
    positions. ``identity`` columns identify a row (they only spread ties).
    With ``range_out``, each row also keeps the number of its value range:
    ranges hold consecutive positions, and all rows of a range sit in the
    same partition of the result.
    """
    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_k", order_key(F.col(value), [F.col(c) for c in identity]))
    splits = range_splits(keyed, "_k", n_buckets)
    bucketed = Bucketizer(splits=splits, inputCol="_kd", outputCol="_bd").transform(
        keyed.withColumn("_kd", F.col("_k").cast("double"))
    ).withColumn("_b", F.col("_bd").cast("int")).drop("_kd", "_bd")
    counts = bucketed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint")).drop("_n")
    if not groups:
        offsets = F.broadcast(offsets)
    inside = Window.partitionBy(*groups, "_b").orderBy("_k")
    ranked = bucketed.withColumn("_rn", F.row_number().over(inside))
    result = (ranked.join(offsets, [*groups, "_b"])
              .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint")))
    if range_out:
        result = result.withColumnRenamed("_b", range_out)
    return result.drop("_k", "_b", "_rn", "_off")


def write_in_order(df: DataFrame, path: str, order_col: str = "position", range_col: str | None = None,
                   files: int | None = None) -> None:
    """Write ``df`` so that reading its files in path order gives ``order_col`` ascending.

    With ``range_col`` (the ranges of :func:`with_positions`), each range goes
    to its own folder ``<range_col>=0000000042`` as one sorted file, with no
    further shuffle or sampling pass. Otherwise the rows are range-partitioned
    on ``order_col`` first, which samples the input once more.
    """
    if range_col:
        padded = F.lpad(F.col(range_col).cast("string"), 10, "0")
        (df.withColumn(range_col, padded).sortWithinPartitions(range_col, order_col)
         .write.mode("errorifexists").partitionBy(range_col).parquet(path))
        return
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, order_col).sortWithinPartitions(order_col).write.mode("errorifexists").parquet(path)
