"""Last-write-wins key-value state from an append-only put log.

The current value of a key is the value of its latest put. Replaying a log
is an aggregation by key with ``max_by`` on the put order, which has a
map-side partial step: a key written millions of times is reduced to one
candidate per task before the shuffle.

Lookups as of a time are a per-key as-of join. To keep a much-written key
from landing in one task, the timeline is cut into day chunks: inside a
(key, day) group a running ``last`` over puts and probes ordered by time
answers from the same day, and a small per-(key, day) table of each day's
last put answers from earlier days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.timecols import US_PER_DAY, US_PER_MINUTE, micros

PUT_ORDER = ("put_ts", "seq")
GENERATION_ORDER = ("generation", "seq")


def latest(puts: DataFrame, key: str = "key", order: Sequence[str] = PUT_ORDER,
           values: Sequence[str] = ("value", "seq", "put_ts"), where: Column | None = None,
           prefix: str = "") -> DataFrame:
    """One row per key with the ``values`` of its latest put by ``order``.

    With ``where``, only puts satisfying it compete; keys with none of them
    get nulls. Output columns are ``prefix + value`` for each value.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    if where is not None:
        ordering = F.when(where, ordering)
    best = F.max_by(F.struct(*[F.col(v) for v in values]), ordering).alias("_best")
    return puts.groupBy(key).agg(best).select(key, *[F.col(f"_best.{v}").alias(prefix + v) for v in values])


def read_amplification(probes: DataFrame, puts: DataFrame, key: str = "key",
                       generation: str = "generation") -> DataFrame:
    """Adds ``found_in_generation`` and ``generations_read`` to each probe.

    A lookup reads flush generations from the newest down and stops at the
    first that holds the key, so a key whose newest put lies in generation
    ``g`` costs ``G - g + 1`` reads, ``G`` being the newest generation of the
    log; a key in no generation costs all ``G``. Generations are numbered
    1..G without gaps. The per-key newest generation is an aggregation with a
    map-side partial step, so a much-written key is one row per task before
    the shuffle; ``G`` is a scalar subquery.
    """
    newest = puts.groupBy(key).agg(F.max(generation).cast("bigint").alias("found_in_generation"))
    top = newest.select(F.max("found_in_generation")).scalar()
    # An absent key counts as found in generation 1: all G generations are read.
    reads = top - F.coalesce(F.col("found_in_generation"), F.lit(1)) + F.lit(1)
    return probes.join(newest, key, "left").withColumn("generations_read", reads.cast("bigint"))


def lookup(probes: DataFrame, snapshot: DataFrame, key: str = "key") -> DataFrame:
    """Left join of probes to a snapshot on the exact key; absent keys give nulls."""
    return probes.join(snapshot, key, "left")


def hot_keys(keyed: DataFrame, key: str = "key", hot_rows: int = 100_000, max_hot_keys: int = 10_000) -> DataFrame:
    """Keys of ``keyed`` with at least ``hot_rows`` rows and a ``1 / max_hot_keys`` share.

    At most ``max_hot_keys`` keys qualify, so the result may be broadcast.
    Counting is a partial aggregation; duplicates in ``keyed`` only make a
    key look hotter, which changes how work is cut, never a result.
    """
    if hot_rows < 1 or max_hot_keys < 1:
        raise ValueError("hot_rows and max_hot_keys must be positive")
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    threshold = F.greatest(F.lit(hot_rows), F.ceil(total / F.lit(max_hot_keys)))
    return counts.filter(F.col("_n") >= threshold).select(key)


def lookup_as_of(probes: DataFrame, puts: DataFrame, probe_time: str = "asked_at", key: str = "key",
                 chunk_us: int = US_PER_DAY, hot_chunk_us: int = US_PER_MINUTE, hot_rows: int = 100_000,
                 max_hot_keys: int = 10_000, hot: DataFrame | None = None) -> DataFrame:
    """For each probe, the value of the key's latest put with ``put_ts <= probe_time``.

    Puts order by (``put_ts``, ``seq``); a put at exactly the probe time counts.
    Adds ``value`` (null when no such put exists) to the probe rows.

    Keys with at least ``hot_rows`` puts and probes (and at least a
    ``1 / max_hot_keys`` share of them, so the broadcast list of hot keys
    has at most ``max_hot_keys`` rows) are cut into ``hot_chunk_us`` chunks
    instead of ``chunk_us`` ones, so no single (key, chunk) group grows with a
    hot key's traffic. Each key uses one chunk width throughout. ``hot`` may
    give the hot keys (see :func:`hot_keys`), for instance counted on raw
    input that is cheaper to scan.
    """
    if chunk_us <= 0 or hot_chunk_us <= 0:
        raise ValueError("chunk widths must be positive")
    p = probes.withColumn("_t", micros(probe_time))
    u = puts.select(key, "value", "seq", micros("put_ts").alias("_t"))
    if hot is None:
        hot = hot_keys(u.select(key).unionByName(p.select(key)), key, hot_rows, max_hot_keys)
    hot = hot.select(key, F.lit(hot_chunk_us).alias("_w"))

    def chunked(df: DataFrame) -> DataFrame:
        width = F.coalesce(F.col("_w"), F.lit(chunk_us))
        return (df.join(F.broadcast(hot), key, "left")
                .withColumn("_d", F.floor(F.col("_t") / width).cast("bigint")).drop("_w"))

    p, u = chunked(p), chunked(u)
    # Same day: puts sort before probes at equal time, then by seq.
    same = (u.select(key, "_d", "_t", F.lit(0).alias("_kind"), "seq", "value", F.lit(None).cast("long").alias("_pid"))
            .unionByName(p.select(key, "_d", "_t", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("seq"),
                                  F.lit(None).cast("string").alias("value"), F.col("probe_id").alias("_pid"))))
    w = (Window.partitionBy(key, "_d").orderBy("_t", "_kind", "seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = (same.withColumn("_same", F.last(F.when(F.col("_kind") == 0, F.struct("value")),
                                              ignorenulls=True).over(w))
            .filter(F.col("_kind") == 1).select(F.col("_pid").alias("probe_id"), "_same"))
    # Earlier days: each day's last put, carried forward to the probe days.
    days = u.groupBy(key, "_d").agg(F.max_by(F.struct("value"), F.struct("_t", "seq")).alias("_v"))
    probe_days = p.select(key, "_d").distinct()
    carry = (days.select(key, "_d", F.lit(0).alias("_kind"), "_v")
             .unionByName(probe_days.select(key, "_d", F.lit(1).alias("_kind"),
                                            F.lit(None).cast("struct<value:string>").alias("_v"))))
    wd = (Window.partitionBy(key).orderBy("_d", F.col("_kind").desc())
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (carry.withColumn("_before", F.last("_v", ignorenulls=True).over(wd))
               .filter(F.col("_kind") == 1).select(key, "_d", "_before"))
    out = (p.join(same, "probe_id", "left").join(earlier, [key, "_d"], "left")
           .withColumn("value", F.when(F.col("_same").isNotNull(), F.col("_same.value"))
                       .otherwise(F.col("_before.value"))))
    return out.drop("_t", "_d", "_same", "_before")
