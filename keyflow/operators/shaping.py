"""Traffic shaping and burst measures as parallel window algebra.

Both operators split each key's timeline into fixed time chunks so that one
key with a large share of the traffic is spread over many groups; the pieces
are joined by a small per-(key, chunk) table whose size grows with the time
span, not with the number of requests.

FIFO departures at constant service gap ``T``:
``dep_n = max(t_n, dep_{n-1} + T) = n*T + max_{j<=n}(t_j - j*T)`` with ``n``
the 1-based position of the request in its key's order. Positions and the
running maximum are computed inside each chunk and shifted by per-chunk
offsets and prior maxima; all arithmetic is in exact integer microseconds.

Trailing counts over a closed span ``[t - W, t]``: each row is placed in its
own width-W time bucket and copied into the next bucket's group, so every
group holds all rows any of its own rows can see, and a range frame counts
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.timecols import US_PER_HOUR, micros


def fifo_departures(df: DataFrame, keys: Sequence[str], ts: str, id_col: str, gap_us: int,
                    chunk_us: int = US_PER_HOUR) -> DataFrame:
    """Adds ``departure_us`` and ``wait_us`` for a per-key FIFO served every ``gap_us``.

    Requests of a key are served in order (``ts``, ``id_col``); the first one
    departs at its arrival. Nothing is dropped.
    """
    if gap_us < 0 or chunk_us <= 0:
        raise ValueError("gap must be non-negative and the chunk positive")
    t = micros(ts)
    gap = F.lit(gap_us)
    in_chunk = Window.partitionBy(*keys, "_c").orderBy("_t", id_col)
    rows = (df.withColumn("_t", t)
            .withColumn("_c", F.floor(t / F.lit(chunk_us)).cast("bigint"))
            .withColumn("_rn", F.row_number().over(in_chunk).cast("bigint"))
            .withColumn("_u", F.col("_t") - F.col("_rn") * gap)
            .withColumn("_umax", F.max("_u").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))))
    by_key = Window.partitionBy(*keys).orderBy("_c")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy(*keys, "_c").agg(F.count(F.lit(1)).alias("_cnt"), F.max("_u").alias("_cmax"))
              .withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("bigint"))
              .withColumn("_v", F.col("_cmax") - F.col("_off") * gap)
              .withColumn("_prior", F.max("_v").over(before))
              .select(*keys, "_c", "_off", "_prior"))
    joined = rows.join(chunks, [*keys, "_c"])
    local = F.col("_umax") - F.col("_off") * gap
    best = F.greatest(local, F.coalesce(F.col("_prior"), local))
    dep = (F.col("_off") + F.col("_rn")) * gap + best
    return (joined.withColumn("departure_us", dep)
            .withColumn("wait_us", F.col("departure_us") - F.col("_t"))
            .drop("_t", "_c", "_rn", "_u", "_umax", "_off", "_prior"))


def trailing_counts(df: DataFrame, keys: Sequence[str], t_us: Column, width_us: int,
                    flags: Sequence[str]) -> DataFrame:
    """Adds ``<flag>_burst`` for each boolean column of ``flags``.

    It is the number of rows of the same key that have the flag and a time in ``[t - width, t]``.
    """
    if width_us <= 0:
        raise ValueError("width must be positive")
    own = F.floor(F.col("_t") / F.lit(width_us)).cast("bigint")
    w = Window.partitionBy(*keys, "_b").orderBy("_t").rangeBetween(-width_us, 0)
    return (df.withColumn("_t", t_us).withColumn("_b", F.explode(F.array(own, own + 1)))
            .withColumns({f"{f}_burst": F.count_if(f).over(w) for f in flags})
            .filter(F.col("_b") == own)
            .drop("_t", "_b"))


def peak_trailing_count(df: DataFrame, keys: Sequence[str], t_us: Column, width_us: int,
                        out: str = "peak") -> DataFrame:
    """Per key, the largest trailing count over its rows."""
    slim = df.select(*keys, t_us.alias("_tt"), F.lit(True).alias("_row"))
    return (trailing_counts(slim, keys, F.col("_tt"), width_us, ["_row"])
            .groupBy(*keys).agg(F.max("_row_burst").alias(out)))
