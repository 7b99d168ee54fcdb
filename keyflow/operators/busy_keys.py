"""Limiter decisions that spread a single busy key over many tasks.

An ordered fold takes a key's requests one after the other, so a client with a large
share of all traffic makes one long task. Each limiter has a way to cut such a key in time
with the same decisions:

* Buckets start from levels that chunks hand on (:mod:`keyflow.operators.bucket_scan`), all
  buckets in the same steps, and clock-aligned windows are apart anyway.
* A **sliding log** admits few requests of a busy key, and each is found by a search in the
  times alone. So one pass over a key's times, packed by intervals, names the times at which requests
  are admitted; the requests themselves are then decided apart for each time.
* An **anchored window** opens at the first request after the end of the window before.
  For a block of time, the last opening inside it is therefore a rising step function of the
  last opening before it. Blocks find their functions in parallel, the functions are applied in turn (a
  few numbers for each block), and then each block knows its openings. An aligned interval
  of the window's length holds at most one opening, so requests find their window by an
  equi-join, and a window admits its first requests.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.timecols import floor_micros, micros
from keyflow.operators import admission, bucket_scan, kvlog
from keyflow.operators.admission import AnchoredWindow, ClockWindow, Limiter, SlidingLog

#: Blocks of an anchored window's openings are this many windows long.
BLOCK_WINDOWS = 48


def sliding_log_decisions(df: DataFrame, limiter: SlidingLog, key: str = "client_key", ts: str = "ts",
                          id_col: str = "request_id", keep: Sequence[str] = (), out: str = "admitted") -> DataFrame:
    """Decisions of a sliding log for every row; only the times of a key come together in one task."""
    rows = df.withColumn("_t", micros(ts))
    packed = rows.groupBy(key, F.floor(F.col("_t") / F.lit(limiter.width)).alias("_piece")).agg(
        F.sort_array(F.collect_list("_t")).alias("times"))
    kind = df.schema[key].dataType.simpleString()

    def admitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, log = None, deque()
        for batch in batches:
            found = []
            for k, times in zip(batch[key], batch["times"]):
                if k != current:
                    current, log = k, deque(maxlen=limiter.limit)
                at = 0
                while at < len(times):
                    if len(log) == limiter.limit:
                        at = max(at, int(np.searchsorted(times, log[0] + limiter.width, side="right")))
                    if at < len(times):
                        log.append(int(times[at]))
                        found.append((k, log[-1]))
                        at += 1
            yield pd.DataFrame(found, columns=[key, "_t"])

    passed = (packed.repartition(key).sortWithinPartitions(key, "_piece").mapInPandas(admitted, f"{key} {kind}, _t long")
              .groupBy(key, "_t").agg(F.count(F.lit(1)).alias("_passed")))
    at_time = Window.partitionBy(key, "_t").orderBy(id_col)
    return rows.join(passed, [key, "_t"], "left").select(
        id_col, key, *[c for c in keep if c not in (id_col, key)],
        (F.row_number().over(at_time) <= F.coalesce("_passed", F.lit(0))).alias(out))


def _last_openings(times: np.ndarray, width: int) -> np.ndarray:
    """For a window opened at each of the ascending ``times``, the place of the last opening that follows from it."""
    after = np.searchsorted(times, times + width, side="right")
    after = np.where(after < len(times), after, np.arange(len(times)))
    while not np.array_equal(further := after[after], after):
        after = further
    return after


def anchored_openings(df: DataFrame, width_us: int, key: str = "client_key", ts: str = "ts",
                      block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``key, _piece, before, opened`` for every aligned interval of ``width_us`` with a request.

    ``opened`` is the time at which a window opens in the interval, if one does, and
    ``before`` that of the last one earlier.
    """
    block_us = block_windows * width_us
    times = df.select(key, micros(ts).alias("t")).distinct().withColumn("block", F.floor(F.col("t") / F.lit(block_us)))
    kind = df.schema[key].dataType.simpleString()

    def functions(group: pd.DataFrame) -> pd.DataFrame:
        at, block = np.sort(group["t"].to_numpy()), int(group["block"].iloc[0])
        # The window open at the start of the block ends within one width.
        first = at[:np.searchsorted(at, block * block_us + width_us, side="right") + 1]
        last = at[_last_openings(at, width_us)[:len(first)]]
        step = np.r_[last[1:] != last[:-1], True]
        return pd.DataFrame({key: group[key].iloc[:1], "block": [block], "upto": [first[step]], "last": [last[step]]})

    def applied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = opened = None
        for batch in batches:
            entries = []
            for k, upto, last in zip(batch[key], batch["upto"], batch["last"]):
                if k != current:
                    current, opened = k, None
                entries.append(opened)
                step = 0 if opened is None else np.searchsorted(upto, opened + width_us, side="right")
                opened = int(last[step]) if step < len(last) else opened
            yield pd.DataFrame({key: batch[key], "block": batch["block"], "entry": pd.array(entries, "Int64")})

    def openings(group: pd.DataFrame) -> pd.DataFrame:
        at, entry = np.sort(group["t"].to_numpy()), group["entry"].iloc[0]
        known = [] if pd.isna(entry) else [int(entry)]
        found = list(known)
        step = np.searchsorted(at, found[-1] + width_us, side="right") if found else 0
        while step < len(at):
            found.append(int(at[step]))
            step = np.searchsorted(at, found[-1] + width_us, side="right")
        pieces = np.unique(at // width_us)
        opened = {t // width_us: t for t in found[len(known):]}
        earlier = np.searchsorted(found, pieces * width_us) - 1
        return pd.DataFrame({key: [group[key].iloc[0]] * len(pieces), "_piece": pieces,
                             "before": pd.array([found[e] if e >= 0 else None for e in earlier], "Int64"),
                             "opened": pd.array([opened.get(p) for p in pieces.tolist()], "Int64")})

    entries = (times.groupBy(key, "block").applyInPandas(functions, f"{key} {kind}, block long, upto array<long>, last array<long>")
               .repartition(key).sortWithinPartitions(key, "block").mapInPandas(applied, f"{key} {kind}, block long, entry long"))
    return times.join(entries, [key, "block"]).groupBy(key, "block").applyInPandas(
        openings, f"{key} {kind}, _piece long, before long, opened long")


def anchored_decisions(df: DataFrame, limiter: AnchoredWindow, key: str = "client_key", ts: str = "ts",
                       id_col: str = "request_id", keep: Sequence[str] = (), out: str = "admitted",
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Decisions of an anchored window for every row: the first ``limit`` requests of each window pass."""
    openings = anchored_openings(df, limiter.width, key, ts, block_windows)
    rows = df.withColumn("_t", micros(ts)).withColumn("_piece", F.floor(F.col("_t") / F.lit(limiter.width)))
    window = F.when(F.col("_t") >= F.col("opened"), F.col("opened")).otherwise(F.col("before"))
    in_window = Window.partitionBy(key, "_window").orderBy("_t", id_col)
    return rows.join(openings, [key, "_piece"]).withColumn("_window", window).select(
        id_col, key, *[c for c in keep if c not in (id_col, key)], (F.row_number().over(in_window) <= limiter.limit).alias(out))


def _cut(df: DataFrame, limiters: Mapping[str, Limiter], hot: DataFrame, key: str, ts: str, id_col: str,
         keep: Sequence[str]) -> DataFrame:
    """Decisions of one limiter, or of several buckets, with every key cut in time."""
    out, limiter = next(iter(limiters.items()))
    if isinstance(limiter, bucket_scan.Bucket):
        return bucket_scan.bucket_decisions(df, limiters, keep=keep, hot=hot, key=key, ts=ts, id_col=id_col)
    same = {"key": key, "ts": ts, "id_col": id_col, "out": out}
    if isinstance(limiter, SlidingLog):
        return sliding_log_decisions(df, limiter, keep=keep, **same)
    if isinstance(limiter, AnchoredWindow):
        return anchored_decisions(df, limiter, keep=keep, **same)
    if isinstance(limiter, ClockWindow):
        return admission.clock_window_admission(df, limiter.limit, limiter.width, **same)
    raise TypeError(f"{limiter.name} cannot be cut in time")


def decisions(df: DataFrame, limiters: Mapping[str, Limiter], key: str = "client_key", ts: str = "ts",
              id_col: str = "request_id", keep: Sequence[str] = (), hot: DataFrame | None = None) -> DataFrame:
    """Decisions of one or more limiters for every row, as :func:`keyflow.operators.admission.fold_decisions`.

    The keys of ``hot`` (by default those of :func:`keyflow.operators.kvlog.hot_keys`) are cut in time
    for each limiter, once for all buckets; all other keys are folded once for all limiters.
    ``id_col`` must be unique.
    """
    hot = kvlog.hot_keys(df.select(key), key) if hot is None else hot
    # A bounded list, settled here so that no later step counts again.
    busy = hot.select(key).collect()
    if not busy:
        return admission.fold_decisions(df, limiters, key=key, ts=ts, id_col=id_col, keep=keep)
    hot = df.sparkSession.createDataFrame(busy, hot.select(key).schema)
    others = admission.fold_decisions(df.join(F.broadcast(hot), key, "left_anti"), limiters, key=key, ts=ts, id_col=id_col, keep=keep)
    rows = df.join(F.broadcast(hot), key, "left_semi")
    buckets = {n: lim for n, lim in limiters.items() if isinstance(lim, bucket_scan.Bucket)}
    parts = ([buckets] if buckets else []) + [{n: lim} for n, lim in limiters.items() if n not in buckets]
    decided = None
    for part in parts:
        own = _cut(rows, part, hot, key, ts, id_col, keep if decided is None else ())
        decided = own if decided is None else decided.join(own.select(id_col, *part), id_col)
    return others.unionByName(decided.select(*others.columns))
