"""Per-key admission control (rate limiting) over request tables.

Each limiter is a small step function ``(state, t) -> (state, admitted)`` over
one key's requests in order; denied requests never consume capacity, so the
decisions are a true fold with no prefix-sum form. The same step functions run
in the batch fold below and in the streaming processors, so the two cannot
drift apart.

Batch fold: requests are hash-partitioned by key and sorted by (key, time, id)
inside each partition; ``mapInPandas`` then walks the Arrow batches in order,
carrying the state of the current key across batch boundaries. Memory per
task is one batch plus one key's state, whatever the number of requests a key
has. Several limiters can be folded in the same pass, sharing one shuffle and
one sort.

Token and leaky buckets use exact integer arithmetic: levels are scaled so
that refill per elapsed microsecond, one token and the capacity are all
integers, so a decision never depends on float rounding.

The clock-aligned fixed window has a closed form (rank inside the key's
window), offered by :func:`clock_window_admission`, which partitions by key
and window so a busy key spreads over many tasks.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.timecols import floor_micros, micros


@dataclass(frozen=True)
class Rate:
    """``amount`` units per ``per_us`` microseconds."""

    amount: float
    per_us: int

    def __post_init__(self) -> None:
        if self.amount < 0 or self.per_us <= 0:
            raise ValueError("rate must be non-negative over a positive period")


class Limiter:
    """A per-key admission rule: initial state and one step per request.

    For streaming state stores a state is encoded as ``(a, b, log)``: two
    longs and a list of longs. ``expires`` gives the time after which the
    state decides every later request exactly as the initial state would,
    so a store may drop it then; ``None`` means never.
    """

    name = "limiter"

    def initial(self) -> Any:
        raise NotImplementedError

    def step(self, state: Any, t: int, aux: Any = None) -> tuple[Any, bool]:
        raise NotImplementedError

    def encode(self, state: Any) -> tuple[int | None, int | None, list[int] | None]:
        return state[0], state[1], None

    def decode(self, a: int | None, b: int | None, log: list[int] | None) -> Any:
        return (int(a), int(b))

    def expires(self, state: Any) -> int | None:
        return None


class _Scaled:
    """Integer scale for a capacity and a rate: levels in units of 1/(per_us*D)."""

    def __init__(self, capacity: float, rate: Rate) -> None:
        cap = Fraction(str(capacity))
        amt = Fraction(str(rate.amount))
        d = math.lcm(cap.denominator, amt.denominator)
        self.per_tick = int(amt * d)
        self.token = rate.per_us * d
        self.cap = int(cap * rate.per_us * d)
        self.unit = rate.per_us * d

    def tokens(self, level: int) -> float:
        return level / self.unit


class TokenBucket(Limiter):
    """Starts full; refills continuously up to capacity; a request takes one token.

    ``level = min(cap, level + rate * elapsed)``; admitted iff ``level >= 1``,
    then one token is taken. Elapsed time counts from the key's previous
    request, admitted or not.
    """

    name = "token_bucket"

    def __init__(self, capacity: float, refill: Rate) -> None:
        if capacity <= 0:
            raise ValueError("capacity must be positive")
        self.s = _Scaled(capacity, refill)

    def initial(self):
        return None

    def step(self, state, t, aux=None):
        s = self.s
        if state is None:
            level = s.cap
        else:
            level, last = state
            # A late request finds the bucket as it is; the clock never runs back.
            t = max(t, last)
            level = min(s.cap, level + (t - last) * s.per_tick)
        if level >= s.token:
            return (level - s.token, t), True
        return (level, t), False

    def expires(self, state):
        level, last = state
        if self.s.per_tick == 0:
            return None
        return last + -(-(self.s.cap - level) // self.s.per_tick)


class LeakyBucketMeter(Limiter):
    """Starts empty; drains continuously; a request adds one unit if it fits.

    ``level = max(0, level - rate * elapsed)``; admitted iff ``level + 1 <= cap``,
    then one unit is added.
    """

    name = "leaky_bucket_meter"

    def __init__(self, capacity: float, drain: Rate) -> None:
        if capacity <= 0:
            raise ValueError("capacity must be positive")
        self.s = _Scaled(capacity, drain)

    def initial(self):
        return None

    def step(self, state, t, aux=None):
        s = self.s
        if state is None:
            level = 0
        else:
            level, last = state
            t = max(t, last)
            level = max(0, level - (t - last) * s.per_tick)
        if level + s.token <= s.cap:
            return (level + s.token, t), True
        return (level, t), False

    def expires(self, state):
        level, last = state
        if self.s.per_tick == 0:
            return None
        return last + -(-level // self.s.per_tick)


class AnchoredWindow(Limiter):
    """Fixed window that opens at the key's first request.

    A request strictly after ``start + width`` opens a new window at its own
    time with count 1; otherwise it is admitted while the count stays within
    the limit. A request exactly at ``start + width`` is in the old window.
    """

    name = "fixed_window_anchored"

    def __init__(self, limit: int, width_us: int) -> None:
        if limit < 1 or width_us <= 0:
            raise ValueError("limit must be >= 1 and the window positive")
        self.limit = int(limit)
        self.width = int(width_us)

    def initial(self):
        return None

    def step(self, state, t, aux=None):
        if state is None or t > state[0] + self.width:
            return (t, 1), True
        start, count = state
        if count + 1 > self.limit:
            return state, False
        return (start, count + 1), True

    def expires(self, state):
        return state[0] + self.width


class SlidingLog(Limiter):
    """At most ``limit`` admitted requests in any closed span of ``width``.

    Logged (admitted) times strictly older than ``t - width`` are dropped; one
    exactly ``width`` old still counts. Denied requests are not logged.
    """

    name = "sliding_window_log"

    def __init__(self, limit: int, width_us: int) -> None:
        if limit < 1 or width_us <= 0:
            raise ValueError("limit must be >= 1 and the window positive")
        self.limit = int(limit)
        self.width = int(width_us)

    def initial(self):
        return None

    def step(self, state, t, aux=None):
        log = deque() if state is None else state
        floor = t - self.width
        while log and log[0] < floor:
            log.popleft()
        if len(log) < self.limit:
            log.append(t)
            return log, True
        return log, False

    def encode(self, state):
        return None, None, list(state)

    def decode(self, a, b, log):
        return deque(int(x) for x in (log if log is not None else []))

    def expires(self, state):
        return state[-1] + self.width if state else None


class ClockWindow(Limiter):
    """Fixed windows aligned to the epoch: the first ``limit`` requests of each pass."""

    name = "fixed_window_clock"

    def __init__(self, limit: int, width_us: int) -> None:
        if limit < 1 or width_us <= 0:
            raise ValueError("limit must be >= 1 and the window positive")
        self.limit = int(limit)
        self.width = int(width_us)

    def initial(self):
        return None

    def step(self, state, t, aux=None):
        k = t // self.width
        if state is None or state[0] < k:
            return (k, 1), True
        if state[1] + 1 > self.limit:
            return state, False
        return (state[0], state[1] + 1), True

    def expires(self, state):
        return (state[0] + 1) * self.width - 1


class HomeNodeReset(Limiter):
    """Wraps a limiter whose state lives on the key's home node.

    The state starts afresh whenever the home node (passed as ``aux``) differs
    from the one of the key's previous request.
    """

    def __init__(self, inner: Limiter) -> None:
        self.inner = inner
        self.name = inner.name

    def initial(self):
        return None

    def step(self, state, t, aux=None):
        if state is None or state[0] != aux:
            inner_state = self.inner.initial()
        else:
            inner_state = state[1]
        inner_state, ok = self.inner.step(inner_state, t, aux)
        return (aux, inner_state), ok


def _sorted_by_key(df: DataFrame, keys: Sequence[str], t_col: str, id_col: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, t_col, id_col)


def fold_decisions(df: DataFrame, limiters: Mapping[str, Limiter], key: str = "client_key",
                   ts: str = "ts", id_col: str = "request_id", keep: Sequence[str] = (),
                   aux: str | None = None) -> DataFrame:
    """Decisions of one or more limiters for every row, in one pass.

    Rows are taken per ``key`` in order of (``ts``, ``id_col``); the time of a
    row is ``ts`` in microseconds. The output has ``id_col``, ``key``, the
    ``keep`` columns and one boolean column per limiter name. Rows with a null
    key should be removed before.
    """
    if not limiters:
        raise ValueError("no limiter given")
    names = list(limiters)
    lims = [limiters[n] for n in names]
    passthrough = [id_col, key] + [c for c in keep if c not in (id_col, key)]
    cols = passthrough + ([aux] if aux and aux not in passthrough else [])
    src = df.select(*cols, micros(ts).alias("_t"))
    ordered = _sorted_by_key(src, [key], "_t", id_col)
    in_schema = {f.name: f for f in ordered.schema.fields}
    out_schema = T.StructType([in_schema[c] for c in passthrough]
                              + [T.StructField(n, T.BooleanType(), False) for n in names])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = object()
        states = [None] * len(lims)
        for pdf in batches:
            groups = pdf[key].tolist()
            times = pdf["_t"].tolist()
            auxes = pdf[aux].tolist() if aux else [None] * len(groups)
            outs = [[False] * len(groups) for _ in lims]
            for i, k in enumerate(groups):
                if k != cur:
                    cur = k
                    states = [lim.initial() for lim in lims]
                t = times[i]
                a = auxes[i]
                for j, lim in enumerate(lims):
                    states[j], outs[j][i] = lim.step(states[j], t, a)
            res = pdf[passthrough].copy()
            for n, o in zip(names, outs):
                res[n] = o
            yield res

    return ordered.mapInPandas(run, out_schema)


def fold_final_state(df: DataFrame, bucket: TokenBucket, key: str = "client_key", ts: str = "ts",
                     id_col: str = "request_id") -> DataFrame:
    """Token bucket state of each key after its last request.

    One row per key: key, ``last_ts``, ``tokens`` (level right after the last
    decision, without later refill), ``requests`` and ``admitted``; enough for a
    later run to resume each key where this one stopped.
    """
    src = df.select(key, id_col, micros(ts).alias("_t"))
    ordered = _sorted_by_key(src, [key], "_t", id_col)
    key_field = next(f for f in ordered.schema.fields if f.name == key)
    out_schema = T.StructType([
        key_field,
        T.StructField("last_us", T.LongType()),
        T.StructField("tokens", T.DoubleType()),
        T.StructField("requests", T.LongType()),
        T.StructField("admitted", T.LongType()),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = None
        started = False
        state = None
        n = ok = 0
        done: list[tuple] = []
        for pdf in batches:
            for k, t in zip(pdf[key].tolist(), pdf["_t"].tolist()):
                if not started or k != cur:
                    if started:
                        done.append((cur, state[1], bucket.s.tokens(state[0]), n, ok))
                    cur, started, state, n, ok = k, True, None, 0, 0
                state, admitted = bucket.step(state, t)
                n += 1
                ok += int(admitted)
            if done:
                yield pd.DataFrame(done, columns=[f.name for f in out_schema.fields])
                done = []
        if started:
            done.append((cur, state[1], bucket.s.tokens(state[0]), n, ok))
            yield pd.DataFrame(done, columns=[f.name for f in out_schema.fields])

    return ordered.mapInPandas(run, out_schema).select(
        key, F.timestamp_micros("last_us").alias("last_ts"), "tokens", "requests", "admitted")


def clock_window_admission(df: DataFrame, limit: int, width_us: int, key: str = "client_key",
                           ts: str = "ts", id_col: str = "request_id", out: str = "admitted") -> DataFrame:
    """Epoch-aligned fixed windows: the first ``limit`` requests of a key's window pass.

    Partitioned by (key, window), so one key's traffic spreads over as many
    groups as it has windows.
    """
    if limit < 1 or width_us <= 0:
        raise ValueError("limit must be >= 1 and the window positive")
    t = micros(ts)
    w = Window.partitionBy(key, "_w").orderBy("_t", id_col)
    return (df.withColumn("_t", t).withColumn("_w", floor_micros(t, width_us))
            .withColumn(out, F.row_number().over(w) <= limit)
            .drop("_t", "_w"))
