"""Token and leaky bucket decisions computed in parallel over time chunks of each key.

A bucket limiter's decisions are an ordered fold per key, and a key with a
large share of all requests would make one long task. A bucket's state,
however, is one integer level plus the time of the key's previous request,
and that time is fixed by the data whatever was decided. So the effect of a
run of requests on the level is a function of the level it starts from, and
that function has a small exact form: refills clamp at the capacity (or drain
at zero) and a request takes (or adds) one unit only past a threshold, so the
map from start level to end level is piecewise, each piece either the start
level plus a constant or a constant. Such maps compose, and they stay small:
start levels on one piece admit the same number of requests, and that number
differs by at most about capacity/unit across all start levels, so a map has
about capacity/unit + 2 pieces whatever the length of the run.

Only hot keys are cut into chunks: keys with at least ``hot_rows`` requests
and at least a ``1 / max_hot_keys`` share of all of them, so the list of hot
keys has at most ``max_hot_keys`` rows and is broadcast. Every other key is
one group, folded once. The job runs in three steps:

1. Requests of hot keys are partitioned by (key, time chunk) and each chunk is folded
   symbolically: the output is the chunk's level map, its first and last
   request time. A hot key is spread over all its chunks.
2. Per key, the chunk maps are applied in chunk order to find the level each
   chunk truly starts from. This walks one small row per chunk, so its work
   follows the time span, not the number of requests.
3. Each chunk is folded again, concretely, from its true start state, giving
   the decisions. The decisions equal those of one ordered fold over the key.

Several buckets share these steps: requests are moved and sorted once for all of them,
and only the small rows of step 2 exist for each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.timecols import US_PER_MINUTE, micros
from keyflow.operators import kvlog
from keyflow.operators.admission import LeakyBucketMeter, TokenBucket

DEFAULT_CHUNK_US = 10 * US_PER_MINUTE
# Keys with at least this many requests are cut into time chunks.
DEFAULT_HOT_ROWS = 100_000
# At most this many keys are treated as hot (the list is broadcast).
MAX_HOT_KEYS = 10_000
# Chunk number of a key folded in one piece.
WHOLE_KEY = -(2 ** 63)

Bucket = TokenBucket | LeakyBucketMeter

# A piece maps start levels lo..hi (inclusive) to ``level + c`` when
# ``const`` is false and to ``c`` when it is true.
Piece = tuple[int, int, bool, int]


def _split(pieces: list[Piece], thr: int, low: tuple[bool, int], high: tuple[bool, int]) -> list[Piece]:
    """Apply ``y -> low(y) if y < thr else high(y)`` to the output ``y`` of every piece.

    A branch ``(False, s)`` shifts by ``s``, ``(True, v)`` is the constant ``v``.
    Adjacent pieces that end up equal are merged.
    """
    out: list[Piece] = []

    def push(lo: int, hi: int, branch: tuple[bool, int], const: bool, c: int) -> None:
        is_const, v = branch
        piece = (lo, hi, True, v) if is_const else (lo, hi, const, c + v)
        if out and out[-1][2] == piece[2] and out[-1][3] == piece[3] and out[-1][1] + 1 == lo:
            out[-1] = (out[-1][0], hi, piece[2], piece[3])
        else:
            out.append(piece)

    for lo, hi, const, c in pieces:
        if const:
            push(lo, hi, high if c >= thr else low, True, c)
            continue
        cut = thr - c  # start levels >= cut take the high branch
        if hi < cut:
            push(lo, hi, low, False, c)
        elif lo >= cut:
            push(lo, hi, high, False, c)
        else:
            push(lo, cut - 1, low, False, c)
            push(cut, hi, high, False, c)
    return out


def _evaluate(pieces: Sequence[Piece], level: int) -> int:
    for lo, hi, const, c in pieces:
        if lo <= level <= hi:
            return c if const else level + c
    raise ValueError(f"level {level} outside the map's domain")


class _Algebra:
    """Symbolic and concrete steps of one bucket limiter over scaled integer levels."""

    def __init__(self, bucket: TokenBucket | LeakyBucketMeter) -> None:
        if not isinstance(bucket, (TokenBucket, LeakyBucketMeter)):
            raise TypeError("only token buckets and leaky bucket meters have a chunked form")
        self.bucket = bucket
        s = bucket.s
        self.cap, self.unit_cost, self.per_tick = s.cap, s.token, s.per_tick
        self.leaky = isinstance(bucket, LeakyBucketMeter)
        self.initial_level = 0 if self.leaky else self.cap

    def identity(self) -> list[Piece]:
        return [(0, self.cap, False, 0)]

    def fresh(self) -> list[Piece]:
        """The map of a reset: every start level becomes the initial level."""
        return [(0, self.cap, True, self.initial_level)]

    def elapse(self, pieces: list[Piece], dt: int) -> list[Piece]:
        a = dt * self.per_tick if dt > 0 else 0
        if a == 0:
            return pieces
        if self.leaky:
            return _split(pieces, a, (True, 0), (False, -a))
        return _split(pieces, self.cap - a, (False, a), (True, self.cap))

    def request(self, pieces: list[Piece]) -> list[Piece]:
        k = self.unit_cost
        if self.leaky:
            return _split(pieces, self.cap - k + 1, (False, k), (False, 0))
        return _split(pieces, k, (False, 0), (False, -k))

    def elapse_level(self, level: int, dt: int) -> int:
        a = dt * self.per_tick if dt > 0 else 0
        return max(0, level - a) if self.leaky else min(self.cap, level + a)


def bucket_decisions(df: DataFrame, bucket: Bucket | Mapping[str, Bucket], key: str = "client_key",
                     ts: str = "ts", id_col: str = "request_id", keep: Sequence[str] = (),
                     out: str = "admitted", chunk_us: int = DEFAULT_CHUNK_US,
                     hot_rows: int = DEFAULT_HOT_ROWS, max_hot_keys: int = MAX_HOT_KEYS,
                     level_out: str | None = None, reset_col: str | None = None,
                     hot: DataFrame | None = None, start: DataFrame | None = None) -> DataFrame:
    """Decision of ``bucket`` for every row, per ``key`` in order of (``ts``, ``id_col``).

    Same result as :func:`keyflow.operators.admission.fold_decisions` with this
    one limiter; hot keys are computed over ``chunk_us`` time chunks. Output:
    ``id_col``, ``key``, the ``keep`` columns and ``out``, plus with
    ``level_out`` the bucket level right after each decision (in the
    limiter's integer units, see ``bucket.s``). With ``reset_col``, a key's
    bucket starts afresh whenever that column differs from the key's previous
    row (as :class:`keyflow.operators.admission.HomeNodeReset` does). Rows
    with a null key should be removed before.

    ``bucket`` may also name several buckets, which are decided together: the output
    then has a column for each name instead of ``out``. ``level_out`` and ``start``
    belong to a single bucket.

    ``hot`` may give the hot keys (see :func:`keyflow.operators.kvlog.hot_keys`),
    for instance counted on raw input that is cheaper to scan. ``start`` resumes
    buckets from an earlier run: ``key``, ``level`` (in integer units, as
    ``level_out`` gives it) and ``last_us``, the time of the key's last request
    in microseconds. Keys without a row there start afresh.
    """
    if chunk_us <= 0 or hot_rows < 1 or max_hot_keys < 1:
        raise ValueError("chunk, hot_rows and max_hot_keys must be positive")
    buckets = dict(bucket) if isinstance(bucket, Mapping) else {out: bucket}
    if not buckets or (len(buckets) > 1 and (level_out or start is not None)):
        raise ValueError("give one bucket, or several without level_out and start")
    algs = [_Algebra(b) for b in buckets.values()]
    resets = reset_col is not None
    passthrough = [id_col, key] + [c for c in keep if c not in (id_col, key)]
    aux = F.col(reset_col) if resets else F.lit(None).cast("string")
    base = df.select(*passthrough, micros(ts).alias("_t"), aux.alias("_aux"))
    if hot is None:
        hot = kvlog.hot_keys(base.select(key), key, hot_rows, max_hot_keys)
    hot = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    marker_cols = [F.lit(None).cast("bigint").alias("_level"), F.lit(None).cast("bigint").alias("_last")]
    chunk = F.floor(F.col("_t") / F.lit(chunk_us)).cast("bigint")
    src = (base.join(hot, key, "left")
           .withColumn("_chunk", F.when(F.col("_hot"), chunk).otherwise(F.lit(WHOLE_KEY)))
           .drop("_hot"))
    key_field = src.schema[key]
    aux_type = src.schema["_aux"].dataType

    # 1. Symbolic fold of each chunk. ``_kind`` is the number of the bucket.
    summary_schema = T.StructType([
        key_field,
        T.StructField("_chunk", T.LongType()),
        T.StructField("_kind", T.IntegerType()),
        T.StructField("first_us", T.LongType()),
        T.StructField("last_us", T.LongType()),
        T.StructField("first_aux", aux_type),
        T.StructField("last_aux", aux_type),
        T.StructField("lo", T.ArrayType(T.LongType())),
        T.StructField("hi", T.ArrayType(T.LongType())),
        T.StructField("const", T.ArrayType(T.BooleanType())),
        T.StructField("c", T.ArrayType(T.LongType())),
    ])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        cur = None
        maps: list[list[Piece]] = []
        first = last = 0
        first_aux = last_aux = None

        def finished() -> Iterator[tuple]:
            for kind, pieces in enumerate(maps):
                yield (*cur, kind, first, last, first_aux, last_aux, *map(list, zip(*pieces)))

        for pdf in batches:
            cols = [pdf[c].tolist() for c in (key, "_chunk", "_t", "_aux")]
            for k, ch, t, a in zip(*cols):
                if cur is None or (k, ch) != cur:
                    if cur is not None:
                        rows.extend(finished())
                    cur, maps, first, first_aux = (k, ch), [alg.identity() for alg in algs], t, a
                elif resets and a != last_aux:
                    maps = [alg.fresh() for alg in algs]
                else:
                    maps = [alg.elapse(pieces, t - last) for alg, pieces in zip(algs, maps)]
                maps = [alg.request(pieces) for alg, pieces in zip(algs, maps)]
                last, last_aux = t, a
            if rows:
                yield pd.DataFrame(rows, columns=summary_schema.fieldNames())
                rows = []
        if cur is not None:
            rows.extend(finished())
            yield pd.DataFrame(rows, columns=summary_schema.fieldNames())

    # Several buckets make each request far more work than its bytes tell, so partitions are not merged by size.
    partitions = [int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if len(buckets) > 1 else []
    chunks = (base.join(hot, key).select(key, chunk.alias("_chunk"), "_t", id_col, "_aux")
              .repartition(*partitions, key, "_chunk")
              .sortWithinPartitions(key, "_chunk", "_t", id_col)
              .mapInPandas(summarize, summary_schema))

    # 2. Per key and bucket, the true start state of every chunk (null: start afresh).
    start_schema = T.StructType([key_field, T.StructField("_chunk", T.LongType()), T.StructField("_kind", T.IntegerType()),
                                 T.StructField("_level", T.LongType()), T.StructField("_last", T.LongType())])

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = object()
        level = prev_last = prev_aux = None
        for pdf in batches:
            out_rows = []
            cols = [pdf[c].tolist() for c in (key, "_chunk", "_kind", "first_us", "last_us", "first_aux", "last_aux",
                                              "lo", "hi", "const", "c", "_level", "_last")]
            for k, ch, kind, first, last, first_aux, last_aux, lo, hi, const, c, saved, saved_us in zip(*cols):
                alg = algs[kind]
                if (k, kind) != cur:
                    cur, level, prev_aux = (k, kind), None, first_aux
                    if not pd.isna(saved):
                        level, prev_last = int(saved), int(saved_us)
                if level is None or (resets and first_aux != prev_aux):
                    out_rows.append((k, ch, kind, None, None))
                    start = alg.initial_level
                else:
                    out_rows.append((k, ch, kind, level, prev_last))
                    start = alg.elapse_level(level, int(first) - prev_last)
                pieces = [(int(a), int(b), bool(x), int(y)) for a, b, x, y in zip(lo, hi, const, c)]
                level = _evaluate(pieces, int(start))
                prev_last, prev_aux = int(last), last_aux
            yield pd.DataFrame(out_rows, columns=start_schema.fieldNames())

    # One small row per (key, chunk) and bucket; a key's rows are walked in chunk order.
    if start is None:
        chunks = chunks.select("*", *marker_cols)
    else:
        start = start.select(key, F.col("level").alias("_level"), F.col("last_us").alias("_last"))
        chunks = chunks.join(start, key, "left")
    starts = (chunks.repartition(key, "_kind").sortWithinPartitions(key, "_kind", "_chunk")
              .mapInPandas(chain, start_schema))
    if start is not None:
        # For a key that is split, this piece holds no request.
        starts = starts.unionByName(start.withColumns({"_chunk": F.lit(WHOLE_KEY), "_kind": F.lit(0)}))

    # 3. Concrete fold of each chunk from its true start (a marker row for each bucket,
    # sorted before the requests of its group); a whole key, with no marker, starts fresh.
    marked = src.select("*", F.lit(len(buckets)).alias("_kind"), *marker_cols)
    markers = starts.select(
        *[F.lit(None).cast(src.schema[c].dataType).alias(c) if c != key else F.col(key) for c in passthrough],
        F.lit(None).cast("bigint").alias("_t"), F.lit(None).cast(aux_type).alias("_aux"), "_chunk",
        "_kind", "_level", "_last")
    return _final_pass(marked.unionByName(markers), buckets, key, id_col, passthrough, level_out, resets)


def _final_pass(rows: DataFrame, buckets: Mapping[str, Bucket], key: str, id_col: str,
                passthrough: list[str], level_out: str | None, resets: bool) -> DataFrame:
    """Fold every (key, chunk) group in order, starting from its markers' states or afresh."""
    both = rows.repartition(key, "_chunk").sortWithinPartitions(key, "_chunk", "_kind", "_t", id_col)
    in_fields = {f.name: f for f in rows.schema.fields}
    out_fields = [in_fields[c] for c in passthrough] + [T.StructField(n, T.BooleanType(), False) for n in buckets]
    if level_out:
        out_fields.append(T.StructField(level_out, T.LongType(), False))
    out_schema = T.StructType(out_fields)
    # Marker rows hold nulls, which turn integer columns of a batch into floats.
    integral = [c for c in passthrough if isinstance(in_fields[c].dataType, T.IntegralType)]
    unset = object()
    lims = list(buckets.values())
    fresh = [None] * len(lims)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states = list(fresh)
        cur = object()
        prev_aux = unset
        for pdf in batches:
            cols = [pdf[c].tolist() for c in (key, "_chunk", "_kind", "_level", "_last", "_t", "_aux")]
            decided: list[list[bool]] = [[] for _ in lims]
            levels = []
            for k, ch, kind, lv, ls, t, a in zip(*cols):
                if (k, ch) != cur:
                    cur, states, prev_aux = (k, ch), list(fresh), unset
                if kind < len(lims):
                    states[kind] = None if lv is None or pd.isna(lv) else (int(lv), int(ls))
                    continue
                if resets and prev_aux is not unset and a != prev_aux:
                    states = list(fresh)
                prev_aux = a
                t = int(t)
                for j, lim in enumerate(lims):
                    states[j], ok = lim.step(states[j], t)
                    decided[j].append(ok)
                if level_out:
                    levels.append(states[0][0])
            data = pdf[pdf["_kind"] == len(lims)]
            if len(data):
                res = data[passthrough].copy()
                for c in integral:
                    res[c] = res[c].astype("Int64")
                for n, passed in zip(buckets, decided):
                    res[n] = passed
                if level_out:
                    res[level_out] = levels
                yield res

    return both.mapInPandas(decide, out_schema)


def bucket_final_state(df: DataFrame, bucket: TokenBucket, key: str = "client_key", ts: str = "ts",
                       id_col: str = "request_id", **chunking) -> DataFrame:
    """Token bucket state of each key after its last request.

    One row per key: key, ``last_ts``, ``tokens`` (level right after the last
    decision, without later refill), ``requests`` and ``admitted``. Built from
    the per-request decisions and levels by an aggregation with a map-side
    partial step, so a hot key costs no more than any other.
    """
    dec = bucket_decisions(df, bucket, key=key, ts=ts, id_col=id_col, keep=(ts,), level_out="_level", **chunking)
    order = F.struct(F.col(ts), F.col(id_col))
    return dec.groupBy(key).agg(
        F.max(ts).alias("last_ts"),
        (F.max_by("_level", order) / F.lit(float(bucket.s.unit))).alias("tokens"),
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("admitted").cast("bigint")).alias("admitted"))
