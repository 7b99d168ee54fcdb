"""Live admission decisions over a request stream.

Each key's limiter state lives in the Structured Streaming state store and is advanced
by the same step functions as the batch fold (:mod:`keyflow.operators.admission`), so a
stream and a batch run over the same requests in the same order decide alike. Keys are
spread over a fixed number of groups (:mod:`keyflow.streaming.groups`), and an entry of the store
holds the states of a group's keys: a micro-batch costs by its requests, not by a call for each client.

Arrival order (:func:`arrival_decisions`): a request is decided in the
micro-batch it arrives in; inside a batch a key's requests are taken in order
of (arrival time, id), across batches in batch order. A request that is logged twice
is decided once: its copies carry the same key, id and arrival time, so a copy either finds
the request among those its group still knows or lies behind the watermark. The watermark stays a day
behind the newest arrival; what lands later than that is not decided, and :func:`undecided` lists it.

Event-time order (:func:`event_time_decisions`): requests are held per key
until the event-time watermark passes them and are then decided in order of
(event time, id), so requests that arrive out of order are still taken in the
order they were made. A request arriving behind the watermark is dropped.
The watermark delay bounds both how late a request may arrive and how many
requests a key holds. A copy of a held request is dropped, and a copy of a decided one is late.

A bucket limiter can take over running traffic: :func:`handed_over` turns the levels that a
batch run left behind into rows that are landed with the first requests of the stream.

A key's state is dropped once it decides every later request as a fresh key would (a
refilled bucket, an expired window), so idle keys leave the state store.

Rows with a null key are ignored. Memory per group and batch is that group's rows
of the batch and its known or held rows, which reach back as far as a request may be late: the trigger
size and that delay bound it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyflow.functions.timecols import micros
from keyflow.operators.admission import Limiter
from keyflow.streaming import groups

#: Decisions that leave a state function in one row.
PACKED = 10_000


def _state_schema(key_type: str) -> str:
    """One entry of the state store: the limiter states of its keys and the requests that it remembers.

    Spark hands a group's entry over again with every Arrow batch of its rows, so what grows with the
    requests is kept as bytes (:func:`_pack`), which cost far less than arrays.
    """
    return f"keys array<{key_type}>, a array<long>, b array<long>, log array<array<long>>, requests binary"


def _pack(requests: pd.DataFrame) -> bytes | None:
    return pickle.dumps({c: requests[c].to_numpy() for c in requests}, protocol=5) if len(requests) else None


def _unpack(requests: bytes | None, columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(pickle.loads(requests) if requests else {c: [] for c in columns})


def _delay_ms(stream: DataFrame, delay: str) -> int:
    return stream.sparkSession.sql(f"SELECT unix_millis(timestamp_millis(0) + INTERVAL '{delay}')").first()[0]


def _next_mark(ordered: pd.DataFrame, mark_ms: int, delay_ms: int) -> int:
    """What the watermark is at least in the next batch, in microseconds: it follows the newest of all rows."""
    return 1000 * (max(mark_ms, int(ordered["_t"].iloc[-1]) // 1000 - delay_ms) if len(ordered) else mark_ms)


def _read_states(limiter: Limiter, stored: tuple) -> dict:
    return {k: limiter.decode(a, b, log) for k, a, b, log in zip(*stored)}


def _live_states(limiter: Limiter, states: dict, mark_ms: int) -> tuple[tuple[list, ...], int | None]:
    """The states that still affect a decision after the watermark, encoded, and when the last of them no longer will."""
    kept, last = [], None
    for k, s in states.items():
        exp = limiter.expires(s)
        if exp is not None:
            exp = -(-exp // 1000)
            if exp <= mark_ms:
                continue
            last = exp if last is None else max(last, exp)
        kept.append((k, *limiter.encode(s)))
    return tuple(map(list, zip(*kept))) or ([], [], [], []), last


def _decided(limiter: Limiter, states: dict, keys: list, times: list[int]) -> list[bool]:
    """Decide requests in their order, advancing ``states``."""
    out = []
    for k, t in zip(keys, times):
        states[k], ok = limiter.step(states[k] if k in states else limiter.initial(), t)
        out.append(ok)
    return out


def _joined(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """Parts without rows are left out: they have no types."""
    return pd.concat([p for p in parts if len(p)] or parts[-1:])


def _in_order(rows: pd.DataFrame, id_col: str) -> pd.DataFrame:
    """Distinct requests by time, then id: two sorts by one column are faster than one by two."""
    rows = rows.sort_values(id_col).sort_values("_t", kind="stable")
    return rows[(rows[id_col] != rows[id_col].shift()) | (rows["_t"] != rows["_t"].shift())]


def _not_known(ordered: pd.DataFrame, known: pd.DataFrame, id_col: str) -> pd.DataFrame:
    """Requests that were not decided before. Only those that are no newer than a known one need a look."""
    back = int(ordered["_t"].searchsorted(known["_t"].max(), side="right")) if len(known) else 0
    if not back:
        return ordered
    old = ordered.iloc[:back]
    taken = known[known["_t"] >= old["_t"].iloc[0]]
    taken = set(zip(taken["_t"].tolist(), taken[id_col].tolist()))
    new = [r not in taken for r in zip(old["_t"].tolist(), old[id_col].tolist())]
    return ordered[new + [True] * (len(ordered) - back)]


def _answers(requests: pd.DataFrame, id_col: str, key: str, admitted: list[bool]) -> pd.DataFrame:
    """Decided requests, many in a row: what a Python state function returns costs by its rows (see :func:`_unpacked`)."""
    columns = requests.assign(admitted=admitted)[[id_col, key, "_t", "admitted"]]
    starts = range(0, len(columns), PACKED)
    return pd.DataFrame({c: [columns[c].to_numpy()[i:i + PACKED] for i in starts] for c in columns})


def _answer_schema(id_col: str, id_type: str, key: str, key_type: str) -> str:
    return f"{id_col} array<{id_type}>, {key} array<{key_type}>, _t array<long>, admitted array<boolean>"


def _unpacked(answers: DataFrame, id_col: str, key: str, time_col: str) -> DataFrame:
    """One row for each decided request."""
    return answers.select(F.inline(F.arrays_zip(id_col, key, "_t", "admitted"))).select(
        id_col, key, F.timestamp_micros("_t").alias(time_col), "admitted")


def arrival_decisions(stream: DataFrame, limiter: Limiter, key: str = "client_key",
                      arrival: str = "received_at", id_col: str = "request_id", late: str = "1 day") -> DataFrame:
    """Streaming decisions ``(id_col, key, arrival, admitted)``, one per distinct request.

    ``arrival`` is the time the limiter sees. Requests may land up to ``late`` behind the
    newest one; an old request finds its key's state as it is and never sets its clock back.
    If the stream has a column ``level``, rows that hold one are no requests: they set a key's
    bucket (see :func:`handed_over`), before the requests of the same batch.
    """
    columns = [F.col(id_col), F.col(key), F.col(arrival)]
    handover = "level" in stream.columns
    if handover:
        # No nulls: they would turn the ids of a batch into floats and its levels into slow objects.
        columns[0] = F.when(F.col("level").isNotNull(), F.lit(0).cast(stream.schema[id_col].dataType)).otherwise(F.col(id_col)).alias(id_col)
        columns.append(F.coalesce(F.col("level").cast("long"), F.lit(-1)).alias("_level"))
    src = stream.select(*columns).filter(F.col(key).isNotNull()).withWatermark(arrival, late).withColumn("_t", micros(arrival))
    late_ms = _delay_ms(stream, late)
    id_type = src.schema[id_col].dataType.simpleString()
    key_type = src.schema[key].dataType.simpleString()
    used = [id_col, key, "_t", *["_level"] * handover]

    def decide(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *stored, requests = state.get if state.exists else ([], [], [], [], None)
        states, known = _read_states(limiter, stored), _unpack(requests, ["_t", id_col])
        mark_ms = state.getCurrentWatermarkMs()
        forget = mark_ms * 1000
        if not state.hasTimedOut:
            rows = _joined([b.loc[b["_t"] > forget, used] for b in batches])
            if handover:
                given = rows[rows["_level"] >= 0].sort_values("_t")
                for k, level, t in zip(*[given[c].tolist() for c in (key, "_level", "_t")]):
                    # A copy of a row that was taken before finds a bucket that has moved on.
                    if k not in states or states[k][1] < t:
                        states[k] = limiter.decode(level, t, None)
                rows = rows[rows["_level"] < 0]
            rows = _not_known(_in_order(rows, id_col), known, id_col)
            yield _answers(rows, id_col, key, _decided(limiter, states, rows[key].tolist(), rows["_t"].tolist()))
            forget = _next_mark(rows, mark_ms, late_ms)
            known = _joined([known, rows[["_t", id_col]]])
        known = known[known["_t"] > forget]
        # A group without requests is called again only when nothing that it holds matters any more.
        kept, due = _live_states(limiter, states, mark_ms)
        if len(known):
            due = max(due or 0, int(known["_t"].max()) // 1000)
        groups.keep(state, (*kept, _pack(known)), due)

    answers = groups.spread(src, key).applyInPandasWithState(
        decide, _answer_schema(id_col, id_type, key, key_type), _state_schema(key_type), "append", GroupStateTimeout.EventTimeTimeout)
    return _unpacked(answers, id_col, key, arrival)


def handed_over(levels: DataFrame, stream_schema: T.StructType, key: str = "client_key", arrival: str = "received_at") -> DataFrame:
    """Rows of the stream's schema that set each key's bucket: ``key, level, last_us`` of a batch run.

    ``level`` is in the limiter's integer units, as ``level_out`` of
    :func:`keyflow.operators.bucket_scan.bucket_decisions` gives it.
    """
    own = {key: F.col(key), arrival: F.timestamp_micros("last_us"), "level": F.col("level")}
    return levels.select(*[own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in stream_schema])


def undecided(requests: DataFrame, decisions: DataFrame, key: str = "client_key", id_col: str = "request_id") -> DataFrame:
    """Requests with a key that have no decision: those that landed behind the watermark."""
    return requests.filter(F.col(key).isNotNull()).dropDuplicates([id_col]).join(decisions.select(id_col), id_col, "left_anti")


def event_time_decisions(stream: DataFrame, limiter: Limiter, key: str = "client_key", ts: str = "ts",
                         id_col: str = "request_id", delay: str = "6 hours 30 minutes") -> DataFrame:
    """Streaming decisions ``(id_col, key, ts, admitted)`` taken in event-time order.

    The watermark is the newest ``ts`` seen minus ``delay``. A key's requests
    wait until the watermark passes them; then all requests at or before the
    watermark are decided in order of (``ts``, id). Nothing arriving later can
    precede them, since rows at or behind the watermark are dropped. Requests that the
    watermark is sure to pass after their own batch are decided in that batch.
    """
    src = stream.select(id_col, key, ts).withWatermark(ts, delay).withColumn("_t", micros(ts))
    delay_ms = _delay_ms(stream, delay)
    id_type = src.schema[id_col].dataType.simpleString()
    key_type = src.schema[key].dataType.simpleString()

    def decide(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *stored, requests = state.get if state.exists else ([], [], [], [], None)
        states, held = _read_states(limiter, stored), _unpack(requests, [key, "_t", id_col])
        mark_ms = state.getCurrentWatermarkMs()
        if not state.hasTimedOut:
            held = _in_order(_joined([held, *[b.loc[b["_t"] > mark_ms * 1000, [key, "_t", id_col]] for b in batches]]), id_col)
        passed = held["_t"] <= _next_mark(held, mark_ms, delay_ms)
        ready, waiting = held[passed], held[~passed]
        admitted = _decided(limiter, states, ready[key].tolist(), ready["_t"].tolist())
        # The state of a key with a waiting request may go too: that request comes after the watermark.
        kept, due = _live_states(limiter, states, mark_ms)
        if len(waiting):
            due = int(waiting["_t"].iloc[0]) // 1000
        groups.keep(state, (*kept, _pack(waiting)), due)
        if admitted:
            yield _answers(ready, id_col, key, admitted)

    # Rows without a key move the watermark too. The filter reads the time so that Spark leaves it behind the watermark.
    keyed = src.filter(F.when(F.col("_t") > 0, F.col(key).isNotNull()))
    answers = groups.spread(keyed, key).applyInPandasWithState(
        decide, _answer_schema(id_col, id_type, key, key_type), _state_schema(key_type), "append", GroupStateTimeout.EventTimeTimeout)
    return _unpacked(answers, id_col, key, ts)
