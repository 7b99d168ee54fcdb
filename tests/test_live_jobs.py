"""Live jobs restart after a stop at the worst point and lose no late row."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from keyflow.operators import admission
from keyflow.plans import traffic
from keyflow.streaming import batchlog, groups, live_admission, live_views, runs

T0 = dt.datetime(2026, 3, 1, 12, 0)


def _land(spark, folder, part, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/in/{part}")


def _run(spark, folder, schema, build, mode, stop_after_write=False):
    writer = runs.append_once(f"{folder}/out")

    def stopping(df, batch_id):
        writer(df, batch_id)
        raise RuntimeError("stopped between the write and the checkpoint")

    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/in")
    runs.run_available(build(stream), stopping if stop_after_write else writer, f"{folder}/checkpoint", mode)


REQUESTS = "request_id long, client_key string, received_at timestamp"
VIEWS = "view_id long, item string"


def _requests(first, minutes):
    return [(first + i, "a", T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]


def test_limiter_restarts_after_its_output_was_written(spark, tmp_path):
    def build(stream):
        return live_admission.arrival_decisions(stream, traffic.limiters()["token_bucket"])

    _land(spark, tmp_path, 0, _requests(0, [0] * 7), REQUESTS)
    with pytest.raises(Exception):
        _run(spark, tmp_path, REQUESTS, build, "append", stop_after_write=True)
    _land(spark, tmp_path, 1, _requests(7, [0, 2, 2, 2]) + _requests(0, [0]), REQUESTS)
    _run(spark, tmp_path, REQUESTS, build, "append")
    _run(spark, tmp_path, REQUESTS, build, "append")
    rows = batchlog.read_batches(spark, f"{tmp_path}/out").collect()
    admitted = {r["request_id"]: r["admitted"] for r in rows}
    assert len(rows) == len(admitted) == 11
    assert sorted(i for i in admitted if admitted[i]) == [0, 1, 2, 3, 4, 8, 9]


def test_limiter_decides_requests_that_come_hours_late(spark, tmp_path):
    def build(stream):
        return live_admission.arrival_decisions(stream, traffic.limiters()["token_bucket"])

    _land(spark, tmp_path, 0, _requests(0, [600] * 5), REQUESTS)
    _run(spark, tmp_path, REQUESTS, build, "append")
    # The bucket is empty, and an old request neither refills it nor sets its clock back.
    _land(spark, tmp_path, 1, _requests(5, [0]), REQUESTS)
    _run(spark, tmp_path, REQUESTS, build, "append")
    _land(spark, tmp_path, 2, [(6, "a", T0 + dt.timedelta(minutes=600, seconds=1))], REQUESTS)
    _run(spark, tmp_path, REQUESTS, build, "append")
    admitted = {r["request_id"]: r["admitted"] for r in batchlog.read_batches(spark, f"{tmp_path}/out").collect()}
    assert admitted == {0: True, 1: True, 2: True, 3: True, 4: True, 5: False, 6: False}


def _stores(spark, folder):
    """The state stores of a job, one for each of its stateful steps."""
    steps = sorted(p.name for p in (folder / "checkpoint" / "state").iterdir() if p.name.isdigit())
    return [spark.read.format("statestore").option("operatorId", i).load(f"{folder}/checkpoint") for i in steps]


def _group_entries(spark, folder):
    """Entries of the state store that hold the states of a job's keys."""
    return next(s for s in _stores(spark, folder) if s.select("key.*").columns == ["key_group"])


@pytest.mark.parametrize("decide, time", [(live_admission.arrival_decisions, "received_at"), (live_admission.event_time_decisions, "ts")])
def test_many_clients_share_few_state_entries(spark, tmp_path, decide, time):
    schema = f"request_id long, client_key string, {time} timestamp"
    limiter = traffic.limiters()["sliding_window_log"]

    def build(stream):
        return decide(stream, limiter)

    landed = [[(b * 10_000 + c * 12 + i, f"c{c}", T0 + dt.timedelta(minutes=b, seconds=i)) for c in range(600) for i in range(6)]
              for b in range(2)]
    for part, rows in enumerate(landed):
        _land(spark, tmp_path, part, rows, schema)
        _run(spark, tmp_path, schema, build, "append")
    assert 0 < _group_entries(spark, tmp_path).count() <= groups.GROUPS < 600
    _land(spark, tmp_path, 2, [(99_999, "last", T0 + dt.timedelta(days=3))], schema)
    _run(spark, tmp_path, schema, build, "append")
    live = batchlog.read_batches(spark, f"{tmp_path}/out").filter("request_id < 99999").select("request_id", "client_key", "admitted")
    want = admission.fold_decisions(spark.createDataFrame(landed[0] + landed[1], schema), {"admitted": limiter}, ts=time)
    assert sorted(live.collect()) == sorted(want.collect())


def test_known_requests_and_idle_groups_cost_little(spark, tmp_path):
    """Requests are remembered in the entry of their group, and a group is not woken for each client that runs out."""
    def build(stream):
        return live_admission.arrival_decisions(stream, traffic.limiters()["token_bucket"], late="1 minute")

    # One client's bucket is full again when the watermark passes the first batch, the other's is not.
    keys = spark.range(2000).select(F.concat(F.lit("c"), "id").alias("k"))
    same = keys.groupBy(F.pmod(F.xxhash64("k"), F.lit(groups.GROUPS)).alias("g")).agg(F.collect_list("k").alias("k")).first()["k"]
    _land(spark, tmp_path, 0, [(1, same[0], T0), (2, same[1], T0 + dt.timedelta(minutes=10))], REQUESTS)
    _run(spark, tmp_path, REQUESTS, build, "append")
    assert [s.select("key.*").columns for s in _stores(spark, tmp_path)] == [["key_group"]]
    assert _group_entries(spark, tmp_path).select(F.explode("value.groupState.keys")).count() == 2
    _land(spark, tmp_path, 1, [(3, same[1], T0 + dt.timedelta(minutes=11))], REQUESTS)
    _run(spark, tmp_path, REQUESTS, build, "append")
    assert [r[0] for r in _group_entries(spark, tmp_path).select(F.explode("value.groupState.keys")).collect()] == [same[1]]


def test_busy_group_gets_its_state_once_for_many_rows(spark, tmp_path):
    """A group's state is handed over with every batch of its rows, so its rows must not come in small batches."""
    def count(_, batches, state):
        yield pd.DataFrame({"batches": [sum(1 for _ in batches)]})

    def build(stream):
        return groups.spread(stream, "client_key").applyInPandasWithState(count, "batches long", "n long", "append", GroupStateTimeout.NoTimeout)

    before = spark.conf.get(runs.ARROW_ROWS)
    spark.range(50_000).select(F.col("id").alias("request_id"), F.lit("a").alias("client_key")).write.parquet(f"{tmp_path}/in/0")
    _run(spark, tmp_path, "request_id long, client_key string", build, "append")
    assert [r["batches"] for r in batchlog.read_batches(spark, f"{tmp_path}/out").collect()] == [1]
    assert spark.conf.get(runs.ARROW_ROWS) == before


@pytest.mark.parametrize("decide, time", [(live_admission.arrival_decisions, "received_at"), (live_admission.event_time_decisions, "ts")])
def test_requests_leave_the_state_once_no_copy_can_count(spark, tmp_path, decide, time):
    """A batch of ten days leaves only its last day behind, and a copy of any of its requests is not decided again.

    In event-time order a last row without a client moves the watermark past the requests that wait.
    """
    schema = f"request_id long, client_key string, {time} timestamp"
    delay = {"late" if time == "received_at" else "delay": "1 day"}
    rows = [(h, "a", T0 + dt.timedelta(hours=h)) for h in range(240)]
    for part, landed in enumerate([rows, rows + [(240, "a", T0 + dt.timedelta(hours=240))], [(None, None, T0 + dt.timedelta(days=20))]]):
        _land(spark, tmp_path, part, landed, schema)
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
        runs.run_available(decide(stream, traffic.token_bucket(), **delay), runs.append_once(f"{tmp_path}/out"),
                           f"{tmp_path}/checkpoint", empty_batches=time == "ts")
        if not part:
            held = _group_entries(spark, tmp_path).select("value.groupState.requests").first()[0]
            assert len(live_admission._unpack(held, [])) == 24
    ids = sorted(r["request_id"] for r in batchlog.read_batches(spark, f"{tmp_path}/out").collect())
    assert ids == list(range(241))


def test_limiter_decides_copies_once_and_forgets_idle_clients(spark, tmp_path):
    """Copies of a request come back hours later, also when its client has left the state store."""
    def build(stream):
        return live_admission.arrival_decisions(stream, traffic.limiters()["token_bucket"], late="2 hours")

    first = _requests(0, [0] * 6)
    landed = [first, _requests(6, [60]) + first, _requests(7, [600]), [(8, "b", T0 + dt.timedelta(minutes=601))] + first, _requests(9, [700])]
    for part, rows in enumerate(landed):
        _land(spark, tmp_path, part, rows, REQUESTS)
        _run(spark, tmp_path, REQUESTS, build, "append")
    rows = batchlog.read_batches(spark, f"{tmp_path}/out")
    assert sorted(r["request_id"] for r in rows.collect()) == list(range(10))
    assert [r["request_id"] for r in rows.filter("not admitted").collect()] == [5]
    clients = _group_entries(spark, tmp_path).select(F.explode("value.groupState.keys"))
    assert clients.count() <= 2
    _land(spark, tmp_path, 9, [(50, "a", T0)], REQUESTS)
    _run(spark, tmp_path, REQUESTS, build, "append")
    requests = spark.read.parquet(*[str(p) for p in (tmp_path / "in").iterdir()])
    missing = live_admission.undecided(requests, batchlog.read_batches(spark, f"{tmp_path}/out"))
    assert [r["request_id"] for r in missing.collect()] == [50]


def test_views_count_until_their_window_closes_in_any_order(spark, tmp_path):
    schema = "view_id long, item string, viewed_at timestamp, received_at timestamp"

    def view(i, item, viewed, received):
        return i, item, T0 + dt.timedelta(minutes=viewed), T0 + dt.timedelta(minutes=received)

    landed = [
        [view(1, "x", 5, 5), view(2, "x", 6, 119), view(3, "late", 7, 120)],
        # Received long before what has landed already, and a view dated two days ahead.
        [view(4, "y", 1, 1), view(5, "y", 2, 2), view(6, "y", 3, 50), view(1, "x", 5, 5), view(7, "z", 2880, 60)],
        [view(8, "y", 8, 8), view(9, "n", 130, 130)],
        [view(10, "x", 9, 9), view(1, "x", 5, 5), view(11, "n", 250, 250)],
        [view(12, "n", 9000, 9000)],
    ]
    for part, rows in enumerate(landed):
        _land(spark, tmp_path, part, rows, schema)
        _run(spark, tmp_path, schema, live_views.arrival_closed_counts, "append")
    counts = {(r["window_start"], r["item"]): r["views"] for r in batchlog.read_batches(spark, f"{tmp_path}/out").collect()}
    hours = {h: {i: n for (w, i), n in counts.items() if w == T0 + dt.timedelta(hours=h)} for h in (0, 2, 4, 48)}
    # The last view of the first hour lands when views two hours on have closed it.
    assert hours == {0: {"x": 2, "y": 4}, 2: {"n": 1}, 4: {"n": 1}, 48: {"z": 1}}


def test_hourly_counts_take_copies_once_and_items_as_exact_text(spark, tmp_path):
    """Made-up views: copies in one landing and in the next, no item, an empty item, a blank at the end."""
    schema = "view_id long, item string, viewed_at timestamp, received_at timestamp"
    landed = [[(1, ""), (1, ""), (2, None), (3, "A"), (4, "a ")], [(1, ""), (5, ""), (6, "a ")]]
    for part, rows in enumerate(landed):
        _land(spark, tmp_path, part, [(*row, T0, T0) for row in rows], schema)
        _run(spark, tmp_path, schema, live_views.arrival_closed_counts, "append")
    _land(spark, tmp_path, 2, [(7, None, *[T0 + dt.timedelta(days=1)] * 2)], schema)
    _run(spark, tmp_path, schema, live_views.arrival_closed_counts, "append")
    counts = batchlog.read_batches(spark, f"{tmp_path}/out").select("window_start", "item", "views").collect()
    assert sorted(map(tuple, counts)) == [(T0, "", 2), (T0, "A", 1), (T0, "a ", 2)]


def test_items_of_all_windows_share_few_state_entries(spark, tmp_path):
    schema = "view_id long, item string, viewed_at timestamp, received_at timestamp"
    at = [T0 + dt.timedelta(hours=h) for h in range(3)]
    _land(spark, tmp_path, 0, [(i, f"i{i % 400}", at[i % 3], at[i % 3]) for i in range(1200)], schema)
    _run(spark, tmp_path, schema, live_views.arrival_closed_counts, "append")
    entries = _group_entries(spark, tmp_path)
    assert entries.count() <= groups.GROUPS
    assert entries.select(F.explode("value.groupState.items")).count() == 800
    counts = batchlog.read_batches(spark, f"{tmp_path}/out").groupBy("window_start", "views").count().collect()
    assert [tuple(r) for r in counts] == [(T0, 1, 400)]


def test_merging_days_changes_no_row(spark, tmp_path):
    schema, root = "id long, at timestamp", str(tmp_path)

    def write(batch_id, ids, day):
        rows = [(i, T0 + dt.timedelta(days=day)) for i in ids]
        batchlog.write_batch(spark.createDataFrame(rows, schema), root, batch_id)

    def ids():
        return sorted(r["id"] for r in batchlog.read_merged(spark, root, schema).collect())

    write(0, [1, 2], 0)
    write(1, [3, 3], 1)
    batchlog.merge_days(spark, root, schema, "at")
    assert ids() == [1, 2, 3, 3]
    write(2, [4], 1)
    # A merge that stopped: no marker, so readers keep to the batches.
    spark.createDataFrame([(9, T0)], schema).write.parquet(f"{root}/merged-{2:012d}-stopped/day=2026-03-01")
    assert ids() == [1, 2, 3, 3, 4]
    batchlog.merge_days(spark, root, schema, "at")
    batchlog.merge_days(spark, root, schema, "at")
    write(1, [3, 3], 1)
    assert ids() == [1, 2, 3, 3, 4]
    last, days = batchlog._merged_days(spark, root)
    assert last == 2 and {d: "0002-" in p for d, p in days.items()} == {"day=2026-03-01": False, "day=2026-03-02": True}


def test_running_counts_restart_and_count_each_view_once(spark, tmp_path):
    _land(spark, tmp_path, 0, [(1, "x"), (2, "x"), (2, "x"), (3, None)], VIEWS)
    with pytest.raises(Exception):
        _run(spark, tmp_path, VIEWS, live_views.running_counts, "update", stop_after_write=True)
    _land(spark, tmp_path, 1, [(4, "x"), (1, "x"), (5, "y")], VIEWS)
    _run(spark, tmp_path, VIEWS, live_views.running_counts, "update")
    _run(spark, tmp_path, VIEWS, live_views.running_counts, "update")
    counts = batchlog.latest_per_key(spark, f"{tmp_path}/out", ["item"]).collect()
    assert {r["item"]: r["views"] for r in counts} == {"x": 3, "y": 1}
