from __future__ import annotations

import datetime as dt
from collections import deque
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from keyflow.functions.timecols import US_PER_SECOND
from keyflow.operators import admission, shaping
from keyflow.operators.admission import (AnchoredWindow, ClockWindow, LeakyBucketMeter, Rate, SlidingLog,
                                         TokenBucket)
from keyflow.plans import traffic
from tests.oracle import assert_same, duck, rows_of_spark

REQS_SQL = """
SELECT DISTINCT request_id, client_key, epoch_us(ts) AS us FROM api_requests
WHERE client_key IS NOT NULL ORDER BY client_key, us, request_id
"""


@pytest.mark.parametrize("fn,sql", [
    (traffic.topk_clients, traffic.TOPK_CLIENTS_SQL),
    (traffic.topk_endpoints_daily, traffic.TOPK_ENDPOINTS_DAILY_SQL),
    (traffic.hot_clients_daily, traffic.HOT_CLIENTS_DAILY_SQL),
    (traffic.request_log_clean, traffic.REQUEST_LOG_CLEAN_SQL),
    (traffic.late_requests, traffic.LATE_REQUESTS_SQL),
    (traffic.fixed_window_clock_admission, traffic.FIXED_WINDOW_CLOCK_ADMISSION_SQL),
    (traffic.leaky_bucket_queue_departures, traffic.LEAKY_BUCKET_QUEUE_DEPARTURES_SQL),
    (traffic.queue_wait_report, traffic.QUEUE_WAIT_REPORT_SQL),
    (traffic.backend_queue_load, traffic.BACKEND_QUEUE_LOAD_SQL),
    (traffic.burst_audit, traffic.BURST_AUDIT_SQL),
    (traffic.double_dip_audit, traffic.DOUBLE_DIP_AUDIT_SQL),
])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def brute_decisions(data_dir: str, kind: str) -> dict[int, bool]:
    """Plain sequential reference of each limiter with exact rationals."""
    pdf = duck(data_dir, REQS_SQL)
    out: dict[int, bool] = {}
    cur = None
    for rid, key, us in pdf.itertuples(index=False, name=None):
        if key != cur:
            cur, state = key, None
        if kind == "token_bucket":
            if state is None:
                level = Fraction(5)
            else:
                level = min(Fraction(5), state[0] + Fraction(us - state[1], 60 * US_PER_SECOND))
            ok = level >= 1
            state = (level - 1 if ok else level, us)
        elif kind == "leaky_bucket_meter":
            level = Fraction(0) if state is None else max(Fraction(0), state[0] - Fraction(us - state[1], 60_000_000))
            ok = level + 1 <= 5
            state = (level + 1 if ok else level, us)
        elif kind == "fixed_window_anchored":
            if state is None or us > state[0] + 600_000_000:
                state, ok = (us, 1), True
            elif state[1] + 1 > 10:
                ok = False
            else:
                state, ok = (state[0], state[1] + 1), True
        elif kind == "sliding_window_log":
            log = deque() if state is None else state
            while log and log[0] < us - 600_000_000:
                log.popleft()
            ok = len(log) < 10
            if ok:
                log.append(us)
            state = log
        else:
            raise ValueError(kind)
        out[int(rid)] = bool(ok)
    return out


@pytest.mark.parametrize("name,fn", [
    ("token_bucket", traffic.token_bucket_admission),
    ("leaky_bucket_meter", traffic.leaky_bucket_meter_admission),
    ("fixed_window_anchored", traffic.fixed_window_anchored_admission),
    ("sliding_window_log", traffic.sliding_window_log_admission),
])
def test_fold_matches_brute_force(spark, sf001, name, fn):
    got = {r["request_id"]: r["admitted"] for r in fn(spark, sf001).collect()}
    want = brute_decisions(sf001, name)
    assert got == want
    assert 0 < sum(got.values()) < len(got)


def test_clock_fold_equals_window_form(spark, sf001):
    folded = {r["request_id"]: r["fixed_window_clock"] for r in
              traffic.all_decisions(spark, sf001).select("request_id", "fixed_window_clock").collect()}
    window = {r["request_id"]: r["admitted"] for r in traffic.fixed_window_clock_admission(spark, sf001).collect()}
    assert folded == window


def test_sliding_log_never_exceeds_limit(spark, sf001):
    dec = traffic.sliding_window_log_admission(spark, sf001)
    reqs = traffic.requests(spark, sf001).select("request_id", "ts")
    admitted = dec.filter("admitted").join(reqs, "request_id")
    from keyflow.functions.timecols import micros
    peak = shaping.peak_trailing_count(admitted, ["client_key"], micros("ts"), traffic.WINDOW_US, "p")
    assert max(r["p"] for r in peak.collect()) <= 10


def test_admission_report_consistent(spark, sf001):
    rep = {r["algorithm"]: r for r in traffic.admission_report(spark, sf001).collect()}
    assert set(rep) == set(traffic.limiters())
    for name, r in rep.items():
        want = brute_decisions(sf001, name) if name != "fixed_window_clock" else None
        if want is not None:
            assert r["admitted"] == sum(want.values())
            assert r["requests"] == len(want)
        assert r["admitted"] + r["denied"] == r["requests"]
    assert rep["sliding_window_log"]["peak_admitted_10min"] <= 10
    assert rep["fixed_window_clock"]["peak_admitted_10min"] <= 20


def test_daily_run_equals_one_run_and_a_day_can_run_again(spark, sf0001, tmp_path):
    root = str(tmp_path)
    day = dt.date(2026, 3, 1)
    traffic.decide_day(spark, sf0001, root, day)
    traffic.decide_day(spark, sf0001, root, day)
    daily = traffic.token_bucket_daily_run(spark, sf0001, root)
    assert rows_of_spark(daily.select("request_id", "client_key", "admitted")) == rows_of_spark(
        traffic.token_bucket_admission(spark, sf0001))


def test_peaks_of_the_admission_report(spark, sf0001):
    dec = traffic.all_decisions(spark, sf0001).toPandas().sort_values("ts")
    report = {r["algorithm"]: r["peak_admitted_10min"] for r in traffic.admission_report(spark, sf0001).collect()}
    for name, peak in report.items():
        spans = [own["ts"].astype("int64").to_numpy() // (1000 if "ns" in str(own["ts"].dtype) else 1)
                 for _, own in dec[dec[name]].groupby("client_key")]
        assert peak == max(int((t.searchsorted(t, "right") - t.searchsorted(t - traffic.WINDOW_US)).max()) for t in spans)


def test_hot_clients_take_just_over_half_of_the_denials(spark, sf001):
    dec = traffic.all_decisions(spark, sf001).toPandas()
    got = traffic.limiter_hot_clients(spark, sf001).toPandas()
    for name in traffic.limiters():
        denied = (~dec[name]).groupby(dec["client_key"]).sum()
        left, want = denied.sum() / 2, {}
        for key, n in sorted(denied[denied > 0].items(), key=lambda kn: (-kn[1], kn[0])):
            if left < 0:
                break
            want[key] = n
            left -= n
        own = got[got["algorithm"] == name].set_index("client_key")
        assert own["denied"].to_dict() == want
        assert own["denied_share"].sum() == pytest.approx(sum(want.values()) / denied.sum())
        assert own["requests"].to_dict() == dec[dec["client_key"].isin(want)].groupby("client_key").size().to_dict()


def test_hot_clients_with_equal_denials_go_by_key(spark, tmp_path):
    # Made-up log: 40 clients of 16 requests at one time, so all limiters deny all of them alike.
    rows = [(c * 16 + i, f"c{c:02d}") for c in range(40) for i in range(16)]
    spark.createDataFrame(rows, "request_id long, client_key string").withColumn(
        "ts", F.timestamp_micros(F.lit(0))).write.parquet(f"{tmp_path}/api_requests.parquet")
    got = traffic.limiter_hot_clients(spark, str(tmp_path)).collect()
    assert sorted(r["client_key"] for r in got if r["algorithm"] == "token_bucket") == [f"c{c:02d}" for c in range(21)]
    assert len(got) == 5 * 21


def test_limiter_disagreement_rows(spark, sf001):
    got = traffic.limiter_disagreement(spark, sf001).collect()
    sliding = brute_decisions(sf001, "sliding_window_log")
    clock = {r["request_id"]: r["admitted"] for r in traffic.fixed_window_clock_admission(spark, sf001).collect()}
    want = {rid for rid in sliding if sliding[rid] != clock[rid]}
    assert {r["request_id"] for r in got} == want
    assert all(r["sliding_admitted"] == sliding[r["request_id"]] for r in got)


def test_token_bucket_state_and_daily(spark, sf001):
    state = {r["client_key"]: r for r in traffic.token_bucket_state(spark, sf001).collect()}
    want = brute_decisions(sf001, "token_bucket")
    pdf = duck(sf001, REQS_SQL)
    pdf["ok"] = pdf["request_id"].map(want)
    for key, g in pdf.groupby("client_key"):
        s = state[key]
        assert s["requests"] == len(g) and s["admitted"] == int(g["ok"].sum())
    daily = traffic.denied_by_client_daily(spark, sf001)
    assert daily.groupBy().sum("denied").collect()[0][0] == len(want) - sum(want.values())
    top = traffic.top_throttled_clients(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    denied = pdf[~pdf["ok"]].groupby("client_key").size()
    assert top[0]["denied"] == denied.max()


def _decide(spark, lim, times_s, keys=None):
    keys = keys or ["u"] * len(times_s)
    rows = [(i, k, int(round(t * US_PER_SECOND))) for i, (k, t) in enumerate(zip(keys, times_s))]
    df = spark.createDataFrame(rows, "request_id long, client_key string, us long")
    df = df.selectExpr("request_id", "client_key", "timestamp_micros(us) AS ts")
    out = admission.fold_decisions(df, {"ok": lim}).collect()
    return [r["ok"] for r in sorted(out, key=lambda r: r["request_id"])]


def test_bucket_edge_cases(spark):
    ten_s = Rate(1, 10 * US_PER_SECOND)
    t = [0, 0, 0, 5, 10.1, 10.2]
    assert _decide(spark, TokenBucket(2, ten_s), t) == [True, True, False, False, True, False]
    assert _decide(spark, LeakyBucketMeter(2, ten_s), t) == [True, True, False, False, True, False]
    assert _decide(spark, TokenBucket(0.5, ten_s), [0, 100, 200]) == [False, False, False]


def test_window_edge_cases(spark):
    w = 10 * US_PER_SECOND
    assert _decide(spark, AnchoredWindow(1, w), [3, 13, 13.000001]) == [True, False, True]
    assert _decide(spark, ClockWindow(1, w), [3, 9, 10, 13]) == [True, False, True, False]
    assert _decide(spark, SlidingLog(1, w), [0, 10, 10.000001]) == [True, False, True]
    assert _decide(spark, SlidingLog(1, w), [0, 9, 11]) == [True, False, True]


def test_keys_are_independent(spark):
    w = 10 * US_PER_SECOND
    got = _decide(spark, SlidingLog(1, w), [0, 1, 2, 3], ["a", "b", "a", "b"])
    assert got == [True, True, False, False]


def test_invalid_parameters():
    with pytest.raises(ValueError):
        AnchoredWindow(0, 10)
    with pytest.raises(ValueError):
        TokenBucket(0, Rate(1, 10))
    with pytest.raises(ValueError):
        Rate(-1, 10)


def test_fifo_departures_small(spark):
    rows = [(i, "u", t * US_PER_SECOND) for i, t in enumerate([0, 1, 2, 50])]
    df = spark.createDataFrame(rows, "request_id long, client_key string, us long").selectExpr(
        "request_id", "client_key", "timestamp_micros(us) AS ts")
    out = shaping.fifo_departures(df, ["client_key"], "ts", "request_id", 10 * US_PER_SECOND,
                                  chunk_us=20 * US_PER_SECOND).orderBy("request_id").collect()
    assert [r["departure_us"] // US_PER_SECOND for r in out] == [0, 10, 20, 50]


def test_backend_queue_in_a_burst(spark, tmp_path):
    """Made-up requests: a burst that is still waiting when its hour ends, a copy, and no client key."""
    start = dt.datetime(2026, 3, 1, 10, 50, tzinfo=dt.timezone.utc)
    rows = [(i, None if i % 2 else "c", start) for i in range(40)] + [(0, "c", start), (99, "c", start + dt.timedelta(hours=5))]
    spark.createDataFrame(rows, "request_id long, client_key string, ts timestamp").coalesce(1).write.parquet(f"{tmp_path}/api_requests.parquet")
    gap = 5 * 3600 * US_PER_SECOND // 82
    first, last = traffic.backend_queue_load(spark, str(tmp_path)).orderBy("hour_start").collect()
    assert (first["requests"], first["delayed"], first["max_wait_us"]) == (40, 39, 39 * gap)
    assert first["queue_left"] == sum(k * gap >= 600 * US_PER_SECOND for k in range(40))
    assert (last["requests"], last["delayed"], last["queue_left"]) == (1, 0, 0)


def test_limit_plan_equals_a_plain_replay(spark, sf0001):
    log = list(duck(sf0001, REQS_SQL).itertuples(index=False, name=None))
    got = {(r["capacity"], r["refill_per_min"]): r for r in traffic.token_bucket_limit_plan(spark, sf0001).collect()}
    assert len(got) == 12
    for (capacity, refill), row in got.items():
        levels, denied, throttled = {}, 0, set()
        for _, client, us in log:
            level, last = levels.get(client, (Fraction(capacity), us))
            level = min(Fraction(capacity), level + Fraction((us - last) * refill, 60 * US_PER_SECOND))
            if level < 1:
                denied, throttled = denied + 1, throttled | {client}
            levels[client] = (level - (level >= 1), us)
        assert (row["requests"], row["denied"], row["throttled_clients"]) == (len(log), denied, len(throttled))
