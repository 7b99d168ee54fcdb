"""Decisions of keys that are cut in time equal one ordered fold."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyflow.functions.timecols import US_PER_SECOND
from keyflow.operators import admission, busy_keys
from keyflow.operators.admission import AnchoredWindow, LeakyBucketMeter, Rate, SlidingLog, TokenBucket
from keyflow.plans import traffic


def _same(got, want, names):
    both = want.join(got.select("request_id", *[F.col(n).alias(f"got_{n}") for n in names]), "request_id", "full")
    differ = [~F.col(n).eqNullSafe(F.col(f"got_{n}")) for n in names]
    counts = both.agg(F.count("*"), *[F.count_if(d) for d in differ]).first()
    assert tuple(counts) == (want.count(), *[0] * len(names))


def _dense(spark, r, clients=2, n=4000, width=60 * US_PER_SECOND):
    """Made-up requests: dense stretches, pauses of just the window's length and longer, equal times."""
    rows, gaps = [], [0, 0, 1, 10 ** 5, 10 ** 6, 3 * 10 ** 6, width - 1, width, width + 1, 5 * width]
    weights = [9, 9, 9, 60, 60, 20, 1, 1, 1, 1]
    for c in range(clients):
        t = 1_772_000_000_000_000 + r.randint(0, width)
        for _ in range(n):
            t += r.choices(gaps, weights)[0]
            rows.append((len(rows), f"c{c}", t))
    r.shuffle(rows)
    return spark.createDataFrame(rows, "request_id long, client_key string, t long").select(
        "request_id", "client_key", F.timestamp_micros("t").alias("ts"))


@pytest.mark.parametrize("limit, block_windows", [(10, 48), (3, 1), (200, 2)])
def test_busy_client_equals_ordered_fold(spark, limit, block_windows):
    reqs = _dense(spark, random.Random(limit)).cache()
    width = 60 * US_PER_SECOND
    log, window = SlidingLog(limit, width), AnchoredWindow(limit, width)
    _same(busy_keys.sliding_log_decisions(reqs, log), admission.fold_decisions(reqs, {"admitted": log}), ["admitted"])
    _same(busy_keys.anchored_decisions(reqs, window, block_windows=block_windows),
          admission.fold_decisions(reqs, {"admitted": window}), ["admitted"])


def test_sliding_log_sorts_no_requests_of_a_client_that_never_pauses(spark):
    """One task sees a busy client's packed times, a row for each interval, not its requests."""
    width = 60 * US_PER_SECOND
    reqs = spark.range(20_000).select(F.col("id").alias("request_id"), F.lit("c").alias("client_key"),
                                      F.timestamp_micros(F.col("id") * 10 ** 5).alias("ts"))
    log = SlidingLog(10, width)
    decided = busy_keys.sliding_log_decisions(reqs, log)
    _same(decided, admission.fold_decisions(reqs, {"admitted": log}), ["admitted"])
    assert decided.select(F.spark_partition_id()).distinct().count() > 1


def test_all_limiters_with_some_busy_clients(spark, sf0001):
    reqs = traffic.requests(spark, sf0001)
    hot = reqs.groupBy("client_key").count().filter("count > 20").select("client_key")
    names = list(traffic.limiters())
    got = busy_keys.decisions(reqs, traffic.limiters(), keep=["ts"], hot=hot)
    want = admission.fold_decisions(reqs, traffic.limiters(), keep=["ts"])
    assert got.columns == want.columns
    _same(got, want, names)


def test_busy_clients_move_once_for_all_buckets(spark):
    """More bucket settings add no shuffle and no join, and decide as an ordered fold does."""
    minute = 60 * US_PER_SECOND
    # An empty text is a client like any other.
    reqs = _dense(spark, random.Random(5), clients=3).replace("c0", "", "client_key").cache()
    hot = spark.createDataFrame([("",), ("c1",)], "client_key string")
    buckets = {"small": TokenBucket(5, Rate(1, minute)), "large": TokenBucket(50, Rate(10, minute)),
               "half": TokenBucket(2.5, Rate(0.5, minute)), "leaky": LeakyBucketMeter(20, Rate(5, minute))}

    def moves(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan.count("Exchange hashpartitioning"), plan.count("Join")

    got = busy_keys.decisions(reqs, buckets, keep=["ts"], hot=hot)
    want = admission.fold_decisions(reqs, buckets, keep=["ts"])
    assert got.columns == want.columns
    _same(got, want, list(buckets))
    assert moves(got) == moves(busy_keys.decisions(reqs, {"small": buckets["small"]}, keep=["ts"], hot=hot))


def test_a_busy_client_spreads_over_tasks(spark):
    """Each pause starts a span of its own, and openings are found block by block."""
    reqs = _dense(spark, random.Random(1), clients=1)
    openings = busy_keys.anchored_openings(reqs, 60 * US_PER_SECOND, block_windows=4)
    assert openings.select(F.floor(F.col("_piece") / 4)).distinct().count() > 10
    assert openings.groupBy("_piece").count().filter("count > 1").isEmpty()
