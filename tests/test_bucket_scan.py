from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyflow.functions.timecols import US_PER_SECOND
from keyflow.operators import admission, bucket_scan
from keyflow.operators.admission import LeakyBucketMeter, Rate, TokenBucket
from keyflow.operators.bucket_scan import _Algebra, _evaluate
from keyflow.plans import traffic
from tests.oracle import rows_of_spark

BUCKETS = {
    "token": TokenBucket(5, Rate(1, 60 * US_PER_SECOND)),
    "leaky": LeakyBucketMeter(5, Rate(1, 60 * US_PER_SECOND)),
    "token_fractional": TokenBucket(2.5, Rate(0.75, 7 * US_PER_SECOND)),
}


@pytest.mark.parametrize("name", sorted(BUCKETS))
def test_level_map_equals_stepping(name):
    """The symbolic map of a run, applied to any start level, equals stepping the run from it."""
    bucket = BUCKETS[name]
    alg = _Algebra(bucket)
    rng = random.Random(7)
    for _ in range(200):
        gaps = [rng.choice([0, 0, 1, 10 ** 5, 10 ** 6, 3 * 10 ** 7, 10 ** 8, 10 ** 9])
                for _ in range(rng.randint(1, 60))]
        pieces = alg.request(alg.identity())
        for g in gaps:
            pieces = alg.request(alg.elapse(pieces, g))
        assert len(pieces) <= alg.cap // alg.unit_cost + 2
        for start in {0, 1, alg.unit_cost - 1, alg.unit_cost, alg.cap, rng.randint(0, alg.cap)}:
            t = 10 ** 12
            state, _ = bucket.step((start, t), t)
            for g in gaps:
                t += g
                state, _ = bucket.step(state, t)
            assert _evaluate(pieces, start) == state[0]


def _compare(spark, reqs, bucket, chunk_us, hot_rows):
    ref = admission.fold_decisions(reqs, {"admitted": bucket}).select("request_id", "admitted")
    got = bucket_scan.bucket_decisions(reqs, bucket, chunk_us=chunk_us, hot_rows=hot_rows).select(
        "request_id", F.col("admitted").alias("got"))
    both = ref.join(got, "request_id", "full")
    assert both.count() == ref.count()
    assert both.filter(~F.col("admitted").eqNullSafe(F.col("got"))).count() == 0


@pytest.mark.parametrize("name", ["token", "leaky"])
@pytest.mark.parametrize("chunk_us,hot_rows", [(60 * US_PER_SECOND, 1), (600 * US_PER_SECOND, 200)])
def test_chunked_equals_ordered_fold(spark, sf001, name, chunk_us, hot_rows):
    _compare(spark, traffic.requests(spark, sf001), BUCKETS[name], chunk_us, hot_rows)


@pytest.mark.parametrize("name", sorted(BUCKETS))
def test_chunked_dense_single_client(spark, name):
    # Made-up traffic: one client sending bursts (many at one instant, runs a
    # second apart) with idle gaps, cut into one-second chunks.
    rng = random.Random(11)
    rows, t, rid = [], 1_772_000_000 * US_PER_SECOND, 0
    for _ in range(300):
        t += rng.choice([0, 0, 200_000, US_PER_SECOND, 30 * US_PER_SECOND, 10 * 60 * US_PER_SECOND])
        for _ in range(rng.choice([1, 1, 3, 12])):
            rid += 1
            rows.append((rid, "acct-hot", t))
    rows.append((rid + 1, "acct-quiet", t))
    reqs = spark.createDataFrame(rows, "request_id long, client_key string, us long").select(
        "request_id", "client_key", F.timestamp_micros("us").alias("ts"))
    _compare(spark, reqs, BUCKETS[name], US_PER_SECOND, 2)


def test_only_hot_keys_are_chunked(spark, sf001):
    reqs = traffic.requests(spark, sf001)
    # With the default threshold no key of the small tables is hot.
    assert bucket_scan.bucket_decisions(reqs, BUCKETS["token"]).count() == reqs.count()
    with pytest.raises(TypeError):
        bucket_scan.bucket_decisions(reqs, admission.SlidingLog(10, 60 * US_PER_SECOND))


@pytest.mark.parametrize("hot_rows", [1, 100_000])
def test_final_state_equals_ordered_fold(spark, sf001, hot_rows):
    reqs = traffic.requests(spark, sf001)
    bucket = BUCKETS["token"]
    want = {r["client_key"]: tuple(r) for r in admission.fold_final_state(reqs, bucket).collect()}
    got = {r["client_key"]: (r["client_key"], r["last_ts"], r["tokens"], r["requests"], r["admitted"])
           for r in bucket_scan.bucket_final_state(reqs, bucket, chunk_us=60 * US_PER_SECOND,
                                                   hot_rows=hot_rows).collect()}
    assert got == want


def test_levels_follow_decisions(spark, sf001):
    reqs = traffic.requests(spark, sf001)
    bucket = BUCKETS["token"]
    dec = bucket_scan.bucket_decisions(reqs, bucket, level_out="level", hot_rows=50)
    assert dec.filter((F.col("level") < 0) | (F.col("level") > bucket.s.cap)).count() == 0


def _compare_reset(spark, reqs, bucket, chunk_us, hot_rows):
    ref = admission.fold_decisions(reqs, {"admitted": admission.HomeNodeReset(bucket)}, keep=["node"], aux="node")
    got = bucket_scan.bucket_decisions(reqs, bucket, keep=("node",), reset_col="node", chunk_us=chunk_us,
                                       hot_rows=hot_rows).select("request_id", F.col("admitted").alias("got"))
    both = ref.select("request_id", "admitted").join(got, "request_id", "full")
    assert both.count() == ref.count()
    assert both.filter(~F.col("admitted").eqNullSafe(F.col("got"))).count() == 0


@pytest.mark.parametrize("name", sorted(BUCKETS))
def test_chunked_resets_dense_single_client(spark, name):
    # Made-up traffic: one client whose home node flips often, sometimes to
    # no node at all, with bursts inside and across one-second chunks.
    rng = random.Random(5)
    rows, t, rid = [], 1_772_000_000 * US_PER_SECOND, 0
    for _ in range(400):
        t += rng.choice([0, 150_000, US_PER_SECOND, 20 * US_PER_SECOND])
        node = rng.choice(["n1", "n1", "n1", "n2", None])
        for _ in range(rng.choice([1, 2, 6])):
            rid += 1
            rows.append((rid, "acct-hot", t, node))
    reqs = spark.createDataFrame(rows, "request_id long, client_key string, us long, node string").select(
        "request_id", "client_key", F.timestamp_micros("us").alias("ts"), "node")
    _compare_reset(spark, reqs, BUCKETS[name], US_PER_SECOND, 2)


@pytest.mark.parametrize("hot_rows", [1, 50, 100_000])
def test_resumed_from_saved_levels_equals_one_run(spark, sf001, hot_rows):
    reqs = traffic.requests(spark, sf001)
    bucket = BUCKETS["token"]
    cut = "timestamp'2026-03-07 12:00:00'"
    first = bucket_scan.bucket_decisions(reqs.filter(f"ts < {cut}"), bucket, keep=("ts",), level_out="level")
    saved = first.groupBy("client_key").agg(
        F.max_by(F.struct("level", F.unix_micros("ts").alias("last_us")), F.struct("ts", "request_id")).alias("s")
    ).select("client_key", "s.*")
    rest = bucket_scan.bucket_decisions(reqs.filter(f"ts >= {cut}"), bucket, hot_rows=hot_rows, start=saved)
    both = first.select("request_id", "client_key", "admitted").union(rest)
    assert rows_of_spark(both) == rows_of_spark(admission.fold_decisions(reqs, {"admitted": bucket}))
