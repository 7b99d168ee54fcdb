from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.operators import kvlog
from keyflow.plans import store
from keyflow.sources import versions
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("fn,sql", [
    (store.kv_snapshot, store.KV_SNAPSHOT_SQL),
    (store.kv_lookup, store.KV_LOOKUP_SQL),
    (store.kv_lookup_as_of, store.KV_LOOKUP_AS_OF_SQL),
    (store.kv_generation_lookup, store.KV_GENERATION_LOOKUP_SQL),
    (store.kv_compaction, store.KV_COMPACTION_SQL),
    (store.kv_changed_keys, store.KV_CHANGED_KEYS_SQL),
    (store.kv_generation_stats, store.KV_GENERATION_STATS_SQL),
    (store.kv_key_history, store.KV_KEY_HISTORY_SQL),
    (store.kv_read_amplification, store.KV_READ_AMPLIFICATION_SQL),
    (store.kv_prefix_scan, store.KV_PREFIX_SCAN_SQL),
    (store.put_log_clean, store.PUT_LOG_CLEAN_SQL),
    (store.kv_sorted_snapshot, store.KV_SNAPSHOT_SQL),
    (store.kv_snapshot_upsert, store.KV_SNAPSHOT_SQL),
    (store.kv_store_job, store.KV_STORE_JOB_SQL),
])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(store.kv_snapshot(spark, odd), odd, store.KV_SNAPSHOT_SQL)
    assert_same(store.kv_lookup_as_of(spark, odd), odd, store.KV_LOOKUP_AS_OF_SQL)
    assert_same(store.kv_read_amplification(spark, odd), odd, store.KV_READ_AMPLIFICATION_SQL)


def test_read_amplification_small_log(spark):
    # Made-up log: "a" rewritten in generations 1 and 3, "b" only in 1, a
    # repeated put, and probes for a missing key, a null key and a key that
    # differs only by case.
    puts = spark.createDataFrame(
        [(1, "a", 1), (2, "b", 1), (3, "a", 3), (3, "a", 3), (4, "c", 2)],
        "seq long, key string, generation long").dropDuplicates(["seq"])
    asked = spark.createDataFrame(
        [(10, "a"), (11, "b"), (12, "zz"), (13, None), (14, "A"), (15, "c")], "probe_id long, key string")
    got = {r["probe_id"]: (r["found_in_generation"], r["generations_read"])
           for r in kvlog.read_amplification(asked, puts).collect()}
    assert got == {10: (3, 1), 11: (1, 3), 12: (None, 3), 13: (None, 3), 14: (None, 3), 15: (2, 2)}


def test_prefix_scan_pushes_filter(spark, sf001):
    plan = store.kv_prefix_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(key,flag:)" in plan


def test_point_read_pushes_the_key_down_to_sorted_files(spark, sf001):
    snap = store.kv_sorted_snapshot(spark, sf001)
    read = snap.filter(F.col("key").isin("flag:x", "cart:1"))
    assert "PushedFilters: [In(key, [cart:1,flag:x])]" in read._jdf.queryExecution().executedPlan().toString()
    files = snap.groupBy(F.input_file_name().alias("file")).agg(F.min("key").alias("a"), F.max("key").alias("b")).orderBy("a").collect()
    assert all(x["b"] < y["a"] for x, y in zip(files, files[1:]))


def test_small_log_semantics(spark):
    log = spark.createDataFrame(
        [(1, "a", "1", 1, 10), (2, "b", "2", 1, 11), (3, "a", "3", 2, 12), (4, "a", "", 2, 12)],
        "seq long, key string, value string, generation long, t long",
    ).withColumn("put_ts", F.timestamp_micros("t"))
    snap = {r["key"]: r["value"] for r in store.snapshot_of(log).collect()}
    # Equal put times: the greater seq is later, and an empty value is a value.
    assert snap == {"a": "", "b": "2"}
    gen = {r["key"]: (r["value"], r["generation"]) for r in store.restored(log, 1).collect()}
    assert gen == {"a": ("1", 1), "b": ("2", 1)}
    probes = spark.createDataFrame([(1, "a", 11), (2, "a", 12), (3, "z", 20), (4, None, 20), (5, "a", 9)],
                                   "probe_id long, key string, t long").withColumn("asked_at", F.timestamp_micros("t"))
    got = {r["probe_id"]: r["value"] for r in kvlog.lookup_as_of(probes, log).collect()}
    assert got == {1: "1", 2: "", 3: None, 4: None, 5: None}


def test_as_of_across_day_chunks(spark):
    day = 86_400_000_000
    log = spark.createDataFrame([(1, "k", "v1", 1, 5), (2, "k", "v2", 1, 3 * day + 7)],
                                "seq long, key string, value string, generation long, t long"
                                ).withColumn("put_ts", F.timestamp_micros("t"))
    probes = spark.createDataFrame([(1, "k", 2 * day), (2, "k", 3 * day + 6), (3, "k", 3 * day + 7)],
                                   "probe_id long, key string, t long").withColumn("asked_at", F.timestamp_micros("t"))
    got = {r["probe_id"]: r["value"] for r in kvlog.lookup_as_of(probes, log).collect()}
    assert got == {1: "v1", 2: "v1", 3: "v2"}
    # The same key treated as hot, with chunks of one microsecond and of one hour.
    for width in (1, 3_600_000_000):
        hot = kvlog.lookup_as_of(probes, log, hot_chunk_us=width, hot_rows=1)
        assert {r["probe_id"]: r["value"] for r in hot.collect()} == {1: "v1", 2: "v1", 3: "v2"}


def test_as_of_with_hot_keys_matches_sql(spark, sf001):
    # Every key counts as hot: all of them take minute chunks.
    out = kvlog.lookup_as_of(store.probes(spark, sf001).select("probe_id", "key", "asked_at"),
                             store.puts(spark, sf001), hot_rows=1)
    assert_same(out.select("probe_id", "key", "asked_at", "value"), sf001, store.KV_LOOKUP_AS_OF_SQL)


def test_upserts_are_versions_that_stay_readable(spark, sf001, tmp_path):
    log = store.keyed_puts(spark, sf001)
    root = str(tmp_path / "snap")
    older, newer = log.filter("generation <= 55"), log.filter("generation > 55")
    store.upsert_snapshot(older, root, 0)
    # A stopped write: a version without its mark.
    older.limit(5).write.parquet(f"{root}/stopped")
    (tmp_path / "snap" / "stopped" / "_SUCCESS").unlink()
    (tmp_path / "snap" / "stopped").rename(tmp_path / "snap" / f"v-{1:012d}-stopped")
    store.upsert_snapshot(newer, root, 1)
    known = versions.versions(spark, root)
    store.upsert_snapshot(newer.limit(3), root, 1)
    assert versions.versions(spark, root) == known and list(known) == [0, 1]
    assert rows_of_spark(store.stored_snapshot(spark, root)) == rows_of_spark(store.kv_snapshot(spark, sf001))
    assert rows_of_spark(store.stored_snapshot(spark, root, 0)) == rows_of_spark(store.snapshot_of(older))


def test_upsert_of_a_log_without_keys_gives_an_empty_snapshot(spark, tmp_path):
    nothing = spark.createDataFrame([], store.STORE_SCHEMA)
    store.upsert_snapshot(nothing, str(tmp_path), 0)
    store.upsert_snapshot(nothing, str(tmp_path), 1)
    assert store.stored_snapshot(spark, str(tmp_path)).count() == 0


def test_store_goes_on_after_a_stop(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    log = store.keyed_puts(spark, sf001)
    store.take_in(log.filter("generation <= 20"), root)
    before = versions.versions(spark, f"{root}/generations")
    assert list(before) == [8, 16, 20]
    assert_same(store.kv_store_job(spark, sf001, root), sf001, store.KV_STORE_JOB_SQL)
    after = versions.versions(spark, f"{root}/generations")
    assert before.items() <= after.items() and max(after) == 56
    assert len(versions.versions(spark, f"{root}/compacted")) == 2
    store.take_in(log, root)
    assert versions.versions(spark, f"{root}/generations") == after


def test_hot_key_list_is_bounded(spark):
    # Made-up skew: key k<i> appears 2**i times.
    rows = [(f"k{i}",) for i in range(12) for _ in range(2 ** i)]
    keyed = spark.createDataFrame(rows, "key string")
    total = len(rows)
    for cap in (1, 3, 50):
        hot = {r["key"] for r in kvlog.hot_keys(keyed, hot_rows=1, max_hot_keys=cap).collect()}
        assert len(hot) <= cap
        assert hot == {f"k{i}" for i in range(12) if 2 ** i * cap >= total}
