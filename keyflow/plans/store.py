"""Jobs over the key-value put log: snapshots, lookups, compaction and audits.

A replayed put (same ``seq``) is one put and puts without a key are dropped.
Keys are exact text. Of two puts to a key the later has the greater
(``put_ts``, ``seq``); the last write wins, there are no deletes, and an empty
value is a value. Flush generations are numbered 1, 2, ... with newer
generations holding newer puts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import kvlog
from keyflow.operators.kvlog import GENERATION_ORDER
from keyflow.session import run_folder, table_root
from keyflow.sources import sinks, versions
from keyflow.sources.tables import key_probes, put_log, split_on_null, unique_probes, unique_puts

# Generations restored by the compaction and generation-lookup jobs.
RESTORED_GENERATIONS = 28
SNAPSHOT_COLUMNS = ["key", "value", "seq", "put_ts"]
SNAPSHOT_SCHEMA = "key string, value string, seq bigint, put_ts timestamp"
STORE_SCHEMA = f"{SNAPSHOT_SCHEMA}, generation bigint"
STORE_ORDER = ("generation", "put_ts", "seq")
PREFIX = "flag:"


def puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_puts(put_log(spark, data_dir))


def keyed_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts with a key, replayed ones included: a repeated put never changes which one is the latest."""
    return put_log(spark, data_dir).filter(F.col("key").isNotNull())


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_probes(key_probes(spark, data_dir))


def snapshot_of(log: DataFrame) -> DataFrame:
    return kvlog.latest(log).select(*SNAPSHOT_COLUMNS)


def kv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every key: value, seq and put_ts of its latest put."""
    return snapshot_of(keyed_puts(spark, data_dir))


KV_SNAPSHOT_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value, generation, put_ts FROM put_log WHERE key IS NOT NULL)
SELECT key, arg_max(value, (put_ts, seq)) AS value, arg_max(seq, (put_ts, seq)) AS seq,
       arg_max(put_ts, (put_ts, seq)) AS put_ts
FROM p GROUP BY key
"""


def kv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe answered with its key's current value; absent or null keys give null."""
    snap = kv_snapshot(spark, data_dir).select("key", "value")
    return kvlog.lookup(probes(spark, data_dir).select("probe_id", "key"), snap).select("probe_id", "key", "value")


KV_LOOKUP_SQL = f"""
WITH s AS ({KV_SNAPSHOT_SQL}),
     q AS (SELECT DISTINCT probe_id, key FROM key_probes)
SELECT q.probe_id, q.key, s.value FROM q LEFT JOIN s ON q.key = s.key
"""


def kv_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe answered with the value its key had at the time it was asked."""
    # Hot keys are counted on the raw tables: a scan and a partial aggregate.
    raw = put_log(spark, data_dir).select("key").unionByName(key_probes(spark, data_dir).select("key"))
    out = kvlog.lookup_as_of(probes(spark, data_dir).select("probe_id", "key", "asked_at"),
                             puts(spark, data_dir), hot=kvlog.hot_keys(raw))
    return out.select("probe_id", "key", "asked_at", "value")


KV_LOOKUP_AS_OF_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value, put_ts FROM put_log WHERE key IS NOT NULL),
     q AS (SELECT DISTINCT probe_id, key, asked_at FROM key_probes),
     m AS (SELECT q.probe_id, arg_max(p.value, (p.put_ts, p.seq)) AS value
           FROM q JOIN p ON q.key = p.key AND p.put_ts <= q.asked_at GROUP BY q.probe_id)
SELECT q.probe_id, q.key, q.asked_at, m.value FROM q LEFT JOIN m USING (probe_id)
"""


def puts_up_to(spark: SparkSession, data_dir: str, max_generation: int) -> DataFrame:
    """Puts of the first generations; the generation filter reaches the Parquet scan."""
    return keyed_puts(spark, data_dir).filter(F.col("generation") <= max_generation)


def restored(log: DataFrame, max_generation: int) -> DataFrame:
    """Latest put per key among generations up to ``max_generation``, newest generation first."""
    kept = log.filter(F.col("generation") <= max_generation)
    return kvlog.latest(kept, order=GENERATION_ORDER, values=("value", "seq", "put_ts", "generation"))


def kv_generation_lookup(spark: SparkSession, data_dir: str,
                         max_generation: int = RESTORED_GENERATIONS) -> DataFrame:
    """Probes against the store restored to its first generations: value and answering generation."""
    store = restored(puts_up_to(spark, data_dir, max_generation), max_generation).select("key", "value", "generation")
    return kvlog.lookup(probes(spark, data_dir).select("probe_id", "key"), store).select(
        "probe_id", "key", "value", "generation")


KV_GENERATION_LOOKUP_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value, generation FROM put_log WHERE key IS NOT NULL AND generation <= 28),
     s AS (SELECT key, arg_max(value, (generation, seq)) AS value, max(generation) AS generation
           FROM p GROUP BY key),
     q AS (SELECT DISTINCT probe_id, key FROM key_probes)
SELECT q.probe_id, q.key, s.value, s.generation FROM q LEFT JOIN s ON q.key = s.key
"""


def kv_compaction(spark: SparkSession, data_dir: str, max_generation: int = RESTORED_GENERATIONS) -> DataFrame:
    """Publish one table with the latest put per key of the first generations; inputs untouched."""
    compacted = restored(puts_up_to(spark, data_dir, max_generation), max_generation).select(
        "key", "value", "seq", "put_ts", "generation")
    root = table_root(spark, "kv_compaction", data_dir)
    return spark.read.parquet(sinks.publish(compacted, root))


KV_COMPACTION_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value, generation, put_ts FROM put_log
           WHERE key IS NOT NULL AND generation <= 28)
SELECT key, arg_max(value, (generation, seq)) AS value, arg_max(seq, (generation, seq)) AS seq,
       arg_max(put_ts, (generation, seq)) AS put_ts, max(generation) AS generation
FROM p GROUP BY key
"""


def kv_changed_keys(spark: SparkSession, data_dir: str, max_generation: int = RESTORED_GENERATIONS) -> DataFrame:
    """Keys whose value at the end of the log differs from the end of ``max_generation``.

    Both states come from one aggregation: the old state only lets puts of
    the first generations compete.
    """
    log = keyed_puts(spark, data_dir)
    ordering = F.struct("put_ts", "seq")
    both = log.groupBy("key").agg(
        F.max_by("value", ordering).alias("new_value"),
        F.max_by(F.struct("value"), F.when(F.col("generation") <= max_generation, ordering)).alias("_old"))
    return (both.filter(F.col("_old").isNull() | (F.col("_old.value") != F.col("new_value")))
            .select("key", F.col("_old.value").alias("old_value"), "new_value"))


KV_CHANGED_KEYS_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value, generation, put_ts FROM put_log WHERE key IS NOT NULL),
     n AS (SELECT key, arg_max(value, (put_ts, seq)) AS new_value FROM p GROUP BY key),
     o AS (SELECT key, arg_max(value, (put_ts, seq)) AS old_value FROM p WHERE generation <= 28 GROUP BY key)
SELECT n.key, o.old_value, n.new_value FROM n LEFT JOIN o USING (key)
WHERE o.key IS NULL OR o.old_value <> n.new_value
"""


def kv_generation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per generation: puts, distinct keys, and puts already overwritten by a later put.

    Each key has exactly one latest put, so the puts of a generation that are
    still current number the keys whose latest put lies in it; no join back.
    """
    log = puts(spark, data_dir)
    per_gen = log.groupBy("generation").agg(F.count(F.lit(1)).alias("puts"),
                                            F.countDistinct("key").alias("keys"))
    winners = (kvlog.latest(log, values=("generation",)).groupBy("generation")
               .agg(F.count(F.lit(1)).alias("_current")))
    return (per_gen.join(winners, "generation", "left")
            .select("generation", "puts", "keys",
                    (F.col("puts") - F.coalesce(F.col("_current"), F.lit(0))).alias("superseded")))


KV_GENERATION_STATS_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value, generation, put_ts FROM put_log WHERE key IS NOT NULL),
     w AS (SELECT key, arg_max(seq, (put_ts, seq)) AS wseq FROM p GROUP BY key)
SELECT generation, count(*) AS puts, count(DISTINCT p.key) AS keys,
       sum(CASE WHEN p.seq = w.wseq THEN 0 ELSE 1 END) AS superseded
FROM p JOIN w USING (key) GROUP BY generation
"""


def kv_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: number of puts, distinct values, first and last put time."""
    return puts(spark, data_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("puts"), F.countDistinct("value").alias("distinct_values"),
        F.min("put_ts").alias("first_put_ts"), F.max("put_ts").alias("last_put_ts"))


KV_KEY_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value, put_ts FROM put_log WHERE key IS NOT NULL)
SELECT key, count(*) AS puts, count(DISTINCT value) AS distinct_values, min(put_ts) AS first_put_ts,
       max(put_ts) AS last_put_ts FROM p GROUP BY key
"""


def kv_read_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key probe: the newest generation holding its key and the generations a lookup reads.

    A newest-first lookup stops at the first generation holding the key, so
    keys last written long ago, and absent keys, cost the most reads; the
    figures show where compaction pays.
    """
    asked = probes(spark, data_dir).select("probe_id", "key")
    return kvlog.read_amplification(asked, puts(spark, data_dir)).select(
        "probe_id", "key", "found_in_generation", "generations_read")


KV_READ_AMPLIFICATION_SQL = """
WITH p AS (SELECT DISTINCT seq, key, generation FROM put_log WHERE key IS NOT NULL),
     k AS (SELECT key, max(generation) AS found_in_generation FROM p GROUP BY key),
     g AS (SELECT max(generation) AS top FROM p),
     q AS (SELECT DISTINCT probe_id, key FROM key_probes)
SELECT q.probe_id, q.key, k.found_in_generation,
       CASE WHEN k.found_in_generation IS NULL THEN g.top ELSE g.top - k.found_in_generation + 1 END
         AS generations_read
FROM q LEFT JOIN k ON q.key = k.key CROSS JOIN g
"""


def kv_prefix_scan(spark: SparkSession, data_dir: str, prefix: str = PREFIX) -> DataFrame:
    """Current values of the keys starting with ``prefix`` (UTF-8 bytes), in key order.

    The prefix filter runs before the aggregation and reaches the Parquet scan
    as a pushed ``StringStartsWith``.
    """
    # Copies of a put share its key, so filtering before de-duplication is exact.
    log = unique_puts(put_log(spark, data_dir).filter(F.col("key").startswith(prefix)))
    return snapshot_of(log).select("key", "value").orderBy("key")


KV_PREFIX_SCAN_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value, put_ts FROM put_log WHERE key IS NOT NULL AND starts_with(key, 'flag:'))
SELECT key, arg_max(value, (put_ts, seq)) AS value FROM p GROUP BY key
"""


def kv_sorted_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current snapshot sorted by key, so that a filter on the key reads few row groups."""
    root = run_folder(spark, "kv_sorted_snapshot")
    upsert_snapshot(keyed_puts(spark, data_dir), root, 0)
    return stored_snapshot(spark, root)


def upsert_snapshot(puts: DataFrame, root: str, batch: int) -> None:
    """Merge newer puts into the snapshot stored at ``root`` as upserts, as its version ``batch``.

    Earlier versions stay readable. A version that is there already is left as it is, so
    repeating a batch changes nothing.
    """
    versions.upsert(puts, root, batch, SNAPSHOT_SCHEMA)


def stored_snapshot(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """The snapshot stored at ``root``, now or after ``batch``: key, value, seq, put_ts; empty if nothing was stored."""
    return versions.read(spark, root, SNAPSHOT_SCHEMA, batch)


def kv_snapshot_upsert(spark: SparkSession, data_dir: str, base_generation: int = RESTORED_GENERATIONS) -> DataFrame:
    """Store the snapshot of the first generations, then upsert the newer puts into it."""
    log = keyed_puts(spark, data_dir)
    root = run_folder(spark, "kv_snapshot_upsert")
    upsert_snapshot(log.filter(F.col("generation") <= base_generation), root, 0)
    upsert_snapshot(log.filter(F.col("generation") > base_generation), root, 1)
    return stored_snapshot(spark, root)


def take_in(log: DataFrame, root: str, at_once: int = 8, apart: int = 3) -> None:
    """Store the flush generations of ``log`` that the store at ``root`` lacks, oldest first.

    One job writes ``at_once`` generations, each sorted by key in a folder of its own. When
    more than ``apart`` such writes wait, they are merged into a new version of the compacted
    table. A stopped run goes on with the first generation that no complete write holds.
    """
    spark = log.sparkSession
    done = max(versions.versions(spark, f"{root}/generations"), default=-1)
    new = [r["generation"] for r in log.filter(F.col("generation") > done).select("generation").distinct()
           .orderBy("generation").collect()]
    for i in range(0, len(new), at_once):
        low, high = new[i], new[min(i + at_once, len(new)) - 1]
        rows = log.filter(F.col("generation").between(low, high)).groupBy("generation", "key").agg(
            F.max_by(F.struct("value", "seq", "put_ts"), F.struct("put_ts", "seq")).alias("put"))
        versions.write(rows.select("key", "put.*", "generation"), f"{root}/generations", high, folders=["generation"])
        if len(waiting := _not_compacted(spark, root)) > apart:
            versions.upsert(_read_generations(spark, waiting), f"{root}/compacted", high, STORE_SCHEMA, STORE_ORDER)


def _not_compacted(spark: SparkSession, root: str) -> list[str]:
    compacted = max(versions.versions(spark, f"{root}/compacted"), default=-1)
    return [path for n, path in versions.versions(spark, f"{root}/generations").items() if n > compacted]


def _read_generations(spark: SparkSession, paths: list[str]) -> DataFrame:
    rows = spark.createDataFrame([], STORE_SCHEMA)
    for path in paths:
        rows = rows.unionByName(spark.read.schema(STORE_SCHEMA).parquet(path))
    return rows


def stored_puts(spark: SparkSession, root: str) -> DataFrame:
    """The latest put of every key in the store at ``root``, from the compacted table and what came after it."""
    rows = versions.read(spark, f"{root}/compacted", STORE_SCHEMA).unionByName(_read_generations(spark, _not_compacted(spark, root)))
    return kvlog.latest(rows, order=STORE_ORDER, values=[c for c in rows.columns if c != "key"])


def kv_store_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take in the put log generation by generation, then answer every probe from the stored files.

    With ``root``, the store of an earlier or stopped run goes on from where it was.
    """
    root = root or run_folder(spark, "kv_store_job")
    take_in(keyed_puts(spark, data_dir), root)
    asked = probes(spark, data_dir).select("probe_id", "key")
    return kvlog.lookup(asked, stored_puts(spark, root)).select("probe_id", "key", "value", "seq", "generation")


KV_STORE_JOB_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value, generation, put_ts FROM put_log WHERE key IS NOT NULL),
     s AS (SELECT key, arg_max(value, (generation, put_ts, seq)) AS value,
                  arg_max(seq, (generation, put_ts, seq)) AS seq, max(generation) AS generation FROM p GROUP BY key),
     q AS (SELECT DISTINCT probe_id, key FROM key_probes)
SELECT q.probe_id, q.key, s.value, s.seq, s.generation FROM q LEFT JOIN s ON q.key = s.key
"""


def put_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the put log once per seq; puts without a key go to a quarantine."""
    split = split_on_null(put_log(spark, data_dir), "seq", "key")
    root = table_root(spark, "put_log_clean", data_dir)
    sinks.publish(split.quarantine, f"{root}/quarantine")
    return spark.read.parquet(sinks.publish(split.clean, f"{root}/clean"))


PUT_LOG_CLEAN_SQL = """
SELECT DISTINCT seq, key, value, generation, put_ts FROM put_log WHERE key IS NOT NULL
"""
