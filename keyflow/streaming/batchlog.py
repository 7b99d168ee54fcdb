"""Idempotent per-batch tables for ``foreachBatch`` sinks.

Each micro-batch writes its rows into ``<root>/b=<batch id>/<attempt>``. A
retried batch that finds a committed attempt (one with ``_SUCCESS``) adds
nothing, since a replayed batch carries the same rows, but it still runs, so that
the job's state store reaches the version that the batch leads to; a half-written
attempt of a crashed run is ignored by readers. Nothing is ever deleted.

:func:`merge_days` keeps a long-running table readable: it merges what the batches
wrote into one part per day, in ``<root>/merged-<last batch>-<id>/day=<date>``. Readers
take each day from its newest merged part and only later batches on their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.timecols import utc_day
from keyflow.sources import sinks

BATCH_COL = "_batch"


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/b={batch_id:012d}"


def committed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    base = _batch_dir(root, batch_id)
    for name in sinks.list_dirs(spark, base):
        if sinks.exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write the rows of one micro-batch once; returns the committed attempt."""
    spark = df.sparkSession
    done = committed_attempt(spark, root, batch_id)
    if done is not None:
        df.write.format("noop").mode("overwrite").save()
        return done
    path = f"{_batch_dir(root, batch_id)}/{uuid.uuid4().hex}"
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
    return path


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    return [int(n.split("=", 1)[1]) for n in sinks.list_dirs(spark, root) if n.startswith("b=")]


def read_batches(spark: SparkSession, root: str, schema: str | None = None, after: int = -1) -> DataFrame:
    """Committed batches later than ``after`` (one attempt each), with the batch id in ``_batch``."""
    paths = [p for p in (committed_attempt(spark, root, b) for b in batch_ids(spark, root) if b > after) if p]
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed batch under {root}")
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")
    return spark.read.parquet(*paths)


def _merged_days(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """The last merged batch (-1 if none) and the folder of the newest part of each day."""
    last, days = -1, {}
    for name in sinks.list_dirs(spark, root):
        if name.startswith("merged-") and sinks.exists(spark, f"{root}/{name}/_SUCCESS"):
            last = int(name.split("-")[1])
            days |= {day: f"{root}/{name}/{day}" for day in sinks.list_dirs(spark, f"{root}/{name}")}
    return last, days


def read_merged(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every row of the table once: merged days and the batches written since."""
    last, days = _merged_days(spark, root)
    rows = read_batches(spark, root, schema, after=last).drop(BATCH_COL)
    return rows.unionByName(spark.read.schema(schema).parquet(*days.values())) if days else rows


def merge_days(spark: SparkSession, root: str, schema: str, time_col: str) -> None:
    """Merge the batches written since the last merge into one part per UTC day of ``time_col``.

    Only days that these batches touch are written again. The merge takes effect as a
    whole when its job commits; until then readers see the single batches.
    """
    last, days = _merged_days(spark, root)
    ids = [b for b in batch_ids(spark, root) if b > last and committed_attempt(spark, root, b)]
    if not ids:
        return
    rows = read_batches(spark, root, schema, after=last).filter(F.col(BATCH_COL) <= max(ids)).drop(BATCH_COL)
    touched = [f"day={r['day']}" for r in rows.select(utc_day(time_col).alias("day")).distinct().collect()]
    old = [days[day] for day in touched if day in days]
    if old:
        rows = rows.unionByName(spark.read.schema(schema).parquet(*old))
    (rows.withColumn("day", utc_day(time_col)).repartitionByRange("day", time_col)
     .write.partitionBy("day").parquet(f"{root}/merged-{max(ids):012d}-{uuid.uuid4().hex}"))


def latest_per_key(spark: SparkSession, root: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Rows of the newest batch per key: the current table of an update-mode stream."""
    rows = read_batches(spark, root, schema)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    best = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
