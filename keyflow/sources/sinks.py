"""Versioned table output: a run publishes a whole table or nothing.

A table lives in a root folder and each write makes a new version folder
``v-<millis>-<id>`` below it. Spark's commit protocol writes ``_SUCCESS`` only
when every task of the job has committed, so readers take the newest version
that carries the marker. A job stopped half-way leaves an unmarked folder that
no reader sees, and a rerun adds a new complete version: never a partial or a
doubled table. Old versions are left in place for readers still using them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` (empty if it does not exist)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders of ``root`` whose write committed, oldest first."""
    return [f"{root}/{n}" for n in list_dirs(spark, root)
            if n.startswith("v-") and exists(spark, f"{root}/{n}/_SUCCESS")]


def new_version_path(root: str) -> str:
    return f"{root}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = (), path: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its path.

    ``path`` names the version folder (below ``root``, starting ``v-``)
    instead of a time-stamped one.
    """
    path = path or new_version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of the table at {root}")
    return spark.read.parquet(path)
