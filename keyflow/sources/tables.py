"""Readers for the keyed traffic and storage tables, and their clean forms.

Every table is one Parquet data set ``<data_dir>/<name>.parquet``. Replayed or
double-logged rows carry the same id, so de-duplication is a shuffle on that
id alone (an evenly spread key), never on the skewed business key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUEST_COLUMNS = ["request_id", "client_key", "ts", "received_at", "endpoint", "method",
                   "status", "resp_bytes", "user_agent"]
VIEW_COLUMNS = ["view_id", "item", "viewed_at", "received_at", "channel"]
PUT_COLUMNS = ["seq", "key", "value", "generation", "put_ts"]
PROBE_COLUMNS = ["probe_id", "key", "asked_at"]
LINE_COLUMNS = ["file_name", "line_no", "line"]
NODE_COLUMNS = ["node_name", "zone", "joined_at", "left_at"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "view_events")


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_lines")


def put_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "put_log")


def key_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_probes")


def cluster_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_nodes")


def once_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per id; rows sharing an id are exact copies."""
    return df.dropDuplicates([id_col])


@dataclass(frozen=True)
class Split:
    """A clean table and the rows set aside from it."""

    clean: DataFrame
    quarantine: DataFrame


def split_on_null(df: DataFrame, id_col: str, required: str) -> Split:
    """One row per id; rows whose ``required`` column is null go to the quarantine."""
    once = once_per_id(df, id_col)
    return Split(once.filter(F.col(required).isNotNull()), once.filter(F.col(required).isNull()))


def unique_requests(df: DataFrame) -> DataFrame:
    """Id, client and time of each request that has a client key (the unit every limiter decides).

    Copies are identical rows, so the null filter runs before the shuffle and
    reaches the Parquet scan, and ``distinct`` removes them by hash, without a sort.
    """
    return df.filter(F.col("client_key").isNotNull()).select("request_id", "client_key", "ts").distinct()


def unique_views(df: DataFrame) -> DataFrame:
    """Views once per view_id with an item (the unit every counter counts)."""
    return df.filter(F.col("item").isNotNull()).select("view_id", "item", "viewed_at").distinct()


def unique_puts(df: DataFrame) -> DataFrame:
    """Puts once per seq with a key (the put log a store replays)."""
    return once_per_id(df.filter(F.col("key").isNotNull()), "seq")


def unique_probes(df: DataFrame) -> DataFrame:
    """Probes once per probe_id (null keys kept: they are answered with null)."""
    return df.select("probe_id", "key", "asked_at").distinct()
