"""Shared helpers for document tables (``doc_id``, ``text``, ``lang``, ``source``, ...)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import run_folder
from keyflow.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def without(docs: DataFrame, chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows that ``chosen`` names, each row decided on its own.

    ``chosen`` gets a table whose ``doc_id`` is never null and never repeated, with
    the ``text`` of each row, and returns the ``doc_id`` of the rows to drop. Where
    ids of ``docs`` are null or repeated, rows are numbered in the order of their
    ids, those without an id last, and the numbers are stored and stand for the ids.
    Every column stays as it is.
    """
    ambiguous = docs.groupBy("doc_id").count().filter("doc_id is null or count > 1")
    if ambiguous.isEmpty():
        return docs.join(chosen(docs).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    # The hash spreads rows without an id over all ranges of the sort.
    numbered = stored(docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).select(
        F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("own")), "documents")
    dropped = chosen(numbered.select(F.col("row").alias("doc_id"), "own.text")).select(F.col("doc_id").alias("row"))
    return numbered.join(dropped.distinct(), "row", "left_anti").select("own.*")


def text_bytes(docs: DataFrame) -> int:
    """Bytes of text in the table; sizes shards so that their memory stays level at any input size."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    Later steps then start from files that outlive any executor, and a result that
    several steps use is computed once.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
