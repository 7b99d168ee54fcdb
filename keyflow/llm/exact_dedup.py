"""Exact duplicates by sorting documents on their content.

Texts are compared after blanks are removed. Sampled splitters cut the sorted
order of all texts into ranges (``repartitionByRange``), each range is sorted
outside memory if need be, and equal texts end up next to each other, where the
full texts are compared and one row of each run stays. Texts sort by their first
characters, then by a digest, so that splitters stay small and a common
beginning does not fill one range.

A text that makes up a large share of all rows would fill one range, so such
texts are settled before the sort: digests are counted with a partial sum in
each task, and the few digests above the share (at most ``1 / frequent_share``
of them, hence safe to collect and broadcast) bring their answer along. Their rows are not
sorted at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.documents import documents, without

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"

EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, coalesce(text, '') AS raw,
         regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g') AS norm
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       first_value(doc_id) OVER w = doc_id AS kept,
       sha256(norm) AS text_sha256
FROM t
WINDOW w AS (PARTITION BY norm ORDER BY length(raw) DESC, doc_id)
"""


def without_blanks(text: Column) -> Column:
    out = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def exact_duplicates(docs: DataFrame, frequent_share: float = 0.001, frequent_rows: int = 10_000) -> DataFrame:
    """For every row, the row of its group of equal texts that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the
    row with the most characters before blanks were removed stays, then the one
    with the smallest id. A null text counts as empty, and all empty texts are one
    group. Only ``doc_id`` and ``text`` are read. An empty table gives no rows.
    Rows that repeat an id are counted one by one and share their answer. Rows
    without an id come after those with one.

    Texts with at least ``frequent_rows`` rows and ``frequent_share`` of all are counted by their
    digest; all others are settled by the sort.
    """
    texts = docs.select("doc_id", without_blanks(F.col("text")).alias("content"),
                        F.length(F.coalesce("text", F.lit(""))).alias("chars"))
    digests = texts.withColumn("text_sha256", F.sha2("content", 256))
    first = F.struct("chars", F.col("doc_id").isNotNull().alias("named"), (-F.col("doc_id")).alias("order"), "doc_id")

    at_least = max(frequent_rows, int(docs.count() * frequent_share))
    counted = (digests.groupBy("text_sha256")
               .agg(F.count("*").alias("frequent_size"), F.max(first).alias("best"))
               .filter(F.col("frequent_size") >= at_least)
               .select("text_sha256", "frequent_size", F.col("best.doc_id").alias("frequent_keep")))
    frequent = docs.sparkSession.createDataFrame(counted.collect(), counted.schema)
    marked = digests.join(F.broadcast(frequent), "text_sha256", "left")
    settled = marked.filter(F.col("frequent_size").isNotNull()).select(
        "doc_id", F.col("frequent_keep").alias("keep_id"), F.col("frequent_size").alias("group_size"), "text_sha256")

    # The window groups by the columns the ranges are cut on, so it needs no further shuffle.
    ranges = marked.filter(F.col("frequent_size").isNull()).select(
        "doc_id", F.substring("content", 1, 32).alias("head"), "text_sha256", "content", "chars")
    equal = Window.partitionBy("head", "text_sha256", "content")
    ordered = equal.orderBy(F.desc("chars"), F.asc_nulls_last("doc_id"))
    compared = ranges.repartitionByRange("head", "text_sha256").select(
        "doc_id", F.first("doc_id").over(ordered).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"), "text_sha256")

    return compared.unionByName(settled).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one but for blanks, and which one stays."""
    return exact_duplicates(documents(spark, data_dir))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents less all but one of each group of equal texts."""
    return without(docs, lambda rows: exact_duplicates(rows).filter(~F.col("kept")))
