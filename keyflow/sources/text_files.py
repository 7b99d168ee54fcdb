"""Lines of text files with their place in the file, however the files are split for reading.

Spark cuts large files into blocks and reads each on its own, so no task knows how many
lines lie before its block. The lines of a block are numbered in the order they are read, and
the counts of the blocks before, one small row each, give the rest of a line's number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.sources import sinks


def numbered_lines(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """``file_name, line_no, line`` of all text files below ``folder``.

    ``file_name`` is the path below ``folder`` and ``line_no`` counts from 1. A line ends at
    a line feed, a carriage return or both. The lines are first stored at ``work``, which
    settles the numbers.
    """
    # The hidden column gives the path as a URI, where blanks and other signs are escaped.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    root = folder.rstrip("/").split("://", 1)[-1]
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select(F.substring_index(path, f"{root}/", -1).alias("file_name"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"),
                     F.col("value").alias("line")))
    lines = spark.read.parquet(sinks.publish(lines, work))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("before")))
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("id") + F.col("before") + 1).cast("int").alias("line_no"), "line")
