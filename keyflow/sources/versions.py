"""Numbered versions of a keyed table, each complete and readable as a whole.

Version ``n`` of the table at ``root`` lies in ``<root>/v-<n>-<id>`` and counts once Spark's
``_SUCCESS`` marks it, so a stopped write is never seen and a repeated one changes
nothing. Rows are sorted by key over the files, and Parquet keeps smallest and largest keys and
a Bloom filter of each row group. A filter on the key therefore reads few row groups:
Spark pushes it down to the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import kvlog
from keyflow.sources import sinks


def versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Paths of the complete versions by number, ascending."""
    found: dict[int, str] = {}
    for path in sinks.complete_versions(spark, root):
        found.setdefault(int(path.rsplit("/", 1)[1].split("-")[1]), path)
    return found


def write(rows: DataFrame, root: str, number: int, key: str = "key", folders: Sequence[str] = ()) -> None:
    """Write ``rows`` as version ``number`` unless it is there; with ``folders``, apart by these columns."""
    if number in versions(rows.sparkSession, root):
        return
    by = [*folders, key]
    writer = rows.repartitionByRange(*by).sortWithinPartitions(*by).write.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    (writer.partitionBy(*folders) if folders else writer).parquet(f"{root}/v-{number:012d}-{uuid.uuid4().hex}")


def read(spark: SparkSession, root: str, schema: str, number: int | None = None) -> DataFrame:
    """Version ``number``, or the last before it; without a number the newest. Empty if there is none."""
    known = [path for n, path in versions(spark, root).items() if number is None or n <= number]
    return spark.read.schema(schema).parquet(known[-1]) if known else spark.createDataFrame([], schema)


def upsert(puts: DataFrame, root: str, number: int, schema: str, order: Sequence[str] = kvlog.PUT_ORDER) -> None:
    """Version ``number``: the version before it with the later put of every key of ``puts``."""
    before = read(puts.sparkSession, root, schema, number - 1)
    rows = before.unionByName(puts.select(*before.columns))
    write(kvlog.latest(rows, order=order, values=[c for c in before.columns if c != "key"]), root, number)
