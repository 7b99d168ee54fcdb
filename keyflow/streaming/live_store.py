"""A key-value snapshot kept current while the put log arrives as a stream.

Each micro-batch writes a new version of the snapshot, numbered by the batch id
(:func:`keyflow.plans.store.upsert_snapshot`), and earlier ones stay readable. A batch
replayed after a failure finds its version and writes nothing. No state store is needed:
the table is the state.

Puts compete by (put time, seq), so a late-arriving older put never replaces
a newer one, replayed copies change nothing, and the final table does not
depend on how the log was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.plans import store
from keyflow.streaming.runs import BatchWriter


def snapshot_writer(root: str) -> BatchWriter:
    """``foreachBatch`` writer that upserts each batch of puts into the snapshot at ``root``."""

    def write(df: DataFrame, batch_id: int) -> None:
        store.upsert_snapshot(df.filter(F.col("key").isNotNull()), root, batch_id)

    return write
