"""Starting live jobs and writing their micro-batches exactly once.

Every live job writes through ``foreachBatch`` into a table whose folders are
named by batch id (:mod:`keyflow.streaming.batchlog`), so a batch replayed
after a failure or restart finds its committed output and writes nothing.
Together with the checkpoint (source offsets and state store versions) this
gives each input row exactly one effect in the output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyflow.streaming import batchlog

BatchWriter = Callable[[DataFrame, int], None]
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that a Python state function gets at a time, at least.
STATE_ROWS = 200_000


def append_once(root: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchWriter:
    """A ``foreachBatch`` writer appending each batch (after ``transform``) once."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform is not None else df
        batchlog.write_batch(out, root, batch_id)

    return write


def start(df: DataFrame, writer: BatchWriter, checkpoint: str, output_mode: str = "append",
          trigger: dict | None = None, name: str | None = None, empty_batches: bool = True) -> StreamingQuery:
    """Start ``df`` into ``writer`` with its state and offsets kept at ``checkpoint``.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``; the default
    processes everything available now and stops, which suits scheduled runs.
    After a batch that moved the watermark, Spark runs one without input. A job whose output
    does not wait for the watermark can do without it (``empty_batches=False``): state that has
    run out then leaves the store with the next input.

    A group's state is handed to Python again with every Arrow batch of its rows, so batches
    are made large: in small ones, a busy group whose state and rows both grow takes time by their product.
    """
    w = (df.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(writer)
         .trigger(**(trigger or {"availableNow": True})))
    if name:
        w = w.queryName(name)
    conf = df.sparkSession.conf
    before = {name: conf.get(name) for name in (EMPTY_BATCHES, ARROW_ROWS)}
    # A query keeps the settings that it was started with.
    conf.set(EMPTY_BATCHES, str(empty_batches and before[EMPTY_BATCHES] == "true").lower())
    # Zero or less stands for no limit.
    if int(before[ARROW_ROWS]) > 0:
        conf.set(ARROW_ROWS, str(max(int(before[ARROW_ROWS]), STATE_ROWS)))
    try:
        return w.start()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def run_available(df: DataFrame, writer: BatchWriter, checkpoint: str, output_mode: str = "append",
                  empty_batches: bool = True) -> None:
    """Process all input available now, then stop; raises if the query failed."""
    q = start(df, writer, checkpoint, output_mode, empty_batches=empty_batches)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
