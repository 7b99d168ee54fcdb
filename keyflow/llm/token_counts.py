"""Token counts of documents in flat token files without an index.

A token file is one long sequence of token ids in which a separator ends each
document. Blocks of a file are searched for separators independently of each
other. A prefix scan over the blocks' sums then tells how many documents and
tokens lie before each block, so documents that cross block boundaries are
stitched together without reading a token twice. The scan has two levels, runs
of blocks and then blocks within a run, and sees no separators, so that a file
of any size is worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.documents import stored

#: Successive block numbers that one task of the scan goes through.
RUN = 4096


def document_token_counts(blocks: DataFrame, separator: int, width: int = 2, run: int = RUN) -> DataFrame:
    """The documents of token files: ``file, document, n_tokens, end_block, end_number``.

    ``blocks`` holds ``file, block, tokens``: successive pieces of each file as unsigned
    little-endian ids of ``width`` bytes; blocks may have any sizes and numbers, in
    ascending order. ``document`` counts from 0 in each file, ``n_tokens`` leaves out the
    separator, and ``end_number`` is the place of the document's separator among those
    of block ``end_block``. Separators in a row end documents of no tokens. Tokens after the last
    separator form a last document with a null ``end_block``. Null and empty blocks hold no
    tokens; blocks without a file or number are left out, and repeated blocks count once.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.frombuffer(b or b"", f"<u{width}") for b in batch["tokens"]]
            ends = [np.flatnonzero(i == separator) for i in ids]
            yield pd.DataFrame({"file": batch["file"], "block": batch["block"], "size": [len(i) for i in ids],
                                "tail": [len(i) - (e[-1] + 1 if len(e) else 0) for i, e in zip(ids, ends)],
                                "counts": [np.diff(e, prepend=-1) - 1 for e in ends]})

    found = stored(
        blocks.filter("file is not null and block is not null").select("file", F.col("block").cast("long"), "tokens")
        .mapInPandas(search, "file string, block long, size long, tail long, counts array<long>")
        .dropDuplicates(["file", "block"]), "token-counts")

    # Within a run: tokens and documents before each block, and where the document that is open there begins.
    before = Window.partitionBy("file", "run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_run = (found.select("file", "block", "size", "tail", F.size("counts").alias("ended"), F.floor(F.col("block") / run).alias("run"))
              .withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .withColumn("documents", F.coalesce(F.sum("ended").over(before), F.lit(0)))
              .withColumn("last_end", F.when(F.col("ended") > 0, F.col("offset") + F.col("size") - F.col("tail")))
              .withColumn("begin", F.max("last_end").over(before)))

    # The same over the runs of a file.
    runs = in_run.groupBy("file", "run").agg(F.sum("size").alias("run_size"), F.sum("ended").alias("run_ended"),
                                             F.max("last_end").alias("run_last_end"))
    before = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (runs.withColumn("run_offset", F.coalesce(F.sum("run_size").over(before), F.lit(0)))
            .withColumn("run_documents", F.coalesce(F.sum("run_ended").over(before), F.lit(0)))
            .withColumn("run_begin", F.coalesce(F.max(F.col("run_offset") + F.col("run_last_end")).over(before), F.lit(0))))

    open_tokens = F.col("run_offset") + F.col("offset") - F.coalesce(F.col("run_offset") + F.col("begin"), "run_begin")
    starts = in_run.join(runs, ["file", "run"]).filter("ended > 0").select(
        "file", "block", (F.col("run_documents") + F.col("documents")).alias("first"), open_tokens.alias("open_tokens"))
    ended = (found.select("file", "block", "counts").join(starts, ["file", "block"])
             .select("file", "block", "first", "open_tokens", F.posexplode("counts").alias("number", "count"))
             .select("file", (F.col("first") + F.col("number")).alias("document"),
                     (F.col("count") + F.when(F.col("number") == 0, F.col("open_tokens")).otherwise(0)).alias("n_tokens"),
                     F.col("block").alias("end_block"), F.col("number").alias("end_number")))
    rest = (runs.groupBy("file").agg(
                F.sum("run_ended").alias("document"),
                (F.sum("run_size") - F.coalesce(F.max(F.col("run_offset") + F.col("run_last_end")), F.lit(0))).alias("n_tokens"))
            .filter("n_tokens > 0")
            .select("file", "document", "n_tokens", F.lit(None).cast("long").alias("end_block"), F.lit(None).cast("int").alias("end_number")))
    return ended.unionByName(rest)
