"""Exchange of sorted hashes between shards of documents.

Documents are dealt into shards of a few megabytes by a hash of their id. To
learn which of its hashes occur elsewhere, a shard sends each distinct hash
once, packed by hash range; the range's task compares the sorted arrays of all
shards and answers each of them. However often a passage occurs, a range gets
its hash once from each shard, so frequent passages make no large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.documents import text_bytes

SHARD_BYTES = 4_000_000
#: Hash ranges for each shard; a range then holds the hashes of four shards.
RANGES_PER_SHARD = 0.25


def sharded(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """``doc_id, text, shard`` and the number of hash ranges that suits the number of shards."""
    shards = text_bytes(docs) // shard_bytes + 1
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"))
    return dealt, int(shards * RANGES_PER_SHARD) + 1


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers byte plane by byte plane; the high planes of sorted numbers compress to almost nothing."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def by_range(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """The ranges that sorted hashes fall into, with their place in the array."""
    top = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if len(top) else []
    for start, end in zip(starts, np.r_[starts[1:], len(top)].astype(int) if len(top) else []):
        yield int(top[start]), slice(start, end)


def member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``of``, by binary search."""
    if not len(of):
        return np.zeros(len(values), bool)
    at = np.searchsorted(of, values)
    at[at == len(of)] = 0
    return of[at] == values


def exchanged(sent: DataFrame, answer: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Answers for the packed rows of each hash range (column ``range``)."""
    return sent.groupBy("range").applyInPandas(answer, schema)


def answered(dealt: DataFrame, answers: DataFrame, use: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
             schema: str) -> DataFrame:
    """Each shard's documents together with the answers it got."""
    def with_documents(docs: pd.DataFrame, got: pd.DataFrame) -> pd.DataFrame:
        return use(docs, got)

    return dealt.groupBy("shard").cogroup(answers.groupBy("shard")).applyInPandas(with_documents, schema)


def joined(parts: pd.Series) -> np.ndarray:
    """All numbers of packed columns, sorted."""
    return np.sort(np.concatenate([np.empty(0, np.uint64), *map(unpack, parts)]))
