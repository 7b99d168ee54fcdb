"""Repeated passages of words, found through fixed reference blocks.

Every document is cut into non-overlapping blocks of half a passage, so any
passage that occurs somewhere holds a whole block of that place. All blocks are
indexed, every run of words as long as a block probes the index, and the hits
are extended: passages around a hit are compared by a hash of all their words,
the first place of each stays, and overlapping later ones merge into maximal repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.documents import documents
from keyflow.llm.hashing import run_hashes, word_hashes
from keyflow.llm.shards import SHARD_BYTES, answered, by_range, exchanged, joined, member, pack, sharded, unpack

_LAST = np.iinfo(np.int64).max


class _Words:
    """The words of a shard's documents in the order of their ids."""

    def __init__(self, docs: pd.DataFrame):
        self.docs = docs.sort_values("doc_id", kind="stable", na_position="last")
        self.hashes, self.counts = word_hashes(self.docs["text"])
        self.ids = self.docs["doc_id"].astype("Int64").fillna(_LAST).to_numpy(np.int64)
        self.row = np.repeat(np.arange(len(self.counts)), self.counts)
        self.place = np.arange(len(self.row)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of ``length`` words inside one document."""
        starts = np.flatnonzero(self.place + length <= self.counts[self.row])
        return starts, run_hashes(self.hashes, length)[starts] if len(starts) else np.empty(0, np.uint64)


def repeated_words(docs: DataFrame, words: int = 20, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """What stays of each document without words of earlier passages: ``doc_id, n_words, n_removed, kept_sha256, kept_text``.

    A word goes if a passage of ``words`` words that covers it also starts earlier: in
    a document with a smaller id, or earlier in the same one. Words are runs of
    characters other than blanks, compared as they are; passages stay inside one
    document and are judged on the input. ``kept_text`` joins the kept words by
    single spaces. Null and empty texts have no words. Rows without an id come last;
    rows that repeat an id come in any order and the first of them counts as earlier.
    """
    block = words // 2
    dealt, ranges = sharded(docs, shard_bytes)

    def probe(shard: pd.DataFrame) -> pd.DataFrame:
        own = _Words(shard)
        starts, probes = own.runs(block)
        blocks = np.unique(probes[own.place[starts] % block == 0])
        probes, counts = np.unique(probes, return_counts=True)
        rows = []
        for number, part in by_range(probes, ranges):
            keys, often = probes[part], counts[part] > 1
            inside = blocks[np.searchsorted(blocks, keys[0]):np.searchsorted(blocks, keys[-1], "right")]
            rows.append((number, shard["shard"].iloc[0], pack(keys[~often]), pack(keys[often]), pack(inside)))
        return pd.DataFrame(rows, columns=["range", "shard", "once", "often", "blocks"])

    def find(sent: pd.DataFrame) -> pd.DataFrame:
        once, often = joined(sent["once"]), joined(sent["often"])
        several = np.unique(np.concatenate([once[1:][once[1:] == once[:-1]], often, once[member(once, often)]]))
        hits = several[member(several, np.unique(joined(sent["blocks"])))]
        rows = []
        for shard, a, b in zip(sent["shard"], sent["once"], sent["often"]):
            own = np.concatenate([unpack(a), unpack(b)])
            if len(own := np.sort(own[member(own, hits)])):
                rows.append((shard, pack(own)))
        return pd.DataFrame(rows, columns=["shard", "hits"])

    def extend(shard: pd.DataFrame, got: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or got.empty:
            return pd.DataFrame(columns=["range", "shard", "passages", "first"])
        own = _Words(shard)
        starts, probes = own.runs(block)
        hit = np.zeros(len(own.hashes) + 1, np.int64)
        hit[starts[member(probes, joined(got["hits"]))] + 1] = 1
        hits_before = np.cumsum(hit)
        starts, passages = own.runs(words)
        near = hits_before[starts + words - block + 1] > hits_before[starts]
        passages, first = np.unique(passages[near], return_index=True)
        ids = own.ids[own.row[starts[near][first]]] if len(first) else np.empty(0, np.int64)
        return pd.DataFrame([(n, shard["shard"].iloc[0], pack(passages[part]), pack(ids[part].view(np.uint64)))
                             for n, part in by_range(passages, ranges)], columns=["range", "shard", "passages", "first"])

    def earliest(sent: pd.DataFrame) -> pd.DataFrame:
        passages = np.concatenate([unpack(p) for p in sent["passages"]])
        first = np.concatenate([unpack(p).view(np.int64) for p in sent["first"]])
        order = np.lexsort((first, passages))
        passages, first = passages[order], first[order]
        lead = np.r_[True, passages[1:] != passages[:-1]]
        known, smallest = passages[lead], first[lead]
        rows = []
        for shard, p, f in zip(sent["shard"], sent["passages"], sent["first"]):
            own = unpack(p)
            later = smallest[np.searchsorted(known, own)] < unpack(f).view(np.int64)
            if later.any():
                rows.append((shard, pack(own[later])))
        return pd.DataFrame(rows, columns=["shard", "later"])

    def keep(shard: pd.DataFrame, got: pd.DataFrame) -> pd.DataFrame:
        own = _Words(shard)
        starts, passages = own.runs(words)
        gone = np.ones(len(passages), bool)
        gone[np.unique(passages, return_index=True)[1]] = False
        gone |= member(passages, joined(got["later"]))
        edges = np.zeros(len(own.hashes) + 1, np.int64)
        np.add.at(edges, starts[gone], 1)
        np.add.at(edges, starts[gone] + words, -1)
        stays = np.cumsum(edges)[:-1] == 0
        rows, end = [], 0
        for doc_id, text, count in zip(own.docs["doc_id"], own.docs["text"], own.counts):
            kept, end = stays[end:end + count], end + count
            tokens = text.encode("utf-8", "replace").split() if count else []
            if not kept.all():
                tokens = [tokens[i] for i in np.flatnonzero(kept)]
            left = b" ".join(tokens)
            rows.append((doc_id, count, count - len(tokens), hashlib.sha256(left).hexdigest(), left.decode("utf-8")))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    sent = dealt.groupBy("shard").applyInPandas(probe, "range int, shard long, once binary, often binary, blocks binary")
    hits = exchanged(sent, find, "shard long, hits binary")
    sent = answered(dealt, hits, extend, "range int, shard long, passages binary, first binary")
    places = exchanged(sent, earliest, "shard long, later binary")
    return answered(dealt, places, keep, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages of 20 words, and a digest of the rest."""
    return repeated_words(documents(spark, data_dir)).drop("kept_text")
