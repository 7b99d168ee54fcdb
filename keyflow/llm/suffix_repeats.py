"""Byte strings that repeat anywhere in a corpus, found with suffix arrays.

Sorting all suffixes of a large corpus in one place is impossible, and most text
never repeats, so three steps lead to small suffix arrays:

1. Every window of ``length`` bytes picks one of its grams (the one with the
   smallest hash). Equal windows pick equal grams, so a window whose gram occurs
   once in the corpus is unique. Successive windows with the same gram form a run.
2. Runs whose whole text occurs elsewhere repeat as a whole. What remains are
   runs at the edges of repeats. The text of these runs, once for each different
   run, goes into a suffix array in its shard of documents: suffixes are sorted by
   Larsson-Sadakane doubling, and Kasai's common prefixes tell which windows are equal.
3. The sorted windows of all shards are merged by binary search in ranges of
   their hashes, and each shard learns which of its windows occur elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.documents import documents
from keyflow.llm.hashing import byte_values, mixed, powers
from keyflow.llm.shards import SHARD_BYTES, answered, by_range, exchanged, joined, member, pack, sharded, unpack


#: Runs are found, and suffixes sorted, in about this many bytes at a time.
STRETCH = 250_000


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``data`` in sorted order.

    Larsson-Sadakane refinement: suffixes are sorted by seven bytes, then only groups
    of equal ones are sorted again by the rank of the suffix that begins where the
    compared part ends, which doubles the compared part each time.
    """
    n = len(data)
    # The end of the text sorts before every byte, so a byte takes nine bits.
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    head = np.zeros(n, np.uint64)
    for i in range(7):
        head = head << np.uint64(9) | padded[i:i + n]
    order = np.argsort(head, kind="stable")
    lead = np.r_[True, head[order][1:] != head[order][:-1]]
    # The rank of a group is the place of its first member, so that ranks of others never change.
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.flatnonzero(lead)[np.cumsum(lead) - 1] + 1
    h = 7
    while h < n:
        alone = lead & np.r_[lead[1:], True]
        places = np.flatnonzero(~alone)
        if not len(places):
            break
        group = order[places]
        after = rank[np.minimum(group + h, n)]
        by = np.lexsort((after, rank[group]))
        group, after = group[by], after[by]
        order[places] = group
        old = rank[group]
        first = np.r_[True, (old[1:] != old[:-1]) | (after[1:] != after[:-1])]
        lead[places] = first
        rank[group] = places[np.flatnonzero(first)[np.cumsum(first) - 1]] + 1
        h *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int, lanes: int = 2048) -> np.ndarray:
    """For each place in ``order``, the common prefix with the suffix before it, up to ``limit`` bytes.

    Kasai's rule: the suffix one byte further has a common prefix at most one byte
    shorter. The text is cut into lanes that all follow the rule at the same time,
    eight bytes in one comparison.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(limit + 16, np.uint8)])
    eight = np.zeros(n + limit + 8, np.uint64)
    for i in range(8):
        eight |= padded[i:i + len(eight)].astype(np.uint64) << np.uint64(8 * i)
    shared = np.zeros(n, np.int64)
    step = max(limit, -(-n // lanes))
    starts = np.arange(0, n, step)
    have = np.zeros(len(starts), np.int64)
    for k in range(step):
        at = starts + k
        lane = np.flatnonzero(at < n)
        other = before[at[lane]]
        have[lane[other < 0]] = 0
        going = lane[other >= 0]
        while len(going):
            a, b, h = at[going], before[at[going]], have[going]
            differ = eight[np.minimum(a + h, n + limit)] ^ eight[np.minimum(b + h, n + limit)]
            low = (differ & (~differ + np.uint64(1))).astype(np.float64)
            equal = np.where(differ == 0, 8, np.log2(np.maximum(low, 1)).astype(np.int64) // 8)
            room = np.minimum(n - np.maximum(a, b), limit)
            have[going] = np.minimum(h + equal, room)
            going = going[(equal == 8) & (have[going] < room)]
        shared[at[lane]] = have[lane]
        have = np.maximum(have - 1, 0)
    return shared[order]


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to below its ``end``, one range after the other."""
    size = end - first
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


class _Bytes:
    """The bytes of a shard's documents and the runs of their windows, by place.

    Runs are found stretch by stretch, so beside the text itself memory follows the
    length of a stretch. Only documents longer than a stretch are cut, always at the same places.
    """

    def __init__(self, docs: pd.DataFrame, length: int, gram: int, stretch: int):
        self.ids, self.length, self.stretch = docs["doc_id"], length, stretch
        raw = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in docs["text"]]
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        self.sizes = np.array([len(r) for r in raw], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        runs = [self._runs(first, end, gram) for first, end in self._stretches()]
        self.first, self.last, self.anchor, self.run = map(np.concatenate, zip(*runs)) if runs else (
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))

    def _stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First window and end of the windows of successive documents, a stretch at a time."""
        has = self.sizes >= self.length
        first, end = self.starts[has], (self.starts + self.sizes - self.length + 1)[has]
        parts = -(-(end - first) // self.stretch)
        piece = _ranges(np.zeros(len(parts), np.int64), parts)
        first, end = np.repeat(first, parts) + piece * self.stretch, np.repeat(end, parts)
        end = np.minimum(first + self.stretch, end)
        cuts = np.flatnonzero(np.diff(first // self.stretch)) + 1
        return ((a, b) for a, b in zip(np.split(first, cuts), np.split(end, cuts)) if len(a))

    def _runs(self, first: np.ndarray, end: np.ndarray, gram: int) -> tuple[np.ndarray, ...]:
        """First and last window of every run, and the hashes of its gram and of its whole text."""
        base, length = first[0], self.length
        windows = _ranges(first - base, end - base)
        text = _Hashes(self.data[base:end[-1] + length - 1])
        grams = text.of(np.arange(len(text.data) - gram + 1), gram)
        # High half of the hash, then the place: the smallest hash wins, and the first of equal ones.
        low = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        width, reach = 1, length - gram + 1
        while width < reach:
            shift = min(width, reach - width)
            low = np.minimum(low[:-shift], low[shift:])
            width += shift
        picked = (low[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        lead = np.r_[True, (picked[1:] != picked[:-1]) | (np.diff(windows) != 1)]
        # A cut inside a long document ends a run.
        lead[np.searchsorted(windows, first - base)] = True
        first, last = windows[lead], windows[np.r_[lead[1:], True]]
        size = last - first + length
        # Picked hashes are small ones; mixed again, they spread evenly over the ranges of the exchange.
        return first + base, last + base, mixed(grams[picked[lead]]), mixed(text.of(first, size) + size.astype(np.uint64))

    def hashes(self, at: np.ndarray) -> np.ndarray:
        """The hash of each window of the ascending places ``at``."""
        out, done = np.empty(len(at), np.uint64), 0
        while done < len(at):
            end = np.searchsorted(at, at[done] + self.stretch)
            text = _Hashes(self.data[at[done]:at[end - 1] + self.length])
            out[done:end] = text.of(at[done:end] - at[done], self.length)
            done = end
        return out

    def blocks(self, runs: np.ndarray) -> Iterator[np.ndarray]:
        """The given runs in parts of about a stretch."""
        size = np.cumsum((self.last - self.first)[runs] + self.length)
        return (part for part in np.split(runs, np.flatnonzero(np.diff(size // self.stretch)) + 1) if len(part))


class _Hashes:
    """Hashes of any strings of a text by running sums."""

    def __init__(self, data: np.ndarray):
        self.data = data
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values(2)[data] * power[:len(data)])])

    def of(self, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return mixed((self.sums[at + size] - self.sums[at]) * self.inverse[at])


def repeated_bytes(docs: DataFrame, length: int = 200, gram: int = 50, shard_bytes: int = SHARD_BYTES,
                   stretch: int = STRETCH) -> DataFrame:
    """What stays of each document without repeated strings.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans``: every byte of the
    UTF-8 text that is covered by a string of ``length`` bytes that also starts elsewhere,
    in the same document or another, is removed. ``spans`` lists start and end (exclusive)
    of the maximal removed runs. Strings stay inside one document and are judged on the
    input. Null texts are empty. Each row is a document of its own, so rows that repeat an
    id repeat each other's text.
    """
    dealt, ranges = sharded(docs, shard_bytes)

    def send_runs(shard: pd.DataFrame) -> pd.DataFrame:
        own = _Bytes(shard, length, gram, stretch)
        order = np.lexsort((own.run, own.anchor))
        anchor, run = own.anchor[order].astype(np.uint64), own.run[order].astype(np.uint64)
        lead = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1])]) if len(order) else order
        often = (np.diff(np.r_[lead, len(order)]) > 1).astype(np.uint8)
        anchor, run = anchor[lead], run[lead]
        return pd.DataFrame([(n, shard["shard"].iloc[0], pack(anchor[p]), pack(run[p]), often[p].tobytes())
                             for n, p in by_range(anchor, ranges)], columns=["range", "shard", "anchor", "run", "often"])

    def sort_runs(sent: pd.DataFrame) -> pd.DataFrame:
        """Runs that repeat as a whole, and runs whose gram also stands in other text, each for one shard."""
        sent = sent.sort_values("shard")
        parts = [unpack(p) for p in sent["anchor"]]
        source = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        anchor, run = np.concatenate(parts), np.concatenate([unpack(p) for p in sent["run"]])
        often = np.concatenate([np.frombuffer(p, np.uint8) for p in sent["often"]]) > 0
        order = np.lexsort((source, run, anchor))
        anchor, run, source, often = anchor[order], run[order], source[order], often[order]
        new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
        new_run = new_anchor | np.r_[True, run[1:] != run[:-1]]
        run_number = np.cumsum(new_run) - 1
        whole = ((np.bincount(run_number) > 1) | (np.bincount(run_number, often) > 0))[run_number]
        anchor_number = np.cumsum(new_anchor) - 1
        mixed_text = (np.bincount(anchor_number, new_run) > 1)[anchor_number]
        rows = []
        by_source = np.argsort(source, kind="stable")
        for k, own in enumerate(np.split(by_source, np.cumsum(np.bincount(source, minlength=len(parts)))[:-1])):
            repeated, edge = run[own][whole[own]], run[own][(mixed_text & new_run)[own]]
            if len(repeated) or len(edge):
                rows.append((sent["shard"].iloc[k], pack(repeated), pack(edge)))
        return pd.DataFrame(rows, columns=["shard", "repeated", "edge"])

    def send_windows(shard: pd.DataFrame, got: pd.DataFrame) -> pd.DataFrame:
        columns = ["range", "shard", "once", "often", "repeated", "edge"]
        if shard.empty or got.empty:
            return pd.DataFrame(columns=columns)
        number = shard["shard"].iloc[0]
        # The answers for whole runs travel on with the windows to the last step.
        rows = [(-1 - number % ranges, number, b"", b"", pack(joined(got["repeated"])), pack(joined(got["edge"])))]
        own = _Bytes(shard, length, gram, stretch)
        runs = np.flatnonzero(member(own.run, joined(got["edge"])))
        runs = np.sort(runs[np.unique(own.run[runs], return_index=True)[1]])
        for block in own.blocks(runs):
            # Overlapping runs share their text.
            text = np.unique(_ranges(own.first[block], own.last[block] + length))
            is_window = np.zeros(len(text), bool)
            is_window[np.searchsorted(text, _ranges(own.first[block], own.last[block] + 1))] = True
            order = suffix_array(own.data[text])
            shared = common_prefixes(own.data[text], order, length)
            # Neighbours that share a whole window are one class; only places where a window starts count.
            group = np.cumsum(shared < length)
            real = is_window[order]
            _, first, counts = np.unique(group[real], return_index=True, return_counts=True)
            places = text[order[real][first]]
            by = np.argsort(places)
            keys, often = own.hashes(places[by]), counts[by] > 1
            by = np.argsort(keys)
            keys, often = keys[by], often[by]
            rows += [(n, number, pack(keys[p][~often[p]]), pack(keys[p][often[p]]), b"", b"") for n, p in by_range(keys, ranges)]
        return pd.DataFrame(rows, columns=columns)

    def merge_windows(sent: pd.DataFrame) -> pd.DataFrame:
        once, often = joined(sent["once"]), joined(sent["often"])
        several = np.unique(np.concatenate([once[1:][once[1:] == once[:-1]], often]))
        rows = []
        for shard, a, b, repeated, edge in zip(sent["shard"], sent["once"], sent["often"], sent["repeated"], sent["edge"]):
            own = unpack(a)
            found = np.sort(np.concatenate([own[member(own, several)], unpack(b)]))
            if len(found) or repeated or edge:
                rows.append((shard, pack(found), repeated, edge))
        return pd.DataFrame(rows, columns=["shard", "windows", "repeated", "edge"])

    def cut(shard: pd.DataFrame, got: pd.DataFrame) -> pd.DataFrame:
        own = _Bytes(shard, length, gram, stretch)
        starts, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(got):
            whole = member(own.run, joined(got["repeated"]))
            starts.append(own.first[whole])
            ends.append(own.last[whole] + length)
            repeated = joined(got["windows"])
            for block in own.blocks(np.flatnonzero(~whole & member(own.run, joined(got["edge"])))):
                rest = _ranges(own.first[block], own.last[block] + 1)
                rest = rest[member(own.hashes(rest), repeated)]
                apart = np.diff(rest) != 1
                starts.append(rest[np.r_[len(rest) > 0, apart][:len(rest)]])
                ends.append(rest[np.r_[apart, True][:len(rest)]] + length)
        starts, ends = np.concatenate(starts), np.concatenate(ends)
        by = np.argsort(starts)
        starts, ends = starts[by], np.maximum.accumulate(ends[by])
        doc = np.searchsorted(own.starts, starts, side="right") - 1
        # What overlaps or touches in a document is one span.
        lead = np.r_[True, (starts[1:] > ends[:-1]) | (doc[1:] != doc[:-1])][:len(starts)]
        spans = np.column_stack([starts[lead], ends[np.r_[lead[1:], True][:len(starts)]]]) - own.starts[doc[lead]][:, None]
        edges = np.searchsorted(doc[lead], np.arange(len(own.ids) + 1))
        rows = []
        for n, (doc_id, start, size) in enumerate(zip(own.ids, own.starts, own.sizes)):
            gone = spans[edges[n]:edges[n + 1]]
            digest = hashlib.sha256()
            for begin, end in zip(np.r_[0, gone[:, 1]], np.r_[gone[:, 0], size]):
                digest.update(own.data[start + begin:start + end])
            rows.append((doc_id, size, (gone[:, 1] - gone[:, 0]).sum(), len(gone), digest.hexdigest(), gone.tolist()))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    runs = dealt.groupBy("shard").applyInPandas(send_runs, "range long, shard long, anchor binary, run binary, often binary")
    sorted_runs = exchanged(runs, sort_runs, "shard long, repeated binary, edge binary")
    windows = answered(dealt, sorted_runs, send_windows,
                       "range long, shard long, once binary, often binary, repeated binary, edge binary")
    merged = exchanged(windows, merge_windows, "shard long, windows binary, repeated binary, edge binary")
    return answered(dealt, merged, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                        "spans array<array<long>>")


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand in repeated strings of 200 bytes, and a digest of the rest."""
    return repeated_bytes(documents(spark, data_dir)).drop("spans")
