"""Quality scores of texts from a factorisation machine.

A text is described by its words, hashed into buckets, by statistics of its structure and
by numbers stored with it. The model weighs every feature and every pair of features; the
weight of a pair is the product of two short vectors, one for each feature. The sum over all
pairs equals half of the squared sum of the vectors less the sum of their squares, so a text
is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.documents import documents
from keyflow.llm.hashing import slices, word_hashes
from keyflow.sources.tables import read_table

#: The model is fitted on at most this many labelled texts, those with the smallest hashes of their ids.
TRAINING_TEXTS = 10_000
WORD_BUCKETS = 8192
FACTORS = 4
#: The fit takes this many steps, each over the next texts of the sample.
STEPS = 250
STEP_TEXTS = 250
#: Longer texts are read in pieces of about this many characters.
PIECE = 1_000_000
#: Texts that score at least this much count as good.
GOOD = 0.3

#: Statistics of a text: shares of kinds of bytes, then word length, repetition and number of words.
BYTE_KINDS = {"capital": range(0x41, 0x5B), "digit": range(0x30, 0x3A), "blank": (0x20, 0x09), "line end": (0x0A, 0x0D),
              "sentence mark": b".,;:!?'\"-()", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "not ASCII": range(0x80, 0x100)}
WORD_STATISTICS = 3
BINS = 16
_KIND = np.full(256, len(BYTE_KINDS), np.uint8)
for _number, _values in enumerate(BYTE_KINDS.values()):
    _KIND[list(_values)] = _number


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces cut between words; only a longer word is cut."""
    start = 0
    while len(text) - start > PIECE:
        end = max(text.rfind(blank, start + 1, start + PIECE) for blank in " \n\t")
        end = end if end > start else start + PIECE
        yield text[start:end]
        start = end
    yield text[start:]


def features(batch: pd.DataFrame, metadata: Sequence[str] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of all features of ``batch``, by row and feature.

    Word buckets come first; their values are square roots of counts, scaled to length 1 for
    each text. Every statistic and every number of ``metadata`` then sets one of its bins.
    """
    n = len(batch)
    keys, counts = [], []
    kinds = np.zeros((n, len(BYTE_KINDS) + 1))
    for row, text in enumerate(batch["text"]):
        for piece in _pieces(text) if isinstance(text, str) and len(text) > PIECE else ():
            found, times = np.unique(word_hashes([piece])[0] % np.uint64(WORD_BUCKETS), return_counts=True)
            keys.append(found.astype(np.int64) + row * WORD_BUCKETS)
            counts.append(times)
            kinds[row] += np.bincount(_KIND[np.frombuffer(piece.encode("utf-8", "replace"), np.uint8)], minlength=kinds.shape[1])
    short = [t if isinstance(t, str) and len(t) <= PIECE else "" for t in batch["text"]]
    hashes, words = word_hashes(short)
    found, times = np.unique((hashes % np.uint64(WORD_BUCKETS)).astype(np.int64) + np.repeat(np.arange(n), words) * WORD_BUCKETS,
                             return_counts=True)
    for row, text in enumerate(short):
        if text:
            kinds[row] += np.bincount(_KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=kinds.shape[1])
    keys, at = np.unique(np.concatenate([*keys, found]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([*counts, times]), minlength=len(keys))
    rows = keys // WORD_BUCKETS
    words = np.bincount(rows, counts, minlength=n)

    length = kinds.sum(axis=1)
    shares = kinds[:, :-1] / np.maximum(length, 1)[:, None]
    statistics = np.column_stack([
        shares, length / np.maximum(words, 1) / 40, np.bincount(rows, counts ** 2, minlength=n) / np.maximum(words, 1) ** 2,
        (np.log2(words + 1) / 24) ** 2])
    bins = (np.sqrt(statistics.clip(0, 1)) * (BINS - 2)).astype(np.int64)
    for column in metadata:
        number = pd.to_numeric(batch[column]).to_numpy(float, na_value=np.nan)
        known = np.log2(np.maximum(np.nan_to_num(number, posinf=0), 0) + 1) / 40
        bins = np.column_stack([bins, np.where(np.isnan(number), BINS - 1, known.clip(0, 1) * (BINS - 2)).astype(np.int64)])
    own = WORD_BUCKETS + np.arange(bins.shape[1]) * BINS + bins
    all_rows = np.concatenate([rows, np.repeat(np.arange(n), own.shape[1])])
    order = np.argsort(all_rows, kind="stable")
    values = np.concatenate([np.sqrt(counts / np.maximum(words, 1)[rows]), np.full(own.size, 0.5)])
    return all_rows[order], np.concatenate([keys % WORD_BUCKETS, own.ravel()])[order], values[order]


@dataclass
class Machine:
    """Weights of a factorisation machine: one for all texts, one for each feature, and a vector for each feature."""

    base: float
    single: np.ndarray
    vectors: np.ndarray

    def parts(self, rows: np.ndarray, found: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The score of each of ``n`` texts on the logit scale, and its summed vectors."""
        own = self.vectors[found] * values[:, None]
        summed = np.column_stack([np.bincount(rows, v, minlength=n) for v in own.T])
        squares = np.bincount(rows, (own ** 2).sum(axis=1), minlength=n)
        single = np.bincount(rows, self.single[found] * values, minlength=n)
        return self.base + single + ((summed ** 2).sum(axis=1) - squares) / 2, summed


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit.clip(-40, 40)))


def fit(rows: np.ndarray, found: np.ndarray, values: np.ndarray, good: np.ndarray, size: int,
        rate: float = 0.05, decay: float = 1e-4) -> Machine:
    """A machine over ``size`` features that tells ``good`` texts from others, by Adam on the logistic loss.

    Texts should come in random order.
    """
    starts = np.arange(0, len(good), STEP_TEXTS)
    ends = np.minimum(starts + STEP_TEXTS, len(good))
    edges = np.searchsorted(rows, np.r_[starts, len(good)])
    weights = np.zeros((size + 1, FACTORS + 1))
    weights[:size, 1:] = np.random.default_rng(1).normal(0, 0.05, (size, FACTORS))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        part = step % len(starts)
        own = slice(edges[part], edges[part + 1])
        row, at, value = rows[own] - starts[part], found[own], values[own]
        n = ends[part] - starts[part]
        machine = Machine(weights[size, 0], weights[:size, 0], weights[:size, 1:])
        logit, summed = machine.parts(row, at, value, n)
        error = (_chance(logit) - good[starts[part]:ends[part]]) / n
        pull = error[row] * value
        slope = decay * weights
        slope[size] = [error.sum(), *[0.0] * FACTORS]
        slope[:size, 0] += np.bincount(at, pull, minlength=size)
        for f in range(FACTORS):
            slope[:size, f + 1] += np.bincount(at, pull * (summed[row, f] - machine.vectors[at, f] * value), minlength=size)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Machine(weights[size, 0], weights[:size, 0], weights[:size, 1:])


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), max_texts: int = TRAINING_TEXTS) -> Machine:
    """A machine fitted to ``labels`` (``doc_id, quality``: 1 for good, 0 for bad) of ``docs``.

    Labels without a quality are left out. Without any labelled text, all texts score 0.5.
    Texts are turned into features where they are stored; only those of the bounded
    sample meet in the task that fits the machine.
    """
    size = WORD_BUCKETS + (len(BYTE_KINDS) + WORD_STATISTICS + len(metadata)) * BINS
    # At most max_texts rows, so it may be broadcast.
    sample = labels.filter("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 1).alias("good")).distinct(
        ).orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(max_texts)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows, found, values = features(batch, metadata)
            cuts = np.searchsorted(rows, np.arange(1, len(batch)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "good": batch["good"], "found": np.array([*np.split(found, cuts), None], object)[:-1],
                                "weights": np.array([*np.split(values, cuts), None], object)[:-1]})

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(len(f), f, v.astype(np.float32), g) for b in batches for f, v, g in zip(b["found"], b["weights"], b["good"])]
        if parts:
            sizes, found, values, good = zip(*parts)
            machine = fit(np.repeat(np.arange(len(parts)), sizes), np.concatenate(found), np.concatenate(values),
                          np.array(good, float), size)
            yield pd.DataFrame({"base": [machine.base], "single": [machine.single], "vectors": [machine.vectors.ravel()]})

    described = docs.select("doc_id", "text", *metadata).join(F.broadcast(sample), "doc_id").mapInPandas(
        describe, "doc_id long, good boolean, found array<int>, weights array<float>")
    model = described.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "good", "found").mapInPandas(
        fitted, "base double, single array<double>, vectors array<double>").collect()
    if not model:
        return Machine(0.0, np.zeros(size), np.zeros((size, FACTORS)))
    return Machine(model[0].base, np.array(model[0].single), np.array(model[0].vectors).reshape(size, FACTORS))


def score(docs: DataFrame, machine: Machine, metadata: Sequence[str] = ()) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``: from 0 to 1, higher for texts that are more likely good.

    Whole texts are read. Null texts score as empty ones; missing numbers of ``metadata``
    have a weight of their own. Each row is scored alone, so repeated rows score alike.
    """
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": _chance(machine.parts(*features(batch, metadata), len(batch))[0])})

    return docs.select("doc_id", "text", *metadata).mapInPandas(scored, "doc_id long, score double")


def held_out():
    """One document in five, by a checksum of its id, is never trained on."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it was held out from training."""
    docs, metadata = documents(spark, data_dir), ("n_chars",)
    machine = train(docs, read_table(spark, data_dir, "labels").filter(~held_out()), metadata)
    return score(docs, machine, metadata).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
