"""The quality scorer: pairwise sums, whole long texts, odd rows and held-out accuracy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from keyflow.llm import text_quality
from keyflow.sources.tables import read_table

SIZE = text_quality.WORD_BUCKETS + (len(text_quality.BYTE_KINDS) + text_quality.WORD_STATISTICS + 1) * text_quality.BINS


def _machine():
    r = np.random.default_rng(3)
    return text_quality.Machine(0.1, r.normal(size=SIZE), r.normal(size=(SIZE, text_quality.FACTORS)))


def test_score_equals_the_sum_over_all_pairs():
    texts = pd.DataFrame({"text": ["a b b c D9 #", None, ""], "n": [3.0, None, 7.0]})
    rows, found, values = text_quality.features(texts, ["n"])
    machine = _machine()
    got, _ = machine.parts(rows, found, values, len(texts))
    for row in range(len(texts)):
        own = [(f, v) for r, f, v in zip(rows, found, values) if r == row]
        want = machine.base + sum(machine.single[f] * v for f, v in own) + sum(
            machine.vectors[f] @ machine.vectors[g] * v * w for (f, v), (g, w) in combinations(own, 2))
        assert abs(got[row] - want) < 1e-9


def test_long_texts_are_read_whole_in_pieces(monkeypatch):
    texts = pd.DataFrame({"text": ["word " * 5 + f"w{i} " * 60 + "End.\n" for i in range(3)] + ["x" * 500, None]})
    whole = text_quality.features(texts)
    monkeypatch.setattr(text_quality, "PIECE", 50)
    cut = text_quality.features(texts.head(3))
    assert all(np.allclose(a[whole[0] < 3], b) for a, b in zip(whole, cut))
    assert "".join(text_quality._pieces("x" * 120 + " y")) == "x" * 120 + " y"


def test_held_out_documents(spark, sf001):
    got = text_quality.document_quality(spark, sf001)
    labels = read_table(spark, sf001, "labels").filter("quality is not null").select("doc_id", "quality")
    rows = got.filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = (rows[rows["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.97
    assert (rows["predicted"] == rows["quality"]).mean() > 0.93
    assert got.count() == read_table(spark, sf001, "documents").count()


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (2, "", 5, "x"), (2, "", 5, "x"), (None, "Aé \x00 12", None, "x")],
                                 "doc_id long, text string, n_chars long, score string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    machine = text_quality.train(docs, none, ["n_chars"])
    assert {r.score for r in text_quality.score(docs, machine, ["n_chars"]).collect()} == {0.5}
    odd = spark.createDataFrame([(1, 1), (2, 0), (2, None), (7, 1), (None, 1)], "doc_id long, quality int")
    scores = text_quality.score(docs, text_quality.train(docs, odd)).select("doc_id", F.round("score", 6)).distinct().collect()
    assert len(scores) == 3 and all(0 <= r[1] <= 1 for r in scores)
    assert text_quality.score(docs.filter("false"), machine, ["n_chars"]).count() == 0
