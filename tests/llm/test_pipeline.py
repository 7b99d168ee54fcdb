"""The corpus pipeline keeps clean documents and every column, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from keyflow.llm.documents import documents
from keyflow.sources.tables import read_table


def test_stages_keep_columns_and_drop_only_what_they_name(spark, sf0001):
    docs = documents(spark, sf0001)
    odd = docs.limit(2).selectExpr("doc_id + 1000000 as doc_id", "cast(null as string) as text", "lang", "source", "n_chars")
    docs = docs.unionByName(odd).cache()
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).cache()
        assert kept.schema == docs.schema
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        sizes.append(kept.count())
        docs = kept
    assert sizes[1] == sizes[0] - 2
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0.8 * sizes[0]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).select("doc_id").distinct().count() > 0.5 * sizes[-1]


def test_stages_take_an_empty_table(spark, sf0001):
    docs = documents(spark, sf0001).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_repeated_rows_and_rows_without_an_id_are_decided_one_by_one(spark, sf0001):
    docs = documents(spark, sf0001)
    item = read_table(spark, sf0001, "benchmark").filter("size(split(text, ' ')) > 13").first()["text"]
    prose = " ".join(f"word{k}" for k in range(40))
    # Made-up rows: a repeated row, copies and near copies without an id, one id for two texts, a leak without an id.
    rows = [(7, prose), (7, prose), (None, prose), (None, prose + " "), (None, prose + " more"), (7, "another text"),
            (None, "a text without an id"), (None, item)]
    table = spark.createDataFrame([(i, t, "en", "src1", len(t)) for i, t in rows], docs.schema)
    left = {}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, table, sf0001)
        assert kept.schema == docs.schema
        left[name] = sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect())
    others = [(0, "a text without an id"), (7, "another text")]
    assert left["exact copies"] == sorted([*others, (0, prose + " "), (0, prose + " more"), (0, item)])
    assert left["near copies"] == sorted([*others, (7, prose), (0, item)])
    assert left["benchmark leaks"] == sorted([(i or 0, t) for i, t in rows[:-1]])
