"""Filter orders against a simulation of every order, on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from math import factorial

from keyflow.llm import filter_audit

WORD = r"[^\x20\x09-\x0D]+"


def _documents():
    """Made-up texts that fail different filters, copies, odd rows and a repeated id."""
    r = random.Random(5)
    words = ["".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    texts = [None, "", " \n\t", "ONE", "a | b", " x y", "x" * 3000]
    for _ in range(150):
        chosen = r.sample(words, r.choice([20, 49, 50, 80]))
        if r.random() < 0.3:
            chosen = chosen[:len(chosen) // 2] * 2
        text = r.choice([" ", "\n", "  "]).join(chosen)
        text = text.upper() if r.random() < 0.2 else text
        texts.append(text + r.choice(["", "", " #", "%"]))
    texts += r.sample(texts, 60)
    rows = [(i, t, r.choice(["web", "web", "web", "books", None, ""])) for i, t in enumerate(texts)]
    return rows + rows[20:22] + [(None, "a | b", "web"), (None, None, None)]


def _want(rows, labels):
    lowest = {}
    for i, t, _ in rows:
        if i is not None:
            lowest[t or ""] = min(i, lowest.get(t or "", i))
    parts = defaultdict(list)
    for i, t, source in rows:
        t = t or ""
        words = re.findall(WORD, t)
        fails = {f for f, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), "D": bool(re.search("[#$%&*|]", t)),
            "E": i is not None and lowest[t] < i}.items() if bad}
        parts[source or ""].append((fails, *labels.get(i, (None, None))))
    out = {}
    for part, docs in parts.items():
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


def test_orders_equal_a_simulation(spark):
    rows = _documents()
    r = random.Random(6)
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame([(*row, "x", "x", "x") for row in rows],
                                 "doc_id long, text string, source string, part string, first string, digest string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    failed = filter_audit.failed_filters(docs.repartition(5), marks)
    names = ["good_lost", "toxic_lost"]
    got = filter_audit.filter_orders(filter_audit.coalition_removals(failed, "ABCDE", names), "ABCDE", names)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *names, "shapley"]
    assert {tuple(x[:3]): list(x[3:]) for x in got.collect()} == _want(rows, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    failed = filter_audit.failed_filters(docs, marks)
    assert filter_audit.filter_orders(filter_audit.coalition_removals(failed, "ABCDE"), "ABCDE").count() == 0


def test_weights_equal_the_sum_over_orders():
    for n in range(1, 7):
        for i, weights in enumerate(filter_audit.shapley_weights(n)):
            for c, weight in enumerate(weights[1:], 1):
                size = c.bit_count()
                assert weight == (factorial(size - 1) * factorial(n - size) if c >> i & 1
                                  else -factorial(size) * factorial(n - size - 1))
