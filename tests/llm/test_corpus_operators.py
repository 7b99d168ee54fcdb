"""Corpus operators against plain definitions, on small tables that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflow.llm import (block_repeats, decontamination, exact_dedup, graph, jaccard_join, language_id, license_scan, mixing,
                         personal_data, suffix_repeats, token_counts)
from keyflow.llm.documents import documents

# Columns that clash with names the operators use inside.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, keep_id string, shard string, "
          "component string, epoch string, seed string, content string")
BLANK = "\x20\t\n\x0b\x0c\r"


def _documents():
    """Made-up texts: copies, near copies, shared passages, odd and long ones."""
    r = random.Random(4)
    vocabulary = ["".join(r.choice("abcdefgäéñ") for _ in range(r.randint(2, 9))) for _ in range(400)]
    passage = " ".join(r.choice(vocabulary) for _ in range(45))
    texts = [" ".join(r.choice(vocabulary) for _ in range(r.randint(1, 160))) for _ in range(60)]
    texts += [t.replace(" ", "  \n", 3) for t in texts[:8]] + texts[:8]
    for t in texts[10:30]:
        words = t.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [f"{t[:60]} {passage} {t[60:]}" for t in texts[30:45]]
    texts += [None, None, "", " \n", "one", "one", "A b C", "a b c", "a" * 900, "ab " * 500, "\U0001F600 \x00\x00 é" * 90, "12 34"]
    texts += [" ".join(r.choice(vocabulary) for _ in range(30_000))]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, None if i and i % 9 == 0 else "en", None if i and i % 7 == 0 else f"s{(i or 0) % 3}",
                                   None, "x", "x", "x", "x", "x", "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return _frame(spark, rows).cache()


@pytest.mark.parametrize("least", [2, 4, 10_000])
def test_exact_copies(docs, rows, least):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate({ord(c): None for c in BLANK}), []).append((-len(t or ""), i))
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, frequent_rows=least).collect()}
    assert len(got) == len(rows)
    for norm, members in groups.items():
        for _, i in members:
            assert (got[i]["keep_id"], got[i]["group_size"]) == (min(members)[1], len(members))
            assert got[i]["kept"] == (i == min(members)[1])
            assert got[i]["text_sha256"] == hashlib.sha256(norm.encode()).hexdigest()


def test_repeated_passages(docs, rows):
    seen, want = set(), {}
    for i, t in rows:
        words = re.findall(f"[^{BLANK}]+", t or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone[j:j + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = block_repeats.repeated_words(docs, shard_bytes=20_000).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got} == want


@pytest.mark.parametrize("stretch", [500_000, 700])
def test_repeated_bytes(docs, rows, stretch):
    raw = {i: (t or "").encode() for i, t in rows}
    counts = Counter(b[j:j + 200] for b in raw.values() for j in range(len(b) - 199))
    want = {}
    for i, b in raw.items():
        gone = np.zeros(len(b), bool)
        for j in range(len(b) - 199):
            if counts[b[j:j + 200]] > 1:
                gone[j:j + 200] = True
        spans = np.flatnonzero(np.diff(np.r_[0, gone, 0])).reshape(-1, 2).tolist()
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        want[i] = (len(b), int(gone.sum()), len(spans), hashlib.sha256(kept).hexdigest(), spans)
    got = suffix_repeats.repeated_bytes(docs, shard_bytes=20_000, stretch=stretch).collect()
    assert {r["doc_id"]: tuple(r[1:]) for r in got} == want


def test_suffix_array_and_common_prefixes():
    r = np.random.default_rng(0)
    for size in (1, 2, 9, 150, 400):
        for letters in (1, 2, 5):
            data = r.integers(0, letters, size).astype(np.uint8)
            text = data.tobytes()
            order = suffix_repeats.suffix_array(data)
            assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
            shared = suffix_repeats.common_prefixes(data, order, limit=20, lanes=7)
            for a, b, n in zip(order, order[1:], shared[1:]):
                assert text[a:a + n] == text[b:b + n] and (n == 20 or text[a:a + n + 1] != text[b:b + n + 1])


@pytest.mark.parametrize("chunk", [1_000_000, 150])
def test_similar_groups(docs, rows, chunk):
    sets = {}
    for i, t in rows:
        words = re.findall(f"[^{BLANK}]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = jaccard_join.similar_groups(docs, percent=85, words=4, chunk_shingles=chunk).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents_link_to_the_smallest_of_their_group():
    """A chain of texts, each near only the next, leaves no chain of links: those take many turns to join."""
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 30, 3)]
    links = jaccard_join.linked(np.arange(20, 30), [*sets[5:], *sets[:5]], 90)
    assert sorted(links) == [(i, 20) for i in range(21, 30)]


def test_components_of_chains_stars_and_random_links(spark):
    made = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(900, i) for i in range(800, 850)] + [
        (made.randrange(200, 500), made.randrange(200, 500)) for _ in range(150)]
    smallest = {n: n for link in links for n in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = graph.components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(n, c) for n, c in smallest.items() if n != c}
    assert graph.components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_benchmark_leaks(spark, docs, rows):
    text = next(t for i, t in rows if i == 45 and t) + " and more words so that the item is long enough for one passage"
    words = text.split()
    few, many = list(words), list(words)
    few[5] = "replaced"
    many[::3] = ["replaced"] * len(many[::3])
    planted = [(1000, "x " + " ".join(words) + " y"), (1001, " ".join(few)), (1002, " ".join(many)), (1003, " ".join(words[:8]))]
    benchmark = spark.createDataFrame([(1, text), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.contaminated(_frame(spark, planted), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1000, 1), (1001, 1)}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_benchmark_passages_with_any_two_words_replaced(spark):
    passage = [f"w{k}" for k in range(decontamination.PASSAGE)]
    texts = []
    for places in [(), *combinations(range(len(passage)), 1), *combinations(range(len(passage)), 2)]:
        words = ["other" if k in places else w for k, w in enumerate(passage)]
        texts.append(" ".join(["before"] * (len(texts) % 5) + words + ["after"] * 3))
    three = " ".join("other" if k in (2, 6, 10) else w for k, w in enumerate(passage))
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    found = decontamination.contaminated(_frame(spark, list(enumerate([*texts, three]))), benchmark).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))


def test_license_notices(spark):
    bsd = " ".join(license_scan.SENTENCES[k] for k in ("bsd-use", "bsd-source", "bsd-binary"))
    texts = ["Prose. Released under the MIT License. More.\n\nReleased under the  MIT License.",
             f"Copyright 2020.\n\n{bsd}", f"{bsd} {license_scan.SENTENCES['bsd-names']}", "The MIT building.", None, ""]
    found = license_scan.license_notices(_frame(spark, list(enumerate(texts)) + [(0, texts[0])])).collect()
    assert {(r["doc_id"], r["license"], r["notices"]) for r in found} == {
        (0, "MIT", 2), (1, "BSD-2-Clause", 1), (2, "BSD-3-Clause", 1)}


def test_license_notices_on_lines_of_their_own_and_wrapped(spark):
    grant, condition = (license_scan.SENTENCES[k] for k in ("mit-grant", "mit-condition"))
    texts = ["A line without a stop\nLicensed under CC BY-NC 4.0.", "Prose\r\nReleased under the MIT License\r\nmore prose",
             "\n".join(["Copyright 2020 someone", *textwrap.wrap(grant, 30), "", *textwrap.wrap(condition, 9, break_long_words=False)]),
             "This work is\nlicensed under the GNU General Public License, version 3.", "He was\nlicensed under the old law."]
    found = license_scan.license_notices(_frame(spark, list(enumerate(texts)))).collect()
    assert {(r["doc_id"], r["license"], r["notices"]) for r in found} == {
        (0, "CC-BY-NC-4.0", 1), (1, "MIT", 1), (2, "MIT", 1), (3, "GPL-3.0-only", 1)}


def test_license_notice_with_endless_repeats(spark):
    texts = ["This project see " + "file " * 50_000, "Licensed under the MIT License, see license " + "file " * 30 + "for the " + "full " * 50_000]
    assert license_scan.license_notices(_frame(spark, list(enumerate(texts)))).count() == 0


def test_common_licenses_and_wordings(spark):
    gnu = "it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or"
    texts = {
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": "MIT",
        "The code is released under the terms of the Apache License 2.0": "Apache-2.0",
        "                Apache License\n          Version 2.0, January 2004\n  http://www.apache.org/licenses/": "Apache-2.0",
        "Frob is free software; you can redistribute it and/or modify\n" + gnu.format("General Public License", 2)
        + "\n(at your option) any later version.": "GPL-2.0-or-later",
        "This library is free software: you can redistribute it and/or modify\n" + gnu.format("Lesser General Public License", "2.1")
        + " (at your option) any later version.": "LGPL-2.1-or-later",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright": "GPL-2.0-only",
        "Licensed under the GPLv3.": "GPL-3.0-only",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0",
        "Distributed under the ISC licence.": "ISC",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n": "CC0-1.0",
        "# SPDX-License-Identifier: BSD-3-Clause\nimport os": "BSD-3-Clause",
        "The project is available under a new name.": None,
    }
    found = license_scan.license_notices(_frame(spark, list(enumerate(texts)))).collect()
    assert {(r["doc_id"], r["license"], r["notices"]) for r in found} == {
        (i, name, 1) for i, name in enumerate(texts.values()) if name}


def test_languages_of_held_out_texts(spark):
    r = random.Random(1)
    parts = {"en": ["th", "ing", "er", "and", "ou"], "fr": ["eau", "ê", "que", "oi", "ll"], "de": ["sch", "ung", "ei", "ü", "cht"]}
    texts = [(i, " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(25)), lang)
             for i, lang in enumerate(r.choices(sorted(parts), k=150))]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    prototypes = language_id.fit_prototypes(table.filter("doc_id % 4 <> 2"))
    got = {x["doc_id"]: x for x in language_id.identify(table, prototypes).collect()}
    assert all(got[i]["lang_pred"] == lang and 0 < got[i]["score"] <= 1 for i, _, lang in texts)
    odd = language_id.identify(_frame(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "x")]), prototypes).collect()
    assert [x["lang_pred"] == "und" for x in sorted(odd)] == [True, True, True, False]
    assert language_id.fit_prototypes(table.limit(0)) == {}


def test_texts_in_no_known_language_are_dropped(spark, sf001):
    table = documents(spark, sf001)
    prototypes = language_id.fit_prototypes(table.filter(~language_id.held_out()))
    clean = table.filter(language_id.held_out())
    assert language_id.drop_unidentified(clean, prototypes).count() == clean.count() > 200
    # Made-up letters in no language.
    r = random.Random(6)
    soup = " ".join("".join(r.choices("αβγδεζηθικλμνξοπρστυφχψω", k=6)) for _ in range(60))
    odd = _frame(spark, [(1, soup), (2, "Kyoto"), (3, "12 !?"), (4, None), (None, soup), (None, None), (5, clean.first()["text"])])
    assert sorted(x["doc_id"] for x in language_id.drop_unidentified(odd, prototypes).collect()) == [2, 5]
    unlabelled = language_id.fit_prototypes(odd.withColumn("lang", F.lit(None).cast("string")))
    assert sorted(x["doc_id"] or 0 for x in language_id.drop_unidentified(odd, unlabelled).collect()) == [0, 1, 2, 5]


def test_personal_data_patterns_equal_their_definition():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    r = random.Random(3)
    made_up = ["".join(r.choice("aZ1234567890..@@+-_ ()%é") for _ in range(r.randint(1, 45))) for _ in range(5000)]
    for text in [*made_up, "a" * 50_000, "1" * 50_000, "card 4111 1111 1111 1111, a@b.co_x@y.zz"]:
        want = []
        for kind, pattern in enumerate(patterns):
            if len(text) > 1000:
                continue
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                        or kind == 2 and 16 <= len(digits) <= 19 and personal_data.luhn(digits)
                        or kind == 3 and 8 <= len(digits) <= 15):
                    want.append((kind, *m.span()))
        assert personal_data.pattern_spans(text) == want


def test_personal_data_field_adds_unusual_forms(spark, docs, rows):
    # Made-up numbers and addresses.
    texts = ["ring (714) 555-0100 now", "in 2024 we sold 300 units", "mail bo@example.org", None, ""]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(_frame(spark, list(enumerate(texts)))).collect()}
    assert (got[0]["n_phone"], got[0]["spans"]) == (0, "phone:5:19")
    assert [got[i]["spans"] for i in (1, 3, 4)] == ["", "", ""]
    assert (got[2]["n_email"], got[2]["spans"]) == (1, "email:5:19")
    assert personal_data.find_personal_data(docs).count() == len(rows)


def test_token_counts_across_blocks(spark):
    r = random.Random(2)
    blocks, want = [], {}
    for file in "ab":
        counts = [r.choice([0, 1, 5, 40]) for _ in range(60)]
        ids = [x for n in counts for x in [7] * n + [9]] + [7] * (3 if file == "b" else 0)
        want |= {(file, k): n for k, n in enumerate(counts + [3] * (file == "b"))}
        start, number = 0, 0
        while start < len(ids):
            size = r.choice([0, 1, 2, 30, 100])
            blocks.append((file, number, bytearray(np.array(ids[start:start + size], "<u2").tobytes())))
            start, number = start + size, number + 1
    table = spark.createDataFrame(blocks + blocks[:2] + [(None, 1, None), ("a", 10_000, None)], "file string, block long, tokens binary")
    for run in (1, 7, 4096):
        got = token_counts.document_token_counts(table, separator=9, run=run).collect()
        assert {(x["file"], x["document"]): x["n_tokens"] for x in got} == want and len(got) == len(want)
    assert token_counts.document_token_counts(table.limit(0), separator=9).count() == 0


def _share_out(budget, nodes):
    """The plain way: give every open node its share, close those that are full, start again with what is left."""
    given, left = dict.fromkeys(nodes, 0.0), {n for n, (room, weight) in nodes.items() if room > 0 and weight > 0}
    while left:
        total = sum(nodes[n][1] for n in left)
        full = {n for n in left if budget * nodes[n][1] / total >= nodes[n][0]}
        given |= {n: nodes[n][0] for n in full} if full else {n: budget * nodes[n][1] / total for n in left}
        budget, left = budget - sum(nodes[n][0] for n in full), left - full if full else set()
    return given


def _leaf_budgets(rooms, weights, budget, node=()):
    if node in rooms:
        return {node: budget}
    rooms = {p: r if all(weights.get(p[:k], 1.0) > 0 for k in range(1, 4)) else 0.0 for p, r in rooms.items()}
    children = {p[:len(node) + 1] for p in rooms if p[:len(node)] == node}
    shares = _share_out(budget, {c: (sum(r for p, r in rooms.items() if p[:len(c)] == c), weights.get(c, 1.0)) for c in children})
    return {leaf: tokens for c in children for leaf, tokens in _leaf_budgets(rooms, weights, shares[c], c).items()}


def _given(spark, rooms, weights, budget):
    leaves = spark.createDataFrame([(*p, int(r)) for p, r in rooms.items()], "domain string, lang string, source string, room long")
    return {(r["domain"], r["lang"], r["source"]): r["given"] for r in mixing.leaf_budgets(leaves, weights, budget).collect()}


def test_shares_pass_shortages_to_siblings_first(spark):
    weights = {("a",): 1.0, ("b",): 1.0, ("a", "x"): 3.0}
    assert _given(spark, {("a", "x", "s"): 10, ("a", "y", "s"): 100, ("b", "z", "s"): 100}, weights, 80.0) == {
        ("a", "x", "s"): 10.0, ("a", "y", "s"): 30.0, ("b", "z", "s"): 40.0}
    assert _given(spark, {("a", "x", "s"): 10, ("a", "y", "s"): 5, ("b", "z", "s"): 100}, weights, 80.0) == {
        ("a", "x", "s"): 10.0, ("a", "y", "s"): 5.0, ("b", "z", "s"): 65.0}


@pytest.mark.parametrize("seed", range(4))
def test_leaf_budgets_of_random_trees(spark, seed):
    r = random.Random(seed)
    rooms = {(d, l, f"s{k}"): r.choice([0, 3, 50, 50, 700]) for d in "abc" for l in "xy" for k in range(r.randint(1, 6))}
    paths = {p[:k] for p in rooms for k in (1, 2, 3)}
    weights = {p: r.choice([0.0, 0.5, 1.0, 1.0, 4.0]) for p in sorted(paths) if r.random() < 0.5}
    for budget in (0, 40, 1500, 10 ** 6):
        want = _leaf_budgets(rooms, weights, budget)
        assert _given(spark, rooms, weights, budget) == pytest.approx(want)


def test_mix_fills_each_leaf_up_to_one_document(docs, rows):
    total, epochs = 60_000, 3
    got = mixing.mix(docs, mixing.crawl_or_curated(), total_tokens=total, max_epochs=epochs).collect()
    words = {i: len(re.findall(f"[^{BLANK}]+", t or "")) for i, t in rows}
    assert len({(r["doc_id"], r["epoch"]) for r in got}) == len(got)
    leaf = {i: ("curated", "unknown" if i and i % 9 == 0 else "en", "unknown" if i and i % 7 == 0 else f"s{i % 3}") for i, _ in rows}
    rooms = Counter()
    for i, n in words.items():
        rooms[leaf[i]] += n * epochs
    budgets = _leaf_budgets(dict(rooms), mixing.WEIGHTS, total)
    taken = Counter()
    for r in got:
        assert (r["domain"], r["lang"], r["source"]) == leaf[r["doc_id"]] and r["n_tokens"] == words[r["doc_id"]]
        taken[leaf[r["doc_id"]]] += r["n_tokens"]
    for path, budget in budgets.items():
        assert budget - max(words[i] for i in words if leaf[i] == path) - 1 <= taken[path] <= budget + 1


def test_empty_tables_and_repeated_rows(spark, rows):
    empty, twice = _frame(spark, []), _frame(spark, [*rows[:5], *rows[:5], (None, "without an id"), (None, None)])
    operators = (exact_dedup.exact_duplicates, block_repeats.repeated_words, suffix_repeats.repeated_bytes,
                 jaccard_join.similar_groups, personal_data.find_personal_data)
    for operator in operators:
        assert operator(empty).count() == 0
        assert operator(twice).count() == 12
    assert mixing.mix(empty, mixing.crawl_or_curated()).count() == 0
    assert license_scan.license_notices(empty).count() == 0


def test_added_personal_data_passes_the_checks_of_its_kind():
    """Made-up lines that the field was not trained on."""
    field = personal_data.ShapeField()
    lines = {
        "please call (312) 555-0182 today": ["phone:12:26"], "write to staff@localhost soon": ["email:9:24"],
        "card 4928 8194 5942 3831 or 1234567812345678 fails": [], "two 4111111111111112 5500000000000005 fail": [],
        "token 9c1185a5c5e9fc54612808977ee8f548b2258d31 here": [], "build 7.300.2.9 of it": [],
    }
    for line, want in lines.items():
        assert personal_data.spans_of([line], field)[1][0] == [tuple(w) for w in map(_span, want)], line


def _span(written):
    kind, start, end = written.split(":")
    return personal_data.KINDS.index(kind), int(start), int(end)


def test_long_number_tables_and_many_letters_take_little_memory():
    import tracemalloc
    r = np.random.default_rng(2)
    table = " ".join(map(str, r.integers(0, 10 ** 6, 40_000)))
    letters = ["".join(map(chr, r.integers(0x4E00, 0x9FA5, 1000))) for _ in range(250)]
    field = personal_data.ShapeField()
    tracemalloc.start()
    personal_data.spans_of([table], field)
    assert language_id.bundles(pd.Series(letters)).any(axis=1).all()
    assert tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()
