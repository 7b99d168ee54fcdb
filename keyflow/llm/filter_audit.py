"""What each of several document filters removes, in every order they could run in.

A document is described by the set of filters it fails. From the number of documents
in each such set follows how many documents any coalition of filters removes together,
and from the removals of all coalitions follow the counts of every step of every order:
a step removes what the filters so far remove with it, less what they remove without it.

A filter's Shapley value is its share in all removals, averaged over the orders. It is
the exact solution of a least-squares problem: values that add up to what all filters
remove, and that come closest to the removals of every smaller coalition under the
Shapley kernel. The normal equations are solved once, in rational numbers, for any
removals; what remains for each part of the corpus is a sum with whole weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.documents import documents, stored
from keyflow.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, the weight of every coalition's removals in ``n!`` times its Shapley value.

    Coalitions are numbered by their bits. The unknowns are the ``n`` values and the
    multiplier of the constraint that they add up to the removals of all filters; each
    coalition has its own column on the right-hand side.
    """
    everyone = 2 ** n - 1
    inside = [[c >> i & 1 for c in range(2 ** n)] for i in range(n)]
    kernel = [Fraction(0)] * (2 ** n)
    for c in range(1, everyone):
        size = c.bit_count()
        kernel[c] = Fraction(n - 1, comb(n, size) * size * (n - size))
    rows = [[sum(k * a * b for k, a, b in zip(kernel, inside[i], inside[j])) for j in range(n)] + [Fraction(1)]
            + [k * a for k, a in zip(kernel, inside[i])] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(int(c == everyone)) for c in range(2 ** n)])
    for col in range(n + 1):
        pivot = next(r for r in range(col, n + 1) if rows[r][col])
        rows[col], rows[pivot] = rows[pivot], rows[col]
        rows[col] = [x / rows[col][col] for x in rows[col]]
        for r in range(n + 1):
            if r != col and rows[r][col]:
                rows[r] = [x - rows[r][col] * y for x, y in zip(rows[r], rows[col])]
    return [[int(w * factorial(n)) for w in row[n + 1:]] for row in rows[:n]]


def coalition_removals(failed: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """For every ``part`` and coalition of filters, what the coalition removes.

    ``failed`` has a ``part``, a boolean column for each filter (true: the document fails
    it; null: it does not) and one for each mark. Returns ``part, coalition`` (the bits of its
    filters), ``documents`` in the part, ``removed``, and for each mark the removed documents
    that carry it.
    """
    fails = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    sets = failed.groupBy("part", fails.alias("fails")).agg(
        F.count(F.lit(1)).alias("removed"), *[F.count_if(m).alias(m) for m in marks])
    hit = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    return (sets.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(filters) - 1))))
            .groupBy("part", "coalition")
            .agg(F.sum("removed").alias("documents"),
                 *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("removed", *marks)]))


def filter_orders(removals: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Every step of every order of the filters, from the removals of all coalitions.

    Returns for each ``part``, ``filter_order`` (the filters' names in a row) and ``step``
    (from 1): ``kept`` documents after the step, ``removed`` ones in it, ``redundant`` (fail
    its filter but were removed earlier), ``unique_fails`` (fail its filter only), for each
    mark the documents removed in the step that carry it, and ``shapley``, the documents that
    its filter removes summed over all orders.
    """
    n = len(filters)
    everyone = 2 ** n - 1
    weights = F.lit(shapley_weights(n))
    table = removals.groupBy("part").agg(F.array_sort(F.collect_list(
        F.struct("coalition", "documents", "removed", *marks))).alias("by"))
    orders = F.lit([list(p) for p in permutations(range(n))])
    steps = table.select("part", "by", F.explode(orders).alias("order")).select(
        "part", "by", "order", F.posexplode("order").alias("at", "filter"))

    def bits(members: Column) -> Column:
        return F.aggregate(members, F.lit(0), lambda a, i: a + F.call_function("shiftleft", F.lit(1), i))

    steps = steps.withColumn("before", bits(F.slice("order", F.lit(1), F.col("at")))).withColumn(
        "own", bits(F.array("filter")))

    def by(coalition: Column, count: str = "removed") -> Column:
        return F.get(F.col("by"), coalition)[count]

    after = F.col("before") + F.col("own")
    removed = by(after) - by(F.col("before"))
    return steps.select(
        "part", F.array_join(F.transform("order", lambda i: F.get(F.lit(list(filters)), i)), "").alias("filter_order"),
        (F.col("at") + 1).alias("step"), (by(after, "documents") - by(after)).alias("kept"), removed.alias("removed"),
        (by(F.col("own")) - removed).alias("redundant"),
        (by(F.lit(everyone)) - by(F.lit(everyone) - F.col("own"))).alias("unique_fails"),
        *[(by(after, m) - by(F.col("before"), m)).alias(m) for m in marks],
        F.aggregate(F.zip_with(F.get(weights, F.col("filter")), F.col("by.removed"), lambda w, r: w * r),
                    F.lit(0).cast("long"), lambda a, x: a + x).alias("shapley"))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five common filters each document fails, with its labels.

    Returns ``part`` (the source; empty where it is null), ``A`` to ``E``, ``good_lost``
    (labelled as of good quality) and ``toxic_lost`` (labelled as toxic). A: fewer than 50
    words. B: fewer than 65 in 100 words are distinct. C: more than 5 in 100 characters are
    capitals A to Z. D: holds one of ``#$%&*|``. E: a document with a smaller id has the
    same text. Null texts are empty. Rows that repeat an id are judged alike; rows without
    an id have no labels and do not fail E. Other columns do not matter.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, BLANKS), "").alias("words"))
    # Stored without the texts, which are read once.
    facts = stored(words.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long") > 5 * F.length("text").cast("long")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D")), "filter-audit")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good_lost"),
                                         F.max(F.col("toxic") == 1).alias("toxic_lost"))
    # One row for each text; joining it by the id too keeps a text with many copies from meeting in one task.
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return (facts.join(marks, "doc_id", "left").join(first, ["doc_id", "digest"], "left")
            .select("part", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"),
                    "good_lost", "toxic_lost"))


def document_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five filters over all documents: what each removes in every order, for each source."""
    filters, marks = list("ABCDE"), ["good_lost", "toxic_lost"]
    failed = failed_filters(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return filter_orders(coalition_removals(failed, filters, marks), filters, marks)
