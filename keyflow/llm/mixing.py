"""Mix sources to target weights by budgets in a tree of domain, language and source.

The token budget of the mix is shared out from the root by the weights of each
level. A node that cannot use its share (its documents, repeated for at most
``max_epochs`` epochs, hold fewer tokens) leaves the rest to its siblings; only
what they cannot use either goes to the level above. Each leaf then repeats
its documents in epochs, each in its own seeded order, and the last epoch stops
where the leaf's budget ends.

Leaves may hold any share of all documents, so the last epoch is cut in two
steps: token sums over ranges of the random order find the range in which the
budget ends, and only that range is ordered row by row. Both take about the
square root of the leaf's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.documents import documents, stored

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"

#: Weight of a node among its siblings, by its path; nodes that are not named weigh 1.
WEIGHTS = {("crawl",): 1.0, ("curated",): 2.0, ("crawl", "en"): 3.0, ("curated", "en"): 3.0}


def share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """``nodes`` with ``given``: each parent's ``budget``, split among its nodes by ``weight``.

    What exceeds the ``room`` of a node goes to the others by their weights. Every node thus
    gets its weight times one common level, or its room if that is less. With the nodes in
    the order in which a rising level fills them, the level is the greatest of: budget less
    the rooms of the nodes before, over the weights of the others.
    """
    siblings = Window.partitionBy(*parent)
    filled_last_first = siblings.orderBy(F.desc("fills_at"), "room", "weight").rowsBetween(Window.unboundedPreceding, 0)
    open_weight = F.when(F.col("room") > 0, F.col("weight")).otherwise(0.0)
    rooms_before = F.sum("room").over(siblings) - F.sum("room").over(filled_last_first)
    return (nodes.withColumn("fills_at", F.try_divide("room", open_weight))
            .withColumn("level", F.try_divide(F.col("budget") - rooms_before, F.sum(open_weight).over(filled_last_first)))
            .withColumn("given", F.coalesce(F.least("room", open_weight * F.max("level").over(siblings)), F.lit(0.0)))
            .drop("fills_at", "level"))


def leaf_budgets(leaves: DataFrame, weights: Mapping[tuple[str, ...], float], budget: float) -> DataFrame:
    """``leaves`` (``domain, lang, source, room``) with ``given``, each leaf's tokens of the ``budget``.

    ``room`` is the most that a leaf can give. A node that is not named in ``weights``, or
    whose weight is null, weighs 1; below a node of weight 0 nothing is taken.
    """
    spark = leaves.sparkSession
    usable = F.col("room")
    for depth in range(1, len(LEVELS) + 1):
        named = spark.createDataFrame([(*path, float(w)) for path, w in weights.items() if len(path) == depth],
                                      ", ".join(f"{n} string" for n in LEVELS[:depth]) + f", weight{depth} double")
        leaves = leaves.join(named, list(LEVELS[:depth]), "left").fillna(1.0, [f"weight{depth}"])
        usable = F.when(F.col(f"weight{depth}") > 0, usable).otherwise(0)
    leaves = leaves.withColumn("usable", usable.cast("double"))

    above = None
    for depth in range(1, len(LEVELS) + 1):
        path, parent = list(LEVELS[:depth]), list(LEVELS[:depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("usable").alias("room"), F.first(f"weight{depth}").alias("weight"))
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if above is None else nodes.join(above, parent)
        above = share_out(nodes, parent).select(*path, F.col("given").alias("budget"))
    return (leaves.drop("usable", *(f"weight{d}" for d in range(1, len(LEVELS) + 1)))
            .join(above.withColumnRenamed("budget", "given"), list(LEVELS)))


def mix(docs: DataFrame, domain: Column, weights: Mapping[tuple[str, ...], float] = WEIGHTS,
        total_tokens: int | None = None, max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """The documents of the mix: ``doc_id, domain, lang, source, n_tokens, epoch``.

    ``domain`` names the domain of a row. Tokens are runs of non-blank characters;
    the mix has ``total_tokens`` of them (default: as many as ``docs``), short of it
    by less than one document for each leaf, or by what no leaf can give. A document
    comes once for each epoch (from 0) in which it is taken. Null domains, languages
    and sources form nodes called ``unknown``. Documents without words cost nothing
    and come with every epoch that reaches them. Sources may be as many as web hosts:
    the tree is a table with a row for each leaf, and its siblings are sorted, never
    gathered. Repeated rows count as documents of their own.
    """
    names = [F.coalesce(c, F.lit(UNKNOWN)).alias(n) for c, n in zip((domain, F.col("lang"), F.col("source")), LEVELS)]
    sized = stored(docs.select("doc_id", *names, F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_tokens")), "mixing")

    leaves = stored(sized.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")), "mixing-leaves")
    budget = (leaves.agg(F.sum("tokens")).first()[0] or 0) if total_tokens is None else total_tokens
    whole = F.least(F.floor(F.try_divide("given", "tokens")), F.lit(max_epochs))
    plan = stored(
        leaf_budgets(leaves.withColumn("room", F.col("tokens") * max_epochs), weights, budget)
        .withColumn("whole", F.coalesce(whole, F.lit(0)).cast("int"))
        .select(*LEVELS, "whole", (F.round("given").cast("long") - F.col("whole") * F.col("tokens")).alias("rest"),
                (F.floor(F.sqrt("rows")) + 1).alias("ranges")), "mixing-plan")

    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "whole", "doc_id"), 11) / F.lit(float(2 ** 53))
    placed = (sized.join(plan, list(LEVELS))
              .withColumn("order", order).withColumn("range", F.floor(F.col("order") * F.col("ranges"))))
    by_leaf = Window.partitionBy(*LEVELS)
    ends = (placed.groupBy(*LEVELS, "range", "rest").agg(F.sum("n_tokens").alias("in_range"))
            .withColumn("through", F.sum("in_range").over(by_leaf.orderBy("range")))
            .filter(F.col("through") > F.col("rest"))
            .groupBy(*LEVELS).agg(F.min("range").alias("last_range"),
                                  F.min_by(F.col("through") - F.col("in_range"), "range").alias("before")))
    cut = placed.join(ends, list(LEVELS), "left")
    inside = cut.filter(F.col("last_range").isNull() | (F.col("range") < F.col("last_range")))
    edge = (cut.filter(F.col("range") == F.col("last_range"))
            .withColumn("through", F.sum("n_tokens").over(
                by_leaf.orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)))
            .filter(F.col("before") + F.col("through") <= F.col("rest")))

    columns = ["doc_id", *LEVELS, "n_tokens"]
    last_epoch = inside.select(*columns, F.col("whole").alias("epoch"), "rest").unionByName(
        edge.select(*columns, F.col("whole").alias("epoch"), "rest")).filter(F.col("rest") > 0).drop("rest")
    whole_epochs = placed.filter(F.col("whole") > 0).select(
        *columns, F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("epoch"))
    return whole_epochs.unionByName(last_epoch)


def crawl_or_curated() -> Column:
    """The general crawl is the source ``src0``; all others are curated collections."""
    return F.when(F.col("source") == "src0", "crawl").otherwise("curated")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of as many tokens as the documents hold, one third of them from the crawl."""
    return mix(documents(spark, data_dir), crawl_or_curated())
