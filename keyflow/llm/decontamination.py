"""Documents that hold passages of evaluation benchmarks, found with spaced seeds.

A spaced seed hashes the words at fixed places of a short window and skips the
others, so a passage is still found when a skipped word was replaced. Every
window of the benchmark and of the documents is hashed, and the seeds are chosen
so that wherever ``SUBSTITUTIONS`` words of a passage are replaced, one window
inside it skips them all. Joining the hashes gives alignments of a document with
a benchmark item, and each alignment is then verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.documents import documents, without
from keyflow.sources.tables import read_table

#: Places of a window whose words are hashed (1) or ignored (0). Together they meet every choice of two
#: replaced words in a passage; other masks must do so too.
MASKS = ("11101011", "110100111")
#: A passage is this many words in a row, of which at most ``SUBSTITUTIONS`` differ.
PASSAGE = 13
SUBSTITUTIONS = 2
#: Benchmark seeds up to this number (about 50 MB) are sent to every task; more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(hashes: Column) -> Column:
    """Structs (at, seed) for every window of an array of word hashes that can hold a passage."""
    def windows(n: int, mask: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - len(mask)), lambda at: F.struct(
            at.alias("at"), F.xxhash64(F.lit(n), *[
                F.get(hashes, at + place) for place, used in enumerate(mask) if used == "1"]).alias("seed")))

    return F.when(F.size(hashes) >= PASSAGE - SUBSTITUTIONS, F.concat(*[windows(n, m) for n, m in enumerate(MASKS)]))


def _hashes(tokens: str) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w)).alias("hashes")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    Returns ``doc_id, item_id, matched_words, item_words``, where ``matched_words``
    counts the equal words of the best alignment. A passage is ``PASSAGE`` words
    in a row with at most ``SUBSTITUTIONS`` of them replaced or cut off by an end
    of the document. Items of fewer words are too short to tell a leak from chance
    and match nothing. Null and empty texts match nothing, rows without an id are
    left out, and repeated rows count once.
    """
    items = (benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .select("item_id", words(F.col("text")).alias("item")).filter(F.size("item") >= PASSAGE).distinct())
    known = (items.select("item_id", _hashes("item")).select("item_id", F.explode(_seeds(F.col("hashes"))).alias("s"))
             .select("item_id", F.col("s.at").alias("item_at"), F.col("s.seed").alias("seed")).distinct())
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)

    tokens = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", words(F.col("text")).alias("tokens"))
    alignments = (tokens.select("doc_id", _hashes("tokens")).select("doc_id", F.explode(_seeds(F.col("hashes"))).alias("s"))
                  .select("doc_id", F.col("s.at").alias("at"), F.col("s.seed").alias("seed"))
                  .join(known, "seed")
                  .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("offset")).distinct())

    aligned = (alignments.join(tokens, "doc_id").join(items, "item_id")
               .select("doc_id", "item_id", F.size("item").alias("item_words"), F.transform(
                   "item", lambda w, i: F.when(
                       F.get("tokens", F.when(F.col("offset") + i >= 0, F.col("offset") + i)) == w, 1).otherwise(0)
               ).alias("equal")))
    best_passage = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("equal") - PASSAGE + 1),
        lambda at: F.aggregate(F.slice("equal", at, PASSAGE), F.lit(0), lambda a, b: a + b)))
    return (aligned.filter(best_passage >= PASSAGE - SUBSTITUTIONS)
            .withColumn("matched_words", F.aggregate("equal", F.lit(0), lambda a, b: a + b))
            .groupBy("doc_id", "item_id")
            .agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat passages of the benchmark, with the items they leak."""
    return contaminated(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents less those that hold a benchmark passage."""
    return without(docs, lambda rows: contaminated(rows, benchmark))
