"""Prepare a raw document table for training a language model.

Each stage gets the documents that the stage before it kept, and all but the
last return them with the same columns; the last returns the training mix. A
stage's result is written to the shared work folder before the next one starts,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm import decontamination, exact_dedup, jaccard_join, language_id, mixing
from keyflow.llm.documents import documents, stored
from keyflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the documents are labelled with."""
    return language_id.drop_unidentified(docs, language_id.fit_prototypes(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for blanks."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents that share 80 per cent of their five-word shingles."""
    return jaccard_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the evaluation benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents and epochs so that domains, languages and sources meet their weights."""
    return mixing.mix(docs, mixing.crawl_or_curated())


STAGES = [
    ("language identification", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-pipeline")
    return docs
