"""From raw documents to packed training sequences: filter, remove near duplicates, mix sources, pack.

Every stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents with the same columns; the last
one returns the packed sequences.  ``run`` writes each stage's result as
Parquet and reads it again, so that a lost executor never repeats finished stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.mixing import mixed_documents
from epiframe.llm.near_duplicates import without_near_duplicates
from epiframe.llm.packing import packed_documents
from epiframe.llm.quality import good_documents, trusted_documents
from epiframe.sources.tables import read_table
from epiframe.sources.workspace import run_folder, stored

#: Columns that stages read; all others only travel along.
READ = ("doc_id", "text", "source")


def _carrying_others(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``stage`` returns for ``docs``, with all other columns out of its way, so that their names never matter."""
    others = [c for c in docs.columns if c not in READ]
    if not others:
        return stage(docs)
    bundle = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("_others")
    kept = stage(docs.select(*[c for c in docs.columns if c in READ], bundle))
    return kept.select(*[F.col(c) if c in READ else F.col(f"_others.c{others.index(c)}").alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs, trusted_documents(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return _carrying_others(docs, lambda d: without_near_duplicates(d, run_folder(spark, "near-duplicates")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source reaches its target."""
    return _carrying_others(docs, lambda d: mixed_documents(d, run_folder(spark, "mixing")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in the training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
