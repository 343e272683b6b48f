"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes the session, the documents that the stage before kept, and the folder with the other tables, and
decides over all of them.  All but the last return documents as they came, whatever other columns they have.

Null texts count as empty.  Empty texts are no near-copies, not toxic and hold no question; the quality stage gives them
the share of good documents among its examples.  Repeated rows share their fate, and rows without an id are judged by
their text alone: only the first two stages can drop them.  Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashlake.llm.common import store, table, with_own_columns, without_keys
from hashlake.llm.decontamination import find_leaks
from hashlake.llm.packing import pack_table
from hashlake.llm.quality import quality_neighbours, score_quality
from hashlake.llm.shingle_join import near_documents
from hashlake.llm.toxicity import score_toxicity, toxicity_lexicon


def drop(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without ``ids``, which are stored first because they are read twice."""
    gone = store(ids.select("doc_id").distinct(), "dropped")
    return with_own_columns(docs, lambda own: without_keys(own, gone, "doc_id")).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled documents most like them vote for."""
    neighbours = quality_neighbours(docs, table(spark, folder, "labels"))
    return with_own_columns(docs, lambda own: score_quality(own, neighbours, "_score").where("_score >= 0.7").drop("_score"))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without significant toxic passages."""
    lexicon = toxicity_lexicon(docs, table(spark, folder, "labels"))
    clean = lambda own: score_toxicity(own, lexicon, "_score", "_found").where("_score < 0.5").drop("_score", "_found")
    return with_own_columns(docs, clean)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies: five-word shingles, similarity of 0.8."""
    return drop(docs, near_documents(docs, size=5, least=0.8).where("doc_id != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return drop(docs, find_leaks(docs, table(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in sequences of 4,096 tokens."""
    return pack_table(docs)


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
