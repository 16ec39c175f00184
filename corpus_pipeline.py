"""Turns raw documents into training tokens: rules, near duplicates, benchmark leaks, secrets, pieces.

Each stage takes what the one before kept, and all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast.llm.decontaminate import contaminated
from tradecast.llm.jaccard import similar_groups
from tradecast.llm.jobs import documents, vocabulary_file
from tradecast.llm.pieces import Vocabulary, encode_pieces
from tradecast.llm.quality import keep_good
from tradecast.llm.secret_scan import redact_secrets
from tradecast.llm.tables import saved


def drop_poor(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    copies = similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without a benchmark item or a near copy of one."""
    leaks = contaminated(docs, spark.read.parquet(f"{location}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_pieces(docs, Vocabulary.load(vocabulary_file()))


STAGES = [("quality rules", drop_poor), ("near duplicates", drop_near_duplicates), ("benchmark leaks", drop_leaks),
          ("secrets", hide_secrets), ("pieces", encode)]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the stored documents; each result is stored before the next stage reads it."""
    docs = documents(spark, location)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, location), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, location)
