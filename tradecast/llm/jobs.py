"""The text operators applied to a stored ``documents`` table: ``job(spark, location)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast.llm.alignment import align_tokens, rate_links
from tradecast.llm.decontaminate import contaminated
from tradecast.llm.jaccard import similar_groups
from tradecast.llm.language_model import score_texts
from tradecast.llm.language_model import train as train_language_model
from tradecast.llm.licenses import find_licenses
from tradecast.llm.manifest import build_manifest, fold, prove, row_digest
from tradecast.llm.packing import pack_documents
from tradecast.llm.pieces import Vocabulary, decode_pieces, encode_pieces
from tradecast.llm.quality import MEASURES, quality_measures
from tradecast.llm.repeats import remove_repeats
from tradecast.llm.secret_scan import KINDS, find_secrets
from tradecast.llm.shards import shuffle_into_shards
from tradecast.llm.toxicity import score_toxicity, train

SHARDS = 40


def documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def remainder(key: str = "doc_id") -> Column:
    """A fixed fifth-part number of a document, to hold rows out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5


def vocabulary_file(folder: str | None = None) -> str:
    """The SentencePiece model file in ``folder``, by default that of the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def scan_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets of every document: counts in plain text, a digest of those spans, and all spans.

    Spans are ``kind:start:end`` in code points; ``spans`` also lists secrets
    inside encoded text.
    """
    found = find_secrets(documents(spark, location))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(spans(plain).cast("binary"), 256).alias("base_sha256"),
                        spans(F.col("secrets")).alias("spans"), "n_closed")


def encode_documents(spark: SparkSession, location: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    vocabulary = Vocabulary.load(vocabulary_file())
    return decode_pieces(encode_pieces(documents(spark, location), vocabulary), vocabulary)


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's shard and place in it, with row counts at most one apart between shards."""
    placed = shuffle_into_shards(documents(spark, location), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def measure_quality(spark: SparkSession, location: str) -> DataFrame:
    """Repetition counts of every document and whether the quality rules keep it."""
    return quality_measures(documents(spark, location)).select("doc_id", *MEASURES, "base_failed", "kept")


def scan_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Licence phrases and labels of every document, with the confidence of the surest one."""
    found = find_licenses(documents(spark, location))
    phrases, rules = F.col("phrases"), F.transform("matches", lambda m: m["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    sure = F.greatest(F.coalesce(F.array_max(F.transform("matches", lambda m: m["sure"])), F.lit(0.0)),
                      F.when(phrases["n"] > 0, 0.5).otherwise(0.0))
    return found.select("doc_id", "n_words", phrases["n"].alias("n_base"), phrases["first"].alias("first_word"),
                        phrases["last"].alias("last_word"), joined(phrases["labels"]).alias("base_labels"),
                        joined(F.concat(phrases["labels"], rules)).alias("labels"), sure.alias("score"))


def group_similar(spark: SparkSession, location: str) -> DataFrame:
    """Every document's shingle count and its component of near duplicates."""
    return similar_groups(documents(spark, location))


def find_benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a benchmark item or a near copy of it, with the item, place and similarity."""
    return contaminated(documents(spark, location), spark.read.parquet(f"{location}/benchmark.parquet"))


def rate_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Every document's toxicity score and toxic spans; a fifth of the labels is held out of training."""
    docs = documents(spark, location)
    labels = spark.read.parquet(f"{location}/labels.parquet").where(remainder() != 0)
    return score_toxicity(docs, train(docs, labels)).select(
        "doc_id", F.coalesce(remainder() == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def score_language(spark: SparkSession, location: str) -> DataFrame:
    """Every document's log probability under a backoff model that never saw the held-out fifth."""
    docs = documents(spark, location)
    held_out = F.coalesce(remainder() == 1, F.lit(False))
    scored = score_texts(docs, train_language_model(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def strip_repeats(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats elsewhere in 200-byte strings, and a digest of the rest."""
    return remove_repeats(documents(spark, location)).drop("kept")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default that of the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens, with a checksum of the tokens."""
    docs = documents(spark, location).select("doc_id", "text")
    packed = pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def verify_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place in the corpus manifest, and whether altered documents are found out.

    For a third of the documents, chosen by checksum of the id, capitals A-Z of the text are
    lower-cased before the proof is checked. Documents without such capitals stay as they are and pass.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    text = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                  F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    docs = documents(spark, location).withColumn("claimed", row_digest([*map(F.col, fields), text]))
    manifest = build_manifest(docs, "lang", "doc_id", row_digest([F.col(c) for c in [*fields, "text"]]), ["claimed"])
    proofs = prove(manifest).withColumn("folded_root", fold(F.col("claimed"), F.col("path")))
    beside = F.array_join(F.transform("path", lambda p: F.concat(p["before"], p["after"])), "")
    return proofs.select(F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                         F.sha2(beside.cast("binary"), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def align_tokenizers(spark: SparkSession, location: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary split every document, with a digest of the token groups."""
    aligned = align_tokens(documents(spark, location), tokenizer_file("byte_bpe_50k.json"), vocabulary_file())
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
