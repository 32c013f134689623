"""From raw documents to token ids, in five stages.

Every stage reads what the one before it kept, as Parquet. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, latent_leaks, line_spread, near_copies, site_quality
from ledgerlens.llm.columns import stored
from ledgerlens.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document whole, as ``doc``, with a key of its own.

    Ids may be missing or shared, so the key stands for all that the stages
    judge a document by; only rows alike in every such column share one.
    """
    judged = [c for c in ("doc_id", "text", "lang", "source") if c in docs.columns]
    return docs.select(F.struct("*").alias("doc"), F.xxhash64(*judged, *(F.isnull(c) for c in judged)).alias("key"))


def _as_docs(keyed: DataFrame) -> DataFrame:
    """The documents as the operators take them, named by their keys."""
    return keyed.select(F.col("key").alias("doc_id"), *(f"doc.{c}" for c in ("text", "lang", "source") if c in keyed.schema["doc"].dataType.names))


def _keep(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose key is a doc_id of ``chosen``."""
    return keyed.join(chosen.select(F.col("doc_id").alias("key")).distinct(), "key", "left_semi").select("doc.*")


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    keyed = _keyed(docs)
    labels = (keyed.select("key", F.col("doc.doc_id").alias("doc_id")).distinct().join(read_table(spark, sf_dir, "labels"), "doc_id")
              .withColumn("doc_id", F.col("key")).drop("key"))
    return _keep(keyed, site_quality.classify(_as_docs(keyed), labels).where("accepted"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites share; every document stays."""
    return line_spread.remove_boilerplate(docs).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies, and all documents without words.

    Documents are told apart by doc_id and text together, so different texts
    that share a doc_id, or have none, are judged each on their own.
    """
    has_words = F.coalesce("doc.text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    keyed = _keyed(docs)
    worded = keyed.where(has_words)
    classes = near_copies.near_copies(_as_docs(worded)).select(F.col("doc_id").alias("key"), "class_id")
    first = (worded.select("key", F.col("doc.doc_id").alias("doc_id")).join(classes.distinct(), "key").groupBy("class_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")).select("first.key"))
    # Rows with the same key are the same document stored twice.
    kept = worded.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
    return kept.unionByName(keyed.where(~has_words).select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = _keyed(docs)
    return _keep(keyed, latent_leaks.find_leaks(_as_docs(keyed), read_table(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, with a digest of the bytes they decode to: doc_id, n_tokens, ids and decoded_sha256."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", accept_quality),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
