"""Ready-to-run corpus jobs over a folder of tables.

Each takes a session and the folder holding ``documents``, ``labels``,
``benchmark`` and ``embeddings`` as Parquet, applies one operator to all rows and returns a
compact result: numbers, verdicts and digests instead of texts. Files are
written below the shared checkpoint folder. Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_bpe, latent_leaks, license_index, line_spread, near_copies, quality_rules, repeated_passages, secret_ledger,
    site_quality, subvector_clusters, target_resampling, token_store, toxic_clauses,
)
from ledgerlens.llm.columns import stored
from ledgerlens.session import run_dir, shared_dir
from ledgerlens.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as raw token ids, look every document up again and digest what the files hold."""
    docs, out = _documents(spark, folder), run_dir(spark, "token_files")
    token_store.write(docs, out, _tokenizer("word_bpe_49k.json"))
    found = token_store.read(token_store.find(docs.select("doc_id"), out), out)
    return found.select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality_rules.judge(_documents(spark, folder))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of those kept."""
    return repeated_passages.remove_repeated(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from its text and its site."""
    return site_quality.classify(_documents(spark, folder), read_table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds."""
    found = latent_leaks.find_leaks(_documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; labels of held-out documents are not learned from."""
    docs = _documents(spark, folder)
    scored = toxic_clauses.score(docs, toxic_clauses.learn_lexicon(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", toxic_clauses.is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= toxic_clauses.FLAGGED).cast("int").alias("predicted"), "n_clauses", "heaviest")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies and its number of links."""
    return near_copies.near_copies(_documents(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, as kind:start:end; texts that an earlier run has scanned are looked up."""
    found = secret_ledger.scan(_documents(spark, folder), f"{shared_dir(spark)}/ledgerlens/secret_ledger")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text to byte-level BPE ids, decode them again, and digest both."""
    return round_trip(_documents(spark, folder))


def round_trip(docs: DataFrame) -> DataFrame:
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that many sites share."""
    return line_spread.remove_boilerplate(_documents(spark, folder))


# Phrases that settle a license by themselves; the others only add labels.
SETTLED_BY = ("under the mit license", "apache license version 2", "cc by nc")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, and where the settling phrases stand."""
    found = license_index.find_licenses(_documents(spark, folder))
    settled = F.filter("findings", lambda x: x["phrase"].isin(*SETTLED_BY))

    def labels(findings: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda x: x["label"]))), ",")

    starts = F.transform(settled, lambda x: x["start"])
    return found.select("doc_id", "n_words", F.size(settled).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(settled).alias("base_labels"), labels(F.col("findings")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("findings", lambda x: x["share"])), F.lit(0.0)).alias("score"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble those of the benchmark."""
    return target_resampling.resample(_documents(spark, folder), read_table(spark, folder, "benchmark"), percent=10, seed=2024)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Exact k-means of the embeddings into eight clusters, with their inertia and a digest of each centroid."""
    nearest, centroids = subvector_clusters.cluster(read_table(spark, folder, "embeddings"), n_clusters=8, rounds=10, dimensions=64, seed=3)
    nearest = stored(nearest, "embedding_clusters")
    inertia = dict(map(tuple, nearest.groupBy("cluster").agg(F.sum("distance")).collect()))  # one row per cluster
    facts = spark.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
         for i, centroid in enumerate(centroids) if i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return nearest.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
