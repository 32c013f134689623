"""Draws documents that resemble a target text collection, by importance resampling.

Words, or short runs of them, are hashed to buckets. A bucket's gain is the
log ratio of its share in the target to its share in the corpus; a document
weighs the sum of the gains of its features. Adding Gumbel noise to the
weights and keeping the highest scores draws without replacement in
proportion to the exponentiated weights.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored
from ledgerlens.llm.radix_sort import with_places

BUCKETS = 10_000
LEAST_WORDS = 20
# Digits, small letters and everything beyond ASCII make up words; the rest parts them.
_PARTS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def word_buckets(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of an UTF-8 text, and the bucket of each run of 1 to ``longest`` of them."""
    words = text.lower().translate(_PARTS).split()  # bytes: only A to Z change
    runs = list(words)
    for size in range(2, longest + 1):
        runs += [b" ".join(words[at:at + size]) for at in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.uint32, len(runs)) % np.uint32(buckets)


def _featured(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``id``, number of words, and the buckets of the features as 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [word_buckets(text.as_py(), longest, buckets) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([b.astype(kind).tobytes() for _, b in found], pa.binary())],
                    ["id", "n_words", "buckets"])

    kind = _kind(buckets)
    return texts.select(F.col("id").cast("long"), F.coalesce("text", F.lit("")).cast("binary")).mapInArrow(
        run, "id long, n_words long, buckets binary")


def _kind(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for held in batch.column(0):
                total += np.bincount(np.frombuffer(held.as_buffer(), _kind(buckets)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in featured.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n  # one row per bucket
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    in_corpus, in_target, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (in_corpus + n) / ((s + 1.0) * (in_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandfold Gumbel noise, fixed by the seed and the document's id; a missing id counts as empty text."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int, *, longest: int = 1, buckets: int = BUCKETS,
             least_words: int = LEAST_WORDS, seed: int = 0) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; the rank is null for those not drawn.

    ``percent`` of the documents with ``least_words`` or more are drawn, the
    highest scores first, ties to the smaller doc_id and missing ids last. Null
    texts have no features, repeated rows are documents of their own, and an
    empty target or table is allowed.
    """
    featured = stored(_featured(docs.select(F.col("doc_id").alias("id"), "text"), longest, buckets), "feature_buckets")
    wanted = bucket_counts(_featured(target.select(F.lit(0).alias("id"), "text"), longest, buckets), buckets)
    gains = bucket_gains(bucket_counts(featured, buckets), wanted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(b.as_buffer(), _kind(buckets)) for b in batch.column(2)]
            weights = np.array([gains[b].sum() for b in held], np.int64)
            drawn = np.array([noise(i, seed) for i in batch.column(0).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(b) for b in held], pa.int64()), pa.array(weights), pa.array(weights + drawn)],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    scored = stored(featured.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long"), "resampling_scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = with_places(scored.where(F.col("n_words") >= least_words).select(
        *columns, (-F.col("score")).alias("falling"), F.isnull("doc_id").cast("long").alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("named")), ["falling", "unnamed", "named"])
    n_drawn = percent * ranked.count() // 100
    rank = F.when(F.col("place") < n_drawn, F.col("place") + 1)
    others = scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(others)
