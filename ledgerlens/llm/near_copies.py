"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join follows chosen paths. In each run every set picks shingles by a
random order of its own run and level; sets that picked the same ones share a
path. Paths with many sets are split once more, small ones are compared set
by set. Two sets of similarity s stay together on a path of d shingles with
probability s**d, and runs are repeated until the target recall is reached.

Documents with equal sets are first joined into one, so thousands of exact
copies cost no more than one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import word_hashes
from ledgerlens.llm.columns import stored
from ledgerlens.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
SPLIT_OVER = 1000  # sets on a path before it is split once more
BLOCK = 2000  # sets on a full-length path that are compared in one block


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which two sets of the given similarity have met on a three-shingle path."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**3))


def _shingles(text: bytes) -> np.ndarray:
    words = word_hashes.of_words(text)
    if not len(words):
        return words
    # A text of fewer than five words is one shingle.
    return np.unique(word_hashes.of_sequences(words, min(SHINGLE_WORDS, len(words))))


def _set_id(shingles: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int((word_hashes.mix(shingles + np.uint64(1)).sum() ^ np.uint64(len(shingles))).view(np.int64))


def _paths(runs: int):
    seeds = word_hashes.mix(np.arange(1, 3 * runs + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

    def work(ids: list, texts: list[bytes]) -> tuple:
        sets, short, full = [], [], []
        for text in texts:
            shingles = _shingles(text)
            sets.append(_set_id(shingles) if len(shingles) else None)
            if not len(shingles):
                short.append([])
                full.append([])
                continue
            picked = np.array([word_hashes.mix(shingles * s).min() for s in seeds]).reshape(3, runs)
            two = word_hashes.mix(picked[0] * np.uint64(3) + picked[1] + np.arange(runs, dtype=np.uint64))
            short.append(two.view(np.int64))
            full.append(word_hashes.mix(two * np.uint64(5) + picked[2]).view(np.int64))
        return ids, sets, short, full

    return work


def _set_rows(ids: list, texts: list[bytes]) -> tuple:
    found = [_shingles(t) for t in texts]
    # 32 bits tell the shingles of two documents apart and halve what is shuffled.
    return ids, [_set_id(x) if len(x) else None for x in found], [(x >> np.uint64(32)).astype(np.uint32).tobytes() for x in found]


def similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets are at least that similar, as a boolean matrix with an empty diagonal."""
    sizes = np.array([len(x) for x in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1  # others cannot add to an overlap
    column = np.cumsum(shared) - 1
    owner, token = owner[shared[token]], column[token[shared[token]]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(token, (start, start + 4096))
        held = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        held[owner[a:b], token[a:b] - start] = 1
        overlap += held @ held.T
    out = overlap * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(out, False)
    return out


def _compare(similarity: float):
    """Links within one block; a pair that an earlier run has brought together is not counted again."""

    def work(table: pa.Table) -> pa.Table:
        t = table.to_pydict()
        _, first = np.unique(np.array(t["node"], np.int64), return_index=True)
        node, copies, part = (np.array(t[c], np.int64)[first] for c in ("node", "copies", "part"))
        paths = np.array([t["paths"][i] for i in first], np.int64)
        run, lonely = t["run"][0], t["part_a"][0] == t["part_b"][0]
        linked = similar([np.frombuffer(t["shingles"][i], np.uint32) for i in first], similarity)
        root = np.arange(len(node))  # nodes are sorted, so the smallest index is the smallest node
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], len(node)).min(axis=1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        if not lonely:  # pairs within a part are counted where that part stands alone
            linked &= part[:, None] != part[None, :]
        for r in range(run):
            linked &= (paths[:, r][:, None] != paths[:, r][None, :]) | (paths[:, r] == 0)[:, None]
        return pa.table({"node": node, "root": node[root], "links": linked @ copies})

    return work


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id (smallest doc_id of the group), n_links and n_copies for every document.

    A group holds all documents that links of the given similarity connect.
    ``n_links`` counts a document's partners, exact copies included. Documents
    without words link to none and have their own class; rows without a
    doc_id take part, and a class of only such rows has a null class_id.
    Repeated rows count as copies. An empty table gives an empty result.
    """
    runs = runs_for(recall, similarity)
    signed = stored(word_hashes.per_document(
        docs, ["doc_id", "text"], _paths(runs), "doc_id long, node long, short array<long>, full array<long>"), "paths")
    sets = signed.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("short").alias("short"), F.first("full").alias("full"))
    steps = stored(sets.select("node", F.posexplode(F.arrays_zip("short", "full")).alias("run", "p")).select("node", "run", "p.*"), "steps")

    # Paths shared by several sets; crowded ones go one shingle further.
    crowd = steps.groupBy("short").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    on_path = steps.join(crowd, "short").select(
        "node", "run", F.when(F.col("n") > SPLIT_OVER, F.col("full")).otherwise(F.col("short")).alias("path"))
    shared = on_path.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("run").alias("run"), F.bit_xor(F.xxhash64("node")).alias("members"),
                                         F.bit_xor(F.xxhash64("node", F.lit(1))).alias("more")).where("n > 1")
    # Paths with the same members would only repeat the comparison.
    chosen = stored(shared.groupBy("n", "members", "more").agg(F.min(F.struct("run", "path")).alias("first"))
                    .select("first.path", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")), "chosen_paths")
    members = (on_path.join(chosen, "path").groupBy("node").agg(
        F.collect_list(F.struct("run", "path", "parts")).alias("steps"))
        .join(sets.select("node", "doc_id", "copies"), "node"))
    texts = word_hashes.per_document(docs, ["doc_id", "text"], _set_rows, "doc_id long, node long, shingles binary")
    held = members.join(texts.withColumnRenamed("doc_id", "d"), "node").where(F.col("d").eqNullSafe(F.col("doc_id")))

    # A path of more than BLOCK sets is compared part by part, each pair of parts in a task of its own.
    by_run = F.map_from_entries(F.transform("steps", lambda s: F.struct(s["run"], s["path"])))
    placed = (held.withColumn("by_run", by_run)
              .select("node", "copies", "shingles", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(
                  F.try_element_at("by_run", r), F.lit(0))).alias("paths"), F.explode("steps").alias("s"))
              .select("node", "copies", "shingles", "paths", "s.*", F.pmod(F.xxhash64("node", F.lit(2)), "s.parts").cast("int").alias("part"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("node", "copies", "shingles", "paths", "run", "path", "part",
                      F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b")))
    compared = stored(placed.groupBy("path", "part_a", "part_b").applyInArrow(
        _compare(similarity), "node long, root long, links long"), "compared")
    groups = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classed = (sets.select("node", "doc_id", "copies").join(groups, "node", "left").join(links, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    first = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = classed.join(first, "root").select("node", "class_id", "copies", "links")
    return (signed.select("doc_id", "node").join(known, "node", "left")
            .select("doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("copies", F.lit(1)).alias("n_copies")))
