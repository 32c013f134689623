"""Removal of passages that already occur in an earlier document.

A passage is a run of ``WINDOW`` words. Comparing all passages of a corpus
would shuffle a row for every word, so documents are first compared by
anchors: in each passage, the smallest hash among its short word sequences.
Equal passages have equal anchors, and neighbouring passages mostly share
theirs. Only passages whose anchor occurs in several documents are compared
themselves; the others cannot repeat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import word_hashes
from ledgerlens.llm.columns import stored

WINDOW = 50
ANCHOR_WORDS = 15


def _anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every window, as the minimum over the sequences it holds."""
    least, span, want = word_hashes.of_sequences(words, ANCHOR_WORDS), 1, WINDOW - ANCHOR_WORDS + 1
    while span < want:
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _flat(values: list[np.ndarray]) -> np.ndarray:
    return (np.concatenate(values) if values else np.empty(0, np.uint64)).view(np.int64)


def _all_anchors(ids: list, texts: list[bytes]) -> tuple:
    found = [np.unique(_anchors(w)) if len(w := word_hashes.of_words(t)) >= WINDOW else w[:0] for t in texts]
    return _flat(found), np.repeat(np.array(ids, np.int64), [len(x) for x in found])


def _windows_at(ids: list, texts: list[bytes], anchors: list[list[int]]) -> tuple:
    found = []
    for text, chosen in zip(texts, anchors):
        words = word_hashes.of_words(text)
        if len(words) < WINDOW:
            found.append(words[:0])
            continue
        at = np.isin(_anchors(words), np.array(chosen, np.int64).view(np.uint64))
        found.append(np.unique(word_hashes.of_sequences(words, WINDOW)[at]))
    return _flat(found), np.repeat(np.array(ids, np.int64), [len(x) for x in found])


def _cut(ids: list, texts: list[bytes], repeated: list[list[int] | None]) -> tuple:
    kept, n_words, n_removed = [], [], []
    for text, chosen in zip(texts, repeated):
        words = text.split()
        gone = np.zeros(len(words), bool)
        if chosen and len(words) >= WINDOW:
            starts = np.isin(word_hashes.of_sequences(word_hashes.of_words(text), WINDOW),
                             np.array(chosen, np.int64).view(np.uint64))
            edges = np.zeros(len(words) + 1, np.int64)
            edges[:len(starts)] += starts
            edges[WINDOW:WINDOW + len(starts)] -= starts
            gone = np.cumsum(edges[:-1]) > 0
        kept.append(b" ".join(w for w, g in zip(words, gone) if not g) if gone.any() else b" ".join(words))
        n_words.append(len(words))
        n_removed.append(int(gone.sum()))
    return ids, n_words, n_removed, kept


def remove_repeated(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words (one space apart, UTF-8) of every document.

    A word goes if a window around it also starts in a document with a smaller
    doc_id; windows are judged on the texts as given. Null texts count as
    empty, documents without a doc_id come before no other and lose nothing,
    rows with equal doc_id do not remove each other's words, and an empty
    table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    numbered = texts.where(F.col("doc_id").isNotNull())
    anchors = stored(word_hashes.per_document(numbered, ["doc_id", "text"], _all_anchors, "anchor long, doc_id long"), "anchors")

    def in_several(rows: DataFrame, key: str) -> DataFrame:
        return (rows.groupBy(key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                .where(F.col("first_doc") < F.col("last_doc")).drop("last_doc"))

    shared = (anchors.join(in_several(anchors, "anchor"), "anchor").groupBy("doc_id")
              .agg(F.collect_set("anchor").alias("anchors")))
    windows = stored(word_hashes.per_document(numbered.join(shared, "doc_id"), ["doc_id", "text", "anchors"],
                                              _windows_at, "passage long, doc_id long"), "passages")
    repeated = (windows.join(in_several(windows, "passage"), "passage").where(F.col("doc_id") > F.col("first_doc"))
                .groupBy("doc_id").agg(F.collect_set("passage").alias("passages")))
    return word_hashes.per_document(texts.join(repeated, "doc_id", "left"), ["doc_id", "text", "passages"], _cut,
                                    "doc_id long, n_words long, n_removed long, kept binary")
