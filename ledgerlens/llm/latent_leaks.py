"""Benchmark decontamination: documents that hold a benchmark item, word for word or paraphrased.

A document holds an item if the longest common subsequence of words covers
most of it near some passage, and its rarest words, which carry the answer,
are there. Every passage with enough of an item's words around it is compared.

The order of the comparisons comes from a latent space: the leading right
singular vectors of the TF-IDF matrix of all passages and items, found by a
randomised SVD whose products are summed over tasks. Passages that point the same way as an
item come first, and a complete copy ends the search. The space decides
nothing else, so no item is lost when it holds only a part of each.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored
from ledgerlens.llm.remembered import Remembered, worker_state

TERMS = 1 << 14  # words are hashed to this many terms
RANK = 96
PASSAGE, STEP = 32, 12  # words in a passage, words between the starts of two; a passage spans two steps and a part
AT_ONCE = 4_096  # passages whose products are computed together
SHORT = 12  # any text may hold most words of an item with fewer words than this
COMMON = 1.9  # inverse document frequency up to which a word tells little, about 15 % of documents
LEAST_TELLING = 3  # less common words of a short item that must be there, unless it is held word for word
COVERED = 0.6  # share of an item's words, in order, that a passage must hold
ANSWERED = 0.5  # share of an item's rarest third
ITEMS_AT_ONCE = 2_000

_EDGES = string.punctuation + "«»„“”‘’…¿¡–—"


def _bare(word: str) -> str:
    return word.strip(_EDGES).lower()


def _known() -> tuple[Remembered, Remembered]:
    """The terms of words, and the words without punctuation, that a worker has met."""
    return worker_state("leak terms", lambda: (
        Remembered(lambda word: xxhash.xxh3_64_intdigest(_bare(word).encode()) % TERMS, 400_000), Remembered(_bare, 100_000)))


def _codes(text: str) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(_known()[0].__getitem__, words), np.int64, len(words))


def with_codes(texts: DataFrame) -> DataFrame:
    """Add ``codes``, the terms of the words of ``text`` as 16-bit integers; ``text`` must not be null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [_codes(x.as_py()).astype(np.int16).tobytes() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], [*batch.schema.names, "codes"])

    return texts.mapInArrow(run, texts.withColumn("codes", F.lit(b"")).schema)


def _summed(coded: DataFrame, part: Callable[[Iterator[tuple[np.ndarray, float]]], np.ndarray], height: int, width: int) -> np.ndarray:
    """Sum over tasks of a ``height`` x ``width`` matrix that ``part`` computes from a task's codes and weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = part((np.frombuffer(codes, np.int16), weight) for batch in batches for codes, weight in zip(*(c.to_pylist() for c in batch.columns)))
        for at in range(0, height, 4096):
            some = rows[at:at + 4096]
            values = pa.FixedSizeListArray.from_arrays(pa.array(some.astype(np.float32).ravel()), width).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(at, at + len(some))), values], ["row", "values"])

    added = coded.select("codes", "weight").mapInArrow(run, "row long, values array<float>").groupBy("row").agg(
        *(F.sum(F.col("values")[i]).alias(f"v{i}") for i in range(width)))
    out = np.zeros((height, width))
    table = added.toArrow()  # one row per row of the matrix
    out[table.column(0).to_numpy()] = np.column_stack([c.to_numpy() for c in table.columns[1:]])
    return out


def document_frequencies(coded: DataFrame) -> np.ndarray:
    """In how many documents each term occurs."""

    def count(texts: Iterator[tuple[np.ndarray, float]]) -> np.ndarray:
        total = np.zeros((TERMS, 1))
        for codes, _ in texts:
            total[np.unique(codes)] += 1
        return total

    return _summed(coded, count, TERMS, 1)[:, 0]


def _starts(n_words: int) -> np.ndarray:
    return np.arange(0, max(1, n_words - PASSAGE + STEP), STEP)


def _steps(texts: Iterator[tuple[np.ndarray, float]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts cut into steps, one row of terms each, and the weights of the passages that start there.

    The term TERMS fills what is missing at the end of a text. Two more steps
    than weights are given at a time, for the passages that start last.
    """

    def cut() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        terms, weights = np.concatenate(held).reshape(-1, STEP).astype(np.intp), np.concatenate(weighed)
        for at in range(0, len(weights) - 2, AT_ONCE):
            end = min(at + AT_ONCE, len(weights) - 2)
            yield terms[at:end + 2], weights[at:end]

    held, weighed, size = [], [], 0
    for codes, weight in texts:
        if len(codes):
            n_passages = len(_starts(len(codes)))
            held.append(np.full((n_passages + 2) * STEP, TERMS, np.int16))
            held[-1][:len(codes)] = codes
            weighed.append(np.repeat([weight, 0.0], [n_passages, 2]))
            size += n_passages
        if size >= AT_ONCE:
            yield from cut()
            held, weighed, size = [], [], 0
    if held:
        yield from cut()


def _over_passages(whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Sums over passages from those over steps and over the part of a step that ends a passage."""
    return whole[:-2] + whole[1:-1] + part[2:]


def latent_space(coded: DataFrame, idf: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Leading right singular vectors (terms x rank) of the TF-IDF matrix of all passages.

    ``coded`` has the codes of texts and the weight that each one's passages
    get. Random sums of passages span the space roughly; the products of all
    passages with that span then give the directions that matter most in it.
    """
    n_columns, last = rank + 8, PASSAGE - 2 * STEP
    idf = np.append(idf, 0.0).astype(np.float32)

    def scales(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        squares = idf[terms] ** 2
        return weights / np.sqrt(np.maximum(_over_passages(squares.sum(axis=1), squares[:, :last].sum(axis=1)), 1e-18))

    def random_sums(texts: Iterator[tuple[np.ndarray, float]]) -> np.ndarray:
        random = np.random.default_rng(TaskContext.get().partitionId())
        out = np.zeros((TERMS + 1) * n_columns)
        for terms, weights in _steps(texts):
            signed = scales(terms, weights) * random.choice([-1.0, 1.0], len(weights))
            passages = np.concatenate([terms[:-2], terms[1:-1], terms[2:, :last]], axis=1)
            places = passages * n_columns + random.integers(n_columns, size=(len(weights), 1))
            np.add.at(out, places.ravel(), (idf[passages] * signed[:, None]).ravel())
        return out.reshape(-1, n_columns)[:TERMS]

    basis = np.linalg.qr(_summed(coded, random_sums, TERMS, n_columns))[0]
    weighted = np.vstack([basis, np.zeros(n_columns)]).astype(np.float32) * idf[:, None]  # it travels to every task

    def products(texts: Iterator[tuple[np.ndarray, float]]) -> np.ndarray:
        out = np.zeros((n_columns, n_columns))
        for terms, weights in _steps(texts):
            part = sum(weighted[terms[:, i]] for i in range(last))
            whole = part + sum(weighted[terms[:, i]] for i in range(last, STEP))
            projected = _over_passages(whole, part) * scales(terms, weights).astype(np.float32)[:, None]
            out += projected.T @ projected
        return out

    values, vectors = np.linalg.eigh(_summed(coded, products, n_columns, n_columns))
    return (basis @ vectors[:, np.argsort(-values)[:rank]]).astype(np.float32)


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence of two lists of words, one bit per word of ``a``."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    all_ones = (1 << len(a)) - 1
    row = all_ones
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & all_ones
    return len(a) - row.bit_count()


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrays end to end, with the start and the size of each."""
    sizes = np.array([len(x) for x in parts])
    return np.concatenate(parts), np.cumsum(sizes) - sizes, sizes


class Items:
    """Benchmark items, their words and their places in the latent space."""

    def __init__(self, items: list[tuple[int, str]], space: np.ndarray, idf: np.ndarray) -> None:
        split = [(i, [w for w in map(_bare, text.split()) if w]) for i, text in items]
        self.ids = [i for i, words in split if words]
        self.words = [words for _, words in split if words]
        terms = _known()[0]
        self._codes = [np.array([terms[w] for w in words], np.int64) for words in self.words]
        self.rare = [{w for _, w in sorted(zip(-idf[c], words))[:max(1, len(words) // 3)]} for c, words in zip(self._codes, self.words)]
        self._rare_codes = [np.array([terms[w] for w in rare], np.int64) for rare in self.rare]
        self._telling = [{w for t, w in zip(c, words) if idf[t] > COMMON} for c, words in zip(self._codes, self.words)]
        self._idf, self._weighted = idf, space * idf[:, None].astype(np.float32)
        self._items = [self._weighted[c].sum(axis=0) for c in self._codes]
        if self.ids:
            self._all_words, self._all_rare = _joined(self._codes), _joined(self._rare_codes)

    def _possible(self, codes: np.ndarray) -> np.ndarray:
        """Items of which a text has enough words, wherever they stand; no other can be held."""
        seen = np.zeros(TERMS, bool)
        seen[codes] = True
        enough = True
        for (joined, starts, sizes), share in ((self._all_rare, ANSWERED), (self._all_words, COVERED)):
            enough &= np.add.reduceat(seen[joined], starts, dtype=np.int64) >= share * sizes
            if not enough.any():
                break
        return np.flatnonzero(enough)

    def _passages(self, codes: np.ndarray, item: int) -> list[int]:
        """Starts of the passages that have enough of an item's words around them, the likeliest first."""
        starts, around = _starts(len(codes)), len(self.words[item])
        for wanted, least in ((self._rare_codes[item], ANSWERED * len(self.rare[item])), (self._codes[item], COVERED * around)):
            of_item = np.zeros(TERMS, bool)
            of_item[wanted] = True
            places = np.flatnonzero(of_item[codes])
            held = np.searchsorted(places, starts + PASSAGE + around) - np.searchsorted(places, starts - around)
            starts = starts[held >= least]
        if len(starts) < 2:
            return starts.tolist()
        inside = [codes[s:s + PASSAGE] for s in starts]
        cosines = [self._weighted[c].sum(axis=0) @ self._items[item] / max(np.linalg.norm(self._idf[c]), 1e-9) for c in inside]
        return starts[np.argsort(-np.array(cosines), kind="stable")].tolist()

    def _share(self, item: int, near: list[str]) -> float:
        """Share of an item's words that a stretch of text holds in order; 0 if its rarest words are missing."""
        wanted = self.words[item]
        if len(self.rare[item].intersection(near)) < ANSWERED * len(self.rare[item]):
            return 0.0
        if len(wanted) < SHORT and len(self._telling[item].intersection(near)) < LEAST_TELLING:
            return float(f" {' '.join(wanted)} " in f" {' '.join(filter(None, near))} ")
        return common_subsequence(wanted, near) / len(wanted)

    def matches(self, text: str, codes: np.ndarray) -> list[tuple[int, float]]:
        """Items that a text with these codes holds, with the share of their words found in order."""
        possible = self._possible(codes).tolist() if len(codes) and self.ids else []
        if not possible:
            return []
        split, bare_words, found = text.split(), _known()[1], []
        for item in possible:
            best, around = 0.0, len(self.words[item])
            for start in self._passages(codes, item):
                near = list(map(bare_words.__getitem__, split[max(0, start - around):start + PASSAGE + around]))
                best = max(best, self._share(item, near))
                if best >= 1.0:
                    break
            if best >= COVERED:
                found.append((self.ids[item], best))
        return sorted(found)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id and, as ``leaks``, the benchmark items each document holds with the share of words found.

    Null and empty texts hold nothing, items without words are ignored,
    repeated rows are judged alike, and an empty table gives an empty result.
    """
    # Stored, so that every text is split into words once and the row numbers stay the same.
    texts = stored(with_codes(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"))), "leak_texts")
    coded, n_docs = texts.select("codes", F.lit(1.0).alias("weight")), texts.count()
    idf = np.log((1 + n_docs) / (1 + document_frequencies(coded)))
    items = stored(benchmark.where(F.col("text").rlike(r"\S")).select("item_id", "text").distinct(), "benchmark_items")
    n_items = items.count()
    # Items weigh about as much as all documents together, so that the space tells them apart.
    weight = (n_docs * 40 / max(n_items, 1)) ** 0.5
    space = latent_space(coded.union(with_codes(items.select("text")).select("codes", F.lit(weight))), idf)
    n_blocks = max(1, -(-n_items // ITEMS_AT_ONCE))
    schema = "doc_id long, row long, leaks array<struct<item_id:long,share:double>>"
    found = None
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)
        chosen = [(r["item_id"], r["text"]) for r in part.collect()]  # about ITEMS_AT_ONCE rows

        def run(batches: Iterator[pa.RecordBatch], chosen: list = chosen) -> Iterator[pa.RecordBatch]:
            own = Items(chosen, space, idf)
            for batch in batches:
                leaks = [[{"item_id": i, "share": s} for i, s in own.matches(text.as_py(), np.frombuffer(codes.as_py(), np.int16))]
                         for text, codes in zip(batch.column("text"), batch.column("codes"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("row"), pa.array(leaks, pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))], ["doc_id", "row", "leaks"])

        rows = texts.mapInArrow(run, schema)
        found = rows if found is None else found.union(rows)
    if n_blocks == 1:
        return found.drop("row")
    return found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.flatten(F.collect_list("leaks")).alias("leaks")).drop("row")
