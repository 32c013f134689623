"""Toxicity by a grammar over clauses instead of a list of bad words.

Words are read as classes: insult, threat, target, negation, reported speech.
One small weighted transducer follows each kind of context, and their
composition gives an insult or threat its weight in the clause it stands in:
more when someone is addressed, less when denied or quoted. Labelled documents
teach which words and stems are insults, whether threats against someone mark
toxic texts, and how much denial and quotation take away.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let, stored, words
from ledgerlens.llm.remembered import Remembered

TRAINING_ROWS = 20_000  # labelled documents that the lexicon is learned from, at most
TERMS_AT_ONCE = 300_000  # terms that a task counts before it hands the counts on
STEM_CHARS = range(4, 11)
FLAGGED = 0.3

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
# Context words in English, German, French and Spanish.
CONTEXT = {
    THREAT: "kill hurt destroy beat töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your you're they them du dich ihr euch tu toi vous vosotros ustedes tú",
    NEGATION: "not never no isn't aren't don't nicht kein keine nie pas jamais nunca tampoco",
    REPORT: "said says wrote called quoted sagte schrieb nannte dit écrit disait dijo escribió llamó",
}
CLASSES = {word: kind for kind, words in CONTEXT.items() for word in words.split()}

# Entries of a lexicon that are no words: the weight of a threat against someone, and what is left of a weight in two contexts.
AT_SOMEONE, IF_DENIED, IF_QUOTED = "<threat at someone>", "<denied>", "<quoted>"
ASSUMED = {IF_DENIED: 0.05, IF_QUOTED: 0.4}  # until labels tell more
ASSUMED_DOCUMENTS = 20  # as many labelled documents outweigh what is assumed


@dataclass(frozen=True)
class Transducer:
    """``moves`` maps (state, class) to the next state and a factor; anything else keeps the state, at factor 1."""

    moves: dict[tuple, tuple]
    start: object = 0

    def step(self, state: object, kind: int) -> tuple:
        return self.moves.get((state, kind), (state, 1.0))

    def then(self, other: Transducer) -> Transducer:
        """Both at once: states are pairs and factors multiply."""
        moves, todo, seen = {}, [(self.start, other.start)], {(self.start, other.start)}
        while todo:
            pair = todo.pop()
            for kind in range(6):
                (a, x), (b, y) = self.step(pair[0], kind), other.step(pair[1], kind)
                moves[pair, kind] = (a, b), x * y
                if (a, b) not in seen:
                    seen.add((a, b))
                    todo.append((a, b))
        return Transducer(moves, (self.start, other.start))


def grammar(denied: float, quoted: float) -> Transducer:
    """Gives words that carry a weight their factor; a target only carries one as the aim of a threat."""
    addressed = Transducer({(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.5)})
    # A threat needs its target among the next three words, and a denial reaches three words far.
    aimed = Transducer({(s, k): (3, 1.0) if k == THREAT else (max(s - 1, 0), 0.0 if k == TARGET and not s else 1.0)
                        for s in range(4) for k in range(6)})
    denial = Transducer({(s, k): (3, 1.0) if k == NEGATION else (max(s - 1, 0), denied if s and k in (INSULT, TARGET) else 1.0)
                         for s in range(4) for k in range(6)})
    quotation = Transducer({(0, REPORT): (1, 1.0), (1, INSULT): (1, quoted), (1, TARGET): (1, quoted)})
    return addressed.then(aimed).then(denial).then(quotation)


_EDGES = string.punctuation + "«»„“”‘’…¿¡–—"


def _terms(word: str) -> list[str]:
    """A word, marked as whole, and its stems."""
    return [f"{word}|", *(word[:n] for n in STEM_CHARS if len(word) > n)]


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def _sketch(text: Column) -> Column:
    """The smallest hash of three successive words, which copies and most near copies of a text share."""
    return let(words(text), lambda w: F.array_min(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))))


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Terms that mark toxic documents, with weights between 0 and about 4, and the weights of contexts.

    A term counts if 19 in 20 documents with it are toxic and if that is too
    often to be chance: of all terms chosen, about one in twenty may be. Copies
    and near copies of a text count once: their shared words are no evidence.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = stored(docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id")
                  .withColumn("sketch", _sketch(F.col("text"))).dropDuplicates(["sketch", "toxic"]).select("text", "toxic"), "toxic_training")

    def counted(counts: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        terms = list(counts[0].keys() | counts[1].keys())
        for at in range(0, len(terms), 50_000):
            part = terms[at:at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([counts[0][t] for t in part]), pa.array([counts[1][t] for t in part])],
                                             ["term", "clean", "toxic"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, threats = (Counter(), Counter()), Reader({AT_SOMEONE: 1.0})
        for batch in batches:
            for text, toxic in zip(*batch.columns):
                text = text.as_py()
                words = {w.strip(_EDGES) for w in set(text.lower().split())}
                terms = {t for w in words for t in _terms(w)}
                counts[int(toxic.as_py())].update(terms | {AT_SOMEONE} if threats.clauses(text) else terms)
                if len(counts[0]) + len(counts[1]) > TERMS_AT_ONCE:
                    yield from counted(counts)
                    counts = (Counter(), Counter())
        yield from counted(counts)

    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}  # two rows
    if not totals.get(1) or not totals.get(0):
        return {}
    terms = stored(rows.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxic_terms")
    prior = totals[1] / (totals[0] + totals[1])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / prior)
    often = terms.where(share >= 0.95)
    chance = math.log(max(terms.count(), 1)) + 3
    certain = often.where(surprise > chance).count()
    strong = often.where(surprise > chance - math.log(max(certain, 1))).collect()  # fewer than the labelled documents have toxic words
    lexicon = {r["term"]: 4.0 * (r["toxic"] / (r["toxic"] + r["clean"] + 1)) for r in strong}
    return lexicon | _context_weights(rows, lexicon)


def _context_weights(rows: DataFrame, lexicon: dict[str, float]) -> dict[str, float]:
    """What is left of a weight when denied or quoted: the toxic share of the texts that hold insults only in that context."""

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = Reader(lexicon | dict.fromkeys(ASSUMED, 1.0))
        without = {context: Reader(lexicon | dict.fromkeys(ASSUMED, 1.0) | {context: 0.0}) for context in ASSUMED}
        for batch in batches:
            found = [(context, toxic.as_py()) for text, toxic in zip(*batch.columns) if every.clauses(text.as_py())
                     for context, reader in without.items() if not reader.clauses(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.string()), pa.array([int(t) for _, t in found], pa.int64())],
                                             ["context", "toxic"])

    seen = {r["context"]: r for r in rows.select("text", "toxic").mapInArrow(sort_out, "context string, toxic long").groupBy("context").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()}  # a row per context
    return {context: (assumed * ASSUMED_DOCUMENTS + (seen[context]["toxic"] if context in seen else 0))
            / (ASSUMED_DOCUMENTS + (seen[context]["n"] if context in seen else 0)) for context, assumed in ASSUMED.items()}


class Reader:
    """Scores texts with one lexicon."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self._lexicon, self._codes = lexicon, Remembered(self._code, 500_000)
        self._weights = [0.0]  # by code // 16
        self._grammar = grammar(*(lexicon.get(context, assumed) for context, assumed in ASSUMED.items()))

    def _code(self, word: str) -> int:
        """Class of a word, 8 if it ends a clause, and 16 times the number of its weight."""
        bare = word.strip(_EDGES).lower()
        ends = 8 if word[-1] in ".!?;:" else 0
        weight = max((self._lexicon.get(t, 0.0) for t in _terms(bare)), default=0.0)
        kind = INSULT if weight else CLASSES.get(bare, OTHER)
        if kind == TARGET:
            weight = self._lexicon.get(AT_SOMEONE, 0.0)
        elif kind == THREAT and AT_SOMEONE not in self._lexicon:
            kind = OTHER
        if not weight:
            return kind + ends
        if weight not in self._weights:
            self._weights.append(weight)
        return kind + ends + 16 * self._weights.index(weight)

    def clauses(self, text: str) -> list[float]:
        """The heaviest insult or threat of every clause that has one."""
        words = text.replace("\n", " . ").split()
        codes = np.fromiter(map(self._codes.__getitem__, words), np.int64, len(words))
        hits = np.flatnonzero(((codes & 7) == INSULT) | ((codes & 7) == THREAT))
        if not len(hits):
            return []
        stops = np.concatenate([[-1], np.flatnonzero(codes & 8), [len(codes) - 1]])
        out = []
        for clause in np.unique(np.searchsorted(stops, hits)):
            state, heaviest = self._grammar.start, 0.0
            for code in codes[stops[clause - 1] + 1:stops[clause] + 1].tolist():
                state, factor = self._grammar.step(state, code & 7)
                heaviest = max(heaviest, factor * self._weights[code >> 4])
            if heaviest:
                out.append(heaviest)
        return out


@lru_cache(maxsize=4)
def _reader(lexicon: tuple) -> Reader:
    return Reader(dict(lexicon))


def score(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """doc_id, score from 0 to 1, number of matched clauses and the heaviest one's weight.

    The heaviest clause alone makes the score, so long texts don't drift upwards.
    Null and empty texts score 0, repeated rows alike, and an empty table
    gives an empty result.
    """
    terms = tuple(sorted(lexicon.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(terms)
        for batch in batches:
            found = [reader.clauses(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([1 - math.exp(-max(x, default=0.0)) for x in found], pa.float64()),
                 pa.array([len(x) for x in found], pa.int64()), pa.array([max(x, default=0.0) for x in found], pa.float64())],
                ["doc_id", "score", "n_clauses", "heaviest"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, score double, n_clauses long, heaviest double"))
