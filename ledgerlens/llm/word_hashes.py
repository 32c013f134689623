"""Hashes of words and word sequences as numpy arrays, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.remembered import worker_state

_BASE = 0x9E3779B97F4A7C15  # odd, so that no word drops out of a sequence's hash
_REMEMBERED = 400_000
DOCUMENTS_AT_ONCE = 256


class _Words(dict):
    """Remembers the hashes of the words a task has met, up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def of_words(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of an UTF-8 text, words being separated by ASCII white space."""
    found = text.split()
    return np.fromiter(map(worker_state("word hashes", _Words).__getitem__, found), np.uint64, len(found))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def of_sequences(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, by joining hashes of runs of 1, 2, 4, ... words."""
    if len(words) < length:
        return words[:0]
    run, size, out, done, rest = words, 1, None, 0, length
    while rest:
        if rest & 1:
            if out is None:
                out, done = run, size
            else:
                n = len(run) - done
                out, done = out[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + run[done:], done + size
        rest >>= 1
        if rest:
            run, size = run[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + run[size:], 2 * size
    return mix(out[: len(words) - length + 1])


def per_document(docs: DataFrame, columns: list[str], work: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``work`` gives for lists of a few hundred documents' columns; texts come as UTF-8 bytes.

    ``work`` takes one list per column and returns the columns of its result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                out = work(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(out, target)], schema=target)

    texts = [F.coalesce(F.col(c), F.lit("")).cast("binary").alias(c) if c == "text" else F.col(c) for c in columns]
    return docs.select(*texts).mapInArrow(run, schema)
