"""Byte-level BPE by rank files, run by the sentencepiece library.

The vocabulary is written as a sentencepiece BPE model: every token becomes a
piece in which each byte is one printable character, scored by its negative
rank, so that the library joins the pair of lowest rank first. Its
normaliser leaves texts as they are.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.remembered import forget_latest, in_portions, worker_state

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

HELD = 250_000  # words whose ids a worker remembers, about 50 MB
CHARACTERS_AT_ONCE = 1_000_000

# One character per byte: 256 letters that no rule of the library treats specially.
_LETTERS = [chr(0x4E00 + b) for b in range(256)]
_TO_LETTERS = dict(enumerate(_LETTERS))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _spelled(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_LETTERS)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model with the tokens in rank order, and an unknown piece after them."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece=_spelled(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts and decodes ids with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import sentencepiece

        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        in_order = sorted(ranks.items(), key=lambda x: x[1])
        self._ranks = np.array([rank for _, rank in in_order], np.int32)
        self._tokens = dict((rank, token) for token, rank in in_order)
        self._split = regex.compile(SPLIT)
        self._wide = re.compile(r"\s(?:\s|\Z)")
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers.

        A single space before a word belongs to the word, so a text can be cut
        there and each stretch be looked up if a worker has met it before. Texts
        with other white space between words are split as a whole. What is new
        is encoded once for all the texts.
        """
        known = self._known
        cut = [self._split.findall(text) if "\0" in text or text[:1].isspace() or self._wide.search(text)
               else text.replace(" ", "\0 ").split("\0") for text in texts]
        new = {stretch: self._split.findall(stretch) for stretch in set().union(*cut).difference(known)}
        words = list(set().union(*new.values()).difference(known))
        found = self._pieces.encode([_spelled(word.encode()) for word in words], num_threads=1)
        known.update(zip(words, (self._ranks[ids].tobytes() for ids in found)))
        for stretch, parts in new.items():
            if len(parts) != 1:
                known[stretch] = b"".join(map(known.__getitem__, parts))
        out = [b"".join(map(known.__getitem__, parts)) for parts in cut]
        forget_latest(known, HELD)
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


def _coder(ranks_file: str) -> ByteBpe:
    return worker_state(("byte bpe", ranks_file), lambda: ByteBpe(read_ranks(ranks_file)))


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and ids of every text; null and empty texts have no ids, repeated rows are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_portions(batch.column(1), CHARACTERS_AT_ONCE):
                part, at = batch.slice(at, len(texts)), at + len(texts)
                found = _coder(ranks_file).encode(texts)
                ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the bytes that its ids stand for, as column ``decoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [_coder(ranks_file).decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
