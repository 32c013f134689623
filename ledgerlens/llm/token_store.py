"""Token ids of a corpus in raw files, with constant-time access by document key.

``ids-*.bin`` hold the ids of all documents in ascending doc_id order as
little-endian unsigned integers, of 16 bits if the vocabulary allows it and of
32 otherwise; ``files`` tells the width. ``index-*.bin`` hold minimal perfect
hash functions: each maps the keys of one hash range, without gaps, to the
slots of a table with a fingerprint of the key and where its ids lie. A lookup
hashes the key, reads one slot and compares the fingerprint, so keys that were
never stored are told apart (but for one in 2**32).
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored
from ledgerlens.llm.remembered import forget_latest, in_portions, worker_state

END_ID = 2
KEYS_PER_INDEX = 200_000
WORDS_HELD = 500_000  # words whose ids a worker remembers, about 100 MB
CHARACTERS_AT_ONCE = 1_000_000
SLOT = np.dtype([("fingerprint", "<u4"), ("file", "<u4"), ("offset", "<u8"), ("ids", "<u8")])
_GAMMA = 2  # bits per key on each level of a hash function


class WordEncoder:
    """Ids of whole texts, word by word.

    The tokenizer drops white space and never joins characters across it, so
    a text's ids are those of its words one after another. It also lowers case
    and parts letters from punctuation; words that differ only in that share
    the ids of their letters. Every word is encoded once for many texts:
    letters in lower case, which the tokenizer would neither change nor part,
    go straight to its model as one long text, which is cut again after each
    token that ends a word. Arrow splits the texts, tells which words differ
    and joins their ids.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._plain = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\\[-`{-~]*)")
        self._words: dict[str, bytes] = {}

    def _add(self, words: list[str]) -> None:
        for word, found in zip(words, self._tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self._words[word] = np.array(found.ids, self.kind).tobytes()

    def _add_letters(self, words: list[str]) -> None:
        ids = np.array(self._letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.kind)
        cuts = ((np.flatnonzero(self._ends[ids]) + 1) * ids.itemsize).tolist()
        if len(cuts) != len(words):  # a vocabulary that marks the ends of words in another way
            return self._add(words)
        data = ids.tobytes()
        self._words.update(zip(words, map(data.__getitem__, map(slice, [0, *cuts], cuts))))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words not met before."""
        known = self._words
        parts = {word: found.groups() for word in words if (found := self._plain.fullmatch(word))}
        marks = {mark for _, mark in parts.values()}
        self._add(list(marks.union(word for word in words if word not in parts).difference(known)))
        lowered = [stem.lower() for stem, _ in parts.values()]
        self._add_letters(list(set(lowered).difference(known)))
        for (word, (_, mark)), stem in zip(parts.items(), lowered):
            known[word] = known[stem] + known[mark] if mark else known[stem]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of the width of ``kind``."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._words.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([words[i] for i in new])
        for i in new:
            found[i] = self._words[words[i]]
        forget_latest(self._words, WORDS_HELD)
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()


def _shared(docs: DataFrame, folder: str) -> str:
    """The folder as a full address: without a scheme it lies in the cluster's default file system, as for Spark."""
    spark = docs.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "file:///", full))


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path)


def _write(path: str, parts: Iterator[bytes]) -> None:
    """Write a file under another name and move it into place, so that a lost or repeated task leaves whole files."""
    fs, name = _open(path)
    own = f"{name}.{uuid.uuid4().hex}"
    fs.create_dir(name.rpartition("/")[0])
    with fs.open_output_stream(own) as out:
        for part in parts:
            out.write(part)
    fs.move(own, name)


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    x = (keys.astype(np.int64).view(np.uint64) + np.uint64(seed + 1) * np.uint64(0x9E3779B97F4A7C15))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n different integer keys to the slots 0 to n - 1.

    On each level, keys that hash to a bit of their own take it; the others go
    on to the next level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self._levels, self._before, total = levels, [], 0
        for bits in levels:
            self._before.append(total + np.concatenate([[0], np.cumsum(bits[:-1], dtype=np.int64)]))
            total += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) > 100:
                raise ValueError("the keys of a perfect hash function must differ")
            size = max(8, _GAMMA * len(keys))
            at = _hash(keys, len(levels)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at.astype(np.int64)]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that was not built in gets any slot or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self._levels, self._before)):
            at = (_hash(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            out[left[hit]] = before[at[hit]]
            left = left[~hit]
        return out

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self._levels), *map(len, self._levels)], "<u8")
        return sizes.tobytes() + b"".join(np.packbits(x).tobytes() for x in self._levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[PerfectHash, int]:
        """The function and the number of bytes it took."""
        n = int(np.frombuffer(data, "<u8", 1)[0])
        sizes, at, levels = np.frombuffer(data, "<u8", n, 8).astype(int), 8 + 8 * n, []
        for size in sizes:
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, (size + 7) // 8, at), count=size).astype(bool))
            at += (size + 7) // 8
        return cls(levels), at


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def _key(doc_id: Column, copy: Column) -> Column:
    """The stored key: doc_id itself, or a hash for null doc_ids and for further rows of the same doc_id."""
    return F.when(doc_id.isNotNull() & (copy == 0), doc_id).otherwise(F.xxhash64(F.coalesce(doc_id, F.lit(-1)), doc_id.isNull(), copy))


def _part(ranges: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(ranges))


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id``, and write id and index files into the empty folder ``folder``.

    Null texts count as empty. Rows with the same doc_id are stored one after
    another and rows without one come last; all can be looked up. An empty
    table gives an index without keys.
    """
    address = _shared(docs, folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, ids, sizes = TaskContext.get().partitionId(), [], []
        encoder = worker_state(("word ids", tokenizer_file), lambda: WordEncoder(tokenizer_file))
        width, end = encoder.kind.itemsize, np.array([end_id], encoder.kind).tobytes()

        def parts() -> Iterator[bytes]:
            for batch in batches:
                ids.append(batch.column(0))
                for texts in in_portions(batch.column(1), CHARACTERS_AT_ONCE):
                    for found in encoder.encode(texts):
                        sizes.append(len(found) // width + 1)
                        yield found
                        yield end

        _write(f"{address}/ids-{number:06d}.bin", parts())
        n = np.array(sizes, np.int64)
        at = np.cumsum(n) - n
        for chunk in ids:
            m = len(chunk)
            yield pa.RecordBatch.from_arrays([chunk, pa.array(np.full(m, number)), pa.array(at[:m]), pa.array(n[:m]),
                                              pa.array(np.full(m, width))], ["doc_id", "file", "offset", "ids", "width"])
            at, n = at[m:], n[m:]

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = (texts.repartitionByRange(F.col("doc_id").asc_nulls_last())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")))
    places = stored(ordered.mapInArrow(encode, "doc_id long, file long, offset long, ids long, width long"), "token_places")
    places.groupBy("file").agg(F.sum("ids").alias("ids"), F.max("width").alias("width")).write.parquet(f"{folder}/files")

    again = places.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("d"))
    once = places.join(again, F.col("doc_id").eqNullSafe(F.col("d")), "left_anti").withColumn("copy", F.lit(0))
    order = Window.partitionBy("doc_id").orderBy("file", "offset")
    copies = places.join(again, F.col("doc_id").eqNullSafe(F.col("d")), "left_semi").withColumn("copy", F.row_number().over(order) - 1)
    keys = once.union(copies).withColumn("key", _key(F.col("doc_id"), F.col("copy")))
    ranges = max(1, -(-places.count() // KEYS_PER_INDEX))

    def index(table: pa.Table) -> pa.Table:
        wanted, part = table.column("key").to_numpy(), table.column("part")[0].as_py()
        found = PerfectHash.build(wanted)
        at = found.slots(wanted)
        slots = np.zeros(len(at), SLOT)
        slots["fingerprint"][at] = _fingerprints(wanted)
        for c in ("file", "offset", "ids"):
            slots[c][at] = table.column(c).to_numpy()
        _write(f"{address}/index-{part:06d}.bin", iter([found.to_bytes(), slots.tobytes()]))
        return pa.table({"part": pa.array([part]), "keys": pa.array([len(at)])})

    (keys.select("key", "file", "offset", "ids", _part(ranges).alias("part")).groupBy("part")
     .applyInArrow(index, "part long, keys long").withColumn("ranges", F.lit(ranges)).write.parquet(f"{folder}/indexes"))


@lru_cache(maxsize=2)
def _read_index(path: str) -> tuple[PerfectHash, np.ndarray]:
    fs, name = _open(path)
    with fs.open_input_stream(name) as file:
        data = file.read()
    found, at = PerfectHash.from_bytes(data)
    return found, np.frombuffer(data, SLOT, offset=at)


def find(keys: DataFrame, folder: str) -> DataFrame:
    """Where the ids of each doc_id in ``keys`` lie: doc_id, file, offset and ids.

    A doc_id that occurs n times in ``keys`` finds the first n texts stored
    under it; what was never stored is left out.
    """
    indexes = keys.sparkSession.read.schema("part long, keys long, ranges int").parquet(f"{folder}/indexes")
    layout = indexes.first()
    if layout is None:
        return keys.sparkSession.createDataFrame([], "doc_id long, file long, offset long, ids long")
    address = _shared(keys, folder)

    def look(table: pa.Table) -> pa.Table:
        wanted = table.column("key").to_numpy()
        found, slots = _read_index(f"{address}/index-{table.column('part')[0].as_py():06d}.bin")
        at = found.slots(wanted)
        known = at >= 0
        known[known] = slots["fingerprint"][at[known]] == _fingerprints(wanted[known])
        hit = slots[at[known]]
        return pa.table({"doc_id": table.column("doc_id").filter(pa.array(known)),
                         **{c: hit[c].astype(np.int64) for c in ("file", "offset", "ids")}})

    copies = (keys.groupBy("doc_id").count()
              .select("doc_id", F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("copy"))
              .select("doc_id", _key(F.col("doc_id"), F.col("copy")).alias("key")).withColumn("part", _part(layout["ranges"])))
    return (copies.join(indexes.select("part"), "part", "left_semi")
            .groupBy("part").applyInArrow(look, "doc_id long, file long, offset long, ids long"))


def read(places: DataFrame, folder: str) -> DataFrame:
    """The ids of the documents at ``places`` (see :func:`find`).

    Returns doc_id, start (number of ids before the document in all files) and
    ids, as little-endian unsigned 32-bit integers with the end id.
    """
    files = places.sparkSession.read.schema("file long, ids long, width long").parquet(f"{folder}/files")
    starts, kind, total = {}, "<u4", 0
    for file, ids, width in sorted(map(tuple, files.collect())):  # one row per file
        starts[file], kind, total = total, f"<u{width}", total + ids
    address, size = _shared(places, folder), np.dtype(kind).itemsize

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, source = None, None
        for batch in batches:
            out: list[tuple] = []
            held = 0
            for doc_id, file, offset, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if file != current:
                    fs, name = _open(f"{address}/ids-{file:06d}.bin")
                    current, source = file, fs.open_input_file(name)
                found = np.frombuffer(source.read_at(size * ids, size * offset), kind)
                out.append((doc_id, starts[file] + offset, found.astype("<u4").tobytes()))
                held += 4 * ids
                if held > 16_000_000:
                    yield _rows(out)
                    out, held = [], 0
            yield _rows(out)

    return (places.repartition("file").sortWithinPartitions("file", "offset").select("doc_id", "file", "offset", "ids")
            .mapInArrow(fetch, "doc_id long, start long, ids binary"))


def _rows(out: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(
        (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "ids"])
