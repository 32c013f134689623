"""License index, importance resampling and exact clustering against plain Python versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import corpus_jobs, license_index, radix_sort, subvector_clusters

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(CAPITALS))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    parts = ["under", "the", "MIT", "License", "apache", "version", "2", "cc", "by", "nc", "sa", "ÄPFEL", "it's", "x" * 40, "\x00", "CC-BY-NC",
             "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "GNU General Public License, version 3"]
    out = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 60)))) for i in range(150)]
    out += [(None, "Under the\nMIT license"), (None, None), (200, ""), (201, None), (202, "cc by " * 30_000 + "nc"), (3, out[3][1]), (-5, out[9][1]),
            (1 << 60, out[8][1])]
    return out


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"words": F.lit("x"), "held": F.lit(1), "place": F.lit(2)})
    docs.repartition(5).write.parquet(f"{path}/documents.parquet")
    texts = [(1, "the apple version under"), (1, "cc by cc"), (None, None)]
    spark.createDataFrame(texts, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _places(words: list[str], phrase: str) -> list[int]:
    wanted = phrase.split()
    return [at for at in range(len(words)) if words[at:at + len(wanted)] == wanted]


def test_licenses_equal_a_scan_for_every_phrase(spark, folder, rows):
    settled = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = []
    for doc_id, text in rows:
        words = _words(text)
        places = sorted(at for phrase in settled for at in _places(words, phrase))
        base = {label for phrase, label in settled.items() if _places(words, phrase)}
        every = {n.label for n in license_index.NOTICES if _places(words, n.phrase)}
        want.append((doc_id, len(words), len(places), places[0] if places else None, places[-1] if places else None,
                     ",".join(sorted(base)), ",".join(sorted(every))))
    found = corpus_jobs.license_findings(spark, folder)
    got = found.drop("score").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in found.collect())


def test_licenses_need_no_python(spark, folder, capsys):
    corpus_jobs.license_findings(spark, folder).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_resampling_equals_plain_python(spark, folder, rows):
    def bucket(word: str) -> int:
        return zlib.crc32(word.encode()) % 10_000

    corpus = Counter(bucket(w) for _, text in rows for w in _words(text))
    target = Counter(map(bucket, ["the", "apple", "version", "under", "cc", "by", "cc"]))
    n, m = sum(corpus.values()), sum(target.values())

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((target[b] + 1) * (n + 10_000) / ((corpus[b] + 1) * (m + 10_000))))

    scored = []
    for doc_id, text in rows:
        words = _words(text)
        weight = sum(gain(bucket(w)) for w in words)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = long[:10 * len(long) // 100]
    want = [(*r, i + 1) for i, r in enumerate(drawn)] + [(*r, None) for r in long[len(drawn):]] + [(*r, None) for r in scored if r[1] < 20]
    got = corpus_jobs.benchmark_like_sample(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_radix_sort_orders_wide_and_repeated_keys(spark):
    rng = random.Random(5)
    rows = [(rng.choice([-3, 0, 7]), rng.choice([0, 1, -(1 << 63), (1 << 63) - 1, rng.randint(-1 << 62, 1 << 62)])) for _ in range(3000)]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(7)
    got = radix_sort.with_places(frame, ["a", "b"], block_rows=256).orderBy("place").collect()
    assert [r.place for r in got] == list(range(len(rows)))
    assert [(r.a, r.b) for r in got] == sorted(rows)
    assert radix_sort.with_places(frame.where("a > 7"), ["a", "b"]).count() == 0


def _k_means(rows: list[tuple], k: int, rounds: int) -> tuple[list[tuple], list[list[int]]]:
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centroids


@pytest.mark.parametrize("copies", [1, 12])  # few and many repeated subvectors choose narrow and wide blocks
def test_clusters_equal_plain_python(spark, tmp_path, copies):
    rng = random.Random(copies)
    rows = [(i, [rng.gauss(rng.choice([0, 1]), 0.2) for _ in range(64)]) for i in range(240 // copies)]
    rows = [(i * copies + c, v) for i, v in rows for c in range(copies)]
    rows += [(900, None), (901, []), (902, [0.0] * 63), (903, [0.0] * 63 + [None]), (904, [float("nan")] * 64), (905, [float("inf")] + [0.0] * 63)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("point", F.lit(1))
    frame.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, centroids = _k_means(rows, 8, 10)
    inertia = Counter()
    for _, c, d in want:
        inertia[c] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = corpus_jobs.embedding_clusters(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted((i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, c, d in want)


def test_clusters_of_few_and_no_vectors(spark):
    one = spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.0]), (4, [1e300, 0.0])], "vec_id long, embedding array<double>")
    nearest, centroids = subvector_clusters.cluster(one, 8, 2, 2)
    assert sorted(map(tuple, nearest.collect())) == [(None, 0, 0), (None, 0, 0)] and centroids.tolist() == [[1024, 2048]] * 2
    nearest, centroids = subvector_clusters.cluster(one.where("vec_id = 5"), 8, 2, 2)
    assert nearest.count() == 0 and len(centroids) == 0
