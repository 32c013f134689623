"""Stages of the corpus pipeline on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from ledgerlens.llm import latent_leaks


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_one_copy_stays_with_null_and_repeated_ids(spark):
    rng = random.Random(8)
    a, b, c, d, e = (_prose(rng, 80) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, f"{d} more"), (3, e), (None, e), (4, f"{e} more"),
            (None, None), (None, ""), (5, " "), (5, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(None, a), (None, b), (1, c), (1, d), (3, e), (None, None), (None, ""), (5, " "), (5, " ")]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(expected, key=repr)


def test_token_ids_decode_to_the_text(spark):
    texts = ["Two words", "  spaces \t and\nlines ", "ñandú 東京 🙂", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_stages_judge_rows_not_ids(spark, tmp_path):
    """Clean and unwanted documents share an id or have none; a column named like a helper column stays."""
    rng = random.Random(4)
    good = [_prose(rng, 120) for _ in range(60)]
    bad = ["# $ % & * | " * rng.randint(3, 9) + "12 7 " * 9 for _ in range(60)]
    rows = [(i, t, "en", "s1", "x") for i, t in enumerate(good[:50] + bad[:50])]
    rows += [(200 + i, t, "en", "s1", "x") for i in range(10) for t in (good[50 + i], bad[50 + i])]
    rows += [(None, good[0] + " more", "en", "s1", "x"), (None, bad[0] + " # $ #", "en", "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string")
    spark.createDataFrame([(i, int(i < 50), 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    item = _prose(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = corpus_pipeline.accept_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted((r for r in rows if "#" not in r[1]), key=repr)

    leaking = [(7, f"{good[1]} {item}", "en", "s1", "x"), (None, f"{item} {good[2]}", "en", "s1", "x")]
    clean = [(7, good[3], "en", "s1", "x"), (7, good[3], "en", "s1", "x"), (None, good[4], "en", "s1", "x"), (8, None, None, None, None)]
    left = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(leaking + clean, docs.schema), str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(clean, key=repr)
    one = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(clean, docs.schema), str(tmp_path))
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(clean[1:], key=repr)


def test_leak_stage_learns_from_every_document(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    item = _prose(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Made-up documents, the last of which holds the benchmark item.
    rows = [(i, _prose(rng, 30), "en", "s1") for i in range(2300)] + [(2300, f"{_prose(rng, 30)} {item}", "en", "s1")]
    fitted, fit = [], latent_leaks.latent_space

    def watched(texts, idf):
        fitted.append(texts.count())
        return fit(texts, idf)

    monkeypatch.setattr(latent_leaks, "latent_space", watched)
    left = corpus_pipeline.drop_benchmark_leaks(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), str(tmp_path))
    assert {r.doc_id for r in left.collect()} == set(range(2300))
    assert fitted == [len(rows) + 1]
