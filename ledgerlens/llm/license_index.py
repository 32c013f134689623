"""Finds license statements by an index of the words that tell most about them.

Every license notice has a key phrase that must be there. The index holds, for
each phrase, its two words with the highest inverse document frequency and
where in the phrase they stand. A document looks up the index words it holds;
places where both fit the same beginning are candidates, and a candidate
counts if the whole phrase stands there. How much of the full notice surrounds
the phrase gives its score.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits, small letters and everything beyond ASCII make up words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Notice(NamedTuple):
    """A license statement in lower-case words; ``phrase`` is the part of ``text`` that must be there."""

    label: str
    phrase: str
    text: str


# Opening statements of common licenses.
NOTICES = (
    Notice("mit", "under the mit license", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
           "files the software to deal in the software without restriction"),
    Notice("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Notice("gpl-3", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    Notice("gpl-2", "gnu general public license version 2", "this work is licensed under the gnu general public license version 2"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    Notice("mpl-2", "mozilla public license v 2 0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("isc", "permission to use copy modify and or distribute this software",
           "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    Notice("cc0", "cc0 1 0 universal", "released under cc0 1 0 universal"),
    Notice("unlicense", "free and unencumbered software released into the public domain",
           "this is free and unencumbered software released into the public domain"),
)


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL)  # lower() would change other letters too
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def telling_words(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, list[str]]:
    """The two words of each phrase that the fewest documents hold, ties in alphabetical order."""
    vocabulary = sorted({word for notice in notices for word in notice.phrase.split()})
    held = docs.select(F.explode(F.array_intersect(_words(F.col("text")), F.lit(vocabulary))).alias("word"))
    frequency = dict(map(tuple, held.groupBy("word").count().collect()))  # at most one row per word of the phrases
    return {n.phrase: sorted(set(n.phrase.split()), key=lambda w: (frequency.get(w, 0), w))[:2] for n in notices}


def _beginnings(phrase: list[str], telling: list[str], places: dict[str, Column]) -> Column:
    """Where a phrase would have to begin for its telling words to stand in their places."""
    def before(word: str, own: int) -> Column:
        return F.transform(places[word], lambda at: at - own)

    found = None
    for word in telling:
        # A word that the phrase holds twice may stand at either place.
        begins = F.flatten(F.array(*(before(word, own) for own, w in enumerate(phrase) if w == word)))
        found = begins if found is None else F.array_intersect(found, begins)
    return F.array_distinct(F.filter(found, lambda at: at >= 0))


def _findings(notice: Notice, telling: list[str], words: Column, places: dict[str, Column]) -> Column:
    phrase, text = notice.phrase.split(), notice.text.split()
    before = next(i for i in range(len(text)) if text[i:i + len(phrase)] == phrase)
    verified = F.filter(_beginnings(phrase, telling, places), lambda at: F.slice(words, at + 1, len(phrase)) == F.lit(phrase))

    def share(at: Column) -> Column:
        return sum((F.coalesce(F.get(words, at + (i - before)) == word, F.lit(False)).cast("int") for i, word in enumerate(text)), F.lit(0)) / len(text)

    return F.transform(verified, lambda at: F.struct(
        F.lit(notice.label).alias("label"), F.lit(notice.phrase).alias("phrase"), at.cast("long").alias("start"), share(at).alias("share")))


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """doc_id, n_words and ``findings`` (label, phrase, start in words, share of the notice) of every document.

    Null and empty texts have no words and no findings, repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    telling = telling_words(docs, notices)
    index = sorted({word for pair in telling.values() for word in pair})
    words, held = F.col("words"), F.col("held")
    # One-element views keep the words and their places from being computed for every phrase.
    split = docs.select("doc_id", F.inline(F.array(F.struct(_words(F.col("text")).alias("words")))))
    known = F.when(F.arrays_overlap(words, F.lit(index)), F.array_compact(F.transform(
        words, lambda word, at: F.when(F.array_contains(F.lit(index), word), F.struct(word.alias("word"), at.alias("at"))))))
    looked_up = split.select("*", F.inline(F.array(F.struct(known.alias("held")))))

    def places_of(word: str) -> Column:
        return F.transform(F.filter(held, lambda x: x["word"] == word), lambda x: x["at"])

    places = {word: places_of(word) for word in index}
    found = F.concat(*(_findings(notice, telling[notice.phrase], words, places) for notice in notices))
    nothing = F.array().cast("array<struct<label:string,phrase:string,start:bigint,share:double>>")
    return looked_up.select("doc_id", F.size(words).cast("long").alias("n_words"), F.coalesce(F.when(held.isNotNull(), found), nothing).alias("findings"))
