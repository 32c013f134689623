"""Quality rules whose cutoffs follow the corpus instead of being fixed.

Fixed minimums reject texts that are too short or repeat themselves. Beyond
them, every measure gets an upper cutoff per language and source, read from
mergeable quantile sketches: one sketch per (language, source) is built where
the rows are, and merging those gives the language's and the corpus's sketch.
A group with few documents leans on the cutoff of its language, and that one
on the corpus's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let, stored, words

SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Measure -> slack: how far above the group's median a text may always lie.
MEASURES = {"symbol_share": 0.05, "dup_line_share": 0.4, "repeat_share": 0.4, "mean_word_chars": 4.0}
SPREADS = 6.0  # cutoff = median + slack + SPREADS * (upper quartile - median)
PRIOR_DOCUMENTS = 200.0  # weight of the wider group's cutoff, in documents


def _repeat_words(word_list: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        gained = F.transform(starts, lambda s, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), s - starts[k - 1])))
        return F.aggregate(gained, F.lit(0), lambda a, b: a + b)

    def starts(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["i"])))

    def total(grams: Column) -> Column:
        distinct = F.size(F.array_distinct(grams))
        return F.when(distinct == F.size(grams), 0).otherwise(let(starts(grams), covered))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, w[i + 1], w[i + 2]))

    return let(windows(word_list), total)


def measure(docs: DataFrame) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeated lines and repeated words.

    A null text counts as an empty one. Returns doc_id, lang, source and the counts.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        "doc_id", "lang", "source",
        let(words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(filled, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
    ).select("doc_id", "lang", "source", "w.n_words", "w.word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines",
             "w.n_repeat_words")


def _shares(counts: DataFrame) -> DataFrame:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return counts.withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "mean_word_chars": share("word_chars", "n_words"),
    })


def cutoffs(shares: DataFrame) -> DataFrame:
    """Upper cutoff of every measure per (lang, source), leaning on wider groups where documents are few."""
    def merged(of: DataFrame, keys: list[str]) -> DataFrame:
        return of.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))

    def cutoff(m: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.5, 0.75))
        return middle + MEASURES[m] + SPREADS * (upper - middle)

    def named(of: DataFrame, level: str, keys: list[str]) -> DataFrame:
        return of.select(*keys, F.col("n").alias(f"n_{level}"), *(cutoff(m).alias(f"{m}_{level}") for m in MEASURES))

    sites = stored(shares.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)), "quality_sketches")
    by_site = named(sites, "site", ["lang", "source"])
    by_lang = named(merged(sites, ["lang"]), "lang", ["lang"]).withColumnRenamed("lang", "_lang")
    # Without documents there is nothing to merge, and an empty sketch has no quantiles.
    overall = named(merged(sites, []).where(F.col("n") > 0), "all", [])

    def leaning(m: str) -> Column:
        def blend(own: str, n: str, wider: Column) -> Column:
            return (F.col(own) * F.col(n) + wider * PRIOR_DOCUMENTS) / (F.col(n) + PRIOR_DOCUMENTS)
        return blend(f"{m}_site", "n_site", blend(f"{m}_lang", "n_lang", F.col(f"{m}_all")))

    return (by_site.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
            .join(F.broadcast(overall), how="left")  # one row
            .select("lang", "source", *(leaning(m).alias(f"{m}_cutoff") for m in MEASURES)))


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks texts under 50 words or with over half their words
    in repeated three-word windows; ``kept`` is false for them and for texts
    beyond a cutoff of their language and source. Null languages and sources
    form groups of their own, repeated rows are judged alike, null and empty
    texts fail on length, and an empty table gives an empty result.
    """
    shares = _shares(stored(measure(docs), "quality_counts"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    limits = stored(cutoffs(shares), "quality_cutoffs").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    within = reduce(Column.__and__, (F.col(m) <= F.col(f"{m}_cutoff") for m in MEASURES))
    return (shares.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & within).alias("kept"), *MEASURES,
                    *(f"{m}_cutoff" for m in MEASURES)))
