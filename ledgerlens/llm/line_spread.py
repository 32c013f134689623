"""Removal of boilerplate lines: lines that appear on many different sites.

How many sites carry a line is estimated with one HyperLogLog sketch per line
hash, merged by ordinary aggregation, so a line found in a third of all
documents costs one small sketch per task. Where the estimate lies near the
threshold, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored

MIN_SITES = 5
SKETCH_BITS = 8  # 2**8 registers: a relative error of about 6.5 %
NEAR = 0.35  # estimates within this share of the threshold are counted exactly (over five errors)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per different line of a document that holds more than white space."""
    lines = F.array_distinct(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    return (docs.select("doc_id", "source", F.explode(F.transform(lines, lambda line: F.xxhash64(F.btrim(line))))
                        .alias("line")))


def boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of lines found on at least ``min_sites`` sites, with the first document holding each.

    Rows without a source count for no site.
    """
    lines = _lines(docs)
    spread = stored(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS))).alias("sites"),
            F.count(F.lit(1)).alias("rows"), F.min("doc_id").alias("first_doc"))
        .where((F.col("rows") >= min_sites) & (F.col("sites") >= min_sites * (1 - NEAR))), "line_spread")
    sure = F.col("sites") > min_sites * (1 + NEAR)
    near = spread.where(~sure).select("line", "first_doc")
    counted = (lines.join(near, "line").select("line", "first_doc", "source").distinct()
               .groupBy("line", "first_doc").agg(F.count("source").alias("sites"))
               .where(F.col("sites") >= min_sites))
    return spread.where(sure).select("line", "first_doc").union(counted.select("line", "first_doc"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without boilerplate lines, except in the first document (smallest doc_id) holding each.

    Keeping one copy means that no line disappears from the corpus. Lines are
    compared without surrounding blanks. All columns of ``docs`` stay, with
    ``text`` changed, plus ``n_removed_lines``. Null texts stay null, rows
    without a doc_id lose every boilerplate line, repeated rows of the first
    document all keep theirs, and an empty table gives an empty result.
    """
    common = stored(boilerplate(docs, min_sites), "boilerplate")
    drop = (_lines(docs).join(common, "line")
            .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))
    text, gone = F.col("doc.text"), F.col("gone.lines")
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(gone, F.xxhash64(F.btrim(line))))
    kept = F.when(gone.isNull(), text).otherwise(F.array_join(left, "\n"))
    removed = F.when(gone.isNull() | text.isNull(), 0).otherwise(F.size(F.split(text, "\n")) - F.size(left))
    return (docs.alias("doc")
            .join(drop.alias("gone"), F.col("doc.doc_id").eqNullSafe(F.col("gone.doc_id")), "left")
            .select(*(kept.alias("text") if c == "text" else F.col(f"doc.`{c}`")
                      for c in docs.columns if c != "n_removed_lines"),
                    removed.cast("long").alias("n_removed_lines")))
