"""Secret scanning that never scans the same content twice.

Every text is addressed by its content: a blob is the SHA-256 of the text. The
ledger, a Parquet table, holds the findings of each blob under each version of
the rules. A scan reads only blobs that the ledger lacks for the current rules,
appends their findings, and joins them back to every document with that content.
Several scans may share one ledger, also at the same time.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if its ``group`` has at least ``min_chars`` characters.

    A match always holds one of ``hints`` (in lower case), if any are given;
    looking for them first is much cheaper than the pattern.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    min_chars: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ("passw", "secret", "token", "api"), 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", ("akia",)),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("credential",
         r"-----BEGIN [A-Z ]*PRIVATE KEY-----|gh[pousr]_[A-Za-z0-9]{36,}|eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}",
         ("private key", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "eyj")),
)
SPREAD = 16  # tasks over which the copies of one text are spread when findings go back to documents
FINDING = "array<struct<start:int,rule:int,end:int,kind:string>>"


def _spans(text: Column, lower: Column, number: int, rule: Rule) -> Column:
    """Spans of a rule in code points, end exclusive, from the lengths of the matches and of the text between them."""

    def placed(matches: Column) -> Column:
        def span(match: Column, i: Column, lengths: Column) -> Column:
            start = F.aggregate(F.slice(lengths, 1, i + 1), F.lit(0), lambda a, b: a + b)
            return F.struct(start.alias("start"), F.lit(number).alias("rule"),
                            (start + F.length(match)).alias("end"), F.lit(rule.kind).alias("kind"))

        # Distance from each match's start to the one before it.
        steps = F.transform(F.split(text, rule.pattern), lambda piece, i: F.length(piece) + F.when(
            i > 0, F.length(F.get(matches, i - 1))).otherwise(0))
        every = let(steps, lambda lengths: F.transform(matches, lambda m, i: F.struct(m.alias("m"), span(m, i, lengths).alias("s"))))
        long_enough = F.filter(every, lambda x: F.length(F.regexp_extract(x["m"], rule.pattern, rule.group)) >= rule.min_chars)
        return F.when(F.size(matches) == 0, F.array().cast(FINDING)).otherwise(F.transform(long_enough, lambda x: x["s"]))

    found = let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), placed)
    if not rule.hints:
        return found
    hinted = reduce(Column.__or__, (F.contains(lower, F.lit(hint)) for hint in rule.hints))
    return F.when(hinted, found).otherwise(F.array().cast(FINDING))


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans found in ``text``, by start and then in the order of the rules."""
    return let(F.lower(text), lambda lower: F.sort_array(
        F.concat(*(_spans(text, lower, n, rule) for n, rule in enumerate(rules))))).cast(FINDING)


def version_of(rules: tuple[Rule, ...]) -> str:
    """A name for the rules that changes whenever they do."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def read_ledger(spark: SparkSession, path: str, rules_version: str) -> DataFrame:
    """Findings per blob under one version of the rules; empty if nothing was scanned yet."""
    schema = f"blob binary, findings {FINDING}, rules_version string"
    try:
        ledger = spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = spark.createDataFrame([], schema)
    return ledger.where(F.col("rules_version") == rules_version).select("blob", "findings")


def scan(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger does not cover yet; return doc_id and findings for every document.

    Null texts count as empty, repeated rows share one blob and keep a row
    each, and an empty table gives an empty result. Each scan appends a folder
    of its own; one that is stopped leaves its blobs to the next.
    """
    spark, rules_version = docs.sparkSession, version_of(rules)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    # One document stands for each unseen blob; only its text is read again.
    unseen = (keyed.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
              .join(read_ledger(spark, ledger_path, rules_version), "blob", "left_anti"))
    chosen = keyed.alias("k").join(unseen.alias("u"), (F.col("k.blob") == F.col("u.blob"))
                                   & F.col("k.doc_id").eqNullSafe(F.col("u.doc_id"))).select("k.blob", "k.text")
    (chosen.select("blob", find_secrets(F.col("text"), rules).alias("findings"),
                   F.lit(rules_version).alias("rules_version"))
     .write.partitionBy("rules_version").parquet(f"{ledger_path}/scan={uuid.uuid4().hex}"))
    # Few blobs hold secrets; their findings stand in several places, so that no task gets all copies of one.
    found = (read_ledger(spark, ledger_path, rules_version).where(F.size("findings") > 0).dropDuplicates(["blob"])
             .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    place = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(SPREAD)).cast("int")
    return (keyed.select("doc_id", "blob", place.alias("place")).join(found, ["blob", "place"], "left")
            .select("doc_id", "blob", F.coalesce("findings", F.array().cast(FINDING)).alias("findings")))
