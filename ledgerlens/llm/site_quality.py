"""Quality classifier that weighs a document's own evidence with that of its site.

A logistic regression over measures of the text gives each document's
evidence. Documents are then pooled per host and, within a host, per path;
each level's share of good documents is drawn towards the level above it, the
more so the fewer documents it has and the less levels differ (empirical
Bayes). The document's odds are its evidence corrected by the odds of its site.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let, stored, words

TRAINING_ROWS = 20_000  # labelled documents that the classifier is fitted on, at most
HOST, PATH = "source", "lang"
THRESHOLD = 0.5
SITE_WEIGHT = 0.5  # how far a site's odds may move a document's


def features(docs: DataFrame) -> DataFrame:
    """Measures of each text between 0 and about 1, all zero for null and empty texts."""
    text = F.coalesce("text", F.lit(""))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))

    measured = let(words(text), lambda w: F.struct(
        share(F.size(F.array_distinct(w)), F.size(w)).alias("distinct_words"),
        (F.log1p(F.size(w)) / 10).alias("length"),
        (share(F.length(text), F.size(w)) / 10).alias("word_chars")))
    return docs.select(
        "doc_id", F.col(HOST).alias("host"), F.col(PATH).alias("path"), measured.alias("m"),
        share(F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]\\^~=_]")), F.length(text)).alias("symbols"),
        share(F.regexp_count(text, F.lit(r"[0-9]")), F.length(text)).alias("digits"),
        share(F.regexp_count(text, F.lit(r"[.!?]")), F.length(text)).alias("stops"),
    ).select("doc_id", "host", "path", "m.*", "symbols", "digits", "stops")


FEATURES = ["distinct_words", "length", "word_chars", "symbols", "digits", "stops"]


def _evidence(measured: DataFrame, labels: DataFrame) -> Column:
    """Log odds of good quality as an expression over the features."""
    labelled = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = (measured.join(labelled, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
              .select(*FEATURES, F.col("quality").cast("double").alias("label")))
    rows = stored(chosen, "quality_training")
    if rows.select("label").distinct().count() < 2:
        return F.lit(0.0)  # nothing to tell apart
    model = LogisticRegression(regParam=1e-3).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    return sum((F.col(f) * float(c) for f, c in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))


def site_priors(scored: DataFrame) -> DataFrame:
    """Share of good documents per host and path, each drawn towards the level above.

    ``scored`` has host, path and ``p``, the probability from the text alone.
    The weight of the upper level, in documents, is estimated from how much
    the groups of a level differ beyond chance (method of moments).
    """
    leaves = stored(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("good")), "site_counts")
    total = leaves.agg((F.sum("good") / F.sum("n")).alias("overall"))  # one row

    def shrunk(groups: DataFrame, upper: str, name: str) -> DataFrame:
        rate, middle = F.col("good") / F.col("n"), F.col(upper)
        spread = groups.agg(
            F.sum(F.col("n") * F.pow(rate - middle, 2)).alias("between"), F.sum("n").alias("all"),
            F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") * middle * (1 - middle)).alias("within"))
        within = F.col("within") / F.col("all")
        variance = F.greatest((F.col("between") - F.col("groups") * within) / F.col("all"), F.lit(1e-6))
        weight = spread.select(F.greatest(within / variance - 1, F.lit(1.0)).alias("weight"))
        return groups.join(F.broadcast(weight), how="left").withColumn(  # one row
            name, (F.col("good") + F.col("weight") * middle) / (F.col("n") + F.col("weight"))).drop("weight")

    hosts = shrunk(leaves.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
                   .join(F.broadcast(total), how="left"), "overall", "host_rate")
    above = hosts.select(F.col("host").alias("_host"), "host_rate", "overall")
    return shrunk(leaves.join(above, F.col("host").eqNullSafe(F.col("_host"))).drop("_host"), "host_rate", "site_rate")


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the text's own log odds, its site's rate, the final score and ``accepted`` per document.

    Null and empty texts are scored like any other, null hosts and paths form
    groups of their own, repeated rows count each, labels without a value are
    ignored, and an empty table gives an empty result.
    """
    measured = stored(features(docs), "quality_features")
    scored = measured.withColumn("evidence", _evidence(measured, labels))
    priors = stored(site_priors(scored.withColumn("p", F.expr("1 / (1 + exp(-evidence))"))), "site_priors")

    def odds(p: str) -> Column:
        inside = F.least(F.greatest(F.col(p), F.lit(1e-3)), F.lit(1 - 1e-3))
        return F.log(inside / (1 - inside))

    logit = F.col("evidence") + SITE_WEIGHT * (odds("site_rate") - odds("overall"))
    score = 1 / (1 + F.exp(-logit))
    return (scored.alias("d").join(priors.alias("s"), F.col("d.host").eqNullSafe(F.col("s.host"))
                                   & F.col("d.path").eqNullSafe(F.col("s.path")), "left")
            .select("doc_id", "evidence", "site_rate", score.alias("score"), (score >= THRESHOLD).alias("accepted")))
