"""Mixing documents to target domain weights by soft membership.

A classifier trained on a labelled table gives every document a probability
for each domain. Documents then get nonnegative rates, as close to 1 as
possible, under which the expected tokens of each domain match the targets.

The rates are fitted by projected gradient steps: each step is one aggregate
over all documents, and only one number per domain reaches the driver. Since
every step moves a document along its domain probabilities, its rate follows
from the sum of the steps, and no rate has to be stored between them.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import unused_name
from quarry.session import job_folder
from quarry.sources.tables import read_table

DOMAINS = ("plain", "toxic", "junk")
#: Shares of the mixture's tokens.
TARGETS = {"plain": 0.97, "toxic": 0.01, "junk": 0.02}
TERM_BUCKETS = 1 << 13


def _term_vectors(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Add unit-length hashed counts of words and marks."""
    terms, counts = unused_name(docs, f"{out}_terms"), unused_name(docs, f"{out}_counts")
    lowered = F.lower(F.coalesce(F.col(text), F.lit("")))
    split = docs.withColumn(terms, F.split(lowered, r"\s+|(?<=\S)(?=[^\p{L}\s])"))
    counted = HashingTF(inputCol=terms, outputCol=counts, numFeatures=TERM_BUCKETS).transform(split)
    return Normalizer(inputCol=counts, outputCol=out).transform(counted).drop(terms, counts)


def label_domains(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """One domain number per labelled document: toxic first, then junk (bad quality), else plain."""
    domain = F.when(F.max("toxic") == 1, 1).when(F.min("quality") == 0, 2).otherwise(0)
    return labels.filter(F.col(key).isNotNull()).groupBy(key).agg(domain.alias("domain"))


def fit_domains(
    docs: DataFrame, domains: DataFrame, key: str = "doc_id", text: str = "text", max_labelled: int = 20_000
) -> LogisticRegressionModel | None:
    """Classifier of domains from at most ``max_labelled`` labelled documents, chosen by a hash of the key.

    Without a labelled document there is no classifier.
    """
    chosen = domains.orderBy(F.xxhash64(key), key).limit(max_labelled).select(F.col(key).alias("key"), "domain")
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    path = f"{job_folder(docs.sparkSession, 'mixing')}/labelled"
    _term_vectors(labelled, "text", "features").select("domain", "features").write.parquet(path)
    labelled = docs.sparkSession.read.parquet(path)
    if labelled.isEmpty():
        return None
    # A weightless row for each domain, so that all get a probability.
    every = labelled.limit(1).select("features", F.explode(F.array(*map(F.lit, range(len(DOMAINS))))).alias("domain"))
    rows = labelled.withColumn("weight", F.lit(1.0)).unionByName(every.withColumn("weight", F.lit(1e-6)))
    return LogisticRegression(
        labelCol="domain", weightCol="weight", family="multinomial", regParam=1e-4, maxIter=40
    ).fit(rows)


def domain_chances(docs: DataFrame, model: LogisticRegressionModel | None, text: str, out: str) -> DataFrame:
    """Add an array with the probability of each domain; without a classifier every document is plain."""
    if model is None:
        return docs.withColumn(out, F.array(F.lit(1.0), *[F.lit(0.0)] * (len(DOMAINS) - 1)))
    vector, chance = unused_name(docs, f"{out}_vector"), unused_name(docs, f"{out}_probability")
    classifier = model.copy()
    classifier.setFeaturesCol(vector).setProbabilityCol(chance).setRawPredictionCol("").setPredictionCol("")
    scored = classifier.transform(_term_vectors(docs, text, vector))
    return scored.withColumn(out, vector_to_array(chance)).drop(vector, chance)


def document_rate(chances: str, moved: np.ndarray) -> Column:
    """Rate of a document after steps that add up to ``moved``, never below 0."""
    shift = sum((F.get(F.col(f"`{chances}`"), F.lit(at)) * float(step) for at, step in enumerate(moved)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1.0 - shift)


def fit_rates(
    docs: DataFrame, tokens: str, chances: str, targets: Mapping[str, float] = TARGETS, tolerance: float = 1e-4, max_steps: int = 50
) -> np.ndarray:
    """Sum of the steps after which expected domain shares match the targets, or come closest to them.

    The total stays that of all documents. A step is the residual of the least
    squares problem scaled by its curvature among documents with a positive rate.
    """
    wanted = np.array([targets[domain] for domain in DOMAINS], float)
    wanted /= wanted.sum()
    size = len(DOMAINS)
    chance = lambda at: F.get(F.col(chances), F.lit(at))
    moved, best, least = np.zeros(size), np.zeros(size), np.inf
    for _ in range(max_steps):
        rate = document_rate(chances, moved)
        active = F.when(rate > 0, F.col(tokens)).otherwise(0.0)
        found = docs.agg(
            F.sum(tokens),
            *(F.sum(F.col(tokens) * rate * chance(at)) for at in range(size)),
            *(F.sum(active * chance(row) * chance(at)) for row in range(size) for at in range(size)),
        ).first()
        if not found[0]:
            return moved
        residual = np.array(found[1 : size + 1], float) / found[0] - wanted
        if (error := float(np.abs(residual).max())) < least:
            best, least = moved.copy(), error
        if error < tolerance:
            break
        curvature = np.array(found[size + 1 :], float).reshape(size, size) / found[0]
        moved = moved + np.linalg.solve(curvature + 1e-6 * np.eye(size), residual)
    return best


def mix_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", targets: Mapping[str, float] = TARGETS,
    seed: str = "mixture",
) -> DataFrame:
    """Add ``n_tokens``, ``chances`` (per domain), ``rate`` and ``copies`` to every row.

    ``copies`` is the rate rounded up or down by a hash of seed and key, so it
    is the same on every run and right on average. Null and empty texts have
    no tokens and do not count towards the targets. Existing columns of these
    names are replaced.
    """
    docs = docs.drop("n_tokens", "chances", "rate", "copies")
    model = fit_domains(docs, label_domains(labels, key), key, text)
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+")).cast("bigint")
    scored = domain_chances(docs, model, text, "chances").withColumn("n_tokens", words)
    path = f"{job_folder(docs.sparkSession, 'mixing')}/scored"
    scored.write.option("compression", "zstd").parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    rate = document_rate("chances", fit_rates(scored, "n_tokens", "chances", targets))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return scored.withColumn("rate", rate).withColumn("copies", (F.floor("rate") + (chance < F.col("rate") % 1).cast("int")).cast("bigint"))


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """The mixture itself: every row as often as its ``copies`` says, and none with 0 copies."""
    name = unused_name(mixed, "copy")
    return mixed.withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop(name)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that the training mix has the wanted share of each domain."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    mixed = mix_documents(docs, read_table(spark, root, "labels"))
    return mixed.select(
        "doc_id", "source", "n_tokens", *(F.get("chances", F.lit(at)).alias(f"{domain}_chance") for at, domain in enumerate(DOMAINS)),
        "rate", "copies",
    )
