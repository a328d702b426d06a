"""Pen-digit strokes: typing text coordinates, vector statistics, PCA and a digit model."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_decimal
from quarry.operators import features, metrics, profile, sampling
from quarry.sources.tables import read_table
from quarry.sources.writer import persist_outputs, publish

COORDS = [f"pixc{i}" for i in range(16)]


def pen_digits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pen_digits")


def typed(raw: DataFrame) -> DataFrame:
    """Coordinates and label parsed from text; unparsable values become null."""
    return raw.select("digit_id", *[parse_decimal(c).alias(c) for c in COORDS], parse_decimal("label").alias("label"))


def pen_digit_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed table and a report of nulls per column after parsing."""
    t = typed(pen_digits(spark, root))
    out = persist_outputs(spark, "pen_digit_ingest", {"digits": t, "null_counts": profile.null_counts(t)})
    return out["digits"]


def complete_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return typed(pen_digits(spark, root)).na.drop("any", subset=COORDS)


def vector_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension over complete rows: rows, min, max, mean, sample variance."""
    df = complete_coordinates(spark, root)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in COORDS:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), F.avg(c).alias(f"{c}_mean"), F.var_samp(c).alias(f"{c}_var")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("dimension"),
            F.col("rows"),
            F.col(f"{c}_min").alias("min"),
            F.col(f"{c}_max").alias("max"),
            F.col(f"{c}_mean").alias("mean"),
            F.col(f"{c}_var").alias("variance"),
        )
        for i, c in enumerate(COORDS)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def pca_report(spark: SparkSession, root: str, k: int = 3) -> dict[str, DataFrame]:
    """Projections of complete rows onto the top-k components (largest loading positive)."""
    df = complete_coordinates(spark, root)
    stats = features.fit_standardizer(df, COORDS, with_std=False)
    centred = features.apply_standardizer(df, stats, COORDS, with_std=False)
    vec = centred.select(features.as_vector(COORDS).alias("features")).cache()
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(vec)
    vec.unpersist()
    loadings = np.array(model.pc.toArray(), copy=True)
    for i in range(k):
        j = int(np.argmax(np.abs(loadings[:, i])))
        if loadings[j, i] < 0:
            loadings[:, i] = -loadings[:, i]
    pcs = []
    for i in range(k):
        expr = None
        for j, c in enumerate(COORDS):
            term = F.col(c) * F.lit(float(loadings[j, i]))
            expr = term if expr is None else expr + term
        pcs.append(expr.alias(f"pc{i + 1}"))
    projected = centred.select("digit_id", *pcs)
    table = spark.createDataFrame(
        [(i + 1, COORDS[j], float(loadings[j, i])) for i in range(k) for j in range(len(COORDS))],
        "component int, coordinate string, loading double",
    )
    explained = spark.createDataFrame(
        [(i + 1, float(v)) for i, v in enumerate(model.explainedVariance)], "component int, explained_share double"
    )
    return {"projections": projected, "loadings": table, "explained": explained}


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "pca_project", pca_report(spark, root), "projections")


CLASSIFIER_SEED = "9999"


def digit_classifier_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """One logistic model per digit (penalty 0.01); per-digit held-out quality."""
    df = typed(pen_digits(spark, root)).na.drop("any")
    train, test = sampling.split_parts(df, "digit_id", CLASSIFIER_SEED)

    def prep(d: DataFrame) -> DataFrame:
        return d.select("digit_id", "label", features.as_vector(COORDS).alias("features"))

    tr = prep(train).cache()
    model = OneVsRest(classifier=LogisticRegression(regParam=0.01), parallelism=10).fit(tr)
    scored = model.transform(prep(test))
    per = metrics.per_class_metrics(scored).select("label", "support", "precision", "recall", "f1", "accuracy")
    shapes = profile.table_shape(train, "train").join(
        profile.completeness(train, "train").drop("rows"), "table_name"
    ).unionByName(profile.table_shape(test, "test").join(profile.completeness(test, "test").drop("rows"), "table_name"))
    return {
        "summary": per,
        "splits": shapes,
        "label_counts": profile.value_counts(df, ["label"]),
        "confusion": metrics.confusion_counts(scored),
        "cached": [tr],
    }


def pen_digit_classifier(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "pen_digit_classifier", digit_classifier_report(spark, root), "summary")


# Reference SQL (DuckDB dialect) over a view named ``pen_digits``.
def _num(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({t} AS DOUBLE) END"


TYPED_DIGITS_SQL = "SELECT digit_id, " + ", ".join(f"{_num(c)} AS {c}" for c in COORDS) + f", {_num('label')} AS label FROM pen_digits"

COORDINATE_STATISTICS_SQL = f"""
WITH t AS ({TYPED_DIGITS_SQL}), c AS (SELECT * FROM t WHERE {' AND '.join(f'{c} IS NOT NULL' for c in COORDS)})
""" + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS dimension, count(*) AS rows, min({c}) AS min, max({c}) AS max, avg({c}) AS mean, var_samp({c}) AS variance FROM c"
    for i, c in enumerate(COORDS)
)
