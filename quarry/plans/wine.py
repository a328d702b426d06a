"""Wine lab samples: splits, scaling, correlations and quality regressions.

The eleven lab measures predict the quality grade.  Splits hash the sample
id, so they are reproducible on any cluster layout; scalers are fitted on
train rows only and applied to every split.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import normal_hash, unit_hash
from quarry.operators import features, metrics, profile, sampling
from quarry.operators import models as models_op
from quarry.operators.joins import label_presence
from quarry.sources.tables import read_table
from quarry.sources.writer import publish

# The eleven lab measures, in table order.
MEASURES = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
]
TARGET = "quality"


def wine(spark: SparkSession, root: str) -> DataFrame:
    """Wine samples."""
    return read_table(spark, root, "wine_samples")


def red_wine(spark: SparkSession, root: str) -> DataFrame:
    return wine(spark, root).where(F.col("color") == "red")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """70/30 split by u('42', sample_id)."""
    split = sampling.hash_split(wine(spark, root).select("sample_id"), "sample_id", "42", u_col="u")
    return split.select("sample_id", "u", "split")


AUDIT_SEED = "9999"


def split_audit_report(df: DataFrame) -> dict[str, DataFrame]:
    """Audit of the 70/30 split: per split and quality, plus a whole-table profile."""
    split = sampling.hash_split(df, "sample_id", AUDIT_SEED)
    per_split = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(profile.row_has_missing(df)).alias("incomplete")
    )
    per_quality = split.groupBy("split", "quality").agg(F.count(F.lit(1)).alias("count"))
    audit = per_quality.join(per_split, "split").select(
        "split", "rows", F.lit(len(df.columns)).cast("int").alias("columns"), "incomplete", "quality", "count"
    )
    return {"audit": audit, "profile": profile.numeric_profile(df, MEASURES + [TARGET])}


def wine_split_audit(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "wine_split_audit", split_audit_report(wine(spark, root)), "audit")


def label_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Quality labels on both sides of the audit split, or on one only."""
    split = sampling.hash_split(wine(spark, root).select("sample_id", TARGET), "sample_id", AUDIT_SEED)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    return label_presence(train, test, TARGET, "train", "test")


def seeded_random_columns(spark: SparkSession, root: str) -> DataFrame:
    """Uniform u('10', id) and Box-Muller normal from u('27', id), u('30', id)."""
    return wine(spark, root).select(
        "sample_id",
        unit_hash("10", "sample_id").alias("uniform"),
        normal_hash("27", "30", "sample_id").alias("normal"),
    )


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Each measure as (x - mean) / sample stddev over all samples."""
    df = wine(spark, root).select("sample_id", *MEASURES)
    return features.apply_standardizer(df, features.fit_standardizer(df, MEASURES), MEASURES)


def normalize_rows(spark: SparkSession, root: str) -> DataFrame:
    """Red-wine measure vectors scaled to unit Euclidean length."""
    df = red_wine(spark, root)
    return df.select("sample_id", features.unit_length([F.col(c) for c in MEASURES]).alias("features"))


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary least squares of quality on the eleven measures, with intercept.

    The normal-equation solver aggregates the (features x features) Gram
    matrix across the cluster and solves it once, so the fit is exact.
    """
    df = red_wine(spark, root).select(features.as_vector(MEASURES).alias("features"), F.col(TARGET).alias("label"))
    model = LinearRegression(regParam=0.0, solver="normal", fitIntercept=True, standardization=False).fit(df)
    terms = ["intercept", *MEASURES]
    values = [float(model.intercept), *[float(x) for x in model.coefficients]]
    return spark.createDataFrame(list(zip(terms, values)), "term string, coefficient double")


def correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Covariance and correlation of every pair of the measures and quality."""
    return profile.pair_statistics(wine(spark, root), MEASURES + [TARGET])


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and approximate quartiles of every column."""
    return profile.summary_table(wine(spark, root))


def wine_statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """Alcohol totals and extremes, its covariance and correlation with quality,
    and colour-by-quality counts, as (statistic, value) rows."""
    df = wine(spark, root)
    a, q = F.col("alcohol"), F.col(TARGET)
    scalars = df.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.avg(a).alias("alcohol_mean"),
        F.min(a).alias("alcohol_min"),
        F.max(a).alias("alcohol_max"),
        F.sum(a).alias("alcohol_sum"),
        F.covar_samp(a, q).alias("alcohol_quality_cov"),
        F.corr(a, q).alias("alcohol_quality_corr"),
    )
    names = scalars.columns
    stacked = scalars.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("statistic"), F.col(n).alias("value")) for n in names])).alias("_r")
    ).select("_r.*")
    cells = df.groupBy("color", TARGET).agg(F.count(F.lit(1)).alias("_n")).select(
        F.concat(F.lit("color="), F.col("color"), F.lit("|quality="), F.format_string("%.1f", q)).alias("statistic"),
        F.col("_n").cast("double").alias("value"),
    )
    return stacked.unionByName(cells)


# Quality regressions -------------------------------------------------------------

COMPARISON_SEED = "12345"
#: Weight of the penalty beside the mean squared error.
PENALTY = 0.001


def regression_comparison_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Plain, lasso and ridge fits on train-standardised measures; held-out errors."""
    df = red_wine(spark, root).select("sample_id", *MEASURES, TARGET)
    train, test = sampling.split_parts(df, "sample_id", COMPARISON_SEED, 0.8)
    stats = features.fit_standardizer(train, MEASURES)
    s_train = features.apply_standardizer(train, stats, MEASURES)
    s_test = features.apply_standardizer(test, stats, MEASURES)

    def prep(d: DataFrame) -> DataFrame:
        return d.select(features.as_vector(MEASURES).alias("features"), F.col(TARGET).cast("double").alias("label"))

    fit_rows = prep(s_train).cache()
    score_rows = prep(s_test)
    # The solver halves the mean squared error, and divides the squared penalty by twice the label's deviation.
    deviation = fit_rows.agg(F.stddev_pop("label")).first()[0] or 1.0
    models = {
        "linear": LinearRegression(regParam=0.0, standardization=False),
        "lasso": LinearRegression(regParam=PENALTY / 2, elasticNetParam=1.0, standardization=False),
        "ridge": LinearRegression(regParam=PENALTY * deviation, elasticNetParam=0.0, standardization=False),
    }
    fitted = models_op.fit_all(models, fit_rows, threads=3)
    parts = []
    for name, model in fitted.items():
        scored = model.transform(score_rows)
        parts.append(metrics.sum_of_squares(scored).select(F.lit(name).alias("model"), "*"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    scaling = profile.numeric_profile(train.select(*MEASURES)).select(
        F.lit("before").alias("stage"), "column_name", "min", "max", "mean", "variance"
    ).unionByName(
        profile.numeric_profile(s_train.select(*MEASURES)).select(
            F.lit("after").alias("stage"), "column_name", "min", "max", "mean", "variance"
        )
    )
    return {"summary": result, "scaling": scaling, "cached": [fit_rows]}


def wine_regression_comparison(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "wine_regression_comparison", regression_comparison_report(spark, root), "summary")


ELASTIC_SEED = "99999999"


def elastic_net_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Elastic net on raw and on unit-length measure vectors; train and test errors."""
    df = red_wine(spark, root)
    train, test = sampling.split_parts(df, "sample_id", ELASTIC_SEED)
    variants = {
        "raw": features.as_vector(MEASURES),
        "normalized": features.as_vector(features.unit_length([F.col(c) for c in MEASURES])),
    }
    rows, fits, cached = [], [], []
    for name, vec in variants.items():
        tr = train.select(vec.alias("features"), F.col(TARGET).cast("double").alias("label")).cache()
        cached.append(tr)
        te = test.select(vec.alias("features"), F.col(TARGET).cast("double").alias("label"))
        model = LinearRegression(regParam=0.3, elasticNetParam=0.8, maxIter=10).fit(tr)
        on_train = metrics.regression_metrics(model.transform(tr)).select(
            F.col("rmse").alias("train_rmse"), F.col("r2").alias("train_r2")
        )
        on_test = metrics.regression_metrics(model.transform(te))
        rows.append(
            on_train.crossJoin(on_test).select(
                F.lit(name).alias("variant"), "train_rmse", "train_r2", "test_rows", "mae", "mse", "rmse", "r2"
            )
        )
        fits.append(
            spark.createDataFrame(
                [(name, "intercept", 0, float(model.intercept))]
                + [(name, "coefficient", i, float(c)) for i, c in enumerate(model.coefficients)]
                + [(name, "objective", i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)],
                "variant string, kind string, position int, value double",
            )
        )
    summary = rows[0].unionByName(rows[1])
    return {
        "summary": summary,
        "fits": fits[0].unionByName(fits[1]),
        "profile": profile.numeric_profile(df.select(*MEASURES, TARGET)),
        "cached": cached,
    }


def wine_elastic_net_normalized(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "wine_elastic_net_normalized", elastic_net_report(spark, root), "summary")


def measure_selection(df: DataFrame, measures: list[str], target: str) -> DataFrame:
    """Measures in the order in which each lowers the squared error of a least-squares fit the most.

    One pass gathers the covariances; all fits follow from that small matrix.
    Choosing a measure takes its share out of what is left of all others.
    """
    columns = [*measures, target]
    pairs = [(a, b) for a in range(len(columns)) for b in range(a + 1)]
    found = df.agg(F.count(F.lit(1)), *(F.covar_pop(columns[a], columns[b]) for a, b in pairs)).first()
    left = np.zeros((len(columns), len(columns)))
    for (a, b), value in zip(pairs, found[1:], strict=True):
        left[a, b] = left[b, a] = value or 0.0
    total = found[0] * left[-1, -1]
    scale = np.sqrt(np.where(np.diag(left) > 0, np.diag(left), 1.0))
    left /= np.outer(scale, scale)
    open_, rows, before = list(range(len(measures))), [], 0.0
    for step in range(1, len(measures) + 1):
        gains = [left[at, -1] ** 2 / left[at, at] if left[at, at] > 1e-10 else 0.0 for at in open_]
        best = open_.pop(int(np.argmax(gains)))
        if left[best, best] > 1e-10:
            left = left - np.outer(left[best], left[best]) / left[best, best]
        share = max(0.0, float(left[-1, -1]))
        r2 = 1 - share if total else None
        rows.append((step, measures[best], float(total * share), r2, None if r2 is None else r2 - before))
        before = r2 or 0.0
    return df.sparkSession.createDataFrame(rows, "step int, measure string, sse double, r2 double, gain double")


def wine_measure_selection(spark: SparkSession, root: str) -> DataFrame:
    """Which lab measures matter most for the quality of red wines."""
    return measure_selection(red_wine(spark, root), MEASURES, TARGET)


BANDS = ("low", "medium", "high")


def quality_bands_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Random forest for the quality band of red wines: up to 5 is low, from 7 is high.

    Missing measures are filled with train means.  The summary is built from
    the nine cells of the confusion matrix.
    """
    df = red_wine(spark, root).where(F.col(TARGET).isNotNull())
    band = F.when(F.col(TARGET) <= 5, 0.0).when(F.col(TARGET) >= 7, 2.0).otherwise(1.0)
    train, test = sampling.split_parts(df.withColumn("label", band), "sample_id", AUDIT_SEED)
    filled = [f"{measure}_filled" for measure in MEASURES]
    model = Pipeline(stages=[
        Imputer(inputCols=MEASURES, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="features"),
        RandomForestClassifier(numTrees=50, maxDepth=8, seed=1),
    ]).fit(train)
    found = metrics.confusion_counts(model.transform(test), names=BANDS).collect()
    cells = {(r.actual, r.predicted): r["count"] for r in found}
    share = lambda part, whole: part / whole if whole else 0.0
    accuracy = share(sum(cells.get((b, b), 0) for b in BANDS), sum(cells.values()))
    rows = []
    for name in BANDS:
        predicted = [cells.get((name, other), 0) for other in BANDS]
        hits = cells.get((name, name), 0)
        precision, recall = share(hits, sum(cells.get((other, name), 0) for other in BANDS)), share(hits, sum(predicted))
        f1 = share(2 * precision * recall, precision + recall)
        rows.append((name, sum(predicted), *predicted, precision, recall, f1, accuracy))
    summary = spark.createDataFrame(
        rows,
        "band string, support bigint, predicted_low bigint, predicted_medium bigint, predicted_high bigint, "
        "precision double, recall double, f1 double, accuracy double",
    )
    return {"summary": summary} | split_audit_report(df)


def wine_quality_bands(spark: SparkSession, root: str) -> DataFrame:
    """How well lab measures tell low, medium and high quality red wines apart."""
    return publish(spark, "wine_quality_bands", quality_bands_report(spark, root), "summary")


# Reference SQL (DuckDB dialect) over a view named ``wine_samples``.
def _u(seed: str) -> str:
    from quarry.functions.hashing import unit_hash_sql

    return unit_hash_sql(seed, "sample_id")


WINE_SPLIT_SQL = f"""
SELECT sample_id, {_u('42')} AS u, CASE WHEN {_u('42')} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM wine_samples
"""

WINE_SPLIT_AUDIT_SQL = f"""
WITH s AS (SELECT *, CASE WHEN {_u('9999')} < 0.7 THEN 'train' ELSE 'test' END AS split FROM wine_samples),
t AS (SELECT split, count(*) AS rows, count(*) FILTER (WHERE {' OR '.join(
    f'{c} IS NULL OR isnan({c})' for c in MEASURES + [TARGET]) + ' OR sample_id IS NULL OR color IS NULL'}) AS incomplete
      FROM s GROUP BY split)
SELECT s.split, t.rows, CAST(14 AS INTEGER) AS columns, t.incomplete, s.quality, count(*) AS count
FROM s JOIN t USING (split) GROUP BY s.split, t.rows, t.incomplete, s.quality
"""

QUALITY_LABEL_PRESENCE_SQL = f"""
WITH s AS (SELECT quality, {_u('9999')} < 0.7 AS is_train FROM wine_samples),
q AS (SELECT quality, bool_or(is_train) AS in_train, bool_or(NOT is_train) AS in_test FROM s GROUP BY quality)
SELECT quality, in_train, in_test,
       CASE WHEN in_train AND in_test THEN 'both' WHEN in_train THEN 'train_only' ELSE 'test_only' END AS side
FROM q
"""

SEEDED_RANDOM_SQL = f"""
SELECT sample_id, {_u('10')} AS uniform,
  sqrt(-2 * ln(({_u('27')} * 4294967296.0 + 0.5) / 4294967296.0)) * cos(2 * pi() * {_u('30')}) AS normal
FROM wine_samples
"""

STANDARDIZED_MEASURES_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in MEASURES
) + " FROM wine_samples) SELECT sample_id, " + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in MEASURES
) + " FROM wine_samples, s"

UNIT_LENGTH_MEASURES_SQL = "WITH v AS (SELECT sample_id, [" + ", ".join(MEASURES) + """]::DOUBLE[] AS x
  FROM wine_samples WHERE color = 'red'),
n AS (SELECT sample_id, x, sqrt(list_sum(list_transform(x, lambda e: e * e))) AS len FROM v)
SELECT sample_id, CASE WHEN len > 0 THEN list_transform(x, lambda e: e / len) ELSE x END AS features FROM n
"""

MEASURE_PAIR_STATISTICS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS pairs, covar_samp({a}, {b}) AS covariance,
       CASE WHEN count(*) >= 2 AND stddev_samp({a}) * stddev_samp({b}) > 0
            THEN greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})))) END AS correlation
FROM wine_samples WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}) AND NOT isnan({b})"""
    for i, a in enumerate(MEASURES + [TARGET])
    for b in (MEASURES + [TARGET])[i + 1 :]
)

WINE_STATISTICS_SQL = """
SELECT 'rows' AS statistic, CAST(count(*) AS DOUBLE) AS value FROM wine_samples
UNION ALL SELECT 'alcohol_mean', avg(alcohol) FROM wine_samples
UNION ALL SELECT 'alcohol_min', min(alcohol) FROM wine_samples
UNION ALL SELECT 'alcohol_max', max(alcohol) FROM wine_samples
UNION ALL SELECT 'alcohol_sum', sum(alcohol) FROM wine_samples
UNION ALL SELECT 'alcohol_quality_cov', covar_samp(alcohol, quality) FROM wine_samples
UNION ALL SELECT 'alcohol_quality_corr', corr(alcohol, quality) FROM wine_samples
UNION ALL SELECT 'color=' || color || '|quality=' || printf('%.1f', quality), CAST(count(*) AS DOUBLE)
FROM wine_samples GROUP BY color, quality
"""
