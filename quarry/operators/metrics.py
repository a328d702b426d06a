"""Model quality reports computed from any scored table.

All figures come from aggregates over (label, prediction) counts, which is a
table of at most classes x classes rows, so the report never moves scored
rows to the driver.  Curve areas use Spark's distributed curve computation
with exact thresholds (every distinct score is one curve point).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive_score(probability: str = "probability") -> Column:
    """The positive-class entry of a probability or raw-score vector."""
    return vector_to_array(F.col(probability))[1]


def prediction_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (prediction, label)."""
    return scored.groupBy(F.col(prediction).alias("prediction"), F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("count")
    )


def binary_confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """test_rows, tp, fp, tn, fn and accuracy with 1.0 as the positive class."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if((p == 1.0) & (y == 1.0)).alias("tp"),
        F.count_if((p == 1.0) & (y != 1.0)).alias("fp"),
        F.count_if((p != 1.0) & (y != 1.0)).alias("tn"),
        F.count_if((p != 1.0) & (y == 1.0)).alias("fn"),
    ).withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("test_rows"))


def binary_confusion_sql(scored: DataFrame, view: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The confusion counts written in SQL over a temporary view of the scored rows."""
    scored.createOrReplaceTempView(view)
    return scored.sparkSession.sql(
        f"""
        SELECT count(*) AS test_rows,
               count_if({prediction} = 1.0 AND {label} = 1.0) AS tp,
               count_if({prediction} = 1.0 AND {label} <> 1.0) AS fp,
               count_if({prediction} <> 1.0 AND {label} <> 1.0) AS tn,
               count_if({prediction} <> 1.0 AND {label} = 1.0) AS fn
        FROM {view}
        """
    ).withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("test_rows"))


def curve_areas(scored: DataFrame, label: str = "label", score: str = "score") -> tuple[float, float]:
    """(ROC area, PR area) by trapezoids over exact score thresholds.

    Tied scores form one point; the precision-recall curve starts at
    (0, precision of the first point).
    """
    data = scored.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y", numBins=0)
    roc = ev.setMetricName("areaUnderROC").evaluate(data)
    pr = ev.setMetricName("areaUnderPR").evaluate(data)
    return roc, pr


def per_class_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per true class: support, precision (0 if never predicted), recall, f1,
    false_positive_rate; with overall accuracy on every row."""
    pairs = prediction_counts(scored, label, prediction)
    total = pairs.agg(
        F.sum("count").alias("_total"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("_correct"),
    )
    actual = pairs.groupBy("label").agg(F.sum("count").alias("support"))
    predicted = pairs.groupBy(F.col("prediction").alias("label")).agg(F.sum("count").alias("_pred"))
    hits = pairs.where(F.col("label") == F.col("prediction")).select("label", F.col("count").alias("_tp"))
    t = (
        actual.join(predicted, "label", "left")
        .join(hits, "label", "left")
        .crossJoin(F.broadcast(total))
        .fillna(0, ["_pred", "_tp"])
    )
    precision = F.when(F.col("_pred") > 0, F.col("_tp") / F.col("_pred")).otherwise(0.0)
    recall = F.col("_tp") / F.col("support")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    negatives = F.col("_total") - F.col("support")
    fpr = F.when(negatives > 0, (F.col("_pred") - F.col("_tp")) / negatives).otherwise(0.0)
    return t.select(
        "label",
        F.col("support").cast("bigint").alias("support"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        fpr.alias("false_positive_rate"),
        (F.col("_correct") / F.col("_total")).alias("accuracy"),
    )


def multiclass_summary(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, accuracy and precision, recall, f1 and false-positive
    rate weighted by true-class share."""
    per = per_class_metrics(scored, label, prediction)
    w = F.col("support")
    return per.agg(
        F.sum("support").alias("test_rows"),
        F.first("accuracy").alias("accuracy"),
        (F.sum(w * F.col("precision")) / F.sum(w)).alias("weighted_precision"),
        (F.sum(w * F.col("recall")) / F.sum(w)).alias("weighted_recall"),
        (F.sum(w * F.col("f1")) / F.sum(w)).alias("weighted_f1"),
        (F.sum(w * F.col("false_positive_rate")) / F.sum(w)).alias("weighted_false_positive_rate"),
    ).withColumn("test_rows", F.col("test_rows").cast("bigint"))


def confusion_counts(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", names: Sequence[str] | None = None
) -> DataFrame:
    """Long-form confusion cells (actual, predicted, count) for observed pairs (lazy).

    With ``names``, class codes are replaced by the name at that position.
    """
    named = (lambda code: F.get(F.array(*map(F.lit, names)), F.col(code).cast("int"))) if names else F.col
    return prediction_counts(scored, label, prediction).select(
        named("label").alias("actual"), named("prediction").alias("predicted"), "count"
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Wide matrix: one row per actual label (ascending), one column per
    predicted label (ascending, named by the label value), zero-filled.

    The label list is collected from the (classes x classes) count table --
    model-sized -- and drives a pivot, so no grid of label pairs is joined.
    """
    pairs = prediction_counts(scored, label, prediction)
    labels = sorted(
        {r.v for r in pairs.select(F.col("label").alias("v")).union(pairs.select(F.col("prediction").alias("v"))).distinct().collect()},
        key=lambda v: (v is None, v),
    )
    wide = pairs.groupBy(F.col("label").alias("actual")).pivot("prediction", labels).agg(F.sum("count"))
    cells = [F.coalesce(F.col(f"`{c}`"), F.lit(0)).alias(c) for c in wide.columns if c != "actual"]
    return wide.select("actual", *cells).orderBy("actual")


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, mae, mse, rmse, r2 (about the scored rows' own mean)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    m = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    )
    return m.select(
        "test_rows",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
    )


def sum_of_squares(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", baseline_mean: float | None = None
) -> DataFrame:
    """One row: test_rows, sse, mse = sse/rows, sst and r2 = 1 - sse/sst.

    sst is taken about ``baseline_mean`` when given (e.g. a training mean),
    else about the scored rows' own mean.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    if baseline_mean is None:
        sst = F.var_pop(y) * F.count(F.lit(1))
    else:
        sst = F.sum((y - F.lit(float(baseline_mean))) * (y - F.lit(float(baseline_mean))))
    m = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum((y - p) * (y - p)).alias("sse"),
        sst.alias("sst"),
    )
    return m.select(
        "test_rows",
        "sse",
        (F.col("sse") / F.col("test_rows")).alias("mse"),
        "sst",
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
    )
