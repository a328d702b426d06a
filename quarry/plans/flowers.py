"""Flower measures: clustering on standardised measures, spectra and six classifiers."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering, features, metrics, ordering, profile, sampling
from quarry.operators import models as models_op
from quarry.sources.tables import read_table
from quarry.sources.writer import publish

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
KS = [1, 2, 3, 4, 5, 6, 7]
SWEEP_ITERATIONS = 5
FINAL_K = 3
KMEANS_SEED = 1


def flowers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flowers")


def standardised(spark: SparkSession, root: str) -> DataFrame:
    """Measures scaled by the mean and sample deviation of all rows, plus ``features``."""
    df = flowers(spark, root)
    scaled = features.apply_standardizer(df, features.fit_standardizer(df, MEASURES), MEASURES)
    return scaled.withColumn("features", features.as_vector(MEASURES))


def final_model(spark: SparkSession, root: str):
    data = standardised(spark, root)
    model = clustering.fit_kmeans(data, FINAL_K, SWEEP_ITERATIONS, KMEANS_SEED)
    return data, model


def cluster_selection_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Elbow sweep k = 1..7 and the final three-cluster model."""
    raw = flowers(spark, root)
    data, model = final_model(spark, root)
    costs = clustering.elbow(data, MEASURES, KS, SWEEP_ITERATIONS, KMEANS_SEED)
    sweep = spark.createDataFrame(costs, "k int, cost double")
    stats = ["column_name", "min", "max", "mean", "variance"]
    scaling = profile.numeric_profile(raw.select(*MEASURES)).select(F.lit("before").alias("stage"), *stats).unionByName(
        profile.numeric_profile(data.select(*MEASURES)).select(F.lit("after").alias("stage"), *stats)
    )
    return {
        "sweep": sweep,
        "scaling": scaling,
        "centres": clustering.centres_table(spark, model, MEASURES),
        "assignments": clustering.assign(data, model).select("flower_id", "cluster"),
    }


def flower_cluster_selection(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "flower_cluster_selection", cluster_selection_report(spark, root), "sweep")


def kmeans_cost_centers(spark: SparkSession, root: str) -> DataFrame:
    """Centres of the final model with rows and cost per cluster."""
    data, model = final_model(spark, root)
    centres = clustering.centres_table(spark, model, [f"c_{m}" for m in MEASURES])
    costs = clustering.cluster_costs(clustering.assign(data, model))
    return centres.join(costs, "cluster", "left").select(
        "cluster", *[f"c_{m}" for m in MEASURES],
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )


def cluster_examples(spark: SparkSession, root: str) -> DataFrame:
    """Up to four flowers per cluster, smallest ids first, with raw measures."""
    data, model = final_model(spark, root)
    assigned = clustering.assign(data, model).select("flower_id", "cluster")
    raw = flowers(spark, root).select("flower_id", *MEASURES)
    examples = ordering.first_rows_per_group(assigned, "cluster", [F.col("flower_id")], 4)
    return examples.join(raw, "flower_id").select("cluster", "example", "flower_id", *MEASURES)


def pca_clustering_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Leading singular values of the centred measures, projections and an elbow sweep."""
    df = flowers(spark, root)
    centred = features.apply_standardizer(df, features.fit_standardizer(df, MEASURES, with_std=False), MEASURES, with_std=False)
    vec = centred.withColumn("features", features.as_vector(MEASURES)).cache()
    stats = vec.select(Summarizer.metrics("variance", "count").summary(F.col("features")).alias("s")).first()["s"]
    n = int(stats["count"])
    total = float(stats["variance"].toArray().sum())
    pca = PCA(k=3, inputCol="features", outputCol="pcs").fit(vec)
    shares = list(pca.explainedVariance)
    singular = [math.sqrt(max((n - 1) * s * total, 0.0)) for s in shares]
    sum_sq = (n - 1) * total
    rows, run_s, run_sq = [], 0.0, 0.0
    for i, s in enumerate(singular, start=1):
        run_s += s
        run_sq += s * s
        rows.append((i, s, run_s / sum(singular) if sum(singular) else 0.0, run_sq / sum_sq if sum_sq else 0.0))
    spectrum = spark.createDataFrame(rows, "component int, singular_value double, singular_share double, variance_share double")
    projected = pca.transform(vec).select("flower_id", vector_to_array("pcs").alias("_p"))
    proj_cols = projected.select("flower_id", *[F.col("_p")[i].alias(f"pc{i + 1}") for i in range(3)])
    sweep = clustering.elbow(proj_cols, ["pc1", "pc2", "pc3"], KS, SWEEP_ITERATIONS, KMEANS_SEED)
    vec.unpersist()
    return {
        "spectrum": spectrum,
        "projections": proj_cols,
        "sweep": spark.createDataFrame(sweep, "k int, cost double"),
    }


def flower_pca_clustering(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "flower_pca_clustering", pca_clustering_report(spark, root), "spectrum")


CLASSIFIER_SEED = "9999"


def classifier_comparison_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Six classifiers on one split; species codes fitted on train rows."""
    df = flowers(spark, root).where(F.col("species").isNotNull())
    train, test = sampling.split_parts(df, "flower_id", CLASSIFIER_SEED)
    prep = Pipeline(
        stages=[
            StringIndexer(inputCol="species", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="skip"),
            VectorAssembler(inputCols=MEASURES, outputCol="features"),
        ]
    ).fit(train)
    tr = prep.transform(train).select("flower_id", "label", "features").cache()
    te = prep.transform(test).select("flower_id", "label", "features").cache()
    species = prep.stages[0].labels
    models = {
        "logistic": LogisticRegression(),
        "naive_bayes": NaiveBayes(smoothing=1.0, modelType="multinomial"),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini"),
        "random_forest": RandomForestClassifier(numTrees=20, maxDepth=5, seed=1),
        "perceptron": MultilayerPerceptronClassifier(
            layers=[len(MEASURES), 5, 4, max(len(species), 2)], blockSize=128, seed=1234, maxIter=100
        ),
        "one_vs_rest": OneVsRest(classifier=LogisticRegression(regParam=0.01), parallelism=4),
    }
    fitted = models_op.fit_all(models, tr, threads=6)
    rows, confusions = [], []
    for name, model in fitted.items():
        scored = model.transform(te)
        q = metrics.multiclass_summary(scored)
        rows.append(q.select(F.lit(name).alias("model"), "test_rows", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1").collect()[0])
        confusions.append(metrics.confusion_counts(scored, names=species).withColumn("model", F.lit(name)))
    summary = spark.createDataFrame(
        rows, "model string, test_rows bigint, accuracy double, weighted_precision double, weighted_recall double, weighted_f1 double"
    )
    conf = confusions[0]
    for c in confusions[1:]:
        conf = conf.unionByName(c)
    return {"summary": summary, "confusion": conf, "profile": profile.numeric_profile(df.select(*MEASURES)), "cached": [tr, te]}


def flower_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "flower_classifier_comparison", classifier_comparison_report(spark, root), "summary")
