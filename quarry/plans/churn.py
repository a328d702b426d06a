"""Telecom accounts: split audit, state encoding and a churn model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import metrics, ordering, profile, sampling
from quarry.operators.survival import survival_curve
from quarry.sources.tables import read_table
from quarry.sources.writer import persist_output, publish

SEED = "99999999999999999"
PLANS = ["International_plan", "Voice_mail_plan"]


def churn_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Telecom accounts."""
    return read_table(spark, root, "churn_accounts")


def split_audit_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Per split: rows, columns, incomplete rows, churned rows and churn share."""
    df = churn_accounts(spark, root)
    split = sampling.hash_split(df, "account_id", SEED)
    audit = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(profile.row_has_missing(df)).alias("incomplete"),
        F.count_if(F.col("Churn") == "True").alias("churned"),
    ).select(
        "split", "rows", F.lit(len(df.columns)).cast("int").alias("columns"), "incomplete", "churned",
        (F.col("churned") / F.col("rows")).alias("churn_share"),
    )
    train = split.where(F.col("split") == "train").drop("split")
    return {"audit": audit, "train_profile": profile.numeric_profile(train)}


def churn_split_audit(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "churn_split_audit", split_audit_report(spark, root), "audit")


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """State code by falling account count (ties by state) and its one-hot vector, last dropped."""
    df = churn_accounts(spark, root).select("account_id", "State")
    encode = Pipeline(
        stages=[
            StringIndexer(inputCol="State", outputCol="state_index", stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCol="state_index", outputCol="_vec", dropLast=True),
        ]
    ).fit(df)
    return encode.transform(df).select("account_id", "state_index", vector_to_array("_vec").alias("state_vector"))


def _features(df: DataFrame) -> DataFrame:
    excluded = {"account_id", "State", "Churn"}
    cols = []
    for c in df.columns:
        if c in excluded:
            continue
        if c in PLANS:
            cols.append(F.when(F.col(c) == "Yes", 1.0).otherwise(0.0).alias(c))
        else:
            cols.append(F.col(c).cast("double").alias(c))
    return df.select("account_id", *cols, F.when(F.col("Churn") == "True", 1.0).otherwise(0.0).alias("label"))


def score_held_out(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accounts with the churn chance (``_score``) given by ten rounds of boosted trees."""
    data = _features(churn_accounts(spark, root))
    train, test = sampling.split_parts(data, "account_id", SEED)
    inputs = [c for c in data.columns if c not in ("account_id", "label")]
    model = Pipeline(
        stages=[VectorAssembler(inputCols=inputs, outputCol="features"), GBTClassifier(maxIter=10, seed=1)]
    ).fit(train)
    return model.transform(test).withColumn("_score", metrics.positive_score("probability"))


def churn_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Ten rounds of gradient-boosted trees; held-out confusion counts, accuracy, ROC area."""
    scored = score_held_out(spark, root)
    roc, _ = metrics.curve_areas(scored, "label", "_score")
    return metrics.binary_confusion(scored).select(
        "test_rows", "tp", "fp", "tn", "fn", "accuracy", F.lit(roc).alias("roc_auc")
    )


def churn_risk_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accounts in ten groups by falling churn risk, and the leavers in each: whom to contact first.

    The scored accounts are written with their rank and group.
    """
    scored = score_held_out(spark, root).select("account_id", "label", F.col("_score").alias("score"))
    ranked = ordering.number_rows(scored, F.desc("score"), F.asc("account_id"))
    size = ranked.agg(F.count(F.lit(1)).alias("_size"))
    group = F.ceil(F.col("position") * 10 / F.col("_size")).cast("int")
    grouped = ranked.crossJoin(F.broadcast(size)).withColumn("risk_group", group).drop("_size")
    groups = persist_output(spark, grouped, "churn_risk_deciles", "accounts").groupBy("risk_group").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("label") == 1).alias("churned")
    )
    # Windows over at most ten rows.
    everyone, so_far = Window.partitionBy(), Window.orderBy("risk_group")
    rate = F.col("churned") / F.col("accounts")
    leavers = F.sum("churned").over(everyone)
    return groups.select(
        "risk_group", "accounts", "churned", rate.alias("churn_rate"),
        F.try_divide(rate, leavers / F.sum("accounts").over(everyone)).alias("lift"),
        F.try_divide(F.sum("churned").over(so_far), leavers).alias("captured"),
    )


# Reference SQL (DuckDB dialect) over a view named ``churn_accounts``.
def churn_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of accounts that stay beyond each account length, with and without an international plan."""
    curve = survival_curve(churn_accounts(spark, root), "International_plan", "Account_length", F.col("Churn") == "True")
    return curve.withColumnRenamed("ended", "left_here")


ACCOUNT_SURVIVAL_SQL = """
WITH c AS (
  SELECT International_plan, Account_length, count(*) AS n, count(*) FILTER (WHERE Churn = 'True') AS left_here
  FROM churn_accounts GROUP BY ALL),
r AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY International_plan ORDER BY Account_length DESC) AS BIGINT) AS at_risk FROM c)
SELECT International_plan, Account_length, at_risk, left_here,
       product(1 - left_here / at_risk) OVER (PARTITION BY International_plan ORDER BY Account_length) AS survival
FROM r WHERE left_here > 0
"""


def _audit_sql() -> str:
    from quarry.functions.hashing import unit_hash_sql

    u = unit_hash_sql(SEED, "account_id")
    cols = ["account_id", "State", "Account_length", "Area_code", "International_plan", "Voice_mail_plan",
            "Number_vmail_messages", "Total_day_minutes", "Total_day_calls", "Total_day_charge",
            "Total_eve_minutes", "Total_eve_calls", "Total_eve_charge", "Total_night_minutes",
            "Total_night_calls", "Total_night_charge", "Total_intl_minutes", "Total_intl_calls",
            "Total_intl_charge", "Customer_service_calls", "Churn"]
    doubles = {"Total_day_minutes", "Total_day_charge", "Total_eve_minutes", "Total_eve_charge",
               "Total_night_minutes", "Total_night_charge", "Total_intl_minutes", "Total_intl_charge"}
    missing = " OR ".join(f"{c} IS NULL" + (f" OR isnan({c})" if c in doubles else "") for c in cols)
    return f"""
SELECT CASE WHEN {u} < 0.7 THEN 'train' ELSE 'test' END AS split, count(*) AS rows, CAST(21 AS INTEGER) AS columns,
  count(*) FILTER (WHERE {missing}) AS incomplete, count(*) FILTER (WHERE Churn = 'True') AS churned,
  count(*) FILTER (WHERE Churn = 'True') / count(*) AS churn_share
FROM churn_accounts GROUP BY 1
"""


CHURN_SPLIT_AUDIT_SQL = _audit_sql()

STATE_ONE_HOT_SQL = """
WITH c AS (SELECT State, count(*) AS n FROM churn_accounts GROUP BY State),
r AS (SELECT State, row_number() OVER (ORDER BY n DESC, State) - 1 AS idx, count(*) OVER () AS m FROM c)
SELECT a.account_id, CAST(r.idx AS DOUBLE) AS state_index,
       list_transform(range(r.m - 1), lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS state_vector
FROM churn_accounts a JOIN r USING (State)
"""
