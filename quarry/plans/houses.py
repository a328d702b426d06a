"""House sales: schema checks, imputation, profiles, ordering and a price model."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import features, metrics, ordering, profile, quantiles, sampling
from quarry.sources.tables import read_table
from quarry.sources.writer import persist_outputs, publish

# Declared schema of a house-sale row: id, sale date text, then measures.
DOUBLE_FIELDS = [
    "price",
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_lot",
    "floors",
    "waterfront",
    "view",
    "condition",
    "grade",
    "sqft_above",
    "sqft_basement",
    "yr_built",
    "yr_renovated",
    "zipcode",
    "lat",
    "long",
    "sqft_living15",
    "sqft_lot15",
]
SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in DOUBLE_FIELDS]
)


def house_sales(spark: SparkSession, root: str) -> DataFrame:
    """House sales."""
    return read_table(spark, root, "house_sales")


def check_schema(df: DataFrame, expected: T.StructType = SCHEMA) -> None:
    """Raise unless every expected column is present with its declared type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError("house sales do not match the declared schema: " + "; ".join(problems))


def validate_sales(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with ``sale_date``, quarantined rows with ``reason``)."""
    check_schema(df)
    sale_date = F.try_to_date(F.substring("date", 1, 8), "yyyyMMdd")
    tagged = df.withColumn("sale_date", sale_date).withColumn(
        "reason",
        F.when(F.col("sale_date").isNull(), "bad_date").when(
            F.col("price").isNull() | ~(F.col("price") > 0), "bad_price"
        ),
    )
    good = tagged.where(F.col("reason").isNull()).select(*[f.name for f in SCHEMA.fields], "sale_date")
    bad = tagged.where(F.col("reason").isNotNull()).drop("sale_date")
    return good, bad


def house_sale_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate, type and write the sales table; failing rows go to a quarantine."""
    good, bad = validate_sales(house_sales(spark, root))
    return persist_outputs(spark, "house_sale_ingest", {"sales": good, "quarantine": bad})["sales"]


COMPARABLE_DAYS = 90


def house_comparable_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each sale against the median price in its postcode over the 90 days before, to spot unusual prices.

    Equal prices of a day are counted first; each count then goes to the days
    on which it is a comparable.  Work is dealt by postcode and day, so a busy
    postcode is spread over many tasks.
    """
    sales = validate_sales(house_sales(spark, root))[0].select("id", "sale_date", "zipcode", "price")
    daily = sales.groupBy("zipcode", "sale_date", "price").agg(F.count(F.lit(1)).alias("sold"))
    later = F.explode(F.sequence(F.date_add("sale_date", 1), F.date_add("sale_date", COMPARABLE_DAYS)))
    market = daily.select("zipcode", later.alias("sale_date"), "price", "sold").groupBy("zipcode", "sale_date").agg(
        F.sum("sold").alias("comparables"), F.percentile("price", 0.5, F.col("sold")).alias("median_price")
    )
    return sales.join(market, ["zipcode", "sale_date"], "left").select(
        "id", "sale_date", "zipcode", "price", F.coalesce("comparables", F.lit(0)).alias("comparables"), "median_price",
        (F.col("price") / F.col("median_price")).alias("price_ratio"),
    )


def impute_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Basement areas filled with the mean of known ones, with null counts around it."""
    df = house_sales(spark, root).select("id", "date", "price", "sqft_basement")
    mean = df.agg(F.avg("sqft_basement").alias("_fill"))
    filled = df.crossJoin(F.broadcast(mean)).select(
        "id", "date", "price", F.coalesce(F.col("sqft_basement"), F.col("_fill")).alias("sqft_basement")
    )
    counts = profile.null_counts(df, ["sqft_basement"]).withColumnRenamed("nulls", "nulls_before").join(
        profile.null_counts(filled, ["sqft_basement"]).withColumnRenamed("nulls", "nulls_after"), "column_name"
    )
    return {"filled": filled, "null_counts": counts}


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "impute_mean", impute_report(spark, root), "filled")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Eleven statistics for every numeric column of the sales."""
    df = house_sales(spark, root)
    return profile.numeric_profile(df, profile.numeric_columns(df))


PRICE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quantiles of sale price with rank error below 1e-4 of the rows."""
    return quantiles.approx_values(house_sales(spark, root), "price", PRICE_PROBS)


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales by basement area (missing last), price descending, id, date; numbered."""
    df = house_sales(spark, root).select("id", "date", "price", "sqft_basement")
    order = [F.col("sqft_basement").asc_nulls_last(), F.col("price").desc(), F.col("id").asc(), F.col("date").asc()]
    return ordering.number_rows(df, *order).select("position", "id", "date", "price", "sqft_basement")


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten most expensive sales, ranked."""
    df = house_sales(spark, root).select("id", "date", "price")
    order = [F.col("price").desc(), F.col("id").asc(), F.col("date").asc()]
    return ordering.top_rows(df, 10, *order).select("rank", "id", "date", "price")


# Price model -----------------------------------------------------------------------

PRICE_FEATURES = [
    "bathrooms",
    "bedrooms",
    "waterfront",
    "view",
    "condition",
    "grade",
    "sqft_living",
    "sqft_lot",
    "floors",
    "sqft_above",
    "sqft_basement",
    "yr_built",
    "yr_renovated",
    "zipcode",
    "lat",
    "long",
    "sqft_living15",
    "sqft_lot15",
]
PRICE_SEED = "99999999"


def price_regression_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Elastic-net price model after a train-fitted basement fill; held-out errors.

    A house sold twice hashes to the same side of the split, so its sales
    never inform the model that is scored on them.
    """
    df = house_sales(spark, root)
    train, test = sampling.split_parts(df, "id", PRICE_SEED)
    fill = train.agg(
        F.avg("sqft_basement").alias("fill_value"),
        F.count_if(F.col("sqft_basement").isNull()).alias("nulls_before"),
    )
    fill_value = F.col("fill_value")

    def prep(d: DataFrame) -> DataFrame:
        filled = d.crossJoin(F.broadcast(fill.select("fill_value"))).withColumn(
            "sqft_basement", F.coalesce(F.col("sqft_basement"), fill_value)
        )
        return filled.select(features.as_vector(PRICE_FEATURES).alias("features"), F.col("price").alias("label"), "sqft_basement")

    tr = prep(train).cache()
    model = LinearRegression(regParam=0.3, elasticNetParam=0.8, maxIter=10).fit(tr)
    scored_train = model.transform(tr)
    on_train = metrics.regression_metrics(scored_train).select(
        F.col("rmse").alias("train_rmse"), F.col("r2").alias("train_r2")
    )
    after = tr.agg(F.count_if(F.col("sqft_basement").isNull()).alias("nulls_after"))
    on_test = metrics.regression_metrics(model.transform(prep(test)))
    summary = fill.crossJoin(after).crossJoin(on_train).crossJoin(on_test).select(
        "nulls_before", "nulls_after", "fill_value", "train_rmse", "train_r2", "test_rows", "mae", "mse", "rmse", "r2"
    )
    coefficients = spark.createDataFrame(
        [("intercept", float(model.intercept))] + [(c, float(v)) for c, v in zip(PRICE_FEATURES, model.coefficients)],
        "term string, coefficient double",
    )
    residuals = scored_train.select((F.col("label") - F.col("prediction")).alias("residual"))
    return {
        "summary": summary,
        "coefficients": coefficients,
        "residuals": residuals,
        "profile": profile.numeric_profile(df.select("price", *PRICE_FEATURES)),
        "cached": [tr],
    }


def house_price_regression(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "house_price_regression", price_regression_report(spark, root), "summary")


# Reference SQL (DuckDB dialect) over a view named ``house_sales``.
_PROFILE_COLUMNS = ["id", *DOUBLE_FIELDS]

HOUSE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  sqrt(var_samp({c} - (SELECT min({c}) FROM house_sales))) AS stddev,
  var_samp({c} - (SELECT min({c}) FROM house_sales)) AS variance, CAST(min({c}) AS DOUBLE) AS min,
  CAST(quantile_disc({c}, 0.25) AS DOUBLE) AS q25, CAST(quantile_disc({c}, 0.5) AS DOUBLE) AS q50,
  CAST(quantile_disc({c}, 0.75) AS DOUBLE) AS q75, CAST(max({c}) AS DOUBLE) AS max,
  count(DISTINCT {c}) AS distinct, count(*) - count({c}) AS nulls FROM house_sales"""
    for c in _PROFILE_COLUMNS
)

BASEMENT_MEAN_FILL_SQL = """
SELECT id, date, price, coalesce(sqft_basement, (SELECT avg(sqft_basement) FROM house_sales)) AS sqft_basement
FROM house_sales
"""

BASEMENT_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY sqft_basement ASC NULLS LAST, price DESC, id, date) AS position,
       id, date, price, sqft_basement FROM house_sales
"""

TOP_PRICED_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC, id, date) AS INTEGER) AS rank, id, date, price
FROM house_sales ORDER BY price DESC, id, date LIMIT 10
"""

VALID_SALES_SQL = "SELECT *, CAST(try_strptime(substr(date, 1, 8), '%Y%m%d') AS DATE) AS sale_date FROM house_sales " \
    "WHERE try_strptime(substr(date, 1, 8), '%Y%m%d') IS NOT NULL AND price > 0"

COMPARABLE_PRICES_SQL = f"""
WITH s AS ({VALID_SALES_SQL}), n AS (SELECT row_number() OVER () AS row, * FROM s)
SELECT n.id, n.sale_date, n.zipcode, n.price, count(s.price) AS comparables, median(s.price) AS median_price,
       n.price / median(s.price) AS price_ratio
FROM n LEFT JOIN s ON n.zipcode = s.zipcode AND n.sale_date - s.sale_date BETWEEN 1 AND 90
GROUP BY n.row, n.id, n.sale_date, n.zipcode, n.price
"""
