import pytest
from pyspark.sql import functions as F

from quarry.plans import houses
from tests.oracle import assert_same

CASES = [
    (houses.column_profile, houses.HOUSE_COLUMN_PROFILE_SQL),
    (houses.impute_mean, houses.BASEMENT_MEAN_FILL_SQL),
    (houses.sort_rows, houses.BASEMENT_ORDER_SQL),
    (houses.top_k, houses.TOP_PRICED_SALES_SQL),
    (houses.house_sale_ingest, houses.VALID_SALES_SQL),
    (houses.house_comparable_prices, houses.COMPARABLE_PRICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_house_jobs_match_reference_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql, ["house_sales"])


def test_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(houses.sort_rows(spark, odd), odd, houses.BASEMENT_ORDER_SQL, ["house_sales"])
    assert_same(houses.column_profile(spark, odd), odd, houses.HOUSE_COLUMN_PROFILE_SQL, ["house_sales"])


def test_schema_check_rejects_missing_column(spark, small):
    df = houses.house_sales(spark, small).drop("condition")
    with pytest.raises(ValueError, match="condition"):
        houses.validate_sales(df)


def test_quarantine_reasons(spark, small):
    df = houses.house_sales(spark, small).limit(3)
    bad = df.withColumn("date", F.lit("garbage")).unionByName(df.withColumn("price", F.lit(-1.0)))
    good, quarantined = houses.validate_sales(bad.unionByName(df))
    assert good.count() == 3
    assert sorted(r.reason for r in quarantined.collect()) == ["bad_date"] * 3 + ["bad_price"] * 3


def test_approx_quantiles_rank_error(spark, medium):
    prices = sorted(r.price for r in houses.house_sales(spark, medium).select("price").collect())
    n = len(prices)
    import math

    for r in houses.approx_quantiles(spark, medium).collect():
        first = prices.index(r.value) + 1
        last = n - prices[::-1].index(r.value)
        target = math.ceil(r.p * n)
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_price_regression_laws(spark, small):
    r = houses.house_price_regression(spark, small).first()
    assert r.nulls_after == 0 and abs(r.rmse - r.mse ** 0.5) < 1e-6
