"""Customer behaviour: which views lead to purchases, and orders with all their subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.asof import last_before
from quarry.sources.tables import read_table

VIEW_HOURS = 168
LEVELS = ("month", "priority", "status")


def purchase_last_view(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the last view by the same user in the week before."""
    events = read_table(spark, root, "events").select("event_id", "user_id", "ts", "value", "event_type")
    purchases = events.filter("event_type = 'purchase'").drop("event_type")
    matched = last_before(purchases, events.filter("event_type = 'view'"), "user_id", "ts", "event_id", VIEW_HOURS)
    micros = lambda column: F.unix_micros(F.col(column).cast("timestamp"))
    return matched.select(
        "event_id", "user_id", "ts", "value", F.col("match.tie").alias("view_id"), F.col("match.time").alias("view_ts"),
        ((micros("ts") - micros("match.time")) / 1e6).alias("seconds_since_view"),
    )


def with_subtotals(columns: tuple[str, ...]):
    """An array with one entry for each subset of ``columns``: its name and the values it groups by."""
    subsets = [chosen for size in range(len(columns) + 1) for chosen in combinations(columns, size)]
    return lambda row: F.array(
        *[
            F.struct(F.lit("+".join(chosen) or "total").alias("grouped_by"), *[
                (row[name] if name in chosen else F.when(F.lit(False), row[name])).alias(name) for name in columns
            ])
            for chosen in subsets
        ]
    )


def order_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers and revenue by month, priority and status, with all subtotals and the grand total.

    Orders and revenue are added up once per combination and the few sums are
    then added up for every level. A customer counts once a level, so each
    customer's combinations are gathered and expanded to distinct levels before
    they are counted; no level passes over the orders again.
    """
    orders = read_table(spark, root, "orders").select(
        F.trunc("o_orderdate", "month").alias("month"), F.col("o_orderpriority").alias("priority"),
        F.col("o_orderstatus").alias("status"), F.col("o_custkey").alias("customer"), F.col("o_totalprice").alias("price"),
    )
    levels, combination = with_subtotals(LEVELS), F.struct(*LEVELS)
    sums = orders.groupBy(*LEVELS).agg(F.count("*").alias("orders"), F.sum("price").alias("revenue"))
    amounts = sums.select("orders", "revenue", F.explode(levels(combination)).alias("level"))
    seen = orders.filter("customer IS NOT NULL").groupBy("customer").agg(F.collect_set(combination).alias("seen"))
    customers = seen.select(F.explode(F.array_distinct(F.flatten(F.transform("seen", levels)))).alias("level"))
    counted = customers.groupBy("level").agg(F.count("*").alias("customers"))
    return (
        amounts.unionByName(counted, allowMissingColumns=True)
        .groupBy("level")
        .agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"), F.sum("revenue").alias("revenue"))
        .select("level.*", "orders", "customers", "revenue")
    )


PURCHASE_LAST_VIEW_SQL = """
WITH purchases AS (SELECT row_number() OVER () AS n, * FROM events WHERE event_type = 'purchase'),
matches AS (
  SELECT p.n, max(struct_pack(ts := v.ts, id := v.event_id)) AS view
  FROM purchases p JOIN events v
    ON v.event_type = 'view' AND v.user_id = p.user_id AND v.ts <= p.ts AND v.ts >= p.ts - INTERVAL 168 HOUR
  GROUP BY p.n
)
SELECT event_id, user_id, ts, value, view.id AS view_id, view.ts AS view_ts,
  (epoch_us(ts) - epoch_us(view.ts)) / 1e6 AS seconds_since_view
FROM purchases LEFT JOIN matches USING (n)
"""

ORDER_SUBTOTALS_SQL = """
WITH o AS (
  SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, o_orderpriority AS priority, o_orderstatus AS status,
    o_custkey, o_totalprice FROM orders
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END,
    CASE WHEN grouping(priority) = 0 THEN 'priority' END, CASE WHEN grouping(status) = 0 THEN 'status' END), ''), 'total') AS grouped_by,
  month, priority, status, count(*) AS orders, count(DISTINCT o_custkey) AS customers, sum(o_totalprice) AS revenue
FROM o GROUP BY CUBE (month, priority, status)
"""
