"""Order jobs: judge orders and their lines by the e-commerce rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.sources.tables import read_table


def check_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, how many of its lines have a quantity below 1, a negative price or a
    shipping date before the order date.

    Orders without lines are valid; lines without an order still count for the first
    two rules. Both sides are shuffled once, by order key.
    """
    orders = read_table(spark, data_dir, "orders").groupBy(F.col("o_orderkey").alias("order_key")).agg(F.min("o_orderdate").alias("ordered"))
    lines = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("order_key"), F.lit(1).alias("line"), "l_shipdate",
        ((F.col("l_quantity") < 1) & ~F.isnan("l_quantity")).alias("bad_quantity"),
        ((F.col("l_extendedprice") < 0) & ~F.isnan("l_extendedprice")).alias("bad_price"),
    )
    counted = orders.join(lines, "order_key", "full").groupBy("order_key").agg(
        F.count("line").alias("n_lines"),
        F.count_if("bad_quantity").alias("n_bad_quantity"),
        F.count_if("bad_price").alias("n_bad_price"),
        F.count_if(F.col("l_shipdate") < F.col("ordered")).alias("n_shipped_early"),
    )
    return counted.withColumn("valid", F.col("n_bad_quantity") + F.col("n_bad_price") + F.col("n_shipped_early") == 0)


# Reference SQL (DuckDB dialect, tables as views by name).
CHECK_ORDERS_SQL = """
WITH o AS (SELECT o_orderkey AS k, min(o_orderdate) AS d FROM orders GROUP BY 1),
keys AS (SELECT k FROM o UNION SELECT l_orderkey FROM lineitem),
l AS (
  SELECT l_orderkey AS k, count(*) AS n, count(*) FILTER (WHERE l_quantity < 1) AS q,
         count(*) FILTER (WHERE l_extendedprice < 0) AS p, count(*) FILTER (WHERE l_shipdate < d) AS s
  FROM lineitem LEFT JOIN o ON l_orderkey = k GROUP BY 1)
SELECT keys.k AS order_key, coalesce(n, 0) AS n_lines, coalesce(q, 0) AS n_bad_quantity, coalesce(p, 0) AS n_bad_price,
       coalesce(s, 0) AS n_shipped_early, coalesce(q + p + s, 0) = 0 AS valid
FROM keys LEFT JOIN l ON keys.k = l.k
"""
