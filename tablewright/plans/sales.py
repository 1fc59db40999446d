"""Jobs over the till records: labels, percentiles kept per day, and stores that sell alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.values import value_of
from tablewright.operators import clean, sketches
from tablewright.operators.aggregate import pair_correlations
from tablewright.plans import sql_text
from tablewright.runtime import read_table, written

LABELS = ["product_category", "region_name", "store_size"]


def _shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_txn")


def unify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The till records with every category, region and store size in its usual spelling."""
    return clean.unify_labels(_shop(spark, data_dir), LABELS)


#: The characters with Unicode's White_Space property, as hexadecimal code points in a pattern.
WHITE_SPACE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _usual(column: str) -> str:
    return f"""(SELECT text, first(text) OVER (PARTITION BY key ORDER BY n DESC, text) AS usual
        FROM (SELECT {column} AS text, lower(trim(regexp_replace({column}, '{WHITE_SPACE}', ' ', 'g'))) AS key, COUNT(*) AS n
              FROM shop_txn WHERE {column} IS NOT NULL GROUP BY ALL))"""


UNIFY_LABELS_SQL = f"""
SELECT {', '.join(f'u_{c}.usual AS {c}' if c in LABELS else f't.{c}' for c in sql_text.SHOP_COLUMNS)} FROM shop_txn t
{' '.join(f'LEFT JOIN {_usual(c)} u_{c} ON t.{c} = u_{c}.text' for c in LABELS)}
"""


def monthly_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of sales amounts per store and month, from summaries stored per day."""
    sold = _shop(spark, data_dir).where("sold_at is not null")
    days = written(sketches.summarise(sold, {"store_id": F.col("store_id"), "day": F.to_date("sold_at")}, "sales_amount"), "amounts-per-day")
    months = sketches.combine(days, {"store_id": F.col("store_id"), "month": F.last_day("day")})
    return sketches.percentiles(months, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def store_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every two stores' daily revenues move together, and on how many days both had any."""
    shop = _shop(spark, data_dir)
    sold = shop.select("store_id", F.to_date("sold_at").alias("day"), value_of(shop, "sales_amount").alias("v")).dropna()
    daily = written(sold.groupBy("store_id", "day").agg(F.round(F.sum("v"), 2).alias("v")), "daily-revenue")
    # Stores become columns; their number is that of the store list.
    stores = [row.store_id for row in daily.select("store_id").distinct().orderBy("store_id").collect()]
    by_day = daily.groupBy("day").pivot("store_id", stores).agg(F.first("v"))
    pairs = pair_correlations(by_day, [str(s) for s in stores]) if stores else spark.createDataFrame([], "row_col string, col_col string, n bigint, r double")
    return pairs.where("row_col != col_col").select(
        F.col("row_col").cast("bigint").alias("store_a"), F.col("col_col").cast("bigint").alias("store_b"), F.col("n").alias("days"), "r")


STORE_SALES_CORRELATION_SQL = f"""
WITH d AS (SELECT store_id, sold_at::DATE AS day, round(SUM({sql_text.clean('sales_amount')}), 2) AS v FROM shop_txn
           WHERE store_id IS NOT NULL AND sold_at IS NOT NULL AND {sql_text.clean('sales_amount')} IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT store_id FROM d),
r AS (SELECT a.store_id AS store_a, b.store_id AS store_b, COUNT(*) AS days,
             CASE WHEN MIN(a.v) < MAX(a.v) AND MIN(b.v) < MAX(b.v) THEN corr(a.v, b.v) END AS r
      FROM d a JOIN d b ON a.day = b.day AND a.store_id < b.store_id GROUP BY ALL)
SELECT a.store_id AS store_a, b.store_id AS store_b, COALESCE(days, 0) AS days, r
FROM s a JOIN s b ON a.store_id < b.store_id LEFT JOIN r ON store_a = a.store_id AND store_b = b.store_id
"""
