"""Outlier jobs over the till records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import outliers
from tablewright.operators.isolation import isolation_outliers
from tablewright.plans.sql_text import clean
from tablewright.runtime import read_table


def _shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_txn")


_FENCES = f"""(SELECT quantile_cont(v, 0.25) - 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS lo,
        quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS hi
 FROM (SELECT {clean('sales_amount')} AS v FROM shop_txn) WHERE v IS NOT NULL)"""


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till records whose sales amount lies outside the 1.5 IQR fences."""
    return outliers.outliers_iqr(_shop(spark, data_dir), "sales_amount")


OUTLIERS_IQR_SQL = f"""
SELECT t.* FROM shop_txn t, {_FENCES} f
WHERE {clean('sales_amount')} < f.lo OR {clean('sales_amount')} > f.hi
"""


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every till record flagged as an IQR outlier of sales amount or not."""
    return outliers.outlier_flags(_shop(spark, data_dir), "sales_amount")


OUTLIER_FLAGS_SQL = f"""
SELECT t.*, COALESCE({clean('sales_amount')} < f.lo OR {clean('sales_amount')} > f.hi, false) AS is_outlier
FROM shop_txn t, {_FENCES} f
"""


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till records whose temperature is over three population deviations from the mean."""
    return outliers.outliers_zscore(_shop(spark, data_dir), "temperature")


OUTLIERS_ZSCORE_SQL = f"""
SELECT t.* FROM shop_txn t,
  (SELECT AVG({clean('temperature')}) AS mu, stddev_pop({clean('temperature')}) AS sd FROM shop_txn) s
WHERE s.sd > 0 AND abs({clean('temperature')} - s.mu) / s.sd > 3
"""


def store_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: IQR fences of sales amounts and the share of sales outside them."""
    return outliers.outlier_rates(_shop(spark, data_dir), "sales_amount", ["store_id"])


STORE_OUTLIER_RATES_SQL = f"""
WITH v AS (SELECT store_id, {clean('sales_amount')} AS v FROM shop_txn),
q AS (SELECT store_id, COUNT(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY store_id),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT f.store_id, f.n, q1, q3, low, high, COUNT(*) FILTER (WHERE v.v < low OR v.v > high) AS outliers,
       CASE WHEN f.n > 0 THEN 100.0 * COUNT(*) FILTER (WHERE v.v < low OR v.v > high) / f.n END AS outlier_pct
FROM f JOIN v ON f.store_id IS NOT DISTINCT FROM v.store_id
GROUP BY f.store_id, f.n, q1, q3, low, high
"""


def outliers_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """About a tenth of till records flagged by a seeded one-feature isolation forest."""
    df = _shop(spark, data_dir)
    return isolation_outliers(df, "sales_amount", keep=["record_id", "loaded_at"], seed=42)
