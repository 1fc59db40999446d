"""Data-quality profiles of the till records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import profile
from tablewright.plans.sql_text import SHOP_COLUMNS, SHOP_NUMERIC, SHOP_TEXT, clean, missing, missing_total
from tablewright.runtime import read_table


def _shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_txn")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, numeric columns and missing cells."""
    return profile.kpi_summary(_shop(spark, data_dir))


KPI_SUMMARY_SQL = f"SELECT COUNT(*) AS rows, 14 AS columns, 7 AS numeric_columns, {missing_total()} AS missing_cells FROM shop_txn"


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells and their share of all cells."""
    return profile.missing_summary(_shop(spark, data_dir))


MISSING_SUMMARY_SQL = f"""
SELECT m AS missing_cells, t AS total_cells, CASE WHEN t > 0 THEN 100.0 * m / t END AS missing_pct
FROM (SELECT {missing_total()} AS m, COUNT(*) * 14 AS t FROM shop_txn)
"""


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, missing and distinct cells per column."""
    return profile.column_completeness(_shop(spark, data_dir))


COLUMN_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE NOT {missing(c)}) AS present, "
    f"COUNT(*) FILTER (WHERE {missing(c)}) AS missing, "
    f"CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE {missing(c)}) / COUNT(*) END AS missing_pct, "
    f"COUNT(DISTINCT {clean(c)}) AS distinct FROM shop_txn" for c in SHOP_COLUMNS)


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row, and their share."""
    return profile.duplicate_summary(_shop(spark, data_dir))


_DISTINCT_ROWS = "(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_txn))"
DUPLICATE_SUMMARY_SQL = f"""
SELECT COUNT(*) AS rows, COUNT(*) - {_DISTINCT_ROWS} AS duplicate_rows,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - {_DISTINCT_ROWS}) / COUNT(*) END AS duplicate_pct
FROM shop_txn
"""


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0-100 score penalising missing cells and duplicate rows."""
    return profile.quality_score(_shop(spark, data_dir))


QUALITY_SCORE_SQL = f"""
WITH f AS (SELECT CASE WHEN COUNT(*) > 0 THEN 100.0 * ({missing_total()}) / (COUNT(*) * 14) END AS missing_pct,
                  CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - {_DISTINCT_ROWS}) / COUNT(*) END AS duplicate_pct
           FROM shop_txn)
SELECT missing_pct, duplicate_pct,
       round_even(GREATEST(100 - 0.5 * missing_pct - 0.3 * duplicate_pct, 0) * 10, 0) / 10 AS quality_score FROM f
"""


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns per data type, from the schema."""
    return profile.type_distribution(_shop(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and outlier counts per numeric column."""
    return profile.numeric_profile(_shop(spark, data_dir), SHOP_NUMERIC)


def _numeric_profile_sql(c: str) -> str:
    v = f"{clean(c)}::DOUBLE"
    return f"""SELECT '{c}' AS column_name, AVG(v) AS mean, COALESCE(CASE WHEN COUNT(v) > 1 THEN stddev_samp(v) END, 0.0) AS std,
  CASE WHEN COUNT(v) >= 3 AND var_pop(v) > 0 THEN skewness(v) ELSE 0.0 END AS skewness,
  CASE WHEN COUNT(v) >= 4 AND var_pop(v) > 0 THEN kurtosis(v) ELSE 0.0 END AS kurtosis,
  COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers_iqr,
  COUNT(*) FILTER (WHERE sdp > 0 AND abs(v - mu) / sdp > 3) AS outliers_zscore
FROM (SELECT {v} AS v FROM shop_txn WHERE {v} IS NOT NULL),
     (SELECT quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.75) AS q3, stddev_pop({v}) AS sdp, AVG({v}) AS mu
      FROM shop_txn WHERE {v} IS NOT NULL)
HAVING COUNT(v) > 0"""


NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(_numeric_profile_sql(c) for c in SHOP_NUMERIC)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, mode and mode count per text column."""
    return profile.categorical_profile(_shop(spark, data_dir), SHOP_TEXT)


CATEGORICAL_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, COUNT(*) AS "unique", arg_min(v, (-n, v)) AS mode, MAX(n) AS mode_count
FROM (SELECT {c} AS v, COUNT(*) AS n FROM shop_txn WHERE {c} IS NOT NULL GROUP BY {c}) HAVING COUNT(*) > 0"""
                                               for c in SHOP_TEXT)


def text_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct value of every text column, as the bars of a histogram."""
    return profile.value_counts(_shop(spark, data_dir))


TEXT_HISTOGRAM_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS count FROM shop_txn WHERE {c} IS NOT NULL GROUP BY {c}" for c in SHOP_TEXT)


def category_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and first five distinct values per text column, in load order."""
    return profile.category_samples(_shop(spark, data_dir), ["loaded_at", "record_id"], SHOP_TEXT)


CATEGORY_SAMPLES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, COUNT(*) AS "distinct", list(v ORDER BY la, rid, v)[1:5] AS samples
FROM (SELECT {c} AS v, MIN({{'la': loaded_at, 'rid': record_id}}).la AS la,
             MIN({{'la': loaded_at, 'rid': record_id}}).rid AS rid
      FROM shop_txn WHERE {c} IS NOT NULL GROUP BY {c}) HAVING COUNT(*) > 0""" for c in SHOP_TEXT)


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of every column in long form."""
    return profile.describe_all(_shop(spark, data_dir))
