"""Screening of the till-record columns and ranked recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import recommend
from tablewright.operators.aggregate import correlation_matrix
from tablewright.operators.profile import column_completeness, numeric_profile
from tablewright.plans.sql_text import SHOP_NUMERIC, SHOP_TEXT, clean
from tablewright.runtime import read_table


def _shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_txn")


def forecastable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with enough values and some variation to forecast."""
    return recommend.forecastable_columns(_shop(spark, data_dir), SHOP_NUMERIC)


FORECASTABLE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, COUNT({clean(c)}) AS count, var_samp({clean(c)}::DOUBLE) AS variance "
    f"FROM shop_txn) WHERE count >= 3 AND variance > 0" for c in SHOP_NUMERIC)


def _confidence(df: DataFrame) -> DataFrame:
    targets = recommend.forecastable_columns(df, SHOP_NUMERIC)
    return recommend.forecast_confidence(df, targets, recommend.time_columns_of(df))


def forecast_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1-5 confidence for every time column paired with every forecastable column."""
    return _confidence(_shop(spark, data_dir))


def recommend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best forecast set-ups for the till records."""
    df = _shop(spark, data_dir)
    times = recommend.time_profile(df, recommend.time_columns_of(df))
    return recommend.recommend_forecasts(_confidence(df), times, 3)


def recommend_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three to five chart suggestions for the till records, best first."""
    df = _shop(spark, data_dir)
    prof = numeric_profile(df, SHOP_NUMERIC)
    corr = correlation_matrix(df, SHOP_NUMERIC)
    dist = column_completeness(df.select(*SHOP_TEXT)).select("column_name", "distinct")
    # Identifier columns are numbers but not measures worth charting.
    measures = [c for c in SHOP_NUMERIC if not c.endswith("_id")]
    return recommend.recommend_charts(spark, df, measures, SHOP_TEXT, recommend.time_columns_of(df),
                                      prof.where(~prof["column_name"].endswith("_id")), corr.where(
                                          ~corr["row_col"].endswith("_id") & ~corr["col_col"].endswith("_id")), dist)


