"""Cleaning jobs over the till records: kinds, fills, gaps, duplicates, order,
missing-cell masks and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.values import is_missing, q, value_of
from tablewright.operators import clean
from tablewright.operators.columns import select_by_kind as kind_select
from tablewright.operators.convert import calendar_parts as add_calendar_parts
from tablewright.operators.convert import scale_where as scale
from tablewright.operators.convert import tidy_numbers as tidy
from tablewright.plans.sql_text import SHOP_COLUMNS, clean as nan_null, missing, shop_clean_select
from tablewright.runtime import read_table


def _shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_txn")


def select_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the number columns of the till records."""
    return kind_select(_shop(spark, data_dir), "number")


SELECT_BY_KIND_SQL = f"""
SELECT record_id, store_id, {nan_null('sales_amount')} AS sales_amount, units_sold,
       {nan_null('customer_satisfaction')} AS customer_satisfaction, {nan_null('marketing_spend')} AS marketing_spend,
       {nan_null('temperature')} AS temperature FROM shop_txn
"""


def fill_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells labelled N/A; columns with gaps become text."""
    return clean.fill_label(_shop(spark, data_dir), "N/A")


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells set to 0; non-numeric columns with gaps become text."""
    return clean.fill_zero(_shop(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with both a sale time and a sales amount."""
    return clean.drop_missing(_shop(spark, data_dir), ["sold_at", "sales_amount"])


DROP_MISSING_SQL = f"SELECT * FROM shop_txn WHERE NOT {missing('sold_at')} AND NOT {missing('sales_amount')}"


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole rows, NaN as NULL."""
    return clean.drop_duplicates(_shop(spark, data_dir))


DROP_DUPLICATES_SQL = f"SELECT DISTINCT {shop_clean_select()} FROM shop_txn"


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows by sales amount, largest first, missing last; ties by record_id, loaded_at."""
    return clean.sort_rows(_shop(spark, data_dir), "sales_amount", ascending=False,
                           tie_break=["record_id", "loaded_at"])


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty rows in load order."""
    return clean.preview(_shop(spark, data_dir), ["loaded_at", "record_id"], 20)


_REST = [c for c in SHOP_COLUMNS if c not in ("loaded_at", "record_id")]
PREVIEW_SQL = f"""
SELECT * FROM shop_txn ORDER BY loaded_at NULLS FIRST, record_id NULLS FIRST,
  {", ".join(f"{nan_null(c)} ASC NULLS FIRST" for c in _REST)} LIMIT 20
"""


def missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 entry per row and column: 1 where the cell is missing."""
    df = _shop(spark, data_dir)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         is_missing(df, c).cast("int").alias("missing")) for c in df.columns]))
    return df.select("record_id", "loaded_at", cells.alias("c")).select("record_id", "loaded_at", "c.column_name",
                                                                        "c.missing")


MISSING_MASK_SQL = "\nUNION ALL\n".join(
    f"SELECT record_id, loaded_at, '{c}' AS column_name, CASE WHEN {missing(c)} THEN 1 ELSE 0 END AS missing "
    f"FROM shop_txn" for c in SHOP_COLUMNS)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, quarter and year of every sale."""
    df = add_calendar_parts(_shop(spark, data_dir), "sold_at")
    return df.select("record_id", "loaded_at", "sold_at", "month", "quarter", "year")


CALENDAR_PARTS_SQL = """
SELECT record_id, loaded_at, sold_at, month(sold_at) AS month, quarter(sold_at) AS quarter, year(sold_at) AS year
FROM shop_txn
"""


def tidy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive amounts and measures rounded half to even."""
    df = tidy(_shop(spark, data_dir), {"sales_amount": 2, "customer_satisfaction": 1, "marketing_spend": 2,
                                       "temperature": 1}, absolute=["sales_amount"])
    return df.select("record_id", "loaded_at", "sales_amount", "customer_satisfaction", "marketing_spend",
                     "temperature")


def _round_even(expr: str, n: int) -> str:
    return f"(round_even(({expr}) * {10 ** n}.0, 0) / {10 ** n}.0)"


TIDY_NUMBERS_SQL = f"""
SELECT record_id, loaded_at, {_round_even(f"abs({nan_null('sales_amount')})", 2)} AS sales_amount,
       {_round_even(nan_null('customer_satisfaction'), 1)} AS customer_satisfaction,
       {_round_even(nan_null('marketing_spend'), 2)} AS marketing_spend,
       {_round_even(nan_null('temperature'), 1)} AS temperature
FROM shop_txn
"""


def scale_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales scaled by 1.3 on promotion, 1.2 in large stores, 1.1 above satisfaction 4."""
    df = _shop(spark, data_dir)
    rules = [(q("promotion_active"), 1.3), (q("store_size") == F.lit("Large"), 1.2),
             (value_of(df, "customer_satisfaction") > F.lit(4.0), 1.1)]
    return scale(df, "sales_amount", rules).select("record_id", "loaded_at", "sales_amount")


SCALE_WHERE_SQL = f"""
WITH a AS (SELECT record_id, loaded_at, {nan_null('sales_amount')} AS s, promotion_active, store_size,
                  {nan_null('customer_satisfaction')} AS cs FROM shop_txn),
b AS (SELECT *, CASE WHEN promotion_active THEN s * 1.3 ELSE s END AS s1 FROM a),
c AS (SELECT *, CASE WHEN store_size = 'Large' THEN s1 * 1.2 ELSE s1 END AS s2 FROM b)
SELECT record_id, loaded_at, CASE WHEN cs > 4 THEN s2 * 1.1 ELSE s2 END AS sales_amount FROM c
"""
