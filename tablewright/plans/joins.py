"""Joins of the till records with the store list, and of stores with promotion plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.merge import merge, merge_many as merge_tables
from tablewright.runtime import read_table

_SHOP = ["record_id", "store_id", "sold_at", "product_category", "region_name", "sales_amount", "units_sold",
         "customer_satisfaction", "marketing_spend", "temperature", "store_size", "promotion_active", "loaded_at",
         "note"]
_STORE_REST = "s.store_name, s.region_name AS region_name_dup, s.store_size AS store_size_dup, s.opened_on, " \
              "s.floor_m2, s.city_code"


def _merge(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    return merge(read_table(spark, data_dir, "shop_txn"), read_table(spark, data_dir, "store_info"), "store_id", how)


def merge_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of till records and stores on store_id."""
    return _merge(spark, data_dir, "outer")


def merge_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every till record with its store's columns, when the store is known."""
    return _merge(spark, data_dir, "left")


def merge_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store with its till records, stores without records once."""
    return _merge(spark, data_dir, "right")


def merge_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till records of known stores, with the store's columns."""
    return _merge(spark, data_dir, "inner")


def _merge_sql(join: str, key: str) -> str:
    cols = ", ".join(f"{key} AS store_id" if c == "store_id" else f"t.{c}" for c in _SHOP)
    return f"SELECT {cols}, {_STORE_REST} FROM shop_txn t {join} JOIN store_info s " \
           f"ON t.store_id IS NOT DISTINCT FROM s.store_id"


MERGE_OUTER_SQL = _merge_sql("FULL OUTER", "COALESCE(t.store_id, s.store_id)")
MERGE_LEFT_SQL = _merge_sql("LEFT", "t.store_id")
MERGE_RIGHT_SQL = _merge_sql("RIGHT", "s.store_id")
MERGE_INNER_SQL = _merge_sql("INNER", "t.store_id")


def merge_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and promotion plans joined on their first shared column (store_id), outer."""
    return merge_tables([read_table(spark, data_dir, "store_info"), read_table(spark, data_dir, "promo_plans")],
                        "outer")


MERGE_MANY_SQL = """
SELECT COALESCE(s.store_id, p.store_id) AS store_id, s.store_name, s.region_name, s.store_size, s.opened_on,
       s.floor_m2, s.city_code, p.promo_id, p.product_category, p.starts_on, p.ends_on, p.discount_pct, p.budget,
       p.created_at
FROM store_info s FULL OUTER JOIN promo_plans p ON s.store_id IS NOT DISTINCT FROM p.store_id
"""
