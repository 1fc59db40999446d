"""What planned promotions sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.values import nan_to_null
from tablewright.runtime import read_table


def category_key(name: Column) -> Column:
    """A category without regard to case, padding and the kind and number of inner spaces."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per planned promotion: the till records it covered and their revenue."""
    return covered_sales(read_table(spark, data_dir, "promo_plans"), read_table(spark, data_dir, "shop_txn"))


def covered_sales(plans: DataFrame, records: DataFrame) -> DataFrame:
    """``promo_id``, ``records`` and ``revenue`` of every plan, counting each record's latest load.

    Records are first summed by store, category and day, and again for plans that cover every
    store or every category. A plan then meets one small row per day, joined month by month, so
    neither a busy store nor a plan without an end gathers its records in one place.
    """
    latest = records.groupBy("record_id").agg(F.max(F.struct(
        "loaded_at", nan_to_null(F.col("sales_amount")).alias("amount"), "store_id", "sold_at", "product_category")).alias("r"))
    days = (latest.where("r.sold_at is not null")
            .groupBy(F.col("r.store_id").alias("store"), category_key(F.col("r.product_category")).alias("category"),
                     F.to_date("r.sold_at").alias("day"))
            .agg(F.count("*").alias("n"), F.sum("r.amount").alias("amount")))
    reach = [F.struct(F.lit(s).alias("any_store"), F.lit(c).alias("any_category")) for s in (False, True) for c in (False, True)]
    days = (days.select("*", F.inline(F.array(*reach)))
            .where("(any_store or store is not null) and (any_category or category is not null)")
            .groupBy("any_store", "any_category", F.expr("if(any_store, null, store)").alias("store"),
                     F.expr("if(any_category, null, category)").alias("category"), "day")
            .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
            .withColumn("month", F.trunc("day", "month")))
    span = latest.agg(F.to_date(F.min("r.sold_at")).alias("first_day"), F.to_date(F.max("r.sold_at")).alias("last_day"))
    wanted = (plans.crossJoin(F.broadcast(span))  # one row
              .select("promo_id", F.col("store_id").alias("p_store"), category_key(F.col("product_category")).alias("p_category"),
                      F.greatest("starts_on", "first_day").alias("since"), F.least("ends_on", "last_day").alias("until"))
              .where("since <= until")
              .withColumn("p_month", F.explode(F.expr("sequence(trunc(since, 'month'), trunc(until, 'month'), interval 1 month)"))))
    met = wanted.join(days, (F.col("p_month") == F.col("month")) & F.col("p_store").eqNullSafe(F.col("store"))
                      & F.col("p_category").eqNullSafe(F.col("category")) & (F.col("any_store") == F.col("p_store").isNull())
                      & (F.col("any_category") == F.col("p_category").isNull()) & F.col("day").between(F.col("since"), F.col("until")))
    sums = met.groupBy("promo_id").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    return plans.select("promo_id").join(sums, "promo_id", "left").select(
        "promo_id", F.coalesce("n", F.lit(0)).alias("records"), F.coalesce("amount", F.lit(0.0)).alias("revenue"))


PROMOTION_SALES_SQL = r"""
WITH ranked AS (
  SELECT store_id, sold_at, lower(trim(regexp_replace(product_category, '[\s\x{A0}]+', ' ', 'g'))) AS category,
         CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS amount,
         row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC NULLS LAST,
                            CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END DESC NULLS LAST,
                            store_id DESC NULLS LAST, sold_at DESC NULLS LAST, product_category DESC NULLS LAST) AS rn
  FROM shop_txn)
SELECT p.promo_id, COUNT(r.rn) AS records, COALESCE(SUM(r.amount), 0.0) AS revenue
FROM promo_plans p LEFT JOIN ranked r
  ON r.rn = 1 AND (p.store_id IS NULL OR p.store_id = r.store_id)
 AND (p.product_category IS NULL OR lower(trim(regexp_replace(p.product_category, '[\s\x{A0}]+', ' ', 'g'))) = r.category)
 AND r.sold_at::DATE >= p.starts_on AND (p.ends_on IS NULL OR r.sold_at::DATE <= p.ends_on)
GROUP BY p.promo_id
"""
