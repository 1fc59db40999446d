"""Jobs that compute the data behind charts of the till records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.values import kind_of, q, value_of
from tablewright.operators import aggregate as agg
from tablewright.operators.columns import resolve_column
from tablewright.operators.convert import coerce_numeric
from tablewright.plans.sql_text import SHOP_NUMERIC, clean
from tablewright.runtime import read_table


def _shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_txn")


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per (product_category, region_name), NULL keys kept, 0 for all-missing groups."""
    return agg.group_aggregate(_shop(spark, data_dir), ["product_category", "region_name"], "sales_amount", "sum")


GROUP_SUM_SQL = f"""
SELECT product_category, region_name, COALESCE(SUM({clean('sales_amount')}), 0)::DOUBLE AS sales_amount
FROM shop_txn GROUP BY product_category, region_name
"""


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean satisfaction per (store_size, promotion_active), missing values skipped."""
    return agg.group_aggregate(_shop(spark, data_dir), ["store_size", "promotion_active"],
                               "customer_satisfaction", "mean")


GROUP_MEAN_SQL = f"""
SELECT store_size, promotion_active, AVG({clean('customer_satisfaction')}) AS customer_satisfaction
FROM shop_txn GROUP BY store_size, promotion_active
"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per store_id, NULL a store of its own."""
    return agg.group_aggregate(_shop(spark, data_dir), ["store_id"], None, "count")


GROUP_COUNT_SQL = "SELECT store_id, COUNT(*) AS count FROM shop_txn GROUP BY store_id"


def global_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, sum and mean of sales over the whole table."""
    return agg.global_aggregate(_shop(spark, data_dir), "sales_amount")


GLOBAL_AGGREGATE_SQL = f"""
SELECT COUNT(*) AS row_count, COALESCE(SUM({clean('sales_amount')}), 0)::DOUBLE AS sales_amount_sum,
       AVG({clean('sales_amount')}) AS sales_amount_mean FROM shop_txn
"""


def chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts behind a bar chart of product_category split by promotion_active."""
    return agg.chart_table(_shop(spark, data_dir), x="product_category", aggregate="count",
                           group_by=["promotion_active", "product_category"])


CHART_TABLE_SQL = """
SELECT product_category, promotion_active, COUNT(*) AS count FROM shop_txn
GROUP BY product_category, promotion_active
"""


def chart_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """A validated bar-chart request: mean sales per category and region, drawn points only."""
    df = _shop(spark, data_dir)
    spec = agg.validate_chart(df, "bar", "product_category", "sales_amount", "mean",
                              ["region_name", "region_name", "no_such_column"])
    table = agg.chart_table(df, spec["x"], spec["y"], spec["aggregate"], spec["group_by"], spec["chart_type"])
    return table.where(F.col(spec["x"]).isNotNull() & F.col(spec["y"]).isNotNull())


CHART_REQUEST_SQL = f"""
SELECT * FROM (
  SELECT product_category, region_name, AVG({clean('sales_amount')}) AS sales_amount
  FROM shop_txn GROUP BY product_category, region_name)
WHERE product_category IS NOT NULL AND sales_amount IS NOT NULL
"""


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of a chart of "sales" against "region", resolved by name prefix."""
    df = _shop(spark, data_dir)
    x = resolve_column(df, "region")
    y = resolve_column(df, "sales")
    pts = df.select(q(x), value_of(df, y).alias(y))
    if kind_of(pts.schema[y].dataType) != "number":
        pts = coerce_numeric(pts, y)
    return pts.dropna()


CHART_POINTS_SQL = f"""
SELECT region_name, {clean('sales_amount')} AS sales_amount FROM shop_txn
WHERE region_name IS NOT NULL AND {clean('sales_amount')} IS NOT NULL
"""


def scatter3d_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three numeric axes and a colour column for a 3-D scatter."""
    df = _shop(spark, data_dir)
    axes = ["sales_amount", "units_sold", "marketing_spend"]
    if len(set(axes)) != 3 or any(kind_of(df.schema[a].dataType) != "number" for a in axes):
        raise ValueError("a 3-D scatter needs three different numeric columns")
    return df.select(*[value_of(df, a).alias(a) for a in axes], q("product_category"))


SCATTER3D_POINTS_SQL = f"""
SELECT {clean('sales_amount')} AS sales_amount, units_sold, {clean('marketing_spend')} AS marketing_spend,
       product_category FROM shop_txn
"""


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows behind the chart point product_category = "Books"."""
    df = _shop(spark, data_dir)
    return df.where(q("product_category").eqNullSafe(F.lit("Books")))


DRILL_DOWN_SQL = "SELECT * FROM shop_txn WHERE product_category IS NOT DISTINCT FROM 'Books'"


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per product_category (rows) and store_size (columns); empty cells 0."""
    return agg.pivot_mean(_shop(spark, data_dir), x="store_size", y="product_category", value="sales_amount")


PIVOT_MEAN_SQL = f"""
WITH v AS (SELECT store_size, product_category, {clean('sales_amount')} AS s FROM shop_txn
           WHERE store_size IS NOT NULL AND product_category IS NOT NULL AND {clean('sales_amount')} IS NOT NULL)
SELECT product_category,
       COALESCE(AVG(s) FILTER (WHERE store_size = 'Large'), 0) AS "Large",
       COALESCE(AVG(s) FILTER (WHERE store_size = 'Medium'), 0) AS "Medium",
       COALESCE(AVG(s) FILTER (WHERE store_size = 'Small'), 0) AS "Small"
FROM v GROUP BY product_category
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of the numeric columns of the till records."""
    return agg.correlation_matrix(_shop(spark, data_dir), SHOP_NUMERIC)


def _pair_sql(a: str, b: str) -> str:
    ca, cb = f"{clean(a)}::DOUBLE", f"{clean(b)}::DOUBLE"
    if a == b:
        r = f"CASE WHEN regr_count({ca}, {cb}) >= 2 AND regr_sxx({ca}, {cb}) > 0 THEN 1.0 END"
    else:
        r = (f"CASE WHEN regr_count({ca}, {cb}) >= 2 AND regr_sxx({ca}, {cb}) > 0 AND regr_syy({ca}, {cb}) > 0 "
             f"THEN regr_sxy({ca}, {cb}) / sqrt(regr_sxx({ca}, {cb}) * regr_syy({ca}, {cb})) END")
    return f"SELECT '{a}' AS row_col, '{b}' AS col_col, {r} AS r FROM shop_txn"


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(_pair_sql(a, b) for a in SHOP_NUMERIC for b in SHOP_NUMERIC)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of sales amounts in 20 equal-width bins."""
    return agg.histogram(_shop(spark, data_dir), "sales_amount", 20)


HISTOGRAM_SQL = f"""
WITH v AS (SELECT {clean('sales_amount')} AS v FROM shop_txn WHERE {clean('sales_amount')} IS NOT NULL),
s AS (SELECT MIN(v) AS lo, MAX(v) AS hi, CASE WHEN MAX(v) > MIN(v) THEN 20 ELSE 1 END AS nb FROM v HAVING COUNT(*) > 0),
b AS (SELECT v, lo, hi, nb, (hi - lo) / nb AS w,
             LEAST(GREATEST(FLOOR((v - lo) / ((hi - lo) / nb))::INT + 1, 1), nb) AS b0 FROM v, s WHERE nb > 1
      UNION ALL SELECT v, lo, hi, nb, 0.0, 1 FROM v, s WHERE nb = 1),
c AS (SELECT CASE WHEN nb = 1 THEN 1
                  WHEN v < lo + (b0 - 1) * w AND b0 > 1 THEN b0 - 1
                  WHEN v >= lo + b0 * w AND b0 < nb THEN b0 + 1 ELSE b0 END AS bin FROM b),
g AS (SELECT generate_series AS bin, lo, hi, nb FROM s, generate_series(1, nb))
SELECT g.bin::INT AS bin, lo + (g.bin - 1) * (hi - lo) / nb AS bin_lo,
       CASE WHEN g.bin = nb THEN hi ELSE lo + g.bin * (hi - lo) / nb END AS bin_hi,
       (SELECT COUNT(*) FROM c WHERE c.bin = g.bin) AS count
FROM g
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of sales amount per store_size."""
    return agg.box_stats(_shop(spark, data_dir), "store_size", "sales_amount")


BOX_STATS_SQL = f"""
WITH v AS (SELECT store_size, {clean('sales_amount')} AS v FROM shop_txn WHERE {clean('sales_amount')} IS NOT NULL),
q AS (SELECT store_size, COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY store_size),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.store_size, n, q1, median, q3,
       MIN(v) FILTER (WHERE v >= lo) AS whisker_low, MAX(v) FILTER (WHERE v <= hi) AS whisker_high,
       COUNT(*) FILTER (WHERE v < lo OR v > hi) AS outliers
FROM f JOIN v ON f.store_size IS NOT DISTINCT FROM v.store_size
GROUP BY f.store_size, n, q1, median, q3
"""


def violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of sales amount per store_size on a 100-point grid."""
    return agg.violin_density(_shop(spark, data_dir), "store_size", "sales_amount")


VIOLIN_DENSITY_SQL = f"""
WITH v AS (SELECT store_size, {clean('sales_amount')} AS v FROM shop_txn WHERE {clean('sales_amount')} IS NOT NULL),
s AS (SELECT store_size, COUNT(*) AS n, stddev_samp(v) AS sd, MIN(v) AS mn, MAX(v) AS mx,
             (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / 1.349 AS iq FROM v GROUP BY store_size),
h AS (SELECT *, 1.059 * CASE WHEN iq > 0 THEN LEAST(sd, iq) ELSE sd END * pow(n, -0.2) AS h FROM s),
g AS (SELECT store_size, n, h, generate_series AS point, mn - 2 * h + generate_series * (mx - mn + 4 * h) / 99 AS x
      FROM h, generate_series(0, 99) WHERE n >= 2 AND h > 0)
SELECT g.store_size, g.point::INT AS point, g.x,
       SUM(exp(-0.5 * ((g.x - v.v) / g.h) ^ 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN v ON g.store_size IS NOT DISTINCT FROM v.store_size
GROUP BY g.store_size, g.point, g.x, g.n, g.h
"""


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of every numeric column, rank error at most 0.01% of n."""
    return agg.approx_numeric_profile(_shop(spark, data_dir), SHOP_NUMERIC)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of every text column."""
    return agg.approx_distinct_profile(_shop(spark, data_dir))
