"""Column screening and ranked recommendations of forecasts and charts, from
statistics computed in a few wide aggregates (never an action per column)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.periods import period_start, periods_between
from tablewright.functions.values import is_missing, kind_of, q, value_of
from tablewright.operators.series import frequency_of

SEASON_FOR = {"D": 7, "M": 12, "Q": 4}


def forecastable_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Numeric columns with at least 3 present values and sample variance above 0."""
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields
                                                      if kind_of(f.dataType) == "number"]
    aggs = []
    for i, c in enumerate(cols):
        v = value_of(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.var_samp(v).alias(f"v{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"v{i}").alias("variance"))
            for i, c in enumerate(cols)]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.where((F.col("count") >= 3) & (F.col("variance") > 0))


def time_columns_of(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))]


def forecast_confidence(df: DataFrame, targets: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    """Per (time column, target column): 5, less 1 for each of under 10 target
    values, under 5 time values, over 30% of target cells missing; at least 1."""
    tcols = list(time_cols)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(q(t)).alias(f"t{i}") for i, t in enumerate(tcols)]
    names = [r["column_name"] for r in targets.select("column_name").collect()]
    aggs += [F.count_if(is_missing(df, c)).alias(f"m{j}") for j, c in enumerate(names)]
    aggs += [F.count(value_of(df, c)).alias(f"p{j}") for j, c in enumerate(names)]
    wide = df.agg(*aggs)
    rows = []
    for i, t in enumerate(tcols):
        for j, c in enumerate(names):
            conf = (F.lit(5) - F.when(F.col(f"p{j}") < 10, 1).otherwise(0)
                    - F.when(F.col(f"t{i}") < 5, 1).otherwise(0)
                    - F.when(F.col(f"m{j}") > F.col("__rows") * 0.3, 1).otherwise(0))
            rows.append(F.struct(F.lit(t).alias("time_col"), F.lit(c).alias("target_col"),
                                 F.greatest(conf, F.lit(1)).cast("int").alias("confidence")))
    if not rows:
        return df.sparkSession.createDataFrame([], "time_col string, target_col string, confidence int")
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def time_profile(df: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    """Per time column: frequency from the median gap between successive distinct
    days, and the number of such periods from the first to the last value."""
    from tablewright.operators.series import infer_frequency
    long = df.select(F.explode(F.array(*[F.struct(F.lit(t).alias("time_col"), F.to_date(q(t)).alias("d"))
                                         for t in time_cols])).alias("x")).select("x.*")
    freq = infer_frequency(long, ["time_col"], "d")
    span = long.groupBy("time_col").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    out = freq.join(span, "time_col")
    periods = F.coalesce(
        *[F.when(F.col("freq") == f, periods_between(period_start(F.col("lo"), f), period_start(F.col("hi"), f), f))
          for f in ("D", "W", "M", "Q")])
    return out.select("time_col", "freq", periods.cast("long").alias("periods"))


def recommend_forecasts(confidence: DataFrame, times: DataFrame, k: int = 3) -> DataFrame:
    """Set-ups ranked by priority then confidence: Holt-Winters when a season fits
    twice (priority 5), else ARIMA with 10 periods (3), else Holt (1)."""
    s = F.coalesce(F.create_map(*[x for f, m in SEASON_FOR.items() for x in (F.lit(f), F.lit(m))])[F.col("freq")],
                   F.lit(0))
    j = confidence.join(times, "time_col")
    j = j.withColumn("season", F.when(F.col("periods") < 2 * s, F.lit(0)).otherwise(s).cast("int"))
    model = (F.when(F.col("season") > 0, F.lit("holt_winters")).when(F.col("periods") >= 10, F.lit("arima"))
             .otherwise(F.lit("holt")))
    priority = F.when(F.col("season") > 0, 5).when(F.col("periods") >= 10, 3).otherwise(1)
    j = j.withColumn("model", model).withColumn("priority", priority.cast("int")) \
        .withColumn("horizon", F.least(F.greatest(F.floor(F.col("periods") / 4), F.lit(3)), F.lit(24)).cast("int"))
    top = j.orderBy(F.col("priority").desc(), F.col("confidence").desc(), "time_col", "target_col").limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("priority").desc(), F.col("confidence").desc(), "time_col", "target_col")
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "time_col", "target_col", "model", "freq", "periods", "horizon", "season", "priority", "confidence")


def recommend_charts(spark: SparkSession, df: DataFrame, numeric: Sequence[str], text: Sequence[str],
                     times: Sequence[str], profile: DataFrame, corr: DataFrame, distinct: DataFrame) -> DataFrame:
    """Three to five chart suggestions (type, x, y, priority), best first.

    Line: a time column and the first number (5). Bar: the category with 2 to 50
    values closest to 10, and the first number (4). Scatter: the most correlated
    pair (3). Box: the bar's category and the number with most IQR outliers (3).
    Histogram: the most skewed number (2). Heatmap: three or more numbers (2).
    Violin: as box (1). Inputs are the small per-column profiles."""
    prof = {r["column_name"]: r for r in profile.collect()}
    dist = {r["column_name"]: r["distinct"] for r in distinct.collect()}
    pairs = [r for r in corr.where((F.col("row_col") < F.col("col_col")) & F.col("r").isNotNull()).collect()]
    recs = []
    if times and numeric:
        recs.append(("line", times[0], numeric[0], 5))
    cats = sorted([c for c in text if 2 <= (dist.get(c) or 0) <= 50], key=lambda c: (abs(dist[c] - 10), c))
    if cats and numeric:
        recs.append(("bar", cats[0], numeric[0], 4))
    if pairs:
        best = max(pairs, key=lambda r: (abs(r["r"]), r["row_col"], r["col_col"]))
        recs.append(("scatter", best["row_col"], best["col_col"], 3))
    if cats and prof:
        y = max(prof, key=lambda c: (prof[c]["outliers_iqr"], c))
        recs.append(("box", cats[0], y, 3))
    if prof:
        y = max(prof, key=lambda c: (abs(prof[c]["skewness"]), c))
        recs.append(("histogram", y, None, 2))
    if len(numeric) >= 3:
        recs.append(("heatmap", None, None, 2))
    if cats and prof:
        recs.append(("violin", cats[0], max(prof, key=lambda c: (prof[c]["outliers_iqr"], c)), 1))
    recs = sorted(recs, key=lambda r: -r[3])[:5]
    rows = [(i + 1, t, x, y, p) for i, (t, x, y, p) in enumerate(recs)]
    return spark.createDataFrame(rows, "rank int, chart_type string, x string, y string, priority int")
