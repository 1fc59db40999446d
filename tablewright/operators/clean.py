"""Cleaning: fills, dropping gaps and duplicates, sorting and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.values import display_text, is_missing, kind_of, q, value_of
from tablewright.operators.ranges import fill_along
from tablewright.runtime import written


def _columns_with_gaps(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Names of the columns holding a missing cell; one aggregate, one row back."""
    if not columns:
        return set()
    row = df.agg(*[F.max(is_missing(df, c).cast("int")).alias(f"m{i}") for i, c in enumerate(columns)]).collect()[0]
    return {c for i, c in enumerate(columns) if row[f"m{i}"] == 1}


def fill_label(df: DataFrame, label: str = "N/A", subset: Sequence[str] | None = None) -> DataFrame:
    """Missing cells become ``label``. Only the columns that had a gap turn into text
    (numbers as their text form, booleans True/False, timestamps yyyy-MM-dd HH:mm:ss)."""
    cols = list(subset) if subset is not None else df.columns
    gaps = _columns_with_gaps(df, cols)
    return df.select([F.coalesce(display_text(df, c), F.lit(label)).alias(c) if c in gaps else q(c)
                      for c in df.columns])


def fill_zero(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Missing cells become 0. Numeric columns keep their type; other columns with a
    gap become text holding "0" where a cell was missing."""
    cols = list(subset) if subset is not None else df.columns
    other = [c for c in cols if kind_of(df.schema[c].dataType) != "number"]
    gaps = _columns_with_gaps(df, other)
    out = []
    for c in df.columns:
        dtype = df.schema[c].dataType
        if c in cols and kind_of(dtype) == "number":
            out.append(F.coalesce(value_of(df, c), F.lit(0).cast(dtype)).alias(c))
        elif c in gaps:
            out.append(F.coalesce(display_text(df, c), F.lit("0")).alias(c))
        else:
            out.append(q(c))
    return df.select(out)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value (not NULL, not NaN) in every chosen column."""
    cond = None
    for c in columns:
        part = ~is_missing(df, c)
        cond = part if cond is None else cond & part
    return df.where(cond) if cond is not None else df


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row, NULL equal to NULL and NaN equal to NaN; NaN returned as NULL.

    The distinct is a hash aggregate with a map-side phase, so a row repeated
    very often is combined before the shuffle."""
    clean = df.select([value_of(df, c).alias(c) for c in df.columns])
    return clean.dropDuplicates()


def label_key(c: Column) -> Column:
    """What variants of a label share: no outer white space, single spaces inside, lower case.
    White space is whatever Unicode says it is, no-break spaces included."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def unify_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every text in ``columns`` in the spelling that most rows have among its variants (see ``label_key``),
    each column by itself; if tied, the smallest in code-point order. Missing texts stay missing."""
    cells = F.inline(F.array(*[F.struct(F.lit(i).alias("column"), q(c).alias("text")) for i, c in enumerate(columns)]))
    spellings = df.select(cells).where("text is not null").groupBy("column", "text").agg(F.count("*").alias("n"))
    spellings = spellings.withColumn("key", label_key(F.col("text")))
    usual = spellings.groupBy("column", "key").agg(F.min(F.struct(-F.col("n"), "text")).getField("text").alias("usual"))
    # Written out, so that Spark knows the size and sends the changes to the rows only where they are few.
    changes = written(spellings.join(usual, ["column", "key"]).where("text != usual").select("column", "text", "usual"), "spellings")
    for i, c in enumerate(columns):
        own = changes.where(F.col("column") == i).select(F.col("text").alias("__text"), F.col("usual").alias("__usual"))
        df = df.join(own, q(c) == F.col("__text"), "left").withColumn(c, F.coalesce("__usual", q(c))).drop("__text", "__usual")
    return df


def _order_key(df: DataFrame, name: str, descending: bool = False, nulls_last: bool = False) -> Column:
    v = value_of(df, name)
    if descending:
        return v.desc_nulls_last() if nulls_last else v.desc_nulls_first()
    return v.asc_nulls_last() if nulls_last else v.asc_nulls_first()


def total_order(df: DataFrame, first: Sequence[str]) -> list[Column]:
    """``first`` ascending, then every other column in table order, NULLs first, so
    only rows equal in every column tie."""
    rest = [c for c in df.columns if c not in first]
    return [_order_key(df, c) for c in list(first) + rest
            if not isinstance(df.schema[c].dataType, (T.MapType,))]


def sort_rows(df: DataFrame, by: str, ascending: bool = True, tie_break: Sequence[str] = ()) -> DataFrame:
    """All rows sorted by one column with missing values last in both directions;
    ties broken by ``tie_break`` then the other columns. A range-partitioned sort."""
    key = _order_key(df, by, descending=not ascending, nulls_last=True)
    return df.orderBy(key, *total_order(df, [c for c in tie_break if c != by]))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (then the other columns).
    Planned as a per-partition top-n, never a full sort."""
    return df.orderBy(*total_order(df, order_by)).limit(n)


def fill_forward(df: DataFrame, columns: Sequence[str], order_by: Sequence[Column], partition_by: Sequence[str] = ()) -> DataFrame:
    """Missing cells take the nearest earlier present value; leading gaps stay.

    Order is ascending with NULLs first. With ``partition_by`` nothing crosses from one key to another."""
    return fill_along(df, columns, order_by, partition_by)


def fill_backward(df: DataFrame, columns: Sequence[str], order_by: Sequence[Column], partition_by: Sequence[str] = ()) -> DataFrame:
    """Missing cells take the nearest later present value; trailing gaps stay. Otherwise as ``fill_forward``."""
    return fill_along(df, columns, order_by, partition_by, forward=False)
