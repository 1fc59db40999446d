"""Missing values, kinds of columns and rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


def q(name: str) -> Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def kind_of(dtype: T.DataType) -> str:
    """The three kinds the profiles know: number, datetime, string (booleans are strings)."""
    if isinstance(dtype, T.BooleanType):
        return "string"
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, TEMPORAL):
        return "datetime"
    return "string"


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == kind]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_kind(df, "number")


def text_columns(df: DataFrame) -> list[str]:
    """String-typed columns only; booleans and other types are left out."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOATING)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that there is one notion of missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def value_of(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL when it is floating point."""
    return nan_to_null(q(name)) if is_floating(df, name) else q(name)


def without_nans(df: DataFrame) -> DataFrame:
    """Every floating column with NaN replaced by NULL; names and order unchanged."""
    return df.select([value_of(df, f.name).alias(f.name) for f in df.schema.fields])


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating column."""
    c = q(name)
    return (c.isNull() | F.isnan(c)) if is_floating(df, name) else c.isNull()


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals as numpy does: scale, round to nearest with ties to even, unscale."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def quality_score(missing_pct: Column, duplicate_pct: Column) -> Column:
    """max(0, 100 - 0.5 missing% - 0.3 duplicate%), to one decimal, half to even; NULL if either is."""
    raw = F.lit(100.0) - F.lit(0.5) * missing_pct - F.lit(0.3) * duplicate_pct
    return F.when(raw.isNotNull(), round_half_even(F.greatest(raw, F.lit(0.0)), 1))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole, NULL when whole is zero or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def bool_text(c: Column) -> Column:
    """Booleans written as True and False."""
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def display_text(df: DataFrame, name: str) -> Column:
    """The text form of a cell: booleans True/False, timestamps yyyy-MM-dd HH:mm:ss."""
    dtype = df.schema[name].dataType
    c = q(name)
    if isinstance(dtype, T.BooleanType):
        return bool_text(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # A cast writes wall-clock times as they are; date_format moves those that the session zone skips.
        return F.substring(c.cast("string"), 1, 19)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, FLOATING):
        return nan_to_null(c).cast("string")
    return c.cast("string")
