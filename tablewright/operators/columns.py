"""Column names and column kinds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.functions.names import clean_name, unique_names
from tablewright.functions.values import columns_of_kind, q, value_of


def clean_column_names(df: DataFrame) -> DataFrame:
    """Trim names, turn newlines, tabs and underscores into spaces, title-case; then make them unique."""
    return df.toDF(*unique_names([clean_name(c) for c in df.columns]))


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Rename repeated names (ignoring case) to name_1, name_2, ... by position."""
    return df.toDF(*unique_names(df.columns))


def select_by_kind(df: DataFrame, kind: str = "number") -> DataFrame:
    """Only the columns of one kind (number, datetime or string), in table order; NaN becomes NULL."""
    return df.select([value_of(df, c).alias(c) for c in columns_of_kind(df, kind)])


def resolve_column(df: DataFrame, ref: int | str | None) -> str | None:
    """A column by position, else exact name, else the first name that starts with ``ref``."""
    if ref is None:
        return None
    if isinstance(ref, int) or (isinstance(ref, str) and ref.lstrip("-").isdigit()):
        i = int(ref)
        return df.columns[i] if -len(df.columns) <= i < len(df.columns) else None
    if ref in df.columns:
        return ref
    for c in df.columns:
        if c.startswith(ref):
            return c
    return None


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select([q(c) for c in names])
