"""Helpers for quoting arbitrary column names, hashing rows and selecting columns by type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

FLOATING_TYPES = (FloatType, DoubleType)


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, so it can contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.expr(quoted(name))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns to give a tie-breaker that is deterministic across runs and task retries."""
    return F.xxhash64(*_hashable_columns(df))


def row_digest(df: DataFrame) -> Column:
    """Return a null-aware 128-bit digest of the whole row as a struct of `high` and `low`."""
    inputs = [*(named(name).isNull() for name in df.columns), *_hashable_columns(df)]
    return F.struct(
        *(F.xxhash64(F.lit(field), *inputs).alias(field) for field in ("high", "low"))
    )


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting maps and variants to string because Spark cannot hash them."""
    return [
        (
            named(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else named(name)
        )
        for name, dtype in df.dtypes
    ]


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType)


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string and boolean columns."""
    return columns_of_type(df, StringType, BooleanType)
