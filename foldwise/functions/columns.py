"""Column-expression helpers shared by every operator.

Everything here builds JVM-side ``Column`` expressions, so callers stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Small constant added to denominators by the second-order features and the
# booster's similarity and leaf formulas.
EPS = 1e-5


def col(name: str) -> Column:
    """A column reference that tolerates ``&``, ``*``, spaces and dots in names."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def present(c: Column) -> Column:
    """True when a value is neither NULL nor NaN (only meaningful for numbers)."""
    return c.isNotNull() & ~F.isnan(c)


def valid_age(c: Column, low: float = 0.0, high: float = 100.0) -> Column:
    """Ages that are NaN or outside ``low < age <= high`` count as missing."""
    return F.when(present(c) & (c > low) & (c <= high), c).cast("double")


def hash32(salt: str, value: Column) -> Column:
    """Portable 32-bit hash: the first 8 hex digits of md5('salt:value') as a long.

    The same value is computable in plain SQL engines, which makes sampling and
    splitting reproducible outside Spark.
    """
    text = F.concat(F.lit(salt + ":"), value.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def unit_hash(salt: str, value: Column) -> Column:
    """A uniform number in [0, 1) derived from ``hash32``."""
    return hash32(salt, value) / F.lit(float(2**32))


def safe_div(a: Column, b: Column) -> Column:
    """Division that gives NULL instead of failing on a zero denominator."""
    return F.try_divide(a, b)


def qualify(df: DataFrame, names: Iterable[str]) -> list[Column]:
    return [col(n) for n in names]


def type_name(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")


def to_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
            name: str = "column", value: str = "value",
            cast: str | None = "double") -> DataFrame:
    """Unpivot ``columns`` into (name, value) rows, keeping the ``ids`` columns."""
    vals = [col(c).cast(cast) if cast else col(c) for c in columns]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), v.alias(value)) for c, v in zip(columns, vals)
    ])).alias("_kv")
    return df.select(*qualify(df, ids), stacked).select(*qualify(df, ids), f"_kv.{name}", f"_kv.{value}")
