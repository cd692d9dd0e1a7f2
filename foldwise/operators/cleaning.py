"""Cleaning and imputation: recoding, equal-width binning and four fill strategies.

Fitted operators follow one pattern: ``fit_*`` runs a small aggregation and
returns plain Python values (edges, a fill value); the matching apply step is a
lazy projection, so training and new rows are transformed identically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import col, nan_to_null, present, to_long
from foldwise.operators.ordered import forward_fill


def recode(c: Column, mapping: Mapping[object, int]) -> Column:
    """Exact-match recoding; values outside ``mapping`` and NULL give NULL."""
    expr = None
    for value, code in mapping.items():
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None)).cast("int")


@dataclass(frozen=True)
class BinEdges:
    """Right-closed equal-width bins e_0 < ... < e_k; a value v is in bin i when
    e_i < v <= e_{i+1}."""

    edges: tuple[float, ...]

    @property
    def bins(self) -> int:
        return len(self.edges) - 1

    def code(self, c: Column, guard: bool = False) -> Column:
        """Bin code = the number of inner edges strictly below the value.

        With ``guard`` a value at or below e_0 or above e_k gives NULL."""
        inner = self.edges[1:-1]
        code = sum((F.when(c > F.lit(e), 1).otherwise(0) for e in inner), F.lit(0))
        out = F.when(c.isNotNull(), code)
        if guard:
            out = F.when((c > F.lit(self.edges[0])) & (c <= F.lit(self.edges[-1])), out)
        return out.cast("int")


def equal_width_edges(low: float | None, high: float | None, bins: int = 5) -> BinEdges | None:
    """Edges of ``bins`` equal-width bins over [low, high]; the lowest edge is moved
    down by 0.1% of the range. A constant column is widened by 0.1% each way."""
    if low is None or high is None:
        return None
    if high == low:
        span = 0.001 * abs(low)
        lo, hi = low - span, high + span
        step = (hi - lo) / bins
        return BinEdges(tuple([lo + i * step for i in range(bins)] + [hi]))
    step = (high - low) / bins
    edges = [low + i * step for i in range(bins)] + [high]
    edges[0] = low - 0.001 * (high - low)
    return BinEdges(tuple(edges))


def fit_equal_width(df: DataFrame, column: str, bins: int = 5) -> BinEdges | None:
    """Fits the edges from the minimum and maximum of the non-NULL values."""
    row = df.agg(F.min(col(column)).alias("lo"), F.max(col(column)).alias("hi")).first()
    return equal_width_edges(row["lo"], row["hi"], bins)


def fit_mode(df: DataFrame, column: str):
    """Most frequent non-NULL value, the lowest on ties."""
    return fit_modes(df, [column])[column]


def fit_modes(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> dict[str, object]:
    """``fit_mode`` for several numeric columns in one pass, from counts per value: no task
    holds a column's values. ``weight`` optionally carries a row multiplicity."""
    counts = to_long(df, [weight] if weight else [], columns).where("value IS NOT NULL").groupBy("column", "value").agg(
        (F.sum(weight) if weight else F.count("*")).alias("n"))
    top = {r["column"]: r["value"] for r in counts.groupBy("column").agg(
        F.min_by("value", F.struct(-F.col("n"), "value")).alias("value")).collect()}
    whole = {c for c in columns if isinstance(df.schema[c].dataType, T.IntegralType)}
    return {c: int(top[c]) if c in whole and c in top else top.get(c) for c in columns}


def fit_mean(df: DataFrame, column: str) -> float | None:
    """Mean over values that are neither NULL nor NaN."""
    c = col(column)
    return df.agg(F.avg(F.when(present(c), c)).alias("m")).first()["m"]


def fill_value(c: Column, value, treat_nan: bool = False) -> Column:
    """Replaces NULL (and NaN when ``treat_nan``) with a fitted constant."""
    base = nan_to_null(c) if treat_nan else c
    return F.coalesce(base, F.lit(value)) if value is not None else base


def constant_fill(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """NULL and NaN in the listed numeric columns become ``value``."""
    targets = set(columns)
    return df.select(*[
        (F.coalesce(nan_to_null(col(c)), F.lit(value)).cast(df.schema[c].dataType).alias(c)
         if c in targets else col(c)) for c in df.columns])


def hot_deck_fill(df: DataFrame, column: str, order: Sequence[str], out: str,
                  partitions: int | None = None) -> DataFrame:
    """Sequential hot-deck: a NULL takes the nearest earlier non-NULL value in
    ``order``; a leading gap takes the first non-NULL value."""
    return forward_fill(df, column, order, out, backfill_leading=True, partitions=partitions)


def donor_fill(rows: DataFrame, donors: DataFrame, value: str, key: str, order: str,
               out: str) -> DataFrame:
    """Fills a NULL/NaN ``value`` from the donor with the greatest ``order`` among
    donors of the same ``key``, else from the donor with the greatest ``order``.

    The per-key donor table has one row per key value and the overall donor is
    one row, so both joins are lookups."""
    usable = donors.filter(present(col(value)))
    per_key = usable.groupBy(col(key).alias(key)).agg(
        F.max_by(col(value), col(order)).alias("_by_key"))
    overall = usable.agg(F.max_by(col(value), col(order)).alias("v")).first()["v"]
    filled = F.when(present(col(value)), col(value)).otherwise(
        F.coalesce(F.col("_by_key"), F.lit(overall).cast(donors.schema[value].dataType)))
    return rows.join(per_key, key, "left").withColumn(out, filled).drop("_by_key")
