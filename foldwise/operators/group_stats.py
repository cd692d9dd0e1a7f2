"""Group statistics: per-key statistics of numeric and categorical columns,
attached to rows by a lookup join.

Scale design. A key may hold a third of all rows, so rows are never gathered
per key. The input is first reduced to ``(key, column, value, count)`` (a
map-side combined aggregation whose shuffle is spread by value, not by key).
Every statistic is then computed from that much smaller table: moments about
the group mean in two passes (numerically stable), exact percentiles by selection
from values sorted over all tasks, and distinct counts as row counts. No task holds
a group's rows or values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import EPS, col, nan_to_null
from foldwise.operators.percentiles import group_percentiles
from foldwise.sources.tables import StoredTable

NUM_STATS = ("mean", "var", "max", "min", "skew", "median")
CAT_STATS = ("mean", "var", "max", "min", "median", "count", "nunique")
QUARTILES = ("q1", "q2")
EXTENSION_BASE = ("mean", "var", "median", "q1", "q2")


def key_name(keys: Sequence[str]) -> str:
    """Name of a (possibly composite) key inside generated column names:
    ``pclass`` or ``pclass_embarked``."""
    return "_".join(keys)


def stat_name(column: str, keys: Sequence[str], stat: str) -> str:
    return f"{column}_{key_name(keys)}_{stat}"


def value_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 weight: str | None = None) -> DataFrame:
    """(keys..., column, value, n): the map-side combined reduction every statistic
    is computed from. NaN counts as missing; rows with a NULL key are dropped,
    they belong to no group. ``weight`` optionally carries a row multiplicity."""
    keyed = df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)) if keys
                      else F.lit(True))
    w = col(weight).cast("long") if weight else F.lit(1).cast("long")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), nan_to_null(col(c).cast("double")).alias("value"))
        for c in columns])).alias("_kv")
    long = keyed.select(*[col(k) for k in keys], w.alias("_w"), stacked).select(
        *[col(k) for k in keys], "_w", "_kv.column", "_kv.value")
    return long.groupBy(*[col(k) for k in keys], "column", "value").agg(F.sum("_w").alias("n"))


def _skew(n: Column, m2: Column, m3: Column, lo: Column, hi: Column) -> Column:
    """Bias-corrected sample skewness from central sums; NULL for n < 3, 0 for a
    constant group."""
    g1 = (m3 / n) / F.pow(m2 / n, F.lit(1.5))
    corrected = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return (F.when(n < 3, F.lit(None))
            .when(lo == hi, F.lit(0.0))
            .otherwise(corrected))


def stats_long(counts: DataFrame, keys: Sequence[str], stats: Sequence[str], few_values: bool = False) -> DataFrame:
    """Statistics per (keys..., column) from ``value_counts`` output. With ``few_values``, for
    columns of a known small range such as a label, a group's values are sorted where they
    are; otherwise they may span many tasks."""
    k = [col(c) for c in keys] + [F.col("column")]
    present_ = counts.filter(F.col("value").isNotNull())
    first = present_.groupBy(*k).agg(
        F.sum("n").alias("_cnt"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("_mean"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
        F.count("*").alias("_nunique"))
    out = first
    if any(s in stats for s in ("var", "skew", "std")):
        centred = present_.join(first.select(*keys, "column", "_mean"), [*keys, "column"])
        d = F.col("value") - F.col("_mean")
        second = centred.groupBy(*k).agg(
            F.sum(d * d * F.col("n")).alias("_m2"), F.sum(d * d * d * F.col("n")).alias("_m3"))
        out = out.join(second, [*keys, "column"], "left")
    pct = [p for s, p in (("q1", 0.25), ("median", 0.5), ("q2", 0.75)) if s in stats]
    if pct:
        if few_values:
            third = present_.groupBy(*k).agg(
                F.percentile(F.col("value"), F.array(*[F.lit(p) for p in pct]), F.col("n")).alias("_pct"))
        else:
            third = group_percentiles(present_, [*keys, "column"], pct).withColumnRenamed("percentiles", "_pct")
        out = out.join(third, [*keys, "column"], "left")
    cnt = F.col("_cnt").cast("double")
    cols = {}
    for s in stats:
        if s == "mean":
            cols[s] = F.col("_mean")
        elif s == "var":
            cols[s] = F.when(cnt >= 2, F.col("_m2") / (cnt - 1))
        elif s == "std":
            cols[s] = F.when(cnt >= 2, F.sqrt(F.col("_m2") / (cnt - 1)))
        elif s == "max":
            cols[s] = F.col("_max")
        elif s == "min":
            cols[s] = F.col("_min")
        elif s == "skew":
            cols[s] = _skew(cnt, F.col("_m2"), F.col("_m3"), F.col("_min"), F.col("_max"))
        elif s == "count":
            cols[s] = F.col("_cnt")
        elif s == "nunique":
            cols[s] = F.col("_nunique")
        elif s in ("q1", "median", "q2"):
            cols[s] = F.col("_pct")[pct.index({"q1": 0.25, "median": 0.5, "q2": 0.75}[s])]
        else:
            raise ValueError(f"unknown statistic {s!r}")
    return out.select(*keys, "column", *[c.alias(s) for s, c in cols.items()])


def extension_columns(column: str, keys: Sequence[str], key_value: Column | None,
                      base: dict[str, Column]) -> dict[str, Column]:
    """The nine second-order features of one column; ratios, differences and the
    z-score use ``key_value`` (the key's own value) and are omitted for
    composite keys where no single key value exists."""
    kn = key_name(keys)
    mean, var, med = base["mean"], base["var"], base["median"]
    q1, q2 = base["q1"], base["q2"]
    e = F.lit(EPS)
    sd = F.sqrt(var)
    out = {}
    if key_value is not None:
        K = key_value.cast("double")
        out[f"{column}_dive1_{column}_{kn}_mean"] = K / (mean + e)
        out[f"{column}_dive2_{column}_{kn}_median"] = K / (med + e)
        out[f"{column}_minus1_{column}_{kn}_mean"] = K - mean
        out[f"{column}_minus2_{column}_{kn}_median"] = K - med
        out[f"{column}_norm_{kn}"] = (K - mean) / (sd + e)
    out[f"{column}_gap_{kn}"] = q2 - q1
    out[f"{column}_mag1_{kn}"] = med - mean
    out[f"{column}_mag2_{kn}"] = med / (mean + e)
    out[f"{column}_cv_{kn}"] = sd / (mean + e)
    return out


@dataclass
class GroupStatsSpec:
    """Which statistics to compute for which columns under which key. The extension compares
    with the key's value, or with ``own_value`` each row's own value of the column."""

    keys: list[str]
    numeric: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)
    num_stats: Sequence[str] = NUM_STATS
    cat_stats: Sequence[str] = CAT_STATS
    quartiles: bool = True
    extension: bool = False
    own_value: bool = False
    keep_types: bool = True

    def stats_for(self, column: str) -> list[str]:
        base = list(self.num_stats if column in self.numeric else self.cat_stats)
        if self.quartiles:
            base += [q for q in QUARTILES if q not in base]
        if self.extension:
            base += [s for s in EXTENSION_BASE if s not in base]
        return base

    def output_names(self) -> list[str]:
        names = []
        for c in self.numeric + self.categorical:
            names += [stat_name(c, self.keys, s) for s in self.stats_for(c)]
        return names


def group_lookup(df: DataFrame, spec: GroupStatsSpec, weight: str | None = None) -> DataFrame:
    """One row per key value present in ``df`` with every requested statistic,
    named ``{column}_{key}_{stat}`` (a composite key is written ``k1&k2``).

    Extension features that need the key's value are not in the lookup; they are
    computed at attach time from the row's key (see ``attach``)."""
    columns = spec.numeric + spec.categorical
    all_stats = sorted({s for c in columns for s in spec.stats_for(c)},
                       key=lambda s: (NUM_STATS + CAT_STATS + QUARTILES).index(s)
                       if s in NUM_STATS + CAT_STATS + QUARTILES else 99)
    counts = StoredTable(value_counts(df, spec.keys, columns, weight), "value-counts").rows
    long = stats_long(counts, spec.keys, all_stats)
    keys_present = df.select(*[col(k) for k in spec.keys]).dropna().distinct()
    pivots = []
    for c in columns:
        pivots += [F.max(F.when(F.col("column") == c, F.col(s))).alias(stat_name(c, spec.keys, s))
                   for s in spec.stats_for(c)]
    wide = long.groupBy(*[col(k) for k in spec.keys]).agg(*pivots)
    wide = keys_present.join(wide, spec.keys, "left")
    casts = []
    for c in columns:
        for s in spec.stats_for(c):
            name = stat_name(c, spec.keys, s)
            if spec.keep_types and s in ("max", "min"):
                casts.append(col(name).cast(df.schema[c].dataType).alias(name))
            elif s in ("count", "nunique"):
                casts.append(F.coalesce(col(name), F.lit(0)).cast("long").alias(name))
            else:
                casts.append(col(name).cast("double").alias(name))
    return wide.select(*[col(k) for k in spec.keys], *casts)


def with_extension(lookup: DataFrame, spec: GroupStatsSpec, key_value: Column | None) -> list[Column]:
    cols = []
    for c in spec.numeric + spec.categorical:
        base = {s: col(stat_name(c, spec.keys, s)) for s in EXTENSION_BASE}
        value = nan_to_null(col(c).cast("double")) if spec.own_value else key_value
        for name, expr in extension_columns(c, spec.keys, value, base).items():
            cols.append(expr.alias(name))
    return cols


def attach(rows: DataFrame, lookup: DataFrame, spec: GroupStatsSpec) -> DataFrame:
    """Left-joins the lookup on the key columns (NULL keys find no group) and adds
    the extension features when requested. Adaptive execution broadcasts the
    lookup when its measured size is small and shuffles otherwise."""
    joined = rows.join(lookup, spec.keys, "left")
    if not spec.extension:
        return joined
    key_value = col(spec.keys[0]) if len(spec.keys) == 1 else None
    return joined.select("*", *with_extension(lookup, spec, key_value))


@dataclass
class GroupStatsModel:
    """A fitted lookup: apply it unchanged to training and new rows."""

    spec: GroupStatsSpec
    lookup: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        return attach(rows, self.lookup, self.spec)

    @property
    def feature_names(self) -> list[str]:
        names = self.spec.output_names()
        if self.spec.extension:
            key_value = col(self.spec.keys[0]) if len(self.spec.keys) == 1 or self.spec.own_value else None
            for c in self.spec.numeric + self.spec.categorical:
                base = {s: F.lit(0.0) for s in EXTENSION_BASE}
                names += [n for n in extension_columns(c, self.spec.keys, key_value, base)
                          if n not in names]
        return names


def fit_group_stats(df: DataFrame, spec: GroupStatsSpec) -> GroupStatsModel:
    """Computes the lookup now and stores it: it has one row per key value,
    and later plans read it instead of repeating the aggregation."""
    return GroupStatsModel(spec, StoredTable(group_lookup(df, spec), "group-statistics").rows)


def transfer_by_key(train: DataFrame, rows: DataFrame, keys: Sequence[str],
                    features: Sequence[str]) -> DataFrame:
    """Averages training ``features`` per key and attaches them to ``rows``; an
    unseen key gives NULL."""
    means = train.groupBy(*[col(k) for k in keys]).agg(
        *[F.avg(nan_to_null(col(f).cast("double"))).alias(f) for f in features])
    return rows.join(means, list(keys), "left")
