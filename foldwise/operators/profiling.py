"""Column profiling: completeness, value domains, spread, correlation, histograms.

Each profile is one aggregation pass (map-side combined) that returns a long
table with one row per column or column pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import col, nan_to_null, present, to_long
from foldwise.operators.ordered import running_sum
from foldwise.sources.tables import StoredTable


def _is_fractional(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _present(df: DataFrame, c: str):
    return present(col(c)) if _is_fractional(df, c) else col(c).isNotNull()


def completeness(df: DataFrame) -> DataFrame:
    """(column, data_type, non_null, total, share): values neither NULL nor NaN;
    empty strings count as present."""
    aggs = [F.count("*").alias("_total")] + [
        F.count_if(_present(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString())
                 .alias("data_type"), F.col(f"_n{i}").alias("non_null"))
        for i, c in enumerate(df.columns)])).alias("r")
    return one.select(rows, "_total").select(
        "r.column", "r.data_type", "r.non_null", F.col("_total").alias("total"),
        (F.col("r.non_null") / F.col("_total")).alias("share"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, total): the value domain of each column with row counts;
    NULL is one value. Values are rendered as text."""
    long = to_long(df, [], columns, cast="string")
    return long.groupBy("column", "value").agg(F.count("*").alias("total"))


def approx_distinct(df: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """(column, distinct): HyperLogLog++ estimates of distinct non-NULL values per
    column; columns estimated near or below ``exact_below`` are recounted exactly
    in a second pass, which is cheap precisely because they have few values."""
    # One sketch per column over a long (column, value-as-text) view: a narrow
    # grouped aggregate instead of one very wide sketch buffer per task. Text is
    # an injective rendering of every type here, and NaN is one value 'NaN'.
    long_all = to_long(df, [], df.columns, cast="string")
    est = {c: 0 for c in df.columns}
    est.update({r["column"]: r["d"] for r in long_all.groupBy("column").agg(
        F.approx_count_distinct("value", rsd).alias("d")).collect()})
    small = [c for c in df.columns if est[c] <= exact_below * 1.5]
    exact = {}
    if small:
        # Text renders every value of these types injectively, so one shuffle of
        # (column, value) pairs counts all small domains together.
        long = to_long(df, [], small, cast="string").filter(F.col("value").isNotNull())
        counted = long.distinct().groupBy("column").agg(F.count("*").alias("n")).collect()
        exact = {c: 0 for c in small}
        exact.update({r["column"]: r["n"] for r in counted})
    spark = df.sparkSession
    data = [(c, int(exact.get(c, est[c]))) for c in df.columns]
    return spark.createDataFrame(data, "column string, distinct bigint")


def column_std(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, n, std): population standard deviation over values that are
    neither NULL nor NaN."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(col(c).cast("double"))
        aggs += [F.count(v).alias(f"_n{i}"), F.stddev_pop(v).alias(f"_s{i}")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("n"), F.col(f"_s{i}").alias("std"))
        for i, c in enumerate(columns)])).alias("r")
    return one.select(rows).select("r.column", "r.n", "r.std")


def correlation_matrix(df: DataFrame, columns: Sequence[str],
                       targets: Sequence[str] | None = None) -> DataFrame:
    """(a, b, n, r) for every ordered pair, a = b included, over the rows where
    both values are present. r is NULL for n < 2 or a constant column. With
    ``targets`` only pairs that involve a target column are computed."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))
             if targets is None or columns[i] in targets or columns[j] in targets]
    values = [nan_to_null(col(c).cast("double")) for c in columns]
    # One row per input row and pair keeps the aggregation narrow (a few
    # aggregates keyed by pair) instead of one very wide aggregate.
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), values[i].alias("a"),
                 values[j].alias("b")) for i, j in pairs])).alias("_p")
    long = df.select(stacked).select("_p.*").filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    a, b = F.col("a"), F.col("b")
    varying = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    per = long.groupBy("i", "j").agg(
        F.count("*").alias("n"),
        F.when(varying, F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)))
        .alias("r"))
    r = F.when(F.isnan("r"), None).otherwise(F.col("r"))
    # least/greatest skip NULLs, so clamp only present values.
    r = F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(
        F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))))
    names = F.array(*[F.lit(c) for c in columns])
    frame = df.sparkSession.createDataFrame(pairs, "i int, j int")
    full = frame.join(per, ["i", "j"], "left").select(
        "i", "j", F.coalesce("n", F.lit(0)).alias("n"), r.alias("r"))
    mirrored = full.select(F.explode(F.array_distinct(F.array(
        F.struct(F.col("i").alias("x"), F.col("j").alias("y")),
        F.struct(F.col("j").alias("x"), F.col("i").alias("y"))))).alias("o"), "n", "r")
    return mirrored.select(names[F.col("o.x")].alias("a"), names[F.col("o.y")].alias("b"),
                           F.col("n").cast("long").alias("n"), "r")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """(bin, lower, upper, total): equal-width bins between the minimum and maximum
    of the present values, plus a row with bin NULL counting missing values."""
    v = col(column)
    stats = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    spark = df.sparkSession
    if lo is None:
        counts = df.agg(F.count("*").alias("t")).first()["t"]
        return spark.createDataFrame([(None, None, None, counts)],
                                     "bin int, lower double, upper double, total bigint")
    width = (hi - lo) / bins
    code = (F.lit(0) if width == 0 else
            F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))).cast("int")
    counted = df.select(F.when(v.isNotNull(), code).alias("bin")).groupBy("bin").agg(
        F.count("*").alias("total"))
    frame = spark.createDataFrame(
        [(b, lo + b * width, lo + (b + 1) * width) for b in range(bins)] + [(None, None, None)],
        "bin int, lower double, upper double")
    return frame.join(counted, frame["bin"].eqNullSafe(counted["bin"]), "left").select(
        frame["bin"], "lower", "upper", F.coalesce(counted["total"], F.lit(0)).cast("long")
        .alias("total"))


def invalid_cells(df: DataFrame, ids: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(ids..., column, value) for every negative or NaN cell; NULL is not reported."""
    long = to_long(df, ids, columns)
    return long.filter(F.isnan("value") | (F.col("value") < 0))


def donor_column(df: DataFrame, target: str, candidates: Sequence[str]) -> DataFrame:
    """(donor, r, n): among candidates with no missing value in any row, the one
    most correlated in absolute value with ``target``; ties to the earlier one."""
    t = nan_to_null(col(target).cast("double"))
    aggs = []
    for i, c in enumerate(candidates):
        x = col(c).cast("double")
        aggs += [F.count_if(~present(x)).alias(f"_m{i}"),
                 F.try_divide(F.covar_samp(F.when(t.isNotNull(), x), t),
                              F.stddev_samp(F.when(t.isNotNull(), x)) * F.stddev_samp(t))
                 .alias(f"_r{i}"),
                 F.count_if(t.isNotNull() & present(x)).alias(f"_n{i}")]
    row = df.agg(*aggs).first()
    best = None
    for i, c in enumerate(candidates):
        r = row[f"_r{i}"]
        if row[f"_m{i}"] != 0 or r is None or r != r:
            continue
        if best is None or abs(r) > abs(best[1]):
            best = (c, float(r), int(row[f"_n{i}"]))
    spark = df.sparkSession
    return spark.createDataFrame([best] if best else [], "donor string, r double, n bigint")


def distribution_shift(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far the columns of ``new`` differ from those of ``old``.

    Per column (``feature``): the shares of missing values and the means on both sides, and
    ``distance``, the greatest difference over all values x between the shares of present
    values up to x. A side without values has no mean and no distance. NaN is missing."""
    sides = {"train": old, "new": new}
    each = None
    for side, df in sides.items():
        cells = to_long(df, [], columns, name="feature").select("feature", nan_to_null(F.col("value")).alias("value"), F.lit(side).alias("side"))
        each = cells if each is None else each.unionByName(cells)
    counts = StoredTable(each.groupBy("feature", "value").agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides]), "value-counts").rows
    known = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(*[x for side in sides for x in (
        F.sum(F.when(known, F.col(side)).otherwise(0)).alias(f"n_{side}"),
        F.try_divide(F.sum(F.when(~known, F.col(side)).otherwise(0)), F.sum(side)).alias(f"missing_{side}"),
        F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(F.when(known, F.col(side)))).alias(f"mean_{side}"))])
    # The differences of a column's shares add up to zero, so one running sum serves all columns.
    both = counts.where(known).join(F.broadcast(totals.where("n_train > 0 AND n_new > 0")), "feature").select(
        "feature", "value", (F.col("train") / F.col("n_train") - F.col("new") / F.col("n_new")).alias("share"))
    apart = running_sum(both, ["feature", "value"], "share", "apart").groupBy("feature").agg(F.max(F.abs("apart")).alias("distance"))
    return totals.join(apart, "feature", "left").select("feature", "missing_train", "missing_new", "mean_train", "mean_new", "distance")
