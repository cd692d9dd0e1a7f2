"""Feature scoring and selection against a class label.

Every score is computed from a long ``(feature, value, label)`` view reduced by
grouping, so one pass scores any number of features and the per-feature work is
bounded by the number of distinct values. Score tables hold one row per feature;
p-values are finished there. With ``weight``, each row stands for as many equal ones as
that column says, so rows can be counted before they are scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import col, nan_to_null, to_long
from foldwise.functions.special import chi2_p_value, digamma, f_p_value
from foldwise.operators.ordered import running_sum

#: Neighbouring rows that are looked up together.
BLOCK = 10_000


def _long(df: DataFrame, features: Sequence[str], label: str, weight: str | None = None) -> DataFrame:
    long = to_long(df, [label, weight] if weight else [label], features, name="feature", value="x")
    return long.withColumn("x", nan_to_null(F.col("x"))).withColumnRenamed(label, "y")


def _spread(long: DataFrame, by: Sequence[str], weight: str | None) -> DataFrame:
    """(by..., n_c, mean_c, var_c, lo, hi): rows, mean, population variance and range of x."""
    ends = [F.min("x").alias("lo"), F.max("x").alias("hi")]
    if not weight:
        return long.groupBy(*by).agg(F.count("*").alias("n_c"), F.avg("x").alias("mean_c"), F.var_pop("x").alias("var_c"), *ends)
    n = F.sum(F.when(F.col("x").isNotNull(), col(weight)))
    first = long.groupBy(*by).agg(F.sum(weight).alias("n_c"), F.try_divide(F.sum(F.col("x") * col(weight)), n).alias("mean_c"), *ends)
    distance = F.pow(F.col("x") - F.col("mean_c"), 2)
    second = long.join(first.select(*by, "mean_c"), list(by)).groupBy(*by).agg(F.try_divide(F.sum(distance * col(weight)), n).alias("var_c"))
    return first.join(second, list(by))


def _ordered(scores: DataFrame, features: Sequence[str]) -> DataFrame:
    pos = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    return scores.withColumn("_pos", pos[F.col("feature")]).orderBy("_pos").drop("_pos")


def variance_scores(df: DataFrame, features: Sequence[str], threshold: float = 0.0, weight: str | None = None) -> DataFrame:
    """(feature, position, variance, kept): population variance ignoring missing values;
    kept when above ``threshold`` (a constant feature is never kept). ``position`` is the
    feature's place in ``features``, from 0."""
    long = to_long(df, [weight] if weight else [], features, name="feature", value="x").withColumn(
        "x", nan_to_null(F.col("x")))
    out = _spread(long, ["feature"], weight).withColumnRenamed("var_c", "variance")
    kept = (F.col("variance") > threshold) & (F.col("lo") != F.col("hi"))
    place = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    return _ordered(out.select("feature", place[F.col("feature")].alias("position"), "variance",
                               F.coalesce(kept, F.lit(False)).alias("kept")), features)


def chi2_scores(df: DataFrame, features: Sequence[str], label: str, alpha: float = 0.01,
                allow_negative: bool = False, weight: str | None = None) -> DataFrame:
    """(feature, chi2, p_value, kept): count-style chi-squared of a non-negative
    feature against the classes: O_c = sum of x in class c, E_c = (n_c / n) * sum x.
    A negative value fails the job unless ``allow_negative`` (then NULL scores)."""
    long = _long(df, features, label, weight).filter(F.col("y").isNotNull())
    n = col(weight) if weight else F.lit(1)
    per_class = long.groupBy("feature", "y").agg(
        F.sum(F.coalesce("x", F.lit(0.0)) * n).alias("obs"), F.sum(n).alias("n_c"),
        F.min("x").alias("_min"))
    w = Window.partitionBy("feature")
    expected = (F.col("n_c") / F.sum("n_c").over(w)) * F.sum("obs").over(w)
    terms = per_class.select(
        "feature", F.try_divide(F.pow(F.col("obs") - expected, 2), expected).alias("term"),
        F.min("_min").over(w).alias("fmin"), F.sum("obs").over(w).alias("total"))
    scores = terms.groupBy("feature").agg(
        F.sum("term").alias("chi2"), F.min("fmin").alias("fmin"), F.first("total").alias("total"),
        F.count("*").alias("classes"))
    if not allow_negative:
        bad = [r["feature"] for r in scores.filter(F.col("fmin") < 0).select("feature").collect()]
        if bad:
            raise ValueError(f"chi-squared needs non-negative features; negative values in {bad}")
    chi2 = F.when((F.col("fmin") >= 0) & (F.col("total") != 0), F.col("chi2"))
    p = F.when(chi2.isNotNull(), chi2_p_value(chi2, (F.col("classes") - 1).cast("double")))
    out = scores.select("feature", chi2.alias("chi2"), p.alias("p_value")).select(
        "feature", "chi2", "p_value",
        F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("kept"))
    return _ordered(out, features)


def anova_scores(df: DataFrame, features: Sequence[str], label: str,
                 alpha: float = 0.01, weight: str | None = None) -> DataFrame:
    """(feature, f, p_value, kept): one-way ANOVA across the label's classes."""
    long = _long(df, features, label, weight).filter(F.col("y").isNotNull() & F.col("x").isNotNull())
    per_class = _spread(long, ["feature", "y"], weight)
    w = Window.partitionBy("feature")
    n = F.sum("n_c").over(w)
    grand = F.sum(F.col("mean_c") * F.col("n_c")).over(w) / n
    parts = per_class.select(
        "feature", "n_c", "lo", "hi",
        (F.col("n_c") * F.pow(F.col("mean_c") - grand, 2)).alias("ssb"),
        (F.col("n_c") * F.col("var_c")).alias("ssw"))
    agg = parts.groupBy("feature").agg(
        F.sum("ssb").alias("ssb"), F.sum("ssw").alias("ssw"), F.sum("n_c").alias("n"),
        F.count("*").alias("c"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.max(F.col("hi") - F.col("lo")).alias("spread"))
    d1 = (F.col("c") - 1).cast("double")
    d2 = (F.col("n") - F.col("c")).cast("double")
    constant = F.col("lo") == F.col("hi")
    within_zero = F.col("spread") == 0
    usable = ~constant & (d1 > 0) & (d2 > 0)
    f = F.when(usable & ~within_zero, (F.col("ssb") / d1) / (F.col("ssw") / d2))
    p = (F.when(f.isNotNull(), f_p_value(f, d1, d2))
         .when(usable & within_zero, F.lit(0.0)))
    out = agg.select("feature", f.alias("f"), p.alias("p_value"))
    return _ordered(out.withColumn("kept", F.coalesce(F.col("p_value") < alpha, F.lit(False))),
                    features)


def mutual_info_discrete(df: DataFrame, features: Sequence[str], label: str, weight: str | None = None) -> DataFrame:
    """(feature, mi): plug-in mutual information in nats, each distinct value (NULL
    included) a category."""
    long = _long(df, features, label, weight).filter(F.col("y").isNotNull())
    def entropy_part(by: list[str]) -> DataFrame:
        """Sum of n ln n over the groups of each feature, which adds up task by task."""
        counts = joint.groupBy("feature", *by).agg(F.sum("n").alias("n"))
        return counts.groupBy("feature").agg(F.sum(F.col("n") * F.log("n")).alias("_".join(["s", *by])), F.sum("n").alias("n"))

    joint = long.groupBy("feature", "x", "y").agg((F.sum(weight) if weight else F.count("*")).alias("n"))
    out = entropy_part(["x", "y"])
    for by in (["x"], ["y"]):
        out = out.join(entropy_part(by).drop("n"), "feature")
    mi = (F.col("s_x_y") - F.col("s_x") - F.col("s_y")) / F.col("n") + F.log("n")
    return _ordered(out.select("feature", F.greatest(mi, F.lit(0.0)).alias("mi")), features)


def mutual_info_knn(df: DataFrame, feature: str, label: str, id_col: str, k: int = 3,
                    seed: int = 22, partitions: int | None = None) -> DataFrame:
    """(feature, mi): nearest-neighbour mutual information between a continuous
    feature and a discrete label (Ross 2014), in nats.

    The feature is scaled to unit variance and rounded to multiples of 1e-10. Equal values
    are told apart by a deterministic noise that is a number of its own, compared after the
    value, so any number of ties stays exact. Neighbour radii come from the k rows on each
    side in within-class order, looked up within blocks of rank; the counts within
    each radius come from a global running count over points and interval ends.
    Both orders are computed by range partitioning, never in one task."""
    rows = df.select(col(id_col).alias("_id"), F.xxhash64(F.lit(seed), col(id_col)).alias("_h"),
                     nan_to_null(col(feature).cast("double")).alias("x"), col(label).alias("y"))
    rows = rows.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = rows.agg(F.stddev_pop("x").alias("sd"), F.avg(F.abs("x")).alias("ma"),
                     F.count("*").alias("n")).first()
    spark = df.sparkSession
    if not stats["n"] or not stats["sd"]:
        return spark.createDataFrame([(feature, 0.0)], "feature string, mi double")
    step = 1e-10 * max(stats["sd"], stats["ma"])
    pts = rows.select(F.col("_id").alias("id"), F.round(F.col("x") / step).cast("long").alias("x"),
                      F.shiftright("_h", 2).alias("e"), "y")
    # Drop classes with one row; class sizes are a small table (one row per class).
    sizes = pts.groupBy("y").agg(F.count("*").alias("n_c")).filter(F.col("n_c") > 1)
    pts = pts.join(F.broadcast(sizes), "y")
    ranked = running_sum(pts, ["y", "x", "e", "id"], None, "rank", partitions)
    ranked = ranked.withColumn("rank", F.col("rank").cast("long"))
    # Rows near the border of a block are also given to the next one, so each block has all neighbours of its rows.
    home = F.floor(F.col("rank") / F.lit(BLOCK))
    near = F.array_distinct(F.array(*[F.floor((F.col("rank") + F.lit(o)) / F.lit(BLOCK)) for o in (-k, 0, k)]))
    order = Window.partitionBy("block").orderBy("rank")
    apart = []
    for side, other in ((1, F.lead), (-1, F.lag)):  # neighbours after a row lie above it
        for o in range(1, k + 1):
            ny, nx, ne = (other(c, o).over(order) for c in ("y", "x", "e"))
            apart.append(F.when(ny == F.col("y"), F.struct((side * (nx - F.col("x"))).alias("x"), (side * (ne - F.col("e"))).alias("e"))))
    kk = F.least(F.lit(k), F.col("n_c") - 1)
    radius = ranked.select("y", "x", "e", "rank", "n_c", F.explode(near).alias("block")).withColumn("ds", F.array(*apart))
    radius = radius.where(F.col("block") == home).select(
        "rank", "x", "e", F.element_at(F.array_sort("ds"), kk.cast("int")).alias("r"))  # NULL comes last
    # Count all rows strictly within r of each point: points strictly below the upper end
    # minus points at or below the lower one, from one running count over the merged events.
    events = pts.select("x", "e", F.lit(1).alias("_t"), F.lit(None).cast("long").alias("qid"), F.lit(1.0).alias("w"))
    for order, sign in ((0, 1), (2, -1)):
        events = events.unionByName(radius.select(
            (F.col("x") + sign * F.col("r.x")).alias("x"), (F.col("e") + sign * F.col("r.e")).alias("e"),
            F.lit(order).alias("_t"), F.col("rank").alias("qid"), F.lit(0.0).alias("w")))
    # Events that tie in this order are all ends, which weigh nothing, or all points, whose own sums are not read.
    counted = running_sum(events, ["x", "e", "_t"], "w", "below", partitions)
    m = counted.filter(F.col("qid").isNotNull()).groupBy("qid").agg(
        F.sum(F.when(F.col("_t") == 0, F.col("below")).otherwise(-F.col("below"))).alias("m"))
    n = F.sum("n_c")
    # All rows of a class share k and the class size, so their means come from the class sizes.
    classes = sizes.agg(n.alias("n"), (F.sum(F.col("n_c") * digamma(kk.cast("double"))) / n).alias("pk"),
                        (F.sum(F.col("n_c") * digamma(F.col("n_c").cast("double"))) / n).alias("pn"))
    agg = classes.crossJoin(m.agg(F.avg(digamma(F.col("m"))).alias("pm")))
    mi = F.greatest(digamma(F.col("n").cast("double")) + F.col("pk") - F.col("pn") - F.col("pm"),
                    F.lit(0.0))
    return agg.select(F.lit(feature).alias("feature"), mi.alias("mi"))


def select_by_scores(features: Sequence[str], variance_kept: dict[str, bool],
                     mi: dict[str, float], p_values: dict[str, float | None],
                     ratio: float = 0.1, alpha: float = 0.01) -> list[str]:
    """Features that pass variance, have MI above ``ratio`` times the mean MI of the
    variance survivors and p below ``alpha``; input order is kept."""
    survivors = [f for f in features if variance_kept.get(f)]
    if not survivors:
        return []
    mean = sum(mi[f] for f in survivors) / len(survivors)
    return [f for f in survivors
            if mi[f] > ratio * mean and p_values.get(f) is not None and p_values[f] < alpha]
