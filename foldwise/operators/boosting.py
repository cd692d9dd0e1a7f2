"""Second-order gradient-boosted trees for a 0/1 label (Chen and Guestrin, 2016).

One forest or many are fitted over one shared copy of the rows, each row with one margin
per forest. Every round first sums up the drawn rows that agree in all drawn features. What
is left grows all trees level by level in the same scans (``split_search``), so that only
split candidates, a few per open node and feature, reach the driver; sums of less than a
fixed size are fetched and searched there at once, and of many forests one task each. Whole forests score Arrow batches over
node arrays, so prediction needs no shuffle and has no limit on nodes.

Rules: residual r = y - p and weight h = p(1 - p) from the current margin;
similarity G^2 / (W + lambda + 1e-5); gain = sim(left) + sim(right) - sim(parent)
with no 1/2 factor; a node splits when its best gain exceeds gamma, its own W
exceeds ``cover`` and its depth is below ``tree_height``; leaf value
G / (W + lambda + 1e-5); margin += learning_rate * leaf. Values <= threshold go
left; NULL and NaN go right.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import col
from foldwise.operators.sampling import draw_limits, is_drawn
from foldwise.operators.split_search import CHUNK, Question, Range, joined, split_candidates
from foldwise.operators.trees import Node, Route, Tree, as_lists, cells_of, list_rows, route
from foldwise.sources.tables import FILE_ROWS, StoredTable

NODE_SCHEMA = ("tree int, node int, feature string, threshold double, gain double, "
               "cover double, leaf_value double")
#: Gains within this share of each other are equal: sums taken in another order differ so.
TIE = 1e-10
#: Rows of a node in an Arrow table whose values are all counted in the first pass.
LISTED = 1 << 16


@dataclass(frozen=True)
class BoostParams:
    epoch: int = 10
    reg_lambda: float = 1.0
    gamma: float = 0.0
    cover: float = 0.0
    learning_rate: float = 0.3
    quantiles: int = 5
    tree_height: int = 6
    feature_ratio: float = 0.25
    sample_ratio: float = 0.25
    seed: int = 42


# ---------------------------------------------------------------------------
# Growing trees.


def with_gains(candidates: pd.DataFrame, reg_lambda: float | np.ndarray) -> pd.DataFrame:
    """Adds ``gain`` to split candidates and leaves out those with an empty side."""
    c = candidates[candidates.threshold.notna() & (candidates.left_n < candidates.node_n)]

    def similarity(g: pd.Series, h: pd.Series) -> pd.Series:
        return g * g / (h + (reg_lambda if np.isscalar(reg_lambda) else reg_lambda[c.trial]) + 1e-5)

    left, right = similarity(c.left_g, c.left_h), similarity(c.node_g - c.left_g, c.node_h - c.left_h)
    whole = similarity(c.node_g, c.node_h)
    return c.assign(gain=left + right - whole, tie=TIE * (left + right + whole))


def best_splits(gains: pd.DataFrame, gamma: float | np.ndarray = 0.0) -> pd.DataFrame:
    """The candidate with the greatest gain above ``gamma`` for each trial and node; ties go
    to the lower threshold, then to the earlier feature."""
    able = gains[gains.gain > (gamma if np.isscalar(gamma) else gamma[gains.trial])]
    top = able.groupby(["trial", "node"]).gain.transform("max")
    return (able[able.gain >= top - able.tie].sort_values(["trial", "node", "threshold", "feature"])
            .drop_duplicates(["trial", "node"]))


@dataclass
class _Open:
    """A node that may still split: its sums, and the values its rows can have."""

    g: float
    h: float
    n: int
    bounds: list[tuple[float, float]]


def grow_trees(sample: DataFrame | pa.Table, features: Sequence[str], trials: Sequence[int], params: Sequence[BoostParams],
               rows: int, bounds: Sequence[tuple[float, float]]) -> dict[int, Tree]:
    """One tree for each trial, all grown level by level in the same scans.

    ``sample`` is as ``split_candidates`` takes it and holds about ``rows`` rows with values
    within ``bounds``; both only guide the search. ``params`` has every trial's, from 0 on.
    A trial without rows gets no tree."""
    features, bounds = list(features), list(bounds)
    trees: dict[int, Tree] = {t: {1: Node(1, 0.0)} for t in trials}
    opened = {(t, 1): _Open(0.0, np.inf, rows, bounds) for t in trials}
    lam, gamma = (np.array([float(getattr(p, name)) for p in params]) for name in ("reg_lambda", "gamma"))
    depth = 0
    while opened:
        asked = {k: o for k, o in opened.items() if depth < params[k[0]].tree_height and o.h > params[k[0]].cover} if depth else opened
        # Where the rows are at hand, counting all values at once takes less time than cutting ranges.
        questions = {(t, n, f): Question([Range(*o.bounds[f], 0 if isinstance(sample, pa.Table) and o.n <= LISTED else o.n)])
                     for (t, n), o in asked.items() for f in range(len(features))}
        found = split_candidates(sample, features, trees, questions, trials, [p.quantiles for p in params])
        if not depth:
            roots = found.drop_duplicates("trial")
            opened = {(r.trial, 1): _Open(r.node_g, r.node_h, int(r.node_n), bounds) for r in roots.itertuples()}
            if not opened:
                return {}
            able = [t for t, _ in opened if params[t].tree_height > 0 and opened[t, 1].h > params[t].cover]
            found = found[found.trial.isin(able)]
        splits = {(b.trial, b.node): b for b in best_splits(with_gains(found, lam), gamma).itertuples()} if len(found) else {}
        below = {}
        for (t, n), o in opened.items():
            node = trees[t][n] = Node(n, float(o.h))
            split = splits.get((t, n))
            if split is None:
                node.leaf_value = float(o.g / (o.h + lam[t] + 1e-5))
                continue
            f, x = split.feature, float(split.threshold)
            node.feature, node.threshold, node.gain = features[f], x, float(split.gain)
            sides = [(split.left_g, split.left_h, split.left_n, (o.bounds[f][0], x)),
                     (o.g - split.left_g, o.h - split.left_h, o.n - split.left_n, (x, o.bounds[f][1]))]
            for child, (g, h, rest, bound) in zip((2 * n, 2 * n + 1), sides):
                below[t, child] = _Open(g, h, int(rest), [*o.bounds[:f], bound, *o.bounds[f + 1:]])
                trees[t][child] = Node(child, h)
        opened = below
        depth += 1
    return trees


def round_features(features: Sequence[str], params: BoostParams, rnd: int) -> list[str]:
    """int(m * feature_ratio) features drawn without replacement by a seeded hash,
    returned in input order."""
    k = int(len(features) * params.feature_ratio)
    ranked = sorted(features, key=lambda f: hashlib.md5(
        f"{params.seed}:cols:{rnd}:{f}".encode()).hexdigest())
    chosen = set(ranked[:k])
    return [f for f in features if f in chosen]


# ---------------------------------------------------------------------------
# Fitting forests.


@dataclass
class _Steps:
    """What all trees that test one feature add up to. ``sums`` has a row for the values up to
    each of ``cuts`` and one for greater and missing values, so its cost does not grow with
    the number of rounds."""

    features: list[str]
    cuts: np.ndarray
    sums: np.ndarray

    def plus(self, routes: dict[int, Route], rates: dict[int, float]) -> "_Steps":
        cuts = np.unique(np.concatenate([self.cuts, *(r.threshold[~np.isnan(r.threshold)] for r in routes.values())]))
        ends = np.append(cuts, np.nan)
        sums = self.sums[np.searchsorted(self.cuts, ends)]
        for trial, tree in routes.items():
            sums[:, trial] += rates[trial] * tree.leaf[tree.reached(ends[:, None])]
        return _Steps(self.features, cuts, sums)

    def add_to(self, margins: np.ndarray, batch: pa.RecordBatch | pa.Table) -> None:
        margins += self.sums[np.searchsorted(self.cuts, cells_of(batch, self.features)[:, 0])]


@dataclass
class _Round:
    """The trees of one round, for rows whose cells are its ``features``."""

    features: list[str]
    routes: dict[int, Route]
    rates: dict[int, float]

    def add_to(self, margins: np.ndarray, batch: pa.RecordBatch | pa.Table) -> None:
        cells = cells_of(batch, self.features)
        for trial, tree in self.routes.items():
            margins[:, trial] += self.rates[trial] * tree.leaf[tree.reached(cells)]


def _with_round(later: Sequence[_Round | _Steps], drawn: list[str], trees: dict[int, Tree], rates: dict[int, float], forests: int) -> list[_Round | _Steps]:
    """``later`` and the trees of one more round. Only features that these test are read again."""
    tested = {node.feature for tree in trees.values() for node in tree.values()}
    used = [f for f in drawn if f in tested]
    routes = {i: route(t, used) for i, t in trees.items()}
    if len(used) != 1:
        return [*later, _Round(used, routes, rates)]
    same = next((r for r in later if isinstance(r, _Steps) and r.features == used), _Steps(used, np.empty(0), np.zeros((1, forests))))
    return [*(r for r in later if r is not same), same.plus(routes, rates)]


def _margins(batch: pa.RecordBatch | pa.Table, forests: int, later: Sequence[_Round | _Steps]) -> np.ndarray:
    """Margins of a batch: those stored with the rows, if any, and what later rounds add."""
    stored = batch.column("_margins")
    out = list_rows(stored, forests).copy() if batch.num_rows and len(stored[0]) else np.zeros((batch.num_rows, forests))
    for trees in later:
        trees.add_to(out, batch)
    return out


def _with_margins(state: DataFrame, forests: int, later: Sequence[_Round | _Steps], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of the rows with up-to-date ``_margins``."""
    kept = state.select(*[col(c) for c in keep], "_margins")
    needed = list(dict.fromkeys([*keep, *(f for r in later for f in r.features)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), as_lists(_margins(batch, forests, later))], [*keep, "_margins"])

    return state.select(*[col(c) for c in needed], "_margins").mapInArrow(run, kept.schema)


def _gradients(rows: DataFrame, drawn: Sequence[str], trials: Sequence[int], forests: int, later: Sequence[_Round | _Steps]) -> DataFrame:
    """Residuals and weights for every trial, summed over rows of a task that agree in all
    drawn features: such rows stay together in every tree. ``_n`` counts them."""
    needed = list(dict.fromkeys([*drawn, *(f for r in later for f in r.features)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in joined(batches, len(needed) + 3 * forests):
            cells = cells_of(table, drawn)
            p = 1 / (1 + np.exp(-_margins(table, forests, later)[:, trials]))
            order = np.lexsort(cells.T)
            cells, p, y = cells[order], p[order], table.column("_y").to_numpy()[order, None]
            new = np.ones(len(cells), bool)
            new[1:] = ((cells[1:] != cells[:-1]) & ~(np.isnan(cells[1:]) & np.isnan(cells[:-1]))).any(axis=1)
            at = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, from_pandas=True) for c in cells[at].T), pa.array(np.diff(np.append(at, len(cells)))),
                 as_lists(np.add.reduceat(y - p, at)), as_lists(np.add.reduceat(p * (1 - p), at))], [*drawn, "_n", "_g", "_h"])

    schema = ", ".join(f"`{f}` double" for f in drawn) + ", _n long, _g array<double>, _h array<double>"
    return rows.select(*[col(f) for f in needed], "_y", "_margins").mapInArrow(run, schema)


def _grown_apart(sample: DataFrame, features: list[str], trials: Sequence[int], params: Sequence[BoostParams],
                 rows: int, bounds: Sequence[tuple[float, float]]) -> dict[int, Tree]:
    """``grow_trees`` with each trial's tree grown by one task, for samples of which a task can
    hold one trial's share."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in joined(batches, len(features) + 2 * len(trials)):
            cells, count = cells_of(table, features), table.column("_n").to_numpy()
            g, h = (list_rows(table.column(c), len(trials)) for c in ("_g", "_h"))
            for i, trial in enumerate(trials):
                numbers = np.column_stack([cells, count, g[:, i], h[:, i]])
                yield pa.RecordBatch.from_arrays([pa.array([trial], pa.int32()), pa.array([numbers.tobytes()], pa.binary())], ["trial", "numbers"])

    def grow(parts: pa.Table) -> pa.Table:
        trial = parts.column("trial")[0].as_py()
        numbers = np.concatenate([np.frombuffer(b.as_buffer()).reshape(-1, len(features) + 3) for b in parts.column("numbers")])
        table = pa.table([*(pa.array(c, from_pandas=True) for c in numbers.T[:-3]), pa.array(numbers[:, -3].astype(np.int64)),
                          as_lists(numbers[:, -2:-1]), as_lists(numbers[:, -1:])], [*features, "_n", "_g", "_h"])
        nodes = [n for tree in grow_trees(table, features, [0], [params[trial]], rows, bounds).values() for n in tree.values()]
        return pa.table({"trial": pa.array([trial] * len(nodes), pa.int32()), "node": pa.array([n.node for n in nodes], pa.int64()),
                         **{c: pa.array([getattr(n, c) for n in nodes], pa.string() if c == "feature" else pa.float64())
                            for c in ("cover", "feature", "threshold", "gain", "leaf_value")}})

    found = sample.mapInArrow(split, "trial int, numbers binary").groupBy("trial").applyInArrow(
        grow, "trial int, node long, cover double, feature string, threshold double, gain double, leaf_value double")
    trees: dict[int, Tree] = {}
    for trial, *node in found.collect():
        trees.setdefault(trial, {})[node[0]] = Node(*node)
    return trees


def fit_forests(rows: DataFrame, features: Sequence[str], label: str, id_col: str, trials: Sequence[BoostParams],
                split: str | None = None, on_round: Callable[[int, DataFrame, float], None] | None = None,
                checkpoint_every: int = 10, shared: DataFrame | None = None) -> list["BoostModel"]:
    """One forest for each parameter set, fitted together over one shared copy of the rows.

    The sets share seed and sampling ratios, so all trees of a round see the same rows and
    features. Each round draws exactly int(sample_ratio * n) rows; an empty draw adds no
    tree. Only rows whose ``split`` column is 'train' are fitted, or all rows without one;
    the others carry margins too. Rows live in a written table. It is replaced, with the
    margins up to then, when those of later rounds would take more than ``checkpoint_every``
    steps or much memory to work out. ``on_round(k, rows, seconds)`` is called before the first
    round and after each one, with ``_split``, ``_y`` and ``_margins``, the margins of all
    forests after k trees.

    Features that many rows have in common may stand in ``shared`` instead: one row for each
    value of its first column, which ``rows`` have too. They are looked up when drawn."""
    first, features = trials[0], list(features)
    if any((t.seed, t.feature_ratio, t.sample_ratio) != (first.seed, first.feature_ratio, first.sample_ratio) for t in trials):
        raise ValueError("forests fitted together must share seed and sampling ratios")
    count, rounds = len(trials), max(t.epoch for t in trials)
    draws = [round_features(features, first, rnd) for rnd in range(rounds)]

    def used_from(rnd: int) -> list[str]:
        """Features that this round or a later one draws; no others need to be stored."""
        return list(dict.fromkeys(f for drawn in draws[rnd:] for f in drawn))

    def numbers(names: list[str]) -> list[Column]:
        return [F.when(~F.isnan(col(f).cast("double")), col(f).cast("double")).alias(f) for f in names]

    key = shared.columns[:1] if shared is not None else []
    common = set(shared.columns[1:]) if shared is not None else set()

    def own(names: list[str]) -> list[str]:
        return [f for f in names if f not in common]

    def looked_up(table: DataFrame, names: Sequence[str], steps: Sequence[_Round | _Steps]) -> DataFrame:
        """The rows with all features that are drawn or that ``steps`` test."""
        wanted = [f for f in dict.fromkeys([*names, *(f for r in steps for f in r.features)]) if f in common]
        return table.join(shared.select(*key, *numbers(wanted)), key) if wanted else table

    state = StoredTable(rows.select(
        col(id_col).alias("_id"), *key, *numbers(own(used_from(0))),
        (col(split) if split else F.lit("train")).alias("_split"), col(label).cast("double").alias("_y"),
        F.array().cast("array<double>").alias("_margins")), "boosting", FILE_ROWS)
    fitted = F.col("_split") == "train"
    bounds = {}
    for table, names in ((state.rows.where(fitted), own(used_from(0))), (shared, [f for f in used_from(0) if f in common])):
        if names:
            ends = table.select(*numbers(names)).agg(*[f(col(c)).alias(f"{f.__name__}:{c}") for c in names for f in (F.min, F.max)]).first()
            bounds |= {c: (ends[f"min:{c}"] or 0.0, ends[f"max:{c}"] or 0.0) for c in names}
    limits = draw_limits(state.rows.where(fitted), "_id", first.seed, first.sample_ratio, rounds)
    models = [BoostModel([], t.learning_rate, features, [], t) for t in trials]
    later: list[_Round | _Steps] = []
    began = time.time()

    def report(k: int) -> None:
        if on_round is not None:
            on_round(k, _with_margins(looked_up(state.rows, [], later), count, later, ["_split", "_y"]), time.time() - began)

    report(0)
    for rnd, limit in enumerate(limits):
        active, drawn = [i for i, t in enumerate(trials) if t.epoch > rnd], draws[rnd]
        if drawn and limit is not None:
            chosen = state.rows.where(fitted & is_drawn(F.col("_id"), first.seed, rnd, limit))
            sample = _gradients(looked_up(chosen, drawn, later), drawn, active, count, later)
            sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
            size = sample.count()
            ends = [bounds[f] for f in drawn]
            if size * (len(drawn) + 2 * len(active)) <= CHUNK:
                grown = grow_trees(sample.toArrow(), drawn, active, trials, size, ends)
            elif size * (len(drawn) + 3) <= CHUNK:
                grown = _grown_apart(sample, drawn, active, trials, size, ends)
            else:
                grown = grow_trees(sample, drawn, active, trials, size, ends)
            sample.unpersist()
            for i, tree in grown.items():
                models[i].trees.append(tree)
            later = _with_round(later, drawn, grown, {i: trials[i].learning_rate for i in grown}, count)
            large = sum(r.sums.size for r in later if isinstance(r, _Steps)) > CHUNK
            if (large or len(later) >= checkpoint_every) and rnd + 1 < rounds:
                kept = ["_id", *key, "_split", "_y", *own(used_from(rnd + 1))]
                old, state, later = state, StoredTable(_with_margins(looked_up(state.rows, [], later), count, later, kept), "boosting", FILE_ROWS), []
                old.remove()
        for i in active:
            models[i].round_seconds.append(time.time() - began)
        report(rnd + 1)
    state.remove()
    return models


def fit_boost(rows: DataFrame, features: Sequence[str], label: str, id_col: str,
              params: BoostParams = BoostParams(), checkpoint_every: int = 5, split: str | None = None,
              on_round: Callable[[int, DataFrame, float], None] | None = None) -> "BoostModel":
    """One forest, fitted as in ``fit_forests``. ``on_round(k, measures, seconds)`` gets the
    ``loss_measures`` of every split after k trees."""
    def measured(k: int, scored: DataFrame, seconds: float) -> None:
        on_round(k, scored.groupBy(F.col("_split").alias("split")).agg(*loss_measures(F.col("_y"), F.col("_margins")[0])), seconds)

    return fit_forests(rows, features, label, id_col, [params], split, measured if on_round else None, checkpoint_every)[0]


# ---------------------------------------------------------------------------
# Scoring.


def forest_margins(trees: Sequence[Tree], learning_rate: float, values: dict[str, Column]) -> Column:
    """Array of margins after 0, 1, ... trees: learning_rate x the running sum of the
    leaf values reached."""
    forest = [route(tree, list(values)) for tree in trees]

    @F.pandas_udf("array<double>")
    def margins(x: pd.DataFrame) -> pd.Series:
        cells = x.to_numpy("float64", na_value=np.nan)
        out = np.zeros((len(cells), len(forest) + 1))
        for k, tree in enumerate(forest):
            out[:, k + 1] = out[:, k] + tree.leaf[tree.reached(cells)]
        return pd.Series(list(learning_rate * out))

    return margins(F.struct(*[v.cast("double").alias(f) for f, v in values.items()]))


def forest_margin(trees: Sequence[Tree], learning_rate: float, values: dict[str, Column]) -> Column:
    """learning_rate x the sum of the leaf values reached in every tree (0 when empty)."""
    if not trees:
        return F.lit(0.0)
    return F.element_at(forest_margins(trees, learning_rate, values), -1)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


@dataclass
class BoostModel:
    trees: list[Tree]
    learning_rate: float
    features: list[str]
    round_seconds: list[float] = field(default_factory=list)
    params: BoostParams | None = None

    def margin(self, values: dict[str, Column] | None = None) -> Column:
        used = {node.feature for tree in self.trees for node in tree.values()}
        return forest_margin(self.trees, self.learning_rate, values or {f: col(f) for f in self.features if f in used} or {"none": F.lit(0.0)})

    def predict(self, df: DataFrame, values: dict[str, Column] | None = None) -> DataFrame:
        m = self.margin(values)
        p = sigmoid(m)
        return df.withColumns({"margin": m, "probability": p,
                               "prediction": F.when(p > 0.5, 1).otherwise(0)})

    def nodes(self, spark: SparkSession) -> DataFrame:
        rows = [(t, nd.node, nd.feature, nd.threshold, nd.gain, float(nd.cover),
                 nd.leaf_value) for t, tree in enumerate(self.trees)
                for nd in sorted(tree.values(), key=lambda x: x.node)]
        return spark.createDataFrame(rows, NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.nodes(spark).withColumn("learning_rate", F.lit(self.learning_rate)).write.mode(
            "overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, features: Sequence[str]) -> "BoostModel":
        return forest_from_nodes(spark.read.parquet(path), features)


def forest_from_nodes(nodes: DataFrame | Sequence[Row], features: Sequence[str]) -> BoostModel:
    """Rebuilds a model from its node table (bounded by trees x 2^(depth+1) rows)."""
    trees: dict[int, Tree] = {}
    lr = 0.0
    for r in nodes.collect() if isinstance(nodes, DataFrame) else nodes:
        d = r.asDict()
        lr = d.get("learning_rate", lr) or lr
        trees.setdefault(d["tree"], {})[d["node"]] = Node(
            d["node"], d["cover"], d["feature"], d["threshold"], d["gain"], d["leaf_value"])
    ordered = [trees[t] for t in sorted(trees)]
    return BoostModel(ordered, lr, list(features))


def loss_measures(y: Column, margin: Column) -> list[Column]:
    """Aggregates ``loss`` (mean log-loss), ``positive_loss`` (summed over label 1) and
    ``accuracy``."""
    p = sigmoid(margin)
    return [F.avg(-(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))).alias("loss"),
            (-F.sum(y * F.log(p + F.lit(1e-16)))).alias("positive_loss"),
            F.avg(((p > 0.5).cast("int") == y.cast("int")).cast("double")).alias("accuracy")]


def learning_curves(df: DataFrame, models: dict[int, BoostModel], label: str) -> DataFrame:
    """Loss and accuracy of each model after k = 0..T trees: one pass over the rows,
    aggregated per (model_id, round)."""
    margins = F.array(*[F.struct(F.lit(k).alias("model_id"), forest_margins(
        m.trees, m.learning_rate, {f: col(f) for f in m.features}).alias("margins")) for k, m in models.items()])
    staged = df.select(col(label).cast("double").alias("_y"), F.explode(margins).alias("_m"))
    return (staged.select("_y", "_m.model_id", F.posexplode("_m.margins").alias("round", "_margin"))
            .groupBy("model_id", "round").agg(*loss_measures(F.col("_y"), F.col("_margin"))))
