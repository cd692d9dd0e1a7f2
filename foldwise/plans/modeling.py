"""Modelling jobs: splitting, sampling, split search, tree and forest fitting,
scoring with stored forests, curves and metrics."""

from __future__ import annotations

import logging
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import col, hash32, nan_to_null, to_long
from foldwise.operators import boosting as bst
from foldwise.operators.explaining import contributions
from foldwise.operators.metrics import confusion_metrics
from foldwise.operators.ordered import running_sum
from foldwise.operators.sampling import draw_limits, is_drawn
from foldwise.operators.split_search import Question, Range, split_candidates
from foldwise.plans.cleaning import clean_checkpoint
from foldwise.plans.manifest import CLEAN_FEATURES, distinct_scoring, labelled_rows
from foldwise.sources import storage
from foldwise.sources.tables import read_table, scratch_path

LABEL = "survived"
# Raw manifest columns that stored forests test.
FOREST_FEATURES = ["pclass", "age", "sibsp", "parch", "fare"]
DEFAULTS = bst.BoostParams()
CURVE_SCHEMA = "round int, split string, loss double, positive_loss double, accuracy double, elapsed double"
LOG = logging.getLogger(__name__)


def split_rows(df: DataFrame, id_col: str, seed: int = 42, train: float = 0.8,
               validation: float = 0.1) -> DataFrame:
    """Adds ``split``: a seeded shuffle cut into exactly int(train * n) 'train',
    int(validation * n) 'validation' and the remaining 'test' rows. The shuffle
    order is (hash of seed and id, id); positions come from a distributed running
    count, so no task holds all rows."""
    n = df.count()
    n_train, n_val = int(train * n), int(validation * n)
    keyed = df.withColumn("_h", hash32(f"split:{seed}", col(id_col)))
    ranked = running_sum(keyed, ["_h", id_col], None, "_pos")
    pos = F.col("_pos")
    return ranked.withColumn("split", F.when(pos <= n_train, "train")
                             .when(pos <= n_train + n_val, "validation").otherwise("test")
                             ).drop("_h", "_pos")


def train_val_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned labelled rows shuffled and cut into exact 80/10/10 shares."""
    return split_rows(clean_checkpoint(spark, folder), "passenger_id").select(
        "passenger_id", "split")


def subsample(spark: SparkSession, folder: str, params: bst.BoostParams = DEFAULTS) -> DataFrame:
    """For each default boosting round: exactly a quarter of all cleaned rows, and the
    features drawn (a quarter of the seven)."""
    rows = clean_checkpoint(spark, folder).select("passenger_id")
    limits = draw_limits(rows, "passenger_id", params.seed, params.sample_ratio, params.epoch)
    rounds = F.array(*[F.when(is_drawn(F.col("passenger_id"), params.seed, rnd, limit), F.struct(
        F.lit(rnd).alias("round"),
        F.array(*[F.lit(f) for f in bst.round_features(CLEAN_FEATURES, params, rnd)]).alias("columns")))
        for rnd, limit in enumerate(limits)])
    return (rows.select("passenger_id", F.explode(rounds).alias("_r")).filter("_r IS NOT NULL")
            .select("_r.round", "passenger_id", "_r.columns"))


def _first_round(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with the gradient statistics of the first round (p = 0.5)."""
    clean = clean_checkpoint(spark, folder)
    return clean.withColumns({"g": col(LABEL).cast("double") - F.lit(0.5), "h": F.lit(0.25)})


def first_round_sample(clean: DataFrame, features: list[str] = CLEAN_FEATURES) -> DataFrame:
    """Rows as the split search takes them, each with the probability 0.5 of the first round."""
    return clean.select(*[col(f).cast("double").alias(f) for f in features], F.lit(1).cast("long").alias("_n"),
                        F.array(col(LABEL) - F.lit(0.5)).alias("_g"), F.array(F.lit(0.25)).alias("_h"))


def root_candidates(spark: SparkSession, folder: str, quantiles: int) -> pd.DataFrame:
    """Split candidates of all cleaned rows in the first boosting round, with their sums."""
    clean = clean_checkpoint(spark, folder)
    ends = clean.agg(F.count("*").alias("n"), *[f(col(c)).alias(f"{c}{i}") for c in CLEAN_FEATURES for i, f in enumerate((F.min, F.max))]).first()
    questions = {(0, 1, i): Question([Range(ends[f"{c}0"] or 0.0, ends[f"{c}1"] or 0.0, ends["n"])]) for i, c in enumerate(CLEAN_FEATURES)}
    found = split_candidates(first_round_sample(clean), CLEAN_FEATURES, {0: {1: bst.Node(1, 0.0)}}, questions, [0], [quantiles])
    return found.assign(name=[CLEAN_FEATURES[i] for i in found.feature])


def weighted_quantiles(spark: SparkSession, folder: str, quantiles: int = 5) -> DataFrame:
    """Candidate split points per feature at equal steps of Hessian weight, as in
    the first boosting round at the root."""
    found = root_candidates(spark, folder, quantiles)
    rows = [(r.name, float(r.threshold)) for r in found[found.threshold.notna()][["name", "threshold"]].itertuples(index=False)]
    return spark.createDataFrame(rows, "feature string, threshold double")


def approx_weighted_quantiles(spark: SparkSession, folder: str, quantiles: int = 5) -> DataFrame:
    """The same candidates for very large tables: weights are reduced to one row per
    (feature, value), and the running weight is a distributed running sum over
    (feature, value) order, so no single task sorts a feature's values."""
    rows = _first_round(spark, folder)
    stats = (to_long(rows, ["h"], CLEAN_FEATURES, name="feature", value="x").withColumn("x", nan_to_null(F.col("x")))
             .filter(F.col("x").isNotNull()).groupBy("feature", "x").agg(F.sum("h").alias("h")))
    ranked = running_sum(stats, ["feature", "x"], "h", "_run")
    per = stats.groupBy("feature").agg(F.sum("h").alias("wf"), F.count("*").alias("distinct"))
    before = ranked.join(ranked.groupBy("feature").agg(F.min(F.col("_run") - F.col("h"))
                                                       .alias("_base")), "feature")
    ch = F.col("_run") - F.col("_base")
    step = F.col("wf") / F.lit(quantiles + 1)

    def crossed(c):
        k = F.ceil((c - F.lit(1e-5)) / step) - 1
        return F.least(F.greatest(k, F.lit(0)), F.lit(quantiles))

    cand = before.join(per, "feature").filter(
        (F.col("distinct") <= quantiles) | (crossed(ch) > crossed(ch - F.col("h"))))
    return cand.select("feature", F.col("x").alias("threshold"))


def best_split(spark: SparkSession, folder: str, params: bst.BoostParams = DEFAULTS) -> DataFrame:
    """Gain of every first-round candidate at the root and the best one."""
    gains = bst.with_gains(root_candidates(spark, folder, params.quantiles), params.reg_lambda)
    best = bst.best_splits(gains, params.gamma).index
    rows = [(r.name, float(r.threshold), float(r.gain), i in best) for i, r in zip(gains.index, gains[["name", "threshold", "gain"]].itertuples(index=False))]
    return spark.createDataFrame(rows, "feature string, threshold double, gain double, best boolean")


def leaf_stats(spark: SparkSession, folder: str, feature: str = "sex_code",
               threshold: float = 0.0, reg_lambda: float = 1.0) -> DataFrame:
    """Rows routed by one split: count, cover, similarity and leaf value per side."""
    rows = _first_round(spark, folder)
    side = F.when(col(feature) <= F.lit(threshold), "left").otherwise("right")
    agg = rows.groupBy(side.alias("side")).agg(
        F.count("*").alias("total"), F.sum("h").alias("cover"), F.sum("g").alias("_g"))
    denom = F.col("cover") + F.lit(reg_lambda + 1e-5)
    return agg.select("side", "total", "cover",
                      (F.col("_g") * F.col("_g") / denom).alias("similarity"),
                      (F.col("_g") / denom).alias("leaf_value"))


def tree_nodes(spark: SparkSession, tree: bst.Tree) -> DataFrame:
    rows = [(nd.node, nd.feature, nd.threshold, nd.gain, float(nd.cover), nd.leaf_value)
            for nd in sorted(tree.values(), key=lambda x: x.node)]
    return spark.createDataFrame(
        rows, "node int, feature string, threshold double, gain double, cover double, "
              "leaf_value double")


def fit_tree(spark: SparkSession, folder: str, depth: int = 3) -> DataFrame:
    """One tree on first-round gradients of all cleaned rows and all features."""
    params = bst.BoostParams(epoch=1, tree_height=depth, feature_ratio=1.0, sample_ratio=1.0)
    model = bst.fit_boost(clean_checkpoint(spark, folder), CLEAN_FEATURES, LABEL, "passenger_id", params)
    return tree_nodes(spark, model.trees[0] if model.trees else {})


def split_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with their train/validation/test split, checkpointed once."""
    return storage.checkpoint_stage(split_rows(clean_checkpoint(spark, folder), "passenger_id"),
                                    scratch_path(spark, "split"))


def boost_fit(spark: SparkSession, folder: str, params: bst.BoostParams = DEFAULTS) -> DataFrame:
    """The default forest fitted on the training split, saved as a node table and
    returned as read back."""
    model = bst.fit_boost(split_clean(spark, folder).filter("split = 'train'"), CLEAN_FEATURES, LABEL,
                          "passenger_id", params)
    path = scratch_path(spark, "forest")
    model.save(spark, path)
    return spark.read.parquet(path).drop("learning_rate")


def fit_recorded(data: DataFrame, forest_path: str, curve_path: str, params: bst.BoostParams = DEFAULTS,
                 features: list[str] = CLEAN_FEATURES) -> bst.BoostModel:
    """Fits the 'train' rows of ``data`` and saves the forest. While it fits, each round
    appends its loss and accuracy on training and validation rows, with the seconds
    since the fit began, to the table at ``curve_path`` and to the log."""
    spark = data.sparkSession

    def record(k: int, measures: DataFrame, seconds: float) -> None:
        rows = [(k, r["split"], r["loss"], r["positive_loss"], r["accuracy"], seconds) for r in measures.collect()]
        spark.createDataFrame(rows, CURVE_SCHEMA).coalesce(1).write.mode("append").parquet(curve_path)
        for row in rows:
            LOG.info("round %d, %s rows: loss %.5f, positive loss %.3f, accuracy %.4f, %.1f s", *row)

    model = bst.fit_boost(data.filter("split IN ('train', 'validation')"), features, LABEL, "passenger_id",
                          params, split="split", on_round=record)
    model.save(spark, forest_path)
    return model


def train_evaluate(spark: SparkSession, folder: str, params: bst.BoostParams = DEFAULTS) -> DataFrame:
    """Default forest on the training split, saved with its curve and fit time;
    confusion counts and metrics on the held-out test split."""
    data = split_clean(spark, folder)
    model = fit_recorded(data, scratch_path(spark, "forest"), scratch_path(spark, "curve"), params)
    metrics = confusion_metrics(model.predict(data.filter("split = 'test'")), LABEL, "prediction")
    return metrics.select(F.expr("tp + fp + fn + tn").alias("n_test"), "*")


def training_curve(spark: SparkSession, folder: str, params: bst.BoostParams = DEFAULTS) -> DataFrame:
    """Loss and accuracy on training and validation rows, recorded after every round
    while the default forest is fitted, with the elapsed fitting time."""
    path = scratch_path(spark, "curve")
    fit_recorded(split_clean(spark, folder), scratch_path(spark, "forest"), path, params)
    return spark.read.schema(CURVE_SCHEMA).parquet(path)


# ---------------------------------------------------------------------------
# Stored forests.


def stored_forests(spark: SparkSession, folder: str) -> dict[int, bst.BoostModel]:
    """Every model of the forest table, keyed by model_id (node tables are small)."""
    nodes = defaultdict(list)
    for row in read_table(spark, folder, "forest_nodes").collect():
        nodes[row["model_id"]].append(row)
    return {mid: bst.forest_from_nodes(nodes[mid], FOREST_FEATURES) for mid in sorted(nodes)}


def _stored_values() -> dict:
    return {f: col(f).cast("double") for f in FOREST_FEATURES}


def _scored_by_models(rows: DataFrame, models: dict[int, bst.BoostModel], keep: list[str]) -> DataFrame:
    """One row per (model_id, input row): margin, probability and class, computed
    for all models in one projection and unpivoted."""
    vals = _stored_values()
    margins = F.explode(F.array(*[
        F.struct(F.lit(mid).alias("model_id"), m.margin(vals).alias("margin"))
        for mid, m in models.items()])).alias("_m")
    out = rows.select(*keep, margins).select("_m.model_id", *keep, "_m.margin")
    p = bst.sigmoid(F.col("margin"))
    return out.withColumns({"probability": p, "survived": F.when(p > 0.5, 1).otherwise(0)})


def boost_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and class of survival for every new passenger and stored forest."""
    models = stored_forests(spark, folder)
    rows = distinct_scoring(read_table(spark, folder, "new_passengers"))
    return _scored_by_models(rows, models, ["passenger_id"]).select(
        "model_id", "passenger_id", "margin", "probability", "survived")


def write_predictions(rows: DataFrame, path: str) -> None:
    """Headed CSV files passenger_id,survived, one per task."""
    rows.write.mode("overwrite").option("header", "true").csv(path)


def score_passengers(spark: SparkSession, folder: str, model_id: int, out_path: str) -> DataFrame:
    """Predicted class of every new passenger under one stored forest, written as a
    headed CSV files passenger_id,survived. An unknown model predicts 0.5 (class 0)."""
    models = stored_forests(spark, folder)
    model = models.get(model_id, bst.BoostModel([], 0.0, FOREST_FEATURES))
    rows = distinct_scoring(read_table(spark, folder, "new_passengers"))
    p = bst.sigmoid(model.margin(_stored_values()))
    out = rows.select("passenger_id", F.when(p > 0.5, 1).otherwise(0).alias("survived"))
    write_predictions(out, out_path)
    return spark.read.schema("passenger_id bigint, survived int").option("header", "true").csv(
        out_path)


def score_new_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction file of new passengers under stored forest 1."""
    return score_passengers(spark, folder, 1, scratch_path(spark, "predictions"))


def explain_predictions(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """How much each feature raised or lowered every new passenger's margin under one stored
    forest, from the margin expected of an unknown passenger."""
    model = stored_forests(spark, folder).get(model_id, bst.BoostModel([], 0.0, FOREST_FEATURES))
    rows = distinct_scoring(read_table(spark, folder, "new_passengers"))
    return contributions(rows, model.trees, model.learning_rate, FOREST_FEATURES, "passenger_id")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_rows(read_table(spark, folder, "passengers"))


def forest_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Loss and accuracy of each stored forest after every round on the current
    labelled records."""
    curves = bst.learning_curves(_labelled(spark, folder), stored_forests(spark, folder), LABEL)
    return curves.select("model_id", "round", "loss", "positive_loss", "accuracy")


def classification_metrics(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Confusion counts and metrics of stored forest 1 on current labelled records."""
    models = stored_forests(spark, folder)
    scored = _scored_by_models(_labelled(spark, folder).withColumnRenamed(LABEL, "_y"),
                               {model_id: models[model_id]}, ["_y"])
    return confusion_metrics(scored, "_y", "survived")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored forest on current labelled records: metrics, log-loss and rank
    by accuracy (ties to the lower model_id)."""
    models = stored_forests(spark, folder)
    scored = _scored_by_models(_labelled(spark, folder).withColumnRenamed(LABEL, "_y"),
                               models, ["_y"])
    y, p = F.col("_y").cast("double"), F.col("probability")
    metrics = confusion_metrics(scored, "_y", "survived", ["model_id"])
    loss = scored.groupBy("model_id").agg(
        F.avg(-(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))).alias("loss"))
    from pyspark.sql import Window
    out = metrics.join(loss, "model_id")
    rank = F.row_number().over(Window.orderBy(F.col("accuracy").desc_nulls_last(), "model_id"))
    return out.withColumn("rank", rank)
