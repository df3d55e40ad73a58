"""Model jobs: boosted trees and neural networks on the applicant feature table.

The feature table is stored once per run (Parquet plus its schema) and read
back with that schema; tree inputs, folds and fitted models are kept for the
other jobs of the same session as long as the input files stay as they are.
A tuned model is stored with its scores and importances in a folder, which
later sessions open.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.models import calibration, network, trees, tuning
from riskroll.operators import metrics, sampling
from riskroll.plans.dense import fit_dense, to_vector_frame
from riskroll.plans.features import applicant_features
from riskroll.sources.checkpoint import cut_lineage, ensure_checkpoint_dir
from riskroll.sources.sinks import load_table, read_scores, run_folder, store_table, write_scores
from riskroll.sources.tables import ENTITY_KEY, LABEL, SCHEMAS

FLAG = "is_train"
HOLDOUT_SEED, HOLDOUT_FRACTION = 666, 0.2
FOLD_SEED, FOLDS = 42, 5
TRAIN_GBT_ROUNDS = 100
# Tree size for train_gbt: its required settings leave it open, and depth-wise
# trees deeper than this over-fit a few thousand applicants.
TRAIN_GBT_PARAMS = {**trees.BASE_PARAMS, "max_depth": 3}
#: Settings worth comparing before a model is chosen, each as what it changes in the starting parameters.
SHORTLIST = {
    "baseline": {}, "shallow": {"max_depth": 3}, "large_leaves": {"min_data_in_leaf": 100}, "all_features": {"feature_fraction": 1.0},
}
INPUTS = ["application_train", "application_test", "previous_application", "credit_card_balance", "bureau", "pos_cash_balance",
          "installments_payments"]

_runs: dict[tuple[str, str], dict] = {}


def inputs_version(spark: SparkSession, data_dir: str) -> str:
    """A name for the present state of the input files, from their paths, lengths and times; no file is read."""
    files = spark.read.format("binaryFile").load([f"{data_dir}/{name}.parquet" for name in INPUTS])
    n, mixed = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{n}-{mixed % 2**64:016x}"


def _state(spark: SparkSession, data_dir: str) -> dict:
    return _runs.setdefault((spark.sparkContext.applicationId, inputs_version(spark, data_dir)), {})


def stored_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written once per run and read back with its written schema."""
    st = _state(spark, data_dir)
    if "features_path" not in st:
        path = run_folder(spark, "features")
        store_table(applicant_features(spark, data_dir), path)
        st["features_path"] = path
    return load_table(spark, st["features_path"])


def tree_inputs(spark: SparkSession, data_dir: str) -> tuple[trees.TreeColumns, DataFrame]:
    """Prepared rows of every applicant, with the hold-out flag and, for training applicants, the fold."""
    st = _state(spark, data_dir)
    if "tree_inputs" not in st:
        features = stored_feature_table(spark, data_dir)
        columns = trees.TreeColumns.fit(features, ENTITY_KEY, LABEL, FLAG)
        rows = sampling.holdout_split(columns.prepare(features, [FLAG]), ENTITY_KEY, HOLDOUT_FRACTION, HOLDOUT_SEED)
        train = rows.filter(F.col(FLAG)).select(ENTITY_KEY, "label")
        folds = sampling.stratified_folds(train, ENTITY_KEY, "label", FOLDS, FOLD_SEED).select(ENTITY_KEY, "fold")
        st["tree_inputs"] = columns, cut_lineage(rows.join(folds, ENTITY_KEY, "left"))
    return st["tree_inputs"]


def _folds(spark: SparkSession, data_dir: str) -> list[tuning.Fold]:
    st = _state(spark, data_dir)
    if "folds" not in st:
        _columns, rows = tree_inputs(spark, data_dir)
        st["folds"] = tuning.make_folds(rows.filter(F.col(FLAG)), ENTITY_KEY, FOLDS)
    return st["folds"]


def train_gbt_model(spark: SparkSession, data_dir: str) -> trees.TreeModel:
    """The model of :func:`train_gbt`, stored in the run's model folder."""
    st = _state(spark, data_dir)
    if "gbt" not in st:
        columns, rows = tree_inputs(spark, data_dir)
        fit = rows.filter(F.col(FLAG) & ~F.col("is_valid"))
        st["gbt"] = trees.TreeModel.fit(columns, fit, TRAIN_GBT_PARAMS, TRAIN_GBT_ROUNDS, run_folder(spark, "train_gbt"))
    return st["gbt"]


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (logistic loss, 0.1 learning rate, 100 rounds, 30 rows per leaf,
    positives weighing 2, depth at most 3) fitted on the fit part; class-1 probability
    of each validation applicant.  The model is written to the run's model folder."""
    _columns, rows = tree_inputs(spark, data_dir)
    return train_gbt_model(spark, data_dir).score(rows.filter(F.col(FLAG) & F.col("is_valid")))


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and predicted class of every test applicant, from the
    model of :func:`train_gbt`; the id is carried through the scoring."""
    _columns, rows = tree_inputs(spark, data_dir)
    return train_gbt_model(spark, data_dir).score(rows.filter(~F.col(FLAG)))


def calibrated_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of :func:`predict_scores` with the default rate that each one stands for.

    Positive applicants weigh more in training, so probabilities are too high to
    price with.  What they stand for is learned from the validation applicants,
    by which a higher probability never means a lower rate.
    """
    _columns, rows = tree_inputs(spark, data_dir)
    known = train_gbt_model(spark, data_dir).score(rows.filter(F.col(FLAG) & F.col("is_valid")), ["label"])
    scored = calibration.add_rates(predict_scores(spark, data_dir), known, "label", "probability", "default_rate")
    return scored.select(ENTITY_KEY, "probability", "default_rate")


def history_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the stored feature table that come from applicants' credit histories."""
    own = {name for name in SCHEMAS["application_train"].names if name != ENTITY_KEY}
    return stored_feature_table(spark, data_dir).drop(FLAG, *own)


def gbt_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out AUC per boosting round over five stratified folds of the training
    applicants, with the settings of :func:`train_gbt`, cut after 50 rounds without gain."""
    found = tuning.cross_validate(_folds(spark, data_dir), ENTITY_KEY, TRAIN_GBT_PARAMS)
    return tuning.curve_frame(spark, found)


# ------------------------------------------------------------------ tuned models


def _store_winner(spark: SparkSession, data_dir: str, params: dict, rounds: int, folder: str) -> None:
    """Refit on all training applicants, then store the model, every test applicant's score and both feature rankings."""
    columns, rows = tree_inputs(spark, data_dir)
    model = trees.TreeModel.fit(columns, rows.filter(F.col(FLAG)), params, max(1, rounds), f"{folder}/model")
    scored = model.score(rows.filter(~F.col(FLAG))).select(ENTITY_KEY, F.col("probability").alias("target"))
    write_scores(scored, f"{folder}/scores")
    for kind in ("split", "gain"):
        model.importance(30, kind).write.parquet(f"{folder}/{kind}")


def tuned_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> tuple[DataFrame, str]:
    """The compared candidates of :data:`SHORTLIST` and the folder with the refit winner.

    A run is stored under ``folder`` (default: one in the checkpoint folder, named
    by the state of the input files and the candidates), and opened there if it has been finished.
    """
    candidates = {name: {**trees.BASE_PARAMS, **changes} for name, changes in SHORTLIST.items()}
    compared = f"{inputs_version(spark, data_dir)}-{zlib.crc32(json.dumps(candidates).encode()):08x}"
    folder = folder or os.path.join(ensure_checkpoint_dir(spark), "tuned", compared)
    schema = ("candidate string, max_depth int, min_data_in_leaf int, feature_fraction double, best_auc double, best_round int, "
              "chosen boolean, run string")
    try:
        stored = spark.read.schema(schema).parquet(f"{folder}/candidates")
        if not stored.isEmpty():
            return stored.drop("run"), stored.first()["run"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    found = tuning.cross_validate_all(_folds(spark, data_dir), ENTITY_KEY, candidates)
    winner = tuning.choose(found)
    run = f"{folder}/{uuid.uuid4().hex}"
    _store_winner(spark, data_dir, candidates[winner], found[winner].best_round, run)
    rows = [(name, p["max_depth"], p["min_data_in_leaf"], p["feature_fraction"], found[name].best_auc if found[name].best_round else None,
             found[name].best_round or None, name == winner, run) for name, p in candidates.items()]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/candidates")
    return spark.read.schema(schema).parquet(f"{folder}/candidates").drop("run"), run


def tuned_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best mean held-out AUC and round of each candidate over the same five folds, and which one was chosen and refit."""
    return tuned_run(spark, data_dir)[0]


def tuned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of every test applicant from the refit winner of :func:`tuned_shortlist`, as it was submitted."""
    return read_scores(spark, f"{tuned_run(spark, data_dir)[1]}/scores")


def tuned_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 features that the refit winner of :func:`tuned_shortlist` splits on most often."""
    return spark.read.parquet(f"{tuned_run(spark, data_dir)[1]}/split")


def tuned_importance_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 features that lower the training loss of the refit winner of :func:`tuned_shortlist` most."""
    return spark.read.parquet(f"{tuned_run(spark, data_dir)[1]}/gain")


def staged_grid_search(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Trials of the four-stage search (4,659 candidates): status, best AUC and round, winners.

    The whole search takes days; ``folder`` keeps its finished candidates, so that
    it can be stopped, and in the end the refit winner with its scores and
    importances (``model``, ``scores``, ``split``, ``gain``).
    """
    search = tuning.staged_grid_search(spark, _folds(spark, data_dir), ENTITY_KEY, trees.BASE_PARAMS, folder)
    _store_winner(spark, data_dir, search.params, search.best_round, f"{folder}/winner-{uuid.uuid4().hex}")
    return search.trials


# ------------------------------------------------------------------ networks


def dense_inputs(spark: SparkSession, data_dir: str):
    """``(vectors (sk_id_curr, is_train, is_valid, label, features), feature count)``."""
    st = _state(spark, data_dir)
    if "dense" not in st:
        feats = stored_feature_table(spark, data_dir)
        prep = fit_dense(feats, [ENTITY_KEY, LABEL, FLAG])
        wide = prep.transform(feats, [ENTITY_KEY, FLAG, LABEL])
        vec = to_vector_frame(wide, [ENTITY_KEY, FLAG, LABEL], prep.features)
        vec = sampling.holdout_split(vec, ENTITY_KEY, HOLDOUT_FRACTION, HOLDOUT_SEED)
        vec = vec.withColumn("label", F.col(LABEL).cast("double")).cache()
        st["dense"] = (vec, len(prep.features))
    return st["dense"]


def train_mlp_model(spark: SparkSession, data_dir: str):
    """The model of :func:`train_mlp`, written to the run's output folder."""
    st = _state(spark, data_dir)
    if "mlp" not in st:
        vec, d = dense_inputs(spark, data_dir)
        fit = vec.filter(F.col(FLAG) & ~F.col("is_valid"))
        st["mlp"] = network.fit_mlp_early(fit.select(ENTITY_KEY, "features", "label"), d, ENTITY_KEY)
        st["mlp"].save(run_folder(spark, "train_mlp"))
    return st["mlp"]


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20-20-10-10 network fitted on the whole fit part of the prepared matrix; class-1 probability
    of each validation applicant.  The model is written to the run's output folder."""
    vec, _d = dense_inputs(spark, data_dir)
    return trees.positive_probability(train_mlp_model(spark, data_dir), vec.filter(F.col(FLAG) & F.col("is_valid")), [ENTITY_KEY])


def mlp_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> network.EpochRun:
    st = _state(spark, data_dir)
    if "epochs" not in st:
        vec, d = dense_inputs(spark, data_dir)
        train = vec.filter(F.col(FLAG))
        fit_labels = train.filter(~F.col("is_valid")).select(ENTITY_KEY, "label")
        folder = folder or os.path.join(ensure_checkpoint_dir(spark), "epochs", inputs_version(spark, data_dir))
        st["epochs"] = network.train_epochs(spark, train.select(ENTITY_KEY, "features", "label"), fit_labels,
                                            train.filter(F.col("is_valid")).select(ENTITY_KEY, "features", "label"),
                                            ENTITY_KEY, d, folder=folder)
    return st["epochs"]


def mlp_early_stopping(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Train and validation AUC per epoch of balanced-batch training, until the patience rule stops it.

    A stopped run goes on from its last finished epoch when it is given the same ``folder`` again."""
    run = mlp_run(spark, data_dir, folder)
    return spark.createDataFrame(run.history, "epoch int, train_auc double, valid_auc double")


def neural_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Class-1 probability of every test applicant from the early-stopped network, written
    as a headed CSV; ROC, precision-recall and confusion tables of the validation rows
    and the per-epoch AUCs are written beside it.  ``folder`` is that of :func:`mlp_early_stopping`."""
    vec, _d = dense_inputs(spark, data_dir)
    run = mlp_run(spark, data_dir, folder)
    out = out_dir or run_folder(spark, "neural_scoring")
    test = trees.positive_probability(run.model, vec.filter(~F.col(FLAG)), [ENTITY_KEY])
    write_scores(test.select(ENTITY_KEY, F.col("probability").alias("target")), os.path.join(out, "scores"))
    valid = trees.positive_probability(run.model, vec.filter(F.col(FLAG) & F.col("is_valid")), [ENTITY_KEY, "label"])
    metrics.roc_curve(valid, "label", "probability").write.parquet(os.path.join(out, "roc"))
    metrics.precision_recall_curve(valid, "label", "probability").write.parquet(os.path.join(out, "precision_recall"))
    metrics.confusion_matrix(valid, "label", "probability").write.parquet(os.path.join(out, "confusion"))
    spark.createDataFrame(run.history, "epoch int, train_auc double, valid_auc double").write.parquet(
        os.path.join(out, "epochs"))
    return read_scores(spark, os.path.join(out, "scores"))
