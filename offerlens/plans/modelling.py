"""Modelling jobs: account split, folds, undersampling, feature ranking, encoding,
model comparison, tuning, the final model, scoring and its reports.

Every job takes (spark, tables_dir). The steps they share are written once as
artifacts below the session's checkpoint folder, keyed by a fingerprint of the
raw input files and the step's settings:

    <checkpoint>/offerlens/artifacts/<fingerprint>/
        processed/, interim/          stage tables
        accounts/, train/, test/      account split and the rows of each side
        ranking_<variant>/            importance ranking, kept.txt, rejected.txt
        encoder/, encoded/            fitted encoder and the encoded train rows
        final_model/                  encoder and boosted trees as one pipeline
        tuning/                       trials.csv and best_params.json

An artifact is written to a staging folder and published with one rename, so a
lost executor or a second run never leaves a half-written artifact behind, and a
later job (scoring, reports) reads what an earlier one produced.

Some rows have a null in a modelled feature: a purchase without an amount, a completion
of an uncatalogued offer. Every row is fitted and scored all the same, with 0 in
the place of such nulls; ``ml.complete`` has a mode that fails on them instead.
"""

from __future__ import annotations

import csv
import io
import json
import uuid
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import evaluation as ev
from offerlens.operators import modelling as ml
from offerlens.operators.encoding import numeric_candidates
from offerlens.operators.history import build_features
from offerlens.operators.sampling import assign_folds, fold_of, in_train, split_accounts, undersample
from offerlens.plans.stages import Sources, build_processed_table, interim_rows
from offerlens.schemas import ENGINEERED_FEATURES
from offerlens.session import input_fingerprint, path_exists, publish, read_text, store_dir, stored, write_text
from offerlens.sources import read_stage, source_path, write_stage

ARTIFACT_VERSION = "4"
MODEL_SOURCES = ("offers", "profiles", "account_events", "feature_roles")

SPLIT_SEED = 96
TRAIN_FRACTION = 0.8
N_FOLDS = 5
FOLD_SEED = 96
SAMPLE_SEED = 96

# Importance ranking settings: the selection forest and the deeper forest of the scoring artifacts.
RANKINGS = {
    "selection": dict(num_trees=100, max_depth=4, min_instances=50, seed=96, threshold=0.01, inclusive=True),
    "artifacts": dict(num_trees=100, max_depth=6, min_instances=1, seed=98, threshold=0.0, inclusive=False),
}

# Settings of the final boosted-tree model, as chosen by the tuning search.
FINAL_PARAMS = ml.GbtParams(max_depth=6, max_iter=42, step_size=0.167304, max_bins=32, seed=96)

TUNING_TRIALS = 30
TUNING_SEED = 42
PAIRS_PER_ROUND = 2  # pairs of depth and step tried at the same time
TREE_COUNTS = 5  # numbers of trees tried with each pair

# Columns that identify a processed row exactly: an account's rows are numbered by its history.
# Sums and ratios would not do, as their last digits depend on the order of addition.
ROW_IDENTITY = ("account_id", "n_transactions_so_far")
ROW_KEY = ("account_id", "time_since_test_start", "amount")
LABEL = ml.LABEL


# ------------------------------------------------------------------ artifact store


def artifact_root(spark: SparkSession, tables_dir: str) -> str:
    key = input_fingerprint(
        spark, [source_path(tables_dir, t) for t in MODEL_SOURCES], ARTIFACT_VERSION, SPLIT_SEED, TRAIN_FRACTION,
        RANKINGS, FINAL_PARAMS, TUNING_TRIALS, TUNING_SEED, N_FOLDS, SAMPLE_SEED,
    )
    return store_dir(spark, "artifacts", key)


def materialise(spark: SparkSession, final: str, build) -> str:
    """Run ``build(staging_dir)`` unless ``final`` is already published, then publish it."""
    if path_exists(spark, f"{final}/_DONE"):
        return final
    staging = f"{final}.staging-{uuid.uuid4().hex}"
    build(staging)
    write_text(spark, f"{staging}/_DONE", "")
    return publish(spark, staging, final)


def model_tables(spark: SparkSession, tables_dir: str) -> str:
    """Publish the processed table and the account split with its train and test rows."""
    final = f"{artifact_root(spark, tables_dir)}/tables"

    def build(out: str) -> None:
        processed = build_processed_table(spark, tables_dir, out)
        accounts = split_accounts(processed, TRAIN_FRACTION, SPLIT_SEED)
        write_stage(accounts, f"{out}/accounts")
        accounts = read_stage(spark, f"{out}/accounts")
        both = accounts.groupBy("account_id").agg(F.count_distinct("split").alias("n")).filter("n > 1")
        if not both.isEmpty():
            raise ValueError("the split puts some accounts into both the train and the test set")
        train = in_train(accounts, SPLIT_SEED)
        for side, rows in (("train", train), ("test", ~train)):
            write_stage(processed.filter(rows), f"{out}/{side}")

    return materialise(spark, final, build)


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stage(spark, f"{model_tables(spark, tables_dir)}/train")


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stage(spark, f"{model_tables(spark, tables_dir)}/test")


def candidate_features(spark: SparkSession, tables_dir: str) -> list[str]:
    """Int and double columns of the processed table, less the label, the key and auxiliary columns."""
    schema = train_rows(spark, tables_dir).schema
    cands = numeric_candidates(spark, schema, Sources(spark, tables_dir).feature_roles)
    return [r.column_name for r in cands.collect()]


def ranking_dir(spark: SparkSession, tables_dir: str, variant: str) -> str:
    """Publish one importance ranking with its kept and rejected lists."""
    settings = RANKINGS[variant]
    final = f"{artifact_root(spark, tables_dir)}/ranking_{variant}"

    def build(out: str) -> None:
        ranking = ml.importance_ranking(train_rows(spark, tables_dir), candidate_features(spark, tables_dir), **settings)
        write_stage(ranking.coalesce(1), f"{out}/ranking")
        rows = ranking.collect()
        write_text(spark, f"{out}/kept.txt", "\n".join(r.feature for r in rows if r.selected))
        write_text(spark, f"{out}/rejected.txt", "\n".join(r.feature for r in rows if not r.selected))

    return materialise(spark, final, build)


def kept_features(spark: SparkSession, tables_dir: str, variant: str = "selection") -> list[str]:
    text = read_text(spark, f"{ranking_dir(spark, tables_dir, variant)}/kept.txt")
    return [x for x in text.split("\n") if x]


def with_row_key(df: DataFrame) -> DataFrame:
    return ml.with_row_key(df, ROW_IDENTITY)


def _encoded_rows(encoder: PipelineModel, rows: DataFrame) -> DataFrame:
    return encoder.transform(rows).select(vector_to_array(F.col(ml.FEATURES)).alias("features"), F.col(LABEL).cast("int").alias(LABEL))


def encoded_dir(spark: SparkSession, tables_dir: str) -> str:
    """Publish the fitted encoder, and the encoded train rows with 0 in the place of nulls."""
    final = f"{artifact_root(spark, tables_dir)}/encoding"

    def build(out: str) -> None:
        features = kept_features(spark, tables_dir)
        rows = ml.complete(train_rows(spark, tables_dir), features)
        encoder = ml.encode(rows, features)
        encoder.save(f"{out}/encoder")
        write_text(spark, f"{out}/features.txt", "\n".join(ml.model_feature_names(encoder)))
        write_stage(_encoded_rows(PipelineModel.load(f"{out}/encoder"), rows), f"{out}/encoded")

    return materialise(spark, final, build)


def final_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Publish the final encoder-plus-boosted-trees pipeline, fitted on all train rows."""
    final = f"{artifact_root(spark, tables_dir)}/final_model"

    def build(out: str) -> None:
        features = kept_features(spark, tables_dir)
        rows = ml.complete(train_rows(spark, tables_dir), features)
        ml.fit_scoring_model(rows, features, FINAL_PARAMS).save(f"{out}/model")

    return materialise(spark, final, build)


def final_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{final_model_dir(spark, tables_dir)}/model")


def score_rows(
    model: PipelineModel, rows: DataFrame, keep: tuple[str, ...], on_null: str = "fill", nulls: Observation | None = None
) -> DataFrame:
    """Score every row; nulls in the model's features are settled as in :func:`ml.complete`.

    The ``keep`` columns come back as they were. ``nulls``, if given, counts in the scoring pass itself: after any action on the result,
    ``nulls.get`` has ``rows`` and ``rows_with_nulls``.
    """
    features = ml.model_feature_names(model)
    ml.require_columns(rows, features)
    if nulls is not None:
        rows = rows.observe(nulls, F.count(F.lit(1)).alias("rows"), F.count_if(~ml.null_free(features)).alias("rows_with_nulls"))
    scored = ml.score(model, ml.complete(rows.withColumn("_kept", F.struct(*keep)), features, on_null), ("_kept",))
    return scored.select(*[F.col("_kept").getField(c).alias(c) for c in keep], "prob_1", "prediction")


# ------------------------------------------------------------------ split, folds, sampling


def split_train_test_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account of the processed table with its side of the 80/20 account split and row count."""
    return read_stage(spark, f"{model_tables(spark, tables_dir)}/accounts")


def train_test_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account and row counts of the written train and test tables; fails on any shared account."""
    train, test = train_rows(spark, tables_dir), test_rows(spark, tables_dir)
    tr = train.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    te = test.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    both = tr.select("account_id").join(te.select("account_id"), "account_id", "inner")
    a = tr.agg(F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("rows")).first()
    b = te.agg(F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("rows")).first()
    overlap = both.count()
    if overlap > 0:
        raise ValueError(f"{overlap} accounts are in both the train and the test table")
    return spark.createDataFrame(
        [(a.accounts, b.accounts, overlap, int(a.rows or 0), int(b.rows or 0))],
        "train_accounts bigint, test_accounts bigint, overlap_accounts bigint, train_rows bigint, test_rows bigint",
    )


def account_cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each train account with its cross-validation fold 0..4 and train row count."""
    return assign_folds(train_rows(spark, tables_dir), N_FOLDS, FOLD_SEED)


def undersample_majority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All converted train rows and a seeded share of unconverted rows about equal in number."""
    rows = with_row_key(train_rows(spark, tables_dir))
    kept = undersample(rows, LABEL, SAMPLE_SEED, draw_cols=["_row_key"])
    return kept.select("account_id", "time_since_test_start", "amount", "real_amount", LABEL)


def _train_with_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_row_key(train_rows(spark, tables_dir)).withColumn("fold", fold_of("account_id", N_FOLDS, FOLD_SEED))


def undersampled_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each held-out fold, the balanced fitting set of the other four folds:
    every converted row plus the unconverted rows the seeded draw keeps.

    A row of fold f belongs to the fitting sets of the four other folds; it is
    repeated once per set (``heldout_fold``) and kept there by the same per-row draw
    that cross-validation uses, against that set's own class ratio.
    """
    rows = ml.with_fold_samples(_train_with_folds(spark, tables_dir), N_FOLDS, SAMPLE_SEED)
    sets = [F.when((F.col("fold") != k) & (F.col(f"sampled_{k}") > 0), F.lit(k)) for k in range(N_FOLDS)]
    out = rows.withColumn("heldout_fold", F.explode(F.array_compact(F.array(*sets))))
    return out.select(
        "heldout_fold", "fold", "account_id", "time_since_test_start", "amount", "real_amount", LABEL
    )


# ------------------------------------------------------------------ features


def _ranking(spark: SparkSession, tables_dir: str, variant: str) -> DataFrame:
    return read_stage(spark, f"{ranking_dir(spark, tables_dir, variant)}/ranking").orderBy("rank")


def select_features_by_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest importance of every numeric candidate; kept when at least 0.01."""
    return _ranking(spark, tables_dir, "selection")


def select_features_for_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deeper forest importance of every numeric candidate; kept when above 0."""
    return _ranking(spark, tables_dir, "artifacts")


def encode_training_table(spark: SparkSession, tables_dir: str, on_null: str = "fill") -> DataFrame:
    """The kept features of every train row as one double array, with the label.

    Nulls in features count as 0; with ``on_null="fail"`` the first one stops the job.
    """
    saved = encoded_dir(spark, tables_dir)
    if on_null == "fill":
        return read_stage(spark, f"{saved}/encoded")
    rows = ml.complete(train_rows(spark, tables_dir), kept_features(spark, tables_dir), on_null)
    return _encoded_rows(PipelineModel.load(f"{saved}/encoder"), rows)


# ------------------------------------------------------------------ cross-validation and tuning


def _cv_frame(spark: SparkSession, tables_dir: str, merged: bool = True) -> DataFrame:
    """Train rows as (features vector, label, fold, weights), cached for many fits.

    ``merged`` joins rows that boosted trees cannot tell apart. Forests draw single rows, so they need them unmerged.
    """
    features = kept_features(spark, tables_dir)
    rows = ml.complete(_train_with_folds(spark, tables_dir), features).withColumn(LABEL, F.col(LABEL).cast("double"))
    rows = ml.with_fold_samples(rows, N_FOLDS, SAMPLE_SEED)
    samples = [f"sampled_{fold}" for fold in range(N_FOLDS)]
    if merged:
        ranges, names = ml.value_ranges(rows, features)
        rows = rows if ranges is None else ranges.transform(rows)
        encoder, key = ml.encode(rows, names), names
        rows = ml.merged_rows(rows, [*names, LABEL, "fold"], samples)
    else:
        encoder, key = PipelineModel.load(f"{encoded_dir(spark, tables_dir)}/encoder"), ["_row_key"]
        rows = rows.withColumn(ml.WEIGHT, F.lit(1.0))
    enc = encoder.transform(ml.dealt_for_fits(rows, *key))
    return ml.cached(enc.select(ml.FEATURES, LABEL, "fold", ml.WEIGHT, *samples))


COMPARED_MODELS = ("DT", "RF", "GBT")
SETTINGS = ("original", "manual_sampling")


def compare_models_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean grouped five-fold AUC of DT, RF and GBT, each without and with undersampling."""
    frames = {merged: _cv_frame(spark, tables_dir, merged) for merged in (True, False)}
    cells = [(name, setting) for name in COMPARED_MODELS for setting in SETTINGS]
    fits = [
        fit
        for name, setting in cells
        for fit in ml.fold_fits(
            frames[name == "GBT"],
            partial(ml.model_family, name, SAMPLE_SEED),
            k=N_FOLDS,
            undersample_fit=setting == "manual_sampling",
            output="raw",
        )
    ]
    try:
        folds = ml.fit_all(spark, fits, ml.fits_at_once(frames[False]))
    finally:
        for data in frames.values():
            data.unpersist()
    out = [(*cell, ml.mean_auc(folds[i * N_FOLDS : (i + 1) * N_FOLDS]), N_FOLDS) for i, cell in enumerate(cells)]
    return spark.createDataFrame(out, "model string, setting string, mean_auc double, n_folds int")


def group_cross_validate_gbt(
    spark: SparkSession,
    tables_dir: str,
    max_depth: int = 5,
    max_iter: int = 20,
    step_size: float = 0.1,
    undersample: bool = False,
) -> DataFrame:
    """Per-fold AUC of boosted trees with one setting, and the mean over folds (fold null)."""
    data = _cv_frame(spark, tables_dir)
    params = ml.GbtParams(max_depth=max_depth, max_iter=max_iter, step_size=step_size, seed=96)
    try:
        fits = ml.fold_fits(data, lambda: ml.gbt(params), k=N_FOLDS, undersample_fit=undersample)
        folds = ml.fit_all(spark, fits, ml.fits_at_once(data))
    finally:
        data.unpersist()
    rows = [(f.fold, f.auc, f.n_fit_rows, f.n_eval_rows) for f in folds]
    rows.append((None, ml.mean_auc(folds), None, None))
    return spark.createDataFrame(rows, "fold int, auc double, n_fit_rows bigint, n_eval_rows bigint")


def search_settings(spark: SparkSession, root: str, data: Callable[[], DataFrame], n_rounds: int, **search) -> list[ml.Trial]:
    """All trials of a search over boosted-tree settings, whose finished rounds are saved one by one below ``root``.

    A search that was stopped goes on with the first round that is not there. ``data`` gives the encoded rows and is called only if a
    round is missing; ``search`` are settings of :func:`offerlens.operators.modelling.search_round`.
    """
    trials: list[ml.Trial] = []
    rows: list[DataFrame] = []

    def build(number: int, out: str) -> None:
        if not rows:
            rows.append(data())
        found = ml.search_round(rows[0], trials, number=number, explore=3 * number < n_rounds, **search)
        write_text(spark, f"{out}/trials.json", json.dumps([[asdict(p), auc] for p, auc in found]))

    try:
        for number in range(n_rounds):
            saved = materialise(spark, f"{root}/round-{number}", partial(build, number))
            trials += [(ml.GbtParams(**p), auc) for p, auc in json.loads(read_text(spark, f"{saved}/trials.json"))]
    finally:
        for r in rows:
            r.unpersist()
    return trials


def tuning_dir(spark: SparkSession, tables_dir: str) -> str:
    """Publish the tuning trials (CSV with a header) and the best parameters (JSON)."""
    final = f"{artifact_root(spark, tables_dir)}/tuning"

    def build(out: str) -> None:
        n_rounds = TUNING_TRIALS // (PAIRS_PER_ROUND * TREE_COUNTS)
        trials = search_settings(
            spark, f"{final}-rounds", partial(_cv_frame, spark, tables_dir), n_rounds, seed=TUNING_SEED, pairs=PAIRS_PER_ROUND, size=TREE_COUNTS, k=N_FOLDS
        )
        best = max((i for i, (_, auc) in enumerate(trials) if auc is not None), key=lambda i: (trials[i][1], -i), default=None)
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        w.writerow(["trial", "max_depth", "max_iter", "step_size", "mean_auc", "state", "best"])
        for i, (p, auc) in enumerate(trials):
            state = "failed" if auc is None else "complete"
            w.writerow([i + 1, p.max_depth, p.max_iter, repr(p.step_size), "" if auc is None else repr(auc), state, i == best])
        write_text(spark, f"{out}/trials.csv", buf.getvalue())
        if best is not None:
            p = trials[best][0]
            settings = {"maxDepth": p.max_depth, "maxIter": p.max_iter, "stepSize": p.step_size}
            write_text(spark, f"{out}/best_params.json", json.dumps(settings))

    return materialise(spark, final, build)


def tune_gbt_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 tuning trials with their settings, mean AUC, state and the best one flagged."""
    text = read_text(spark, f"{tuning_dir(spark, tables_dir)}/trials.csv")
    rows = []
    for r in csv.DictReader(io.StringIO(text)):
        rows.append(
            (
                int(r["trial"]),
                int(r["max_depth"]),
                int(r["max_iter"]),
                float(r["step_size"]),
                float(r["mean_auc"]) if r["mean_auc"] else None,
                r["state"],
                r["best"] == "True",
            )
        )
    return spark.createDataFrame(
        rows, "trial int, max_depth int, max_iter int, step_size double, mean_auc double, state string, best boolean"
    )


# ------------------------------------------------------------------ final model and reports


def train_final_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of the final boosted-tree model, in the model's feature order."""
    imp = ml.feature_importances(final_model(spark, tables_dir))
    rows = [(n, v, n in ENGINEERED_FEATURES) for n, v in imp if v != 0.0]
    return spark.createDataFrame(rows, "feature string, importance double, engineered boolean")


def engineered_importance_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of the final model's importance held by the seven engineered features."""
    imp = train_final_gbt(spark, tables_dir)
    total = F.sum("importance")
    eng = F.sum(F.when(F.col("engineered"), F.col("importance")).otherwise(F.lit(0.0)))
    return imp.agg(
        F.when(total > 0, F.lit(100.0) * eng / total).alias("engineered_pct"),
        F.count_if(F.col("engineered") & (F.col("importance") != 0)).cast("long").alias("n_engineered"),
        F.count_if(F.col("importance") != 0).cast("long").alias("n_features"),
    )


def score_test_set(spark: SparkSession, tables_dir: str, on_null: str = "fill", nulls: Observation | None = None) -> DataFrame:
    """Every test row with the final model's conversion probability, predicted class and label.

    ``on_null`` and ``nulls`` settle and count nulls in features, see :func:`score_rows`.
    """
    scored = score_rows(final_model(spark, tables_dir), test_rows(spark, tables_dir), (*ROW_KEY, LABEL), on_null, nulls)
    return scored.select(*ROW_KEY, "prob_1", "prediction", F.col(LABEL).cast("int").alias("label"))


def _scored_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_test_set(spark, tables_dir).filter(F.col("prob_1").isNotNull())


def campaign_gains_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decile gains table of the final model's test scores, decile 10 down to 1."""
    pts = ev.with_points(_scored_test(spark, tables_dir), prob="prob_1")
    ranked = ev.with_decile(ev.score_rank(pts, key=ROW_KEY))
    return ev.decile_gains(ranked)


def campaign_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class report of the test scores at the F1-best threshold, which every row repeats."""
    scored = _scored_test(spark, tables_dir)
    best = ev.best_f1_threshold(scored, score="prob_1").first()
    t = None if best is None else float(best.threshold)
    if t is None:
        pred = scored.withColumn("prediction", F.lit(0))
    else:
        pred = scored.withColumn("prediction", (F.col("prob_1") >= F.lit(t).cast("float")).cast("int"))
    return ev.classification_report(pred).withColumn("threshold", F.lit(t).cast("double"))


def final_model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of the final model on its train rows and on the held-out test rows."""
    model = final_model(spark, tables_dir)
    parts = []
    for side, rows in (("train", train_rows(spark, tables_dir)), ("test", test_rows(spark, tables_dir))):
        scored = score_rows(model, rows, (LABEL,)).filter(F.col("prob_1").isNotNull())
        auc = ev.roc_auc(scored.select(F.col("prob_1").alias("score"), F.col(LABEL).cast("int").alias("label")))
        parts.append(auc.select(F.lit(side).alias("split"), "auc", "n_pos", "n_neg"))
    return parts[0].unionByName(parts[1])


def test_auc_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out AUC of the final model within each registration year and each gender.

    A good overall AUC can hide cohorts the model ranks poorly; this shows them.
    Each scored test row joins one year cohort and one gender cohort (a null year
    or gender is a cohort of its own), and all cohorts are measured in one pass.
    """
    scored = score_rows(final_model(spark, tables_dir), test_rows(spark, tables_dir), ("reg_year", "gender", LABEL))
    scored = scored.filter(F.col("prob_1").isNotNull())
    member = F.explode(
        F.array(
            F.struct(F.lit("registration_year").alias("cohort"), F.col("reg_year").cast("string").alias("value")),
            F.struct(F.lit("gender").alias("cohort"), F.col("gender").alias("value")),
        )
    )
    rows = scored.select(
        member.alias("m"), F.col("prob_1").alias("score"), F.col(LABEL).cast("int").alias("label")
    ).select("m.cohort", "m.value", "score", "label")
    auc = ev.roc_auc_by(rows, ["cohort", "value"])
    return auc.select(
        "cohort", "value", (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "n_pos", "n_neg", "auc"
    ).orderBy("cohort", F.col("value").asc_nulls_first())


def final_model_training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class report of the final model on its own train rows at the 0.5 rule."""
    scored = score_rows(final_model(spark, tables_dir), train_rows(spark, tables_dir), (LABEL,))
    scored = scored.filter(F.col("prob_1").isNotNull()).select(
        F.col(LABEL).cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )
    return ev.classification_report(scored)


def score_raw_events(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, on_null: str = "fill", nulls: Observation | None = None
) -> DataFrame:
    """Raw sources to processed purchase rows, each scored by the saved final model.

    ``on_null`` and ``nulls`` settle and count nulls in features, see :func:`score_rows`.
    """
    model = PipelineModel.load(model_path) if model_path else final_model(spark, tables_dir)
    processed = build_features(stored(interim_rows(spark, tables_dir), "interim"))
    scored = score_rows(model, processed, (*ROW_KEY, LABEL), on_null, nulls)
    return scored.select(*ROW_KEY, F.col(LABEL).cast("int").alias(LABEL), "prob_1", "prediction")
