"""Tree models on Spark MLlib: importance ranking, grouped cross-validation, tuning
search, final fit and scoring.

Fits are MLlib estimators, so each one is distributed over the rows. Independent
fits (folds, model families, trials of one search round) go through one bounded
pool, :func:`fit_all`, so their Spark jobs overlap on the cluster. Only model-sized
values (importances, one AUC per fold) come back to the Spark driver.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from queue import SimpleQueue

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Bucketizer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.storagelevel import StorageLevel

from offerlens.operators.encoding import assembled_names, encoder_pipeline
from offerlens.operators.evaluation import roc_auc, roc_auc_by
from offerlens.operators.forest import forest_importances, pack_rows
from offerlens.operators.sampling import class_counts, uniform_draw
from offerlens.session import stored

LABEL = "target_converted"
FEATURES = "features"
FITS_AT_ONCE = 10  # each fit holds its own copy of the training rows while it runs
HELD_ROWS = 2_000_000  # rows a core, copies included, that running fits hold; each takes about 250 bytes of memory
FIT_ROWS = 100_000  # rows of one task of a fit
RANGES = 32  # ranges that a fit cuts a numeric feature into, as many as MLlib's trees tell apart
WEIGHT = "n_rows"  # how many table rows a row to fit stands for
FOREST_DRAWS = 400_000_000  # rows times trees that a forest passes over at a time
FOREST_TREES = 20  # with fewer trees, reading the rows counts for more than growing the trees


def fit_all(spark: SparkSession, fits: Sequence[Callable[[], object]], at_once: int = FITS_AT_ONCE) -> list:
    """Results of independent fits, in order, with at most ``at_once`` of them running.

    Each running fit has a scheduler pool of its own: with ``spark.scheduler.mode=FAIR`` they share the
    executors evenly, so short fits do not wait for long ones. The first error stops those that have not begun.
    """
    free = SimpleQueue()
    for i in range(at_once):
        free.put(f"fit-{i}")

    def run(fit: Callable[[], object]) -> object:
        pool = free.get()
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", pool)
        try:
            return fit()
        finally:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)
            free.put(pool)

    with ThreadPoolExecutor(max_workers=max(1, min(at_once, len(fits)))) as threads:
        running = [threads.submit(run, fit) for fit in fits]
        try:
            return [r.result() for r in running]
        except BaseException:
            threads.shutdown(wait=False, cancel_futures=True)
            raise


def fits_at_once(data: DataFrame) -> int:
    """How many fits on ``data`` may run at a time, so that their copies of its rows stay in memory.

    Where the rows are many, a single fit keeps all cores busy.
    """
    room = HELD_ROWS * data.sparkSession.sparkContext.defaultParallelism
    return max(1, min(FITS_AT_ONCE, room // max(1, data.count())))


def dealt_for_fits(df: DataFrame, *key: str) -> DataFrame:
    """Rows dealt out by the columns ``key`` into as many partitions as their number calls for.

    A fit runs several small jobs per tree, so a task too many costs more than it saves.
    """
    return df.repartition(max(1, -(-df.count() // FIT_ROWS)), *key)


class IncompleteFeatures(ValueError):
    """Raised when a column a model needs is missing or holds nulls it cannot encode."""


def null_free(cols: Sequence[str]):
    """True where none of ``cols`` is null (or NaN)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def complete(df: DataFrame, cols: Sequence[str], on_null: str = "fill") -> DataFrame:
    """Settle nulls (and NaNs) in the features ``cols``, so that every row can be fitted and scored.

    ``on_null="fill"`` puts 0 in their place; ``"fail"`` stops the job with the column's name.
    Text features stay as they are, as their indexer has a place for nulls.
    """
    if on_null not in ("fill", "fail"):
        raise ValueError(f"on_null is 'fill' or 'fail', not {on_null!r}")

    def settled(c: str):
        other = F.lit(0.0) if on_null == "fill" else F.raise_error(F.lit(f"null in feature {c}")).cast("double")
        return F.when(null_free([c]), F.col(c)).otherwise(other.cast(df.schema[c].dataType))

    return df.withColumns({c: settled(c) for c in cols if not isinstance(df.schema[c].dataType, StringType)})


class FillNulls(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds a copy of each numeric feature with 0 in the place of nulls and NaNs."""

    features = Param(Params._dummy(), "features", "numeric columns to copy", TypeConverters.toListString)

    def __init__(self, features: Sequence[str] = ()):
        super().__init__()
        self._set(features=list(features))

    def output_names(self) -> list[str]:
        return [f"{c}_filled" for c in self.getOrDefault(self.features)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.features)
        return dataset.withColumns({new: F.when(null_free([c]), F.col(c)).otherwise(0) for c, new in zip(cols, self.output_names())})


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise IncompleteFeatures(f"columns the model needs are missing: {missing}")


# ---------------------------------------------------------------- importance ranking


def forest_sizes(n_rows: int, num_trees: int) -> list[tuple[int, int]]:
    """First tree and number of trees of each forest that ``num_trees`` trees on ``n_rows`` rows are grown in."""
    size = min(num_trees, max(FOREST_TREES, FOREST_DRAWS // max(1, n_rows)))
    return [(first, min(size, num_trees - first)) for first in range(0, num_trees, size)]


def importance_ranking(
    train: DataFrame,
    candidates: Sequence[str],
    *,
    num_trees: int,
    max_depth: int,
    seed: int,
    min_instances: int = 1,
    threshold: float,
    inclusive: bool,
    label: str = LABEL,
) -> DataFrame:
    """Fit a random forest on ``candidates`` and rank them by normalised importance.

    One row per candidate: ``importance`` (share of the total, 6 places), ``rank``
    (1 = most important, ties in candidate order) and ``selected`` (unrounded
    importance ``>= threshold`` when ``inclusive`` else ``> threshold``). Nulls in
    candidates count as 0.

    Rows are packed once, at a byte for each feature, and every level of the trees passes over them. The trees of a large
    table are grown in several smaller forests, each with a seed of its own, so that no task runs for long.
    """
    require_columns(train, list(candidates) + [label])
    rows = complete(train, candidates).select(*[F.col(c).cast("double").alias(c) for c in (*candidates, label)])
    cuts = range_starts(rows, candidates)
    packed = stored(pack_rows(rows, cuts), "packed-rows")
    blocks = cached(packed.repartition(train.sparkSession.sparkContext.defaultParallelism))
    imp = [0.0] * len(candidates)
    try:
        for first, size in forest_sizes(rows.count(), num_trees):
            found = forest_importances(
                blocks,
                len(candidates),
                1 + max(map(len, cuts)),
                num_trees=size,
                max_depth=max_depth,
                min_instances=min_instances,
                seed=random.Random(f"{seed}-{first}").getrandbits(31) if first else seed,
            )
            # A forest's importances are the mean of its trees' own, so they count by its number of trees.
            imp = [x + size * float(y) for x, y in zip(imp, found)]
    finally:
        blocks.unpersist()
    total = float(sum(imp))
    shares = [float(x) / total if total > 0 else 0.0 for x in imp]
    order = sorted(range(len(shares)), key=lambda i: (-shares[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    keep = [(s >= threshold) if inclusive else (s > threshold) for s in shares]
    data = [(candidates[i], round(shares[i], 6), rank[i], keep[i]) for i in range(len(candidates))]
    spark = train.sparkSession
    return spark.createDataFrame(data, "feature string, importance double, rank int, selected boolean").orderBy("rank")


# ---------------------------------------------------------------- estimators


@dataclass(frozen=True)
class GbtParams:
    max_depth: int = 5
    max_iter: int = 20
    step_size: float = 0.1
    max_bins: int = 32
    seed: int = 96


def gbt(p: GbtParams) -> GBTClassifier:
    return GBTClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        lossType="logistic",
        maxDepth=p.max_depth,
        maxIter=p.max_iter,
        stepSize=p.step_size,
        maxBins=p.max_bins,
        seed=p.seed,
    )


def model_family(name: str, seed: int = 96):
    """The three compared families with MLlib defaults: 'DT' (no seed), 'RF' and 'GBT' (seeded)."""
    if name == "DT":
        return DecisionTreeClassifier(featuresCol=FEATURES, labelCol=LABEL)
    if name == "RF":
        return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, seed=seed)
    if name == "GBT":
        return GBTClassifier(featuresCol=FEATURES, labelCol=LABEL, seed=seed)
    raise ValueError(f"unknown model family {name!r}")


def encode(df: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit the encoder (string indexing, then assembly in ``features`` order)."""
    require_columns(df, features)
    return encoder_pipeline(df, list(features), FEATURES).fit(df)


def value_ranges(df: DataFrame, features: Sequence[str]) -> tuple[Bucketizer | None, list[str]]:
    """Stage that cuts numeric features into ``RANGES`` ranges of about equally many rows, and the names of all features after it.

    Text features and those with few values stay as they are. A value that many rows share has a range of its own.
    """
    numbers = [c for c in features if not isinstance(df.schema[c].dataType, StringType)]
    shares = [i / RANGES for i in range(1, RANGES)]
    measures = [m for c in numbers for m in (F.approx_count_distinct(c), F.percentile_approx(F.col(c).cast("double"), shares, 10_000))]
    found = df.agg(*measures).first() if measures else ()
    splits = {}
    for c, n_values, at in zip(numbers, found[::2], found[1::2]):
        if n_values > RANGES:
            # Ranges end a little beside the values, as sums of the same amounts can differ in their last digits.
            beside = lambda x: max(abs(x) * 1e-9, 5e-324)
            below, above = {x - beside(x) for x in at}, {x + beside(x) for x, y in zip(at, at[1:]) if x == y}
            splits[c] = [-math.inf, *sorted(x for x in below | above if math.isfinite(x)), math.inf]
    names = [f"{c}_range" if c in splits else c for c in features]
    if not splits:
        return None, names
    return Bucketizer(splitsArray=list(splits.values()), inputCols=list(splits), outputCols=[f"{c}_range" for c in splits]), names


def range_starts(df: DataFrame, features: Sequence[str]) -> list[list[float]]:
    """Where the ranges of :func:`value_ranges` begin, but for the first one of each feature. A feature with few values has one for each."""
    ranges, names = value_ranges(df, features)
    splits = {} if ranges is None else dict(zip(ranges.getInputCols(), ranges.getSplitsArray()))
    few = [c for c in features if c not in splits]
    values = df.agg(*[F.sort_array(F.collect_set(c)) for c in few]).first() if few else ()
    return [list(splits[c][1:-1]) if c in splits else values[few.index(c)][1:] for c in features]


def merged_rows(df: DataFrame, by: Sequence[str], counts: Sequence[str] = ()) -> DataFrame:
    """One row for all that are equal in ``by``, with their number in ``WEIGHT`` and the sums of ``counts``.

    Trees see no difference between such rows. Fits pass over their rows hundreds of times, so merging them first pays.
    """
    for c in by:  # ranges are marked as categories, which trees would split into any two sets; they have an order to keep
        df = df.withMetadata(c, {})
    return stored(df.groupBy(*by).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT), *[F.sum(c).alias(c) for c in counts]), "rows-to-fit")


def fit_scoring_model(train: DataFrame, features: Sequence[str], params: GbtParams) -> PipelineModel:
    """Encoder and boosted trees as one pipeline, so they save, reload and score together."""
    rows = train.withColumn(LABEL, F.col(LABEL).cast("double"))
    require_columns(rows, features)
    ranges, names = value_ranges(rows, features)
    first = [] if ranges is None else [ranges]
    for stage in first:
        rows = stage.transform(rows)
    enc = encode(rows, names)
    data = cached(enc.transform(dealt_for_fits(merged_rows(rows, [*names, LABEL]), *names)))
    try:
        model = gbt(params).setWeightCol(WEIGHT).fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[*first, *enc.stages, model])


def model_feature_names(model: PipelineModel) -> list[str]:
    """The columns that a model reads, in the order of its feature vector."""
    source = {new: c for s in model.stages if isinstance(s, Bucketizer) for c, new in zip(s.getInputCols(), s.getOutputCols())}
    return [source.get(c, c) for c in assembled_names(PipelineModel(stages=[s for s in model.stages if not _is_predictor(s)]))]


def _is_predictor(stage) -> bool:
    return hasattr(stage, "featureImportances")


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    names = model_feature_names(model)
    est = [s for s in model.stages if _is_predictor(s)][-1]
    imp = est.featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(names, imp, strict=True)]


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``prob_1`` (float) and ``prediction`` (1.0 when prob_1 > 0.5).

    Every feature the model uses must be present; a null in one makes the
    assembler fail the job.
    """
    require_columns(df, model_feature_names(model))
    out = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1].cast("float")
    return out.select(
        *keep, prob.alias("prob_1"), F.when(prob > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction")
    )


# ---------------------------------------------------------------- grouped cross-validation


def _raw_positive(model, df: DataFrame) -> DataFrame:
    """Raw positive-class output (leaf counts for a tree, margin for boosted trees) and the label."""
    out = model.transform(df)
    return out.select(vector_to_array(F.col("rawPrediction"))[1].alias("score"), F.col(LABEL).cast("int").alias("label"), WEIGHT)


def _probability(model, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    return out.select(vector_to_array(F.col("probability"))[1].alias("score"), F.col(LABEL).cast("int").alias("label"), WEIGHT)


@dataclass(frozen=True)
class FoldResult:
    fold: int
    auc: float | None
    n_fit_rows: int
    n_eval_rows: int


def with_fold_samples(df: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``sampled_0`` and so on: 1 if undersampling keeps the row in the set that is fitted while that fold is held out, else 0.

    Draws and shares are those of :func:`offerlens.operators.sampling.undersample` by ``_row_key``.
    """
    counts = {r.fold: (r.p, r.n) for r in df.groupBy("fold").agg(F.count_if(F.col(LABEL) == 1).alias("p"), F.count_if(F.col(LABEL) == 0).alias("n")).collect()}
    draw = uniform_draw(["_row_key"], seed, "undersample")
    samples = {}
    for fold in range(k):
        p, n = (sum(c[i] for f, c in counts.items() if f != fold) for i in (0, 1))
        kept = F.lit(True) if n <= p else (F.col(LABEL) == 1) | ((F.col(LABEL) == 0) & (draw < F.lit(p / n)))
        samples[f"sampled_{fold}"] = kept.cast("double")
    return df.withColumns(samples)


def fold_fits(
    encoded: DataFrame,
    make_estimator: Callable[[], object],
    *,
    k: int = 5,
    undersample_fit: bool = False,
    output: str = "probability",
    fail_on_degenerate: bool = True,
) -> list[Callable[[], FoldResult]]:
    """The fits of a grouped k-fold cross-validation, to be run by :func:`fit_all`.

    ``encoded`` holds ``features``, the label, ``fold`` (per account), ``WEIGHT`` and the columns of :func:`with_fold_samples`. Each one
    fits on the other folds (optionally undersampled), scores the held-out fold, and takes the exact AUC.
    """
    scorer = _probability if output == "probability" else _raw_positive
    data = encoded.withColumn(LABEL, F.col(LABEL).cast("double"))

    def one(fold: int) -> FoldResult:
        fit_rows = data.filter(F.col("fold") != fold)
        eval_rows = data.filter(F.col("fold") == fold)
        if undersample_fit:
            fit_rows = fit_rows.withColumn(WEIGHT, F.col(f"sampled_{fold}")).filter(F.col(WEIGHT) > 0)
        n_eval_pos, n_eval_neg = class_counts(eval_rows, LABEL, WEIGHT)
        n_fit_pos, n_fit_neg = class_counts(fit_rows, LABEL, WEIGHT)
        n_fit, n_eval = n_fit_pos + n_fit_neg, n_eval_pos + n_eval_neg
        if fail_on_degenerate and (n_eval == 0 or n_eval_pos == 0 or n_eval_neg == 0 or n_fit_pos == 0 or n_fit_neg == 0):
            raise ValueError(
                f"fold {fold} cannot be scored: fit rows {n_fit} ({n_fit_pos} positive), "
                f"held-out rows {n_eval} ({n_eval_pos} positive)"
            )
        model = make_estimator().setWeightCol(WEIGHT).fit(fit_rows)
        auc = roc_auc(scorer(model, eval_rows), weight=WEIGHT).first().auc
        return FoldResult(fold, None if auc is None else float(auc), n_fit, n_eval)

    return [partial(one, fold) for fold in range(k)]


def mean_auc(folds: Sequence[FoldResult]) -> float | None:
    """Mean over the folds; null if one of them has no AUC."""
    aucs = [f.auc for f in folds]
    return None if None in aucs else sum(aucs) / len(aucs)


def with_row_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``_row_key``, a hash of the row's content used for per-row sampling draws."""
    return df.withColumn("_row_key", F.xxhash64(*[F.col(c) for c in cols]))


def cached(df: DataFrame) -> DataFrame:
    """Persist a frame reused by many fits; memory first, spilling to disk, rebuilt from lineage if lost."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# ---------------------------------------------------------------- tuning search


@dataclass(frozen=True)
class SearchSpace:
    max_depth: tuple[int, int] = (3, 8)
    max_iter: tuple[int, int] = (10, 50)
    step_size: tuple[float, float] = (0.01, 0.3)


def propose(space: SearchSpace, rng: random.Random, done: list[tuple[GbtParams, float]], explore: bool, size: int) -> list[GbtParams]:
    """``size`` trials of one depth and step that differ in their number of trees.

    Depth and step are uniform draws while ``explore`` holds, later mostly small steps away from one of
    the three best finished trials.
    """
    (lo_d, hi_d), (lo_s, hi_s), (lo_i, hi_i) = space.max_depth, space.step_size, space.max_iter
    if explore or not done or rng.random() < 0.25:
        depth, step = rng.randint(lo_d, hi_d), rng.uniform(lo_s, hi_s)
    else:
        base = rng.choice(sorted(done, key=lambda t: -t[1])[:3])[0]
        depth = min(hi_d, max(lo_d, base.max_depth + rng.choice((-1, 0, 0, 1))))
        step = min(hi_s, max(lo_s, base.step_size * rng.uniform(0.7, 1.4)))
    trees = rng.sample(range(lo_i, hi_i + 1), min(size, hi_i - lo_i + 1))
    return [GbtParams(max_depth=depth, max_iter=n, step_size=step) for n in (trees * size)[:size]]


def first_trees(model, n: int):
    """The boosted-tree model made of the first ``n`` trees: what fitting ``n`` rounds would give.

    Builds the shorter model in the driver's JVM, so it needs a classic session, not a Spark Connect one.
    """
    from pyspark.ml.classification import GBTClassificationModel

    java = model._java_obj
    spark = java.getClass().getClassLoader()  # the loader that holds Spark's classes
    kind = spark.loadClass("org.apache.spark.ml.regression.DecisionTreeRegressionModel")
    jvm, gateway = _gateway()
    trees = jvm.java.lang.reflect.Array.newInstance(kind, n)
    weights = gateway.new_array(jvm.double, n)
    for i in range(n):
        jvm.java.lang.reflect.Array.set(trees, i, java.trees()[i])
        weights[i] = float(model.treeWeights[i])
    cut = jvm.org.apache.spark.ml.classification.GBTClassificationModel(f"{model.uid}_{n}", trees, weights, model.numFeatures)
    return GBTClassificationModel(cut).setFeaturesCol(FEATURES)


def _gateway():
    from pyspark import SparkContext

    return SparkContext._active_spark_context._jvm, SparkContext._active_spark_context._gateway


Trial = tuple[GbtParams, float | None]


def search_round(
    encoded: DataFrame, done: Sequence[Trial], *, number: int, explore: bool, seed: int = 42, space: SearchSpace = SearchSpace(), pairs: int = 2, size: int = 5, k: int = 5
) -> list[Trial]:
    """One round of a seeded search over boosted-tree settings: ``pairs`` pairs of depth and step with ``size`` numbers of trees each.

    Each trial is scored by its mean AUC over ``k`` grouped folds; null if a fold cannot be scored. The trials depend on the seed, the
    round's ``number`` and the trials ``done`` before it alone, so a search can go on from saved rounds.
    Boosting adds trees one by one, so the longest trial of a pair holds the others: each fold is fitted once per
    pair and scored at every trial's number of trees, all folds in one pass.
    """
    rng = random.Random(f"{seed}-{number}")
    data = encoded.withColumn(LABEL, F.col(LABEL).cast("double"))
    known = [(p, auc) for p, auc in done if auc is not None]
    groups = [propose(space, rng, known, explore, size) for _ in range(pairs)]
    trials = [p for group in groups for p in group]

    def scored(first: int, group: list[GbtParams], fold: int) -> DataFrame:
        model = gbt(max(group, key=lambda p: p.max_iter)).setWeightCol(WEIGHT).fit(data.filter(F.col("fold") != fold))
        rows = data.filter(F.col("fold") == fold)
        for i, p in enumerate(group):
            cut = first_trees(model, min(p.max_iter, model.getNumTrees))
            rows = cut.setProbabilityCol(f"p{i}").setRawPredictionCol("").setPredictionCol("").transform(rows)
        scores = [F.struct(F.lit(first + i).alias("trial"), vector_to_array(F.col(f"p{i}"))[1].alias("score")) for i in range(len(group))]
        return rows.select(F.col(LABEL).cast("int").alias("label"), F.lit(fold).alias("fold"), WEIGHT, F.inline(F.array(*scores)))

    fits = [partial(scored, g * size, group, fold) for g, group in enumerate(groups) for fold in range(k)]
    aucs: dict[int, list[float | None]] = {i: [] for i in range(len(trials))}
    for r in roc_auc_by(reduce(DataFrame.unionAll, fit_all(encoded.sparkSession, fits, fits_at_once(data))), ["trial", "fold"], weight=WEIGHT).collect():
        aucs[r.trial].append(r.auc)
    return [(p, sum(aucs[i]) / k if len(aucs[i]) == k and None not in aucs[i] else None) for i, p in enumerate(trials)]
