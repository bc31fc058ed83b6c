"""Evaluation of scores against a 0/1 label, computed on Spark.

Every metric here aggregates first (per distinct score, per points value or per
decile) and only then orders the small aggregate, so nothing is collected to the
Spark driver and no task holds all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.functions.columns import float32_points
from offerlens.operators.ordering import global_rank, prefix_sums


def formula_scores(interim: DataFrame) -> DataFrame:
    """Stand-in scores for checking the metrics: ``amount / (amount + 100)`` on rows with an amount."""
    return interim.filter(F.col("amount").isNotNull()).select(
        "account_id",
        "time_since_test_start",
        "amount",
        (F.col("amount") / (F.col("amount") + F.lit(100.0))).alias("score"),
        F.col("target_converted").cast("int").alias("label"),
    )


def _score_counts(df: DataFrame, score: str, label: str, groups: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Positives and negatives per score; ``weight`` names a column that tells how many rows each one stands for."""
    n = F.lit(1) if weight is None else F.col(weight)
    return df.groupBy(*groups, F.col(score).alias("s")).agg(
        F.sum(F.col(label) * n).cast("long").alias("pos"),
        F.sum((1 - F.col(label)) * n).cast("long").alias("neg"),
    )


def roc_auc(df: DataFrame, score: str = "score", label: str = "label", weight: str | None = None) -> DataFrame:
    """Exact ROC AUC (ties count one half) with the class counts: one row ``(auc, n_pos, n_neg)``."""
    g = prefix_sums(_score_counts(df, score, label, weight=weight), ["s"], ["neg"])
    agg = g.agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("u"),
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
    )
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("long")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("long")
    auc = F.when((n_pos > 0) & (n_neg > 0), F.col("u") / (n_pos.cast("double") * n_neg.cast("double")))
    return agg.select(auc.alias("auc"), n_pos.alias("n_pos"), n_neg.alias("n_neg"))


def roc_auc_by(df: DataFrame, groups: list[str], score: str = "score", label: str = "label", weight: str | None = None) -> DataFrame:
    """Exact ROC AUC (ties count one half) within each group: ``(*groups, auc, n_pos, n_neg)``.

    Rows are first reduced to one per group and distinct score; the running count of
    negatives then restarts per group without any task holding a whole group. A group
    with only one class gets a null AUC.
    """
    g = prefix_sums(_score_counts(df, score, label, groups, weight), ["s"], ["neg"], partition_cols=groups)
    agg = g.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("u"),
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(*groups, auc.alias("auc"), "n_pos", "n_neg")


def binned_roc_auc(df: DataFrame, score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """ROC AUC from Spark's evaluator over at most ``bins`` score bins, with exact class counts."""
    spark = df.sparkSession
    counts = df.agg(F.sum(label).cast("long").alias("n_pos"), F.sum(1 - F.col(label)).cast("long").alias("n_neg")).first()
    n_pos, n_neg = counts.n_pos or 0, counts.n_neg or 0
    auc = None
    if n_pos > 0 and n_neg > 0:
        ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_l", metricName="areaUnderROC", numBins=bins)
        auc = float(ev.evaluate(df.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_l"))))
    return spark.createDataFrame([(auc, n_pos, n_neg)], "auc double, n_pos bigint, n_neg bigint")


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score ``t``: positives and negatives with score >= t, precision, recall and F1."""
    g = prefix_sums(_score_counts(df, score, label), ["s"], ["pos", "neg"])
    tp = F.col("pos_total") - F.col("pos_before")
    fp = F.col("neg_total") - F.col("neg_before")
    fn = F.col("pos_total") - tp
    den = 2 * tp + fp + fn
    return g.select(
        F.col("s").cast("double").alias("threshold"),
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.when(F.col("pos_total") > 0, tp / F.col("pos_total")).alias("recall"),
        F.when(den > 0, 2 * tp / den).otherwise(F.lit(0.0)).alias("f1"),
        (F.col("neg_total") - fp).cast("long").alias("tn"),
        fn.cast("long").alias("fn"),
    )


def best_f1_threshold(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """The threshold with the highest F1 (lowest threshold on a tie), with its confusion counts."""
    curve = pr_curve(df, score, label)
    return (
        curve.orderBy(F.col("f1").desc(), F.col("threshold").asc())
        .limit(1)
        .select("threshold", "f1", "tp", "fp", "fn", "tn")
    )


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction", places: int = 4) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    An undefined ratio is 0. Built from the four confusion counts of one aggregate.
    """
    l, p = F.col(label), F.col(prediction)
    c = df.agg(
        F.count_if((l == 1) & (p == 1)).alias("tp"),
        F.count_if((l == 0) & (p == 1)).alias("fp"),
        F.count_if((l == 1) & (p == 0)).alias("fn"),
        F.count_if((l == 0) & (p == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(pr, rc):
        return F.when((pr + rc) > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f_1, f_0 = f1(p1, r1), f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    acc = ratio(tp + tn, n)
    def row(name, pr, rc, f, sup):
        return F.struct(
            F.lit(name).alias("class"), pr.alias("precision"), rc.alias("recall"), f.alias("f1"), sup.alias("support")
        )

    rows = F.array(
        row("0", p0, r0, f_0, s0),
        row("1", p1, r1, f_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f_0 + f_1) / 2, n),
        row("weighted", ratio(p0 * s0 + p1 * s1, n), ratio(r0 * s0 + r1 * s1, n), ratio(f_0 * s0 + f_1 * s1, n), n),
    )
    return c.select(F.explode(rows).alias("r")).select(
        F.col("r.class").alias("class"),
        F.round("r.precision", places).alias("precision"),
        F.round("r.recall", places).alias("recall"),
        F.round("r.f1", places).alias("f1"),
        F.col("r.support").cast("long").alias("support"),
    )


def with_points(df: DataFrame, prob: str = "score", name: str = "points") -> DataFrame:
    """Add the integer score 0..1000: ``floor(float32(p) * float32(1000))``."""
    return df.withColumn(name, float32_points(prob))


def points_counts(df: DataFrame, points: str = "points", label: str = "label") -> DataFrame:
    """Rows and positives per points value."""
    return df.groupBy(points).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(label).cast("long").alias("n_pos"))


def score_rank(df: DataFrame, points: str = "points", key: tuple[str, ...] = ("account_id", "time_since_test_start", "amount")) -> DataFrame:
    """Global ascending rank of points, ties in row-key order within a block; adds ``score_rank`` and ``n_total``."""
    return global_rank(df, points, list(key), rank_name="score_rank")


def with_decile(ranked: DataFrame, rank: str = "score_rank", n: str = "n_total", q: int = 10) -> DataFrame:
    """Equal-frequency bin from a global rank: ``max(1, ceil(q (r - 1) / (n - 1)))``, 1 when n is 1."""
    r, total = F.col(rank), F.col(n)
    d = F.when(total <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(q) * (r - 1) / (total - 1)))
    )
    return ranked.withColumn("decile", d.cast("int"))


def decile_summary(df: DataFrame, points: str = "points", label: str = "label") -> DataFrame:
    """Per decile: rows, positives and the points range."""
    return df.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(label).cast("long").alias("n_pos"),
        F.min(points).alias("min_points"),
        F.max(points).alias("max_points"),
    )


def decile_gains(df: DataFrame, points: str = "points", label: str = "label") -> DataFrame:
    """Gains table from decile 10 down: per-decile positives and precision; cumulative
    negatives, items and recall. The aggregate has at most ten rows."""
    s = decile_summary(df, points, label)
    down = Window.orderBy(F.col("decile").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    total_pos = F.sum("n_pos").over(everything)
    return s.select(
        "decile",
        F.col("min_points").alias("min_score"),
        F.col("n_pos").alias("offers"),
        F.sum(F.col("n_rows") - F.col("n_pos")).over(down).cast("long").alias("no_offers"),
        F.sum("n_rows").over(down).cast("long").alias("total_items"),
        F.when(total_pos > 0, F.sum("n_pos").over(down) / total_pos).otherwise(F.lit(0.0)).alias("recall"),
        (F.col("n_pos") / F.col("n_rows")).alias("precision"),
    ).orderBy(F.col("decile").desc())
