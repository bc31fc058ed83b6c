"""Metric jobs on stand-in formula scores.

The score ``amount / (amount + 100)`` replaces a model's probability, so every
metric operator can be checked exactly against SQL without fitting a model. The
same operators evaluate the fitted model in ``offerlens.plans.modelling``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import evaluation as ev
from offerlens.plans.stages import INTERIM_TABLE_SQL, interim_rows

ROW_KEY = ("account_id", "time_since_test_start", "amount")


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.formula_scores(interim_rows(spark, tables_dir))


def _ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.with_decile(ev.score_rank(ev.with_points(_scores(spark, tables_dir)), key=ROW_KEY))


def roc_auc_formula_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the formula score against the conversion label."""
    return ev.roc_auc(_scores(spark, tables_dir))


def binned_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of the formula score from at most 1000 score bins, as Spark's evaluator computes it."""
    return ev.binned_roc_auc(_scores(spark, tables_dir))


def classification_report_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class report of the formula score thresholded at 0.5 (score above 0.5 predicts 1)."""
    s = _scores(spark, tables_dir).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    return ev.classification_report(s)


def pr_curve_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the formula score at every distinct threshold."""
    return ev.pr_curve(_scores(spark, tables_dir)).select("threshold", "tp", "fp", "precision", "recall", "f1")


def best_f1_threshold_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The F1-best threshold of the formula score with its confusion counts."""
    return ev.best_f1_threshold(_scores(spark, tables_dir))


def score_points_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and positives per integer score 0..1000 of the formula score."""
    return ev.points_counts(ev.with_points(_scores(spark, tables_dir)))


def global_score_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored row with its points and one global ascending rank."""
    ranked = ev.score_rank(ev.with_points(_scores(spark, tables_dir)), key=ROW_KEY)
    return ranked.select(*ROW_KEY, "points", "label", "score_rank")


def score_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives and points range of each equal-frequency decile."""
    return ev.decile_summary(_ranked(spark, tables_dir)).orderBy("decile")


def decile_gains_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decile gains table of the formula score, decile 10 down to 1."""
    return ev.decile_gains(_ranked(spark, tables_dir))


SCORED_FORMULA_SQL = f"""
SELECT account_id, time_since_test_start, amount, amount / (amount + 100.0) AS score,
       CAST(target_converted AS INTEGER) AS label
FROM ({INTERIM_TABLE_SQL}) WHERE amount IS NOT NULL
"""

_SCORE_COUNTS_SQL = f"""
SELECT score, CAST(sum(label) AS BIGINT) AS pos, CAST(sum(1 - label) AS BIGINT) AS neg
FROM ({SCORED_FORMULA_SQL}) GROUP BY score
"""

ROC_AUC_FORMULA_SCORE_SQL = f"""
WITH c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                      AS neg_before
           FROM ({_SCORE_COUNTS_SQL}))
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (neg_before + neg / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
FROM c
"""

PR_CURVE_FORMULA_SQL = f"""
WITH c AS (SELECT score,
                  sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
                  sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
                  sum(pos) OVER () AS p_all
           FROM ({_SCORE_COUNTS_SQL}))
SELECT score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / (tp + fp) AS precision,
       CASE WHEN p_all > 0 THEN tp / p_all END AS recall,
       CASE WHEN 2 * tp + fp + (p_all - tp) > 0 THEN 2 * tp / (2 * tp + fp + (p_all - tp)) ELSE 0.0 END AS f1
FROM c
"""

BEST_F1_THRESHOLD_FORMULA_SQL = f"""
WITH c AS ({PR_CURVE_FORMULA_SQL}),
     t AS (SELECT sum(pos) AS p_all, sum(neg) AS n_all FROM ({_SCORE_COUNTS_SQL}))
SELECT threshold, f1, tp, fp, CAST(p_all - tp AS BIGINT) AS fn, CAST(n_all - fp AS BIGINT) AS tn
FROM c, t ORDER BY f1 DESC, threshold ASC LIMIT 1
"""

CLASSIFICATION_REPORT_FORMULA_SQL = f"""
WITH s AS (SELECT label, CAST(score > 0.5 AS INTEGER) AS prediction FROM ({SCORED_FORMULA_SQL})),
     c AS (SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE) AS tp,
                  CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS DOUBLE) AS fp,
                  CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS DOUBLE) AS fn,
                  CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS DOUBLE) AS tn FROM s),
     m AS (SELECT *, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
                  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
                  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
                  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
                  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0 FROM c),
     f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f_1,
                  CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f_0,
                  CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS acc FROM m)
SELECT '0' AS class, round(p0, 4) AS precision, round(r0, 4) AS recall, round(f_0, 4) AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', round(p1, 4), round(r1, 4), round(f_1, 4), CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', round(acc, 4), round(acc, 4), round(acc, 4), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro', round((p0 + p1) / 2, 4), round((r0 + r1) / 2, 4), round((f_0 + f_1) / 2, 4), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted', round(CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END, 4),
                 round(CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END, 4),
                 round(CASE WHEN n > 0 THEN (f_0 * s0 + f_1 * s1) / n ELSE 0 END, 4), CAST(n AS BIGINT) FROM f
"""

_POINTS_SQL = f"""
SELECT *, CAST(floor(CAST(score AS FLOAT) * CAST(1000 AS FLOAT)) AS INTEGER) AS points FROM ({SCORED_FORMULA_SQL})
"""

SCORE_POINTS_FORMULA_SQL = f"""
SELECT points, count(*) AS n_rows, CAST(sum(label) AS BIGINT) AS n_pos FROM ({_POINTS_SQL}) GROUP BY points
"""

GLOBAL_SCORE_RANK_SQL = f"""
SELECT account_id, time_since_test_start, amount, points, label,
       row_number() OVER (ORDER BY points, account_id, time_since_test_start, amount) AS score_rank
FROM ({_POINTS_SQL})
"""

_DECILES_SQL = f"""
SELECT *, CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(10.0 * (score_rank - 1) / (n - 1)) AS INTEGER)) END AS decile
FROM (SELECT *, count(*) OVER () AS n FROM ({GLOBAL_SCORE_RANK_SQL}))
"""

SCORE_DECILES_SQL = f"""
SELECT decile, count(*) AS n_rows, CAST(sum(label) AS BIGINT) AS n_pos, min(points) AS min_points,
       max(points) AS max_points
FROM ({_DECILES_SQL}) GROUP BY decile ORDER BY decile
"""

DECILE_GAINS_FORMULA_SQL = f"""
WITH d AS ({SCORE_DECILES_SQL})
SELECT decile, min_points AS min_score, n_pos AS offers,
       CAST(sum(n_rows - n_pos) OVER w AS BIGINT) AS no_offers, CAST(sum(n_rows) OVER w AS BIGINT) AS total_items,
       CASE WHEN sum(n_pos) OVER () > 0 THEN sum(n_pos) OVER w / sum(n_pos) OVER () ELSE 0.0 END AS recall,
       n_pos / n_rows AS precision
FROM d WINDOW w AS (ORDER BY decile DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY decile DESC
"""
