"""Modelling jobs: the account split, folds and sampling hold their laws, and the
reports on model scores equal brute-force computations over the scored rows."""

from __future__ import annotations

import math
import os
import time
from functools import partial

import duckdb
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from offerlens.operators import modelling as ml
from offerlens.operators.encoding import numeric_candidates
from offerlens.operators.sampling import in_train, split_accounts, undersample
from offerlens.plans import modelling, stages


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_split_is_exact_and_disjoint(spark, tables_dir):
    acc = modelling.split_train_test_accounts(spark, tables_dir).toPandas()
    processed = stages.processed_rows(spark, tables_dir)
    n_accounts = processed.select("account_id").distinct().count()
    assert len(acc) == n_accounts
    assert acc["account_id"].is_unique
    assert (acc["split"] == "train").sum() == math.floor(0.8 * n_accounts)
    assert int(acc["n_rows"].sum()) == processed.count()


def test_split_does_not_depend_on_partitioning(spark, tables_dir):
    from offerlens.operators.sampling import split_accounts

    rows = stages.interim_rows(spark, tables_dir)
    a = {tuple(r) for r in split_accounts(rows.repartition(3)).select("account_id", "split").collect()}
    b = {tuple(r) for r in split_accounts(rows.repartition(11)).select("account_id", "split").collect()}
    assert a == b


def test_split_side_is_known_without_a_join(spark):
    rows = spark.createDataFrame([(f"a{i % 50}", i) for i in range(200)], "account_id string, n int")  # made up for the test
    accounts = split_accounts(rows, 0.8, seed=7)
    sides = rows.withColumn("train", in_train(accounts, seed=7)).join(accounts, "account_id").collect()
    assert len(sides) == 200 and all(r.train == (r.split == "train") for r in sides)
    one = spark.createDataFrame([("a", 1)], "account_id string, n int")
    assert [r.t for r in one.select(in_train(split_accounts(one, 0.8)).alias("t")).collect()] == [False]


def test_leakage_check_counts(spark, tables_dir):
    r = modelling.train_test_leakage_check(spark, tables_dir).first()
    acc = modelling.split_train_test_accounts(spark, tables_dir)
    assert r.overlap_accounts == 0
    assert r.train_accounts == acc.filter(F.col("split") == "train").count()
    assert r.test_accounts == acc.filter(F.col("split") == "test").count()
    assert r.train_rows + r.test_rows == stages.processed_rows(spark, tables_dir).count()


def test_folds_cover_train_accounts_once(spark, tables_dir):
    folds = modelling.account_cv_folds(spark, tables_dir).toPandas()
    train = modelling.split_train_test_accounts(spark, tables_dir).filter(F.col("split") == "train").toPandas()
    assert sorted(folds["account_id"]) == sorted(train["account_id"])
    assert set(folds["fold"]) <= set(range(5))
    assert folds["fold"].nunique() == 5


def test_undersample_keeps_all_positives_and_balances(spark, tables_dir):
    train = modelling.train_rows(spark, tables_dir)
    p = train.filter(F.col("target_converted") == 1).count()
    n = train.filter(F.col("target_converted") == 0).count()
    kept = modelling.undersample_majority(spark, tables_dir)
    assert kept.filter(F.col("target_converted") == 1).count() == p
    kept_n = kept.filter(F.col("target_converted") == 0).count()
    # A Bernoulli draw at p/n keeps about p negatives; allow five standard deviations.
    sd = math.sqrt(n * (p / n) * (1 - p / n))
    assert abs(kept_n - p) <= 5 * sd + 1
    # Purchases without an amount exist, so rows are matched null-safely.
    cond = [kept[c].eqNullSafe(train[c]) for c in ("account_id", "time_since_test_start", "amount")]
    assert kept.join(train, cond, "left_anti").count() == 0


def test_undersampled_sets_exclude_their_heldout_fold(spark, tables_dir):
    sets = modelling.undersampled_training_set(spark, tables_dir)
    assert sets.filter(F.col("fold") == F.col("heldout_fold")).count() == 0
    assert {r.heldout_fold for r in sets.select("heldout_fold").distinct().collect()} == set(range(5))


def test_rankings_cover_candidates(spark, tables_dir):
    cands = set(modelling.candidate_features(spark, tables_dir))
    for job in (modelling.select_features_by_importance, modelling.select_features_for_artifacts):
        rk = job(spark, tables_dir).toPandas()
        assert set(rk["feature"]) == cands
        # Importances are stored to 6 places, so their sum is 1 within the rounding.
        assert abs(rk["importance"].sum() - 1.0) <= len(rk) * 5e-7 + 1e-12


def test_scores_are_probabilities_of_test_rows(spark, tables_dir):
    s = modelling.score_test_set(spark, tables_dir).toPandas()
    test = modelling.test_rows(spark, tables_dir)
    assert len(s) == test.count()
    ok = s["prob_1"].notna()
    assert ((s.loc[ok, "prob_1"] >= 0) & (s.loc[ok, "prob_1"] <= 1)).all()
    assert ((s.loc[ok, "prob_1"] > 0.5).astype(float) == s.loc[ok, "prediction"]).all()


def test_campaign_gains_equal_brute_force(spark, tables_dir):
    scored = modelling.score_test_set(spark, tables_dir).filter(F.col("prob_1").isNotNull()).toPandas()
    con = duckdb.connect()
    con.register("scored", scored)
    sql = """
    WITH p AS (
        SELECT *, CAST(floor(CAST(prob_1 AS FLOAT) * CAST(1000 AS FLOAT)) AS INTEGER) AS points FROM scored
    ), r AS (
        SELECT *, row_number() OVER (ORDER BY points, account_id, time_since_test_start, amount) AS rk,
               count(*) OVER () AS n
        FROM p
    ), d AS (
        SELECT *, CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(10.0 * (rk - 1) / (n - 1)) AS INTEGER)) END AS decile
        FROM r
    ), g AS (
        SELECT decile, count(*) AS n_rows, sum(label) AS n_pos, min(points) AS min_points FROM d GROUP BY decile
    )
    SELECT decile, min_points, n_pos,
           sum(n_rows - n_pos) OVER w AS no_offers, sum(n_rows) OVER w AS total_items,
           sum(n_pos) OVER w / sum(n_pos) OVER () AS recall, n_pos / n_rows AS precision
    FROM g WINDOW w AS (ORDER BY decile DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ORDER BY decile DESC
    """
    want = con.execute(sql).fetchall()
    got = modelling.campaign_gains_report(spark, tables_dir).collect()
    assert len(got) == len(want)
    for g, w in zip(got, want, strict=True):
        assert g.decile == w[0]
        assert g.min_score == w[1]
        assert g.offers == w[2]
        assert g.no_offers == w[3]
        assert g.total_items == w[4]
        assert g.recall == pytest.approx(w[5])
        assert g.precision == pytest.approx(w[6])


def test_final_model_importances_and_share(spark, tables_dir):
    imp = modelling.train_final_gbt(spark, tables_dir).toPandas()
    assert (imp["importance"] > 0).all()
    assert abs(imp["importance"].sum() - 1.0) < 1e-6
    share = modelling.engineered_importance_share(spark, tables_dir).first()
    eng = imp.loc[imp["engineered"], "importance"].sum()
    assert share[0] == pytest.approx(100 * eng, abs=1e-6)


def test_final_model_auc_beats_chance_on_train(spark, tables_dir):
    rows = {r.split: r for r in modelling.final_model_auc(spark, tables_dir).collect()}
    assert rows["train"].auc > 0.5
    assert 0.0 <= rows["test"].auc <= 1.0


def test_cohort_auc_equals_brute_force(spark, tables_dir):
    got = modelling.test_auc_by_cohort(spark, tables_dir).toPandas()
    model = modelling.final_model(spark, tables_dir)
    scored = modelling.score_rows(model, modelling.test_rows(spark, tables_dir), ("reg_year", "gender", "target_converted"))
    pdf = scored.filter(F.col("prob_1").isNotNull()).toPandas()
    pdf["registration_year"] = pdf["reg_year"].map(lambda v: None if v is None or v != v else str(int(v)))
    assert set(got["cohort"]) == {"registration_year", "gender"}
    for cohort, col in (("registration_year", "registration_year"), ("gender", "gender")):
        mine = got[got["cohort"] == cohort]
        assert int(mine["n_rows"].sum()) == len(pdf)
        for _, r in mine.iterrows():
            key = r["value"]
            g = pdf[pdf[col].isna()] if key is None else pdf[pdf[col] == key]
            pos = g.loc[g["target_converted"] == 1, "prob_1"].to_numpy()
            neg = g.loc[g["target_converted"] == 0, "prob_1"].to_numpy()
            assert (r["n_pos"], r["n_neg"]) == (len(pos), len(neg))
            if len(pos) and len(neg):
                wins = sum(float((p > neg).sum()) + 0.5 * float((p == neg).sum()) for p in pos)
                assert r["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
            else:
                assert r["auc"] is None or r["auc"] != r["auc"]


def test_raw_event_scores_cover_every_purchase(spark, tables_dir):
    scored = modelling.score_raw_events(spark, tables_dir)
    assert scored.count() == stages.processed_rows(spark, tables_dir).count()


def test_search_goes_on_where_it_was_stopped(spark, tables_dir, tmp_path, monkeypatch):
    begun = []
    plain = ml.search_round

    def counted(*args, number, **kw):
        begun.append(number)
        if number == 1 and len(begun) == 2:
            raise KeyboardInterrupt
        return plain(*args, number=number, **kw)

    monkeypatch.setattr(ml, "search_round", counted)
    space = ml.SearchSpace(max_depth=(2, 3), max_iter=(2, 4))
    search = lambda at: modelling.search_settings(
        spark, f"{tmp_path}/{at}", lambda: modelling._cv_frame(spark, tables_dir), 2, seed=7, space=space, pairs=1, size=2, k=2
    )
    with pytest.raises(KeyboardInterrupt):
        search("stopped")
    trials = search("stopped")
    assert begun == [0, 1, 1]
    whole = search("whole")
    assert len(trials) == 4 and [p for p, _ in trials] == [p for p, _ in whole]
    assert [auc for _, auc in trials] == pytest.approx([auc for _, auc in whole])
    assert search("whole") == whole and begun == [0, 1, 1, 0, 1]


def test_merged_rows_keep_every_row_and_every_visible_difference(spark):
    rows = [(float(i % 500), 0.0 if i % 10 else 1e-9 * i, i % 3, None if i % 7 else "x", float(i % 2)) for i in range(4000)]
    df = spark.createDataFrame(rows, f"wide double, heavy double, few int, word string, {ml.LABEL} double")
    ranges, names = ml.value_ranges(df, ["wide", "heavy", "few", "word"])
    assert names == ["wide_range", "heavy_range", "few", "word"]
    cut = ranges.transform(df)
    sizes = [r["count"] for r in cut.groupBy("wide_range").count().collect()]
    assert len(sizes) == ml.RANGES and max(sizes) <= 1.3 * 4000 / ml.RANGES
    zero = {r.heavy_range for r in cut.filter("heavy = 0").collect()}
    assert len(zero) == 1 and not zero & {r.heavy_range for r in cut.filter("heavy > 0").collect()}
    nearly = ranges.transform(df.withColumn("wide", F.col("wide") * (1 - 1e-15))).select("wide_range")
    assert sorted(nearly.collect()) == sorted(cut.select("wide_range").collect())
    merged = ml.merged_rows(cut, [*names, ml.LABEL])
    assert merged.count() < 4000 and merged.agg(F.sum(ml.WEIGHT)).first()[0] == 4000


def test_copies_of_all_rows_change_neither_the_size_of_a_fit_nor_its_model(spark):
    df = spark.createDataFrame([(float(i), float(i * 7 % 400 > 200)) for i in range(400)], f"x double, {ml.LABEL} double")
    once, often = (ml.fit_scoring_model(d, ["x"], ml.GbtParams(max_depth=3, max_iter=3)) for d in (df, df.crossJoin(spark.range(9)).drop("id")))
    assert ml.model_feature_names(once) == ["x"]
    scores = [[r.prob_1 for r in ml.score(m, df.coalesce(1), ["x"]).orderBy("x").collect()] for m in (once, often)]
    assert scores[0] == pytest.approx(scores[1])


def test_trees_cut_ranges_in_their_order(spark):
    df = spark.createDataFrame([(float(i), float(i // 10 % 2)) for i in range(640)], f"x double, {ml.LABEL} double")
    model = ml.fit_scoring_model(df, ["x"], ml.GbtParams(max_depth=1, max_iter=1))
    scores = [r.prob_1 for r in ml.score(model, df, ["x"]).orderBy("x").collect()]
    assert sum(a != b for a, b in zip(scores, scores[1:])) == 1


def test_fold_samples_equal_undersampling_of_each_fitting_set(spark, tables_dir):
    rows = modelling._train_with_folds(spark, tables_dir)
    sampled = ml.with_fold_samples(rows, 5, 96)
    for fold in (0, 3):
        wanted = undersample(rows.filter(F.col("fold") != fold), ml.LABEL, 96, draw_cols=["_row_key"])
        got = sampled.filter((F.col("fold") != fold) & (F.col(f"sampled_{fold}") > 0))
        assert sorted(r._row_key for r in got.collect()) == sorted(r._row_key for r in wanted.collect())


def test_balanced_sets_of_all_folds_come_from_one_pass_without_a_shuffle(spark, tables_dir):
    sets = modelling.undersampled_training_set(spark, tables_dir)
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("Scan parquet") == 1
    rows = modelling._train_with_folds(spark, tables_dir)
    key = ["account_id", "time_since_test_start", "amount", "real_amount", ml.LABEL]
    for fold in range(5):
        wanted = undersample(rows.filter(F.col("fold") != fold), ml.LABEL, 96, draw_cols=["_row_key"]).select(*key)
        got = sets.filter(F.col("heldout_fold") == fold).select(*key)
        assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()


def test_large_tables_grow_their_forest_in_parts_and_fit_one_model_at_a_time(spark, monkeypatch):
    assert ml.forest_sizes(1_000_000, 100) == [(0, 100)]
    assert ml.forest_sizes(10_000_000, 100) == [(0, 40), (40, 40), (80, 20)]
    assert len(ml.forest_sizes(10**9, 100)) == 5
    df = spark.createDataFrame([(float(i), float(i * 7 % 40), float(i > 100)) for i in range(200)], f"x double, y double, {ml.LABEL} double")
    monkeypatch.setattr(ml, "FOREST_DRAWS", 1)
    monkeypatch.setattr(ml, "FOREST_TREES", 4)
    ranked = ml.importance_ranking(df, ["x", "y"], num_trees=10, max_depth=3, seed=1, threshold=0.5, inclusive=True).collect()
    assert [(r.feature, r.selected) for r in ranked] == [("x", True), ("y", False)]
    assert sum(r.importance for r in ranked) == pytest.approx(1)
    assert ml.fits_at_once(df) == ml.FITS_AT_ONCE
    monkeypatch.setattr(ml, "HELD_ROWS", 1)
    assert ml.fits_at_once(df) == 1


def test_fits_share_one_bounded_pool(spark):
    running, most = [], []

    def fit(i: int) -> int:
        running.append(i)
        most.append(len(running))
        assert spark.sparkContext.getLocalProperty("spark.scheduler.pool").startswith("fit-")
        time.sleep(0.02)
        running.remove(i)
        return i * i

    assert ml.fit_all(spark, [partial(fit, i) for i in range(12)], at_once=3) == [i * i for i in range(12)]
    assert max(most) <= 3


def test_cross_validation_reports(spark, tables_dir):
    folds = modelling.group_cross_validate_gbt(spark, tables_dir, max_depth=2, max_iter=2).collect()
    assert [r.fold for r in folds] == [0, 1, 2, 3, 4, None]
    n_train = modelling.train_rows(spark, tables_dir).count()
    assert all(r.n_fit_rows + r.n_eval_rows == n_train for r in folds[:5]) and sum(r.n_eval_rows for r in folds[:5]) == n_train
    assert folds[5].auc == pytest.approx(sum(r.auc for r in folds[:5]) / 5)
    compared = modelling.compare_models_cv(spark, tables_dir).collect()
    assert {(r.model, r.setting) for r in compared} == {(m, s) for m in ("DT", "RF", "GBT") for s in ("original", "manual_sampling")}
    assert all(0.5 < r.mean_auc <= 1 and r.n_folds == 5 for r in compared)


def test_nulls_in_features_are_filled_counted_or_refused(spark, tables_dir):
    features = modelling.kept_features(spark, tables_dir)
    expected = modelling.test_rows(spark, tables_dir).filter(~ml.null_free(features)).count()
    nulls = Observation()
    scored = modelling.score_test_set(spark, tables_dir, nulls=nulls).collect()
    assert expected > 0 and nulls.get == {"rows": len(scored), "rows_with_nulls": expected}
    assert all(r.prob_1 is not None for r in scored)
    with pytest.raises(Exception, match="null in feature"):
        modelling.score_test_set(spark, tables_dir, on_null="fail").collect()


def test_encoded_rows_fill_or_refuse_nulls(spark, tables_dir):
    features = modelling.kept_features(spark, tables_dir)
    train = modelling.train_rows(spark, tables_dir)
    rows = modelling.encode_training_table(spark, tables_dir).collect()
    wanted = [(*[0.0 if r[c] is None else float(r[c]) for c in features], r[modelling.LABEL]) for r in train.select(*features, modelling.LABEL).collect()]
    assert sorted((*r.features, r[modelling.LABEL]) for r in rows) == sorted(wanted)
    with pytest.raises(Exception, match="null in feature"):
        modelling.encode_training_table(spark, tables_dir, on_null="fail").collect()


def test_numeric_candidates_leave_out_text_label_and_auxiliary_columns(spark):
    roles = [("amount", None, None), ("reg_day", True, None), ("gone", None, True), ("gender", None, None), ("target_converted", None, None), ("days", None, None)]
    roles = spark.createDataFrame(roles, "feature string, auxiliar boolean, hard_remove boolean")
    schema = spark.createDataFrame([], "gender string, days int, target_converted int, reg_day int, gone double, unlisted double, amount double, id long").schema
    found = numeric_candidates(spark, schema, roles).collect()
    assert [tuple(r) for r in found] == [("days", "int", 2), ("amount", "double", 7)]


def test_reports_at_thresholds_equal_plain_counts(spark, tables_dir):
    def report(rows: list[tuple[int, int]]) -> dict:
        out = {}
        for c in (0, 1):
            hit = sum(y == p == c for y, p in rows)
            said, real = sum(p == c for _, p in rows), sum(y == c for y, _ in rows)
            out[str(c)] = (hit / said if said else 0, hit / real if real else 0, real)
        return out

    scored = [(r.label, r.prob_1) for r in modelling.score_test_set(spark, tables_dir).collect()]
    f1 = lambda t: (lambda tp, said, real: 2 * tp / (said + real))(sum(y for y, s in scored if s >= t), sum(s >= t for _, s in scored), sum(y for y, _ in scored))
    best = max(f1(t) for t in {s for _, s in scored})
    got = modelling.campaign_threshold_report(spark, tables_dir).collect()
    threshold = got[0].threshold
    assert f1(threshold) == pytest.approx(best)
    train = modelling.score_rows(modelling.final_model(spark, tables_dir), modelling.train_rows(spark, tables_dir), (modelling.LABEL,)).collect()
    for rows, found in (
        ([(y, int(s >= threshold)) for y, s in scored], got),
        ([(r[modelling.LABEL], int(r.prediction)) for r in train], modelling.final_model_training_report(spark, tables_dir).collect()),
    ):
        wanted = report(rows)
        for r in found:
            if r["class"] in wanted:
                assert (r.precision, r.recall, r.support) == pytest.approx(wanted[r["class"]], abs=1e-4)
