"""Laws of the operators: the skew-safe paths obey the laws of the plain ones, results do not
depend on partitioning, later events leave earlier features alone, metrics end
where they must, models reload identically, and plans avoid the slow shapes."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from offerlens.operators import evaluation as ev
from offerlens.operators import history
from offerlens.operators import modelling as ml
from offerlens.operators.forest import forest_importances, pack_rows
from offerlens.operators.ordering import global_rank, numbered, prefix_sums
from offerlens.plans import evaluation, offers, stages, quality, reports
from offerlens.schemas import PROCESSED_COLUMNS
from measures import shuffled_rows
from oracle import norm


def _rows(df, drop=("index",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


# ------------------------------------------------------------------ global order


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 10_000)), min_size=1, max_size=60, unique_by=lambda t: t[1]))
def test_global_rank_equals_sorted_order(spark, pairs):
    df = spark.createDataFrame(pairs, "v int, k int")
    got = {(r.v, r.k): (r["rank"], r.n_total) for r in global_rank(df, "v", ["k"]).collect()}
    assert got == {pair: (i + 1, len(pairs)) for i, pair in enumerate(sorted(pairs))}


def test_positions_within_groups_spread_a_hot_group(spark):
    # Nearly all rows are of one group; nulls are a group and come first.
    rows = [("hot", i % 997) for i in range(30_000)] + [("b", i) for i in range(5)] + [(None, None), (None, 1)]
    df = spark.createDataFrame(rows, "g string, o int").repartition(7)
    placed = numbered(df, ["o"], within=["g"])
    got = sorted(((r.g or "", -1 if r.o is None else r.o, r.position) for r in placed.collect()))
    want, seen = [], {}
    for g, o in sorted((g or "", -1 if o is None else o) for g, o in rows):
        want.append((g, o, seen.get(g, 0)))
        seen[g] = seen.get(g, 0) + 1
    assert got == want
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranges = [spark.read.parquet(f).where("g = 'hot'").count() for f in set(numbered(df, ["g", "o"]).inputFiles())]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(ranges) == 30_000 and max(ranges) < 10_000


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1_000), st.integers(-5, 5)), min_size=1, max_size=80, unique_by=lambda t: t[0]))
def test_prefix_sums_equal_running_totals(spark, pairs):
    df = spark.createDataFrame(pairs, "o int, x long")
    got = {r.o: (r.x_before, r.x_total) for r in prefix_sums(df, ["o"], ["x"], n_buckets=4).collect()}
    total = sum(x for _, x in pairs)
    for o, _ in pairs:
        assert got[o] == (sum(x for p, x in pairs if p < o), total)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 1_000), st.integers(-5, 5)),
        min_size=1,
        max_size=80,
        unique_by=lambda t: (t[0], t[1]),
    )
)
def test_grouped_prefix_sums_restart_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, o int, x long")
    got = prefix_sums(df, ["o"], ["x"], n_buckets=4, partition_cols=["g"]).collect()
    assert len(got) == len(rows)
    for r in got:
        mine = [(o, x) for g, o, x in rows if g == r.g]
        assert r.x_before == sum(x for o, x in mine if o < r.o)
        assert r.x_total == sum(x for _, x in mine)


def _pairwise_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["x", "y", "z", None]), st.integers(0, 6), st.integers(0, 1)),
        min_size=1,
        max_size=70,
    )
)
def test_grouped_auc_equals_pairwise_count(spark, rows):
    # Few distinct scores force ties; a group may hold one class only or a null key.
    df = spark.createDataFrame([(g, s / 6.0, y) for g, s, y in rows], "g string, score double, label int")
    got = {r.g: r for r in ev.roc_auc_by(df, ["g"]).collect()}
    assert set(got) == {g for g, _, _ in rows}
    for g, r in got.items():
        mine = [(s / 6.0, y) for k, s, y in rows if k == g]
        assert r.n_pos == sum(y for _, y in mine)
        assert r.n_neg == len(mine) - r.n_pos
        want = _pairwise_auc(mine)
        assert (r.auc is None) if want is None else r.auc == pytest.approx(want)


# ------------------------------------------------------------------ history features


def _obeys_history_law(pdf) -> None:
    """One order per account serves all history columns: sorted by the row count
    before it, each row adds its own amount and label to the next row's sums, and
    rows at an earlier time always come first."""
    for _, g in pdf.groupby("account_id"):
        g = g.sort_values("n_transactions_so_far")
        assert list(g["n_transactions_so_far"]) == list(range(len(g)))
        assert g["time_since_test_start"].is_monotonic_increasing
        amt = g["real_amount"].fillna(0.0).cumsum().shift(1, fill_value=0.0)
        conv = g["target_converted"].cumsum().shift(1, fill_value=0)
        assert (abs(g["amount_cumulative"].to_numpy() - amt.to_numpy()) < 1e-6 * (1 + amt.abs().to_numpy())).all()
        assert (g["n_conversions_so_far"].to_numpy() == conv.to_numpy()).all()


def test_history_split_path_obeys_the_law(spark, small):
    interim = stages.interim_rows(spark, small)
    cols = ["account_id", "time_since_test_start", "real_amount", "target_converted",
            "n_transactions_so_far", "amount_cumulative", "n_conversions_so_far"]
    plain = history.build_features(interim).select(*cols).toPandas()
    # Blocks of one row put every instant with several rows through the split path.
    split = history.build_features(interim, max_block_rows=1).select(*cols).toPandas()
    _obeys_history_law(plain)
    _obeys_history_law(split)
    key = ["account_id", "time_since_test_start"]
    single = plain.groupby(key).filter(lambda g: len(g) == 1)
    merged = single.merge(split, on=key, suffixes=("", "_split"))
    assert len(merged) == len(single)
    assert (merged["n_transactions_so_far"] == merged["n_transactions_so_far_split"]).all()


def test_history_does_not_depend_on_partitioning(spark, small):
    interim = stages.interim_rows(spark, small)
    a = history.build_features(interim.repartition(3))
    b = history.build_features(interim.repartition(17, "gender"))
    assert _rows(a) == _rows(b)


def test_later_events_leave_earlier_rows_unchanged(spark, small):
    s = stages.Sources(spark, small)
    cut = 20.0
    early_events = s.events.filter(F.col("time_since_test_start") < cut)
    from offerlens.operators.conversions import interim_plan

    early = history.build_features(interim_plan(s.offers, s.profiles, early_events))
    full = history.build_features(interim_plan(s.offers, s.profiles, s.events))
    assert _rows(early) == _rows(full.filter(F.col("time_since_test_start") < cut))


def test_history_hand_worked(spark):
    # Made-up rows: one account, two purchases tied at t=0 and one at t=1, a zero limit.
    rows = [
        ("a", 0.0, 10.0, None, None, 10.0, 0, 40, 0.0, "F", None, None, None, None, 1),
        ("a", 0.0, 20.0, 5, "bogo", 25.0, 1, 40, 0.0, "F", None, None, None, None, 2),
        ("a", 1.0, 30.0, None, None, 30.0, 0, 40, 0.0, "F", None, None, None, None, 3),
    ]
    schema = (
        "account_id string, time_since_test_start double, amount double, max_discount bigint, "
        "completed_offer_types string, real_amount double, target_converted int, age bigint, "
        "credit_card_limit double, gender string, registered_on date, reg_day int, reg_month int, "
        "reg_year int, index bigint"
    )
    out = history.build_features(spark.createDataFrame(rows, schema)).orderBy("index").collect()
    assert [r.n_transactions_so_far for r in out] == [0, 1, 2]
    assert [r.amount_cumulative for r in out] == [0.0, 10.0, 35.0]
    assert [r.n_conversions_so_far for r in out] == [0, 0, 1]
    # Amount over history: the first row has no history, so it is divided by 1.
    assert [r.pct_current_vs_total_session for r in out] == [10.0, 2.5, 30.0 / 35.0]
    # A zero limit counts as 1.
    assert [r.real_amount_per_limit for r in out] == [10.0, 25.0, 30.0]
    assert [r.limit_factor_vs_tx for r in out] == [0.0, 0.0, 0.0]
    assert list(out[0].asDict()) == list(PROCESSED_COLUMNS)


# ------------------------------------------------------------------ metrics


def test_recall_ends_at_one(spark, small):
    gains = evaluation.decile_gains_formula(spark, small).collect()
    assert gains[-1].decile == 1 and gains[-1].recall == pytest.approx(1.0)
    curve = evaluation.pr_curve_formula(spark, small).orderBy("threshold").first()
    assert curve.recall == pytest.approx(1.0)


def test_auc_of_a_perfect_and_a_reversed_score(spark):
    rows = [(float(i), 1 if i >= 5 else 0) for i in range(10)]
    df = spark.createDataFrame(rows, "score double, label int")
    assert ev.roc_auc(df).first().auc == pytest.approx(1.0)
    rev = df.withColumn("score", -F.col("score"))
    assert ev.roc_auc(rev).first().auc == pytest.approx(0.0)
    tied = df.withColumn("score", F.lit(0.5))
    assert ev.roc_auc(tied).first().auc == pytest.approx(0.5)


# ------------------------------------------------------------------ models


def _planted(spark, n=600, seed=5):
    # Made-up training rows: the label follows ``signal``; ``noise`` is unrelated.
    rng = random.Random(seed)
    data = []
    for i in range(n):
        s = rng.random()
        data.append((f"acc{i % 50}", float(i), s, rng.random(), int(s + rng.gauss(0, 0.1) > 0.5)))
    return spark.createDataFrame(
        data, "account_id string, time_since_test_start double, signal double, noise double, target_converted int"
    )


def test_planted_signal_outranks_noise(spark):
    rk = ml.importance_ranking(
        _planted(spark), ["noise", "signal"], num_trees=20, max_depth=4, seed=1, threshold=0.01, inclusive=True
    ).collect()
    assert rk[0].feature == "signal"
    assert sum(r.importance for r in rk) == pytest.approx(1.0, abs=1e-5)


def test_reloaded_model_scores_identically(spark):
    train = _planted(spark)
    model = ml.fit_scoring_model(train, ["signal", "noise"], ml.GbtParams(max_depth=3, max_iter=5))
    path = os.path.join(tempfile.mkdtemp(prefix="offerlens-model-"), "m")
    model.save(path)
    again = PipelineModel.load(path)
    keep = ("account_id", "time_since_test_start")
    a = _rows(ml.score(model, train, keep), drop=())
    b = _rows(ml.score(again, train, keep), drop=())
    assert a == b
    shuffled = train.select("noise", "target_converted", "signal", "time_since_test_start", "account_id")
    assert _rows(ml.score(again, shuffled, keep), drop=()) == a


def test_tuning_trials_stay_in_range():
    space = ml.SearchSpace()
    rng = random.Random(3)
    done = []
    for i in range(40):
        trials = ml.propose(space, rng, done, explore=i < 5, size=5)
        assert len({(p.max_depth, p.step_size) for p in trials}) == 1 and len({p.max_iter for p in trials}) == 5
        for p in trials:
            assert space.max_depth[0] <= p.max_depth <= space.max_depth[1]
            assert space.max_iter[0] <= p.max_iter <= space.max_iter[1]
            assert space.step_size[0] <= p.step_size <= space.step_size[1]
            done.append((p, rng.random()))


def test_first_trees_equal_a_shorter_fit(spark):
    data = _planted(spark)
    rows = ml.encode(data, ["signal", "noise"]).transform(data).withColumn("target_converted", F.col("target_converted").cast("double"))
    short, long = (ml.gbt(ml.GbtParams(max_depth=3, max_iter=n)).fit(rows) for n in (3, 8))
    scores = lambda m: [r.probability for r in m.transform(rows).orderBy("account_id", "time_since_test_start", "signal", "noise").collect()]
    assert scores(ml.first_trees(long, 3)) == scores(short)


def test_null_features_are_filled_or_named(spark):
    rows = spark.createDataFrame([(1.0, 2), (None, 3), (float("nan"), None)], "a double, b int")
    assert [tuple(r) for r in ml.complete(rows, ["a", "b"]).collect()] == [(1.0, 2), (0.0, 3), (0.0, 0)]
    with pytest.raises(Exception, match="null in feature a"):
        ml.complete(rows, ["a", "b"], on_null="fail").collect()


def test_history_is_the_same_for_any_block_size(spark, small):
    rows = stages.interim_rows(spark, small).drop("index")
    columns = ["account_id", "time_since_test_start", "amount", "n_transactions_so_far", "n_conversions_so_far"]
    results = []
    for size in (1, 2, 1_000_000):
        done = history.prior_history(rows, max_block_rows=size)
        assert "REPARTITION_BY_COL" in done._jdf.queryExecution().executedPlan().toString()
        results.append(sorted(done.select(*columns).collect(), key=str))
    assert results[0] == results[1] == results[2]


def test_history_shuffles_each_row_once(spark, small, tmp_path):
    stages.interim_rows(spark, small).write.parquet(f"{tmp_path}/interim")
    done = history.prior_history(spark.read.parquet(f"{tmp_path}/interim"))
    assert len(done.collect()) == sum(shuffled_rows(done))

# ------------------------------------------------------------------ plans

PLAN_JOBS = [
    stages.attributed_purchases,
    stages.asof_last_offer,
    stages.processed_rows,
    reports.raw_distinct_counts,
    reports.feature_class_stats,
    reports.account_conversion_summary,
    quality.validate_event_log,
    offers.offer_funnel_counts,
    offers.offer_completion_influence,
    offers.conversion_by_last_offer_channel,
    evaluation.decile_gains_formula,
    evaluation.roc_auc_formula_score,
]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_plans_have_no_python_udf_or_cartesian_product(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    for shape in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert shape not in plan, shape


def test_forest_counts_every_row_and_keeps_a_byte_a_feature(spark):
    rows = spark.range(90_000).selectExpr("cast(id % 300 as double) as x", "cast(id % 2 as double) as y", "cast(id % 300 >= 240 as double) as label").repartition(3)
    cuts = ml.range_starts(rows, ["x", "y"])
    assert cuts[1] == [1.0] and len(cuts[0]) >= ml.RANGES - 2
    blocks = pack_rows(rows, cuts).cache()
    assert blocks.selectExpr("sum(length(codes))").first()[0] == 2 * 90_000
    assert blocks.count() == blocks.select("block").distinct().count()
    x, y = forest_importances(blocks, 2, 1 + max(map(len, cuts)), num_trees=10, max_depth=3, min_instances=50, seed=1)
    assert x > 0.95 and x + y == pytest.approx(1)
    assert list(forest_importances(blocks, 2, 1 + max(map(len, cuts)), num_trees=3, max_depth=3, min_instances=90_000, seed=1)) == [0, 0]
    blocks.unpersist()


def test_constant_features_have_no_importance(spark):
    rows = spark.range(100).selectExpr("1.0D as x", "2.0D as y", "cast(id % 2 as int) as target_converted")
    ranked = ml.importance_ranking(rows, ["x", "y"], num_trees=3, max_depth=2, seed=1, threshold=0.01, inclusive=True).collect()
    assert [(r.feature, r.importance, r.selected) for r in ranked] == [("x", 0, False), ("y", 0, False)]
