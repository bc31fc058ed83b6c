"""Approximate and schema-only reports stay within their bounds of exact ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from offerlens.plans import evaluation, offers, reports, roles
from offerlens.plans.stages import Sources


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_distinct_accounts_by_tag(spark, tables_dir):
    exact = {r[0]: r[1] for r in Sources(spark, tables_dir).events.groupBy("event").agg(F.countDistinct("account_id")).collect()}
    found = {r.event: r.approx_accounts for r in offers.approx_distinct_accounts_by_tag(spark, tables_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[tag] - n) <= max(1, 0.15 * n) for tag, n in exact.items())


def test_binned_auc_is_near_the_exact_one(spark, tables_dir):
    binned = evaluation.binned_roc_auc(spark, tables_dir).first()
    exact = evaluation.roc_auc_formula_score(spark, tables_dir).first()
    assert (binned.n_pos, binned.n_neg) == (exact.n_pos, exact.n_neg)
    assert binned.auc == pytest.approx(exact.auc, abs=0.005)


def test_amount_quantiles_are_ordered_amounts(spark, tables_dir):
    rows = reports.approx_amount_quantiles(spark, tables_dir).collect()
    amounts = sorted(r.amount for r in Sources(spark, tables_dir).events.select("value.amount").where("amount is not null").collect())
    numbers = [v for r in rows for v in r if isinstance(v, float) and v > 1]
    assert rows and all(amounts[0] <= v <= amounts[-1] for v in numbers)


def test_numeric_candidates_of_the_processed_table(spark, tables_dir):
    found = {r.column_name: r.spark_type for r in roles.numeric_candidate_columns(spark, tables_dir).collect()}
    assert found["real_amount"] == "double" and set(found.values()) <= {"int", "double"}
    assert not {"account_id", "target_converted", "gender"} & found.keys()
