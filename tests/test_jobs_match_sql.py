"""Every job with reference SQL returns the same rows as DuckDB over the same tables,
on the regular tables and on the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from offerlens.plans import evaluation, landing, offers, stages, quality, reports, roles
from oracle import assert_same, duck

JOBS = [
    (stages.dedup_event_log, stages.DEDUP_EVENT_LOG_SQL),
    (stages.flatten_event_payload, stages.FLATTEN_EVENT_PAYLOAD_SQL),
    (stages.offer_channel_flags, stages.OFFER_CHANNEL_FLAGS_SQL),
    (stages.offer_receipts, stages.OFFER_RECEIPTS_SQL),
    (stages.purchase_events, stages.PURCHASE_EVENTS_SQL),
    (stages.completion_rollup, stages.COMPLETION_ROLLUP_SQL),
    (stages.label_purchases, stages.LABEL_PURCHASES_SQL),
    (stages.clean_profiles, stages.CLEAN_PROFILES_SQL),
    (stages.asof_last_offer, stages.ASOF_LAST_OFFER_SQL),
    (stages.attributed_purchases, stages.ATTRIBUTED_PURCHASES_SQL),
    (reports.raw_shape_audit, reports.RAW_SHAPE_AUDIT_SQL),
    (reports.profile_null_counts, reports.PROFILE_NULL_COUNTS_SQL),
    (reports.event_null_counts, reports.EVENT_NULL_COUNTS_SQL),
    (reports.raw_distinct_counts, reports.RAW_DISTINCT_COUNTS_SQL),
    (reports.event_type_counts, reports.EVENT_TYPE_COUNTS_SQL),
    (reports.gender_counts, reports.GENDER_COUNTS_SQL),
    (reports.registration_year_counts, reports.REGISTRATION_YEAR_COUNTS_SQL),
    (reports.registration_month_counts, reports.REGISTRATION_MONTH_COUNTS_SQL),
    (reports.implausible_age_counts, reports.IMPLAUSIBLE_AGE_COUNTS_SQL),
    (reports.offers_by_type_and_discount, reports.OFFERS_BY_TYPE_AND_DISCOUNT_SQL),
    (reports.amount_stats_by_event, reports.AMOUNT_STATS_BY_EVENT_SQL),
    (reports.limit_stats_by_gender, reports.LIMIT_STATS_BY_GENDER_SQL),
    (reports.conversion_by_gender, reports.CONVERSION_BY_GENDER_SQL),
    (reports.conversion_by_registration_year, reports.CONVERSION_BY_REGISTRATION_YEAR_SQL),
    (reports.conversion_by_registration_month, reports.CONVERSION_BY_REGISTRATION_MONTH_SQL),
    (reports.conversion_by_amount_band, reports.CONVERSION_BY_AMOUNT_BAND_SQL),
    (reports.conversion_by_age_band, reports.CONVERSION_BY_AGE_BAND_SQL),
    (reports.conversion_class_counts, reports.CONVERSION_CLASS_COUNTS_SQL),
    (reports.completed_offer_type_counts, reports.COMPLETED_OFFER_TYPE_COUNTS_SQL),
    (reports.class_means, reports.CLASS_MEANS_SQL),
    (reports.feature_class_stats, reports.FEATURE_CLASS_STATS_SQL),
    (reports.interim_preview, reports.INTERIM_PREVIEW_SQL),
    (reports.account_conversion_summary, reports.ACCOUNT_CONVERSION_SUMMARY_SQL),
    (quality.validate_event_log, quality.VALIDATE_EVENT_LOG_SQL),
    (quality.quarantine_bad_registration_dates, quality.QUARANTINE_BAD_REGISTRATION_DATES_SQL),
    (quality.quarantine_orphan_purchases, quality.QUARANTINE_ORPHAN_PURCHASES_SQL),
    (quality.profile_id_conflicts, quality.PROFILE_ID_CONFLICTS_SQL),
    (offers.offer_funnel_counts, offers.OFFER_FUNNEL_COUNTS_SQL),
    (offers.conversion_by_last_offer_channel, offers.CONVERSION_BY_LAST_OFFER_CHANNEL_SQL),
    (offers.latest_receipt_per_account, offers.LATEST_RECEIPT_PER_ACCOUNT_SQL),
    (offers.offer_completion_influence, offers.OFFER_COMPLETION_INFLUENCE_SQL),
    (offers.offer_completion_lag, offers.OFFER_COMPLETION_LAG_SQL),
    (offers.conversion_by_offer_window, offers.CONVERSION_BY_OFFER_WINDOW_SQL),
    (offers.offer_funnel_by_channel, offers.OFFER_FUNNEL_BY_CHANNEL_SQL),
    (roles.modelling_columns_by_role, roles.MODELLING_COLUMNS_BY_ROLE_SQL),
    (roles.gender_index, roles.GENDER_INDEX_SQL),
    (landing.list_json_files, landing.LIST_JSON_FILES_SQL),
    (landing.locate_raw_inputs, landing.LOCATE_RAW_INPUTS_SQL),
    (evaluation.roc_auc_formula_score, evaluation.ROC_AUC_FORMULA_SCORE_SQL),
    (evaluation.classification_report_formula, evaluation.CLASSIFICATION_REPORT_FORMULA_SQL),
    (evaluation.pr_curve_formula, evaluation.PR_CURVE_FORMULA_SQL),
    (evaluation.best_f1_threshold_formula, evaluation.BEST_F1_THRESHOLD_FORMULA_SQL),
    (evaluation.score_points_formula, evaluation.SCORE_POINTS_FORMULA_SQL),
    (evaluation.global_score_rank, evaluation.GLOBAL_SCORE_RANK_SQL),
    (evaluation.score_deciles, evaluation.SCORE_DECILES_SQL),
    (evaluation.decile_gains_formula, evaluation.DECILE_GAINS_FORMULA_SQL),
]


def _dirs(data_root):
    return [os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, job, sql):
    for tables_dir in _dirs(data_root):
        if not os.path.exists(os.path.join(tables_dir, "offers.parquet")):
            continue
        assert_same(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (stages.build_interim_table, stages.INTERIM_TABLE_SQL),
        (stages.build_processed_table, stages.PROCESSED_TABLE_SQL),
    ],
    ids=["interim", "processed"],
)
def test_stage_tables_match_sql(spark, data_root, job, sql):
    for tables_dir in _dirs(data_root):
        df = job(spark, tables_dir)
        assert_same(df, duck(tables_dir), sql, drop=("index",))
        assert df.select("index").distinct().count() == df.count()
