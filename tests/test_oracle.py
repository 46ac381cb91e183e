"""Every query that SQL can state is compared with DuckDB over the sample
tables: the smallest scale and the copy with nulls, repeats and odd keys."""

import os

import pytest

from callboard.plans import activity, anomalies, checks, estimates, job, landing_jobs, market, people, reports
from callboard.streaming import jobs as streams
from callboard.streaming import overdue, pairing
from sample_data import data_dir
from oracle import assert_same_rows

CASES = {
    "top_callers": (reports.top_callers_report, reports.TOP_CALLERS_SQL),
    "mailing_list": (reports.mailing_list_report, reports.MAILING_LIST_SQL),
    "department_summary": (reports.department_summary_report, reports.DEPARTMENT_SUMMARY_SQL),
    "top_performers": (reports.top_performers_report, reports.TOP_PERFORMERS_SQL),
    "top_products": (reports.top_products_report, reports.TOP_PRODUCTS_SQL),
    "best_sellers": (reports.best_sellers_report, reports.BEST_SELLERS_SQL),
    "department_summary_rollup": (reports.department_summary_rollup_job, reports.DEPARTMENT_SUMMARY_ROLLUP_SQL),
    "sales_leaderboard": (reports.sales_leaderboard_job, reports.SALES_LEADERBOARD_SQL),
    "mailing_by_postcode": (reports.mailing_by_postcode_job, reports.MAILING_BY_POSTCODE_SQL),
    "caller_scorecard": (activity.caller_scorecard_job, activity.CALLER_SCORECARD_SQL),
    "caller_scorecard_by_department": (
        activity.caller_scorecard_by_department_job,
        activity.CALLER_SCORECARD_BY_DEPARTMENT_SQL,
    ),
    "area_country_units": (activity.area_country_units_job, activity.AREA_COUNTRY_UNITS_SQL),
    "country_product_pivot": (activity.country_product_pivot_job, activity.COUNTRY_PRODUCT_PIVOT_SQL),
    "quantity_band_histogram": (activity.quantity_band_histogram_job, activity.QUANTITY_BAND_HISTOGRAM_SQL),
    "success_ratio_deciles": (activity.success_ratio_deciles_job, activity.SUCCESS_RATIO_DECILES_SQL),
    "top_companies_per_country": (activity.top_companies_per_country_job, activity.TOP_COMPANIES_PER_COUNTRY_SQL),
    "company_accounts": (activity.company_accounts_job, activity.COMPANY_ACCOUNTS_SQL),
    "top_products_per_country": (activity.top_products_per_country_job, activity.TOP_PRODUCTS_PER_COUNTRY_SQL),
    "top_products_per_department": (activity.top_products_per_department_job, activity.TOP_PRODUCTS_PER_DEPARTMENT_SQL),
    "buyer_age_profile": (activity.buyer_age_profile_job, activity.BUYER_AGE_PROFILE_SQL),
    "caller_country_share": (activity.caller_country_share_job, activity.CALLER_COUNTRY_SHARE_SQL),
    "returns_by_product": (activity.returns_by_product_job, activity.RETURNS_BY_PRODUCT_SQL),
    "area_headcount": (activity.area_headcount_job, activity.AREA_HEADCOUNT_SQL),
    "postcode_area_summary": (activity.postcode_area_summary_job, activity.POSTCODE_AREA_SUMMARY_SQL),
    "address_parts": (anomalies.address_parts_job, anomalies.ADDRESS_PARTS_SQL),
    "bad_address_rows": (anomalies.bad_address_rows_job, anomalies.BAD_ADDRESS_ROWS_SQL),
    "check_address_format_strict": (anomalies.check_address_format_strict_job, anomalies.CHECK_ADDRESS_FORMAT_STRICT_SQL),
    "orphan_deals": (anomalies.orphan_deals_job, anomalies.ORPHAN_DEALS_SQL),
    "fan_out_keys": (anomalies.fan_out_keys_job, anomalies.FAN_OUT_KEYS_SQL),
    "impossible_call_rows": (anomalies.impossible_call_rows_job, anomalies.IMPOSSIBLE_CALL_ROWS_SQL),
    "duplicate_key_rows": (anomalies.duplicate_key_rows_job, anomalies.DUPLICATE_KEY_ROWS_SQL),
    "exact_dedup_deals": (anomalies.exact_dedup_deals_job, anomalies.EXACT_DEDUP_DEALS_SQL),
    "staff_without_calls": (anomalies.staff_without_calls_job, anomalies.STAFF_WITHOUT_CALLS_SQL),
    "multi_area_staff": (anomalies.multi_area_staff_job, anomalies.MULTI_AREA_STAFF_SQL),
    "namesakes": (anomalies.namesakes_job, anomalies.NAMESAKES_SQL),
    "company_variants": (anomalies.company_variants_job, anomalies.COMPANY_VARIANTS_SQL),
    "unknown_caller_units": (anomalies.unknown_caller_units_job, anomalies.UNKNOWN_CALLER_UNITS_SQL),
    "dated_deals": (people.dated_deals_job, people.DATED_DEALS_SQL),
    "stream_deals_and_calls": (streams.stream_deals_and_calls_job, pairing.STREAM_DEALS_AND_CALLS_SQL),
    "stream_missing_files": (streams.stream_missing_files_job, overdue.STREAM_MISSING_FILES_SQL),
    "table_quality": (checks.table_quality_job, checks.TABLE_QUALITY_SQL),
    "validation_results": (checks.validation_results_job, checks.VALIDATION_RESULTS_SQL),
    "cross_table_verdict": (checks.cross_table_verdict_job, checks.CROSS_TABLE_VERDICT_SQL),
    "parse_landed_deals": (landing_jobs.parse_landed_deals_job, landing_jobs.PARSE_LANDED_DEALS_SQL),
    "parse_landed_call_areas": (landing_jobs.parse_landed_call_areas_job, landing_jobs.PARSE_LANDED_CALL_AREAS_SQL),
    "quarantine_landed_rows": (landing_jobs.quarantine_landed_rows_job, landing_jobs.QUARANTINE_LANDED_ROWS_SQL),
    "landed_file_audit": (landing_jobs.landed_file_audit_job, landing_jobs.LANDED_FILE_AUDIT_SQL),
    "upsert_landed_deals": (landing_jobs.upsert_landed_deals_job, landing_jobs.UPSERT_LANDED_DEALS_SQL),
    "append_landed_call_areas": (landing_jobs.append_landed_call_areas_job, landing_jobs.APPEND_LANDED_CALL_AREAS_SQL),
    "latest_landed_call_counts": (landing_jobs.latest_landed_call_counts_job, landing_jobs.LATEST_LANDED_CALL_COUNTS_SQL),
    "quarantine_summary": (landing_jobs.quarantine_summary_job, landing_jobs.QUARANTINE_SUMMARY_SQL),
    "caller_activity_trend": (landing_jobs.caller_activity_trend_job, landing_jobs.CALLER_ACTIVITY_TREND_SQL),
    "stream_units_per_country": (streams.stream_units_per_country_job, streams.STREAM_UNITS_PER_COUNTRY_SQL),
    "stream_daily_units": (streams.stream_daily_units_job, streams.STREAM_DAILY_UNITS_SQL),
    "stream_top_products": (streams.stream_top_products_job, streams.STREAM_TOP_PRODUCTS_SQL),
    "stream_dedup_deals": (streams.stream_dedup_deals_job, streams.STREAM_DEDUP_DEALS_SQL),
    "stream_hourly_arrivals": (streams.stream_hourly_arrivals_job, streams.STREAM_HOURLY_ARRIVALS_SQL),
    "restartable_landing_ingest": (streams.restartable_landing_ingest_job, streams.RESTARTABLE_LANDING_INGEST_SQL),
    "gated_report_job": (job.gated_report_job_run, job.GATED_REPORT_JOB_SQL),
    "deal_corrections": (landing_jobs.deal_corrections_job, landing_jobs.DEAL_CORRECTIONS_SQL),
    "staff_history": (people.staff_history_job, people.STAFF_HISTORY_SQL),
    "best_sellers_by_staff_country": (
        people.best_sellers_by_staff_country_report,
        people.BEST_SELLERS_BY_STAFF_COUNTRY_SQL,
    ),
    "reregistered_staff": (people.reregistered_staff_job, people.REREGISTERED_STAFF_SQL),
    "company_retention": (market.company_retention_job, market.COMPANY_RETENTION_SQL),
    "cross_sell_pairs": (market.cross_sell_pairs_job, market.CROSS_SELL_PAIRS_SQL),
    "approx_heavy_products": (estimates.approx_heavy_products_job, estimates.APPROX_HEAVY_PRODUCTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    base = data_dir(folder)
    assert os.path.isdir(base)
    assert_same_rows(job(spark, base), sql, base)
