"""Tests that each query expressible in SQL matches its DuckDB reference result."""

from collections import Counter
from datetime import date

import pytest

from spokehouse.queries import (
    files,
    files_sql,
    jobs,
    jobs_sql,
    sales,
    sales_sql,
    sensors,
    sensors_sql,
    social,
    social_sql,
)
from spokehouse.schemas import FOREIGN_KEYS
from tests.helpers import assert_matches_sql, assert_rows_equal, collect_rows

REFERENCE_SQL = {
    jobs.staging_snapshot: jobs_sql.STAGED_COPIES,
    jobs.warehouse_setup_and_reset: jobs_sql.ROW_COUNTS_ACROSS_RESET,
    jobs.duplicate_key_audit: jobs_sql.DUPLICATE_KEYS,
    jobs.daily_drill_across: jobs_sql.DAILY_CROSS_DOMAIN_METRICS,
    files.file_inventory: files_sql.FILE_INVENTORY,
    files.files_by_domain: files_sql.VOLUME_BY_DOMAIN,
    files.raw_zone_ingest: files_sql.LANDED_FILES,
    files.sensor_csv_scan: files_sql.SENSOR_LINES,
    files.sensor_files_daily_summary: files_sql.SENSOR_FILE_MEANS,
    sales.dim_product_load: sales_sql.PRODUCTS,
    sales.dim_customer_load: sales_sql.CUSTOMERS,
    sales.dim_employee_load: sales_sql.EMPLOYEES,
    sales.dim_date_load: sales_sql.CALENDAR,
    sales.dim_store_vendor_load: sales_sql.STORES_AND_VENDORS,
    sales.sales_star_refresh: sales_sql.MONTHLY_RECONCILIATION,
    sales.fact_sales_incremental_append: sales_sql.TOTALS_BY_BATCH,
    sales.sales_by_product: sales_sql.SALES_BY_PRODUCT,
    sales.sales_by_product_in_year: sales_sql.SALES_BY_PRODUCT_IN_2010,
    sales.sales_by_product_single_vendor: sales_sql.LINE_SALES_BY_PRODUCT,
    sales.vendor_sales_since: sales_sql.VENDOR_SALES_SINCE_2020,
    sales.orphan_key_audit: sales_sql.ORPHAN_KEYS,
    sales.vendor_fanout_reconciliation: sales_sql.VENDOR_FANOUT,
    sales.store_sales_rollup: sales_sql.STORE_ROLLUP,
    sales.salesperson_ranking: sales_sql.SALESPERSON_RANKS,
    sales.department_sales_as_of_order: sales_sql.DEPARTMENT_SALES,
    sales.customer_value: sales_sql.CUSTOMER_VALUE,
    sales.products_bought_together: sales_sql.PRODUCT_PAIRS,
    sensors.fact_temperature_load: sensors_sql.TEMPERATURE_FACTS,
    sensors.warehouse_temperatures: sensors_sql.TEMPERATURE_HISTORY,
    sensors.latest_zone_temperature: sensors_sql.LATEST_TEMPERATURES,
    sensors.zone_day_climate: sensors_sql.NEW_YEAR_CLIMATE_OF_A1,
    sensors.zone_key_assignment: sensors_sql.ZONE_IDS_BY_ARRIVAL,
    sensors.late_readings_merge: sensors_sql.MERGED_DAYS,
    sensors.sensor_reject_audit: sensors_sql.REJECTS_BY_FILE,
    sensors.zone_temperature_anomalies: sensors_sql.TEMPERATURE_ANOMALIES,
    sensors.zone_warm_spells: sensors_sql.WARM_SPELLS,
    sensors.sensor_outages: sensors_sql.OUTAGES,
    social.post_sentiment_scores: social_sql.SENTIMENT_SCORES,
    social.post_top_words: social_sql.TOP_WORDS,
    social.fact_sentiment_load: social_sql.SENTIMENT_FACTS,
    social.word_frequency: social_sql.WORD_FREQUENCIES,
    social.word_cloud_top_words: social_sql.WORD_CLOUD,
    social.sentiment_summary: social_sql.SENTIMENT_TOTALS,
    social.sentiment_category_upsert: social_sql.LABEL_CATEGORIES,
    social.brand_mentions_by_posting_day: social_sql.BRAND_MENTIONS,
    social.weekly_trending_words: social_sql.TRENDING_WORDS,
    social.product_mention_sentiment: social_sql.PRODUCT_MENTIONS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    assert_matches_sql(query(spark, data_dir), duck, REFERENCE_SQL[query])


def test_sales_facts_match_reference_sql_and_have_unique_ids(spark, data_dir, duck):
    facts_df = sales.fact_sales_load(spark, data_dir)
    expected_sql = f"SELECT * EXCLUDE (salesorderid, salesorderdetailid) FROM ({sales_sql.LINE_FACTS})"
    assert_matches_sql(facts_df.drop("factid"), duck, expected_sql)
    ids = [factid for (factid,) in collect_rows(facts_df.select("factid"))]
    assert min(ids) > 0
    assert len(set(ids)) == len(ids)


def test_orphan_key_audit_supports_all_foreign_keys(spark, data_dir, duck, lake):
    orphans = Counter(
        {row[:2]: row[2] for row in duck.sql(sales_sql.ORPHAN_KEYS).fetchall()}
    )
    days = [day for day, *_ in lake.climate()] + [
        date(row[1], 1, 1) for row in lake.figures()
    ]
    out_of_range_keys = [
        ("datekey", int(f"{day:%Y%m%d}"))
        for day in days
        if not 2010 <= day.year <= 2025
    ]
    assert out_of_range_keys
    orphans.update(out_of_range_keys)
    audit_df = sales.orphan_key_audit(spark, data_dir, FOREIGN_KEYS)
    assert_rows_equal(audit_df, [(*key, count) for key, count in orphans.items()])
