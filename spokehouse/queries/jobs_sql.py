"""DuckDB reference SQL for the cross-domain queries, run against the source tables."""

from spokehouse.queries.sales_sql import DATED_LINES, LINE_FACTS
from spokehouse.queries.sensors_sql import DAILY_MEANS
from spokehouse.queries.social_sql import SENTIMENT_SCORES
from spokehouse.schemas import ORDER_TABLES, STAR_TABLES

_COPY_METRICS = " UNION ALL ".join(
    f"""
    SELECT unnest(['{name}', replace('{name}', 'raw_', 'stg_')]), 'copied', n, len(filled)::INT,
           (n * len(filled) - list_sum(filled))::BIGINT
    FROM (SELECT count(*) AS n FROM {name}),
         (SELECT list_value(*COLUMNS(*)) AS filled FROM (SELECT count(COLUMNS(*)) FROM {name}))"""
    for name in ORDER_TABLES
)

STAGED_COPIES = f"""
SELECT unnest(['raw_address', 'stg_address']) AS target_table, 'failed' AS status,
       NULL::BIGINT AS row_count, NULL::INT AS column_count, NULL::BIGINT AS null_cells
UNION ALL {_COPY_METRICS}
"""

ROW_COUNTS_ACROSS_RESET = f"""
SELECT table_name,
       (CASE table_name WHEN 'dim_sentiment_category' THEN 3 ELSE 0 END)::BIGINT
           AS rows_after_setup,
       CASE table_name WHEN 'dim_product' THEN (SELECT count(*) FROM raw_product)
                       WHEN 'fact_sales' THEN (SELECT count(*) FROM ({LINE_FACTS}))
                       ELSE rows_after_setup END AS rows_after_load,
       rows_after_setup AS rows_after_reset
FROM (SELECT unnest({[*STAR_TABLES]}) AS table_name)
"""

DUPLICATE_KEYS = """
SELECT check_name, key_1, key_2, count(*) AS row_count
FROM (
    SELECT 'order_line' AS check_name, salesorderid::TEXT AS key_1,
           salesorderdetailid::TEXT AS key_2
    FROM raw_salesorderdetail
    UNION ALL
    SELECT 'product_vendor', productid::TEXT, businessentityid::TEXT FROM raw_productvendor
    UNION ALL
    SELECT 'open_assignment', businessentityid::TEXT, ''
    FROM raw_employeedepartmenthistory WHERE enddate IS NULL
    UNION ALL
    SELECT 'sensor_reading', zone_id, reading_time FROM sensor_readings
)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

DAILY_CROSS_DOMAIN_METRICS = f"""
SELECT fulldate, coalesce(order_count, 0) AS order_count, total_sales,
       coalesce(zone_count, 0) AS zone_count, max_zone_temperature_c,
       coalesce(tweet_count, 0) AS tweet_count, negative_share
FROM (
    SELECT orderdate::DATE AS fulldate, count(DISTINCT salesorderid) AS order_count,
           sum(amount) AS total_sales
    FROM ({DATED_LINES}) GROUP BY 1
) FULL JOIN (
    SELECT measurement_date AS fulldate, count(*) AS zone_count,
           max(avg_temperature_c) AS max_zone_temperature_c
    FROM ({DAILY_MEANS}) GROUP BY 1
) USING (fulldate) FULL JOIN (
    SELECT collected_at::DATE AS fulldate, count(*) AS tweet_count,
           avg((sentiment_category = 'Negative')::INT) AS negative_share
    FROM ({SENTIMENT_SCORES}) JOIN social_posts USING (post_id)
    WHERE collected_at IS NOT NULL GROUP BY 1
) USING (fulldate)
"""
