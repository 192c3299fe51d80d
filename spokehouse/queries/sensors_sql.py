"""DuckDB reference SQL that computes the sensor queries' expected results from source tables."""


def parse_time_sql(column: str) -> str:
    """Return a SQL expression that parses ``column`` as a timestamp, yielding null if invalid."""
    return rf"""
    CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d \d\d?:\d\d:\d\d') AND {column} >= '0001'
         THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"""


def half_even_mean_sql(measure: str) -> str:
    """Return a SQL expression for the mean of ``measure``, rounded half-even to two decimals.

    Uses the integer quotient and remainder to avoid floating-point rounding errors.
    """
    scaled_sum = f"sum(round({measure} * 1e6)::HUGEINT) FILTER (isfinite({measure}))"
    divisor = f"(count(*) FILTER (isfinite({measure})) * 10000)"
    quotient = f"(abs({scaled_sum}) // {divisor})"
    should_round_up = (
        f"2 * (abs({scaled_sum}) % {divisor}) + {quotient} % 2 > {divisor}"
    )
    return (
        f"(sign({scaled_sum}) * ({quotient} + ({should_round_up})::INT))::DOUBLE / 100"
    )


PARSED_READINGS = (
    f"SELECT *, {parse_time_sql('reading_time')} AS measured_at FROM sensor_readings"
)

VALID_READINGS = f"""
SELECT zone_id AS zone_name, measured_at, received_at,
       CASE WHEN isfinite(temperature_c) THEN temperature_c END AS temperature_c,
       CASE WHEN isfinite(humidity_percent) THEN humidity_percent END AS humidity_percent
FROM ({PARSED_READINGS}) WHERE zone_id IS NOT NULL AND measured_at IS NOT NULL
"""

MERGED_DAYS = f"""
SELECT measured_at::DATE AS measurement_date, zone_name, count(*) AS reading_count,
       {half_even_mean_sql('temperature_c')} AS avg_temperature_c,
       {half_even_mean_sql('humidity_percent')} AS avg_humidity_percent,
       CASE WHEN max(received_at) < '2023-04-01' THEN 'kept'
            WHEN min(received_at) < '2023-04-01' THEN 'updated' ELSE 'inserted' END AS merge_action
FROM ({VALID_READINGS}) GROUP BY 1, 2
"""

DAILY_MEANS = f"SELECT * EXCLUDE (merge_action) FROM ({MERGED_DAYS})"

TEMPERATURE_FACTS = f"""
SELECT strftime(measurement_date, '%Y%m%d')::INT AS datekey, zone_name,
       dense_rank() OVER (ORDER BY zone_name) AS zone_id, avg_temperature_c, avg_humidity_percent
FROM ({DAILY_MEANS})
"""

TEMPERATURE_HISTORY = (
    f"SELECT measurement_date, zone_name, avg_temperature_c FROM ({DAILY_MEANS})"
)

LATEST_TEMPERATURES = f"""
SELECT zone_name, max(measurement_date) AS measurement_date,
       last(avg_temperature_c ORDER BY measurement_date) FILTER (avg_temperature_c IS NOT NULL)
           AS avg_temperature_c
FROM ({DAILY_MEANS}) GROUP BY zone_name
"""

NEW_YEAR_CLIMATE_OF_A1 = f"""
SELECT * EXCLUDE (reading_count) FROM ({DAILY_MEANS})
WHERE zone_name = 'A1' AND measurement_date = '2023-01-01'
"""

ZONE_IDS_BY_ARRIVAL = f"""
SELECT zone_name, row_number() OVER (ORDER BY load_month, zone_name) AS zone_id, load_month
FROM (
    SELECT zone_name, date_trunc('month', min(received_at))::DATE AS load_month
    FROM ({VALID_READINGS}) GROUP BY zone_name
)
"""

REJECTS_BY_FILE = f"""
SELECT source_file, count(*) AS total_rows,
       count(*) FILTER (reading_time IS NULL) AS no_time_rows,
       count(*) FILTER (reading_time IS NOT NULL AND measured_at IS NULL) AS bad_time_rows,
       count(*) FILTER (measured_at IS NOT NULL AND zone_id IS NULL) AS no_zone_rows,
       count(*) FILTER (measured_at IS NOT NULL AND zone_id IS NOT NULL) AS kept_rows
FROM ({PARSED_READINGS}) GROUP BY source_file
"""

TEMPERATURE_ANOMALIES = f"""
SELECT zone_name, measurement_date, avg_temperature_c, n::INT AS baseline_days,
       CASE WHEN n >= 3 THEN summed::DOUBLE / n END AS baseline_c,
       n >= 3 AND abs(avg_temperature_c::DECIMAL(18, 2) * n - summed) > 2 * n AS is_anomaly
FROM (
    SELECT *, count(*) OVER week AS n, sum(avg_temperature_c::DECIMAL(18, 2)) OVER week AS summed
    FROM ({DAILY_MEANS}) WHERE avg_temperature_c IS NOT NULL
    WINDOW week AS (
        PARTITION BY zone_name ORDER BY measurement_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
"""

WARM_SPELLS = f"""
WITH warm AS (
    SELECT zone_name, date_trunc('hour', measured_at) AS hour, max(temperature_c) AS peak_c
    FROM (
        SELECT * FROM ({VALID_READINGS}) WHERE temperature_c IS NOT NULL
        QUALIFY (temperature_c::DECIMAL(18, 6) - 3) * count(*) OVER (PARTITION BY zone_name)
            > sum(temperature_c::DECIMAL(18, 6)) OVER (PARTITION BY zone_name)
    ) GROUP BY 1, 2
)
SELECT zone_name, min(hour) AS spell_start, count(*)::INT AS spell_hours, max(peak_c) AS peak_c
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY zone_name ORDER BY hour)) AS spell
    FROM warm
) GROUP BY zone_name, spell HAVING count(*) >= 2
"""

OUTAGES = f"""
SELECT *, date_diff('second', last_seen, next_seen) AS gap_seconds
FROM (
    SELECT zone_name,
           lag(measured_at) OVER (PARTITION BY zone_name ORDER BY measured_at) AS last_seen,
           measured_at AS next_seen
    FROM ({VALID_READINGS})
) WHERE gap_seconds > 7200
"""

SORTED_TEMPERATURES = f"""
SELECT zone_name, list(temperature_c ORDER BY temperature_c) AS temperatures
FROM ({VALID_READINGS}) WHERE temperature_c IS NOT NULL GROUP BY zone_name
"""

ZONE_MEANS = f"""
SELECT zone_name, avg(temperature_c) AS mean_temperature_c,
       avg(humidity_percent) AS mean_humidity_percent
FROM ({VALID_READINGS}) GROUP BY zone_name
HAVING count(temperature_c) > 0 AND count(humidity_percent) > 0
"""

HELD_OUT_DAYS = f"""
WITH days AS (SELECT * FROM ({DAILY_MEANS}) WHERE avg_temperature_c IS NOT NULL)
SELECT this.zone_name, this.measurement_date, this.avg_temperature_c AS actual_c,
       earlier.avg_temperature_c AS previous_c
FROM days this JOIN days earlier
  ON earlier.zone_name = this.zone_name AND earlier.measurement_date = this.measurement_date - 1
WHERE this.measurement_date >= '2023-04-01'
"""
