"""DuckDB reference SQL for the file queries, where they can be expressed in SQL."""

from spokehouse.queries.sensors_sql import half_even_mean_sql, parse_time_sql

FILE_INVENTORY = r"""
SELECT path, string_split(path, '/')[-1] AS file_name,
       regexp_replace(file_name, '\.[^.]*$', '') AS stem,
       lower(string_split(file_name, '.')[-1]) AS extension,
       CASE WHEN extension IN ('pdf', 'csv', 'txt') THEN extension ELSE 'others' END AS file_type,
       CASE WHEN regexp_matches(lower(file_name), 'sensor|gudang|pendingin|warehouse|temp')
                THEN 'sensors'
            WHEN regexp_matches(lower(file_name), 'tweet|social_media|socmed') THEN 'social'
            WHEN regexp_matches(
                lower(file_name), 'financial|laporan|report|keuangan|market|competitor')
                THEN 'financial' END AS domain,
       CASE WHEN domain IS DISTINCT FROM 'financial' THEN NULL
            WHEN contains(lower(file_name), 'competitor') THEN 'statement'
            WHEN contains(lower(file_name), 'velmarra') THEN 'narrative'
            WHEN contains(lower(file_name), 'market_report') THEN 'market' END AS layout,
       octet_length(content) AS size_bytes, modified_at
FROM landing_files
"""

VOLUME_BY_DOMAIN = f"""
SELECT coalesce(domain, 'unrouted') AS domain, file_type, count(*) AS file_count,
       count(*) - count(size_bytes) AS unreadable_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM ({FILE_INVENTORY}) GROUP BY 1, 2
"""

LANDED_FILES = f"""
SELECT path, file_type,
       CASE WHEN renamed THEN stem || '_' || sha256(path)[:32] || file_name[length(stem) + 1:]
            ELSE file_name END AS landed_name,
       renamed, size_bytes, sha256(content) AS content_sha256, modified_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY path) > 1 AS renamed
    FROM ({FILE_INVENTORY}) JOIN landing_files USING (path, modified_at)
    WHERE content IS NOT NULL
)
"""


def _cell_sql(column_name: str) -> str:
    return f"nullif(cells[list_position(header, '{column_name}')], '')"


def _number_sql(column_name: str) -> str:
    value = f"try_cast({_cell_sql(column_name)} AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


# Assumes that no CSV field contains an embedded comma or quote.
SENSOR_LINES = rf"""
SELECT path, {_cell_sql('timestamp')} AS reading_time, {_cell_sql('zone_id')} AS zone_id,
       {_number_sql('temperature_c')} AS temperature_c,
       {_number_sql('humidity_percent')} AS humidity_percent,
       {_cell_sql('date')} AS reading_date, {_number_sql('temperature')} AS temperature
FROM (
    SELECT path, string_split(replace(found[1], '"', ''), ',') AS header,
           string_split(replace(unnest(found[2:]), '"', ''), ',') AS cells
    FROM (
        SELECT path,
               regexp_extract_all(ltrim(try(decode(content)), chr(65279)), '[^\r\n]+') AS found
        FROM ({FILE_INVENTORY}) JOIN landing_files USING (path)
        WHERE domain = 'sensors' AND extension = 'csv'
    )
)
"""

SENSOR_FILE_MEANS = f"""
SELECT ({parse_time_sql('reading_time')})::DATE AS date, zone_id,
       {half_even_mean_sql('temperature_c')} AS avg_temperature_c,
       {half_even_mean_sql('humidity_percent')} AS avg_humidity_percent
FROM ({SENSOR_LINES}) WHERE date IS NOT NULL AND zone_id IS NOT NULL GROUP BY 1, 2
"""
