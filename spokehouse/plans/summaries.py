"""Build the three staged summaries from routed files.

Each domain's files are decoded once into a staged *scan* table of lines, posts or records.
Summaries, rejects and the file audit are all derived from these tables.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators import posts, readings, reports
from spokehouse.operators.integrity import union_all
from spokehouse.operators.lexicon import Lexicon
from spokehouse.operators.routing import DEFAULT_RULES, FileRules
from spokehouse.schemas import POST_SUMMARY, REPORT_SUMMARY, SENSOR_SUMMARY
from spokehouse.session import run_concurrently
from spokehouse.sources.documents import readable, unreadable_files
from spokehouse.warehouse import Warehouse

_SENSOR_SCAN = "sensor_lines"
_POST_SCAN = "post_texts"
_REPORT_SCAN = "report_records"


def stage_sensor_lines(warehouse: Warehouse, routed_df: DataFrame) -> DataFrame:
    """Stage and return the lines parsed from the sensor files."""
    return _stage_scan(
        warehouse, _SENSOR_SCAN, readings.scan_sensor_files(routed_df), "sensor_files"
    )


def stage_post_texts(warehouse: Warehouse, routed_df: DataFrame) -> DataFrame:
    """Stage and return the posts parsed from the social media files."""
    return _stage_scan(
        warehouse, _POST_SCAN, posts.scan_post_files(routed_df), "post_files"
    )


def _stage_scan(
    warehouse: Warehouse, name: str, scan_df: DataFrame, rejects_name: str
) -> DataFrame:
    warehouse.staging(name).replace(scan_df)
    staged_df = warehouse.staging(name).read()
    warehouse.rejects(rejects_name).replace(unreadable_files(staged_df))
    return readable(staged_df)


def summarise_sensor_files(warehouse: Warehouse, routed_df: DataFrame) -> None:
    """Stage the daily mean temperature and humidity per zone."""
    lines_df = stage_sensor_lines(warehouse, routed_df)
    column_renames = {"measurement_date": "date", "zone_name": "zone_id"}
    summary_df = readings.daily_climate(lines_df).withColumnsRenamed(column_renames)
    run_concurrently(
        warehouse.spark,
        lambda: _publish_summary(warehouse, SENSOR_SUMMARY, summary_df),
        lambda: warehouse.rejects(_SENSOR_SCAN).replace(
            readings.rejected_readings(lines_df)
        ),
    )


def summarise_post_files(
    warehouse: Warehouse,
    routed_df: DataFrame,
    lexicon: Lexicon,
    run_date: datetime.date,
) -> None:
    """Stage every post with its sentiment and top words, dated ``run_date``."""
    texts_df = stage_post_texts(warehouse, routed_df)
    _publish_summary(
        warehouse, POST_SUMMARY, posts.build_post_summary(texts_df, lexicon, run_date)
    )


def summarise_report_files(
    warehouse: Warehouse, routed_df: DataFrame, rules: FileRules = DEFAULT_RULES
) -> None:
    """Stage the yearly revenue and profit extracted from statements and narrative reports."""
    scan_df = reports.scan_report_files(routed_df, rules)
    records_df = _stage_scan(warehouse, _REPORT_SCAN, scan_df, "report_files")
    summary_df = reports.build_report_summary(reports.complete_records(records_df))
    run_concurrently(
        warehouse.spark,
        lambda: _publish_summary(warehouse, REPORT_SUMMARY, summary_df),
        lambda: warehouse.rejects(_REPORT_SCAN).replace(
            reports.incomplete_records(records_df)
        ),
    )


def _publish_summary(warehouse: Warehouse, name: str, summary_df: DataFrame) -> None:
    """Overwrite a summary's staging table and its CSV export."""
    warehouse.staging(name).replace(summary_df)
    warehouse.staged_csv(name).replace(warehouse.staging(name).read())


def summarise_files(
    warehouse: Warehouse,
    routed_df: DataFrame,
    lexicon: Lexicon,
    run_date: datetime.date,
    rules: FileRules = DEFAULT_RULES,
) -> None:
    """Overwrite all three summaries. A domain with no files gets an empty summary."""
    run_concurrently(
        warehouse.spark,
        lambda: summarise_sensor_files(warehouse, routed_df),
        lambda: summarise_post_files(warehouse, routed_df, lexicon, run_date),
        lambda: summarise_report_files(warehouse, routed_df, rules),
    )


def audit_files(warehouse: Warehouse, routed_df: DataFrame) -> DataFrame:
    """Return each summarised file's status (read, rejected or ignored) and valid record count."""
    scan_dfs = [
        warehouse.staging(name).read()
        for name in (_SENSOR_SCAN, _POST_SCAN, _REPORT_SCAN)
    ]
    lines_df, texts_df, records_df = map(readable, scan_dfs)
    valid_dfs = (
        readings.valid_readings(lines_df),
        texts_df,
        reports.complete_records(records_df),
    )
    is_opened = F.col("domain").isin("sensors", "social") | F.col("layout").isin(
        *reports.PARSED_LAYOUTS
    )
    events_df = union_all(
        [
            routed_df.select("path", "domain", is_opened.alias("opened")),
            *(
                unreadable_files(df).select("path", F.lit(True).alias("rejected"))
                for df in scan_dfs
            ),
            *(df.groupBy("path").count() for df in valid_dfs),
        ]
    )
    status = F.when(F.bool_or("rejected"), "rejected").when(F.bool_or("opened"), "read")
    return events_df.groupBy("path").agg(
        F.max("domain").alias("domain"),
        status.otherwise("ignored").alias("status"),
        F.zeroifnull(F.sum("count")).alias("record_count"),
    )
