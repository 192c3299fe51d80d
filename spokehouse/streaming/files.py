"""Streaming file ingestion from a watched directory or a streaming DataFrame of files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.operators import reports
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.routing import DEFAULT_RULES, FileRules, route_files
from spokehouse.plans.loading import upsert
from spokehouse.plans.raw_zone import (
    DropSource,
    land_file_batch,
    list_dropped_files,
    read_routed_chunks,
)
from spokehouse.session import materialize, run_concurrently, stored
from spokehouse.sources.documents import unreadable_files
from spokehouse.sources.tables import Table
from spokehouse.streaming.batches import start_stream, create_trigger_stream
from spokehouse.warehouse import Warehouse

_LISTING_SCHEMA = "path string, modified_at timestamp_ntz, size_bytes bigint"

_REPORT_FIGURES_SCHEMA = """
    company_name string, revenue bigint, net_profit bigint, reported_at timestamp_ntz,
    record_count bigint, restated boolean, lowest_revenue bigint, highest_revenue bigint,
    report_year int"""


def stream_files(
    warehouse: Warehouse,
    drop: DropSource,
    rules: FileRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest incoming files into the raw zone, skipping paths already in the manifest.

    Each path is ingested once, so a file should be complete when it appears in a watched directory.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        manifest = warehouse.manifest()
        new_files_df = (
            _filter_new_files(batch_df, manifest.read_before(batch))
            if manifest.exists()
            else batch_df
        )
        if batch in warehouse.raw_files().batches() or not new_files_df.isEmpty():
            land_file_batch(
                warehouse, read_routed_chunks(drop, new_files_df, rules), batch
            )

    return _start_file_stream(warehouse, "files", drop, process_batch, interval)


def report_figures(warehouse: Warehouse) -> DataFrame:
    """Return the latest financial figures per company and year, with a restatement flag."""
    figure_columns = (
        "revenue",
        "net_profit",
        "reported_at",
        "record_count",
        "restated",
    )
    return (
        _figures_table(warehouse)
        .read()
        .select("company_name", "report_year", *figure_columns)
    )


def _figures_table(warehouse: Warehouse) -> Table:
    return warehouse.running(
        "report_figures", _REPORT_FIGURES_SCHEMA, partition_by=["report_year"]
    )


def stream_reports(
    warehouse: Warehouse,
    drop: DropSource,
    rules: FileRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert reports into :func:`report_figures`. Older files never overwrite newer figures."""

    def merge_reports(routed_df: DataFrame, batch: str) -> None:
        scanned_df = materialize(reports.scan_report_files(routed_df, rules))
        updates_df = reports.newest_figures(reports.complete_records(scanned_df))
        run_concurrently(
            warehouse.spark,
            lambda: upsert(
                _figures_table(warehouse), updates_df, reports.merge_figures, batch
            ),
            lambda: warehouse.rejects("streamed_reports").append_small(
                unreadable_files(scanned_df), batch
            ),
        )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if isinstance(drop, DataFrame):
            merge_reports(route_files(batch_df, rules), batch)
            return
        # Log the batch's files before processing them, so that a replay uses the same files.
        file_log = warehouse.running("taken_reports", _LISTING_SCHEMA)
        listing_df = route_files(batch_df, rules)
        listing_df = listing_df.where(listing_df.layout.isin(*reports.PARSED_LAYOUTS))
        if not (
            new_files_df := _filter_new_files(listing_df, file_log.read())
        ).isEmpty():
            file_log.append_small(new_files_df, batch)
        if batch in file_log.batches():
            merge_reports(
                materialize(
                    read_routed_chunks(drop, file_log.read_batch(batch), rules)
                ),
                batch,
            )

    return _start_file_stream(warehouse, "reports", drop, process_batch, interval)


def _start_file_stream(
    warehouse: Warehouse,
    name: str,
    drop: DropSource,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of files, or on a directory listing per trigger."""
    if isinstance(drop, DataFrame):
        return start_stream(warehouse, name, drop, process_batch, interval)

    def poll_directory(_: DataFrame, batch: str) -> None:
        process_batch(list_dropped_files(warehouse.spark, drop), batch)

    return start_stream(
        warehouse,
        f"{name}_folder",
        create_trigger_stream(warehouse.spark),
        poll_directory,
        interval,
    )


def _filter_new_files(incoming_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return files with unseen paths. If rows include content, look up duplicates by path alone."""
    if "content" not in incoming_df.columns:
        return stored(incoming_df.join(seen_df, "path", "left_anti"), "arrivals")
    duplicates_df = seen_df.select("path").join(
        broadcast_if_small(incoming_df.select("path")), "path", "left_semi"
    )
    return incoming_df.join(broadcast_if_small(duplicates_df), "path", "left_anti")
