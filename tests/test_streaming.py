"""Tests that streaming results match batch results despite out-of-order data and restarts."""

import os
import random
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spokehouse import Warehouse
from spokehouse.operators.integrity import find_duplicate_keys
from spokehouse.plans.deliveries import DAILY_MEAN_COLUMNS, zone_days
from spokehouse.queries import inputs, sales_sql, sensors_sql, social_sql
from spokehouse.sources.tables import Table
from spokehouse.streaming import files, posts, readings, sales
from spokehouse.streaming.batches import read_inbox
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_source_rows,
    write_tables,
)

NUM_DELIVERIES = 3


@pytest.fixture
def run(spark, warehouse, data_dir, tmp_path):
    """Stream shuffled tables, fail just before a given write in the second batch, then restart."""

    def create_shuffled_stream(name):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        (tmp_path / name).mkdir()
        for i in range(NUM_DELIVERIES):
            delivery = table.take(shuffled_indices[i::NUM_DELIVERIES])
            pq.write_table(delivery, tmp_path / name / f"{i}.parquet")
        return read_inbox(spark, tmp_path / name, name, files_per_batch=1)

    def run_stream(start_query, tables, crash_at):
        streams = [create_shuffled_stream(name) for name in tables]
        original_write = Table._write

        def failing_write(table, df, mode, batch):
            if table.path.endswith(crash_at) and batch.endswith("-1"):
                raise OSError("power cut")
            original_write(table, df, mode, batch)

        with mock.patch.object(Table, "_write", failing_write):
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query(
                    Warehouse(spark, warehouse.root), *streams
                ).awaitTermination()
        start_query(Warehouse(spark, warehouse.root), *streams).awaitTermination()

    return run_stream


def test_files_are_ingested_exactly_once(run, warehouse, data_dir):
    run(files.stream_files, ["landing_files"], crash_at="manifest")
    source_files = [
        (row["path"], row["content"])
        for row in read_source_rows(data_dir, "landing_files")
    ]
    assert_rows_equal(
        warehouse.raw_files().read().select("path", "content"), source_files
    )
    manifest = warehouse.manifest().read()
    statuses = [
        (path, "failed" if content is None else "landed")
        for path, content in source_files
    ]
    assert_rows_equal(manifest.select("path", "status"), statuses)
    assert_rows_equal(find_duplicate_keys(manifest, ["file_type", "landed_name"]), [])


def test_watched_directory_ingests_same_named_files_regardless_of_age(
    spark, warehouse, tmp_path
):
    for subdir, mtime in (("new", 1_700_000_000), ("old one", 86_400)):
        path = tmp_path / "drop" / subdir / "sensor.csv"
        path.parent.mkdir(parents=True)
        path.write_text(subdir)
        os.utime(path, (mtime, mtime))
        files.stream_files(warehouse, tmp_path / "drop").awaitTermination()
    expected = [
        ("new/sensor.csv", datetime(2023, 11, 14, 22, 13, 20), b"new"),
        ("old one/sensor.csv", datetime(1970, 1, 2), b"old one"),
    ]
    assert_rows_equal(
        warehouse.raw_files().read().select("path", "modified_at", "content"), expected
    )


def test_latest_report_takes_precedence(run, warehouse, lake):
    run(files.stream_reports, ["landing_files"], crash_at="streamed_reports")
    assert_rows_equal(files.report_figures(warehouse), lake.newest_figures())
    rejected_paths = [
        (row[0],) for row in lake.accounts if row[1:3] == ("financial", "rejected")
    ]
    assert_rows_equal(
        warehouse.rejects("streamed_reports").read().select("path"), rejected_paths
    )


def test_daily_means_include_late_arriving_readings(run, warehouse, duck, data_dir):
    run(readings.stream_daily_means, ["sensor_readings"], crash_at="delivered_readings")
    daily_df = zone_days(warehouse).read().select(*DAILY_MEAN_COLUMNS)
    assert_matches_sql(daily_df, duck, sensors_sql.DAILY_MEANS)
    valid_count = daily_df.agg(F.sum("reading_count")).first()[0]
    rejected_count = warehouse.rejects("delivered_readings").read().count()
    assert valid_count + rejected_count == len(
        read_source_rows(data_dir, "sensor_readings")
    )


def test_older_reading_does_not_overwrite_newer_reading(run, warehouse, duck):
    run(
        readings.stream_current_climate, ["sensor_readings"], crash_at="current_climate"
    )
    valid_rows = duck.sql(sensors_sql.VALID_READINGS).fetchall()
    expected = []
    for zone in {row[0] for row in valid_rows}:
        zone_rows = [row for row in valid_rows if row[0] == zone]
        temperature, humidity = (
            max(
                ((row[1], row[i]) for row in zone_rows if row[i] is not None),
                default=(None, None),
            )
            for i in (3, 4)
        )
        expected.append(
            (
                zone,
                max(row[1] for row in zone_rows),
                *temperature[::-1],
                *humidity[::-1],
            )
        )
    assert_rows_equal(readings.current_climate(warehouse).read(), expected)


def test_only_latest_readings_in_batch_are_sorted(spark, warehouse, tmp_path):
    def make_reading(zone, minute, temperature, humidity):
        measures = {"temperature_c": temperature, "humidity_percent": humidity}
        return {
            "zone_id": zone,
            "reading_time": f"2023-01-01 9:{minute:02d}:00",
            **measures,
        }

    older_rows = [
        make_reading(zone, minute, 90.0, None) for zone in "AB" for minute in range(50)
    ]
    latest_rows = [
        make_reading("A", 20, None, 40.0),
        make_reading("A", 55, 2.0, None),
        make_reading("A", 55, 3.0, float("inf")),
        make_reading("A", 59, float("nan"), None),
        make_reading("B", 50, -1.0, None),
    ]
    tables_dir = write_tables(
        tmp_path / "tables", {"sensor_readings": older_rows + latest_rows}
    )
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        pq.read_table(f"{tables_dir}/sensor_readings.parquet"),
        tmp_path / "inbox/0.parquet",
    )
    stream = read_inbox(spark, tmp_path / "inbox", "sensor_readings")
    sorted_row_counts = []
    original_newest_per_zone = readings._newest_per_zone

    def newest_per_zone_spy(states):
        sorted_row_counts.append(states.count())
        return original_newest_per_zone(states)

    with mock.patch.object(readings, "_newest_per_zone", newest_per_zone_spy):
        readings.stream_current_climate(warehouse, stream).awaitTermination()
    ts = partial(datetime, 2023, 1, 1, 9)
    expected = [
        ("A", ts(59), 3.0, ts(55), 40.0, ts(20)),
        ("B", ts(50), -1.0, ts(50), None, None),
    ]
    assert_rows_equal(readings.current_climate(warehouse).read(), expected)
    # One older reading has the same timestamp as the latest humidity reading.
    assert sorted_row_counts == [len(latest_rows) + 1]


def test_word_counts_include_posts_from_all_batches(
    spark, run, warehouse, duck, data_dir
):
    start_query = partial(
        posts.stream_sentiment, lexicon=inputs.lexicon(spark, data_dir)
    )
    run(start_query, ["social_posts"], crash_at="sentiment_days")
    daily_df = posts.sentiment_days(warehouse).read()
    daily_df = daily_df.select("datekey", *daily_df.columns[1:5])
    expected_sql = (
        f"SELECT * EXCLUDE (sentiment_id) FROM ({social_sql.SENTIMENT_FACTS})"
    )
    assert_matches_sql(daily_df, duck, expected_sql)
    undated_sql = f"""
        SELECT post_id FROM ({social_sql.SENTIMENT_SCORES})
        ANTI JOIN ({social_sql.DATED_SCORES}) USING (post_id)"""
    assert_matches_sql(
        warehouse.rejects("streamed_posts").read().select("post_id"), duck, undated_sql
    )


def test_order_lines_are_buffered_until_headers_arrive(
    spark, run, warehouse, duck, data_dir
):
    start_query = partial(sales.stream_sales, read=inputs.order_tables(spark, data_dir))
    run(
        start_query,
        ["raw_salesorderdetail", "raw_salesorderheader"],
        crash_at="line_facts",
    )
    assert_matches_sql(sales.line_facts(warehouse).read(), duck, sales_sql.LINE_FACTS)
    unmatched_sql = """
        SELECT salesorderid, salesorderdetailid
        FROM raw_salesorderdetail ANTI JOIN raw_salesorderheader USING (salesorderid)"""
    pending_df = sales.waiting_lines(warehouse).select(
        "salesorderid", "salesorderdetailid"
    )
    assert_matches_sql(pending_df, duck, unmatched_sql)
    undated_sql = """
        SELECT salesorderid, salesorderdetailid
        FROM raw_salesorderdetail JOIN raw_salesorderheader USING (salesorderid)
        WHERE orderdate IS NULL"""
    rejected_df = warehouse.rejects("streamed_lines").read().select(pending_df.columns)
    assert_matches_sql(rejected_df, duck, undated_sql)


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream additional rows and return the (table, partition) pairs their batch scanned."""

    def deliver_rows(start_query, **rows_by_table):
        delivery_dir = write_tables(tmp_path / "delivery", rows_by_table)
        for name in rows_by_table:
            (inbox := tmp_path / name).mkdir(exist_ok=True)
            table = pq.read_table(f"{delivery_dir}/{name}.parquet")
            pq.write_table(table, inbox / f"{len(os.listdir(inbox))}.parquet")
        scanned, original_scan = set(), Table._scan

        def scan_spy(table, *args):
            df = original_scan(table, *args)
            scanned.update(
                (Path(table.path).name, Path(f).parent.name) for f in df.inputFiles()
            )
            return df

        with mock.patch.object(Table, "_scan", scan_spy):
            start_query(
                *(read_inbox(spark, tmp_path / n, n) for n in rows_by_table)
            ).awaitTermination()
        return scanned

    return deliver_rows


def get_last_written_partitions(warehouse, name):
    return [
        part.name
        for part in max(Path(warehouse.root, "running", name).iterdir()).glob("*=*")
    ]


def test_late_post_reads_and_writes_only_its_date_partition(
    spark, warehouse, deliver, data_dir
):
    def make_post(day):
        return {
            "post_id": day,
            "tweet_text": "good bell",
            "collected_at": datetime(2023, 1, day),
        }

    start_query = partial(
        posts.stream_sentiment, warehouse, lexicon=inputs.lexicon(spark, data_dir)
    )
    for days in (range(1, 9), range(9, 17)):
        deliver(start_query, social_posts=list(map(make_post, days)))
    assert deliver(start_query, social_posts=[make_post(3)]) == {
        ("word_tallies", "datekey=20230103")
    }
    assert get_last_written_partitions(warehouse, "sentiment_days") == [
        "datekey=20230103"
    ]
    counts = (
        posts.sentiment_days(warehouse)
        .read()
        .select(F.day("date_processed"), "tweet_count")
    )
    assert_rows_equal(counts, [(day, 1 + (day == 3)) for day in range(1, 17)])


def test_late_line_or_header_accesses_only_its_range_partition(
    spark, warehouse, deliver, data_dir
):
    def run_batch(lines=(), headers=()):
        return deliver(
            partial(
                sales.stream_sales, warehouse, read=inputs.order_tables(spark, data_dir)
            ),
            raw_salesorderdetail=[
                {"salesorderid": n * sales.ORDERS_PER_RANGE} for n in lines
            ],
            raw_salesorderheader=[
                {
                    "salesorderid": n * sales.ORDERS_PER_RANGE,
                    "orderdate": datetime(2020, 1, 1),
                }
                for n in headers
            ],
        )

    run_batch(lines=range(5, 10), headers=range(5))
    assert run_batch(lines=[2]) == {
        ("order_headers", "part=2"),
        ("waiting_lines", "part=2"),
    }
    assert run_batch(headers=[7]) == {("waiting_lines", "part=7")}
    assert get_last_written_partitions(warehouse, "waiting_lines") == ["part=7"]
    assert sales.waiting_lines(warehouse).count() == 4
    assert sales.line_facts(warehouse).read().count() == 2


def test_sales_batch_is_read_at_most_four_times(spark, warehouse, data_dir, deliver):
    queries = []

    def start_query(*streams):
        queries.append(sales.stream_sales(warehouse, *streams, read_table))
        return queries[0]

    read_table = inputs.order_tables(spark, data_dir)
    order_rows = [{"salesorderid": 1}]
    deliver(
        start_query,
        raw_salesorderdetail=order_rows * 9,
        raw_salesorderheader=order_rows,
    )
    # Spark adds a batch's rows to numInputRows every time the batch is read.
    assert (
        10 <= sum(progress.numInputRows for progress in queries[0].recentProgress) <= 40
    )


def test_sales_stream_handles_null_ids_duplicate_headers_and_empty_batches(
    spark, warehouse, data_dir, deliver
):
    def run_batch(lines, headers):
        deliver(
            partial(
                sales.stream_sales, warehouse, read=inputs.order_tables(spark, data_dir)
            ),
            raw_salesorderdetail=[{"salesorderid": order_id} for order_id in lines],
            raw_salesorderheader=[
                {"salesorderid": n, "orderdate": day} for n, day in headers
            ],
        )

    day = datetime(2020, 1, 1)
    run_batch([1, 2, 2, 3, None], [(1, day), (2, None), (2, None), (None, day)])
    run_batch([], [])
    run_batch([1, 2, 4, 4], [(1, day), (3, day), (3, None), (None, None)])
    expected = [
        (sales.line_facts(warehouse).read(), [1, 1, 1, 3]),
        (warehouse.rejects("streamed_lines").read(), [2, 2, 2, 3]),
        (sales.waiting_lines(warehouse), [4, 4, None]),
    ]
    for df, order_ids in expected:
        assert_rows_equal(df.select("salesorderid"), zip(order_ids))
