"""Test byte-exact ingestion of files of any size and name. The corrupt files are synthetic."""

import io
import os
import random
from datetime import UTC, date, datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spokehouse import Warehouse
from spokehouse.operators.lexicon import Lexicon
from spokehouse.operators.posts import scan_post_files
from spokehouse.operators.readings import scan_sensor_files
from spokehouse.operators.routing import FileRules, route_files
from spokehouse.plans.raw_zone import land_files, list_dropped_files, read_routed_chunks
from spokehouse.plans.summaries import audit_files, summarise_files
from spokehouse.queries.files import file_inventory
from spokehouse.schemas import LANDING_FILES, STAGED_CSV
from spokehouse.sources.chunks import split_stream
from spokehouse.streaming.files import report_figures, stream_files, stream_reports
from tests import brute_force
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    docx,
    get_executed_plan,
    collect_rows,
    session_settings,
)

TIMESTAMP_AT_NOON = datetime(2023, 1, 5, 12)
SMALL_CHUNK_RULES = FileRules(chunk_bytes=40)

READINGS = b"".join(
    b"%d,A%d,2023-01-01 1:00:00\r\n\r\n" % (n, n % 3) for n in range(40)
)
STATEMENT = "Competitor É - Year: 2020\r\nRevenue: IDR 9,000\r\nNet Income: IDR 1\r\n"
NEXT_STATEMENT = STATEMENT.replace("2020", "2021")
FILE_CONTENTS = {
    "a+b %20/Sensor [1] {é}.CSV": b"\xef\xbb\xbf\r\ntemperature_c,zone_id,timestamp\r\n"
    + READINGS,
    "sensor_12:00.csv": b"\n" * 90 + b"humidity_percent,zone_id,timestamp\n" + READINGS,
    "sensor_bad_end.csv": b"temperature_c,zone_id,timestamp\n" + READINGS + b"\xc3",
    "_archive/_sensor.csv": b"timestamp,zone_id,temperature_c\n2023-01-02 1:00:00,B,5",
    "day=1/tweets.csv": b'"i\nd",tweet_text\n'
    + b'1,"good\r\n""bell"",\n\n2,no"\n3,a "b\n' * 9,
    ".old/.tweets.txt": "great é😀\u2028\ufeffbad\r\n\r\n".encode() * 20
    + b"long " * 50,
    "deep/er/empty tweets.txt": b"",
    "tweets.docx": bytes(range(200)),
    "competitor.txt": STATEMENT.encode() * 3,
    "competitor.docx": docx(f"<w:p><w:r><w:t>{NEXT_STATEMENT}</w:t></w:r></w:p>"),
}


def write_files(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
        os.utime(folder / path, (0, TIMESTAMP_AT_NOON.replace(tzinfo=UTC).timestamp()))
    return folder


def read_landed_files(warehouse):
    files = {}
    chunks = warehouse.raw_files().read().select("path", "offset", "content")
    for path, _, content in sorted(chunks.collect()):
        files[path] = files.get(path, b"") + content
    return files


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("drop") / "in box é", FILE_CONTENTS)


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (path, TIMESTAMP_AT_NOON, content) for path, content in FILE_CONTENTS.items()
    ]
    return spark.createDataFrame(rows, LANDING_FILES).coalesce(2)


@pytest.fixture(scope="module")
def landed(spark, folder):
    warehouse = Warehouse.scratch(spark)
    land_files(warehouse, folder, SMALL_CHUNK_RULES)
    return warehouse


def test_folder_ingestion_matches_table_ingestion(landed, warehouse, table):
    land_files(warehouse, table, SMALL_CHUNK_RULES)
    assert read_landed_files(landed) == FILE_CONTENTS
    assert_rows_equal(
        landed.raw_files().read(), collect_rows(warehouse.raw_files().read())
    )
    assert_rows_equal(
        landed.manifest().read(), collect_rows(warehouse.manifest().read())
    )
    digests = [
        (path, len(data), sha256(data).hexdigest())
        for path, data in FILE_CONTENTS.items()
    ]
    assert_rows_equal(
        landed.manifest().read()["path", "size_bytes", "content_sha256"], digests
    )


def test_chunked_summaries_match_whole_file_summaries(spark, landed, warehouse, table):
    audits = []
    for target, routed in (
        (landed, landed.raw_files().read()),
        (warehouse, route_files(table)),
    ):
        summarise_files(target, routed, Lexicon.starter(spark), date(2023, 1, 6))
        audits.append(audit_files(target, routed))
    assert_rows_equal(audits[0], collect_rows(audits[1]))
    for name in STAGED_CSV:
        assert (expected := collect_rows(warehouse.staging(name).read()))
        assert_rows_equal(landed.staging(name).read(), expected)
    rejected = [("sensor_bad_end.csv", "the file is not UTF-8")]
    assert_rows_equal(landed.rejects("sensor_files").read(), rejected)


def test_folder_inventory_does_not_read_file_contents(spark, folder, table, tmp_path):
    assert_rows_equal(
        file_inventory(spark, "", folder),
        collect_rows(file_inventory(spark, "", table)),
    )
    with open(tmp_path / "sparse.csv", "wb") as sparse_file:
        sparse_file.truncate(10**12)
    assert_rows_equal(
        file_inventory(spark, "", tmp_path).select("size_bytes"), [(10**12,)]
    )
    os.truncate(tmp_path / "sparse.csv", 0)


def test_file_content_is_not_shuffled(spark, folder, table):
    with session_settings(spark, LARGE_DATA_CONF):
        folder_plan = get_executed_plan(
            read_routed_chunks(
                folder, list_dropped_files(spark, folder), SMALL_CHUNK_RULES
            )
        )
        assert "Exchange" not in folder_plan.split("MapInArrow")[0]
        assert "Exchange" not in get_executed_plan(
            read_routed_chunks(table, table, SMALL_CHUNK_RULES)
        )


@pytest.mark.parametrize("scan", [scan_sensor_files, scan_post_files])
def test_landed_files_are_scanned_once(landed, scan):
    plan = get_executed_plan(scan(landed.raw_files().read()))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_large_post_file_is_parsed_by_multiple_tasks(spark, warehouse, tmp_path):
    posts = [f"post\n{random.Random(seed).random()}" for seed in range(20_000)]
    content = "tweet_text\n" + "".join(f'"{post}"\n' for post in posts)
    drop_dir = write_files(tmp_path / "drop", {"tweets.csv": content.encode()})
    # Use small files to simulate the row groups of a large file.
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        land_files(warehouse, drop_dir, FileRules(chunk_bytes=500))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        scanned = scan_post_files(warehouse.raw_files().read())
        assert_rows_equal(scanned.select("tweet_text"), zip(posts))
        partition_counts = collect_rows(scanned.groupBy(F.spark_partition_id()).count())
    assert max(count for _, count in partition_counts) < len(posts) / 3


def test_unreadable_file_is_reported(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    assert_rows_equal(
        read_routed_chunks(tmp_path, list_dropped_files(spark, tmp_path)), []
    )
    listing = spark.sql(
        "SELECT 'gone.csv' path, localtimestamp() modified_at, 9 size_bytes"
    )
    assert_rows_equal(
        read_routed_chunks(tmp_path, listing)["path", "size_bytes"],
        [("gone.csv", None)],
    )


def test_stream_ingests_each_file_once_after_batch_load(warehouse, tmp_path):
    paths = list(FILE_CONTENTS)
    drop_dir = tmp_path / "drop"
    land_files(
        warehouse,
        write_files(drop_dir, {paths[0]: FILE_CONTENTS[paths[0]]}),
        SMALL_CHUNK_RULES,
    )
    for new_paths in (paths[1:4], paths[4:], []):
        write_files(drop_dir, {path: FILE_CONTENTS[path] for path in new_paths})
        stream_files(warehouse, drop_dir, SMALL_CHUNK_RULES).awaitTermination()
    assert read_landed_files(warehouse) == FILE_CONTENTS
    assert_rows_equal(warehouse.manifest().read().select("path"), zip(paths))
    assert len(warehouse.manifest().loads()) == 3


def test_streamed_reports_are_counted_once_regardless_of_size(warehouse, folder):
    for _ in range(2):
        stream_reports(warehouse, folder, SMALL_CHUNK_RULES).awaitTermination()
    figures = report_figures(warehouse).select(
        "company_name", "report_year", "record_count"
    )
    assert_rows_equal(figures, [("Competitor É", 2020, 3), ("Competitor É", 2021, 1)])


def test_chunk_boundaries_preserve_csv_fields():
    rng = random.Random(6)
    for size in range(1, 2000):
        text = "a,b\n" + "".join(rng.choices([*',,"" \n\n\rxé', '""', "\r\n"], k=60))
        chunks = list(
            split_stream(io.BytesIO(text.encode()), "csv_quoted", 1 + size % 30)
        )
        assert b"".join(chunk.content for chunk in chunks) == text.encode()
        chunk_texts = (
            ((chunk.header or b"") + b"\n" + chunk.content).decode() for chunk in chunks
        )
        assert sum(map(brute_force.csv_rows, chunk_texts), []) == brute_force.csv_rows(
            text
        )
