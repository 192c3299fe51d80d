"""Test helpers for building input data and comparing results."""

from __future__ import annotations

import io
import math
import re
import uuid
import zipfile
import zlib
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spokehouse.schemas import SOURCE_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(19, 4),
}

# Disable partition coalescing and broadcast joins so Spark plans small test data like large data.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_tables(output_dir, rows_by_table, on_top_of=None):
    """Write all source tables to Parquet from row dicts, filling missing columns with null."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, columns in SOURCE_TABLES.items():
        schema = pa.schema(
            (c, _ARROW_TYPES[t]) for c, t in re.findall(r"(\w+) (\w+)", columns)
        )
        rows = read_source_rows(on_top_of, name) if on_top_of else []
        table = pa.Table.from_pylist(rows + rows_by_table.get(name, []), schema)
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def read_source_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, with float tolerance."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) if isinstance(value, float) else -math.inf for value in row
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
        return left == right

    actual = sorted(collect_rows(df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, connection, sql):
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    rows = expected.fetchall()
    assert rows, "an empty result would prove nothing"
    assert_rows_equal(df, rows)


def evaluate(spark, column_fn, values, value_type="string"):
    """Apply a column function to each of the values."""
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.coalesce(1).select(column_fn(df.value)).collect()]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def create_in_memory_database(spark):
    """Return the JDBC URL of a new in-memory Derby database with logging disabled."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


def docx(body):
    """Build a Word document with the given XML body."""
    namespace = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        document = (
            f'<w:document xmlns:w="{namespace}"><w:body>{body}</w:body></w:document>'
        )
        archive.writestr("word/document.xml", document)
    return buffer.getvalue()


def pdf(*pages, compress=False):
    """Build a PDF from page content streams, storing its objects in reverse order."""
    page_refs = b" ".join(b"%d 0 R" % (3 + 2 * page) for page in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%b] >>" % page_refs,
    ]
    for page in pages:
        data, stream_filter = (
            (zlib.compress(page), b"/Filter /FlateDecode") if compress else (page, b"")
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d %b >>\nstream\n%b\nendstream"
            % (len(data), stream_filter, data)
        )
    indirect_objects = [
        b"%d 0 obj\n%b\nendobj\n" % entry for entry in enumerate(objects, 1)
    ]
    return (
        b"%PDF-1.4\n"
        + b"".join(reversed(indirect_objects))
        + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"
    )
