"""Tests for table storage: atomic writes, batches, partition overwrites and the CSV format."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokehouse.sources.tables import Table
from tests.helpers import assert_rows_equal

SCHEMA = "value string, part int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, partition_by=["part"])


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_unwritten_table_reads_as_empty_only_with_declared_schema(
    spark, table, tmp_path
):
    assert not table.exists()
    assert table.read().columns == ["value", "part"]
    assert_rows_equal(table.read(), [])
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "undeclared")).read()


def test_table_can_be_overwritten_from_its_own_rows(table, frame):
    table.replace(frame(("a", 1), ("b", None)))
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.upper("value")))
    assert_rows_equal(table.read(), [("A", 1), ("B", None)])
    assert_rows_equal(original_df, [("a", 1), ("b", None)])


def test_failed_write_leaves_table_unchanged(spark, table, frame):
    table.replace(frame(("a", 1)))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            frame(("b", 1)).withColumn("value", F.raise_error(F.lit("broken")))
        )
    assert_rows_equal(Table(spark, table.path, SCHEMA, ["part"]).read(), [("a", 1)])


def test_batch_without_success_marker_is_rewritten(table, frame):
    uncommitted_path = f"{table.path}/table_load=000001-append-0123abcd-june"
    writer = frame(("half", 1)).write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(uncommitted_path, partitionBy="part")
    assert table.batches() == []
    table.append(frame(("whole", 1)), "june")
    assert_rows_equal(table.read(), [("whole", 1)])
    assert table.superseded() == [uncommitted_path]


def test_append_is_idempotent_only_for_named_batches(table, frame):
    for batch in ("june", "june", None, None):
        table.append(frame(("a", 1)), batch)
    assert table.batches() == ["june"]
    assert_rows_equal(
        table.read_with_batch(), [("a", 1, "june"), ("a", 1, None), ("a", 1, None)]
    )
    with pytest.raises(ValueError, match="batch name"):
        table.append(frame(), "../elsewhere")


def test_patch_overwrites_only_affected_partitions(table, frame):
    table.patch(frame(("a", 1), ("b", 2)), "first")
    table.patch(frame(("c", 2), ("d", 3)), "second")
    table.patch(frame(), "third")
    assert_rows_equal(table.read(), [("a", 1), ("c", 2), ("d", 3)])
    assert_rows_equal(table.read_before("second"), [("a", 1), ("b", 2)])
    assert_rows_equal(table.read_batch("second"), [("c", 2), ("d", 3)])
    assert table.superseded() == [f"{table.path}/{table.loads()[0].name}/part=2"]


def test_compaction_preserves_rows_and_batch_history(table, frame):
    for batch in ("june", "july"):
        table.append(frame((batch, 1)), batch)
    table.compact()
    table.append(frame(("june", 1)), "june")
    assert_rows_equal(table.read(), [("june", 1), ("july", 1)])
    assert len(table.read().inputFiles()) == 1
    assert table.superseded() == [
        f"{table.path}/{load.name}/part=1" for load in table.loads()[:2]
    ]


def test_append_small_limits_number_of_active_loads(table, frame, monkeypatch):
    monkeypatch.setattr("spokehouse.sources.tables.MAX_SMALL_LOADS", 4)
    rows = [(str(i), i % 2) for i in range(14)]
    for row in [*rows, rows[3], rows[-1]]:
        table.append_small(frame(row), batch=row[0])
        assert (
            len({Path(file).parent.parent for file in table.read().inputFiles()}) <= 4
        )
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(table.read(parts=[1]), rows[1::2])
    assert_rows_equal(table.read_before("13"), rows[:-1])
    assert_rows_equal(table.read_batch("13"), rows[-1:])
    active_files = " ".join(table.read().inputFiles())
    assert table.superseded() and not any(
        path in active_files for path in table.superseded()
    )


def test_clear_resets_batch_history_and_preserves_schema_and_files(
    spark, frame, tmp_path
):
    table = Table(spark, str(tmp_path / "inferred"))
    table.append(frame(("a", 1)), "june")
    original_files = set(Path(table.path).rglob("*"))
    table.clear()
    reopened = Table(spark, table.path)
    assert reopened.read().dtypes == [("value", "string"), ("part", "int")]
    assert reopened.read().isEmpty()
    assert reopened.batches() == []
    assert original_files < set(Path(table.path).rglob("*"))
    assert len(reopened.superseded()) == 1


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    tokens = [*" \t\n\r\",'\\#a\u2028\ufeff\x00é🙂", "\r\n", "null", '""']
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)]
    texts += [None, "x" * 2_000_000]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    schema = "first string, number int, last string"
    table = Table(spark, str(tmp_path / "texts"), schema, file_format="csv")
    table.replace(spark.createDataFrame(rows, schema))
    assert_rows_equal(table.read(), rows)
