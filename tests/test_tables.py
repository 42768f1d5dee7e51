"""Tests for the versioned table sinks."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from eventlens.sinks.console import print_version
from eventlens.sinks.tables import (
    UpsertTable,
    SnapshotTable,
    Table,
    write_tables_atomic,
)
from tests.builders import collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def test_writing_same_version_is_idempotent(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    assert table.write(pairs(("a", 1)), 0)
    assert not table.write(pairs(("a", 1)), 0)
    assert table.write(pairs(("a", 1)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1)]


def test_snapshot_replaces_previous_version(spark, tmp_path, pairs):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(pairs(("a", 1)), 9)
    table.write(pairs(("b", 2)), 10)
    assert collect_sorted_rows(table.read()) == [("b", 2)]
    assert collect_sorted_rows(table.stored(before=10)) == [("a", 1)]
    assert table.stored(before=9) is None


def test_upsert_replaces_all_rows_for_key_across_compaction(spark, tmp_path, pairs):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.write(pairs(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    table.write(pairs(("a", 3), (None, 2)))
    table.write(pairs(("c", 1)))
    table.write(pairs(("c", 2)))
    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        ("a", 3),
        ("b", 1),
        ("c", 2),
    ]
    assert collect_sorted_rows(table.read_version(2)) == [("c", 1)]
    assert not any(
        "version=0" in path or "version=1" in path for path in table.read().inputFiles()
    )


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path, pairs):
    SnapshotTable(spark, str(tmp_path)).write(pairs(("earlier run", 0)))
    table = SnapshotTable(spark, str(tmp_path))
    for value in range(1, 5):
        table.write(pairs(("this run", value)))
    assert table.versions() == [0, 3, 4]


def test_upsert_table_retains_all_keys_when_old_versions_are_deleted(
    spark, tmp_path, pairs
):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_after=2)
    for value in range(7):
        table.write(pairs((str(value), value)))
    assert table.versions() == [2, 3, 4, 5, 6]
    assert collect_sorted_rows(table.read(), "value") == [
        (value,) for value in range(7)
    ]


def test_multi_table_write_is_atomic(spark, tmp_path, pairs):
    first, second = (
        Table(spark, str(tmp_path), part=name) for name in ("first", "second")
    )
    failing_df = pairs(("b", 2)).withColumn(
        "value", raise_error("disk full").cast("int")
    )
    with pytest.raises(PySparkException, match="disk full"):
        write_tables_atomic({first: pairs(("a", 1)), second: failing_df})
    assert first.stored() is None
    write_tables_atomic({first: pairs(("a", 1)), second: pairs(("b", 2))})
    assert (collect_sorted_rows(first.read()), collect_sorted_rows(second.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_named_outputs_are_stored_read_and_printed_separately(
    spark, tmp_path, pairs, capsys
):
    table = Table(
        spark, str(tmp_path), outputs={"low": "value < 5", "high": "value >= 5"}
    )
    table.write(pairs(("a", 1), ("b", 9)))
    assert collect_sorted_rows(table.read_output("high")) == [("b", 9)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/version=0/output=low")
    ) == [("a", 1)]
    print_version(table, 0)
    assert capsys.readouterr().out == "low> a, 1\nhigh> b, 9\n"
