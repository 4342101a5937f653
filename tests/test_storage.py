"""Test CSV reports, versioned tables and the checkpoint directory."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rollcall.session import settings
from rollcall.sources.reports import read_report, write_report
from rollcall.sources.scratch import materialize, get_checkpoint_dir
from rollcall.sources.versions import VersionedTable
from tests.support import bag, create_df, read_report_records

EDGE_CASE_VALUES = [
    " a ",
    "#x",
    "a\r\nb",
    "a\rb",
    "\n",
    "a\\",
    '"',
    '"a"',
    "a,b",
    "é’",
    "name",
    None,
]


def test_report_round_trip_preserves_values_and_sort_order(spark, tmp_path):
    pairs = [(a, b) for a in EDGE_CASE_VALUES for b in [*EDGE_CASE_VALUES, "login"]]
    df = create_df(spark, "name string, login string", pairs)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_report(df, str(tmp_path), "people", order_by="name")
    assert len(list(tmp_path.glob("people/*.csv"))) > 1
    assert bag(read_report(spark, str(tmp_path), "people", df.columns)) == bag(df)
    names = [record["name"] for record in read_report_records(tmp_path / "people")]
    assert names == sorted(
        (name or "" for name, _ in pairs), key=lambda name: (not name, name)
    )


def test_report_formats_booleans_timestamps_and_nulls_for_spreadsheets(spark, tmp_path):
    row = (True, datetime(2023, 3, 12, 2, 30), None, 'say "hi"')
    schema = "enabled boolean, seen timestamp_ntz, gap string, note string"
    write_report(create_df(spark, schema, [row]).coalesce(1), str(tmp_path), "one")
    (csv_path,) = tmp_path.glob("one/*.csv")
    assert (
        csv_path.read_text()
        == 'enabled,seen,gap,note\nTrue,2023-03-12 02:30:00,,"say ""hi"""\n'
    )


def test_empty_report_overwrites_only_previous_report_and_keeps_header(spark, tmp_path):
    df = create_df(spark, "name string, login string", [("a", "b")] * 20)
    (tmp_path / "notes.txt").write_text("keep")
    write_report(df, str(tmp_path), "people")
    write_report(df.filter("name = 'z'"), str(tmp_path), "people", order_by="name")
    assert [path.read_text() for path in tmp_path.glob("people/*.csv")] == [
        "name,login\n"
    ]
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_write_report_rejects_unsafe_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="one word"):
        write_report(spark.range(1), str(tmp_path), name)


def test_write_report_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "accounts").mkdir()
    (tmp_path / "accounts/export.csv").write_text("keep")
    with pytest.raises(FileExistsError, match="export.csv"):
        write_report(spark.range(1), str(tmp_path), "accounts")
    assert (tmp_path / "accounts/export.csv").exists()


def test_failed_save_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.save(spark.range(8), "first")
    with pytest.raises(SparkRuntimeException):
        table.save(
            table.read().filter(F.isnull(F.assert_true(F.col("id") < 7))), "second"
        )
    assert table.read().count() == 8

    table.save(table.read().filter("id < 3"), "second")
    assert (table.read().count(), table.read("first").count()) == (3, 8)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
