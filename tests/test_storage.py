from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, raise_error, when

from fridayrank.sources.inputs import scan_universe
from fridayrank.storage.files import Files
from fridayrank.storage.periods import PeriodPartitionedTable
from fridayrank.storage.scratch import materialize, run_with_cleanup, get_shared_folder
from fridayrank.storage.table import Table
from tests.compare import assert_rows_equal, measure_shuffle_row_counts

SCHEMA = "id int, value string"


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert_rows_equal(Table(spark, str(tmp_path), schema=SCHEMA).read(), [])
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_merge_keeps_latest_values_and_compacts_change_sets(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), keys=["id"], max_change_sets=2)
    expected = {}
    for changes in ({1: "a", 2: "a"}, {2: "b", 3: "b"}, {3: None}, {}, {1: "e"}):
        table.merge(frame(list(changes.items()), SCHEMA))
        expected |= changes
        assert_rows_equal(
            Table(spark, str(tmp_path), keys=["id"]).read(), list(expected.items())
        )
    assert len(table.versions.current()) == 2
    assert len(table.versions.superseded()) == 4


def test_merge_writes_only_changed_rows(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), keys=["id"], cluster_by="id")
    table.replace(frame([(n, "old") for n in range(100)], SCHEMA))
    changes = frame([(5, "new"), (7, "new")], SCHEMA)
    table.merge(changes)
    assert spark.read.parquet(table.versions.latest()).count() == 2
    assert_rows_equal(table.read_around(changes), [(5, "new"), (6, "old"), (7, "new")])


def test_rows_outside_changed_key_range_are_not_shuffled(
    spark, frame, tmp_path, many_partitions
):
    table = Table(spark, str(tmp_path), keys=["id"], cluster_by="id")
    table.replace(frame([(n, "old") for n in range(100)], SCHEMA))
    table.merge(frame([], SCHEMA))
    assert table.read().count() == 100
    table.merge(frame([(5, "new"), (7, "new")], SCHEMA))
    assert_rows_equal(
        table.read(), [(n, "new" if n in (5, 7) else "old") for n in range(100)]
    )
    assert max(measure_shuffle_row_counts(table.read())) == 3


def test_upserts_are_not_read_as_appends(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), keys=["id"])
    for rows in ([(1, "a"), (2, "a")], [(1, "b")], [(3, "c")]):
        table.merge(frame(rows, SCHEMA))
    assert_rows_equal(table.read(only=frame([(1,), (9,)], "id int")), [(1, "b")])
    with pytest.raises(ValueError, match="keys"):
        Table(spark, str(tmp_path)).read()


@pytest.fixture
def by_hundreds(spark, tmp_path):
    return PeriodPartitionedTable(
        spark,
        str(tmp_path),
        schema=SCHEMA,
        period=floor(col("id") / 100),
        reduce=lambda df: df.groupBy("id").agg(F.max("value").alias("value")),
    )


def test_repeated_merges_do_not_read_or_rewrite_unaffected_partitions(
    by_hundreds, frame, tmp_path
):
    by_hundreds.merge(frame([(n, "a") for n in range(200)], SCHEMA))
    (unaffected_file,) = tmp_path.glob("*/period=0/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    unaffected_file.write_bytes(b"no Parquet")
    for n in range(35):
        assert by_hundreds.merge(frame([(100 + n, "b")], SCHEMA)) == [1]
    assert len(by_hundreds.read([1]).inputFiles()) == 1
    assert [Path(path).name for path in by_hundreds.superseded()] == ["period=1"] * 35
    unaffected_file.write_bytes(original_bytes)
    assert_rows_equal(
        by_hundreds.read(), [(n, "b" if 100 <= n < 135 else "a") for n in range(200)]
    )


def test_affected_partition_is_fully_rewritten_as_plain_parquet(
    by_hundreds, spark, frame, tmp_path
):
    by_hundreds.merge(frame([(n, "a") for n in range(200)], SCHEMA))
    by_hundreds.merge(frame([(0, "b")], SCHEMA))
    stored_df = spark.read.parquet(by_hundreds.versions.latest())
    assert_rows_equal(stored_df, [(n, "a" if n else "b", 0) for n in range(100)])
    assert not list(tmp_path.rglob("*.json"))
    assert (
        "Exchange"
        not in by_hundreds.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_read_rejects_partial_partitions(by_hundreds, frame):
    with by_hundreds.versions.new("pieces") as version_dir:
        frame([(1, "a")], SCHEMA).write.parquet(f"{version_dir}/period=0")
    with pytest.raises(ValueError, match="whole periods"):
        by_hundreds.read()


def test_merge_removes_duplicates(by_hundreds, spark, frame):
    assert_rows_equal(by_hundreds.read(), [])
    for _ in range(2):
        by_hundreds.merge(frame([(1, "a"), (1, "a"), (None, "a")], SCHEMA))
    assert by_hundreds.merge(frame([], SCHEMA)) == []
    assert_rows_equal(
        spark.read.parquet(*by_hundreds.read().inputFiles()), [(1, "a"), (None, "a")]
    )


@pytest.mark.parametrize("write", [Table.replace, Table.merge])
def test_failed_write_leaves_table_unchanged(spark, frame, tmp_path, write):
    table = Table(spark, str(tmp_path), keys=["id"])
    table.replace(frame([(1, "old")], SCHEMA))
    df = frame([(n, "new") for n in range(8)], SCHEMA).repartition(4)
    failing_expr = when(col("id") == 7, raise_error("stopped")).otherwise(col("value"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        write(table, df.withColumn("value", failing_expr))
    assert_rows_equal(table.read(), [(1, "old")])
    write(table, df)
    assert_rows_equal(table.read(), [(n, "new") for n in range(8)])


def test_replace_does_not_affect_unrelated_files_or_existing_readers(
    spark, frame, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    table = Table(spark, str(tmp_path))
    first_version_df = table.replace(frame([(1, "a")], SCHEMA))
    table.replace(frame([(2, "b")], SCHEMA))
    assert_rows_equal(table.read(), [(2, "b")])
    assert_rows_equal(first_version_df, [(1, "a")])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_concatenates_parts_on_file_system_with_native_concat(spark, tmp_path):
    parts = {
        str(tmp_path / name): text
        for name, text in (("a", "1\n"), ("b", ""), ("c", "2\n"))
    }
    for path, text in parts.items():
        Path(path).write_text(text)
    files = Files(spark, str(tmp_path))
    # Like HDFS, the local file system without checksums supports concatenation.
    files._fs = files._fs.getRawFileSystem()
    files.concatenate(list(parts), str(tmp_path / "whole"))
    assert (tmp_path / "whole").read_text() == "1\n2\n"


def test_materialize_writes_to_shared_folder(spark):
    stored_df = materialize(spark.range(3))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in stored_df.inputFiles()
    )
    assert_rows_equal(stored_df, [(0,), (1,), (2,)])


def test_cleanup_keeps_only_intermediate_tables_read_by_result(spark):
    files = []

    def run_job():
        source_df = materialize(spark.range(3))
        filtered_df = materialize(source_df.where("id > 0"))
        files.extend(
            Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, filtered_df)
        )
        return filtered_df

    assert_rows_equal(run_with_cleanup(run_job), [(1,), (2,)])
    run_with_cleanup(lambda: assert_rows_equal(run_with_cleanup(run_job), [(1,), (2,)]))
    assert [file.exists() for file in files] == [False, True, False, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(Mock(sparkContext=context, conf={}))
    configured_spark = Mock(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared/fridayrank"
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_rejects_parquet_input_missing_required_column(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "universe"))
    with pytest.raises(ValueError, match="bloomberg_ticker"):
        scan_universe(spark, str(tmp_path / "universe"))
