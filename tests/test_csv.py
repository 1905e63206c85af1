import csv
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from fridayrank.sources.csv_files import MULTI_LINE_CONF_KEY, read_csv, write_single_csv
from fridayrank.sources.inputs import scan_targets, scan_ticker_map, scan_trend_cache
from fridayrank.sources.sinks import (
    SNAPSHOT_SCHEMA,
    read_price_snapshot,
    write_price_snapshot,
)
from tests.compare import assert_rows_equal
from tests.made_up import EDGE_CASE_TICKERS, RUN_DATE

SINGLE_LINE_TICKERS = [name for name in EDGE_CASE_TICKERS if "\n" not in name]


def write_csv_file(path, *records, encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows(records)
    return str(path)


def read_csv_file(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize(
    "names", [SINGLE_LINE_TICKERS, EDGE_CASE_TICKERS], ids=["one line", "many lines"]
)
def test_ticker_map_preserves_text_and_row_order(
    spark, configured, tmp_path, names, encoding
):
    names = [*names, "", "yahoo", "\t", "\N{NO-BREAK SPACE}"] * 40
    records = [(name, "x", name, name) for name in names]
    header = ("yahoo", "note", "ticker", "bloomberg_ticker")
    path = write_csv_file(tmp_path / "map.csv", header, *records, encoding=encoding)
    with configured({"spark.sql.files.maxPartitionBytes": "1000"}):
        ticker_map = scan_ticker_map(spark, path)
    assert_rows_equal(
        ticker_map, [(i, *[name or None] * 3) for i, name in enumerate(names, 1)]
    )


@pytest.mark.parametrize("last_columns", [["Yahoo"], ["yahoo", "yahoo"], []])
def test_missing_column_error_includes_column_name(spark, tmp_path, last_columns):
    path = write_csv_file(
        tmp_path / "map.csv", ["ticker", "bloomberg_ticker", *last_columns]
    )
    with pytest.raises(ValueError, match=r"lacks \['yahoo'\]"):
        scan_ticker_map(spark, path)


def test_target_columns_are_resolved_by_name_and_cast(spark, tmp_path):
    header = ("target", "data_type", "extra", "friday_date", "ticker")
    records = [(0.25, "train", 1, 20210604, "007"), ("", "", "", 20210528, "NULL")]
    assert_rows_equal(
        scan_targets(spark, write_csv_file(tmp_path / "targets.csv", header, *records)),
        [("007", 20210604, "train", 0.25), ("NULL", 20210528, None, None)],
    )


def test_quoted_empty_numeric_field_is_null(spark, tmp_path):
    path = tmp_path / "targets.csv"
    path.write_text(
        '"ticker","friday_date","data_type","target"\n"A","20210604","train",""\n'
    )
    assert_rows_equal(scan_targets(spark, str(path)), [("A", 20210604, "train", None)])


@pytest.mark.parametrize("last_fields", [[], [0.5], [0.5, "x", "one too many"]])
def test_wrong_field_count_raises_despite_column_pruning(spark, tmp_path, last_fields):
    header = ("ticker", "friday_date", "data_type", "target", "note")
    path = write_csv_file(
        tmp_path / "targets.csv", header, ("A", 20210604, "train", *last_fields)
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED_RECORD_IN_PARSING"
    ):
        scan_targets(spark, path).select("ticker").collect()


def test_explicit_multi_line_option_skips_detection_scan(spark, tmp_path, monkeypatch):
    path = write_csv_file(tmp_path / "names.csv", ["name"], ["two\nlines"])
    monkeypatch.delattr(type(spark.read), "text")
    assert_rows_equal(
        read_csv(spark, path, "name string", multi_line=True), [("two\nlines",)]
    )
    session = spark.newSession()
    session.conf.set(MULTI_LINE_CONF_KEY, "true")
    assert_rows_equal(read_csv(session, path, "name string"), [("two\nlines",)])


def test_missing_cache_reads_as_empty(spark, tmp_path):
    assert_rows_equal(
        scan_trend_cache(spark, str(tmp_path / "absent.parquet"), RUN_DATE), []
    )


def test_snapshot_round_trips_and_is_overwritten_on_rerun(spark, frame, tmp_path):
    for names in (EDGE_CASE_TICKERS, SINGLE_LINE_TICKERS, ["cr\r\nlf", "cr\ronly"]):
        rows = [(date(2021, 6, 4), name, 1 / 3e9) for name in (*names, "", None)]
        write_price_snapshot(frame(rows, SNAPSHOT_SCHEMA), str(tmp_path))
        assert set(read_price_snapshot(spark, str(tmp_path)).collect()) == set(rows)


def test_single_csv_contains_all_partitions_in_order(frame, many_partitions, tmp_path):
    rows = list(enumerate(EDGE_CASE_TICKERS * 9))
    df = frame(rows[::-1], "no int, `a, name` string").orderBy("no")
    write_single_csv(df, str(tmp_path / "out.csv"))
    assert read_csv_file(tmp_path / "out.csv") == [
        df.columns,
        *[[str(i), name] for i, name in rows],
    ]


def test_failed_write_preserves_existing_file_and_cleans_up(spark, tmp_path):
    path = tmp_path / "out.csv"
    write_single_csv(spark.range(1), str(path))
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_single_csv(
            spark.range(9).where(assert_true(col("id") < 8).isNull()), str(path)
        )
    assert read_csv_file(path) == [["id"], ["0"]]
    write_single_csv(spark.range(0), str(path))
    assert read_csv_file(path) == [["id"]]
    assert [entry for entry in tmp_path.iterdir() if entry.suffix != ".crc"] == [path]


def test_write_raises_if_path_is_directory(spark, tmp_path):
    (tmp_path / "out.csv").mkdir()
    with pytest.raises(IsADirectoryError):
        write_single_csv(spark.range(1), str(tmp_path / "out.csv"))
