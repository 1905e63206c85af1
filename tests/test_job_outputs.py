"""Tests for job output files and for rerunning jobs against an existing output directory."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fridayrank.jobs import JOBS
from fridayrank.plans.sql import build_statement
from fridayrank.sources.csv_files import read_latest_csv
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.storage.files import Files
from fridayrank.storage.table import Table
from tests.compare import assert_matches_sql, assert_rows_equal, values
from tests.made_up import RUN_DATE, write_tables


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return lambda name: JOBS[name](spark, awkward_dir, output_dir=str(tmp_path))


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: Table(spark, f"{tmp_path}/{name}")


@pytest.mark.parametrize("name", ["target_upsert", "trend_ingest_resume"])
def test_merge_is_idempotent_after_interruption(run, awkward_dir, name):
    original_write_text = Files.write_text

    def interrupt_before_commit(files, path, text):
        if "-upserts/" in path or "-additions/" in path:
            raise KeyboardInterrupt
        original_write_text(files, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Files, "write_text", interrupt_before_commit)
        run(name)
    for _ in range(2):
        assert_matches_sql(run(name), build_statement(name), awkward_dir)


def test_writes_exhausted_terms_and_unknown_tickers(run, table):
    run("trend_submission_after_restart")
    assert_rows_equal(table("unknown_tickers").read(), [("unknown",)])
    exhausted_df = table(f"exhausted_terms/{RUN_DATE}").read()
    assert values(exhausted_df, "ticker", "ticker") == [
        "T1",
        "T10",
        "T2",
        "T29",
        "T33",
        "T8",
    ]


def test_invalid_label_lines_are_quarantined_unmodified(run, table):
    run("target_files_load")
    assert table("label_lines").read().count() == 6
    quarantine_df = table("label_quarantine").read()
    assert_rows_equal(
        quarantine_df.where("file_id = 89"),
        [(89, 5, '1,"open,,train,20210507', "bad_shape")],
    )
    assert values(quarantine_df.where("file_id = 88"), "status", "line_no") == [
        *["bad_ticker", "bad_date", "bad_date", "bad_split"],
        *["bad_target"] * 3,
        *["bad_shape"] * 2,
    ]


def test_each_prediction_is_either_valid_or_quarantined(spark, run, table, tmp_path):
    report = run("submission_validation").toArrow().to_pandas().sum(numeric_only=True)
    valid_df = read_latest_csv(
        spark, f"{tmp_path}/valid_scores", SCHEMAS["candidate_scores"]
    )
    quarantine_df = table("score_quarantine").read()
    assert valid_df.count() == valid_df.distinct().count() == report["valid_rows"]
    assert (
        valid_df.count() + quarantine_df.count()
        == report["n_rows"] - report["repeated_rows"]
    )
    assert values(quarantine_df.where("ticker = 't7 xa'"), "faults") == [
        ["unknown_tickers"]
    ]


def test_output_is_globally_sorted_in_filename_order(run, table, many_partitions):
    run("sorted_panel_ends")
    files = sorted(Path(table("sorted_prices").versions.latest()).glob("*.parquet"))
    panel = pa.concat_tables(map(pq.read_table, files))
    assert len(files) > 1
    assert panel.equals(
        panel.sort_by([("trade_date", "ascending"), ("yahoo", "ascending")])
    )
