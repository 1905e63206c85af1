import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from fridayrank import cli
from fridayrank.models.boosting import predict_signal
from fridayrank.plans.sql import build_statement
from fridayrank.plans.submissions import price_trend_blend, trend_signal_submission
from fridayrank.plans.weekly import weekly_run, weekly_run_from_sources
from fridayrank.sources.sinks import PublishOptions, read_submission
from fridayrank.storage.table import Table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_tables_equal,
    run_sql,
)
from tests.made_up import RUN_DATE, write_tables

EMPTY_LOG_TABLES = {"prices_raw": [], "trends_raw": []}
FAILED_SUMMARY = ("failed", 0, 0, 0, None, None)


def summarize_submission(path):
    submission_pdf = pd.read_csv(path, keep_default_na=False)
    counts = submission_pdf["data_type"].value_counts()
    friday_dates = submission_pdf["friday_date"]
    ticker_count = submission_pdf["ticker"].nunique()
    return (
        "ok",
        counts["validation"],
        counts["live"],
        ticker_count,
        friday_dates.min(),
        friday_dates.max(),
    )


def read_run_log(output_dir):
    return [
        json.loads(path.read_text())
        for path in sorted(Path(output_dir, "run_log").glob("*.json"))
    ]


def test_rerun_produces_same_report_and_one_file_per_job(spark, awkward_dir, tmp_path):
    events = []
    first_report = weekly_run(
        spark, awkward_dir, output_dir=str(tmp_path), notify=events.append
    )
    assert [(event["job_name"], event["event"]) for event in events] == [
        (job, event) for job in ("price", "trend") for event in ("started", "succeeded")
    ]
    assert read_run_log(tmp_path) == events

    second_report = weekly_run(spark, awkward_dir, output_dir=str(tmp_path))
    files = sorted(tmp_path.glob("*.csv"))
    assert [path.name for path in files] == [
        "price_submission.csv",
        "trend_submission.csv",
    ]
    for report in (first_report, second_report):
        assert_rows_equal(
            report,
            [
                ("price", *summarize_submission(files[0])),
                ("trend", *summarize_submission(files[1])),
            ],
        )
    trend_df = read_submission(spark, str(files[1]))
    assert_matches_sql(
        trend_df, build_statement("trend_signal_submission"), awkward_dir
    )


def test_trend_job_runs_when_price_job_and_notifier_fail(
    spark, awkward_tables, tmp_path
):
    input_dir = write_tables(tmp_path / "in", **awkward_tables)
    # Corrupt the input so that the price job fails.
    Path(input_dir, "prices_raw.parquet").write_text("no Parquet")
    previous_submission_path = tmp_path / "price_submission.csv"
    previous_submission_path.write_text(
        "ticker,friday_date,data_type,signal\nx,20210528,live,1"
    )

    report = weekly_run(
        spark, input_dir, output_dir=str(tmp_path), notify=lambda event: 1 / 0
    )
    trend_summary = summarize_submission(tmp_path / "trend_submission.csv")
    assert_rows_equal(report, [("price", *FAILED_SUMMARY), ("trend", *trend_summary)])
    assert "prices_raw.parquet" in read_run_log(tmp_path)[1]["detail"]
    assert ", in scan_table\n" in read_run_log(tmp_path)[1]["traceback"]


def test_empty_submission_does_not_overwrite_previous_file(
    spark, awkward_tables, tmp_path
):
    input_dir = write_tables(tmp_path / "in", **awkward_tables | {"targets": []})
    previous_csv = "ticker,friday_date,data_type,signal\nx,20210528,live,1"
    (tmp_path / "price_submission.csv").write_text(previous_csv)
    report = weekly_run_from_sources(spark, input_dir, output_dir=str(tmp_path))
    counts = dict(report.select("item", "n_rows").collect())
    assert (len(counts), counts["price_rows"], counts["eras"]) == (10, 0, 0)
    assert counts["live_rows"] > 0 and counts["trend_rows"] > 0
    assert (tmp_path / "price_submission.csv").read_text() == previous_csv


def test_multipart_submission_matches_single_file(
    spark, awkward_dir, tmp_path, many_partitions, monkeypatch
):
    def publish_and_read(options):
        trend_signal_submission(
            spark, awkward_dir, output_dir=str(tmp_path), delivery=options
        )
        return read_submission(
            spark, options.path(spark, str(tmp_path), "trend"), "my ticker"
        )

    single_file_df = publish_and_read(PublishOptions("my ticker"))
    monkeypatch.delattr("fridayrank.storage.files.Files.concatenate")
    multipart_df = publish_and_read(PublishOptions("my ticker", in_parts=True))
    assert len(single_file_df.inputFiles()) == 1 < len(multipart_df.inputFiles())
    assert_tables_equal(multipart_df.toArrow(), single_file_df.toArrow())


def test_blend_ranks_mean_of_price_and_trend_signals(spark, awkward_dir, tmp_path):
    blend_df = price_trend_blend(spark, awkward_dir, output_dir=str(tmp_path))
    blend_pdf = (
        blend_df.toArrow().to_pandas().set_index(["ticker", "friday_date"]).sort_index()
    )
    trend_pdf = run_sql(
        build_statement("trend_signal_submission"), awkward_dir
    ).to_pandas()
    trend_means = (
        trend_pdf.groupby(["ticker", "friday_date"])["signal"].mean().to_dict()
    )
    assert blend_pdf["trend_signal"].dropna().to_dict() == pytest.approx(trend_means)
    mean_signal = blend_pdf[["price_signal", "trend_signal"]].mean(axis=1).round(12)
    assert blend_pdf["signal"].equals(
        mean_signal.groupby("friday_date").rank(method="first", pct=True)
    )
    submission_df = read_submission(spark, f"{tmp_path}/blend_submission.csv")
    assert_tables_equal(
        submission_df.toArrow(), blend_df.select(submission_df.columns).toArrow()
    )


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return cli.main


def test_cli_fails_on_empty_submission(command_line, empty_dir, tmp_path, capsys):
    path_args = ["--input", empty_dir, "--output", str(tmp_path)]
    assert command_line(["weekly_run", *path_args, "--notify", "builtins:print"]) == 1
    errors = [
        event["detail"]
        for event in read_run_log(tmp_path)
        if event["event"] == "failed"
    ]
    assert errors == ["EmptySubmissionError: the submission has no rows"] * 2
    assert capsys.readouterr().out.count(f"'detail': '{errors[0]}'") == 2


def test_cli_rejects_callback_unsupported_by_job(command_line, capsys):
    with pytest.raises(SystemExit):
        command_line(
            ["price_rsi", "--input", "a", "--output", "b", "--upload", "builtins:print"]
        )
    assert "price_rsi doesn't take --upload" in capsys.readouterr().err
