"""Tests for query plan scalability and recovery from task failures."""

import re
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, greatest, lit, md5, spark_partition_id, when

from fridayrank.jobs import JOBS
from fridayrank.operators.candidates import select_top_and_bottom_n
from fridayrank.operators.features import deduplicate_ticker_prices
from fridayrank.operators.indicators import rsi
from fridayrank.operators.joins import join_skewed, join_salted
from fridayrank.operators.ranking import with_position
from fridayrank.plans import common
from fridayrank.plans.sql import build_statement
from fridayrank.sources.inputs import Inputs
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.sources.sinks import SNAPSHOT_SCHEMA
from fridayrank.storage.files import TemporaryFolder
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    measure_shuffle_row_counts,
    values,
)
from tests.made_up import TRADING_DAYS, write_tables


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partition keys of each hash shuffle, in execution order."""
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", plan)
    )[::-1]


def test_price_log_is_deduplicated_before_shuffle_by_symbol(spark, awkward_dir):
    plan = get_final_plan(JOBS["price_rsi"](spark, awkward_dir))
    assert get_shuffle_keys(plan) == ["yahoo, trade_date", "yahoo"]
    assert "partial_max_by" in plan


@pytest.mark.parametrize(
    ("n_symbols", "shuffles"),
    [(3, ["ticker"]), (300, ["ticker, trade_date", "ticker"])],
)
def test_deduplication_adds_shuffle_only_when_ticker_has_many_symbols(
    frame, n_symbols, shuffles
):
    ticker_map_df = frame(
        [(n, "a", "A", f"s{n}") for n in range(n_symbols)], SCHEMAS["ticker_map"]
    )
    rows = [
        (day, "A", float(n % 2)) for day in TRADING_DAYS[:2] for n in range(n_symbols)
    ]
    result_df = rsi(
        deduplicate_ticker_prices(
            frame([*rows, (TRADING_DAYS[0], None, 9.0)], SNAPSHOT_SCHEMA), ticker_map_df
        )
    )
    assert get_shuffle_keys(get_final_plan(result_df)) == shuffles
    assert_rows_equal(result_df, [("A", day, 1.0, None) for day in TRADING_DAYS[:2]])


def test_prices_are_mapped_to_tickers_with_single_join(
    spark, awkward_dir, many_partitions
):
    shuffle_row_counts = measure_shuffle_row_counts(
        common.load_price_snapshot(Inputs(spark, awkward_dir))
    )
    assert sum(count > 1000 for count in shuffle_row_counts) == 2


def test_price_job_materializes_six_intermediate_tables(
    spark, awkward_dir, monkeypatch
):
    temp_folder_spy = Mock(wraps=TemporaryFolder)
    monkeypatch.setattr("fridayrank.storage.scratch.TemporaryFolder", temp_folder_spy)
    JOBS["price_signal_submission"](spark, awkward_dir)
    assert temp_folder_spy.call_count == 6


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(
        select_top_and_bottom_n(Inputs(spark, awkward_dir)["candidate_scores"], 10)
    )
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


@pytest.mark.parametrize(
    "name", ["trend_signal_backtest", "signal_turnover", "era_scores"]
)
def test_jobs_do_not_rely_on_small_table_optimizations(
    spark, awkward_dir, many_partitions, monkeypatch, name
):
    monkeypatch.setattr("fridayrank.operators.joins.MAX_HELD_ROWS", 0)
    result_df = JOBS[name](spark, awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", get_final_plan(result_df)
    )
    assert_matches_sql(result_df, build_statement(name), awkward_dir)


def test_single_group_sort_is_distributed_across_tasks(spark, many_partitions):
    df = spark.range(8000).select(
        "id", lit("hot").alias("era"), lit(0.5).alias("score")
    )
    ranked_df = with_position(df, ["score", "id"], ["era"])
    assert (
        max(spark.read.parquet(path).count() for path in ranked_df.inputFiles()) < 2000
    )


def test_aqe_splits_skewed_join_partition(spark, many_partitions, configured):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 30_000, 1, 8).select(join_key, md5(col("id").cast("string")))
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with configured(low_skew_thresholds):
        assert "skew=true" in get_final_plan(
            join_skewed(df, df.groupBy("key").count(), "key")
        )


def test_high_fanout_join_key_is_salted(spark, many_partitions):
    left_df = spark.range(900).select("id", greatest("id", lit(799)).alias("key"))
    right_df = spark.range(8900).select((col("id") % 890).alias("key"))
    joined_df = join_salted(left_df, right_df, "key")
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 8900
    assert max(partition_sizes) < 4000


def test_ranks_are_correct_after_task_retries(spark, many_partitions):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(0, 500, 1, 2).mapInArrow(fail_first_attempt, "id long")
    assert values(with_position(df, ["id"]), "position", "id") == list(range(1, 501))
