"""Jobs that normalize independently scaled downloads into consistent price and trend histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fridayrank.concurrency import run_concurrently
from fridayrank.operators.logs import PRICE_KEY, current_prices
from fridayrank.operators.restatements import (
    NONPOSITIVE,
    OK,
    SPIKE,
    repair_prices,
    detect_restatements,
)
from fridayrank.operators.stitching import (
    compute_response_overlaps,
    stitch_history,
    union_stored_and_fetched_weeks,
    unanchored_answers,
)
from fridayrank.plans.registry import job
from fridayrank.sources.inputs import Inputs
from fridayrank.storage.scratch import materialize, resolve_output_folder
from fridayrank.storage.table import Table


@job
def price_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect downloads in which a split or dividend adjusted a symbol's historical prices."""
    return detect_restatements(Inputs(spark, input_dir)["prices_raw"])


@job
def price_history_repair(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rescale prices missed by a restatement, and replace non-positive prices and spikes.

    Returns every current price with its ``verdict``. Writes the indicator input panel (``yahoo,
    trade_date, price``) to ``clean_prices`` and the unmodified rejected prices to
    ``price_quarantine``. A rerun overwrites both tables.
    """
    price_log = Inputs(spark, input_dir)["prices_raw"]
    folder = resolve_output_folder(spark, output_dir)
    repaired = _materialize_repairs(
        repair_prices(current_prices(price_log), detect_restatements(price_log))
    )
    clean_prices = repaired.select(
        *PRICE_KEY, col("clean_price").alias("price")
    ).dropna()
    rejected = repaired.where(col("verdict").isin(NONPOSITIVE, SPIKE)).drop(
        "clean_price"
    )
    run_concurrently(
        spark,
        lambda: Table(spark, f"{folder}/clean_prices").replace(clean_prices),
        lambda: Table(spark, f"{folder}/price_quarantine").replace(rejected),
    )
    return repaired


@job
def trend_history_stitch(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge search service responses into the stored weekly history on a common scale.

    Writes and returns ``trend_history``. It is derived only from the inputs, so reruns are
    idempotent and never rescale a value twice. ``unanchored_answers`` lists responses with no
    positive-valued week overlapping the preceding history. Search interest is not comparable
    across those boundaries.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    weekly_trends = materialize(
        union_stored_and_fetched_weeks(inputs["trends_raw"], inputs["trend_responses"])
    )
    overlaps = materialize(compute_response_overlaps(weekly_trends))
    unanchored_table, history_table = (
        Table(spark, f"{folder}/{name}")
        for name in ("unanchored_answers", "trend_history")
    )
    _, stitched = run_concurrently(
        spark,
        lambda: unanchored_table.replace(unanchored_answers(overlaps)),
        lambda: history_table.replace(stitch_history(weekly_trends, overlaps)),
    )
    return stitched


def _materialize_repairs(repairs: DataFrame) -> DataFrame:
    """Materialize the repairs without storing a duplicate copy of unchanged prices."""
    is_ok = col("verdict") == OK
    clean_price = col("clean_price")
    materialized = materialize(
        repairs.withColumn("clean_price", when(~is_ok, clean_price))
    )
    return materialized.withColumn(
        "clean_price", when(is_ok, col("adj_close")).otherwise(clean_price)
    )
