"""Tests that stored prices are partitioned by symbol."""

from pyspark.sql.functions import spark_partition_id

from fridayrank.sources.kept_prices import STORED_PRICES_SCHEMA, merge_increment
from fridayrank.sources.schemas import SCHEMAS
from tests.made_up import TRADING_DAYS, RUN_DATE, at


def test_merge_increment_deduplicates_and_partitions_by_symbol(frame, many_partitions):
    rows = [
        (symbol, day, 1.0, at(RUN_DATE), "new")
        for symbol in "abc"
        for day in TRADING_DAYS
    ]
    increment_df = frame(rows * 2, f"{SCHEMAS['prices_raw']}, reason string")
    merged_df = merge_increment(frame([], STORED_PRICES_SCHEMA), increment_df, RUN_DATE)
    symbol_partitions = merged_df.select("yahoo", spark_partition_id()).collect()
    assert (len(symbol_partitions), len(set(symbol_partitions))) == (len(rows), 3)
