"""Join strategies for large or skewed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from fridayrank.storage.scratch import materialize

# Lookups with up to this many rows are inlined in the query plan instead of written to storage.
MAX_HELD_ROWS = 20_000

_SALTS_PER_TASK = 8


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Eagerly evaluate a cheap, narrow lookup so its size is known when a join is planned.

    Joining with the result behaves like ``join_skewed``. A small lookup avoids writing files; a
    large one is computed twice.
    """
    head = lookup.limit(MAX_HELD_ROWS + 1).toArrow()
    if head.num_rows > MAX_HELD_ROWS:
        return materialize(lookup)
    return lookup.sparkSession.createDataFrame(head, lookup.schema)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with a potentially skewed join key to a lookup aggregated by that key.

    Spark would reuse the lookup's partitioning for the join, which prevents adaptive query
    execution (AQE) from splitting skewed partitions. Materializing the lookup first avoids this
    and makes its size known: Spark broadcasts it if it is small, and otherwise shuffles both
    sides and splits the skewed partitions.
    """
    return df.join(materialize(lookup), on, how)


def join_large(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Sequence[Column],
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join two large tables without broadcasting either side.

    Labels compress to about a byte per row, so Spark's file size estimate would otherwise lead it
    to broadcast millions of rows.
    """
    return left.join(right.hint("merge"), list(on), how)


def join_salted(df: DataFrame, details: DataFrame, on: str) -> DataFrame:
    """Join each row to all matching ``details``, salting the join key to handle skew.

    The output is far larger than either input, which AQE doesn't detect. Each key's rows are
    therefore distributed across salts, and its details are replicated only for the salts that
    occur, so a key with one row needs just one copy.
    """
    # Salts are hash-partitioned, so several per task are needed to balance the load.
    n_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(n_salts)))
    replicated_details = join_large(
        details, salted.select(on, "_salt").distinct(), [on]
    )
    return join_large(salted, replicated_details, [on, "_salt"]).drop("_salt")
