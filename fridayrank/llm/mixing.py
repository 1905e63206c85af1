"""Mix sources to target weights by Poisson replication.

A source's repetition rate is its target size divided by its actual size. Each document's copy
count is drawn from a Poisson distribution with that mean. The draw is derived from a hash of the
document ID, so tasks need no coordination and retries are deterministic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from fridayrank.frames import literal_frame
from fridayrank.llm.tasks import get_shuffle_partitions
from fridayrank.storage.scratch import materialize

# Broadcast rate tables up to this size. Larger ones are shuffled, and Spark splits skewed sources.
MAX_BROADCAST_BYTES = 16 << 20
# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_TASK = 1024

_RATE_ROW_BYTES = 48


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    source_col: str = "source",
) -> DataFrame:
    """Return the ``size``, target ``share`` and mean repetition ``rate`` of each ``source``.

    ``size`` is the per-document size and defaults to 1; null and negative sizes count as 0. The
    mixture is ``epochs`` times as large as the corpus. Shares are proportional to ``weights``,
    with unlisted sources excluded, or to ``size ** (1 / temperature)`` if no weights are given.
    Null is treated as a regular source. The share of a missing or zero-size source is
    redistributed to the others.
    """
    if temperature <= 0 or epochs < 0:
        raise ValueError("temperature must be positive and epochs must not be negative")
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and not negative")
    doc_size = greatest((lit(1) if size is None else size).cast("double"), lit(0.0))
    source_sizes = docs.groupBy(col(source_col).cast("string").alias("source")).agg(
        F.sum(doc_size).alias("size")
    )
    if weights is None:
        weighted_df = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = literal_frame(
            docs.sparkSession, rows, "listed string, weight double"
        )
        weighted_df = source_sizes.join(
            source_weights, col("source").eqNullSafe(col("listed")), "left"
        )
    weighted_df = materialize(weighted_df.where(col("size") > 0))
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0.0)) / col("size")
    included_sources = weighted_df.where(col("weight") > 0)
    return included_sources.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Replicate documents according to ``rates`` and sort all copies into a global random order.

    Adds or replaces ``n_copies``, ``copy`` (zero-based) and the sort key ``shuffle_key``. Documents
    that draw zero copies, or whose source has no rate, are dropped. Rows with the same source and
    ID, including a null ID, draw the same count.
    """
    table_bytes, max_rate = rates.agg(
        F.sum(coalesce(octet_length("source"), lit(0)) + _RATE_ROW_BYTES), F.max("rate")
    ).first()
    rates = rates.select("source", "rate").alias("rates")
    if (table_bytes or 0) <= MAX_BROADCAST_BYTES:
        rates = broadcast(rates)
    source = col(f"docs.{source_col}")
    doc_id = col(f"docs.{id_col}")
    n_copies = poisson_quantile(
        _hash_to_uniform(lit(seed), source, doc_id), col("rates.rate")
    )
    docs_with_counts = (
        docs.drop("n_copies", "copy", "shuffle_key")
        .alias("docs")
        .join(rates, source.cast("string").eqNullSafe(col("rates.source")))
        .select("docs.*", n_copies.alias("n_copies"))
    )
    copies = explode_copies(
        docs_with_counts, max_rate, seed=seed, id_col=id_col, source_col=source_col
    )
    return copies.orderBy("shuffle_key")


def explode_copies(
    docs_with_counts: DataFrame,
    max_copies: float | None,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row ``n_copies`` times, adding a zero-based ``copy`` index and ``shuffle_key``.

    ``max_copies`` estimates the largest copy count. If it exceeds ``COPIES_PER_TASK``, the rows
    are repartitioned to spread their replication across multiple tasks.
    """
    last_index = col("n_copies") - 1
    chunk_starts = when(
        last_index >= 0, sequence(lit(0), last_index, lit(COPIES_PER_TASK))
    )
    chunks = docs_with_counts.withColumn("copy", explode(chunk_starts))
    if (max_copies or 0) > COPIES_PER_TASK:
        chunks = chunks.repartition(get_shuffle_partitions(chunks), id_col, "copy")
    chunk_end = least(col("copy") + COPIES_PER_TASK - 1, last_index)
    copies = chunks.withColumn("copy", explode(sequence("copy", chunk_end)))
    return copies.withColumn(
        "shuffle_key", xxhash64(lit(seed), source_col, id_col, "copy")
    )


def poisson_quantile(probability: Column, rate: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Terms are computed in log space to avoid underflow at rates in the thousands. The summation
    stops where the remaining tail probability is below double precision.
    """

    def make_state(count: Column, log_pmf: Column, cdf: Column) -> Column:
        return struct(
            count.alias("count"), log_pmf.alias("log_term"), cdf.alias("total")
        )

    def accumulate_term(acc: Column, count: Column) -> Column:
        log_pmf = acc["log_term"] + log(rate / count)
        next_state = make_state(count, log_pmf, acc["total"] + exp(log_pmf))
        return when(acc["total"] < probability, next_state).otherwise(acc)

    counts = sequence(lit(1).cast("long"), ceil(rate + 9 * sqrt(rate) + 12))
    initial_state = make_state(lit(0).cast("long"), -rate, exp(-rate))
    return aggregate(counts, initial_state, accumulate_term)["count"]


def _hash_to_uniform(*seeds: Column) -> Column:
    """Hash ``seeds`` to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(1 << 52)
