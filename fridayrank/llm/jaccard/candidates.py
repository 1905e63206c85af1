"""Spark jobs that generate candidate pairs by probing the inverted index with set prefixes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fridayrank.llm.arrays import iter_sorted_groups
from fridayrank.llm.jaccard import index
from fridayrank.llm.jaccard.frequencies import group_batches
from fridayrank.llm.jaccard.prefixes import (
    ShingleOrder,
    Similarity,
    frequency_lower_bound,
)
from fridayrank.llm.tasks import Batches, repartition_and_sort
from fridayrank.operators.joins import join_skewed
from fridayrank.storage.scratch import materialize

_COOCCURRENCE_SCHEMA = "a long, b long, meetings long, needed long"


@dataclass(frozen=True)
class InvertedIndex:
    """Executor-side functions that build and probe the inverted lists.

    Most lists are tiny and are packed into ``buckets`` for the shuffle. A token that occurs in at
    least ``hot_from`` texts has a list of unbounded length, so it is shuffled as rows that Spark
    can aggregate and partition. Both kinds are probed in the same way.
    """

    similarity: Similarity
    frequent: Broadcast
    buckets: int
    hot_from: int

    def fill_buckets(self, batches: Batches) -> Batches:
        for entries, tokens in self._entries(batches, hot=False):
            yield index.pack_buckets(entries, tokens, self.buckets)

    def probe_buckets(self, batches: Batches) -> Batches:
        for bucket in iter_sorted_groups(batches, ["bucket"]):
            yield from index.count_family_cooccurrences(
                index.unpack_entries(bucket["entries"]), self.similarity
            )

    def fill_hot_lists(self, batches: Batches) -> Batches:
        for entries, tokens in self._entries(batches, hot=True):
            columns = {
                name: entries[name].astype(np.int64) for name in index.ENTRY_DTYPE.names
            }
            columns["token"] = tokens.view(np.int64)
            columns["indexed"] = index.is_indexed(entries, self.similarity)
            yield pa.record_batch(columns)

    def probe_hot_lists(self, batches: Batches) -> Batches:
        for part in iter_sorted_groups(batches, ["token", "part"]):
            entries = np.empty(len(part), index.ENTRY_DTYPE)
            for name in index.ENTRY_DTYPE.names:
                entries[name] = part[name].to_numpy()
            yield from index.count_family_cooccurrences(entries, self.similarity)

    def _entries(
        self, batches: Batches, hot: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield deduplicated entries and their tokens for either the hot or the non-hot lists."""
        order = ShingleOrder(*self.frequent.value)
        for parts in group_batches(batches):
            sets = (order.row_sets(part, self.similarity) for part in parts)
            prefixes = (
                index.build_prefix_entries(part, self.similarity) for part in sets
            )
            entries, tokens = map(np.concatenate, zip(*prefixes, strict=True))
            keep = ~index.has_shared_token(entries)
            shared = np.flatnonzero(~keep)
            keep[
                shared[index.find_earliest_entries(entries[shared], tokens[shared])]
            ] = True
            keep &= (frequency_lower_bound(tokens) >= self.hot_from) == hot
            yield entries[keep], tokens[keep]


def find_candidate_family_pairs(
    texts: DataFrame, inverted_index: InvertedIndex
) -> DataFrame:
    """Return pairs ``a, b`` of distinct families that co-occur often enough to contain a link."""
    packed = texts.mapInArrow(inverted_index.fill_buckets, "bucket int, entries binary")
    cooccurrences = repartition_and_sort(packed, "bucket").mapInArrow(
        inverted_index.probe_buckets, _COOCCURRENCE_SCHEMA
    )
    _, counts = inverted_index.frequent.value
    if counts.max(initial=1) >= inverted_index.hot_from:
        parts = repartition_and_sort(
            split_hot_lists(texts, inverted_index), "token", "part"
        )
        cooccurrences = cooccurrences.unionByName(
            parts.mapInArrow(inverted_index.probe_hot_lists, _COOCCURRENCE_SCHEMA)
        )
    is_candidate = (F.sum("meetings") >= F.min("needed")).alias("enough")
    return (
        cooccurrences.groupBy("a", "b").agg(is_candidate).where("enough").drop("enough")
    )


def split_hot_lists(texts: DataFrame, inverted_index: InvertedIndex) -> DataFrame:
    """Partition the hot lists into parts of at most about ``2 * hot_from`` entries.

    A list's probe entries and indexed entries are each hashed into blocks. Each ``part``
    pairs one probe block with one indexed block.
    """
    schema = "token long, family long, size long, position long, indexed boolean"
    entries = materialize(
        texts.mapInArrow(inverted_index.fill_hot_lists, schema)
        .groupBy("token", "family", "size")
        .agg(F.min("position").alias("position"), bool_or("indexed").alias("indexed"))
    )
    grid_sizes = entries.groupBy("token").agg(
        ceil(count("*") / inverted_index.hot_from).alias("height"),
        ceil(count_if("indexed") / inverted_index.hot_from).alias("width"),
    )
    height = col("height")
    width = col("width")
    salt = xxhash64("family", "size")
    row = sequence(pmod(salt, height) * width, (pmod(salt, height) + 1) * width - 1)
    column = sequence(pmod(salt, width), height * width - 1, width)
    parts = when(col("indexed"), array_union(row, column)).otherwise(row)
    entries_with_grid = join_skewed(entries, grid_sizes.where(width > 0), "token")
    return entries_with_grid.select(*entries.columns, explode(parts).alias("part"))
