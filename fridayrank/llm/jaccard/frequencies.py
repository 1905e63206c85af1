"""Compute shingle frequencies and distribute them to the tasks that order each text's shingles.

The most frequent shingles are broadcast, up to a fixed limit. Any remaining frequent shingles are
joined to the texts that contain them, so the ordering does not depend on that limit.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
)

from fridayrank.llm.arrays import iter_text_slices
from fridayrank.llm.jaccard.prefixes import Similarity
from fridayrank.llm.tasks import Batches
from fridayrank.llm.words import hash_text_shingles
from fridayrank.operators.joins import join_large
from fridayrank.storage.scratch import materialize

_MIN_FREQUENCY = 4
_BATCH_GROUP_BYTES = 16 << 20
# Size, in 64-bit words, of the bitmap that filters out most rare shingles before the join.
_FILTER_WORDS = 1 << 20


def with_frequencies(
    df: DataFrame, similarity: Similarity, broadcast_count: int
) -> tuple[DataFrame, Broadcast]:
    """Return the ``key, text`` rows and a broadcast of the top shingles and their frequencies.

    If some frequent shingles do not fit in the broadcast, each row lists its own in ``frequent``.
    """
    frequent = materialize(_find_frequent_shingles(df.select("text"), similarity))
    top = (
        frequent.orderBy(desc("texts"), desc("shingle"))
        .limit(broadcast_count + 1)
        .toArrow()
    )
    shingles, counts = (
        top[name][:broadcast_count].to_numpy() for name in ("shingle", "texts")
    )
    if len(top) > broadcast_count:
        cutoff = [top[name][-1].as_py() for name in ("texts", "shingle")]
        overflow = frequent.where(array("texts", "shingle") <= lit(cutoff))
        df = materialize(
            join_large(df, _listed(df, overflow, similarity), ["key"], "left")
        )
    return df, df.sparkSession.sparkContext.broadcast(
        (shingles.view(np.uint64), counts)
    )


def group_batches(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    """Split batches by ``text`` size into large slices, yielding each as a list of sub-batches."""
    for batch in batches:
        for group_slice in iter_text_slices(batch["text"], _BATCH_GROUP_BYTES):
            group = batch[group_slice]
            yield [group[part] for part in iter_text_slices(group["text"])]


def _find_frequent_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the frequent shingles, with a lower bound on their document frequency in ``texts``.

    A task emits only shingles that repeat within one batch group, so the many shingles that
    occur once are never shuffled.
    """

    def count_repeated_shingles(batches: Batches) -> Batches:
        for parts in group_batches(batches):
            sets = (
                hash_text_shingles(part["text"], similarity.shingle_words)
                for part in parts
            )
            hashes = np.concatenate([part.distinct().values for part in sets])
            hashes.sort()
            shingles, repeats = np.unique(
                hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "texts": repeats + 1}
            )

    return (
        texts.mapInArrow(count_repeated_shingles, "shingle long, texts long")
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .where(col("texts") >= _MIN_FREQUENCY)
    )


def _listed(df: DataFrame, overflow: DataFrame, similarity: Similarity) -> DataFrame:
    """Collect the ``overflow`` shingles in each text by ``key``. None of them is a hot join key."""
    word = pmod(shiftrightunsigned("shingle", 6), lit(_FILTER_WORDS)).alias("word")
    bits = bit_or(expr("shiftleft(1L, CAST(shingle & 63 AS INT))")).alias("bits")
    bitmap_words = overflow.groupBy(word).agg(bits).toArrow()
    bitmap = np.zeros(_FILTER_WORDS, np.uint64)
    bitmap[bitmap_words["word"].to_numpy()] = (
        bitmap_words["bits"].to_numpy().view(np.uint64)
    )
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap)
    candidates = df.select("key", "text").mapInArrow(
        partial(_filter_shingles_by_bitmap, broadcast_bitmap, similarity),
        "key binary, shingle long",
    )
    frequent = collect_set(struct("shingle", "texts")).alias("frequent")
    return join_large(candidates, overflow, ["shingle"]).groupBy("key").agg(frequent)


def _filter_shingles_by_bitmap(
    bitmap: Broadcast, similarity: Similarity, batches: Batches
) -> Batches:
    for parts in group_batches(batches):
        for batch in parts:
            sets = hash_text_shingles(
                batch["text"], similarity.shingle_words
            ).distinct()
            words = bitmap.value[(sets.values >> 6) % _FILTER_WORDS]
            matches = sets.where(words >> (sets.values & 63) & 1)
            keys = batch["key"].take(matches.owners)
            yield pa.record_batch(
                {"key": keys, "shingle": matches.values.view(np.int64)}
            )
