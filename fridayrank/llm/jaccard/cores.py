"""Find the core of a large family: sets so close to one centre that any two of them are linked.

For any set ``c``, sets ``a`` and ``b`` share at least ``|a & c| + |b & c| - |c|`` shingles.
Each set's overlap with the family's centre therefore resolves all pairs in the core, so a group
of near-duplicates is processed in linear time. A poor centre shrinks the core and leaves more
pairs to compare, but does not change the resulting links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, lit, pmod, when, xxhash64

from fridayrank.llm.arrays import iter_text_slices
from fridayrank.llm.jaccard.prefixes import Similarity
from fridayrank.llm.words import hash_text_shingles
from fridayrank.operators.joins import join_skewed
from fridayrank.storage.scratch import materialize


def mark_cores(
    assignments: DataFrame, similarity: Similarity, chunk_shingles: int
) -> DataFrame:
    """Add ``in_core`` to the materialized ``assignments``. Single-chunk hosts need no core."""
    is_large = col("host_weight") > chunk_shingles
    small = assignments.where(~is_large).withColumn("in_core", lit(False))
    large = assignments.where(is_large)
    if large.isEmpty():
        return small

    @arrow_udf("boolean")
    def in_core(texts: pa.Array, centres: pa.Array) -> pa.Array:
        masks = (
            is_near_centre(texts[p], centres[p], similarity)
            for p in iter_text_slices(texts)
        )
        return pa.array(
            [is_near for mask in masks for is_near in mask.tolist()], pa.bool_()
        )

    with_centres = join_skewed(
        large, compute_host_centres(large, similarity, chunk_shingles), "host", "left"
    )
    flagged = with_centres.withColumn(
        "in_core", col("centre").isNotNull() & in_core("text", "centre")
    )
    return small.unionByName(materialize(flagged.drop("centre")))


def compute_host_centres(
    assignments: DataFrame, similarity: Similarity, chunk_shingles: int
) -> DataFrame:
    """Compute each host's ``centre``: the majority shingles in a one-chunk sample of its family."""

    def aggregate_centre(key: tuple, sample: pa.Table) -> pa.Table:
        shingles = compute_centre(sample["text"].combine_chunks(), similarity)
        return pa.table({"host": [key[0].as_py()], "centre": [shingles.tobytes()]})

    chunk = pmod(xxhash64("key"), ceil(col("host_weight") / chunk_shingles))
    sample = assignments.where(col("at_home") & (chunk == 0)).select("host", "text")
    return sample.groupBy("host").applyInArrow(
        aggregate_centre, "host long, centre binary"
    )


def compute_centre(texts: pa.Array, similarity: Similarity) -> np.ndarray:
    """Return the sorted shingles that occur in more than half of the texts."""
    sets = hash_text_shingles(texts, similarity.shingle_words).distinct()
    shingles, doc_freqs = np.unique(sets.values, return_counts=True)
    return shingles[2 * doc_freqs > len(texts)]


def compute_centre_overlaps(
    texts: pa.Array, centres: pa.Array, similarity: Similarity
) -> np.ndarray:
    """Return a ``(3, n)`` array of each text's set size, centre size and intersection size."""
    sets = hash_text_shingles(texts, similarity.shingle_words).distinct()
    centres = [
        np.frombuffer(centre or b"", np.uint64) for centre in centres.to_pylist()
    ]
    pairs = zip(sets, centres, strict=True)
    overlaps = [
        len(np.intersect1d(hashes, centre, assume_unique=True))
        for hashes, centre in pairs
    ]
    return np.array([sets.sizes, list(map(len, centres)), overlaps])


def is_near_centre(
    texts: pa.Array, centres: pa.Array, similarity: Similarity
) -> np.ndarray:
    """Flag texts that overlap their centre enough to be linked to any other text that does."""
    sizes, centre_sizes, overlaps = compute_centre_overlaps(texts, centres, similarity)
    # The overlap of two sets is at least the mean of their left-hand sides below.
    return 2 * overlaps - centre_sizes >= similarity.overlap_needed(sizes, sizes)


def build_core_forest(assignments: DataFrame) -> DataFrame:
    """Return, per host, each core set ``a``, the core's root ``b`` and its linked row count.

    A guest counts only links to the host's own sets, since two guests are compared where one of
    their families is the host.
    """
    core = assignments.where("in_core").select("host", "key", "copies", "at_home")
    totals = core.groupBy("host").agg(
        F.sum("copies").alias("all_rows"),
        F.sum(when(col("at_home"), col("copies"))).alias("home_rows"),
        F.min(when(col("at_home"), col("key"))).alias("root"),
    )
    other_row_count = col("all_rows") - col("copies")
    links = when(col("at_home"), other_row_count).otherwise(col("home_rows"))
    forest = join_skewed(core, totals, "host").where(links > 0)
    return forest.select(
        col("key").alias("a"), col("root").alias("b"), links.alias("links")
    )
