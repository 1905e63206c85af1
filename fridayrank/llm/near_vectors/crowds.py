"""Count links within dense clusters, where the comparison window finds only some of the links.

The projection passes have already connected each cluster (the ``crowd`` column), so this only
completes the counts. Vectors within half the threshold angle of a centroid are all linked to each
other, so this *core* is counted without pairwise comparisons. The remaining *fringe* vectors are
compared with the whole cluster in bounded cells, one per pair of chunks.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fridayrank.llm.arrays import matrix_to_arrow, iter_sorted_groups
from fridayrank.llm.tasks import Batches, repartition_and_sort
from fridayrank.llm.vectors import to_unit_vectors
from fridayrank.operators.joins import join_skewed
from fridayrank.storage.scratch import materialize

# Approximate number of vectors per chunk. Each cell compares two chunks.
CHUNK_ROWS = 4096

_CELL_KEYS = ["crowd", "low", "high"]
_TILE_ROWS = 256
# Safety margin that tightens the core threshold by far more than any rounding error.
_CORE_MARGIN = 1e-9


def count_dense_cluster_links(
    members: DataFrame, cosine: float, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return partial ``node, links`` counts that sum to each node's linked rows in its cluster.

    ``members`` is a materialized table with columns ``crowd, node, copies, vector``.
    """
    marked_df = mark_cores(members, cosine, chunk_rows)
    is_core = col("in_core")
    is_fringe = ~col("in_core")
    cluster_sizes = marked_df.groupBy("crowd").agg(
        ceil(count_if(is_fringe) / chunk_rows).alias("fringe_chunks"),
        ceil(count_if(is_core) / chunk_rows).alias("core_chunks"),
        F.sum(when(is_core, col("copies"))).alias("core_rows"),
    )
    members_with_sizes = join_skewed(marked_df, cluster_sizes, "crowd")
    other_core_rows = col("core_rows") - col("copies")
    core_links = members_with_sizes.where(is_core).select(
        "node", other_core_rows.alias("links")
    )
    cells = repartition_and_sort(
        _assign_cells(members_with_sizes.where(col("fringe_chunks") > 0)), *_CELL_KEYS
    )
    return core_links.unionByName(
        cells.mapInArrow(partial(_count_cell_links, cosine), "node long, links long")
    )


def mark_cores(members: DataFrame, cosine: float, chunk_rows: int) -> DataFrame:
    """Add an ``in_core`` flag for vectors close to their cluster's centroid.

    Clusters that fit in one chunk need no core. A poor centroid only affects performance.
    """
    chunk_counts = members.groupBy("crowd").agg(
        ceil(count("*") / chunk_rows).alias("chunks")
    )
    large_clusters = chunk_counts.where(col("chunks") > 1)
    if large_clusters.isEmpty():
        return members.withColumn("in_core", lit(False))

    def compute_centroid(chunk: pa.Table) -> pa.Table:
        mean = to_unit_vectors(chunk["vector"]).mean(axis=0, keepdims=True)
        return pa.table({"crowd": chunk["crowd"][:1], "centre": matrix_to_arrow(mean)})

    @arrow_udf("boolean")
    def is_near_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        a = to_unit_vectors(vectors)
        b = to_unit_vectors(centroids)
        n_dims = min(a.shape[1], b.shape[1])
        similarities = np.vecdot(a[:, :n_dims], b[:, :n_dims])
        return pa.array(similarities >= math.cos(math.acos(cosine) / 2) + _CORE_MARGIN)

    centroids = (
        join_skewed(members, large_clusters, "crowd")
        .where(pmod(xxhash64("node"), "chunks") == 0)
        .groupBy("crowd")
        .applyInArrow(compute_centroid, "crowd long, centre array<double>")
    )
    members_with_centroids = join_skewed(members, centroids, "crowd", "left")
    return materialize(
        members_with_centroids.withColumn(
            "in_core", is_near_centroid("vector", "centre")
        ).drop("centre")
    )


def _assign_cells(members_with_sizes: DataFrame) -> DataFrame:
    """Return one row per member and comparison cell.

    Fringe chunks are numbered first and are paired with every chunk.
    """
    fringe_chunks = col("fringe_chunks")
    core_chunks = col("core_chunks")
    node_hash = xxhash64("node")
    chunk = when(col("in_core"), fringe_chunks + pmod(node_hash, core_chunks))
    n_paired_chunks = fringe_chunks + when(col("in_core"), 0).otherwise(core_chunks)
    return (
        members_with_sizes.withColumn(
            "chunk", chunk.otherwise(pmod(node_hash, fringe_chunks))
        )
        .withColumn("met", explode(sequence(lit(0), n_paired_chunks - 1)))
        .withColumns({"low": least("chunk", "met"), "high": greatest("chunk", "met")})
        .select(*_CELL_KEYS, "chunk", "node", "copies", "vector")
    )


def _count_cell_links(cosine: float, batches: Batches) -> Batches:
    for cell in iter_sorted_groups(batches, _CELL_KEYS):
        unit_vectors = to_unit_vectors(cell["vector"])
        copies = cell["copies"].to_numpy()
        chunk, low, high = (cell[name].to_numpy() for name in ("chunk", "low", "high"))
        left = np.flatnonzero(chunk == low)
        right = np.flatnonzero(chunk == high)
        link_counts = np.zeros(len(cell), np.int64)
        for start in range(0, len(left), _TILE_ROWS):
            rows = left[start : start + _TILE_ROWS]
            columns = right[start:] if low[0] == high[0] else right
            adjacency = unit_vectors[rows] @ unit_vectors[columns].T >= cosine
            if low[0] == high[0]:
                adjacency = np.triu(adjacency, 1)
            link_counts[rows] += adjacency @ copies[columns]
            link_counts[columns] += copies[rows] @ adjacency
        yield pa.record_batch({"node": cell["node"], "links": link_counts}).filter(
            link_counts > 0
        )
