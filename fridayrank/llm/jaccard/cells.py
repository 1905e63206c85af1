"""Compare the sets of candidate families, partitioning the work into cells of bounded size."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from fridayrank.llm.arrays import Ragged, find_component_roots, iter_sorted_groups
from fridayrank.llm.jaccard.answers import compute_intersection_sizes
from fridayrank.llm.jaccard.prefixes import Similarity
from fridayrank.llm.tasks import repartition_and_sort
from fridayrank.llm.words import hash_text_shingles
from fridayrank.operators.joins import join_skewed, join_large
from fridayrank.storage.scratch import materialize

FOREST_SCHEMA = "a binary, b binary, links long"

# Fixed overhead added to each set's size, which bounds the number of sets in a chunk.
_SET_WEIGHT = 250
# The four roles a set can have at a host, in chunk order, and the roles each is compared with.
_OWN, _OWN_CORE, _GUEST, _GUEST_CORE = range(4)
_COMPARABLE_ROLES = {
    _OWN: (_OWN, _OWN_CORE, _GUEST, _GUEST_CORE),
    _OWN_CORE: (_OWN, _GUEST),
    _GUEST: (_OWN, _OWN_CORE),
    _GUEST_CORE: (_OWN,),
}


def assign_sets_to_hosts(
    df: DataFrame, sets: DataFrame, family_pairs: DataFrame
) -> DataFrame:
    """Materialize one row, with its text, per set and ``host`` that its family is assigned to."""
    assignments = join_skewed(
        sets, _assign_families_to_hosts(sets, family_pairs), "family"
    ).select(
        "first.key",
        "copies",
        "host",
        "host_weight",
        (col("family") == col("host")).alias("at_home"),
        (col("size") + _SET_WEIGHT).alias("weight"),
    )
    with_text = join_large(df.select("key", "text"), assignments, ["key"])
    return materialize(with_text.dropDuplicates(["key", "host"]))


def _assign_families_to_hosts(sets: DataFrame, family_pairs: DataFrame) -> DataFrame:
    """Return the ``family`` to ``host`` assignments, with the ``host_weight``.

    In each candidate pair, the lower-weight family (the guest) is assigned to the other (the
    host). Hosts and families with multiple sets are also assigned to themselves.
    """
    weights = materialize(
        sets.groupBy("family").agg(
            F.sum(col("size") + _SET_WEIGHT).alias("weight"), count("*").alias("sets")
        )
    )
    host_struct = struct(
        col("weight").alias("host_weight"), col("family").alias("host")
    )
    for side in ("a", "b"):
        sizes = weights.select(
            col("family").alias(side), host_struct.alias(f"weighed_{side}")
        )
        family_pairs = family_pairs.join(sizes, side)
    inter_family = family_pairs.select(
        explode(array("a", "b")).alias("family"),
        greatest("weighed_a", "weighed_b").alias("heavier"),
    )
    intra_family = weights.where(col("sets") > 1).select(
        "family", host_struct.alias("heavier")
    )
    return (
        inter_family.unionByName(intra_family).select("family", "heavier.*").distinct()
    )


def assign_cells(assignments: DataFrame, chunk_shingles: int) -> DataFrame:
    """Return one row, with its text, per set and cell ``host, host_chunk, guest_chunk``.

    Every pair of sets at a host shares one cell, unless both are guests or both are in its core.
    """
    role = when(col("at_home"), _OWN).otherwise(_GUEST) + col("in_core").cast("int")
    counts = [
        ceil(F.sum(when(role == role_id, col("weight")).otherwise(0)) / chunk_shingles)
        for role_id in _COMPARABLE_ROLES
    ]
    offsets = assignments.groupBy("host").agg(
        array(lit(0), *accumulate(counts)).alias("starts")
    )
    starts = col("starts")

    def get_chunk_ids(role_id: Column) -> Column:
        start, end = starts[role_id], starts[role_id + 1]
        return when(start < end, sequence(start, end - 1)).otherwise(array())

    chunk = starts[role] + pmod(xxhash64("key"), starts[role + 1] - starts[role])
    comparable_roles = array(
        *(lit(list(roles)) for roles in _COMPARABLE_ROLES.values())
    )[role]
    return (
        join_skewed(assignments, offsets, "host")
        .withColumn("chunk", chunk)
        .withColumn("met", explode(flatten(transform(comparable_roles, get_chunk_ids))))
        .select(
            "host",
            least("chunk", "met").alias("host_chunk"),
            greatest("chunk", "met").alias("guest_chunk"),
            "chunk",
            lit(False).alias("leads"),
            "key",
            "copies",
            "text",
        )
    )


def verify_cells(cells: DataFrame, similarity: Similarity) -> DataFrame:
    """Return, per cell, each linked set ``a``, its local root ``b`` and its linked row count.

    A set flagged with ``leads`` is the root of its connected component within the cell.
    """
    cell_keys = ["host", "host_chunk", "guest_chunk"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in iter_sorted_groups(batches, cell_keys):
            forest = _build_cell_forest(cell, similarity)
            if len(forest):
                yield forest

    return repartition_and_sort(cells, *cell_keys).mapInArrow(verify, FOREST_SCHEMA)


def _build_cell_forest(cell: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    cell = cell.sort_by([("leads", "descending"), ("key", "ascending")])
    chunks = cell["chunk"].to_numpy()
    copies = cell["copies"].to_numpy()
    host_chunk = cell["host_chunk"][0].as_py()
    guest_chunk = cell["guest_chunk"][0].as_py()

    def load_chunk(chunk: int) -> tuple[np.ndarray, Ragged]:
        indices = np.flatnonzero(chunks == chunk)
        return (
            indices,
            hash_text_shingles(
                cell["text"].take(indices), similarity.shingle_words
            ).distinct(),
        )

    hosts, host_sets = load_chunk(host_chunk)
    guests, guest_sets = (
        (hosts, host_sets) if guest_chunk == host_chunk else load_chunk(guest_chunk)
    )
    linked = np.zeros((len(hosts), len(guests)), bool)
    if linked.size:
        min_overlap = similarity.overlap_needed(
            host_sets.sizes[:, None], guest_sets.sizes[None, :]
        )
        linked = compute_intersection_sizes(host_sets, guest_sets) >= min_overlap
    host_idx, guest_idx = np.nonzero(
        np.triu(linked, 1) if guest_chunk == host_chunk else linked
    )
    a, b = hosts[host_idx], guests[guest_idx]
    link_counts = np.bincount(a, copies[b], len(cell)) + np.bincount(
        b, copies[a], len(cell)
    )
    roots = cell["key"].take(find_component_roots(len(cell), a, b))
    forest = pa.record_batch(
        {"a": cell["key"], "b": roots, "links": link_counts.astype(np.int64)}
    )
    return forest.filter(link_counts > 0)
