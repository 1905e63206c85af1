"""Find near-duplicate vectors by sorting on random-hyperplane LSH and scanning a sliding window.

Two vectors at an angle ``t`` lie on the same side of a random hyperplane with probability
``1 - t / pi``. Near duplicates therefore tend to share a sign hash prefix and sort close to each
other. Each pass draws new hyperplanes, which gives every pair another chance to be compared.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
)

from fridayrank.llm.arrays import find_component_roots, matrix_to_arrow, portions
from fridayrank.llm.near_vectors.sketches import (
    CANDIDATE_SCHEMA,
    max_hamming_distance,
    screen,
    iter_window_pairs,
)
from fridayrank.llm.tasks import get_shuffle_partitions
from fridayrank.llm.vectors import to_unit_vectors
from fridayrank.operators.joins import join_large, materialize_lookup
from fridayrank.storage.scratch import materialize

_PAIRS_SCHEMA = "a long, b long, crowded boolean"
_SIGN_HASH_BITS = 64
_WINDOWS_PER_BLOCK = 16
_MAX_VALUES_PER_BATCH = 1 << 20
# Allowed false negative rate of the sketch filter, as a fraction of that of the passes.
_SKETCH_MISS_RATE = 0.001


@dataclass(frozen=True)
class Projections:
    """Similarity threshold and search settings for the random projection passes.

    A pair matches if its cosine similarity is at least ``cosine``. Each pass compares a vector with
    the next ``window`` vectors. The number of passes is chosen so that a pair at the threshold is
    found with probability ``recall``, assuming the other vectors in its group are isotropic. Recall
    is higher for closer pairs, and lower when all vectors cluster in a narrow cone. A vector with
    at least ``crowded_from`` matches in one window may have more than the windows can cover, so
    its pairs are counted separately.

    A pass fetches a vector only if its ``sketch_bits``-bit sketch is close to one in its window.
    Longer sketches are more selective, which pays off for high-dimensional or clustered vectors.
    """

    cosine: float = 0.93
    window: int = 256
    recall: float = 0.99
    crowded_from: int = 16
    seed: int = 0
    sketch_bits: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.cosine < 1 and 0 < self.recall < 1):
            raise ValueError("cosine and recall must lie between 0 and 1")
        if not 1 <= self.crowded_from <= self.window:
            raise ValueError("crowded_from must be from 1 to the window")
        if self.sketch_bits < 1 or self.sketch_bits % _SIGN_HASH_BITS:
            raise ValueError(
                f"sketch_bits must be a positive multiple of {_SIGN_HASH_BITS}"
            )

    @property
    def differing_signs(self) -> int:
        """Maximum Hamming distance between two sketches for their vectors to be compared."""
        return max_hamming_distance(
            self.sketch_bits, self.cosine, _SKETCH_MISS_RATE * (1 - self.recall)
        )

    def passes(self, group_size: int) -> int:
        """Return the number of passes needed to reach ``recall`` in a group of this size.

        A pair is compared if it shares a hash prefix long enough to select at most one window.
        """
        prefix_bits = max(math.ceil(math.log2(max(group_size, 1) / self.window)), 1)
        collision_prob = (1 - math.acos(self.cosine) / math.pi) ** prefix_bits
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def find_verified_pairs(nodes: DataFrame, projections: Projections) -> DataFrame:
    """Return the matching pairs ``a < b`` that any pass finds in ``node, digest, group, vector``.

    Pairs involving high-degree vectors are reduced to a spanning forest with the same connected
    components and flagged ``crowded``. A pass therefore emits only a few rows per vector,
    regardless of the number of duplicates.
    """
    candidates = find_candidate_positions(nodes, projections)
    block_rows = _WINDOWS_PER_BLOCK * projections.window
    position = col("place")
    # Overlap adjacent blocks by one window so that no pair is lost at a block boundary.
    window_start = greatest(position - projections.window, lit(0))
    blocks = sequence(floor(window_start / block_rows), floor(position / block_rows))
    block_assignments = candidates.select(
        "node", "pass", "place", explode(blocks).alias("block")
    )
    return (
        join_large(block_assignments, nodes.select("node", "group", "vector"), ["node"])
        .groupBy("pass", "block")
        .applyInArrow(
            lambda block: _find_block_pairs(block, projections), _PAIRS_SCHEMA
        )
        .groupBy("a", "b")
        .agg(bool_or("crowded").alias("crowded"))
    )


def find_candidate_positions(nodes: DataFrame, projections: Projections) -> DataFrame:
    """Return each candidate ``node`` with its zero-based sort position ``place`` in each ``pass``.

    Only keys and sketches are sorted, and groups are spread across tasks. Each task filters the
    partition it sorted, so rows rejected by the sketch filter are not written or shuffled again.
    """
    (max_group_size,) = nodes.groupBy("group").count().agg(F.max("count")).first()
    hashes = compute_sign_hashes(
        "vector", projections.passes(max_group_size or 0), projections.seed
    )
    sketch = compute_sign_hashes(
        "vector", projections.sketch_bits // _SIGN_HASH_BITS, projections.seed + 1
    )
    sort_cols = ["pass", "group", "signs", "digest"]
    candidates = materialize(
        nodes.withColumns({"hashes": hashes, "sketch": sketch})
        .select(
            "node",
            "group",
            "digest",
            "sketch",
            posexplode("hashes").alias("pass", "signs"),
        )
        .repartitionByRange(get_shuffle_partitions(nodes), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("node", "pass", "sketch")
        .mapInArrow(
            partial(screen, projections.window, projections.differing_signs),
            CANDIDATE_SCHEMA,
        )
        .withColumn("slice", spark_partition_id())
    )
    bounds = candidates.groupBy("pass", "slice").agg(
        F.min("row").alias("first"), (F.max("row") + 1).alias("end")
    )
    running_total = F.sum(col("end") - col("first")).over(
        Window.partitionBy("pass").orderBy("slice")
    )
    offsets = materialize_lookup(
        bounds.select("pass", "slice", (running_total - col("end")).alias("shift"))
    )
    position = (col("row") + col("shift")).alias("place")
    return candidates.join(offsets, ["pass", "slice"], "left").select(
        "node", "pass", position
    )


def compute_sign_hashes(vector: Column | str, passes: int, seed: int) -> Column:
    """Compute one 64-bit sign hash per pass, with the first hyperplane in the highest bit."""

    def hash_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = to_unit_vectors(vectors)
        # Sample row by row so that a component's coefficients don't depend on the dimensionality.
        planes = np.random.default_rng(seed).standard_normal(
            (unit_vectors.shape[1], passes * _SIGN_HASH_BITS)
        )
        return matrix_to_arrow(
            np.packbits(unit_vectors @ planes > 0, axis=1).view(">i8").astype(np.int64)
        )

    @arrow_udf("array<long>")
    def sign_hashes(vectors: pa.Array) -> pa.Array:
        chunks = portions(
            np.diff(vectors.offsets) + passes * _SIGN_HASH_BITS, _MAX_VALUES_PER_BATCH
        )
        return pa.concat_arrays([hash_batch(vectors[chunk]) for chunk in chunks])

    return sign_hashes(vector)


def _find_block_pairs(block: pa.Table, projections: Projections) -> pa.Table:
    block = block.sort_by("place")
    unit_vectors = to_unit_vectors(block["vector"])
    positions = block["place"].to_numpy()
    groups = pc.dictionary_encode(block["group"].combine_chunks()).indices.to_numpy()
    a, b = pairs = np.hstack(
        list(iter_window_pairs(unit_vectors, projections.cosine, projections.window))
    )
    a, b = pairs[
        :,
        (positions[b] - positions[a] <= projections.window) & (groups[a] == groups[b]),
    ]
    degrees = np.bincount(np.append(a, b), minlength=len(block))
    is_high_degree = np.maximum(degrees[a], degrees[b]) >= projections.crowded_from
    roots = find_component_roots(len(block), a[is_high_degree], b[is_high_degree])
    non_roots = np.flatnonzero(roots != np.arange(len(block)))
    edges = [
        np.append(non_roots, a[~is_high_degree]),
        np.append(roots[non_roots], b[~is_high_degree]),
    ]
    first, second = np.sort(block["node"].to_numpy()[edges], axis=0)
    return pa.table(
        {"a": first, "b": second, "crowded": np.arange(len(first)) < len(non_roots)}
    )
