"""Join a large family in linear time when link counts are not needed.

The *anchor* of a host is the input set most similar to its centre. Each chunk of the host is
compared with itself and with the anchor. Sets connected to one anchor by verified links are already
in the same connected component, so they form a core whose pairs ``cells`` never compares.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fridayrank.frames import literal_frame
from fridayrank.llm.arrays import iter_text_slices
from fridayrank.llm.jaccard.cells import FOREST_SCHEMA, verify_cells
from fridayrank.llm.jaccard.cores import compute_centre_overlaps, compute_host_centres
from fridayrank.llm.jaccard.prefixes import Similarity
from fridayrank.operators.joins import join_skewed
from fridayrank.storage.scratch import materialize


def join_to_anchors(
    assignments: DataFrame, similarity: Similarity, chunk_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized ``assignments`` with ``in_core``, and a forest linking each core."""
    is_large = col("host_weight") > chunk_shingles
    small = assignments.where(~is_large).withColumn("in_core", lit(False))
    large = assignments.where(is_large)
    if large.isEmpty():
        return small, literal_frame(assignments.sparkSession, [], FOREST_SCHEMA)
    anchors = materialize(_anchors(large, similarity, chunk_shingles))
    forest = materialize(verify_cells(_build_anchor_cells(large, anchors), similarity))
    flagged = join_skewed(
        large, _select_cores(large, anchors, forest), ["host", "key"], "left"
    )
    return small.unionByName(flagged.fillna({"in_core": False})), forest


def _anchors(
    assignments: DataFrame, similarity: Similarity, chunk_shingles: int
) -> DataFrame:
    """Return each host's number of ``chunks`` and the ``key, copies, text`` of its anchor."""

    @arrow_udf("double")
    def jaccard_to_centre(texts: pa.Array, centres: pa.Array) -> pa.Array:
        parts = [
            compute_centre_overlaps(texts[p], centres[p], similarity)
            for p in iter_text_slices(texts)
        ]
        sizes, centre_sizes, overlaps = np.concatenate(parts, axis=1)
        return pa.array(overlaps / (sizes + centre_sizes - overlaps))

    with_centres = join_skewed(
        assignments,
        compute_host_centres(assignments, similarity, chunk_shingles),
        "host",
        "left",
    )
    return (
        with_centres.withColumn("likeness", jaccard_to_centre("text", "centre"))
        .groupBy("host")
        .agg(
            ceil(F.sum("weight") / chunk_shingles).alias("chunks"),
            F.max(struct("likeness", "key", "copies", "text")).alias("best"),
        )
        .select("host", "chunks", "best.key", "best.copies", "best.text")
    )


def _build_anchor_cells(assignments: DataFrame, anchors: DataFrame) -> DataFrame:
    """Build one cell per host chunk, replicating the anchor into each with ``leads`` set."""
    members = assignments.join(anchors.select("host", "chunks"), "host").withColumns(
        {"chunk": pmod(xxhash64("key"), "chunks"), "leads": lit(False)}
    )
    chunk_ids = explode(sequence(lit(0), col("chunks") - 1))
    replicated_anchors = anchors.withColumns({"chunk": chunk_ids, "leads": lit(True)})
    cells = replicated_anchors.unionByName(members.select(replicated_anchors.columns))
    return cells.withColumns(dict.fromkeys(["host_chunk", "guest_chunk"], col("chunk")))


def _select_cores(
    assignments: DataFrame, anchors: DataFrame, forest: DataFrame
) -> DataFrame:
    """Select each host's largest group of sets connected to one anchor, even another host's."""
    edges = forest.join(anchors.select(col("key").alias("b")), "b", "left_semi")
    memberships = edges.select(
        col("a").alias("key"), col("b").alias("anchor")
    ).distinct()
    candidates = materialize(assignments.select("host", "key").join(memberships, "key"))
    top_anchor = F.max(struct("count", "anchor"))["anchor"].alias("anchor")
    selected_anchors = (
        candidates.groupBy("host", "anchor").count().groupBy("host").agg(top_anchor)
    )
    cores = join_skewed(candidates, selected_anchors, ["host", "anchor"])
    return cores.select("host", "key", lit(True).alias("in_core"))
