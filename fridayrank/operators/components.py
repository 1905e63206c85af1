"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from fridayrank.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to a representative node of its ``component``.

    Self-loops are ignored. Each iteration contracts every node into the lowest-hashed node among
    itself and its neighbours. The graph shrinks by a constant fraction per iteration regardless
    of topology, so even a long chain converges in O(log n) iterations. Neighbours are aggregated
    rather than collected, and the joins read materialized tables, so Spark can split the skewed
    partition of a high-degree node.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(mappings)))
        mappings.append(leaders)
        edges = materialize(
            _normalize_edges(
                map_nodes_to_components(
                    map_nodes_to_components(edges, "a", leaders), "b", leaders
                )
            )
        )
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for leaders in reversed(mappings):
        components = map_nodes_to_components(leaders, "component", components)
    return components


def map_nodes_to_components(
    df: DataFrame, col: str, components: DataFrame
) -> DataFrame:
    """Replace the nodes in ``col`` with their components, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(col), F.col("component").alias("_label")
    )
    labelled = df.join(labels, col, "left")
    return labelled.withColumn(col, coalesce("_label", col)).select(df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = xxhash64("a", lit(seed))
    hash_b = xxhash64("b", lit(seed))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        least(hash_a, hash_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("component"))
