"""Spark job: collapse exact duplicates, find similar pairs, and build connected components."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from fridayrank.concurrency import run_concurrently
from fridayrank.llm.near_vectors.crowds import CHUNK_ROWS, count_dense_cluster_links
from fridayrank.llm.near_vectors.passes import Projections, find_verified_pairs
from fridayrank.llm.vectors import is_finite
from fridayrank.operators.components import (
    connected_components,
    map_nodes_to_components,
)
from fridayrank.operators.joins import join_skewed, join_large
from fridayrank.storage.scratch import materialize, run_with_cleanup


def near_duplicate_vectors(
    embeddings: DataFrame,
    projections: Projections = Projections(),
    *,
    group_col: str | None = None,
    count_links: bool = True,
    chunk_rows: int = CHUNK_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link near-duplicate vectors and return ``<id_col>, n_links, component_id, kept`` per row.

    ``n_links`` counts the other rows linked to a row, ``component_id`` is the smallest ID in its
    connected component, and ``kept`` marks the row with that ID. Every link is verified in double
    precision; see ``Projections`` for recall. With ``group_col``, rows are only compared within
    their group, and rows with a null group are never compared.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, have no
    links. Shorter vectors are zero-padded. Duplicate rows are linked to each other. Rows with a
    null ID can be linked but never supply the component ID. Other columns are ignored, and empty
    input produces empty output.

    Computing components takes time proportional to the number of rows and passes. So does counting
    links, except in large clusters of near duplicates that barely meet the similarity threshold.
    Set ``count_links=False`` to skip the counts.
    """
    group = col(group_col) if group_col else lit(0)
    vector = col(vector_col)
    is_valid = group.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    digest_parts = [
        xxhash64(lit(name), group, vector).alias(name) for name in ("high", "low")
    ]
    rows = embeddings.select(
        col(id_col).cast("long").alias("id"),
        when(is_valid, struct(*digest_parts)).alias("digest"),
        group.alias("group"),
        vector.alias("vector"),
    )
    duplicates = run_with_cleanup(
        partial(_find_duplicate_digests, rows, projections, count_links, chunk_rows)
    )
    component_id = coalesce("component_id", "id")
    return rows.join(duplicates, "digest", "left").select(
        col("id").alias(id_col),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _find_duplicate_digests(
    rows: DataFrame, projections: Projections, count_links: bool, chunk_rows: int
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` per distinct vector with exact or near duplicates."""
    nodes = materialize(
        rows.dropna(subset="digest")
        .groupBy("digest", "group", "vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    pairs = materialize(find_verified_pairs(nodes, projections))
    steps = [partial(_assign_components, nodes, pairs)]
    if count_links:
        steps.append(
            partial(_count_node_links, nodes, pairs, projections.cosine, chunk_rows)
        )
    duplicates, *count_results = run_concurrently(rows.sparkSession, *steps)
    for link_counts in count_results:
        n_links = col("copies") - 1 + coalesce("links", lit(0))
        duplicates = duplicates.join(link_counts, "node", "left").withColumn(
            "n_links", n_links
        )
    return materialize(duplicates.drop("node", "copies", "links"))


def _assign_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    duplicate_nodes = materialize(
        nodes.drop("group", "vector")
        .join(connected_components(pairs), "node", "left")
        .where(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = duplicate_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_skewed(duplicate_nodes, component_ids, "component").drop(
        "component", "first_id"
    )


def _count_node_links(
    nodes: DataFrame, pairs: DataFrame, cosine: float, chunk_rows: int
) -> DataFrame:
    """Count the ``links`` from each ``node`` to the rows of other nodes.

    Links within a dense cluster are counted per cluster, and all others from the verified pairs.
    """
    directed_edges = pairs.selectExpr("stack(2, a, b, b, a) AS (node, other)", "a", "b")
    dense_clusters = materialize(connected_components(pairs.where("crowded")))
    external_edges = map_nodes_to_components(
        map_nodes_to_components(directed_edges, "a", dense_clusters),
        "b",
        dense_clusters,
    ).where(col("a") != col("b"))
    copy_counts = nodes.select(col("node").alias("other"), col("copies").alias("links"))
    link_counts = join_large(external_edges, copy_counts, ["other"]).select(
        "node", "links"
    )
    if not dense_clusters.isEmpty():
        members = nodes.select("node", "copies", "vector").join(dense_clusters, "node")
        members = materialize(members.withColumnRenamed("component", "crowd"))
        link_counts = link_counts.unionByName(
            count_dense_cluster_links(members, cosine, chunk_rows)
        )
    return materialize(link_counts.groupBy("node").agg(F.sum("links").alias("links")))
