"""Exact top-k maximum inner product search using cover trees over blocks of queries and data.

Both inputs are sorted by their shared ``regions`` and split into trees, so each tree contains
nearby vectors. A data tree is shuffled only to query blocks for which it may hold a top-k result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from fridayrank.llm.cover_tree import CoverTree, DualTreeSearch
from fridayrank.llm.regions import BoundingBalls, choose_centres, find_nearest_centres
from fridayrank.llm.tasks import Batches, get_shuffle_partitions
from fridayrank.llm.vectors import as_matrix, is_finite
from fridayrank.operators.joins import join_salted
from fridayrank.operators.ranking import with_position
from fridayrank.storage.scratch import materialize

# Maximum vectors per tree. A task holds one block of query trees and one data tree at a time.
TREE_ROWS = 4096
# Data trees are replicated to each block that needs them, so blocks are as large as memory allows.
TREES_PER_BLOCK = 8
# Centres are broadcast. They are selected from a sample of about four vectors per region.
MAX_REGIONS = 2048

_MIN_REGION_ROWS = 16
_SAMPLE_ROWS_PER_REGION = 4
_REGION_ASSIGNMENT_BATCH_ROWS = 1024


def top_k_search(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    tree_rows: int = TREE_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id, rank, <id_col>, score``.

    Ranks start at 1 and ties are broken by ascending id. Scores are exact longs if both inputs are
    integral, and doubles otherwise. Rows with a null id, a null vector, or a null or non-finite
    component are ignored. Shorter vectors are zero-padded. Queries are deduplicated, but duplicate
    data rows remain separate candidates. A query with fewer than ``k`` candidates returns them all.

    Each tree is built once. A query block's data trees are hash-partitioned into buckets (the
    ``lane`` column). Each (block, lane) pair is searched sequentially in one task, so scores from
    earlier data trees prune later ones.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, data)
    ]
    sql_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, data = (
        _select_valid_vectors(df, id_col, vector_col, sql_type)
        for df in (queries, data)
    )
    forest = build_forest_index(queries.distinct(), data, k, tree_rows)

    n_lanes = math.ceil(get_shuffle_partitions(data) / max(forest.n_blocks, 1))
    exploded_lane = explode(sequence(lit(0).cast("long"), lit(n_lanes - 1))).alias(
        "lane"
    )
    hashed_lane = pmod(xxhash64("tree_no"), lit(n_lanes)).alias("lane")
    routed_df = forest.data_trees.join(forest.routes, "tree_no")
    candidates_df = (
        routed_df.select("block", hashed_lane, "tree_no", "tree", "balls")
        .unionByName(forest.query_trees.select("block", exploded_lane, "tree"), True)
        .repartition(get_shuffle_partitions(data), "block", "lane")
        .sortWithinPartitions("block", "lane", asc_nulls_first("tree_no"))
        .mapInArrow(
            partial(_search_lanes, forest.centres, forest.full_balls, k, skip_own_id),
            f"query_id long, query_hash long, id long, score {sql_type}",
        )
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "id"
    )
    return (
        candidates_df.withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= k)
        .select("query_id", "rank", col("id").alias(id_col), "score")
    )


@dataclass(frozen=True)
class ForestIndex:
    """Materialized query and data trees, with ``(block, tree_no)`` search pairs in ``routes``."""

    query_trees: DataFrame
    data_trees: DataFrame
    routes: DataFrame
    n_blocks: int
    centres: Broadcast
    # Balls with more than k distinct ids each, which guarantees k candidates for any query.
    full_balls: Broadcast


def build_forest_index(
    queries: DataFrame, data: DataFrame, k: int, tree_rows: int
) -> ForestIndex:
    """Index both ``id, vector`` DataFrames and prune the (query block, data tree) pairs."""
    broadcast = data.sparkSession.sparkContext.broadcast
    centres = broadcast(_sample_centres(data))
    sort_cols = ["region", "distance", "id"]
    sorted_df = (
        _assign_regions(data, centres)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    schema = "tree binary, balls array<struct<region long, radius double, n_ids long>>"
    # Materialize the trees first, because a task retry may assign rows to different trees.
    data_trees = materialize(
        sorted_df.mapInArrow(partial(_index_data, tree_rows), schema).withColumn(
            "tree_no", monotonically_increasing_id()
        )
    )
    balls_df = data_trees.select("tree_no", inline("balls"))
    full_radius = F.min(when(col("n_ids") > k, col("radius")))
    # Only one row per region is collected to the driver.
    radii = balls_df.groupBy("region").agg(F.max("radius"), full_radius).collect()
    covering_balls = broadcast(
        _build_bounding_balls(centres, {region: radius for region, radius, _ in radii})
    )
    full_balls = broadcast(
        _build_bounding_balls(
            centres, {region: r for region, _, r in radii if r is not None}
        )
    )

    def index_queries(rows: pa.Table) -> pa.Table:
        records = []
        for tree in map(
            _build_cover_tree,
            _split_into_tree_slices(rows.sort_by("position"), tree_rows),
        ):
            is_candidate = covering_balls.value.may_reach(
                tree.points, full_balls.value.assured_scores(tree.points)
            )
            regions = covering_balls.value.regions[is_candidate.any(axis=0)]
            records.append(
                {"block": rows["block"][0], "tree": tree.to_bytes(), "wanted": regions}
            )
        return pa.Table.from_pylist(records)

    query_trees = materialize(
        with_position(_assign_regions(queries, centres), [*sort_cols, "vector"])
        .withColumn(
            "block", floor((col("position") - 1) / (TREES_PER_BLOCK * tree_rows))
        )
        .groupBy("block")
        .applyInArrow(index_queries, "block long, tree binary, wanted array<long>")
    )
    block_regions_df = query_trees.select(
        "block", explode("wanted").alias("region")
    ).distinct()
    routes = join_salted(
        balls_df.select("tree_no", "region"), block_regions_df, "region"
    ).drop("region")
    n_blocks = math.ceil(query_trees.count() / TREES_PER_BLOCK)
    return ForestIndex(
        query_trees,
        data_trees,
        materialize(routes.distinct()),
        n_blocks,
        centres,
        full_balls,
    )


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, sql_type: str
) -> DataFrame:
    return df.where(col(id_col).isNotNull() & is_finite(vector_col)).select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast(f"array<{sql_type}>").alias("vector"),
    )


def _sample_centres(data: DataFrame) -> np.ndarray:
    n_rows = data.count()
    max_centres = min(n_rows // _MIN_REGION_ROWS + 1, MAX_REGIONS)
    sample_size = _SAMPLE_ROWS_PER_REGION * max_centres
    sample_df = data.where(pmod(xxhash64("id"), lit(max(n_rows, 1))) < sample_size)
    return choose_centres(
        as_matrix(sample_df.limit(2 * sample_size).toArrow()["vector"]), max_centres
    )


def _assign_regions(vectors: DataFrame, centres: Broadcast) -> DataFrame:
    """Add each vector's ``region`` and its ``distance`` to that region's centre."""

    def assign_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _REGION_ASSIGNMENT_BATCH_ROWS):
                rows = batch[start : start + _REGION_ASSIGNMENT_BATCH_ROWS]
                regions, distances = find_nearest_centres(
                    as_matrix(rows["vector"]), centres.value
                )
                yield rows.append_column("region", regions).append_column(
                    "distance", distances
                )

    return vectors.mapInArrow(
        assign_batches, f"{vectors.schema.toDDL()}, region long, distance double"
    )


def _build_bounding_balls(centres: Broadcast, radii: dict[int, float]) -> BoundingBalls:
    regions = np.fromiter(radii, np.int64)
    return BoundingBalls(
        regions, centres.value[regions], np.fromiter(radii.values(), np.float64)
    )


def _split_into_tree_slices(rows: pa.Table, tree_rows: int) -> Iterator[pa.Table]:
    """Split the table into the fewest roughly equal slices of at most ``tree_rows`` rows."""
    size = math.ceil(len(rows) / math.ceil(len(rows) / tree_rows))
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def _build_cover_tree(rows: pa.Table) -> CoverTree:
    points = as_matrix(rows["vector"])
    if points.dtype.kind == "i":
        signed_bound = min(int(points.min(initial=0)), -1 - int(points.max(initial=0)))
        points = points.astype(np.min_scalar_type(signed_bound))
    return CoverTree.build(rows["id"].to_numpy(), points)


def _index_data(tree_rows: int, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        for rows in _split_into_tree_slices(pa.table(batch), tree_rows):
            by_region = rows.group_by("region", use_threads=False)
            balls = by_region.aggregate([("distance", "max"), ("id", "count_distinct")])
            balls = balls.rename_columns(
                ["region", "radius", "n_ids"]
            ).to_struct_array()
            ball_list = pa.ListArray.from_arrays(
                [0, len(balls)], balls.combine_chunks()
            )
            yield pa.record_batch(
                {"tree": [_build_cover_tree(rows).to_bytes()], "balls": ball_list}
            )


def _search_lanes(
    centres: Broadcast,
    full_balls: Broadcast,
    k: int,
    skip_own_id: bool,
    batches: Batches,
) -> Batches:
    """Run dual-tree searches per (block, lane) group. Query trees must precede data trees."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda row: (row["block"], row["lane"])):
        searches = []
        for row in group:
            tree = CoverTree.from_bytes(row["tree"])
            if row["tree_no"] is None:
                lower_bounds = full_balls.value.assured_scores(tree.points)
                searches.append((DualTreeSearch(tree, k, skip_own_id), lower_bounds))
                continue
            balls = _build_bounding_balls(
                centres, {ball["region"]: ball["radius"] for ball in row["balls"]}
            )
            for search, lower_bounds in searches:
                search.search(
                    tree,
                    balls.may_reach(search.queries.points, lower_bounds).any(axis=1),
                )
        yield from (_build_result_batch(search) for search, _ in searches)


def _build_result_batch(search: DualTreeSearch) -> pa.RecordBatch:
    """Build the result batch, hashing unpadded vectors to distinguish queries that share an id."""
    vectors = search.queries.points.astype(search.scores.dtype)
    hashes = [
        xxhash.xxh3_64_intdigest(vector.tobytes().rstrip(b"\0")) for vector in vectors
    ]
    query_indices = np.nonzero(search.found)[0]
    return pa.record_batch(
        {
            "query_id": search.queries.ids[query_indices],
            "query_hash": np.array(hashes, np.uint64).view(np.int64)[query_indices],
            "id": search.ids[search.found],
            "score": search.scores[search.found],
        }
    )
