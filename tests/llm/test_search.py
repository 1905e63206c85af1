import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fridayrank.llm.arrays import matrix_to_arrow
from fridayrank.llm.cover_tree import CoverTree, DualTreeSearch
from fridayrank.llm.jobs import nearest_embeddings
from fridayrank.llm.search import build_forest_index, top_k_search
from fridayrank.llm.statements import NEAREST_EMBEDDINGS_SQL
from fridayrank.storage.scratch import materialize
from tests.compare import assert_matches_sql, assert_rows_equal

INTEGER_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scored = sorted(
            (-np.dot(query, vector).item(), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def make_clustered_vectors(seed, count, dim=8):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).integers(-1000, 1000, (30, dim))
    return centroids[rng.integers(0, 30, count)] + rng.integers(-9, 9, (count, dim))


def test_node_radius_covers_points_and_children_partition_parent():
    tree = CoverTree.from_bytes(
        CoverTree.build(np.arange(2000), make_clustered_vectors(1, 2000)).to_bytes()
    )
    assert sorted(tree.ids) == list(range(2000))
    for node, first_child in enumerate(tree.first_child):
        deltas = tree.points[tree.rows(node)] - tree.points[tree.centre[node]]
        assert np.linalg.norm(deltas, axis=1).max() == pytest.approx(tree.radius[node])
        assert tree.size[first_child : first_child + tree.children[node]].sum() in (
            0,
            tree.size[node],
        )


def test_prunes_most_pairs_for_clustered_points():
    queries = make_clustered_vectors(1, 600)
    data = make_clustered_vectors(2, 4000)
    search = DualTreeSearch(
        CoverTree.build(np.arange(600), queries), 5, skip_own_id=False
    )
    search.search(CoverTree.build(np.arange(4000), data))
    assert (search.scores == -np.sort(-search.queries.points @ data.T)[:, :5]).all()
    assert search.pairs_scored < 0.2 * 600 * 4000


@settings(max_examples=60)
@given(st.integers(0, 999), st.integers(1, 400), st.integers(1, 4), st.integers(1, 50))
def test_dual_tree_search_matches_brute_force_with_ties(seed, count, dim, max_abs):
    points = np.random.default_rng(seed).integers(-max_abs, max_abs + 1, (count, dim))
    ids = np.arange(count)
    search = DualTreeSearch(CoverTree.build(ids[::3], points[::3]), 4, skip_own_id=True)
    for shard_ids in np.array_split(ids[::-1], min(count, 2)):
        search.search(CoverTree.build(shard_ids, points[shard_ids]))
    actual = [
        (
            search.queries.ids[row],
            rank + 1,
            search.ids[row, rank],
            search.scores[row, rank],
        )
        for row, rank in np.argwhere(search.found)
    ]
    rows = list(enumerate(points))
    assert sorted(actual) == list(brute_force_top_k(rows[::3], rows, 4))


@pytest.mark.parametrize(("kind", "scale"), [("long", 1), ("double", 0.125)])
def test_search_is_exact_across_many_blocks(frame, many_partitions, kind, scale):
    rows = list(enumerate((make_clustered_vectors(3, 900) * scale).tolist()))
    rows[300:600] = [(n, rows[0][1]) for n in range(300, 600)]
    embeddings = frame(rows, f"vec_id long, embedding array<{kind}>")
    result = top_k_search(
        embeddings.where("vec_id % 2 = 0"), embeddings, 3, tree_rows=50
    )
    assert_rows_equal(result, list(brute_force_top_k(rows[::2], rows, 3)))


def test_routing_prunes_most_block_tree_pairs_for_clustered_data(spark):
    rng = np.random.default_rng(4)
    centroids = rng.integers(-50, 50, (300, 64))
    points = centroids[rng.integers(0, 300, 15_000)] + rng.integers(-2, 3, (15_000, 64))
    table = pa.table({"id": np.arange(15_000), "vector": matrix_to_arrow(points)})
    embeddings = materialize(spark.createDataFrame(table))
    forest = build_forest_index(
        embeddings.where("id % 2 = 0"), embeddings, 5, tree_rows=64
    )
    assert forest.routes.count() < 0.25 * forest.n_blocks * forest.data_trees.count()

    scores = points[::50] @ points.T
    scores[np.arange(300), np.arange(0, 15_000, 50)] = -(2**62)
    top_ids = np.argsort(-scores, kind="stable")[:, :5]
    expected = [
        (50 * q, n + 1, top_ids[q, n], scores[q, top_ids[q, n]])
        for q, n in np.ndindex(300, 5)
    ]
    result = top_k_search(
        embeddings.where("id % 50 = 0"), embeddings, 5, id_col="id", vector_col="vector"
    )
    assert_rows_equal(result, expected)


def test_dot_products_are_exact_beyond_double_precision(frame):
    embeddings = frame(
        [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])], INTEGER_EMBEDDINGS_SCHEMA
    )
    result = top_k_search(embeddings.limit(1), embeddings, 5)
    assert_rows_equal(result, [(0, 1, 2, 2**60 + 2), (0, 2, 1, 2**60 + 1)])


def test_ranks_queries_with_duplicate_ids_independently(frame):
    queries = frame([(1, [1]), (1, [-1])], INTEGER_EMBEDDINGS_SCHEMA)
    data = frame([(1, [5]), (2, [-5])], INTEGER_EMBEDDINGS_SCHEMA)
    assert_rows_equal(
        top_k_search(queries, data, 1, skip_own_id=False), [(1, 1, 1, 5), (1, 1, 2, 5)]
    )


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), NEAREST_EMBEDDINGS_SQL, sample_dir
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark, odd_corpus):
    expected = [(0, 1, 7, 2**63 - 1), (0, 2, 6, 256 * 256), (0, 3, 2, 0)]
    assert_rows_equal(nearest_embeddings(spark, odd_corpus), expected)
