from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_distinct,
    lit,
    when,
)

from fridayrank.llm.arrays import Ragged, find_component_roots
from fridayrank.llm.jaccard import (
    Similarity,
    Sizing,
    drop_near_duplicates,
    index,
    jaccard_join,
)
from fridayrank.llm.jaccard.answers import compute_intersection_sizes
from fridayrank.llm.jaccard.candidates import (
    InvertedIndex,
    find_candidate_family_pairs,
    split_hot_lists,
)
from fridayrank.llm.jaccard.cells import assign_cells, verify_cells
from fridayrank.llm.jaccard.cores import (
    compute_centre,
    build_core_forest,
    mark_cores,
    is_near_centre,
)
from fridayrank.llm.jaccard.frequencies import with_frequencies
from fridayrank.llm.jaccard.prefixes import ShingleOrder, compute_family_keys
from fridayrank.llm.jobs import near_duplicate_groups
from fridayrank.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from fridayrank.llm.words import hash_text_shingles
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.made_up import DOCS_SCHEMA, edited, generate_text, words


def make_shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))
    } - {()}


def find_similar_pairs(texts, similarity):
    sets = [make_shingle_set(text, similarity.shingle_words) for text in texts]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def brute_force_groups(texts, similarity):
    pairs, groups = find_similar_pairs(texts, similarity), list(range(len(texts)))
    for pair in pairs:
        min_id, max_id = sorted(groups[doc_id] for doc_id in pair)
        groups = (
            [min_id if group == max_id else group for group in groups]
            if min_id < max_id
            else groups
        )
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    sizes = [len(make_shingle_set(text, similarity.shingle_words)) for text in texts]
    return [(n, sizes[n], groups[n], link_counts[n]) for n in range(len(texts))]


def assert_both_methods_match_brute_force(frame, texts, similarity, sizing):
    docs = frame(list(enumerate(texts)), DOCS_SCHEMA)
    expected = brute_force_groups(texts, similarity)
    assert_rows_equal(
        jaccard_join(docs, similarity, count_links=True, sizing=sizing), expected
    )
    assert_rows_equal(
        jaccard_join(docs, similarity, sizing=sizing), [row[:3] for row in expected]
    )


def make_near_duplicate_corpus(seed):
    """Generate borderline near duplicates, edit chains, exact duplicates and shared passages."""
    rng = Random(seed)
    passage = generate_text(rng, 70)
    texts = [None, "", " ", "a", "A", "a b", "a  b\n"]
    for _ in range(8):
        revision = base = generate_text(rng, rng.randrange(30, 200))
        for _ in range(rng.randrange(12)):
            revision = edited(rng, revision, 2)
            texts += [revision, edited(rng, base, rng.randrange(6))]
    texts += [f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(60)]
    texts += [" ".join(words(rng, rng.randrange(1, 12), 2)) for _ in range(30)]
    rng.shuffle(texts)
    return texts


def build_ordered_shingle_sets(texts, similarity):
    text_array = pa.array(texts, pa.string())
    shingles = (
        hash_text_shingles(text_array, similarity.shingle_words).distinct().values
    )
    shingles, counts = np.unique(shingles, return_counts=True)
    return ShingleOrder(shingles[counts > 3], counts[counts > 3]).sets(
        text_array, similarity
    )


def find_candidate_pairs(sets, similarity):
    cooccurrences, thresholds = Counter(), {}
    for packed in index.pack_buckets(*index.build_prefix_entries(sets, similarity), 7)[
        "entries"
    ]:
        for batch in index.count_family_cooccurrences(
            index.unpack_entries([packed]), similarity
        ):
            for a, b, count, threshold in zip(*batch.to_pydict().values(), strict=True):
                cooccurrences[a, b] += count
                thresholds[a, b] = min(threshold, thresholds.get((a, b), threshold))
    return {pair for pair in cooccurrences if cooccurrences[pair] >= thresholds[pair]}


@settings(max_examples=25)
@given(st.integers(0, 9999), st.integers(1, 100), st.integers(1, 5))
def test_index_has_no_false_negatives(seed, percent, width):
    texts = make_near_duplicate_corpus(seed)
    similarity = Similarity(percent, width)
    sets = build_ordered_shingle_sets(texts, similarity)
    family_keys = compute_family_keys(sets, similarity).tolist()
    similar_pairs = {
        tuple(sorted((family_keys[i], family_keys[j])))
        for i, j in find_similar_pairs(texts, similarity)
    }
    assert {(a, b) for a, b in similar_pairs if a != b} <= find_candidate_pairs(
        sets, similarity
    )


@pytest.mark.parametrize("hot_from", [1, 4, 16])
def test_splitting_hot_posting_lists_preserves_candidate_pairs(frame, hot_from):
    corpus = make_near_duplicate_corpus(hot_from)
    similarity = Similarity()
    texts_df = frame([(text,) for text in corpus], "text string")
    _, frequent_shingles = with_frequencies(texts_df, similarity, 10_000)
    sets = ShingleOrder(*frequent_shingles.value).sets(pa.array(corpus), similarity)
    family_keys = compute_family_keys(sets, similarity).tolist()
    similar_pairs = {
        tuple(sorted((family_keys[i], family_keys[j])))
        for i, j in find_similar_pairs(corpus, similarity)
    }
    inverted_index = InvertedIndex(similarity, frequent_shingles, 5, hot_from)
    candidates = set(find_candidate_family_pairs(texts_df, inverted_index).collect())
    assert (
        set()
        < {(a, b) for a, b in similar_pairs if a != b}
        <= find_candidate_pairs(sets, similarity)
        <= candidates
    )


def test_hot_posting_list_splits_have_bounded_size(frame):
    # The shared word is last in each indexed prefix, and every set has a unique size.
    corpus = [
        " ".join(["shared", *(f"{n}-{i}" for i in range(n))]) for n in range(1, 50)
    ]
    texts_df = frame([(text,) for text in corpus], "text string")
    similarity = Similarity(1, 1)
    _, frequent_shingles = with_frequencies(texts_df, similarity, 10)
    parts = split_hot_lists(
        texts_df, InvertedIndex(similarity, frequent_shingles, 5, 8)
    )
    members = [
        set(row[1]) for row in parts.groupBy("part").agg(collect_list("size")).collect()
    ]
    assert max(map(len, members)) < 3 * 8
    assert all(
        any({*pair} <= part for part in members)
        for pair in combinations(range(2, 51), 2)
    )


def test_shingle_order_is_independent_of_broadcast_limit(frame):
    rows = [(b"%d" % n, text) for n, text in enumerate(make_near_duplicate_corpus(1))]
    texts_df = frame(rows, "key binary, text string")

    def get_ordered_shingles(broadcast_limit):
        annotated_df, frequent_shingles = with_frequencies(
            texts_df, Similarity(), broadcast_limit
        )
        (batch,) = annotated_df.toArrow().sort_by("key").combine_chunks().to_batches()
        assert ("frequent" in annotated_df.columns) == (
            len(frequent_shingles.value[0]) == broadcast_limit
        )
        return (
            ShingleOrder(*frequent_shingles.value)
            .row_sets(batch[3:], Similarity())
            .values.tolist()
        )

    assert (
        get_ordered_shingles(0)
        == get_ordered_shingles(20)
        == get_ordered_shingles(10_000)
    )


@pytest.mark.parametrize("own_words", [25, 100, 400])
def test_shared_passage_produces_no_candidates(own_words):
    rng = Random(own_words)
    passage = generate_text(rng, 100)
    sets = build_ordered_shingle_sets(
        [f"{passage} {generate_text(rng, own_words)}" for _ in range(300)], Similarity()
    )
    assert len(set(compute_family_keys(sets, Similarity()))) > 290
    assert not find_candidate_pairs(sets, Similarity())


def test_near_duplicates_map_to_few_family_keys():
    rng = Random(5)
    base = generate_text(rng, 200)
    sets = build_ordered_shingle_sets(
        [edited(rng, base, 3) for _ in range(2000)], Similarity()
    )
    assert len(set(compute_family_keys(sets, Similarity()))) < 10


SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=8
)


@given(SETS_STRATEGY, SETS_STRATEGY)
def test_intersection_sizes_are_exact(left_sets, right_sets):
    def to_ragged(sets):
        return Ragged.from_arrow(pa.array(map(sorted, sets), pa.list_(pa.uint64())))

    expected = [[len(left & right) for right in right_sets] for left in left_sets]
    assert (
        compute_intersection_sizes(to_ragged(left_sets), to_ragged(right_sets)).tolist()
        == expected
    )


def test_component_roots_resolve_transitive_links():
    assert find_component_roots(
        6, np.array([5, 3, 4]), np.array([3, 4, 1])
    ).tolist() == [0, 1, 2, 1, 1, 1]


@pytest.mark.parametrize(
    ("similarity", "sizing"),
    [(Similarity(), Sizing()), (Similarity(60, 3), Sizing(90, 40, 1500))],
)
def test_join_matches_brute_force_regardless_of_sizing(
    frame, many_partitions, similarity, sizing
):
    texts = make_near_duplicate_corpus(sizing.chunk_shingles)
    assert_both_methods_match_brute_force(frame, texts, similarity, sizing)


@settings(max_examples=50)
@given(st.integers(0, 9999), st.integers(1, 100), st.integers(1, 5))
def test_sets_near_same_centre_are_pairwise_similar(seed, percent, width):
    rng = Random(seed)
    similarity = Similarity(percent, width)
    base = generate_text(rng, rng.randrange(10, 120))
    texts = pa.array([edited(rng, base, rng.randrange(6)) for _ in range(25)])
    centre = compute_centre(texts[: rng.randrange(1, 25)], similarity).tobytes()
    core_indices = np.flatnonzero(
        is_near_centre(texts, pa.array([centre] * len(texts)), similarity)
    )
    assert set(combinations(core_indices.tolist(), 2)) <= set(
        find_similar_pairs(texts.to_pylist(), similarity)
    )


def test_join_matches_brute_force_for_core_and_non_core_texts(frame, many_partitions):
    rng = Random(7)
    base = generate_text(rng, 120)
    texts = [edited(rng, base, rng.choice([0, 1, 1, 1, 2, 3, 5])) for _ in range(400)]
    texts += texts[:40]
    assert_both_methods_match_brute_force(
        frame, texts, Similarity(), Sizing(chunk_shingles=4000)
    )


@pytest.mark.parametrize(("changed", "originals"), [(5, 0), (8, 1)])
def test_shuffle_size_scales_linearly_with_near_duplicates(
    frame, monkeypatch, changed, originals
):
    rng, shuffle_row_counts = Random(9), Counter()
    base = words(rng, 300)

    def make_near_duplicate():
        replacements = dict(
            zip(rng.sample(range(300), changed), words(rng, changed), strict=True)
        )
        return " ".join(replacements.get(pos, word) for pos, word in enumerate(base))

    def verify_cells_spy(cells, similarity):
        shuffle_row_counts[n_docs] += cells.count()
        return verify_cells(cells, similarity)

    for module in ("anchors", "join"):
        monkeypatch.setattr(
            f"fridayrank.llm.jaccard.{module}.verify_cells", verify_cells_spy
        )
    for n_docs in (3000, 6000):
        texts = [make_near_duplicate() for _ in range(n_docs)] + [
            " ".join(base)
        ] * originals
        groups = jaccard_join(frame(list(enumerate(texts)), DOCS_SCHEMA))
        assert_rows_equal(groups.groupBy("component_id").count(), [(0, len(texts))])
    assert all(n_rows < 1.5 * n_docs for n_docs, n_rows in shuffle_row_counts.items())


def test_core_links_are_counted_without_pairwise_comparison(spark):
    assignments_df = spark.range(3000).select(
        lit(1).cast("long").alias("host"),
        lit(3000 * 350).alias("host_weight"),
        col("id").cast("string").cast("binary").alias("key"),
        concat_ws(" ", lit(generate_text(Random(1), 100)), "id").alias("text"),
        lit(2).alias("copies"),
        lit(350).alias("weight"),
        (col("id") < 2500).alias("at_home"),
    )
    marked_df = mark_cores(assignments_df, Similarity(), 10_000)
    assert assign_cells(marked_df, 10_000).isEmpty()
    assert_rows_equal(
        build_core_forest(marked_df).groupBy("links").count(),
        [(5998, 2500), (5000, 500)],
    )


def test_join_handles_skew_from_near_duplicates(spark):
    shared_passage = when(col("id") % 3 == 0, generate_text(Random(3), 60))
    text = concat_ws(" ", shared_passage, "id").alias("text")
    docs = spark.range(90_000).select(col("id").alias("doc_id"), text)
    groups = jaccard_join(docs, count_links=True)
    sizes = groups.groupBy("n_links").agg(F.count("*"), count_distinct("component_id"))
    assert_rows_equal(sizes, [(0, 60_000, 60_000), (29_999, 30_000, 1)])


def test_join_handles_skew_from_exact_duplicates(spark):
    text = "if(id % 3 = 0, 'one and the same text', concat('text number ', id)) AS text"
    groups = jaccard_join(
        spark.range(210_000).selectExpr("id AS doc_id", text), count_links=True
    )
    sizes = groups.groupBy("n_links").agg(F.count("*"), count_distinct("component_id"))
    assert_rows_equal(sizes, [(0, 140_000, 140_000), (69_999, 70_000, 1)])


def test_join_is_correct_after_task_retries(frame):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    texts = make_near_duplicate_corpus(0)
    docs = (
        frame(list(enumerate(texts)), DOCS_SCHEMA)
        .coalesce(2)
        .mapInArrow(fail_first_attempt, DOCS_SCHEMA)
    )
    assert_rows_equal(
        jaccard_join(docs, count_links=True), brute_force_groups(texts, Similarity())
    )


def test_join_uses_inclusive_threshold_and_handles_edge_cases(frame):
    rows = [
        *[(1, "a b c d e f g"), (2, "A B C D E F G H"), (3, "a b c d e f g x y")],
        *[(4, None), (5, ""), (6, "É"), (7, "é")],
        *[(8, "twice"), (8, "twice"), (8, "other"), (None, "twice"), (None, "alone")],
    ]
    docs = frame(
        [(*row, "x", "y") for row in rows], f"{DOCS_SCHEMA}, key string, row string"
    )
    expected = [
        *[(1, 3, 1, 1), (2, 4, 1, 1), (3, 5, 3, 0)],
        *[(4, 0, 4, 0), (5, 0, 5, 0), (6, 1, 6, 0), (7, 1, 7, 0)],
        *[
            (8, 1, 8, 2),
            (8, 1, 8, 2),
            (8, 1, 8, 0),
            (None, 1, 8, 2),
            (None, 1, None, 0),
        ],
    ]
    assert_rows_equal(jaccard_join(docs, count_links=True), expected)
    deduplicated_rows = set(rows) - {(2, "A B C D E F G H"), (None, "twice")}
    assert_rows_equal(
        drop_near_duplicates(docs), [(*row, "x", "y") for row in deduplicated_rows]
    )


def test_near_duplicate_groups_matches_reference_sql(spark, sample_dir):
    result = near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result, NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
