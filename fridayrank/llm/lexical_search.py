"""Rank all documents by exact BM25 for each query item, such as a benchmark question.

For each block of items, one pass over the texts materializes term frequency vectors restricted to
the block's vocabulary. Spark aggregates the corpus statistics from those vectors, each task
searches its partition as ``fp_tree`` trees, and only its top documents per item are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    octet_length,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fridayrank.frames import literal_frame
from fridayrank.llm.arrays import KeySet, Ragged, portions, iter_text_slices
from fridayrank.llm.fp_tree import Bm25, Items, Node, TreeSearch, build_tree
from fridayrank.llm.tasks import Batches
from fridayrank.llm.words import PUNCTUATION_TRANSLATION_TABLE, Words
from fridayrank.storage.scratch import (
    materialize,
    materialize_partitions,
    run_with_cleanup,
)

# Approximate text size of each block of items that is broadcast and searched.
BLOCK_BYTES = 4 << 20
# Approximate number of (document, term) entries per tree.
TREE_ENTRIES = 500_000

_ITEM_OVERHEAD_BYTES = 64
_RANKING_SCHEMA = "item_id long, rank int, doc_id long, score long"
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["item_no", "doc_id", "score", "item_id"], pa.int64())
)


def lexical_search(
    docs: DataFrame,
    items: DataFrame,
    k: int,
    scoring: Bm25 = Bm25(),
    *,
    block_bytes: int = BLOCK_BYTES,
    tree_entries: int = TREE_ENTRIES,
    id_col: str = "doc_id",
    item_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents for each item, as ``<item_id_col>, rank, <id_col>, score``.

    The full text is split into terms on ASCII punctuation and whitespace, with A-Z lowercased.
    Terms are compared by 64-bit hashes and weighted by their frequency in the item. Ranks start at
    1, ties go to the smaller id, and only scores above 0 are returned. Null or empty texts
    therefore never match and are excluded from the statistics. If either table is empty, the
    result has no rows.

    Duplicate items are deduplicated, but different texts with the same id are ranked separately.
    Each duplicate document counts in the statistics and is a candidate. Documents with a null id
    count but are not returned. Other columns are ignored. The documents are scanned once per
    ``block_bytes`` of items.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    text = col(text_col).alias("text")
    texts = docs.select(col(id_col).cast("long").alias("doc_id"), text)
    queries = items.select(
        col(item_id_col).cast("long").alias("item_id"), text
    ).distinct()

    def search() -> DataFrame:
        (total_bytes,) = queries.agg(
            F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)
        ).first()
        n_blocks = math.ceil((total_bytes or 1) / block_bytes)
        non_null_queries = queries.dropna(subset="text")
        rankings = [
            run_with_cleanup(
                partial(_search_block, texts, block.toArrow(), k, scoring, tree_entries)
            )
            for _, block in materialize_partitions(
                non_null_queries, xxhash64("item_id", "text"), n_blocks
            )
        ]
        return reduce(
            DataFrame.union,
            rankings,
            literal_frame(docs.sparkSession, [], _RANKING_SCHEMA),
        )

    return run_with_cleanup(search).toDF(item_id_col, "rank", id_col, "score")


@dataclass(frozen=True)
class _ItemBlock:
    """A block of items and the corpus statistics, broadcast to the search tasks."""

    item_ids: pa.Array
    items: Items
    # Each vocabulary term's rank by descending document frequency.
    places: np.ndarray
    n_docs: int
    total_length: int


def _search_block(
    texts: DataFrame, items: pa.Table, k: int, scoring: Bm25, tree_entries: int
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    item_terms = _terms(items["text"].combine_chunks())
    vocabulary = KeySet(item_terms.values)
    keys_broadcast = sc.broadcast(vocabulary.keys)
    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    vectors = materialize(
        texts.mapInArrow(partial(_build_term_vectors, keys_broadcast), schema)
    )

    n_docs, total_length = vectors.agg(count("*"), F.sum("length")).first()
    # Collects at most one row per term in the block's vocabulary.
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary.keys), np.int64)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    term_ranks = np.argsort(-doc_freqs, kind="stable").argsort()
    terms, term_freqs = _count_vocabulary_terms(item_terms, vocabulary)
    weights = term_freqs * scoring.weights(doc_freqs, n_docs)[terms.values]
    weighted_items = Items(
        np.arange(len(terms)), Ragged(term_ranks[terms.values], terms.offsets), weights
    )
    non_empty_items = weighted_items.only(np.flatnonzero(terms.sizes))
    block_broadcast = sc.broadcast(
        _ItemBlock(
            items["item_id"].combine_chunks(),
            non_empty_items,
            term_ranks,
            n_docs,
            total_length,
        )
    )

    hits = vectors.where(col("doc_id").isNotNull() & (size("terms") > 0)).mapInArrow(
        partial(_search_trees, block_broadcast, k, scoring, tree_entries),
        from_arrow_schema(_HITS_SCHEMA),
    )
    rank = row_number().over(
        Window.partitionBy("item_no").orderBy(desc("score"), "doc_id")
    )
    ranking = hits.select("item_id", rank.alias("rank"), "doc_id", "score")
    ranking = materialize(ranking.where(col("rank") <= k))
    keys_broadcast.unpersist()
    block_broadcast.unpersist()
    return ranking


def _terms(texts: pa.Array) -> Ragged:
    return Words.of(texts, PUNCTUATION_TRANSLATION_TABLE).hashes()


def _count_vocabulary_terms(
    terms: Ragged, vocabulary: KeySet
) -> tuple[Ragged, np.ndarray]:
    """Return the ids of the vocabulary terms in each text, and their term frequencies."""
    positions, term_ids = vocabulary.find(terms.values)
    row_indices = Ragged(term_ids, positions.searchsorted(terms.offsets)).owners
    pairs, counts = np.unique(row_indices << 32 | term_ids, return_counts=True)
    offsets = pairs.searchsorted(np.arange(len(terms) + 1) << 32)
    return Ragged(pairs.astype(np.int32), offsets), counts


def _build_term_vectors(keys: Broadcast, batches: Batches) -> Batches:
    """Yield the document length and vocabulary term frequencies of each text that has terms."""
    vocabulary = KeySet(keys.value)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            terms = _terms(batch["text"][row_slice])
            term_ids, counts = _count_vocabulary_terms(terms, vocabulary)
            columns = {
                "doc_id": batch["doc_id"][row_slice],
                "length": terms.sizes,
                "terms": term_ids.to_arrow(),
                "counts": Ragged(counts.astype(np.int32), term_ids.offsets).to_arrow(),
            }
            yield pa.record_batch(columns).filter(terms.sizes > 0)


def _search_trees(
    shared: Broadcast, k: int, scoring: Bm25, tree_entries: int, batches: Batches
) -> Batches:
    block = shared.value
    searcher = TreeSearch(block.items, len(block.places), k, scoring)
    for batch in batches:
        for row_slice in portions(np.diff(batch["terms"].offsets), tree_entries):
            searcher.search(
                build_tree(
                    list(_iter_document_leaves(batch[row_slice], block, scoring))
                )
            )
    hits = np.array(list(searcher.results()), np.int64).reshape(-1, 3).T
    yield pa.record_batch([*hits, block.item_ids.take(hits[0])], schema=_HITS_SCHEMA)


def _iter_document_leaves(
    vectors: pa.RecordBatch, block: _ItemBlock, scoring: Bm25
) -> Iterator[Node]:
    """Yield a leaf node per term vector, with terms sorted by descending document frequency."""
    terms = Ragged.from_arrow(vectors["terms"])
    term_ranks = block.places[terms.values]
    order = np.argsort(terms.owners << 32 | term_ranks)
    term_ranks = term_ranks[order]
    counts = Ragged.from_arrow(vectors["counts"]).values[order].astype(int)
    ids = vectors["doc_id"].to_pylist()
    lengths = vectors["length"].to_pylist()
    for doc_id, length, (start, end) in zip(
        ids, lengths, pairwise(terms.offsets), strict=True
    ):
        norm = scoring.norm(length, block.n_docs, block.total_length)
        yield Node(term_ranks[start:end], counts[start:end], norm, doc_id)
