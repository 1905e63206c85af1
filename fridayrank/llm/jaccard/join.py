"""Jaccard similarity self-join in Spark. No step materializes all pairs of a duplicate group.

1. Documents with identical shingle sets are deduplicated into one *set* with a copy count.
2. The inverted index generates candidate pairs of *families* that may contain a link.
3. Each family hosts its own sets and those of its smaller candidates. At a large host, most sets
   form a *core* whose pairs are never compared: the sets connected to one anchor or, when counting
   all links, the sets so close to one centre that any two are linked.
4. The remaining pairs are split into bounded chunks, and each work cell compares two chunks. Two
   sets share at most one cell, which emits only each set's link count and a spanning forest.
5. The forests are merged with connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    struct,
    unhex,
)

from fridayrank.llm.arrays import iter_text_slices
from fridayrank.llm.jaccard.anchors import join_to_anchors
from fridayrank.llm.jaccard.candidates import InvertedIndex, find_candidate_family_pairs
from fridayrank.llm.jaccard.cells import (
    assign_cells,
    assign_sets_to_hosts,
    verify_cells,
)
from fridayrank.llm.jaccard.cores import build_core_forest, mark_cores
from fridayrank.llm.jaccard.frequencies import with_frequencies
from fridayrank.llm.jaccard.prefixes import (
    ShingleOrder,
    Similarity,
    compute_family_keys,
)
from fridayrank.operators.components import connected_components
from fridayrank.operators.joins import join_skewed, join_large
from fridayrank.storage.scratch import materialize, run_with_cleanup

_MIN_BUCKETS = 256
# A posting list is hot if it could fill more than this fraction of a bucket.
_HOT_LIST_FRACTION = 1 / 8


@dataclass(frozen=True)
class Sizing:
    """Broadcast and partition sizes. They don't affect results; the defaults suit 3 GB executors.

    The top ``frequent_shingles`` shingles by frequency are broadcast, at about 50 bytes each per
    task, and any others require a join. A task holds ``bucket_entries`` index entries or two chunks
    of ``chunk_shingles`` at a time. Larger chunks reduce text replication for large families.
    """

    frequent_shingles: int = 500_000
    bucket_entries: int = 500_000
    chunk_shingles: int = 250_000


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    count_links: bool = False,
    sizing: Sizing = Sizing(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link all similar documents and return ``<id_col>, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component. Words are split on ASCII
    whitespace, with A-Z lowercased, and shingles are compared by 64-bit hashes. A text shorter than
    a shingle produces one shingle. A null, empty or blank text produces none and is never linked.
    Duplicate rows count as copies of each other. A row with a null id is included, but its id is
    never chosen to represent a component.

    ``count_links`` adds ``n_links``, the number of other rows that are directly linked. This
    requires comparing each heavily edited text in a near-duplicate group with the whole group.
    """
    link_rows = partial(
        _link_rows, docs, id_col, text_col, similarity, sizing, count_links
    )
    return run_with_cleanup(link_rows).select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("first.id", "id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    sizing: Sizing = Sizing(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, with all its columns.

    Texts without words belong to no group and are all kept. Other rows with the same id and text
    are deduplicated.
    """
    linked = run_with_cleanup(
        partial(_link_rows, docs, id_col, text_col, similarity, sizing)
    )
    duplicate_keys = materialize(
        linked.where(col("n_links") > 0)
        .groupBy("key", (col("key") == col("first.key")).alias("one_stays"))
        .count()
        .where(~col("one_stays") | (col("count") > 1))
    )
    keyed = docs.select(_row_key(id_col, text_col), struct("*").alias("row"))
    deduped = join_large(keyed, duplicate_keys, ["key"], "left_anti")
    keep_one_keys = duplicate_keys.where("one_stays")
    if not keep_one_keys.isEmpty():
        deduped = deduped.unionByName(
            keyed.join(keep_one_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _row_key(id_col: str, text_col: str) -> Column:
    """Hash the id and text into a row key that works even if the id is null or duplicated."""
    parts = [coalesce(col(name).cast("string"), lit("")) for name in (id_col, text_col)]
    return unhex(md5(concat_ws(":", *parts))).alias("key")


def _link_rows(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    similarity: Similarity,
    sizing: Sizing,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``id``, ``key``, ``size`` and ``n_links``, and its group's ``first`` row.

    Without ``count_links``, ``n_links`` only indicates whether the row has any links.
    """
    row_id = col(id_col).cast("long").alias("id")
    text = col(text_col).alias("text")
    rows = docs.select(row_id, _row_key(id_col, text_col), text)
    rows, frequent = with_frequencies(rows, similarity, sizing.frequent_shingles)
    row_metadata = materialize(
        rows.mapInArrow(
            partial(_compute_set_metadata, frequent, similarity),
            "id long, key binary, size long, digest binary, family long",
        )
    )
    sets = materialize(
        row_metadata.where(col("size") > 0)
        .groupBy("digest", "family", "size")
        .agg(
            count("*").alias("copies"),
            _min_row_identifier(col("id"), col("key")).alias("first"),
        )
    )
    n_buckets = math.ceil(
        _estimate_prefix_tokens(sets, similarity) / sizing.bucket_entries
    )
    hot_threshold = math.ceil(_HOT_LIST_FRACTION * sizing.bucket_entries)
    index = InvertedIndex(
        similarity, frequent, max(n_buckets, _MIN_BUCKETS), hot_threshold
    )
    assignments = assign_sets_to_hosts(
        rows, sets, find_candidate_family_pairs(rows.drop("id", "key"), index)
    )
    frequent.unpersist()
    if count_links:
        assignments = mark_cores(assignments, similarity, sizing.chunk_shingles)
        core_edges = build_core_forest(assignments)
    else:
        assignments, core_edges = join_to_anchors(
            assignments, similarity, sizing.chunk_shingles
        )
    verified_edges = verify_cells(
        assign_cells(assignments, sizing.chunk_shingles), similarity
    )
    groups = _build_duplicate_groups(
        sets, materialize(verified_edges.unionByName(core_edges))
    )
    return join_skewed(row_metadata, groups, "digest", "left").fillna({"n_links": 0})


def _min_row_identifier(row_id: Column, key: Column) -> Column:
    return F.min(
        struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), key.alias("key"))
    )


def _estimate_prefix_tokens(sets: DataFrame, similarity: Similarity) -> float:
    """Estimate the total number of entries in the inverted index."""
    prefix_fraction = (103 - similarity.percent) / 100
    return sets.agg(F.sum(col("size") * prefix_fraction + 2)).first()[0] or 0


def _compute_set_metadata(
    frequent: Broadcast, similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    order = ShingleOrder(*frequent.value)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            rows = batch[row_slice]
            sets = order.row_sets(rows, similarity)
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "key": rows["key"],
                    "size": sets.sizes,
                    "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
                    "family": compute_family_keys(sets, similarity),
                }
            )


def _build_duplicate_groups(sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Return ``digest, n_links`` and the group's ``first`` row per set with duplicates or links."""
    link_counts = forest.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    grouped = materialize(
        sets.withColumn("node", col("first.key"))
        .join(link_counts, "node", "left")
        .where(n_links > 0)
        .join(connected_components(forest), "node", "left")
        .select(
            "digest",
            "first",
            n_links.alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    representatives = grouped.groupBy("component").agg(F.min("first").alias("first"))
    return join_skewed(grouped.drop("first"), representatives, "component").drop(
        "component"
    )
