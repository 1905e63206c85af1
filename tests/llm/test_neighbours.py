import hashlib
from random import Random

import pytest
from pyspark.sql.functions import lit

from fridayrank.llm.jobs import read_table
from fridayrank.llm.neighbours import build_similarity_report, with_next_text
from tests.compare import assert_rows_equal
from tests.llm.made_up import DOCS_SCHEMA, make_edge_case_tables, generate_text


def add_ring_successors(rows):
    sorted_rows = sorted(
        (doc_id is not None, doc_id, text or "") for doc_id, text, *_ in rows
    )
    successors = sorted_rows[1:] + sorted_rows[:1]
    return [
        (*row[1:], successor[2])
        for row, successor in zip(sorted_rows, successors, strict=True)
    ]


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_next_text_crosses_partition_boundaries(frame, many_partitions, count):
    rows = [
        (doc_id, str(doc_id))
        for doc_id in Random(0).sample(range(-(2**60), 2**60), count)
    ]
    assert_rows_equal(
        with_next_text(frame(rows, DOCS_SCHEMA)), add_ring_successors(rows)
    )


def test_next_text_handles_edge_case_rows_and_column_collisions(spark, odd_corpus):
    docs = with_next_text(read_table(spark, odd_corpus, "documents"))
    assert_rows_equal(docs, add_ring_successors(make_edge_case_tables()["documents"]))


def test_report_reads_long_texts_in_full_and_treats_null_as_empty(frame):
    a, b, c = (generate_text(Random(seed), 100_000) for seed in range(3))
    rows = [(1, f"{a} {b}", f"{a} {c}", c), (2, None, None, ""), (2, None, None, "")]
    docs = frame(rows, f"{DOCS_SCHEMA}, edited string, next_text string")
    colliding_columns = dict.fromkeys(
        ["own", "of_next", "n_chars", "fingerprint"], lit("x")
    )
    long_row, *empty_rows = sorted(
        build_similarity_report(docs.withColumns(colliding_columns)).collect()
    )
    assert long_row[:3] == (
        1,
        len(rows[0][1]),
        hashlib.sha256(rows[0][2].encode()).hexdigest(),
    )
    assert (long_row.near_edited, long_row.near_next) == pytest.approx(
        (1 / 3, 0), abs=0.08
    )
    assert (
        empty_rows
        == [(2, 0, hashlib.sha256().hexdigest(), "0" * 256, "0" * 256, 1, 1)] * 2
    )
