"""Test jobs and stages on edge-case and empty tables, and the full pipeline on synthetic data."""

import os
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from fridayrank.llm import __main__ as command_line
from fridayrank.llm import jobs, stages
from fridayrank.storage.table import Table
from tests.compare import assert_rows_equal, values
from tests.llm import plain_pseudonyms
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    INSULTS,
    edited,
    make_edge_case_tables,
    generate_text,
    write_corpus,
)
from tests.llm.test_mixing import compute_expected_copies, seeded_hash

pytestmark = pytest.mark.filterwarnings(f"ignore:Set {jobs.PSEUDONYM_KEY_CONF}")

EMAIL_ADDRESS = "jo.doe@example.com"
ROW_WISE_JOBS = [
    jobs.license_report,
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.document_fingerprints,
    jobs.quality_scores,
    jobs.pseudonymized_documents,
    jobs.token_digests,
    jobs.collapsed_documents,
]
OTHER_JOBS = [
    jobs.nearest_embeddings,
    jobs.embedding_duplicates,
    jobs.benchmark_matches,
    jobs.source_mixture,
    jobs.archive_pages,
    run,
]


@pytest.mark.parametrize(
    "job", ROW_WISE_JOBS + OTHER_JOBS, ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", ROW_WISE_JOBS, ids=lambda job: job.__name__)
def test_row_wise_jobs_return_one_result_per_edge_case_row(spark, odd_corpus, job):
    result = job(spark, odd_corpus).toPandas()
    assert len(result) == len(make_edge_case_tables()["documents"])
    computed = result.dropna(subset="doc_id").drop(columns="text", errors="ignore")
    assert computed.notna().all(axis=None)
    assert "score" not in result or result["score"].between(0, 1).all()


def test_jobs_handle_invalid_utf8(spark, tmp_path):
    # The text deliberately contains invalid UTF-8 bytes.
    text = "concat('All rights reserved. 7 ', CAST(X'FFC3' AS STRING), ' ', id % 2)"
    columns = ["id AS doc_id", "id AS page_id", "id % 2 AS toxic", "id % 2 AS quality"]
    df = spark.range(0, 20, 1, 1).selectExpr(
        *columns, "'u' url", f"{text} text", f"{text} html"
    )
    for name in ("documents", "labels", "pages"):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (*ROW_WISE_JOBS, jobs.archive_pages):
        assert len(job(spark, str(tmp_path)).collect()) == 20


def make_pipeline_documents():
    """Return the edge-case documents plus rows that exercise every pipeline stage."""
    documents = make_edge_case_tables()["documents"]
    long_text = max((row[1] or "" for row in documents), key=len)
    texts = [f"you nitwit {n}" for n in range(40)] + [
        f"you friend {n}" for n in range(99)
    ]
    texts += [
        f"{long_text} nitwit",
        f"{long_text} too",
        f"{'é' * 200_000} {EMAIL_ADDRESS}",
    ]
    documents += [(n, text, "en", "s1", len(text)) for n, text in enumerate(texts, 100)]
    return [
        *documents,
        (None, "nitwit", *[None] * 3),
        (300, EMAIL_ADDRESS, *[None] * 3),
        documents[-4],
    ]


@pytest.fixture(scope="module")
def eventful_corpus(tmp_path_factory):
    labels = [(n, None, int(n < 140)) for n in range(100, 239)] + [
        (None, 1, 1),
        (100, None, None),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(jobs.PSEUDONYM_KEY_ENV_VAR, plain_pseudonyms.SECRET_KEY)
        corpus_dir = tmp_path_factory.mktemp("eventful")
        yield write_corpus(
            corpus_dir, documents=make_pipeline_documents(), labels=labels
        )


def without_insults(rows):
    return [row for row in rows if "nitwit" not in (row[1] or "")]


def without_copies(rows):
    """Deduplicate non-blank texts by prefix, which identifies near duplicates in this corpus."""
    non_blank_rows = sorted(
        (r for r in rows if (r[1] or "").split()), key=lambda row: -(row[0] or 0)
    )
    return [
        *{row[1][:999]: row for row in non_blank_rows}.values(),
        *(r for r in rows if r not in non_blank_rows),
    ]


def with_pseudonyms(rows):
    pseudonym = plain_pseudonyms.email(EMAIL_ADDRESS)
    return [
        (n, text and text.replace(EMAIL_ADDRESS, pseudonym), *rest)
        for n, text, *rest in rows
    ]


def mixed(rows):
    counts = compute_expected_copies([(row[3], row[0]) for row in rows])
    return [row for row, count in zip(rows, counts, strict=True) for _ in range(count)]


def encoded(rows):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER_FILE}"
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for (n, text, _, source, _), count in Counter(rows).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield from (
            (n, source, c, seeded_hash(source, n, c), ids, len(ids))
            for c in range(count)
        )


REFERENCE_STAGES = [without_insults, without_copies, with_pseudonyms, mixed, encoded]


@pytest.mark.parametrize("number", range(len(STAGES)), ids=list(dict(STAGES)))
def test_stage_matches_reference_on_edge_cases(spark, eventful_corpus, number):
    docs = jobs.read_table(spark, eventful_corpus, "documents")
    result = STAGES[number][1](spark, docs, eventful_corpus)
    expected = list(REFERENCE_STAGES[number](make_pipeline_documents()))
    if number < len(STAGES) - 1:
        assert result.dtypes == docs.dtypes and Counter(expected) != Counter(
            make_pipeline_documents()
        )
        expected = [(*row, *COLLIDING_COLUMN_NAMES) for row in expected]
    assert_rows_equal(result, expected)


def test_pipeline_runs_with_only_required_columns(spark, eventful_corpus, tmp_path):
    for name, columns in (
        ("documents", ["doc_id", "text", "source"]),
        ("labels", ["*"]),
    ):
        df = jobs.read_table(spark, eventful_corpus, name).select(*columns)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = make_pipeline_documents()
    for stage in REFERENCE_STAGES:
        expected = list(stage(expected))
    assert_rows_equal(run(spark, str(tmp_path)), expected)


def test_source_mixture_handles_edge_cases(spark, odd_corpus):
    mixture = jobs.source_mixture(spark, odd_corpus)
    assert_rows_equal(
        mixture.select(mixture.columns[:5]), mixed(make_edge_case_tables()["documents"])
    )


def test_cli_writes_job_files_and_result_table(
    spark, odd_corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["archive_pages", "--input", odd_corpus, "--output", str(tmp_path)]
    )
    assert Table(spark, f"{tmp_path}/archive_pages").read().count() == len(
        make_edge_case_tables()["pages"]
    )
    assert list(tmp_path.glob("warc/*.warc.gz"))


def test_each_stage_receives_previous_stage_output(spark, tmp_path):
    rng = Random(4)
    clean = [f"{generate_text(rng, 120)} mail jo{n}@example.com" for n in range(300)]
    toxic = [f"{generate_text(rng, 120)} {INSULTS[n % 3]}" for n in range(60)]
    duplicates = [edited(rng, text, n % 2) for n, text in enumerate(clean[:40])]
    texts = list(enumerate(clean + toxic + duplicates))
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "en", "web" if n % 10 else "books", len(text))
            for n, text in texts
        ],
        labels=[(n, 1, int(text in toxic)) for n, text in texts if n % 4],
    )
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def stage_spy(spark, docs, input_dir):
            stage_inputs[name] = sorted(
                docs.select("doc_id", "text", "source").collect()
            )
            return stage(spark, docs, input_dir)

        return name, stage_spy

    tokens_df = stages.run_stages(
        spark, [spy_on_stage(*entry) for entry in STAGES], corpus_dir
    )
    assert [row.text for row in stage_inputs["near_duplicates"]] == clean + duplicates
    assert [row.text for row in stage_inputs["pseudonyms"]] == clean
    assert not {row.text for row in stage_inputs["source_mixing"]} & set(clean)
    assert set(stage_inputs["bpe_encoding"]) < set(stage_inputs["source_mixing"])
    assert values(tokens_df, "doc_id", "doc_id") == [
        row.doc_id for row in stage_inputs["bpe_encoding"]
    ]
    books_fraction = tokens_df.agg(avg((col("source") == "books").cast("int"))).first()[
        0
    ]
    assert books_fraction == pytest.approx(0.25, abs=0.07)
