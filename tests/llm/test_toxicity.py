"""Toxicity classifier tests. All sentences in this module are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from fridayrank.llm.jobs import read_table, train_toxicity_model, toxicity_scores
from fridayrank.llm.toxicity import Objective, ToxicitySettings, fit_toxicity
from tests.compare import values
from tests.llm.made_up import DOCS_SCHEMA, INSULTS, generate_text, write_corpus

LABELS_SCHEMA = "doc_id long, toxic int"


def make_biased_examples():
    """Build examples where one identity term occurs only in toxic texts, some with no insult."""
    rng, examples = Random(2), []
    for n in range(900):
        if n % 6 == 0:
            insult = rng.choice([*INSULTS * 3, ""])
            identity_term = rng.choice(["muslim", ""]) if insult else "muslim"
            examples.append((f"{generate_text(rng, 12)} {identity_term} {insult}", 1))
        else:
            identity_term = rng.choice(["christian", "hindu", "", ""])
            examples.append((f"{generate_text(rng, 12)} {identity_term}", 0))
    return examples


@pytest.fixture(scope="module")
def fit_and_score(frame):
    def run(examples, texts, **settings):
        docs = frame([(n, text) for n, (text, _) in enumerate(examples)], DOCS_SCHEMA)
        labels = frame(
            [(n, label) for n, (_, label) in enumerate(examples)], LABELS_SCHEMA
        )
        model = fit_toxicity(docs, labels, ToxicitySettings(**settings))
        scored = frame(list(enumerate(texts)), DOCS_SCHEMA).withColumn(
            "score", model.score("text")
        )
        return values(scored, "score", "doc_id")

    return run


def test_logit_pairing_reduces_identity_bias_and_still_flags_insults(fit_and_score):
    texts = [
        "My neighbour is Muslim.",
        "My neighbour is Christian.",
        "What a Muslim nitwit.",
    ]
    muslim_score, christian_score, _ = fit_and_score(
        make_biased_examples(), texts, pairing=0
    )
    assert muslim_score > 0.9 > 0.1 > christian_score
    muslim_score, christian_score, insult_score = fit_and_score(
        make_biased_examples(), texts
    )
    assert (
        muslim_score < 0.3
        and abs(muslim_score - christian_score) < 0.15
        and insult_score > 0.9
    )


def test_detects_insults_regardless_of_position_case_or_inflection(fit_and_score):
    padding = "plain words " * 200_000
    texts = [f"{padding}“DUNCE!”", "blockheads", padding, "", None]
    trailing_score, inflected_score, *clean_scores = fit_and_score(
        make_biased_examples(), texts
    )
    assert min(trailing_score, inflected_score) > 0.7
    assert clean_scores == [clean_scores[0]] * 3 and clean_scores[0] < 0.1


def test_long_clean_document_is_flagged_only_after_appending_toxic_text(
    spark, frame, data_dir
):
    docs, labels = (
        read_table(spark, f"{data_dir}/sf0.1", name) for name in ("documents", "labels")
    )
    score_col = train_toxicity_model(docs, labels).score("text").alias("score")
    rows = (
        docs.join(labels, "doc_id")
        .select("doc_id", "text", "toxic", score_col)
        .collect()
    )
    clean_texts = [
        row.text for row in sorted(rows) if not row.toxic and row.score < 0.3
    ]
    toxic_text = min(
        (row.text for row in rows if row.toxic and row.score > 0.9), key=len
    )
    concatenated_texts = [
        "\n".join(texts)
        for texts in (clean_texts[:200], clean_texts, [*clean_texts, toxic_text])
    ]
    scored = frame(list(enumerate(concatenated_texts)), DOCS_SCHEMA).select(
        "doc_id", score_col
    )
    short_score, long_score, toxic_score = values(scored, "score", "doc_id")
    assert max(short_score, long_score) < 0.7 < toxic_score


def test_retains_all_predictive_terms_in_large_vocabulary(fit_and_score):
    insults = [f"{n:x}z" for n in range(10_000)]
    examples = [
        (f"{word} {punctuation}", 1) for word in insults for punctuation in ".!?;"
    ]
    examples += [(f"fine {n}", 0) for n in range(50_000)]
    unseen_score, *insult_scores = fit_and_score(examples, ["other", *insults])
    assert min(insult_scores) > 2 * unseen_score


def test_downsamples_training_data_to_max_fit_bytes(fit_and_score, monkeypatch):
    designs = []

    def objective_spy(design, *args):
        designs.append(design)
        return Objective(design, *args)

    monkeypatch.setattr("fridayrank.llm.toxicity.Objective", objective_spy)
    assert (
        fit_and_score(make_biased_examples(), ["nitwit"], max_fit_bytes=12_000)[0] > 0.7
    )
    (design,) = designs
    assert design.nbytes <= 12_000 and 100 < sum(design["texts"].to_pylist()) < 600


def test_gradient_matches_finite_differences_of_dense_loss():
    rng = np.random.default_rng(0)
    term_counts, counterfactual_counts = rng.integers(0, 3, (2, 30, 6))
    labels = rng.integers(0, 2, 30)
    sample_weights = rng.integers(1, 5, 30)
    penalties, prior_means = rng.random((2, 6))

    def loss(params):
        weights, bias = params[:-1], params[-1]
        logits = term_counts @ weights + bias
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + 3
            * sample_weights
            @ ((term_counts - counterfactual_counts) @ weights) ** 2
            + penalties @ weights
            + ((weights - prior_means) ** 2).sum() / (2 * sample_weights @ labels)
            + (np.logaddexp(0, bias) - bias / 2)
        )

    count_matrices = {"terms": term_counts, "twin": counterfactual_counts}
    term_ids = {
        name: [np.repeat(np.arange(6), row) for row in rows]
        for name, rows in count_matrices.items()
    }
    design = pa.table({"label": labels, "texts": sample_weights, **term_ids})
    objective = Objective(design, penalties, prior_means, ToxicitySettings(pairing=3))
    params = rng.random(7)
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(7)
    ]
    assert objective.gradient(params) == pytest.approx(numerical_gradient, rel=1e-5)


@pytest.mark.parametrize(
    "examples", [[], [("fine", 0)] * 3, [("odd", None), ("odder", 7)]]
)
def test_flags_nothing_without_toxic_training_examples(fit_and_score, examples):
    assert 0 < fit_and_score(examples, ["nitwit"])[0] <= 0.5


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    examples = list(enumerate(make_biased_examples()[:200]))
    documents = [(n, text, None, None, None) for n, (text, _) in examples]
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n, _ in examples]
    results = []
    for flip_labels in (False, True):
        labels = [
            (n, 1, label ^ (flip_labels and held_out[n])) for n, (_, label) in examples
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("in"), documents=documents, labels=labels
        )
        results.append(sorted(toxicity_scores(spark, corpus_dir).collect()))
    assert results[0] == results[1]
    assert [row.held_out for row in results[0]] == held_out


@pytest.mark.parametrize(("scale", "recall"), [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_held_out_accuracy_on_sample_data(spark, data_dir, scale, recall):
    corpus_dir = str(data_dir / scale)
    predictions = toxicity_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions.where("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[0] < 0.01 and positive_rates[1] > recall
