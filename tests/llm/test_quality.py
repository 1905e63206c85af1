import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from fridayrank.llm.jobs import quality_scores, read_table
from fridayrank.llm.quality import STATISTICS, document_statistics, fit_quality
from tests.compare import values
from tests.llm.made_up import DOCS_SCHEMA, generate_text, write_corpus

EXAMPLES_SCHEMA = "id int, statistics array<double>, label int"
NUM_STATISTICS = len(STATISTICS)


def test_scores_match_regularized_gaussian_posterior(frame):
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1], [100, 300])
    features = (
        rng.normal(size=(400, NUM_STATISTICS)) * np.where(labels, 1, 1.5)[:, None]
    )
    rows = zip(range(400), features.tolist(), labels.tolist(), strict=True)
    examples = frame(
        [*rows, (400, None, 1), (401, [9.0] * NUM_STATISTICS, None)], EXAMPLES_SCHEMA
    ).repartition(3)
    model = fit_quality(examples, pooling=0.2, shrinkage=0.1)

    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    joint_densities = []
    for label, prior in enumerate((101, 301)):
        blended_cov = (
            0.8 * class_covs[label] + 0.2 * (class_covs[0] + 3 * class_covs[1]) / 4
        )
        covariance = 0.9 * blended_cov + 0.1 * np.diag(features.var(axis=0))
        centered = features - features[labels == label].mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        joint_densities.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scored = examples.where("id < 400").withColumn("score", model.score("statistics"))
    assert values(scored, "score", "id") == pytest.approx(
        joint_densities[1] / sum(joint_densities), abs=1e-4
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 1, 1], 0.6)]
)
def test_score_equals_prior_for_missing_classes_and_constant_statistics(
    frame, labels, score
):
    model = fit_quality(
        frame([(0, [1.0] * NUM_STATISTICS, label) for label in labels], EXAMPLES_SCHEMA)
    )
    scored = frame([(0, [1.0] * NUM_STATISTICS, None)], EXAMPLES_SCHEMA).select(
        model.score("statistics")
    )
    assert scored.first()[0] == pytest.approx(score)


def test_statistics_cover_full_text_and_are_finite(frame):
    texts = [None, "", "AB 12\nAB 12", "word " * 400_000 + "!" * 2_000_000]
    docs = frame(list(enumerate(texts)), DOCS_SCHEMA).withColumn(
        "x", document_statistics("text")
    )
    null_stats, empty_stats, short_stats, long_stats = (
        dict(zip(STATISTICS, row, strict=True)) for row in values(docs, "x", "doc_id")
    )
    assert null_stats == empty_stats == dict.fromkeys(STATISTICS, 0)
    assert np.sin(short_stats["capitals_share"]) ** 2 == pytest.approx(4 / 11)
    assert np.sin(short_stats["repeated_words_share"]) ** 2 == pytest.approx(0.5)
    assert np.sin(long_stats["symbols_share"]) ** 2 == pytest.approx(0.5)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rng = Random(3)
    documents = [(n, generate_text(rng, 20 + n), None, None, None) for n in range(100)]
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(100)]
    scores = []
    for flip_labels in (False, True):
        labels = [(n, n % 2 ^ (flip_labels and held_out[n]), 0) for n in range(100)]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("in"), documents=documents, labels=labels
        )
        result = quality_scores(spark, corpus_dir)
        scores.append(values(result, "score", "doc_id"))
    assert scores[0] == pytest.approx(scores[1])
    assert values(result, "held_out", "doc_id") == held_out


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    predictions = quality_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions.where("held_out").groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.98
