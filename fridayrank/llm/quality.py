"""Text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each text is represented by a few language-independent features, transformed to be approximately
normal. Each class is modelled as a multivariate Gaussian whose covariance is shrunk towards the
pooled covariance and towards a diagonal matrix. Training only aggregates sufficient statistics, so
it uses every labelled row without sampling.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from fridayrank.llm.arrays import Ragged, map_texts, matrix_to_arrow, sigmoid
from fridayrank.llm.words import Words, hash_shingles, encode_utf8

_PROSE_PUNCTUATION = ".,;:?'\"-()"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "byte_entropy",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "repeated_words_share",
    "repeated_trigrams_share",
    "repeated_lines_share",
)
_MIN_VARIANCE = 1e-6


def document_statistics(text: Column | str) -> Column:
    """Compute ``STATISTICS`` over the full text as ``array<double>``, treating null as empty."""

    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return map_texts(
            lambda chunk: matrix_to_arrow(_compute_statistics(chunk)), texts
        )

    return statistics(text)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    histograms = np.zeros((len(texts), 256))
    repeated_line_bytes = np.zeros(len(texts))
    for row, text in enumerate(encode_utf8(texts)):
        histograms[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lines = text.split(b"\n")
        repeated_line_bytes[row] = sum(map(len, lines)) - sum(map(len, set(lines)))
    n_bytes = histograms.sum(axis=1)
    frequencies = histograms / np.maximum(n_bytes, 1)[:, None]
    words = Words.of(texts).hashes()
    trigrams = hash_shingles(words, 3)
    class_bytes = [
        histograms[:, list(members)].sum(axis=1) for members in _BYTE_CLASSES.values()
    ]
    return np.column_stack(
        [
            np.log1p(words.sizes),
            np.log((n_bytes + 1) / (words.sizes + 1)),
            -(frequencies * np.log2(np.where(frequencies > 0, frequencies, 1))).sum(
                axis=1
            ),
            *(_share(count, n_bytes) for count in class_bytes),
            _share(words.sizes - words.distinct().sizes, words.sizes),
            _share(trigrams.sizes - trigrams.distinct().sizes, trigrams.sizes),
            _share(repeated_line_bytes, n_bytes),
        ]
    )


def _share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Apply the variance-stabilising arcsine square root transform to ``count / total``."""
    return np.arcsin(np.sqrt(count / np.maximum(total, 1)))


@dataclass(frozen=True)
class Gaussian:
    """Multivariate normal with the covariance stored as a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, omitting the constant common to all Gaussians."""
        # Use einsum because, unlike BLAS, its rounding is independent of a row's batch position.
        whitened = np.einsum("ij,kj->ik", points - self.mean, self.inverse_cholesky)
        return np.log(np.diag(self.inverse_cholesky)).sum() - 0.5 * (whitened**2).sum(
            axis=1
        )


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional densities for labels 0 and 1, and the prior log-odds of label 1."""

    poor: Gaussian
    good: Gaussian
    log_odds: float

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1 given the output of ``document_statistics``."""

        @arrow_udf("double")
        def quality(rows: pa.Array) -> pa.Array:
            features = Ragged.from_arrow(rows).values.reshape(
                len(rows), len(self.good.mean)
            )
            log_likelihood_ratio = self.good.log_density(
                features
            ) - self.poor.log_density(features)
            return pa.array(sigmoid(self.log_odds + log_likelihood_ratio))

        return quality(statistics)


def fit_quality(
    examples: DataFrame,
    *,
    pooling: float = 0.05,
    shrinkage: float = 0.02,
    statistics_col: str = "statistics",
    label_col: str = "label",
) -> QualityModel:
    """Fit the classifier on all rows with non-null statistics and a label of 0 or 1.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    diagonal of the overall variances by ``shrinkage``, to keep it positive definite. Rows are not
    deduplicated. If either class is missing, the model predicts a constant: the proportion of
    label 1 with add-one smoothing, which is 0.5 for empty input.
    """
    moments = _compute_class_moments(examples, statistics_col, label_col)
    counts = moments[:, 0, 0]
    log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian.of(
            np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
        )
        return QualityModel(standard_normal, standard_normal, log_odds)
    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    diagonal = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))

    def regularise(cov: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * cov + pooling * pooled_cov
        return (
            (1 - shrinkage) * blended
            + shrinkage * diagonal
            + _MIN_VARIANCE * np.eye(len(cov))
        )

    return QualityModel(
        *map(Gaussian.of, means, map(regularise, covariances)), log_odds
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_class_moments(
    examples: DataFrame, statistics_col: str, label_col: str
) -> np.ndarray:
    """Sum ``outer(x, x)`` for each label, where ``x = (1, *statistics)``."""
    width = len(STATISTICS) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width, width))
        for batch in batches:
            features = Ragged.from_arrow(batch["x"]).values.reshape(
                len(batch), width - 1
            )
            features = np.column_stack([np.ones(len(batch)), features])
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    valid_df = examples.where(
        col(label_col).isin(0, 1) & col(statistics_col).isNotNull()
    )
    totals_df = (
        valid_df.select(
            col(statistics_col).alias("x"), col(label_col).cast("int").alias("label")
        )
        .mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, width, width))
    for flat_index, total in totals_df.collect():
        moments.flat[flat_index] = total
    return moments
