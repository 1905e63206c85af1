"""Toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions identity groups, so a standard classifier learns to flag neutral
mentions too. To reduce this bias, each labelled text with an identity term is paired with a
counterfactual that substitutes another term, and training penalises their logit difference.

The model is a sparse logistic regression on log-scaled counts of words and word stems. A text's
score is the maximum over its sliding windows. Toxic passages are therefore not diluted in long
documents, and weak signals do not accumulate across many non-toxic pages.

Each weight is regularised towards the term's naive Bayes weight. Otherwise, a toxic term that only
co-occurs with other toxic terms in training would get zero weight and be missed on its own.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from fridayrank.llm.arrays import (
    KeySet,
    Ragged,
    map_texts,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
    sigmoid,
    iter_text_slices,
)
from fridayrank.llm.tasks import Batches
from fridayrank.llm.words import PUNCTUATION_TRANSLATION_TABLE, Words
from fridayrank.storage.scratch import materialize, run_with_cleanup

# Single-word identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "african", "european"),
    ("mexican", "american", "chinese", "indian", "japanese", "nigerian", "canadian"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)
# Byte lengths of the word prefixes used as extra terms, so that unseen inflections still match.
STEM_BYTES = (4, 5, 6, 7)

_TERMS_PER_WORD = 1 + len(STEM_BYTES)
_COUNT_SLICE_BYTES = 8 << 20
_ROW_BYTES = 32
# Given n terms, a term whose evidence is this multiple of log(n) is 50% likely to be spurious.
_CHANCE_EVIDENCE_FACTOR = 0.7
# Latin-1 signs, general punctuation and symbols, CJK punctuation, and emoji.
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training limits and hyperparameters for the toxicity classifier.

    Up to ``max_examples`` labelled rows are sampled by id hash. The sample is then repeatedly
    halved by text hash until its terms fit in ``max_fit_bytes``. The size is checked before
    collecting to the driver, and gradient descent needs about six times that much memory.

    Candidate terms must be at least ``min_lift`` times as frequent in toxic texts as in clean ones,
    and the L1 penalty selects among them. ``sparsity`` scales that penalty, which is lower for
    terms with stronger evidence. ``anchoring`` scales the L2 penalty towards the naive Bayes
    weights, and ``pairing`` the squared logit difference between a text and its counterfactual.
    """

    max_examples: int = 100_000
    max_fit_bytes: int = 64 << 20
    window_words: int = 256
    min_lift: float = 4.0
    sparsity: float = 1.0
    anchoring: float = 1.0
    pairing: float = 1.0
    steps: int = 400
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with one weight per ``vocabulary`` term and baseline log-odds ``bias``."""

    vocabulary: KeySet
    weights: np.ndarray
    bias: float
    window_words: int

    def score(self, text: Column | str) -> Column:
        """Return the full text's toxicity probability. Null and empty texts get the base rate."""

        def score_texts(texts: pa.Array) -> pa.Array:
            terms = _terms(texts)
            starts, ends, window_offsets = _compute_window_bounds(
                terms, self.window_words
            )
            features = _features(terms.values, starts, ends, self.vocabulary)
            logits = np.bincount(
                features.owners, self.weights[features.values], len(features)
            )
            return pa.array(
                sigmoid(self.bias + np.maximum.reduceat(logits, window_offsets))
            )

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return map_texts(score_texts, texts)

        return toxicity(make_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on the documents labelled 0 or 1 in ``labels``.

    Other labels and null ids are ignored, and an id with both labels is treated as toxic. Examples
    are deduplicated by text and label. With no toxic examples, every text scores 0.5 or less.
    """
    sample_df = (
        labels.where(col(label_col).isin(0, 1) & col(id_col).isNotNull())
        .groupBy(col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(settings.max_examples)
    )
    texts_df = docs.select(
        col(id_col).alias("id"), make_valid_utf8(text_col).alias("text")
    )
    labelled_df = texts_df.join(broadcast(sample_df), "id")
    examples = labelled_df.select("text", "label", xxhash64("text").alias("seed"))
    return run_with_cleanup(partial(_fit_within_bounds, examples, settings))


class _FitSizeExceededError(Exception):
    """Raised when the training data to collect exceeds ``max_fit_bytes``."""


def _fit_within_bounds(
    examples: DataFrame, settings: ToxicitySettings
) -> ToxicityModel:
    deduplicated_df = materialize(examples.dropDuplicates(["seed", "label"]))
    for halvings in range(63):
        with suppress(_FitSizeExceededError):
            return _fit(deduplicated_df.where(col("seed") % 2**halvings == 0), settings)
    raise ValueError("max_fit_bytes holds no example")


def _collect_within_limit(
    df: DataFrame, row_bytes: Column, settings: ToxicitySettings
) -> pa.Table:
    if (df.agg(F.sum(row_bytes)).first()[0] or 0) > settings.max_fit_bytes:
        raise _FitSizeExceededError
    return df.toArrow()


def _fit(examples: DataFrame, settings: ToxicitySettings) -> ToxicityModel:
    swapper = IdentitySwapper(settings.identity_terms)
    terms, penalty_factors, naive_bayes_weights = _select_informative_terms(
        examples, settings
    )
    vocabulary = KeySet(np.concatenate([terms, swapper.terms.ravel()]))
    penalties = np.full(len(vocabulary.keys), float(settings.sparsity))
    penalties[vocabulary.keys.searchsorted(terms)] *= penalty_factors
    prior_weights = np.zeros(len(vocabulary.keys))
    prior_weights[vocabulary.keys.searchsorted(terms)] = naive_bayes_weights
    prior_weights[vocabulary.keys.searchsorted(swapper.terms.ravel())] = 0
    design = materialize(_build_design_table(examples, vocabulary, swapper))
    design = _collect_within_limit(
        design, 4 * (F.size("terms") + F.size("twin")) + _ROW_BYTES, settings
    )
    design = design.sort_by([("seed", "ascending"), ("label", "ascending")])
    weights, bias = _minimize_with_adam(
        Objective(design, penalties, prior_weights, settings), settings.steps
    )
    nonzero = weights != 0
    return ToxicityModel(
        KeySet(vocabulary.keys[nonzero]), weights[nonzero], bias, settings.window_words
    )


class IdentitySwapper:
    """Generates counterfactual examples by substituting identity terms."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        words = [word for group in groups for word in group]
        terms = _terms(pa.array(words, pa.string()))
        if (terms.sizes != _TERMS_PER_WORD).any() or any(
            len(group) < 2 for group in groups
        ):
            raise ValueError(
                "Identity terms must be single words, in groups of two or more"
            )
        self.terms = terms.values.reshape(-1, _TERMS_PER_WORD)
        self._words = KeySet(self.terms[:, 0])
        self._name_of_key = np.unique(self.terms[:, 0], return_index=True)[1]
        sizes = np.array([len(group) for group in groups], np.int64)
        self._group_size = np.repeat(sizes, sizes)
        self._group_start = np.repeat(np.cumsum(sizes) - sizes, sizes)

    def twins(self, terms: Ragged, seeds: np.ndarray) -> Ragged:
        """Replace each identity term with another from its group, chosen by the text's seed."""
        words = terms.values.reshape(-1, _TERMS_PER_WORD).copy()
        positions, key_indices = self._words.find(words[:, 0])
        identity_ids = self._name_of_key[key_indices]
        start = self._group_start[identity_ids]
        size = self._group_size[identity_ids]
        text_indices = (
            np.searchsorted(terms.offsets, _TERMS_PER_WORD * positions, side="right")
            - 1
        )
        hashes = (
            mix64(seeds[text_indices] ^ words[positions, 0]) >> np.uint64(1)
        ).view(np.int64)
        words[positions] = self.terms[
            start + (identity_ids - start + 1 + hashes % (size - 1)) % size
        ]
        return Ragged(words.ravel(), terms.offsets)


def _terms(texts: pa.Array) -> Ragged:
    """Tokenize each text into word hashes, each followed by the hashes of its stems."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    words = Words.of(normalized, PUNCTUATION_TRANSLATION_TABLE)
    return Ragged(
        words.hashes_with_stems(STEM_BYTES).ravel(), _TERMS_PER_WORD * words.offsets
    )


def _compute_window_bounds(
    terms: Ragged, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return start and end offsets of 50%-overlap windows, and each text's first window index."""
    stride = _TERMS_PER_WORD * max(window_words // 2, 1)
    counts = np.maximum(-(-terms.sizes // stride) - 1, 1)
    starts = np.repeat(terms.offsets[:-1], counts) + stride * concat_ranges(0, counts)
    ends = np.minimum(starts + 2 * stride, np.repeat(terms.offsets[1:], counts))
    return starts, ends, sizes_to_offsets(counts)[:-1]


def _features(
    terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: KeySet
) -> Ragged:
    """Encode each span as vocabulary indices with log-scaled term frequencies.

    A term's index is emitted for its 1st, 2nd, 4th, 8th... occurrence in the span.
    """
    positions, term_ids = vocabulary.find(terms)
    match_starts = positions.searchsorted(starts)
    sizes = positions.searchsorted(ends) - match_starts
    matches = Ragged(
        term_ids[concat_ranges(match_starts, sizes)].astype(np.int32),
        sizes_to_offsets(sizes),
    ).sorted()
    run_starts = np.flatnonzero(mark_run_starts(matches.owners, matches.values))
    occurrence = concat_ranges(1, np.diff(run_starts, append=len(matches.values)))
    return matches.where(np.bitwise_count(occurrence) == 1)


def _select_informative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, ...]:
    """Select terms that are overrepresented in toxic texts and score them with a G-test.

    Return the term hashes, their L1 penalty factors between 0 and 1, and their naive Bayes
    weights, which shrink towards 0 for statistically insignificant terms.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    if not n_clean or not n_toxic:
        return np.empty(0, np.uint64), np.empty(0), np.empty(0)

    toxic = col("toxic")
    clean = col("texts") - col("toxic")

    def g_test_component(count: Column, class_size: int) -> Column:
        expected = col("texts") * (class_size / (n_clean + n_toxic))
        return when(count > 0, count * log(count / expected)).otherwise(0.0)

    term_counts_df = materialize(
        examples.mapInArrow(_count_terms, "term long, toxic long, texts long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    )
    informative_df = (
        term_counts_df.withColumn("lift", (toxic / n_toxic) / ((clean + 0.5) / n_clean))
        .where((toxic > 1) & (col("lift") >= settings.min_lift))
        .withColumn(
            "evidence",
            g_test_component(toxic, n_toxic) + g_test_component(clean, n_clean),
        )
    )
    term_stats = _collect_within_limit(
        informative_df.select("term", "lift", "evidence"), lit(_ROW_BYTES), settings
    )
    terms, lift, evidence = (
        term_stats[name].to_numpy() for name in ("term", "lift", "evidence")
    )
    confidence = sigmoid(
        evidence - _CHANCE_EVIDENCE_FACTOR * np.log1p(term_counts_df.count())
    )
    penalty_factors = 1 - confidence + confidence / np.maximum(evidence, 1)
    return terms.view(np.uint64), penalty_factors, confidence * np.log(lift)


def _count_terms(batches: Batches) -> Batches:
    """Yield per-chunk document frequencies, overall (``texts``) and for label 1 (``toxic``)."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], _COUNT_SLICE_BYTES):
            rows = batch[chunk]
            doc_terms = map_texts(
                lambda texts: _terms(texts).distinct().to_arrow(), rows["text"]
            )
            terms, doc_counts = np.unique(
                doc_terms.flatten().to_numpy(), return_counts=True
            )
            toxic_terms = (
                doc_terms.filter(pc.equal(rows["label"], 1)).flatten().to_numpy()
            )
            toxic_counts = np.bincount(
                terms.searchsorted(np.sort(toxic_terms)), minlength=len(terms)
            )
            yield pa.record_batch(
                {
                    "term": terms.view(np.int64),
                    "toxic": toxic_counts,
                    "texts": doc_counts,
                }
            )


def _build_design_table(
    examples: DataFrame, vocabulary: KeySet, swapper: IdentitySwapper
) -> pa.Table:
    """Count distinct texts by label, features (``terms``) and counterfactual features (``twin``)."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                rows = batch[chunk]
                terms = _terms(rows["text"])
                swapped_terms = swapper.twins(
                    terms, rows["seed"].to_numpy().view(np.uint64)
                )
                feature_args = (terms.offsets[:-1], terms.offsets[1:], vocabulary)
                features = [
                    _features(variant.values, *feature_args).to_arrow()
                    for variant in (terms, swapped_terms)
                ]
                yield pa.record_batch(
                    [rows["seed"], rows["label"], *features],
                    ["seed", "label", "terms", "twin"],
                )

    return (
        examples.mapInArrow(
            encode, "seed long, label int, terms array<int>, twin array<int>"
        )
        .groupBy("label", "terms", "twin")
        .agg(F.count("*").alias("texts"), F.min("seed").alias("seed"))
    )


class Objective:
    """Log loss over a design table, plus the logit pairing, L1 and L2 (anchoring) penalties."""

    def __init__(
        self,
        design: pa.Table,
        penalties: np.ndarray,
        prior_weights: np.ndarray,
        settings: ToxicitySettings,
    ):
        self._labels = design["label"].to_numpy()
        self._counts = design["texts"].to_numpy()
        variants = (Ragged.from_arrow(design[name]) for name in ("terms", "twin"))
        self._sides = [(variant.owners, variant.values) for variant in variants]
        self._penalties = penalties
        self._anchors = prior_weights
        self._pairing = settings.pairing
        n_toxic = self._counts @ self._labels
        n_clean = self._counts @ (1 - self._labels)
        # Naive Bayes overcounts words (once per stem), so weaken its prior as n_toxic grows.
        self._anchoring = settings.anchoring / max(n_toxic, 1)
        self.start = np.append(
            np.zeros(len(penalties)), np.log((n_toxic + 0.5) / (n_clean + 0.5))
        )

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Return the gradient at ``params``: non-negative weights followed by the bias."""
        weights = params[:-1]
        bias = params[-1]
        counts = self._counts
        (rows, terms), (swapped_rows, swapped_terms) = self._sides
        logits = np.bincount(rows, weights[terms], len(counts))
        swapped_logits = np.bincount(swapped_rows, weights[swapped_terms], len(counts))
        errors = counts * (sigmoid(bias + logits) - self._labels)
        pairing_grad = 2 * self._pairing * counts * (logits - swapped_logits)
        weight_grad = (
            np.bincount(terms, (errors + pairing_grad)[rows], len(weights))
            - np.bincount(swapped_terms, pairing_grad[swapped_rows], len(weights))
            + self._penalties
            + self._anchoring * (weights - self._anchors)
        )
        # A pseudocount of 0.5 empty texts per class keeps the bias finite.
        return np.append(weight_grad, errors.sum() + sigmoid(bias) - 0.5)


def _minimize_with_adam(objective: Objective, steps: int) -> tuple[np.ndarray, float]:
    """Minimize the objective with projected Adam and return the weights and bias.

    Weights are constrained to be non-negative, so adding benign words cannot offset toxic terms.
    """
    params = objective.start.copy()
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, steps + 1):
        grad = objective.gradient(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params -= 0.3 * (1 - step / steps) * direction
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])
