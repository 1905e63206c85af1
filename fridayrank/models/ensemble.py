"""Greedy ensemble selection with replacement (Caruana et al., ICML 2004).

A blend's correlation with the target can be derived from sums of products of its members' signals,
so candidate blends are never materialized. Spark scans the labeled examples once for the target
and once per selected model, and collects only a few sums per model.
"""

import math
from collections import Counter
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    var_pop,
    when,
)

from fridayrank.operators.joins import join_large
from fridayrank.operators.labels import LABEL_KEY
from fridayrank.settings import NEUTRAL_SIGNAL, TRAIN, VALIDATION
from fridayrank.storage.scratch import materialize

SCORE_DECIMALS = 10
# Variance below this threshold is floating-point noise, so the blend is treated as constant.
_MIN_VARIANCE = 1e-14


class BlendStep(NamedTuple):
    """The model selected in one round and the resulting blend's correlations with the target."""

    round_no: int
    model_name: str
    train_score: float | None
    validation_score: float | None


def select_greedy_blend(
    signals: DataFrame, labels: DataFrame, n_rounds: int
) -> list[BlendStep]:
    """Build a blend by adding the model that maximizes training correlation in each round.

    Models are selected with replacement, and missing signals are treated as neutral. Ties are
    broken by model name, and undefined correlations rank last. The validation split is scored but
    never affects selection.
    """
    scorer = _BlendCorrelations(_join_labels_with_signals(signals, labels))
    if TRAIN not in scorer.targets:
        return []
    models = sorted(
        name for (name,) in signals.select("model_name").distinct().collect()
    )
    members, steps = [], []
    for round_no in range(1, n_rounds + 1):
        scores = {name: scorer.correlation([*members, name], TRAIN) for name in models}
        best = max(
            models, key=lambda name: -math.inf if scores[name] is None else scores[name]
        )
        members.append(best)
        steps.append(
            BlendStep(
                round_no, best, scores[best], scorer.correlation(members, VALIDATION)
            )
        )
    return steps


def _join_labels_with_signals(signals: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join labels to a map from model name to signal, centered on ``NEUTRAL_SIGNAL``."""
    signal_entry = struct("model_name", col("signal") - NEUTRAL_SIGNAL)
    centered_df = (
        signals.where(col("signal").isNotNull())
        .groupBy(*LABEL_KEY)
        .agg(map_from_entries(collect_list(signal_entry)).alias("leans"))
    )
    return materialize(
        join_large(centered_df, labels, LABEL_KEY).select(
            "data_type", "target", "leans"
        )
    )


class _BlendCorrelations:
    """Compute target correlations of equal-weight blends from sums keyed by split and model."""

    def __init__(self, labeled_df: DataFrame):
        self._leans = labeled_df.select(
            "*", explode("leans").alias("model_name", "lean")
        )
        target_stats_df = labeled_df.groupBy("data_type").agg(
            count("*").alias("n"),
            avg("target").alias("mean"),
            when(F.min("target") < F.max("target"), var_pop("target")).alias(
                "variance"
            ),
        )
        self.targets: dict[str, Row] = {
            row.data_type: row for row in target_stats_df.collect()
        }
        self._plain, self._squared, self._with_target = self._weighted_sums(
            lit(1), col("lean"), col("target")
        )
        self._with_model = cache(self._sums_with_model)

    def correlation(self, members: list[str], split: str) -> float | None:
        """Return the blend's Pearson correlation with the target, or None if it is undefined.

        Each distinct member before the last requires one scan of the data, whose result is cached.
        """
        target_stats = self.targets.get(split)
        if target_stats is None or not target_stats.variance:
            return None
        size = len(members)
        mean = sum(self._plain[split, name] for name in members) / size / target_stats.n
        mean_product = (
            sum(self._with_target[split, name] for name in members)
            / size
            / target_stats.n
        )
        sum_of_squares = sum(
            self._squared[split, name]
            + 2
            * sum(
                self._with_model(previous)[split, name] for previous in members[:index]
            )
            for index, name in enumerate(members)
        )
        variance = sum_of_squares / size**2 / target_stats.n - mean**2
        if variance < _MIN_VARIANCE:
            return None
        covariance = mean_product - mean * target_stats.mean
        return round(
            covariance / math.sqrt(variance * target_stats.variance), SCORE_DECIMALS
        )

    def _sums_with_model(self, model_name: str) -> Counter:
        return self._weighted_sums(coalesce(col("leans")[model_name], lit(0.0)))[0]

    def _weighted_sums(self, *weights: Column) -> list[Counter]:
        sums = array(*[F.sum(col("lean") * weight) for weight in weights])
        rows = self._leans.groupBy("data_type", "model_name").agg(sums).collect()
        return [
            Counter({(split, name): values[index] for split, name, values in rows})
            for index in range(len(weights))
        ]
