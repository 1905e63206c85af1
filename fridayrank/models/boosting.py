"""Train gradient-boosted regression trees with MLlib.

Quintile features have low cardinality, so rows are pre-aggregated into *cells*: one per split and
combination of feature values, with its row count and mean target. Under squared error loss, the
weighted cells produce the same trees as the raw rows, and the cell count stays bounded as the data
grows. Raw rows are scanned once instead of several times per tree. Continuous features are also
supported: they produce about one cell per row, and MLlib bins them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, desc, greatest, lit

from fridayrank.operators.panel import select_split
from fridayrank.settings import FEATURES, SPLITS, TRAIN, VALIDATION
from fridayrank.storage.scratch import materialize
from fridayrank.storage.versions import VersionStore

_FEATURES_COL = "_features"
_SHIFTED_PREFIX = "_shifted_"
# Cells compress so well that Spark would read millions into one partition, and MLlib scans them at
# every level of every tree. Below this partition size, task overhead outweighs the parallelism.
CELLS_PER_TASK = 25_000
MIN_CURVE_ROUNDS = 10
# Maximum number of cell predictions to broadcast, regardless of the row count.
MAX_SHARED_CELLS = 100_000
# Below this average number of rows per cell, a lookup join costs more than scoring every row.
MIN_ROWS_PER_SHARED_CELL = 8


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting and early stopping."""

    max_rounds: int = 1000
    max_depth: int = 6
    # Number of bins for continuous features. Discrete features need only one bin per value.
    max_bins: int = 128
    step_size: float = 0.1
    seed: int = 42
    # Minimum fraction of training rows per leaf. Labels are noisy, so small leaves overfit.
    min_leaf_share: float = 0.005
    # Relative decrease from the best validation MSE so far that counts as an improvement.
    tolerance: float = 1e-5
    # Rounds without improvement before stopping early. Set to ``max_rounds`` to try every round.
    patience: int = 1


DEFAULT_BOOSTING_PARAMS = BoostingParams()


class Split(NamedTuple):
    """Summary statistics for a split. ``variance_within_cells`` is the irreducible MSE."""

    n_rows: int
    mean_target: float
    variance: float
    variance_within_cells: float
    n_cells: int


class AggregatedDataset:
    """Training and validation rows, aggregated by split and feature values and materialized."""

    def __init__(self, sums_df: DataFrame, features: Sequence[str]):
        self.features = list(features)
        agg_exprs = [F.sum(name).alias(name) for name in ("weight", "total", "squares")]
        cells_df = materialize(sums_df.groupBy("data_type", *features).agg(*agg_exprs))
        self._stored = cells_df.withColumn("label", col("total") / col("weight"))

    @classmethod
    def from_rows(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> Self:
        target = col("target")
        stat_cols = {"weight": lit(1), "total": target, "squares": target * target}
        return cls(select_split(df, *SPLITS).withColumns(stat_cols), features)

    def without(self, feature: str) -> Self:
        """Drop ``feature`` and re-aggregate the cells without rescanning the raw rows."""
        return type(self)(
            self._stored, [name for name in self.features if name != feature]
        )

    @cached_property
    def splits(self) -> dict[str, Split]:
        """Summary statistics for each non-empty split."""
        n_rows = F.sum("weight")
        mean = F.sum("total") / n_rows
        mean_square = F.sum("squares") / n_rows
        explained = F.sum(col("total") * col("label")) / n_rows
        variances = [
            greatest(mean_square - term, lit(0.0)) for term in (mean**2, explained)
        ]
        stats_df = self._stored.groupBy("data_type").agg(
            n_rows, mean, *variances, count("*")
        )
        return {data_type: Split(*values) for data_type, *values in stats_df.collect()}

    @cached_property
    def frame(self) -> DataFrame:
        """The cells with ``weight`` and ``label`` columns, repartitioned based on cell count."""
        n_tasks = math.ceil(
            sum(split.n_cells for split in self.splits.values()) / CELLS_PER_TASK
        )
        if n_tasks < 2:
            return self._stored
        # MLlib samples by position to choose its bins, so row order must be deterministic.
        keys = [*self.features, "data_type"]
        return self._stored.repartition(n_tasks, *keys).sortWithinPartitions(*keys)

    def commonest(self) -> DataFrame | None:
        """Return the most frequent feature combinations, or None if cells average too few rows."""
        n_rows = sum(split.n_rows for split in self.splits.values())
        if n_rows < MIN_ROWS_PER_SHARED_CELL * sum(
            split.n_cells for split in self.splits.values()
        ):
            return None
        counts_df = self._stored.groupBy(*self.features).agg(
            F.sum("weight").alias("weight")
        )
        frequent_df = counts_df.where(col("weight") > 1).orderBy(
            desc("weight"), *self.features
        )
        return frequent_df.limit(MAX_SHARED_CELLS).select(self.features)

    def baseline_rmse(self, data_type: str) -> float:
        """Return a split's RMSE for a baseline that always predicts the mean training target."""
        split = self.splits[data_type]
        return math.sqrt(
            split.variance + (split.mean_target - self.splits[TRAIN].mean_target) ** 2
        )


def train_model(
    cells: AggregatedDataset, boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS
) -> PipelineModel | None:
    """Fit a model on the training split, or return None if that split is empty.

    The validation split is used only for early stopping. If it is empty, train for ``max_rounds``.
    """
    if TRAIN not in cells.splits:
        return None
    if VALIDATION not in cells.splits:
        return train_fixed_rounds(cells, boosting.max_rounds, boosting)
    if boosting.patience > 1:
        _, validation_rmse = train_with_early_stopping(cells, boosting)
        return train_fixed_rounds(
            cells, find_best_round(validation_rmse, boosting.tolerance), boosting
        )
    regressor = _build_regressor(boosting).setParams(
        validationIndicatorCol="is_validation", validationTol=boosting.tolerance
    )
    cells_df = cells.frame.withColumn("is_validation", col("data_type") == VALIDATION)
    return _fit_pipeline(regressor, cells_df, cells.features)


def train_fixed_rounds(
    cells: AggregatedDataset,
    n_rounds: int,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> PipelineModel:
    """Fit exactly ``n_rounds`` trees on the training split."""
    regressor = _build_regressor(boosting).setMaxIter(n_rounds)
    return _fit_pipeline(regressor, select_split(cells.frame, TRAIN), cells.features)


def train_with_early_stopping(
    cells: AggregatedDataset, boosting: BoostingParams
) -> tuple[PipelineModel, list[float]]:
    """Train until validation error has not improved for ``patience`` rounds.

    MLlib stops at the first round without improvement and has no warm start, so the model is
    retrained with twice as many rounds until ``patience`` or ``max_rounds`` is reached. The total
    cost is at most twice that of the final fit.

    Returns the model and its validation RMSE after each round.
    """
    n_rounds = max(MIN_CURVE_ROUNDS, 2 * boosting.patience)
    while True:
        model = train_fixed_rounds(cells, min(n_rounds, boosting.max_rounds), boosting)
        validation_rmse = compute_rmse_by_round(model, cells, VALIDATION)
        rounds_since_best = len(validation_rmse) - find_best_round(
            validation_rmse, boosting.tolerance
        )
        if n_rounds >= boosting.max_rounds or rounds_since_best >= boosting.patience:
            return model, validation_rmse
        n_rounds *= 2


def find_best_round(rmse_by_round: Sequence[float], tolerance: float) -> int:
    """Return the last round (1-based) to beat the best prior MSE by the relative ``tolerance``."""
    best_prior_rmse = accumulate(rmse_by_round[:-1], min, initial=math.inf)
    rounds = enumerate(zip(rmse_by_round, best_prior_rmse, strict=True), 1)
    return max(
        round_no
        for round_no, (rmse, best) in rounds
        if rmse**2 < best**2 * (1 - tolerance)
    )


def predict_signal(
    model: PipelineModel,
    df: DataFrame,
    output: str = "prediction",
    *,
    cells: AggregatedDataset | None = None,
) -> DataFrame:
    """Add the model's unranked prediction as ``output``. Rows must have all the model's features.

    If the training ``cells`` are provided, the most frequent feature combinations are scored once
    and broadcast-joined, and only unmatched rows are scored individually. This scans ``df`` twice.
    """
    if cells is not None and (frequent_df := cells.commonest()) is not None:
        matched_df = df.join(
            broadcast(predict_signal(model, frequent_df, output)), cells.features
        )
        unmatched_df = df.join(broadcast(frequent_df), cells.features, "left_anti")
        return matched_df.unionByName(
            predict_signal(model, unmatched_df, output)
        ).select(*df.columns, output)
    shift, assembler, gbt_model = model.stages
    # Bypass VectorAssembler, which builds each vector element by element, first sparse then dense.
    values = array(*[col(name).cast("double") for name in assembler.getInputCols()])
    features_df = shift.transform(df).withColumn(
        assembler.getOutputCol(), array_to_vector(values)
    )
    return gbt_model.transform(features_df).select(
        *df.columns, col("prediction").alias(output)
    )


def get_num_trees(model: PipelineModel) -> int:
    """Return the number of trees in the model."""
    return model.stages[-1].getNumTrees


def compute_rmse_by_split(
    model: PipelineModel, cells: AggregatedDataset
) -> dict[str, float]:
    """Compute the row-level RMSE of each split."""
    residual = col("prediction") - col("label")
    weighted_mse = F.sum(col("weight") * residual * residual) / F.sum("weight")
    mse_rows = (
        predict_signal(model, cells.frame)
        .groupBy("data_type")
        .agg(weighted_mse)
        .collect()
    )
    return {
        data_type: _compute_row_rmse(mse, cells.splits[data_type])
        for data_type, mse in mse_rows
    }


def compute_rmse_by_round(
    model: PipelineModel, cells: AggregatedDataset, data_type: str
) -> list[float]:
    """Compute a split's row-level RMSE after each boosting round."""
    *feature_stages, gbt_model = model.stages
    features_df = PipelineModel(feature_stages).transform(
        select_split(cells.frame, data_type)
    )
    mse_by_round = gbt_model.evaluateEachIteration(features_df, "squared")
    return [_compute_row_rmse(mse, cells.splits[data_type]) for mse in mse_by_round]


def get_feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Return normalized gain-based feature importances in descending order, with ties by name."""
    _, assembler, gbt_model = model.stages
    names = [name.removeprefix(_SHIFTED_PREFIX) for name in assembler.getInputCols()]
    importances = zip(
        names, gbt_model.featureImportances.toArray().tolist(), strict=True
    )
    return sorted(importances, key=lambda pair: (-pair[1], pair[0]))


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model, including its feature order, as a new version under ``path``."""
    with VersionStore(spark, path).new() as version_dir:
        model.save(version_dir)


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the latest fully saved model under ``path``, or return None if there is none."""
    version_dirs = VersionStore(spark, path).current()
    return PipelineModel.load(version_dirs[-1]) if version_dirs else None


def _build_regressor(boosting: BoostingParams) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=_FEATURES_COL,
        weightCol="weight",
        lossType="squared",
        maxIter=boosting.max_rounds,
        maxDepth=boosting.max_depth,
        maxBins=boosting.max_bins,
        stepSize=boosting.step_size,
        minWeightFractionPerNode=boosting.min_leaf_share,
        seed=boosting.seed,
    )


def _fit_pipeline(
    regressor: GBTRegressor, df: DataFrame, features: list[str]
) -> PipelineModel:
    # MLlib infers the weight of zeros from the weight missing in its sample instead of counting
    # them. Highly skewed weights can therefore hide quintile 0, so shift features to start at 1.
    shift_sql = ", ".join(
        f"`{name}` + 1 AS `{_SHIFTED_PREFIX}{name}`" for name in features
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {shift_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[_SHIFTED_PREFIX + name for name in features],
            outputCol=_FEATURES_COL,
        ),
    ]
    gbt_model = regressor.fit(PipelineModel(feature_stages).transform(df))
    return PipelineModel([*feature_stages, gbt_model])


def _compute_row_rmse(cell_mse: float, split: Split) -> float:
    return math.sqrt(cell_mse + split.variance_within_cells)
