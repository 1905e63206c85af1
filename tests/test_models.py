"""Tests for model training using a synthetic signal, brute-force references and holdout error."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from fridayrank.models.boosting import (
    BoostingParams,
    AggregatedDataset,
    get_feature_importances,
    load_model,
    predict_signal,
    compute_rmse_by_split,
    get_num_trees,
    save_model,
    train_model,
    train_fixed_rounds,
)
from fridayrank.models.ensemble import select_greedy_blend
from fridayrank.models.selection import (
    run_backward_elimination,
    compute_learning_curves,
    predict_walk_forward,
)
from fridayrank.plans.candidates import greedy_model_blend
from fridayrank.plans.price_model import price_trend_model
from fridayrank.plans.sql import build_statement
from fridayrank.plans.tuning import find_last_within_tolerance
from fridayrank.settings import FEATURES
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.storage.scratch import materialize
from tests.compare import assert_rows_equal, run_sql, values
from tests.made_up import write_tables

FEATURE_COLUMNS = ["strong", "weak", "noise", "constant"]
NOISE_SCALE = 0.05


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Generate data whose target is U-shaped in one feature, which a linear model cannot fit."""
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame(
        rng.integers(0, 5, (6000, 3)).astype("float32"), columns=FEATURE_COLUMNS[:3]
    )
    target = (
        (pdf["strong"] - 2) ** 2 / 8
        + pdf["weak"] / 20
        + rng.normal(0, NOISE_SCALE, 6000)
    )
    split = np.repeat(["train", "validation"], [4000, 2000])
    return pdf.assign(constant=1.0, target=target, data_type=split, id=range(6000))


@pytest.fixture(scope="module")
def rows(spark, planted):
    return materialize(spark.createDataFrame(planted).coalesce(2))


@pytest.fixture(scope="module")
def cells(rows):
    return AggregatedDataset.from_rows(rows, FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def model(cells):
    return train_model(cells)


def test_training_reaches_noise_floor_and_stops_early(model, cells):
    assert compute_rmse_by_split(model, cells)["validation"] == pytest.approx(
        NOISE_SCALE, rel=0.05
    )
    assert get_num_trees(model) < 50


def test_aggregated_rmse_matches_row_level_rmse(model, cells, rows, planted):
    assert cells.frame.count() == 2 * 5**3
    predictions_pdf = planted.assign(
        prediction=values(predict_signal(model, rows), "prediction", "id")
    )
    train_mean = planted.loc[planted["data_type"] == "train", "target"].mean()
    for split, split_pdf in predictions_pdf.groupby("data_type"):
        rmse = np.sqrt(np.mean((split_pdf["target"] - split_pdf["prediction"]) ** 2))
        baseline_rmse = np.sqrt(np.mean((split_pdf["target"] - train_mean) ** 2))
        assert compute_rmse_by_split(model, cells)[split] == pytest.approx(rmse)
        assert cells.baseline_rmse(split) == pytest.approx(baseline_rmse)


def test_aggregated_training_matches_row_level_training(cells, rows):
    vectors_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(rows)
    regressor = GBTRegressor(labelCol="target", maxIter=3, maxDepth=2)
    row_level_model = regressor.fit(vectors_df.where("data_type = 'train'"))
    aggregated_model = train_fixed_rounds(cells, 3, BoostingParams(max_depth=2))
    expected = values(row_level_model.transform(vectors_df), "prediction", "id")
    assert values(
        predict_signal(aggregated_model, rows), "prediction", "id"
    ) == pytest.approx(expected)


def test_tree_splits_on_lowest_quintile_despite_skewed_weights(spark):
    features = {f"d{n}": floor(col("id") / 5**n) % 5 for n in range(7)}
    weight = when(col("id") % 10_000 == 1, 10**6).otherwise(1)
    total = when(col("d0") == 0, weight).otherwise(0)
    aggregates = {
        "data_type": lit("train"),
        "weight": weight,
        "total": total,
        "squares": total,
    }
    dataset = AggregatedDataset(
        spark.range(40_000).withColumns(features).withColumns(aggregates),
        list(features),
    )
    for seed in range(4):
        stump = train_fixed_rounds(
            dataset, 1, BoostingParams(max_depth=1, seed=seed, min_leaf_share=0)
        )
        assert compute_rmse_by_split(stump, dataset)["train"] == pytest.approx(
            0, abs=1e-6
        )


def test_feature_importances_reflect_synthetic_signal(model):
    names, importances = zip(*get_feature_importances(model), strict=True)
    assert list(names) == FEATURE_COLUMNS
    assert (sum(importances), importances[-1]) == (pytest.approx(1), 0)


def test_saved_model_resolves_features_by_name(spark, model, rows, tmp_path):
    assert load_model(spark, str(tmp_path)) is None
    save_model(spark, model, str(tmp_path))
    predictions_df = predict_signal(
        load_model(spark, str(tmp_path)), rows.select(rows.columns[::-1])
    )
    expected = values(predict_signal(model, rows), "prediction", "id")
    assert values(predictions_df, "prediction", "id") == expected


def test_training_handles_missing_splits_and_constant_target(rows):
    def fit(df, **options):
        return train_model(
            AggregatedDataset.from_rows(df, FEATURE_COLUMNS), BoostingParams(**options)
        )

    assert fit(rows.where("data_type = 'validation'")) is None
    assert (
        get_num_trees(
            fit(rows.where("data_type = 'train'"), max_rounds=25, max_depth=1)
        )
        == 25
    )
    constant_model = fit(rows.withColumn("target", lit(0.5)))
    assert (
        get_num_trees(constant_model),
        {importance for _, importance in get_feature_importances(constant_model)},
    ) == (1, {0})


def test_early_stopping_respects_patience_and_keeps_best_round(frame):
    # The first stump splits on "a". The next few split on "b", which is predictive only in train.
    rows = [
        (split, a, b, c, 2 * a + (b - 0.5) * (split == "train") + weight * (c - 0.5))
        for split, weight in (("train", 0.7), ("validation", 1.0))
        for a, b, c in product([0.0, 1.0], repeat=3)
    ]
    schema = "data_type string, a double, b double, c double, target double"
    dataset = AggregatedDataset.from_rows(frame(rows, schema), list("abc"))
    low_patience, high_patience = (
        BoostingParams(max_depth=1, max_rounds=24, patience=n) for n in (1, 24)
    )
    curve = compute_learning_curves(dataset, high_patience)["validation"]
    assert get_num_trees(train_model(dataset, low_patience)) == 1
    model = train_model(dataset, high_patience)
    assert get_num_trees(model) == 1 + np.argmin(curve) > 5
    assert compute_rmse_by_split(model, dataset)["validation"] == pytest.approx(
        min(curve)
    )


def test_learning_curve_continues_while_validation_improves(cells):
    curves = compute_learning_curves(cells, BoostingParams(max_depth=1, max_rounds=13))
    assert len(curves["validation"]) == 13
    assert curves["train"] == sorted(curves["train"], reverse=True)


def test_learning_curve_runs_to_max_rounds_without_validation_rows(rows):
    dataset = AggregatedDataset.from_rows(
        rows.where("data_type = 'train'"), FEATURE_COLUMNS
    )
    assert (
        len(
            compute_learning_curves(
                dataset, BoostingParams(max_depth=1, max_rounds=22)
            )["train"]
        )
        == 22
    )


def test_large_aggregated_dataset_is_repartitioned_without_changing_rmse(
    rows, cells, monkeypatch
):
    expected = compute_rmse_by_split(train_fixed_rounds(cells, 2), cells)
    monkeypatch.setattr("fridayrank.models.boosting.CELLS_PER_TASK", 50)
    repartitioned = AggregatedDataset.from_rows(rows, FEATURE_COLUMNS)
    assert repartitioned.frame.select(spark_partition_id()).distinct().count() == 5
    assert compute_rmse_by_split(
        train_fixed_rounds(repartitioned, 2), repartitioned
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("scores", "chosen"),
    [([0.3, 0.1, 0.29, 0.2], 2), ([0.3, 0.3, None], 1), ([None, None], 0)],
)
def test_feature_is_not_dropped_when_score_is_missing(scores, chosen):
    assert find_last_within_tolerance(scores, 0.02) == chosen


def test_price_trend_model_learns_trend_only_signal(
    spark, awkward_dir, awkward_tables, tmp_path
):
    key_columns = ["ticker", "friday_date"]
    trend_pdf = run_sql(
        build_statement("trend_signal_submission"), awkward_dir
    ).to_pandas()
    signals = trend_pdf.groupby(key_columns)["signal"].mean().to_dict()
    targets = [
        (*row[:3], signals.get(row[:2], 0.5)) for row in awkward_tables["targets"]
    ]
    input_dir = write_tables(tmp_path, **awkward_tables | {"targets": targets})
    result_pdf = price_trend_model(
        spark, input_dir, boosting=BoostingParams(max_rounds=3)
    ).toPandas()
    assert result_pdf["prediction"].corr(result_pdf["target"]) > 0.98


def test_backward_elimination_drops_least_important_feature_first(cells):
    trials = run_backward_elimination(cells, BoostingParams(max_rounds=1))
    features_by_trial = [
        [name for name, _ in get_feature_importances(trial.model)] for trial in trials
    ]
    assert features_by_trial == [FEATURE_COLUMNS[:size] for size in (4, 3, 2, 1)]


def test_walk_forward_folds_have_no_lookahead_leakage(spark):
    week = (col("id") % 8).cast("int")
    features = dict.fromkeys(FEATURES, lit(0.0))
    keys = {"ticker": col("id").cast("string"), "friday_date": week}
    df = spark.range(80).withColumns({**keys, "target": week * 1.0, **features})
    folds = predict_walk_forward(df, 4, BoostingParams())
    assert [set(values(fold, "friday_date")) for fold in folds] == [
        {2, 3},
        {4, 5},
        {6, 7},
    ]
    # With constant features, a model predicts its mean train target. The latest past date is held out.
    fold_results = [
        tuple(fold.select("past_rows", "prediction").first()) for fold in folds
    ]
    assert fold_results == [(20, 0), (40, 1), (60, 2)]
    assert [
        fold.first().fold
        for fold in predict_walk_forward(df.where(week < 2), 4, BoostingParams())
    ] == [2]


def test_greedy_blend_matches_brute_force_reference(spark, awkward_dir):
    signals_pdf = run_sql(
        build_statement("candidate_percentile_ranks"), awkward_dir
    ).to_pandas()
    labels_pdf = run_sql(build_statement("finite_labels"), awkward_dir).to_pandas()
    join_keys = ["ticker", "friday_date"]
    wide_pdf = signals_pdf.pivot(index=join_keys, columns="model_name", values="signal")
    joined_pdf = labels_pdf.join(
        wide_pdf.dropna(how="all").fillna(0.5), join_keys, "inner"
    )

    def score_blend(model_names, split):
        split_pdf = joined_pdf[joined_pdf["data_type"] == split]
        blend = split_pdf[model_names].mean(axis=1)
        return (
            round(blend.corr(split_pdf["target"]), 10)
            if blend.nunique() > 1
            else -np.inf
        )

    selected, expected = [], []
    for round_no in range(1, 11):
        selected.append(
            max(
                sorted(wide_pdf),
                key=lambda name: score_blend([*selected, name], "train"),
            )
        )
        expected.append(
            (
                round_no,
                selected[-1],
                score_blend(selected, "train"),
                score_blend(selected, "validation"),
            )
        )
    assert len(set(selected)) > 1
    assert_rows_equal(greedy_model_blend(spark, awkward_dir), expected)


def test_greedy_blend_ranks_undefined_scores_last_and_breaks_ties_by_name(frame):
    signals_df = frame(
        [
            ("a", "x", 1, 1.0),
            ("a", "y", 1, 1.0),
            ("b", "x", 1, 1.0),
            ("c", "x", 1, 1.0),
        ],
        "model_name string, ticker string, friday_date int, signal double",
    )
    labels_df = frame(
        [("x", 1, "train", 0.0), ("y", 1, "train", 1.0)], SCHEMAS["targets"]
    )
    assert select_greedy_blend(signals_df, labels_df, 2) == [
        (1, "b", -1, None),
        (2, "a", -1, None),
    ]
    assert select_greedy_blend(signals_df, labels_df.where("ticker = 'x'"), 1) == [
        (1, "a", None, None)
    ]
