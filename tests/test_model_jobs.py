"""Tests for the price model jobs on sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import numpy as np
import pandas as pd
import pytest

from fridayrank.jobs import JOBS
from fridayrank.plans.tuning import SCORE_TOLERANCE
from fridayrank.settings import FEATURES
from fridayrank.storage.table import Table

KEY_COLUMNS = ["ticker", "friday_date", "data_type"]
MODEL_JOBS = [
    "feature_subset_search",
    "model_depth_search",
    "walk_forward_backtest",
    "price_signal_submission",
    "price_model_train",
    "price_model_predictions",
    "price_model_evaluation",
    "price_model_era_curves",
    "price_prediction_histogram",
    "feature_importance",
    "price_trend_model",
    "validation_curve",
]


def predict_least_squares(train_pdf, pdf, features=FEATURES):
    def build_design_matrix(split_pdf):
        return np.column_stack([split_pdf[list(features)], np.ones(len(split_pdf))])

    return (
        build_design_matrix(pdf)
        @ np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf["target"])[0]
    )


def rmse(pdf, col):
    return np.sqrt(((pdf[col] - pdf["target"]) ** 2).groupby(pdf["data_type"]).mean())


def era_scores(pdf, col):
    eras = pdf.sort_values("ticker").groupby(["data_type", "friday_date"])[
        ["target", col]
    ]
    nonconstant_index = eras.filter(lambda era: era["target"].nunique() > 1).index
    eras = pdf.loc[nonconstant_index].groupby(["data_type", "friday_date"])[
        ["target", col]
    ]
    return eras.apply(lambda era: era["target"].corr(era[col].rank(method="first")))


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    """Create the parent directory for the per-job output directories."""
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, empty_dir, outputs):
    """Run all model jobs concurrently on sample and empty tables and yield a result lookup."""

    def run_job(name, input_dir):
        writes_output = (
            input_dir == sample_dir and "output_dir" in signature(JOBS[name]).parameters
        )
        options = {"output_dir": str(outputs / name)} if writes_output else {}
        return JOBS[name](spark, input_dir, **options).toArrow().to_pandas()

    pool = ThreadPoolExecutor(6)
    cases = [
        (name, input_dir)
        for input_dir in (sample_dir, empty_dir)
        for name in MODEL_JOBS
    ]
    futures = {case: pool.submit(run_job, *case) for case in cases}
    yield lambda name, input_dir=sample_dir: futures[name, input_dir].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, outputs, result_of):
    """Return the training report and the predictions from a later run using the saved model."""
    report = result_of("price_model_train")
    output_dir = outputs / "price_model_train"
    predictions_df = JOBS["price_model_predictions"](
        spark, sample_dir, output_dir=str(output_dir)
    )
    assert len(list((output_dir / "price_model").iterdir())) == 1
    return report.set_index("data_type"), predictions_df.toArrow().to_pandas()


def test_predictions_match_with_and_without_saved_model(trained, result_of):
    joined_pdf = trained[1].merge(
        result_of("price_model_predictions"), "outer", KEY_COLUMNS
    )
    assert np.allclose(joined_pdf["prediction_x"], joined_pdf["prediction_y"])


def test_histogram_counts_match_model_predictions(trained, result_of):
    histogram_pdf = result_of("price_prediction_histogram")
    for data_type, bins in (("validation", 30), ("live", 10)):
        counts, _ = np.histogram(
            trained[1].query("data_type == @data_type")["prediction"], bins
        )
        split_pdf = histogram_pdf[histogram_pdf["data_type"] == data_type].sort_values(
            "bin_no"
        )
        assert split_pdf["n_rows"].tolist() == counts.tolist()


def test_validation_curve_flags_round_with_lowest_rmse(trained, result_of):
    curve = result_of("validation_curve").set_index("round_no")
    assert curve.index.tolist() == list(range(1, max(len(curve), 10) + 1))
    assert curve["train_rmse"].is_monotonic_decreasing
    assert curve.index[curve["is_best"]].tolist() == [curve["validation_rmse"].idxmin()]
    saved_metrics = trained[0].loc["validation"]
    assert curve.loc[saved_metrics["n_rounds"], "validation_rmse"] == pytest.approx(
        saved_metrics["rmse"]
    )


def test_selects_smallest_feature_set_within_score_tolerance(result_of):
    trials = result_of("feature_subset_search").set_index("n_features")
    feature_sets = [set(names.split()) for names in trials["features"]]
    assert feature_sets[0] == set(FEATURES)
    remaining_sets = [
        names - {name}
        for names, name in zip(feature_sets, trials["weakest_feature"], strict=True)
    ]
    assert remaining_sets == [*feature_sets[1:], set()]
    within_tolerance = (
        trials["validation_score"]
        >= trials.loc[12, "validation_score"] - SCORE_TOLERANCE
    )
    assert trials.index[trials["chosen"]].tolist() == [
        trials.index[within_tolerance].min()
    ]


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_empty_input_returns_empty_result_with_same_schema(empty_dir, result_of, name):
    assert result_of(name, empty_dir).empty
    assert result_of(name, empty_dir).dtypes.equals(result_of(name).dtypes)
