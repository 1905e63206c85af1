"""Tests that model inference runs only once for each row that needs a prediction."""

from unittest.mock import Mock

import pytest

from fridayrank.models import boosting
from fridayrank.plans import price_model, submissions, tuning
from fridayrank.settings import FEATURES

FAST_BOOSTING = boosting.BoostingParams(max_rounds=2, max_depth=2)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 60, 1, 1).selectExpr(
        "string(id) AS ticker",
        "20210604 AS friday_date",
        "array('train', 'validation', 'live')[int(id % 3)] AS data_type",
        "id % 5 / 4 AS target",
        *[
            f"float((id + {index}) % 5) AS {name}"
            for index, name in enumerate(FEATURES)
        ],
    )


@pytest.fixture(scope="module")
def model(rows):
    return boosting.train_model(
        boosting.AggregatedDataset.from_rows(rows), FAST_BOOSTING
    )


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reading_predictions_does_not_rerun_inference(rows):
    predictions_df = price_model.fit_and_predict(rows, FAST_BOOSTING)
    assert "UDF" not in plan(predictions_df)
    assert predictions_df.count() == 60


def test_feature_subsets_are_scored_from_materialized_predictions(
    rows, model, monkeypatch
):
    era_scores_spy = Mock(wraps=tuning.era_scores)
    monkeypatch.setattr(tuning, "era_scores", era_scores_spy)
    first_score, second_score = tuning._compute_mean_era_scores([model, model], rows)
    assert first_score == second_score > 0.9
    assert "UDF" not in plan(era_scores_spy.call_args.args[0])


def test_predictions_from_array_vectors_match_pipeline(rows, model):
    predictions_df = boosting.predict_signal(model, rows)
    assert (
        predictions_df.collect()
        == model.transform(rows).select(predictions_df.columns).collect()
    )
    assert "struct(" not in plan(predictions_df)


def test_blend_ranks_materialized_predictions(spark, empty_dir, rows, monkeypatch):
    price_signal_spy = Mock(wraps=submissions.price_signal)
    monkeypatch.setattr(submissions, "price_signal", price_signal_spy)
    monkeypatch.setattr(price_model, "model_rows", lambda *_: rows)
    assert (
        submissions.price_trend_blend(spark, empty_dir, boosting=FAST_BOOSTING).count()
        == 40
    )
    assert "UDF" not in plan(price_signal_spy.call_args.args[0])


@pytest.mark.parametrize("max_cells", [0, 2, 100])
def test_predictions_for_frequent_feature_vectors_are_broadcast(
    rows, model, monkeypatch, max_cells
):
    monkeypatch.setattr(boosting, "MAX_SHARED_CELLS", max_cells)
    dataset = boosting.AggregatedDataset.from_rows(rows.union(rows))
    assert dataset.commonest().count() == min(max_cells, 5)
    input_df = rows.union(rows.withColumn(FEATURES[0], rows[FEATURES[1]]))
    predictions_df = boosting.predict_signal(model, input_df, cells=dataset)
    assert sorted(predictions_df.collect()) == sorted(
        boosting.predict_signal(model, input_df).collect()
    )
    assert ("BroadcastHashJoin" in plan(predictions_df)) == (max_cells > 0)


def test_lookup_join_is_skipped_when_feature_vectors_rarely_repeat(rows, model):
    dataset = boosting.AggregatedDataset.from_rows(rows)
    assert "Join" not in plan(boosting.predict_signal(model, rows, cells=dataset))
