import numpy as np
import pytest

from fridayrank.models.least_squares import add_fitted_values
from fridayrank.plans.candidates import signal_neutralization
from tests.compare import values

ERA_KEYS = ["model_name", "friday_date"]


def test_empty_predictions_return_empty_result(spark, empty_dir):
    assert signal_neutralization(spark, empty_dir).isEmpty()


def test_least_squares_handles_rank_deficient_features(frame):
    rows = [
        (0, "one row", 3, 1, 0.7),
        *[(1, "constant", 2, 2, 0.2), (2, "constant", 2, 2, 0.6)],
        *[(3, "equal", 0, 0, 0.0), (4, "equal", 1, 1, 0.9), (5, "equal", 2, 2, 0.6)],
    ]
    df = frame(rows, "id int, kind string, a int, b int, y double")
    fitted = values(
        add_fitted_values(df, "y", ["a", "b"], ["kind"], "fit"), "fit", "id"
    )
    assert fitted == pytest.approx([0.7, 0.4, 0.4, 0.2, 0.5, 0.8])
