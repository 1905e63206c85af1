import numpy as np
import pytest

from fridayrank.operators.scoring import (
    add_cumulative_era_score,
    era_scores,
    build_evaluation_report,
    add_rolling_era_score,
)
from fridayrank.operators.summaries import (
    count_distinct_values,
    compute_signal_histogram,
    value_counts,
)
from tests.compare import assert_rows_equal, values


def make_scores_df(frame, **scores_by_split):
    rows = [
        (split, era, score)
        for split, scores in scores_by_split.items()
        for era, score in enumerate(scores)
    ]
    return frame(rows, "data_type string, friday_date int, score double")


def test_era_scores_rank_predictions_but_not_targets(frame):
    targets_by_era = {1: [0, 0, 0.25, 1], 2: [0.1, 0.1, 0.1], 3: [1]}
    rows = [
        ("train", era, f"t{index}", 10.0**index, target)
        for era, targets in targets_by_era.items()
        for index, target in enumerate(targets)
    ]
    schema = "data_type string, friday_date int, ticker string, prediction double, target double"
    assert_rows_equal(
        era_scores(frame(rows, schema)),
        [("train", 1, 4, 0.886593), ("train", 2, 3, None), ("train", 3, 1, None)],
    )


def test_evaluation_report_computes_metrics_per_split(frame):
    scores_df = make_scores_df(
        frame, a=[0.1, -0.1, 0.3, 0, None], b=[0.2, 0.2], c=[-0.5], d=[None]
    )
    assert_rows_equal(
        build_evaluation_report(scores_df),
        [
            ("a", 5, 0.075, 0.05, 0.170783, 0.439155, 0.292770, 0.4),
            ("b", 2, 0.2, 0.2, 0.0, None, None, 1.0),
            ("c", 1, -0.5, -0.5, None, None, None, 0.0),
            ("d", 1, None, None, None, None, None, 0.0),
        ],
    )


def test_cumulative_and_rolling_scores_handle_nulls(frame):
    scores_df = make_scores_df(frame, a=[0.1, None, 0.2, 0.4])
    curves_df = add_rolling_era_score(add_cumulative_era_score(scores_df), 2)
    assert values(curves_df, "cumulative_score", "friday_date") == pytest.approx(
        [0.1, None, 0.3, 0.7]
    )
    assert values(curves_df, "rolling_score", "friday_date") == pytest.approx(
        [None] * 3 + [0.3]
    )


def test_null_counts_as_distinct_but_is_excluded_from_value_counts(frame):
    df = frame([("B",), ("B",), ("C",), ("A",), (None,)], "x string")
    assert_rows_equal(count_distinct_values(df, letters="x"), [("letters", 4)])
    assert_rows_equal(
        value_counts(df, "x"), [(1, "B", 2, 0.5), (2, "A", 1, 0.25), (3, "C", 1, 0.25)]
    )


@pytest.mark.parametrize(
    ("scores", "bins"),
    [([0, 0.5, 1], 2), ([3, 3], 10), ([n / 100 for n in range(38, 69)], 30)],
)
def test_histogram_matches_numpy(frame, scores, bins):
    df = frame([("live", score) for score in scores], "data_type string, x double")
    histogram_df = compute_signal_histogram(df, "x", {"live": bins})
    counts, edges = np.histogram(scores, bins)
    assert_rows_equal(
        histogram_df,
        [("live", n, edges[n], edges[n + 1], counts[n]) for n in range(bins)],
    )
