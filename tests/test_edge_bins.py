"""Tests that quantile cuts on packed arrays are exact while exploding only a few values to rows."""

import math
from datetime import date, timedelta
from random import Random

import pytest

from fridayrank.operators import edge_bins
from fridayrank.operators.packs import unpack
from fridayrank.operators.quantiles import MAX_ARRAY_ROWS, compute_quantile_cuts
from tests.compare import measure_shuffle_row_counts

SCHEMA = "trade_date array<date>, x array<double>, y array<double>"
DAYS = [date(1969, 12, 29) + timedelta(day) for day in range(6)]
EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    5e-324,
    -5e-324,
    1e308,
    -2.0,
]


@pytest.mark.parametrize(("q", "max_rows"), [(5, MAX_ARRAY_ROWS), (9, 10)])
def test_cuts_match_for_packed_and_unpacked_input(
    frame, many_partitions, monkeypatch, q, max_rows
):
    monkeypatch.setattr(edge_bins, "VALUES_PER_HISTOGRAM", 7)
    rng = Random(3)

    def make_series(last_value):
        near_one = 1 + rng.random() / 1e6
        return [
            rng.gauss(),
            rng.choice(EDGE_CASE_VALUES),
            near_one,
            7.0,
            float(rng.randint(0, 2)),
            last_value,
        ]

    rows = [(DAYS, make_series(None), make_series(rng.random())) for _ in range(301)]
    packed = frame(rows, SCHEMA).repartition(3)
    actual = compute_quantile_cuts(packed, ["x", "y"], q, max_array_rows=max_rows)
    expected = compute_quantile_cuts(unpack(packed), ["x", "y"], q)
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_only_values_in_boundary_bins_are_shuffled(frame):
    rows = [(DAYS, [float(n)] * 6, [-float(n)] * 6) for n in range(2000)]
    # The bins containing 0 and 1999 have 1 and 8 values; those at the four cuts have 4, 8, 16 and 16.
    assert max(
        measure_shuffle_row_counts(
            compute_quantile_cuts(frame(rows, SCHEMA), ["x", "y"])
        )
    ) == 53 * 2 * len(DAYS)


def test_empty_input_returns_no_cuts(frame, many_partitions):
    assert compute_quantile_cuts(frame([], SCHEMA), ["x", "y"]).isEmpty()
