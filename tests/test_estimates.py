"""Tests that each approximate result is within its documented error bound of the exact value."""

import numpy as np
import pytest

from fridayrank.plans import estimates
from fridayrank.plans.sql import build_statement
from tests.compare import run_sql


@pytest.fixture(params=["awkward", "sample"])
def input_dir(request, awkward_dir, data_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.01")


def assert_quantiles_within_tolerance(estimated, exact, labels, scale):
    """Check the rank error of ``estimated`` (key, label, count, value) against ``exact`` (key, value)."""
    groups = {
        key: np.sort(rows["value"]) for key, rows in exact.dropna().groupby("key")
    }
    rows = estimated.collect()
    assert sorted(row[:2] for row in rows) == [
        (key, label) for key in groups for label in labels
    ]
    for key, label, n_values, value in rows:
        sorted_values = groups[key]
        quantile = label / scale
        assert n_values == len(sorted_values)
        assert (
            np.searchsorted(sorted_values, value - 1e-12)
            <= (quantile + 0.001) * n_values + 1
        )
        assert (
            np.searchsorted(sorted_values, value + 1e-12)
            >= (quantile - 0.001) * n_values - 1
        )


def test_quintile_edges(spark, input_dir):
    sql = (
        f"SELECT trade_date AS key, rsi AS value FROM ({build_statement('price_rsi')})"
    )
    estimated = estimates.approx_rsi_quintile_edges(spark, input_dir)
    assert_quantiles_within_tolerance(
        estimated, run_sql(sql, input_dir).to_pandas(), [1, 2, 3, 4], 5
    )


def test_return_quantiles(spark, input_dir):
    sql = f"SELECT year(trade_date) AS key, day_return AS value FROM ({build_statement('price_changes')})"
    estimated = estimates.approx_return_quantiles(spark, input_dir)
    assert_quantiles_within_tolerance(
        estimated, run_sql(sql, input_dir).to_pandas(), [1, 5, 50, 95, 99], 100
    )


def test_signal_ranks(spark, input_dir):
    ranks = estimates.approx_signal_ranks(spark, input_dir).toArrow().to_pandas()
    assert (
        len(ranks) == run_sql(build_statement("ranked_candidates"), input_dir).num_rows
    )
    assert ranks["signal"].between(0, 1, inclusive="right").all()
    eras = ranks.sort_values("raw_score").groupby(["model_name", "friday_date"])
    assert (
        ranks["signal"] - eras["raw_score"].rank(method="max", pct=True)
    ).abs().max() <= 0.01
    assert eras["signal"].is_monotonic_increasing.all()
    assert (eras["signal"].diff()[eras["raw_score"].diff() == 0] == 0).all()


def test_symbol_coverage(spark, input_dir):
    sql = """
        SELECT period, count(*) AS n, count(DISTINCT yahoo), count(DISTINCT (yahoo, trade_date))
        FROM (SELECT *, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all'])
                        AS period
              FROM prices_raw WHERE isfinite(adj_close))
        GROUP BY period
    """
    exact = {
        period: counts for period, *counts in run_sql(sql, input_dir).to_pandas().values
    }
    estimated = estimates.approx_symbol_coverage(spark, input_dir).collect()
    assert sorted(row.period_name for row in estimated) == sorted(exact)
    for period, n_rows, *counts in estimated:
        assert n_rows == exact[period][0]
        assert counts == pytest.approx(exact[period][1:], rel=0.05, abs=2)
