"""Stored predictions are shuffled only once when joined with labels."""

import re

from fridayrank.plans.sql import build_statement
from fridayrank.sources.inputs import Inputs
from fridayrank.streaming.scores import EraScoresView, union_predictions_and_labels
from tests.compare import assert_matches_sql


def test_deduplication_and_join_share_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = Inputs(spark, awkward_dir)
    view = EraScoresView(spark, str(tmp_path))
    merged_dfs = []
    monkeypatch.setattr(view.scores, "merge", merged_dfs.append)
    view.update(
        union_predictions_and_labels(inputs["candidate_scores"], inputs.targets)
    )
    plan = merged_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(.*ticker", plan)) == 2
    assert_matches_sql(merged_dfs[0], build_statement("stream_era_scores"), awkward_dir)
