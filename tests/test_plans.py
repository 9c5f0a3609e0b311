"""Physical plans: per-line jobs are one narrow stage over a pruned scan."""

import os

from logsift.plans import projections, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalize_envelopes_is_one_scan_without_shuffle_or_python(spark, sf001):
    plan = _plan(projections.normalize_envelopes(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    # At most the round-robin spread of a single-split table; never a hash shuffle.
    assert "hashpartitioning" not in plan
    assert "Python" not in plan


def test_projection_reads_only_needed_columns(spark, sf001):
    plan = _plan(projections.classify_commands(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_reputation_join_is_broadcast(spark, sf001):
    plan = _plan(reports.reputation_enrich(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
