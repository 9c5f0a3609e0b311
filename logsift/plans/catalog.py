"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logsift.plans import consume, incremental, investigations, projections, publish, reports

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    out: dict[str, Job] = {}
    for mod in (projections, publish, consume, reports, investigations, incremental):
        for name in getattr(mod, "__all__", None) or dir(mod):
            fn = getattr(mod, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "root"):
                out[name] = fn
    from logsift.streaming import jobs as streaming
    for name in ["shell_stream_publish", "envelope_stream_run", "dashboard_event_counts", "failed_login_bursts",
                 "attacker_first_seen", "audit_event_stream_assembly", "collection_progress",
                 "live_break_in_alerts"]:
        out[name] = getattr(streaming, name)
    return out
