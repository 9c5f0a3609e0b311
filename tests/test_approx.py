"""Approximate reports stay within their stated error against exact answers."""

import bisect
import os
from collections import defaultdict

import pytest

from logsift.plans import reports
from tests.compare import duck


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_ingest_lag_percentiles_within_rank_error(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    con = duck(root)
    lags = defaultdict(list)
    sql = """select host, (epoch_us(landed_at) - (cast(regexp_extract(value, 'msg=audit\\(([0-9]+)\\.([0-9]{3}):', 1) as bigint) * 1000000
              + cast(regexp_extract(value, 'msg=audit\\(([0-9]+)\\.([0-9]{3}):', 2) as bigint) * 1000)) / 1e6
             from audit_lines where regexp_matches(value, 'msg=audit\\(([0-9]+)\\.([0-9]{3}):')"""
    for host, lag in con.execute(sql).fetchall():
        lags[host].append(lag)
    got = {r["host"]: r for r in reports.ingest_lag_quantiles(spark, root).collect()}
    assert set(got) == set(lags)
    for host, r in got.items():
        vals = sorted(lags[host])
        n = len(vals)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = r[col]
            lo, hi = bisect.bisect_left(vals, v - 1e-6), bisect.bisect_right(vals, v + 1e-6)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (host, col, v)
