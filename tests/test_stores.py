"""Stores: idempotent publishing and event writes, merges, process ancestry.

All log lines are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from logsift.plans import base, incremental, publish
from logsift.plans.incremental import earliest_per_identity, identity_table, landed_events
from tests.tables import LINE_SCHEMA, lines, reread


def test_event_table_rerun_replaces(spark, tmp_path, sf001):
    out = str(tmp_path / "events")
    first = publish.event_table_build(spark, sf001, out=out).count()
    again = publish.event_table_build(spark, sf001, out=out).count()
    assert first == again == base.event_table(spark, sf001).count()


def _merge_rows():
    rnd = random.Random(9)
    sh = lines([("h", "/root/.bash_history", i * 60, rnd.choice(["ls", "id", "", "wget http://a/b"]))
                for i in range(80)])
    sh += [reread(r, 5000 + i, rnd.choice([5, 3600, 86400])) for i, r in enumerate(sh[::7])]
    return sh


def test_merge_ignores_batch_boundaries_and_replays(spark, tmp_path):
    sh = _merge_rows()
    schema = "line_id long, host string, origin string, byte_offset long, landed_at timestamp, value string"
    df = spark.createDataFrame(sh, schema)
    empty = df.limit(0)
    frames = lambda d: {"shell_lines": d, "audit_lines": empty, "journal_lines": empty}
    cols = ["line_id", "host", "origin", "byte_offset", "measurement", "ingest_ts", "event_type", "severity"]
    want = sorted(tuple(r) for r in earliest_per_identity(landed_events(frames(df))).select(*cols).collect())
    ordered = sorted(sh, key=lambda r: r[4])
    for cuts, reverse in (([40], False), ([10, 50, 70], False), ([], False), ([30, 60], True)):
        table = identity_table(str(tmp_path / f"t{len(cuts)}{reverse}"))
        bounds = [0, *cuts, len(ordered)]
        spans = list(zip(bounds, bounds[1:]))
        for a, b in (spans[::-1] if reverse else spans):
            batch = spark.createDataFrame(ordered[a:b], schema)
            incremental.merge_landed(spark, table, frames(batch))
            incremental.merge_landed(spark, table, frames(batch))  # replayed batch
        got = sorted(tuple(r) for r in table.read(spark).select(*cols).collect())
        assert got == want


def test_process_ancestry_tells_reused_pids_apart(spark):
    # Made-up system calls: second, pid, parent's pid, program.
    calls = [(1, 1, 0, "init"), (2, 10, 1, "sshd"), (3, 20, 10, "bash"), (4, 30, 20, "wget"), (5, 30, 20, "a.out"), (50, 20, 1, "cron"),
             (60, 31, 20, "sh"), (70, 10, 31, "nc"), (80, 40, 10, "id"), (90, 7, 8, "x"), (91, 8, 7, "y")]
    rows = lines([("h", "/var/log/audit/audit.log", s, f'type=SYSCALL msg=audit({1710000000 + s}.000:{s}): ppid={pp} pid={p} exe="{e}"') for s, p, pp, e in calls])
    rows += lines([("other", "/var/log/audit/audit.log", 1, 'type=SYSCALL msg=audit(1710000000.000:1): ppid=1 pid=10 exe="sshd"')], 500)
    records = base.audit_records(spark.createDataFrame(rows, LINE_SCHEMA), anchored=True)
    got = {(r["host"], r["pid"], r["exe"]): r["ancestors"] for r in incremental.ancestry(incremental.processes(records)).collect()}
    assert got == {
        ("h", 1, "init"): [0], ("h", 10, "sshd"): [1, 0], ("h", 20, "bash"): [10, 1, 0], ("h", 30, "a.out"): [20, 10, 1, 0], ("h", 20, "cron"): [1, 0],
        ("h", 31, "sh"): [20, 1, 0], ("h", 10, "nc"): [31, 20, 1, 0], ("h", 40, "id"): [10, 31, 20, 1, 0], ("h", 7, "x"): [8], ("h", 8, "y"): [7, 8],
        ("other", 10, "sshd"): [1]}


def test_a_merge_opens_only_parts_that_may_hold_its_lines(spark, tmp_path):
    table = identity_table(str(tmp_path / "ranged"))
    batches = [lines([("h", f"/home/{u}/.bash_history", 60 * b, f"id {b}") for u in "ab"], start_id=10 * b) for b in range(4)]
    made = [[(*r[:3], r[3] + 100 * b, *r[4:]) for r in rows] for b, rows in enumerate(batches)]

    def events(rows):
        frames = {n: spark.createDataFrame(rows if n == "shell_lines" else [], LINE_SCHEMA) for n in ("shell_lines", "audit_lines", "journal_lines")}
        return landed_events(frames)

    for rows in made[:3]:
        table.merge(spark, events(rows))
    assert table.parts_meeting(spark, events(made[3])) == []
    assert table.parts_meeting(spark, events([reread(made[1][0], 99, 500)])) == [1]
    table.merge(spark, events(made[3] + [reread(made[1][0], 99, 500)]))
    assert sorted(r["line_id"] for r in table.read(spark).collect()) == sorted(r[0] for rows in made for r in rows)
