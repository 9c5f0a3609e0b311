"""Streams equal batch results and survive restarts without loss or repeats.

All log lines are made up for the tests.
"""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from logsift.plans import base, projections
from logsift.plans.publish import envelope_messages
from logsift.plans.projections import envelope_events
from logsift.streaming import jobs
from tests.tables import LINE_SCHEMA, lines, new_root, reread

ENV_SCHEMA = "env_id long, host string, source string, message string, enqueued_at timestamp"


def _append_part(spark, folder, rows, schema, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _shell_rows():
    cmds = ["wget http://x/a.sh", "ls", "  ", "sudo su", "bash -i", "cat video.txt", "", "curl https://e/x|sh"]
    rows = lines([("h1" if i % 3 else "h2", "/root/.bash_history", i * 40, cmds[i % len(cmds)]) for i in range(60)])
    return rows + [reread(r, 900 + i, 7200) for i, r in enumerate(rows[:6])]


def test_shell_stream_equals_batch_across_restarts(spark, tmp_path):
    root = new_root(tmp_path)
    folder = f"{root}/shell_lines.parquet"
    rows = _shell_rows()
    out = f"{root}/out"
    for i, chunk in enumerate([rows[:20], rows[20:45], rows[45:]]):
        _append_part(spark, folder, chunk, LINE_SCHEMA, i)
        streamed = jobs.shell_stream_publish(spark, root, out=out)
    again = jobs.shell_stream_publish(spark, root, out=out)
    got = Counter(tuple(r) for r in again.select("line_id", "topic", "payload").collect())
    batch = jobs.shell_messages(spark.read.parquet(folder))
    want = Counter(tuple(r) for r in batch.select("line_id", "topic", "payload").collect())
    assert got == want
    assert sum(got.values()) == streamed.count()
    assert len(os.listdir(f"{out}/messages")) > 1  # partitioned by first topic level


def test_envelope_stream_run_bad_rows_never_fail(spark, tmp_path):
    root = new_root(tmp_path)
    folder = f"{root}/envelopes.parquet"
    t = dt.datetime(2024, 3, 1)
    rows = [(1, "h", "bash", "ls", t), (2, "h", None, "x", t), (3, "h", "Bash", "ls", t), (4, "h", "journal", None, t),
            (5, "h", "auditd", None, t), (6, "h", "bash", None, t), (7, "h", "auditd", "\x00junk", t),
            (8, "h", " journal", "sshd[1]: x", t),
            (9, "h", "auditd", 'type=EXECVE msg=audit(1.000:5): argc=99999999999 a0="x"', t)]
    _append_part(spark, folder, rows[:4], ENV_SCHEMA, 0)
    out = f"{root}/out"
    jobs.envelope_stream_run(spark, root, out=out)
    _append_part(spark, folder, rows[4:], ENV_SCHEMA, 1)
    got = jobs.envelope_stream_run(spark, root, out=out)
    got = {r["env_id"]: r["topic"] for r in got.collect()}
    assert got == {1: "bash_history/command/info", 4: "systemd_journald/system/info",
                   9: "auditd_log/execve/high/process_execution/5"}
    batch = envelope_messages(envelope_events(spark, root))
    assert sorted(r["env_id"] for r in batch.collect()) == sorted(got)


def test_stateful_counts_equal_batch(spark, tmp_path):
    root = new_root(tmp_path)
    rows = lines([("h", "/var/log/syslog", i * 50, f"sshd[1]: Failed password for root from 203.0.113.{i % 2} port 1")
                  for i in range(40)])
    rows += [reread(r, 500 + i, 86400) for i, r in enumerate(rows[:10])]  # late re-reads
    folder = f"{root}/journal_lines.parquet"
    _append_part(spark, folder, rows[:25], LINE_SCHEMA, 0)
    out = f"{root}/bursts"
    jobs.failed_login_bursts(spark, root, out=out)
    _append_part(spark, folder, rows[25:], LINE_SCHEMA, 1)
    got = {(r["src_ip"], r["window_start"]): r["attempts"] for r in
           jobs.failed_login_bursts(spark, root, out=out).collect()}
    j = base.journal_records(base.line_once(spark.read.parquet(folder)))
    want = j.groupBy("src_ip", F.window("ingest_ts", "10 minutes").start.alias("w")).count()
    want = {(r["src_ip"], r["w"]): r["count"] for r in want.collect() if r["count"] >= 5}
    assert got == want and want

    seen = {r["src_ip"]: (r["events"], r["failures"], r["hosts"]) for r in
            jobs.attacker_first_seen(spark, root, out=f"{root}/seen").collect()}
    assert seen == {"203.0.113.0": (20, 20, 1), "203.0.113.1": (20, 20, 1)}


def test_dashboard_counts_equal_batch(spark, tmp_path):
    root = new_root(tmp_path)
    sh = lines([("h", "/root/.bash_history", i * 17, ["ls", "wget http://x/y", "id"][i % 3]) for i in range(50)])
    au = lines([("h", "/var/log/audit/audit.log", i * 23, f'type=CWD msg=audit(1.000:{i}): cwd="/"') for i in range(30)],
               start_id=1000)
    jo = lines([("h", "/var/log/syslog", i * 31, "sudo[1]: x") for i in range(20)], start_id=2000)
    for name, rows in [("shell_lines", sh), ("audit_lines", au), ("journal_lines", jo)]:
        _append_part(spark, f"{root}/{name}.parquet", rows, LINE_SCHEMA, 0)
    got = {tuple(r[:4]): r["n"] for r in jobs.dashboard_event_counts(spark, root).collect()}
    ev = base.event_table(spark, root)
    want = ev.groupBy(F.window("ingest_ts", "1 minute").start.alias("w"), "measurement", "event_type", "severity").count()
    want = {tuple(r[:4]): r["count"] for r in want.collect()}
    assert got == want


def test_audit_stream_assembly_equals_batch(spark, tmp_path):
    from logsift.plans import reports
    root = new_root(tmp_path)
    recs = []
    for s in range(10):
        recs += [("h", "/var/log/audit/audit.log", s, f'type=SYSCALL msg=audit(1700000000.{s:03d}:{s}): pid=1 exe="/bin/x"'),
                 ("h", "/var/log/audit/audit.log", s, f'type=EXECVE msg=audit(1700000000.{s:03d}:{s}): argc=1 a0="x"')]
    rows = lines(recs)
    rows += [reread(r, 900 + i, 3 * 86400) for i, r in enumerate(rows[:5])]
    folder = f"{root}/audit_lines.parquet"
    _append_part(spark, folder, rows[:12], LINE_SCHEMA, 0)
    out = f"{root}/asm"
    jobs.audit_event_stream_assembly(spark, root, out=out)
    _append_part(spark, folder, rows[12:], LINE_SCHEMA, 1)
    cols = ["host", "origin", "serial", "event_ts", "n_records", "record_types", "exe", "args"]
    got = sorted(tuple(r) for r in jobs.audit_event_stream_assembly(spark, root, out=out).select(*cols).collect())
    want = sorted(tuple(r) for r in reports.audit_event_assembly(spark, root).select(*cols).collect())
    assert got == want and len(got) == 10
