"""Stores that grow by batches, strict JSON, and streams without any result.

All messages and log lines are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest

from logsift.operators import routing
from logsift.streaming import jobs
from logsift.streaming.follow import follow_logs
from tests.tables import LINE_SCHEMA, lines, new_root

NOON = dt.datetime(2024, 3, 1, 12)


def _message(i, minute, payload=None):
    body = payload or json.dumps({"measurement": "bash_history", "time": 1709294400 * 10**9, "tags": {"event_type": "x"}, "fields": {"n": i}})
    return i, NOON + dt.timedelta(minutes=minute), "host/commands/bash", body


@pytest.mark.parametrize(("text", "measurement"), [
    ('{"measurement": "a"}', "a"), ('{"measurement": "a"}\n', "a"), ('\t {"measurement": "a"} \t\r\n', "a"),
    ('{"measurement": "a"} {"measurement": "b"}', None), ('{"measurement": "a"} }', None), ('{"measurement": "a"}, 1', None),
    ('{"measurement": "a"}],[1', None), ('{"measurement": 5}', None), ('{"measurement": true}', None), ('{"measurement": {"a": 1}}', None),
    ('{"measurement": null}', None), ('["measurement"]', None), ("", None), (None, None),
])
def test_only_whole_objects_with_a_string_measurement_are_routed(spark, text, measurement):
    row = routing.route_by_measurement(spark.createDataFrame([(text,)], "document string")).first()
    assert row["measurement"] == measurement
    assert (row["topic"] is None) == (measurement is None)


def test_files_that_look_old_are_followed(spark, tmp_path):
    folder, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    os.mkdir(folder)

    def land(name, age_days):
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            f.write(f"{name} 1\n{name} 2\n")
        then = NOON.timestamp() - age_days * 86400
        os.utime(path, (then, then))

    def run():
        stream = follow_logs(spark, folder, "bash", checkpoint)
        query = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
        query.awaitTermination()

    land("present", 0)
    run()
    land("old", 40)
    run()
    land("older name", 400)
    land("new", -1)
    run()
    run()
    got = sorted(r["value"] for r in spark.read.schema("value string").parquet(out).collect())
    assert got == sorted(f"{n} {i}" for n in ("old", "older name", "new") for i in (1, 2))


def test_streams_without_results_return_no_rows(spark, tmp_path):
    root = new_root(tmp_path)
    spark.createDataFrame(lines([("h", "/root/.bash_history", 0, "  ")]), LINE_SCHEMA).write.parquet(f"{root}/shell_lines.parquet")
    for name in ("journal_lines", "audit_lines"):
        spark.createDataFrame(lines([("h", "/var/log/x", 0, "")]), LINE_SCHEMA).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([(1, "h", None, "x", NOON)], "env_id long, host string, source string, message string, enqueued_at timestamp").write.parquet(
        f"{root}/envelopes.parquet")
    for job in (jobs.shell_stream_publish, jobs.envelope_stream_run, jobs.failed_login_bursts, jobs.attacker_first_seen, jobs.audit_event_stream_assembly):
        result = job(spark, root)
        assert result.columns and result.count() == 0, job.__name__
    assert jobs.dashboard_event_counts(spark, root).columns[0] == "window_start"
