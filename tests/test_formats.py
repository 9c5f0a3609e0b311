"""Wire formats: topics, payloads, documents and line protocol, both directions.

All log lines are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logsift.operators import audit, decode, formats, journal, normalize, routing, shell
from logsift.operators.envelope import to_envelope

CLOCK = dt.datetime(2024, 1, 1, 0, 0, 0)
NS = 1704067200000000000


def _records(spark, profile="typed"):
    rows = [
        ("b01", "bash", "wget http://198.51.100.9/x.sh -O /tmp/x"),
        ("b08", "bash", "ls -la"),
        ("b16", "bash", 'echo "a\\b"'),
        ("a02", "auditd", 'type=EXECVE msg=audit(1704067200.123:101): argc=3 a0="cat" a1="-n" a2=6120622E747874'),
        ("a03", "auditd", 'type=CWD msg=audit(1704067200.123:101): cwd="/home/admin"'),
        ("a08", "auditd", "type=SYSCALL msg=audit(01/01/2024 00:01:02.000:104) : syscall=execve success=yes ppid=2000 pid=2001 auid=admin uid=root comm=cat exe=/usr/bin/cat"),
        ("j01", "journal", "sshd[811]: Failed password for invalid user admin from 203.0.113.7 port 4022 ssh2"),
        ("j07", "journal", "systemd-logind[500]: Removed session 42."),
        ("j16", "journal", ""),
        ("g01", "nginx", 'GET "/"'),
    ]
    df = spark.createDataFrame([(i, s, m, CLOCK) for i, s, m in rows], "id string, source string, message string, at timestamp")
    ev = normalize.normalize_envelopes(df, profile=profile, unknown="generic")
    ev = normalize.stamp_time(ev, at="at")
    return normalize.to_event_table(ev, ["id"], profile)


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


def test_topics(spark):
    topics = _by_id(routing.route_by_tags(_records(spark)), "topic")
    assert topics["b01"] == "bash_history/download/critical"
    assert topics["a02"] == "auditd_log/execve/high/process_execution/101"
    assert topics["a03"] == "auditd_log/cwd/info/101"
    assert topics["a08"] == "auditd_log/syscall/medium/syscall"
    assert topics["j01"] == "systemd_journald/ssh_failed_login/critical/sshd"
    assert topics["j16"] == "systemd_journald/system/info"
    assert topics["g01"] == "generic_log/nginx/generic"


def test_payload_and_document(spark):
    rec = _records(spark)
    payload = json.loads(_by_id(formats.encode_payloads(rec), "payload")["b08"])
    assert payload == {"time": NS, "fields": {"command": "ls -la", "url": None}}
    docs = formats.encode_documents(rec)
    doc = json.loads(_by_id(docs, "document")["b08"])
    assert doc == {"measurement": "bash_history", "time": NS, "tags": {"event_type": "command"},
                   "fields": {"command": "ls -la", "severity": "info", "url": None}}
    routed = _by_id(routing.route_by_measurement(docs, routing.ROUTES), "topic")
    assert routed["b01"] == "host/commands/bash"
    assert routed["a02"] == "host/security/auditd"
    assert routed["j01"] == "host/unknown"
    assert routed["g01"] == "host/unknown"
    both = _by_id(routing.route_by_measurement(docs, routing.ROUTES_BOTH_SPELLINGS), "topic")
    assert both["j01"] == "host/system/journal"


def test_line_protocol_verbatim(spark):
    lines = _by_id(formats.encode_line_protocol(_records(spark, "lenient"), verbatim=True), "line")
    assert lines["b16"] == 'bash_history,event_type=command command="echo \\"a\\\\b\\"",severity="info"'
    assert lines["a03"] == ('auditd_log,event_type=cwd,audit_event_id=101 severity="info",action="None",'
                            'raw="type=CWD msg=audit(1704067200.123:101): cwd=\\"/home/admin\\"",cwd="/home/admin"')
    assert lines["j07"] == ('systemd-journald,event_type=session_close,service=systemd-logind severity="info",'
                            'message="systemd-logind[500]: Removed session 42.",pid="500",user="None",'
                            'src_ip="None",session_id="42"')
    assert lines["g01"] == 'generic_log,source=nginx,event_type=generic,severity=info message="GET \\"/\\""'


def test_line_protocol_default_omits_nulls_and_escapes(spark):
    lines = _by_id(formats.encode_line_protocol(_records(spark, "lenient")), "line")
    assert lines["a03"] == ('auditd_log,event_type=cwd,audit_event_id=101 severity="info",'
                            'raw="type=CWD msg=audit(1704067200.123:101): cwd=\\"/home/admin\\"",cwd="/home/admin"')
    assert lines["j07"] == ('systemd-journald,event_type=session_close,service=systemd-logind severity="info",'
                            'message="systemd-logind[500]: Removed session 42.",pid="500",session_id="42"')
    assert lines["a02"].endswith(',args="cat -n 6120622E747874"')


def test_line_protocol_round_trip(spark):
    rec = _records(spark, "lenient")
    enc = formats.encode_line_protocol(rec)
    dec = formats.decode_line_protocol(enc, col="line")
    for r in dec.collect():
        assert not r["malformed"], r["line"]
    got = {r["id"]: r for r in dec.collect()}
    src = {r["id"]: r for r in rec.collect()}
    assert got["b16"]["fields"]["command"] == src["b16"]["command"]
    assert got["a03"]["fields"]["raw"] == src["a03"]["raw"]
    assert got["a03"]["tags"] == {"event_type": "cwd", "audit_event_id": "101"}
    assert got["j01"]["fields"]["message"] == src["j01"]["message"]
    assert got["g01"]["measurement"] == "generic_log"
    assert got["j07"]["measurement"] == "systemd-journald"


@pytest.mark.parametrize("line,meas,tags,fields,ts,bad", [
    ('m,a=1,b=x\\ y f="q\\"v",n=5i,x=1.5,t=true 1700000000000000000', "m", {"a": "1", "b": "x y"},
     {"f": 'q"v', "n": "5", "x": "1.5", "t": "true"}, 1700000000000000000, False),
    ('m f="None"\n', "m", {}, {"f": "None"}, None, False),
    ("m", None, None, None, None, True),
    ("m,a=1", None, None, None, None, True),
    ('m f="unterminated', None, None, None, None, True),
    ('m args=cat -n', None, None, None, None, True),
    ('m f="a,b c"', "m", {}, {"f": "a,b c"}, None, False),
    ('m f=1i,f=2i', "m", {}, {"f": "2"}, None, False),
])
def test_decode_line_protocol_cases(spark, line, meas, tags, fields, ts, bad):
    df = spark.createDataFrame([(line,)], "line string")
    r = formats.decode_line_protocol(df).first()
    assert r["malformed"] is bad
    assert r["measurement"] == meas
    assert (r["tags"], r["fields"], r["time_ns"]) == (tags, fields, ts)


def test_decode_skips_blank_and_comments(spark):
    df = spark.createDataFrame([("",), ("  ",), ("# note",), ("m f=1i",)], "line string")
    assert formats.decode_line_protocol(df).count() == 1


def test_decode_json_messages(spark):
    rows = [
        (1, "auditd_log/cwd/info/101", json.dumps({"time": NS, "fields": {"raw": "x", "pid": 7}})),
        (2, "auditd_log/execve/high/process_execution/102", json.dumps({"time": NS, "fields": {"args": "a b", "pid": 1.5}})),
        (3, "host/security/auditd", json.dumps({"measurement": "auditd_log", "time": NS,
                                                 "tags": {"event_type": "path", "audit_event_id": "9"},
                                                 "fields": {"severity": "info", "action": None}})),
        (4, "bash_history/command/info", '{"time": '),
        (5, "weather/x", json.dumps({"time": NS, "fields": {}})),
        (6, "systemd_journald/ssh_login/info/sshd", json.dumps({"time": NS, "fields": {"session_id": "12"}})),
    ]
    df = spark.createDataFrame(rows, "msg_id long, topic string, payload string")
    got = {r["msg_id"]: r for r in decode.decode_json_messages(df).collect()}
    assert set(got) == {1, 2, 3, 6}
    assert (got[1]["audit_event_id"], got[1]["action"], got[1]["severity"], got[1]["pid"]) == ("101", None, "info", 7)
    assert (got[2]["action"], got[2]["audit_event_id"], got[2]["pid"], got[2]["args"]) == \
        ("process_execution", "102", None, "a b")
    assert (got[3]["measurement"], got[3]["event_type"], got[3]["severity"]) == ("auditd_log", "path", "info")
    assert got[3]["event_ts"] == CLOCK
    assert got[6]["service"] == "sshd"


def test_route_by_measurement_never_fails(spark):
    rows = [("",), ("not json",), ('{"measurement": "bash_history"} trailing',), ("[1]",),
            ('{"measurement": null}',), ('{"measurement": "systemd_journald"}',), (None,)]
    df = spark.createDataFrame(rows, "payload string")
    got = [r["topic"] for r in routing.route_by_measurement(df, col="payload").collect()]
    assert got == [None, None, None, None, None, "host/unknown", None]


def test_subscribe_filters(spark):
    topics = ["host", "host/unknown", "host/security/auditd", "hosts/x", "bash_history/a/b", "a//c", "a/b/c"]
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    kept = [r["topic"] for r in routing.subscribe(df).collect()]
    assert kept == ["host", "host/unknown", "host/security/auditd"]
    got = {r["topic"]: r["filter"] for r in routing.subscribe(df, ["a/+/c", "#"]).collect()}
    assert got["a//c"] == "a/+/c" and got["a/b/c"] == "a/+/c" and got["hosts/x"] == "#"
    with pytest.raises(ValueError):
        routing.topic_filter_regex("a/#/b")


def test_label_line_protocol(spark):
    df = spark.createDataFrame([("m,t=1 f=1",), ("nospace",), (" lead",), ("a\\,b c=1",)], "line string")
    got = [r["measurement"] for r in routing.label_line_protocol(df).collect()]
    assert got == ["m", None, "", "a\\"]
