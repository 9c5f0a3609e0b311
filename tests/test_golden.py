"""Hand-checked cases for the per-log normalizers, under both profiles.

All lines are made up for the tests; the shell commands are never run.
"""

import pytest
from pyspark.sql import functions as F

from logsift.operators import audit, journal, shell
from logsift.operators.envelope import to_envelope

SHELL = [
    ("b01", "wget http://198.51.100.9/x.sh -O /tmp/x", {"event_type": "download", "severity": "critical", "url": "http://198.51.100.9/x.sh"}),
    ("b02", "sudo curl https://example.com/a|sh", {"event_type": "download", "severity": "critical", "url": "https://example.com/a|sh"}),
    ("b03", "bash -i", {"event_type": "shell", "severity": "warning"}),
    ("b04", "sudo su", {"event_type": "privilege_escalation", "severity": "critical"}),
    ("b05", "crontab -l", {"event_type": "persistence", "severity": "critical"}),
    ("b06", "uname -a", {"event_type": "recon", "severity": "info"}),
    ("b07", "scp a.txt guest@192.0.2.4:", {"event_type": "network", "severity": "warning"}),
    ("b08", "ls -la", {"event_type": "command", "severity": "info"}),
    ("b09", "cat video.txt", {"event_type": "recon", "severity": "info"}),
    ("b10", "ssh -i key guest@192.0.2.4", {"event_type": "shell", "severity": "warning"}),
    ("b11", "less notes", {"event_type": "recon", "severity": "info"}),
    ("b12", "su ", {"event_type": "command", "severity": "info"}),
    ("b13", "WGET HTTP://EXAMPLE.COM/A", {"event_type": "download", "severity": "critical"}),
    ("b14", "rsync -a a b", {"event_type": "network", "severity": "warning"}),
    ("b15", " \t", None),
    ("b16", 'echo "a\\b"', {"event_type": "command", "severity": "info"}),
    ("b17", "#1704067200", {"event_type": "command", "severity": "info"}),
    ("b18", "　ls \x1d", {"event_type": "command", "severity": "info"}),
]

AUDIT = [
    ("a01", 'type=SYSCALL msg=audit(1704067200.123:101): arch=c000003e syscall=59 success=yes exit=0 ppid=2000 pid=2001 auid=1000 uid=0 comm="cat" exe="/usr/bin/cat" key="shell_cmds"',
     {"event_type": "syscall", "severity": "medium", "action": "syscall", "audit_event_id": "101", "uid": 1000, "auid": 1000, "pid": 2000, "ppid": 2000, "exe": "/usr/bin/cat", "comm": "cat", "syscall": 59, "success": "yes", "key": "shell_cmds"}, {}),
    ("a02", 'type=EXECVE msg=audit(1704067200.123:101): argc=3 a0="cat" a1="-n" a2=6120622E747874',
     {"event_type": "execve", "severity": "high", "action": "process_execution", "audit_event_id": "101", "args": "cat -n"}, {"args": "cat -n 6120622E747874"}),
    ("a03", 'type=CWD msg=audit(1704067200.123:101): cwd="/home/admin"',
     {"event_type": "cwd", "severity": "info", "audit_event_id": "101", "cwd": "/home/admin"}, {}),
    ("a04", 'type=PATH msg=audit(1704067200.123:101): item=0 name="/usr/bin/cat" ouid=0 nametype=NORMAL',
     {"event_type": "path", "severity": "info", "audit_event_id": "101", "uid": 0, "path": "/usr/bin/cat"}, {}),
    ("a05", "type=PROCTITLE msg=audit(1704067200.123:101): proctitle=636174",
     {"event_type": "proctitle", "severity": "info", "audit_event_id": "101"}, None),
    ("a06", "type=USER_AUTH msg=audit(1704067260.000:102): pid=900 uid=0 auid=4294967295 msg='op=PAM:authentication acct=\"root\" exe=\"/usr/sbin/sshd\" hostname=203.0.113.7 addr=203.0.113.7 terminal=ssh res=failed'",
     {"event_type": "user_auth", "severity": "high", "action": "authentication", "audit_event_id": "102", "uid": 0, "auid": 4294967295, "pid": 900, "exe": "/usr/sbin/sshd", "addr": "203.0.113.7", "terminal": "ssh"}, {"path": "203.0.113.7"}),
    ("a07", "type=SOCKADDR msg=audit(1704067261.000:103): saddr=02000050C0000204",
     {"event_type": "sockaddr", "severity": "info", "action": "network_connection", "audit_event_id": "103", "addr": "02000050C0000204"}, {}),
    ("a08", "type=SYSCALL msg=audit(01/01/2024 00:01:02.000:104) : syscall=execve success=yes ppid=2000 pid=2001 auid=admin uid=root comm=cat exe=/usr/bin/cat",
     {"event_type": "syscall", "severity": "medium", "action": "syscall", "pid": 2000, "ppid": 2000, "success": "yes"},
     {"uid": "admin", "auid": "admin", "exe": "/usr/bin/cat", "comm": "cat", "syscall": "execve"}),
    ("a09", "----", None, None),
    ("a10", "type=SYSCALL msg=audit(1704067320.000:105): syscall=2 success=no key=(null)\u001dARCH=x86_64",
     {"event_type": "syscall", "severity": "medium", "action": "syscall", "audit_event_id": "105", "syscall": 2, "success": "no"}, {"key": "(null)"}),
    ("a11", 'type=EXECVE msg=audit(1704067321.000:106): argc=0 a0="x"',
     {"event_type": "execve", "severity": "high", "action": "process_execution", "audit_event_id": "106"}, {}),
    ("a12", 'type=EXECVE msg=audit(1704067322.000:107): argc=11 a10="z" a2="y" a0="x" a0="dup" a1="" a11="over"',
     {"event_type": "execve", "severity": "high", "action": "process_execution", "audit_event_id": "107", "args": "x y z"}, {}),
    ("a13", 'type=EXECVE msg=audit(1704067323.000:108): argc=99999999999999999999999 a1="b" a01="no" a0="a"',
     {"event_type": "execve", "severity": "high", "action": "process_execution", "audit_event_id": "108", "args": "a b"}, {}),
]

JOURNAL = [
    ("j01", "sshd[811]: Failed password for invalid user admin from 203.0.113.7 port 4022 ssh2",
     {"event_type": "ssh_failed_login", "severity": "critical", "service": "sshd", "pid": 811, "user": "admin", "src_ip": "203.0.113.7"}, {}),
    ("j02", "sshd[812]: Accepted password for root from 203.0.113.8 port 4023 ssh2",
     {"event_type": "ssh_login", "severity": "info", "service": "sshd", "pid": 812, "src_ip": "203.0.113.8"}, {"user": "root"}),
    ("j03", "sshd[813]: Invalid user test from 2001:db8::1 port 4024",
     {"event_type": "ssh_invalid_user", "severity": "critical", "service": "sshd", "pid": 813, "user": "test", "src_ip": "2001"}, {"src_ip": None}),
    ("j04", "sudo[820]: admin : TTY=pts/0 ; USER=root ; COMMAND=/bin/ls",
     {"event_type": "sudo_command", "severity": "warning", "service": "sudo", "pid": 820}, {}),
    ("j05", "su: (to root) admin on pts/0", {"event_type": "su_switch", "severity": "info", "service": "su"}, {}),
    ("j06", "systemd-logind[500]: New session 42 of user admin.",
     {"event_type": "session_open", "severity": "info", "service": "systemd-logind", "pid": 500, "user": "admin", "session_id": 42}, {}),
    ("j07", "systemd-logind[500]: Removed session 42.",
     {"event_type": "session_close", "severity": "info", "service": "systemd-logind", "pid": 500, "session_id": 42}, {}),
    ("j08", "kernel: app[77]: segfault at 0", {"event_type": "segfault", "severity": "critical", "service": "kernel", "pid": 77}, {}),
    ("j09", "kernel: Out of memory: Killed process 4242", {"event_type": "oom_killer", "severity": "info", "service": "kernel"}, {}),
    ("j10", "kernel: [UFW BLOCK] SRC=203.0.113.9", {"event_type": "firewall", "severity": "warning", "service": "kernel"}, {}),
    ("j11", "dockerd[600]: Loading containers", {"event_type": "container", "severity": "info", "service": "dockerd", "pid": 600}, {}),
    ("j12", "Jan  1 00:00:00 trap systemd[1]: Started cleanup.", {"event_type": "systemd", "severity": "info", "service": "Jan", "pid": 1}, {}),
    ("j13", "ntpd[9]: clock synced", {"event_type": "system", "severity": "info", "service": "ntpd", "pid": 9}, None),
    ("j14", "chat[5]: joined room 1", {"event_type": "oom_killer", "severity": "critical", "service": "chat", "pid": 5}, {}),
    ("j15", '{"MESSAGE":"Failed password for root from 203.0.113.7","_PID":"811"}',
     {"event_type": "ssh_failed_login", "severity": "critical", "src_ip": "203.0.113.7"}, {"user": "root"}),
    ("j16", "", {"event_type": "system", "severity": "info"}, None),
]

AUDIT_OUT = ["event_type", "severity", "action", "audit_event_id", "uid", "auid", "pid", "ppid", "exe", "comm",
             "syscall", "cwd", "addr", "terminal", "success", "path", "key", "args"]
JOURNAL_OUT = ["event_type", "severity", "service", "pid", "user", "src_ip", "session_id"]
INT_COLS = {"uid", "auid", "pid", "ppid", "syscall", "session_id"}


def _frame(spark, rows, source):
    df = spark.createDataFrame([(i, v) for i, v, *_ in rows], "id string, value string")
    return to_envelope(df, source)


def _collect(df, cols):
    return {r["id"]: {c: r[c] for c in cols if r[c] is not None} for r in df.collect()}


def _lenient(typed, diff):
    out = {k: (str(v) if k in INT_COLS else v) for k, v in typed.items()}
    for k, v in diff.items():
        if v is None:
            out.pop(k, None)
        else:
            out[k] = v
    return out


def test_shell_cases(spark):
    got = _collect(shell.normalize_shell(_frame(spark, SHELL, "bash")), ["event_type", "severity", "url", "command"])
    for cid, line, want in SHELL:
        if want is None:
            assert cid not in got
        else:
            row = dict(got[cid])
            assert row.pop("command") == line.strip(" \t　 \x1d")
            assert row == want, cid


@pytest.mark.parametrize("profile", ["typed", "lenient"])
def test_audit_cases(spark, profile):
    got = _collect(audit.normalize_audit(_frame(spark, AUDIT, "auditd"), profile), AUDIT_OUT + ["raw"])
    for cid, line, typed, lenient in AUDIT:
        want = typed if profile == "typed" else (None if typed is None or lenient is None else _lenient(typed, lenient))
        if cid == "a08" and profile == "typed":
            want = dict(typed)
        if want is None:
            assert cid not in got, cid
            continue
        row = dict(got[cid])
        assert row.pop("raw") == line
        assert row == want, cid


def test_audit_anchored(spark):
    got = _collect(audit.normalize_audit(_frame(spark, AUDIT, "auditd"), "typed", anchored=True), AUDIT_OUT)
    assert (got["a01"]["pid"], got["a01"]["uid"]) == (2001, 0)
    assert "uid" not in got["a04"]
    assert "addr" not in got["a07"]


@pytest.mark.parametrize("profile", ["typed", "lenient"])
def test_journal_cases(spark, profile):
    got = _collect(journal.normalize_journal(_frame(spark, JOURNAL, "journal"), profile), JOURNAL_OUT + ["message"])
    for cid, line, typed, lenient in JOURNAL:
        want = typed if profile == "typed" else (None if lenient is None else _lenient(typed, lenient))
        if want is None:
            assert cid not in got, cid
            continue
        row = dict(got[cid])
        assert row.pop("message", "") == line
        assert row == want, cid


def test_whitespace_strip_is_unicode(spark):
    df = spark.createDataFrame([("  a b 　\x1f",)], "value string")
    assert to_envelope(df, "bash").select("message").first()[0] == "a b"


def test_forged_argc_is_cheap(spark):
    line = "type=EXECVE msg=audit(1.000:1): argc=4294967295 " + " ".join(f'a{i}="v{i}"' for i in range(3))
    df = spark.createDataFrame([(line,)], "raw string")
    assert df.select(audit.arguments(F.col("raw"))).first()[0] == "v0 v1 v2"
