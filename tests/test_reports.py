"""Sequence, range and ranking reports against brute-force Python on built rows.

Every log line here is made up for the tests.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from logsift.functions.windows import top_k
from logsift.plans import reports
from tests.tables import T0, lines, new_root, reread, write_table

HOSTS = ["hp-gw-01", "hp-db-01"]


def _empty(spark, root, *names):
    for n in names:
        write_table(spark, root, n, [])


def test_compromise_after_bruteforce(spark, tmp_path):
    rnd = random.Random(7)
    events = []
    for _ in range(400):
        host = rnd.choice(HOSTS)
        ip = rnd.choice(["203.0.113.7", "203.0.113.8", "198.51.100.1"])
        secs = rnd.randrange(0, 4 * 3600, 30)
        if rnd.random() < 0.8:
            events.append((host, "/var/log/syslog", secs, f"sshd[1]: Failed password for root from {ip} port 2 ssh2"))
        else:
            events.append((host, "/var/log/syslog", secs, f"sshd[1]: Accepted password for root from {ip} port 2 ssh2"))
    # exact window edges: a failure 3600 s before a login counts, one at the login time does not
    events += [("hp-gw-01", "/var/log/syslog", 20000, "sshd[2]: Failed password for x from 192.0.2.1 port 1"),
               ("hp-gw-01", "/var/log/syslog", 21000, "sshd[2]: Failed password for x from 192.0.2.1 port 1"),
               ("hp-gw-01", "/var/log/syslog", 23599, "sshd[2]: Failed password for x from 192.0.2.1 port 1"),
               ("hp-gw-01", "/var/log/syslog", 23600, "sshd[2]: Failed password for x from 192.0.2.1 port 1"),
               ("hp-gw-01", "/var/log/syslog", 23600, "sshd[2]: Accepted password for x from 192.0.2.1 port 1")]
    rows = lines(events)
    rows += [reread(r, 10_000 + i, 5) for i, r in enumerate(rows[:40])]
    root = new_root(tmp_path)
    write_table(spark, root, "journal_lines", rows)

    once = {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        once.setdefault((r[1], r[2], r[3]), r)
    rec = [(r[0], r[1], r[4], r[5].split("from ")[1].split(" ")[0], "Failed" in r[5]) for r in once.values()]
    want = {}
    for lid, host, ts, ip, failed in rec:
        if failed:
            continue
        fails = [t for _, h, t, i, f in rec if f and h == host and i == ip and ts - dt.timedelta(seconds=3600) <= t < ts]
        if len(fails) >= 3:
            want[lid] = (len(fails), min(fails))
    got = {r["line_id"]: (r["failures"], r["first_failure"]) for r in
           reports.compromise_after_bruteforce(spark, root).collect()}
    assert got == want and want


def test_command_sessions_across_buckets(spark, tmp_path):
    rnd = random.Random(3)
    secs, events = 0, []
    for i in range(300):
        secs += rnd.choice([0, 60, 600, 1799, 1800, 1801, 3500, 7300])
        events.append(("hp-gw-01", "/root/.bash_history", secs, rnd.choice(["ls", "wget http://x/y", "sudo su", "id"])))
    rows = lines(events)
    rows += [reread(r, 10_000 + i, 3600) for i, r in enumerate(rows[:30])]
    root = new_root(tmp_path)
    write_table(spark, root, "shell_lines", rows)
    once = {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        once.setdefault((r[1], r[2], r[3]), r)
    seq = sorted(once.values(), key=lambda r: (r[4], r[0]))
    sessions, cur = [], None
    for r in seq:
        if cur is None or (r[4] - cur[-1][4]).total_seconds() > 1800:
            cur = []
            sessions.append(cur)
        cur.append(r)
    want = Counter((s[0][4], s[-1][4], len(s), sum(1 for r in s if r[5] in ("wget http://x/y", "sudo su")),
                    sum(1 for r in s if r[5].startswith("wget")), s[0][5]) for s in sessions)
    got = Counter((r["session_start"], r["session_end"], r["n_commands"], r["n_critical"], r["n_downloads"],
                   r["first_command"]) for r in reports.command_sessions(spark, root).collect())
    assert got == want


def test_audit_serial_gaps_across_buckets(spark, tmp_path):
    serials = [1, 2, 3, 7, 8, 15, 16, 17, 40, 41, 41, 100]
    events = [("hp-gw-01", "/var/log/audit/audit.log", i, f"type=CWD msg=audit(1700000000.000:{s}): cwd=\"/\"")
              for i, s in enumerate(serials)]
    events.append(("hp-gw-01", "/var/log/audit/audit.log", 99, "----"))
    root = new_root(tmp_path)
    write_table(spark, root, "audit_lines", lines(events))
    got = sorted((r["after_serial"], r["before_serial"], r["missing"])
                 for r in reports.audit_serial_gaps(spark, root, bucket_size=4).collect())
    uniq = sorted(set(serials))
    want = [(a, b, b - a - 1) for a, b in zip(uniq, uniq[1:]) if b - a > 1]
    assert got == want


def test_top_k_is_exact_with_a_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randrange(5)}", f"c{rnd.randrange(400)}", rnd.randrange(20))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, c string, n int")
    got = top_k(df, ["g"], [F.col("n").desc(), F.col("c").asc()], 5, salt_of=F.col("c"), salts=7)
    got = sorted((r["g"], r["rank"], r["c"], r["n"]) for r in got.collect())
    by = defaultdict(list)
    for g, c, n in rows:
        by[g].append((c, n))
    want = []
    for g, items in by.items():
        for i, (c, n) in enumerate(sorted(items, key=lambda x: (-x[1], x[0]))[:5]):
            want.append((g, i + 1, c, n))
    assert got == sorted(want)


def test_shell_audit_match(spark, tmp_path):
    rnd = random.Random(5)
    shell, audit, serial = [], [], 1000
    for _ in range(120):
        host = rnd.choice(HOSTS)
        prog = rnd.choice(["ls", "cat", "wget"])
        shell.append((host, "/root/.bash_history", rnd.randrange(0, 7200), f"{prog} -x"))
    for _ in range(150):
        host = rnd.choice(HOSTS)
        prog = rnd.choice(["ls", "cat", "wget", "vi"])
        t = rnd.randrange(0, 7200)
        epoch = int((T0 - dt.datetime(1970, 1, 1)).total_seconds()) + t
        serial += rnd.choice([1, 1, 2])
        audit.append((host, "/var/log/audit/audit.log", t,
                      f'type=SYSCALL msg=audit({epoch}.000:{serial}): syscall=59 pid=1 exe="/bin/{prog}"'))
        audit.append((host, "/var/log/audit/audit.log", t,
                      f'type=EXECVE msg=audit({epoch}.000:{serial}): argc=2 a0="{prog}" a1="-x"'))
    root = new_root(tmp_path)
    srows, arows = lines(shell), lines(audit, start_id=50_000)
    write_table(spark, root, "shell_lines", srows)
    write_table(spark, root, "audit_lines", arows)
    evs = {}
    for r in arows:
        if "EXECVE" in r[5]:
            epoch = int(r[5].split("audit(")[1].split(".")[0])
            ser = int(r[5].split(":")[1].split(")")[0])
            prog = r[5].split('a0="')[1].split('"')[0]
            evs[(r[1], r[2], ser)] = (r[1], prog, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch), ser, r[2])
    want = {}
    for lid, host, _, _, ts, value in srows:
        prog = value.split(" ")[0]
        cands = [(abs((e[2] - ts).total_seconds()), e[3], e[4], (e[2] - ts).total_seconds())
                 for e in evs.values() if e[0] == host and e[1] == prog and abs((e[2] - ts).total_seconds()) <= 300]
        if cands:
            best = min(cands)
            want[lid] = (best[1], best[2], round(best[3], 6))
    got = {r["line_id"]: (r["serial"], r["origin"], round(r["delta_seconds"], 6))
           for r in reports.shell_audit_match(spark, root).collect()}
    assert got == want and want


def test_reputation_enrich_windows(spark, tmp_path):
    root = new_root(tmp_path)
    write_table(spark, root, "journal_lines", lines([
        ("h", "/var/log/syslog", 0, "sshd[1]: Failed password for root from 203.0.113.7 port 1"),
        ("h", "/var/log/syslog", 10, "sshd[1]: Failed password for root from 203.0.113.9 port 1"),
        ("h", "/var/log/syslog", 20, "kernel: nothing here"),
    ]))
    d = dt.timedelta
    write_table(spark, root, "ip_reputation", [
        (" 203.0.113.7 ", "a", "scanner", 50.0, T0 - d(days=1), None),
        ("203.0.113.7", "a", "scanner", 70.0, T0 - d(days=1), T0 + d(days=1)),
        ("203.0.113.7", "b", None, None, T0 - d(days=1), T0),
        ("203.0.113.7", "c", "malware", None, T0 + d(seconds=1), None),
    ], "ip string, list_name string, category string, score double, listed_at timestamp, expires_at timestamp")
    got = {r["src_ip"]: (r["n_lists"], r["max_score"], r["categories"])
           for r in reports.reputation_enrich(spark, root).collect()}
    assert got == {"203.0.113.7": (1, 70.0, ["scanner"]), "203.0.113.9": (0, None, [])}


def test_audit_record_type_counts(spark, tmp_path):
    # made-up audit records over three days, with silent stretches, rereads and junk lines
    rnd = random.Random(11)
    events = []
    for _ in range(600):
        host = rnd.choice(HOSTS)
        hour = rnd.choice(list(range(0, 10)) + list(range(30, 34)) + [60, 61, 71])
        secs = hour * 3600 + rnd.randrange(0, 3600)
        rtype = rnd.choice(["SYSCALL", "EXECVE", "USER_LOGIN"])
        events.append((host, "/var/log/audit/audit.log", secs, f"type={rtype} msg=audit(1710378000.{secs % 1000:03d}:{secs}): x=1"))
    events += [("hp-gw-01", "/var/log/audit/audit.log", 100, "garbage without a record type"),
               ("hp-gw-01", "/var/log/audit/audit.log", 200, "   ")]
    rows = lines(events)
    # rereads land hours later; the earliest read decides the hour
    rows += [reread(r, 10_000 + i, 7200) for i, r in enumerate(rows[:50])]
    root = new_root(tmp_path)
    write_table(spark, root, "audit_lines", rows)

    once = {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        once.setdefault((r[1], r[2], r[3]), r)
    counts = Counter()
    for r in once.values():
        if r[5].startswith("type="):
            rtype = r[5].split()[0][5:]
            counts[(r[1], rtype, r[4].replace(minute=0, second=0, microsecond=0))] += 1
    want = {}
    end = max(h for _, _, h in counts) + dt.timedelta(hours=1)
    for (host, rtype, hour), n in counts.items():
        prev = sum(counts.get((host, rtype, hour - dt.timedelta(hours=k)), 0) for k in range(1, 25))
        later = sorted(h for (h2, t2, h) in counts if (h2, t2) == (host, rtype) and h > hour)
        quiet = int(((later or [end])[0] - hour).total_seconds() // 3600) - 1
        base = prev / 24.0
        want[(host, rtype, hour)] = (n, round(base, 9), None if base == 0 else round(n / base, 9), quiet)
    got = {(r["host"], r["record_type"], r["hour"]): (r["n"], round(r["baseline"], 9),
                                                      None if r["ratio"] is None else round(r["ratio"], 9),
                                                      r["quiet_hours_after"])
           for r in reports.audit_record_type_counts(spark, root).collect()}
    assert got == want
    assert any(v[3] and v[3] > 0 for v in want.values()) and any(v[1] > 0 for v in want.values())


def test_session_pairing_across_buckets(spark, tmp_path):
    # made-up logind lines: one session id reused heavily on one host, opens without closes,
    # closes without opens, and pairs that straddle bucket edges
    rnd = random.Random(5)
    events = []
    for _ in range(300):
        host = rnd.choice(HOSTS)
        sid = 7 if rnd.random() < 0.6 else rnd.randrange(1, 6)
        secs = rnd.randrange(0, 2 * 3600)
        if rnd.random() < 0.55:
            events.append((host, "/var/log/auth.log", secs, f"systemd-logind[1]: New session {sid} of user root."))
        else:
            events.append((host, "/var/log/auth.log", secs, f"systemd-logind[1]: Removed session {sid}."))
    rows = lines(events)
    rows += [reread(r, 10_000 + i, 30) for i, r in enumerate(rows[:30])]
    root = new_root(tmp_path)
    write_table(spark, root, "journal_lines", rows)

    once = {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        once.setdefault((r[1], r[2], r[3]), r)
    by_key = defaultdict(list)
    for r in once.values():
        sid = int(r[5].split("session ")[1].split()[0].rstrip("."))
        by_key[(r[1], sid)].append((r[4], r[0], "New session" in r[5]))
    want = {}
    for seq in by_key.values():
        seq.sort()
        for i, (ts, lid, is_open) in enumerate(seq):
            if is_open:
                nxt = seq[i + 1] if i + 1 < len(seq) else None
                want[lid] = nxt[0] if nxt is not None and not nxt[2] else None
    got = {r["open_line_id"]: r["closed_at"] for r in reports.session_pairing(spark, root, bucket_s=60).collect()}
    assert got == want
    assert any(v is None for v in want.values()) and any(v is not None for v in want.values())


def test_account_changes(spark, tmp_path):
    # made-up audit records: an unset auid, a record with no auid at all, an interpreted export,
    # a line read twice and records of other types
    events = [
        ("h1", "/var/log/audit/audit.log", 0,
         "type=ADD_USER msg=audit(1710378000.123:41): pid=1 uid=0 auid=4294967295 ses=1 "
         "msg='op=adding user id=1002 exe=\"/usr/sbin/useradd\" res=success'"),
        ("h1", "/var/log/audit/audit.log", 5,
         "  type=DEL_GROUP msg=audit(1710378001.000:42): pid=2 uid=0 msg='op=delete-group id=77 res=failed'  "),
        ("h1", "/var/log/audit/ausearch-recent.txt", 9,
         "type=ADD_GROUP msg=audit(03/14/2024 01:00:09.500:43) : pid=3 uid=root auid=admin "
         "msg='op=adding group id=1003 exe=/usr/sbin/groupadd res=success'"),
        ("h1", "/var/log/audit/audit.log", 12, "type=SYSCALL msg=audit(1710378002.000:44): pid=4 auid=1000 uid=0"),
        ("h2", "/var/log/audit/audit.log", 20, "type=ADD_USERX msg=audit(1710378003.000:45): auid=1000 id=5"),
    ]
    rows = lines(events)
    rows.append(reread(rows[0], 99, 60))
    root = new_root(tmp_path)
    write_table(spark, root, "audit_lines", rows)
    got = {r["line_id"]: (r["record_type"], r["event_ts"], r["serial"], r["auid"], r["login_unset"],
                          r["account_id"], r["exe"], r["result"])
           for r in reports.account_changes(spark, root).collect()}
    assert got == {
        1: ("ADD_USER", dt.datetime(2024, 3, 14, 1, 0, 0, 123000), 41, 4294967295, True, 1002,
            "/usr/sbin/useradd", "success"),
        2: ("DEL_GROUP", dt.datetime(2024, 3, 14, 1, 0, 1), 42, None, None, 77, None, "failed"),
        3: ("ADD_GROUP", None, 43, None, None, 1003, None, "success"),
    }
