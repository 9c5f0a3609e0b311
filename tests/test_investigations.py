"""Matching by time and the reports about intruders, against plain Python over small built tables."""

import datetime as dt
import random
from collections import defaultdict

from logsift.functions.windows import nearest_row, rows_around
from logsift.plans.investigations import follow_parents
from logsift.plans import investigations
from tests.tables import T0, lines, new_root, reread, write_table

SCHEMA = "key string, at timestamp, id long"


def test_nearest_rows_equal_a_search_of_all_rows(spark):
    rng = random.Random(5)

    def rows(n, first):
        return [(rng.choice(["a", "b", "b", "b", None, "only" + str(first)]), T0 + dt.timedelta(seconds=rng.choice([60, 900]) * rng.randrange(60)), first + i)
                for i in range(n)]

    left, right = rows(150, 0), rows(80, 1000)
    asked, others = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)

    around = {r["id"]: r for r in rows_around(asked, others, ["key"], "at", ["id"], 3600).collect()}
    near = {r["id"]: r["nearest"] for r in nearest_row(asked, others, ["key"], "at", ["id"], within_seconds=1200).collect()}
    assert len(around) == len(near) == len(left)
    for key, at, i in left:
        same = [(t, j) for k, t, j in right if k == key and k is not None]
        latest = max((t for t, _ in same if t <= at), default=None)
        first = min((t for t, _ in same if t >= at), default=None)
        assert around[i]["earlier"] == (latest and (latest, min(j for t, j in same if t == latest)))
        assert around[i]["later"] == (first and (first, min(j for t, j in same if t == first)))
        close = [(abs(t - at), j) for t, j in same if abs(t - at).total_seconds() <= 1200]
        assert (near[i] and near[i]["id"]) == (min(close)[1] if close else None)


def test_socket_addresses_of_both_families(spark, tmp_path):
    # Made-up addresses, in part cut short or of another family.
    values = ["02000050C0000201", "02000050c00002010000000000000000", "0A0001BB00000000" + "20010DB8" + "0" * 23 + "1", "0A0001BB0000000020010DB8",
              "02000050C00002", "01002F746D702F78", "", "zz"]
    rows = lines([(f"h{i % 3}", "/var/log/audit/audit.log", i, f"type=SOCKADDR msg=audit(171037{i:04d}.500:{i}): saddr={v}") for i, v in enumerate(values)])
    rows.append(reread(rows[0], 99, 60))
    root = new_root(tmp_path)
    write_table(spark, root, "audit_lines", rows)
    got = {tuple(r)[:4] for r in investigations.callback_addresses(spark, root).collect()}
    assert got == {("192.0.2.1", 80, 2, 2), ("2001:0db8:0000:0000:0000:0000:0000:0001", 443, 1, 1)}


def test_campaigns_join_addresses_through_chains_of_urls(spark, tmp_path):
    # Made-up sessions: address and the programs it ran.
    sessions = [("192.0.2.1", ["curl http://a/1", "wget http://a/2"]), ("192.0.2.2", ["wget http://a/2 http://z/9"]), ("192.0.2.3", ["curl http://a/3"]),
                ("192.0.2.2", ["curl http://a/3"]), ("192.0.2.1", ["id"]), ("192.0.2.4", ["curl http://a/4"]), ("192.0.2.5", ["id"]),
                ("10.0.0.1", ["curl http://a/4", "curl http://a/1"])]
    audit, journal = [], []
    for n, (address, commands) in enumerate(sessions):
        host, at = f"h{n % 2}", 1710378000 + 1000 * n
        audit.append((host, "a", 1000 * n, f"type=LOGIN msg=audit({at}.000:{n}00): pid={n} uid=0 old-ses=9 ses={n % 3} res=1"))
        journal.append((host, "j", 1000 * n + 1, f"sshd[{n}]: Accepted password for root from {address} port 1 ssh2"))
        for i, command in enumerate(commands, 1):
            words = command.split()
            audit.append((host, "a", 1000 * n + i, f"type=SYSCALL msg=audit({at + i}.000:{n}0{i}): pid=7 ses={n % 3} syscall=59"))
            audit.append((host, "a", 1000 * n + i, f"type=EXECVE msg=audit({at + i}.000:{n}0{i}): argc={len(words)} " + " ".join(f'a{k}="{w}"' for k, w in enumerate(words))))
    root = new_root(tmp_path)
    write_table(spark, root, "linked_audit_lines", lines(audit))
    write_table(spark, root, "linked_journal_lines", lines(journal))
    write_table(spark, root, "host_addresses", [("h0", "10.0.0.1", T0, None)], "host string, address string, valid_from timestamp, valid_to timestamp")

    found = defaultdict(list)
    for r in investigations.intrusion_sessions(spark, root).collect():
        found[r["src_ip"]].append(r["commands"])
    assert {k: sorted(v) for k, v in found.items()} == {a: sorted(c for b, c in sessions if b == a) for a, _ in sessions}
    got = {r["campaign"]: (r["addresses"], r["urls"], r["sessions"], r["hosts"]) for r in investigations.attack_campaigns(spark, root).collect()}
    assert got == {"192.0.2.1": (["192.0.2.1", "192.0.2.2", "192.0.2.3"], ["http://a/1", "http://a/2", "http://a/3"], 5, 2),
                   "192.0.2.4": (["192.0.2.4"], ["http://a/4"], 1, 1)}


def test_chains_of_any_length_lead_back_to_their_entry(spark):
    rows = [(i, f"h{i % 3}", i - 1 if i % 20 else None) for i in range(60)]
    found = follow_parents(spark.createDataFrame(rows, "line_id long, host string, parent_line_id long")).collect()
    assert {r["line_id"]: (r["entry_line_id"], r["hops"], r["path"]) for r in found} == {
        i: (i - i % 20, i % 20, [f"h{k % 3}" for k in range(i - i % 20, i + 1)]) for i in range(60)}
