"""Failed logins per network, compared with Python's own address arithmetic."""

import ipaddress
from collections import defaultdict

from logsift.plans import reports
from tests.tables import lines, new_root, reread, write_table

# Made-up networks and login lines.
NETWORKS = [
    ("10.0.0.0/8", "a", "XA"), (" 10.1.2.3/16 ", "b", None), ("10.1.0.0/16", None, "XB"), ("10.1.2.0/24", "c", "XC"), ("0.0.0.0/2", "d", "XD"),
    ("10.1.2.9/32", "e", "XE"), ("2001:db8::/32", "f", "XF"), ("300.1.1.1/8", "g", "XG"), ("10.0.0.0/33", "h", "XH"), ("junk", "i", "XI"),
]
ADDRESSES = ["10.1.2.9", "10.1.2.8", "10.1.9.9", "10.9.9.9", "63.0.0.1", "200.1.1.1", "10.1.2.999", "10.1.2.8"]


def test_each_address_counts_for_its_closest_network(spark, tmp_path):
    rows = lines([(f"h{i % 3}", "/var/log/syslog", i, f"sshd[1]: Failed password for root from {ADDRESSES[i % 8]} port 1") for i in range(40)])
    rows += [reread(r, 900 + i, 60) for i, r in enumerate(rows[:9])]
    rows += lines([("h9", "/var/log/syslog", 1, "sshd[1]: Accepted password for root from 10.1.2.9 port 1")], 2000)
    root = new_root(tmp_path)
    write_table(spark, root, "journal_lines", rows)
    write_table(spark, root, "ip_networks", NETWORKS, "network string, owner string, country string")

    expected = defaultdict(lambda: [0, set(), set()])
    for i in range(40):
        found = []
        for text, owner, country in NETWORKS:
            try:
                network = ipaddress.IPv4Network(text.strip(), strict=False)
                if ipaddress.IPv4Address(ADDRESSES[i % 8]) in network:
                    found.append((-network.prefixlen, text, owner, country))
            except ValueError:
                pass
        total = expected[min(found)[1:] if found else (None, None, None)]
        total[0] += 1
        total[1].add(ADDRESSES[i % 8])
        total[2].add(i % 3)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.attack_origin_networks(spark, root).collect()}
    assert got == {k: (n, len(a), len(h)) for k, (n, a, h) in expected.items()}
