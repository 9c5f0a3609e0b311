"""Stand-ins keep identity and neighbourhood, and nothing else in a line changes. All lines are made up for the tests."""

import ipaddress
import random
import re

from logsift.operators.stand_ins import _find_v6, replacer, stand_in
from logsift.plans import publish
from tests.tables import lines, new_root, write_table

replace = replacer(b"key")


def _shared(a, b, bits):
    return bits - (a ^ b).bit_length()


def test_stand_ins_share_as_many_leading_bits_as_addresses():
    rng = random.Random(1)
    for bits in (32, 128):
        base = rng.getrandbits(bits)
        addresses = [base, *(base ^ rng.getrandbits(rng.randrange(1, bits + 1)) for _ in range(40))]
        new = [stand_in(a, bits, b"key") for a in addresses]
        assert all(_shared(a, b, bits) == _shared(x, y, bits) for a, x in zip(addresses, new) for b, y in zip(addresses, new))
        assert new != [stand_in(a, bits, b"other") for a in addresses]


def test_the_longest_leftmost_ipv6_address_is_found():
    def valid(text):
        try:
            return text != "::" and bool(ipaddress.IPv6Address(text))
        except ValueError:
            return False

    rng = random.Random(2)
    for _ in range(3000):
        run = "".join(rng.choice(["a", "1", "20", "fe80", ":", ":", ":", "::"]) for _ in range(rng.randrange(1, 18)))
        spots = [(i, -j) for i in range(len(run)) for j in range(i + 2, len(run) + 1) if valid(run[i:j])]
        found = _find_v6(run)
        assert (found and (found[0], -found[1])) == min(spots, default=None), run


def test_only_addresses_change():
    for line in ["", "at 12:34:56 MAC=00:00:5e:00:53:01", "version 1.2.3.4.5", "256.1.1.1", "1.2.3.04", "std::vector", "::", "x 1.2.3"]:
        assert replace(line) == line
    new = replace("192.0.2.7")
    assert re.fullmatch(r"[0-9.]+", new) and new != "192.0.2.7"
    assert replace("from 192.0.2.7. To (192.0.2.7:80), ::ffff:192.0.2.7") == f"from {new}. To ({new}:80), ::ffff:{new}"
    digits = ipaddress.IPv4Address(new).packed.hex().upper()
    assert replace("type=SOCKADDR msg=audit(1.000:1): saddr=02000050C00002070000") == f"type=SOCKADDR msg=audit(1.000:1): saddr=02000050{digits}0000"
    six = replace("2001:db8::1")
    assert replace("https://[2001:0DB8:0::1]/x SRC=2001:db8::1 ") == f"https://[{six}]/x SRC={six} "
    digits = ipaddress.IPv6Address(six).packed.hex().upper()
    assert replace("type=SOCKADDR saddr=0A0001BB0000000020010DB8000000000000000000000001") == f"type=SOCKADDR saddr=0A0001BB00000000{digits}"


def test_every_line_is_released(spark, tmp_path):
    values = ["ssh 192.0.2.7", None, "", "ls", "ssh 192.0.2.7"]
    root = new_root(tmp_path)
    for i, name in enumerate(("shell_lines", "audit_lines", "journal_lines")):
        rows = [(*row[:5], value) for row, value in zip(lines([("h", "o", 0, "")] * len(values), start_id=1 + 10 * i), values)]
        write_table(spark, root, name, rows)
    found = sorted(tuple(r) for r in publish.address_free_release(spark, root, "key").collect())
    assert found == [(1 + 10 * i + j, value and replace(value)) for i in range(3) for j, value in enumerate(values)]
    first, again = (sorted(map(tuple, publish.address_free_release(spark, root).collect())) for _ in range(2))
    assert first == again != found
