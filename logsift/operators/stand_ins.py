"""IP addresses in log lines replaced by stand-ins that keep who is who and who is near whom.

Bit n of a stand-in is bit n of the address, flipped or not by a keyed hash of the bits before it.
So two addresses agree in exactly as many leading bits as their stand-ins do, each address has one
stand-in everywhere, and nobody without the key can tell which address it was.
"""

from __future__ import annotations

import functools
import hashlib
import ipaddress
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_V4 = re.compile(rf"(?<![0-9])(?<![0-9]\.){_BYTE}(?:\.{_BYTE}){{3}}(?![0-9]|\.[0-9])")
_RUN = re.compile(r"(?<![^\W_])(?<!:)[0-9A-Fa-f:]++(?![^\W_])")
_GROUP = "[0-9A-Fa-f]{1,4}"
# All eight groups, or "::" after 0 to 7 groups with at most seven in all.
_V6 = [re.compile(f"{_GROUP}(?::{_GROUP}){{7}}"), re.compile(f"::{_GROUP}(?::{_GROUP}){{0,6}}"), *(
    re.compile(f"{_GROUP}(?::{_GROUP}){{{left - 1}}}::" + (f"(?:{_GROUP}(?::{_GROUP}){{0,{6 - left}}})?" if left < 7 else "")) for left in range(1, 8))]
_SOCKET = re.compile(r"saddr=(?:0200[0-9A-F]{4}(?P<a4>[0-9A-F]{8})|0A00[0-9A-F]{12}(?P<a6>[0-9A-F]{32}))", re.IGNORECASE)


def stand_in(address: int, bits: int, key: bytes) -> int:
    """The stand-in of an address of ``bits`` bits."""
    flips = 0
    for n in range(bits):
        before = f"{bits}/{n}/{address >> (bits - n)}".encode()
        flips = flips << 1 | hashlib.blake2b(before, key=key, digest_size=1).digest()[0] & 1
    return address ^ flips


def _find_v6(run: str) -> tuple[int, int] | None:
    """Where the leftmost longest IPv6 address of a run of hex digits and colons lies."""
    if "::" in run or run.count(":") > 6:
        for start in range(len(run)):
            end = max((m.end() for pattern in _V6 if (m := pattern.match(run, start))), default=start)
            if end > start:
                return start, end
    return None


def replacer(key: bytes) -> Callable[[str], str]:
    """A function that replaces the addresses of one line."""
    key = hashlib.blake2b(key).digest()
    known = functools.lru_cache(1 << 16)(lambda address, bits: stand_in(address, bits, key))

    def replace(line: str) -> str:
        found = [(*m.span(), str(ipaddress.IPv4Address(known(int(ipaddress.IPv4Address(m[0])), 32)))) for m in _V4.finditer(line)]
        # An IPv4 address is no part of an IPv6 one; a letter in its place keeps runs apart from it.
        for run in _RUN.finditer(_V4.sub(lambda m: "x" * len(m[0]), line)):
            if place := _find_v6(run[0]):
                address = int(ipaddress.IPv6Address(run[0][slice(*place)]))
                found.append((run.start() + place[0], run.start() + place[1], ipaddress.IPv6Address(known(address, 128)).exploded))
        if "type=SOCKADDR" in line and (socket := _SOCKET.search(line)):
            name = "a4" if socket["a4"] else "a6"
            digits = len(socket[name])
            found.append((*socket.span(name), f"{known(int(socket[name], 16), 4 * digits):0{digits}X}"))
        parts, at = [], 0
        for start, end, new in sorted(found):
            parts += [line[at:start], new]
            at = end
        return "".join([*parts, line[at:]])

    return replace


def replace_addresses(line: Column, key: bytes) -> Column:
    """``line`` with stand-ins for its IPv4 and IPv6 addresses and for those in hexadecimal socket addresses.

    The same ``key`` always gives the same stand-ins.  Only lines that may hold an address are sent to Python.
    """
    def run(lines: pd.Series) -> pd.Series:
        replace = replacer(key)
        return lines.map(replace, na_action="ignore")

    candidate = line.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]|::|(:[0-9A-Fa-f]+){7}|saddr=")
    return F.coalesce(F.pandas_udf(run, "string")(F.when(candidate, line)), line)
