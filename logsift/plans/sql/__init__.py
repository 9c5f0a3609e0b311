"""Hand-written DuckDB SQL stating what each job returns, used to test the jobs.

Each file is one query over views named after the tables.  Three shorthands
are expanded on load: ``@name.sql@`` is the text of another file, ``@WSCHARS@`` is the set of whitespace characters
that stripping removes (as a DuckDB string expression) and ``@WS@`` is the
same set as an RE2 character-class body.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(os.path.abspath(__file__))

_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239,
             8287, 12288]
WSCHARS = "(" + "||".join(f"chr({c})" for c in _WS_CODES) + ")"
WS = r"\t\n\x0b\f\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(HERE, name + ".sql"), encoding="utf-8") as f:
        text = f.read()
    text = re.sub(r"@(\w+)\.sql@", lambda other: load(other[1]), text)
    return text.replace("@WSCHARS@", WSCHARS).replace("@WS@", WS)
