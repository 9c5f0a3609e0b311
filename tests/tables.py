"""Build small line tables for tests (all content is made up)."""

from __future__ import annotations

import datetime as dt
import os
import uuid

LINE_SCHEMA = "line_id long, host string, origin string, byte_offset long, landed_at timestamp, value string"
T0 = dt.datetime(2024, 3, 14, 1, 0, 0)


def new_root(tmp_path) -> str:
    root = os.path.join(str(tmp_path), uuid.uuid4().hex)
    os.makedirs(root)
    return root


def write_table(spark, root: str, name: str, rows, schema: str = LINE_SCHEMA) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def lines(host_origin_values, start_id: int = 1):
    """Rows (line_id, host, origin, byte_offset, landed_at, value) from (host, origin, seconds, value)."""
    out, offsets = [], {}
    for i, (host, origin, secs, value) in enumerate(host_origin_values):
        off = offsets.get((host, origin), 0)
        offsets[(host, origin)] = off + len(value.encode()) + 1
        out.append((start_id + i, host, origin, off, T0 + dt.timedelta(seconds=secs), value))
    return out


def reread(row, line_id: int, later_s: float):
    """The same line read again after a restart: new id, later landing time."""
    return (line_id, row[1], row[2], row[3], row[4] + dt.timedelta(seconds=later_s), row[5])
