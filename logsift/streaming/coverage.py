"""How far each log file was read without a gap, kept up to date while lines arrive in any order.

The state of a file is a list of byte ranges, each with the day on which it was first covered, and
a few numbers for every day. It grows with files, days and gaps, not with lines. A host's files are kept
together, since most are small and each call from Spark costs more than a small file's lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logsift.session import ship_package

FILE = ["source", "host", "origin"]
STATE = ("origins array<string>, starts array<array<long>>, ends array<array<long>>, since array<array<int>>, "
         "days array<array<int>>, read array<array<long>>, lines array<array<long>>")
RESULT = "source string, host string, origin string, day date, complete_to long, read_to long, missing long, repeated long"
NEVER = np.iinfo(np.int32).max


def _first_day(starts: np.ndarray, ends: np.ndarray, since: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The day on which each position was covered by one of some separate ranges."""
    place = np.searchsorted(starts, at, "right") - 1
    inside = (place >= 0) & (at < np.append(ends, -1)[place])
    return np.where(inside, np.append(since, NEVER)[place], NEVER)


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def _union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Separate ranges that cover the same positions."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


class Coverage:
    """Byte ranges of one file by the day that first covered them, and each day's lines.

    Lines are taken to tile the file: one that begins in a covered range was read before.
    """

    def __init__(self, starts=(), ends=(), since=(), days=(), read=(), lines=()):
        self.starts, self.ends, self.since = (np.array(a, np.int64) for a in (starts, ends, since))
        self.read = dict(zip(days, read, strict=True))
        self.lines = dict(zip(days, lines, strict=True))

    def state(self) -> tuple[list, ...]:
        days = sorted(self.read)
        return (self.starts.tolist(), self.ends.tolist(), self.since.tolist(), days,
                [self.read[d] for d in days], [self.lines[d] for d in days])

    def add(self, starts: np.ndarray, ends: np.ndarray, days: np.ndarray) -> int:
        """Take in lines; returns the first day whose numbers change."""
        for day, n in Counter(days.tolist()).items():
            self.read[day] = self.read.get(day, 0) + n
            self.lines.setdefault(day, 0)
        order = np.lexsort((days, starts))
        starts, ends, days = starts[order], ends[order], days[order]
        once = _changes(starts)
        found, earliest = starts[once], days[once]
        if len(self.starts):
            before = _first_day(self.starts, self.ends, self.since, found)
            earlier = earliest < before
            for day, n in Counter(before[earlier & (before != NEVER)].tolist()).items():
                self.lines[day] -= n
            earliest = earliest[earlier]
        for day, n in Counter(earliest.tolist()).items():
            self.lines[day] += n
        self._cover(starts, ends, days)
        return int(days.min())

    def _cover(self, starts: np.ndarray, ends: np.ndarray, days: np.ndarray) -> None:
        """Add byte ranges, sorted by start and day."""
        if len(self.starts):
            starts, ends, days = (np.concatenate(pair) for pair in ((self.starts, starts), (self.ends, ends), (self.since, days)))
            order = np.lexsort((days, starts))
            starts, ends, days = starts[order], ends[order], days[order]
        once = _changes(starts)
        repeated = ~once[1:]
        if (ends > starts).all() and np.where(repeated, ends[1:] == ends[:-1], ends[:-1] <= starts[1:]).all():
            # Ranges that are equal or apart, as most are, need no cutting.
            starts, ends, since = starts[once], ends[once], days[once]
        else:
            edges = np.unique(np.concatenate([starts, ends]))
            since = np.full(len(edges) - 1, NEVER)
            for day in np.unique(days):
                covered = _union(starts[days == day], ends[days == day])
                since = np.minimum(since, _first_day(*covered, np.full(len(covered[0]), day), edges[:-1]))
            known = since != NEVER
            starts, ends, since = edges[:-1][known], edges[1:][known], since[known]
        new = _changes(since)
        new[1:] |= starts[1:] != ends[:-1]
        self.starts, self.since, self.ends = starts[new], since[new], ends[np.append(new[1:], True)]

    def report(self, first: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Day, complete_to, read_to, missing and repeated for ``first`` and all later days."""
        days = sorted(self.read)
        repeated = accumulate(self.read[day] - self.lines[day] for day in days)
        by_day = np.argsort(self.since, kind="stable")
        known = np.searchsorted(self.since[by_day], days, "right")
        read_to = np.append(0, np.maximum.accumulate(self.ends[by_day]))[known]
        missing = read_to - np.append(0, np.cumsum((self.ends - self.starts)[by_day]))[known]
        # The ranges that follow one another from 0 on count up to the first one that a day doesn't know yet.
        joined = np.logical_and.accumulate(self.starts == np.append(0, self.ends[:-1]))
        complete = np.searchsorted(np.maximum.accumulate(self.since[joined]), days, "right")
        complete_to = np.append(0, self.ends[joined])[complete]
        rows = zip(days, complete_to.tolist(), read_to.tolist(), missing.tolist(), repeated, strict=True)
        return (row for row in rows if row[0] >= first)


def _by_file(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, np.ndarray]]:
    """Each file's name and its lines' starts, ends and days."""
    numbers: dict[str | None, int] = {}
    parts = []
    for rows in batches:
        codes, names = pd.factorize(rows["origin"], use_na_sentinel=False)
        places = np.array([numbers.setdefault(None if pd.isna(name) else name, len(numbers)) for name in names], np.int64)
        parts.append(np.stack([places[codes], *(rows[c].to_numpy(np.int64) for c in ("byte_offset", "stop", "day"))]))
    lines = np.concatenate(parts, axis=1)
    lines = lines[:, np.argsort(lines[0], kind="stable")]
    cuts = np.searchsorted(lines[0], np.arange(len(numbers) + 1))
    for name, number in numbers.items():
        yield name, lines[1:, cuts[number]:cuts[number + 1]]


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    files = {name: known for name, *known in zip(*state.get, strict=True)} if state.exists else {}
    origins, days = [], []
    for name, lines in _by_file(batches):
        coverage = Coverage(*files.get(name, ()))
        days += coverage.report(coverage.add(*lines))
        origins += [name] * (len(days) - len(origins))
        files[name] = coverage.state()
    state.update((list(files), *map(list, zip(*files.values(), strict=True))))
    day, *numbers = np.array(days, np.int64).T
    columns = [*key, np.array(origins, object), day.astype("datetime64[D]").astype(object), *numbers]
    yield pd.DataFrame(dict(zip([*FILE, "day", "complete_to", "read_to", "missing", "repeated"], columns, strict=True)))


def file_coverage(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Per file and day on which lines landed: what all lines up to that day's end cover together.

    ``lines`` is a stream of ``source, host, origin, byte_offset, landed_at, value``. ``complete_to`` is the
    first position that is missing, ``read_to`` the last line's end, ``missing`` the number of bytes missing
    before it and ``repeated`` the number of lines read again. Use it in update mode: a late line
    corrects its day and all later ones.
    """
    ship_package(spark)
    stop = F.col("byte_offset") + F.octet_length("value") + 1
    rows = lines.select(*FILE, "byte_offset", stop.alias("stop"), F.unix_date(F.to_date("landed_at")).alias("day"))
    return rows.groupBy("source", "host").applyInPandasWithState(_update, RESULT, STATE, "update", GroupStateTimeout.NoTimeout)
