"""Coverage of files by lines that arrive in any order."""

import random

import numpy as np
import pandas as pd

from logsift.streaming.coverage import _update, Coverage


def test_ranges_equal_sets_of_bytes_whatever_the_order_of_arrival():
    rng = random.Random(2)
    for _ in range(60):
        edges = sorted({0, *rng.sample(range(1, 200), 30)})
        lines = [(a, b, rng.randrange(6)) for a, b in zip(edges, edges[1:]) if rng.random() < 0.9]
        lines += rng.choices(lines, k=8)  # read again, on the same or another day
        lines = [(a, b, rng.randrange(6) if rng.random() < 0.3 else day) for a, b, day in lines]
        rng.shuffle(lines)
        coverage, latest = Coverage(), {}
        for at in range(0, len(lines), 7):
            batch = lines[at : at + 7]
            first = coverage.add(*(np.array(c) for c in zip(*batch)))
            latest = {d: r for d, r in latest.items() if d < first} | {r[0]: r[1:] for r in coverage.report(first)}
            coverage = Coverage(*coverage.state())
        expected = {}
        for day in {d for *_, d in lines}:
            rows = [(a, b) for a, b, d in lines if d <= day]
            held = {p for a, b in rows for p in range(a, b)}
            end = max(b for _, b in rows)
            expected[day] = min(set(range(end + 1)) - held), end, end - len(held), len(rows) - len({a for a, _ in rows})
        assert latest == expected


def test_overlapping_lines_and_lines_without_text():
    def report(*lines):
        coverage = Coverage()
        return list(coverage.report(coverage.add(*np.array(lines).T)))

    # A file that was written anew: its lines begin and end elsewhere.
    assert report((0, 6, 1), (6, 9, 1), (0, 4, 2), (4, 12, 2), (20, 25, 3)) == [(1, 9, 9, 0, 0), (2, 12, 12, 0, 1), (3, 12, 25, 8, 1)]
    # Ends of missing texts arrive as the smallest number; such lines cover nothing.
    nothing = np.iinfo(np.int64).min
    assert report((0, nothing, 1), (0, 5, 2), (5, nothing, 2), (7, 9, 3)) == [(1, 0, 0, 0, 0), (2, 5, 5, 0, 1), (3, 5, 9, 2, 1)]


class _State:
    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_all_files_of_a_host_are_updated_together():
    def lines(*rows):
        return pd.DataFrame(rows, columns=["origin", "byte_offset", "stop", "day"])

    def update(*batches):
        return [tuple(map(str, r)) for rows in _update(("bash", "h"), iter(batches), state) for r in rows.itertuples(index=False)]

    state = _State()
    first = update(lines(("a", 0, 5, 1), ("b", 3, 9, 1)), lines(("a", 5, 7, 2)))
    assert first == [("bash", "h", "a", "1970-01-02", "5", "5", "0", "0"), ("bash", "h", "a", "1970-01-03", "7", "7", "0", "0"),
                     ("bash", "h", "b", "1970-01-02", "0", "9", "3", "0")]
    assert update(lines(("b", 0, 3, 2), ("b", 3, 9, 2))) == [("bash", "h", "b", "1970-01-03", "9", "9", "0", "1")]
    assert state.get[0] == ["a", "b"]
