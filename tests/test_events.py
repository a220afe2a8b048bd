"""Heat events, outlooks, clusters and surges against plain searches on small made-up tables."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
import pytest

from gridrisk.operators.asof import last_known
from gridrisk.plans import archive

DAY = dt.date(2024, 7, 1)
day = lambda n: DAY + dt.timedelta(days=n)


def plain_events(cells: dict[tuple[int, int, int], int]) -> set[tuple]:
    """Sets of linked (lead day, row, col), by searching from each cell."""
    left, found = set(cells), set()
    while left:
        queue, event = [left.pop()], []
        while queue:
            n, r, c = queue.pop()
            event.append((n, r, c))
            for near in ((n, r + 1, c), (n, r - 1, c), (n, r, c + 1), (n, r, c - 1), (n + 1, r, c), (n - 1, r, c)):
                if near in left:
                    left.remove(near)
                    queue.append(near)
        start = min(n for n, *_ in event)
        found.add((start, min(r * 1000 + c for n, r, c in event if n == start), max(n for n, *_ in event),
                   max(cells[x] for x in event), len(event), len({x[1:] for x in event})))
    return found


@pytest.mark.parametrize("lookback", [0, 1, 5])
def test_last_known_equals_plain_search(spark, lookback):
    known = [(1, 0), (1, 3), (1, 3), (2, 7), (2, 12)]
    asked = [(k, n) for k in (1, 2, 3) for n in range(-1, 15)]
    frame = lambda rows, name: spark.createDataFrame([(k, day(n)) for k, n in rows], f"k int, {name} date")
    got = last_known(frame(asked, "asked"), frame(known, "issued"), ["k"], "asked", "issued", lookback).collect()
    latest = lambda k, n: max((m for j, m in known if j == k and n - lookback <= m <= n), default=None)
    assert sorted(got, key=repr) == sorted(
        [(k, day(n), None if latest(k, n) is None else day(latest(k, n))) for k, n in asked], key=repr)


def test_archive_fallback_of_any_length(spark, sf0001):
    have = {tuple(r) for r in archive.available_snapshots(spark, sf0001).collect()}
    for lookback in (1, 4):
        for r in archive.snapshot_asof(spark, sf0001, lookback=lookback).collect():
            ages = [n for n in range(lookback + 1) if (r.requested_date - dt.timedelta(days=n), r.lead_day) in have]
            want = r.requested_date - dt.timedelta(days=ages[0]) if ages else None
            assert (r.resolved_issue_date, r.fallback) == (want, bool(ages and ages[0]))
            assert r.valid_date == (want and want + dt.timedelta(days=r.lead_day - 1))
