"""Spending velocity against plain counting, on made-up transactions around the windows' edges."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from riskforge.operators.velocity import WINDOWS, spending_velocity


def test_windows_equal_plain_counting(spark):
    rng, start = random.Random(9), dt.datetime(2025, 3, 1, 12)
    gaps = [0, 1, 3_599, 3_600, 3_601, 86_399, 86_400, 604_799, 604_800, 604_801]
    rows, now = [], start
    for i in range(300):
        now += dt.timedelta(seconds=rng.choice(gaps))
        rows.append((f"t{i}", rng.choice("aab"), now, rng.choice([0.1, 0.2, 1e15 + 0.5, 7.0])))
    rng.shuffle(rows)
    rows += [("h1", "huge", start, 1e21), ("h2", "huge", start + dt.timedelta(hours=2), 5.0),
             ("i1", "infinite", start, float("inf")), ("i2", "infinite", start + dt.timedelta(hours=2), 5.0)]
    got = spending_velocity(spark.createDataFrame(rows, "TransactionId string, CustomerId string, event_time timestamp, Value double")
                            .repartition(4)).collect()
    assert len(got) == len(rows)
    by_id = {r.TransactionId: r for r in got}
    for name, customer, at, _ in rows:
        for window, length in WINDOWS.items():
            inside = [v for _, c, t, v in rows if c == customer and at - dt.timedelta(seconds=length) < t <= at]
            assert by_id[name][f"count_{window}"] == len(inside)
            assert by_id[name][f"value_{window}"] == pytest.approx(sum(inside), rel=1e-12)
