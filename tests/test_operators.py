"""Operators against brute-force versions on generated rows, and the measures on
the worked examples."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starhouse.operators.intervals import interval_join, neighbour_times
from starhouse.operators.measures import change_from_base, ratio_of_ratios
from starhouse.operators.reshape import pivot_periods, unpivot_positive


def _random_points_intervals(seed: int):
    rnd = random.Random(seed)
    keys = ["a", "b", "hot", None]
    points = [(i, rnd.choice(keys + ["hot"] * 3), rnd.choice([None] + list(range(0, 500)))) for i in range(400)]
    intervals = []
    for j in range(120):
        lo = rnd.choice([None, rnd.uniform(-20, 480)])
        hi = None if lo is None or rnd.random() < 0.05 else lo + rnd.choice([0, 0.5, 3, 17, 60, 250])
        if rnd.random() < 0.05 and lo is not None:
            hi = lo - 1
        intervals.append((rnd.choice(keys), lo, hi, j))
    intervals += intervals[:10]  # repeated intervals stay repeated pairs
    return points, intervals


@pytest.mark.parametrize("width", [1, 7, 50, 1000])
def test_interval_join_equals_brute_force(spark, width):
    points, intervals = _random_points_intervals(width)
    p = spark.createDataFrame(points, "pid int, k string, t bigint")
    iv = spark.createDataFrame(intervals, "k string, lo double, hi double, iid int")
    got = Counter(tuple(r) for r in interval_join(p, iv, "k", "t", "lo", "hi", bucket_seconds=width)
                  .select("pid", "iid").collect())
    want = Counter(
        (pid, iid)
        for pid, pk, t in points
        for ik, lo, hi, iid in intervals
        if pk is not None and pk == ik and t is not None and lo is not None and hi is not None and lo <= t <= hi
    )
    assert got == want


@pytest.mark.parametrize("width", [1, 5, 40, 10_000])
def test_neighbour_times_equals_sorted_lag_lead(spark, width):
    rnd = random.Random(width)
    rows = [
        (i, rnd.choice(["a", "b", None, "hot", "hot"]), rnd.choice([None] + list(range(0, 120, 3))), rnd.choice([None, "x", "y"]))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "id int, k string, t bigint, c string")
    got = {
        r.id: (r.prev_timestamp, r.next_timestamp)
        for r in neighbour_times(df, "k", "t", [F.col("c").asc_nulls_first(), F.col("id")], bucket_seconds=width).collect()
    }
    want = {}
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[2] is not None, r[2] or 0, r[3] is not None, r[3] or "", r[0]))
        for i, r in enumerate(g):
            want[r[0]] = (g[i - 1][2] if i > 0 else None, g[i + 1][2] if i + 1 < len(g) else None)
    assert got == want


def test_unpivot_keeps_positive_values_only(spark):
    df = spark.createDataFrame(
        [(1, 3, 0, 120, None, -1)], "id int, pedal_cycles int, two int, cars_and_taxis int, buses int, lgvs int"
    )
    out = unpivot_positive(df, ["id"], ["pedal_cycles", "two", "cars_and_taxis", "buses", "lgvs"], "name", "count")
    assert sorted((r.name, r["count"]) for r in out.collect()) == [("cars_and_taxis", 120), ("pedal_cycles", 3)]


def test_ratio_of_ratios_worked_example(spark):
    rows = [
        (6, "favorable", "L", 10), (6, "favorable", "L", 10), (6, "favorable", "M", 100),
        (6, "favorable", "N", 999), (6, "unfavorable", "L", 5), (6, "unfavorable", "M", 50),
        (7, "favorable", "L", 4), (7, "favorable", "M", 40), (7, "unfavorable", "M", 30),
    ]
    df = spark.createDataFrame(rows, "month int, w string, c string, count int")
    out = ratio_of_ratios(df, ["month"], "w", ("favorable", "unfavorable"), "c", ("L", "M"), "count").collect()
    assert [(r.month, round(r.ratio, 9)) for r in out] == [(6, 0.5)]


def test_change_from_base_and_pivot_worked_example(spark):
    rows = [
        ("North", 2009, 99), ("North", 2010, 10), ("North", 2010, 30), ("North", 2011, 25), ("North", 2012, 10),
        ("South", 2010, 8), ("South", 2012, 16), ("West", 2011, 5), ("West", 2013, 7), ("East", 2010, 3),
    ]
    df = spark.createDataFrame(rows, "region_name string, year int, count int")
    means = df.groupBy("region_name", "year").agg(F.avg("count").alias("m"))
    growth = change_from_base(means, ["region_name"], "year", "m", 2010)
    wide = pivot_periods(growth, ["region_name"], "year", "increase")
    assert wide.columns == ["region_name", "2011", "2012"]
    got = {r.region_name: (r["2011"], r["2012"]) for r in wide.collect()}
    assert got == {"North": (0.25, -0.5), "South": (None, 1.0)}
