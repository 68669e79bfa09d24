"""The late-arrival report against a brute-force scan in stored order (with tiny
chunks, so the running maximum crosses many chunk edges), and the command line."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from starhouse.__main__ import main
from starhouse.plans.quality import late_count_report, stored_position
from starhouse.session import scratch_path


@pytest.mark.parametrize("chunk_rows", [1, 3, 7, 1000])
def test_late_report_equals_running_scan(spark, chunk_rows):
    rnd = random.Random(chunk_rows)
    # Made-up delivery: dates mostly increasing, some late, some missing.
    dates = []
    day = dt.datetime(2010, 1, 1)
    for _ in range(120):
        day += dt.timedelta(days=rnd.choice([0, 0, 1, 2]))
        pick = day - dt.timedelta(days=rnd.choice([0, 0, 0, 5, 40])) if rnd.random() < 0.2 else day
        dates.append(None if rnd.random() < 0.05 else pick)
    path = scratch_path(spark, "test-late")
    spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "id int, count_date timestamp_ntz").coalesce(1).write.parquet(path)
    got = {r.days_late: r.rows for r in late_count_report(stored_position(spark.read.parquet(path)), chunk_rows).collect()}
    want, newest = Counter(), None
    for d in dates:
        if d is not None:
            if newest is not None and (newest - d).days > 0:
                want[(newest - d).days] += 1
            newest = d if newest is None or d > newest else newest
    assert got == dict(want)


def test_command_line_lists_jobs(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "weather_effect_by_month" in names and "build_warehouse" in names
