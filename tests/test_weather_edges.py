"""Weather log parsing, the weather dimension and the interval join on small
hand-made inputs. The log lines and counts below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starhouse.plans import facts, warehouse, weather
from starhouse.sources.shards import count_rows
from starhouse.schemas import RAW_COUNT_SCHEMA

# Made-up log: ties, holes, a line ending in a colon, a condition with a further
# colon, a missing condition, an unreadable date and a junk line.
LOG = [
    "Report for local authority A1 on 01/06/2010 at 06:00 weather was: Fine",
    "Report for local authority A1 on 01/06/2010 at 08:00 weather was: Fine",
    "Report for local authority A1 on 01/06/2010 at 10:00 weather was: Rain",
    "Report for local authority A1 on 01/06/2010 at 12:00 weather was: Unknown",
    "Report for local authority A1 on 01/06/2010 at 14:00 weather was: Fine with wind",
    "Report for local authority A1 on 01/06/2010 at 16:00 weather was not recorded",
    "Report for local authority A1 on 01/06/2010 at 18:00 weather was: fine drizzle",
    "Report for local authority A1 on 01/06/2010 at 20:00 weather was: Rain",
    "Report for local authority A2 on 01/06/2010 at 09:00 weather was: Fine",
    "Report for local authority A3 on 01/06/2010 at 06:00 weather was: Fine",
    "Report for local authority A3 on 01/06/2010 at 10:00 weather was: Rain",
    "Report for local authority A3 on 01/06/2010 at 10:00 weather was: Fog",
    "Report for local authority A3 on 01/06/2010 at 14:00 weather was:",
    "Report for local authority A3 on 01/06/2010 at 16:00 weather was: Snow: heavy",
    "Report for local authority A3 on 01/06/2010 at 18:00 weather was: null",
    "Report for local authority A3 on 01/06/2010 at 20:00 weather was: Fine",
    "Report for local authority A3 on xx/06/2010 at 04:00 weather was: Fine",
    "garbage",
]

# (authority, hour) -> conditions each count must match; empty means dropped.
EXPECTED = {
    ("A1", 6): [],
    ("A1", 7): ["Fine"],
    ("A1", 9): ["Fine", "Rain"],
    ("A1", 11): ["Rain"],
    ("A1", 12): [],
    ("A1", 14): ["Fine with wind"],
    ("A1", 16): [],
    ("A1", 18): ["fine drizzle"],
    ("A1", 20): [],
    ("A2", 9): [],
    ("A3", 6): [],
    ("A3", 9): ["Fog"],
    ("A3", 10): ["Fog", "Rain"],
    ("A3", 11): ["Rain"],
    ("A3", 14): [],
    ("A3", 16): ["Snow"],
    ("A3", 18): [],
    ("A9", 9): [],
}


def _log(spark):
    return spark.createDataFrame(list(enumerate(LOG)), "line_id bigint, line string")


def _counts(spark):
    rows = []
    for i, (a, h) in enumerate(EXPECTED):
        rows.append(
            (i, "north_england", dt.datetime(2010, 6, 1), h, a, "M1", "Major", "PA") + (1,) * 11
        )
    return spark.createDataFrame(rows, RAW_COUNT_SCHEMA)


def test_weather_dimension_members(spark):
    w = weather.weather_dimension(_log(spark)).collect()
    got = {r.weather_conditions: r.weather_category for r in w}
    assert got == {
        "Fine": "favorable",
        "Fine with wind": "favorable",
        "Rain": "unfavorable",
        "Fog": "unfavorable",
        "Snow": "unfavorable",
        "fine drizzle": "unfavorable",
        "": "unfavorable",
    }
    assert len({r.weather_id for r in w}) == 7


def test_parse_never_fails_and_reads_fields(spark):
    parsed = {r.line_id: r for r in weather.parse_weather_log(_log(spark)).collect()}
    assert parsed[0].local_authority_ons_code == "A1"
    assert parsed[0].unix_timestamp == int(dt.datetime(2010, 6, 1, 6, tzinfo=dt.timezone.utc).timestamp())
    assert parsed[12].condition is None  # ends at its second colon
    assert parsed[13].condition == "Snow"
    assert parsed[16].unix_timestamp is None
    assert parsed[17].local_authority_ons_code is None and parsed[17].unix_timestamp is None


def test_matches_follow_interval_rules(spark):
    log = _log(spark)
    w = weather.weather_dimension(log)
    known = warehouse.known_intervals_of(log, w, bucket_seconds=3600)
    counts = count_rows(_counts(spark))
    pairs = facts.match_counts_to_weather(counts, known, bucket_seconds=3600)
    names = w.select("weather_id", "weather_conditions")
    got = pairs.join(names, "weather_id").join(counts.select("count_point_id", "hour"), "count_point_id")
    seen: dict = {k: [] for k in EXPECTED}
    for r in got.collect():
        seen[(r.local_authority_ons_code, r.hour)].append(r.weather_conditions)
    assert {k: sorted(v) for k, v in seen.items()} == EXPECTED


def test_unparseable_time_sorts_first_and_bounds_nothing(spark):
    iv = weather.weather_validity_intervals(weather.parse_weather_log(_log(spark)))
    rows = {r.line_id: r for r in iv.collect()}
    # The unreadable A3 line sorts first, so the first real A3 observation has no
    # previous time and therefore no lower bound.
    assert rows[16].next_timestamp == rows[9].unix_timestamp
    assert rows[9].prev_timestamp is None and rows[9].valid_from is None
    # Tied A3 observations at 10:00: Fog before Rain, zero-width halves between them.
    assert rows[11].valid_to == rows[11].unix_timestamp
    assert rows[10].valid_from == rows[10].unix_timestamp


def test_line_without_trailing_piece_keeps_middle_empties(spark):
    # Made-up lines with a doubled space and trailing spaces.
    df = spark.createDataFrame(
        [(0, "Observation logged for authority  X1 on 1/6/2010 at 6:00 conditions: Rain  "), (1, "a b c d    ")],
        "line_id bigint, line string",
    )
    got = {r.line_id: r for r in weather.parse_weather_log(df).collect()}
    assert got[0].local_authority_ons_code == ""
    assert got[1].local_authority_ons_code is None
    df2 = spark.createDataFrame(
        [(0, "Obs logged for authority X1 on 1/6/2010 at 6:05:30 conditions: Rain [relayed]")],
        "line_id bigint, line string",
    )
    r = weather.parse_weather_log(df2).first()
    assert r.unix_timestamp == int(dt.datetime(2010, 6, 1, 6, 5, tzinfo=dt.timezone.utc).timestamp())
    # Seconds shift the colon pieces: the third piece is then "30 conditions".
    assert r.condition == "30 conditions"
