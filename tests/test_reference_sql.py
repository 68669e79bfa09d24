"""Queries against their reference SQL (DuckDB) on the smallest tables and on the
odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from starhouse import jobs
from starhouse.plans import analyses_sql as A
from starhouse.plans import quality_sql as Q
from starhouse.plans import warehouse_sql as W
from tests.support import assert_same_bag, data_dir

CASES = {
    "read_count_shards": (jobs.read_count_shards, W.COUNT_ROWS_REFERENCE_SQL),
    "parse_weather_log": (jobs.parse_weather_log, W.PARSED_LOG_REFERENCE_SQL),
    "weather_validity_intervals": (jobs.weather_validity_intervals, W.INTERVALS_REFERENCE_SQL),
    "known_weather_intervals": (jobs.known_weather_intervals, W.KNOWN_INTERVALS_SQL),
    "match_counts_to_weather": (jobs.match_counts_to_weather, W.MATCHED_COUNTS_SQL),
    "w_date": (jobs.build_date_dimension, W.W_DATE_SQL),
    "w_location": (jobs.build_location_dimension, W.W_LOCATION_SQL),
    "w_road_category": (jobs.build_road_category_dimension, W.W_ROAD_CATEGORY_SQL),
    "w_road_name": (jobs.build_road_name_dimension, W.W_ROAD_NAME_SQL),
    "w_weather": (jobs.build_weather_dimension, W.W_WEATHER_SQL),
    "facts": (jobs.build_fact_table, W.FACTS_SQL),
    "weather_effect_by_month": (jobs.weather_effect_by_month, A.WEATHER_EFFECT_BY_MONTH_SQL),
    "weather_effect_by_hour": (jobs.weather_effect_by_hour, A.WEATHER_EFFECT_BY_HOUR_SQL),
    "weather_effect_by_region_month": (jobs.weather_effect_by_region_month, A.WEATHER_EFFECT_BY_REGION_MONTH_SQL),
    "regional_yearly_cycling_mean": (jobs.regional_yearly_cycling_mean, A.REGIONAL_YEARLY_CYCLING_MEAN_SQL),
    "cycling_growth_by_authority": (jobs.cycling_growth_by_authority, A.CYCLING_GROWTH_BY_AUTHORITY_SQL),
    "regional_cycling_trend_slope": (jobs.regional_cycling_trend_slope, A.REGIONAL_CYCLING_TREND_SLOPE_SQL),
    "monthly_weather_vehicle_sums": (jobs.monthly_weather_vehicle_sums, A.MONTHLY_WEATHER_VEHICLE_SUMS_SQL),
    "vehicle_share_by_weather": (jobs.vehicle_share_by_weather, A.VEHICLE_SHARE_BY_WEATHER_SQL),
    "cycling_share_by_region_year": (jobs.cycling_share_by_region_year, A.CYCLING_SHARE_BY_REGION_YEAR_SQL),
    "hourly_profile_by_vehicle_type": (jobs.hourly_profile_by_vehicle_type, A.HOURLY_PROFILE_BY_VEHICLE_TYPE_SQL),
    "top_roads_by_goods_vehicles": (jobs.top_roads_by_goods_vehicles, A.TOP_ROADS_BY_GOODS_VEHICLES_SQL),
    "vehicle_mix_by_road_category": (jobs.vehicle_mix_by_road_category, A.VEHICLE_MIX_BY_ROAD_CATEGORY_SQL),
    "weekly_totals_by_iso_week": (jobs.weekly_totals_by_iso_week, A.WEEKLY_TOTALS_BY_ISO_WEEK_SQL),
    "monthly_totals_by_vehicle_category": (
        jobs.monthly_totals_by_vehicle_category,
        A.MONTHLY_TOTALS_BY_VEHICLE_CATEGORY_SQL,
    ),
    "counts_by_weather_condition": (jobs.counts_by_weather_condition, A.COUNTS_BY_WEATHER_CONDITION_SQL),
    "facts_wide_by_vehicle": (jobs.facts_wide_by_vehicle, A.FACTS_WIDE_BY_VEHICLE_SQL),
    "region_authority_rollup": (jobs.region_authority_rollup, A.REGION_AUTHORITY_ROLLUP_SQL),
    "star_join_facts": (jobs.star_join_facts, A.STAR_JOIN_FACTS_SQL),
    "unlisted_authority_facts": (jobs.unlisted_authority_facts, A.UNLISTED_AUTHORITY_FACTS_SQL),
    "daily_authority_totals": (jobs.daily_authority_totals, Q.DAILY_AUTHORITY_TOTALS_SQL),
    "condition_frequency_by_authority": (jobs.condition_frequency_by_authority, Q.CONDITION_FREQUENCY_BY_AUTHORITY_SQL),
    "observation_gap_statistics": (jobs.observation_gap_statistics, Q.OBSERVATION_GAP_STATISTICS_SQL),
    "validate_count_rows": (jobs.validate_count_rows, Q.VALIDATE_COUNT_ROWS_SQL),
    "quarantine_weather_lines": (jobs.quarantine_weather_lines, Q.QUARANTINE_WEATHER_LINES_SQL),
    "duplicate_count_rows": (jobs.duplicate_count_rows, Q.DUPLICATE_COUNT_ROWS_SQL),
    "latest_count_revisions": (jobs.latest_count_revisions, Q.LATEST_COUNT_REVISIONS_SQL),
    "unmatched_counts_by_authority": (jobs.unmatched_counts_by_authority, Q.UNMATCHED_COUNTS_BY_AUTHORITY_SQL),
    "tied_weather_observations": (jobs.tied_weather_observations, Q.TIED_WEATHER_OBSERVATIONS_SQL),
    "location_conflicts": (jobs.location_conflicts, Q.LOCATION_CONFLICTS_SQL),
    "weather_condition_holes": (jobs.weather_condition_holes, Q.WEATHER_CONDITION_HOLES_SQL),
    "weather_effect_by_road_category": (jobs.weather_effect_by_road_category, A.WEATHER_EFFECT_BY_ROAD_CATEGORY_SQL),
    "same_site_traffic_index": (jobs.same_site_traffic_index, A.SAME_SITE_TRAFFIC_INDEX_SQL),
    "regional_weather_for_lost_counts": (jobs.regional_weather_for_lost_counts, Q.REGIONAL_WEATHER_FOR_LOST_COUNTS_SQL),
    "weather_match_rate_by_month": (jobs.weather_match_rate_by_month, Q.WEATHER_MATCH_RATE_BY_MONTH_SQL),
    "count_point_coverage": (jobs.count_point_coverage, Q.COUNT_POINT_COVERAGE_SQL),
    "weather_effect_by_year": (jobs.weather_effect_by_year, A.WEATHER_EFFECT_BY_YEAR_SQL),
    "reconcile_counts_with_facts": (jobs.reconcile_counts_with_facts, W.RECONCILED_COUNTS_SQL),
    "late_count_report": (jobs.streaming_late_count_report, Q.LATE_COUNT_REPORT_SQL),
    "approx_heavy_roads": (jobs.approx_heavy_roads, A.HEAVY_ROADS_SQL),
    "dimension_key_audit": (jobs.dimension_key_audit, W.DIMENSION_KEY_AUDIT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    fn, sql = CASES[name]
    raw_dir = data_dir(scale)
    assert_same_bag(fn(spark, raw_dir), sql, raw_dir)


def test_growth_columns_are_later_years(spark):
    df = jobs.regional_cycling_growth(spark, data_dir("sf0.001"))
    years = df.columns[1:]
    assert df.columns[0] == "region_name" and years == sorted(years) and all(int(y) > 2010 for y in years)
