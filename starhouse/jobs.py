"""Entry points: one function per job, each taking a session and a raw-data folder.

A raw folder holds the Parquet tables ``traffic_counts``, ``weather_log``,
``regions`` and ``authorities``. Jobs that analyse the warehouse build it once per
session in the shared checkpoint folder (see ``warehouse_for``) and reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from starhouse.plans import analyses, approximate, dimensions, facts, incremental, modelling, quality, regional_weather, site_index, uncertainty, warehouse, weather
from starhouse.operators.intervals import interval_join
from starhouse.schemas import AUTHORITY as AUTHORITY_COL, RAW_AUTHORITY_COLUMN, RAW_COUNT_COLUMNS, VEHICLE_COLUMNS, VEHICLE_TYPES
from starhouse.session import scratch_path
from starhouse.sources import exports
from starhouse.sources.raw import load_raw, raw_table
from starhouse.sources.shards import count_rows, typed_raw_counts
from starhouse.sources.warehouse import StoredWarehouse


def _wh(spark: SparkSession, raw_dir: str):
    return warehouse.warehouse_for(spark, raw_dir)


# Raw inputs and their parsing.


def read_count_shards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count rows of all shards, bound by name, typed, with the hour's epoch."""
    return count_rows(raw_table(spark, raw_dir, "traffic_counts"))


def parse_weather_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each log line as authority, observation epoch and condition text."""
    return weather.parse_weather_log(raw_table(spark, raw_dir, "weather_log"))


def weather_validity_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each observation's validity interval, halfway to its neighbours."""
    return weather.weather_validity_intervals(parse_weather_log(spark, raw_dir))


def known_weather_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Validity intervals of known conditions, with weather key and category."""
    log = raw_table(spark, raw_dir, "weather_log")
    return warehouse.known_intervals_of(log, weather.weather_dimension(log))


def match_counts_to_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each count paired with every known weather interval containing its time."""
    return facts.match_counts_to_weather(read_count_shards(spark, raw_dir), known_weather_intervals(spark, raw_dir))


def unpivot_vehicle_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per count row and vehicle type with a positive count."""
    return facts.unpivot_vehicle_counts(read_count_shards(spark, raw_dir))


# Dimension and fact builds, written to the session's warehouse.


def build_date_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """w_date as stored by the warehouse build."""
    return _wh(spark, raw_dir).table("w_date")


def build_location_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """w_location as stored by the warehouse build."""
    return _wh(spark, raw_dir).table("w_location")


def build_road_category_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """w_road_category as stored by the warehouse build."""
    return _wh(spark, raw_dir).table("w_road_category")


def build_road_name_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """w_road_name as stored by the warehouse build."""
    return _wh(spark, raw_dir).table("w_road_name")


def build_vehicle_type_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """w_vehicle_type as stored by the warehouse build."""
    return _wh(spark, raw_dir).table("w_vehicle_type")


def build_weather_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """w_weather as stored by the warehouse build."""
    return _wh(spark, raw_dir).table("w_weather")


def build_fact_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """facts as stored by the warehouse build."""
    return _wh(spark, raw_dir).table("facts")


def build_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuilds a fresh warehouse from ``raw_dir`` and reports each table's row count."""
    return warehouse.build_warehouse(spark, raw_dir, scratch_path(spark, "starhouse-build"))


# Analyses over the warehouse.


def weather_effect_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.weather_effect_by_month(_wh(spark, raw_dir))


def weather_effect_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.weather_effect_by_hour(_wh(spark, raw_dir))


def weather_effect_by_region_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.weather_effect_by_region_month(_wh(spark, raw_dir))


def regional_cycling_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.regional_cycling_growth(_wh(spark, raw_dir))


def regional_yearly_cycling_mean(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.regional_yearly_cycling_mean(_wh(spark, raw_dir))


def regional_cycling_trend_slope(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.regional_cycling_trend_slope(_wh(spark, raw_dir))


def cycling_growth_by_authority(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.cycling_growth_by_authority(_wh(spark, raw_dir))


def monthly_weather_vehicle_sums(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.monthly_weather_vehicle_sums(_wh(spark, raw_dir))


def vehicle_share_by_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.vehicle_share_by_weather(_wh(spark, raw_dir))


def cycling_share_by_region_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.cycling_share_by_region_year(_wh(spark, raw_dir))


def hourly_profile_by_vehicle_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.hourly_profile_by_vehicle_type(_wh(spark, raw_dir))


def top_roads_by_goods_vehicles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.top_roads_by_goods_vehicles(_wh(spark, raw_dir))


def vehicle_mix_by_road_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.vehicle_mix_by_road_category(_wh(spark, raw_dir))


def weekly_totals_by_iso_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.weekly_totals_by_iso_week(_wh(spark, raw_dir))


def monthly_totals_by_vehicle_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.monthly_totals_by_vehicle_category(_wh(spark, raw_dir))


def counts_by_weather_condition(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.counts_by_weather_condition(_wh(spark, raw_dir))


def facts_wide_by_vehicle(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.facts_wide_by_vehicle(_wh(spark, raw_dir))


def region_authority_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.region_authority_rollup(_wh(spark, raw_dir))


def star_join_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.star_join_facts(_wh(spark, raw_dir))


def fact_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.fact_row_count(_wh(spark, raw_dir))


def unlisted_authority_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.unlisted_authority_facts(_wh(spark, raw_dir))


def dimension_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.dimension_key_audit(_wh(spark, raw_dir))


def weather_effect_without_storage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The monthly weather effect computed straight from the raw tables, nothing written."""
    return analyses.weather_effect_by_month(warehouse.frame_warehouse(spark, load_raw(spark, raw_dir)))




# Data quality.


def daily_authority_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.daily_authority_totals(read_count_shards(spark, raw_dir))


def condition_frequency_by_authority(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.condition_frequency_by_authority(parse_weather_log(spark, raw_dir))


def observation_gap_statistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.observation_gap_statistics(weather_validity_intervals(spark, raw_dir))


def validate_count_rows(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes clean and quarantined count rows (to ``out_dir``, by default a new
    folder in the shared checkpoint folder) and returns one row per failed rule."""
    out_dir = out_dir or scratch_path(spark, "starhouse-validated-counts")
    _, quarantine = quality.split_count_rows(
        typed_raw_counts(raw_table(spark, raw_dir, "traffic_counts")), raw_table(spark, raw_dir, "authorities"), out_dir
    )
    return quality.quarantined_rules(spark.read.parquet(quarantine))


def quarantine_weather_lines(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the unusable log lines with their reasons and returns them."""
    out_dir = out_dir or scratch_path(spark, "starhouse-quarantined-lines")
    quality.weather_line_failures(parse_weather_log(spark, raw_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def duplicate_count_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_count_rows(typed_raw_counts(raw_table(spark, raw_dir, "traffic_counts")))


def latest_count_revisions(spark: SparkSession, raw_dir: str, columns: list[str] = RAW_COUNT_COLUMNS) -> DataFrame:
    positioned = quality.stored_position(raw_table(spark, raw_dir, "traffic_counts"))
    return quality.latest_count_revisions(typed_raw_counts(positioned, carry=("_position",)), columns)


def average_daily_flow_by_site(spark: SparkSession, raw_dir: str) -> DataFrame:
    columns = ["count_point_id", "count_date", "hour", *VEHICLE_COLUMNS]
    return quality.average_daily_flow_by_site(latest_count_revisions(spark, raw_dir, columns))


def authority_weather_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.authority_weather_effect(_wh(spark, raw_dir))


def cycling_change_due_to_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.cycling_change_due_to_weather(_wh(spark, raw_dir))


def unmatched_counts_by_authority(spark: SparkSession, raw_dir: str) -> DataFrame:
    counts = count_rows(quality.stored_position(raw_table(spark, raw_dir, "traffic_counts")), carry=("_position",))
    return quality.unmatched_counts_by_authority(counts, known_weather_intervals(spark, raw_dir))


def tied_weather_observations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.tied_weather_observations(parse_weather_log(spark, raw_dir))


def location_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.location_conflicts(raw_table(spark, raw_dir, "regions"), raw_table(spark, raw_dir, "authorities"))


def weather_condition_holes(spark: SparkSession, raw_dir: str) -> DataFrame:
    log = raw_table(spark, raw_dir, "weather_log")
    return quality.weather_condition_holes(weather_validity_intervals(spark, raw_dir), weather.weather_dimension(log))


# Warehouse operations.


def publish_analysis_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Registers the two headline analyses as SQL views analiza1 and analiza2."""
    return analyses.publish_analysis_views(_wh(spark, raw_dir))


def rebuild_id_stability_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds twice with different parallelism and compares ids and rows."""
    return warehouse.rebuild_id_stability_check(spark, raw_dir)


def merge_count_revisions_into_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds a fresh warehouse, then revises its facts in place so that only the
    newest delivery of each count point, date and hour contributes."""
    raw = load_raw(spark, raw_dir)
    wh = StoredWarehouse(spark, scratch_path(spark, "starhouse-revised"))
    warehouse.build_warehouse(spark, raw_dir, wh.root).collect()
    incremental.merge_count_revisions(wh, raw.counts, raw.weather_log)
    return wh.table("facts")


# Estimates.


def approx_distinct_roads_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = load_raw(spark, raw_dir)
    return approximate.approx_distinct_roads_by_region(
        raw.counts, dimensions.location_dimension(raw.regions, raw.authorities)
    )


def approx_distinct_sites_by_authority(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_distinct_sites_by_authority(raw_table(spark, raw_dir, "traffic_counts"))


def approx_count_quantiles_by_vehicle(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_count_quantiles_by_vehicle(raw_table(spark, raw_dir, "traffic_counts"))


def approx_heavy_roads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.heavy_roads(_wh(spark, raw_dir))


def sampled_weather_effect_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.sampled_weather_effect_by_month(_wh(spark, raw_dir))


# Exports.


def export_warehouse_csv(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports the session's warehouse as nine headed CSV outputs (facts by shard)."""
    wh = _wh(spark, raw_dir)
    out_dir = out_dir or scratch_path(spark, "starhouse-export")
    return exports.export_warehouse(wh, out_dir)


def restore_warehouse_from_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exports the session's warehouse, then restores a new warehouse from the files."""
    out_dir = scratch_path(spark, "starhouse-export")
    export_warehouse_csv(spark, raw_dir, out_dir).collect()
    restored = StoredWarehouse(spark, scratch_path(spark, "starhouse-restored"))
    return exports.restore_warehouse(restored, out_dir)


def streaming_late_count_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lateness of count rows against the newest count date stored before them."""
    return quality.late_count_report(quality.stored_position(raw_table(spark, raw_dir, "traffic_counts")))


# Learned screens and estimates.


def missing_hour_imputation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return modelling.missing_hour_estimates(read_count_shards(spark, raw_dir))


def count_anomaly_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    return modelling.count_anomaly_flags(read_count_shards(spark, raw_dir))


def count_point_profile_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return modelling.count_point_profile_clusters(read_count_shards(spark, raw_dir))


def cycle_count_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out accuracy of the cycle count model on rows with weather."""
    raw = load_raw(spark, raw_dir)
    counts = count_rows(quality.stored_position(raw.counts), carry=("_position",))
    known = known_weather_intervals(spark, raw_dir)
    points = counts.where(counts[AUTHORITY_COL].isNotNull() & counts["unix_timestamp"].isNotNull()).select(
        "_position", AUTHORITY_COL, "unix_timestamp"
    )
    pairs = interval_join(
        points,
        known.select(AUTHORITY_COL, "valid_from", "valid_to", "weather_category"),
        key=AUTHORITY_COL,
        time="unix_timestamp",
        low="valid_from",
        high="valid_to",
    )
    # A count on a midpoint of two conditions keeps one pair: the less favorable.
    matched = pairs.groupBy("_position").agg(F.max("weather_category").alias("weather_category"))
    rows = modelling.cycle_training_rows(counts, matched, dimensions.location_dimension(raw.regions, raw.authorities))
    return modelling.cycle_count_model(rows)


def weather_effect_by_road_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.weather_effect_by_road_category(_wh(spark, raw_dir))


def weather_match_rate_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    counts = count_rows(quality.stored_position(raw_table(spark, raw_dir, "traffic_counts")), carry=("_position",))
    return quality.weather_match_rate_by_month(counts, known_weather_intervals(spark, raw_dir))


def count_point_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.count_point_coverage(read_count_shards(spark, raw_dir))


def weather_effect_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.weather_effect_by_year(_wh(spark, raw_dir))


def reconcile_counts_with_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many delivered vehicles were stored once, stored repeatedly or lost, and why."""
    counts = read_count_shards(spark, raw_dir)
    return quality.reconcile_counts_with_facts(counts, known_weather_intervals(spark, raw_dir), dimensions.date_dimension(counts))


def weather_effect_confidence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The monthly weather effect with a 95% interval for the choice of count points."""
    raw, wh = load_raw(spark, raw_dir), _wh(spark, raw_dir)
    # The effect compares two vehicle categories; the others' counts need not be matched to weather.
    others = {name: F.lit(0) for name, category, _ in VEHICLE_TYPES if category not in analyses.CATEGORY_PAIR}
    found = warehouse.facts_of(raw.counts.withColumns(others), raw.weather_log, wh, carry=("count_point_id",))
    return uncertainty.weather_effect_confidence(analyses.weather_mix(wh, "month", facts=found).select("count_point_id", "month", "weather_category", "vehicle_type_category", "count"))


def same_site_traffic_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly traffic index per region and vehicle type over sites counted in both years."""
    raw = load_raw(spark, raw_dir)
    columns = ["count_point_id", "count_date", "hour", RAW_AUTHORITY_COLUMN, *VEHICLE_COLUMNS]
    counts = typed_raw_counts(quality.stored_position(raw.counts), carry=("_position",))
    latest = quality.latest_count_revisions(counts, columns, together=("count_point_id",))
    return site_index.same_site_traffic_index(latest, dimensions.location_dimension(raw.regions, raw.authorities))


def regional_weather_for_lost_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The counts without weather of their own, with the prevailing weather of their region."""
    raw = load_raw(spark, raw_dir)
    return regional_weather.regional_weather_for_lost_counts(
        read_count_shards(spark, raw_dir), known_weather_intervals(spark, raw_dir), dimensions.location_dimension(raw.regions, raw.authorities)
    )
