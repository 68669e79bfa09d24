"""Analyses over the warehouse.

Every function takes a warehouse (anything with ``table(name)``) and returns a
DataFrame. Facts are scanned once per analysis; dimensions are small and joined
by broadcast (the location and vehicle dimensions have a fixed size; the others
are broadcast by Spark when their stored size is below its threshold). Filters on
dimension attributes are applied to the dimension before the join, so Spark can
prune facts by key. All aggregates are partially computed before their shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.checkpoints import materialize
from starhouse.operators.measures import change_from_base, ratio_of_ratios, share_of_total
from starhouse.operators.reshape import pivot_periods
from starhouse.schemas import AUTHORITY, DIMENSION_IDS, VEHICLE_COLUMNS

BASE_YEAR = 2010
CYCLING_GENRE = "human_powered"
# The weather effect compares two-wheelers (L) with passenger vehicles (M), unfavorable
# weather against favorable.
WEATHER_PAIR = ("favorable", "unfavorable")
CATEGORY_PAIR = ("L", "M")


def _vehicles(wh, *cols: str) -> DataFrame:
    return F.broadcast(wh.table("w_vehicle_type").select("vehicle_type_id", *cols))


def _locations(wh) -> DataFrame:
    return F.broadcast(wh.table("w_location").select(AUTHORITY, "region_name"))


def weather_mix(wh, key: str, sample: tuple[float, int] | None = None, facts: DataFrame | None = None) -> DataFrame:
    """Facts of vehicle categories L and M with their weather category and the
    w_date column ``key``; ``sample`` (fraction, seed) keeps a Bernoulli sample. ``facts``
    replaces the stored ones, and keeps its further columns."""
    if facts is None:
        facts = wh.table("facts").select("date_id", "weather_id", "vehicle_type_id", "count")
    if sample is not None:
        facts = facts.sample(fraction=sample[0], seed=sample[1])
    vehicles = _vehicles(wh, "vehicle_type_category").where(F.col("vehicle_type_category").isin(*CATEGORY_PAIR))
    return (
        facts.join(vehicles, "vehicle_type_id")
        .join(wh.table("w_weather").select("weather_id", "weather_category"), "weather_id")
        .join(wh.table("w_date").select("date_id", key), "date_id")
    )


def weather_effect_by_month(wh) -> DataFrame:
    """Per calendar month (years pooled): two-wheelers per passenger vehicle in
    unfavorable weather divided by the same in favorable weather. A value below 1
    means bad weather has fewer two-wheelers per passenger vehicle. Months lacking
    any of the four sums are absent. Sorted by month."""
    mix = weather_mix(wh, "month")
    out = ratio_of_ratios(
        mix, ["month"], "weather_category", WEATHER_PAIR, "vehicle_type_category", CATEGORY_PAIR, "count"
    )
    return out.orderBy("month")


def weather_effect_by_hour(wh) -> DataFrame:
    """The weather ratio of ratios per hour of day, all dates pooled; sorted by hour."""
    mix = weather_mix(wh, "hour")
    out = ratio_of_ratios(
        mix, ["hour"], "weather_category", WEATHER_PAIR, "vehicle_type_category", CATEGORY_PAIR, "count"
    )
    return out.orderBy("hour")


def weather_effect_by_region_month(wh) -> DataFrame:
    """The monthly weather ratio of ratios per region (an authority listed twice
    counts twice; unlisted authorities are left out)."""
    facts = wh.table("facts").select(AUTHORITY, "date_id", "weather_id", "vehicle_type_id", "count")
    vehicles = _vehicles(wh, "vehicle_type_category").where(F.col("vehicle_type_category").isin(*CATEGORY_PAIR))
    mix = (
        facts.join(vehicles, "vehicle_type_id")
        .join(_locations(wh).where(F.col("region_name").isNotNull()), AUTHORITY)
        .join(wh.table("w_weather").select("weather_id", "weather_category"), "weather_id")
        .join(wh.table("w_date").select("date_id", "month"), "date_id")
    )
    return ratio_of_ratios(
        mix,
        ["region_name", "month"],
        "weather_category",
        WEATHER_PAIR,
        "vehicle_type_category",
        CATEGORY_PAIR,
        "count",
    )


def authority_weather_effect(wh) -> DataFrame:
    """The weather ratio of ratios per authority, all dates pooled, with the number of
    facts behind each of its four sums: where the effect comes from and how well it is
    supported. Authorities lacking any of the four sums are absent."""
    facts = wh.table("facts").select(AUTHORITY, "weather_id", "vehicle_type_id", "count")
    mix = facts.join(_vehicles(wh, "vehicle_type_category"), "vehicle_type_id").join(
        wh.table("w_weather").select("weather_id", "weather_category"), "weather_id"
    )
    cells = [(w, c) for w in reversed(WEATHER_PAIR) for c in CATEGORY_PAIR]
    inside = lambda w, c: (F.col("weather_category") == w) & (F.col("vehicle_type_category") == c)
    sums = mix.groupBy(AUTHORITY).agg(
        *[F.sum(F.when(inside(w, c), F.col("count"))).cast("double").alias(f"{w}_{c}") for w, c in cells],
        *[F.count(F.when(inside(w, c), F.lit(1))).alias(f"{w}_{c.lower()}_facts") for w, c in cells],
    )
    part = lambda w: F.try_divide(f"{w}_L", f"{w}_M")
    return sums.dropna(subset=[f"{w}_{c}" for w, c in cells]).select(
        AUTHORITY,
        F.try_divide(part("unfavorable"), part("favorable")).alias("ratio"),
        *[f"{w}_{c.lower()}_facts" for w, c in cells],
    )


def cycling_change_due_to_weather(wh, base_year: int = BASE_YEAR) -> DataFrame:
    """Each region's growth in mean cyclist count since ``base_year``, split into what a
    different mix of weather explains and what is left to cycling itself.

    The adjusted mean of a year is the one it would have with the base year's shares of
    favorable and unfavorable facts. ``growth_factor`` is ``cycling_factor`` times
    ``weather_factor``. Regions and years lacking facts in either weather, or a base year
    with both, are absent."""
    facts = wh.table("facts").select(AUTHORITY, "date_id", "weather_id", "vehicle_type_id", "count")
    cycles = _vehicles(wh, "vehicle_type_genre").where(F.col("vehicle_type_genre") == CYCLING_GENRE)
    inside = lambda w: F.when(F.col("weather_category") == w, F.col("count"))
    good, bad = WEATHER_PAIR
    years = (
        facts.join(cycles, "vehicle_type_id")
        .join(wh.table("w_weather").select("weather_id", "weather_category"), "weather_id")
        .join(wh.table("w_date").select("date_id", "year"), "date_id")
        .join(_locations(wh).where(F.col("region_name").isNotNull()), AUTHORITY)
        .groupBy("region_name", "year")
        .agg(
            F.avg("count").alias("mean"), F.avg(inside(good)).alias("good"), F.avg(inside(bad)).alias("bad"),
            (F.count(inside(good)) / F.count("count")).alias("good_share"),
        )
        .dropna(subset=["good", "bad"])
    )
    base = years.where(F.col("year") == base_year).select(
        "region_name", F.col("mean").alias("base_mean"), F.col("good_share").alias("base_share")
    )
    adjusted = F.col("base_share") * F.col("good") + (1 - F.col("base_share")) * F.col("bad")
    return years.where(F.col("year") > base_year).join(base, "region_name").select(
        "region_name", F.col("year").cast("int").alias("year"),
        (F.col("mean") / F.col("base_mean")).alias("growth_factor"),
        (adjusted / F.col("base_mean")).alias("cycling_factor"),
        (F.col("mean") / adjusted).alias("weather_factor"),
    )


def monthly_weather_vehicle_sums(wh) -> DataFrame:
    """Sum of count per calendar month, weather category and vehicle category."""
    facts = wh.table("facts").select("date_id", "weather_id", "vehicle_type_id", "count")
    joined = (
        facts.join(_vehicles(wh, "vehicle_type_category"), "vehicle_type_id")
        .join(wh.table("w_weather").select("weather_id", "weather_category"), "weather_id")
        .join(wh.table("w_date").select("date_id", "month"), "date_id")
    )
    return joined.groupBy("month", "weather_category", "vehicle_type_category").agg(
        F.sum("count").cast("bigint").alias("sum_count")
    )


def _cycling_rows(wh, by_region: bool = True) -> DataFrame:
    facts = wh.table("facts").select(AUTHORITY, "date_id", "vehicle_type_id", "count")
    cycles = _vehicles(wh, "vehicle_type_genre").where(F.col("vehicle_type_genre") == CYCLING_GENRE)
    rows = facts.join(cycles, "vehicle_type_id").join(wh.table("w_date").select("date_id", "year"), "date_id")
    if by_region:
        rows = rows.join(_locations(wh), AUTHORITY)
    return rows


def regional_yearly_cycling_mean(wh) -> DataFrame:
    """Mean cyclist count per fact row by region and year (null region a group of
    its own). Only stored facts count, so hours with no cyclist never enter the mean."""
    return _cycling_rows(wh).groupBy("region_name", "year").agg(
        F.avg("count").alias("mean_count"), F.count(F.lit(1)).alias("fact_rows")
    )


def regional_cycling_growth(wh, base_year: int = BASE_YEAR) -> DataFrame:
    """Change in mean cyclist count per fact row by region, against ``base_year``:
    ``mean[region, year] / mean[region, base_year] - 1`` for every later year, one
    column per later year found. A fraction, always against the base year.

    Means are over stored facts only: zero counts are not stored, so a mean is the
    average over hours that saw at least one cyclist. Regions with a null name, no
    base year or no later year are absent; a missing cell is null."""
    means = (
        _cycling_rows(wh)
        .where(F.col("region_name").isNotNull())
        .groupBy("region_name", "year")
        .agg(F.avg("count").alias("mean_count"))
    )
    growth = change_from_base(means, ["region_name"], "year", "mean_count", base_year)
    # The aggregate is small (regions x years); materialise it once so finding the
    # year columns and building the table do not both scan the facts.
    growth = materialize(growth)
    return pivot_periods(growth, ["region_name"], "year", "increase")


def cycling_growth_by_authority(wh, base_year: int = BASE_YEAR) -> DataFrame:
    """Change in mean cyclist count per fact row for each authority and later year
    against ``base_year``, in long form; listed in the location dimension or not."""
    means = _cycling_rows(wh, by_region=False).groupBy(AUTHORITY, "year").agg(F.avg("count").alias("mean_count"))
    return change_from_base(means, [AUTHORITY], "year", "mean_count", base_year)


def regional_cycling_trend_slope(wh) -> DataFrame:
    """Least-squares line ``mean_count = intercept + slope * year`` per region over
    its yearly means, each year weighted equally; regions with two or more years."""
    pts = regional_yearly_cycling_mean(wh).where(F.col("region_name").isNotNull())
    x, y = F.col("year").cast("double"), F.col("mean_count")
    stats = pts.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
    )
    slope = F.try_divide(F.col("_cxy"), F.col("_vx"))
    return stats.where(F.col("years") >= 2).select(
        "region_name",
        "years",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


def vehicle_share_by_weather(wh) -> DataFrame:
    """Share of each vehicle type in all vehicles counted, per weather category."""
    facts = wh.table("facts").select("weather_id", "vehicle_type_id", "count")
    totals = (
        facts.join(_vehicles(wh, "vehicle_type_name"), "vehicle_type_id")
        .join(wh.table("w_weather").select("weather_id", "weather_category"), "weather_id")
        .groupBy("weather_category", "vehicle_type_name")
        .agg(F.sum("count").cast("bigint").alias("total_count"))
    )
    return share_of_total(totals, ["weather_category"], "total_count")


def cycling_share_by_region_year(wh) -> DataFrame:
    """Share of human-powered vehicles in all vehicles counted, per region and year."""
    facts = wh.table("facts").select(AUTHORITY, "date_id", "vehicle_type_id", "count")
    rows = (
        facts.join(_vehicles(wh, "vehicle_type_genre"), "vehicle_type_id")
        .join(_locations(wh), AUTHORITY)
        .join(wh.table("w_date").select("date_id", "year"), "date_id")
    )
    sums = rows.groupBy("region_name", "year").agg(
        F.sum(F.when(F.col("vehicle_type_genre") == CYCLING_GENRE, F.col("count")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("cycles"),
        F.sum("count").cast("bigint").alias("all_vehicles"),
    )
    return sums.withColumn("share", F.try_divide(F.col("cycles").cast("double"), F.col("all_vehicles").cast("double")))


def hourly_profile_by_vehicle_type(wh) -> DataFrame:
    """Mean and total count per fact row for each vehicle type and hour of day."""
    facts = wh.table("facts").select("date_id", "vehicle_type_id", "count")
    rows = facts.join(_vehicles(wh, "vehicle_type_name"), "vehicle_type_id").join(
        wh.table("w_date").select("date_id", "hour"), "date_id"
    )
    return rows.groupBy("vehicle_type_name", "hour").agg(
        F.avg("count").alias("mean_count"), F.sum("count").cast("bigint").alias("total_count")
    )


def top_roads_by_goods_vehicles(wh, top: int = 10) -> DataFrame:
    """The roads with most goods vehicles (category N) in each region: every road
    whose rank (1 + roads of the region with more goods) is at most ``top``."""
    facts = wh.table("facts").select(AUTHORITY, "road_name_id", "vehicle_type_id", "count")
    goods = _vehicles(wh, "vehicle_type_category").where(F.col("vehicle_type_category") == "N")
    rows = (
        facts.join(goods, "vehicle_type_id")
        .join(_locations(wh).where(F.col("region_name").isNotNull()), AUTHORITY)
        .join(wh.table("w_road_name").where(F.col("road_name").isNotNull()), "road_name_id")
    )
    sums = rows.groupBy("region_name", "road_name").agg(F.sum("count").cast("bigint").alias("goods"))
    ranked = sums.withColumn("rank", F.rank().over(Window.partitionBy("region_name").orderBy(F.col("goods").desc())))
    return ranked.where(F.col("rank") <= top).select("region_name", "road_name", "goods", F.col("rank").cast("int"))


def vehicle_mix_by_road_category(wh) -> DataFrame:
    """Share of each vehicle category in the traffic of each road type and category."""
    facts = wh.table("facts").select("road_category_id", "vehicle_type_id", "count")
    totals = (
        facts.join(_vehicles(wh, "vehicle_type_category"), "vehicle_type_id")
        .join(wh.table("w_road_category"), "road_category_id")
        .groupBy("road_type", "road_category", "vehicle_type_category")
        .agg(F.sum("count").cast("bigint").alias("total_count"))
    )
    return share_of_total(totals, ["road_type", "road_category"], "total_count")


def weekly_totals_by_iso_week(wh) -> DataFrame:
    """Total count and fact rows per calendar year and ISO week, as w_date stores them."""
    facts = wh.table("facts").select("date_id", "count")
    rows = facts.join(wh.table("w_date").select("date_id", "year", "week_count"), "date_id")
    return rows.groupBy("year", "week_count").agg(
        F.sum("count").cast("bigint").alias("total_count"), F.count(F.lit(1)).alias("fact_rows")
    )


def monthly_totals_by_vehicle_category(wh) -> DataFrame:
    """One row per year and month; columns L, M and N hold that category's total."""
    facts = wh.table("facts").select("date_id", "vehicle_type_id", "count")
    rows = facts.join(_vehicles(wh, "vehicle_type_category"), "vehicle_type_id").join(
        wh.table("w_date").select("date_id", "year", "month"), "date_id"
    )
    cats = ["L", "M", "N"]
    return rows.groupBy("year", "month").agg(
        *[F.sum(F.when(F.col("vehicle_type_category") == c, F.col("count"))).cast("bigint").alias(c) for c in cats]
    )


def counts_by_weather_condition(wh) -> DataFrame:
    """Total count and fact rows per known condition text and vehicle category."""
    facts = wh.table("facts").select("weather_id", "vehicle_type_id", "count")
    rows = facts.join(_vehicles(wh, "vehicle_type_category"), "vehicle_type_id").join(
        wh.table("w_weather"), "weather_id"
    )
    return rows.groupBy("weather_conditions", "weather_category", "vehicle_type_category").agg(
        F.sum("count").cast("bigint").alias("total_count"), F.count(F.lit(1)).alias("fact_rows")
    ).select("weather_conditions", "weather_category", "vehicle_type_category", "total_count", "fact_rows")


def facts_wide_by_vehicle(wh) -> DataFrame:
    """The facts back in wide form: one row per fact key, one column per vehicle
    type holding the sum of its counts (null when the key has none)."""
    keys = [AUTHORITY, "date_id", "weather_id", "road_category_id", "road_name_id"]
    facts = wh.table("facts").select(*keys, "vehicle_type_id", "count")
    rows = facts.join(_vehicles(wh, "vehicle_type_name"), "vehicle_type_id")
    return rows.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col("vehicle_type_name") == v, F.col("count"))).cast("bigint").alias(v)
            for v in VEHICLE_COLUMNS
        ]
    )


def region_authority_rollup(wh) -> DataFrame:
    """Yearly totals at authority, region and overall level in one grouping-sets
    aggregate. ``level`` says which; a null region from the data stays a group."""
    facts = wh.table("facts").select(AUTHORITY, "date_id", "count")
    # Summed per authority and year first: the grouping sets then triple a few rows, not the facts.
    yearly = facts.join(wh.table("w_date").select("date_id", "year"), "date_id").groupBy(AUTHORITY, "year")
    rows = yearly.agg(F.sum("count").alias("count")).join(_locations(wh), AUTHORITY)
    sets = [["region_name", AUTHORITY, "year"], ["region_name", "year"], ["year"]]
    agg = rows.groupingSets(sets, "region_name", AUTHORITY, "year").agg(
        F.sum("count").cast("bigint").alias("total_count"),
        F.grouping(AUTHORITY).alias("_ga"),
        F.grouping("region_name").alias("_gr"),
    )
    level = (
        F.when(F.col("_ga") == 0, F.lit("authority")).when(F.col("_gr") == 0, F.lit("region")).otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "region_name", AUTHORITY, "year", "total_count")


def star_join_facts(wh) -> DataFrame:
    """Facts with the readable attributes of all six dimensions (one row per fact and
    matching location row)."""
    f = wh.table("facts")
    rows = (
        f.join(wh.table("w_date"), "date_id")
        .join(wh.table("w_weather"), "weather_id")
        .join(wh.table("w_road_category"), "road_category_id")
        .join(wh.table("w_road_name"), "road_name_id")
        .join(F.broadcast(wh.table("w_vehicle_type")), "vehicle_type_id")
        .join(F.broadcast(wh.table("w_location")), AUTHORITY)
    )
    return rows.select(
        AUTHORITY,
        "local_authority_name",
        "region_name",
        "year",
        "month",
        "day",
        "hour",
        "weather_conditions",
        "weather_category",
        "road_type",
        "road_category",
        "road_name",
        "vehicle_type_name",
        "vehicle_type_category",
        "vehicle_type_genre",
        "count",
    )


def readable_facts(wh) -> DataFrame:
    """The facts with each id replaced by what it stands for, one row per fact. Equal
    facts of two warehouses are equal here whatever their ids."""
    rows = wh.table("facts")
    for name, key in DIMENSION_IDS.items():
        rows = rows.join(wh.table(name), key)
    return rows.select(
        AUTHORITY, "unix_timestamp", "weather_conditions", "road_type", "road_category", "road_name", "vehicle_type_name", "count"
    )


def fact_row_count(wh) -> DataFrame:
    """The number of fact rows, repeats counted."""
    return wh.table("facts").agg(F.count(F.lit(1)).alias("fact_rows"))


def unlisted_authority_facts(wh) -> DataFrame:
    """Authorities in the facts but not in w_location, which regional analyses miss:
    their fact rows and total count."""
    facts = wh.table("facts").select(AUTHORITY, "count")
    listed = F.broadcast(wh.table("w_location").select(AUTHORITY))
    unlisted = facts.join(listed, AUTHORITY, "left_anti")
    return unlisted.groupBy(AUTHORITY).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("count").cast("bigint").alias("total_count")
    )


def dimension_key_audit(wh) -> DataFrame:
    """Per dimension with an id: rows, distinct ids, and facts whose id has no row."""
    facts = wh.table("facts")
    marked, parts = facts.select(*DIMENSION_IDS.values()), []
    for name, id_col in DIMENSION_IDS.items():
        dim = wh.table(name)
        known = dim.select(id_col).distinct().withColumn(f"_{name}", F.lit(1))
        marked = marked.join(known, id_col, "left")
        stats = dim.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(id_col).alias("distinct_ids"))
        parts.append(stats.select(F.lit(name).alias("table_name"), "rows", "distinct_ids"))
    # One pass over the facts counts those without a row in each dimension.
    names = list(DIMENSION_IDS)
    orphans = marked.agg(*[F.count_if(F.col(f"_{n}").isNull()).alias(n) for n in names])
    orphans = orphans.unpivot([], names, "table_name", "orphan_facts")
    return reduce(DataFrame.unionByName, parts).join(orphans, "table_name").select(
        "table_name", "rows", "distinct_ids", "orphan_facts"
    )


def publish_analysis_views(wh) -> DataFrame:
    """Registers the monthly weather effect as view ``analiza1`` and the regional
    cycling growth as view ``analiza2`` and reports how many rows a SQL select of
    each returns."""
    first = weather_effect_by_month(wh)
    spark = first.sparkSession
    first.createOrReplaceTempView("analiza1")
    regional_cycling_growth(wh).createOrReplaceTempView("analiza2")
    parts = [
        spark.sql(f"SELECT '{v}' AS view_name, count(*) AS row_count FROM (SELECT * FROM {v})")
        for v in ("analiza1", "analiza2")
    ]
    return parts[0].unionByName(parts[1])


def weather_effect_by_road_category(wh) -> DataFrame:
    """The weather ratio of ratios per road type and category, all dates pooled:
    whether bad weather moves two-wheelers off some kinds of road more than others."""
    facts = wh.table("facts").select("road_category_id", "weather_id", "vehicle_type_id", "count")
    vehicles = _vehicles(wh, "vehicle_type_category").where(F.col("vehicle_type_category").isin(*CATEGORY_PAIR))
    mix = (
        facts.join(vehicles, "vehicle_type_id")
        .join(wh.table("w_weather").select("weather_id", "weather_category"), "weather_id")
        .join(wh.table("w_road_category"), "road_category_id")
    )
    sums = ratio_of_ratios(
        mix.withColumn("_k", F.struct("road_type", "road_category")),
        ["_k"],
        "weather_category",
        WEATHER_PAIR,
        "vehicle_type_category",
        CATEGORY_PAIR,
        "count",
    )
    return sums.select(F.col("_k.road_type").alias("road_type"), F.col("_k.road_category").alias("road_category"), "ratio")


def weather_effect_by_year(wh) -> DataFrame:
    """The monthly weather ratio of ratios per calendar year: whether the weather
    effect is stable over time or carried by a few years. Sorted by year and month."""
    facts = wh.table("facts").select("date_id", "weather_id", "vehicle_type_id", "count")
    vehicles = _vehicles(wh, "vehicle_type_category").where(F.col("vehicle_type_category").isin(*CATEGORY_PAIR))
    mix = (
        facts.join(vehicles, "vehicle_type_id")
        .join(wh.table("w_weather").select("weather_id", "weather_category"), "weather_id")
        .join(wh.table("w_date").select("date_id", "year", "month"), "date_id")
    )
    out = ratio_of_ratios(
        mix, ["year", "month"], "weather_category", WEATHER_PAIR, "vehicle_type_category", CATEGORY_PAIR, "count"
    )
    return out.orderBy("year", "month")
