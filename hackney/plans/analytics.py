"""Analytics over staged trips: demand by time, distance bands, payments, vendors, outliers.

Every query builds on the lazily staged trips and aggregates with Spark built-ins. Where a
query needs per-day ordering (ranks, trailing totals, previous day), the window runs over
per-day aggregates, never over raw trips, so no group is larger than the days in the data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions import (calendar_date, day_part, grid_cell, month_label, strict_timestamp,
                               trim_blank_upper, usable)
from hackney.operators.lookup import BROADCAST_ROW_LIMIT, broadcast_if_small
from hackney.plans.inputs import (PAYMENT_CODES, RATE_CODES, harmonized, raw_trips, staged_trips,
                                  staged_trips_v2, table)
from hackney.plans.jobs import Zones, read_staged
from hackney.plans.quality import payment_categories
from hackney.plans.staging import HARMONIZED_TRIPS_SQL, STAGED_TRIPS_SQL, stage
from hackney.plans.summaries import STAGED_WITH_DAY_SQL
from hackney.presets import KM_PER_MILE, MONTH, STAGED_COLUMNS
from hackney.session import new_work_dir
from hackney.sources.tables import write_months

UNCLASSIFIED = "unclassified"


def _count():
    return F.count(F.lit(1))


def speed_kmh() -> Column:
    return F.try_divide(F.col("haversine_distance"), F.col("trip_duration") / 60.0)


# ---- outliers -------------------------------------------------------------------------------

def implausible_speeds(staged: DataFrame, max_kmh: float = 120.0) -> DataFrame:
    """Staged rows whose straight-line speed exceeds ``max_kmh``."""
    return (staged.where(F.col("trip_duration") > 0)
            .select(MONTH, "trip_pickup_datetime", "trip_dropoff_datetime",
                    "haversine_distance", "trip_duration", speed_kmh().alias("speed_kmh"))
            .where(F.col("speed_kmh") > max_kmh))


def implausible_speed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips faster than 120 km/h in a straight line."""
    return implausible_speeds(staged_trips(spark, root))


def near_duplicates(staged: DataFrame) -> DataFrame:
    """Groups of staged rows equal in every column (they came from raw rows that differed only
    before normalisation), with their size."""
    return (staged.groupBy(*STAGED_COLUMNS).agg(_count().alias("copies"))
            .where(F.col("copies") >= 2))


def near_duplicate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips that survive exact-copy dedup only through raw text or fee differences."""
    return near_duplicates(staged_trips(spark, root))


def distance_ratio(staged: DataFrame, slack_km: float = 0.5) -> DataFrame:
    """Staged rows whose metered distance is shorter than the straight line plus slack."""
    metered = F.col("trip_distance").cast("double") * KM_PER_MILE
    return (staged.where(F.col("trip_distance").isNotNull())
            .select(MONTH, "trip_pickup_datetime", "trip_distance",
                    metered.alias("metered_km"), "haversine_distance")
            .where(F.col("haversine_distance") > F.col("metered_km") + slack_km))


def distance_ratio_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips whose meter reads less than the straight-line distance."""
    return distance_ratio(staged_trips(spark, root))


def null_island(staged: DataFrame) -> DataFrame:
    """Per month and vendor: trips, trips starting or ending at (0, 0), and their share."""
    origin = (((F.col("start_lon") == 0) & (F.col("start_lat") == 0))
              | ((F.col("end_lon") == 0) & (F.col("end_lat") == 0)))
    return (staged.groupBy(MONTH, "vendor_name")
            .agg(_count().alias("trips"), F.count(F.when(origin, 1)).alias("null_island_trips"))
            .withColumn("share", F.col("null_island_trips") / F.col("trips")))


def null_island_trips(spark: SparkSession, root: str) -> DataFrame:
    """How many staged trips per month and vendor touch the (0, 0) point."""
    return null_island(staged_trips(spark, root))


# ---- distance, payments, rates, vendors ------------------------------------------------------

def distance_band() -> Column:
    d = F.col("haversine_distance")
    return (F.when(d < 1, "0-1").when(d < 2, "1-2").when(d < 5, "2-5").when(d < 10, "5-10")
            .otherwise("10+"))


def band_fares(staged: DataFrame) -> DataFrame:
    """Trips, mean fare and mean metered distance per month and great-circle distance band."""
    fare = F.when(usable("fare_amt"), F.col("fare_amt"))
    return (staged.where(usable("haversine_distance"))
            .groupBy(MONTH, distance_band().alias("band"))
            .agg(_count().alias("trips"), F.avg(fare).alias("avg_fare"),
                 F.avg(F.col("trip_distance").cast("double")).alias("avg_trip_distance")))


def distance_band_fares(spark: SparkSession, root: str) -> DataFrame:
    """Trips and fares per great-circle distance band per month."""
    return band_fares(staged_trips(spark, root))


def with_payment_category(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``category`` from the payment lookup; unmatched or NULL gives ``unclassified``.

    The lookup is keyed by normalised spelling and broadcast after a size check, so the hot
    payment values never shuffle.
    """
    cats = broadcast_if_small(payment_categories(codes))
    keyed = staged.withColumn("pay_key", trim_blank_upper("payment_type"))
    return (keyed.join(cats, "pay_key", "left")
            .withColumn("category", F.coalesce(F.col("category"), F.lit(UNCLASSIFIED)))
            .drop("pay_key"))


def payment_mix(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Trips, share of the month and mean tip per month and payment category."""
    df = with_payment_category(staged, codes)
    per = df.groupBy(MONTH, "category").agg(_count().alias("trips"),
                                            F.avg("tip_amt").alias("avg_tip"))
    w = Window.partitionBy(MONTH)
    return (per.withColumn("share", F.col("trips") / F.sum("trips").over(w))
            .select(MONTH, "category", "trips", "share", "avg_tip"))


def payment_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mix of payment categories."""
    return payment_mix(staged_trips(spark, root), table(spark, root, PAYMENT_CODES))


def tip_rates(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Mean tip-to-fare ratio and tipped share per payment category and part of day."""
    df = with_payment_category(staged.where(usable("fare_amt") & (F.col("fare_amt") > 0)), codes)
    df = df.withColumn("time_bin", day_part("trip_pickup_datetime"))
    return df.groupBy("category", "time_bin").agg(
        _count().alias("trips"),
        F.avg(F.try_divide(F.col("tip_amt"), F.col("fare_amt"))).alias("avg_tip_rate"),
        F.avg(F.when(F.col("tip_amt") > 0, 1.0).otherwise(0.0)).alias("tipped_share"))


def tip_rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Average tip as a fraction of fare per payment category and part of day."""
    return tip_rates(staged_trips(spark, root), table(spark, root, PAYMENT_CODES))


def rate_summary(trips: DataFrame, rates: DataFrame) -> DataFrame:
    """Trips and mean fare per layout and rate name, through the rate lookup."""
    names = broadcast_if_small(rates.select(F.col("rate_code").cast("double").alias("rc"),
                                            "rate_name").dropDuplicates(["rc"]))
    df = trips.withColumn("rc", F.when(usable("rate_code"), F.col("rate_code")))
    return (df.join(names, "rc", "left").groupBy("layout", "rate_name")
            .agg(_count().alias("trips"), F.avg("fare_amt").alias("avg_fare")))


def rate_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare per rate type for both layouts."""
    return rate_summary(harmonized(spark, root), table(spark, root, RATE_CODES))


def vendor_share(staged: DataFrame) -> DataFrame:
    """Trips and share of the month's staged trips per vendor."""
    per = staged.groupBy(MONTH, "vendor_name").agg(_count().alias("trips"))
    w = Window.partitionBy(MONTH)
    return per.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def vendor_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trip count and market share per vendor."""
    return vendor_share(staged_trips(spark, root))


def passenger_distribution(staged: DataFrame) -> DataFrame:
    """Trips and share of the month per passenger count (NULL a group)."""
    per = staged.groupBy(MONTH, "passenger_count").agg(_count().alias("trips"))
    w = Window.partitionBy(MONTH)
    return per.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Monthly distribution of trips by passenger count."""
    return passenger_distribution(staged_trips(spark, root))


# ---- both layouts ---------------------------------------------------------------------------

def harmonized_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips of both layouts in one table with a layout column."""
    return harmonized(spark, root)


def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare, duration and distance per pickup month."""
    total = F.when(usable("total_amt"), F.col("total_amt"))
    fare = F.when(usable("fare_amt"), F.col("fare_amt"))
    return (trips.withColumn("pickup_month", month_label("trip_pickup_datetime"))
            .groupBy("pickup_month")
            .agg(_count().alias("trips"), F.sum(total).alias("revenue"),
                 F.avg(fare).alias("avg_fare"), F.avg("trip_duration").alias("avg_duration"),
                 F.avg("haversine_distance").alias("avg_distance")))


def two_year_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs over both years and both layouts."""
    return monthly_kpis(harmonized(spark, root))


def stage_month_v2(spark: SparkSession, root: str) -> DataFrame:
    """Stage the later layout by month into a staged zone, in the first layout's schema, and read
    it back."""
    zones = Zones(new_work_dir(spark, "stage-later-layout"))
    write_months(staged_trips_v2(spark, root), zones.staged)
    return read_staged(spark, zones.staged)


# ---- approximate statistics -----------------------------------------------------------------

QUANTILE_ACCURACY = 10_000


def fare_quantiles(staged: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile fare per part of day.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a hot part of the day
    never gathers its rows in one task; its rank error is at most n / accuracy.
    """
    df = staged.where(usable("fare_amt")).withColumn("time_bin", day_part("trip_pickup_datetime"))
    q = F.percentile_approx("fare_amt", [0.5, 0.9], QUANTILE_ACCURACY)
    return (df.groupBy("time_bin").agg(_count().alias("n"), q.alias("q"))
            .select("time_bin", "n", F.col("q")[0].alias("fare_p50"),
                    F.col("q")[1].alias("fare_p90")))


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per part of day."""
    return fare_quantiles(staged_trips(spark, root))


def duration_percentiles(staged: DataFrame) -> DataFrame:
    """Approximate median and 95th-percentile trip duration per month."""
    q = F.percentile_approx("trip_duration", [0.5, 0.95], QUANTILE_ACCURACY)
    return (staged.where(F.col("trip_duration").isNotNull()).groupBy(MONTH)
            .agg(_count().alias("n"), q.alias("q"))
            .select(MONTH, "n", F.col("q")[0].alias("p50_minutes"),
                    F.col("q")[1].alias("p95_minutes")))


def approx_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th-percentile trip duration per month."""
    return duration_percentiles(staged_trips(spark, root))


def with_pickup_cell(staged: DataFrame) -> DataFrame:
    return staged.withColumns({"cell_lon": grid_cell("start_lon"),
                               "cell_lat": grid_cell("start_lat")})


def distinct_cells(staged: DataFrame) -> DataFrame:
    """Number of distinct pickup grid cells per day, with the day's trips.

    Two aggregations: trips per (day, cell), combined map-side so a hot cell costs one partial
    row per task, then cells and trips per day. Distinct (day, cell) pairs are bounded by the
    grid, so the exact count costs no more than a sketch; a HyperLogLog sketch was measured to
    miss a 5% bound at the small per-day cardinalities found here.
    """
    df = with_pickup_cell(staged.where(F.col("trip_pickup_datetime").isNotNull()))
    df = df.withColumn("pickup_date", calendar_date("trip_pickup_datetime"))
    per_cell = df.groupBy("pickup_date", "cell_lon", "cell_lat").agg(_count().alias("n"))
    return per_cell.groupBy("pickup_date").agg(
        F.sum("n").cast("bigint").alias("trips"), _count().alias("distinct_cells"))


def approx_distinct_pickup_cells(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pickup grid cells used each day."""
    return distinct_cells(staged_trips(spark, root))


def heavy_cells(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup grid cells holding at least ``min_share`` of all trips, with their counts.

    Counting per cell is a partial-then-final aggregation, exact, and within any tolerance of
    a sketch. The small per-cell aggregate is kept so the total comes from it without another
    pass over the trips.
    """
    per = (with_pickup_cell(staged).groupBy("cell_lon", "cell_lat")
           .agg(_count().alias("trips")).persist(StorageLevel.MEMORY_AND_DISK))
    total = per.agg(F.sum("trips")).first()[0] or 0
    return per.where(F.col("trips") >= F.lit(float(total) * min_share))


def approx_heavy_pickup_cells(spark: SparkSession, root: str) -> DataFrame:
    """Pickup grid cells with at least one percent of all trips."""
    return heavy_cells(staged_trips(spark, root))


# ---- demand over time -----------------------------------------------------------------------

def with_pickup_time(staged: DataFrame) -> DataFrame:
    """Rows with a pickup, plus ``pickup_date`` and ``pickup_hour``."""
    return (staged.where(F.col("trip_pickup_datetime").isNotNull())
            .withColumns({"pickup_date": calendar_date("trip_pickup_datetime"),
                          "pickup_hour": F.hour("trip_pickup_datetime")}))


def demand_by_hour(staged: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup date and hour."""
    return (with_pickup_time(staged).groupBy("pickup_date", "pickup_hour")
            .agg(_count().alias("trips"), F.avg("fare_amt").alias("avg_fare")))


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Trips and average fare per pickup date and hour."""
    return demand_by_hour(staged_trips(spark, root))


def weekday_profile(staged: DataFrame) -> DataFrame:
    """Average trips per weekday (1 Monday .. 7 Sunday) and hour of day.

    Trips are first counted per (date, hour); the day counts per weekday come from the same
    small aggregate, so the raw rows shuffle once.
    """
    per = demand_by_hour(staged).select("pickup_date", "pickup_hour", "trips")
    per = per.withColumn("weekday", F.dayofweek("pickup_date"))
    per = per.withColumn("weekday", (((F.col("weekday") + 5) % 7) + 1).cast("int"))
    days = (per.select("weekday", "pickup_date").distinct().groupBy("weekday")
            .agg(_count().alias("days")))
    cells = per.groupBy("weekday", "pickup_hour").agg(F.sum("trips").cast("bigint").alias("trips"))
    return (cells.join(days, "weekday")
            .withColumn("avg_trips_per_day", F.col("trips") / F.col("days"))
            .select("weekday", "pickup_hour", "trips", "days", "avg_trips_per_day"))


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average trips per weekday and hour of day."""
    return weekday_profile(staged_trips(spark, root))


def daily_counts(staged: DataFrame) -> DataFrame:
    return (with_pickup_time(staged).groupBy("pickup_date").agg(_count().alias("trips")))


def counts_sent_ahead(staged: DataFrame, days: int) -> DataFrame:
    """Each day's trips on that date (``ahead`` 0) and on each of the next ``days`` calendar dates.

    Summing them by ``pickup_date`` relates a day to those before it in one pass over the trips, where
    joining daily counts to themselves would take two. Days without trips add nothing.
    """
    ahead = F.sequence(F.col("pickup_date"), F.date_add("pickup_date", days))
    return daily_counts(staged).select(F.posexplode(ahead).alias("ahead", "pickup_date"), "trips")


def _sent(ahead: int) -> Column:
    return F.sum(F.when(F.col("ahead") == ahead, F.col("trips")))


def trailing_week(staged: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips and the total over that day and the ``days - 1`` calendar days before it."""
    return (counts_sent_ahead(staged, days - 1).groupBy("pickup_date")
            .agg(_sent(0).alias("trips"), F.sum("trips").alias("trips_7d")).where("trips is not null"))


def rolling_7day_trips(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips with a trailing seven-day total."""
    return trailing_week(staged_trips(spark, root))


def previous_day_change(staged: DataFrame) -> DataFrame:
    """Daily trips against the previous calendar day (zero when that day has none)."""
    df = (counts_sent_ahead(staged, 1).groupBy("pickup_date")
          .agg(_sent(0).alias("trips"), F.coalesce(_sent(1), F.lit(0)).alias("prev_trips"))
          .where("trips is not null"))
    change = (F.col("trips") - F.col("prev_trips")).cast("bigint")
    return df.select("pickup_date", "trips", "prev_trips", change.alias("change"),
                     F.when(F.col("prev_trips") != 0,
                            change / F.col("prev_trips")).alias("change_ratio"))


def day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips compared with the previous calendar day."""
    return previous_day_change(staged_trips(spark, root))


def busiest_hours(staged: DataFrame) -> DataFrame:
    """Per day, the pickup hour with most trips (earliest on ties), its trips and the day's."""
    per = demand_by_hour(staged).select("pickup_date", "pickup_hour", "trips")
    best = per.groupBy("pickup_date").agg(
        F.max_by(F.struct("pickup_hour", "trips"),
                 F.struct(F.col("trips"), -F.col("pickup_hour"))).alias("b"),
        F.sum("trips").cast("bigint").alias("day_trips"))
    return best.select("pickup_date", F.col("b.pickup_hour").cast("int").alias("busiest_hour"),
                       F.col("b.trips").alias("trips"), "day_trips")


def busiest_hour_per_day(spark: SparkSession, root: str) -> DataFrame:
    """For each day, the pickup hour with the most trips."""
    return busiest_hours(staged_trips(spark, root))


def pickup_day_count(raw: DataFrame) -> int:
    """Distinct valid pickup dates of raw trips: one column scanned, no dedup. Staged trips are
    a subset of raw ones parsed the same way, so this bounds their days too."""
    day = calendar_date(strict_timestamp("Trip_Pickup_DateTime"))
    return raw.select(day.alias("d")).where(F.col("d").isNotNull()).distinct().count()


def longest_trips(staged: DataFrame, top: int = 3, max_days: int | None = None) -> DataFrame:
    """Each day's trips ranked by great-circle distance, rank <= ``top``, ties included.

    rank is 1 + the number of the day's trips with a strictly greater distance. Trips are first
    counted per (day, distance), which Spark combines map-side, so even a huge group of identical
    trips is one row. Each day's ``top`` largest distinct distances (a ``dense_rank`` filter that
    Spark limits per task before the shuffle) then give the distances that can rank, with their
    ranks; that small table, at most ``top`` rows per day, is broadcast back onto the trips. No
    day's trips meet in one task. ``max_days`` (a bound on the days in ``staged``) proves the
    table small without running it; otherwise its rows are counted first.
    """
    df = (staged.where(F.col("trip_pickup_datetime").isNotNull() & usable("haversine_distance"))
          .withColumn("pickup_date", calendar_date("trip_pickup_datetime")))
    per_distance = df.groupBy("pickup_date", "haversine_distance").agg(_count().alias("n"))
    w = Window.partitionBy("pickup_date").orderBy(F.col("haversine_distance").desc())
    leaders = (per_distance.withColumn("dr", F.dense_rank().over(w)).where(F.col("dr") <= top)
               .withColumn("greater", F.coalesce(F.sum("n").over(
                   w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .where(F.col("greater") < top)
               .select("pickup_date", "haversine_distance",
                       (F.col("greater") + 1).cast("int").alias("rank")))
    cols = ["pickup_date", "rank", "haversine_distance", "trip_pickup_datetime", "start_lon",
            "start_lat", "end_lon", "end_lat", "fare_amt"]
    if max_days is not None and top * max_days <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(leaders)
    else:
        small = broadcast_if_small(leaders)
    return df.join(small, ["pickup_date", "haversine_distance"]).select(*cols)


def longest_trips_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The longest trips of each day by great-circle distance, ties included."""
    raw = raw_trips(spark, root)
    return longest_trips(stage(raw), max_days=pickup_day_count(raw))


# Trip-duration bands in minutes: (label, lower bound inclusive, upper bound exclusive).
DURATION_BANDS = [("negative", None, 0.0), ("zero", 0.0, 1e-9), ("0-5", 1e-9, 5.0),
                  ("5-15", 5.0, 15.0), ("15-30", 15.0, 30.0), ("30-60", 30.0, 60.0),
                  ("60-180", 60.0, 180.0), ("180+", 180.0, None)]


def duration_band() -> Column:
    d = F.col("trip_duration")
    expr = None
    for label, lo, hi in DURATION_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= lo)
        if hi is not None:
            cond = cond & (d < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(d.isNull(), F.lit("unknown")).otherwise(expr)


def duration_bands(staged: DataFrame) -> DataFrame:
    """Staged trips per month and duration band, with each band's share of the month; negative,
    zero and multi-hour durations point at clock or timestamp problems."""
    per = staged.groupBy(MONTH, duration_band().alias("band")).agg(_count().alias("trips"))
    return per.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy(MONTH)))


def duration_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips per month and trip-duration band, with shares."""
    return duration_bands(staged_trips(spark, root))


def speeds_by_hour(staged: DataFrame) -> DataFrame:
    """Mean straight-line speed by pickup hour of day."""
    df = staged.where((F.col("trip_duration") > 0) & usable("haversine_distance"))
    return (df.groupBy(F.hour("trip_pickup_datetime").alias("pickup_hour"))
            .agg(_count().alias("trips"), F.avg(speed_kmh()).alias("avg_speed_kmh")))


def speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Average straight-line trip speed by pickup hour."""
    return speeds_by_hour(staged_trips(spark, root))


def fare_per_km(staged: DataFrame) -> DataFrame:
    """Sum of fares over sum of great-circle km per part of day."""
    df = (staged.where((F.col("haversine_distance") > 0) & usable("fare_amt"))
          .withColumn("time_bin", day_part("trip_pickup_datetime")))
    return (df.groupBy("time_bin")
            .agg(_count().alias("trips"),
                 F.try_divide(F.sum("fare_amt"), F.sum("haversine_distance")).alias("fare_per_km")))


def fare_per_km_by_day_part(spark: SparkSession, root: str) -> DataFrame:
    """Fare per straight-line kilometre for each part of day."""
    return fare_per_km(staged_trips(spark, root))


# DuckDB statements, checked against the Spark plans in the tests, for the staged-trip analytics.
_S = f"({STAGED_WITH_DAY_SQL})"

IMPLAUSIBLE_SPEED_SQL = f"""
SELECT month, trip_pickup_datetime, trip_dropoff_datetime, haversine_distance, trip_duration,
       haversine_distance / (trip_duration / 60.0) AS speed_kmh
FROM {_S} WHERE trip_duration > 0 AND haversine_distance / (trip_duration / 60.0) > 120
"""

DISTANCE_RATIO_SQL = f"""
SELECT month, trip_pickup_datetime, trip_distance, CAST(trip_distance AS DOUBLE) * 1.609344 AS metered_km,
       haversine_distance
FROM {_S} WHERE trip_distance IS NOT NULL
  AND haversine_distance > CAST(trip_distance AS DOUBLE) * 1.609344 + 0.5
"""

NULL_ISLAND_SQL = f"""
SELECT month, vendor_name, count(*) AS trips,
       count(*) FILTER (WHERE (start_lon = 0 AND start_lat = 0) OR (end_lon = 0 AND end_lat = 0))
         AS null_island_trips,
       count(*) FILTER (WHERE (start_lon = 0 AND start_lat = 0) OR (end_lon = 0 AND end_lat = 0))
         / count(*) AS share
FROM {_S} GROUP BY 1, 2
"""

DISTANCE_BAND_SQL = f"""
SELECT month, CASE WHEN haversine_distance < 1 THEN '0-1' WHEN haversine_distance < 2 THEN '1-2'
                   WHEN haversine_distance < 5 THEN '2-5' WHEN haversine_distance < 10 THEN '5-10'
                   ELSE '10+' END AS band,
       count(*) AS trips, avg(fare_amt) FILTER (WHERE NOT (CAST(fare_amt AS VARCHAR) ILIKE '%nan')) AS avg_fare,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_trip_distance
FROM {_S} WHERE haversine_distance IS NOT NULL AND NOT (CAST(haversine_distance AS VARCHAR) ILIKE '%nan') GROUP BY 1, 2
"""

VENDOR_SHARE_SQL = f"""
SELECT month, vendor_name, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM {_S} GROUP BY 1, 2
"""

PASSENGER_DISTRIBUTION_SQL = f"""
SELECT month, passenger_count, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM {_S} GROUP BY 1, 2
"""

HOURLY_DEMAND_SQL = f"""
SELECT pickup_date, CAST(hour(trip_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(fare_amt) AS avg_fare
FROM {_S} WHERE trip_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

_DAILY = f"(SELECT pickup_date, count(*) AS trips FROM {_S} WHERE trip_pickup_datetime IS NOT NULL GROUP BY 1)"

ROLLING_7DAY_SQL = f"""
SELECT d.pickup_date, d.trips,
       (SELECT CAST(sum(e.trips) AS BIGINT) FROM {_DAILY} e
        WHERE e.pickup_date BETWEEN d.pickup_date - INTERVAL 6 DAY AND d.pickup_date) AS trips_7d
FROM {_DAILY} d
"""

DAY_OVER_DAY_SQL = f"""
SELECT d.pickup_date, d.trips, coalesce(p.trips, 0) AS prev_trips,
       d.trips - coalesce(p.trips, 0) AS change,
       CASE WHEN coalesce(p.trips, 0) <> 0 THEN (d.trips - p.trips) / p.trips END AS change_ratio
FROM {_DAILY} d LEFT JOIN {_DAILY} p ON p.pickup_date = d.pickup_date - INTERVAL 1 DAY
"""

BUSIEST_HOUR_SQL = f"""
SELECT pickup_date, CAST(pickup_hour AS INTEGER) AS busiest_hour, trips, day_trips FROM (
  SELECT pickup_date, pickup_hour, trips, sum(trips) OVER (PARTITION BY pickup_date) AS day_trips,
         row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pickup_hour) AS rn
  FROM (SELECT pickup_date, hour(trip_pickup_datetime) AS pickup_hour, count(*) AS trips
        FROM {_S} WHERE trip_pickup_datetime IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""

LONGEST_TRIPS_SQL = f"""
SELECT pickup_date, CAST(rank AS INTEGER) AS rank, haversine_distance, trip_pickup_datetime,
       start_lon, start_lat, end_lon, end_lat, fare_amt
FROM (SELECT *, rank() OVER (PARTITION BY pickup_date ORDER BY haversine_distance DESC) AS rank
      FROM {_S} WHERE trip_pickup_datetime IS NOT NULL AND haversine_distance IS NOT NULL
        AND NOT (CAST(haversine_distance AS VARCHAR) ILIKE '%nan'))
WHERE rank <= 3
"""

SPEED_BY_HOUR_SQL = f"""
SELECT CAST(hour(trip_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(haversine_distance / (trip_duration / 60.0)) AS avg_speed_kmh
FROM {_S} WHERE trip_duration > 0 AND haversine_distance IS NOT NULL
  AND NOT (CAST(haversine_distance AS VARCHAR) ILIKE '%nan') GROUP BY 1
"""

FARE_PER_KM_SQL = f"""
SELECT time_bin, count(*) AS trips, sum(fare_amt) / sum(haversine_distance) AS fare_per_km
FROM {_S} WHERE haversine_distance > 0 AND fare_amt IS NOT NULL AND NOT (CAST(fare_amt AS VARCHAR) ILIKE '%nan') GROUP BY 1
"""

WEEKDAY_PROFILE_SQL = f"""
WITH t AS (SELECT CAST(isodow(trip_pickup_datetime) AS INTEGER) AS weekday,
                  CAST(hour(trip_pickup_datetime) AS INTEGER) AS pickup_hour, pickup_date
           FROM {_S} WHERE trip_pickup_datetime IS NOT NULL),
days AS (SELECT weekday, count(DISTINCT pickup_date) AS days FROM t GROUP BY 1)
SELECT weekday, pickup_hour, count(*) AS trips, days.days, count(*) / days.days AS avg_trips_per_day
FROM t JOIN days USING (weekday) GROUP BY weekday, pickup_hour, days.days
"""

NEAR_DUPLICATES_SQL = f"""
SELECT {", ".join(STAGED_COLUMNS)}, count(*) AS copies FROM ({STAGED_TRIPS_SQL})
GROUP BY {", ".join(STAGED_COLUMNS)} HAVING count(*) >= 2
"""

_HARMONIZED = f"({HARMONIZED_TRIPS_SQL})"
_PAY_KEY = r"upper(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"
_CATEGORIES = (f"(SELECT {_PAY_KEY.format(c='code')} AS k, min(category) AS category "
               "FROM payment_codes GROUP BY 1)")

TWO_YEAR_KPIS_SQL = f"""
SELECT strftime(trip_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
  sum(total_amt) FILTER (WHERE total_amt IS NOT NULL AND NOT (CAST(total_amt AS VARCHAR) ILIKE '%nan'))
    AS revenue,
  avg(fare_amt) FILTER (WHERE fare_amt IS NOT NULL AND NOT (CAST(fare_amt AS VARCHAR) ILIKE '%nan'))
    AS avg_fare,
  avg(trip_duration) AS avg_duration, avg(haversine_distance) AS avg_distance
FROM {_HARMONIZED} GROUP BY 1
"""

PAYMENT_MIX_SQL = f"""
SELECT month, coalesce(c.category, 'unclassified') AS category, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share, avg(tip_amt) AS avg_tip
FROM {_S} s LEFT JOIN {_CATEGORIES} c ON {_PAY_KEY.format(c='s.payment_type')} = c.k
GROUP BY 1, 2
"""

TIP_RATE_SQL = f"""
SELECT coalesce(c.category, 'unclassified') AS category, time_bin, count(*) AS trips,
       avg(tip_amt / fare_amt) AS avg_tip_rate,
       avg(CASE WHEN tip_amt > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share
FROM {_S} s LEFT JOIN {_CATEGORIES} c ON {_PAY_KEY.format(c='s.payment_type')} = c.k
WHERE fare_amt > 0 AND NOT (CAST(fare_amt AS VARCHAR) ILIKE '%nan')
GROUP BY 1, 2
"""

RATE_SUMMARY_SQL = f"""
SELECT layout, r.rate_name, count(*) AS trips, avg(fare_amt) AS avg_fare
FROM {_HARMONIZED} h LEFT JOIN rate_codes r
  ON NOT (CAST(h.rate_code AS VARCHAR) ILIKE '%nan') AND h.rate_code = CAST(r.rate_code AS DOUBLE)
GROUP BY 1, 2
"""

DISTINCT_CELLS_SQL = f"""
SELECT pickup_date, count(*) AS trips,
       count(DISTINCT (floor(start_lon * 100), floor(start_lat * 100))) AS distinct_cells
FROM {_S} WHERE trip_pickup_datetime IS NOT NULL GROUP BY 1
"""

HEAVY_CELLS_SQL = f"""
SELECT CAST(floor(start_lon * 100) AS BIGINT) AS cell_lon,
       CAST(floor(start_lat * 100) AS BIGINT) AS cell_lat, count(*) AS trips
FROM {_S} GROUP BY 1, 2
HAVING count(*) >= 0.01 * (SELECT count(*) FROM {_S})
"""

DURATION_BANDS_SQL = f"""
SELECT month, CASE WHEN trip_duration IS NULL THEN 'unknown' WHEN trip_duration < 0 THEN 'negative'
                   WHEN trip_duration < 1e-9 THEN 'zero' WHEN trip_duration < 5 THEN '0-5'
                   WHEN trip_duration < 15 THEN '5-15' WHEN trip_duration < 30 THEN '15-30'
                   WHEN trip_duration < 60 THEN '30-60' WHEN trip_duration < 180 THEN '60-180'
                   ELSE '180+' END AS band,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM {_S} GROUP BY 1, 2
"""
