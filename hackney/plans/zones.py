"""Zone analytics: trips placed in the zone rectangles, then counted by zone, day and district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions import calendar_date, day_part
from hackney.operators.lookup import broadcast_if_small
from hackney.operators.zones import assign_zones
from hackney.plans.inputs import ZONES, staged_trips, table
from hackney.plans.summaries import STAGED_WITH_DAY_SQL
from hackney.presets import MONTH

ZONE_TARGETS = [("pickup_zone_id", "start_lon", "start_lat"),
                ("dropoff_zone_id", "end_lon", "end_lat")]


def _count():
    return F.count(F.lit(1))


def zoned(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged trips with their pickup and drop-off zone ids (NULL outside every zone)."""
    return assign_zones(staged, zones, ZONE_TARGETS)


def zoned_trips(spark: SparkSession, root: str) -> DataFrame:
    return zoned(staged_trips(spark, root), table(spark, root, ZONES))


def trip_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each staged trip with its pickup and drop-off zone."""
    return zoned_trips(spark, root).select(MONTH, "trip_pickup_datetime", "start_lon",
                                           "start_lat", "end_lon", "end_lat",
                                           "pickup_zone_id", "dropoff_zone_id")


def zone_day_counts(zt: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per pickup zone and day."""
    return (zt.withColumn("pickup_date", calendar_date("trip_pickup_datetime"))
            .groupBy("pickup_zone_id", "pickup_date")
            .agg(_count().alias("trips"), F.avg("fare_amt").alias("avg_fare"),
                 F.avg("haversine_distance").alias("avg_distance")))


def zone_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips, average fare and distance per pickup zone."""
    return zone_day_counts(zoned_trips(spark, root))


def pair_flows(zt: DataFrame) -> DataFrame:
    """Monthly origin-destination counts between pickup and drop-off zones."""
    return (zt.groupBy(MONTH, "pickup_zone_id", "dropoff_zone_id")
            .agg(_count().alias("trips"), F.avg("trip_duration").alias("avg_duration"),
                 F.avg("fare_amt").alias("avg_fare")))


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly origin-destination matrix of trips between zones."""
    return pair_flows(zoned_trips(spark, root))


def district_parts(zt: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup district (trimmed, lower-cased) and part of day.

    Trips are counted per pickup zone first; only the small per-zone aggregate meets the zone
    table, so the district lookup never sees trip rows.
    """
    per_zone = (zt.where(F.col("pickup_zone_id").isNotNull())
                .withColumn("time_bin", day_part("trip_pickup_datetime"))
                .groupBy("pickup_zone_id", "time_bin")
                .agg(_count().alias("trips"), F.sum("fare_amt").alias("fare_sum"),
                     F.count("fare_amt").alias("fare_n")))
    districts = zones.select(F.col("zone_id").alias("pickup_zone_id"),
                             F.lower(F.regexp_replace("district", r"^\s+|\s+$", ""))
                             .alias("district_key")).dropDuplicates(["pickup_zone_id"])
    return (per_zone.join(districts, "pickup_zone_id", "left")
            .groupBy("district_key", "time_bin")
            .agg(F.sum("trips").cast("bigint").alias("trips"),
                 (F.sum("fare_sum") / F.sum("fare_n")).alias("avg_fare")))


def district_day_part_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips and average fare per pickup district and part of day."""
    return district_parts(zoned_trips(spark, root), table(spark, root, ZONES))


def airport_days(zt: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup date: airport-zone trips, all trips, their share, and airport means."""
    airports = (zones.where(F.col("service_area") == "airport")
                .select(F.col("zone_id").alias("pickup_zone_id")).distinct()
                .withColumn("is_airport", F.lit(True)))
    df = (zt.withColumn("pickup_date", calendar_date("trip_pickup_datetime"))
          .join(broadcast_if_small(airports), "pickup_zone_id", "left"))
    air = F.coalesce(F.col("is_airport"), F.lit(False))
    return (df.groupBy("pickup_date")
            .agg(F.count(F.when(air, 1)).alias("airport_trips"), _count().alias("all_trips"),
                 F.avg(F.when(air, F.col("fare_amt"))).alias("avg_fare"),
                 F.avg(F.when(air, F.col("haversine_distance"))).alias("avg_distance"))
            .withColumn("share", F.col("airport_trips") / F.col("all_trips"))
            .select("pickup_date", "airport_trips", "all_trips", "share", "avg_fare",
                    "avg_distance"))


def airport_stand_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily airport-zone trips, their fare and distance, and their share of the day."""
    return airport_days(zoned_trips(spark, root), table(spark, root, ZONES))


def coverage_gaps(zt: DataFrame) -> DataFrame:
    """Per month: trips, and trips starting or ending outside every zone."""
    return (zt.groupBy(MONTH)
            .agg(_count().alias("trips"),
                 F.count(F.when(F.col("pickup_zone_id").isNull(), 1)).alias("unzoned_pickups"),
                 F.count(F.when(F.col("dropoff_zone_id").isNull(), 1)).alias("unzoned_dropoffs")))


def zone_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how many staged trips start or end outside every zone."""
    return coverage_gaps(zoned_trips(spark, root))


def top_zones(zt: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest pickup zones of each day (trips descending, then zone id).

    The window ranks the per-(day, zone) aggregate, whose rows per day are bounded by the
    number of zones.
    """
    per = (zt.where(F.col("pickup_zone_id").isNotNull()
                    & F.col("trip_pickup_datetime").isNotNull())
           .withColumn("pickup_date", calendar_date("trip_pickup_datetime"))
           .groupBy("pickup_date", "pickup_zone_id").agg(_count().alias("trips")))
    w = Window.partitionBy("pickup_date").orderBy(F.col("trips").desc(),
                                                  F.col("pickup_zone_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("pickup_date", F.col("rank").cast("int").alias("rank"), "pickup_zone_id",
                    "trips"))


def top_zones_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest pickup zones of each day."""
    return top_zones(zoned_trips(spark, root))


# DuckDB statements, checked against the Spark plans in the tests, for the zone analytics. Zones
# are found by a plain containment subquery per trip, the slow but obvious way.
_CONTAINS = ("(SELECT min(z.zone_id) FROM taxi_zones z WHERE z.min_lon <= {lon} AND {lon} <= z.max_lon"
             " AND z.min_lat <= {lat} AND {lat} <= z.max_lat)")
ZONED_TRIPS_SQL = f"""
SELECT *, {_CONTAINS.format(lon='s.start_lon', lat='s.start_lat')} AS pickup_zone_id,
          {_CONTAINS.format(lon='s.end_lon', lat='s.end_lat')} AS dropoff_zone_id
FROM ({STAGED_WITH_DAY_SQL}) s
"""
_Z = f"({ZONED_TRIPS_SQL})"

TRIP_ZONES_SQL = f"""
SELECT month, trip_pickup_datetime, start_lon, start_lat, end_lon, end_lat, pickup_zone_id,
       dropoff_zone_id FROM {_Z}
"""

ZONE_DAILY_SQL = f"""
SELECT pickup_zone_id, pickup_date, count(*) AS trips, avg(fare_amt) AS avg_fare,
       avg(haversine_distance) AS avg_distance FROM {_Z} GROUP BY 1, 2
"""

ZONE_PAIR_SQL = f"""
SELECT month, pickup_zone_id, dropoff_zone_id, count(*) AS trips, avg(trip_duration) AS avg_duration,
       avg(fare_amt) AS avg_fare FROM {_Z} GROUP BY 1, 2, 3
"""

DISTRICT_SQL = rf"""
SELECT lower(regexp_replace(d.district, '^\s+|\s+$', '', 'g')) AS district_key, time_bin,
       count(*) AS trips, avg(fare_amt) AS avg_fare
FROM {_Z} t JOIN (SELECT DISTINCT ON (zone_id) zone_id, district FROM taxi_zones) d
  ON t.pickup_zone_id = d.zone_id
GROUP BY 1, 2
"""

AIRPORT_SQL = f"""
SELECT pickup_date, count(*) FILTER (WHERE a) AS airport_trips, count(*) AS all_trips,
       count(*) FILTER (WHERE a) / count(*) AS share, avg(fare_amt) FILTER (WHERE a) AS avg_fare,
       avg(haversine_distance) FILTER (WHERE a) AS avg_distance
FROM (SELECT *, coalesce(pickup_zone_id IN (SELECT zone_id FROM taxi_zones
                                             WHERE service_area = 'airport'), false) AS a
      FROM {_Z}) GROUP BY 1
"""

COVERAGE_SQL = f"""
SELECT month, count(*) AS trips, count(*) FILTER (WHERE pickup_zone_id IS NULL) AS unzoned_pickups,
       count(*) FILTER (WHERE dropoff_zone_id IS NULL) AS unzoned_dropoffs FROM {_Z} GROUP BY 1
"""

TOP_ZONES_SQL = f"""
SELECT pickup_date, CAST(rank AS INTEGER) AS rank, pickup_zone_id, trips FROM (
  SELECT pickup_date, pickup_zone_id, trips,
         row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pickup_zone_id) AS rank
  FROM (SELECT pickup_date, pickup_zone_id, count(*) AS trips FROM {_Z}
        WHERE pickup_zone_id IS NOT NULL AND trip_pickup_datetime IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""
