"""How many cabs are occupied at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.plans.merges import MERGE_LATE_SQL, merge_late_trips


def fleet_use(trips: DataFrame) -> DataFrame:
    """Per date, the most trips under way at once, the first moment of that, and all occupied hours.

    A trip is under way from its pickup until just before its drop-off; trips without either, or that do
    not end after they begin, are left out. Each is cut at midnight into one piece per date. Pieces that
    begin and end are counted per moment before a date's moments are put in order, so a date is a row
    per second at most, however many trips it has.
    """
    begin, end = F.col("trip_pickup_datetime"), F.col("trip_dropoff_datetime")
    pieces = trips.where(begin < end).select(
        begin.alias("begin"), end.alias("end"),
        F.explode(F.sequence(F.to_date(begin), F.to_date(end - F.expr("interval 1 microsecond"))))
        .alias("date"))
    midnight = F.date_add("date", 1).cast("timestamp")
    pieces = pieces.select("date", F.greatest("begin", F.col("date").cast("timestamp")).alias("begin"),
                           F.least("end", midnight).alias("end"))
    length = F.unix_micros("end") - F.unix_micros("begin")
    changes = pieces.select("date", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), length.alias("micros")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("micros")))))
    moments = changes.where(F.col("at") < midnight).groupBy("date", "at").agg(
        F.sum("change").alias("change"), F.sum("micros").alias("micros"))
    under_way = F.sum("change").over(Window.partitionBy("date").orderBy("at"))
    return (moments.withColumn("trips", under_way).groupBy("date")
            .agg(F.max("trips").alias("peak_trips"),
                 F.max_by("at", F.struct("trips", -F.unix_micros("at"))).alias("peak_at"),
                 (F.sum("micros") / F.lit(3.6e9)).alias("occupied_hours")))


def fleet_in_use(spark: SparkSession, root: str) -> DataFrame:
    """The peak and total use of the fleet per date, each trip counted once though filed twice."""
    return fleet_use(merge_late_trips(spark, root))


FLEET_IN_USE_SQL = f"""
WITH pieces AS (
  SELECT CAST(day AS DATE) AS date, greatest(trip_pickup_datetime, day) AS f,
         least(trip_dropoff_datetime, day + INTERVAL 1 DAY) AS u
  FROM (SELECT *, unnest(generate_series(date_trunc('day', trip_pickup_datetime),
                  trip_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
        FROM ({MERGE_LATE_SQL}) WHERE trip_pickup_datetime < trip_dropoff_datetime)),
levels AS (
  SELECT m.date, m.f AS peak_at, count(*) AS n FROM (SELECT DISTINCT date, f FROM pieces) m
  JOIN pieces p ON p.date = m.date AND p.f <= m.f AND m.f < p.u GROUP BY 1, 2),
hours AS (SELECT date, sum(epoch_us(u) - epoch_us(f)) / 3.6e9 AS occupied_hours FROM pieces GROUP BY 1)
SELECT date, n AS peak_trips, peak_at, occupied_hours
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, peak_at) AS rn FROM levels)
JOIN hours USING (date) WHERE rn = 1
"""
