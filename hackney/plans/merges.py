"""Publishing and merging: the shared summary table, the merged daily summary and the move of
late-filed trips into the month they happened."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.functions import calendar_date, day_part, month_label
from hackney.plans.jobs import STAGED_SCHEMA, Zones, raw_source, read_staged, source_months
from hackney.plans.staging import STAGED_TRIPS_SQL, stage
from hackney.plans.summaries import (DAILY_SUMMARY_SQL, STAGED_WITH_DAY_SQL, SUMMARY_COLUMNS,
                                     read_summary, write_summary)
from hackney.presets import MONTH, STAGED_COLUMNS
from hackney.session import folder_names, new_work_dir, path_exists, write_text
from hackney.sources.tables import check_month, read_zone, write_month, write_months

# ---- shared analytics table -----------------------------------------------------------------

SUMMARY_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  pickup_date DATE, time_bin STRING, avg_fare DOUBLE, total_passengers BIGINT,
  total_trips BIGINT, avg_distance DOUBLE, month STRING)
USING parquet PARTITIONED BY (month) LOCATION '{location}'
"""


def publish_month(spark: SparkSession, name: str, summary: DataFrame, month: str) -> None:
    """Replace one month's partition of the shared summary table with ``summary``'s rows."""
    view = f"_summary_{uuid.uuid4().hex[:8]}"
    summary.where(F.col(MONTH) == check_month(month)).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (month = '{month}') "
              f"SELECT pickup_date, time_bin, avg_fare, total_passengers, total_trips, "
              f"avg_distance FROM {view}")
    spark.catalog.dropTempView(view)


def load_summary(spark: SparkSession, name: str, location: str, summary: DataFrame,
                 months: list[str]) -> DataFrame:
    """Create the shared table if absent and replace the partitions of ``months``."""
    spark.sql(SUMMARY_TABLE_DDL.format(name=name, location=location))
    for m in months:
        publish_month(spark, name, summary, m)
    return spark.table(name)


def load_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish every month's daily summary into one month-partitioned table (loading the last
    month twice to show a reload replaces it); read the table back."""
    zones = Zones(new_work_dir(spark, "summary-table"))
    src = raw_source(spark, root)
    months = source_months(src)
    write_summary(stage(src), zones.summary, months)
    summary = read_summary(spark, zones.summary)
    name = f"daily_summary_{uuid.uuid4().hex[:8]}"
    location = f"{zones.root}/tables/{name}"
    load_summary(spark, name, location, summary, months)
    table = load_summary(spark, name, location, summary, months[-1:])
    return table.select(*SUMMARY_COLUMNS)


# ---- merged daily summary -------------------------------------------------------------------

CONTRIBUTION_COLUMNS = ["fare_sum", "fare_n", "pax_sum", "trips", "dist_sum", "dist_n"]


def contributions(staged: DataFrame) -> DataFrame:
    """Additive per-month parts of the daily summary, keyed by (pickup_date, time_bin).

    Sums and counts merge exactly, so the merged means are over whole groups, not averages of
    averages, and a month's part can be replaced on its own.
    """
    df = staged.withColumns({"time_bin": day_part("trip_pickup_datetime"),
                             "pickup_date": calendar_date("trip_pickup_datetime")})
    return df.groupBy(MONTH, "pickup_date", "time_bin").agg(
        F.sum("fare_amt").alias("fare_sum"), F.count("fare_amt").alias("fare_n"),
        F.sum("passenger_count").cast("bigint").alias("pax_sum"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("haversine_distance").alias("dist_sum"),
        F.count("haversine_distance").alias("dist_n"))


def merged_summary(parts: DataFrame) -> DataFrame:
    """The daily summary over all months from their stored contributions."""
    g = parts.groupBy("pickup_date", "time_bin").agg(
        *[F.sum(c).alias(c) for c in CONTRIBUTION_COLUMNS])
    return g.select("pickup_date", "time_bin",
                    (F.col("fare_sum") / F.when(F.col("fare_n") > 0, F.col("fare_n")))
                    .alias("avg_fare"),
                    F.col("pax_sum").cast("bigint").alias("total_passengers"),
                    F.col("trips").cast("bigint").alias("total_trips"),
                    (F.col("dist_sum") / F.when(F.col("dist_n") > 0, F.col("dist_n")))
                    .alias("avg_distance"))


def upsert_month(staged_month: DataFrame, parts_root: str, month: str) -> None:
    """Replace one month's contribution; the merged summary then reflects the new month."""
    write_month(contributions(staged_month), parts_root, month)


def upsert_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Merge every month into one daily summary keyed by date and part of day (one month is
    merged twice, showing reprocessing replaces its contribution)."""
    work = new_work_dir(spark, "upsert")
    parts_root = f"{work}/summary_parts"
    src = raw_source(spark, root)
    months = source_months(src)
    staged = stage(src)
    write_months(contributions(staged), parts_root, months)
    if months:
        upsert_month(staged.where(F.col(MONTH) == months[0]), parts_root, months[0])
    schema = T.StructType([
        T.StructField("pickup_date", T.DateType()), T.StructField("time_bin", T.StringType()),
        T.StructField("fare_sum", T.DoubleType()), T.StructField("fare_n", T.LongType()),
        T.StructField("pax_sum", T.LongType()), T.StructField("trips", T.LongType()),
        T.StructField("dist_sum", T.DoubleType()), T.StructField("dist_n", T.LongType())])
    return merged_summary(read_zone(spark, parts_root, schema))


# ---- late-filed trips -----------------------------------------------------------------------

def target_month() -> Column:
    """The month a staged trip happened in; NULL pickups stay in their file's month."""
    return F.coalesce(month_label("trip_pickup_datetime"), F.col(MONTH))


def _replace_merged(spark: SparkSession, staged_root: str, folder: str) -> list[str]:
    """Replace the months that a merge's folder names as ready, and record that it is done."""
    months = sorted(r[0] for r in spark.read.text(f"{folder}/ready").collect())
    merged = read_zone(spark, f"{folder}/staged", STAGED_SCHEMA)
    for m in months:
        write_month(merged.where(F.col(MONTH) == m), staged_root, m)
    write_text(spark, f"{folder}/done", "ok")
    return months


def merge_late(spark: SparkSession, staged_root: str, work_root: str) -> list[str]:
    """Move late-filed trips of a staged zone into the partition of their pickup month.

    Within each target partition, rows equal in every staged column but ``month`` count once,
    so a late trip present in both files appears once. Only partitions that change are
    rewritten: those gaining or losing late rows and those holding equal rows. Their merged rows
    are first written to a work folder, then each affected month of the zone is replaced from
    there. A merge that stopped between months is finished from its own work folder before a new
    one looks at the zone, so a rerun with the same ``work_root`` loses no trip. Returns the
    rewritten months.
    """
    merges = f"{work_root}/merges"
    finished = {m for name in folder_names(spark, merges)
                if path_exists(spark, f"{merges}/{name}/ready")
                and not path_exists(spark, f"{merges}/{name}/done")
                for m in _replace_merged(spark, staged_root, f"{merges}/{name}")}
    staged = read_staged(spark, staged_root).withColumn("_target", target_month())
    values = [c for c in STAGED_COLUMNS if c != MONTH]
    late = staged.where(F.col("_target") != F.col(MONTH))
    moved = {m for r in late.select(MONTH, "_target").distinct().collect()
             for m in (r[MONTH], r["_target"])}
    repeated = {r["_target"] for r in staged.groupBy(*values, "_target").count()
                .where(F.col("count") > 1).select("_target").distinct().collect()}
    affected = sorted(moved | repeated)
    if not affected:
        return sorted(finished)
    merged = (staged.where(F.col("_target").isin(affected)).drop(MONTH)
              .dropDuplicates(values + ["_target"]).withColumnRenamed("_target", MONTH))
    folder = f"{merges}/{uuid.uuid4().hex[:12]}"
    write_months(merged.select(*STAGED_COLUMNS), f"{folder}/staged", affected)
    write_text(spark, f"{folder}/ready", "\n".join(affected))
    return sorted(finished.union(_replace_merged(spark, staged_root, folder)))


def merge_late_trips(spark: SparkSession, root: str) -> DataFrame:
    """Stage all months, then upsert late-filed trips into their pickup month; read back."""
    zones = Zones(new_work_dir(spark, "merge-late"))
    src = raw_source(spark, root)
    write_months(stage(src), zones.staged, source_months(src))
    merge_late(spark, zones.staged, zones.root)
    return read_staged(spark, zones.staged)


# DuckDB statements, checked against the Spark plans in the tests, for the merged outputs.
_STAGED_NO_MONTH = ", ".join(c for c in STAGED_COLUMNS if c != MONTH)
MERGE_LATE_SQL = f"""
SELECT DISTINCT {_STAGED_NO_MONTH},
       coalesce(strftime(trip_pickup_datetime, '%Y-%m'), month) AS month
FROM ({STAGED_TRIPS_SQL})
"""

UPSERT_SUMMARY_SQL = f"""
SELECT pickup_date, time_bin, avg(fare_amt) AS avg_fare,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers, count(*) AS total_trips,
       avg(haversine_distance) AS avg_distance
FROM ({STAGED_WITH_DAY_SQL}) GROUP BY 1, 2
"""

LOAD_SUMMARY_SQL = f"""
SELECT month, pickup_date, time_bin, avg_fare, total_passengers, total_trips, avg_distance
FROM ({DAILY_SUMMARY_SQL})
"""
