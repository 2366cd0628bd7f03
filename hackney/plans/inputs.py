"""Named inputs shared by the queries: source tables and the staged trips built from them.

Each query function takes a Spark session and the folder holding the tables, and builds its
whole plan lazily from there, so Catalyst sees the plan end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.plans.staging import harmonize, stage, stage_v2
from hackney.session import ensure_utc
from hackney.sources.tables import read_table

TRIPS = "trip_records"
TRIPS_V2 = "trip_records_v2"
MESSAGES = "meter_messages"
ZONES = "taxi_zones"
PAYMENT_CODES = "payment_codes"
RATE_CODES = "rate_codes"
DELIVERIES = "delivery_log"


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, TRIPS)


def raw_trips_v2(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, TRIPS_V2)


def staged_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips of every month of the first layout."""
    return stage(raw_trips(spark, root))


def staged_trips_v2(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips of every month of the later layout."""
    return stage_v2(raw_trips_v2(spark, root))


def harmonized(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips of both layouts with a ``layout`` column."""
    return harmonize(staged_trips(spark, root), staged_trips_v2(spark, root))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)
