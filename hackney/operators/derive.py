"""Operators adding derived trip columns: duration, great-circle distance, part of day, date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hackney.functions import calendar_date, day_part, great_circle_km, minutes_between


def add_trip_duration(df: DataFrame, pickup: str, dropoff: str,
                      out: str = "trip_duration") -> DataFrame:
    """Add drop-off minus pickup in minutes (a double); zero and negative values are kept."""
    return df.withColumn(out, minutes_between(pickup, dropoff))


def add_great_circle_distance(df: DataFrame, start_lon: str, start_lat: str, end_lon: str,
                              end_lat: str, out: str = "haversine_distance") -> DataFrame:
    """Add the haversine distance in km between start and end; never NaN, NULL if a coordinate
    is NULL."""
    return df.withColumn(out, great_circle_km(start_lat, start_lon, end_lat, end_lon))


def add_day_part(df: DataFrame, ts: str, out: str = "time_bin") -> DataFrame:
    """Add the part of day of a timestamp's hour; a NULL timestamp is night."""
    return df.withColumn(out, day_part(ts))


def add_pickup_date(df: DataFrame, ts: str, out: str = "pickup_date") -> DataFrame:
    """Add the calendar date of a timestamp."""
    return df.withColumn(out, calendar_date(ts))
