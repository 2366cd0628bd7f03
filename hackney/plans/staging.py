"""Staging: raw monthly trip rows to cleaned, typed and enriched staged trips.

Order matters and follows the monthly job: exact-copy dedup of raw rows first (so rows that
differ only in case or padding both survive), then fills, casts, text normalisation, strict
timestamp parsing, the coordinate bounds filter, duration, great-circle distance and lower-case
names. The whole chain is one lazy plan: Catalyst pushes the bounds filter through the dedup into
the Parquet scan, and the dedup is the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.operators.cleaning import (cast_columns, dedup_rows, fill_nulls,
                                        normalize_column_names, normalize_text, parse_timestamps,
                                        valid_coordinates)
from hackney.operators.derive import add_great_circle_distance, add_trip_duration
from hackney.presets import (AMOUNT_DEFAULTS, CASTS, CODE_DEFAULTS, COORDINATE_PAIRS,
                             FLAG_CODES, LAYOUT_V1, LAYOUT_V2, MONTH, RAW_COLUMNS,
                             STAGED_COLUMNS, TEXT_COLUMNS, TIMESTAMP_COLUMNS, V2_TO_V1)


def clean_raw(deduped: DataFrame) -> DataFrame:
    """Every staging step after the dedup, on rows in the first layout's raw names."""
    df = fill_nulls(deduped, {**AMOUNT_DEFAULTS, **CODE_DEFAULTS})
    df = cast_columns(df, CASTS)
    df = normalize_text(df, TEXT_COLUMNS)
    df = parse_timestamps(df, TIMESTAMP_COLUMNS)
    df = valid_coordinates(df, COORDINATE_PAIRS)
    df = add_trip_duration(df, "Trip_Pickup_DateTime", "Trip_Dropoff_DateTime")
    (slon, slat), (elon, elat) = COORDINATE_PAIRS
    df = add_great_circle_distance(df, slon, slat, elon, elat)
    df = normalize_column_names(df)
    return df.select(*STAGED_COLUMNS)


def stage(raw: DataFrame) -> DataFrame:
    """Stage raw rows of the first layout (18 contract columns plus ``month``)."""
    return clean_raw(dedup_rows(raw.select(*RAW_COLUMNS, MONTH)))


def v2_as_v1(raw_v2: DataFrame) -> DataFrame:
    """Map the later layout's columns onto the first layout's raw names and types.

    ``rate_code`` becomes a double and the store-and-forward flag becomes 1.0 (``Y``, ``1``),
    0.0 (``N``, ``0``) or NULL.
    """
    exprs = []
    for src, dst in V2_TO_V1.items():
        c = F.col(src)
        if dst == "Rate_Code":
            c = c.cast("double")
        elif dst == "store_and_forward":
            flag = None
            for text, code in FLAG_CODES.items():
                flag = (F.when(c == text, F.lit(code)) if flag is None
                        else flag.when(c == text, F.lit(code)))
            c = flag
        exprs.append(c.alias(dst))
    return raw_v2.select(*exprs, F.col(MONTH))


def stage_v2(raw_v2: DataFrame) -> DataFrame:
    """Stage the later layout into the staged schema: dedup identical raw rows as they were
    delivered, map columns by meaning, then apply every first-layout cleaning rule."""
    deduped = dedup_rows(raw_v2.select(*V2_TO_V1.keys(), MONTH))
    return clean_raw(v2_as_v1(deduped))


def harmonize(staged_v1: DataFrame, staged_v2: DataFrame) -> DataFrame:
    """Both layouts' staged trips in one table with a ``layout`` column; no dedup across them."""
    return (staged_v1.withColumn("layout", F.lit(LAYOUT_V1))
            .unionByName(staged_v2.withColumn("layout", F.lit(LAYOUT_V2))))


# DuckDB statements, checked against the Spark plans in the tests, for the staged trips of the first layout, stated independently of the
# Spark plan above; tests compare the two.
STRICT_TS_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
                 "[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def _fill_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR (CAST({c} AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE {c} END"


HAVERSINE_TERM_SQL = ("pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2) + cos(radians(start_lat)) "
                "* cos(radians(end_lat)) * pow(sin((radians(end_lon) - radians(start_lon)) / 2), 2)")

CLEANED_TRIPS_SQL = f"""
SELECT upper(trim(vendor_name, ' ')) AS vendor_name,
  {STRICT_TS_SQL.format(c='Trip_Pickup_DateTime')} AS trip_pickup_datetime,
  {STRICT_TS_SQL.format(c='Trip_Dropoff_DateTime')} AS trip_dropoff_datetime,
  TRY_CAST(Passenger_Count AS INTEGER) AS passenger_count,
  CAST(Trip_Distance AS FLOAT) AS trip_distance,
  Start_Lon AS start_lon, Start_Lat AS start_lat, Rate_Code AS rate_code,
  store_and_forward, End_Lon AS end_lon, End_Lat AS end_lat,
  upper(trim(Payment_Type, ' ')) AS payment_type, Fare_Amt AS fare_amt,
  {_fill_sql('surcharge')} AS surcharge, {_fill_sql('mta_tax')} AS mta_tax,
  {_fill_sql('Tip_Amt')} AS tip_amt, {_fill_sql('Tolls_Amt')} AS tolls_amt,
  Total_Amt AS total_amt, month
FROM __SOURCE__
WHERE Start_Lon BETWEEN -180 AND 180 AND Start_Lat BETWEEN -90 AND 90
  AND End_Lon BETWEEN -180 AND 180 AND End_Lat BETWEEN -90 AND 90
  AND NOT ((CAST(Start_Lon AS VARCHAR) ILIKE '%nan') OR (CAST(Start_Lat AS VARCHAR) ILIKE '%nan') OR (CAST(End_Lon AS VARCHAR) ILIKE '%nan') OR (CAST(End_Lat AS VARCHAR) ILIKE '%nan'))
"""

_ENRICH_SQL = f"""
SELECT vendor_name, trip_pickup_datetime, trip_dropoff_datetime, passenger_count, trip_distance,
  start_lon, start_lat, rate_code, store_and_forward, end_lon, end_lat, payment_type, fare_amt,
  surcharge, mta_tax, tip_amt, tolls_amt, total_amt,
  (epoch(trip_dropoff_datetime) - epoch(trip_pickup_datetime)) / 60.0 AS trip_duration,
  2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS haversine_distance, month
FROM (SELECT *, CASE WHEN a0 > 1 THEN 1.0 WHEN a0 < 0 THEN 0.0 ELSE a0 END AS a
      FROM (SELECT *, {HAVERSINE_TERM_SQL} AS a0
            FROM (__CLEANED__)))
"""

# The later layout mapped onto the first layout's raw names, after its own exact-copy dedup.
V2_AS_V1_SQL = """
SELECT vendor_id AS vendor_name, pickup_datetime AS Trip_Pickup_DateTime,
  dropoff_datetime AS Trip_Dropoff_DateTime, passenger_count AS Passenger_Count,
  trip_distance AS Trip_Distance, pickup_longitude AS Start_Lon, pickup_latitude AS Start_Lat,
  CAST(rate_code AS DOUBLE) AS Rate_Code,
  CASE WHEN store_and_fwd_flag IN ('Y', '1') THEN 1.0
       WHEN store_and_fwd_flag IN ('N', '0') THEN 0.0 END AS store_and_forward,
  dropoff_longitude AS End_Lon, dropoff_latitude AS End_Lat, payment_type AS Payment_Type,
  fare_amount AS Fare_Amt, surcharge, mta_tax, tip_amount AS Tip_Amt, tolls_amount AS Tolls_Amt,
  total_amount AS Total_Amt, month
FROM (SELECT DISTINCT * FROM trip_records_v2)
"""

STAGED_TRIPS_SQL = _ENRICH_SQL.replace(
    "__CLEANED__", CLEANED_TRIPS_SQL.replace("__SOURCE__", "(SELECT DISTINCT * FROM trip_records)"))
STAGED_TRIPS_V2_SQL = _ENRICH_SQL.replace(
    "__CLEANED__", CLEANED_TRIPS_SQL.replace("__SOURCE__", f"({V2_AS_V1_SQL})"))
HARMONIZED_TRIPS_SQL = (f"SELECT *, 'v1' AS layout FROM ({STAGED_TRIPS_SQL}) "
                        f"UNION ALL SELECT *, 'v2' AS layout FROM ({STAGED_TRIPS_V2_SQL})")
