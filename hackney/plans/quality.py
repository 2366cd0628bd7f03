"""Data-quality reports over raw monthly trip files: copies, dirt, schema drift and quarantine.

All reports aggregate per month (and per value) with Spark's partial aggregation, so a hot value
costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.functions import (is_blank, month_label, normalize_name, strict_timestamp,
                               trim_blank_upper, usable)
from hackney.operators.cleaning import dedup_rows
from hackney.operators.lookup import broadcast_if_small
from hackney.operators.quality import (coordinates_valid, first_bad_coordinate, problem_flags,
                                       problem_list)
from hackney.plans.staging import STRICT_TS_SQL
from hackney.plans.inputs import (PAYMENT_CODES, RATE_CODES, TRIPS, TRIPS_V2, ZONES, raw_trips,
                                  raw_trips_v2, table)
from hackney.presets import (AMOUNT_DEFAULTS, MONTH, PROBLEMS, RAW_COLUMNS, RAW_CONTRACT,
                             TIMESTAMP_COLUMNS)
from hackney.session import new_work_dir
from hackney.sources.contracts import schema_diff
from hackney.sources.tables import read_zone, write_months


def _unpivot_rows(df: DataFrame, keys: list[str], names: list[str],
                  fields: dict[str, list[str]], name_col: str) -> DataFrame:
    """Turn per-name column groups of a small aggregate into one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col),
                        *[F.col(f"{n}__{f}").alias(f) for f in fields])
               for n in names]
    return (df.select(*keys, F.explode(F.array(*structs)).alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in [name_col, *fields]]))


def late_filed(raw: DataFrame) -> DataFrame:
    """Trips per (file month, pickup month) where the pickup month differs from the label."""
    pm = month_label(strict_timestamp("Trip_Pickup_DateTime"))
    return (raw.select(MONTH, pm.alias("pickup_month"))
            .where(F.col("pickup_month").isNotNull() & (F.col("pickup_month") != F.col(MONTH)))
            .groupBy(MONTH, "pickup_month").agg(F.count(F.lit(1)).alias("rows")))


def late_filed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Count trips filed under a month other than their pickup month."""
    return late_filed(raw_trips(spark, root))


def amount_mismatches(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Raw rows whose total differs from fare plus fees by more than ``tolerance``."""
    def z(c):
        return F.when(usable(c), F.col(c)).otherwise(F.lit(0.0))
    expected = (F.col("Fare_Amt") + z("surcharge") + z("mta_tax") + z("Tip_Amt")
                + z("Tolls_Amt"))
    amounts = ["Fare_Amt", "surcharge", "mta_tax", "Tip_Amt", "Tolls_Amt", "Total_Amt"]
    df = raw.select(MONTH, *amounts).withColumn("expected_total", expected)
    df = df.withColumn("difference", F.col("Total_Amt") - F.col("expected_total"))
    return df.where(usable("Fare_Amt") & usable("Total_Amt")
                    & (F.abs(F.col("difference")) > tolerance))


def total_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips whose total is not fare plus surcharge, tax, tip and tolls."""
    return amount_mismatches(raw_trips(spark, root))


def copy_groups(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of rows equal in ``columns`` that occur at least twice, with their count."""
    return (raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def duplicate_trip_groups(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines occurring more than once in a monthly file, with how many times."""
    return copy_groups(raw_trips(spark, root), RAW_COLUMNS + [MONTH])


def spelling_variants(raw: DataFrame, column: str = "vendor_name") -> DataFrame:
    """Raw spellings behind each white-space-trimmed, upper-cased key, with counts."""
    return (raw.select(trim_blank_upper(column).alias("vendor_key"),
                       F.col(column).alias("raw_value"))
            .groupBy("vendor_key", "raw_value").agg(F.count(F.lit(1)).alias("rows")))


def vendor_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw vendor spellings behind each normalised vendor."""
    return spelling_variants(raw_trips(spark, root))


def payment_categories(codes: DataFrame) -> DataFrame:
    """The payment lookup keyed by normalised spelling (white space trimmed, upper-cased).

    Repeated lookup rows count once; where spellings meet with different categories the first
    category in text order wins, and a key whose every category is NULL stays NULL.
    """
    return (codes.select(trim_blank_upper("code").alias("pay_key"), F.col("category"))
            .groupBy("pay_key").agg(F.min("category").alias("category")))


def unknown_payments(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """(table_name, raw_value) pairs whose normalised text the lookup cannot classify.

    Rows are counted per raw spelling before the join, so the join sees one row per spelling.
    """
    counted = texts.groupBy("table_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    known = broadcast_if_small(payment_categories(codes).where(F.col("category").isNotNull()))
    keyed = counted.withColumn("pay_key", trim_blank_upper("raw_value"))
    return (keyed.join(known, "pay_key", "left_anti")
            .select("table_name", "raw_value", "rows"))


def unknown_payment_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw payment spellings of both layouts that the payment lookup cannot classify."""
    texts = (raw_trips(spark, root).select(F.lit(TRIPS).alias("table_name"),
                                           F.col("Payment_Type").alias("raw_value"))
             .unionByName(raw_trips_v2(spark, root).select(
                 F.lit(TRIPS_V2).alias("table_name"), F.col("payment_type").alias("raw_value"))))
    return unknown_payments(texts, table(spark, root, PAYMENT_CODES))


def unknown_rates(values: DataFrame, rates: DataFrame) -> DataFrame:
    """(table_name, rate_code) values absent from the rate lookup; NULL is not reported."""
    counted = (values.where(F.col("rate_code").isNotNull())
               .groupBy("table_name", "rate_code").agg(F.count(F.lit(1)).alias("rows")))
    known = broadcast_if_small(rates.select(F.col("rate_code").cast("double").alias("rate_code"))
                               .distinct())
    return counted.join(known, "rate_code", "left_anti").select("table_name", "rate_code", "rows")


def unknown_rate_codes(spark: SparkSession, root: str) -> DataFrame:
    """Rate codes of both layouts missing from the rate code lookup."""
    values = (raw_trips(spark, root).select(F.lit(TRIPS).alias("table_name"),
                                            F.col("Rate_Code").cast("double").alias("rate_code"))
              .unionByName(raw_trips_v2(spark, root).select(
                  F.lit(TRIPS_V2).alias("table_name"),
                  F.col("rate_code").cast("double").alias("rate_code"))))
    return unknown_rates(values, table(spark, root, RATE_CODES))


SCHEMA_DIFF_SCHEMA = "table_name string, column_name string, kind string, expected string, actual string"


def raw_schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every difference between each trip table's columns and the 18-column raw contract.

    Only the Parquet footers are read.
    """
    rows = []
    for name, df in ((TRIPS, raw_trips(spark, root)), (TRIPS_V2, raw_trips_v2(spark, root))):
        for d in schema_diff(df.schema, RAW_CONTRACT, ignore=(MONTH,)):
            rows.append((name, d.column_name, d.kind, d.expected, d.actual))
    return spark.createDataFrame(rows, SCHEMA_DIFF_SCHEMA)


COLUMN_MAP_SCHEMA = ("table_name string, position int, source_name string, "
                     "normalized_name string, collides boolean")


def name_map(table_name: str, columns: list[str]) -> list[tuple]:
    """How each column name normalises for the staged zone, and whether names collide."""
    normalized = [normalize_name(c) for c in columns]
    counts: dict[str, int] = {}
    for n in normalized:
        counts[n] = counts.get(n, 0) + 1
    return [(table_name, i + 1, c, n, counts[n] > 1)
            for i, (c, n) in enumerate(zip(columns, normalized))]


def column_name_map(spark: SparkSession, root: str) -> DataFrame:
    """Normalised staged names of every column of the trip and zone tables, with collisions."""
    rows = []
    for name in (TRIPS, TRIPS_V2, ZONES):
        rows.extend(name_map(name, table(spark, root, name).columns))
    return spark.createDataFrame(rows, COLUMN_MAP_SCHEMA)


def dedup_stats(raw: DataFrame) -> DataFrame:
    """Raw rows, distinct rows and removed exact copies per month label."""
    copies = raw.groupBy(*RAW_COLUMNS, MONTH).agg(F.count(F.lit(1)).alias("n"))
    return (copies.groupBy(MONTH)
            .agg(F.sum("n").cast("bigint").alias("raw_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("removed_rows", F.col("raw_rows") - F.col("distinct_rows")))


def dedup_stats_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Raw, distinct and removed row counts per monthly file."""
    return dedup_stats(raw_trips(spark, root))


COORDS = ["Start_Lon", "Start_Lat", "End_Lon", "End_Lat"]
REJECTED_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType(), True) for c in COORDS]
    + [T.StructField("failed_column", T.StringType(), True),
       T.StructField("failure", T.StringType(), True)])


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows failing the coordinate bounds, with the first failing coordinate."""
    failed_col, failure = first_bad_coordinate()
    return (dedup_rows(raw.select(*RAW_COLUMNS, MONTH)).where(~coordinates_valid())
            .select(MONTH, *COORDS, failed_col.alias("failed_column"),
                    failure.alias("failure")))


def quarantine_rejected(raw: DataFrame, quarantine_root: str) -> None:
    """Write the rows the bounds check drops to a quarantine zone, replacing every month of
    ``raw``, so that a month whose rows are all good now keeps none from an earlier run."""
    months = sorted(r[0] for r in raw.select(MONTH).distinct().collect())
    write_months(rejected_rows(raw), quarantine_root, months)


def rejected_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the deduplicated raw trips the bounds check drops, and read them back."""
    out = new_work_dir(spark, "rejected-coordinates")
    quarantine_rejected(raw_trips(spark, root), out)
    return read_zone(spark, out, REJECTED_SCHEMA).select(MONTH, *COORDS, "failed_column",
                                                          "failure")


def bad_timestamp_texts(raw: DataFrame) -> DataFrame:
    """Counts of NULL or invalid pickup and drop-off texts per month and text, in one scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"),
                               strict_timestamp(c).isNull().alias("bad"))
                      for c in TIMESTAMP_COLUMNS])
    return (raw.select(MONTH, F.explode(pairs).alias("t"))
            .where(F.col("t.bad"))
            .groupBy(MONTH, F.col("t.column_name").alias("column_name"),
                     F.col("t.raw_text").alias("raw_text"))
            .agg(F.count(F.lit(1)).alias("rows")))


def unparseable_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw timestamp texts that do not parse, per month, column and text."""
    return bad_timestamp_texts(raw_trips(spark, root))


FILLED = ["tip_amt", "tolls_amt", "surcharge", "mta_tax"]


def fill_counts(raw: DataFrame) -> DataFrame:
    """Per month and filled amount column, NULL and NaN values that staging sets to zero."""
    kept = dedup_rows(raw.select(*RAW_COLUMNS, MONTH)).where(coordinates_valid())
    raw_name = {c.lower(): c for c in AMOUNT_DEFAULTS}
    aggs = []
    for c in FILLED:
        src = F.col(raw_name[c])
        aggs.append(F.count(F.when(src.isNull(), 1)).alias(f"{c}__null_filled"))
        aggs.append(F.count(F.when(F.isnan(src), 1)).alias(f"{c}__nan_filled"))
    per_month = kept.groupBy(MONTH).agg(*aggs)
    return _unpivot_rows(per_month, [MONTH], FILLED, {"null_filled": [], "nan_filled": []},
                         "column_name")


def null_fill_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many staged amounts were NULL or NaN and set to zero, per month and column."""
    return fill_counts(raw_trips(spark, root))


QUARANTINE_SCHEMA = T.StructType(
    [f for f in RAW_CONTRACT.fields]
    + [T.StructField("problems", T.ArrayType(T.StringType(), True), True)])


def split_bad_trips(raw: DataFrame, out_root: str) -> None:
    """Write every raw row tagged with its problems in one pass: rows with problems under
    ``quarantined=true``, good rows under ``quarantined=false``, each partitioned by month."""
    tagged = raw.select(*RAW_COLUMNS, MONTH, problem_list().alias("problems"))
    tagged = tagged.withColumn("quarantined", F.size("problems") > 0)
    (tagged.write.mode("overwrite").partitionBy("quarantined", MONTH).parquet(out_root))


def quarantine_bad_trips(spark: SparkSession, root: str) -> DataFrame:
    """Split off every raw trip breaking a validity rule, tagged with all the rules it breaks."""
    out = new_work_dir(spark, "quarantine")
    split_bad_trips(raw_trips(spark, root), out)
    schema = T.StructType(QUARANTINE_SCHEMA.fields
                          + [T.StructField("quarantined", T.BooleanType(), True),
                             T.StructField(MONTH, T.StringType(), True)])
    back = spark.read.schema(schema).option("basePath", out).parquet(out)
    return back.where(F.col("quarantined")).select(*RAW_COLUMNS, MONTH, "problems")


def quality_counts(raw: DataFrame) -> DataFrame:
    """Per month: all rows, and rows having each validity problem (zero counts omitted)."""
    flags = problem_flags()
    aggs = [F.count(F.lit(1)).alias("all_rows__rows")]
    aggs += [F.count(F.when(c, 1)).alias(f"{code}__rows") for code, c in flags.items()]
    per_month = raw.groupBy(MONTH).agg(*aggs)
    rows = _unpivot_rows(per_month, [MONTH], ["all_rows", *PROBLEMS], {"rows": []}, "problem")
    return rows.where(F.col("rows") > 0)


def data_quality_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and rows having each validity problem, per monthly file."""
    return quality_counts(raw_trips(spark, root))


def null_profile(raw: DataFrame) -> DataFrame:
    """NULL, NaN and blank-text counts of every contract column per month, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in RAW_CONTRACT.fields:
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__null_count"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"{f.name}__nan_count"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__nan_count"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(is_blank(c), 1)).alias(f"{f.name}__blank_count"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__blank_count"))
    per_month = raw.groupBy(MONTH).agg(*aggs)
    out = _unpivot_rows(per_month, [MONTH, "rows"], RAW_COLUMNS,
                        {"null_count": [], "nan_count": [], "blank_count": []}, "column_name")
    return out.select(MONTH, "column_name", "rows", "null_count", "nan_count", "blank_count")


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values of every raw column per month: NULLs, NaNs and blank texts."""
    return null_profile(raw_trips(spark, root))


def numeric_profile(raw: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean of usable values of each numeric column per month."""
    names = ["Passenger_Count"] + [f.name for f in RAW_CONTRACT.fields
                                   if isinstance(f.dataType, T.DoubleType)]
    aggs = []
    for n in names:
        v = F.col(n).cast("double")
        ok = F.when(usable(v), v)
        aggs += [F.count(ok).alias(f"{n}__n_values"), F.min(ok).alias(f"{n}__min_value"),
                 F.max(ok).alias(f"{n}__max_value"), F.avg(ok).alias(f"{n}__mean_value")]
    per_month = raw.groupBy(MONTH).agg(*aggs)
    return _unpivot_rows(per_month, [MONTH], names,
                         {"n_values": [], "min_value": [], "max_value": [], "mean_value": []},
                         "column_name")


def numeric_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Usable-value count, min, max and mean of each numeric raw column per month."""
    return numeric_profile(raw_trips(spark, root))


# DuckDB statements, checked against the Spark plans in the tests, for the raw-data reports.

_PICKUP_TS = STRICT_TS_SQL.format(c="Trip_Pickup_DateTime")
_DROPOFF_TS = STRICT_TS_SQL.format(c="Trip_Dropoff_DateTime")

LATE_FILED_SQL = f"""
SELECT month, pickup_month, count(*) AS rows
FROM (SELECT month, strftime({_PICKUP_TS}, '%Y-%m') AS pickup_month FROM trip_records)
WHERE pickup_month IS NOT NULL AND pickup_month <> month GROUP BY 1, 2
"""


def _z(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR (CAST({c} AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE {c} END"


TOTAL_MISMATCH_SQL = f"""
SELECT month, Fare_Amt, surcharge, mta_tax, Tip_Amt, Tolls_Amt, Total_Amt, expected_total,
       Total_Amt - expected_total AS difference
FROM (SELECT *, Fare_Amt + {_z('surcharge')} + {_z('mta_tax')} + {_z('Tip_Amt')} + {_z('Tolls_Amt')}
             AS expected_total FROM trip_records)
WHERE Fare_Amt IS NOT NULL AND NOT (CAST(Fare_Amt AS VARCHAR) ILIKE '%nan') AND Total_Amt IS NOT NULL
  AND NOT (CAST(Total_Amt AS VARCHAR) ILIKE '%nan') AND abs(Total_Amt - expected_total) > 0.005
"""

_ALL_RAW = ", ".join(RAW_COLUMNS + [MONTH])
DUPLICATE_GROUPS_SQL = f"""
SELECT {_ALL_RAW}, count(*) AS copies FROM trip_records GROUP BY {_ALL_RAW} HAVING count(*) >= 2
"""

VENDOR_VARIANTS_SQL = r"""
SELECT upper(regexp_replace(vendor_name, '^\s+|\s+$', '', 'g')) AS vendor_key,
       vendor_name AS raw_value, count(*) AS rows
FROM trip_records GROUP BY 1, 2
"""

DEDUP_STATS_SQL = f"""
SELECT month, sum(n) :: BIGINT AS raw_rows, count(*) AS distinct_rows,
       (sum(n) - count(*)) :: BIGINT AS removed_rows
FROM (SELECT {_ALL_RAW}, count(*) AS n FROM trip_records GROUP BY {_ALL_RAW}) GROUP BY month
"""

UNPARSEABLE_SQL = f"""
SELECT month, column_name, raw_text, count(*) AS rows FROM (
  SELECT month, 'Trip_Pickup_DateTime' AS column_name, Trip_Pickup_DateTime AS raw_text,
         {_PICKUP_TS} AS ts FROM trip_records
  UNION ALL
  SELECT month, 'Trip_Dropoff_DateTime', Trip_Dropoff_DateTime, {_DROPOFF_TS} FROM trip_records)
WHERE ts IS NULL GROUP BY 1, 2, 3
"""

_KEPT_RAW_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM trip_records)
WHERE Start_Lon BETWEEN -180 AND 180 AND Start_Lat BETWEEN -90 AND 90
  AND End_Lon BETWEEN -180 AND 180 AND End_Lat BETWEEN -90 AND 90
  AND NOT ((CAST(Start_Lon AS VARCHAR) ILIKE '%nan') OR (CAST(Start_Lat AS VARCHAR) ILIKE '%nan') OR (CAST(End_Lon AS VARCHAR) ILIKE '%nan') OR (CAST(End_Lat AS VARCHAR) ILIKE '%nan'))
"""

NULL_FILL_SQL = " UNION ALL ".join(
    f"SELECT month, '{c.lower()}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_filled, "
    f"count(*) FILTER (WHERE (CAST({c} AS VARCHAR) ILIKE '%nan')) AS nan_filled FROM ({_KEPT_RAW_SQL}) GROUP BY month"
    for c in ["Tip_Amt", "Tolls_Amt", "surcharge", "mta_tax"])

_COORDS_OK = ("coalesce(Start_Lon BETWEEN -180 AND 180 AND Start_Lat BETWEEN -90 AND 90 AND "
              "End_Lon BETWEEN -180 AND 180 AND End_Lat BETWEEN -90 AND 90 AND NOT ((CAST(Start_Lon AS VARCHAR) ILIKE '%nan') "
              "OR (CAST(Start_Lat AS VARCHAR) ILIKE '%nan') OR (CAST(End_Lon AS VARCHAR) ILIKE '%nan') OR (CAST(End_Lat AS VARCHAR) ILIKE '%nan')), false)")
_PROBLEM_SQL = {
    "bad_pickup": f"{_PICKUP_TS} IS NULL",
    "bad_dropoff": f"{_DROPOFF_TS} IS NULL",
    "negative_duration": f"coalesce({_DROPOFF_TS} < {_PICKUP_TS}, false)",
    "bad_coordinates": f"NOT {_COORDS_OK}",
    "null_island": "coalesce((Start_Lon = 0 AND Start_Lat = 0), false) OR "
                   "coalesce((End_Lon = 0 AND End_Lat = 0), false)",
    "bad_fare": "NOT coalesce(NOT (CAST(Fare_Amt AS VARCHAR) ILIKE '%nan') AND Fare_Amt >= 0, false)",
    "bad_passengers": "NOT coalesce(Passenger_Count BETWEEN 1 AND 6, false)",
}
DATA_QUALITY_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    ["SELECT month, 'all_rows' AS problem, count(*) AS rows FROM trip_records GROUP BY month"]
    + [f"SELECT month, '{p}', count(*) FILTER (WHERE {cond}) FROM trip_records GROUP BY month"
       for p, cond in _PROBLEM_SQL.items()]) + ") WHERE rows > 0"

UNKNOWN_PAYMENT_SQL = r"""
WITH texts AS (
  SELECT 'trip_records' AS table_name, Payment_Type AS raw_value FROM trip_records
  UNION ALL SELECT 'trip_records_v2', payment_type FROM trip_records_v2),
known AS (SELECT DISTINCT upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS k
          FROM payment_codes WHERE category IS NOT NULL)
SELECT table_name, raw_value, count(*) AS rows FROM texts
WHERE raw_value IS NULL
   OR upper(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')) NOT IN (SELECT k FROM known)
GROUP BY 1, 2
"""

UNKNOWN_RATE_SQL = """
WITH v AS (SELECT 'trip_records' AS table_name, Rate_Code AS rate_code FROM trip_records
           UNION ALL SELECT 'trip_records_v2', CAST(rate_code AS DOUBLE) FROM trip_records_v2)
SELECT table_name, rate_code, count(*) AS rows FROM v
WHERE rate_code IS NOT NULL
  AND ((CAST(rate_code AS VARCHAR) ILIKE '%nan') OR rate_code NOT IN (SELECT CAST(rate_code AS DOUBLE) FROM rate_codes))
GROUP BY 1, 2
"""

_NAN_SQL = "(CAST({c} AS VARCHAR) ILIKE '%nan')"


def _null_profile_sql(f: T.StructField) -> str:
    c = f.name
    nan = (f"count(*) FILTER (WHERE {_NAN_SQL.format(c=c)})"
           if isinstance(f.dataType, T.DoubleType) else "CAST(0 AS BIGINT)")
    blank = (rf"count(*) FILTER (WHERE regexp_full_match({c}, '\s*'))"
             if isinstance(f.dataType, T.StringType) else "CAST(0 AS BIGINT)")
    return (f"SELECT month, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, {nan} AS nan_count, "
            f"{blank} AS blank_count FROM trip_records GROUP BY month")


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(_null_profile_sql(f) for f in RAW_CONTRACT.fields)


def _numeric_profile_sql(c: str) -> str:
    ok = f"{c} IS NOT NULL AND NOT {_NAN_SQL.format(c=f'CAST({c} AS DOUBLE)')}"
    v = f"CAST({c} AS DOUBLE)"
    return (f"SELECT month, '{c}' AS column_name, count(*) FILTER (WHERE {ok}) AS n_values, "
            f"min({v}) FILTER (WHERE {ok}) AS min_value, max({v}) FILTER (WHERE {ok}) AS max_value, "
            f"avg({v}) FILTER (WHERE {ok}) AS mean_value FROM trip_records GROUP BY month")


NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    _numeric_profile_sql(c) for c in ["Passenger_Count"] + [
        f.name for f in RAW_CONTRACT.fields if isinstance(f.dataType, T.DoubleType)])


def _why_sql(c: str, limit: float) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN {_NAN_SQL.format(c=c)} THEN 'nan' "
            f"WHEN {c} < -{limit} OR {c} > {limit} THEN 'out_of_range' END")


_WHYS = [("Start_Lon", _why_sql("Start_Lon", 180)), ("Start_Lat", _why_sql("Start_Lat", 90)),
         ("End_Lon", _why_sql("End_Lon", 180)), ("End_Lat", _why_sql("End_Lat", 90))]
REJECTED_SQL = f"""
SELECT month, Start_Lon, Start_Lat, End_Lon, End_Lat,
  CASE {" ".join(f"WHEN {w} IS NOT NULL THEN '{c}'" for c, w in _WHYS)} END AS failed_column,
  coalesce({", ".join(w for _, w in _WHYS)}) AS failure
FROM (SELECT DISTINCT * FROM trip_records)
WHERE NOT {_COORDS_OK}
"""

QUARANTINE_SQL = f"""
SELECT {_ALL_RAW}, problems FROM (
  SELECT *, list_filter([{", ".join(f"CASE WHEN {cond} THEN '{p}' END" for p, cond in _PROBLEM_SQL.items())}],
                        lambda x: x IS NOT NULL) AS problems
  FROM trip_records)
WHERE len(problems) > 0
"""

_DUCK_TYPE = ("CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' "
              "WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' "
              "ELSE lower(data_type) END")
_COLUMNS = f"""
(SELECT table_name, column_name AS name, {_DUCK_TYPE} AS type,
        CAST(ordinal_position AS INTEGER) AS pos
 FROM information_schema.columns WHERE column_name <> 'month')
"""

SCHEMA_DIFF_SQL = f"""
WITH c AS (SELECT name, type, pos FROM {_COLUMNS} WHERE table_name = 'trip_records'),
t AS (SELECT * FROM {_COLUMNS} WHERE table_name IN ('trip_records', 'trip_records_v2')),
tabs AS (SELECT DISTINCT table_name FROM t),
exact AS (SELECT tabs.table_name, c.name, c.type AS ctype, c.pos AS cpos, t.type AS ttype,
                 t.pos AS tpos
          FROM tabs CROSS JOIN c LEFT JOIN t ON t.table_name = tabs.table_name AND t.name = c.name),
alike AS (SELECT e.table_name, e.name, e.ctype, min(t.name) AS aname, min(t.type) AS atype
          FROM exact e JOIN t ON t.table_name = e.table_name AND lower(t.name) = lower(e.name)
               AND t.name NOT IN (SELECT name FROM c)
          WHERE e.ttype IS NULL GROUP BY 1, 2, 3)
SELECT table_name, name AS column_name, 'type' AS kind, ctype AS expected, ttype AS actual
  FROM exact WHERE ttype IS NOT NULL AND ttype <> ctype
UNION ALL
SELECT table_name, name, 'order', CAST(cpos AS VARCHAR), CAST(tpos AS VARCHAR)
  FROM exact WHERE ttype = ctype AND tpos <> cpos
UNION ALL
SELECT table_name, name, 'case', NULL, aname FROM alike
UNION ALL
SELECT table_name, name, 'type', ctype, atype FROM alike WHERE atype <> ctype
UNION ALL
SELECT e.table_name, e.name, 'missing', e.ctype, NULL FROM exact e
  WHERE e.ttype IS NULL AND NOT EXISTS (SELECT 1 FROM alike a WHERE a.table_name = e.table_name
                                        AND a.name = e.name)
UNION ALL
SELECT table_name, name, 'extra', NULL, type FROM t
  WHERE lower(name) NOT IN (SELECT lower(name) FROM c)
"""

COLUMN_NAME_MAP_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name,
       regexp_replace(lower(column_name), '[^a-z0-9]', '_', 'g') AS normalized_name,
       count(*) OVER (PARTITION BY table_name,
                      regexp_replace(lower(column_name), '[^a-z0-9]', '_', 'g')) > 1 AS collides
FROM information_schema.columns
WHERE table_name IN ('trip_records', 'trip_records_v2', 'taxi_zones')
"""
