"""Operator edge cases on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.functions import day_part, great_circle_km, strict_timestamp
from hackney.operators.cleaning import (cast_columns, dedup_rows, drop_columns, fill_nulls,
                                        normalize_column_names, normalize_text,
                                        parse_timestamps, valid_coordinates)
from hackney.operators.derive import add_trip_duration
from hackney.operators.summary import daily_metrics, day_part_sort
from hackney.presets import COORDINATE_PAIRS, RAW_CONTRACT
from hackney.sources.contracts import SchemaMismatchError, require_schema, schema_diff

NAN = float("nan")


def test_fill_nulls_numeric_and_text(spark):
    df = spark.createDataFrame(
        [(None, NAN, None, None), (1.5, 2.0, 1.0, "Y")],
        "Tip_Amt double, Tolls_Amt double, Rate_Code double, store_and_forward string")
    out = fill_nulls(df, {"Tip_Amt": 0.0, "Tolls_Amt": 0.0, "Rate_Code": "Standard",
                          "store_and_forward": "N"}).collect()
    assert (out[0].Tip_Amt, out[0].Tolls_Amt) == (0.0, 0.0)
    assert out[0].Rate_Code is None
    assert out[0].store_and_forward == "N"
    assert (out[1].Tip_Amt, out[1].Tolls_Amt, out[1].store_and_forward) == (1.5, 2.0, "Y")
    with pytest.raises(ValueError):
        fill_nulls(df, {"absent": 0.0})


def test_cast_columns_bad_values_become_null(spark):
    df = spark.createDataFrame([("abc", "2.5"), ("3000000000", "1")], "p string, d string")
    out = cast_columns(df, {"p": "int", "d": "float"}).collect()
    assert out[0].p is None and out[1].p is None
    assert math.isclose(out[0].d, 2.5)
    assert cast_columns(df, {"p": "int"}).schema["p"].dataType == T.IntegerType()


def test_normalize_text_trims_spaces_only(spark):
    df = spark.createDataFrame([(" a  ", " cash "), ("\tb", ""), (None, "x")], "v string, p string")
    out = normalize_text(df, ["v", "p"]).collect()
    assert (out[0].v, out[0].p) == ("A", "CASH")
    assert (out[1].v, out[1].p) == ("\tB", "")
    assert out[2].v is None


@pytest.mark.parametrize("text,ok", [
    ("2021-01-01 12:34:56", True), ("n/a", False), ("2021-01-01T12:34:56", False),
    ("2021-01-01 12:34:56.000", False), ("2009-13-01 00:00:00", False),
    ("0000-00-00 00:00:00", False), (" 2021-01-01 12:34:56", False), ("", False), (None, False),
    ("2021-01-01 12:34:56\n", False)])
def test_strict_timestamp(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(strict_timestamp("t").alias("x")).first().x
    assert (got is not None) == ok
    if ok:
        assert got == dt.datetime(2021, 1, 1, 12, 34, 56)


def test_parse_keeps_rows(spark):
    df = spark.createDataFrame([("n/a", "2021-01-01 00:00:00")], "a string, b string")
    out = parse_timestamps(df, ["a", "b"])
    assert out.count() == 1 and out.schema["a"].dataType == T.TimestampType()


def test_valid_coordinates_bounds(spark):
    rows = [(180.0, 90.0, -180.0, -90.0), (0.0, 0.0, 0.0, 0.0), (181.0, 0.0, 0.0, 0.0),
            (0.0, -90.5, 0.0, 0.0), (None, 0.0, 0.0, 0.0), (0.0, NAN, 0.0, 0.0),
            (0.0, 0.0, NAN, 0.0), (0.0, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "Start_Lon double, Start_Lat double, End_Lon double, "
                                     "End_Lat double")
    assert valid_coordinates(df, COORDINATE_PAIRS).count() == 2


def test_valid_coordinates_pushes_into_scan(spark, scratch):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], "Start_Lon double, Start_Lat double, "
                                                       "End_Lon double, End_Lat double")
    df.write.parquet(f"{scratch}/c")
    plan = valid_coordinates(spark.read.parquet(f"{scratch}/c"), COORDINATE_PAIRS) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Start_Lon)" in plan or "GreaterThanOrEqual(Start_Lon" in plan


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Fare ($)` int, `a b` int")
    assert normalize_column_names(df).columns == ["fare____", "a_b"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        normalize_column_names(clash)


def test_drop_columns_ignores_case_and_absent(spark):
    df = spark.createDataFrame([(0, 0, 1)], "start_lon int, START_LAT int, keep int")
    assert drop_columns(df, ["start_lon", "start_lat", "missing"]).columns == ["keep"]


def test_trip_duration(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 12, 0, 0), dt.datetime(2021, 1, 1, 12, 1, 30)),
         (dt.datetime(2021, 1, 1, 12, 1, 0), dt.datetime(2021, 1, 1, 12, 0, 0)),
         (None, dt.datetime(2021, 1, 1, 12, 0, 0))], "p timestamp, d timestamp")
    out = [r.trip_duration for r in add_trip_duration(df, "p", "d").collect()]
    assert out == [1.5, -1.0, None]


def test_great_circle_distance(spark):
    rows = [(40.7128, -74.0060, 34.0522, -118.2437), (10.0, 10.0, 10.0, 10.0),
            (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r.km for r in df.select(great_circle_km("a", "b", "c", "d").alias("km")).collect()]
    assert math.isclose(got[0], 3935.746, abs_tol=1e-3)
    assert got[1] == 0.0
    assert math.isclose(got[2], 20015.087, abs_tol=1e-3)
    assert got[3] is None


def test_day_part_boundaries(spark):
    hours = ["04:59", "05:00", "11:59", "12:00", "17:59", "18:00", "22:59", "23:00"]
    rows = [(dt.datetime.fromisoformat(f"2023-10-29 {h}:00"),) for h in hours] + [(None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r.b for r in df.select(day_part("t").alias("b")).collect()]
    assert got == ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening",
                   "night", "night"]


def test_dedup_nulls_nan_and_case(spark):
    rows = [(None, NAN, "a"), (None, NAN, "a"), (1.0, 0.0, "a"), (1.0, -0.0, "a"),
            (1.0, 0.0, "A")]
    df = spark.createDataFrame(rows, "x double, y double, s string")
    assert dedup_rows(df).count() == 3


def test_daily_metrics(spark):
    d = dt.date(2023, 10, 29)
    rows = [(d, "morning", 3.0, 3, 4.5), (d, "morning", 8.0, 8, 10.5),
            (d, "afternoon", 3.0, 3, 4.5), (d, "evening", 2.0, None, 1.0)]
    df = spark.createDataFrame(rows, "pickup_date date, time_bin string, fare_amt double, "
                                     "passenger_count int, haversine_distance double")
    got = {r.time_bin: r for r in daily_metrics(df).collect()}
    assert (got["morning"].avg_fare, got["morning"].total_passengers,
            got["morning"].total_trips, got["morning"].avg_distance) == (5.5, 11, 2, 7.5)
    assert (got["afternoon"].avg_fare, got["afternoon"].total_trips) == (3.0, 1)
    assert got["evening"].total_passengers is None and got["evening"].total_trips == 1
    assert daily_metrics(df.limit(0)).count() == 0


def test_day_part_sort(spark):
    rows = [(dt.date(2023, 10, 29), "afternoon"), (dt.date(2023, 10, 28), "morning"),
            (dt.date(2023, 10, 29), "morning"), (None, "night"), (dt.date(2023, 10, 29), "odd")]
    df = spark.createDataFrame(rows, "pickup_date date, time_bin string")
    got = [(r.pickup_date, r.time_bin) for r in day_part_sort(df).collect()]
    assert got[0] == (None, "night")
    assert got[1:4] == [(dt.date(2023, 10, 28), "morning"), (dt.date(2023, 10, 29), "morning"),
                        (dt.date(2023, 10, 29), "afternoon")]
    assert got[4] == (dt.date(2023, 10, 29), "odd")


def test_schema_contract(spark):
    ok = spark.createDataFrame([], RAW_CONTRACT)
    assert require_schema(ok, RAW_CONTRACT) is ok
    fields = list(RAW_CONTRACT.fields)
    changed = T.StructType([T.StructField("Vendor_Name", T.StringType())] + fields[2:3]
                           + fields[1:2] + fields[3:4]
                           + [T.StructField("Trip_Distance", T.StringType())] + fields[5:]
                           + [T.StructField("extra", T.LongType())])
    kinds = {(d.column_name, d.kind) for d in schema_diff(changed, RAW_CONTRACT)}
    assert ("vendor_name", "case") in kinds
    assert ("Trip_Pickup_DateTime", "order") in kinds
    assert ("Trip_Distance", "type") in kinds
    assert ("extra", "extra") in kinds
    missing = T.StructType(fields[1:])
    with pytest.raises(SchemaMismatchError, match="missing vendor_name"):
        require_schema(spark.createDataFrame([], missing), RAW_CONTRACT)


def test_fill_codes_as_text(spark):
    df = spark.createDataFrame([(None,), (NAN,), (1.0,)], "Rate_Code double")
    out = [r.Rate_Code for r in fill_nulls(df, {"Rate_Code": "Standard"},
                                           codes_as_text=True).collect()]
    assert out == ["Standard", "Standard", "1.0"]


def test_assemble_features_skip_and_error(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from hackney.operators.regression import assemble_features
    rows = [(1.5, 2.0, 3.0, 10.0), (None, 2.0, 3.0, 10.0), (1.0, NAN, 3.0, 10.0),
            (1.0, 2.0, 3.0, NAN), (2.0, 3.0, 4.0, 12.0)]
    df = spark.createDataFrame(rows, "trip_distance float, trip_duration double, "
                                     "haversine_distance double, fare_amt double")
    kept = assemble_features(df, [], on_invalid="skip").collect()
    assert [list(r.features) for r in kept] == [[1.5, 2.0, 3.0], [2.0, 3.0, 4.0]]
    with pytest.raises((PySparkException, Py4JJavaError)):
        assemble_features(df, [], on_invalid="error").collect()


def test_staging_is_the_same_with_ansi_off(spark):
    from hackney.plans.inputs import staged_trips
    from tests.conftest import data_dir
    root = data_dir("odd")
    on = staged_trips(spark, root).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = staged_trips(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert sorted(str(tuple(r)) for r in on) == sorted(str(tuple(r)) for r in off)


def test_longest_trips_with_a_huge_tie(spark):
    from hackney.plans.analytics import longest_trips
    base = dt.datetime(2009, 1, 5, 10, 0, 0)
    rows = [(base, 5.0, 1.0)] * 200 + [(base, 7.0, 2.0), (base, 4.0, 3.0), (base, 5.0, 9.0)]
    rows += [(base + dt.timedelta(days=1), float(d), 1.0) for d in (1, 2, 3, 3, 4)]
    df = spark.createDataFrame(rows, "trip_pickup_datetime timestamp, haversine_distance double, "
                                     "fare_amt double")
    for c in ("start_lon", "start_lat", "end_lon", "end_lat"):
        df = df.withColumn(c, F.lit(0.0))
    got = longest_trips(df).groupBy("pickup_date", "rank").count().collect()
    got = {(r.pickup_date.day, r.rank): r["count"] for r in got}
    assert got == {(5, 1): 1, (5, 2): 201, (6, 1): 1, (6, 2): 2}
