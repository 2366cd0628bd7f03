"""Expected fares beside metered ones, from the fare model that was known when the trip began."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.functions import great_circle_km, minutes_between, month_label
from hackney.operators.regression import COEF_NAMES
from hackney.plans.jobs import fare_model_month
from hackney.presets import MONTH
from hackney.session import new_work_dir
from hackney.streaming.meter import (change_log, earliest_copies, latest_changes, parsed_trips,
                                     read_change_log, run_available, table_stream)

FARE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("device_id", T.StringType()),
    T.StructField("pickup", T.TimestampType()), T.StructField("fare", T.DoubleType()),
    T.StructField("model_month", T.StringType()), T.StructField("expected_fare", T.DoubleType())])


def model_before(models: DataFrame, month: Column) -> Column:
    """The latest of the monthly ``models`` from before a ``yyyy-MM`` month, or NULL.

    There is one model a month, so the versions are few: they become part of the plan, and the
    trips are neither shuffled nor joined.
    """
    values = ["intercept", *COEF_NAMES]
    rows = models.select(MONTH, *values).orderBy(MONTH).collect()
    kind = T.ArrayType(T.StructType([T.StructField(MONTH, T.StringType()),
                                     *[T.StructField(v, T.DoubleType()) for v in values]]))
    versions = F.array(*[F.struct(*[F.lit(row[name]).alias(name) for name in (MONTH, *values)])
                         for row in rows]).cast(kind)
    return F.try_element_at(F.filter(versions, lambda m: m[MONTH] < month), F.lit(-1))


def with_expected_fare(trips: DataFrame, models: DataFrame) -> DataFrame:
    """Parsed trips with the month of the model used and the fare that it expects.

    Both are NULL if no model is older than the pickup's month; the fare also where the distance, the
    duration or the straight line is unknown.
    """
    inputs = [F.col("distance"), minutes_between("pickup", "dropoff"),
              great_circle_km("start_lat", "start_lon", "end_lat", "end_lon")]
    model = F.col("model")
    fare = model["intercept"]
    for name, value in zip(COEF_NAMES, inputs):
        fare = fare + model[name] * value
    trips = trips.withColumn("model", model_before(models, month_label("pickup")))
    return trips.select("msg_id", "device_id", "pickup", "fare", model[MONTH].alias("model_month"),
                        fare.alias("expected_fare"))


def fare_sink(models: DataFrame, out: str) -> Callable[[DataFrame, int], None]:
    write = change_log(out)

    def price(batch: DataFrame, batch_id: int) -> None:
        write(with_expected_fare(parsed_trips(batch), models), batch_id)
    return price


def stream_fares(spark: SparkSession, messages: DataFrame, models: DataFrame, work: str) -> DataFrame:
    """Price everything available and return one row per message so far. Running again with the same
    ``work`` folder goes on where the last run ended."""
    run_available(earliest_copies(messages).writeStream.outputMode("update").foreachBatch(
        fare_sink(models, f"{work}/fares")), f"{work}/checkpoint")
    return latest_changes(read_change_log(spark, f"{work}/fares", FARE_SCHEMA), ["msg_id"])


def stream_expected_fares(spark: SparkSession, root: str) -> DataFrame:
    """The expected fare of every meter message, from the latest stored model before its month."""
    return stream_fares(spark, table_stream(spark, root), fare_model_month(spark, root),
                        new_work_dir(spark, "expected-fares"))
