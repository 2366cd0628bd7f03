"""Fare quotes from what is known before a ride: pickup time, both positions and passenger count.

Boosted trees learn the fare of the first layout's trips; the stored model quotes every trip of the later
layout. Straight-line distance and the time fields follow from the known values. Metered fares have
a few absurd values, so the trees learn fares held within the range of nearly all trips.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions import great_circle_km, usable
from hackney.plans.inputs import staged_trips, staged_trips_v2
from hackney.presets import LABEL, MONTH
from hackney.session import new_work_dir

KNOWN = ["trip_pickup_datetime", "passenger_count", "start_lon", "start_lat", "end_lon", "end_lat"]
# Shares of trips with a fare below and above the range that is learned from.
TAILS = (0.001, 0.999)
# Stands for an unknown pickup time or passenger count.
UNKNOWN = -1.0


def quote_inputs() -> dict[str, Column]:
    """Model inputs of a staged trip; none is ever NULL, NaN or infinite."""
    time = F.col("trip_pickup_datetime")
    failed = ((F.col("start_lon") == 0) & (F.col("start_lat") == 0)
              | (F.col("end_lon") == 0) & (F.col("end_lat") == 0))
    km = great_circle_km("start_lat", "start_lon", "end_lat", "end_lon")
    inputs = {
        "km": F.when(~failed, km), "hour": F.hour(time), "weekday": F.weekday(time),
        "passengers": F.col("passenger_count"),
        **{name: F.col(name) for name in ("start_lon", "start_lat", "end_lon", "end_lat")}}
    return {f"q_{name}": F.coalesce(F.nanvl(value.cast("double"), F.lit(None)), F.lit(UNKNOWN))
            for name, value in inputs.items()}


def fit_quotes(staged: DataFrame, rounds: int = 20, depth: int = 5) -> PipelineModel:
    """Learn fares from every staged trip that has one."""
    inputs = quote_inputs()
    trips = staged.where(usable(LABEL))
    low, high = trips.approxQuantile(LABEL, list(TAILS), 0.0001)
    rows = trips.select(F.least(F.greatest(F.col(LABEL), F.lit(low)), F.lit(high)).alias(LABEL),
                        *[value.alias(name) for name, value in inputs.items()])
    trees = GBTRegressor(featuresCol="inputs", labelCol=LABEL, predictionCol="quoted_fare",
                         maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=list(inputs), outputCol="inputs"), trees]).fit(rows)


def quote(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """``trips`` with ``quoted_fare``; trips that are equal in what is known get equal quotes."""
    inputs = quote_inputs()
    return model.transform(trips.withColumns(inputs)).select(*trips.columns, "quoted_fare")


def pre_trip_fare_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Store a quote model learned from the first layout, load it and quote the later layout's trips."""
    path = new_work_dir(spark, "quotes")
    fit_quotes(staged_trips(spark, root)).save(path)
    trips = staged_trips_v2(spark, root).select(MONTH, *KNOWN, LABEL)
    return quote(trips, PipelineModel.load(path))
