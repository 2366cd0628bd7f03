"""Daily closings of the trips reported by the meters.

The trips reported so far are a table with one folder per pickup date. A micro-batch writes new folders
for the pickup dates that it adds to and leaves all others alone. A closing is a small file that names the
folders holding the table at the end of a day, so closings share what did not change, and reading one costs
a folder per pickup date however many micro-batches there were.

A closing's file is replaced in one step, after its folders are complete: readers see all of it or none.
Each trip keeps the time it was first received, and merging a micro-batch twice changes nothing, so one that
was stopped anywhere is simply run again. If messages arrive out of order, the closings from their day on are
written again. Folders that no closing names any more stay; with one run a day there are few.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions import calendar_date
from hackney.session import folder_names, new_work_dir, replace_text
from hackney.streaming.meter import PARSED_MESSAGES_SQL, parse_messages, run_available, table_stream

TRIP_SCHEMA = "pickup_date date, msg_id bigint, received_at timestamp, fare double"


def closing_days(spark: SparkSession, work: str) -> list[str]:
    """The days closed so far, oldest first."""
    return [name.removesuffix(".json") for name in folder_names(spark, f"{work}/closings")]


def _folders(spark: SparkSession, work: str, day: str) -> dict[str, str]:
    """The folder of each pickup date in a day's closing."""
    return json.loads(spark.read.text(f"{work}/closings/{day}.json", wholetext=True).first()[0])


def _trips(spark: SparkSession, work: str, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], TRIP_SCHEMA)
    return spark.read.schema(TRIP_SCHEMA).parquet(
        *[f"{work}/trips/{folder}/day={day}" for day, folder in folders.items()])


def read_closing(spark: SparkSession, work: str, day: str) -> DataFrame:
    """The trips received up to the end of a closed day (``yyyy-MM-dd``)."""
    return (_trips(spark, work, _folders(spark, work, day))
            .where(calendar_date("received_at") <= F.lit(day).cast("date")))


def close_days(work: str) -> Callable[[DataFrame, int], None]:
    """Sink that merges a micro-batch of messages into the trips and closes the days it was received on."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = parse_messages(batch).where("received_at is not null").select(
            F.when(F.col("parsed"), calendar_date("pickup")).alias("pickup_date"), "msg_id",
            "received_at", "fare").persist()
        received, touched = rows.agg(
            F.collect_set(calendar_date("received_at").cast("string")),
            F.collect_set(F.col("pickup_date").cast("string"))).first()
        if received:
            closed = closing_days(spark, work)
            folders = _folders(spark, work, closed[-1]) if closed else {}
            if touched:
                before = _trips(spark, work, {d: f for d, f in folders.items() if d in set(touched)})
                folder = uuid.uuid4().hex
                (rows.where("pickup_date is not null").union(before)
                 .groupBy("pickup_date", "msg_id")
                 .agg(F.min("received_at").alias("received_at"), F.min("fare").alias("fare"))
                 .withColumn("day", F.col("pickup_date").cast("string")).hint("rebalance", F.col("day"))
                 .write.partitionBy("day").parquet(f"{work}/trips/{folder}"))
                folders |= dict.fromkeys(touched, folder)
            # The last closing names the current table, so it is switched last.
            for day in sorted({*received, *[d for d in closed if d > min(received)]}):
                replace_text(spark, f"{work}/closings/{day}.json", json.dumps(folders))
        rows.unpersist()
    return write


def daily_closings(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """Close the days of everything available and return the figures of all closings so far; a later run
    with the same ``work`` folder goes on from there."""
    run_available(messages.writeStream.foreachBatch(close_days(work)), f"{work}/checkpoint")
    return closing_figures(spark, work)


def closing_figures(spark: SparkSession, work: str) -> DataFrame:
    """Trips and fares per closing and pickup date.

    The last closing holds every trip with the day it was received, so one pass over it gives the figures of
    all closings.
    """
    days = closing_days(spark, work)
    trips = read_closing(spark, work, days[-1]) if days else _trips(spark, work, {})
    arrived = trips.groupBy("pickup_date", calendar_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("total_fare"))
    closed = F.array(*[F.lit(dt.date.fromisoformat(d)) for d in days]).cast("array<date>")
    return (arrived.withColumn("closing_date", F.explode(
                F.filter(closed, lambda day: day >= F.col("received_date"))))
            .groupBy("closing_date", "pickup_date")
            .agg(F.sum("trips").alias("trips"), F.sum("total_fare").alias("total_fare")))


def meter_daily_closings(spark: SparkSession, root: str) -> DataFrame:
    """Each day's figures of meter-reported trips as they stood at its end, late messages not yet in."""
    return daily_closings(spark, table_stream(spark, root), new_work_dir(spark, "closings"))


DAILY_CLOSINGS_SQL = f"""
SELECT closing_date, CAST(pickup AS DATE) AS pickup_date, count(*) AS trips, sum(fare) AS total_fare
FROM (SELECT DISTINCT CAST(received_at AS DATE) AS closing_date FROM meter_messages)
JOIN (SELECT DISTINCT ON (msg_id) * FROM ({PARSED_MESSAGES_SQL}) ORDER BY msg_id, received_at)
  ON CAST(received_at AS DATE) <= closing_date
WHERE pickup IS NOT NULL GROUP BY 1, 2
"""
