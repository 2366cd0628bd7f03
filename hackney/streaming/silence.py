"""Alerts for meters that fall silent, from per-device state with timers.

Each device keeps the time of its last message and a timer. The timer goes off when the clock, the
latest message of any device, has moved on by more than the limit, so an alert needs no further
message of the device itself. State and timers live in Spark's state store across restarts.

Messages are combined before they are dealt out by device: within a stretch as long as the limit, only
the first and the last message matter. A device that sends most messages is then a few rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from hackney.session import new_work_dir
from hackney.streaming.meter import change_log, read_change_log, run_available, table_stream

LIMIT = dt.timedelta(hours=24)
# How far the messages of one micro-batch may lie behind those of the one before.
DISORDER = dt.timedelta(hours=1)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ALERT_SCHEMA = T.StructType([T.StructField("device_id", T.StringType()),
                             T.StructField("last_received_at", T.TimestampType()),
                             T.StructField("alert_at", T.TimestampType())])
SIGN_SCHEMA = "device_id string, slot bigint, first timestamp, last timestamp"


def signs_of_life(messages: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """First and last message per device and stretch of ``limit``, combined within each batch of rows."""
    width = limit // dt.timedelta(microseconds=1)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            rows["slot"] = rows["received_at"].astype("datetime64[us, UTC]").astype("int64") // width
            found = rows.groupby(["device_id", "slot"], as_index=False)["received_at"].agg(
                first="min", last="max")
            yield from pa.Table.from_pandas(found, preserve_index=False).cast(pa.schema([
                ("device_id", pa.string()), ("slot", pa.int64()), ("first", pa.timestamp("us", "UTC")),
                ("last", pa.timestamp("us", "UTC"))])).to_batches()

    return messages.select("device_id", "received_at").mapInArrow(combine, SIGN_SCHEMA)


class SilenceWatch(StatefulProcessor):
    """Alerts of one device: ``last`` is its latest message, ``alerted`` the last silence reported."""

    def __init__(self, limit: dt.timedelta):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "last timestamp, alerted timestamp")

    def _alert(self, device: str, last: pd.Timestamp) -> dict:
        return {"device_id": device, "last_received_at": last, "alert_at": last + self.limit}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        slots: dict[int, tuple] = {}
        for some in rows:
            for slot, first, last in zip(some["slot"], some["first"], some["last"]):
                low, high = slots.get(slot, (first, last))
                slots[slot] = min(low, first), max(high, last)
        known = self.seen.get()
        before, alerted = known or (None, None)
        before, alerted = (None if t is None else pd.Timestamp(t) for t in (before, alerted))
        alerts = []
        for first, last in sorted(slots.values()):
            if before is not None and first - before > self.limit and alerted != before:
                alerts.append(self._alert(key[0], before))
            before = last if before is None else max(before, last)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.seen.update((before.to_pydatetime(), alerted and alerted.to_pydatetime()))
        if alerted != before:
            # The watermark is DISORDER behind the clock, and a timer goes off when it is reached.
            due = (before + self.limit - DISORDER).tz_localize("UTC")
            self.handle.registerTimer(due.value // 1_000_000 + 1)
        if alerts:
            yield pd.DataFrame(alerts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last = pd.Timestamp(self.seen.get()[0])
        self.seen.update((last.to_pydatetime(), last.to_pydatetime()))
        yield pd.DataFrame([self._alert(key[0], last)])


def silence_alerts(messages: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """One row per silence: a stretch of more than ``limit`` after a device's message without another.

    ``messages`` is a stream of ``device_id`` and ``received_at`` in the order of receipt. A silence that
    still goes on is reported once the latest message of any device is more than ``limit`` later, to the
    millisecond.
    """
    signs = signs_of_life(messages, limit).withWatermark(
        "last", f"{DISORDER // dt.timedelta(seconds=1)} seconds")
    return signs.groupBy("device_id").transformWithStateInPandas(
        SilenceWatch(limit), ALERT_SCHEMA, "Append", "EventTime")


def watch_for_silence(spark: SparkSession, messages: DataFrame, work: str,
                      limit: dt.timedelta = LIMIT) -> DataFrame:
    """Run the alerts over everything available and return all alerts so far. Running again with the
    same ``work`` folder goes on where the last run ended."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_available(silence_alerts(messages, limit).writeStream.outputMode("append")
                      .foreachBatch(change_log(f"{work}/alerts")), f"{work}/checkpoint")
    finally:
        spark.conf.set(STATE_STORE, before)
    return read_change_log(spark, f"{work}/alerts", ALERT_SCHEMA).select(*ALERT_SCHEMA.names)


def silent_meter_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for every time a meter has not been heard from for a day."""
    return watch_for_silence(spark, table_stream(spark, root), new_work_dir(spark, "silence"))
