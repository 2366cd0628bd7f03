"""Monthly runs keyed by delivery, for both file layouts.

Each delivered file has its own results under the work root, so a month that is delivered anew never
writes over what the earlier delivery gave:

* ``<layout>/<zone>/delivery_id=D/month=M``: the landed file, its staged trips, training table, model and
  summary;
* ``<layout>/finished/M/<time>-D``: written last, when all of these are complete.

Readers take the latest finished delivery of each month. A run that is stopped, rejected or fails
leaves no such record, so the month keeps its earlier results until a run completes.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.plans.deliveries import latest_ok
from hackney.plans.inputs import DELIVERIES, raw_trips, raw_trips_v2, table
from hackney.plans.jobs import LAYOUTS, Zones, process, stage_zone
from hackney.plans.summaries import SUMMARY_COLUMNS, SUMMARY_SCHEMA
from hackney.presets import LAYOUT_V1, LAYOUT_V2, MONTH
from hackney.session import ensure_utc, folder_names, new_work_dir, path_exists, write_text
from hackney.sources.contracts import require_schema
from hackney.sources.tables import with_month, write_month

LOG = logging.getLogger(__name__)


def _zones(work_root: str, delivery: Row) -> Zones:
    zones = Zones(f"{work_root}/{delivery.layout}/steps/{delivery.delivery_id}")
    for zone in ("raw", "staged", "training", "models", "summary", "skipped"):
        setattr(zones, zone, f"{work_root}/{delivery.layout}/{zone}/delivery_id={delivery.delivery_id}")
    return zones


def _record(work_root: str, delivery: Row) -> str:
    """Where a finished delivery is recorded; the names of one month sort by time of delivery."""
    time = delivery.delivered_at.strftime("%Y%m%dT%H%M%S%f") if delivery.delivered_at else "0"
    return (f"{work_root}/{delivery.layout}/finished/{delivery.month}/"
            f"{time}-{delivery.delivery_id:020d}")


def land_files(spark: SparkSession, source: DataFrame, layout: str, deliveries: list[Row],
               work_root: str) -> None:
    """Land the files of several deliveries of one layout, reading the source once.

    A source off the layout's contract raises an error that names every difference, before anything
    is written. A delivery without trips lands an empty file.
    """
    contract = LAYOUTS[layout].contract
    require_schema(source, contract, label=f"monthly trip file of layout {layout}", ignore=(MONTH,))
    open_ = [d for d in deliveries if not path_exists(spark, _zones(work_root, d).marker("land", d.month))]
    if not open_:
        return
    ids = F.create_map(*[F.lit(v) for d in open_ for v in (d.month, d.delivery_id)])
    files = source.select(*contract.fieldNames(), MONTH, ids[F.col(MONTH)].alias("delivery_id"))
    raw = f"{work_root}/{layout}/raw"
    (files.where("delivery_id is not null").hint("rebalance", F.col("delivery_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery_id", MONTH).parquet(raw))
    landed = set(folder_names(spark, raw))
    for d in open_:
        zones = _zones(work_root, d)
        if f"delivery_id={d.delivery_id}" not in landed:
            write_month(source.select(*contract.fieldNames()).limit(0), zones.raw, d.month)
        write_text(spark, zones.marker("land", d.month), "ok")


def run_delivery(spark: SparkSession, delivery: Row, work_root: str) -> None:
    """Stage and process a landed delivery from its first unfinished step on, then record it."""
    zones = _zones(work_root, delivery)
    steps = {"stage": lambda months: stage_zone(spark, zones.raw, zones.staged, months, delivery.layout),
             "process": lambda months: process(spark, zones, months)}
    for step, run in steps.items():
        if not path_exists(spark, zones.marker(step, delivery.month)):
            run([delivery.month])
            write_text(spark, zones.marker(step, delivery.month), "ok")
    write_text(spark, _record(work_root, delivery), "ok")


def run_deliveries(spark: SparkSession, deliveries: DataFrame, sources: dict[str, DataFrame],
                   work_root: str, at_once: int = 4) -> dict[tuple[str, str], Exception]:
    """Run the latest successful delivery of every layout and month that is not recorded yet.

    ``sources`` holds each layout's monthly rows. Returns the error of every (layout, month) that was
    rejected or failed; the others complete. ``at_once`` deliveries run side by side.
    """
    ensure_utc(spark)
    plan = [d for d in latest_ok(deliveries).orderBy("layout", MONTH).collect()
            if d.layout in sources and not path_exists(spark, _record(work_root, d))]
    failed: dict[tuple[str, str], Exception] = {}

    def run(delivery: Row) -> None:
        try:
            run_delivery(spark, delivery, work_root)
        except Exception as error:
            failed[delivery.layout, delivery.month] = error

    for layout, source in sources.items():
        files = [d for d in plan if d.layout == layout]
        try:
            land_files(spark, source, layout, files, work_root)
        except Exception as error:
            failed |= {(layout, d.month): error for d in files}
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(run, [d for d in plan if (d.layout, d.month) not in failed]))
    return failed


def delivered_summaries(spark: SparkSession, work_root: str) -> DataFrame:
    """The daily summary of the latest finished delivery of every layout and month."""
    schema = with_month(SUMMARY_SCHEMA).add("delivery_id", T.LongType())
    found = []
    for layout in LAYOUTS:
        finished = f"{work_root}/{layout}/finished"
        ids = [int(folder_names(spark, f"{finished}/{month}")[-1].split("-")[1])
               for month in folder_names(spark, finished)]
        rows = spark.createDataFrame([], schema)
        if ids:
            rows = spark.read.schema(schema).parquet(f"{work_root}/{layout}/summary")
        found.append(rows.where(F.col("delivery_id").isin(ids)).select(
            F.lit(layout).alias("layout"), *SUMMARY_COLUMNS))
    return reduce(DataFrame.unionByName, found)


def process_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Run every delivered month of both layouts and return the daily summaries of those that
    completed; the reasons of any others are logged."""
    work = new_work_dir(spark, "deliveries")
    failed = run_deliveries(spark, table(spark, root, DELIVERIES), {
        LAYOUT_V1: raw_trips(spark, root), LAYOUT_V2: raw_trips_v2(spark, root)}, work)
    for (layout, month), error in failed.items():
        LOG.error("%s of layout %s was not run: %s", month, layout, error)
    return delivered_summaries(spark, work)
