"""Delivery log planning: which monthly file to ingest, what is left after a stop, and whether
the landed data agrees with the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.plans.inputs import DELIVERIES, TRIPS, TRIPS_V2, table
from hackney.plans.jobs import ingest
from hackney.presets import LAYOUT_V1, LAYOUT_V2, MONTH
from hackney.session import path_exists


def latest_ok(deliveries: DataFrame) -> DataFrame:
    """Per (layout, month) with an ``ok`` attempt: the latest ok attempt (ties to the larger
    delivery id) and the number of distinct attempts of any status.

    ``max_by`` over a (delivered_at, delivery_id) struct picks the attempt in one aggregation;
    identical repeated log rows do not change either result.
    """
    log = deliveries.dropDuplicates()
    ok = log.where(F.col("status") == "ok")
    pick = ok.groupBy("layout", MONTH).agg(F.max_by(
        F.struct("delivery_id", "delivered_at", "source_uri", "n_bytes", "checksum"),
        F.struct("delivered_at", "delivery_id")).alias("d"))
    attempts = log.groupBy("layout", MONTH).agg(
        F.count_distinct("delivery_id").alias("attempts"))
    return (pick.join(attempts, ["layout", MONTH])
            .select("layout", MONTH, "d.delivery_id", "d.delivered_at", "d.source_uri",
                    "d.n_bytes", "d.checksum", "attempts"))


def latest_delivery_per_month(spark: SparkSession, root: str) -> DataFrame:
    """For each layout and month, the delivery to ingest: the latest successful attempt."""
    return latest_ok(table(spark, root, DELIVERIES))


def still_to_ingest(deliveries: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Latest ok deliveries whose id is not in ``done`` (a frame with ``delivery_id``)."""
    cands = latest_ok(deliveries).select("layout", MONTH, "delivery_id", "source_uri")
    if done is None:
        return cands
    return cands.join(done.select("delivery_id").distinct(), "delivery_id", "left_anti").select(
        "layout", MONTH, "delivery_id", "source_uri")


def record_done(done_root: str, landed: DataFrame) -> None:
    """Append landed delivery ids to the persisted done set, one file per landing."""
    landed.select("delivery_id").write.mode("append").parquet(done_root)


def read_done(spark: SparkSession, done_root: str) -> DataFrame:
    """The persisted done set (empty when nothing has been landed yet)."""
    if not path_exists(spark, done_root):
        return spark.createDataFrame([], "delivery_id bigint")
    return spark.read.schema("delivery_id bigint").parquet(done_root)


def land_deliveries(spark: SparkSession, deliveries: DataFrame, source: DataFrame,
                    raw_root: str, done_root: str, layout: str = LAYOUT_V1) -> list[str]:
    """Ingest the planned deliveries of one layout month by month, recording each landed
    delivery id in the done set right after its month is written.

    ``source`` holds that layout's monthly rows with a ``month`` label. A stop at any point
    leaves the done set naming exactly the months already landed, so running again lands only
    the rest. Returns the months landed.
    """
    plan = (still_to_ingest(deliveries, read_done(spark, done_root))
            .where(F.col("layout") == layout).orderBy(MONTH).collect())
    landed = []
    for row in plan:
        ingest(source, raw_root, [row[MONTH]])
        record_done(done_root, spark.createDataFrame([(row["delivery_id"],)],
                                                     "delivery_id bigint"))
        landed.append(row[MONTH])
    return landed


def months_to_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Monthly deliveries still to ingest, given an (initially empty) persisted done set."""
    return still_to_ingest(table(spark, root, DELIVERIES))


def reconcile(deliveries: DataFrame, trips: DataFrame, trips_v2: DataFrame) -> DataFrame:
    """Per (layout, month) in the log or in the data: ok delivery present, raw rows, state."""
    log = (deliveries.groupBy("layout", MONTH)
           .agg(F.max(F.col("status") == "ok").alias("has_ok_delivery")))
    rows = (trips.groupBy(MONTH).agg(F.count(F.lit(1)).alias("raw_rows"))
            .withColumn("layout", F.lit(LAYOUT_V1))
            .unionByName(trips_v2.groupBy(MONTH).agg(F.count(F.lit(1)).alias("raw_rows"))
                         .withColumn("layout", F.lit(LAYOUT_V2))))
    df = log.join(rows, ["layout", MONTH], "full")
    ok = F.coalesce(F.col("has_ok_delivery"), F.lit(False))
    n = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    state = (F.when(ok & (n > 0), "complete").when(ok, "missing_rows")
             .when(n > 0, "undelivered").otherwise("pending"))
    return df.select("layout", MONTH, ok.alias("has_ok_delivery"), n.alias("raw_rows"),
                     state.alias("state"))


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the delivery log with the months that hold rows in both trip tables."""
    return reconcile(table(spark, root, DELIVERIES), table(spark, root, TRIPS).select(MONTH),
                     table(spark, root, TRIPS_V2).select(MONTH))


# DuckDB statements, checked against the Spark plans in the tests, for the delivery reports.
LATEST_DELIVERY_SQL = """
WITH log AS (SELECT DISTINCT * FROM delivery_log),
ok AS (SELECT *, row_number() OVER (PARTITION BY layout, month
                                    ORDER BY delivered_at DESC, delivery_id DESC) AS rn
       FROM log WHERE status = 'ok')
SELECT ok.layout, ok.month, delivery_id, delivered_at, source_uri, n_bytes, checksum, a.attempts
FROM ok JOIN (SELECT layout, month, count(DISTINCT delivery_id) AS attempts FROM log GROUP BY 1, 2) a
  USING (layout, month)
WHERE rn = 1
"""

RECONCILIATION_SQL = """
WITH log AS (SELECT layout, month, bool_or(status = 'ok') AS has_ok FROM delivery_log GROUP BY 1, 2),
rows AS (SELECT 'v1' AS layout, month, count(*) AS n FROM trip_records GROUP BY 2
         UNION ALL SELECT 'v2', month, count(*) FROM trip_records_v2 GROUP BY 2)
SELECT coalesce(log.layout, rows.layout) AS layout, coalesce(log.month, rows.month) AS month,
       coalesce(has_ok, false) AS has_ok_delivery, CAST(coalesce(n, 0) AS BIGINT) AS raw_rows,
       CASE WHEN coalesce(has_ok, false) AND coalesce(n, 0) > 0 THEN 'complete'
            WHEN coalesce(has_ok, false) THEN 'missing_rows'
            WHEN coalesce(n, 0) > 0 THEN 'undelivered' ELSE 'pending' END AS state
FROM log FULL JOIN rows ON log.layout = rows.layout AND log.month = rows.month
"""

MONTHS_TO_INGEST_SQL = f"SELECT layout, month, delivery_id, source_uri FROM ({LATEST_DELIVERY_SQL})"
