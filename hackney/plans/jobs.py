"""The monthly jobs: validated ingest, staging and processing, and the runs that chain them.

Zones live under one work root:

* ``raw/month=M``: the monthly file landed unchanged after its schema check;
* ``staged/month=M``: cleaned and enriched trips;
* ``processed/training/month=M``, ``processed/models/month=M``, ``processed/summary/month=M``.

Every write replaces whole months, so reruns never add rows. Completed steps are recorded per
month under ``_done/<step>/<month>``; a restarted run skips months whose step is recorded and
redoes any step that stopped half-way, which is safe because its writes replace the month.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.operators.lookup import broadcast_if_small
from hackney.operators.regression import (COEF_NAMES, fit_ols, prediction, skipped_rows,
                                         training_rows)
from hackney.plans.inputs import DELIVERIES, raw_trips, table
from hackney.plans.staging import STAGED_TRIPS_SQL, stage, stage_v2
from hackney.plans.summaries import DAILY_SUMMARY_SQL, read_summary, write_summary
from hackney.presets import (FEATURES, LABEL, LAYOUT_V1, LAYOUT_V2, MONTH, RAW_COLUMNS, RAW_CONTRACT,
                             RAW_CONTRACT_V2, STAGED_COLUMNS)
from hackney.session import ensure_utc, new_work_dir, path_exists, write_text
from hackney.sources.contracts import require_schema
from hackney.sources.tables import (check_month, read_zone, write_month,
                                    write_months, zone_months)

STAGED_SCHEMA = T.StructType([
    T.StructField("vendor_name", T.StringType(), True),
    T.StructField("trip_pickup_datetime", T.TimestampType(), True),
    T.StructField("trip_dropoff_datetime", T.TimestampType(), True),
    T.StructField("passenger_count", T.IntegerType(), True),
    T.StructField("trip_distance", T.FloatType(), True),
    T.StructField("start_lon", T.DoubleType(), True),
    T.StructField("start_lat", T.DoubleType(), True),
    T.StructField("rate_code", T.DoubleType(), True),
    T.StructField("store_and_forward", T.DoubleType(), True),
    T.StructField("end_lon", T.DoubleType(), True),
    T.StructField("end_lat", T.DoubleType(), True),
    T.StructField("payment_type", T.StringType(), True),
    T.StructField("fare_amt", T.DoubleType(), True),
    T.StructField("surcharge", T.DoubleType(), True),
    T.StructField("mta_tax", T.DoubleType(), True),
    T.StructField("tip_amt", T.DoubleType(), True),
    T.StructField("tolls_amt", T.DoubleType(), True),
    T.StructField("total_amt", T.DoubleType(), True),
    T.StructField("trip_duration", T.DoubleType(), True),
    T.StructField("haversine_distance", T.DoubleType(), True),
])
TRAINING_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.DoubleType(), True), True),
    T.StructField("fare_amt", T.DoubleType(), True),
])
MODEL_SCHEMA = T.StructType([T.StructField("intercept", T.DoubleType(), True)]
                            + [T.StructField(c, T.DoubleType(), True) for c in COEF_NAMES]
                            + [T.StructField("n_rows", T.LongType(), True)])
SKIPPED_SCHEMA = T.StructType([T.StructField("skipped_rows", T.LongType(), True)])


class Zones:
    """Paths of the zones under one work root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.raw = f"{self.root}/raw"
        self.staged = f"{self.root}/staged"
        self.training = f"{self.root}/processed/training"
        self.models = f"{self.root}/processed/models"
        self.summary = f"{self.root}/processed/summary"
        self.skipped = f"{self.root}/processed/skipped"

    def marker(self, step: str, month: str) -> str:
        return f"{self.root}/_done/{step}/{check_month(month)}"


# ---- single steps ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Layout:
    """A layout of the monthly files: the columns it must have, and how it is staged."""

    contract: T.StructType
    stage: Callable[[DataFrame], DataFrame]


LAYOUTS = {LAYOUT_V1: Layout(RAW_CONTRACT, stage), LAYOUT_V2: Layout(RAW_CONTRACT_V2, stage_v2)}


def ingest(source: DataFrame, raw_root: str, months: list[str] | None = None) -> None:
    """Land monthly files unchanged in the raw zone after checking the 18-column contract.

    ``source`` holds the contract columns plus ``month``. The check reads only the schema; a
    mismatch raises :class:`SchemaMismatchError` naming every difference before anything is
    written, so earlier landed months stay as they were.
    """
    require_schema(source, RAW_CONTRACT, label="monthly trip file", ignore=(MONTH,))
    data = source.select(*RAW_COLUMNS, MONTH)
    if months is not None:
        data = data.where(F.col(MONTH).isin(months))
    write_months(data, raw_root, months)


def stage_zone(spark: SparkSession, raw_root: str, staged_root: str,
               months: list[str] | None = None, layout: str = LAYOUT_V1) -> None:
    """Stage raw months into the staged zone, replacing each month it covers.

    The raw zone is read with its known schema; months without any staged row are replaced by
    empty directories so no stale rows survive.
    """
    months = months if months is not None else zone_months(spark, raw_root)
    raw = read_zone(spark, raw_root, LAYOUTS[layout].contract).where(F.col(MONTH).isin(months))
    write_months(LAYOUTS[layout].stage(raw), staged_root, months)


def read_staged(spark: SparkSession, staged_root: str) -> DataFrame:
    return read_zone(spark, staged_root, STAGED_SCHEMA).select(*STAGED_COLUMNS)


def write_training(staged: DataFrame, training_root: str, skipped_root: str,
                   months: list[str]) -> None:
    """Write the training table and the per-month count of rows it skipped."""
    write_months(training_rows(staged, [MONTH]), training_root, months)
    write_months(skipped_rows(staged, [MONTH]), skipped_root, months)


def save_models(models: DataFrame, models_root: str, months: list[str] | None = None) -> None:
    """Store per-month model coefficients beside the processed data, replacing earlier ones."""
    write_months(models.select(MONTH, "intercept", *COEF_NAMES, "n_rows"), models_root, months)


def load_models(spark: SparkSession, models_root: str) -> DataFrame:
    """Read stored per-month models back."""
    return read_zone(spark, models_root, MODEL_SCHEMA).select(MONTH, "intercept", *COEF_NAMES,
                                                               "n_rows")


def fit_and_store(spark: SparkSession, zones: Zones, months: list[str]) -> None:
    """Fit each month's model from its written training table and store it."""
    training = read_zone(spark, zones.training, TRAINING_SCHEMA).where(F.col(MONTH).isin(months))
    save_models(fit_ols(training, [MONTH]), zones.models, months)


def process(spark: SparkSession, zones: Zones, months: list[str]) -> None:
    """Staged months to their three processed outputs.

    The summary is written first, so a failing fit or model store cannot lose it; the model is
    fitted from the written training table rather than by re-running staging.
    """
    staged = read_staged(spark, zones.staged).where(F.col(MONTH).isin(months))
    write_summary(staged, zones.summary, months)
    write_training(staged, zones.training, zones.skipped, months)
    fit_and_store(spark, zones, months)


# ---- runs -----------------------------------------------------------------------------------

STEPS = ("ingest", "stage", "process")


def pending(spark: SparkSession, zones: Zones, step: str, months: list[str]) -> list[str]:
    return [m for m in months if not path_exists(spark, zones.marker(step, m))]


def run_months(spark: SparkSession, source: DataFrame, work_root: str,
               months: list[str], at_once: int = 4) -> Zones:
    """Ingest, stage and process each of ``months`` by itself, resuming after a stop.

    A month passes through the three steps in order, and each finished step is recorded at once.
    A failing month does not hold up the others: they complete, and then the failures are raised
    together. A later run starts each unfinished month at its first unfinished step. ``at_once``
    months run side by side, so that one month's small jobs do not leave the cluster idle.
    """
    ensure_utc(spark)
    require_schema(source, RAW_CONTRACT, label="monthly trip file", ignore=(MONTH,))
    zones = Zones(work_root)
    steps = {
        "ingest": lambda m: ingest(source, zones.raw, [m]),
        "stage": lambda m: stage_zone(spark, zones.raw, zones.staged, [m]),
        "process": lambda m: process(spark, zones, [m]),
    }

    def run_one(month: str) -> Exception | None:
        try:
            for step in STEPS:
                if pending(spark, zones, step, [month]):
                    steps[step](month)
                    write_text(spark, zones.marker(step, month), "ok")
        except Exception as error:
            return error
        return None

    with ThreadPoolExecutor(at_once) as pool:
        failed = {m: e for m, e in zip(months, pool.map(run_one, months)) if e is not None}
    if failed:
        raise RuntimeError("months not completed: " + "; ".join(
            f"{m}: {type(e).__name__}: {str(e)[:500]}" for m, e in failed.items())
        ) from next(iter(failed.values()))
    return zones


def run_month(spark: SparkSession, source: DataFrame, work_root: str, month: str) -> DataFrame:
    """Run one month from its delivered file to all outputs and return its daily summary.

    The month's earlier results are replaced; other months are not touched. A label that is not
    ``yyyy-MM``, a file off the contract or a month without rows raises an error before anything is
    written.
    """
    ensure_utc(spark)
    check_month(month)
    require_schema(source, RAW_CONTRACT, label="monthly trip file", ignore=(MONTH,))
    if source.where(F.col(MONTH) == month).isEmpty():
        raise ValueError(f"no trips were delivered for {month}")
    zones = Zones(work_root)
    ingest(source, zones.raw, [month])
    stage_zone(spark, zones.raw, zones.staged, [month])
    process(spark, zones, [month])
    return read_summary(spark, zones.summary).where(F.col(MONTH) == month)


def source_months(source: DataFrame) -> list[str]:
    """Month labels present in a source; one small distinct over the label column."""
    return sorted(r[0] for r in source.select(MONTH).distinct().collect())


# ---- queries --------------------------------------------------------------------------------

def raw_source(spark: SparkSession, root: str) -> DataFrame:
    """The monthly trip files with the month label, once their own schema is found to keep the
    contract; a mismatch raises an error that names every difference."""
    source = raw_trips(spark, root)
    require_schema(source, RAW_CONTRACT, label="monthly trip file", ignore=(MONTH,))
    return source


def ingest_raw_month(spark: SparkSession, root: str) -> DataFrame:
    """Land every monthly file in a fresh raw zone (twice, to show reruns replace) and read
    the raw zone back."""
    zones = Zones(new_work_dir(spark, "ingest"))
    src = raw_trips(spark, root)
    ingest(src, zones.raw)
    ingest(src, zones.raw)
    return read_zone(spark, zones.raw, RAW_CONTRACT)


def stage_month(spark: SparkSession, root: str) -> DataFrame:
    """Stage every month into a fresh staged zone and read it back."""
    zones = Zones(new_work_dir(spark, "stage"))
    src = raw_source(spark, root)
    months = source_months(src)
    write_months(stage(src), zones.staged, months)
    return read_staged(spark, zones.staged)


def staged_zone(spark: SparkSession, root: str, zones: Zones) -> list[str]:
    """Stage every month of the trip files into ``zones.staged`` once; later steps scan the
    written zone instead of repeating the dedup. Returns the month labels."""
    src = raw_source(spark, root)
    months = source_months(src)
    write_months(stage(src), zones.staged, months)
    return months


def training_table_month(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-month training table (and skipped-row counts) and read it back."""
    zones = Zones(new_work_dir(spark, "training"))
    months = staged_zone(spark, root, zones)
    write_training(read_staged(spark, zones.staged), zones.training, zones.skipped, months)
    return read_zone(spark, zones.training, TRAINING_SCHEMA).select(MONTH, "features", "fare_amt")


def skip_reasons(staged: DataFrame) -> DataFrame:
    """Per month: staged rows, training rows, skipped rows, and how many rows miss each input of
    the fare model (a row may miss several). Explains why the training table is smaller than the
    staged month, typically unparseable times leaving no duration."""
    def missing(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.count(F.when(v.isNull() | F.isnan(v), 1))

    ok = F.lit(True)
    for c in (*FEATURES, LABEL):
        v = F.col(c).cast("double")
        ok = ok & v.isNotNull() & ~F.isnan(v)
    return (staged.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count(F.when(ok, 1)).alias("training_rows"),
        missing("trip_distance").alias("missing_trip_distance"),
        missing("trip_duration").alias("missing_trip_duration"),
        missing("haversine_distance").alias("missing_haversine_distance"),
        missing("fare_amt").alias("missing_fare_amt"))
        .withColumn("skipped_rows", F.col("staged_rows") - F.col("training_rows"))
        .select(MONTH, "staged_rows", "training_rows", "skipped_rows", "missing_trip_distance",
                "missing_trip_duration", "missing_haversine_distance", "missing_fare_amt"))


def training_skip_report(spark: SparkSession, root: str) -> DataFrame:
    """Why staged trips are left out of each month's training table."""
    return skip_reasons(stage(raw_source(spark, root)))


def fare_model_month(spark: SparkSession, root: str) -> DataFrame:
    """Fit and store one least-squares fare model per month; return the stored models."""
    zones = Zones(new_work_dir(spark, "models"))
    months = staged_zone(spark, root, zones)
    write_training(read_staged(spark, zones.staged), zones.training, zones.skipped, months)
    fit_and_store(spark, zones, months)
    return load_models(spark, zones.models)


def score_with(training: DataFrame, models: DataFrame) -> DataFrame:
    """Score training rows with their month's model; rows of a month without one have no prediction."""
    return (training.join(broadcast_if_small(models), MONTH, "left")
            .select(MONTH, "features", "fare_amt", prediction().alias("prediction")))


def fare_model_reload(spark: SparkSession, root: str) -> DataFrame:
    """Store each month's model, load it back and score that month's training rows."""
    zones = Zones(new_work_dir(spark, "reload"))
    months = staged_zone(spark, root, zones)
    write_training(read_staged(spark, zones.staged), zones.training, zones.skipped, months)
    fit_and_store(spark, zones, months)
    training = read_zone(spark, zones.training, TRAINING_SCHEMA)
    return score_with(training, load_models(spark, zones.models))


def process_month(spark: SparkSession, root: str) -> DataFrame:
    """Stage every month, then turn it into training table, stored model and daily summary;
    return the summary read back."""
    zones = Zones(new_work_dir(spark, "process"))
    months = staged_zone(spark, root, zones)
    process(spark, zones, months)
    return read_summary(spark, zones.summary).orderBy(MONTH, "rank")


def monthly_run(spark: SparkSession, root: str) -> DataFrame:
    """Full run of every month from delivered file to processed outputs; a second call on the
    same work root finds everything recorded and changes nothing."""
    work = new_work_dir(spark, "monthly-run")
    src = raw_source(spark, root)
    months = source_months(src)
    zones = run_months(spark, src, work, months)
    run_months(spark, src, work, months)
    return read_summary(spark, zones.summary).orderBy(MONTH, "rank")


def run_one_month(spark: SparkSession, root: str, month: str = "2009-01") -> DataFrame:
    """Run one given month from delivered file to processed outputs; return its daily summary."""
    return run_month(spark, raw_trips(spark, root), new_work_dir(spark, "one-month"), month)


def ok_months(deliveries: DataFrame, layout: str) -> DataFrame:
    """Months of a layout with at least one successful delivery."""
    return (deliveries.where((F.col("layout") == layout) & (F.col("status") == "ok"))
            .select(MONTH).distinct())


def backfill(spark: SparkSession, source: DataFrame, deliveries: DataFrame,
             work_root: str) -> DataFrame:
    """Run every month delivered ``ok`` in the first layout and count rows per output."""
    months = sorted(r[0] for r in ok_months(deliveries, LAYOUT_V1).collect())
    zones = run_months(spark, source, work_root, months)
    wanted = spark.createDataFrame([(m,) for m in months], f"{MONTH} string")

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(MONTH).agg(F.count(F.lit(1)).alias(name))

    out = wanted
    for df, name in ((source, "raw_rows"), (read_staged(spark, zones.staged), "staged_rows"),
                     (read_zone(spark, zones.training, TRAINING_SCHEMA), "training_rows"),
                     (read_summary(spark, zones.summary), "summary_rows")):
        out = out.join(counts(df, name), MONTH, "left")
    return out.select(MONTH, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("raw_rows", "staged_rows", "training_rows",
                                         "summary_rows")])


def backfill_months(spark: SparkSession, root: str) -> DataFrame:
    """Backfill every month delivered ok in the first layout and report per-month counts."""
    work = new_work_dir(spark, "backfill")
    return backfill(spark, raw_source(spark, root), table(spark, root, DELIVERIES), work)


def replace_month(spark: SparkSession, staged_root: str, month: str,
                  rows: DataFrame) -> None:
    """Replace one month of the staged zone with ``rows`` (possibly none)."""
    write_month(rows.select(*[c for c in STAGED_COLUMNS if c != MONTH]), staged_root, month)


def month_partition_replace(spark: SparkSession, root: str, month: str = "2009-06") -> DataFrame:
    """Stage all months, then replace ``month`` from an input with no rows; read back."""
    zones = Zones(new_work_dir(spark, "replace"))
    src = raw_source(spark, root)
    write_months(stage(src), zones.staged, source_months(src))
    empty = spark.createDataFrame([], STAGED_SCHEMA)
    replace_month(spark, zones.staged, month, empty)
    return read_staged(spark, zones.staged)


# DuckDB statements, checked against the Spark plans in the tests, for what the jobs write.
INGEST_SQL = "SELECT * FROM trip_records"

_USABLE_SQL = "({c} IS NOT NULL AND NOT (CAST({c} AS VARCHAR) ILIKE '%nan'))"
TRAINING_TABLE_SQL = f"""
SELECT month, [CAST(trip_distance AS DOUBLE), trip_duration, haversine_distance] AS features, fare_amt
FROM ({STAGED_TRIPS_SQL})
WHERE {" AND ".join(_USABLE_SQL.format(c=c) for c in
                    ("CAST(trip_distance AS DOUBLE)", "trip_duration", "haversine_distance", "fare_amt"))}
"""

MONTH_REPLACE_SQL = f"SELECT * FROM ({STAGED_TRIPS_SQL}) WHERE month <> '2009-06'"

BACKFILL_SQL = f"""
WITH months AS (SELECT DISTINCT month FROM delivery_log WHERE layout = 'v1' AND status = 'ok'),
raw AS (SELECT month, count(*) AS n FROM trip_records GROUP BY 1),
st AS (SELECT month, count(*) AS n FROM ({STAGED_TRIPS_SQL}) GROUP BY 1),
tr AS (SELECT month, count(*) AS n FROM ({TRAINING_TABLE_SQL}) GROUP BY 1),
su AS (SELECT month, count(*) AS n FROM ({DAILY_SUMMARY_SQL}) GROUP BY 1)
SELECT m.month, CAST(coalesce(raw.n, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(st.n, 0) AS BIGINT) AS staged_rows,
       CAST(coalesce(tr.n, 0) AS BIGINT) AS training_rows,
       CAST(coalesce(su.n, 0) AS BIGINT) AS summary_rows
FROM months m LEFT JOIN raw USING (month) LEFT JOIN st USING (month) LEFT JOIN tr USING (month)
  LEFT JOIN su USING (month)
"""

_MISSING_SQL = "count(*) FILTER (WHERE NOT {u})"
TRAINING_SKIP_SQL = f"""
SELECT month, count(*) AS staged_rows,
  count(*) FILTER (WHERE {" AND ".join(_USABLE_SQL.format(c=c) for c in
                                       ("CAST(trip_distance AS DOUBLE)", "trip_duration",
                                        "haversine_distance", "fare_amt"))}) AS training_rows,
  count(*) - count(*) FILTER (WHERE {" AND ".join(_USABLE_SQL.format(c=c) for c in
                                       ("CAST(trip_distance AS DOUBLE)", "trip_duration",
                                        "haversine_distance", "fare_amt"))}) AS skipped_rows,
  {_MISSING_SQL.format(u=_USABLE_SQL.format(c="CAST(trip_distance AS DOUBLE)"))} AS missing_trip_distance,
  {_MISSING_SQL.format(u=_USABLE_SQL.format(c="trip_duration"))} AS missing_trip_duration,
  {_MISSING_SQL.format(u=_USABLE_SQL.format(c="haversine_distance"))} AS missing_haversine_distance,
  {_MISSING_SQL.format(u=_USABLE_SQL.format(c="fare_amt"))} AS missing_fare_amt
FROM ({STAGED_TRIPS_SQL}) GROUP BY month
"""
