"""Monthly jobs: reruns, month isolation, rejected input, restarts and merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hackney.plans import jobs, merges
from hackney.plans.inputs import staged_trips
from hackney.plans.staging import stage
from hackney.sources.contracts import SchemaMismatchError
from hackney.sources.tables import read_zone, write_month, write_months, zone_months
from hackney.presets import RAW_CONTRACT, STAGED_COLUMNS
from tests.conftest import data_dir

ROOT_NAME = "sf0.001"


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_ingest_rerun_and_rejection(spark, scratch):
    src = jobs.raw_source(spark, data_dir(ROOT_NAME))
    months = jobs.source_months(src)
    raw = f"{scratch}/raw"
    jobs.ingest(src, raw)
    first = read_zone(spark, raw, RAW_CONTRACT)
    n = first.count()
    assert n == src.count()
    jobs.ingest(src, raw)
    assert read_zone(spark, raw, RAW_CONTRACT).count() == n
    bad = src.withColumnRenamed("Fare_Amt", "fare_amt").withColumn("extra", F.lit(1))
    with pytest.raises(SchemaMismatchError) as err:
        jobs.ingest(bad, raw, months[:1])
    kinds = {(d.column_name, d.kind) for d in err.value.differences}
    assert ("Fare_Amt", "case") in kinds and ("extra", "extra") in kinds
    assert read_zone(spark, raw, RAW_CONTRACT).count() == n
    assert zone_months(spark, raw) == months


def test_month_replace_leaves_other_months(spark, scratch):
    root = data_dir(ROOT_NAME)
    out = jobs.month_partition_replace(spark, root, "2009-06")
    expected = staged_trips(spark, root).where(F.col("month") != "2009-06")
    assert out.where(F.col("month") == "2009-06").count() == 0
    assert _rows(out, STAGED_COLUMNS) == _rows(expected, STAGED_COLUMNS)


def test_stale_rows_removed_when_month_has_none(spark, scratch):
    zone = f"{scratch}/staged"
    staged = staged_trips(spark, data_dir(ROOT_NAME))
    months = jobs.source_months(staged)
    write_months(staged, zone, months)
    write_months(staged.where(F.col("month") != months[0]), zone, months)
    back = jobs.read_staged(spark, zone)
    assert back.where(F.col("month") == months[0]).count() == 0
    assert back.count() == staged.where(F.col("month") != months[0]).count()


def test_summary_survives_failed_fit(spark, scratch, monkeypatch):
    root = data_dir(ROOT_NAME)
    src = jobs.raw_source(spark, root)
    months = jobs.source_months(src)
    zones = jobs.Zones(scratch)
    write_months(stage(src), zones.staged, months)

    def broken(*args, **kwargs):
        raise RuntimeError("model store unavailable")

    monkeypatch.setattr(jobs, "fit_and_store", broken)
    with pytest.raises(RuntimeError):
        jobs.process(spark, zones, months)
    assert jobs.read_summary(spark, zones.summary).count() > 0


def test_backfill_counts(spark):
    root = data_dir(ROOT_NAME)
    out = {r.month: r for r in jobs.backfill_months(spark, root).collect()}
    raw = {r.month: r["count"] for r in
           jobs.raw_source(spark, root).groupBy("month").count().collect()}
    staged = {r.month: r["count"] for r in staged_trips(spark, root).groupBy("month").count().collect()}
    for m, r in out.items():
        assert r.raw_rows == raw.get(m, 0)
        assert r.staged_rows == staged.get(m, 0)
        assert r.summary_rows > 0 or r.staged_rows == 0


def test_merge_late_trips(spark):
    root = data_dir(ROOT_NAME)
    merged = merges.merge_late_trips(spark, root)
    pm = F.date_format("trip_pickup_datetime", "yyyy-MM")
    assert merged.where(pm.isNotNull() & (pm != F.col("month"))).count() == 0
    staged = staged_trips(spark, root)
    target = F.coalesce(pm, F.col("month"))
    expected = (staged.withColumn("month", target).dropDuplicates(STAGED_COLUMNS))
    assert merged.count() == expected.count()
    assert merged.dropDuplicates(STAGED_COLUMNS).count() == merged.count()


def test_write_month_validates_label(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        write_month(df, scratch, "2009-1")


def test_merge_collapses_copies_in_months_without_late_trips(spark, scratch):
    root = data_dir(ROOT_NAME)
    staged = staged_trips(spark, root)
    on_time = staged.where(F.date_format("trip_pickup_datetime", "yyyy-MM") == F.col("month"))
    one = on_time.where(F.col("month") == "2009-03").limit(5)
    zone = f"{scratch}/staged"
    write_months(on_time.where(F.col("month") == "2009-03").unionByName(one), zone, ["2009-03"])
    assert merges.merge_late(spark, zone, scratch) == ["2009-03"]
    back = jobs.read_staged(spark, zone)
    assert back.count() == on_time.where(F.col("month") == "2009-03").dropDuplicates().count()


def test_process_rerun_replaces_outputs(spark, scratch):
    root = data_dir(ROOT_NAME)
    zones = jobs.Zones(scratch)
    months = jobs.staged_zone(spark, root, zones)
    jobs.process(spark, zones, months)
    first = (_rows(jobs.read_summary(spark, zones.summary)),
             read_zone(spark, zones.training, jobs.TRAINING_SCHEMA).count(),
             _rows(jobs.load_models(spark, zones.models)))
    jobs.process(spark, zones, months)
    second = (_rows(jobs.read_summary(spark, zones.summary)),
              read_zone(spark, zones.training, jobs.TRAINING_SCHEMA).count(),
              _rows(jobs.load_models(spark, zones.models)))
    assert first == second


def test_landing_resumes_from_done_set(spark, scratch, monkeypatch):
    from hackney.plans import deliveries
    root = data_dir(ROOT_NAME)
    log = spark.read.parquet(f"{root}/delivery_log.parquet")
    src = jobs.raw_source(spark, root)
    raw, done = f"{scratch}/raw", f"{scratch}/done"
    first, ingest = [], deliveries.ingest

    def stops_after_five(source, raw_root, months):
        if len(first) == 5:
            raise OSError("stopped")
        ingest(source, raw_root, months)
        first.extend(months)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(deliveries, "ingest", stops_after_five)
        deliveries.land_deliveries(spark, log, src, raw, done)
    left = deliveries.still_to_ingest(log, deliveries.read_done(spark, done))
    assert set(first).isdisjoint({r.month for r in left.where("layout = 'v1'").collect()})
    rest = deliveries.land_deliveries(spark, log, src, raw, done)
    assert len(first) == 5 and sorted(first + rest) == sorted(
        r.month for r in deliveries.latest_ok(log).where("layout = 'v1'").collect())
    assert deliveries.land_deliveries(spark, log, src, raw, done) == []
    assert read_zone(spark, raw, RAW_CONTRACT).count() == src.where(
        F.col("month").isin(first + rest)).count()


def test_run_rejects_a_file_off_the_contract(spark, scratch):
    trips = spark.read.parquet(f"{data_dir(ROOT_NAME)}/trip_records.parquet")
    (trips.withColumnRenamed("Fare_Amt", "fare").withColumn("extra", F.lit(1))
     .write.parquet(f"{scratch}/trip_records.parquet"))
    with pytest.raises(SchemaMismatchError) as error:
        jobs.monthly_run(spark, scratch)
    assert all(name in str(error.value) for name in ("Fare_Amt", "fare", "extra"))


def test_one_failing_month_does_not_stop_the_others(spark, scratch, monkeypatch):
    src = jobs.raw_source(spark, data_dir(ROOT_NAME))
    months, zones, stage_zone = jobs.source_months(src)[:4], jobs.Zones(scratch), jobs.stage_zone

    def fails_once(spark, raw, staged, some):
        if some == [months[1]]:
            raise OSError("made up failure")
        stage_zone(spark, raw, staged, some)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match=months[1]):
        patched.setattr(jobs, "stage_zone", fails_once)
        jobs.run_months(spark, src, scratch, months)
    assert jobs.pending(spark, zones, "process", months) == [months[1]]
    jobs.run_months(spark, src, scratch, months)
    assert jobs.pending(spark, zones, "process", months) == []


def test_stopped_merge_is_finished_by_the_next(spark, scratch, monkeypatch):
    staged = staged_trips(spark, data_dir(ROOT_NAME)).where(
        "month in ('2009-03', '2009-09', '2009-10')")
    # Made up for the test: trips filed before and after the month they happened in.
    filed = staged.withColumn("month", F.expr(
        "if(passenger_count = 1 and month = '2009-09', '2009-03',"
        " if(passenger_count = 1 and month = '2009-03', '2009-10', month))")).cache()
    months = ["2009-03", "2009-09", "2009-10"]
    write_months(filed, f"{scratch}/whole", months)
    rewritten = merges.merge_late(spark, f"{scratch}/whole", f"{scratch}/work")
    assert set(months) <= set(rewritten)
    whole = _rows(jobs.read_staged(spark, f"{scratch}/whole"))
    for writes in range(3):
        zone, work, left = f"{scratch}/zone{writes}", f"{scratch}/work{writes}", [None] * writes
        write_months(filed, zone, months)

        def stops(df, root, month):
            if root == zone:
                if not left:
                    raise OSError("made up failure")
                left.pop()
            write_month(df, root, month)

        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(merges, "write_month", stops)
            merges.merge_late(spark, zone, work)
        assert merges.merge_late(spark, zone, work) == rewritten
        assert _rows(jobs.read_staged(spark, zone)) == whole
    filed.unpersist()
