"""Work folders come from the session's shared checkpoint folder; timestamps are UTC."""

from __future__ import annotations

from hackney.session import ensure_utc, new_work_dir, path_exists, shared_root, write_text


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root.rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-")


def test_markers_and_utc(spark):
    marker = new_work_dir(spark, "marker") + "/_done/stage/2009-01"
    assert not path_exists(spark, marker)
    write_text(spark, marker, "ok")
    assert path_exists(spark, marker)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
