"""Reading source tables and reading and writing month-partitioned zones.

A zone (raw, staged, processed) is one Parquet dataset partitioned by ``month=yyyy-MM``. A run
replaces whole month directories, so a rerun never adds rows and other months stay untouched.
Overwriting a directory in Parquet is not atomic: a run that stops mid-write leaves that month
incomplete until the month is run again, which is why the jobs record completed months.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.presets import MONTH

_MONTH_LABEL = re.compile(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named Parquet table; the schema comes from its footer."""
    return spark.read.parquet(table_path(root, name))


def check_month(month: str) -> str:
    """Validate a ``yyyy-MM`` label; it names the directory a run replaces."""
    if not isinstance(month, str) or not _MONTH_LABEL.match(month):
        raise ValueError(f"month label must be yyyy-MM, got {month!r}")
    return month


def month_dir(zone_root: str, month: str) -> str:
    return f"{zone_root.rstrip('/')}/{MONTH}={check_month(month)}"


def with_month(schema: T.StructType) -> T.StructType:
    """The schema with the ``month`` label appended as a string, unless it is there already."""
    if MONTH in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(MONTH, T.StringType(), True)])


def without_month(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != MONTH])


def write_month(df: DataFrame, zone_root: str, month: str) -> None:
    """Replace one month of a zone with ``df`` (its ``month`` column, if any, is dropped).

    An empty ``df`` still replaces the month, leaving it with no rows.
    """
    path = month_dir(zone_root, month)
    out = df.drop(MONTH) if MONTH in df.columns else df
    out.write.mode("overwrite").parquet(path)


def write_months(df: DataFrame, zone_root: str, months: list[str] | None = None) -> None:
    """Replace every month present in ``df`` in one distributed write.

    Dynamic partition overwrite rewrites only the months that receive rows, each with freshly
    named files. A month listed in ``months`` whose files are unchanged afterwards received no
    rows, so it is then replaced by an empty directory and keeps no stale rows. A single month in
    ``months`` is all that ``df`` holds, and is written straight to its directory.

    Rows are gathered by month before the write, and adaptive execution splits large months into
    partitions of its advisory size. So the number of files follows the size of the months, not the
    number of shuffle partitions.
    """
    for m in months or []:
        check_month(m)
    if months is not None and len(months) == 1:
        return write_month(df.where(F.col(MONTH) == months[0]), zone_root, months[0])
    spark = df.sparkSession
    before = _month_files(spark, zone_root) if months else {}
    (df.hint("rebalance", F.col(MONTH)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(MONTH).parquet(zone_root))
    if months:
        after = _month_files(spark, zone_root)
        empty = df.limit(0)
        for m in months:
            if m in before and after.get(m) == before[m]:
                write_month(empty, zone_root, m)


def _month_files(spark: SparkSession, zone_root: str) -> dict[str, frozenset[str]]:
    """Data file names of each month directory of a zone (a listing; no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(zone_root)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return {}
    out = {}
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{MONTH}="):
            out[name.split("=", 1)[1]] = frozenset(
                s.getPath().getName() for s in fs.listStatus(st.getPath())
                if not s.getPath().getName().startswith(("_", ".")))
    return out


def read_zone(spark: SparkSession, zone_root: str, schema: T.StructType) -> DataFrame:
    """Read all months of a zone with a known schema; ``month`` comes from the directories."""
    full = with_month(schema)
    return (spark.read.schema(full).option("basePath", zone_root).parquet(zone_root)
            .select(*[F.col(f.name) for f in full.fields]))


def read_month(spark: SparkSession, zone_root: str, month: str,
               schema: T.StructType) -> DataFrame:
    """Read one month of a zone; the month filter prunes every other directory."""
    return read_zone(spark, zone_root, schema).where(F.col(MONTH) == check_month(month))


def zone_months(spark: SparkSession, zone_root: str, nonempty: bool = False) -> list[str]:
    """Month labels present as directories of a zone, from a file listing (no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(zone_root)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{MONTH}="):
            label = name.split("=", 1)[1]
            if nonempty:
                files = [s for s in fs.listStatus(st.getPath())
                         if s.getPath().getName().endswith(".parquet") and s.getLen() > 0]
                if not files:
                    continue
            out.append(label)
    return sorted(out)
