"""Session helpers.

All timestamps in this engine are UTC instants and all timestamp text without a zone means UTC,
so every job runs with the session time zone set to UTC. Work folders for written zones and
streaming checkpoints live under the shared folder that the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "hackney", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  advisory_partition_bytes: int = 256 * 1024 * 1024) -> SparkSession:
    """Create or reuse a session configured for the trip jobs.

    Adaptive execution stays on so Spark coalesces small shuffle partitions toward
    ``advisory_partition_bytes`` and splits skewed ones at run time; on a large cluster set
    ``shuffle_partitions`` high (thousands) and let it coalesce. Streaming state lives in
    RocksDB, which keeps billions of message ids on local disk with checkpointed changes rather
    than in executor memory. The UI is off: batch jobs need no web server.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(advisory_partition_bytes))
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone of every instant this engine reads."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Return the shared work folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since a machine-local folder is not visible to
    other executors. In local mode, where it may be unset, a fresh folder is created and
    registered as the checkpoint folder for the rest of the session.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir or None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="run-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return bool(path.getFileSystem(conf).exists(path))


def is_folder(spark: SparkSession, uri: str) -> bool:
    """Whether a path is a folder, through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return bool(path.getFileSystem(conf).getFileStatus(path).isDirectory())


def folder_names(spark: SparkSession, uri: str) -> list[str]:
    """Sorted names of what a folder holds, through Hadoop's file system; none if it is absent."""
    if not path_exists(spark, uri):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().getName() for found in fs.listStatus(path))


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small marker file (such as a completion record) through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    out = path.getFileSystem(conf).create(path, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def replace_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small file, then move it to ``uri`` in one step, replacing the one before."""
    draft = f"{uri.rsplit('/', 2)[0]}/drafts/{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = hadoop.Path(uri)
    path.getFileSystem(conf).mkdirs(path.getParent())
    full = path.getFileSystem(conf).makeQualified(path)
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(full.toUri(), conf).rename(hadoop.Path(draft), full, replace)
