"""Staging monthly trip files continuously as they land in a folder.

Each landed file is one month in the first layout. Every micro-batch is checked against the
18-column contract, staged with the same plan as the batch job, and written into the staged zone
replacing exactly the months it carries. The stream's checkpoint records which files were
processed, so a restart neither skips nor repeats a file, and a replayed batch rewrites the same
months with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.plans.staging import stage
from hackney.presets import MONTH, RAW_CONTRACT
from hackney.session import ensure_utc
from hackney.sources.contracts import require_schema
from hackney.sources.tables import write_months
from hackney.streaming.meter import run_available

LANDED_SCHEMA = T.StructType(RAW_CONTRACT.fields + [T.StructField(MONTH, T.StringType(), True)])


def landed_files(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """Monthly trip files landing in a folder, read as a stream with the contract schema plus
    the month label. The contract is checked against each file's footer when it is staged."""
    ensure_utc(spark)
    return (spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def stage_batches(staged_root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink staging each micro-batch and replacing the months it holds."""
    def write(batch: DataFrame, batch_id: int) -> None:
        files = [r[0] for r in batch.select(F.input_file_name()).distinct().collect()]
        spark = batch.sparkSession
        for f in files:
            require_schema(spark.read.parquet(f), RAW_CONTRACT, label=f, ignore=(MONTH,))
        months = sorted(r[0] for r in batch.select(MONTH).distinct().collect())
        write_months(stage(batch), staged_root, months)
    return write


def stage_landing(spark: SparkSession, landing: str, staged_root: str, checkpoint: str,
                  files_per_batch: int = 8) -> None:
    """Stage every file that has landed and not yet been staged, then stop."""
    stream = landed_files(spark, landing, files_per_batch)
    run_available(stream.writeStream.foreachBatch(stage_batches(staged_root)), checkpoint)
