"""Daily summary operators: per date and part of day metrics, and their sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.functions import day_part_rank


def daily_metrics(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per group of ``keys`` (default date and part of day): mean fare, total passengers, trip
    count and mean great-circle distance.

    Means and sums skip NULL; a NaN makes a mean NaN. Spark aggregates partially before the
    shuffle, so a hot group costs one partial row per task, not its rows.
    """
    keys = keys or ["pickup_date", "time_bin"]
    return df.groupBy(*keys).agg(
        F.avg("fare_amt").alias("avg_fare"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("haversine_distance").alias("avg_distance"),
    )


def day_part_sort(df: DataFrame, date: str = "pickup_date", part: str = "time_bin") -> DataFrame:
    """Global ascending sort by date (NULL first), then morning, afternoon, evening, other."""
    return df.orderBy(F.col(date).asc_nulls_first(), day_part_rank(part).asc())


def with_day_part_rank(df: DataFrame, group: list[str], date: str = "pickup_date",
                       part: str = "time_bin", out: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in day-part sort order within ``group``.

    Used on summaries, whose groups hold a few rows per day, so each window stays small.
    """
    w = Window.partitionBy(*group).orderBy(F.col(date).asc_nulls_first(),
                                           day_part_rank(part).asc())
    return df.withColumn(out, F.row_number().over(w).cast("bigint"))
