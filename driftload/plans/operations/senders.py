"""Monitor source freshness, since a file-triggered load cannot detect that files have stopped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, expr, lag

from driftload.functions.paths import folder
from driftload.sources.warehouse import Warehouse
from driftload.staff import FILE_SUFFIX


def silent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing folder's delivery frequency and the days since its last file.

    ``days_silent`` is measured up to the latest landing date across all folders. A folder is
    ``overdue`` if that exceeds its longest previous gap between deliveries.
    """
    # With one row per folder per day, window partitions stay small regardless of the file count.
    previous_delivery_day = lag("day").over(Window.partitionBy("folder").orderBy("day"))
    landed = (
        Warehouse(spark, data_dir)
        .read("landing_files")
        .where(col("path").endswith(FILE_SUFFIX))
        .select(
            folder("path").alias("folder"), col("modified_at").cast("date").alias("day")
        )
    )
    return (
        landed.groupBy("folder", "day")
        .count()
        .withColumn("pause", datediff("day", previous_delivery_day).cast("bigint"))
        .groupBy("folder")
        .agg(
            F.sum("count").alias("file_count"),
            F.max("day").alias("last_day"),
            avg("pause").alias("mean_pause_days"),
            F.max("pause").alias("longest_pause_days"),
        )
        .withColumn(
            "days_silent", datediff(landed.agg(F.max("day")).scalar(), "last_day")
        )
        .withColumn("overdue", expr("(days_silent > longest_pause_days) IS TRUE"))
    )
