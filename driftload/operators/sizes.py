"""DataFrame size and parallelism estimates for choosing between execution plans."""

from pyspark.sql import DataFrame, SparkSession


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: one per core, or the shuffle partition count if set higher."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    return max(
        int(setting) if setting.isdigit() else 0, spark.sparkContext.defaultParallelism
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate, based on file sizes and very large if those are unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are under ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files and tables, excluding those of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < default_size)
