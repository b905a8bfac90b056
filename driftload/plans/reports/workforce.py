"""Pay and headcount reports. Employees span multiple rows, and currencies are never combined."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    expr,
    grouping,
    lead,
    lit,
    lower,
    max_by,
    struct,
    trunc,
    try_divide,
    upper,
    when,
)

from driftload.functions.expressions import finite_or_null
from driftload.functions.times import utc_time
from driftload.sources.warehouse import Warehouse
from driftload.staff import RECORD_ORDER

_PAY_COMPONENTS = ("base", "bonus", "benefits")


def pay_components_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot pay into base, bonus, benefits and other columns per employee and currency."""
    pay_type = lower("type")
    component = when(pay_type.isin(*_PAY_COMPONENTS), pay_type).otherwise("other")
    component_sums = (
        expr(f"sum(if(component = '{name}', value, 0))").alias(name)
        for name in (*_PAY_COMPONENTS, "other")
    )
    return (
        Warehouse(spark, data_dir)
        .read("employees")
        .where("id IS NOT NULL AND currency IS NOT NULL AND value IS NOT NULL")
        .withColumns({"component": component, "currency": upper("currency")})
        .groupBy("id", "currency")
        .agg(
            *component_sums,
            F.sum("value").alias("total"),
            count("*").alias("pay_lines"),
        )
    )


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active employees' pay by currency, state and position, with currency subtotals."""
    group_cols = ["currency", "state", "position"]
    level = (
        when(grouping("state") == 1, "currency")
        .when(grouping("position") == 1, "state")
        .otherwise("position")
    )
    return (
        Warehouse(spark, data_dir)
        .read("employees")
        .where("currency IS NOT NULL AND value IS NOT NULL AND isdeleted IS NOT TRUE")
        .withColumn("currency", upper("currency"))
        .groupingSets([group_cols[:1], group_cols[:2], group_cols], *group_cols)
        .agg(
            level.alias("level"),
            F.sum("value").alias("total"),
            count("*").alias("pay_lines"),
            count_distinct("id").alias("headcount"),
        )
        .select("level", *group_cols, "total", "pay_lines", "headcount")
    )


def month_end_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and departed employees per position, using their latest record at month end."""
    records_df = Warehouse(spark, data_dir).read("employee_records")
    records_df = records_df.withColumn(
        "since", trunc(col("arrived_at").cast("date"), "month")
    )
    status = expr(
        "struct(nvl(attributes.position, '') AS position, isdeleted IS TRUE AS gone)"
    )
    # At most one row per employee and month reaches the window, so its partitions stay small.
    next_start = lead("since").over(Window.partitionBy("id").orderBy("since"))
    intervals_df = (
        records_df.where("id IS NOT NULL")
        .groupBy("id", "since")
        .agg(max_by(status, struct(*RECORD_ORDER)).alias("standing"))
        .withColumn("until", add_months(next_start, -1))
        .groupBy("standing", "since", "until")
        .count()
        .withColumn("until", coalesce("until", records_df.agg(F.max("since")).scalar()))
    )
    return (
        intervals_df.withColumn(
            "month", expr("explode(sequence(since, until, INTERVAL 1 MONTH))")
        )
        .groupBy("month", "standing.position")
        .agg(
            expr("sum(if(standing.gone, 0, count))").alias("headcount"),
            expr("sum(if(standing.gone, count, 0))").alias("departed"),
        )
    )


def hiring_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount, departures and mean satisfaction score per hire month.

    Missing or unparseable hire dates fall into the ``unknown`` cohort.
    """
    hire_month = date_format(utc_time(col("joinedon")).cast("date"), "yyyy-MM")
    score = finite_or_null(col("score"))
    return (
        Warehouse(spark, data_dir)
        .read("employees")
        .where("id IS NOT NULL")
        .withColumn("score", coalesce("satisfactionscore", "satisfactionscoe"))
        .select("id", "joinedon", "isdeleted", "score")
        .distinct()
        .groupBy(coalesce(hire_month, lit("unknown")).alias("cohort"), "id")
        .agg(
            bool_or("isdeleted").alias("gone"),
            F.sum(score).alias("score_sum"),
            count(score).alias("scores"),
        )
        .groupBy("cohort")
        .agg(
            count("*").alias("headcount"),
            count_if("gone").alias("departed"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
        )
    )
