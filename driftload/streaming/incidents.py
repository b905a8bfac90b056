"""Group the failures of each flow into incidents, so that one bad file raises one alert."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    lit,
    make_dt_interval,
    when,
)

from driftload.functions.times import epoch_micros, timestamp_literal
from driftload.operators.skew import join_lookup
from driftload.sources.warehouse import Warehouse
from driftload.staff import TASK_EVENTS_SCHEMA, task_flow
from driftload.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    read_or_empty,
    run_stream,
)

SESSION_GAP = timedelta(hours=2)

_INCIDENT_SCHEMA = """flow string, first_at timestamp_ntz, last_at timestamp_ntz,
    event_count bigint, failures bigint, run_count bigint"""


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    session_gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessionize each flow's failures into ``incidents``, split by gaps of ``session_gap`` or more.

    The failure events are also stored in ``failure_reports``. Each batch recomputes only the
    incidents it can affect, so a late event can extend an incident or merge two.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    events = warehouse.output("failure_reports")
    incidents = warehouse.keyed_output("incidents", ["flow"])
    failures = (
        warehouse.stream("task_events", TASK_EVENTS_SCHEMA, pace.files_per_batch)
        .where("state IN ('failed', 'retry')")
        .select(task_flow().alias("flow"), "event_id", "run_id", "state", "logged_at")
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        events.append(batch, batch_label)
        existing = incidents.read_if_exists(without=batch_label)
        if existing is None:
            incidents.put(sessionize_failures(events.read(), session_gap), batch_label)
        elif not (new_events := events.read_last_write()).isEmpty():
            incidents.put(
                _update_incidents(existing, events.read(), new_events, session_gap),
                batch_label,
            )

    run_stream(failures, write_batch, warehouse.output_path("incidents_progress"), pace)
    return read_or_empty(incidents, _INCIDENT_SCHEMA)


def sessionize_failures(events: DataFrame, session_gap: timedelta) -> DataFrame:
    """Group failure events into incidents.

    Events are assigned to time buckets of width ``session_gap``, so all of a flow's events in one
    bucket belong to the same incident. Only buckets are sorted, which keeps each window partition
    small no matter how often a flow fails.
    """
    bucket = floor(
        epoch_micros(col("logged_at")) / (session_gap // timedelta(microseconds=1))
    )
    bucketed = events.withColumn("slot", bucket)
    window = Window.partitionBy("flow").orderBy("slot")
    is_same_session = col("opens") < lag("closes").over(window) + _to_interval(
        session_gap
    )
    session_starts = (
        bucketed.groupBy("flow", "slot")
        .agg(F.min("logged_at").alias("opens"), F.max("logged_at").alias("closes"))
        .withColumn("starts", when(is_same_session, None).otherwise(col("opens")))
        .select("flow", "slot", F.max("starts").over(window).alias("first_at"))
    )
    return (
        join_lookup(bucketed, session_starts, ["flow", "slot"])
        .distinct()
        .groupBy("flow", "first_at")
        .agg(
            F.max("logged_at").alias("last_at"),
            count("*").alias("event_count"),
            count_if(col("state") == "failed").alias("failures"),
            count_distinct("run_id").alias("run_count"),
        )
    )


def _update_incidents(
    incidents: DataFrame,
    events: DataFrame,
    new_events: DataFrame,
    session_gap: timedelta,
) -> DataFrame:
    """Return all incidents for the flows in ``new_events``, which ``events`` must already include."""
    earliest = new_events.groupBy("flow").agg(F.min("logged_at").alias("since"))
    is_reopened = col("since") < col("last_at") + _to_interval(session_gap)
    flagged = join_lookup(incidents, earliest, ["flow"]).withColumn(
        "reopened", is_reopened
    )
    reopened = flagged.where("reopened").selectExpr("flow", "first_at AS since")
    cutoffs = (
        earliest.union(reopened).groupBy("flow").agg(F.min("since").alias("since"))
    )
    # Filter on the earliest cutoff as a literal so that predicate pushdown can skip older files.
    recent = events.where(
        col("logged_at") >= timestamp_literal(cutoffs.agg(F.min("since")).first()[0])
    )
    affected = (
        join_lookup(recent, cutoffs, ["flow"]).where("logged_at >= since").drop("since")
    )
    unchanged = flagged.where("NOT reopened").select(*incidents.columns)
    return unchanged.unionByName(sessionize_failures(affected, session_gap))


def _to_interval(duration: timedelta) -> Column:
    return make_dt_interval(secs=lit(duration.total_seconds()))
