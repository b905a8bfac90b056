"""Spark session setup tuned for these jobs, which also run in any other classic session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each load compiles several hundred generated classes, which the next load reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column expression's Python call site makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults."""
    builder = SparkSession.builder.appName("driftload").config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return builder.getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def in_own_tasks(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a SQL setting only to tasks submitted by the current thread.

    An explicit session value would take precedence, so if one is set it is overridden as well.
    """
    sc = spark.sparkContext
    previous_value = spark.sparkContext.getLocalProperty(key)
    sc.setLocalProperty(key, value)
    try:
        with configured(
            spark, {} if spark.conf.get(key, None) is None else {key: value}
        ):
            yield
    finally:
        sc.setLocalProperty(key, previous_value)
