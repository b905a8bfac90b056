"""An append-only store of delivered rows, with a view of the latest delivery for each key.

The cost of an append scales with the delivery size, whereas a merge scales with the table size.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from driftload.functions.times import timestamp_literal
from driftload.operators.skew import join_lookup
from driftload.operators.upsert import get_latest_rows
from driftload.sources.store import Table


class DeliveryStore:
    """A table of deliveries partitioned by ``arrival_date``.

    ``delivery_cols`` identify and order deliveries; the first is the arrival timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        delivery_cols: Sequence[str],
    ):
        self._table = Table(spark, path, partition_by=["arrival_date"])
        self._key = list(key)
        self._delivery = list(delivery_cols)
        self._arrival = col(delivery_cols[0])

    def add(self, df: DataFrame) -> None:
        """Append complete deliveries, skipping any that are already stored."""
        incoming_df = df.withColumn("arrival_date", self._arrival.cast("date"))
        if self._table.exists():
            min_date, max_date = incoming_df.agg(
                F.min("arrival_date"), F.max("arrival_date")
            ).first()
            date_range_df = self.rows().where(
                col("arrival_date").between(min_date, max_date)
            )
            existing_df = date_range_df.select(*self._delivery).distinct()
            incoming_df = join_lookup(
                incoming_df, existing_df, self._delivery, "left_anti"
            )
        self._table.append(_rebalance_by_day(incoming_df))

    def rows(self) -> DataFrame:
        """Return all stored rows, including superseded ones."""
        return self._table.read()

    def current(self, as_of: datetime | None = None) -> DataFrame:
        """Return each key's latest delivery, with its stored delivery count as ``version_count``.

        Rows with a null key are excluded. If ``as_of`` is given, later arrivals are ignored.
        """
        df = self.rows() if as_of is None else self._up_to(self.rows(), as_of)
        latest_deliveries_df = (
            df.select(*self._key, struct(*self._delivery).alias("delivery"))
            .distinct()
            .groupBy(*self._key)
            .agg(F.max("delivery").alias("delivery"), count("*").alias("version_count"))
            .select(*self._key, "delivery.*", "version_count")
        )
        return join_lookup(df, latest_deliveries_df, [*self._key, *self._delivery])

    def compact(self, cutoff: datetime) -> None:
        """Remove rows superseded before ``cutoff``. Rows with a null key are retained.

        Reads as of the cutoff or later still return the same rows. The store switches to the
        compacted data only once the rewrite is complete.
        """
        df = self.rows()
        is_before_cutoff = self._arrival < timestamp_literal(cutoff)
        recent_df = df.where(
            (col("arrival_date") >= timestamp_literal(cutoff).cast("date"))
            & ~is_before_cutoff
        )
        older_df = self._up_to(df, cutoff).where(is_before_cutoff)
        compacted_df = get_latest_rows(
            older_df, self._key, self._delivery, unkeyed="keep"
        )
        self._table.replace(_rebalance_by_day(recent_df.unionByName(compacted_df)))

    def _up_to(self, df: DataFrame, as_of: datetime) -> DataFrame:
        """Filter to rows that arrived at or before ``as_of``, pruning later date partitions."""
        cutoff = timestamp_literal(as_of)
        return df.where(
            (col("arrival_date") <= cutoff.cast("date")) & (self._arrival <= cutoff)
        )


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by arrival date to avoid small files; Spark splits oversized partitions."""
    return df.hint("rebalance", "arrival_date")
