"""Upsert rows by key using delete and insert.

A key has multiple rows on both sides, one per array element, so a merge deletes all of a key's rows
and inserts the new ones instead of matching row to row. Multiple deliveries are applied at once:
each key's latest delivery is found with a pre-aggregated max rather than a window over the key.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from driftload.functions.expressions import quoted
from driftload.operators.reconcile import OnConflict, reconcile_schemas
from driftload.operators.skew import join_lookup
from driftload.sources.scratch import stage

# How to handle rows with a null in any key column:
# "replace": every delivery deletes them, so only those from the latest delivery overall remain;
# "keep": they replace nothing and are never replaced;
# "drop": they are filtered out.
NullKeyPolicy = Literal["replace", "keep", "drop"]


def upsert(
    stored: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    unkeyed: NullKeyPolicy = "replace",
    on_conflict: OnConflict = "widen",
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by key, reconciling columns and types.

    ``incoming`` is one delivery, or several if ``order_by`` names the columns that identify and
    order them; the result then equals applying them in order. ``stored`` is None for a new table.
    """
    if stored is not None:
        stored, incoming = reconcile_schemas(stored, incoming, on_conflict)
    latest = LatestDeliveries(incoming, key, order_by, unkeyed)
    inserts = latest.winning(incoming)
    return inserts if stored is None else latest.untouched(stored).unionByName(inserts)


def get_latest_rows(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    unkeyed: NullKeyPolicy = "drop",
) -> DataFrame:
    """Return all rows with the greatest ``order_by`` value for each key. Nulls rank lowest."""
    return LatestDeliveries(df, key, order_by, unkeyed).winning(df)


def patch(
    stored: DataFrame, updates: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply partial updates, setting each field to its latest non-null value per key.

    The fields are all columns of ``updates`` except ``key`` and ``order_by``. Each new key is
    inserted as one row. Rows with a null key are ignored. Columns and types are reconciled.
    """
    fields = [name for name in updates.columns if name not in (*key, *order_by)]
    latest_values = (
        max_by(quoted(name), when(quoted(name).isNotNull(), struct(*order_by))).alias(
            name
        )
        for name in fields
    )
    patches = updates.dropna(subset=list(key)).groupBy(*key).agg(*latest_values)
    stored, patches = reconcile_schemas(stored, stage(patches))
    patch_structs = patches.select(*key, struct(*map(quoted, fields)).alias("_patch"))
    patched = join_lookup(stored, patch_structs, key, "left").withColumns(
        {name: coalesce(col("_patch")[name], quoted(name)) for name in fields}
    )
    inserts = patches.join(stored.select(*key).distinct(), list(key), "left_anti")
    return (
        patched.drop("_patch").unionByName(inserts).select(*map(quoted, stored.columns))
    )


def compute_net_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff old against new, returning rows to ``insert`` or ``delete`` with a ``copies`` count."""
    signed = new.withColumn("_sign", lit(1)).unionByName(
        old.withColumn("_sign", lit(-1))
    )
    net_count = col("_surplus")
    return (
        signed.groupBy(*map(quoted, new.columns))
        .agg(F.sum("_sign").alias("_surplus"))
        .where(net_count != 0)
        .withColumn("change", when(net_count > 0, "insert").otherwise("delete"))
        .withColumn("copies", F.abs(net_count))
        .drop("_surplus")
    )


class LatestDeliveries:
    """A lookup of the latest delivery for each key in ``incoming``.

    Both the delete and insert sides of a merge use it. Keeping it separate from the rows lets a job
    deduplicate records while they are still nested and flatten only the latest. With ``staged``,
    the lookup is eagerly materialized once, which suits a merge written within a workspace; most
    superseded rows are then filtered out at read time, before any shuffle.
    """

    def __init__(
        self,
        incoming: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        unkeyed: NullKeyPolicy = "replace",
        staged: bool = False,
    ):
        if unkeyed not in ("replace", "keep", "drop"):
            raise ValueError(f"Rows without a key cannot be handled by {unkeyed!r}.")
        self._key = list(key)
        self._order = list(order_by)
        self._unkeyed = unkeyed
        max_delivery = F.max("_delivery").alias("_delivery")
        latest_per_key = (
            self._with_delivery(self._with_key(incoming))
            .groupBy("_key")
            .agg(max_delivery)
        )
        self._is_staged, self._is_empty = staged, None
        if staged and unkeyed == "replace" and self._order:
            self._last = self._staged_with_very_last(latest_per_key)
        elif unkeyed == "replace":
            # Map the null key to the latest delivery across all keys.
            key_and_null = explode(array("_key", lit(None)))
            self._last = (
                latest_per_key.withColumn("_key", key_and_null)
                .groupBy("_key")
                .agg(max_delivery)
            )
        else:
            self._last = (stage(latest_per_key) if staged else latest_per_key).where(
                "_key IS NOT NULL"
            )

    def exist(self) -> bool:
        """Check if there are any keys to upsert."""
        return not (self._last.isEmpty() if self._is_empty is None else self._is_empty)

    def winning(
        self, incoming: DataFrame, sampled: DataFrame | None = None
    ) -> DataFrame:
        """Return the incoming rows that belong to the latest delivery of their key.

        If given, ``sampled`` is a cheaper source of the key and order columns for finding hot keys.
        """
        keyed = self._with_delivery(self._with_key(incoming))
        if not self._order:
            latest = (
                keyed.where("_key IS NOT NULL") if self._unkeyed == "drop" else keyed
            )
        else:
            sampled = (
                keyed
                if sampled is None
                else self._with_delivery(self._with_key(sampled))
            )
            latest = self._join(keyed, ["_key", "_delivery"], "left_semi", sampled)
            if self._unkeyed == "keep":
                latest = latest.unionByName(keyed.where("_key IS NULL"))
        return latest.drop("_key", "_delivery")

    def untouched(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows that are not replaced by any delivery."""
        keyed = self._with_key(stored)
        if self._unkeyed == "drop":
            keyed = keyed.where("_key IS NOT NULL")
        return self._join(keyed, ["_key"], "left_anti").drop("_key")

    def replaced(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows that are replaced by a delivery."""
        return self._join(self._with_key(stored), ["_key"], "left_semi").drop("_key")

    def _staged_with_very_last(self, latest_per_key: DataFrame) -> DataFrame:
        """Stage the lookup and map the null key to the latest delivery observed on write."""
        observation = Observation()
        key_hash = xxhash64("_key", "_delivery")
        staged = stage(
            latest_per_key.observe(
                observation, max_by(key_hash, "_delivery").alias("hash")
            )
        )
        latest_hash = observation.get.get("hash")
        self._is_empty = latest_hash is None
        is_latest = key_hash == latest_hash
        keys = when(is_latest, array("_key", lit(None))).otherwise(array("_key"))
        return staged.where(isnotnull("_key") | is_latest).withColumn(
            "_key", explode(keys)
        )

    def _join(
        self, df: DataFrame, on: list[str], how: str, sampled: DataFrame | None = None
    ) -> DataFrame:
        latest = self._last.select(*on)
        match_nulls = self._unkeyed == "replace"
        return join_lookup(
            df, latest, on, how, match_nulls, sift=self._is_staged, sampled=sampled
        )

    def _with_key(self, df: DataFrame) -> DataFrame:
        key_columns = [quoted(name) for name in self._key]
        if len(key_columns) == 1:
            return df.withColumn("_key", key_columns[0])
        all_non_null = reduce(and_, (column.isNotNull() for column in key_columns))
        return df.withColumn("_key", when(all_non_null, struct(*key_columns)))

    def _with_delivery(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_delivery", struct(*self._order) if self._order else lit(0)
        )
