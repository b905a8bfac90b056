"""Write streams to tables idempotently, so a batch replayed after a restart is applied once."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from driftload.session import configured
from driftload.sources.store import Table

# Without a watermark, state grows with the number of keys, so keep it on disk and off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per batch. Defaults to all available files.
        poll_every: Keep running and poll for input at this interval, such as ``"10 seconds"``. By
            default, the stream stops once it has caught up.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None


CATCH_UP = TriggerConfig()


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    pace: TriggerConfig = CATCH_UP,
    output_mode: str = "append",
    until_drained: bool = False,
) -> None:
    """Call ``write_batch`` with each micro-batch and a label that is stable across replays.

    A stream has caught up once it has processed the input available at startup. With
    ``until_drained``, it instead runs until the source is exhausted or ``write_batch`` returns 0 to
    signal that there was nothing to process.
    """
    spark = stream.sparkSession
    should_drain = until_drained and not pace.poll_every
    stop_event = Event()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if stop_event.is_set():
            return
        if write_batch(batch, f"batch-{batch_id}") == 0 and should_drain:
            stop_event.set()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    if pace.poll_every:
        writer = writer.trigger(processingTime=pace.poll_every)
    elif not until_drained:
        writer = writer.trigger(availableNow=True)
    defaults = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    # A query retains the configuration it was started with.
    with configured(spark, defaults):
        query = writer.start()
    with ThreadPoolExecutor(max_workers=1) as pool:
        try:
            future = pool.submit(
                query.processAllAvailable if should_drain else query.awaitTermination
            )
            future.add_done_callback(lambda _: stop_event.set())
            stop_event.wait()
        finally:
            query.stop()
    future.result()


def read_or_empty(table: Table, schema: StructType | str) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no batch has created it yet."""
    df = table.read_if_exists()
    return table.spark.createDataFrame([], schema) if df is None else df
