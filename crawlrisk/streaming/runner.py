"""Shared streaming components: the fetch source, deduplication, and an exactly-once sink."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlrisk import schemas
from crawlrisk.session import (
    WIDE_TABLE_SETTINGS,
    default_settings,
    estimate_size_bytes,
    spread,
)
from crawlrisk.sources import storage
from crawlrisk.sources.outputs import StoredTable
from crawlrisk.sources.tables import Tables

# Every micro-batch scans the static tables, so process a backlog in a few large batches.
_BATCH_BYTES_PER_CORE = 1 << 30
# There is no watermark, so state is never evicted. RocksDB lets it grow beyond the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    With an `interval` such as '1 minute', the query polls for new files. Without one, it processes the available files
    and stops. Each batch is capped at `max_batch_bytes` (default: 1 GB per core) but always includes at least one file.
    """

    interval: str | None = None
    max_batch_bytes: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_fetch_stream(
    tables: Tables, trigger_config: TriggerConfig, repartition: bool = True
) -> DataFrame:
    """Read `page_snapshots` as a stream. Set `repartition` to distribute small batches across cores for parsing."""
    spark = tables.spark
    location = tables.location("page_snapshots")
    if storage.is_file(spark, location):
        # The file source requires a folder or a glob, so convert a single file path to a glob that matches only it.
        folder, _, name = location.rpartition("/")
        location = f"{folder or '.'}/{{{name}}}"
    schema = schemas.to_ddl(schemas.TABLES["page_snapshots"])
    input_bytes = estimate_size_bytes(spark.read.schema(schema).parquet(location))
    if input_bytes:
        schemas.require_columns(
            spark.read.parquet(location),
            schemas.TABLES["page_snapshots"],
            "page_snapshots",
        )
    max_bytes = (
        trigger_config.max_batch_bytes
        or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )
    fetches_df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(location)
    )
    return (
        spread(fetches_df, min(max_bytes, input_bytes)) if repartition else fetches_df
    )


def deduplicate_fetches(fetches_df: DataFrame) -> DataFrame:
    """Deduplicate the stream by `fetch_id` over its entire history, without a watermark."""

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["fetch_id"].to_numpy(), return_index=True)[1]
            )

    # Streaming deduplication has no map-side step, so every duplicate of a hot key would otherwise go to one task.
    return fetches_df.mapInArrow(
        deduplicate_arrow_batches, fetches_df.schema
    ).dropDuplicates(["fetch_id"])


def write_stream_to_table(
    table: StoredTable,
    stream_df: DataFrame,
    trigger_config: TriggerConfig,
    transform_batch: Callable[[DataFrame, int], DataFrame] | None = None,
    output_mode: str = "append",
) -> DataFrame:
    """Append each micro-batch to a table exactly once, and return the table when the query stops.

    `transform_batch` takes a batch and its row count and returns the rows to write. The batch ID is committed together
    with the rows, so a batch that Spark replays after a failure is skipped. The checkpoint is stored inside the
    table's folder, since neither is usable without the other.
    """
    transform_batch = transform_batch or (lambda batch_df, _: batch_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # count() also updates the state store, which is required even if the batch was already committed.
            n_rows = batch_df.count()
            current_version = table.current()
            if current_version is None or current_version.notes["batch_no"] < batch_id:
                table.append(transform_batch(batch_df, n_rows), batch_no=batch_id)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    # Each shuffle partition has its own state store, and adaptive query execution cannot coalesce them.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": table.spark.sparkContext.defaultParallelism
    }
    # The query copies the session configuration when it starts.
    with default_settings(
        table.spark, _STATE_SETTINGS | WIDE_TABLE_SETTINGS | shuffle_settings
    ):
        query = writer.start(checkpointLocation=f"{table.location}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return (
        table.read()
        if table.current()
        else transform_batch(table.spark.createDataFrame([], stream_df.schema), 0)
    )
