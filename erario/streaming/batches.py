"""Utilities for writing a stream to a store with exactly-once micro-batch semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import files
from erario.scratch import new_scratch_path
from erario.sources.exports import read_table
from erario.sources.store import Store, Transaction
from erario.tables import Table

NUM_REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession, folder: str, table: Table, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the table's declared schema."""
    return (
        spark.readStream.schema(table.schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(folder)
    )


def run_stream_to_store(
    stream: DataFrame,
    store: Store,
    query_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Process each available micro-batch in its own transaction, then stop.

    Spark replays a batch if the query stopped before checkpointing it as complete. The batch ID is
    therefore committed with the batch's output, and replayed batches are skipped. The checkpoint is
    located inside the store so that the two cannot be separated.
    """
    marker_key = f"stream/{query_name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().marks.get(marker_key, -1):
            # A stateful query only persists its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as transaction:
            process_batch(transaction, batch_df)
            transaction.marks[marker_key] = batch_id

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_once)
        .trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=f"{store.root}/_checkpoints/{query_name}"
    ).awaitTermination()


def replay_table(
    spark: SparkSession, data_dir: str, table: Table, job: Callable[[DataFrame], None]
) -> None:
    """Replay a recorded table in batches, running the streaming job after each batch lands.

    Rows are assigned to batches by key hash, so each batch mixes older and newer records. Each batch is
    written with a separate scan, because a partitioned write would sort full responses in memory in every task.
    """
    staging_dir = new_scratch_path(spark, "deliveries")
    landing_dir = files.create_folder(spark, new_scratch_path(spark, "landing"))
    df = read_table(spark, data_dir, table)
    batch_id_col = F.pmod(F.xxhash64(*table.key), NUM_REPLAY_BATCHES)
    for (batch_id,) in sorted(df.select(batch_id_col).distinct().collect()):
        df.filter(batch_id_col == batch_id).write.parquet(f"{staging_dir}/{batch_id}")
        files.move(spark, f"{staging_dir}/{batch_id}", f"{landing_dir}/{batch_id}")
        job(read_stream(spark, landing_dir, table))
