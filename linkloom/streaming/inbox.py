"""Read an inbox directory as a stream, and replay stored tables through it.

An inbox has one directory of Parquet files per table, such as ``<inbox>/crawl_records``. All new
files at trigger time form one micro-batch, so producers should write only complete batches.
"""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkloom import scratch
from linkloom.sources import folders
from linkloom.sources.snapshots import write_table
from linkloom.sources.tables import SCHEMAS, Tables

NUM_MICRO_BATCHES = 3


def read_inbox(spark: SparkSession, inbox_dir: str, table_name: str) -> DataFrame:
    """Return a streaming DataFrame that reads a table's inbox directory recursively."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.parquet(f"{inbox_dir}/{table_name}", recursiveFileLookup=True)


def consume(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID.

    Returns once all available data is processed, or runs indefinitely given a ``trigger_interval``
    such as '10 minutes'. The checkpoint is stored in ``<output_dir>/progress``. After a restart, an
    unfinished micro-batch is reprocessed with the same ID and rows.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch_in_scope).trigger(
        **trigger
    )
    query = writer.option("checkpointLocation", f"{output_dir}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    tables: Tables,
    output_dir: str,
    *table_names: str,
    num_micro_batches: int = NUM_MICRO_BATCHES,
) -> Iterator[str]:
    """Write stored tables to ``<output_dir>/inbox`` in ``batch_no`` order to backfill a job.

    Each micro-batch covers a range of complete source batches; ranges already written are skipped.
    Yields the inbox path after each micro-batch so the caller can run the job, which resumes from
    its checkpoint as it would under a scheduler.
    """
    inbox_dir = f"{output_dir}/inbox"
    batch_numbers = reduce(
        DataFrame.union, (tables[name].select("batch_no") for name in table_names)
    )
    min_batch, max_batch = (
        batch_numbers.agg(F.min("batch_no"), F.max("batch_no")).fillna(0).first()
    )
    step = (max_batch - min_batch) // num_micro_batches + 1
    for start in range(min_batch, max_batch + 1, step):
        paths = {name: f"{inbox_dir}/{name}/from-batch-{start}" for name in table_names}
        missing = [
            name
            for name in table_names
            if not folders.is_complete(tables.spark, paths[name])
        ]
        for name in missing:
            in_range = col("batch_no").between(start, start + step - 1)
            write_table(tables[name].filter(in_range), paths[name])
        if missing or start + step > max_batch:
            yield inbox_dir
