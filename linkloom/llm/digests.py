"""Compute digests of sorted lists that may be too large to fit in a single row."""

import hashlib
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    monotonically_increasing_id,
    shiftright,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema

from linkloom.llm.arrays import Batches, batched
from linkloom.scratch import materialize

# Each list is sorted and concatenated in runs of at most 2**_RUN_BITS values.
_RUN_BITS = 10

_BATCH_ROWS = 10_000


def _hash_runs(batches: Batches, schema: pa.Schema) -> Batches:
    def iter_digests():
        runs = (run for batch in batches for run in batch.to_pylist())
        for key, group in groupby(runs, itemgetter("key")):
            digest = hashlib.sha256(next(group)["text"].encode())
            for run in group:
                digest.update(b"," + run["text"].encode())
            yield {"key": key, "text": digest.hexdigest()}

    for rows in batched(iter_digests(), lambda row: 1, _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(rows, schema)


def list_digests(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the SHA-256 of each key's non-null values, sorted ascending and comma-separated.

    Sorting and concatenating a hot key's values is spread across many tasks. Hashing cannot be
    parallelized, so a single task then streams the sorted runs into the digest in constant memory.
    """
    run_id = shiftright(monotonically_increasing_id(), _RUN_BITS)
    # Materialize because range partition boundaries are sampled and would change on recomputation.
    partitioned = materialize(
        df.select(col(key_col).alias("key"), col(value_col).alias("value"))
        .dropna(subset="value")
        .repartitionByRange("key", "value")
        .sortWithinPartitions("key", "value")
        .withColumn("run", run_id)
    )
    sorted_values = sort_array(collect_list("value")).cast("array<string>")
    runs = (
        partitioned.groupBy("key", "run")
        .agg(array_join(sorted_values, ",").alias("text"))
        .repartition("key")
        .sortWithinPartitions("key", "run")
        .drop("run")
    )
    schema = to_arrow_schema(runs.schema)
    digests = runs.mapInArrow(lambda batches: _hash_runs(batches, schema), runs.schema)
    return digests.toDF(key_col, output_col)
