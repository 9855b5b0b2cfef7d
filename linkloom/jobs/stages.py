"""Track the completed stages of a long-running job so that a restart can skip them."""

import hashlib
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from linkloom.sources import folders
from linkloom.sources.snapshots import write_table

log = logging.getLogger(__name__)


def fingerprint(
    spark: SparkSession, input_paths: Iterable[str], params: Iterable[object]
) -> str:
    """Hash a run's parameters and the paths, sizes and modification times of its input files."""
    files = spark.read.format("binaryFile").load(list(input_paths))
    files_hash = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr([files_hash, *params]).encode()).hexdigest()[:16]


class StageRunner:
    """Runs the stages of a job, each of which writes one directory under ``output``."""

    def __init__(self, spark: SparkSession, output: str, run_id: str):
        self._spark = spark
        self._output = output
        self._marker = f"_FINISHED_{run_id}"

    def run(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with the stage's directory unless already complete; return the path.

        The completion marker is inside the directory, so overwriting the directory also removes it.
        """
        stage_dir = f"{self._output}/{name}"
        marker_path = f"{stage_dir}/{self._marker}"
        if folders.exists(self._spark, marker_path):
            log.info("Stage %s is already finished", name)
        else:
            log.info("Running stage %s", name)
            write_fn(stage_dir)
            folders.touch(self._spark, marker_path)
        return stage_dir

    def table(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage that writes a Parquet table, and read the table back."""
        return self._spark.read.parquet(
            self.run(name, lambda path: write_table(build_df(), path))
        )
