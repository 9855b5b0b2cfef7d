"""Read the Parquet tables of a training corpus, each stored as ``<folder>/<name>.parquet``.

============= ==========================================================
documents     ``doc_id, text, lang, source, n_chars``
labels        ``doc_id, quality, toxic``: 0/1 labels for a subset of documents
benchmark     ``item_id, text``: evaluation items that must be excluded from training
embeddings    ``vec_id, embedding``
pages         ``page_id, url, html``
conversations ``conv_id, turn, role, text``: one row per turn
============= ==========================================================
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of table ``name`` from the corpus in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
