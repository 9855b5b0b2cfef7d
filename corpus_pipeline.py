"""Five-stage pipeline that turns raw documents into a training mix.

Each stage reads the output of the previous one. All but the last return the ``documents`` schema;
the last returns one row per sampled copy of a document. ``sf_dir`` is a directory containing the
Parquet tables ``documents``, ``labels`` and ``benchmark``.

Every stage passes extra columns through unchanged, whatever their names, and returns an empty
result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkloom.llm import mixing
from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.frames import self_contained
from linkloom.llm.line_dedup import drop_repeated_lines
from linkloom.llm.near_dedup import drop_near_duplicates
from linkloom.llm.queries import SOURCE_WEIGHTS, toxicity_model
from linkloom.llm.tables import read_table
from linkloom.llm.toxicity import drop_toxic
from linkloom.scratch import materialize, scope
from linkloom.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Classification uses the full text and no other column. Null text is scored as an empty string,
    and duplicate rows are either all kept or all dropped.
    """
    # Running the filter eagerly reuses the other stages' Python workers instead of starting more.
    return self_contained(drop_toxic)(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines within edit distance 1, keeping the first occurrence.

    Lines are compared in full regardless of length, and documents that lose every line are dropped.
    Null and blank texts are kept. Null ids sort last, ties on id are broken by text hash, and
    duplicate rows count as one document. ``n_chars`` is recomputed.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Line deduplication has already removed the lines a near-duplicate shares with its original, so
    each document is compared using both its current text and its full text from ``documents``.

    Null and blank texts are kept. Null ids sort last, ties on id are broken by text hash, and
    duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, earlier=read_table(spark, sf_dir, "documents"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, regardless of position or text length.

    Null and empty texts are kept, ids are ignored, and duplicate rows are either all kept or all
    dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source reaches its target share of the word count.

    Adds ``copies`` and ``copy_no``, skipping either if that column already exists. A null source is
    treated as a separate source, and null or empty text counts as zero words. Long documents are
    never split, and duplicate rows get the same number of copies.
    """
    existing_cols = {name.lower() for name in docs.columns}
    new_cols = [name for name in ("copies", "copy_no") if name not in existing_cols]
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), new_cols
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="folder to write the mix to; it must not exist yet"
    )
    args, spark = parser.parse_args(), get_session()
    with scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
