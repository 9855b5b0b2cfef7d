"""Reports that run a single operator over a full table with its default settings.

Most reports read from a corpus directory. The ``*_report`` functions take DataFrames instead,
because their inputs have no fixed location in that directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from linkloom.llm import mixing
from linkloom.llm.archive_reader import read_archives
from linkloom.llm.archive_writer import write_archives
from linkloom.llm.chat_template import INSTRUCTION_TEMPLATE, format_chats, masked_texts
from linkloom.llm.decontamination import mark_contamination
from linkloom.llm.digests import list_digests
from linkloom.llm.embedding_dedup import mark_similar_vectors
from linkloom.llm.frames import self_contained
from linkloom.llm.html_extraction import extract_main_text, train_extractor
from linkloom.llm.line_dedup import dedup_lines
from linkloom.llm.near_dedup import mark_near_duplicates
from linkloom.llm.prefix_trie import build_prefix_trie
from linkloom.llm.substring_dedup import PASSAGE_WORDS, dedup_substrings
from linkloom.llm.tables import read_table
from linkloom.llm.token_alignment import TokenAligner
from linkloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from linkloom.llm.url_filter import filter_urls
from linkloom.llm.vocabularies import Vocabulary
from linkloom.llm.words import word_count
from linkloom.scratch import materialize, new_scratch_path

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

# File names of the two tokenizers to align.
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def _texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return a predicate for the 25% of IDs whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, tables, "labels").filter(~_is_held_out())
    return train_toxicity(_texts(spark, tables), labels)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was ``held_out`` from training."""
    scored = score_toxicity(_texts(spark, tables), toxicity_model(spark, tables))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it matches."""
    marked = mark_contamination(
        _texts(spark, tables), read_table(spark, tables, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    cleaned = dedup_lines(_texts(spark, tables))
    return cleaned.select(
        "doc_id", "text", size("removed_lines").cast("bigint").alias("n_removed")
    )


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's coverage by duplicate 400-byte substrings and a digest of the rest.

    ``n_passages`` counts duplicate passages of over 50 words, which may be shorter than 400 bytes.
    ``has_repeats`` flags documents with either kind of duplicate, and ``text`` has both removed.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    spans = col("removed_spans")
    n_removed = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, x: acc + x.end - x.start
    )
    return dedup_substrings(_texts(spark, tables), min_words=PASSAGE_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size(spans).cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        size("passage_spans").cast("bigint").alias("n_passages"),
        (size(spans) + size("passage_spans") > 0).alias("has_repeats"),
        col("clean_text").alias("text"),
    )


def minhash_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return mark_near_duplicates(_texts(spark, tables)).drop("text")


def embedding_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Report each vector's neighbor count and cluster, and flag the one to keep."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return mark_similar_vectors(vectors).drop("embedding")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many words each document contributes to a mix weighted by ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, tables, "documents")
    derived_cols = word_count().alias("size"), xxhash64("doc_id", "text").alias(
        "digest"
    )
    sizes = materialize(docs.select("doc_id", "source", *derived_cols))
    weights = mixing.cyclic_weights(sizes, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(sizes, weights, size=col("size"), identified_by=["digest"])
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def main_text_report(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Extract each page's main text using a model trained on ``labelled_pages``."""
    extracted = extract_main_text(pages, train_extractor(labelled_pages))
    n_chars = length("text").cast("bigint")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def url_report(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """Report whether each page was blocked at fetch time and which of the ``rules`` applied."""
    return filter_urls(captures.select("page_id", "url", "fetched_at"), rules)


def chat_report(records: DataFrame) -> DataFrame:
    """Report digests of the turns and masked text parsed from each formatted conversation.

    The digests use only the formatted text, so they verify that the template is lossless.
    """
    masked = transform(
        masked_texts("formatted", "loss_spans"), INSTRUCTION_TEMPLATE.unescape
    )
    parsed = format_chats(records).withColumns(
        {
            "turns": INSTRUCTION_TEMPLATE.parse("formatted"),
            "loss": array_join(masked, ""),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "layout",
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Report each prefix trie node with a digest of the IDs of conversations ending at it."""
    nodes, terminal_nodes = build_prefix_trie(turns, conversations)
    digests = list_digests(terminal_nodes, "node", "conv_id", "ends_sha256")
    return nodes.join(digests, "node", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_tokens",
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives and report the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


@self_contained
def alignment_report(docs: DataFrame, aligner: TokenAligner) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency."""
    count_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    digest = when(col("groups") != "", sha2("groups", 256)).otherwise("")
    aligned = materialize(
        aligner.align(docs)
        .withColumns(
            {name: size(source).cast("bigint") for name, source in count_cols.items()}
        )
        .select(
            "doc_id",
            "a_ids",
            "b_ids",
            *count_cols,
            "n_links",
            digest.alias("groups_sha256"),
        )
    )
    scored = aligner.score_links(aligned, aligner.count_links(aligned))
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def token_alignment(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Run ``alignment_report`` with the two files in ``tokenizers`` (default ``TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizers or os.environ["TOKENIZER_DIR"]
    aligner = TokenAligner(
        Vocabulary.byte_level(os.path.join(tokenizer_dir, BYTE_LEVEL_FILE)),
        Vocabulary.sentence_piece(os.path.join(tokenizer_dir, PIECE_FILE)),
    )
    return alignment_report(_texts(spark, tables), aligner)
