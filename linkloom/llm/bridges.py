"""Exact similarity search for texts that still belong to different groups.

Extends the prefix and positional filters of Xiao et al. (WWW 2008) from single texts to groups.
A text is joined to another group's members only if that group's best-case size and position pass
the filters. This avoids self-joins within large groups and comparisons between texts that share
only boilerplate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    first,
    least,
    log2,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from linkloom.llm.arrays import list_array
from linkloom.llm.shingle_sets import SimilarityConfig, hamming_distance
from linkloom.operators.skew import lookup, tiled_join
from linkloom.scratch import materialize, materialize_with_totals

# Texts in a region are processed in blocks of about this many shingles.
_BLOCK_SHINGLES = 200_000

# Number of 64-bit words in a shingle set's parity bitmap.
_PARITY_WORDS = 8

_COUNTS_SCHEMA = (
    "block long, token long, texts long, least_label long, greatest_label long"
)
_PREFIXES_SCHEMA = "token long, node long, label long, size long, rest long, shared long, parity array<long>"


def _flatten_shingles(
    docs: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of a block's shingles and the source row index of each."""
    shingle_sets = similarity.sets(docs["text"].combine_chunks())
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    return np.concatenate(shingle_sets).view(np.int64), rows


def _count_block_shingles(docs: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tokens, rows = _flatten_shingles(docs, similarity)
    postings = (
        docs.select(["block", "label"])
        .take(rows)
        .append_column("token", pa.array(tokens))
    )
    aggregations = [("label", "count"), ("label", "min"), ("label", "max")]
    counts = postings.group_by(["block", "token"], use_threads=False).aggregate(
        aggregations
    )
    return counts.rename_columns(
        ["block", "token", "texts", "least_label", "greatest_label"]
    )


def _build_block_prefixes(
    docs: pa.Table, freqs: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    tokens, rows = _flatten_shingles(docs, similarity)
    sizes = np.bincount(rows)
    freqs = freqs.sort_by("token")
    is_shared = np.isin(tokens, freqs["token"].to_numpy())
    tokens, rows = tokens[is_shared], rows[is_shared]
    doc_counts = freqs["texts"].to_numpy()[
        np.searchsorted(freqs["token"].to_numpy(), tokens)
    ]
    tokens = tokens[np.lexsort((tokens, -doc_counts, rows))]
    suffix_lengths = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    parity = np.zeros((len(docs), _PARITY_WORDS), np.int64)
    np.bitwise_xor.at(parity, (rows, (tokens >> 6) % _PARITY_WORDS), 1 << (tokens & 63))
    in_prefix = similarity.holds(suffix_lengths, sizes[rows], suffix_lengths)
    doc_indices = rows[in_prefix]
    return pa.table(
        {
            "token": tokens[in_prefix],
            "node": docs["node"].take(doc_indices),
            "label": docs["label"].take(doc_indices),
            "size": sizes[doc_indices],
            "rest": suffix_lengths[in_prefix],
            "shared": np.bincount(rows)[doc_indices],
            "parity": list_array(
                parity[doc_indices].ravel(), np.full(len(doc_indices), _PARITY_WORDS)
            ),
        }
    )


def _shared_prefixes(blocked_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's prefix (its rarest shingles), keeping those shared with other labels.

    ``rest`` is the suffix length: this shingle plus all more frequent ones in the text. It bounds
    the overlap with any text whose rarest common shingle is this one. Each ``shared`` shingle flips
    one ``parity`` bit, so the Hamming distance is a lower bound on the symmetric difference.
    """
    blocks = blocked_df.select("block", "node", "label", "text").groupBy("block")
    counts_df = materialize(
        blocks.applyInArrow(
            lambda docs: _count_block_shingles(docs, similarity), _COUNTS_SCHEMA
        )
    )
    # Shingles unique to one label cannot match across labels, so they are treated as the rarest.
    is_shared = (F.min("least_label") < F.max("greatest_label")).alias("is_shared")
    tokens_df = counts_df.groupBy("token").agg(F.sum("texts").alias("texts"), is_shared)
    freqs_df = materialize(tokens_df.filter("is_shared"))
    block_freqs_df = lookup(counts_df.select("block", "token"), freqs_df, "token")
    return materialize(
        blocks.cogroup(block_freqs_df.groupBy("block")).applyInArrow(
            lambda docs, freqs: _build_block_prefixes(docs, freqs, similarity),
            _PREFIXES_SCHEMA,
        )
    )


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    """Check whether a prefix row may be similar to the smaller or same-size one in ``other_*``."""
    size = col("size")
    other_size = col("other_size")
    distance = hamming_distance(col("parity"), col("other_parity"), _PARITY_WORDS)
    parity_bound = shiftright(col("shared") + col("other_shared") - distance, 1)
    max_overlap = least("rest", "other_rest", parity_bound)
    return (other_size <= size) & similarity.holds(max_overlap, size, other_size)


def find_cross_label_candidates(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``src, dst`` candidates covering every similar pair of texts with different labels.

    ``texts_df`` must have ``node, label, text, n_shingles``, plus each text's ``region`` (a set of
    related texts) and ``region_size``. Regions affect only performance.
    """
    # Texts in a region share most shingles, and each block shuffles each distinct shingle once.
    level = ceil(log2(1 + col("region_size") * col("n_shingles") / _BLOCK_SHINGLES))
    salt = pmod(xxhash64("node"), F.pow(2, level - 1).cast("bigint"))
    blocked_df, totals = materialize_with_totals(
        texts_df.withColumn("block", xxhash64("region", level, salt)), rows=count("*")
    )
    if not totals["rows"]:
        return blocked_df.selectExpr("node AS src", "node AS dst")
    prefixes_df = _shared_prefixes(blocked_df, similarity)
    index_df = prefixes_df.filter(
        similarity.holds(col("rest"), col("size"), col("size"))
    ).toDF("token", *(f"other_{name}" for name in prefixes_df.columns[1:]))
    group_bounds_df = materialize(
        index_df.groupBy("token", "other_label").agg(
            F.min("other_size").alias("other_size"),
            F.max("other_rest").alias("other_rest"),
            F.max("other_shared").alias("other_shared"),
            when(count("*") == 1, first("other_parity")).alias("other_parity"),
        )
    )
    group_key = xxhash64("token", "other_label").alias("group")
    is_candidate = _is_candidate_pair(similarity)
    probes_df, totals = materialize_with_totals(
        tiled_join(prefixes_df, group_bounds_df, "token")
        .filter((col("label") != col("other_label")) & is_candidate)
        .select(group_key, "node", "size", "rest", "shared", "parity"),
        rows=count("*"),
    )
    if not totals["rows"]:
        return probes_df.selectExpr("node AS src", "node AS dst")
    pairs_df = tiled_join(
        probes_df, index_df.withColumn("group", group_key), "group"
    ).filter(is_candidate)
    return pairs_df.selectExpr("node AS src", "other_node AS dst").distinct()
