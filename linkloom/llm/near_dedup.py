"""Near-duplicate detection with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Documents with identical shingle sets collapse into one *node*. Each tree sorts the nodes by its
own band of their MinHash signatures, so similar nodes share a long prefix and sort close together.
Candidates are generated only within a *root*: a bucket of nodes sharing the minimum-length prefix.

1. Compare each node with the most central node in any of its roots. This connects a cluster of any
   size with one comparison per member.
2. Compare each node with its neighbors in every tree: all nodes in its leaf (the shortest prefix
   shared by at most ``leaf_size`` nodes), and always the next node in sort order.
3. In roots too large for step 2 to cover every pair, ``bridges`` runs an exact search for the rest.

Each step skips pairs that are already connected. Every link is verified on the full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    first,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from linkloom.llm import arrays, frames
from linkloom.llm.arrays import Batches, list_array
from linkloom.llm.bloom import Sieve
from linkloom.llm.bridges import find_cross_label_candidates
from linkloom.llm.components import component_labels, with_representatives
from linkloom.llm.frames import (
    DOCUMENT_KEY,
    MAX_ID,
    Columns,
    self_contained,
    sparse_lookup,
)
from linkloom.llm.shingle_sets import (
    SimilarityConfig,
    confirmed,
    hamming_distance,
    fingerprints,
    minhash_signatures,
)
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.scratch import materialize

# Below its root, a tree branches on one byte of each subsequent signature value.
_PATH_BYTES = 4

# Roots larger than this may be range-partitioned, so that no single task gets the whole root.
_SLICE_NODES = 256

# Skip the exact comparison if a pair's signature agreement is this many standard deviations below
# that expected at the threshold. The false negative rate is about one in a million.
_SKETCH_DEVIATIONS = 5.2

_SIGNATURES_SCHEMA = (
    "doc long, digest long, twin long, n_shingles long, fingerprint binary, "
    "roots array<long>, paths array<int>, sketch array<long>"
)


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters.

    A pair of similarity s shares no root with probability (1 - s ** root_depth) ** trees. With
    the defaults that is 5 in a million at 0.75, and 5 in 100 million at 0.8.

    Attributes:
        trees: the number of trees, each a separate sort order.
        root_depth: the minimum number of leading signature values that candidates share.
        leaf_size: a bucket with more nodes than this is split on the next signature value.
    """

    trees: int = 32
    root_depth: int = 4
    leaf_size: int = 16

    def __post_init__(self):
        if min(self.trees, self.root_depth, self.leaf_size - 1) < 1:
            raise ValueError(
                f"A forest needs a tree, a depth and leaves of two nodes: {self}"
            )

    @property
    def signature_length(self) -> int:
        """The number of MinHash values per document."""
        return self.trees * (self.root_depth + _PATH_BYTES)


def _compute_signatures(
    batches: Batches, similarity: SimilarityConfig, forest: LSHForestConfig
) -> Batches:
    """Compute each document's root and path in every tree, and its 1-bit MinHash ``sketch``."""
    for docs in arrays.split_batches(batches, "text"):
        shingle_sets = similarity.sets(docs["text"])
        signatures = minhash_signatures(shingle_sets, forest.signature_length)
        by_tree = signatures.reshape(len(docs), forest.trees, -1)
        bits = np.pad(
            signatures >= 1 << 63, ((0, 0), (0, -forest.signature_length % 64))
        )
        lsh_columns = {
            "roots": by_tree[..., : forest.root_depth].sum(axis=2).view(np.int64),
            "paths": by_tree[..., forest.root_depth :]
            .astype(np.uint8, "C")
            .view(np.int32),
            "sketch": np.packbits(bits).view(np.int64),
        }
        yield arrays.append_columns(
            docs.select([*DOCUMENT_KEY, "twin"]),
            n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
            fingerprint=fingerprints(shingle_sets),
            **{
                name: list_array(
                    values.ravel(), np.full(len(docs), values.size // len(docs))
                )
                for name, values in lsh_columns.items()
            },
        )


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its ``earliest`` document."""
    first_values = (
        first(name).alias(name) for name in ("n_shingles", "roots", "paths", "sketch")
    )
    return materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min(struct(*DOCUMENT_KEY)).alias("earliest"),
            F.min("twin").alias("twin"),
            *first_values,
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _shared_roots(nodes: DataFrame) -> DataFrame:
    """Return ``root, node, path, root_size`` for roots with multiple nodes.

    Roots that contain only the two versions of one document are excluded.
    """
    root_paths = inline(arrays_zip("roots", "paths")).alias("root", "path")
    root_sizes = materialize(
        nodes.select("twin", root_paths)
        .groupBy("root")
        .agg(count("*").alias("root_size"), (bit_xor("twin") == -1).alias("are_twins"))
        .filter("root_size > if(are_twins, 2, 1)")
        .drop("are_twins")
    )
    return materialize(
        sparse_lookup(nodes.select("node", root_paths), root_sizes, ["root"])
    )


def _assign_centers(entries: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``center``: the node in its roots with the largest total root size."""
    centrality = entries.groupBy("node").agg(
        struct(F.sum("root_size"), "node").alias("center"),
        collect_list("root").alias("roots"),
    )
    root_centers = materialize(
        centrality.select("center", explode("roots").alias("root"))
        .groupBy("root")
        .agg(F.max("center").alias("center"))
    )
    node_centers = (
        lookup(entries, root_centers, "root")
        .groupBy("node")
        .agg(F.max("center")["node"])
    )
    return node_centers.toDF("node", "center")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading bytes that two paths share, or null if either is null."""
    difference = left.bitwiseXOR(right)
    prefix_matches = (
        shiftrightunsigned(difference, 8 * shift) == 0 for shift in range(_PATH_BYTES)
    )
    return sum(is_match.cast("int") for is_match in prefix_matches)


def _may_be_similar(
    left: Column, right: Column, similarity: SimilarityConfig, forest: LSHForestConfig
) -> Column:
    """Check whether two ``summary`` structs pass the set size and Hamming distance prefilters."""
    n_bits = forest.signature_length
    p_mismatch = (1 - similarity.threshold) / 2
    max_distance = n_bits * p_mismatch + _SKETCH_DEVIATIONS * math.sqrt(
        n_bits * p_mismatch * (1 - p_mismatch)
    )
    distance = hamming_distance(left["sketch"], right["sketch"], math.ceil(n_bits / 64))
    sizes = left["n_shingles"], right["n_shingles"]
    return similarity.holds(least(*sizes), *sizes) & (distance <= max_distance)


def _find_candidate_pairs(
    entries: DataFrame, similarity: SimilarityConfig, forest: LSHForestConfig
) -> DataFrame:
    """Find candidate ``src, dst`` pairs with different labels that share a leaf or are adjacent."""
    leaf_size, path = forest.leaf_size, col("path")
    split_key = when(
        col("root_size") > max(leaf_size, _SLICE_NODES), struct("path", "node")
    )
    # Materialize because the range boundaries are sampled and would change on recomputation.
    partitioned = materialize(
        entries.repartitionByRange("root", split_key).withColumn(
            "slice", spark_partition_id()
        )
    )
    window = Window.partitionBy("root", "slice").orderBy("path", "node")
    # Find each node's longest prefix that is shared by more than leaf_size nodes.
    run_depth = _common_prefix_length(path, lead(path, leaf_size).over(window))
    oversized_depth = F.max("run_depth").over(window.rowsBetween(-leaf_size, 0))
    following = collect_list(struct("node", "label", "path", "summary"))

    def is_candidate(other: Column, index: Column) -> Column:
        is_neighbor = (index == 0) | (
            _common_prefix_length(path, other["path"]) > col("crowded_depth")
        )
        passes_prefilter = _may_be_similar(
            col("summary"), other["summary"], similarity, forest
        )
        return (other["label"] != col("label")) & is_neighbor & passes_prefilter

    return (
        partitioned.withColumn("run_depth", run_depth)
        .withColumn("crowded_depth", coalesce(oversized_depth, lit(-1)))
        .withColumn("following", following.over(window.rowsBetween(1, leaf_size - 1)))
        .select("node", explode_outer(F.filter("following", is_candidate)["node"]))
        .toDF("src", "dst")
        .dropna()
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _filter_multi_label_roots(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each entry's ``label`` and keep only the roots that span multiple components."""
    labeled = materialize(
        entries.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    is_multi_label = (F.min("label") < F.max("label")).alias("is_divided")
    multi_label_roots = materialize(
        labeled.groupBy("root").agg(is_multi_label).filter("is_divided")
    )
    return lookup(labeled, multi_label_roots, "root", "left_semi")


def _nodes_in_oversized_roots(
    entries: DataFrame, labels: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the nodes in multi-label roots larger than ``leaf_size``.

    A node's ``region`` is the largest such root that contains it.
    """
    oversized = entries.filter(col("root_size") > forest.leaf_size).drop("label")
    largest_root = F.max(
        struct(col("root_size").alias("region_size"), col("root").alias("region"))
    )
    return (
        _filter_multi_label_roots(oversized, labels)
        .groupBy("node", "label", "summary.n_shingles")
        .agg(largest_root.alias("largest"))
        .select("node", "label", "n_shingles", "largest.*")
    )


def _link_nodes(
    nodes: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    forest: LSHForestConfig,
) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` that has at least one link."""
    entries = _shared_roots(nodes)
    candidate_nodes = materialize(
        nodes.join(_assign_centers(entries), "node").select(
            "node",
            "center",
            "earliest.*",
            struct("n_shingles", "sketch").alias("summary"),
        )
    )
    summaries = candidate_nodes.select("node", "summary")
    texts = materialize(
        sparse_lookup(docs, candidate_nodes, DOCUMENT_KEY)
        .select("node", "text")
        .distinct()
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        # Materialize the links; otherwise each task needs an extra Python worker to label them.
        return materialize(confirmed(materialize(pairs), texts, similarity))

    center_pairs = (
        lookup(candidate_nodes, summaries.toDF("center", "central"), "center")
        .filter("node != center")
        .filter(_may_be_similar(col("summary"), col("central"), similarity, forest))
    )
    labels = component_labels(
        verify_pairs(center_pairs.selectExpr("node AS src", "center AS dst"))
    )
    unresolved = _filter_multi_label_roots(entries.join(summaries, "node"), labels)
    labels = component_labels(
        verify_pairs(_find_candidate_pairs(unresolved, similarity, forest)).union(
            labels
        )
    )
    oversized = texts.join(
        _nodes_in_oversized_roots(unresolved, labels, forest), "node"
    )
    return component_labels(
        verify_pairs(find_cross_label_candidates(oversized, similarity)).union(labels)
    )


@self_contained
def _groups(
    texts: DataFrame,
    similarity: SimilarityConfig,
    forest: LSHForestConfig,
    ignored: DataFrame | None = None,
) -> DataFrame:
    """Cluster the texts not in ``ignored``, returning ``n_shingles``, ``rows`` and ``leader``.

    Two texts whose ``twin`` values are bitwise complements need not be compared with each other.
    """
    if "twin" not in texts.columns:
        texts = texts.withColumn("twin", lit(0).cast("bigint"))
    signatures = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, similarity=similarity, forest=forest),
            _SIGNATURES_SCHEMA,
        )
    )
    if ignored is not None:
        maybe_ignored, not_ignored = Sieve.of(ignored, *ignored.columns).split(
            signatures, *ignored.columns
        )
        signatures = not_ignored.union(
            lookup(maybe_ignored, ignored, ignored.columns, "left_anti")
        )
    nodes = _distinct_sets(signatures)
    clustered = with_representatives(
        nodes, _link_nodes(nodes, texts, similarity, forest)
    )
    docs = signatures.groupBy(*DOCUMENT_KEY, "n_shingles", "fingerprint").agg(
        count("*").alias("rows")
    )
    return (
        lookup(
            docs,
            clustered.select("fingerprint", "leader"),
            "fingerprint",
            "left",
            keys_from=signatures,
        )
        .withColumn("leader", coalesce("leader", struct(*DOCUMENT_KEY)))
        .drop("fingerprint")
    )


def _changed_versions(docs: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return the ``earlier`` key and current ``node`` of each document whose text has changed.

    Only non-null ids with exactly one text in each table are considered.
    """
    is_current = isnotnull("node")
    return (
        docs.unionByName(earlier, allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            F.max(when(~is_current, col("digest"))).alias("digest"),
            F.max("node").alias("node"),
            ((count("*") == 2) & (count("node") == 1)).alias("is_one_pair"),
            (F.min("digest") < F.max("digest")).alias("differs"),
        )
        .filter(col("is_one_pair") & col("differs") & (col("doc") != MAX_ID))
        .select(*DOCUMENT_KEY, "node")
    )


@self_contained
def _groups_of_versions(
    texts: DataFrame,
    earlier: DataFrame,
    similarity: SimilarityConfig,
    forest: LSHForestConfig,
) -> DataFrame:
    """Return each key's ``rows`` and ``leader``, matching on the current or the earlier text."""
    key = struct(*DOCUMENT_KEY)
    docs = materialize(
        texts.groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("rows"))
        .withColumn("node", monotonically_increasing_id())
    )
    earlier_keys = materialize(earlier.select(*DOCUMENT_KEY).distinct())
    changed = materialize(_changed_versions(docs, earlier_keys))
    # A Bloom filter selects the changed texts without a shuffle; its false positives are ignored.
    bloom_filter = Sieve.of(changed, *DOCUMENT_KEY)
    id_hash = xxhash64("doc")
    candidate_texts, candidate_keys = (
        bloom_filter.split(df, *DOCUMENT_KEY)[0].withColumn(
            "twin", bitwise_not(id_hash)
        )
        for df in (earlier, earlier_keys)
    )
    false_positives = materialize(
        candidate_keys.join(changed, list(DOCUMENT_KEY), "left_anti")
    )
    groups = _groups(
        texts.withColumn("twin", id_hash).union(candidate_texts),
        similarity,
        forest,
        false_positives,
    )
    versions = docs.select(changed.columns).union(changed)
    pairs = groups.select(key.alias("src"), col("leader").alias("dst")).filter(
        "src != dst"
    )
    links = lookup_endpoints(
        pairs, versions.select(key.alias("key"), "node"), key="key"
    )
    labels = component_labels(links.selectExpr("src_node AS src", "dst_node AS dst"))
    return with_representatives(docs.withColumn("earliest", key), labels)


def _is_representative(result: Column) -> Column:
    return result["leader"] == struct(
        *(result[name].alias(name) for name in DOCUMENT_KEY)
    )


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and a ``kept`` flag to each document.

    Text is split on ASCII whitespace, with A-Z lowercased. Similar documents are linked;
    ``component_id`` is the smallest ``doc_id`` in a connected component, and that document is kept.

    A text shorter than the shingle size has one shingle. A null or blank text has none, matches
    nothing and is kept. Texts are never truncated. A hash of the text breaks ties between equal
    ids, and ``component_id`` is null only if all ids in the component are null. Rows with the same
    id and text get the same result. Empty input produces empty output.
    """

    def build_output_columns(result: Column) -> Columns:
        return {
            "n_shingles": result["n_shingles"],
            "component_id": nullif(result["leader"]["doc"], lit(MAX_ID)),
            "kept": _is_representative(result),
        }

    groups = _groups(frames.keyed_texts(docs), similarity, forest)
    return frames.join_results(
        docs, groups, frames.document_key(), build_output_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
    *,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` keeps, unchanged, one per id and text.

    Line or passage deduplication removes exactly the content that a near-duplicate shares with its
    original. After such a step, pass that step's input as ``earlier`` to also link documents that
    were similar there. An earlier text is used only if its id is not null and has exactly one text
    in each table. The smallest id in ``docs`` represents each component.
    """
    texts = frames.keyed_texts(docs)
    if earlier is None:
        groups = _groups(texts, similarity, forest)
    else:
        groups = _groups_of_versions(
            texts, frames.keyed_texts(earlier), similarity, forest
        )
    duplicate_keys = groups.filter(col("leader") != struct(*DOCUMENT_KEY)).select(
        *DOCUMENT_KEY
    )
    deduplicated = frames.exclude_documents(docs, duplicate_keys)
    return (
        deduplicated
        if groups.filter("rows > 1").isEmpty()
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )
