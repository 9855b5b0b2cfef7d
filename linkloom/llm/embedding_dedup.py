"""Group near-duplicate rows by the cosine similarity of their embeddings."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    nullif,
    when,
    xxhash64,
)

from linkloom.llm import frames
from linkloom.llm.components import component_labels, with_representatives
from linkloom.llm.frames import MAX_ID, Columns, named, self_contained
from linkloom.llm.neighbor_graph import NNDescentConfig, find_similar_vectors
from linkloom.operators.ordering import number_rows


def _vector_key() -> Columns:
    """Build a 96-bit hash key for the embedding; ``hash`` is null unless it is finite and nonzero."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    return {"hash": when(is_valid, xxhash64("embedding")), "check": F.hash("embedding")}


@self_contained
def _groups(vectors: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Compute ``n_links`` and ``leader`` per distinct valid vector, plus recall audit metrics."""
    vec_id = coalesce(col("vec_id").cast("bigint"), lit(MAX_ID))
    distinct_vectors = (
        vectors.groupBy(*named(_vector_key()), col("embedding").alias("vector"))
        .agg(F.min(vec_id).alias("earliest"), count("*").alias("copies"))
        .filter("hash IS NOT NULL")
    )
    nodes = number_rows(distinct_vectors, ["earliest", "hash", "check"], "node")
    search_result = find_similar_vectors(
        nodes.select("node", "copies", "vector"), descent
    )
    edges = search_result.links.select("src", "dst").union(search_result.regions)
    return (
        with_representatives(nodes.drop("vector"), component_labels(edges))
        .join(search_result.linked_rows, "node", "left")
        .select(
            *("hash", "check", "leader"),
            expr("copies - 1 + coalesce(rows, 0)").alias("n_links"),
            lit(search_result.recall.share).cast("double").alias("audited_recall"),
            lit(search_result.recall.links).cast("bigint").alias("audited_links"),
        )
    )


def mark_similar_vectors(
    vectors: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` columns to ``vec_id, embedding`` rows.

    Rows are linked if their cosine similarity meets the threshold. ``component_id`` is the minimum
    id in the connected component, and that row is marked ``kept``. Identical vectors are
    deduplicated before the search. ``audited_recall`` is the recall of the whole search, measured
    on ``audited_links`` ground-truth links; it is null if the audited vectors have none.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, are skipped
    and get no links and null recall. Vectors may have any dimension, but different dimensions are
    never linked. Duplicate rows link to each other and get the same result. ``component_id`` is
    null only if every id in the component is null. Empty input gives empty output.
    """

    def build_outputs(result: Column) -> Columns:
        component_id = coalesce(nullif(result["leader"], lit(MAX_ID)), "vec_id")
        return {
            "n_links": coalesce(result["n_links"], lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
            "audited_recall": result["audited_recall"],
            "audited_links": result["audited_links"],
        }

    groups = _groups(vectors.select("vec_id", "embedding"), descent)
    return frames.join_results(vectors, groups, _vector_key(), build_outputs)
