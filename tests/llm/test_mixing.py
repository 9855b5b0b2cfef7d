"""Tests for source mixing: per-source target sizes and per-document copy counts."""

import math
import struct
from collections import Counter
from itertools import cycle

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from linkloom.llm import mixing, queries
from linkloom.settings import overridden
from tests.support.compare import assert_rows, rows

DOCS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def expected_capped_targets(sizes):
    """Compute targets for cyclic weights 5, 2, 1 by iteratively capping and redistributing."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle((5, 2, 1))))
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if size_per_weight * weights[name] > 3 * sizes[name]
        ]
        if not capped:
            return targets | {
                name: size_per_weight * weight for name, weight in weights.items()
            }
        for name in capped:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_report_has_expected_sizes_targets_and_copies(spark, corpus, stored):
    docs = stored("documents", "doc_id", "text", "source")
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(text.encode().split())
    targets = expected_capped_targets(sizes)
    result_df = queries.source_mix(spark, corpus)
    expected = [
        (doc_id, len(text.encode().split()), sizes[name], targets[name])
        for doc_id, text, name in docs
    ]
    assert_rows(result_df.select("doc_id", "size", "source_size", "target"), expected)
    for row in result_df.collect():
        rate = row.target / row.source_size
        assert row.taken in (row.size * math.floor(rate), row.size * math.ceil(rate))


def test_targets_with_cascading_source_caps(spark, table, split_everything):
    sizes = {f"é{n}" if n % 2 else f"Z{n}": n**4 for n in range(150)} | {
        None: 7,
        "": 10**8,
    }
    sizes_df = table(list(sizes.items()), "source string, size bigint")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = mixing.source_targets(
            sizes_df, mixing.cyclic_weights(sizes_df, (5, 2, 1))
        )
    assert dict(rows(result_df.select("source", "target"))) == pytest.approx(
        expected_capped_targets(sizes)
    )


def test_mix_approximates_targets_regardless_of_partitioning(spark, table):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('a ', 1 + id % 7) AS text",
        "if(id % 4 = 0, 'rare', 'hot') AS source",
    )
    weights_df = table([("rare", 3.0), ("hot", 2.0)], WEIGHTS)
    mixed_df, repartitioned_df = (
        mixing.mix_sources(df, weights_df) for df in (docs_df, docs_df.repartition(7))
    )
    for _, target, sampled_size in rows(
        mixed_df.groupBy("source", "target").agg(F.sum("size"))
    ):
        assert sampled_size == pytest.approx(target, rel=0.02)
    assert_rows(
        repartitioned_df.select("doc_id", "copy_no"),
        rows(mixed_df.select("doc_id", "copy_no")),
    )


def test_edge_case_rows(table):
    docs = [
        (1, None, "void"),
        (2, "", "void"),
        *[(None, "a b", None)] * 2,
        (3, "a", "unweighted"),
    ]
    docs += [(4, "w " * 200_000, "long")]
    weights = [("void", 1.0), (None, 1.0), (None, None), ("long", 1.0), ("absent", 9.0)]
    plan_df = mixing.plan_mix(table(docs, DOCS), table(weights, WEIGHTS), share=10)
    assert_rows(
        plan_df.select("doc_id", "size", "source_size", "target", "copies"),
        [
            (1, 0, 0, 0.0, 0),
            (2, 0, 0, 0.0, 0),
            (3, 1, 1, 0.0, 0),
            (4, 200_000, 200_000, 6e5, 3),
        ]
        + [(None, 2, 4, 12.0, 3)] * 2,
    )


def spark_hash(*values):
    """Return Spark's ``xxhash64(0, *values)`` for longs and strings as an unsigned integer."""
    digest = xxhash.xxh64_intdigest(bytes(4), 42)
    for value in values:
        data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest


def test_copy_counts_match_reference_implementation(table):
    docs = [
        (n, "w " * (1 + n % 3 if n % 40 else 900 + n), f"source{n % 7}")
        for n in range(3000)
    ]
    docs_df = table(docs, DOCS)
    plan = mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, (5, 2, 1))).collect()
    hashes = {doc: spark_hash(doc.source, doc.doc_id, doc.text) for doc in plan}
    draws = {doc: digest / 2**64 for doc, digest in hashes.items()}
    rates = {doc: doc.target / doc.source_size for doc in plan}
    large_docs = [
        doc for doc in plan if doc.size > doc.target / 10_000 and rates[doc] % 1
    ]
    large_docs.sort(key=lambda doc: (doc.source, doc.size, hashes[doc] ^ 2**63))
    for rank, doc in enumerate(large_docs):
        draws[doc] = (spark_hash(doc.source) / 2**64 + rank * rates[doc]) % 1
    assert 100 < len(large_docs) < 2000
    assert [doc.copies for doc in plan] == [
        math.floor(rates[doc]) + (draws[doc] < rates[doc] % 1) for doc in plan
    ]


def test_sampling_probability_is_independent_of_document_length(spark):
    docs_df = spark.range(3000 * 11).selectExpr(
        "id AS doc_id",
        "repeat('w ', if(id % 11 = 0, 500, 5)) AS text",
        "string(id div 11) AS source",
    )
    plan_df = mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, [1]), share=0.3)
    rates_by_size = dict(rows(plan_df.groupBy("size").agg(avg("copies"))))
    assert rates_by_size == pytest.approx({5: 0.3, 500: 0.3}, abs=0.03)


def test_small_sources_with_skewed_document_sizes_approximate_targets(
    table, monkeypatch
):
    docs = [(n, "word " * (n * 37 % 23) ** 2, f"source{n % 12}") for n in range(480)]
    docs_df = table(docs, "doc_id bigint, text string, source string")

    def max_target_error():
        """Return the largest deviation from a target, in units of the source's longest document."""
        plan_df = mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, (5, 2, 1)))
        error_col = expr("abs(sum(size * copies) - max(target)) / max(size)")
        assert plan_df.filter(
            "copies - floor(target / source_size) NOT IN (0, 1)"
        ).isEmpty()
        return max(
            error for _, error in plan_df.groupBy("source").agg(error_col).collect()
        )

    assert max_target_error() < 1
    monkeypatch.setattr(mixing, "WEIGHTY_SHARE", math.inf)
    assert max_target_error() > 1
