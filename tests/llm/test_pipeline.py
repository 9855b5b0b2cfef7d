"""End-to-end and per-stage tests for the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from linkloom.llm import queries
from linkloom.llm.tables import read_table
from linkloom.scratch import materialize
from tests.llm import brute_force
from tests.support.compare import assert_rows, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus, stored, monkeypatch
):
    stage_outputs = []

    def materialize_spy(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    mixed_df = corpus_pipeline.run(spark, corpus)
    assert all(
        df.dtypes == read_table(spark, corpus, "documents").dtypes
        for df in stage_outputs[:-1]
    )
    non_toxic, line_deduped, deduped, decontaminated = (
        sorted(rows(df["doc_id", "text"])) for df in stage_outputs[:-1]
    )

    def filter_docs(docs, flags):
        passing_ids = {doc_id for doc_id, passes in flags if passes}
        return [doc for doc in sorted(docs) if doc[0] in passing_ids]

    predicted = rows(
        queries.toxicity_scores(spark, corpus).selectExpr("doc_id", "predicted = 0")
    )
    assert non_toxic == filter_docs(stored("documents", "doc_id", "text"), predicted)
    assert line_deduped == [
        row[:2] for row in brute_force.line_dedup(non_toxic) if row[1].strip()
    ]
    ids = dict(line_deduped).keys()
    versions = line_deduped, [doc for doc in non_toxic if doc[0] in ids]
    cluster_ids = brute_force.min_reachable_nodes(
        ids, sum(map(brute_force.similar_pairs, versions), [])
    )
    assert deduped == filter_docs(
        line_deduped, ((doc_id, cluster_ids[doc_id] == doc_id) for doc_id in ids)
    )
    assert all(
        is_kept
        for doc_id, *_, is_kept in brute_force.near_duplicates(non_toxic)
        if doc_id in dict(deduped)
    )
    hits = brute_force.contamination(deduped, stored("benchmark", "item_id", "text"))
    assert decontaminated == filter_docs(
        deduped, ((doc_id, not hit) for doc_id, _, hit, _ in hits)
    )
    assert (
        len(decontaminated)
        < len(deduped)
        < len(line_deduped)
        < len(non_toxic)
        < len(predicted)
    )
    assert set(rows(mixed_df["doc_id", "text"])) < set(decontaminated)
    assert mixed_df.filter("n_chars != length(text)").isEmpty()
    assert (
        mixed_df.groupBy("doc_id", "copies").count().filter("count != copies").isEmpty()
    )


def test_drops_near_duplicates_after_shared_lines_are_removed(
    spark, corpus, words, tmp_path
):
    originals = [[" ".join(words(30)) for _ in range(10)] for _ in range(20)]
    copies = [
        [f"{line} changed" for line in lines[:3]] + lines[3:]
        for lines in originals[:10]
    ]
    texts = ["\n".join(lines) for lines in originals + copies]
    docs = {"doc_id": range(30), "text": texts, "source": ["web"] * 30}
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    pq.write_table(pa.table({"doc_id": [0], "toxic": [0]}), tmp_path / "labels.parquet")
    (tmp_path / "benchmark.parquet").symlink_to(f"{corpus}/benchmark.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(mixed_df.select("doc_id", "text"), enumerate(texts[:20]))


@pytest.mark.parametrize(
    "stage, survivors",
    [
        ("toxicity", [None, 1, 2, 3, 3, 4, 5, 6]),
        ("line_dedup", [None, 1, 2, 3, 3, 5, 6]),
        ("minhash_dedup", [None, 1, 2, 3, 5]),
        ("decontamination", [None, 1, 2, 3, 3, 4, 5]),
        ("source_mix", [None, 1, 2, 3, 3, 4, 5, 6]),
    ],
)
def test_edge_case_rows_and_column_conflicts(
    spark, corpus, stored, table, words, stage, survivors
):
    long_text = " ".join(f"zq{word}" for word in words(60_000))
    passage = stored("benchmark", "text")[0][0]
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "again"),
        (3, "again"),
        (4, "again"),
    ]
    docs += [(5, long_text), (6, f"{long_text} {passage}")]
    col_names = (
        "score kept n_hit removed_lines doc rate size target source_size copies copy_no"
    )
    extra_cols = {name: lit(name) for name in col_names.split()}
    docs_df = table(
        [(*row, None, None, None) for row in docs], DOCUMENTS_SCHEMA
    ).withColumns(extra_cols)
    # The smallest corpus has too few labels to train a reliable model.
    result_df = STAGES[stage](
        spark, docs_df, f"{corpus}/../sf0.1" if stage == "toxicity" else corpus
    )
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df.select("doc_id", *extra_cols),
        [(doc_id, *extra_cols) for doc_id in survivors],
    )


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input_returns_no_rows(spark, corpus, table, stage):
    assert STAGES[stage](spark, table([], DOCUMENTS_SCHEMA), corpus).collect() == []
