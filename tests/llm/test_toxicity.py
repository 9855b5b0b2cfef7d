"""Tests for the toxicity model. All offensive text is synthetic test data."""

import os
import pickle
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkloom.llm import queries
from linkloom.llm.boosting import BoostedTrees, BoostingConfig, Calibration
from linkloom.llm.toxicity import score_toxicity, train_toxicity
from linkloom.llm.toxicity_features import FEATURE_NAMES, Lexicon, features
from tests.llm import plain_toxicity
from tests.support.compare import assert_rows, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_accuracy(spark):
    corpus = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scores = queries.toxicity_scores(spark, corpus).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and ((scores.score >= 0.3) == scores.predicted).all()
    )
    holdout = scores[scores.held_out].merge(
        pq.read_table(f"{corpus}/labels.parquet").to_pandas()
    )
    true_positives = (holdout.predicted & holdout.toxic).sum()
    assert (
        true_positives / holdout.toxic.sum() > 0.9
        and true_positives / holdout.predicted.sum() > 0.9
    )
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.02)


def test_features_and_scores_match_reference_implementation(
    spark, corpus, documents, stored
):
    model = queries.toxicity_model(spark, f"{corpus}/../sf0.01")
    docs = stored("documents", "doc_id", "text")
    docs += [(-1, ""), (-2, "YOU utter 1d!ot! Été, l o s e r, looo0ser $hit 4")]
    expected_features = [
        plain_toxicity.features(text, model.lexicon) for _, text in docs
    ]
    actual = features(pa.array(text for _, text in docs), model.lexicon)
    assert (
        actual == pytest.approx(np.array(expected_features))
        and actual.any(axis=0).sum() > 20
    )
    expected = [
        (doc[0], plain_toxicity.score(row, model))
        for doc, row in zip(docs, expected_features)
    ]
    assert_rows(
        score_toxicity(documents(docs), model).select("doc_id", "score"), expected
    )


def test_lexicon_retains_all_predictive_terms(documents, table, words):
    toxic_terms = words(25_000)
    docs = [(n, " ".join([*toxic_terms, str(n)])) for n in range(4)] + [(4, "harmless")]
    model = train_toxicity(
        documents(docs), table([(n, int(n < 4)) for n in range(5)], LABELS_SCHEMA)
    )
    feature_vector = features(pa.array([" ".join(toxic_terms)]), model.lexicon)[0]
    assert feature_vector[FEATURE_NAMES.index("hits_from_0.3")] == len(toxic_terms)


def test_held_out_labels_do_not_affect_scores(spark, corpus, stored, tmp_path):
    labels = stored("labels", "doc_id", "toxic")
    flipped = [
        toxic ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id, toxic in labels
    ]
    flipped_table = pa.table(
        {"doc_id": [doc_id for doc_id, _ in labels], "toxic": flipped}
    )
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    expected = rows(queries.toxicity_scores(spark, corpus))
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)


def test_handles_edge_case_rows_and_unseen_word_variants(documents, table, words):
    last_words = [f"grobl{chr(97 + n % 20)}" for n in range(60)] + words(140)
    docs = [
        (n, " ".join([*words(20), last_word])) for n, last_word in enumerate(last_words)
    ]
    labels = [(n, int(n < 60)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity(
        documents(docs + docs[:5] + [(None, None)]), table(labels, LABELS_SCHEMA)
    )
    long_text = " ".join(words(80_000))
    test_docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} groblz"),
        *[(None, "a GR0BLY one")] * 2,
    ]
    scored_df = score_toxicity(documents(test_docs), pickle.loads(pickle.dumps(model)))
    assert_rows(
        scored_df.select("doc_id", "predicted"),
        [(1, 0), (2, 0), (3, 0), (4, 1), *[(None, 1)] * 2],
    )


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1)], 1.0)])
def test_insufficient_labels_produce_constant_score(documents, table, labels, score):
    docs_df = documents([(1, "one"), (2, "two")])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, table(labels, LABELS_SCHEMA))
    )
    assert rows(scored_df.select("score")) == [(score,)] * 2


def test_features_detect_targeting_shouting_and_obfuscation():
    texts = pa.array(
        ["YOU utter 1d!ot!", "An idiot.", "you", "i d i o t loooser", None]
    )
    actual = dict(
        zip(
            FEATURE_NAMES,
            features(texts, Lexicon.of_words("utter")).T.tolist(),
            strict=True,
        )
    )
    assert actual["insults"] == [1, 1, 0, 0, 0]
    assert actual["top_weight"] == actual["second_person_closeness"] == [1, 0, 0, 0, 0]
    assert actual["aimed_hits"] == [2, 0, 0, 0, 0]
    assert actual["capital_rate"] == [3 / 16, 1 / 9, 0, 0, 0]
    assert actual["exclamation_rate"] == [2 / 16, 0, 0, 0, 0]
    assert actual["look_alike_rate"] == [2 / 3, 0, 0, 0, 0]
    assert actual["stretched_rate"] == [0, 0, 0, 1 / 6, 0]
    assert actual["spaced_out_rate"] == [0, 0, 0, 3 / 6, 0]


def test_boosted_trees_learn_xor_feature_interaction():
    samples = np.random.default_rng(0).uniform(size=(4000, 4))
    labels = ((samples[:, 0] > 0.4) ^ (samples[:, 2] > 0.6)).astype(int)
    trees = BoostedTrees.fit(samples[:3000], labels[:3000], BoostingConfig())
    assert np.mean((trees.margins(samples[3000:]) > 0) == labels[3000:]) > 0.95


def test_calibration_pools_adjacent_violators():
    calibration = Calibration.fit(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibration(np.array([0, 1, 2, 3, 3.5, 4, 9])) == pytest.approx(
        [0, 0, 1 / 3, 1 / 3, 2 / 3, 1, 1]
    )
