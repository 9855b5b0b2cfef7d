"""Toxicity scoring with gradient-boosted trees over dense features.

The strongest features are match densities for a lexicon mined from the labelled texts with Spark.
A lexicon overfits the texts it was built from, so the examples are split into folds, and each
fold's features use a lexicon built from the other folds. The isotonic calibration is likewise
fitted on out-of-fold predictions. Scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    some,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from linkloom.functions.columns import total
from linkloom.llm import arrays, frames
from linkloom.llm.arrays import Batches, split_batches
from linkloom.llm.boosting import BoostedTrees, BoostingConfig, Calibration
from linkloom.llm.frames import self_contained
from linkloom.llm.toxicity_features import (
    FEATURE_NAMES,
    WEIGHT_TIERS,
    Lexicon,
    NormalizedTexts,
    features,
    shorten_stems,
)
from linkloom.scratch import materialize
from linkloom.session import bind_to_effective_session

THRESHOLD = 0.3

# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 30_000

_FOLDS = 5

# A term's weight is the Wilson lower bound (z = _CAUTION) on the fraction of its occurrences in
# toxic texts. Distinct word forms of a stem count at most _FORMS_PER_TEXT times per toxic text.
_CAUTION = 2.0
_FORMS_PER_TEXT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. It can be pickled, and its size does not depend on the corpus."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        chunks = split_batches([pa.record_batch({"text": texts})], "text")
        rows = [features(chunk["text"], self.lexicon) for chunk in chunks]
        return self.calibration(self.trees.margins(_stack_feature_rows(rows)))


def _stack_feature_rows(rows: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty((0, len(FEATURE_NAMES))), *rows])


@self_contained
def _examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``text, toxic, fold`` for at most ``limit`` distinct texts, sampled by id hash."""
    binary_labels = labels.filter(col("toxic").isNotNull()).select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    )
    sampled_labels = materialize(
        binary_labels.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"), some(isnull("toxic")).alias("has_text"))
        .filter("has_text AND toxic IS NOT NULL AND doc_id IS NOT NULL")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)))
    )


def _split_by_fold(batches: Batches) -> Batches:
    """Split examples into chunks that each have a single fold and label."""
    for batch in batches:
        group_keys = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        groups = (batch.filter(group_keys == key) for key in np.unique(group_keys))
        yield from split_batches(groups, "text", size=4 * arrays.CHUNK_BYTES)


def _count_terms(batches: Batches) -> Batches:
    """Count the matching ``texts`` and the word ``forms`` in them per fold, label and term."""
    for examples in _split_by_fold(batches):
        texts = NormalizedTexts(examples["text"])
        words, results = texts.words, []
        text_ids = np.repeat(np.arange(len(examples), dtype=np.uint64), words.counts)
        form_indices = np.unique(words.hashes + text_ids, return_index=True)[1]
        for terms in texts.terms():
            distinct, inverse, counts = np.unique(
                terms[form_indices], return_inverse=True, return_counts=True
            )
            pairs = np.sort(
                inverse * len(examples) + text_ids[form_indices].view(np.int64)
            )
            doc_freq = np.bincount(pairs[arrays.run_start_mask(pairs)] // len(examples))
            keys = examples.select(["fold", "toxic"]).take(np.zeros(len(distinct), int))
            results.append(
                arrays.append_columns(
                    keys, term=distinct.view(np.int64), texts=doc_freq, forms=counts
                )
            )
        yield pa.concat_batches(results)


def _term_stats(left_out: int) -> Column:
    """Aggregate a term's ``toxic`` count and ``weight`` over all folds except ``left_out``."""

    def sum_counts(column: str, label: bool) -> Column:
        return total(
            when((col("fold") != left_out) & (col("toxic") == label), col(column))
        )

    n_toxic = least(
        sum_counts("forms", True), _FORMS_PER_TEXT * sum_counts("texts", True)
    )
    n_total = n_toxic + sum_counts("forms", False)
    spread = sqrt(try_divide(n_toxic * (n_total - n_toxic), n_total) + _CAUTION**2 / 4)
    lower_bound = (n_toxic + _CAUTION**2 / 2 - _CAUTION * spread) / (
        n_total + _CAUTION**2
    )
    weight = when(
        (sum_counts("texts", True) > 1) & (lower_bound >= WEIGHT_TIERS[0]), lower_bound
    ).otherwise(0)
    return struct(n_toxic.alias("toxic"), weight.alias("weight"))


def _build_lexicon(
    terms: np.ndarray, toxic_counts: np.ndarray, weights: np.ndarray
) -> Lexicon:
    """Keep positive-weight terms, pruning stems whose toxic count equals a longer stem's."""
    longer, shorter = Lexicon(terms, weights).find(shorten_stems(terms))
    keep_mask = weights > 0
    keep_mask[shorter[toxic_counts[longer] == toxic_counts[shorter]]] = False
    return Lexicon(terms[keep_mask], weights[keep_mask])


def _build_fold_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return each fold's out-of-fold lexicon, followed by the lexicon of all examples."""
    schema = "fold long, toxic boolean, term long, texts long, forms long"
    term_stats = (
        bind_to_effective_session(examples)
        .mapInArrow(_count_terms, schema)
        .groupBy("term")
        .agg(array(*map(_term_stats, range(_FOLDS + 1))).alias("evidence"))
        .filter(array_max("evidence.weight") > 0)
        .select("term", "evidence.toxic", "evidence.weight")
        .toArrow()
    )
    terms = term_stats["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    toxic_counts, weights = (
        pc.list_flatten(term_stats[name]).to_numpy().reshape(-1, _FOLDS + 1)[order].T
        for name in ("toxic", "weight")
    )
    return [
        _build_lexicon(terms[order], *fold_stats)
        for fold_stats in zip(toxic_counts, weights)
    ]


def _extract_features(batches: Batches, lexicons: list[Lexicon]) -> Batches:
    for examples in _split_by_fold(batches):
        rows = features(examples["text"], lexicons[examples["fold"][0].as_py()])
        vectors = arrays.list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))
        yield arrays.append_columns(
            examples.select(["fold", "toxic"]), features=vectors
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels``, a DataFrame of ``doc_id, toxic``.

    At most ``max_examples`` documents are used, sampled by id hash. Only their feature rows and
    the lexicon (every term associated with toxicity in the sample) are collected to the driver.

    Null labels, null ids and labels without a document are ignored. Duplicate ids or texts are
    merged into one example, which is toxic if any of its labels is. If the labels contain only one
    class, every text gets that label as its score; with no labels, every text scores 0.
    """
    with frames.frugal(docs.sparkSession):
        examples = _examples(docs, labels, max_examples)
        lexicons = _build_fold_lexicons(examples)
        extract_features = partial(_extract_features, lexicons=lexicons)
        schema = "fold long, toxic boolean, features array<double>"
        table = (
            bind_to_effective_session(examples)
            .mapInArrow(extract_features, schema)
            .toArrow()
        )
    rows = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    folds, targets = (table[name].to_numpy().astype(int) for name in ("fold", "toxic"))
    # Sort so that floating-point sums, and therefore the trees, do not depend on partitioning.
    order = np.lexsort([folds, targets, *rows.T])
    rows, folds, targets = rows[order], folds[order], targets[order]
    out_of_fold_margins = np.zeros(len(rows))
    for is_held_out in (folds == fold for fold in range(_FOLDS)):
        trees = BoostedTrees.fit(rows[~is_held_out], targets[~is_held_out], boosting)
        out_of_fold_margins[is_held_out] = trees.margins(rows[is_held_out])
    trees = BoostedTrees.fit(rows, targets, boosting)
    return ToxicityModel(
        lexicons[-1], trees, Calibration.fit(out_of_fold_margins, targets)
    )


def _score(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(make_valid_utf8("text"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a calibrated ``score`` and a ``predicted`` label: 1 if ``score >= threshold``, else 0.

    The score depends only on the full, untruncated ``text``, so duplicate texts get the same
    score. Null text is scored as an empty string. Empty input produces empty output.
    """
    return frames.with_outputs(
        docs,
        _score(model),
        lambda score: {"score": score, "predicted": (score >= threshold).cast("int")},
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, leaving the rest unchanged."""
    return docs.filter(_score(model) < threshold)
