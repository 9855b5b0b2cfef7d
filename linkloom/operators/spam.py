"""Classify link-farm pages using features of their graph neighborhood."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    try_divide,
    when,
)

from linkloom.functions.columns import total
from linkloom.operators.graph import Graph, add_reverse_edges
from linkloom.operators.ordering import running_sums
from linkloom.operators.skew import lookup
from linkloom.operators.triangles import link_exchange_signals
from linkloom.scratch import materialize, materialize_with_totals

# Link-farm pages are densely interlinked and rarely linked from well-known pages.
_FEATURE_EXPRS = {
    "log_in_degree": "log1p(in_degree)",
    "log_out_degree": "log1p(out_degree)",
    "mutual_share": "coalesce(try_divide(mutual_count, neighbor_count), 0)",
    "clustering": "coalesce(clustering, 0)",
}
_LABEL_FEATURE_EXPRS = {
    "judged_spam": "double(is_spam <=> true)",
    "judged_good": "double(is_spam <=> false)",
}
_REGULARIZATION = 0.02


def majority_vote_labels(reviews: DataFrame) -> DataFrame:
    """Derive ``is_spam`` for each reviewed ``vertex_id`` by majority vote; ties are not spam."""
    is_spam = col("is_spam")
    votes_by_vertex = reviews.filter(is_spam.isNotNull()).groupBy("vertex_id")
    return votes_by_vertex.agg(
        (count_if(is_spam) > count_if(~is_spam)).alias("is_spam")
    )


def link_features(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return each vertex's ``is_spam`` label, if any, and its ``features`` array.

    The array holds the vertex's own features, plus the mean features and labels of its
    in-neighbors and of its out-neighbors. Its own label is never included.
    """
    feature_exprs = {**_FEATURE_EXPRS, **_LABEL_FEATURE_EXPRS}
    vertex_features = materialize(
        link_exchange_signals(graph)
        .join(graph.degrees(), "vertex_id")
        .join(labels, "vertex_id", "left")
        .selectExpr(
            "vertex_id",
            "is_spam",
            *(f"{feature_exprs[name]} AS {name}" for name in feature_exprs),
        )
    )
    edges = add_reverse_edges(
        materialize(graph.simple_edges()), is_source=(lit(True), lit(False))
    )
    mean_exprs = {
        f"{side}_{name}": avg(when(side_filter, col(name)))
        for side, side_filter in (
            ("sources", col("is_source")),
            ("targets", ~col("is_source")),
        )
        for name in feature_exprs
    }
    neighbor_features = (
        lookup(edges, vertex_features.withColumnRenamed("vertex_id", "src"), "src")
        .groupBy(col("dst").alias("vertex_id"))
        .agg(*(expr.alias(name) for name, expr in mean_exprs.items()))
    )
    all_features = vertex_features.join(neighbor_features, "vertex_id", "left").fillna(
        0.0, list(mean_exprs)
    )
    return all_features.select(
        "vertex_id", "is_spam", array(*_FEATURE_EXPRS, *mean_exprs).alias("features")
    )


def _fit_scorer(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its prediction as an expression over ``features``."""
    training_data = examples.select(
        array_to_vector(col("features")).alias("features"),
        F.expr("double(is_spam) AS label"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(training_data)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def spam_scores(graph: Graph, reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict a ``spam_score`` in [0, 1] for every vertex.

    ``is_training`` marks the vertices in the training set.
    """
    labels = majority_vote_labels(reviews.filter(col("reviewed_at") < cutoff))
    pages, counts = materialize_with_totals(
        link_features(graph, labels), judged=count("is_spam"), spam=count_if("is_spam")
    )
    is_training = col("is_spam").isNotNull()
    if 0 < counts["spam"] < counts["judged"]:
        score = _fit_scorer(pages.filter(is_training))
    else:
        score = lit((counts["spam"] + 1) / (counts["judged"] + 2))
    return pages.select(
        "vertex_id", is_training.alias("is_training"), score.alias("spam_score")
    )


def evaluate_holdout(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the class counts and exact ``roc_auc`` of the labeled holdout pages."""
    holdout = scores.filter(~col("is_training")).join(
        majority_vote_labels(reviews), "vertex_id"
    )
    score_groups = holdout.groupBy("spam_score").agg(
        count_if("is_spam").alias("spam"), count_if(~col("is_spam")).alias("good")
    )
    cumulative, _ = running_sums(score_groups, ["spam_score"], good_so_far="good")
    concordant_pairs = F.sum(col("spam") * (col("good_so_far") - col("good") / 2))
    return cumulative.agg(
        total("spam").alias("spam_pages"),
        total("good").alias("good_pages"),
        try_divide(
            concordant_pairs, F.sum("spam").cast("double") * F.sum("good")
        ).alias("roc_auc"),
    )
