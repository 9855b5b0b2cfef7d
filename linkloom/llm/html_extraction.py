"""Extract the main text of web pages with a graphical model over their DOM trees.

Each block element and text run is a node with a binary state: main content or boilerplate.
Potentials on parent-child edges propagate evidence, so a menu suppresses its descendants and prose
promotes adjacent short lines. Message passing computes each text run's marginal probability.
Pages are independent, so extraction is a single pass with no shuffle.
"""

from bisect import bisect

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    xxhash64,
)

from linkloom.llm.arrays import Batches, list_array, split_batches
from linkloom.llm.html_features import build_model_input
from linkloom.llm.html_tree import PageTrees
from linkloom.llm.tree_model import TreeModel, TreeBatch

# Training set limits: the number of labelled pages and their total tag count.
MAX_PAGES = 3_000
MAX_TAGS = 600_000

_NODES_SCHEMA = (
    "page long, back long, depth long, is_content boolean, features array<float>"
)


def _align_main_text(texts: list[str], main_text: str) -> list[int]:
    """Return the indices of the text runs that make up ``main_text``, aligning longest first."""
    target = f" {' '.join(main_text.split())} "
    longest = max(
        range(len(texts)),
        key=lambda run: len(texts[run]) * (texts[run] in target),
        default=0,
    )
    runs = [-1, len(texts)]
    spans = [(0, 1), (len(target) - 1, len(target))]
    for run in sorted(
        range(len(texts)), key=lambda run: (-len(texts[run]), abs(run - longest))
    ):
        pos = bisect(runs, run)
        start = target.find(f" {texts[run]} ", spans[pos - 1][1] - 1, spans[pos][0] + 1)
        if start >= 0:
            runs.insert(pos, run)
            spans.insert(pos, (start, start + len(texts[run]) + 2))
    return runs[1:-1]


def _label_nodes(batches: Batches) -> Batches:
    """Emit one labelled row per node; ``back`` is the number of rows back to its parent."""
    for pages in split_batches(batches, "html"):
        trees = PageTrees(pages["html"].to_pylist())
        is_content = np.zeros(len(trees.end), bool)
        bounds = np.searchsorted(trees.page[trees.leaves], np.arange(len(pages) + 1))
        for start, end, main_text in zip(
            bounds, bounds[1:], pages["main_text"].to_pylist()
        ):
            is_content[
                trees.leaves[start:end][
                    _align_main_text(trees.texts[start:end], main_text)
                ]
            ] = True
        model_input = build_model_input(trees)
        features = model_input.features
        nodes = {
            "page": pages["page"].take(trees.page),
            "back": np.arange(len(features)) - model_input.parent,
            "depth": trees.depth,
            "is_content": trees.total(is_content) > 0,
            "features": list_array(
                features.ravel(), np.full(len(features), features.shape[1])
            ),
        }
        yield pa.record_batch(nodes)


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_PAGES, max_tags: int = MAX_TAGS
) -> TreeModel:
    """Train a model on pages with ``html`` and ground-truth ``main_text`` columns.

    Distinct pages are sampled by hash, up to ``max_pages`` pages and ``max_tags`` total tags. Only
    node features (at most two nodes per tag) are collected to the driver. Rows with a null in
    either column are dropped, and ``ValueError`` is raised if no pages remain.
    """
    valid_pages = labelled_pages.select("html", "main_text").dropna().distinct()
    tag_count = regexp_count("html", lit("<")) + 1
    sample = (
        valid_pages.filter(tag_count <= max_tags)
        .withColumn("page", xxhash64("html", "main_text"))
        .orderBy("page")
        .limit(max_pages)
        .withColumn("tags", F.sum(tag_count).over(Window.orderBy("page")))
        .filter(col("tags") <= max_tags)
        .repartition(
            labelled_pages.sparkSession.sparkContext.defaultParallelism, "page"
        )
    )
    nodes = sample.mapInArrow(_label_nodes, _NODES_SCHEMA).toArrow().sort_by("page")
    if not len(nodes):
        raise ValueError("An extractor needs at least one labelled page.")
    depth = nodes["depth"].to_numpy()
    parent = np.where(depth > 0, np.arange(len(nodes)) - nodes["back"].to_numpy(), -1)
    features = pc.list_flatten(nodes["features"]).to_numpy().reshape(len(nodes), -1)
    return TreeModel.fit(
        TreeBatch(parent, depth, features), nodes["is_content"].to_numpy()
    )


def _predict_main_texts(
    pages: pa.Array, model: TreeModel, threshold: float
) -> pa.Array:
    texts = []
    for batch in split_batches([pa.record_batch({"html": pages})], "html"):
        trees = PageTrees(batch["html"].to_pylist())
        marginals = model.marginals(build_model_input(trees))
        content_runs = np.flatnonzero(marginals[trees.leaves] >= threshold)
        bounds = np.searchsorted(
            trees.page[trees.leaves[content_runs]], np.arange(1, len(batch))
        )
        texts += (
            " ".join(trees.texts[i] for i in runs)
            for runs in np.split(content_runs, bounds)
        )
    return pa.array(texts, pages.type)


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the ``html`` text runs whose marginal is at least ``threshold``.

    Character references are decoded, whitespace is collapsed, and runs are joined with spaces in
    document order. Scripts, styles, comments and hidden elements are always excluded.

    Pages that are null, empty or have no main content give an empty string. Malformed markup is
    parsed on a best-effort basis, and pages are never truncated by length or depth. Duplicate rows
    get the same result, and empty input gives empty output.
    """

    @arrow_udf("string")
    def predict_main_text(html: pa.Array) -> pa.Array:
        return _predict_main_texts(html, model, threshold)

    return pages.withColumn("text", predict_main_text(make_valid_utf8("html")))
