"""Tests for main text extraction from HTML. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.html_extraction import extract_main_text, train_extractor
from linkloom.llm.html_features import build_model_input
from linkloom.llm.html_tree import HINTS, PageTrees
from linkloom.llm.tree_model import TreeModel, TreeBatch, sum_product
from tests.llm import tricky_pages
from tests.support.compare import assert_rows, rows
from tests.support.warehouse import create_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELLED_SCHEMA = "html string, main_text string"


def labelled_page(seed):
    rng = random.Random(seed)

    def random_text(max_words):
        return " ".join(
            rng.choices(["lorem", "ipsum", "dolor", "sit"], k=rng.randint(1, max_words))
        )

    def make_section(tag, css_class, inner):
        variants = f"<{tag}>{inner}</{tag}>", f"<div class={css_class}>{inner}</div>"
        return variants[seed % 2] if tag == "article" or rng.random() < 0.7 else ""

    blocks = [random_text(60) for _ in range(rng.randint(1, 5))]
    title = [random_text(6)] * (seed % 5 > 0)
    body = make_section("aside", "ad", random_text(20)).join(
        f"<p>{block}</p>" for block in blocks
    )
    html = (
        make_section("nav", "menu", f"<a href=/>{random_text(2)}</a>" * 3)
        + make_section(
            "article", "post", "".join(f"<h1>{line}</h1>" for line in title) + body
        )
        + make_section(
            "aside", "comments", f"<p>{random_text(90)}</p>" * rng.randint(1, 9)
        )
        + make_section("footer", "footer", random_text(20))
    )
    return html, " ".join(title + blocks)


def make_adversarial_page(seed):
    """Return the HTML and main text of a page whose article contains boilerplate keywords."""
    rng, main_blocks = random.Random(seed), []
    pick = rng.choice

    def text(min_words, max_words):
        return " ".join(
            rng.choices(["lorem", "ipsum", "sit"], k=rng.randint(min_words, max_words))
        )

    def id_attr():
        return pick(["", f" id={pick(pick(list(HINTS.values())).split())}-lorem"])

    def add_main(tag, words, attrs=""):
        main_blocks.append(f"{words} {len(main_blocks)}")
        return f"<{tag}{attrs}>{main_blocks[-1]}</{tag}>"

    def prose():
        return "".join(add_main("p", text(12, 60)) for _ in range(rng.randint(1, 2)))

    def comments():
        thread = f"<div class=c><b>Ann wrote:</b><p>{text(9, 80)}</p></div>" * 2
        titled = f"<h2>Comments</h2><p>{text(9, 80)}</p>"
        variants = [
            ("div", titled),
            ("section id=comments", titled),
            ("div id=discussion", thread),
        ]
        return pick(
            [f"<{tag}>{inner}</{tag.split()[0]}>" for tag, inner in variants] + [""] * 3
        )

    builders = [
        lambda: f"<section{id_attr()}>{add_main('h2', text(1, 4))}{prose()}</section>",
        lambda: f"<section id=responses>{add_main('h2', 'Responses')}{prose()}</section>",
        lambda: add_main(
            "h2", pick(["Popular", "Reply", "Sit"]) + f" {text(1, 4)}", id_attr()
        )
        + prose(),
        lambda: f"<div class=x{len(main_blocks)}>{prose()}</div>",
        lambda: add_main("p", pick(["Reply", "Sit"]) + f" {text(1, 4)}"),
        lambda: f"<blockquote>{prose()}</blockquote>",
        lambda: f"<ul>{add_main('li', 'sit')}{add_main('li', text(1, 5))}</ul>",
        lambda: f"<table><tr>{add_main('td', 'sit')}{add_main('td', 'sit')}</tr></table>",
        lambda: f"<div class=promo>{text(3, 20)}</div>",
        lambda: f"<aside><h3>Popular</h3><ul><li><a href=/>{text(2, 6)}</a></ul></aside>",
        lambda: f"<form><label>{text(1, 3)}</label><input></form>",
    ]
    article = add_main("h1", text(2, 8)) + pick([prose, prose, builders[3]])()
    article += "".join(pick(builders)() for _ in range(rng.randint(0, 4))) + comments()
    tag = pick(["article", "main", "div class=post"])
    notice = f"<p>{text(5, 20)}</p>"
    html = f"<nav><a href=/>{text(2, 5)}</a></nav>"
    html += pick(["", f"<div class=consent-banner>{notice}</div>"])
    html += f"<{tag}{id_attr()}>{article}</{tag.split()[0]}>{comments()}"
    html += pick(["", f"<div class=sidebar><p>{text(9, 80)}</p></div>"])
    return f"{html}<footer>© {text(2, 9)}</footer>", " ".join(main_blocks)


@pytest.fixture(scope="module")
def model(spark):
    pages = [*map(labelled_page, range(150)), (None, "x"), ("<p>x", None)]
    return train_extractor(create_dataframe(spark, pages, LABELLED_SCHEMA))


def test_exact_match_rate_on_held_out_pages(table, model):
    result_df = extract_main_text(
        table([labelled_page(seed) for seed in range(500, 700)], LABELLED_SCHEMA), model
    )
    assert np.mean([expected == text for _, expected, text in rows(result_df)]) >= 0.98


def test_model_handles_misleading_boilerplate_keywords(table):
    cases = [
        *tricky_pages.PAGES.items(),
        (None, (None, "")),
        *[("twice", ("", ""))] * 2,
    ]
    pages = [(len(url or ""), url, html) for url, (html, _) in cases]
    labelled_df = table(
        [make_adversarial_page(seed) for seed in range(600)], LABELLED_SCHEMA
    )
    result_df = queries.main_text_report(table(pages, PAGES_SCHEMA), labelled_df)
    assert_rows(
        result_df, [(len(url or ""), url, text, len(text)) for url, (_, text) in cases]
    )


def test_edge_case_pages(table, model):
    prose = "lorem ipsum dolor sit " * 5 + "end"
    pages = [(None, ""), ("", ""), ("<script>x</script>", ""), *[labelled_page(1)] * 2]
    pages += [("<div class=post>" + "<div>" * 20_000 + f"<p>{prose}", prose)]
    pages += [
        (
            "<article>" + f"<p>{prose}" * 20_000 + "</article>",
            " ".join([prose] * 20_000),
        )
    ]
    result_df = extract_main_text(table(pages, LABELLED_SCHEMA), model)
    assert_rows(result_df.select("html", "text"), pages)


def test_training_requires_at_least_one_page(table):
    with pytest.raises(ValueError, match="at least one"):
        train_extractor(table([], LABELLED_SCHEMA))
    with pytest.raises(ValueError, match="at least one"):
        train_extractor(table([labelled_page(1)], LABELLED_SCHEMA), max_tags=3)


@pytest.mark.parametrize(
    "html, runs",
    [
        ("<p> caf&eacute; &amp;lt;\n b<b>a</b>r <br>x<P>y", ["café &lt; bar x", "y"]),
        (
            "<title>t</title><script>'</p>'</script>a<!-- <p>b -->c<style>p{}</STYLE>",
            ["ac"],
        ),
        ("<a title='1 > 0' href=x>one</a> < two <img alt=\"it's\">", ["one < two"]),
        ("<div hidden><p>a</div>b<p style='display: none'>c<p>d<svg/>", ["b", "d"]),
        ("</div><li>a<li>b</ul></p><td>c<!-- open", ["a", "b", "c"]),
        (
            "H<x-sub>2</x-sub>O <a>plan<svg><g><div>no</div></g></svg></a>.",
            ["H2O plan."],
        ),
        (
            "<p><b class=ad><x-y><svg/>one</x-y> <b>two</b></b>, three",
            ["one two, three"],
        ),
        (
            "<span class=ad>a<p>b</p>c</span>d<hr>e<i hidden>f</i>g",
            ["a", "b", "c", "d", "eg"],
        ),
    ],
)
def test_text_runs(html, runs):
    assert PageTrees([html]).texts == runs


MARKUP = "<p> </p> <div> </div> <a <li> <h1> <nav> <!-- --> <script> href= \" ' > < & x".split()
MARKUP += ["<x-y>", "</x-y>", "<svg>", "</svg>", "<input>", "<b class=ad>", "</b>"]


@given(
    st.lists(
        st.lists(st.sampled_from([*MARKUP, " "])).map("".join), min_size=1, max_size=3
    )
)
def test_features_are_finite_and_independent_of_batching(pages):
    batched = build_model_input(PageTrees(pages)).features
    per_page = np.concatenate(
        [build_model_input(PageTrees([page])).features for page in pages]
    )
    assert np.isfinite(batched).all() and (batched == per_page).all()


def test_sum_product_matches_exhaustive_enumeration():
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(0).normal(size=(7, 3))
    total, event_weights = 0, 0
    for labels in map(np.array, product([False, True], repeat=7)):
        parent_labels = np.append(labels, True)[parent]
        events = np.column_stack(
            [labels, labels & ~parent_labels, ~labels & parent_labels]
        )
        weight = np.exp(potentials[events].sum())
        total = total + weight
        event_weights = event_weights + weight * events
    marginals, log_z = sum_product(TreeBatch(parent, depth, None), potentials)
    assert marginals == pytest.approx(event_weights / total) and log_z == pytest.approx(
        np.log(total)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([True, False, True, True])
    trees = TreeBatch(
        np.array([-1, 0, 1, 0]), np.array([0, 1, 2, 1]), rng.normal(size=(4, 2))
    )
    weights = [rng.normal(size=shape) for shape in ((2, 3), (2, 5), (5, 3))]
    events = np.array([[1, 0, 0], [0, 0, 1], [1, 1, 0], [1, 0, 0]])

    def loss(w_linear, w_hidden, w_output):
        potentials = (
            trees.features @ w_linear
            + np.maximum(trees.features @ w_hidden, 0) @ w_output
        )
        return sum_product(trees, potentials)[1] - (potentials * events).sum()

    perturbations = [1e-7 * rng.normal(size=matrix.shape) for matrix in weights]
    predicted_delta = sum(
        map(np.vdot, TreeModel(*weights).gradients(trees, labels), perturbations)
    )
    actual_delta = loss(*map(np.add, weights, perturbations)) - loss(*weights)
    assert actual_delta == pytest.approx(predicted_delta, rel=1e-4)
