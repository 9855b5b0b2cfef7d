"""Handwritten test pages with misleading IDs, class names and markup, never used for training.

Each page is an ``(html, expected_main_text)`` tuple.
"""

PARAGRAPH_1 = (
    "The council voted on Tuesday to rebuild the harbour wall, ending a dispute that has divided "
    "the town since the storms of last winter carried away forty metres of it."
)
PARAGRAPH_2 = (
    "Engineers expect the work to take two summers. Boats will be moved to the inner basin in the "
    "meantime, and the fish market is to stay open throughout, though with shorter hours."
)
PARAGRAPH_3 = (
    "Not everyone is convinced that the money will be found, as the grant covers only half of the "
    "cost and the rest has to be borrowed at rates that nobody can predict today."
)
READER_COMMENT = (
    "I have lived here for thirty years and have never seen such a waste of money. They could not "
    "even fix the road outside my house, and now they want to build a wall in the sea. Mark my "
    "words, it will be gone again within five years and we will all be paying for it for fifty."
)
TITLE = "Harbour wall to be rebuilt"
MENU = '<nav><a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a></nav>'
FOOTER = "<footer>&copy; 2024 The Gazette. All rights reserved.</footer>"


def _page(content_html, *text_blocks):
    return f"<html><body>{MENU}{content_html}{FOOTER}</body></html>", " ".join(
        [TITLE, *text_blocks]
    )


def _article(inner_html, *text_blocks, after=""):
    return _page(
        f"<article><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p>{inner_html}</article>{after}",
        PARAGRAPH_1,
        *text_blocks,
    )


def _section(section_id, heading):
    return _article(
        f'<section id="{section_id}"><h2>{heading}</h2><p>{PARAGRAPH_2}</p><p>{PARAGRAPH_3}</p></section>',
        *(heading, PARAGRAPH_2, PARAGRAPH_3),
    )


PAGES = {
    "section about side effects": _section("side-effects", "Side effects"),
    "section with a discussion": _section("discussion", "Discussion"),
    "section about a search": _section("search-for-funds", "The search for funds"),
    "article with a topic": _page(
        f'<article class="post topic-social-media"><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p></article>',
        PARAGRAPH_1,
    ),
    "heading about related work": _article(
        f'<h2 id="related-work">Related work</h2><p>{PARAGRAPH_2}</p>',
        "Related work",
        PARAGRAPH_2,
    ),
    "comments as the subject": _article(
        f"<h2>Comments from the mayor</h2><p>No comment.</p><p>{PARAGRAPH_2}</p>",
        *("Comments from the mayor No comment.", PARAGRAPH_2),
    ),
    "named words at the start": _article(
        f'<p><span class="legal-term">Habeas corpus</span>, said the judge. {PARAGRAPH_2}</p>',
        f"Habeas corpus, said the judge. {PARAGRAPH_2}",
    ),
    "custom tags and icons": _article(
        f'<p>{PARAGRAPH_2} H<x-sub>2</x-sub>O is in the <a href="/p">plan<svg><path/></svg></a>.</p>',
        f"{PARAGRAPH_2} H2O is in the plan.",
    ),
    "two boxes around an advert": _page(
        f'<main><h1>{TITLE}</h1><div class="intro"><p>{PARAGRAPH_1}</p><p>{PARAGRAPH_2}</p></div>'
        f'<div class="ad">Buy our boots today</div><div class="rest"><p>{PARAGRAPH_3}</p></div></main>',
        *(PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3),
    ),
    "plain box of comments": _article(
        "", after=f"<div><h2>Comments</h2><p>{READER_COMMENT}</p></div>"
    ),
    "comments inside the article": _article(
        f'<p>{PARAGRAPH_2}</p><section id="comments"><h2>Comments</h2><p>{READER_COMMENT}</p></section>',
        PARAGRAPH_2,
    ),
    "discussion among readers": _article(
        "",
        after=f'<div id="discussion"><div class="c"><b>Pat wrote:</b><p>{READER_COMMENT}</p></div>'
        f'<div class="c"><b>Sam wrote:</b><p>{PARAGRAPH_3}</p></div></div>',
    ),
    "furniture inside the article": _article(
        f'<div class="ad-slot">Save on boots this week only.</div><p>{PARAGRAPH_2}</p>'
        '<aside><h3>Related</h3><ul><li><a href="/a">Storm damage in pictures</a></ul></aside>'
        f"<p>{PARAGRAPH_3}</p><form><label>Your address</label><input><button>Subscribe</button></form>",
        *(PARAGRAPH_2, PARAGRAPH_3),
    ),
    "custom elements as parts": _page(
        f"<cookie-banner><p>We use cookies to improve your visit.</p></cookie-banner>"
        f"<news-story><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p><p>{PARAGRAPH_2}</p></news-story>"
        f"<site-sidebar><p>{READER_COMMENT}</p></site-sidebar>",
        *(PARAGRAPH_1, PARAGRAPH_2),
    ),
    "table, list and quotation": _article(
        "<table><tr><th>Year<th>Cost<tr><td>2025<td>3 million</table><ul><li>Stone<li>Steel</ul>"
        f"<blockquote><p>{PARAGRAPH_2}</p></blockquote>",
        *("Year Cost 2025 3 million Stone Steel", PARAGRAPH_2),
    ),
}
