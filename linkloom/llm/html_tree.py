"""Parse the block structure of HTML pages into flat arrays for computing node features."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from linkloom.llm.arrays import offsets_of, run_start_mask

# Node kinds and their HTML tags. All other tags are treated as inline, as in a browser.
KINDS = {
    "page": "",
    "text": "",
    "box": "div center details hgroup marquee",
    "section": "section",
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "figure": "figure figcaption caption",
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer address",
    "sidebar": "aside dialog",
    "form": "form fieldset label legend search",
}
NON_TEXT_TAGS = "template svg object canvas audio video select button"
CONTROL_TAGS = "input select button"
IGNORED_TAGS = "html head body area base col embed img link meta param source track wbr"

# Keywords in an id, class or role attribute that indicate an element's purpose.
HINTS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "header": "banner header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle adsense advert advertisement advertising promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments disqus replies reply respond",
    "talk": "discussion responses thread",
    "social": "byline follow meta share sharing social tags",
}

# Generic layout words that accompany a hint in element names. A name containing any other word,
# such as "side-effects", may describe the topic of the text rather than the layout.
LAYOUT_WORDS = (
    "area articles bar block bottom box buttons container global inline inner item left links list "
    "page panel posts primary reader right section site slot stories top unit user wrap wrapper"
)

# Keywords and prefixes that are common in short boilerplate text around an article.
TEXT_CUES = {
    "comments": "comment comentario kommentar replies reply",
    "talk": "discussion responses",
    "author": "ago anonymous said: says: wrote",
    "sidebar": "popular recommended related trending",
    "advert": "advert sponsor",
    "notice": "cookie privacy",
    "form": "follow login newsletter share sign subscribe tags:",
    "footer": "© copyright rights",
}
_CUE_CHARS = 300

# Filler words that accompany a cue in section captions, as in "Leave a reply".
CAPTION_WORDS = (
    "a add all articles leave most now our post posts reader stories this us user your"
)

# Open elements that each start tag implicitly closes, innermost first.
_ENDED_BY = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

KIND = {name: index for index, name in enumerate(KINDS)}
_KIND_OF_TAG = {tag: KIND[name] for name, tags in KINDS.items() for tag in tags.split()}
_HINT_BIT = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
_CUE_BIT = {
    word: 1 << bit
    for bit, words in enumerate(TEXT_CUES.values())
    for word in words.split()
}
_LAYOUT = frozenset([*LAYOUT_WORDS.split(), *_HINT_BIT])
_UNSEEN, _CONTROLS, _IGNORED = (
    frozenset(tags.split()) for tags in (NON_TEXT_TAGS, CONTROL_TAGS, IGNORED_TAGS)
)

# Extra flags in the hint and cue bitmasks, respectively: a name contains only hints and layout
# words, and a text contains only cues and caption words.
_PLAINLY_NAMED = 1 << len(HINTS)
_ONLY_CUES = 1 << len(TEXT_CUES)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CUE = re.compile("(?<![a-z])(?:" + "|".join(_CUE_BIT) + ")")
_CAPTION = re.compile(
    rf"(?:[\W\d]|{_CUE.pattern}(?:s|e|ed|isement)?\b|(?:{'|'.join(CAPTION_WORDS.split())})\b)*+"
)

_FIELDS = (
    "parent",
    "depth",
    "kind",
    "hints",
    "signature",
    "chars",
    "link_chars",
    "cues",
)


def _extract_hint_bits(names: str) -> int:
    hints = 0
    for name in _STATE_CLASS_PATTERN.sub("", names).split():
        tokens = {token.lower() for token in _NAME_PART.findall(name)}
        name_bits = sum({_HINT_BIT.get(token, 0) for token in tokens})
        hints |= name_bits | _PLAINLY_NAMED * (
            name_bits > _HINT_BIT["content"] and tokens <= _LAYOUT
        )
    return hints


def _extract_cue_bits(text: str) -> int:
    text = text.lower() if len(text) < _CUE_CHARS else ""
    cues = sum({_CUE_BIT[cue] for cue in _CUE.findall(text)})
    return cues | _ONLY_CUES * bool(cues and _CAPTION.fullmatch(text))


def _read_attributes(attributes: str) -> tuple[int, int, bool]:
    """Return an element's hint bits, a hash of its class attribute, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(
        values.get(name, "") for name in ("id", "class", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return _extract_hint_bits(names), hash(values.get("class", "")), is_hidden


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements. Its children are attached to ``node`` at ``depth``.

    ``block`` is the node index of the innermost block, which may be the element itself.
    """

    tag: str
    node: int
    depth: int
    block: int
    has_node: bool = False
    is_unseen: bool = False


class _PageParser:
    """Parser that appends one page's nodes in document order, tolerating unclosed and stray tags.

    Only block elements end a text run. A custom or hinted inline element that starts a run gets a
    provisional node, which is kept if the element contains blocks. Otherwise its text is merged
    into the run, and the run inherits its hints if it accounts for nearly all of the run's text.
    """

    def __init__(
        self, nodes: list[tuple], ends: list[int], texts: list[str], controls: list[int]
    ):
        self._nodes = nodes
        self._ends = ends
        self._texts = texts
        self._controls = controls
        self._open = [_OpenElement("/", -1, 0, -1)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._has_text = False
        self._link_chars = self._link_depth = self._run_hints = self._named_pieces = 0

    def read(self, page: str) -> None:
        self._start("", KIND["page"], 0, 0, is_block=True)
        tokens = _MARKUP.split(page.removeprefix("\ufeff"))
        self._add_text(tokens[0])
        for slash, tag, attributes, text in zip(
            *(tokens[group::5] for group in range(2, 6))
        ):
            if tag and (tag := tag.lower()) not in _IGNORED:
                if slash and tag != "br":
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
            if text:
                self._add_text(text)
        self._close("")

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_unseen:
            self._run.append(html.unescape(text))
            self._has_text = self._has_text or bool(self._run[-1].strip())
            self._link_chars += len(text.strip()) if self._link_depth else 0

    def _add_node(self, *fields: int) -> None:
        self._nodes.append((self._open[-1].node, self._open[-1].depth, *fields))
        self._ends.append(len(self._nodes))

    def _end_run(self) -> None:
        if self._has_text:
            text = " ".join("".join(self._run).split())
            unhinted_text = (
                "".join(self._run[self._named_pieces :]).strip()
                if self._run_hints
                else ""
            )
            hints = self._run_hints * (5 * len(unhinted_text) < len(text))
            char_counts = len(text), min(self._link_chars, len(text))
            self._add_node(
                KIND["text"], hints, 0, *char_counts, _extract_cue_bits(text)
            )
            self._texts.append(text)
        self._run, self._has_text = [], False
        self._link_chars = self._run_hints = self._named_pieces = 0

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _start(
        self, tag: str, kind: int, hints: int, signature: int, is_block: bool
    ) -> None:
        self._add_node(kind, hints, signature, 0, 0, 0)
        node = len(self._nodes) - 1
        parent = self._open[-1]
        self._push(
            _OpenElement(
                tag, node, parent.depth + 1, node if is_block else parent.block, True
            )
        )

    def _close(self, tag: str) -> None:
        while True:
            element = self._open[-1]
            contains_blocks = element.node < len(self._nodes) - 1
            if element.has_node and (element.node == element.block or contains_blocks):
                self._end_run()
                self._ends[element.node] = len(self._nodes)
            elif element.has_node:
                self._run_hints |= self._nodes.pop()[_FIELDS.index("hints")]
                self._named_pieces = len(self._run)
                self._ends.pop()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                break
        if self._link_depth > len(self._open):
            self._link_depth = 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        for tag_to_close in (
            _ENDED_BY.get(tag, ("p",)) if tag in _KIND_OF_TAG or tag == "hr" else ()
        ):
            if self._open[-1].tag == tag_to_close:
                self._close(tag_to_close)
        if not self._open[-1].is_unseen:
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_run()
            elif tag == "a":
                self._link_depth = (
                    len(self._open) if "href" in attributes.lower() else 0
                )
            elif tag in _CONTROLS:
                self._controls.append(self._open[-1].block)
        if tag not in ("br", "hr", "input"):
            self._start_element(tag, attributes)

    def _start_element(self, tag: str, attributes: str) -> None:
        hints, signature, is_hidden = (
            _read_attributes(attributes) if attributes else (0, 0, False)
        )
        parent = self._open[-1]
        if is_hidden or parent.is_unseen or tag in _UNSEEN:
            if not attributes.endswith("/"):
                self._push(parent._replace(tag=tag, has_node=False, is_unseen=True))
        elif tag in _KIND_OF_TAG:
            self._end_run()
            self._start(tag, _KIND_OF_TAG[tag], hints, signature, is_block=True)
        elif not self._has_text and (hints or "-" in tag):
            self._start(
                tag,
                KIND["box"],
                hints | _extract_hint_bits(tag),
                hash(tag),
                is_block=False,
            )
        elif self._open_tags[tag]:
            self._push(parent._replace(tag=tag, has_node=False))

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in _KIND_OF_TAG and not self._open[-1].is_unseen:
            self._end_run()
        if tag == "a":
            self._link_depth = 0


class PageTrees:
    """The block elements and text runs of a batch of pages, stored as nodes in document order.

    Attributes:
        texts: the text of each leaf, with HTML entities decoded and whitespace collapsed.
        leaves: the node index of each entry in ``texts``.
        page: the page index of each node.
        end: the exclusive end index of each node's subtree.
        controls: the number of buttons and input fields directly inside each node.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    signature: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    cues: np.ndarray

    def __init__(self, pages: Iterable[str | None]):
        nodes, ends, self.texts, controls = [], [], [], []
        for page in pages:
            _PageParser(nodes, ends, self.texts, controls).read(page or "")
        vars(self).update(zip(_FIELDS, np.array(nodes, np.int64).T))
        self.end = np.array(ends)
        self.controls = np.bincount(np.array(controls, int), minlength=len(ends))
        self.page = np.cumsum(self.is_a("page")) - 1
        self.leaves = np.flatnonzero(self.is_a("text"))

    def is_a(self, *kinds: str) -> np.ndarray:
        """Flag nodes of any of the given kinds."""
        return np.isin(self.kind, [KIND[kind] for kind in kinds])

    def has_hint(self, *hints: str) -> np.ndarray:
        """Flag nodes whose attributes match any of the given hints."""
        return self.hints & sum(1 << list(HINTS).index(hint) for hint in hints) > 0

    @property
    def is_plainly_named(self) -> np.ndarray:
        """Mask of nodes with an unambiguous boilerplate name (only hints and layout words)."""
        return self.hints & _PLAINLY_NAMED > 0

    @property
    def is_caption(self) -> np.ndarray:
        """Mask of text nodes that are boilerplate captions (only cues and caption words)."""
        return self.cues & _ONLY_CUES > 0

    def has_cue(self, *cues: str) -> np.ndarray:
        """Flag short text nodes that contain any of the given cues."""
        return self.cues & sum(1 << list(TEXT_CUES).index(cue) for cue in cues) > 0

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum integer or boolean ``values`` over each node's subtree."""
        prefix_sums = offsets_of(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Flag the nodes in ``mask`` and all of their descendants."""
        end_counts = np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the value at the root of its page."""
        return values[self.is_a("page")][self.page]

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Flag each page's highest-scoring node if its score is positive. Ties go to the first."""
        order = np.lexsort((-scores, self.page))
        is_best = np.zeros(len(scores), bool)
        is_best[order[run_start_mask(self.page)]] = True
        return is_best & (scores > 0)
