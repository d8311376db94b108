"""Main text of web pages by block rules in two passes.

A page is cut into blocks, the stretches of text between block-level tags.
The first pass decides each block on its own: parts of the page frame (menus,
footers, forms and the like) and blocks full of links are boilerplate; long
blocks with sentences or many function words are text. Short blocks, which look alike in
menus and in articles, stay open, unless they are sentences in what the page
marks as its main part. The second pass gives each open block the label of its
nearest decided neighbours.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shorter blocks (in characters) say too little about themselves.
SHORT = 70
MAX_LINK_SHARE = 0.4
MIN_FUNCTION_WORDS = 0.15

#: Frequent function words of English, German, French, Spanish, Italian, Dutch and Portuguese.
FUNCTION_WORDS = frozenset("""
a an and are as at be but by for from has have in is it not of on or that the this to was were with
auf aus das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von werden zu
au aux avec ce dans de des du elle en est et il la le les ne pas pour que qui se sur un une
al como con del el ella es las lo los más no para pero por su una y
che di gli i il non per più si sono een het van voor zijn ao com da do e é em não o os uma
""".split())

#: Tags whose contents are never text of the page.
_HIDDEN = frozenset("audio canvas datalist embed head iframe map math noscript object script style svg template title video".split())
#: Tags that frame a page, or hold its controls.
_FRAME = frozenset("aside button dialog fieldset footer header label menu nav select textarea".split())
_MAIN = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr
""".split())
#: Names (roles, classes and ids) of adverts, notices, related links and reader comments, and of page frames.
_FOREIGN = (
    "ads?|advert\\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|"
    "menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\\w*|related|replies|respond|search|"
    "shar(?:e|ing)|sidebar|social|sponsor\\w*|subscribe|toolbar"
)
#: Words that say no more than that something is a part of the page.
_PARTS = (
    "area|article|articles|bar|block|bottom|box|container|footer|form|inner|item|left|links|list|main|module|page|panel|"
    "post|posts|right|section|signup|site|thread|top|widget|wrap|wrapper"
)
#: A name made up of these words alone: "cookie-notice", but not "comments-open" or "with-sidebar".
_FOREIGN_NAME = re.compile(f"(?:(?:{_PARTS})[-_]+)*(?:{_FOREIGN})(?:[-_]+(?:{_PARTS}|{_FOREIGN}))*|widget", re.IGNORECASE)
#: Reader comments may hold articles of their own, unlike wrappers around the page's article.
_COMMENTS = re.compile("comment|disqus|replies|respond", re.IGNORECASE)
#: An element that also has one of these names holds text, whatever its other names are.
_TEXT_NAMES = frozenset("article content entry main post story".split())

#: Open elements that a start tag ends, and those beyond which it doesn't.
_CELLS, _ROWS = ("td", "th"), ("tr", "td", "th")
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (_CELLS, ("tr", "table")), "th": (_CELLS, ("tr", "table")), "tr": (_ROWS, ("table",)),
    "tbody": (("thead", "tbody"), ("table",)), "tfoot": (("thead", "tbody"), ("table",)),
    "option": (("option",), ("select", "datalist")), "optgroup": (("option", "optgroup"), ("select",)),
} | dict.fromkeys("""
address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hgroup hr main menu nav ol p pre search section summary table ul
""".split(), (("p",), ("button", "caption", "object", "table", "td", "th")))
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?…;](?=\W|$)|[。！？؟।۔]")

TEXT, OPEN, BOILERPLATE = 1, 0, -1


class _Blocks(HTMLParser):
    """Collects (text, characters in links, in a page frame, in the main part) of each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.open: list[tuple[str, str]] = []
        self.places: dict[str, list[int]] = {}  # of each tag among the open elements; all but inline ones also under ""
        self.within = {"hidden": 0, "frame": 0, "named": 0, "main": 0, "link": 0, "": 0}
        self.wrappers = 0  # elements named like frames that hold the main part
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            frame = self.within["frame"] > 0 or self.within["named"] > self.wrappers
            self.blocks.append((text, self.linked, frame, self.within["main"] > 0))
        self.parts, self.linked = [], 0

    def kind(self, tag: str, attributes: list[tuple[str, str | None]]) -> str:
        if tag in _HIDDEN:
            return "hidden"
        if tag == "a":
            return "link"
        if tag in ("html", "body"):
            return ""
        # A header inside the article is its heading, not the page's.
        if tag in _FRAME and not (tag == "header" and self.within["main"]) or any(k == "hidden" for k, _ in attributes):
            return "frame"
        names = " ".join(v for k, v in attributes if v and k in ("class", "id", "role")).lower().split()
        # Some pages are one form from end to end, so what it holds decides, as for a name.
        foreign = [name for name in names if _FOREIGN_NAME.fullmatch(name)] if _TEXT_NAMES.isdisjoint(names) else []
        if tag == "form" or foreign:
            return "frame" if any(map(_COMMENTS.search, foreign)) else "named"
        return "main" if tag in _MAIN else ""

    def last(self, *tags: str) -> int:
        """Place of the innermost open element with one of these tags, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")  # which pages may leave open
        ended, beyond = _ENDS.get(tag, ((), ()))
        if self.last(*ended) > self.last(*beyond):
            self.end_block()
            self.pop_to(min(self.places[t][-1] for t in ended if self.places.get(t) and self.places[t][-1] > self.last(*beyond)))
        if tag not in _INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        kind = self.kind(tag, attributes)
        if tag not in _INLINE or kind:
            for name in (tag,) if tag in _INLINE else (tag, ""):
                self.places.setdefault(name, []).append(len(self.open))
            self.open.append((tag, kind))
            self.within[kind] += 1
            if kind == "main" and self.within["main"] == 1:
                self.wrappers = self.within["named"]

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        # A stray end tag closes nothing; a real one also closes what was left open inside.
        at = self.last(tag)
        if at >= 0 and not (tag in _INLINE and self.last("") > at):
            self.pop_to(at)

    def pop_to(self, at: int) -> None:
        """Close the open element at a place and all inside it."""
        while len(self.open) > at:
            tag, kind = self.open.pop()
            self.within[kind] -= 1
            for name in (tag,) if tag in _INLINE else (tag, ""):
                self.places[name].pop()
        if not self.within["main"]:
            self.wrappers = 0

    def handle_data(self, data: str) -> None:
        if not self.within["hidden"]:
            self.parts.append(data)
            if self.within["link"]:
                self.linked += len(data.strip())


def _first_pass(text: str, linked: int, frame: bool, main: bool) -> int:
    if frame or linked > MAX_LINK_SHARE * len(text):
        return BOILERPLATE
    if len(text) < SHORT:
        # Where the page marks its main part, a sentence is text however short.
        return TEXT if main and _SENTENCE_END.search(text) else OPEN
    if _SENTENCE_END.search(text):
        return TEXT  # in any language
    words = _WORD.findall(text.lower())
    if sum(w in FUNCTION_WORDS for w in words) >= MIN_FUNCTION_WORDS * max(1, len(words)):
        return TEXT
    return OPEN


def _second_pass(labels: list[int]) -> list[bool]:
    """Whether each block is text; open ones follow their nearest decided neighbour.

    Text wins if both sides are as near. Blocks without any decided neighbour
    are not text.
    """
    before, last = [], None
    for i, label in enumerate(labels):
        last = (i, label) if label != OPEN else last
        before.append(last)
    kept, following = [False] * len(labels), None
    for i in range(len(labels) - 1, -1, -1):
        following = (i, labels[i]) if labels[i] != OPEN else following
        sides = [(abs(i - at), -label) for at, label in filter(None, (before[i], following))]
        kept[i] = bool(sides) and min(sides)[1] == -TEXT
    return kept


def main_text(html: str) -> str:
    """The main text of one page, one line per block; empty if there is none."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    labels = [_first_pass(*block) for block in page.blocks]
    # A page of short lines only, such as verse, has no block that is surely text.
    kept = _second_pass(labels) if TEXT in labels else [label == OPEN for label in labels]
    # Menus and adverts around the main part say nothing about the open blocks in it.
    inside = [i for i, (_, _, _, main) in enumerate(page.blocks) if main]
    marked = [labels[i] for i in inside]
    for i, keep in zip(inside, _second_pass(marked) if TEXT in marked else [label == OPEN for label in marked]):
        kept[i] = keep
    return "\n".join(text for (text, _, _, _), keep in zip(page.blocks, kept) if keep)


def extract(html: Column | str) -> Column:
    """The main text of each page; NULL and pages without text give an empty string."""

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return run.asNondeterministic()(html)
