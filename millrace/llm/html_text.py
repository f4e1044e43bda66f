"""Main text of web pages: the region of a page with the highest score.

A page is read as a sequence of tags and words. Words score positive where
main text usually stands and negative elsewhere, tags cost as much as they
speak against main text. The weights are counted on a few labelled pages. One
linear scan finds the contiguous region with the highest sum.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.texts import per_text

#: In a tag, a quotation mark opens a value only after an equals sign.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'=]|=\s*\"[^\"]*\"|=\s*'[^']*'|[=\"'])*+)>|[^<]+|<", re.S)
#: Elements whose content is not markup.
_RAW = re.compile(r"script|style|textarea|title|noscript|iframe|xmp", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not interrupt a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_ASIDE = frozenset(
    "head nav footer aside button select option menu dialog template svg math object canvas script style title"
    " noscript iframe textarea xmp".split()
)
_MAIN = frozenset(["article", "main"])
#: Names in class, id and role attributes of what surrounds the main text. They count as a whole, with the usual words
#: for a page's parts before and after them: "cookie-notice" is an aside, "no-sidebar" and "share-price" are not.
_ASIDE_NAMES = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|post|article|entry|cookie|social)[_-])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|disqus|footer|masthead"
    r"|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|responses|share|sharing|sidebar|signup"
    r"|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-]?(?:area|articles|banner|bar|block|body|box|buttons?|container|content|form|icons|inner|item|links|list|menu|notice|popup|posts"
    r"|section|slot|thread|unit|widget|wrap|wrapper|\d+))*(?=$|\s)",
    re.I,
)
#: Comments often outweigh the text that they follow.
_TALK_NAMES = re.compile(r"comment|disqus|replies|responses", re.I)
_NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Labelled pages, made up: what stands between the two marks {{ and }} is the main text.
LABELLED_PAGES = (
    "<html><head><title>Bread</title></head><body><nav><ul><li><a>Home</a></li><li><a>Shop</a></li></ul></nav>{{<article><h1>Rye bread</h1>"
    "<p>Mix the flour with <b>warm</b> water.</p><p>Wait a day.<br>Bake it for an hour.</p></article>}}<footer><p>All rights reserved</p></footer></body></html>",
    "<body><header><h1>Daily Paper</h1></header><div class='ad'><p>Buy two lamps</p></div><div><p>Edition of Monday evening</p></div><main>{{<h2>Rain</h2><p>It rained in <i>most</i> places today.</p>"
    "<ul><li>North: heavy</li><li>South: light</li></ul>}}</main><aside><p>Most read this week</p></aside></body>",
    "<body><div class='menu'><a>News</a> <a>Sport</a></div>{{<div><h1>Old bridges</h1><p>The stone bridge is older than the town.</p><blockquote>Nobody knows"
    " who built it.</blockquote><p>It has <em>four</em> arches.</p></div>}}<div id='comments'><p>Nice bridge</p></div><form><label>Name</label></form></body>",
    "<body><div class='sidebar'><ul><li><a>Archive</a></li></ul></div><article>{{<h1>Tea</h1><table><tr><td>Green</td><td>80 degrees</td></tr></table><p>Pour"
    " slowly and wait.</p>}}</article><div class='cookie-notice'><p>We use cookies</p><button>Fine</button></div></body>",
)


@dataclass(frozen=True)
class _Part:
    """A tag or a piece of text, where it stands, and whether it breaks a line."""

    kind: str
    text: str
    place: str
    breaks: bool


@dataclass
class _Wrapper:
    """A form or a block named like an aside: its words, and the share of the page's words from which it is no aside."""

    most: float
    words: int


def _parts(page: str) -> list[_Part]:
    """Tags and texts of a page in order.

    A text's place is "aside" in menus, notices and the like, "main" in an
    article, else "plain", or "outside" if the page has an article elsewhere.
    Forms and blocks named like an aside may wrap the main text: those that hold
    most of the page's words are plain.
    """
    parts, wrappers, words = _placed_parts(page, frozenset())
    plain = frozenset(at for at, wrapper in enumerate(wrappers) if wrapper.words > wrapper.most * words)
    if plain:
        parts, _, _ = _placed_parts(page, plain)
    texts = {part.place for part in parts if part.kind == "text" and part.text.strip()}
    # An article in a wrapper is the page's own if there is no other; else it is a comment or a teaser.
    places = {"wrapped": "aside", "wrapped article": "aside" if "main" in texts else "main"}
    if texts & {"main", "wrapped article"}:
        places["plain"] = "outside"
    return [_Part(p.kind, p.text, places[p.place], p.breaks) if p.place in places else p for p in parts]


def _placed_parts(page: str, plain: frozenset[int]) -> tuple[list[_Part], list[_Wrapper], int]:
    """Parts with their places, all wrappers in order, and the page's words; ``plain`` wrappers change no place."""
    parts: list[_Part] = []
    wrappers: list[_Wrapper] = []
    stack: list[tuple[str, str]] = [("", "plain")]
    #: Depth in the stack and number of every open wrapper.
    open_wrappers: list[tuple[int, int]] = []
    words = 0

    def close(depth: int) -> None:
        del stack[depth:]
        while open_wrappers and open_wrappers[-1][0] >= depth:
            wrappers[open_wrappers.pop()[1]].words += words

    at, size = 0, len(page)
    while at < size:
        token = _TOKEN.match(page, at)
        if token is None:
            parts.append(_Part("text", page[at], stack[-1][1], False))
            at += 1
            continue
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            if token[0][:2] not in ("<!", "<?"):
                parts.append(_Part("text", token[0], stack[-1][1], False))
                words += len(token[0].split())
            continue
        breaks = name not in _INLINE
        if token[1]:
            depth = next((n for n in range(len(stack) - 1, 0, -1) if stack[n][0] == name), 0)
            # A stray inline end tag never closes the block around it.
            if depth and (breaks or all(tag in _INLINE for tag, _ in stack[depth:])):
                close(depth)
            parts.append(_Part(f"/{name}", "", stack[-1][1], breaks))
            continue
        opens = name not in _VOID and not token[3].endswith("/") and not _RAW.fullmatch(name)
        if opens and name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack[-1][0] == name:
            close(len(stack) - 1)
        place = stack[-1][1]
        naming = " ".join(value.strip("\"'") for value in _NAMING.findall(token[3]))
        named = name not in ("html", "body") and _ASIDE_NAMES.search(naming)
        if name in _ASIDE or (name == "header" and place not in ("main", "wrapped article")):
            place = "aside"
        elif name in _MAIN:
            if place != "aside":
                place = "wrapped article" if name == "article" and (named or place.startswith("wrapped")) else "main"
        elif name == "form" or named:
            if opens:
                open_wrappers.append((len(stack), len(wrappers)))
                wrappers.append(_Wrapper(0.9 if named and _TALK_NAMES.search(named[0]) else 0.5, -words))
            if place != "aside" and not (opens and len(wrappers) - 1 in plain):
                place = "wrapped"
        parts.append(_Part(name, "", place, breaks))
        if _RAW.fullmatch(name):
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
        elif opens:
            stack.append((name, place))
    close(1)
    return parts, wrappers, words


@dataclass(frozen=True)
class RegionWeights:
    """What a word adds by its place, and what each tag costs."""

    words: dict[str, float]
    tags: dict[str, float]
    unknown_tag: float


def learn_weights(pages: tuple[str, ...] = LABELLED_PAGES) -> RegionWeights:
    """Count places and tags inside and outside the labelled regions.

    Words weigh the log-odds of their place. A tag costs minus the logarithm of
    its share inside, so tags usual in main text cost next to nothing.
    """
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    for page in pages:
        within = False
        for part in _parts(page):
            if part.kind != "text":
                (inside if within else outside)[part.kind] += 1
                continue
            for piece in re.split(r"(\{\{|\}\})", part.text):
                if piece in ("{{", "}}"):
                    within = piece == "{{"
                else:
                    (inside if within else outside)[f"word {part.place}"] += len(piece.split())
    places = ("main", "plain", "outside", "aside")
    words = {place: math.log((inside[f"word {place}"] + 0.5) / (outside[f"word {place}"] + 0.5)) for place in places}
    # Asides within the region are left out anyway, so a long one must not cut a short last paragraph off.
    words["aside"] *= 0.1
    kinds = {kind for kind in inside | outside if not kind.startswith("word ")}
    # One word must outweigh the tags of its own paragraph, hence the tenth.
    tags = {kind: 0.1 * math.log((inside[kind] + 0.5) / (inside[kind] + outside[kind] + 1)) for kind in kinds}
    return RegionWeights(words, tags, 0.1 * math.log(0.5))


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; (0, 0) if none is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, found = total, (start, at + 1)
    return found


def main_text(page: str, weights: RegionWeights) -> str:
    """The main text of a page; empty if it has none.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line. Asides within the region,
    such as adverts or comments, are left out.
    """
    parts = _parts(page)
    scores = [
        weights.words[part.place] * len(part.text.split()) if part.kind == "text" else weights.tags.get(part.kind, weights.unknown_tag)
        for part in parts
    ]
    start, end = best_region(scores)
    blocks: list[str] = []
    line: list[str] = []
    for part in [*parts[start:end], _Part("end", "", "main", True)]:
        if part.kind == "text":
            if part.place != "aside":
                line.append(part.text)
        elif part.breaks:
            block = " ".join(html.unescape("".join(line)).split())
            if block:
                blocks.append(block)
            line = []
        elif part.kind == "br":
            line.append(" ")
    return "\n\n".join(blocks)


def with_main_text(pages: DataFrame, weights: RegionWeights | None = None, page: str = "html", column: str = "text") -> DataFrame:
    """Add ``column`` with the main text of every whole page; a null page counts as empty."""
    learnt = weights or learn_weights()

    def make() -> Callable[[str], tuple]:
        return lambda whole: (main_text(whole, learnt),)

    return pages.withColumn(column, per_text(make, "text string")(F.col(page)).getField("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
