"""The main text of web pages, by two passes of block rules.

A page is cut into blocks of text.  The first pass decides by a block's surroundings,
length, link density and stop-word density whether it belongs to the main text.  Short
blocks that these rules leave open then take the label of the nearest decided
neighbour.  Blocks inside an ``article`` or ``main`` element are only rejected for what
surrounds them, so odd or terse paragraphs of an article stay.  The work for a page grows with
its length, however broken its markup is.
"""

from __future__ import annotations

import dataclasses
import html
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHORT_CHARS = 70
LONG_CHARS = 200
LINK_SHARE = 0.33
STOP_SHARE_LOW = 0.15
STOP_SHARE_HIGH = 0.3

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they "
    "this to was were when which who will with you "
    "als auf aus bei das dem den der des die ein eine einen er es für im in ist mit nicht sich sie sind und von war zu "
    "au avec ce dans de des du elle en est et il la le les ne pas plus pour qui que se son sur un une "
    "al como con de del el ella en es la las lo los no para por que se su sus un una y".split()
)

#: Elements whose content is never main text.
_ASIDE = frozenset("aside button dialog footer form head menu nav select".split())
#: Elements whose content isn't markup or isn't shown.
_RAW = "script|style|noscript|template|iframe|svg|textarea|object|title"
#: Classes, ids and roles that mark such content.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted promotion related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget "
    "comment-form comment-list comment-section comments-area comments-section cookie-banner cookie-notice post-comments "
    "read-more related-articles related-posts related-stories share-buttons social-share".split()
)
#: Words that mark it outside an article also as the first or last part of a class, or the last part of an id.
_LAYOUT_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comments cookie cookies disqus footer gdpr masthead "
    "menu nav navbar navigation newsletter popup promo sidebar sponsored toolbar".split()
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new element of the same kind closes, and the containers that stop this.
_SELF_CLOSING = {
    "p": _BLOCKS - {"p"},
    "li": {"ul", "ol", "menu"},
    "dt": {"dl"},
    "dd": {"dl"},
    "option": {"select"},
    "td": {"table"},
    "th": {"table"},
    "tr": {"table"},
}

#: What stands between a tag's name and its end.  It is never tried again in parts, so a page takes one pass.
_INSIDE = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
_PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b{_INSIDE}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-z][\w:-]*+)({_INSIDE})>",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_WORD = re.compile(r"[^\W\d_]+")


@dataclasses.dataclass
class Block:
    """A run of text between block-level tags, and where it stood."""

    text: str
    linked_chars: int
    aside: bool
    article: bool
    heading: bool


def _marks_aside(classes: list[str], id_: str, article: bool) -> bool:
    """Whether these names mark an aside; in an article only whole names do, as its parts have names too."""
    if not _ASIDE_NAMES.isdisjoint(classes) or id_ in _ASIDE_NAMES:
        return True
    if article:
        return False
    parts = [re.split("[_-]+", name) for name in classes]
    return any(not _LAYOUT_WORDS.isdisjoint((p[0], p[-1])) for p in parts) or re.split("[_-]+", id_)[-1] in _LAYOUT_WORDS


def _is_aside(tag: str, attributes: str, article: bool) -> bool:
    if tag in _ASIDE or (tag == "header" and not article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    # The first of several attributes of one name counts.
    values = {name.lower(): "".join(value) for name, *value in reversed(_ATTRIBUTE.findall(attributes))}
    if values.get("hidden", "until-found").lower() != "until-found" or values.get("aria-hidden", "").strip().lower() == "true":
        return True
    if _NO_DISPLAY.search(values.get("style", "")):
        return True
    if re.fullmatch("h[1-6]", tag):
        return False
    classes = f"{values.get('class', '')} {values.get('role', '')}".lower()
    # "has-sidebar" tells of the page's layout, and "comment-enabled" of an article's settings.
    classes = re.sub(r"\b(?:has|with|no|without)[_-]\S+", "", classes)
    # A page builder calls every part of a page so, as in "elementor-widget-text-editor".
    classes = re.sub(r"\belementor-widget\b", "", classes)
    return _marks_aside(classes.split(), values.get("id", "").strip().lower(), article or tag == "article")


def blocks(page: str) -> Iterator[Block]:
    """The non-empty text blocks of a page in order, white space collapsed and references decoded."""
    # Open elements: tag, whether they hold asides, whether they are in an article.
    opened: list[tuple[str, bool, bool]] = [("", False, False)]
    # How many of each tag are open, and where those are that hold blocks.
    counts: Counter[str] = Counter()
    containers: list[int] = []
    pieces: list[str] = []
    linked, links, heading, at = 0, 0, False, 0

    def finished() -> Iterator[Block]:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            yield Block(text, linked, *opened[-1][1:], heading)
        pieces.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) if links else 0

    def close(tags: Sequence[str], stops: Collection[str] = ()) -> None:
        """Close the innermost open element of ``tags`` with all in it, unless one of ``stops`` is around it."""
        if not any(counts[t] for t in tags):
            return
        inner = range(len(opened) - 1, 0, -1) if tags[0] not in _BLOCKS else reversed(containers)
        for i in inner:
            if opened[i][0] in tags:
                counts.subtract(t for t, *_ in opened[i:])
                del opened[i:]
                while containers and containers[-1] >= i:
                    containers.pop()
                return
            if opened[i][0] in stops:
                return

    for part in _PART.finditer(page):
        take(page[at : part.start()])
        at = part.end()
        tag = (part[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            yield from finished()
            heading = False
        if tag == "br":
            take(" ")
        elif tag == "a":
            links = 0 if part[2] else 1
        if part[2]:
            close([tag])
        elif tag not in _VOID:
            stops = _SELF_CLOSING.get(tag)
            if tag == "body":
                close(["p", "head"], _BLOCKS - {"p", "head"})
            elif stops:
                close([tag], stops)
            elif tag in _BLOCKS:
                close(["p"], _BLOCKS - {"p", "head"})
            _, aside, article = opened[-1]
            counts[tag] += 1
            if tag in _BLOCKS:
                containers.append(len(opened))
            opened.append((tag, aside or _is_aside(tag, part[4], article), article or tag in ("article", "main")))
            heading = re.fullmatch("h[1-6]", tag) is not None or (heading and tag not in _BLOCKS)
    take(page[at:])
    yield from finished()


def first_label(block: Block) -> bool | None:
    """Whether a block is main text by itself; None where its neighbours have to tell."""
    if block.aside:
        return False
    chars = len(block.text)
    if block.linked_chars > LINK_SHARE * chars:
        return None if block.article else False
    if block.heading or chars < SHORT_CHARS:
        return None
    words = _WORD.findall(block.text.lower())
    stops = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if stops >= STOP_SHARE_HIGH or (stops >= STOP_SHARE_LOW and chars >= LONG_CHARS):
        return True
    return None if stops >= STOP_SHARE_LOW or block.article else False


def main_text(page: str) -> str:
    """The main text of a page, one line per block; empty if it has none."""
    found = list(blocks(page))
    labels = [first_label(b) for b in found]
    # Distance and label of the nearest decided block before and after each one.
    before, after = _nearest(labels, found), _nearest(labels[::-1], found[::-1])[::-1]
    lines = []
    for block, label, (back, old), (ahead, new) in zip(found, labels, before, after):
        if label is None:
            # A heading belongs to what follows; so does a block right between two.
            label = new if ahead <= back or (block.heading and new is not None) else old
            # Where nothing is decided, all that isn't an aside is the page's text.
            label = True if label is None else label
        if label:
            lines.append(block.text)
    return "\n".join(lines)


def _nearest(labels: list[bool | None], found: list[Block]) -> list[tuple[float, bool | None]]:
    """For each block the distance to the last decided one before it, and its label.

    Blocks of an article only look at others of an article, and none looks at asides.
    """
    result: list[tuple[float, bool | None]] = []
    last: dict[bool, tuple[int, bool | None]] = {}
    for i, (label, block) in enumerate(zip(labels, found)):
        at, seen = last.get(block.article, (-1, None))
        result.append((i - at if seen is not None else float("inf"), seen))
        if label is not None and not block.aside:
            last[block.article] = i, label
    return result


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A null or empty page has an empty text.  Broken markup is read as browsers do: open
    elements end with what contains them, and an unfinished tag is text.
    """

    @F.pandas_udf("string")
    def text_of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p or "") for p in pages], dtype=object)

    return pages.select("page_id", "url", text_of("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``folder``."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
