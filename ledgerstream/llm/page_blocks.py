"""Reading a web page as a stream of block tags and text blocks."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)

BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul").split()
_EMPTY_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements, roles and words in class names and ids that mark what is not the article.
_ASIDE_TAGS = set("head nav footer aside form menu dialog button".split())
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer comment comments disqus reply replies respond share sharing social related "
    "recommended widget login signup search toolbar pagination pager complementary contentinfo dialog masthead".split())
_ARTICLE_WORDS = set("article articlebody story".split())
_MAIN_WORDS = set("main content".split())

#: Where a block stands: anywhere, in the main part, in an article, or beside the article.
ANYWHERE, MAIN, ARTICLE, ASIDE = range(4)

_TAG_NUMBERS = {tag: k for k, tag in enumerate(BLOCK_TAGS)}


def _tag_sign(tag: str, place: int, end: bool) -> str:
    return chr(0x4E00 + _TAG_NUMBERS[tag] * 8 + place * 2 + end)


def text_sign(place: int) -> str:
    return chr(0x3400 + place)


TEXT_SIGNS = {text_sign(place): place for place in (ANYWHERE, MAIN, ARTICLE)}


@dataclass
class Page:
    """One sign per block tag or text block outside asides, and the texts."""

    signs: str = ""
    texts: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)  # characters within links


def _place(tag: str, attributes: str, around: int) -> int:
    if around == ASIDE or tag in _ASIDE_TAGS or tag == "header" and around != ARTICLE:
        return ASIDE
    place = max(around, ARTICLE if tag == "article" else MAIN if tag == "main" else ANYWHERE)
    if attributes and tag not in ("html", "body"):
        for name, value in _ATTRIBUTE.findall(attributes):
            if name.lower() == "hidden":
                return ASIDE
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))
            if words & _ASIDE_WORDS and tag != "main" or "header" in words and around != ARTICLE and tag[0] != "h":
                return ASIDE
            if words & _ARTICLE_WORDS:
                place = ARTICLE
            elif words & _MAIN_WORDS:
                place = max(place, MAIN)
    return place


def read_page(html: str) -> Page:
    """The blocks of a page, whatever its tags leave open."""
    page, signs = Page(), []
    stack: list[tuple[str, int]] = []
    place, links = ANYWHERE, 0
    words: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal words, linked
        if words:
            if text := " ".join("".join(words).split()):
                signs.append(text_sign(place))
                page.texts.append(text)
                page.linked.append(min(linked, len(text)))
            words, linked = [], 0

    def leave(depth: int) -> None:
        """Close open elements, also those whose end tags the page leaves out."""
        nonlocal place, links
        while len(stack) > depth:
            tag, inside = stack.pop()
            links -= tag == "a"
            if tag in _TAG_NUMBERS and inside != ASIDE:
                signs.append(_tag_sign(tag, inside, True))
        place = stack[-1][1] if stack else ANYWHERE

    def read_text(text: str) -> None:
        nonlocal linked
        if text and place != ASIDE:
            words.append(unescape(text) if "&" in text else text)
            linked += len(text) if links else 0

    at = 0
    for token in _TOKEN.finditer(html):
        read_text(html[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        block = tag in _TAG_NUMBERS
        if token["end"]:
            if block:
                end_block()
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    leave(depth)
                    break
                if not block and stack[depth][0] in _TAG_NUMBERS:
                    break
            continue
        if tag == "br":
            words.append(" ")
            continue
        if block:
            end_block()
            if stack and stack[0][0] == "html" and len(stack) > 1 and stack[1][0] == "head":
                leave(1)
            elif stack and stack[0][0] == "head":
                leave(0)
            for depth in range(len(stack) - 1, -1, -1):  # a paragraph ends where another block begins
                if stack[depth][0] == "p":
                    leave(depth)
                    break
                if stack[depth][0] in _TAG_NUMBERS:
                    break
        if tag in _EMPTY_TAGS:
            continue
        around = place
        place = _place(tag, token["attributes"], around)
        stack.append((tag, place))
        links += tag == "a"
        if block and around != ASIDE:
            signs.append(_tag_sign(tag, place, False))
    read_text(html[at:])
    end_block()
    leave(0)
    page.signs = "".join(signs)
    return page
