"""The main text of web pages, by wrappers that are inferred for each host.

A wrapper is a regular expression without unions over block tags and text blocks.  It is
found by aligning the pages of a host one after another: parts that follow each other in copies
become a repeated group, parts that only some pages have become optional, and
blocks whose text differs become slots.  Each page is then matched against the wrapper
of its host, and the role of a slot decides whether its text is kept.

All pages take part.  Every task aligns the pages it reads and hands on one wrapper per host, so
a host with very many pages costs no more than one with few when wrappers are merged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.page_blocks import ANYWHERE, TEXT_SIGNS, Page, read_page
from ledgerstream.session import stored

_REPEATED = re.compile(r"([^()].{0,23}?|\([^()]*\))\1+", re.S)
_GROUP = re.compile(r"\(([^()]+)\)")
#: Beyond this many pairs of signs, common parts are found by ranks, which is faster for long pages.
_FEW_PAIRS = 100_000
#: From this many pages on, a text that never changes belongs to the host.
_PAGES_TO_TELL = 3
_HOSTS_AT_ONCE = 5_000


def _fold(signs: str, origins: list[list[int]], parts: re.Pattern) -> tuple[str, list[list[int]]]:
    """Put repeated parts into brackets once; each sign keeps the places it stands for."""
    out, kept, at = [], [], 0
    for found in parts.finditer(signs):
        body = found[1]
        if body.count("(") != body.count(")") or signs[found.start() - 1:found.start()] == "(" and \
                signs[found.end():found.end() + 1] == ")":
            continue
        size, start = len(body), found.start()
        out += [signs[at:start], "(", body, ")"]
        kept += origins[at:start] + [[]]
        kept += [[k for one in origins[start + j:found.end():size] for k in one] for j in range(size)] + [[]]
        at = found.end()
    return ("".join(out) + signs[at:], kept + origins[at:]) if at else (signs, origins)


def _in_groups(signs: str, origins: list[list[int]], bodies: frozenset[str] = frozenset()) -> tuple[str, list[list[int]]]:
    """A page's signs with its own repeated groups, and parts that repeat on other pages."""
    for _ in range(3):
        folded = _fold(signs, origins, _REPEATED)
        if folded[0] == signs:
            break
        signs, origins = folded
    for body in sorted(bodies, key=len, reverse=True):
        if body in signs:
            signs, origins = _fold(signs, origins, re.compile(f"({re.escape(body)})+"))
    return signs, origins


def _longest_common(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Start in a, start in b and size of the longest part of both; of several, the first in a, then in b.

    Parts of one size get equal ranks if they are equal.  Ranks of doubled sizes come from
    pairs of ranks, and the longest size is put together from these.
    """
    both = np.concatenate([a, [-1], b, [-2]]).astype(np.int64)

    def common(ranks: np.ndarray, size: int) -> tuple[int, int] | None:
        in_a, in_b = ranks[:max(0, len(a) - size + 1)], ranks[len(a) + 1:len(a) + 1 + max(0, len(b) - size + 1)]
        shared = np.isin(in_a, in_b)
        return (int(shared.argmax()), int((in_b == in_a[shared.argmax()]).argmax())) if shared.any() else None

    def followed(ranks: np.ndarray, by: np.ndarray, size: int) -> np.ndarray:
        behind = np.zeros(len(ranks), np.int64)
        behind[:max(0, len(ranks) - size)] = by[size:] + 1
        return np.unique(ranks * (len(ranks) + 1) + behind, return_inverse=True)[1]

    doubled = [np.unique(both, return_inverse=True)[1]]
    best = common(doubled[0], 1)
    if best is None:
        return 0, 0, 0
    while True:
        longer = followed(doubled[-1], doubled[-1], 1 << len(doubled) - 1)
        found = common(longer, 1 << len(doubled))
        if found is None:
            break
        doubled.append(longer)
        best = found
    ranks, size = doubled[-1], 1 << len(doubled) - 1
    for k in range(len(doubled) - 2, -1, -1):
        longer = followed(ranks, doubled[k], size)
        found = common(longer, size + (1 << k))
        if found is not None:
            ranks, size, best = longer, size + (1 << k), found
    return *best, size


def _common_parts(a: str, b: str) -> list[tuple[int, int, int]]:
    """(start in a, start in b, size) of common parts in order: the longest one, then those on either side of it."""
    codes_a, codes_b = (np.frombuffer(t.encode("utf-32-le", "surrogatepass"), "<u4") for t in (a, b))
    parts, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a1, a2, b1, b2 = todo.pop()
        if (a2 - a1) * (b2 - b1) <= _FEW_PAIRS:
            found = SequenceMatcher(None, a[a1:a2], b[b1:b2], autojunk=False).get_matching_blocks()
            parts += [(a1 + i, b1 + j, size) for i, j, size in found if size]
            continue
        i, j, size = _longest_common(codes_a[a1:a2], codes_b[b1:b2])
        if size:
            parts.append((a1 + i, b1 + j, size))
            todo += [(a1, a1 + i, b1, b1 + j), (a1 + i + size, a2, b1 + j + size, b2)]
    return sorted(parts)


@lru_cache(maxsize=20_000)
def _align(a: str, b: str) -> tuple[tuple[int, int, int, int], ...]:
    """Parts (start and end in a, in b) that are equal, or stand in one only."""
    if a == b:
        return ((0, len(a), 0, len(b)),)
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    end = next((k for k, (x, y) in enumerate(zip(reversed(a[start:]), reversed(b[start:]))) if x != y),
               min(len(a), len(b)) - start)
    middle_a, middle_b = a[start:len(a) - end], b[start:len(b) - end]
    parts = [(0, start, 0, start)] if start else []
    at_a = at_b = start
    for i, j, size in [*_common_parts(middle_a, middle_b), (len(middle_a), len(middle_b), 0)]:
        i, j = start + i, start + j
        parts += [(at_a, i, at_b, at_b)] if i > at_a else []
        parts += [(i, i, at_b, j)] if j > at_b else []
        parts += [(i, i + size, j, j + size)] if size else []
        at_a, at_b = i + size, j + size
    return tuple(parts) + (((len(a) - end, len(a), len(b) - end, len(b)),) if end else ())


class Wrapper:
    """The expression of a host: ``signs`` with groups in brackets, and for each sign
    [pages that have it, digest of its usual text, votes for that, characters, those in links].

    A sign that fewer than all ``pages`` have is optional.  Pages with another text take a
    vote away, so a text of most pages stays, in whatever order pages come.
    """

    def __init__(self, signs: str = "", slots: list[list] | None = None, pages: int = 0):
        self.signs, self.slots, self.pages = signs, slots or [], pages

    @staticmethod
    def of_page(page: Page, bodies: frozenset[str] = frozenset()) -> Wrapper:
        signs, blocks = _in_groups(page.signs, _text_places(page.signs), bodies)
        slots = []
        for some in blocks:
            texts = {page.texts[k] for k in some}
            one = len(texts) == 1
            slots.append([1, xxhash.xxh3_64_intdigest(texts.pop()) if one else 0, int(one),
                          sum(len(page.texts[k]) for k in some), sum(page.linked[k] for k in some)])
        return Wrapper(signs, slots, 1)

    def groups(self) -> frozenset[str]:
        return frozenset(_GROUP.findall(self.signs))

    def merge(self, other: Wrapper) -> Wrapper:
        """The wrapper of the pages of both."""
        if not self.pages:
            return other
        slots, signs = [], []
        for a1, a2, b1, b2 in _align(self.signs, other.signs):
            signs.append(self.signs[a1:a2] or other.signs[b1:b2])
            if a1 == a2 or b1 == b2:
                slots += self.slots[a1:a2] + other.slots[b1:b2]
            else:
                slots += [[x[0] + y[0], x[1] if x[2] >= y[2] else y[1],
                           x[2] + y[2] if x[1] == y[1] else abs(x[2] - y[2]), x[3] + y[3], x[4] + y[4]]
                          for x, y in zip(self.slots[a1:a2], other.slots[b1:b2])]
        return Wrapper("".join(signs), slots, self.pages + other.pages)

    def usual_texts(self) -> frozenset[int]:
        """Digests of texts that most pages repeat in the same slot."""
        return frozenset(text for pages, text, votes, *_ in self.slots if pages >= _PAGES_TO_TELL and 2 * votes > pages)

    def is_linked(self, k: int) -> bool:
        """Whether a slot holds mostly links."""
        return 2 * self.slots[k][4] > self.slots[k][3]

    def to_json(self) -> str:
        return json.dumps([self.signs, self.slots, self.pages])

    @staticmethod
    def from_json(text: str) -> Wrapper:
        return Wrapper(*json.loads(text))


def _text_places(signs: str) -> list[list[int]]:
    """For each sign the number of its text block, if it is one."""
    places, n = [], 0
    for sign in signs:
        places.append([n] if sign in TEXT_SIGNS else [])
        n += sign in TEXT_SIGNS
    return places


def main_text(page: Page, wrapper: Wrapper, bodies: frozenset[str], usual: frozenset[int]) -> str:
    """The article's blocks, one per line.

    Where tags mark an article, or at least a main part, its blocks are kept.  Elsewhere
    these are the blocks in slots of the wrapper that don't hold links, but for
    the ``usual`` texts of the host.
    """
    signs, blocks = _in_groups(page.signs, _text_places(page.signs), bodies)
    best = max((TEXT_SIGNS[s] for s in page.signs if s in TEXT_SIGNS), default=ANYWHERE)
    kept = []
    for a1, a2, b1, b2 in _align(wrapper.signs, signs):
        for k in range(b1, b2):
            if TEXT_SIGNS.get(signs[k]) == best and (best != ANYWHERE or a1 == a2 or not wrapper.is_linked(a1 + k - b1)):
                kept += blocks[k]
    if best == ANYWHERE:
        kept = [k for k in kept if xxhash.xxh3_64_intdigest(page.texts[k]) not in usual]
    return "\n".join(page.texts[k] for k in sorted(kept))


def _pages_with_host(pages: DataFrame, url: str, html: str) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url}`").cast("string"), F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    return pages.withColumns({"_host": host, "_html": F.coalesce(F.col(f"`{html}`").cast("string"), F.lit(""))})


def _merge_by_host(found: Iterator[tuple[str, Wrapper]], at_once: int) -> Iterator[pa.RecordBatch]:
    """Merge wrappers of the same host, keeping some hosts at a time."""
    hosts: dict[str, Wrapper] = {}

    def taken() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "_host": pa.array(hosts.keys(), pa.string()), "_wrapper": pa.array([w.to_json() for w in hosts.values()], pa.string())})

    for host, wrapper in found:
        if host not in hosts and len(hosts) >= at_once:
            yield taken()
            hosts.clear()
        hosts[host] = hosts.get(host, Wrapper()).merge(wrapper)
    yield taken()


def host_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(_host, _wrapper): the wrapper of each host, inferred from all of its pages."""
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bodies: dict[str, frozenset[str]] = {}

        def wrappers() -> Iterator[tuple[str, Wrapper]]:
            for batch in batches:
                for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    wrapper = Wrapper.of_page(read_page(text), bodies.get(host, frozenset()))
                    if len(bodies) > _HOSTS_AT_ONCE:
                        bodies.clear()
                    if "(" in wrapper.signs:
                        bodies[host] = bodies.get(host, frozenset()) | wrapper.groups()
                    yield host, wrapper

        return _merge_by_host(wrappers(), _HOSTS_AT_ONCE)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_by_host(((host, Wrapper.from_json(text)) for batch in batches
                               for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), 1)

    schema = "_host string, _wrapper string"
    found = _pages_with_host(pages, url, html).select("_host", "_html").mapInArrow(infer, schema)
    # Twice, so that no task merges the wrappers of all tasks for a host with very many pages.
    found = found.withColumn("part", F.spark_partition_id() % 64)
    found = found.repartition("_host", "part").sortWithinPartitions("_host").select("_host", "_wrapper").mapInArrow(merge, schema)
    return found.repartition("_host").sortWithinPartitions("_host", "_wrapper").mapInArrow(merge, schema)


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the main text of each as ``text``, its blocks joined by line ends,
    and the number of its characters as ``n_chars``.

    Empty for a page that is null, empty or without an article.  Pages without a
    usable address are taken as those of one host.  Columns named _host, _html and
    _wrapper are not kept.
    """
    wrappers = stored(host_wrappers(pages, url, html), "page-wrappers")

    @F.pandas_udf("string")
    def texts(html, wrapper):
        return html.combine(wrapper, _text_by_wrapper)

    found = _pages_with_host(pages.drop("text", "n_chars"), url, html).join(wrappers, "_host")
    return found.withColumn("text", texts("_html", "_wrapper")) \
        .withColumn("n_chars", F.char_length("text").cast("long")).drop("_host", "_html", "_wrapper")


@lru_cache(maxsize=2_000)
def _read_wrapper(text: str) -> tuple[Wrapper, frozenset[str], frozenset[int]]:
    wrapper = Wrapper.from_json(text)
    return wrapper, wrapper.groups(), wrapper.usual_texts()


def _text_by_wrapper(html: str, wrapper: str) -> str:
    return main_text(read_page(html), *_read_wrapper(wrapper))
