"""The main text of made-up pages, whose articles the tests know."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import pytest

from ledgerstream.llm import page_text
from ledgerstream.llm.page_blocks import read_page
from ledgerstream.llm.page_text import Wrapper, extract_text, host_wrappers

COLUMNS = "page_id long, url string, html string, text string, n_chars int, _host string"


def article(rng: random.Random) -> list[str]:
    words = ["Über", "a<b", "fish & chips", "x", "“quoted”", "3", "long word"]
    return [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(rng.randint(1, 12))]


def escaped(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(" ", " \n ").replace("“", "&ldquo;").replace("é", "&#233;")


def marked_page(blocks: list[str], n: int) -> str:
    body = f"<h1>{escaped(blocks[0])}</h1>" + "".join(f"<p class=x><b>{escaped(b)}<br>" for b in blocks[1:])
    return (f"<!doctype html><html><head><title>T{n}</title><style>p{{}}</style><script>'</p><p>no'</script></head><body>"
            f"<header><h2>Site {n}</h2></header><nav><ul>{'<li><a href=/>menu</a>' * (n % 5)}</ul></nav><!-- <p>no</p> -->"
            f"<div class='cookie-notice'>We use {n} cookies</div><article>{body}<form><p>Search {n}</form>"
            f"<div id=comments><article><p>Reader {n}</p></article></div></article>"
            f"<aside><p>Also {n}</p></aside><footer>&copy; {n}</footer>" + "</body></html>" * (n % 2))


def unmarked_page(blocks: list[str], n: int) -> str:
    links = "".join(f"<li><a href=/{k}>Other page {k * n}</a></li>" for k in range(n % 4 + 2))
    return (f"<html><body><div><p>Welcome to our site</p></div><div><ul>{links}</ul></div><div>"
            + "".join(f"<p>{escaped(b)}</p>" for b in blocks) + "</div><div><p>All rights reserved</p></div></body></html>")


def test_articles_of_two_sites(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for n in range(60):
        blocks = article(rng)
        make = marked_page if n % 2 else unmarked_page
        rows.append((n, f"https://{make.__name__.replace('_', '-')}.example/{n}", make(blocks, n), "old", 1, "y"))
        expected[n] = "\n".join(blocks)
    found = extract_text(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_odd_pages(spark):
    pages = [None, "", "plain", "<p>a<p>b&nbsp;c", "<article>", "<div", "<p title='>'>x</p", "<script>never closed <p>x",
             "<article><p>one</p></article><p>beside</p>", "</div></p>y", "<article>" + "<p>again</p>" * 50_000]
    rows = [(1, "http://h.example" if k % 2 else None, p, "", 0, "") for k, p in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows + rows[:3], COLUMNS))
    texts = sorted((r["html"] or "", r["text"]) for r in found.collect())
    expected = ["", "", "plain", "a\nb c", "", "", "x", "", "one", "y", "\n".join(["again"] * 50_000)]
    assert texts == sorted([(p or "", t) for p, t in zip(pages, expected)] + [("", ""), ("", ""), ("plain", "plain")])
    assert extract_text(spark.createDataFrame([], COLUMNS)).count() == 0


def test_wrapper_has_groups_optional_parts_and_slots(spark):
    rows = [(n, "http://h.example/", f"<div><h1>Title</h1>{'<p>same</p>' * (n % 3 + 1)}{'<h2>n</h2>' * (n == 4)}<pre>{n}</pre></div>",
             "", 0, "") for n in range(6)]
    [row] = host_wrappers(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()
    wrapper = Wrapper.from_json(row["_wrapper"])
    div, h1, _, p, h2, pre = (read_page(f"<{t}>").signs[0] for t in ("div", "h1", "h1", "p", "h2", "pre"))
    text = read_page("x").signs
    slots = {wrapper.signs[k - 1]: s for k, s in enumerate(wrapper.slots) if wrapper.signs[k] == text}
    assert wrapper.pages == 6 and wrapper.signs[0] == div
    assert [len(g) for g in wrapper.groups()] == [3] and slots[p][2] == 6
    assert slots[h1][0] == slots[h1][2] == 6  # the same on all pages
    assert slots[h2][0] == 1  # optional
    assert slots[pre][0] == 6 > 2 * slots[pre][2]  # differs


@pytest.mark.parametrize("blocks", [40, 3_000])
def test_links_are_told_from_the_article_on_pages_of_any_length(spark, blocks):
    rng = random.Random(blocks)
    menu = rng.choices(["td", "th", "li", "dt", "dd"], k=40)

    def page(n: int) -> tuple[str, str]:
        some = lambda tags, k: [(rng.choice(tags), f"Text {n} {rng.random()}") for _ in range(k)]
        top, bottom = some(["p", "h2", "h3", "pre"], blocks), some(["p", "h4", "h5", "pre"], blocks)
        html = lambda part: "".join(f"<{tag}>{text}</{tag}>" for tag, text in part)
        # All pages have the same menu.
        links = "".join(f"<{tag}><a href=/{n}>Elsewhere {n} {k}</a></{tag}>" for k, tag in enumerate(menu))
        return html(top) + links + html(bottom), "\n".join(text for _, text in top + bottom)

    pages = [page(n) for n in range(3)]
    rows = [(n, "http://h.example/", html, "", 0, "") for n, (html, _) in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, COLUMNS).coalesce(1)).collect()
    assert {r["page_id"]: r["text"] for r in found} == {n: text for n, (_, text) in enumerate(pages)}


def test_common_parts_do_not_depend_on_how_they_are_found(monkeypatch):
    rng = random.Random(2)
    for _ in range(300):
        signs = "abcdefgh"[:rng.randint(1, 8)]
        a, b = ("".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(2))
        expected = SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
        monkeypatch.setattr(page_text, "_FEW_PAIRS", rng.choice([0, 30, 300]))
        pairs = lambda parts: [(i + k, j + k) for i, j, size in parts for k in range(size)]
        assert pairs(page_text._common_parts(a, b)) == pairs(expected)
