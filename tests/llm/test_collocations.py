"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerstream.llm import phrase_counts
from ledgerstream.llm.collocations import collocations
from ledgerstream.llm.phrase_counts import PhraseTrie

COLUMNS = "doc_id long, lang string, text string, n int, phrase string, size int"


def plain_counts(rows) -> tuple[dict, Counter]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at:at + size])] += 1
    return counts, totals


def plain_collocations(rows, least: int, first: int) -> set[tuple]:
    counts, totals = plain_counts(rows)
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[k:k + len(p)] == p for k in range(len(q)))
                         for q, b in candidates.items())
            if not inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:first], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


def texts(seed: int, n: int) -> list[tuple]:
    """Made-up texts of few words, some of which often stand together."""
    rng = random.Random(seed)
    some = ["New york", "in the end", "a", "the", "ß", "Ä", "big red house door", "\xa0", "é1", "the the", "x\x00y"]
    rows = [(None, None), ("en", ""), ("fr", None), ("en", "..;\n"), ("de", "one " * 3000), ("xx", "rare")]
    for _ in range(n):
        parts = (rng.choice(some) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r"]) for _ in range(rng.randint(1, 60)))
        rows.append((rng.choice(["en", "de", None]), "".join(parts)))
    return rows


@pytest.mark.parametrize("least, first", [(5, 1000), (30, 7)])
def test_equals_plain_counts(spark, least, first):
    rows = texts(least, 200)
    docs = spark.createDataFrame([(k, *r, 1, "", 2) for k, r in enumerate(rows)], COLUMNS)
    found = [tuple(r) for r in collocations(docs, least, first).collect()]
    assert len(found) == len(set(found)) > 10
    assert set(found) == plain_collocations(rows, least, first)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_small_tries_give_the_same_counts(monkeypatch):
    monkeypatch.setattr(phrase_counts, "_LOT_BYTES", 300)
    rows = [(lang or "und", text or "") for lang, text in texts(3, 100)]
    found = defaultdict(Counter)
    trie = PhraseTrie(1, 4, burst=4, entries=60, words=12)
    runs = [run for lang, text in rows for run in trie.add(lang, [text.encode()])] + list(trie.runs())
    assert len(runs) > 20
    for run in runs:
        for lang, size, phrase, n in zip(*(c.to_pylist() for c in run.columns)):
            assert size == len(phrase.split(" "))
            found[lang][tuple(phrase.split(" "))] += n
    assert found == {k: v for k, v in plain_counts(rows)[0].items() if v}
