"""Personal data, quality rules and secrets against plain Python."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from ledgerstream.llm import secret_scan
from ledgerstream.llm.personal_data import KINDS, find_personal_data, mask_personal_data
from ledgerstream.llm.quality_model import fit_quality_model, quality_score
from ledgerstream.llm.quality_rules import STOP_WORDS, keep_good_documents, quality_measures

# Made-up contact data and credentials, partly malformed.
ODD_TEXTS = [
    None, "", " \n\t", "a@b.c_d@e.f.g x@y 1.2.3.4.5.6.7.8 \U0001f600 300.1.1.1 0255.1.1.1 +12345678 é",
    "+1 (988) 555-2485, 4041 8949-7460 8795 q@@w.e", "a@b.co " * 1500, "9 " * 20_000, "a" * 100_000 + "@1.2",
    "1.2.3.4 and 1.2.3.4", "+1 (((((((((2", "4041894974608795", "4041894974608796"]


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def formats(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds)
                  for m in re.finditer(p, text if k or len(text) < 50_000 else "") if ok(m))


def test_known_formats(documents):
    rows = {r["doc_id"]: r for r in find_personal_data(documents(ODD_TEXTS)).collect()}
    for k, text in enumerate(ODD_TEXTS):
        if k != 7:  # quadratic in plain Python
            assert [tuple(s) for s in rows[k]["base_spans"]] == formats(text or ""), k
    assert [s["end"] for s in rows[7]["base_spans"]] == [100_004]


def test_unknown_formats_are_learnt_from_context(documents):
    texts = [f"please note my member number u{k}@mail.org and also your member number KX{k}-88231 today" for k in range(12)]
    found = find_personal_data(documents(texts + ["version number 1234567 is out"])).collect()
    for row in found:
        words = [texts[row["doc_id"]][s["start"]:s["end"]] for s in row["spans"]] if row["doc_id"] < 12 else []
        assert words == ([f"u{row['doc_id']}@mail.org", f"KX{row['doc_id']}-88231"] if row["doc_id"] < 12 else [])
        assert row["doc_id"] < 12 or not row["spans"]


def test_identifiers_in_a_row_are_all_found(documents):
    """Made-up numbers; the words before a value go past the value before it."""
    texts = [f"tax number ref u{k}@mail.org" for k in range(12)] + ["tax number ref KX1-88231 , tax number ref KX2-88232"]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(documents(texts)).collect()}
    assert [texts[12][s["start"]:s["end"]] for s in found[12]] == ["KX1-88231", "KX2-88232"]
    row = ["id a1@mail.org 4412345"] * 2 + [f"id u{k}@mail.org b{k}@mail.org" for k in range(9)]
    found = find_personal_data(documents(row)).where("doc_id < 2").collect()
    assert all([KINDS[s["kind"]] for s in r["spans"]] == ["email"] for r in found)


def test_masking(documents):
    docs = documents(["mail a@b.co or 1.2.3.4!", None, "", "plain"])
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == ["mail [EMAIL] or [IP]!", None, "", "plain"]
    assert mask_personal_data(docs.limit(0)).count() == 0


def repeated_words(words: list[str]) -> int:
    places: dict[tuple, list[int]] = {}
    for k in range(len(words) - 7):
        places.setdefault(tuple(words[k:k + 8]), []).append(k)
    return len({p + d for found in places.values() if len(found) > 1 for p in found for d in range(8)})


def test_quality_measures(documents):
    rng = np.random.default_rng(1)
    texts = [None, "", "\n\n", "a # b\na # b\n \na", "w " * 3000] + [
        " ".join(rng.choice(list("abé"), rng.integers(1, 60))).replace("é a", "é\na") for _ in range(60)]
    for row in quality_measures(documents(texts)).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip()]
        repeated = repeated_words(words)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), repeated)
        assert row["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_verdict_of_the_rule_table(documents):
    rng = np.random.default_rng(8)
    vocabulary = ["the", "und", "Of", "road", "hill", "a", "i", "b", "#", "&x", "wow!!", "so...", "дом", "река", "z" * 30]
    texts = []
    for _ in range(300):
        weights = rng.dirichlet(np.full(len(vocabulary), 0.4))
        parts = [f"{w}{k}" if w in ("road", "hill", "дом") else w for k, w in enumerate(
            rng.choice(vocabulary, rng.integers(20, 90), p=weights))]
        texts.append("".join(w + ("\n" if rng.random() < 0.3 else " ") for w in parts))

    def passes(text: str) -> bool:
        words = text.split()
        n, letters = len(words), sum(map(len, words))
        lines = [x for x in text.split("\n") if x.strip()]
        latin = sum(c.isascii() and c.isalpha() for c in text) >= letters / 2
        return not (
            latin and not 2.5 <= letters / n <= 12
            or sum(text.count(c) for c in "#*$%&|<>") > 0.1 * n
            or len(re.findall(r"[!?]{2}|\.{3}", text)) > 0.3 * n
            or latin and n >= 50 and sum(w.lower() in STOP_WORDS for w in words) < 0.02 * n
            or len(lines) - len(set(lines)) > 0.5 * len(lines))

    verdicts = [(r["kept"], not r["base_failed"] and passes(texts[r["doc_id"]]))
                for r in quality_measures(documents(texts)).collect()]
    assert all(kept == plain for kept, plain in verdicts)
    assert 20 < sum(kept for kept, _ in verdicts) < 280


def test_good_documents_stay_whole(documents):
    good = "the house is on a hill and we see it from the road when the sun is out in spring or in the fall"
    docs = documents([good, good + " ### $$$ %%% &&&", None, good])
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 3]


def test_texts_in_other_scripts_are_kept(documents):
    rng = np.random.default_rng(3)
    words = lambda letters, size: " ".join("".join(rng.choice(list(letters), size)) for _ in range(120))
    texts = [words("абвгдежзиклмнопрст", 6), words("αβγδεζηθικλμνξοπρστ", 5), words("日本語文章漢字仮名交", 30), words("bcdfgklmpqrtvwxz", 6)]
    assert sorted(r["doc_id"] for r in keep_good_documents(documents(texts)).collect()) == [0, 1, 2]


def test_tables_without_documents(spark, documents):
    none = documents(["x"]).limit(0)
    model = secret_scan.fit_secret_model(none)
    assert quality_measures(none).count() == find_personal_data(none).count() == 0
    assert none.select(secret_scan.secret_spans(F.col("text"), model)).count() == 0
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    quality = fit_quality_model(none, labels)
    assert documents(["a"]).select(quality_score(F.col("text"), quality)).first()[0] == 0.5
    assert none.select(quality_score(F.col("text"), fit_quality_model(none, labels.limit(0)))).count() == 0


def test_best_tagging_matches_full_search():
    from itertools import product
    rng = np.random.default_rng(0)
    for _ in range(200):
        n = int(rng.integers(1, 7))
        scores, moves = rng.normal(0, 3, (n, 3)), rng.normal(0, 1, (3, 3))
        scores[:, 0] += rng.choice([0, 12], n)
        best = max(product(range(3), repeat=n), key=lambda tags: sum(scores[k, t] for k, t in enumerate(tags))
                   + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
        inside = {k for a, b in secret_scan.decode(scores, moves) for k in range(a, b)}
        assert inside == {k for k, t in enumerate(best) if t}


def test_secrets(documents):
    """Made-up credentials; the last format is named by no pattern."""
    rng = np.random.default_rng(2)
    key = lambda n, of: "".join(rng.choice(list(of), n))
    plain = "then we went to the old house and had some tea there before it was dark"
    texts = [f"{plain} password={key(18, '0123456789abcdef')} {plain}" for _ in range(60)]
    texts += [f"{plain} AKIA{key(16, 'ABCDEFGHJKLMNP23456789')} {plain}" for _ in range(60)]
    texts += [f"{plain} {k} times. {plain}" for k in range(200)] + [None, ""]
    docs = documents(texts)
    model = secret_scan.fit_secret_model(docs)
    rows = {r["doc_id"]: r["s"] for r in docs.select("doc_id", secret_scan.secret_spans(F.col("text"), model).alias("s")).collect()}
    assert all(rows[k]["base"] for k in range(120))
    assert not any(rows[k]["base"] or rows[k]["added"] for k in range(120, len(texts)))
    assert secret_scan.find_secrets(f"{plain} License, version 3.", secret_scan._Scores(model), model) == ([], [])
    unseen = f"{plain} XPTA{key(16, 'ABCDEFGHJKLMNP23456789')} {plain}"
    _, added = secret_scan.find_secrets(unseen, secret_scan._Scores(model), model)
    assert [unseen[a:b] for a, _, b in added] == [unseen.split()[len(plain.split())]]


def test_base_secrets_keep_failing_matches_closed():
    found = secret_scan.known_secrets("password: token: abcdefghijklmnop Token='abcdefghijkl' AKIA123 0123456789abcdef")
    assert [(k, e - s) for s, k, e, _ in found] == [(0, 19), (2, 16)]
    assert KINDS[-1] == "id"
