"""Operators that compare, mix, encode and pack documents, against plain
versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark import SparkContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerstream import session
from ledgerstream.llm import repeated_passages as passages
from ledgerstream.llm import token_files
from ledgerstream.llm.mixing import mix_sources, repetition_rates
from ledgerstream.llm.near_duplicates import covering_masks, drop_near_duplicates, near_duplicate_groups, near_links, simhash
from ledgerstream.llm.nearest_vectors import largest_inner_products
from ledgerstream.llm.packing import CAPACITIES, best_fit, pack_documents
from ledgerstream.llm.quality_model import features, fit, fit_quality_model, quality_score
from ledgerstream.llm.queries import packed_sequences, repeated_passage_report
from ledgerstream.llm.repeated_passages import repeated_passages
from ledgerstream.llm.token_files import SequenceReader, read_token_files, write_token_files
from ledgerstream.llm.tokens import Encoder, tokenizer_path
from ledgerstream.operators.graphs import connected_components


def pieces(seed: int, n: int) -> list[str | None]:
    """Texts made of shared and own passages, with repeats and empty ones."""
    rng = random.Random(seed)
    text = lambda size: "".join(rng.choice("abcd é\n") for _ in range(size))
    shared = [text(300) for _ in range(6)]
    out = [None, "", "x" * 500, "ab" * 200, "ab" * 30]
    for _ in range(n):
        parts = [rng.choice(shared)[rng.randint(0, 250):][:rng.randint(1, 200)] if rng.random() < 0.7
                 else text(rng.randint(1, 90)) for _ in range(rng.randint(0, 5))]
        out.append("".join(parts))
    return out + out[10:14]


@pytest.mark.parametrize("length, frequent, crowded", [
    (40, 2000, 20_000), (40, 2, 20_000), (40, 2, 3), (7, 2000, 20_000), (7, 1, 20_000)])
def test_repeated_passages(documents, length, frequent, crowded):
    texts = pieces(5, 100)
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[k:k + length] for b in data for k in range(len(b) - length + 1))
    rows = repeated_passages(documents(texts), length=length, frequent=frequent, crowded=crowded).collect()
    assert len(rows) == len(texts)
    for row in rows:
        body = data[row["doc_id"]]
        gone = np.zeros(len(body) + 1, bool)
        for k in range(len(body) - length + 1):
            if seen[body[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(body, gone) if not g)
        assert tuple(row)[1:] == (len(body), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                                  hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("frequent, crowded", [(2000, 20_000), (2, 20_000), (2, 3)])
def test_words_in_repeated_passages(documents, frequent, crowded):
    texts = [t and t.replace("a", " ") for t in pieces(6, 100)] + ["b  c\n" * 9, "b c " * 9]
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[k:k + 9]) for w in split for k in range(len(w) - 8))
    expected = {doc: len({at for k in range(len(w) - 8) if seen[tuple(w[k:k + 9])] > 1 for at in range(k, k + 9)})
                for doc, w in enumerate(split)}
    rows = repeated_passages(documents(texts), frequent=frequent, crowded=crowded, words=9).collect()
    assert {row["doc_id"]: row["n_repeated_words"] for row in rows} == expected
    assert len(rows) == len(texts) and 0 < sum(n > 0 for n in expected.values()) < len(texts)


def test_short_repeated_passage_is_reported(spark, scratch):
    passage = " ".join(f"w{k}" for k in range(60))  # under 400 bytes
    texts = [f"one {passage} two", f"three {passage}", " ".join(f"v{k}" for k in range(90))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = repeated_passage_report(spark, scratch).orderBy("doc_id").collect()
    assert [(row["n_removed"], row["n_repeated_words"]) for row in rows] == [(0, 60), (0, 60), (0, 0)]


def test_anchors_that_occur_once_are_stored_once(documents, monkeypatch):
    rows = {}

    def stored(frame, purpose):
        table = session.stored(frame, purpose)
        rows[purpose] = table.count()
        return table

    monkeypatch.setattr(passages, "stored", stored)
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh", k=5000)) for _ in range(20)]
    texts[1] += "-" + texts[0][1000:1600]
    removed = repeated_passages(documents(texts)).where("n_removed > 0").collect()
    assert sorted((row["doc_id"], row["n_removed"]) for row in removed) == [(0, 600), (1, 600)]
    assert rows.pop("anchors") > 500
    assert all(n <= len(texts) for n in rows.values())


@pytest.mark.parametrize("length", [40, 7])
def test_passages_of_common_anchors(documents, monkeypatch, length):
    texts = pieces(9, 60)
    expected = sorted(repeated_passages(documents(texts), length=length, words=9).collect())
    monkeypatch.setattr(passages, "COMMON", 3)
    assert sorted(repeated_passages(documents(texts), length=length, words=9).collect()) == expected


def test_index_of_near_copies_grows_with_their_differences():
    rng = np.random.default_rng(3)
    rows = np.tile(rng.integers(0, 9, 90).astype(np.uint8), (300, 1))
    rows[np.arange(300), rng.integers(0, 90, 300)] = 9
    inside, groups = np.tile([0, 90], (300, 1)), np.zeros(300, int)
    assert len(passages.run_ends(rows, inside, groups, 50).row) < 4 * 300
    for row, ends in zip(rows, passages.repeated_ends(rows, inside, groups, 50)):
        matches = [k for k in range(49, 90) if (rows[:, k - 49:k + 1] == row[k - 49:k + 1]).all(axis=1).sum() > 1]
        assert ends.tolist() == ([matches[0], matches[-1]] if matches else [-1, -1])


def test_anchors_do_not_depend_on_blocks(monkeypatch):
    data = np.random.default_rng(0).integers(0, 256, 400, np.uint8).tobytes()
    found = lambda n: [np.concatenate(c).tolist() for c in zip(*passages.anchors(data[:n], 40))]
    whole = {n: found(n) for n in range(30, 400)}
    monkeypatch.setattr(passages, "_BLOCK", 100)
    assert {n: found(n) for n in whole} == whole


def test_masks_leave_out_any_three_bits():
    masks, rng = covering_masks(3), random.Random(0)
    for _ in range(5000):
        differing = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & differing for m in masks)


def test_near_duplicate_groups(documents):
    rng = random.Random(4)
    texts = [None, "", "one", "One", "a b"]
    for _ in range(12):
        words = [f"w{rng.randint(0, 999)}" for _ in range(200)]
        for _ in range(6):
            words[rng.randint(0, 199)] = "edit"
            texts.append(" ".join(words))
    rows = {r["doc_id"]: r for r in near_duplicate_groups(documents(texts)).collect()}
    prints = [simhash(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # labels settle along any chain of links
        group = [min(g for g, other in zip(group, prints) if ((own ^ other) % (1 << 64)).bit_count() <= 3)
                 for own in prints]
    assert [rows[k]["component_id"] for k in range(len(texts))] == group
    docs = documents(texts)
    left = drop_near_duplicates(docs.union(docs))
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == sorted(set(group))


def test_crowded_buckets_lose_no_link(spark):
    rng = np.random.default_rng(3)
    centre = int(rng.integers(-2 ** 62, 2 ** 62))
    values = {centre}
    for _ in range(1500):
        value = centre
        for bit in rng.integers(0, 40, rng.integers(1, 7)):
            value ^= 1 << int(bit)
        values.add(value)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    groups = lambda crowded: sorted(map(tuple, connected_components(near_links(prints, 3, crowded)).collect()))
    assert groups(100) == groups(10 ** 6)


def test_largest_inner_products(spark):
    rng = np.random.default_rng(0)
    vectors = [(k, [float(x) for x in rng.normal(size=8)]) for k in range(300)] + [(k, [0.5] * 8) for k in range(300, 330)]
    odd = [(400, None), (500, [float("nan")] * 8), (600, [1.0, None]), (700, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = {k: np.floor(np.pad(np.float32(v).astype(float), (0, 8 - len(v))) * 1024).astype(int) for k, v in vectors + odd[3:]}
    want = []
    for q in (k for k in whole if k % 100 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:10]
        want += [(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    for block in (20_000, 2):
        got = largest_inner_products(table, F.col("vec_id") % 100 == 0, block=block).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    repeated = largest_inner_products(table.union(table).union(table.where("vec_id = 100")), F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, repeated.collect())) == sorted(want)
    assert largest_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_one_block_of_queries_is_held_at_a_time(spark, monkeypatch):
    share, destroy, seen = SparkContext.broadcast, Broadcast.destroy, []
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: seen.append("held") or share(self, value))
    monkeypatch.setattr(Broadcast, "destroy", lambda self, *args: seen.append("gone") or destroy(self, *args))
    table = spark.range(12).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("float")).alias("embedding"))
    assert largest_inner_products(table, F.lit(True), k=2, block=4).count() == 24
    assert len(seen) > 2 and seen == ["held", "gone"] * (len(seen) // 2)


def test_mixing_follows_the_rates(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "b").when(
        F.col("id") < 40_000, "a").alias("source"), F.lit("t").alias("text"))
    weights = {"a": 1.0, "b": 3.0, None: 1.0}
    rates = {r["source"]: r for r in repetition_rates(docs, weights=weights).collect()}
    mixed = mix_sources(docs, weights=weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in (("a", 0.2), ("b", 0.6), (None, 0.2)):
        assert counts[source] == pytest.approx(60_000 * share, rel=0.05)
    draws = Counter(r["count"] for r in mixed.where("source = 'b'").groupBy("doc_id").count().collect())
    rate = rates["b"]["rate"]
    assert draws[1] / rates["b"]["n_rows"] == pytest.approx(rate * np.exp(-rate), rel=0.05)
    assert mix_sources(docs.limit(0)).count() == 0
    many = mix_sources(docs.limit(20), rows=20_000).count()
    assert many == pytest.approx(20_000, rel=0.05)


def test_every_document_is_repeated_by_its_own_draw(spark):
    def copies(key: int, rate: float, seed: int) -> int:
        """The Poisson distribution of mean ``rate`` inverted at a hash of the key."""
        draws = max(1, math.ceil(rate / 32))
        return sum(one_draw(key, rate / draws, draw, seed) for draw in range(1, draws + 1))

    def one_draw(key: int, mean: float, draw: int, seed: int) -> int:
        h = 42
        for value, size in ((key, 8), (draw, 4), (seed, 4)):
            h = xxhash.xxh64_intdigest(value.to_bytes(size, "little"), h)
        n, p = 0, math.exp(-mean)
        below = p
        while below <= (h >> 11) / 2 ** 53:
            n += 1
            p *= mean / n
            below += p
        return n

    sources = ["a"] * 400 + ["b"] * 90 + [None] * 10
    docs = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    for weights, rows in ((None, None), ({"a": 1, None: 9}, 3000)):
        wanted = Counter()
        present = Counter(sources)
        shares = {s: n ** 0.5 if weights is None else weights.get(s, 0) for s, n in present.items()}
        for key, source in enumerate(sources):
            wanted[key] = copies(key, shares[source] / sum(shares.values()) * (rows or 500) / present[source], 5)
        mixed = mix_sources(docs, weights=weights, rows=rows, seed=5)
        assert Counter(r["doc_id"] for r in mixed.collect()) == +wanted


def whole_encoder(path: str):
    """Encodes a text with the tokenizer alone, to little-endian bytes."""
    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_encoder_equals_whole_texts(monkeypatch):
    encoder, whole, rng = Encoder(tokenizer_path()), whole_encoder(tokenizer_path()), random.Random(1)
    signs = ["a", "b", " ", "  ", "\n", "\t", "é", "　", "\xa0", "1", "'s", "!", ".", ",", "<|endoftext|>", "\U0001f600", "\0"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert ids.tobytes() == whole(text), repr(text)
    monkeypatch.setattr(Encoder, "LARGEST", 50)  # forget pieces often
    monkeypatch.setattr(Encoder, "LOT", 100)
    assert b"".join(i.tobytes() for i in encoder.encode_all(texts)) == b"".join(map(whole, texts))
    assert encoder.encode_all([]) == []


def test_encoder_on_signs_of_many_scripts():
    encoder, whole, rng = Encoder(tokenizer_path()), whole_encoder(tokenizer_path()), random.Random(2)
    signs = [*"aB1 \n\t\r'#.-_\x0b\x1c\x85\xa0É×²…»’中。１한еπ", "'s", "\n\n", "\r\n", "e\u0301", "\u200b", "\u180e",
             "\u2003", "\u2028", "\u0378", "\U0001f600", "\U00010400"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(20_000)]
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert ids.tobytes() == whole(text), repr(text)


def test_words_are_learnt_apart_from_signs(monkeypatch):
    """Else a word would be encoded anew with every sign that follows it."""
    encoder, learnt = Encoder(tokenizer_path()), []
    monkeypatch.setattr(encoder, "_learn", lambda pieces, learn=encoder._learn: learnt.extend(pieces) or learn(pieces))
    words, signs = ["one", "deux", "drei", "été", "cinco"], ["###", "...", ",", ",,", "!", "$$", ".\n", "\n"]
    text = "".join(f" {word}{sign}" for word in words for sign in signs)
    assert encoder.encode(text) == whole_encoder(tokenizer_path())(text)
    assert len(learnt) == len(set(learnt)) <= len(words) + len(signs)


def test_pieces_are_learnt_in_short_texts(monkeypatch):
    """The tokenizer takes much memory for a long text."""
    encoder, whole, asked = Encoder(tokenizer_path()), whole_encoder(tokenizer_path()), []
    text = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)}" for k in range(3000))
    monkeypatch.setattr(Encoder, "LEARNT_AT_ONCE", 100, raising=False)
    monkeypatch.setattr(encoder, "_whole", lambda t, encode=encoder._whole: asked.append(t) or encode(t))
    assert encoder.encode(text) == whole(text)
    assert len(asked) >= 30 and max(t.count("\n") for t in asked) < 100


def test_token_files_round_trip(spark, documents, scratch):
    texts = [None, "", "hello there", "x " * 3000] + [t for t in pieces(1, 40)]
    write_token_files(documents(texts), scratch + "/tokens", length=64)
    encode, start, want = whole_encoder(tokenizer_path()), 0, []
    for k, text in enumerate(texts):
        ids = encode(text or "") + bytes(4)
        want.append((k, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, read_token_files(spark, scratch + "/tokens").collect())) == want


def test_any_sequence_of_a_token_file_is_read_alone(documents, scratch):
    texts = pieces(4, 300) * 3
    listing = write_token_files(documents(texts), scratch + "/tokens", length=16).orderBy("file", "position").collect()
    encode = whole_encoder(tokenizer_path())
    for name in {r["file"] for r in listing}:
        ids = b"".join(encode(texts[r["doc_id"]] or "") + bytes(4) for r in listing if r["file"] == name)
        ids, reader = np.frombuffer(ids, "<u4"), SequenceReader(f"{scratch}/tokens/{name}")
        count = -(-len(ids) // 16)
        for n in random.Random(0).sample(range(count), min(count, 50)) + [count - 1]:
            found = reader[n]
            here = np.array(found["mask"].to_pylist())
            assert found["ids"].to_numpy()[here].tolist() == ids[n * 16:n * 16 + 16].tolist()
        for n in (-1, count, count + 10_000):
            with pytest.raises(IndexError):
                reader[n]
    assert count > token_files.SEQUENCES_PER_BATCH


def test_operators_on_empty_tables(spark, documents, scratch):
    none = documents(["x"]).limit(0)
    assert near_duplicate_groups(none).count() == repeated_passages(none).count() == 0
    assert pack_documents(none, tokenizer=tokenizer_path()).count() == 0
    write_token_files(none, scratch + "/tokens")
    assert read_token_files(spark, scratch + "/tokens").count() == 0
    none.write.parquet(scratch + "/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_token_files_are_read_in_as_many_tasks(spark, documents, scratch, monkeypatch):
    docs = documents(pieces(1, 60))
    monkeypatch.setattr(token_files, "stored", lambda frame, purpose: seen.append(frame) or frame)
    seen = []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        listing = write_token_files(docs, scratch + "/tokens", length=64)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    n_files = listing.select("file").distinct().count()
    read_token_files(spark, scratch + "/tokens")
    tasks = seen[0].select(F.spark_partition_id().alias("task"), "file").distinct()
    assert n_files > 1 and tasks.select("task").distinct().count() == n_files == tasks.count()


def test_best_fit_fills_sequences():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 3000, 3000).tolist()
    packed = best_fit(lengths)
    assert sorted(i for _, items in packed for i in items) == list(range(3000))
    for capacity, items in packed:
        size = sum(lengths[i] for i in items)
        assert capacity == min(c for c in CAPACITIES if c >= size)
    assert sum(lengths) / sum(c for c, _ in packed) > 0.99


def test_best_fit_equals_a_plain_search():
    rng = np.random.default_rng(4)
    for _ in range(60):
        lengths = rng.integers(1, rng.integers(2, 100), rng.integers(0, 80)).tolist()
        open_, left = [], sum(lengths)  # [capacity, used, last change, items]
        for step, item in enumerate(sorted(range(len(lengths)), key=lambda i: -lengths[i])):
            size = lengths[item]
            fitting = [x for x in open_ if x[0] - x[1] >= size]
            if fitting:
                best = min(fitting, key=lambda x: (x[0] - x[1], -x[2]))
            else:
                best = [min((c for c in (16, 50, 100) if c >= size), key=lambda c: (10 + c) / min(c, left)), 0, 0, []]
                open_.append(best)
            best[1:] = best[1] + size, step, best[3] + [item]
            left -= size
        assert best_fit(lengths, (100, 16, 50), lambda c: 10 + c) == [
            (min(c for c in (16, 50, 100) if c >= used), items) for _, used, _, items in open_]


@pytest.mark.parametrize("tokenizer", [None, "default"])
def test_packed_documents_are_whole(documents, tokenizer):
    texts = pieces(2, 60) + ["long text " * 3000]
    path = tokenizer and tokenizer_path()
    encode = whole_encoder(path) if path else lambda t: t.encode()
    width, found = 4 if path else 1, {}
    for row in pack_documents(documents(texts), tokenizer=path).collect():
        at = 0
        for doc, start, n in zip(row["doc_ids"], row["starts"], row["lengths"]):
            found[doc, start] = bytes(row["tokens"][at * width:(at + n) * width])
            at += n
        assert at == row["n_tokens"] <= row["capacity"]
    for k, text in enumerate(texts):
        assert b"".join(found[p] for p in sorted(found) if p[0] == k) == encode(text or "")


def test_corpus_is_packed_as_token_ids(spark, documents, scratch):
    text = "a few common words " * 600  # more than 8192 bytes, but fewer tokens
    documents([text]).write.parquet(scratch + "/documents.parquet")
    docs = spark.read.parquet(scratch + "/documents.parquet")
    for packed in (packed_sequences(spark, scratch), corpus_pipeline.packed(spark, docs, scratch)):
        assert [bytes(r["tokens"]) for r in packed.collect()] == [whole_encoder(tokenizer_path())(text)]


def test_quality_model_on_held_out_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    model = fit_quality_model(docs, labels.where(~held_out))
    rows = docs.where(held_out).join(labels, "doc_id").select("quality", quality_score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.3) == r["quality"] for r in rows]) > 0.9
    assert 0 <= fit(np.zeros((0, 3)), np.zeros(0)).scores(np.zeros((1, 3)))[0] <= 1
    assert np.isfinite(features(None)).all()


def test_pairs_equal_their_sum():
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(50, 6)), rng.integers(0, 2, 50)
    model = fit(x, y, epochs=2)
    pairs = [sum(model.factors[i] @ model.factors[j] * r[i] * r[j] for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(model.logits(x), model.bias + x @ model.weights + pairs)
