"""Removing passages that occur more than once in a corpus, byte by byte.

Every string of ``length`` bytes that starts in two places is found, wherever the
places are.  Equal strings have the same smallest hash of their short substrings, at
the same offset.  These anchors bring possible copies together:

1. One scan hashes the anchors of every text with their surroundings.  Most anchors occur
   once and are left behind there.  Where equal surroundings occur twice, all strings
   around the anchor are repeated.
2. Surroundings that differ but share an anchor are laid under each other and
   indexed by a run-length compressed positional Burrows-Wheeler transform (Cozzi et
   al., "mu-PBWT: a lightweight r-indexing of the PBWT", Bioinformatics 2023): column
   by column, rows are kept in the order of their reversed prefixes, match starts are
   looked up only at the ends of runs, and the longest match that ends in a column is
   read from each row's neighbours.  Matches of ``length`` bytes are marked.
3. Surroundings of a frequent anchor are first parted by the bytes right before and right
   after it, of which every repeated string shares one or the other.  Parts that one task
   still should not hold are resolved by counting the hashes of the strings in them, which
   Spark combines before shuffling.

Exact copies of a whole text are known from their digest and indexed once.

Short passages are found by the same search over words: each word is one symbol, its hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerstream.session import stored

#: Anchors with more surroundings than this are parted by the bytes beside them.
FREQUENT = 2_000
#: A task lays at most this many surroundings under each other, some 70 MB of text.
CROWDED = 100_000
#: Keys of more rows than this are broadcast in joins: they are few, and their rows stay spread over all tasks.
COMMON = 10_000
_BLOCK = 1 << 21
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD = 8  # bytes of a word's hash


def _gram(length: int) -> int:
    """Length of the substrings that anchors are chosen from."""
    return max(1, length // 3)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _BLOCK + (1 << 14))
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + (1 << 14))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _sliding(x: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """``best`` of every ``width`` neighbours, in linear time."""
    n = len(x) - width + 1
    blocks = np.concatenate([x, np.full(-len(x) % width, worst, x.dtype)]).reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[width - 1:width - 1 + n])


def _word_hashes(data: bytes) -> bytes:
    """The hashes of all words of a text, one behind the other."""
    return b"".join(map(xxhash.xxh64_digest, data.split()))


def _symbols(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, np.uint8 if width == 1 else np.uint64)


class _Hashes:
    """Hashes of any substring of a block of symbols, each of ``width`` bytes."""

    def __init__(self, data: bytes, width: int = 1):
        codes = _symbols(data, width)
        if width == 1:
            codes = _CODES[codes]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _UP[:len(codes)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[end] - self._sums[start]) * _DOWN[start])

    def every(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` symbols, by their start."""
        sums = self._sums[size:] - self._sums[:-size]
        return _mixed(sums * _DOWN[:len(sums)])


def anchors(data: bytes, length: int, width: int = 1) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of a text in blocks: position, start and end of the
    surroundings, hash of the anchor, hash of the surroundings.  All are
    counted in symbols of ``width`` bytes."""
    gram = _gram(length)
    reach = length - gram
    size = len(data) // width
    for first in range(0, size - gram + 1 if size >= length else 0, _BLOCK):
        low = max(0, first - 2 * length)
        part = data[low * width:(first + _BLOCK + 2 * length) * width]
        hashes, held = _Hashes(part, width), len(part) // width
        grams = hashes.every(gram)
        smallest = _sliding(grams, reach + 1, np.minimum, (1 << 64) - 1)
        padded = np.concatenate([np.zeros(reach, np.uint64), smallest, np.zeros(reach, np.uint64)])
        at = np.flatnonzero(_sliding(padded, reach + 1, np.maximum, 0) == grams)
        at = at[(at + low >= first) & (at + low < first + _BLOCK)]
        start, end = np.maximum(at - reach, 0), np.minimum(at + length, held)
        around = hashes.of(start, end) ^ _mixed((at - start).astype(np.uint64))
        yield at + low, start + low, end + low, grams[at], around


class RunEnds(NamedTuple):
    """A run-length compressed positional transform, sampled at the ends of its runs.

    Column by column, rows are ordered by what they hold before it, read backwards.  Two
    neighbours stay neighbours within a run of equal bytes; only where a run ends do new
    ones meet.  Each entry is such a meeting: in ``column``, ``row`` came to lie below
    ``above``, and the two are equal from column ``since`` on.
    """

    column: np.ndarray
    row: np.ndarray
    above: np.ndarray
    since: np.ndarray


def run_ends(rows: np.ndarray, inside: np.ndarray, groups: np.ndarray, length: int) -> RunEnds:
    """Index ``rows`` for matches of ``length`` bytes.

    The index opens with the neighbours in the first column that can end a match.  A pair
    that differs in a column too late for a match to start behind it has its end noted
    once and then nothing more, so near copies take a few entries each.  The first row of a
    column has none above it, so its entry never grows to a match.
    """
    n, width = rows.shape
    latest = width - length  # a match starts here or before
    above = int(rows.max(initial=0)) + 1
    own, step = above + np.arange(n), above + n  # outside the text nothing matches
    order, since = np.arange(n), np.zeros(n, np.int64)  # of the current column only
    samples = [np.empty((4, 0), np.int32)]
    for column in range(width):
        there = (inside[order, 0] <= column) & (column < inside[order, 1])
        symbols = groups[order] * step + np.where(there, rows[order, column], own[order])
        moved = np.argsort(symbols, kind="stable")
        before, after = moved[:-1], moved[1:]
        same = symbols[before] == symbols[after]
        within = same & (after == before + 1)
        fresh = np.full(n, column + 1, np.int64)
        fresh[1:][within] = since[after[within]]
        joins = np.flatnonzero(same & ~within)  # the end of a run meets the start of another
        if len(joins):
            spans = np.column_stack([before[joins] + 1, after[joins] + 1]).ravel()
            fresh[1 + joins] = np.maximum.reduceat(np.append(since, 0), spans)[::2]
        met = since[moved] <= latest
        met[1:] &= ~within
        order, since = order[moved], fresh
        if column + 1 >= length:
            at = np.flatnonzero(met if column + 1 > length else since <= latest)
            samples.append(np.stack([np.full(len(at), column), order[at], order[at - 1], since[at]]).astype(np.int32))
    return RunEnds(*np.concatenate(samples, axis=1))


def repeated_ends(rows: np.ndarray, inside: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Where matches of ``length`` bytes with another row of the group end.

    ``rows`` has a string per row, of which the columns from ``inside[:, 0]`` up to
    ``inside[:, 1]`` count, and ``groups`` ascending numbers.  A match has the same bytes
    in the same columns.  Returns the first and last column in which a match of each
    row ends, or -1.

    The longest match that ends in a column is one with a neighbour there.  Both are
    read from the index: an entry holds until the next one of its row.
    """
    n, width = rows.shape
    index = run_ends(rows, inside, groups, length)
    index = RunEnds(*(values[np.lexsort((index.column, index.row))] for values in index))
    until = np.append(index.column[1:], width)
    until[:-1][index.row[1:] != index.row[:-1]] = width
    first = np.maximum(index.column, index.since + length - 1)
    long = first < until
    ends = np.column_stack([np.full(n, width), np.full(n, -1)])
    for row in (index.row[long], index.above[long]):
        np.minimum.at(ends[:, 0], row, first[long])
        np.maximum.at(ends[:, 1], row, until[long] - 1)
    ends[ends[:, 1] < 0] = -1
    return ends


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _anchor_rows(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Anchors of all texts; ``size`` is that of the text, in symbols of ``width`` bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["digest", "at", "size", "anchor", "around"]
        for batch in batches:
            digests, found = batch.column(0), []
            held = 0
            for row, value in enumerate(batch.column(1)):
                body = value.as_buffer().to_pybytes()
                data = _word_hashes(body) if width == _WORD else body
                for at, _, _, anchor, around in anchors(data, length, width):
                    found.append((np.full(len(at), row), at, np.full(len(at), len(data) // width), anchor, around))
                    held += len(at)
                if held > 100_000 or row + 1 == len(digests) and held:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays(
                        [digests.take(pa.array(columns[0])), *(pa.array(c.view(np.int64)) for c in columns[1:])],
                        names=names)
                    found, held = [], 0

    return texts.mapInArrow(scan, "digest binary, at long, size long, anchor long, around long")


def _reach(length: int) -> tuple[Column, Column]:
    """Start and end of the surroundings of an anchor."""
    at = F.col("at")
    return (F.greatest(F.lit(0), at - (length - _gram(length))).alias("start"),
            F.least(at + length, F.col("size")).alias("end"))


def _matched(surroundings: DataFrame, length: int, width: int, lot: int = 6000) -> DataFrame:
    """(digest, start, end) repeated among surroundings of the same anchor."""
    reach = length - _gram(length)
    schema = pa.schema([("digest", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key = rows["anchor"].to_numpy()
        around = rows["around"].to_numpy()
        data = rows["data"].to_pylist()
        at = rows["at"].to_numpy()
        first = np.concatenate([[True], (key[1:] != key[:-1]) | (around[1:] != around[:-1])])
        chosen = np.flatnonzero(first)  # equal surroundings are equal rows
        groups = np.cumsum(np.concatenate([[0], key[chosen][1:] != key[chosen][:-1]]))
        shift = (reach - (at - rows["start"].to_numpy()))[chosen]
        inside = np.column_stack([shift, shift + [len(data[row]) // width for row in chosen]])
        symbols = np.zeros((len(chosen), reach + length), np.uint8 if width == 1 else np.uint64)
        for row, (start, end), source in zip(symbols, inside, chosen):
            row[start:end] = _symbols(data[source], width)
        if width > 1:  # number the different words
            symbols = pd.factorize(symbols.ravel())[0].reshape(symbols.shape)
        # All matches of a row cover its anchor, so together they cover one span.
        out = [(rows["digest"][int(row)].as_py(), int(at[row]) - reach + int(a) - length + 1, int(at[row]) - reach + int(b) + 1)
               for row, (a, b) in zip(chosen, repeated_ends(symbols, inside, groups, length)) if a >= 0]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            if held.num_rows >= lot:
                keys = held["anchor"].to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on
                if cut:
                    yield from compare(held.slice(0, cut))
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield from compare(held)

    return (surroundings.select("anchor", "around", "digest", "at", "start", "data")
            .repartition("anchor").sortWithinPartitions("anchor", "around")
            .mapInArrow(match, "digest binary, start long, end long"))


def _parted(surroundings: DataFrame, length: int, width: int) -> DataFrame:
    """Surroundings whose anchor also tells the bytes on one side, with their number ``n``.

    A string of ``length`` bytes around an anchor reaches at least half of the rest to one
    side.  Each surrounding is therefore in two parts, and two that share such a string
    are together in one of them.  Surroundings alone in a part are left out of it.
    """
    gram = _gram(length)
    beside = (length - gram + 1) // 2
    before = (F.col("at") - F.col("start")).cast("int")
    behind = before + gram

    def part(side: str, there: Column, first: Column) -> Column:
        return F.when(there, F.xxhash64("anchor", F.lit(side), F.substring("data", first * width + 1, F.lit(beside * width))))

    keyed = surroundings.withColumn("part", F.explode(F.array(
        part("before", before >= beside, before - beside),
        part("behind", F.length("data") >= (behind + beside) * width, behind)))).where("part is not null")
    sizes = keyed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.drop("anchor", "n").join(sizes, "part").withColumnRenamed("part", "anchor")


def _counted(surroundings: DataFrame, length: int, width: int) -> DataFrame:
    """The same as ``_matched`` for anchors of any number of surroundings."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, place, start, data in zip(*(c.to_pylist() for c in batch.columns)):
                at = np.arange(len(data) // width - length + 1)
                if len(at):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([digest] * len(at), pa.binary()), pa.array(np.full(len(at), place)),
                        pa.array(at + start), pa.array(_Hashes(data, width).of(at, at + length).view(np.int64))],
                        names=["digest", "at", "start", "string"])

    rows = stored(surroundings.select("digest", "at", "start", "data").mapInArrow(
        strings, "digest binary, at long, start long, string long"), "passage-strings")
    place = F.struct("digest", "start")
    twice = stored(rows.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                   .where("a != b").select("string"), "repeated-strings")
    return rows.join(twice, "string").groupBy("digest", "at").agg(
        F.min("start").alias("start"), (F.max("start") + length).alias("end")).select("digest", "start", "end")


@F.pandas_udf(BinaryType())
def _hashed_words(data: pd.Series) -> pd.Series:
    return data.map(_word_hashes)


def _among(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """``rows`` whose key is in ``keys``, which tells how many rows each key has as ``n``."""
    on = list(on)
    common = F.broadcast(keys.where(F.col("n") > COMMON).select(on))
    return rows.join(common, on, "left_semi").unionByName(
        rows.join(common, on, "left_anti").join(keys.select(on), on, "left_semi"))


def _repeated(texts: DataFrame, distinct: DataFrame, length: int, width: int, frequent: int,
              crowded: int) -> tuple[DataFrame, DataFrame]:
    """Anchors of all texts, and what is repeated in texts that differ as (digest, start,
    end), in symbols of ``width`` bytes."""
    found = stored(_anchor_rows(texts.where(F.length("data") >= length).select("digest", "data"), length, width), "anchors")
    again = stored(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-anchors")
    places = stored(_among(found, again, "anchor"), "anchor-places")
    kinds = stored(places.groupBy("anchor", "around").agg(
        F.min(F.struct("digest", "at", "size")).alias("one"), F.max(F.struct("digest", "at")).alias("last"),
        F.count(F.lit(1)).alias("n"))
        .select("anchor", "around", "n", "one", (F.struct("one.digest", "one.at") != F.col("last")).alias("several")),
        "anchor-surroundings")
    shared = stored(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.bool_and("several").alias("known"))
                    .where("n > 1 and not known").select("anchor", "n"), "shared-anchors")

    wanted = stored(kinds.drop("n").join(shared, "anchor").select("anchor", "around", "n", "one.*")
                    .select("digest", "anchor", "around", "n", "at", *_reach(length))
                    .groupBy("digest").agg(F.collect_list(F.struct("anchor", "around", "n", "at", "start", "end"))
                                           .alias("places")).join(distinct.select("digest", "first"), "digest"),
                    "wanted-surroundings")
    cut = texts.alias("t").join(wanted.alias("w"), (F.col("t.digest") == F.col("w.digest"))
                                & F.col("t.doc").eqNullSafe(F.col("w.first"))).select(
        F.col("t.digest").alias("digest"), (_hashed_words("data") if width == _WORD else F.col("data")).alias("data"),
        "places").select("digest", "data", F.explode("places").alias("p"))
    surroundings = stored(cut.select("digest", "p.anchor", "p.around", "p.n", "p.at", "p.start", F.substring(
        "data", (F.col("p.start") * width + 1).cast("int"), ((F.col("p.end") - F.col("p.start")) * width).cast("int"))
        .alias("data")), "surroundings")

    covered = _among(places, kinds.where("several"), "anchor", "around").select("digest", *_reach(length))
    covered = covered.unionByName(_matched(surroundings.where(F.col("n") <= frequent), length, width))
    many = surroundings.where(F.col("n") > frequent)
    if not many.isEmpty():
        parts = stored(_parted(many, length, width), "parted-surroundings")
        covered = covered.unionByName(_matched(parts.where(F.col("n") <= crowded), length, width))
        rest = parts.where(F.col("n") > crowded)
        if not rest.isEmpty():
            covered = covered.unionByName(_counted(rest, length, width))
    return found, covered


def _repeated_words(texts: DataFrame, distinct: DataFrame, length: int, frequent: int, crowded: int) -> DataFrame:
    """(digest, n_repeated_words) of texts with a run of ``length`` words that also starts elsewhere."""
    found, covered = _repeated(texts, distinct, length, _WORD, frequent, crowded)
    copies = found.groupBy("digest").agg(F.lit(0).cast("long").alias("start"), F.max("size").alias("end")).join(
        distinct.where("copied").select("digest"), "digest")  # all their words are repeated
    spans = covered.unionByName(copies).groupBy("digest").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("at"))
    return stored(spans.select("digest", F.aggregate("spans", nothing, lambda sum_, span: F.struct(
        (sum_["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], sum_["at"]))).alias("n"),
        F.greatest(sum_["at"], span["end"]).alias("at")), lambda sum_: sum_["n"]).alias("n_repeated_words")),
        "repeated-words")


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 400,
                      frequent: int = FREQUENT, crowded: int = CROWDED, words: int | None = None) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256) of every row.

    A byte of the UTF-8 text is removed if a string of ``length`` bytes covers it
    that also starts elsewhere in the corpus, in the same text or another.  Spans
    are maximal runs of removed bytes.  Null texts count as empty; repeated rows
    are copies of each other.

    ``words`` adds ``n_repeated_words``: how many words of the text, parted by ASCII
    white space, lie in a run of that many words that also starts elsewhere.  It shows
    passages too short for ``length``, and those set in other white space.
    """
    body = F.encode(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), "UTF-8")
    texts = docs.select(F.col(f"`{key}`").alias("doc"), body.alias("data")).withColumn("digest", _digest(F.col("data")))
    listed = stored(texts.select("doc", "digest", F.length("data").cast("long").alias("n_bytes"),
                                 F.sha2("data", 256).alias("sha")), "passage-texts")
    distinct = stored(listed.groupBy("digest").agg(
        F.min("doc").alias("first"), (F.count(F.lit(1)) > 1).alias("copied"),
        F.first("n_bytes").alias("n_bytes")), "passage-digests")

    covered = _repeated(texts, distinct, length, 1, frequent, crowded)[1]

    # Copies are removed whole, whatever else was found in them.
    single = distinct.where("not copied").select("digest")
    spans = stored(covered.join(single, "digest").groupBy("digest").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "repeated-spans")

    @F.pandas_udf("n_removed long, n_spans long, kept string")
    def removed(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for body, found in zip(data, spans):
            kept, at, n, runs = hashlib.sha256(), 0, 0, 0
            for span in found:
                if span["start"] > at or not runs:
                    kept.update(body[at:span["start"]])
                    runs, at = runs + 1, span["start"]
                n += max(0, span["end"] - at)
                at = max(at, span["end"])
            kept.update(body[at:])
            out.append((n, runs, kept.hexdigest()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    partly = stored(texts.select("digest", "data").join(spans, "digest").select(
        "digest", removed("data", "spans").alias("r")).select("digest", "r.*"), "removed-passages")
    results = stored(distinct.where(F.col("copied") & (F.col("n_bytes") >= length)).select(
        "digest", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
        F.lit(hashlib.sha256().hexdigest()).alias("kept")).unionByName(partly), "passage-results")
    rows, counted = listed.join(results, "digest", "left"), []
    if words is not None:
        rows = rows.join(_repeated_words(texts, distinct, words, frequent, crowded), "digest", "left")
        counted = [F.coalesce("n_repeated_words", F.lit(0)).alias("n_repeated_words")]
    return rows.select(
        F.col("doc").alias(key), "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept", "sha").alias("kept_sha256"), *counted)
