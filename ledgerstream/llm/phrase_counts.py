"""Counting phrases of a few words over a whole corpus.

Each task keeps its counts in a trie over word numbers that has hash containers for
leaves.  Every word position adds one entry: the longest phrase that starts there.  Shorter
phrases are its beginnings, so their counts are sums over parts of the trie.  A container serves
64 first words until it grows too large and bursts into one per word; when the trie holds too
many entries, its largest containers leave it as sorted runs.  Runs are merged over ranges of phrases, so
all counts of a phrase meet and a frequent beginning is still spread over tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.session import stored

_BREAK = b"\xff"  # no byte of UTF-8
_FOLD = bytes(0xff if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Bits of a word number, and of it within its container.  An entry takes three whole
#: numbers and one of the latter, which fit into 63 bits.
_BITS, _LOW_BITS = 19, 6
_WORD, _LOW = (1 << _BITS) - 1, (1 << _LOW_BITS) - 1

_LOT_BYTES = 1_000_000
_PAIR_BITS = 27


class _Numbers(dict):
    """Numbers words, or languages, in the order in which they are first asked for."""

    def __init__(self, *known: bytes):
        super().__init__()
        self.names: list[bytes] = []
        for name in known:
            self[name]

    def __missing__(self, name: bytes) -> int:
        self[name] = number = len(self.names)
        self.names.append(name)
        return number


def _pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where pairs of words, given by their hashes, stand in the filter of pairs."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second >> np.uint64(7)) ^ (second << np.uint64(25))
    return (mixed * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class PhraseTrie:
    """Counts of phrases of ``shortest`` to ``longest`` words.

    A container's path is a language and a first word, or the first of the words it serves.
    With ``pairs``, a filter of word pairs, phrases end before a pair outside it.
    """

    def __init__(self, shortest: int, longest: int, pairs: np.ndarray | None = None,
                 burst: int = 20_000, entries: int = 1_500_000, words: int = 350_000):
        self._lengths, self._pairs = (shortest, longest), pairs
        self._burst, self._entries, self._words_held = burst, entries, words
        self._languages = _Numbers()
        self._forget()

    def _forget(self) -> None:
        self._words = _Numbers(_BREAK)
        self._hashes = np.zeros(0, np.uint64)
        self._containers: dict[int, Counter] = {}
        self._alone = np.zeros(_WORD + 1, bool)  # words with containers of their own
        self._held = 0

    def add(self, language: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Count the phrases of some texts; yields runs that the trie gives up."""
        text = _BREAK.join(texts).translate(_FOLD)
        at = 0
        while at < len(text):
            end = len(text)
            if end - at > _LOT_BYTES:  # cut between phrases
                end = text.rfind(_BREAK, at, at + _LOT_BYTES) + 1 or text.find(_BREAK, at) + 1 or end
            words = text[at:end].replace(_BREAK, b" \xff ").split()
            at = end
            if len(self._words) + len(words) > _WORD:
                yield from self.runs(everything=True)
            self._count(self._languages[language], np.fromiter(map(self._words.__getitem__, words), np.int64, len(words)))
            if self._held > self._entries or len(self._words) > self._words_held:
                yield from self.runs(everything=len(self._words) > self._words_held)

    def _count(self, language: int, words: np.ndarray) -> None:
        shortest, longest = self._lengths
        n = len(words)
        ahead = np.concatenate([words, np.zeros(longest, np.int64)])
        goes_on = ahead[:n] > 0
        window, sizes = [np.where(goes_on, words, 0)], goes_on.astype(np.int64)
        linked = None
        if self._pairs is not None:
            new = self._words.names[len(self._hashes):]
            self._hashes = np.concatenate([self._hashes, _word_hashes(new)])
            places = _pair_places(self._hashes[words], self._hashes[ahead[1:n + 1]])
            linked = np.concatenate([(self._pairs[places >> 3] >> (places & 7)) & 1 > 0, np.zeros(longest, bool)])
        for k in range(1, longest):
            goes_on = goes_on & (ahead[k:n + k] > 0)
            if linked is not None:
                goes_on &= linked[k - 1:n + k - 1]
            window.append(np.where(goes_on, ahead[k:n + k], 0))
            sizes += goes_on
        kept = sizes >= shortest
        first = window[0][kept]
        rest = first & _LOW
        for k in range(1, 4):
            rest = rest << _BITS | (window[k][kept] if k < longest else 0)
        path = language << _BITS | np.where(self._alone[first], first, first & ~_LOW)

        order = np.argsort(path, kind="stable")
        path, rest = path[order], rest[order].tolist()
        starts = np.flatnonzero(np.diff(path, prepend=-1))
        for where, start, end in zip(path[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(rest)]):
            container = self._containers.get(where)
            if container is None:
                container = self._containers[where] = Counter()
            before = len(container)
            container.update(rest[start:end])
            self._held += len(container) - before
            if len(container) > self._burst and not self._alone[where & _WORD]:
                self._split(where)

    def _split(self, where: int) -> None:
        """Burst a container into one for each of its first words."""
        self._alone[where & _WORD:(where & _WORD) + _LOW + 1] = True
        for rest, count in self._containers.pop(where).items():
            self._containers.setdefault(where | rest >> 3 * _BITS, Counter())[rest] = count

    def runs(self, everything: bool = True) -> Iterator[pa.RecordBatch]:
        """Take out the largest containers, half of all entries, or everything, as
        sorted (lang, size, phrase, n)."""
        chosen = sorted(self._containers, key=lambda where: -len(self._containers[where]))
        paths, sizes, rests, counts = [], [], [], []
        for where in chosen:
            if not everything and len(rests) > self._held / 2:
                break
            container = self._containers.pop(where)
            paths.append(where)
            sizes.append(len(container))
            rests.extend(container.keys())
            counts.extend(container.values())
        self._held -= len(rests)
        if rests:
            yield from self._phrases(np.repeat(np.array(paths, np.int64) & ~_LOW, sizes),
                                     np.array(rests, np.int64), np.array(counts, np.int64))
        if everything:
            self._forget()

    def _phrases(self, first: np.ndarray, rest: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((rest, first))
        first, rest, counts = first[order] | rest[order] >> 3 * _BITS, rest[order], counts[order]
        names = pa.array(self._words.names, pa.binary())
        languages = pa.array(self._languages.names, pa.string())
        for size in range(self._lengths[0], self._lengths[1] + 1):
            unused = (4 - size) * _BITS
            start = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(rest >> unused, prepend=-1) != 0))
            total = np.add.reduceat(counts, start)
            whole = (rest[start] >> unused & _WORD > 0) | (size == 1)
            start, total = start[whole], total[whole]
            words = [first[start] & _WORD] + [rest[start] >> (3 - k) * _BITS & _WORD for k in range(1, size)]
            for at in range(0, len(start), 100_000):
                part = slice(at, at + 100_000)
                columns = [names.take(pa.array(w[part])) for w in words]
                phrase = pc.binary_join_element_wise(*columns, b" ") if size > 1 else columns[0]
                yield pa.RecordBatch.from_arrays(
                    [languages.take(pa.array(first[start[part]] >> _BITS)), pa.array(np.full(len(phrase), size, np.int32)),
                     phrase.cast(pa.string()), pa.array(total[part])], names=["lang", "size", "phrase", "n"])


def phrase_runs(texts: DataFrame, shortest: int, longest: int, pairs: Broadcast | None = None) -> DataFrame:
    """Partial counts (lang, size, phrase, n) of the phrases of (lang, text), stored."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(shortest, longest, None if pairs is None else pairs.value)
        waiting: dict[str, list[bytes]] = {}
        held = 0
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                waiting.setdefault(language, []).append(text)
                held += len(text)
                if held > 2 * _LOT_BYTES:
                    for key, some in waiting.items():
                        yield from trie.add(key, some)
                    waiting, held = {}, 0
        for key, some in waiting.items():
            yield from trie.add(key, some)
        yield from trie.runs()

    return stored(texts.select("lang", "text").mapInArrow(count, "lang string, size int, phrase string, n long"),
                  "phrase-runs")


def merged_counts(runs: DataFrame) -> DataFrame:
    """The counts of all phrases of some runs, merged over ranges of phrases."""
    return runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit map in which the two-word phrases of ``pairs`` are marked.  It always takes
    16 MB: the more pairs there are, the more others it lets through."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = b" ".join(batch.column(0).cast(pa.binary()).to_pylist()).split(b" ") if batch.num_rows else []
            hashes = _word_hashes(words)
            yield pa.RecordBatch.from_arrays([pa.array(_pair_places(hashes[::2], hashes[1::2]) + 1)], names=["place"])

    marked = pairs.select("phrase").mapInArrow(places, "place long") \
        .groupBy(F.bitmap_bucket_number("place").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    found = np.zeros(1 << _PAIR_BITS - 3, np.uint8)
    for part, bits in marked.collect():
        found[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found
