"""Encoding texts with a tokenizer file, fast enough for whole corpora."""

from __future__ import annotations

import ctypes
import json
import os
import unicodedata
from collections.abc import Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

#: Kinds of characters: unclear ones, letters and digits, signs, apostrophes, spaces,
#: other ASCII white space, and further ones that are no white space.
_UNCLEAR, _WORD, _SIGN, _APOSTROPHE, _SPACE, _BREAK, _FURTHER = range(7)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default file in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@lru_cache(maxsize=1)
def _c_library() -> ctypes.CDLL | None:
    library = ctypes.CDLL(None) if os.name == "posix" else None
    return library if hasattr(library, "malloc_trim") else None


def _give_back_memory() -> None:
    """Return freed memory to the system, as worker processes outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if library := _c_library():
        library.malloc_trim(0)


@lru_cache(maxsize=1)
def _kinds_of_characters() -> np.ndarray:
    """The kind of each character below U+10000.  Those that are not the same in
    all versions of Unicode are unclear, as tokenizers may use any."""
    kinds = np.full(1 << 16, _UNCLEAR, np.uint8)
    names = {"L": _WORD, "N": _WORD, "M": _SIGN, "P": _SIGN, "S": _SIGN}
    for code in range(1 << 16):
        kind = unicodedata.category(chr(code))[0]
        if kind == unicodedata.ucd_3_2_0.category(chr(code))[0]:
            kinds[code] = names.get(kind, _UNCLEAR)
    kinds[[ord(c) for c in "' \n\t\r"]] = _APOSTROPHE, _SPACE, _BREAK, _BREAK, _BREAK
    return kinds


def _cutting_rules() -> np.ndarray:
    """For two neighbours of kinds a and b, at 8 * a + b: 1 if texts are cut between
    them, 2 if before the first, 3 if at both places."""
    rules, solid = np.zeros((8, 8), np.uint8), [_WORD, _SIGN, _APOSTROPHE, _FURTHER]
    rules[np.ix_(solid, [_SPACE, _BREAK])] = 1
    rules[_WORD, [_SIGN, _APOSTROPHE]] = rules[_SIGN, _WORD] = 1  # but "'s" may be one token
    rules[_SPACE, solid], rules[_BREAK, solid] = 2, 3  # one space goes with the word behind it
    return rules.ravel()


_RULES = _cutting_rules()


def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of UTF-8 texts start, which lie end to end between ``bounds``."""
    table = _kinds_of_characters()
    kinds = np.append(table[:128], np.full(128, _FURTHER, np.uint8))[data]
    for lead, size in ((0xC0, 2), (0xE0, 3)):
        at = np.flatnonzero((data >= lead) & (data < lead + (0x40 >> size - 1)))
        code = data[at].astype(np.int32) - lead
        for k in range(1, size):
            code = code << 6 | data[at + k] & 63
        for k in range(size):
            kinds[at + k] = table[code]
    pairs = kinds << 3
    pairs[:-1] |= kinds[1:]
    pairs[bounds[1:] - 1] &= 0x38  # the next text does not matter
    rules = _RULES[pairs]
    cut = rules > 1
    cut[1:] |= (rules[:-1] & 1).view(bool)
    cut[bounds[bounds < len(data)]] = True
    return np.flatnonzero(cut)


class _Pieces:
    """Ids of known pieces, end to end, and where those of each piece lie."""

    def __init__(self):
        self._ids, self._ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> range:
        """Keep the ids of further pieces; returns the pieces' numbers."""
        first = len(self._ends) - 1
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, ids])
        return range(first, first + len(sizes))

    def ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered pieces, end to end, and where each piece's end."""
        starts = self._ends[numbers]
        sizes = self._ends[numbers + 1] - starts
        ends = np.cumsum(sizes)
        return self._ids[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)], ends


class Encoder:
    """Token ids of texts, equal to encoding each text whole.

    Byte-level tokenizers never join letters to signs, nor any character to white space
    behind it, so their texts are cut there and each distinct piece is encoded once.
    Texts with special tokens or zero characters, and all texts of other tokenizers,
    are encoded whole.
    """

    LARGEST = 600_000
    LOT = 8_000_000
    #: The tokenizer takes over 100 bytes for each token of a text while it encodes it.
    LEARNT_AT_ONCE = 20_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the cores already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        made_of = json.loads(self._tokenizer.to_str())
        split = made_of.get("pre_tokenizer") or {}
        self._by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                          and not split.get("add_prefix_space") and not made_of.get("normalizer"))
        self._special = ["\0", *(t["content"] for t in made_of.get("added_tokens", []))]
        self.n_ids = max(self._tokenizer.get_vocab(with_added_tokens=True).values(), default=0) + 1
        self._line_end = self._whole("\n")[:1]
        self._forget()

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _forget(self) -> None:
        self._pieces, self._known = _Pieces(), {}

    def _learn(self, pieces: list[str]) -> None:
        """Add pieces to the known ones."""
        solid, others = [], []
        for piece in pieces:
            body = piece[1:] if piece[0] == " " else piece
            together = body.isalnum() or body and body.isascii() and body.isprintable() and " " not in body
            (solid if together else others).append(piece)
        for at in range(0, len(solid), self.LEARNT_AT_ONCE):
            some = solid[at:at + self.LEARNT_AT_ONCE]
            # Line ends are encoded on their own, so they separate the pieces' ids.
            ids = self._whole("\n".join(some))
            between = ids == self._line_end
            ends = np.append(np.flatnonzero(between), len(ids))
            self._known.update(zip(some, self._pieces.add(ids[~between], np.diff(ends, prepend=-1) - 1)))
        if others:
            ids = [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            self._known.update(zip(others, self._pieces.add(np.concatenate(ids), np.array([len(i) for i in ids]))))

    def _numbers(self, pieces: pa.StringArray) -> np.ndarray:
        """The numbers of all pieces."""
        coded = pieces.dictionary_encode()
        # One join and split is far faster than taking strings out one by one.
        together = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        distinct = pc.binary_join(together, "\0")[0].as_py().split("\0")
        numbers = np.fromiter(map(self._known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            pieces = [distinct[k] for k in new.tolist()]
            self._learn(pieces)
            numbers[new] = [self._known[piece] for piece in pieces]
        return numbers[coded.indices.to_numpy()]

    def _lot(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._known) > self.LARGEST:
            self._forget()
        whole = {k: self._whole(text) for k, text in enumerate(texts)
                 if not self._by_piece or any(s in text for s in self._special)}
        joined = pa.array(["" if k in whole else text for k, text in enumerate(texts)] if whole else texts, pa.string())
        found = [np.zeros(0, "<u4")] * len(texts)
        _, bounds, data = joined.buffers()
        bounds = np.frombuffer(bounds, np.int32)[:len(texts) + 1] if texts else np.zeros(1, np.int32)
        if bounds[-1]:
            cuts = _cuts(np.frombuffer(data, np.uint8)[:bounds[-1]], bounds)
            starts = pa.py_buffer(np.append(cuts, bounds[-1]).astype(np.int32))
            ids, ends = self._pieces.ids(self._numbers(pa.StringArray.from_buffers(len(cuts), starts, data)))
            at = np.append(0, ends)[np.searchsorted(cuts, bounds)].tolist()
            found = [ids[start:end] for start, end in zip(at, at[1:])]
        for k, ids in whole.items():
            found[k] = ids
        _give_back_memory()
        return found

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        found, lot, held = [], [], 0
        for text in texts:
            lot.append(text)
            held += len(text)
            if held >= self.LOT:
                found += self._lot(lot)
                lot, held = [], 0
        return found + self._lot(lot)

    def encode(self, text: str) -> bytes:
        """The ids of one text as bytes."""
        return self.encode_all([text])[0].tobytes()


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """An encoder that the tasks of a worker process use one after another."""
    return Encoder(path)
