"""Secrets in documents: known formats, and a model for the others.

Assignments to password-like names, access keys and long hexadecimal strings have
fixed formats.  The same spans teach a linear-chain conditional random field, which
tags every token of a text as the begin of a secret, inside or outside one.  It sees
the shapes of a token and of its neighbours and statistics of the file, never the
token itself, so it also tags keys of formats that no pattern names.

Nearly all tokens of a text are so surely outside that no tags around them could
change that (see ``decode``); the Viterbi search runs over the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.session import stored

KINDS = ("assign", "access", "hex", "secret")
OUTSIDE, BEGIN, INSIDE = range(3)

_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"\S+")
_NAMES = re.compile(r"(?ai:pass|secret|token|key|auth|credential|private)")
WINDOW = 12
_EDGES = "\"'`.,;:()[]{}<>!?"
#: The model names nothing shorter: such values are guessed rather than found.
_SHORTEST = 8


def known_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the value) of every known format."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end() - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def token_shape(token: str) -> np.ndarray:
    """What the model sees of a token: 0 or 1 for each property."""
    core = token.strip(_EDGES)
    n = len(core)
    digits = sum(c.isdigit() for c in core)
    upper = sum(c.isupper() for c in core)
    letters = sum(c.isalpha() for c in core)
    kinds = [c.isdigit() + 2 * c.isupper() for c in core]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return np.array([
        1, n == 0, n < 4, n >= 8, n >= 12, n >= 16, n >= 24, n >= 36,
        digits > 0, digits == n > 0, digits > n / 4, upper > 1, 0 < upper == letters, 0 < upper < letters,
        0 < digits and 0 < letters, changes > n / 5, changes > n / 3,
        letters + digits < n, any(c in "_-+/=" for c in core), token[-1:] in ("=", ":"),
        "=" in core or ":" in core, token[:1] in "\"'`", _NAMES.search(token) is not None], np.float32)


N_SHAPE = len(token_shape("a"))
N_FILE = 3


@dataclass
class SecretModel:
    """Weights of shapes (own, previous, next token) and file, and transitions."""
    own: np.ndarray
    previous: np.ndarray
    following: np.ndarray
    file: np.ndarray
    moves: np.ndarray


class _Scores(dict):
    """Row numbers of tokens in a table of their scores under a model."""

    def __init__(self, model: SecretModel):
        super().__init__()
        self._weights = np.hstack([model.own, model.previous, model.following])
        self._alike: dict[tuple, np.ndarray] = {}
        self.numbered = np.zeros(1 << 12, bool)
        self.table = np.zeros((1 << 12, 9), np.float32)

    def __missing__(self, token: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.numbered = np.concatenate([self.numbered, np.zeros_like(self.numbered)])
        plain = token.rstrip(".,")
        if plain.isalpha() and (plain[1:].islower() or len(plain) == 1) and not _NAMES.search(plain):
            shape = (min(len(plain), 36), plain[0].isupper())  # all that token_shape sees of a plain word
            if shape not in self._alike:
                self._alike[shape] = token_shape(token) @ self._weights
            self.table[row] = self._alike[shape]
        else:
            self.table[row] = token_shape(token) @ self._weights
            self.numbered[row] = any(map(str.isdigit, token))
        self[token] = row
        return row


def _file_statistics(text: str, n_tokens: int, n_numbered: int) -> np.ndarray:
    return np.array([n_numbered / max(1, n_tokens) > 0.05, text.count("=") > n_tokens / 50,
                     "{" in text or ";" in text], np.float32)


def decode(scores: np.ndarray, moves: np.ndarray) -> list[tuple[int, int]]:
    """Runs of tokens (first, last + 1) that the best tagging calls a secret.

    Changing one tag to "outside" alters two transitions, so it can lose at most
    twice the range of ``moves``.  Where "outside" leads by more, every best
    tagging has it, and the tokens between two such places are decoded alone.
    """
    lead = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1)
    open_ = np.flatnonzero(lead <= 2 * (moves.max() - moves.min()))
    runs = []
    for part in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
        if not len(part):
            continue
        first, last = int(part[0]), int(part[-1])
        best = scores[first] + (moves[OUTSIDE] if first else 0)
        back = []
        for at in range(first + 1, last + 1):
            ways = best[:, None] + moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + scores[at]
        if last + 1 < len(scores):
            best = best + moves[:, OUTSIDE]
        tags = [int(best.argmax())]
        for choice in reversed(back):
            tags.append(int(choice[tags[-1]]))
        start = None
        for at, tag in zip(range(first, last + 2), [*reversed(tags), OUTSIDE]):
            if start is not None and tag != INSIDE:
                runs.append((start, at))
                start = None
            if start is None and tag != OUTSIDE:
                start = at
    return runs


def find_secrets(text: str, scores: _Scores, model: SecretModel) -> tuple[list, list]:
    """Known spans and spans that only the model finds: (start, kind, end)."""
    known = [(start, kind, end) for start, kind, end, _ in known_secrets(text)]
    tokens = text.split()
    if not tokens:
        return known, []
    if len(scores) > 500_000:
        scores.clear()
    rows = np.fromiter(map(scores.__getitem__, tokens), np.int64, len(tokens))
    table = scores.table[rows]
    total = table[:, :3] + _file_statistics(text, len(tokens), int(scores.numbered[rows].sum())) @ model.file
    total[1:] += table[:-1, 3:6]
    total[:-1] += table[1:, 6:9]
    runs = decode(total, model.moves)
    if not runs:
        return known, []
    places = [m.span() for m in _TOKEN.finditer(text)]
    added = []
    for first, last in runs:
        start, end = places[first][0], places[last - 1][1]
        start += len(text[start:end]) - len(text[start:end].lstrip(_EDGES))
        end = start + len(text[start:end].rstrip(_EDGES))
        if end - start >= _SHORTEST and not any(s < end and start < e for s, _, e in known):
            added.append((start, KINDS.index("secret"), end))
    return known, added


def training_windows(text: str, width: int = WINDOW) -> list[dict]:
    """Windows around the first 20 known secrets of a text, or else at its middle, its end
    and its last number: the shapes of ``width`` + 2 tokens, the file's statistics and the tags."""
    places = [m.span() for m in _TOKEN.finditer(text)]
    if not places:
        return []
    tokens = [text[a:b] for a, b in places]
    starts = np.array([a for a, _ in places])
    tags = np.zeros(len(tokens), np.int8)
    for _, _, end, value in known_secrets(text):
        first, last = np.searchsorted(starts, [value, end - 1], side="right") - 1
        if tags[first] == OUTSIDE:
            tags[first:last + 1] = INSIDE
            tags[first] = BEGIN
    marked = np.flatnonzero(tags == BEGIN)[:20]
    numbered = [k for k, t in enumerate(tokens) if any(map(str.isdigit, t))]
    file = _file_statistics(text, len(tokens), len(numbered))
    out = []
    for at in marked.tolist() or [len(tokens) // 2, len(tokens) - 1, *numbered[-1:]]:
        first = max(0, at - width // 2)
        shapes, gold = np.zeros((width + 2, N_SHAPE), np.float32), np.full(width, -1, np.float32)
        for k in range(-1, width + 1):
            if 0 <= first + k < len(tokens):
                shapes[k + 1] = token_shape(tokens[first + k])
                if 0 <= k < width:
                    gold[k] = tags[first + k]
        out.append({"secret": bool(len(marked)),
                    "data": np.concatenate([shapes.ravel(), file, gold]).astype(np.float16).tobytes()})
    return out


def fit(windows: np.ndarray, width: int = WINDOW, steps: int = 120, rate: float = 0.08,
        decay: float = 1e-3, rarity: float = 10.0) -> SecretModel:
    """Maximise the likelihood of the windows' tags by Adam.  Without windows
    the model finds nothing.  Secrets are ``rarity`` times rarer in texts than
    in the windows, which is made good in the weight of "outside"."""
    n_in = 3 * N_SHAPE + N_FILE
    weights, moves = np.zeros((n_in, 3)), np.zeros((3, 3))
    if len(windows):
        shapes = windows[:, :(width + 2) * N_SHAPE].reshape(-1, width + 2, N_SHAPE).astype(np.float64)
        file = np.repeat(windows[:, None, (width + 2) * N_SHAPE:-width], width, axis=1)
        gold = windows[:, -width:].astype(int)
        x = np.concatenate([shapes[:, 1:-1], shapes[:, :-2], shapes[:, 2:], file], axis=2)
        there = gold >= 0
        want = np.eye(3)[np.maximum(gold, 0)] * there[..., None]
        pairs = there[:, 1:] & there[:, :-1]
        want_moves = np.einsum("nti,ntj->ij", want[:, :-1], want[:, 1:] * pairs[..., None])
        state = [np.zeros_like(p) for p in (weights, moves, weights, moves)]
        for step in range(1, steps + 1):
            scores = x @ weights
            # Forward and backward sums; tokens past the end of a text pass them on.
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, width):
                ways = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
                forward[:, t] = np.where(there[:, t, None], ways, forward[:, t - 1])
            for t in range(width - 2, -1, -1):
                ways = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
                backward[:, t] = np.where(there[:, t + 1, None], ways, backward[:, t + 1])
            total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
            chance = np.exp(forward + backward - total) * there[..., None]
            both = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :]
                          - total[..., None]) * pairs[..., None, None]
            slopes = (np.tensordot(x, chance - want, axes=((0, 1), (0, 1))) / len(x) + decay * weights,
                      (both.sum(axis=(0, 1)) - want_moves) / len(x) + decay * moves)
            for p, m, v, g in zip((weights, moves), state[:2], state[2:], slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    weights[0, OUTSIDE] += np.log(rarity)
    return SecretModel(weights[:N_SHAPE], weights[N_SHAPE:2 * N_SHAPE], weights[2 * N_SHAPE:3 * N_SHAPE],
                       weights[3 * N_SHAPE:], moves)


def fit_secret_model(docs: DataFrame, text: str = "text", key: str = "doc_id", sample: int = 20_000,
                     windows: int = 3000) -> SecretModel:
    """Fit on at most ``windows`` windows of at most ``sample`` documents, those
    whose keys have the smallest hashes; half the windows may be without secrets."""
    chosen = stored(docs.select(F.col(f"`{key}`").alias("__key")).where("__key is not null")
                    .orderBy(F.xxhash64("__key"), "__key").limit(sample).distinct(), "secret-sample")

    @F.pandas_udf("array<struct<secret:boolean,data:binary>>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([training_windows(t or "") for t in texts], dtype=object)

    cuts = stored(docs.select(F.col(f"`{key}`").alias("__doc"), F.col(f"`{text}`").alias("__text"))
                  .join(F.broadcast(chosen), F.col("__doc") == F.col("__key"))
                  .select(F.inline(cut("__text"))), "secret-windows")
    half = lambda rows: rows.select("data").orderBy(F.xxhash64("data"), "data").limit(windows // 2)
    rows = half(cuts.where("secret")).unionByName(half(cuts.where("not secret"))).toArrow()
    found = np.frombuffer(b"".join(rows["data"].to_pylist()), np.float16)
    return fit(found.reshape(rows.num_rows, -1) if rows.num_rows else np.zeros((0, 0)))


def secret_spans(text: Column, model: SecretModel) -> Column:
    """Struct of two arrays of (start, kind, end) for a text column: ``base``,
    the known formats, and ``added``, what only the model finds.  Offsets are
    code points, ends exclusive, kinds indices into ``KINDS``.  Null texts count
    as empty."""
    spans = "array<struct<start:int,kind:int,end:int>>"

    @F.pandas_udf(f"base {spans}, added {spans}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model)
        named = lambda found: [dict(zip(("start", "kind", "end"), s)) for s in found]
        for texts in batches:
            found = [find_secrets(t or "", scores, model) for t in texts]
            yield pd.DataFrame({"base": [named(b) for b, _ in found], "added": [named(a) for _, a in found]})

    return scan(text)
