"""Packing documents into training sequences of several permitted lengths.

Variable-capacity best fit: documents are placed from long to short, each into
the open sequence that it fills best.  If none has room, a new one opens with the
capacity of the least expected cost per token, given what is still to be placed.  In
the end every sequence shrinks to the smallest capacity that holds its contents.

A task packs its documents in bounded lots as they arrive, so nothing is shuffled and
no task holds more than one lot.  Only the last few sequences of a lot may stay part empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.tokens import shared_encoder

CAPACITIES = (1024, 2048, 4096, 8192)


def sequence_cost(capacity: int) -> float:
    """Relative training cost of a sequence: a fixed part, one that grows with
    its length, and attention, which grows with the square."""
    return 64 + capacity + capacity * capacity / 16384


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
             cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """Sequences as (capacity, indices of their items).

    No length may exceed the largest capacity.
    """
    capacities = sorted(capacities)
    sequences: list[list] = []  # capacity, room, items
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some open sequence has room r
    left = int(sum(lengths))
    for item in np.argsort(-np.asarray(lengths, np.int64), kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: cost(c) / max(1, min(c, left)))
            chosen = len(sequences)
            sequences.append([room, room, []])
        left -= size
        sequences[chosen][1] = room = room - size
        sequences[chosen][2].append(item)
        if room:
            by_room.setdefault(room, []).append(chosen)
            rooms |= 1 << room
    return [(next(c for c in capacities if c >= capacity - room), items) for capacity, room, items in sequences]


def pack_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", tokenizer: str | None = None,
                   capacities: Sequence[int] = CAPACITIES, lot_tokens: int = 8_000_000) -> DataFrame:
    """One row per sequence: capacity, n_tokens, doc_ids, starts, lengths, tokens.

    A document longer than the largest capacity is cut into parts; ``starts``
    and ``lengths`` give each part's place in its document, in tokens.  By default
    tokens are the UTF-8 bytes of the text; with the path of a ``tokenizer`` they
    are its ids, 4 bytes each.  ``tokens`` holds the parts end to end.  Documents
    without a token take no room and are left out.
    """
    width, largest = (4 if tokenizer else 1), max(capacities)

    def sequences(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        packed = best_fit([len(data) // width for *_, data in parts], capacities)
        for at in range(0, len(packed), 100):
            rows = [(capacity, [parts[i] for i in items]) for capacity, items in packed[at:at + 100]]
            yield pa.RecordBatch.from_arrays([
                pa.array([c for c, _ in rows], pa.int32()),
                pa.array([sum(len(p[2]) for p in ps) // width for _, ps in rows], pa.int32()),
                pa.array([[p[0] for p in ps] for _, ps in rows], pa.list_(pa.int64())),
                pa.array([[p[1] for p in ps] for _, ps in rows], pa.list_(pa.int64())),
                pa.array([[len(p[2]) // width for p in ps] for _, ps in rows], pa.list_(pa.int32())),
                pa.array([b"".join(p[2] for p in ps) for _, ps in rows], pa.binary())],
                names=["capacity", "n_tokens", "doc_ids", "starts", "lengths", "tokens"])

    def encoded(texts: list[str]) -> Iterator[bytes]:
        if tokenizer:
            return (ids.tobytes() for ids in shared_encoder(tokenizer).encode_all(texts))
        return (t.encode("utf-8", "replace") for t in texts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        some = (batch.slice(at, 800) for batch in batches for at in range(0, len(batch), 800))
        for batch in some:  # texts and ids of few documents are held at a time
            for doc, data in zip(batch.column(0).to_pylist(), encoded([t or "" for t in batch.column(1).to_pylist()])):
                step = largest * width
                for start in range(0, len(data), step):
                    parts.append((doc, start // width, data[start:start + step]))
                    held += min(step, len(data) - start) // width
                    if held >= lot_tokens:
                        yield from sequences(parts)
                        parts, held = [], 0
        yield from sequences(parts)

    return docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`").cast("string")).mapInArrow(
        pack, "capacity int, n_tokens int, doc_ids array<long>, starts array<long>, lengths array<int>, tokens binary")
