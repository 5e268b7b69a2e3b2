"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per bit position of the hashes of a text's word
shingles.  Texts are linked where their fingerprints differ in few bits.  Links
are found by covering locality-sensitive hashing (R. Pagh, "Locality-sensitive
Hashing without False Negatives", SODA 2016): every bit position gets a random
nonzero vector of r + 1 bits, and every nonzero vector v of that kind gives a
table that compares the positions whose vectors have odd product with v.  The
vectors of r differing positions cannot span the whole space, so some v is
orthogonal to them all, and that table puts the pair into one bucket.

Equal fingerprints are merged first.  A bucket yields a spanning forest of its
links, not all its pairs.  A crowded bucket is hashed again by its remaining
positions, which leaves so few of them free that no group can grow with the data.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.operators.graphs import connected_components
from ledgerstream.session import stored

BITS = 64
CROWDED = 2048


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text, as a signed 64-bit integer."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    pieces = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(p), 42) for p in pieces], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprints of a text column; null and empty texts have zero."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def covering_masks(distance: int, positions: int = (1 << BITS) - 1, seed: int = 1) -> list[int]:
    """Masks over the given bit positions, of which at least one leaves out
    any ``distance`` positions."""
    bits = [b for b in range(BITS) if positions >> b & 1]
    size = 1 << (distance + 1)
    vectors = [1 + k % (size - 1) for k in range(len(bits))]  # every vector equally often
    random.Random(seed).shuffle(vectors)
    return [sum(1 << b for b, m in zip(bits, vectors) if (m & v).bit_count() % 2) for v in range(1, size)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _forest(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all values connected by steps of at most ``distance``."""
    links, rest = [], values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = np.bitwise_count(rest ^ value) <= distance
            if near.any():
                found = rest[near]
                links += [(int(value), int(x)) for x in found]
                reached += list(found)
                rest = rest[~near]
    return links


def _linked(buckets: DataFrame, distance: int, crowded: int | None) -> DataFrame:
    """Links within each bucket, as (a, b, null).  The members of a bucket of
    more than ``crowded`` come back as (member, null, table) instead."""
    keys = [c for c in buckets.columns if c != "member"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("again", pa.int32())])
        held_key, held, full = None, [], False

        def close() -> list[tuple]:
            if full or len(held) < 2 and sum(map(len, held)) < 2:
                return []
            return [(a, b, None) for a, b in _forest(np.concatenate(held), distance)]

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy() for k in range(len(keys))]
            members = batch.column(len(keys)).to_numpy()
            new = np.zeros(len(members), bool)
            for column in columns:
                new[1:] |= column[1:] != column[:-1]
            starts = [0, *np.flatnonzero(new).tolist()]
            ends = [*starts[1:], len(members)]
            out = []
            for start, end in zip(starts, ends):
                if start == 0:
                    key = tuple(c[0] for c in columns)
                elif end - start == 1 and end < len(members):
                    if held:
                        out += close()
                        held_key, held, full = None, [], False
                    continue
                else:
                    key = tuple(c[start] for c in columns)
                if key != held_key:
                    out += close()
                    held_key, held, full = key, [], False
                held.append(members[start:end])
                if full or crowded is not None and sum(map(len, held)) > crowded:
                    out += [(int(x), None, int(held_key[0])) for part in held for x in part]
                    held, full = [], True
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t.type) for c, t in zip(zip(*out), schema)], schema=schema)
        if out := close():
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t.type) for c, t in zip(zip(*out), schema)], schema=schema)

    return buckets.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long, again int")


def near_links(fingerprints: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits.

    ``fingerprints`` has distinct values in a column ``fingerprint``.
    """
    masks = covering_masks(distance)
    tables = F.array(*(F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for k, m in enumerate(masks)))
    first = stored(_linked(
        fingerprints.select(F.inline(tables), F.col("fingerprint").alias("member")), distance, crowded),
        "fingerprint-links")
    links = first.where("again is null").select("a", "b")
    again = first.where("again is not null")
    if again.isEmpty():
        return links

    finer = [(k, _signed(m), j, _signed(sub)) for k, m in enumerate(masks)
             for j, sub in enumerate(covering_masks(distance, ~m & ((1 << BITS) - 1), seed=2))]
    masks_of = F.broadcast(fingerprints.sparkSession.createDataFrame(
        finer, "table int, mask long, part int, rest long"))
    second = again.join(masks_of, again["again"] == masks_of["table"]).select(
        "table", F.col("a").bitwiseAND(F.col("mask")).alias("key"), "part",
        F.col("a").bitwiseAND(F.col("rest")).alias("sub_key"), F.col("a").alias("member"))
    return links.unionByName(_linked(second, distance, None).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          keep: tuple[str, ...] = (), shingle: int = 3, distance: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) of every row, beside ``keep``.

    Rows are linked where fingerprints of ``shingle``-word shingles differ in
    at most ``distance`` bits; ``component_id`` is the smallest key reachable
    by links.  Texts without words share the fingerprint zero.  Repeated rows
    belong to one group.
    """
    marked = stored(docs.select(
        F.col(f"`{key}`").alias("__key"), *(F.col(f"`{c}`") for c in keep),
        fingerprint(F.col(f"`{text}`").cast("string"), shingle).alias("__fingerprint")), "fingerprints")
    distinct = stored(marked.groupBy(F.col("__fingerprint").alias("fingerprint")).agg(
        F.min("__key").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint"), distance))
    named = stored(distinct.join(groups, distinct["fingerprint"] == groups["vertex"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "fingerprint-groups")
    smallest = stored(named.groupBy("component").agg(F.min("first").alias("component_id")), "group-names")
    component = stored(named.join(smallest, "component").select(
        F.col("fingerprint").alias("__of"), "component_id"), "fingerprint-components")
    return marked.join(component, marked["__fingerprint"] == component["__of"]).select(
        F.col("__key").alias(key), *(F.col(f"`{c}`") for c in keep),
        F.col("__fingerprint").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                         shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row left of each group: that of the smallest key.

    Of rows that share the key, one stays.  Columns are unchanged.
    """
    numbered = stored(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__document"),
        F.monotonically_increasing_id().alias("__row")), "numbered-documents")
    groups = near_duplicate_groups(
        numbered.select(F.col(f"__document.`{text}`").alias("__text"), "__row",
                        F.struct(F.col(f"__document.`{key}`").isNull().alias("unnamed"),
                                 F.col(f"__document.`{key}`").alias("name"), "__row").alias("__order")),
        "__text", "__order", shingle=shingle, distance=distance)
    dropped = stored(groups.where(F.col("__order") != F.col("component_id")).select("__order.__row"),
                     "near-duplicates")
    return numbered.join(dropped, "__row", "left_anti").select("__document.*")
