"""The prefix tree of a set of conversations.

Every distinct beginning of a conversation is a node; its members are the
conversations that start with it.  Conversations are sorted by their turns, so the
members of a node stand side by side.  How many turns neighbours share, with a sparse
table of range minima over these numbers, tells how far a node reaches: each one finds
its first and last member by two binary searches of its own.

The sorted conversations are cut into blocks of bounded size.  All figures of a node are sums
or minima over its rows, so a node that crosses the edge of a block is added up from its
parts; those are at most two per depth and block.  Identical conversations are ordered by
id and so spread over blocks, too.

Turns travel as 16-byte digests.  Those of one conversation must fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.session import stored

#: Binary digits of the number of conversations in a block.
_BLOCK_BITS = 14

_PARTS = ("conv_id long, depth int, node binary, parent binary, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, shared long, before long, ends string")
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the digest and length of each turn, by turn (null first),
    then role and text.  Null roles and texts count as empty; rows that repeat a turn
    are turns of their own; rows without conv_id are left out."""
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    # Only turns that share their number need their texts to be put in order.
    ties = turns.groupBy("conv_id", "turn").count().where("count > 1").select(
        F.col("conv_id").alias("c"), F.col("turn").alias("t"))
    tied = F.when(F.col("c").isNotNull(), F.struct("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))
    return turns.join(ties, (F.col("conv_id") == F.col("c")) & F.col("turn").eqNullSafe(F.col("t")), "left") \
        .select("conv_id", F.struct("turn", tied.alias("tied"), digest.alias("digest"),
                                    F.char_length("text").alias("size")).alias("turn")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size")))
                .alias("turns"))


def with_shared_openings(conversations: DataFrame, group: int = 100, longest: int = 5) -> DataFrame:
    """Conversations of :func:`ordered_turns` whose first turns are those of the first
    conversation of their group of ``group`` ids; how many (up to ``longest``) follows
    from the CRC-32 of the id.  Without that conversation, these turns are missing."""
    taken = (F.crc32(F.col("conv_id").cast("string")) % (longest + 1)).cast("int")
    openings = conversations.where(F.col("conv_id") % group == 0) \
        .select(F.col("conv_id").alias("opener"), F.slice("turns", 1, longest).alias("opening"))
    return conversations.withColumn("opener", F.col("conv_id") - F.col("conv_id") % group) \
        .join(openings, "opener", "left") \
        .select("conv_id", F.concat(
            F.slice(F.coalesce("opening", F.slice("turns", 1, 0)), F.lit(1), taken),
            F.slice("turns", taken + 1, F.greatest(F.size("turns"), F.lit(1)))).alias("turns"))


class _Minima:
    """Minimum of any range of numbers, from a table of the minima of all
    ranges whose length is a power of two."""

    def __init__(self, numbers: np.ndarray):
        self.levels = [numbers]
        while 2 << len(self.levels) - 1 <= len(numbers):
            below, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            table = self.levels[k]
            found[at] = np.minimum(table[first[at]], table[last[at] - (1 << int(k)) + 1])
        return found

    def last_from(self, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last row up to which all numbers behind ``rows`` are at least ``least``."""
        rows = rows.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            table = self.levels[k]
            inside = rows + 1 < len(table)
            fits = inside & (table[np.where(inside, rows + 1, 0)] >= least)
            rows[fits] += 1 << k
        return rows

    def first_from(self, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first row behind which all numbers up to ``rows`` are at least ``least``."""
        rows = rows.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            start = rows - (1 << k) + 1
            fits = (start > 0) & (self.levels[k][np.maximum(start, 0)] >= least)
            rows[fits] -= 1 << k
        return rows


def _shared_with_previous(digests: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each row has in common with the row before it."""
    common = np.minimum(sizes[1:], sizes[:-1])
    ends = np.cumsum(common)
    inner = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - common, common)
    differ = digests[np.repeat(starts[1:-1], common) + inner] != digests[np.repeat(starts[:-2], common) + inner]
    shared = common.copy()
    rows = np.repeat(np.arange(len(common)), common)[differ]
    np.minimum.at(shared, rows, inner[differ])
    return np.concatenate([[0], shared])


def _prefix_digests(turns: np.ndarray) -> list[bytes]:
    chain, found = hashlib.md5(b"", usedforsecurity=False), []
    found.append(chain.digest())
    for turn in turns:
        chain.update(turn.tobytes())
        found.append(chain.digest())
    return found


def _block_nodes(block: pa.Table) -> pa.Table:
    """The nodes of one block of sorted conversations.

    ``shared`` sums, over the rows of a node but its very first, the length of
    the turns that a row shares with the one before it; ``before`` is the length of the
    node's turns but the last.  Nodes that may go on in another block have a name in
    ``node``; others know their parent or, if that one may go on, its name.
    """
    block = block.sort_by("pos").combine_chunks()
    ids = block["conv_id"].to_numpy().astype(np.int64)
    n = len(ids)
    turns = block["turns"].combine_chunks()
    turns = turns.chunk(0) if isinstance(turns, pa.ChunkedArray) else turns
    sizes = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flat = turns.flatten()
    digests = np.frombuffer(b"".join(flat.field("digest").to_pylist()), "V16")
    lengths = np.concatenate([[0], np.cumsum(flat.field("size").to_numpy(zero_copy_only=False).astype(np.int64))])
    in_common = _shared_with_previous(digests, starts, sizes)
    reach_in, reach_out = block["reach_in"][0].as_py(), block["reach_out"][0].as_py()
    in_common[0] = reach_in
    minima, least_id = _Minima(in_common), _Minima(ids)

    def length(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return lengths[starts[row] + np.maximum(depth, 0)] - lengths[starts[row]]

    # Sums over rows 0 to k-1 stand at k.
    shared = np.concatenate([[0], np.cumsum(length(np.arange(n), in_common))])
    last_of_leaf = np.append(in_common[1:], reach_out) < sizes
    leaves = np.concatenate([[0], np.cumsum(last_of_leaf)])

    # A row opens a node at every depth that it does not share; the first also goes on with earlier ones.
    above = in_common.copy()
    above[0] = -1
    rows = np.repeat(np.arange(n), sizes - above)
    offsets = np.cumsum(sizes - above) - (sizes - above)
    depths = np.arange(len(rows)) - np.repeat(offsets, sizes - above) + above[rows] + 1
    goes_on = (rows == 0) & (depths <= reach_in)
    last = minima.last_from(rows, depths)

    splits = np.sort(np.where(sizes > in_common, in_common, -2) * n + np.arange(n))  # by depth, then row

    def branches(depth: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.searchsorted(splits, depth * n + last, "right") - np.searchsorted(splits, depth * n + first, "left")

    children = branches(depths, rows + ~goes_on, last) + (~goes_on & (sizes[rows] > depths))
    is_open = goes_on | ((last == n - 1) & (depths <= reach_out))

    up = depths - 1
    parent_first, parent_last = minima.first_from(rows, up), minima.last_from(rows, up)
    parent_in = (parent_first == 0) & (up <= reach_in)
    parent_open = parent_in | ((parent_last == n - 1) & (up <= reach_out))

    names = [_prefix_digests(digests[starts[k]:starts[k + 1]]) for k in (0, n - 1)]

    def name(wanted: np.ndarray, from_first: np.ndarray, depth: np.ndarray) -> pa.Array:
        found: list = [None] * len(depth)
        for k in np.flatnonzero(wanted).tolist():
            found[k] = names[0 if from_first[k] else 1][depth[k]]
        return pa.array(found, pa.binary())

    # Conversations that end at a node are its first rows.
    text = [str(i) for i in ids.tolist()]
    same = np.append((in_common[1:] == sizes[1:]) & (in_common[1:] == sizes[:-1]), False)
    run_ends = np.flatnonzero(~same)
    run_last = run_ends[np.searchsorted(run_ends, np.arange(n))].tolist()
    ending = [None] * len(rows)
    for k in np.flatnonzero(sizes[rows] == depths).tolist():
        ending[k] = ",".join(text[rows[k]:run_last[rows[k]] + 1])

    has_parent = depths > 0
    parent_ids = least_id.between(parent_first, np.maximum(parent_last, parent_first))
    return pa.table({
        "conv_id": least_id.between(rows, last),
        "depth": pa.array(depths, pa.int32()),
        "node": name(is_open, goes_on | (rows == 0), depths),
        "parent": name(has_parent & parent_open, parent_first == 0, up),
        "parent_conv_id": pa.array(parent_ids, mask=~has_parent | parent_open),
        "n_convs": last - rows + 1,
        "n_children": children,
        "n_leaves": leaves[last + 1] - leaves[rows],
        "shared": shared[last + 1] - shared[rows + ~goes_on],
        "before": length(rows, up),
        "ends": pa.array(ending, pa.string())})


def _common_turns(a: str, b: str) -> Column:
    """How many first turns two conversations share; -1 if there is none."""
    same = F.zip_with(F.col(a), F.col(b), lambda x, y: x.eqNullSafe(y))
    first_other = F.array_position(same, False)
    return F.coalesce(F.when(first_other > 0, first_other - 1).otherwise(F.size(same)), F.lit(-1)).cast("int")


def _digest_long_lists(parts: DataFrame) -> DataFrame:
    """(node, ends_sha256) of nodes whose lists of ids come in several parts.  The
    parts stream through the digest one by one."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "sha": [state.hexdigest()]})

        for batch in batches:
            for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != node:
                    if node is not None:
                        yield row()
                    node, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ends.encode())
        if node is not None:
            yield row()

    return parts.where("ends IS NOT NULL").repartition("node").sortWithinPartitions("node", "block") \
        .select("node", "ends").mapInArrow(digest, "node binary, sha string")


def conversation_tree(conversations: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """One row per node of the prefix tree of (conv_id, turns), conv_id unique.

    conv_id is the smallest member and, with ``depth``, names the node.
    ``n_convs`` counts members, ``n_children`` and ``n_leaves`` the nodes one turn longer and
    the childless nodes below (itself included).  ``saved_tokens`` is the length of
    all turns that need not be stored again because an earlier member has them.
    ``ends_sha256`` is the digest of the ids of the conversations that end here,
    ascending and joined by commas.  Without conversations there is no node.
    """
    ordered = conversations.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id") \
        .withColumn("pos", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("block", F.shiftright("pos", block_bits)), "conversations")

    # One row per block, to see what it shares with its neighbours.
    by_block = Window.orderBy("block")
    edges = ordered.groupBy("block").agg(F.min_by("turns", "pos").alias("first"), F.max_by("turns", "pos").alias("last")) \
        .withColumns({"earlier": F.lag("last").over(by_block), "later": F.lead("first").over(by_block)}) \
        .select("block", _common_turns("earlier", "first").alias("reach_in"),
                _common_turns("last", "later").alias("reach_out"))

    def nodes(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        found = _block_nodes(block)
        return found.append_column("block", pa.array([key[0].as_py()] * len(found), pa.int64()))

    parts = stored(ordered.join(edges, "block").groupBy("block").applyInArrow(nodes, f"{_PARTS}, block long"), "nodes")

    open_parts = parts.where("node IS NOT NULL")
    joined = open_parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared")),
        F.first("before").alias("before"))
    joined = stored(joined.join(_digest_long_lists(open_parts), "node", "left"), "open-nodes")

    # Looked up by block, so that the many children of one node are spread.
    names = open_parts.select("block", F.col("node").alias("parent")).distinct() \
        .join(joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("open_parent")), "parent")
    whole = parts.where("node IS NULL").join(names, ["block", "parent"], "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_parent")) \
        .withColumn("ends_sha256", F.sha2(F.coalesce("ends", F.lit("")).cast("binary"), 256))
    crossing = joined.join(joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")),
                           "parent", "left") \
        .withColumn("ends_sha256", F.coalesce("sha", F.sha2(F.lit("").cast("binary"), 256)))
    saved = F.col("shared") - (F.col("n_convs") - 1) * F.col("before")
    return whole.withColumn("saved_tokens", saved).select(_NODE).unionByName(
        crossing.withColumn("saved_tokens", saved).select(_NODE)).withColumn("depth", F.col("depth").cast("long"))
