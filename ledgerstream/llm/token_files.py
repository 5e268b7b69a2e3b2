"""Token ids of a corpus in Arrow stream files of equal-length sequences.

Documents are ordered by key over range partitions.  Each partition writes one
stream of record batches with three fixed-size-list columns: ``ids``, the token ids of its
documents end to end; ``mask``, false for the filling of the last sequence; and ``last``,
true for the last token of a document.  Ids take two bytes where the vocabulary allows.
:class:`SequenceReader` gives any sequence of a mapped file without copying.  A table beside the files names
them and the documents of each.

File names are unique to a task attempt and enter the table only when the attempt
succeeds, so retried and lost tasks leave at most files that nothing refers to.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstream.llm.tokens import shared_encoder, tokenizer_path
from ledgerstream.session import stored

SEQUENCES_PER_BATCH = 256


def _file_schema(length: int, wide: bool) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)),
                      ("mask", pa.list_(pa.bool_(), length)), ("last", pa.list_(pa.bool_(), length))])


def _filesystem(uri: str):
    from pyarrow.fs import FileSystem
    return FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class _SequenceFile:
    """Appends documents to one stream file."""

    def __init__(self, sink, length: int, wide: bool):
        self._schema = _file_schema(length, wide)
        self._writer = pa.ipc.new_stream(sink, self._schema)
        self._length, self._type = length, np.uint32 if wide else np.uint16
        self._ids, self._sizes, self._held, self._open = [], [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        self._ids.append(ids.astype(self._type))
        self._sizes.append(len(ids))
        self._held += len(ids)
        if self._held >= self._length * SEQUENCES_PER_BATCH:
            self._write(self._held - self._held % (self._length * SEQUENCES_PER_BATCH))

    def _write(self, n: int, fill: int = 0) -> None:
        """Write the first ``n`` ids, the last ``fill`` of which are filling."""
        ids, ends = np.concatenate(self._ids), np.cumsum(self._sizes)
        last, mask = np.zeros(len(ids), bool), np.arange(len(ids)) < len(ids) - fill
        last[ends - 1] = True
        size = self._length * SEQUENCES_PER_BATCH
        for at in range(0, n, size):
            part = slice(at, min(n, at + size))
            self._writer.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(c[part]), self._length) for c in (ids, mask, last)],
                schema=self._schema))
        rest = ends[ends > n]
        self._ids, self._held = [ids[n:]], self._held - n
        self._sizes = np.diff(np.concatenate([[n], rest])).tolist()

    def close(self) -> None:
        if self._held:
            fill = -self._held % self._length
            self._ids.append(np.zeros(fill, self._type))
            self._held += fill
            self._write(self._held, fill)
        self._writer.close()


class SequenceReader:
    """Random access to the sequences of one local file, without copying.

    All batches but the last are of one size, so the place of any of them is known.
    """

    def __init__(self, path: str):
        self._source = pa.memory_map(path)
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._source))
        self._first = self._source.tell()
        self._size = 0
        try:
            pa.ipc.read_message(self._source)
            self._size = self._source.tell() - self._first
        except EOFError:  # a file without a sequence
            pass

    def __getitem__(self, n: int) -> dict[str, pa.Array]:
        """``ids``, ``mask`` and ``last`` of sequence ``n``, counted from 0."""
        batch, row = divmod(n, SEQUENCES_PER_BATCH)
        at = self._first + batch * self._size
        if n < 0 or not self._size or at >= self._source.size():
            raise IndexError(n)
        self._source.seek(at)
        try:
            sequences = pa.ipc.read_record_batch(pa.ipc.read_message(self._source), self._schema)
        except EOFError:
            raise IndexError(n) from None
        if row >= len(sequences):
            raise IndexError(n)
        return {name: sequences[name][row].values for name in self._schema.names}


def write_token_files(docs: DataFrame, folder: str, text: str = "text", key: str = "doc_id",
                      tokenizer: str | None = None, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Write the ids of all documents, each closed by ``end_id``, to ``folder``.

    Returns the table of documents (file, position, doc_id, n_tokens), stored in
    ``folder``; ``position`` counts the documents of a file.  A null text counts
    as empty, and rows that share a key follow each other in any order.
    """
    path = tokenizer_path(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, position, out, sink = None, 0, None, None
        name = f"tokens-{uuid.uuid4().hex}.arrows"
        try:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if out is None:
                    filesystem, root = _filesystem(folder)
                    filesystem.create_dir(root, recursive=True)
                    sink = filesystem.open_output_stream(f"{root}/{name}")
                    encoder = shared_encoder(path)
                    out = _SequenceFile(sink, length, max(encoder.n_ids, end_id + 1) > 1 << 16)
                sizes = []
                for ids in encoder.encode_all([t or "" for t in batch.column(1).to_pylist()]):
                    out.add(np.append(ids, np.uint32(end_id)))
                    sizes.append(len(ids) + 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(sizes)), pa.array(range(position, position + len(sizes)), pa.int64()),
                    batch.column(0), pa.array(sizes, pa.int64())],
                    names=["file", "position", "doc_id", "n_tokens"])
                position += len(sizes)
            if out is not None:
                out.close()
        finally:
            if sink is not None:
                sink.close()

    ordered = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listing = f"{folder.rstrip('/')}/documents"
    ordered.mapInArrow(write, "file string, position long, doc_id long, n_tokens long").write.parquet(listing)
    return docs.sparkSession.read.parquet(listing)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """
    documents = spark.read.parquet(f"{folder.rstrip('/')}/documents")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                position, crc, size, start, rows = 0, 0, 0, 0, []
                with filesystem.open_input_stream(f"{root}/{name}") as source:
                    for part in pa.ipc.open_stream(source):
                        ids = part.column("ids").flatten().to_numpy().astype("<u4")
                        mask, last = (part.column(c).flatten().to_numpy(zero_copy_only=False)
                                      for c in ("mask", "last"))
                        at = 0
                        for end in (np.flatnonzero(last) + 1).tolist():
                            crc = zlib.crc32(ids[at:end].tobytes(), crc)
                            size += end - at
                            rows.append((name, position, start, size, crc))
                            position, start, size, crc, at = position + 1, start + size, 0, 0, end
                        rest = ids[at:][mask[at:]]
                        crc, size = zlib.crc32(rest.tobytes(), crc), size + len(rest)
                        if rows:
                            yield _rows(rows)
                            rows = []

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in zip(*rows)], names=["file", "position", "offset", "n_tokens", "ids_crc32"])

    files = documents.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                          F.sum("n_tokens").alias("size"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first(), "file") \
        .rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    # The number of tasks is given, as the file names alone would fit into one.
    spread = files.select("file").repartitionByRange(max(1, files.count()), "file")
    # Stored, as a join would take the size of the short file list for that of its documents.
    found = stored(spread.mapInArrow(
        read, "file string, position long, offset long, n_tokens long, ids_crc32 long"), "token-documents")
    return (documents.select("file", "position", "doc_id").join(found, ["file", "position"])
            .join(starts, "file")
            .select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))
