"""Token ids of a corpus in packed binary files that can be read at any position.

Every id takes as many bits as the largest id of the vocabulary needs. A file holds::

    blocks of ``BLOCK_IDS`` packed ids each (the last may hold fewer)
    the byte offset of every block, as little-endian 64-bit integers
    an Arrow stream of (doc_id, n_tokens), one row per document in file order
    a footer: bits per id, ids per block, number of ids, offsets of the two tables, a mark

Documents are laid out in ascending id order across the files: Spark deals them out by ranges of the
id, and each task encodes its range and writes files of about ``FILE_IDS`` ids. A task that is run
again writes files under new names, and only files that the list of written files names are read.
Files are written and read through ``pyarrow.fs``, so a folder may be local to a shared mount, on S3 or on HDFS.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from fleetpulse.llm.encoders import byte_level_encoder
from fleetpulse.llm.text_rows import filled_batches, plain, record_batch, small_batches, utf8

BLOCK_IDS = 1 << 16  # a multiple of 8, so that every full block ends on a whole byte
FILE_IDS = 1 << 26
FOOTER = struct.Struct("<IIQQQ8s")
MARK = b"tokbits1"
WRITTEN = pa.schema([("path", pa.string()), ("part", pa.int32()), ("number", pa.int32()),
                     ("n_docs", pa.int64()), ("n_tokens", pa.int64())])


def bits_needed(largest: int) -> int:
    """The fewest bits that hold every id from 0 to ``largest``."""
    return max(1, int(largest).bit_length())


def _lanes(bits: int) -> Iterator[tuple[int, int, int]]:
    """Where 8 ids of ``bits`` bits meet the bytes they share: (id, byte, left shift of the id within the byte)."""
    for k in range(8):
        for byte in range(k * bits // 8, ((k + 1) * bits + 7) // 8):
            yield k, byte, k * bits - 8 * byte


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits, one after the other, lowest bit first; the end is filled to a whole byte."""
    octets = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    octets.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(octets), bits), np.uint8)
    for k, byte, shift in _lanes(bits):
        part = octets[:, k] << np.uint64(shift) if shift >= 0 else octets[:, k] >> np.uint64(-shift)
        out[:, byte] |= (part & np.uint64(0xFF)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of what ``pack`` made."""
    octets = -(-n // 8)
    raw = np.frombuffer(data.ljust(octets * bits, b"\0"), np.uint8, octets * bits).reshape(octets, bits)
    ids = np.zeros((octets, 8), np.uint64)
    for k, byte, shift in _lanes(bits):
        part = raw[:, byte].astype(np.uint64)
        ids[:, k] |= part >> np.uint64(shift) if shift >= 0 else part << np.uint64(-shift)
    return (ids.reshape(-1)[:n] & np.uint64((1 << bits) - 1)).astype(np.uint32)


class TokenFileWriter:
    """Writes one file; blocks leave memory as soon as they are full."""

    def __init__(self, path: str, bits: int):
        self.path, self.bits = path, bits
        system, place = fs.FileSystem.from_uri(path)
        self._out = system.open_output_stream(place)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = self._at = self.n_tokens = 0
        self._blocks: list[int] = []
        self._docs: list[tuple[object, int]] = []

    @property
    def n_docs(self) -> int:
        return len(self._docs)

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self._docs.append((doc_id, len(ids)))
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        self.n_tokens += len(ids)
        if self._n_waiting >= BLOCK_IDS:
            self._flush(self._n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, n: int) -> None:
        ids = np.concatenate([np.zeros(0, np.uint32), *self._waiting])
        for start in range(0, n, BLOCK_IDS):
            self._blocks.append(self._at)
            self._at += self._out.write(pack(ids[start : min(n, start + BLOCK_IDS)], self.bits))
        self._waiting, self._n_waiting = [ids[n:].copy()], len(ids) - n

    def close(self, id_type: pa.DataType) -> None:
        self._flush(self._n_waiting)
        blocks_at = self._at
        index_at = blocks_at + self._out.write(np.array(self._blocks, "<i8").tobytes())
        index = pa.table({"doc_id": pa.array([d for d, _ in self._docs], id_type),
                          "n_tokens": pa.array([n for _, n in self._docs], pa.int64())})
        with pa.ipc.new_stream(self._out, index.schema) as stream:
            stream.write_table(index)
        self._out.write(FOOTER.pack(self.bits, BLOCK_IDS, self.n_tokens, blocks_at, index_at, MARK))
        self._out.close()


class TokenFile:
    """Random access to a written file: only the blocks that hold what is asked for are read."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self._in = system.open_input_file(place)
        end = self._in.size() - FOOTER.size
        self.bits, self._block_ids, self.n_tokens, blocks_at, index_at, mark = FOOTER.unpack(
            self._in.read_at(FOOTER.size, end)
        )
        if mark != MARK:
            raise ValueError(f"{path} is not a complete token file")
        self._blocks = np.frombuffer(self._in.read_at(index_at - blocks_at, blocks_at), "<i8")
        self._ends = [*self._blocks[1:].tolist(), blocks_at]
        self.index = pa.ipc.open_stream(self._in.read_at(end - index_at, index_at)).read_all()

    def read(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from position ``start`` on."""
        if n <= 0:
            return np.zeros(0, np.uint32)
        first, last = start // self._block_ids, (start + n - 1) // self._block_ids
        data = self._in.read_at(self._ends[last] - int(self._blocks[first]), int(self._blocks[first]))
        held = min(self.n_tokens, (last + 1) * self._block_ids) - first * self._block_ids
        skip = start - first * self._block_ids
        return unpack(data, held, self.bits)[skip : skip + n]

    def documents(self) -> Iterator[tuple[object, np.ndarray]]:
        """(doc_id, ids) in file order, reading a run of short documents at a time."""
        sizes = self.index["n_tokens"].to_numpy()
        ends = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            start = int(ends[at] - sizes[at])
            until = max(at + 1, int(np.searchsorted(ends, start + 8 * self._block_ids, "right")))
            ids = self.read(start, int(ends[until - 1]) - start)
            names = self.index["doc_id"].slice(at, until - at).to_pylist()
            yield from zip(names, np.split(ids, ends[at : until - 1] - start))
            at = until


def write_token_files(
    spark: SparkSession, docs: DataFrame, vocabulary: str, folder: str, *, end_id: int,
    doc_id: str = "doc_id", text: str = "text", special_as_text: bool = False,
) -> DataFrame:
    """Encode every whole text, end each with ``end_id`` and write all ids in ascending id order.

    ``vocabulary`` is the content of a byte-level ``tokenizers`` JSON file. Returns one row per file with
    ``path``, ``n_docs``, ``n_tokens`` and ``start``, the number of ids in the files before it.

    A null text is an empty one. A null id comes first; rows that repeat an id are all written, in the
    order of their texts' hashes. Other columns are ignored. An empty table gives no files.
    """
    rows = plain(docs, doc_id=F.col(doc_id), text=utf8(text))
    known = spark.sparkContext.broadcast(vocabulary)
    id_type = pa.string() if dict(rows.dtypes)["doc_id"] == "string" else pa.int64()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(known.value, special_as_text)
        bits = bits_needed(max(end_id, len(encoder.token_bytes) - 1))
        end = np.array([end_id], np.uint32)
        part, number, writer = TaskContext.get().partitionId(), 0, None

        def finish() -> pa.RecordBatch:
            writer.close(id_type)
            return record_batch([(writer.path, part, number, writer.n_docs, writer.n_tokens)], WRITTEN)

        for batch in filled_batches(batches):
            ids, sizes = encoder.encode_all(batch["text"])
            for name, until, size in zip(batch["doc_id"].to_pylist(), np.cumsum(sizes).tolist(), sizes.tolist()):
                if writer is None:
                    writer = TokenFileWriter(f"{folder}/{uuid.uuid4().hex}.tokens", bits)
                writer.add(name, np.concatenate([ids[until - size : until], end]))
                if writer.n_tokens >= FILE_IDS:
                    yield finish()
                    number, writer = number + 1, None
        if writer is not None:
            yield finish()

    system, place = fs.FileSystem.from_uri(folder)
    system.create_dir(place, recursive=True)
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    with small_batches(spark):
        ordered.mapInArrow(write, from_arrow_schema(WRITTEN)).write.parquet(f"{folder}/written")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return spark.read.parquet(f"{folder}/written").select(
        "path", "n_docs", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    )


def map_token_files(files: DataFrame, make: Callable[[object, int, np.ndarray], tuple], schema: pa.Schema) -> DataFrame:
    """One row per document, ``make(doc_id, start, ids)``, read back from the files; each task reads whole files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for name, ids in TokenFile(path).documents():
                    rows.append(make(name, start, ids))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield record_batch(rows, schema)
                        rows = []
                yield record_batch(rows, schema)

    return files.repartition(max(1, files.count())).mapInArrow(read, from_arrow_schema(schema))
