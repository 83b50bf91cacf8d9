"""Token files: ids packed into the fewest bits that the vocabulary needs.

A file holds a header, a table of its documents, a table of block offsets and
the blocks. A block is ``BLOCK`` ids of equal bit width, lowest bits first,
padded to whole bytes, so numpy unpacks it in one step and any range of ids is
read from its own blocks alone. All numbers are little-endian.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epispark.llm.wordbpe import WordBpeEncoder, default_tokenizer
from epispark.session import run_dir
from epispark.sources.sinks import write_table
from epispark.sources.tables import read_table

MAGIC = b"BITTOKN1"
HEADER = struct.Struct("<8sIIQQ")  # magic, bits an id, ids a block, documents, ids
BLOCK = 4096


def bits_for(vocab_size: int) -> int:
    """Bits that hold every id of a vocabulary."""
    return max(1, (vocab_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a stream of ``bits`` each, lowest bit first."""
    cells = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return cells[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(cells, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(raw: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of a packed stream."""
    out = np.zeros((n, 4), np.uint8)
    if bits % 8 == 0:
        out[:, :bits // 8] = np.frombuffer(raw, np.uint8, n * bits // 8).reshape(n, -1)
    else:
        cells = np.unpackbits(np.frombuffer(raw, np.uint8), bitorder="little")[:n * bits].reshape(n, bits)
        packed = np.packbits(cells, axis=1, bitorder="little")
        out[:, :packed.shape[1]] = packed
    return out.view("<u4").ravel()


def write_file(out, doc_ids: list[int], lengths: list[int], ids: np.ndarray, bits: int) -> None:
    """Writes one token file to the open binary file ``out``."""
    blocks = [pack_ids(ids[i:i + BLOCK], bits) for i in range(0, len(ids), BLOCK)]
    out.write(HEADER.pack(MAGIC, bits, BLOCK, len(doc_ids), len(ids)))
    out.write(np.array(doc_ids, "<i8").tobytes())
    out.write(np.cumsum([0, *lengths]).astype("<u8").tobytes())
    out.write(np.cumsum([0, *map(len, blocks)]).astype("<u8").tobytes())
    for block in blocks:
        out.write(block)


class TokenFile:
    """Random access to a token file opened for reading."""

    def __init__(self, source):
        self.source = source
        magic, self.bits, self.block, n_docs, self.n_ids = HEADER.unpack(source.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.doc_ids = np.frombuffer(source.read(8 * n_docs), "<i8")
        self.starts = np.frombuffer(source.read(8 * (n_docs + 1)), "<u8").astype(np.int64)
        n_blocks = -(-self.n_ids // self.block)
        self.offsets = np.frombuffer(source.read(8 * (n_blocks + 1)), "<u8").astype(np.int64)
        self.data_at = source.tell()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to before ``stop``, reading only their blocks."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = start // self.block, (stop - 1) // self.block + 1
        self.source.seek(self.data_at + int(self.offsets[first]))
        raw = self.source.read(int(self.offsets[last] - self.offsets[first]))
        n = min(self.n_ids, last * self.block) - first * self.block
        return unpack_ids(raw, self.bits, n)[start - first * self.block:stop - first * self.block]

    def document(self, i: int) -> np.ndarray:
        """Ids of the file's ``i``-th document."""
        return self.read(int(self.starts[i]), int(self.starts[i + 1]))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into token files in ``doc_id`` order.

    Each task writes one file for its range of ids, under a new name for every
    attempt; the file list in ``path/files`` names only those of tasks that
    ended, so a lost executor leaves no wrong rows. Returns that list: file,
    its place in the order, documents and ids. A null or empty text is its end
    id alone; repeated ids keep all their rows, a null id comes first and is
    stored as the smallest long; other columns are ignored; an empty table
    writes no file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordBpeEncoder(tokenizer_path)
        bits = bits_for(max(encoder.exact.get_vocab_size(), end_id + 1))
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, lengths, packed = [], [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                coded = [ids + end for ids in encoder.encode(part.column(1))]
                doc_ids += part.column(0).to_pylist()
                lengths += [len(c) // 4 for c in coded]
                packed.append(np.frombuffer(b"".join(coded), "<u4").astype("<u2" if bits <= 16 else "<u4"))
        if doc_ids:
            fs, folder = pyarrow.fs.FileSystem.from_uri(path)
            fs.create_dir(f"{folder}/data", recursive=True)
            order = TaskContext.get().partitionId()
            name = f"data/{order:06d}-{uuid.uuid4().hex}.tok"
            ids = np.concatenate(packed)
            with fs.open_output_stream(f"{folder}/{name}") as out:
                write_file(out, doc_ids, lengths, ids, bits)
            yield pa.record_batch({"file": [name], "file_order": pa.array([order], pa.int32()), "n_docs": [len(doc_ids)], "n_ids": [len(ids)]})

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = rows.mapInArrow(run, "file string, file_order int, n_docs long, n_ids long")
    return write_table(files, f"{path}/files")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files under ``path``: doc_id, ``start`` (ids of
    all documents before it), n_tokens, and ids as 32-bit integers."""
    files = spark.read.parquet(f"{path}/files")
    n_files = max(1, files.count())
    # One row per file, so this running sum stays small.
    before = F.sum("n_ids").over(Window.orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = pyarrow.fs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{folder}/{row['file']}") as source:
                    tokens = TokenFile(source)
                    starts = tokens.starts
                    at = 0
                    while at < len(tokens.doc_ids):  # about four million ids at a time
                        to = max(at + 1, int(np.searchsorted(starts, starts[at] + (4 << 20), "right")) - 1)
                        ids = tokens.read(int(starts[at]), int(starts[to]))
                        ends = ((starts[at:to + 1] - starts[at]) * 4).astype("<i4")
                        cells = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.tobytes())])
                        yield pa.record_batch({"doc_id": tokens.doc_ids[at:to], "start": starts[at:to] + row["first_id"],
                                               "n_tokens": np.diff(starts[at:to + 1]), "ids": cells})
                        at = to

    spread = files.repartition(n_files, "file")  # with a number, small partitions are not merged again
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document to token files and reads them back: each
    document's place, length and checksum of ids."""
    path = run_dir(spark, "token_files")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    write_token_files(docs, path, default_tokenizer(), end_id=2)
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
