"""Packs tokenised documents into training windows of one fixed length.

Overlong documents are first cut into full windows. What remains of each
document is placed by best-fit decreasing: longest first, each into the open
window that it leaves with the least room. Windows never cross tasks, so
there is no shuffle and a lost task is simply packed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm.wordbpe import ID_BYTES, WordBpeEncoder, column, default_tokenizer
from epispark.sources.tables import read_table

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])

#: Ids that leave a task at once, about.
BATCH_BYTES = 4 << 20


class OpenWindows:
    """Windows that still have room, in a segment tree over their free length."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, free: int, n: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, free: int, window: int) -> None:
        if free:
            self.windows[free].append(window)
            self._add(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (free length, window) of the tightest fit."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return free, self.windows[free].pop()


class Packer:
    """Places pieces of documents; remembers open windows between calls."""

    def __init__(self, window: int, first_id: int = 0):
        self.window, self.next_id, self.open = window, first_id, OpenWindows(window)

    def place(self, length: int) -> tuple[int, int]:
        """Window and offset for a piece of at most one window."""
        found = self.open.take(length)
        if found is None:
            found = (self.window, self.next_id)
            self.next_id += 1
        free, window = found
        self.open.put(free - length, window)
        return window, self.window - free


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048,
                   pool_bytes: int = 48 << 20) -> DataFrame:
    """Tokenises ``docs`` (doc_id, text) and packs them into windows.

    Returns one row per piece: its document's ids before it (``start``), its
    ``length``, the document's length (``doc_tokens``), its window
    (``sequence_id``) and place there (``offset``), and its token ids as
    little-endian 32-bit integers. A null or empty text is its end id alone.
    Repeated rows are packed like any others; other columns are ignored; an
    empty table gives no rows. ``pool_bytes`` bounds how many remainders wait
    to be sorted at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordBpeEncoder(tokenizer_path)
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()
        rows: list[tuple] = []
        waiting: list[tuple] = []
        size = held = 0

        def placed(doc, start, total, ids):
            length = len(ids) // ID_BYTES
            return (doc, start, length, total, *packer.place(length), ids)

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch([column(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
            rows.clear()
            return batch

        def settle() -> Iterator[pa.RecordBatch]:
            """Places what waits, longest first, and lets go of it bit by bit."""
            nonlocal size
            waiting.sort(key=lambda piece: -len(piece[3]))
            waiting.reverse()
            while waiting:
                rows.append(placed(*waiting.pop()))
                size += len(rows[-1][-1])
                if size > BATCH_BYTES:
                    yield flush()
                    size = 0

        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    ids += end
                    total, step = len(ids) // ID_BYTES, window * ID_BYTES
                    whole = len(ids) // step * step
                    rows.extend(placed(doc, i // ID_BYTES, total, ids[i:i + step]) for i in range(0, whole, step))
                    size += whole
                    if whole < len(ids):
                        waiting.append((doc, whole // ID_BYTES, total, ids[whole:]))
                        held += len(ids) - whole
                    if size > BATCH_BYTES:
                        yield flush()
                        size = 0
                    if held > pool_bytes:
                        yield from settle()
                        held = 0
        yield from settle()
        if rows:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE_SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a
    checksum of its ids."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    pieces = pack_documents(docs, default_tokenizer(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
