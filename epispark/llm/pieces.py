"""Sampled encodings with a SentencePiece vocabulary, and their decoding.

All ways to cut a text into pieces form a lattice. Each gets a Gumbel-perturbed
log-probability, and a best-first search over the lattice emits the ways with
the largest ones: a sample without replacement. The perturbed maximum of a part
of the lattice is drawn before its content, so only the parts that win are ever
looked into. The row's key seeds all draws.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm.words import mix
from epispark.sources.tables import read_table

#: Characters of the texts that are drawn at a time, about.
BATCH = 400_000
#: Characters of the words whose lattices are kept for later texts, about.
KEPT = 1_000_000
_WORDS = re.compile(r"▁*[^▁\n]+|▁+|\n")
SAMPLE = "array<struct<sample int, n_tokens long, log_prob double, log_inclusion double, ids binary>>"
RESULT = pa.list_(pa.struct([("sample", pa.int32()), ("n_tokens", pa.int64()), ("log_prob", pa.float64()), ("log_inclusion", pa.float64()), ("ids", pa.binary())]))


def default_pieces() -> str:
    """Path of the piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_bytes(model) -> list[bytes]:
    """The text of each piece id, as bytes; control pieces have none."""
    return [b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]


def decode_ids(bytes_of: list[bytes], ids: bytes) -> str:
    """The text of 32-bit ids; the space before a text is not part of it."""
    return b"".join(map(bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).removeprefix(b" ").decode("utf-8", "replace")


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class PieceLattice:
    """The ways to cut words into pieces, kept for the words of later texts.

    A piece weighs ``1 / rank``, its rank being its place in the vocabulary.
    Where no piece starts, the character is spelled in byte pieces. Every
    character of every word is a state; a choice leads from a state to the one
    after its piece, or to -1 at the end of the word. A state's choices lie
    together, the longest piece first, since it is mostly the likeliest.
    """

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.bytes_of = piece_bytes(model)
        ids = [i for i in range(model.vocab_size()) if self.bytes_of[i] and not model.is_byte(i)]
        names = [model.id_to_piece(i) for i in ids]
        self.size = len(self.bytes_of)
        self.byte_id = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.longest = max(map(len, names))
        # A hash table of the pieces, its cells large enough for nearly all to be alone.
        weight = 1 / np.arange(2, len(ids) + 2)
        hashes, lengths = np.zeros(len(names), np.uint64), np.array([len(n) for n in names])
        starts = np.cumsum(lengths) - lengths
        for n, hashed in enumerate(self._hashes(_codes("".join(names))), 1):
            hashes[lengths == n] = hashed[starts[lengths == n]]
        self.cells = np.full((4, 1 << 18), -1, np.int32)
        for i in range(len(ids)):
            column = self.cells[:, hashes[i] >> np.uint64(46)]
            column[np.flatnonzero(column < 0)[0]] = i
        self.hashes, self.ids, self.weights = hashes, np.array(ids), weight
        self.clear()

    def clear(self) -> None:
        """Forgets all words."""
        self.words = Numbers()
        self.starts, self.first = np.empty(0, np.int64), np.zeros(1, np.int64)
        self.owner, self.after, self.piece = (np.empty(0, np.int32) for _ in range(3))
        # Each choice's log-probability, that of all other choices of its state, and the share of the choices up to it.
        self.logp, self.others, self.upto = (np.empty(0) for _ in range(3))

    def _hashes(self, codes: np.ndarray):
        """Hashes of all substrings of 1, 2, 3 ... characters, by start."""
        rolled = np.zeros(len(codes), np.uint64)
        for n in range(min(self.longest, len(codes))):
            rolled = mix(rolled[:len(codes) - n] * np.uint64(31) + codes[n:])
            yield rolled

    def build(self) -> None:
        """Takes in the words that were numbered since the last call."""
        words = list(islice(self.words, len(self.starts), None))
        codes = _codes("".join(words))
        lengths = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))
        state, piece, width = [], [], []
        for n, hashed in enumerate(self._hashes(codes), 1):
            at = np.flatnonzero(left[:len(hashed)] >= n)
            hashed = hashed[at]
            cell = (hashed >> np.uint64(46)).astype(np.int64)
            for row in self.cells:
                found = row[cell]
                used = np.flatnonzero(found >= 0)
                at, hashed, cell, found = at[used], hashed[used], cell[used], found[used]
                hit = self.hashes[found] == hashed
                state.append(at[hit])
                piece.append(found[hit])
                width.append(np.full(hit.sum(), n))
        state, piece, width = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (state, piece, width))
        covered = np.zeros(len(codes), bool)
        covered[state] = True
        bare = np.flatnonzero(~covered)
        # Codes beyond the vocabulary stand for characters in several byte pieces.
        other = codes[bare].astype(np.int64)
        ids = np.concatenate((self.ids[piece], np.where(other < 128, self.byte_id[other % 128], self.size + other)))
        weight = np.concatenate((self.weights[piece], np.full(len(bare), 1 / self.size)))
        state, width = np.concatenate((state, bare)), np.concatenate((width, np.ones(len(bare), np.int64)))
        # Nearest the end of its word first: then all that follows a state is known.
        order = np.argsort((left[state] << 40) + state * 256 - width)
        state, width, ids, weight = state[order], width[order], ids[order], weight[order]
        after = np.where(left[state] > width, state + width, -1)
        # In logarithms, since a word may have any length.
        total, logp = np.zeros(len(codes) + 1), np.log(weight)
        cuts = np.searchsorted(left[state], np.arange(1, left.max(initial=0) + 2))
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo:
                ways = logp[lo:hi] + total[after[lo:hi]]
                first = np.flatnonzero(np.diff(state[lo:hi], prepend=-1))
                size = np.diff(np.append(first, hi - lo))
                most = np.maximum.reduceat(ways, first)
                most += np.log(np.add.reduceat(np.exp(ways - np.repeat(most, size)), first))
                total[state[lo:hi][first]] = most
                logp[lo:hi] = ways - np.repeat(most, size)
        order = np.argsort(state, kind="stable")
        state, after, ids, logp = state[order], after[order], ids[order], logp[order]
        first = np.searchsorted(state, np.arange(len(codes) + 1))
        p = np.exp(logp)
        upto, size = p.copy(), np.diff(first)
        for n in range(1, size.max(initial=0)):
            at = first[:-1][size > n] + n
            upto[at] += upto[at - 1]
        upto[first[1:] - 1] = 1.0
        others = np.log(np.maximum(1 - p, 1e-300))
        others[p > 1 - 1e-12] = -np.inf
        states, choices = len(self.first) - 1, len(self.owner)
        new = {"starts": starts + states, "first": first[1:] + choices, "owner": state + states, "after": np.where(after >= 0, after + states, -1),
               "piece": ids, "logp": logp, "others": others, "upto": upto}
        for name, values in new.items():
            held = getattr(self, name)
            setattr(self, name, np.concatenate((held, values.astype(held.dtype))))

    def spelled(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids, with characters beyond the vocabulary in bytes."""
        if not (pieces >= self.size).any():
            return pieces
        return np.array([i for p in pieces.tolist() for i in
                         ([p] if p < self.size else self.byte_id[list(chr(p - self.size).encode("utf-8", "replace"))])], np.int64)

    def walk(self, states: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Draws a way through each state to its end: choices, and the index of their state."""
        found, index = [], []
        at = np.arange(len(states))
        while len(states):
            drawn, choice = rng.random(len(states)), self.first[states]
            late = np.flatnonzero(self.upto[choice] <= drawn)
            while len(late):
                choice[late] += 1
                late = late[self.upto[choice[late]] <= drawn[late]]
            found.append(choice)
            index.append(at)
            states = self.after[choice]
            at, states = at[states >= 0], states[states >= 0]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        index = np.concatenate(index)
        order = np.argsort(index, kind="stable")
        return np.concatenate(found)[order], index[order]

    def sample(self, states: np.ndarray, k: int, rng: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
        """``k`` distinct ways through ``states``: pieces, log-probability and
        logarithm of the chance to be among the ``k``."""
        # Open parts: minus the maximum, a tie-breaker, fixed choices, their states' indexes, barred choices.
        none = np.empty(0, np.int64)
        open_parts = [(-rng.gumbel(), 0, none, none, ())]
        count, out = 1, []
        while open_parts and len(out) < k:
            minus, _, fixed, where, barred = heapq.heappop(open_parts)
            if barred:
                own = self.owner[barred[0]]
                free = np.arange(self.first[own], self.first[own + 1])
                free = free[~np.isin(free, barred)]
                p = np.exp(self.logp[free])
                choice = free[np.searchsorted(np.cumsum(p) / p.sum(), rng.random(), "right").clip(max=len(free) - 1)]
                unit = self._unit(where, fixed)
                rest = states[unit + 1:]
                inside = self.after[choice] >= 0
                found, at = self.walk(np.concatenate(([self.after[choice]], rest)) if inside else rest, rng)
                path = np.concatenate((fixed, [choice], found))
                units = np.concatenate((where, [unit], at + unit + (0 if inside else 1)))
            else:
                path, units = self.walk(states, rng)
            logp = self.logp[path]
            before = np.cumsum(logp) - logp
            left = self.others[path]
            if barred:
                closed = np.exp(logp[len(fixed)]) + np.exp(self.logp[list(barred)]).sum()
                left[len(fixed)] = np.log(1 - closed) if closed <= 1 - 1e-12 else -np.inf
            mass = (before + left)[len(fixed):]
            drawn = mass + rng.gumbel(size=len(mass))
            bound = np.minimum(drawn, -minus) - np.log1p(np.exp(-np.abs(drawn + minus)))
            wanted = k + 1 - len(out)
            for i in np.argpartition(-bound, wanted)[:wanted] if len(bound) > wanted else range(len(bound)):
                if np.isfinite(mass[i]):
                    at = len(fixed) + int(i)
                    shut = (int(path[at]), *(barred if at == len(fixed) else ()))
                    heapq.heappush(open_parts, (-bound[i], count, path[:at], units[:at], shut))
                    count += 1
            out.append((self.piece[path], float(logp.sum())))
        best = -open_parts[0][0] if open_parts else -np.inf
        return [(self.spelled(ids), logp, _log_chance(logp - best)) for ids, logp in out]

    def _unit(self, where: np.ndarray, fixed: np.ndarray) -> int:
        """Index of the state that the choice after ``fixed`` belongs to."""
        if not len(fixed):
            return 0
        return int(where[-1]) + (self.after[fixed[-1]] < 0)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)


def _log_chance(x: float) -> float:
    """log(1 - exp(-exp(x))), also where it is tiny."""
    return 0.0 if x > 5 else float(x) if x < -30 else float(np.log(-np.expm1(-np.exp(x))))


def _drawn(lattice: PieceLattice, names: list, texts: list[np.ndarray], k: int, seed: int) -> pa.Array:
    """The samples of some texts, given by the numbers of their words."""
    lattice.build()
    columns, borders = ([], [], [], [], []), [0]
    for name, text in zip(names, texts):
        rng = np.random.default_rng([seed, zlib.crc32(str(name).encode())])
        for i, (ids, logp, chance) in enumerate(lattice.sample(lattice.starts[text], k, rng), 1):
            for column, value in zip(columns, (i, len(ids), logp, chance, ids.astype("<u4").tobytes())):
                column.append(value)
        borders.append(len(columns[0]))
    if len(lattice.first) > KEPT:
        lattice.clear()
    fields = list(RESULT.value_type)
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields))


def sample_texts(lattice: PieceLattice, keys: list, texts: pa.Array, k: int, seed: int) -> Iterator[pa.Array]:
    """The samples of each text, in arrays for a bounded number of characters."""
    names, found, size = [], [], 0
    for at, (name, text) in enumerate(zip(keys, texts), 1):
        text = text.as_py() or ""
        words = _WORDS.findall("▁" + text.replace(" ", "▁")) if text else []
        names.append(name)
        found.append(np.fromiter(map(lattice.words.__getitem__, words), np.int64, len(words)))
        size += len(text)
        if size >= BATCH or at == len(texts):
            yield _drawn(lattice, names, found, k, seed)
            names, found, size = [], [], 0


def sample_pieces(key: Column, text: Column, model_path: str, k: int, seed: int = 0) -> Column:
    """Up to ``k`` distinct encodings of each whole text, the likeliest draws first.

    Each has its place (``sample``), n_tokens, log_prob, log_inclusion (the
    logarithm of its chance to be drawn) and ids as little-endian 32-bit
    integers. Equal keys and texts get equal samples. A null or empty text has
    one encoding without ids; a short text may have fewer than ``k``.
    """
    lattices: list[PieceLattice] = []

    @F.arrow_udf(SAMPLE)
    def sample(keys: pa.Array, texts: pa.Array) -> pa.Array:
        if not lattices:
            lattices.append(PieceLattice(model_path))
        return pa.concat_arrays([pa.array([], RESULT), *sample_texts(lattices[0], keys.to_pylist(), texts, k, seed)])

    return sample(key, text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Texts of encodings made by this module or by the model itself."""
    tables: list[list[bytes]] = []

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        if not tables:
            import sentencepiece

            tables.append(piece_bytes(sentencepiece.SentencePieceProcessor(model_file=model_path)))
        return pa.array([None if x is None else decode_ids(tables[0], x) for x in column.to_pylist()], pa.string())

    return decode(ids)


def sample_documents(docs: DataFrame, model_path: str, k: int, seed: int = 0) -> DataFrame:
    """The samples of ``sample_pieces`` as a row each, for whole tables.

    ``docs`` holds doc_id and text; other columns are ignored. Beside the
    samples' fields, ``restored`` tells whether the ids decode to the text.
    Tasks pass rows on as they are drawn and hold few of them at a time. Equal
    ids and texts get equal samples; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model_path)
        for batch in batches:
            at = 0
            for part in sample_texts(lattice, batch["doc_id"].to_pylist(), batch["text"], k, seed):
                rows, drawn = pc.add(pc.list_parent_indices(part), at), part.flatten()
                at += len(part)
                ids = drawn.field("ids")
                restored = [decode_ids(lattice.bytes_of, x.as_py()) == (batch["text"][row].as_py() or "") for row, x in zip(rows.to_pylist(), ids)]
                yield pa.record_batch([batch["doc_id"].take(rows), *drawn.flatten(), pa.array(restored, pa.bool_())],
                                      names=["doc_id", *(f.name for f in drawn.type), "restored"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, sample int, n_tokens long, log_prob double, log_inclusion double, ids binary, restored boolean")


def sampled_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled encodings of every document, and whether each decodes to its text."""
    drawn = sample_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), default_pieces(), k=2)
    return drawn.select("doc_id", "sample", "n_tokens", "log_prob", "log_inclusion", F.crc32("ids").alias("ids_crc32"), "restored")
