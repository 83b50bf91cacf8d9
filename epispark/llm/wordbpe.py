"""Fast exact encoding with a word-level BPE tokenizer.

The tokenizer never merges across white space, nor from a letter into the
punctuation after it, so a text's ids are the ids of its pieces in order.
Arrow finds the distinct pieces of a batch; only pieces that this encoder has
not seen yet go through the ``tokenizers`` library.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
# The same letters as UTF-8 bytes, then an ASCII sign.
_LETTER_THEN_SIGN = r"([a-z]|\xC3[\x9F-\xB6\xB8-\xBF])([!-/:-@\[-`{-~])"


def column(values: list, kind: pa.DataType) -> pa.Array:
    """An Arrow array of whole numbers, which may be null, or of byte strings.

    ``pa.array`` would load pandas first, which takes 40 MB in every process.
    """
    if kind == pa.int64():
        known = np.array([v is not None for v in values], bool)
        numbers = np.array([0 if v is None else v for v in values], np.int64)
        return pa.Array.from_buffers(kind, len(values), [pa.py_buffer(np.packbits(known, bitorder="little").tobytes()), pa.py_buffer(numbers.tobytes())])
    ends = np.zeros(len(values) + 1, np.int64 if kind == pa.large_binary() else np.int32)
    np.cumsum([len(v) for v in values], out=ends[1:])
    return pa.Array.from_buffers(kind, len(values), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(b"".join(values))])


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordBpeEncoder:
    """Encodes batches of texts to little-endian 32-bit ids.

    ``max_pieces`` bounds the memory of remembered pieces (about 250 bytes
    each); a full memory is emptied, which changes speed, never results.
    """

    def __init__(self, tokenizer_path: str, max_pieces: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.exact = Tokenizer.from_file(tokenizer_path)
        # Lower-case letters alone need neither normalising nor splitting. Both share one model in memory.
        self.plain = Tokenizer(self.exact.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.stop = self.exact.encode(".", add_special_tokens=False).ids[0]
        self.known: dict[str, bytes] = {}
        self.max_pieces = max_pieces

    def _ids(self, text: str) -> bytes:
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) + len(pieces) > self.max_pieces:
            self.known.clear()
        plain = [p for p in pieces if _PLAIN_WORD.fullmatch(p)]
        groups = [plain[i:i + 100] for i in range(0, len(plain), 100)]
        lines = self.plain.encode_batch_fast([" . ".join(g) for g in groups], add_special_tokens=False)
        for group, line in zip(groups, lines):
            ids = np.array(line.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.stop), len(ids)) * ID_BYTES
            starts = np.append(0, ends[:-1] + ID_BYTES)
            raw = ids.tobytes()
            self.known.update(zip(group, (raw[a:b] for a, b in zip(starts.tolist(), ends.tolist()))))
        rest = [p for p in pieces if not _PLAIN_WORD.fullmatch(p)]
        for p, e in zip(rest, self.exact.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[p] = np.array(e.ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        texts = texts.cast(pa.large_string())
        # Arrow lower-cases a slice wrongly; taking its rows makes it a whole array.
        texts = texts.take(column(range(len(texts)), pa.int64()))
        # Special tokens such as <|endoftext|> hold signs and letters: no splitting.
        special = pc.indices_nonzero(pc.match_substring(texts, "<|")).to_pylist()
        low = pc.ascii_lower(texts).cast(pa.large_binary())
        low = pc.replace_substring_regex(low, _LETTER_THEN_SIGN, r"\1 \2")
        words = pc.ascii_split_whitespace(low.cast(pa.large_string()))
        cuts = words.offsets
        cuts = np.frombuffer(cuts.buffers()[1], np.int32)[cuts.offset:cuts.offset + len(cuts)]
        coded = words.flatten().dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        new = [p for p in pieces if p not in self.known]
        if new:
            self._learn(new)
            if len(new) < len(pieces):
                lost = [p for p in pieces if p not in self.known]
                if lost:  # the memory was emptied above
                    self._learn(lost)
        found = column([self.known[p] for p in pieces], pa.large_binary())
        ids = found.take(coded.indices)
        at = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        raw = memoryview(ids.buffers()[2]) if len(ids) and ids.buffers()[2] else memoryview(b"")
        ends = at[cuts - cuts[0]].tolist()
        out = [bytes(raw[a:b]) for a, b in zip(ends, ends[1:])]
        for i in special:
            out[i] = self._ids(texts[i].as_py())
        return out
