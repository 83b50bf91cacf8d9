"""Spelling variants: words that differ by one letter, found with k-d trees.

A word is a point that counts its letters. One edit moves the point by at most
one letter less and one letter more, so only words in boxes that near can be
variants, and only their letters are compared in order. Words are searched by
length: each against those of its own length and those with one letter more.

One k-d tree for each length, fitted on a bounded sample, deals all words to
tasks; every task builds a tree of its own for the words it got.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm.runs import whole_groups
from epispark.session import run_dir
from epispark.sources.sinks import write_table
from epispark.sources.tables import read_table

#: Words of one length that a task searches, about; more are dealt out by a k-d tree.
TASK_WORDS = 20_000
#: Words on which each of these trees is fitted. It only decides where words are searched.
SAMPLE = 20_000
#: Words of a leaf within a task.
LEAF = 32

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def letters(words: list[bytes]) -> np.ndarray:
    """Equally long Latin-1 words as a matrix of their letters."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_counts(spelled: np.ndarray) -> np.ndarray:
    """How often each of 32 classes of letters occurs in each word. Classes may
    hold several accented letters, which only makes points lie closer."""
    out = np.zeros((len(spelled), 32), np.int16)
    for column in spelled.T:
        out[np.arange(len(spelled)), column & 31] += 1
    return out


@dataclass
class Box:
    """A node of a k-d tree: all points from ``low`` to ``high``."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    number: int = 0
    parts: list[Box] = field(default_factory=list)

    def leaves(self) -> Iterator[Box]:
        stack = [self]
        while stack:
            box = stack.pop()
            stack += box.parts
            if not box.parts:
                yield box

    def near(self, points: np.ndarray, fewer: int, more: int) -> Iterator[tuple[Box, np.ndarray]]:
        """The leaves that each point may reach by losing up to ``fewer`` and gaining up to ``more`` letters."""
        stack = [(self, np.arange(len(points)))]
        while stack:
            box, rows = stack.pop()
            own = points[rows]
            rows = rows[(np.maximum(own - box.high, 0).sum(1) <= fewer) & (np.maximum(box.low - own, 0).sum(1) <= more)]
            if len(rows) and box.parts:
                stack += [(part, rows) for part in box.parts]
            elif len(rows):
                yield box, rows


def kd_tree(points: np.ndarray, size: int, tight: bool) -> Box:
    """Splits points at medians until leaves hold ``size`` or fewer, or only
    equal points. ``tight`` boxes end at their points; others fill all space."""
    all_rows = np.arange(len(points))
    root = Box(np.full(points.shape[1], -1, np.int16), np.full(points.shape[1], 1 << 14, np.int16), all_rows)
    stack = [root]
    while stack:
        box = stack.pop()
        own = points[box.rows]
        if tight:
            box.low, box.high = own.min(0), own.max(0)
        axis = int(own.var(0).argmax())
        if len(own) <= size or own[:, axis].min() == own[:, axis].max():
            continue
        border = min(int(np.median(own[:, axis])), int(own[:, axis].max()) - 1)
        low, high = box.low.copy(), box.high.copy()
        high[axis], low[axis] = border, border + 1
        below = own[:, axis] <= border
        box.parts = [Box(box.low, high, box.rows[below]), Box(low, box.high, box.rows[~below])]
        stack += box.parts
    for number, leaf in enumerate(root.leaves()):
        leaf.number = number
    return root


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words differ by one replaced letter or, where ``b`` is longer, one inserted letter. Compares row with row."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    differs = np.concatenate((a != b[:, :-1], np.ones((len(a), 1), bool)), 1).argmax(1)
    return ~((a != b[:, 1:]) & (np.arange(a.shape[1]) >= differs[:, None])).any(1)


def near_words(asked: list[bytes], words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions in ``asked`` and ``words`` one edit apart. Each list
    holds words of one length, ``words`` of the same or one more."""
    a, b = letters(asked), letters(words)
    tree, points = kd_tree(letter_counts(b), LEAF, tight=True), letter_counts(a)
    found = [(np.empty(0, np.int64),) * 2]
    for leaf, rows in tree.near(points, int(a.shape[1] == b.shape[1]), 1):
        for at in range(0, len(rows), 1 + 2_000_000 // (len(leaf.rows) * b.shape[1])):
            part = rows[at:at + 1 + 2_000_000 // (len(leaf.rows) * b.shape[1])]
            left, right = np.repeat(part, len(leaf.rows)), np.tile(leaf.rows, len(part))
            hit = one_edit(a[left], b[right])
            found.append((left[hit], right[hit]))
    return tuple(map(np.concatenate, zip(*found)))


def count_words(docs: DataFrame, typo: bool = False) -> DataFrame:
    """How often each word of Latin letters occurs: word, n. A-Z are
    lower-cased. With ``typo``, one in 97 pairs of a document and a word, by
    their checksum, loses the letter that the checksum names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = Counter(_RUN.findall((text.as_py() or "").translate(_LOWER)))
                if typo:
                    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word in list(found):
                        h = zlib.crc32(word.encode(), start)
                        if h % 97 == 0:
                            at = h % len(word)
                            counts[word[:at] + word[at + 1:]] += found.pop(word)
                counts.update(found)
            yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counted = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _deal(words: DataFrame) -> DataFrame:
    """Sends each word to its own task and to those that may hold its variants."""
    sizes = words.groupBy(F.length("word").alias("length")).count().filter(F.col("count") > TASK_WORDS).collect()
    trees = {}
    for length, size in sizes:
        sample = words.filter(F.length("word") == length).orderBy(F.xxhash64("word")).limit(SAMPLE).select("word").collect()
        points = letter_counts(letters([r[0].encode("latin-1") for r in sample]))
        trees[length] = kd_tree(points, max(LEAF, len(sample) * TASK_WORDS // size), tight=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.array([len(w) for w in batch["word"].to_pylist()])
            for own in np.unique(length):
                part = batch.take(np.flatnonzero(length == own))
                points = letter_counts(letters([w.encode("latin-1") for w in part["word"].to_pylist()]))
                # Its own place, words of the same length, and longer words.
                for goal, asks, fewer, more in ((own, 0, 0, 0), (own, 1, 1, 1), (own + 1, 2, 0, 1)):
                    places = trees[goal].near(points, fewer, more) if goal in trees else [(None, np.arange(len(points)))]
                    for leaf, rows in places:
                        route = int(goal) << 32 | (leaf.number if leaf else 0)
                        yield pa.record_batch([pa.array(np.full(len(rows), route)), pa.array(np.full(len(rows), asks, np.int32)), *part.take(rows).columns],
                                              names=["route", "asks", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "route long, asks int, word string, n long")


def _best_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, how many near words a task found, and the most frequent one."""
    for table in whole_groups(batches, "route", TASK_WORDS):
        route, asks, n = (table[c].to_numpy() for c in ("route", "asks", "n"))
        words = np.array([w.encode("latin-1") for w in table["word"].to_pylist()], object)
        pairs = [(np.empty(0, np.int64),) * 2]
        borders = np.flatnonzero(np.diff(route)) + 1
        for rows in np.split(np.arange(len(route)), borders):
            own = rows[asks[rows] == 0]
            for role in (1, 2):
                asked = rows[asks[rows] == role]
                if len(own) and len(asked):
                    a, b = near_words(words[asked].tolist(), words[own].tolist())
                    pairs.append((asked[a], own[b]))
                    if role == 2:
                        pairs.append((own[b], asked[a]))
        to, near = map(np.concatenate, zip(*pairs))
        names, of = np.unique(words.astype("S"), return_inverse=True)
        order = np.lexsort((of[near], -n[near], of[to]))
        to, near = of[to][order], near[order]
        starts = np.flatnonzero(np.diff(to, prepend=-1))
        yield pa.record_batch({
            "word": pa.array([names[i].decode("latin-1") for i in to[starts]], pa.string()), "n_near": np.diff(np.append(starts, len(to))),
            "form_n": n[near[starts]], "form": pa.array([words[i].decode("latin-1") for i in near[starts]], pa.string())})


def _last_forms(forms: DataFrame, out_dir: str) -> DataFrame:
    """Follows ``form`` from each word to the last one. Steps double in length each time."""
    roots = write_table(forms.select("word", F.col("form").alias("root")), f"{out_dir}/roots_0")
    k = 0
    while True:
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(later, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        k += 1
        moved = write_table(moved, f"{out_dir}/roots_{k}")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, out_dir: str) -> DataFrame:
    """Leads each word to its usual spelling.

    ``words`` holds distinct words of Latin-1 letters and their counts ``n``.
    Words are near if one inserted, deleted or replaced letter turns one into
    the other. A word's ``form`` is its most frequent near word (the first in
    code-point order of several), if that is at least twice as frequent. Returns
    a row per word: word, form, root (where forms lead to in the end, or the
    word itself), n, n_near (the number of near words) and form_n. Null and
    empty words are left out; other columns are ignored; an empty table gives
    no rows. Tables are written below ``out_dir``.
    """
    words = write_table(words.filter("word != ''").select("word", F.col("n").cast("long").alias("n")), f"{out_dir}/words")
    found = _deal(words).repartition("route").sortWithinPartitions("route").mapInArrow(_best_near, "word string, n_near long, form_n long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    frequent = -F.col("best.less") >= 2 * F.col("n")
    placed = words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"))
    placed = write_table(placed, f"{out_dir}/placed")
    roots = _last_forms(placed.filter("form IS NOT NULL"), out_dir)
    return placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual spelling of every word of five letters or more that the
    documents hold three times or more, with some misspellings put in."""
    words = count_words(read_table(spark, data_dir, "documents", ["doc_id", "text"]), typo=True)
    return spelling_variants(words.filter("n >= 3 AND length(word) >= 5"), run_dir(spark, "document_spellings"))
