"""Phrases whose words stand together more often than chance explains.

Counting goes from short to long, since a phrase is no more frequent than its
parts: first all words, then pairs of frequent words. Each place where a
frequent pair begins is a suffix of up to five words. Suffixes are routed by
their leading words, so that all that begin alike meet in one task, which
sorts them with a three-way quicksort on one word after the other: the size of
each part of equal words is the count of a phrase, and parts that are too small
are abandoned unsorted.

Which words and pairs are frequent is told to the tasks by bitmaps of bounded
size. A bitmap may let a rare pair pass, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epispark.llm.runs import whole_groups
from epispark.llm.words import distinct, mix, word_hashes
from epispark.session import run_dir
from epispark.sources.sinks import write_table
from epispark.sources.tables import read_table

LONGEST = 5
#: Bytes of text that a task reads at a time, about.
CHUNK = 1_000_000
#: A bitmap has 32 bits for each entry, up to so many bits (16 MB).
MAX_BITS = 1 << 27
#: Pairs with more than one in so many of all pairs are routed by three words, so that no task gets too many suffixes.
ROUTE_SHARE = 10_000

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of some texts, one after the other.

    ``text`` holds them lower-cased and joined by single spaces, word i from
    ``starts[i]`` to ``ends[i]``. ``key`` is a hash of each word with its
    language, ``lang`` the number of its language and ``piece`` that of the
    stretch between two punctuation marks or line ends in which it stands.
    """

    def __init__(self, texts: list[bytes], langs: np.ndarray) -> None:
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        outside = _OUTSIDE[raw]
        edge = np.diff(np.concatenate(([1], outside.view(np.int8), [1])))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        text = np.cumsum([len(t) + 1 for t in texts])
        self.lang = langs[np.searchsorted(text, starts, "right")]
        self.piece = np.cumsum(_BREAK[raw], dtype=np.int64)[starts]
        self.key = mix(word_hashes(raw, starts, ends) + self.lang.astype(np.uint64))
        kept = ~outside
        kept[ends[ends < len(raw)]] = True
        joined = np.where(outside, 32, _LOWER[raw])[kept].astype(np.uint8)
        place = np.cumsum(kept) - 1
        self.text, self.starts = joined.tobytes(), place[starts]
        self.ends = self.starts + (ends - starts)

    def spans(self, first: np.ndarray, length: np.ndarray | int = 1) -> list[str]:
        """The texts of runs of words."""
        return [self.text[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[first].tolist(), self.ends[first + length - 1].tolist())]


def _lang_key(lang: str) -> int:
    """A number for a language that all tasks agree on."""
    return int.from_bytes(blake2b(lang.encode("utf-8", "replace"), digest_size=7).digest(), "little")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, dict[int, str]]]:
    """The words of the texts, about ``CHUNK`` bytes at a time, and the names of the languages by number."""
    names: dict[int, str] = {}
    texts, langs, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            langs.append(_lang_key(lang))
            names[langs[-1]] = lang
            texts.append((text.as_py() or "").encode("utf-8", "replace"))
            size += len(texts[-1])
            if size >= CHUNK:
                yield Words(texts, np.array(langs)), names
                texts, langs, size = [], [], 0
    if texts:
        yield Words(texts, np.array(langs)), names


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first stands, and how often it occurs."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])) if len(keys) else order
    return order[starts], np.diff(np.append(starts, len(keys)))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: lang, phrase, key, a."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, names in _chunks(batches):
            first, n = _counted(words.key)
            yield pa.record_batch({"lang": pa.array([names[x] for x in words.lang[first].tolist()], pa.string()), "phrase": pa.array(words.spans(first), pa.string()),
                                   "key": words.key[first].view(np.int64), "n": n})

    return docs.mapInArrow(run, "lang string, phrase string, key long, n long").groupBy("lang", "phrase", "key").agg(F.sum("n").alias("a"))


def bitmap(keys: DataFrame) -> np.ndarray:
    """Marks the bits that the ``key`` values point at; its size is bounded."""
    bits = min(MAX_BITS, 1 << max(16, (32 * keys.count()).bit_length()))
    bit = F.col("key").bitwiseAND(bits - 1)
    marked = keys.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("word")).toArrow()
    out = np.zeros(bits >> 6, np.uint64)
    out[marked["at"].to_numpy()] = marked["word"].to_numpy().view(np.uint64)
    return out


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(len(bits) * 64 - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pairs(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all neighbouring words, and which of them are frequent words of one piece."""
    known = _marked(frequent, words.key)
    return mix(words.key[:-1] * np.uint64(31) + words.key[1:]), known[:-1] & known[1:] & (words.piece[:-1] == words.piece[1:])


def equal_parts(words: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Sorts rows of word numbers by three-way quicksort, one column after the
    other, and gives each part of rows that begin alike with a weight of at
    least ``least``: one of its rows, the number of equal columns, the weight.
    Negative numbers stand for no word."""
    stack = [(np.arange(len(words)), 0)]
    while stack:
        rows, column = stack.pop()
        if weights[rows].sum() < least:
            continue
        own = words[rows, column]
        pivot = own[len(own) // 2]
        stack += [(rows[own < pivot], column), (rows[own > pivot], column)]
        alike = rows[own == pivot]
        weight = int(weights[alike].sum())
        if pivot >= 0 and weight >= least:
            yield int(alike[0]), column + 1, weight
            if column + 1 < words.shape[1]:
                stack.append((alike, column + 1))


def count_phrases(docs: DataFrame, words: DataFrame, out_dir: str, least: int) -> DataFrame:
    """All phrases of 2 to 5 words that occur ``least`` times or more in a
    language: lang, phrase, a. ``words`` is what ``count_words`` gives."""
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(bitmap(words.filter(F.col("a") >= least).select("key")))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, _ in _chunks(batches):
            pairs, known = _pairs(found, frequent.value)
            first, n = _counted(pairs[known])
            yield pa.record_batch({"key": pairs[known][first].view(np.int64), "n": n})

    pairs = docs.mapInArrow(count_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    pairs = write_table(pairs.filter(F.col("n") >= least), f"{out_dir}/pairs")
    together = context.broadcast(bitmap(pairs.select("key")))
    # Fewer than ROUTE_SHARE pairs.
    limit = (pairs.agg(F.sum("n")).first()[0] or 0) // ROUTE_SHARE
    wide = distinct(np.array([r[0] for r in pairs.filter(F.col("n") > max(limit, 10 * least)).orderBy(F.desc("n")).limit(ROUTE_SHARE).collect()], np.int64).view(np.uint64))
    wide = np.append(wide, np.uint64(2**64 - 1))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, names in _chunks(batches):
            pairs, known = _pairs(found, frequent.value)
            known &= _marked(together.value, pairs)
            # A suffix ends where the next pair is rare.
            length, run = np.ones(len(found.key), np.int64), np.ones(len(found.key), bool)
            route, whole = found.key.copy(), found.key.copy()
            triple = whole
            for step in range(LONGEST - 1):
                run[:len(run) - step] &= np.append(known[step:], False)[:len(run) - step]
                run[max(0, len(run) - step):] = False
                length += run
                later = np.append(found.key[step + 1:], np.zeros(min(step + 1, len(run)), np.uint64))
                whole = np.where(run, mix(whole * np.uint64(31) + later), whole)
                route, triple = (whole if step == 0 else route), (whole if step == 1 else triple)
            many = np.zeros(len(length), bool)
            many[:-1] = wide[np.searchsorted(wide, pairs)] == pairs
            for first, size, begins, by in ((length > 1, np.where(many, 2, length), 2, route), (many & (length > 2), length, 3, triple)):
                first = np.flatnonzero(first)
                at, n = _counted(np.where(size == 2, route, whole)[first])
                at = first[at]
                yield pa.record_batch({
                    "route": by[at].view(np.int64), "begins": pa.array(np.full(len(at), begins), pa.int32()), "n": n,
                    "lang": pa.array([names[x] for x in found.lang[at].tolist()], pa.string()), "phrase": pa.array(found.spans(at, size[at]), pa.string())})

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "route", 100_000):
            table = table.combine_chunks()
            lists = pc.split_pattern(table["phrase"].combine_chunks(), " ")
            size = pc.list_value_length(lists).to_numpy()
            words = np.full((len(table), LONGEST + 1), -1, np.int64)
            lang = table["lang"].combine_chunks().dictionary_encode()
            words[:, 0] = lang.indices.to_numpy() * 4 + table["begins"].to_numpy()
            words[:, 1:][np.arange(LONGEST) < size[:, None]] = lists.flatten().dictionary_encode().indices.to_numpy()
            begins = table["begins"].to_numpy()
            rows = [(table["lang"][row].as_py(), " ".join(lists[row].as_py()[:columns - 1]), weight)
                    for row, columns, weight in equal_parts(words, table["n"].to_numpy(), least) if columns > begins[row]]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else ((), (), ()), (pa.string(), pa.string(), pa.int64()))], names=["lang", "phrase", "a"])

    routed = docs.mapInArrow(suffixes, "route long, begins int, n long, lang string, phrase string").repartition("route").sortWithinPartitions("route")
    return routed.mapInArrow(sort, "lang string, phrase string, a long")


def collocations(docs: DataFrame, out_dir: str, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their words attract each other.

    ``docs`` holds lang and text. A-Z are lower-cased; punctuation marks
    (``.,;:!?``) and line ends cut a text into pieces, spaces and tabs a piece
    into words. Phrases of 2 to 5 words that occur ``least`` times count. A cut
    after some first words gives ``l`` and ``r``, the counts of both parts, and
    the score floor(1000 * a * n / (l * r)), where ``a`` is the phrase's count
    and ``n`` that of all words of the language. The lowest-scoring cut counts,
    the earliest of several. A phrase that never occurs outside a longer one is
    left out. Returns lang, rank, phrase, a, l, r, n and score. A null lang is
    ``und``; null and empty texts have no words; repeated rows count each;
    other columns are ignored; an empty table gives no rows. Tables are written
    below ``out_dir``.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = write_table(count_words(docs), f"{out_dir}/words")
    phrases = write_table(count_phrases(docs, words, out_dir, least), f"{out_dir}/phrases")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    counts = words.filter(F.col("a") >= least).select("lang", "phrase", "a").union(phrases)

    parts = phrases.withColumn("words", F.split("phrase", " ", -1))

    def text(first: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    cuts = parts.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", text(1, F.col("k")).alias("left"), text(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(side[0])) for side in ("left", "right"))
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    score = F.expr("CAST(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0))) AS LONG)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # All shorter phrases within each one, by their length and first word.
    lengths = F.sequence(F.lit(2), F.size("words") - 1)
    within = parts.filter(F.size("words") > 2).select("lang", "a", "words", F.explode(lengths).alias("length"))
    within = within.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("first"))
    longer = within.groupBy("lang", text(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < a")
    free = free.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # Ranked within slots first: no task has to rank all phrases of a language.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    slots = free.withColumn("slot", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    slots = slots.withColumn("place", F.row_number().over(Window.partitionBy("lang", "slot").orderBy(*best))).filter(F.col("place") <= top)
    ranked = slots.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    docs = read_table(spark, data_dir, "documents", ["lang", "text"])
    return collocations(docs, run_dir(spark, "document_phrases"))
