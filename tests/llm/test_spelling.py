"""Spelling variants compared with a plain search over words made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest

from epispark.llm import spelling
from epispark.session import run_dir


def edits(word, alphabet):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    changed = {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in alphabet} | {a + c + b for a, b in cut for c in alphabet}
    return changed - {word}


def plain_variants(counts):
    alphabet = sorted(set("".join(counts)))
    near = {w: [v for v in edits(w, alphabet) if v in counts] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("task_words", [20_000, 60])
def test_variants_match_a_plain_search(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    pick = random.Random(3)
    counts = {"".join(pick.choice("abcé") for _ in range(pick.randrange(1, 7))): pick.choice([1, 2, 3, 5, 8, 40, 200]) for _ in range(900)}
    counts |= {"z" * 400: 3, "z" * 401: 9, "ÿ÷×": 4}
    words = spark.createDataFrame([(w, n, 7) for w, n in counts.items()] + [(None, 3, 7), ("", 5, 7)], "word string, n int, root int")
    found = spelling.spelling_variants(words, run_dir(spark, "variants")).collect()
    assert len(found) == len(counts) and set(map(tuple, found)) == plain_variants(counts)


def test_words_of_documents(spark):
    rows = [(i, f"Rivière RIVER river{i} naïve don't ÀB αβ river") for i in range(400)] + [(900, None), (901, ""), (None, "river"), (1, "river " * 50)]
    expected = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            expected[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert dict(map(tuple, spelling.count_words(docs, typo=True).collect())) == expected


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long"), run_dir(spark, "variants")).count() == 0
