"""Phrases compared with a plain count over small texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from epispark.llm import phrases
from epispark.session import run_dir


def plain_collocations(rows, least, top):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    inside = Counter()
    for (lang, *words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, *words[i:i + k]] = max(inside[lang, *words[i:i + k]], a)
    out = []
    for p, a in found.items():
        lang, *words = p
        cuts = [(1000 * a * n[lang] // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        if inside[p] < a:
            out.append((lang, -score, -a, " ".join(words), f[lang, *words[:k]], f[lang, *words[k:]], n[lang]))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right, total in sorted(out, key=lambda r: (r[0], r[1], r[2], r[3].encode())):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase, -a, left, right, total, -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = ["the", "The", "of", "river", "über", "a\x00b", "x", "red", "fox", "runs"]
    rows = [(pick.choice(["en", "de", None]), "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(pick.randrange(60))))
            for _ in range(300)]
    passage = "one long passage that many documents share word for word"
    return rows + [("en", passage)] * 40 + [("en", None), ("en", ""), (None, " .\n"), ("fr", "alone"), ("en", "the of " * 3000)]


@pytest.mark.parametrize("top, share", [(2000, 10_000), (7, 10)])
def test_phrases_match_a_plain_count(spark, rows, monkeypatch, top, share):
    monkeypatch.setattr(phrases, "ROUTE_SHARE", share)
    monkeypatch.setattr(phrases, "CHUNK", 5_000)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    found = phrases.collocations(docs, run_dir(spark, "phrases"), least=12, top=top).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 12, top))
    assert len(found) > 10


def test_no_documents_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs, run_dir(spark, "phrases")).count() == 0


def test_equal_parts_are_prefixes_with_their_weights():
    words, weights = np.array([[1, 2], [1, 3], [2, 2], [1, 2], [4, -1]]), np.array([1, 1, 5, 2, 9])
    assert sorted(phrases.equal_parts(words, weights, 3)) == [(0, 1, 4), (0, 2, 3), (2, 1, 5), (2, 2, 5), (4, 1, 9)]
