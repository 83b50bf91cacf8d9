"""Operators on documents: rows built here, among them null, empty, long and repeated ones."""

import os
import re
import subprocess
import sys
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epispark.llm import exact_dedup, packing, pii, pieces, quality, tokenfile, toxicity, wordbpe
from tests.sqlcheck import differences, duckdb_over

ODD_TEXTS = [None, "", " \n\t ", "Plain words, twice.", "plain Words, TWICE.", "Élan vital… a̸ <|endoftext|>it's 12", "你好 x", "z" * 3000, "one " * 2500]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, spans int").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def encoded(texts, end):
    exact = Tokenizer.from_file(wordbpe.default_tokenizer())
    return [exact.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_packing_places_every_id_once(docs, none):
    rows = packing.pack_documents(docs, wordbpe.default_tokenizer(), end_id=1, window=64).collect()
    for i, ids in enumerate(encoded(ODD_TEXTS, 1)):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
        assert {r.doc_tokens for r in own} == {len(ids)}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert packing.pack_documents(none, wordbpe.default_tokenizer(), end_id=1).count() == 0


def test_packing_does_not_load_pandas():
    code = """
import sys
import pyarrow as pa
from epispark.llm.wordbpe import WordBpeEncoder, column, default_tokenizer
texts = column([b"One two, three", b"", b"<|endoftext|> x"], pa.binary()).cast(pa.string())
assert [len(ids) > 0 for ids in WordBpeEncoder(default_tokenizer()).encode(texts)] == [True, False, True]
assert column([1, None, -3], pa.int64()).to_pylist() == [1, None, -3]
assert "pandas" not in sys.modules
"""
    subprocess.run([sys.executable, "-c", code], check=True, cwd=os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_workers_of_the_text_stages_do_not_load_pandas():
    code = """
import sys
import numpy as np
from epispark.llm import exact_dedup, ngram_join, packing, toxicity
from epispark.llm.columns import list_column, number_column
assert number_column([1, -3]).to_pylist() == [1, -3] and number_column(np.array([0.5])).to_pylist() == [0.5] and len(number_column([])) == 0
assert list_column([np.array([1, 2]), np.array([], np.int64), np.array([3])]).to_pylist() == [[1, 2], [], [3]] and len(list_column([])) == 0
assert "pandas" not in sys.modules
"""
    subprocess.run([sys.executable, "-c", code], check=True, cwd=os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_packing_in_small_batches_places_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "word " * (i * 37 % 900)) for i in range(300)], "doc_id long, text string").coalesce(1)
    whole = sorted(packing.pack_documents(docs, wordbpe.default_tokenizer(), end_id=1, window=256).collect())
    monkeypatch.setattr(packing, "BATCH_BYTES", 500)
    assert sorted(packing.pack_documents(docs, wordbpe.default_tokenizer(), end_id=1, window=256).collect()) == whole


def test_tightest_window_is_taken():
    windows = packing.OpenWindows(10)
    for free, name in ((7, 1), (3, 2), (9, 3)):
        windows.put(free, name)
    assert [windows.take(n) for n in (4, 3, 8, 1)] == [(7, 1), (3, 2), (9, 3), None]


@pytest.mark.parametrize("bits", [1, 5, 8, 16, 17, 32])
def test_packed_ids_round_trip(tmp_path, bits):
    ids = np.random.default_rng(1).integers(0, 2**bits, 10_000, dtype=np.uint64).astype("<u4")
    with open(tmp_path / "x.tok", "wb") as out:
        tokenfile.write_file(out, [5, 7], [4_000, 6_000], ids, bits)
    with open(tmp_path / "x.tok", "rb") as source:
        tokens = tokenfile.TokenFile(source)
        assert (tokens.document(1) == ids[4_000:]).all() and (tokens.read(4_095, 8_193) == ids[4_095:8_193]).all()


def test_token_files_return_all_documents_in_order(spark, docs, none, scratch):
    tokenfile.write_token_files(docs, f"{scratch}/a", wordbpe.default_tokenizer(), end_id=2)
    rows = sorted(tokenfile.read_token_files(spark, f"{scratch}/a").collect())
    start = 0
    for row, ids in zip(rows, encoded(ODD_TEXTS, 2), strict=True):
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    tokenfile.write_token_files(none, f"{scratch}/b", wordbpe.default_tokenizer(), end_id=2)
    assert tokenfile.read_token_files(spark, f"{scratch}/b").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_copies_match_sql(spark, data_root, folder):
    found = exact_dedup.document_copies(spark, f"{data_root}/{folder}")
    wanted = duckdb_over(f"{data_root}/{folder}").execute(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted))


def test_copies_of_odd_texts(docs, none, scratch):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs, f"{scratch}/a").collect()}
    assert found[0] == (0, 2, True) and found[1] == (0, 2, False) and found[4] == (3, 2, False) and found[2] == (2, 1, True)
    assert exact_dedup.exact_duplicates(none, f"{scratch}/b").count() == 0


def test_copies_in_many_slots_are_one_group(spark, scratch):
    head = "the same first words stand before "
    texts = [head + ("all of these copies" if i % 3 else f"text {i % 40}") for i in range(3_000)]
    table = spark.createDataFrame([(i, t.upper() if i % 2 else t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7)
    wanted = {}
    for i, t in enumerate(texts):
        wanted.setdefault(t, []).append(i)
    found = sorted(exact_dedup.exact_duplicates(table, scratch).collect())
    assert [(r.doc_id, r.keep_id, r.group_size) for r in found] == [(i, wanted[t][0], len(wanted[t])) for i, t in enumerate(texts)]
    assert sum(r.kept for r in found) == len(wanted)


def linked(texts, words, percent):
    """Components by comparing every pair."""
    sets = []
    for t in texts:
        found = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    part = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return [(len(s), p) for s, p in zip(sets, part)]


# Made-up addresses and numbers for the test.
PRIVATE = ["a.b@mail.example.org, a@b.co_x@d.e", "10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
           "call +49 (30) 555-1234 now", "é𝒳 x@y.example"]


def test_private_spans_and_redaction(spark, docs, none, scratch):
    table = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    found = pii.find_private(table, pii.SpanTrees()).select("doc_id", "spans", pii.redact(F.col("text"), F.col("spans")).alias("clean"))
    rows = sorted(found.collect())
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in rows] == [
        [("email", 0, 20), ("email", 22, 28), ("email", 28, 34)], [("ip", 0, 10)], [("card", 5, 24)], [("phone", 5, 22)], [("email", 3, 14)]]
    assert [r.clean for r in rows][1:4] == ["[IP] and 10.0.0.256", "card [CARD] not 4111 1111 1111 1112", "call [PHONE] now"]
    odd = pii.find_private(docs, pii.fit_spans(docs, f"{scratch}/a"))
    assert odd.count() == len(ODD_TEXTS) and odd.filter("size(spans) > 0").count() == 0
    assert pii.find_private(none, pii.fit_spans(none, f"{scratch}/b")).count() == 0


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN_SEARCH = {  # kind: pattern and the test of a match
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: max(map(int, v.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15),
}


def test_valid_spans_match_a_plain_search(spark):
    rng = np.random.default_rng(9)
    # Made-up pieces of private data, joined at random.
    parts = ["a.b+c@", "mail", ".example", "-", " ", "@", ".", "+", "(0)", "4111 1111 1111 1111", "4111-1111", "+49 30 1234567", "10.0.0.1", "256", "7", "é", "😀", "\n", "%", "_"]
    texts = ["".join(parts[i] for i in rng.integers(0, len(parts), 40)) for _ in range(1_500)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.find_private(table, pii.SpanTrees()).collect():
        wanted = [(m.start(), at, kind, m.end()) for at, (kind, (pattern, test)) in enumerate(PLAIN_SEARCH.items())
                  for m in re.finditer(pattern, row.text) if test(m[0], re.sub("[^0-9]", "", m[0]))]
        assert [(s.start, s.kind, s.end) for s in row.spans] == [(start, kind, end) for start, _, kind, end in sorted(wanted)], row.text


def test_trees_add_named_secrets(spark, scratch):
    # Made-up tokens for the test.
    rows = [(i, f'words here token = "{zlib.crc32(b"%d" % i):08x}q{zlib.crc32(b"x%d" % i):08x}q{i:06x}" and {"-" * 24}{i % 10} more') for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_private(table, pii.fit_spans(table, scratch)).select("text", F.explode("spans").alias("s")).collect()
    assert len(found) >= 390 and all(r.s.kind == "secret" and r.text[r.s.start - 1] == '"' for r in found)


def test_trees_add_other_ways_to_write_private_data(spark, scratch):
    # Made-up numbers, addresses and secrets for the test.
    forms = [("phone", "(743) 555-%04d"), ("ip", "2001:db8::%x"), ("email", "name%d (at) mail.example"), ("secret", "qwertyuiopasdfghjkl%s")]
    rows = []
    for i in range(800):
        kind, form = forms[i % 4]
        value = form % ("".join(chr(97 + int(c)) for c in str(1000 + i)) if kind == "secret" else 1000 + i)
        named = f'token = "{value}"' if kind == "secret" else value
        rows.append((i, f"words {named} more, on 2024-05-{i % 28 + 1:02d} at 12:{i % 60:02d}:07", kind, value))
    table = spark.createDataFrame(rows, "doc_id long, text string, kind string, value string")
    found = pii.find_private(table, pii.fit_spans(table, scratch)).collect()
    missed = [r.text for r in found if [(s.kind, r.text[s.start:s.end], s.valid) for s in r.spans] != [(r.kind, r.value, False)]]
    assert missed == []


@pytest.mark.parametrize("job, label, parts, part, least", [(toxicity.toxic_documents, "toxic", 3, 1, 0.9), (quality.document_quality, "quality", 5, 0, 0.95)])
def test_scores_agree_with_held_out_labels(spark, mid_dir, job, label, parts, part, least):
    scored = job(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part) and 0 <= r.score <= 1 for r in scored)
    unseen = [r for r in scored if r.held_out]
    assert sum(r.predicted == r[label] for r in unseen) >= least * len(unseen)


def test_scores_of_odd_texts(spark, docs, none):
    for fit, score, label in ((toxicity.fit_toxicity, toxicity.toxicity_score, "toxic"), (quality.fit_quality, quality.quality_score, "quality")):
        labels = spark.createDataFrame([(3, 1), (5, 0), (6, 0), (7, 1), (99, 1), (None, 1), (4, None)], f"doc_id long, {label} int")
        for known in (labels, labels.limit(0)):
            model = fit(docs, known)
            assert all(0 <= r[0] <= 1 for r in docs.select(score(F.col("text"), model)).collect())
        assert none.select(score(F.col("text"), model)).count() == 0


def test_sampled_pieces_restore_texts(docs):
    path = pieces.default_pieces()
    drawn = docs.select("doc_id", "text", F.explode(pieces.sample_pieces(F.col("doc_id"), F.col("text"), path, k=3)).alias("s"))
    rows = drawn.select("doc_id", "text", "s.*", pieces.decode_pieces(F.col("s.ids"), path).alias("back")).collect()
    assert all(r.back == (r.text or "") and r.log_inclusion <= 0 for r in rows)
    assert len({(r.doc_id, r.ids) for r in rows}) == len(rows) and {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    table = pieces.sample_documents(docs, path, k=3).collect()
    assert all(r.restored for r in table)
    assert {(r.doc_id, r.sample, bytes(r.ids)) for r in table} == {(r.doc_id, r.sample, bytes(r.ids)) for r in rows}
    assert pieces.sample_documents(docs.limit(0), path, k=3).count() == 0


def test_samples_do_not_depend_on_other_texts():
    lattice = pieces.PieceLattice(pieces.default_pieces())
    texts = pa.array(["the cat sat", "un été à la mer " * 30, None, "the cat\nsat on  the mat"])
    together = next(pieces.sample_texts(lattice, [1, 2, 3, 4], texts, 2, 0)).to_pylist()
    for i in (3, 1, 0, 2):
        lattice.clear()
        alone = next(pieces.sample_texts(lattice, [i + 1], texts[i:i + 1], 2, 0)).to_pylist()[0]
        assert [s["ids"] for s in alone] == [s["ids"] for s in together[i]]


def test_pieces_are_drawn_as_often_as_they_should():
    lattice = pieces.PieceLattice(pieces.default_pieces())
    word = lattice.words["▁the"]
    lattice.build()
    draws = [lattice.sample(lattice.starts[[word]], 2, np.random.default_rng(i)) for i in range(3000)]
    first, both = [tuple(d[0][0]) for d in draws], [tuple(s[0]) for d in draws for s in d]
    chance = {tuple(s[0]): np.exp(s[1]) for d in draws for s in d}
    best = max(chance, key=chance.get)
    assert abs(first.count(best) / 3000 - chance[best]) < 0.03
    expected = chance[best] + sum(p * chance[best] / (1 - p) for s, p in chance.items() if s != best)
    assert abs(both.count(best) / 3000 - expected) < 0.03
