"""Lexical search, packing and spelling variants against brute force, on rows made up here.

Every table has NULLs, empty and very long texts, ties, repeated rows and columns whose names
the operators use themselves.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import lexical_search, packing, pieces, spelling

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ta", "vi", "zo", "den", "lar", "é")]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    prose = [" ".join(rng.choices(WORDS, weights=range(1, 37), k=rng.randint(1, 60))) for _ in range(300)]
    rows = list(enumerate([*prose, None, "", " . ", "KATA kata\nLovi", " ".join(rng.choices(WORDS, k=40_000))]))
    return [*rows, rows[3], rows[3], (None, prose[5]), (900, prose[5]), (901, prose[5])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], "doc_id long, text string, ids string, n long, terms string"
                                 ).repartition(3)


def test_search_equals_brute_force(spark, docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 30)  # several searches
    items = [(1, "kata lovi lovi miden"), (2, texts[5][1]), (2, "SOÉ, soé!"), (3, None), (4, ""), (None, "unheard relar"), (6, "unheard")]
    queries = spark.createDataFrame([(*x, 0.5, 3) for x in items], "item_id long, text string, score double, rank int")
    corpus = lexical_search.build_index(docs, str(tmp_path / "index"))
    found = lexical_search.search(str(tmp_path / "index"), corpus, queries)
    terms = [(i, Counter((t or "").lower().replace(".", " ").split())) for i, t in texts]
    n, total = sum(1 for _, c in terms if c), sum(c.total() for _, c in terms)
    holding = Counter(w for _, c in terms for w in c)
    want = []
    for item, text in items:
        words, scored = set((text or "").lower().replace(",", "").replace("!", "").split()), []
        for doc_id, count in terms:
            m = 10 + 90 * count.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * count[w] // (1000 * count[w] + 8 * m))
                        for w in words if count[w])
            if score:
                scored.append((-score, math.inf if doc_id is None else doc_id))
        want += [(item, rank, None if doc_id == math.inf else doc_id, -score)
                 for rank, (score, doc_id) in enumerate(sorted(scored)[:10], 1)]
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_bounds_spare_most_exact_scores(spark, docs, tmp_path):
    corpus = lexical_search.build_index(docs, str(tmp_path / "index"))
    row = spark.read.parquet(str(tmp_path / "index")).coalesce(1).toArrow().combine_chunks().to_batches()[0]
    term = np.sort(lexical_search.terms_of(pa.array(["kata solar"]))[0])
    queries, top, scored = lexical_search.Queries([1], term, np.array([0, 2])), lexical_search._Top(1, 3), []
    add = top.add
    top.add = lambda query, score, doc: (scored.extend(doc), add(query, score, doc))
    lexical_search._search_batch(row, queries, np.array([3000, 2000]), top)
    assert corpus.documents > 300 and 3 <= len(scored) < 150


def test_search_of_empty_tables(spark, docs, tmp_path):
    items = spark.createDataFrame([(1, "kata")], "item_id long, text string")
    corpus = lexical_search.build_index(docs.limit(0), str(tmp_path / "none"))
    assert lexical_search.search(str(tmp_path / "none"), corpus, items).count() == 0
    corpus = lexical_search.build_index(docs, str(tmp_path / "some"))
    assert lexical_search.search(str(tmp_path / "some"), corpus, items.limit(0)).count() == 0


def test_pieces_encode_as_whole_texts_do():
    from tokenizers import Tokenizer

    tokenizer, rng = Tokenizer.from_file(TOKENIZER), random.Random(2)
    parts = ["a", "b", " ", " ", "\n", "\n", "\t", "\r", "\x85", "\xa0", "'s", "é", "1", "23", ".", "!?", "<|endoftext|>", "中", "\x00", "the", ""]
    texts = [None, "", "\n", *["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(8000)]]
    known = pieces.Known(500)
    for some in texts[:3000], texts[3000:]:  # the second half finds pieces of the first
        ids, first = pieces.encode(pa.array(some, pa.string()), pieces.byte_level_encoder(tokenizer), spaced=True, known=known)
        want = tokenizer.encode_batch_fast([t or "" for t in some], add_special_tokens=False)
        assert [list(ids[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)] == [e.ids for e in want]
    assert len(known.key) == 500


def test_packed_sequences_hold_every_token_once(docs, texts, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack(docs, TOKENIZER, str(tmp_path / "packed"), longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert {r.length for r in rows} <= {1 << k for k in range(9)} and all(len(r.ids) == 2 * r.length for r in rows)
    joined = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        joined[r.doc_id].append((r.start, list(np.frombuffer(r.ids, "<u2"))))
    want = defaultdict(list)
    for i, text in texts:
        want[i].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID])
    for i, copies in want.items():  # equal copies of a row give equal pieces
        whole = sorted((start, ids[start:start + size]) for ids in copies
                       for start, size in zip(*[x.tolist() for x in packing.cut(np.array([len(ids)]), 256)[1:]], strict=True))
        assert sorted(joined[i]) == whole
    assert packing.pack(docs.limit(0), TOKENIZER, str(tmp_path / "none")).count() == 0


def test_checksums_are_over_wide_ids(spark):
    ids = np.array([5, 40_000, 1], "<u2")
    row = packing.checksums(spark.createDataFrame([(1, bytearray(ids.tobytes()))], "doc_id long, ids binary"), 2).first()
    assert row.ids_crc32 == zlib.crc32(ids.astype("<u4").tobytes())


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("asé", k=rng.randint(4, 7))): rng.choice([5, 5, 6, 30, 31, 200, 1100]) for _ in range(700)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(rows).collect()}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        return a != b and any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b))) and len(b) - len(a) < 2

    form, size = {}, {}
    for word, n in counts.items():
        own = [w for w in counts if near(word, w)]
        size[word] = len(own)
        best = min(own, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * n:
            form[word] = best
    want = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        want[word] = (form.get(word), root, n, size[word], counts[form[word]] if word in form else None)
    assert found == want
    assert max(size.values()) > 5 and any(form.get(f) in form for f in form.values())  # chains of several steps
    assert spelling.group_variants(rows.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    rows = [(1, "Straße STRASSE-naïveté ÀÉÎÕÜß x", 1), (1, "Straße\nabcdef123abcdefg", 1), (2, None, 1), (None, "abcdef", 1), (3, "", 1)]
    words = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string, word int"))
    assert Counter(r.word for r in words.collect()) == Counter(
        ["straße", "strasse", "naïveté", "ÀÉÎÕÜß", "straße", "abcdef", "abcdefg", "abcdef"])
    counted = spelling.count_words(words, least=2)
    assert {(r.word, r.n) for r in counted.collect()} == {("straße", 2), ("abcdef", 2)}
    long = spark.createDataFrame([(1, "letters " * 200_000)], "doc_id long, text string").withColumn("n", F.lit(0))
    assert spelling.count_words(spelling.words_of(long)).first().n == 200_000
