"""Secret scans: known forms of credentials, and strings that pass a battery of randomness tests.

Known forms are found by pattern. Beyond them, long strings of an encoding's characters are
tested for randomness: a chi-squared test of even use of the alphabet, a runs test and a test
of serial correlation, combined by Fisher's method. Different ordinary words of the same texts,
put through the same tests, show how often text of a given length looks random. As few words are long, strings joined from the different words
of all texts are counted with them. The Benjamini-Hochberg procedure then picks for each length
the least randomness at which the share of false finds stays below ``rate``. Short strings need
to look more random, or are never reported.

Positions count characters (code points), ends exclusive. Defined results for odd rows: NULL
and empty texts hold nothing; repeated rows are scanned one by one.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import words as W
from cohortlens.session import materialize

# Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 8, 16, 32

LEAST_LENGTH = 16  # of strings tested for randomness
LENGTH_STEP, LENGTHS = 4, 16  # strings are compared within classes of length
BINS = 200  # of the combined p-value
JOINED = 2_000  # different words joined in a row
# Alphabets of encodings, narrowest first. Letters of one case, but for the first, are a word.
ENCODINGS = (
    ("letters", "abcdefghijklmnopqrstuvwxyz"),
    ("hex", "0123456789abcdef"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("mixed letters", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
_ASSIGN, _ACCESS = re.compile(ASSIGN, re.IGNORECASE | re.ASCII), re.compile(ACCESS)
_HEX = re.compile(rf"[0-9a-f]{{{LEAST_HEX},}}")  # a run matches whole, so this drops the short ones
_STRING = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}")
ORDINARY = r"(?<![A-Za-z0-9+/_=-])([A-Za-z][a-z]+)(?![A-Za-z0-9+/_=-])"
_FORMS = [(name, re.compile(f"[{re.escape(letters)}]+"), {c: i for i, c in enumerate(letters)}, len(letters))
          for name, letters in ENCODINGS]


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans of known forms as (start, number of kind, end), in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _tail(z: np.ndarray) -> np.ndarray:
    """Chance that a standard normal value exceeds ``z``."""
    return np.array([math.erfc(x / math.sqrt(2)) / 2 for x in z.tolist()])


def randomness(strings: list[str], letters: dict[str, int], size: int) -> np.ndarray:
    """Combined p-value of each string under the assumption that its characters are random."""
    length = np.array([len(s) for s in strings])
    symbol = np.array([letters[c] for s in strings for c in s], np.int64)
    owner = np.repeat(np.arange(len(strings)), length)
    first = np.cumsum(length) - length

    def add(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(float), first)

    seen = np.bincount(owner * size + symbol, minlength=size * len(strings)).reshape(-1, size)
    chi = (seen.astype(float) ** 2).sum(axis=1) * size / length - length
    uniform = _tail((chi - (size - 1)) / np.sqrt(2 * (size - 1) * (length - 1) / length))

    follows = np.ones(len(symbol), bool)
    follows[first] = False
    high = symbol >= size // 2
    above = add(high)
    below = length - above
    changes = add(follows & (high != np.roll(high, 1)))
    mean = 2 * above * below / length
    spread = np.sqrt(np.maximum(mean * (2 * above * below - length) / length / np.maximum(length - 1, 1), 1e-9))
    runs = 2 * _tail(np.abs(changes - mean) / spread)

    centred = symbol - (size - 1) / 2
    products = add(np.where(follows, centred * np.roll(centred, 1), 0))
    serial = 2 * _tail(np.abs(products) / ((size * size - 1) / 12) / np.sqrt(length - 1))

    half = -np.log(np.clip(np.column_stack([uniform, runs, serial]), 1e-12, 1)).sum(axis=1)
    return np.exp(-half) * (1 + half + half * half / 2)  # chi-squared tail with six degrees of freedom


def _cells(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encoding number and cell (class of length and bin of randomness) of each string; -1 for none."""
    form, cell = np.full(len(strings), -1), np.zeros(len(strings), np.int64)
    for number, (name, pattern, letters, size) in enumerate(_FORMS):
        own = [i for i, s in enumerate(strings) if form[i] < 0 and pattern.fullmatch(s.lower() if number == 0 else s)
               and (s.isupper() or s[1:].islower() if number == 0 else name == "mixed letters"
                    or (any(c.isdigit() for c in s) and any(c.isalpha() for c in s)))]
        if own:
            texts = [strings[i].lower() if number == 0 else strings[i] for i in own]
            step = np.minimum((np.array([len(s) for s in texts]) - LEAST_LENGTH) // LENGTH_STEP, LENGTHS - 1)
            form[own] = number
            cell[own] = step * BINS + np.minimum(randomness(texts, letters, size) * BINS, BINS - 1).astype(int)
    return form, cell


def joined_words(docs: DataFrame) -> DataFrame:
    """``cell`` and number ``n`` of strings joined from the different ordinary words of all texts.

    The words are dealt to groups by hash and joined there in the order of another hash, so the
    strings depend on the words alone. A group's row is cut into strings of each class's least length.
    """
    words = materialize(docs.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(1)))).alias("word"))
                        .select(F.lower("word").alias("word")).distinct())
    groups = max(1, -(-words.count() // JOINED))
    rows = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(groups)).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.xxhash64("word", F.lit(1)).alias("h"), "word"))),
                                 lambda x: x["word"]), "").alias("row"))  # about JOINED words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch["row"].to_pylist():
                strings = [row[at:at + n] for n in range(LEAST_LENGTH, LEAST_LENGTH + LENGTHS * LENGTH_STEP, LENGTH_STEP)
                           for at in range(0, len(row) - n + 1, n)]
                cell, n = np.unique(_cells(strings)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], names=["cell", "n"])

    return rows.select("row").mapInArrow(run, "cell long, n long")


def _named(word: str, cell: int) -> dict:
    return {"word": int.from_bytes(hashlib.blake2b(word.lower().encode(), digest_size=8).digest(), "little", signed=True), "cell": cell}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        texts = batch["text"].fill_null("")
        known = pc.match_substring_regex(texts, f"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{{{LEAST_HEX}}}")
        base, strings, owner = [], [], []
        for i, (text, some) in enumerate(zip(texts.to_pylist(), known.to_pylist(), strict=True)):
            base.append(known_secrets(text) if some else [])
            for m in _STRING.finditer(text):
                strings.append(m)
                owner.append(i)
        form, cell = _cells([m[0] for m in strings])
        tested: list[list[dict]] = [[] for _ in base]
        words: list[list[dict]] = [[] for _ in base]
        for m, i, f, c in zip(strings, owner, form.tolist(), cell.tolist(), strict=True):
            if f == 0:
                words[i].append(_named(m[0], c))
            elif f > 0 and not any(a < m.end() and m.start() < b for a, _, b in base[i]):
                tested[i].append({"start": m.start(), "kind": 3, "end": m.end(), "cell": c})
        spans = [[{"start": a, "kind": k, "end": b} for a, k, b in x] for x in base]
        span = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(spans, pa.list_(pa.struct(span))),
             pa.array(tested, pa.list_(pa.struct([*span, ("cell", pa.int32())]))), pa.array(words, pa.list_(pa.struct([("word", pa.int64()), ("cell", pa.int32())])))],
            names=["doc_id", "base", "tested", "words"])


def least_randomness(words: np.ndarray, joined: np.ndarray, tested: np.ndarray, rate: float) -> np.ndarray:
    """For each class of length, the lowest bin of randomness to report (``BINS``: none).

    ``words``, ``joined`` and ``tested`` count ordinary words, joined words and strings by class
    and bin. A class is compared with words of its own length only, as shorter ones look random
    more often.
    """
    words = words + joined
    as_random = words[:, ::-1].cumsum(axis=1)[:, ::-1]
    chance = (as_random + 1) / (as_random[:, :1] + 1)
    at_least = tested[:, ::-1].cumsum(axis=1)[:, ::-1]
    fine = (at_least > 0) & (chance * at_least[:, :1] <= rate * at_least)
    return np.where(fine.any(axis=1), fine.argmax(axis=1), BINS)


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """``doc_id``, ``base`` and ``random``: spans of known forms and of strings found random."""
    span = "start: int, kind: int, end: int"
    found = materialize(docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id long, base array<struct<{span}>>, tested array<struct<{span}, cell: int>>, words array<struct<word: long, cell: int>>"))

    def counts(cells: DataFrame) -> np.ndarray:
        out = np.zeros(LENGTHS * BINS)
        rows = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # LENGTHS * BINS at most
        out[rows["cell"].to_numpy(int)] = rows["n"]
        return out.reshape(LENGTHS, BINS)

    one = F.lit(1).alias("n")
    words = counts(found.select(F.explode("words").alias("word")).select("word.*").distinct().select("cell", one))
    joined = counts(joined_words(docs))
    tested = counts(found.select(F.explode("tested.cell").alias("cell"), one))
    least = F.array(*[F.lit(int(x)) for x in least_randomness(words, joined, tested, rate)])
    passed = F.filter("tested", lambda x: x["cell"] % BINS >= F.get(least, (x["cell"] / BINS).cast("int")))
    return found.select("doc_id", "base", F.transform(
        passed, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))).alias("random"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts by kind, and their spans."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
            ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def number_of(kind: int):  # a second argument of the lambda would be the position in the array
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", *map(number_of, range(3)), F.sha2(listed("base"), 256).alias("base_sha256"), listed(F.concat("base", "random")).alias("spans"))
