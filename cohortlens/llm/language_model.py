"""Language-model scoring with a trigram model held in compact tries, one for each range of contexts.

The model predicts each word from the two words before it, with absolute discounting. Every
token is sent once, packed, to the task that owns the word before the predicted one. That task
counts the training tokens, numbers the words it meets, builds its part of the model and scores
all tokens with it. How often a predicted word occurs in the whole corpus is counted before, and
sent to the tasks that predict it. Words that make up a fixed share of the corpus, so at most
``SHARES`` of them, are sent to every task as a list, and the tokens name them by their place in
it; other words go by their keys. No task and no driver holds the whole model or vocabulary, and
the counts cover every training document.

A trie level is a rising sequence in Elias-Fano form: low bits as bytes, high bits in unary,
with probabilities quantised to one byte. Levels lie in a memory-mapped scratch file while the
task runs. A child is found by successor search among the children of its parent.

Defined results for odd rows: NULL and empty texts hold the end token only. Repeated rows
are scored, and counted, one by one. Rows without ``doc_id`` are treated as id 0 in the split.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import words as W
from cohortlens.llm.bits import Bits
from cohortlens.session import materialize

FOLDS, HELD_OUT = 7, 2
DISCOUNT = 0.75
SHARES = 1 << 17  # a word that fills one of so many equal parts of the training tokens is common
PIECES = 8  # in which a task works through its contexts
AT_ONCE = 1 << 17  # tokens looked up at once
END = W.mix(np.array([1 << 16], np.uint64))[0]  # the token that closes a text, and stands before it
_HELD = 1 << 15  # flag beside a document's row number
_GRAM = np.dtype([("before", "<u4"), ("next", "<u4"), ("row", "<u2")])
_SUMS = np.dtype([("tokens", "<i8"), ("known", "<i8"), ("base", "<f8"), ("score", "<f8")])
_PARTIAL = np.dtype([("row", "<u2"), *_SUMS.descr])


class Quantised:
    """Values kept as the nearest of 256 levels of equal width."""

    def __init__(self, values: np.ndarray) -> None:
        self.low, high = (float(values.min()), float(values.max())) if len(values) else (0.0, 0.0)
        self.step = (high - self.low) / 255 or 1.0
        self.codes = np.round((values - self.low) / self.step).astype(np.uint8)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.low + self.codes[at] * self.step


class Level:
    """A strictly rising sequence in Elias-Fano form. An element is parent * 2**width + child."""

    def __init__(self, values: np.ndarray, scratch) -> None:
        self.length = len(values)
        spread = int(values[-1]) // len(values) if len(values) else 1
        self.shift = 8 if spread < 1 << 12 else 16 if spread < 1 << 20 else 32
        high = (values >> self.shift).astype(np.int64)
        unary = np.zeros(self.length + (int(high[-1]) if len(high) else 0) + 2, bool)
        unary[high + np.arange(self.length)] = True  # a one for each element, a zero for each step up
        self.unary = Bits(unary)
        self.low = _mapped((values & ((1 << self.shift) - 1)).astype(f"<u{self.shift // 8}"), scratch)
        self.unary.words = _mapped(self.unary.words, scratch)
        self.zeros = np.arange(len(self.unary.words)) * 64 - self.unary.before
        self.highest = int(high[-1]) if len(high) else -1

    def _start(self, high: np.ndarray) -> np.ndarray:
        """Number of elements whose high part is below ``high``: the ones before its run."""
        word = np.searchsorted(self.zeros, high, "left") - 1
        left = high - self.zeros[np.maximum(word, 0)]  # the left-th zero of this word ends the run before
        bits, at = ~self.unary.words[np.maximum(word, 0)], np.zeros(len(high), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count((bits >> at.astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.int64)
            step = here < left
            left, at = left - here * step, at + width * step
        return np.where(high > 0, word * 64 + at + 1 - high, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1."""
        high = values >> self.shift
        inside = np.flatnonzero((high <= self.highest) & (values >= 0))
        out = np.full(len(values), -1)
        if not len(inside):
            return out
        a, b = self._start(high[inside]), self._start(high[inside] + 1)
        low, end = values[inside] & ((1 << self.shift) - 1), b.copy()
        while (a < b).any():  # the first element not below the value, in all runs at once
            middle = (a + b) // 2
            less = (a < b) & (self.low[np.minimum(middle, self.length - 1)] < low)
            a, b = np.where(less, middle + 1, a), np.where(less, b, middle)
        hit = (a < end) & (self.low[np.minimum(a, self.length - 1)] == low)
        out[inside[hit]] = a[hit]
        return out


def _mapped(values: np.ndarray, scratch) -> np.ndarray:
    """``values`` appended to the scratch file and mapped from there."""
    if not len(values):
        return values
    start = scratch.seek(0, 2)
    scratch.write(values.tobytes())
    scratch.flush()
    return np.memmap(scratch, values.dtype, "r", start, values.shape)


class Trie:
    """Trigram model of the contexts of one range: words ``before``, ``last``, then ``following``.

    Words are numbers; ``single`` is the chance of each number that ``following`` may have.
    """

    def __init__(self, before: np.ndarray, last: np.ndarray, following: np.ndarray, single: np.ndarray, scratch) -> None:
        def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(values, return_counts=True)

        self.width = width = len(single).bit_length()
        self.child = child = (1 << width) - 1
        pairs, n_pairs = counted(last << width | following)
        self.last, at, n_last = np.unique(pairs >> width, return_inverse=True, return_counts=True)
        total = np.bincount(at, n_pairs, len(self.last))
        self.backoff = Quantised(np.log10(DISCOUNT * n_last / total)) if len(total) else Quantised(total)
        chance = (n_pairs - DISCOUNT) / total[at] + DISCOUNT * n_last[at] / total[at] * single[pairs & child]
        self.single, self.pairs, self.pair_chance = np.log10(single), Level(pairs, scratch), Quantised(np.log10(chance))

        contexts, at = np.unique(last << width | before, return_inverse=True)
        triples, n = counted(at << width | following)
        context = triples >> width
        total, n_next = np.bincount(context, n, len(contexts)), np.bincount(context, minlength=len(contexts))
        self.contexts = Level(contexts, scratch)
        self.context_backoff = Quantised(np.log10(DISCOUNT * n_next / total) if len(total) else total)
        lower = 10 ** self._pair(contexts[context] >> width, triples & child)
        chance = (n - DISCOUNT) / total[context] + DISCOUNT * n_next[context] / total[context] * lower
        self.triples, self.triple_chance = Level(triples, scratch), Quantised(np.log10(chance))

    def _pair(self, last: np.ndarray, following: np.ndarray) -> np.ndarray:
        out = self.single[following]
        if not len(self.last):
            return out
        at = np.minimum(np.searchsorted(self.last, last), len(self.last) - 1)
        out = out + np.where(self.last[at] == last, self.backoff[at], 0)
        found = self.pairs.find(last << self.width | following)
        return np.where(found >= 0, self.pair_chance[found], out) if self.pairs.length else out

    def score(self, before: np.ndarray, last: np.ndarray, following: np.ndarray) -> np.ndarray:
        """log10 probability of each word ``following`` after ``before`` and ``last``."""
        out = self._pair(last, following)
        context = self.contexts.find(last << self.width | before)
        if not self.contexts.length:
            return out
        out = out + np.where(context >= 0, self.context_backoff[context], 0)
        found = self.triples.find(np.where(context >= 0, context << self.width | following, -1))
        return np.where(found >= 0, self.triple_chance[found], out)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with the keys of all their tokens, each text led by :data:`END`, and the row of each."""
    for large in W.slices(batches):
        for at in range(0, large.num_rows, _HELD):
            batch = large.slice(at, _HELD)
            words = W.spans(W.texts_of(batch["text"]), lower=True)
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.first) + 1)
            yield batch, np.insert(words.key, words.first[:-1], END), row


def _held_out(doc_ids: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(str(x or 0).encode()) % FOLDS == HELD_OUT for x in doc_ids.to_pylist()], bool)


def _packed(values: np.ndarray) -> bytes:
    """Numbers, compressed with their lowest bytes in a row, then the next ones and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    n, size = int.from_bytes(data[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[4:], n * size, "zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed_keys(keys: np.ndarray, spare: int = 0) -> bytes:
    """Keys in ascending order, without their ``spare`` lowest bits."""
    return _packed(np.diff(keys >> np.uint64(spare), prepend=np.uint64(0)))


def _unpacked_keys(data: bytes, spare: int = 0) -> np.ndarray:
    return np.cumsum(_unpacked(data, "<u8"), dtype=np.uint64) << np.uint64(spare)


def _packed_rows(rows: np.ndarray) -> bytes:
    """Row numbers as steps, which are small for common words; the flag goes to the lowest bit."""
    return _packed(np.diff(rows << 1 | rows >> 15, prepend=np.uint16(0)))


def _unpacked_rows(data: bytes) -> np.ndarray:
    rows = np.cumsum(_unpacked(data, "<u2"), dtype=np.uint16)
    return rows >> 1 | rows << 15


def _packed_sums(sums: np.ndarray) -> list[bytes]:
    """Partial sums by field. Base scores repeat from text to text, so each different one is sent once."""
    base, code = np.unique(sums["base"], return_inverse=True)
    return [_packed(x) for x in (np.ascontiguousarray(sums["row"]), sums["tokens"].astype("<u4"), sums["known"].astype("<u4"),
                                 code.astype("<u4"), base, sums["score"].astype("<f4"))]


def _unpacked_sums(fields: list[bytes]) -> np.ndarray:
    row, tokens, known, code, base, score = (_unpacked(x, kind) for x, kind in
                                             zip(fields, ("<u2", "<u4", "<u4", "<u4", "<f8", "<f4"), strict=True))
    sums = np.empty(len(row), _PARTIAL)
    sums["row"], sums["tokens"], sums["known"], sums["base"], sums["score"] = row, tokens, known, base[code], score
    return sums


def _part(key: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` ranges each key falls in."""
    return ((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _around(word: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words before and after each token. Every text starts with the end token, which also follows it."""
    first = np.flatnonzero(np.diff(row, prepend=-1))
    before, following = np.roll(word, 1), np.roll(word, -1)
    before[first], following[first - 1] = word[0], word[0]
    return before, following


def _send_words(parts: int):
    """The words of each block with their training tokens, and the ranges of contexts that they follow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, key, row in _tokens(batches):
            words, word = np.unique(key, return_inverse=True)
            count = np.bincount(word[~_held_out(batch["doc_id"])[row]], minlength=len(words)).astype("<u4")
            followed, context = np.divmod(np.unique(_around(word, row)[1] * parts + _part(key, parts)), parts)
            n, context = np.bincount(followed, minlength=len(words)).astype("<u4"), context.astype("<u4")
            cut = np.searchsorted(_part(words, parts), np.arange(parts + 1))
            at = np.searchsorted(followed, cut)
            out = [(p, _packed_keys(words[a:b]), _packed(count[a:b]), _packed(n[a:b]), _packed(context[at[p]:at[p + 1]]))
                   for p, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], pa.binary() if i else pa.int32()) for i in range(5)],
                names=["part", "keys", "counts", "followed", "contexts"])

    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training tokens of the words of one range, for each range of contexts that they follow.

    The first row also has the number of all these tokens and of their different words, and the
    words that are common in this range (``often``, with their tokens in ``times``). ``spare``
    is how many of the 32 lowest bits of keys are not needed to tell the words apart.
    """
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    key = np.concatenate([_unpacked_keys(x) for batch in rows for x in batch["keys"].to_pylist()])
    count, n, context = (np.concatenate([_unpacked(x, "<u4") for batch in rows for x in batch[name].to_pylist()])
                         for name in ("counts", "followed", "contexts"))
    words, word = np.unique(key, return_inverse=True)
    total = np.bincount(word, count, len(words)).astype("<i8")
    part, word = np.divmod(np.unique(context * np.int64(len(words)) + np.repeat(word, n)), len(words))
    part, first = np.unique(part, return_index=True)
    own = np.split(word, first[1:])
    spare = min(int((words[1:] ^ words[:-1]).min(initial=1 << 32)).bit_length() - 1, 32)  # ranges differ above these
    often, rest = np.flatnonzero(total * SHARES > total.sum()), [None] * (len(part) - 1)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array([_packed_keys(words[x]) for x in own], pa.binary()),
         pa.array([_packed(total[x]) for x in own], pa.binary()),
         *[pa.array([int(x), *[0] * (len(part) - 1)], pa.int64()) for x in (total.sum(), np.count_nonzero(total))],
         pa.array([spare] * len(part), pa.int32()),
         *[pa.array([x.tolist(), *rest], pa.list_(pa.int64())) for x in (words[often].view(np.int64), total[often])]],
        names=["part", "keys", "counts", "tokens", "different", "spare", "often", "times"])


def _code(words: int) -> str:
    """Type of the numbers of so many words."""
    return "<u2" if words <= 1 << 16 else "<u4"


_SENT = {"part": pa.int32(), "at": pa.int64(), "keys": pa.binary(), "counts": pa.binary(), "near": pa.binary(),
         "common": pa.binary(), "grams": pa.binary(), "rows": pa.binary(), "ids": pa.list_(pa.int64())}


def _send_tokens(parts: int, spare: int, common: Broadcast):
    """The tokens of each block by range, with numbers for the words around them.

    The lowest numbers stand for common words, whose places in that list are in ``common``; the
    others' keys are in ``near``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_key = np.argsort(common.value)
        ordered = np.append(common.value[by_key], np.uint64(0))
        for batch, key, row in _tokens(batches):
            words, word = np.unique(key, return_inverse=True)
            order = np.argsort(word, kind="stable")
            at = np.searchsorted(ordered[:-1], words)
            listed = np.full(len(words), len(by_key))
            hit = (ordered[at] == words) & (at < len(by_key))
            listed[hit] = by_key[at[hit]]
            turn = np.argsort(listed, kind="stable")  # common words first, then the others by key
            number = np.empty(len(words), np.int32)
            number[turn] = np.arange(len(words))
            around = number[np.stack(_around(word, row))[:, order]]
            row = (row | _held_out(batch["doc_id"])[row] * _HELD)[order].astype("<u2")
            count = np.bincount(word, minlength=len(words)).astype("<u4")
            cut = np.searchsorted(_part(words, parts), np.arange(parts + 1))
            start = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])[cut]
            at, ids = batch["at"][0].as_py(), batch["doc_id"].cast(pa.int64()).to_pylist()
            out = []
            for p in np.flatnonzero(np.diff(cut)).tolist():
                a, b, own = cut[p], cut[p + 1], slice(start[p], start[p + 1])
                near, gram = np.unique(around[:, own], return_inverse=True)
                near, few = turn[near], np.searchsorted(near, hit.sum())
                places = np.diff(listed[near[:few]], prepend=0).astype("<u4")
                out.append((p, at, _packed_keys(words[a:b], spare), _packed(count[a:b]), _packed_keys(words[near[few:]], spare),
                            _packed(places), _packed(gram.astype(_code(len(near))).ravel()), _packed_rows(row[own]), None))
            out.append((at % parts, at, *[b""] * 6, ids))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(_SENT.values())],
                                             names=list(_SENT))

    return run


def _score_part(room: int, spare: int, common: Broadcast):
    """Score the tokens of one range; a word's chance by itself is one more than its count, of ``room``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, counted = [], [], []
        for row in (row for batch in batches for row in batch.to_pylist()):
            (counted if row["at"] is None else rows if row["ids"] is None else ids).append(row)

        def out(at: list[int], ids: list, sums: list[list[bytes] | None]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(at, pa.int64()), pa.array(ids, pa.list_(pa.int64())), pa.array(sums, pa.list_(pa.binary()))], names=["at", "ids", "sums"])

        if ids:
            yield out([r["at"] for r in ids], [r["ids"] for r in ids], [None] * len(ids))
        if not rows:
            return
        key = np.concatenate([_unpacked_keys(r["keys"], spare) for r in rows])
        count = np.concatenate([_unpacked(r["counts"], "<u4") for r in rows]).astype(np.int64)
        size = np.array([int.from_bytes(r["rows"][:4], "little") for r in rows])
        at = [r["at"] for r in rows]
        frequent = common.value >> np.uint64(spare) << np.uint64(spare)
        near = [np.concatenate([frequent[np.cumsum(_unpacked(r["common"], "<u4"), dtype=np.int64)], _unpacked_keys(r["near"], spare)])
                for r in rows]
        vocabulary, number = np.unique(np.concatenate(near), return_inverse=True)
        number = np.split(number.astype(np.uint32), np.cumsum([len(x) for x in near])[:-1])
        single = np.ones(len(vocabulary))
        for row in counted:
            own = _unpacked_keys(row["keys"]) >> np.uint64(spare) << np.uint64(spare)
            single[np.searchsorted(vocabulary, own)] += _unpacked(row["counts"], "<i8")
        single /= room
        gram, end = np.empty(size.sum(), _GRAM), 0
        for i, (own, n) in enumerate(zip(number, size.tolist(), strict=True)):
            row, rows[i], some = rows[i], None, gram[end:end + n]
            some["before"], some["next"] = own[_unpacked(row["grams"], _code(len(own))).reshape(2, n)]
            some["row"] = _unpacked_rows(row["rows"])
            end += n
        del near, number, counted, row
        # Documents of each block get a stretch of slots.
        stretch = np.maximum.reduceat(gram["row"] & (_HELD - 1), np.cumsum(size) - size).astype(np.int64) + 1
        ends = np.cumsum(stretch)
        sums = np.zeros(stretch.sum(), _PARTIAL)
        sums["row"] = np.arange(len(sums)) - np.repeat(ends - stretch, stretch)
        start = np.cumsum(count) - count
        shift = np.repeat(ends - stretch, size).astype(np.int32)
        of_key = (key >> np.uint64(32)).astype(np.int64)
        turn = (of_key - of_key.min()) * PIECES // (of_key.max() - of_key.min() + 1)
        for piece in range(PIECES):  # contexts do not depend on each other, so a few are held at a time
            own = np.flatnonzero(turn == piece)
            if not len(own):
                continue
            n = count[own]
            tokens = np.repeat(start[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
            some, place = gram[tokens], shift[tokens] + (gram["row"][tokens] & (_HELD - 1))
            learnt = some["row"] < _HELD
            words, word = np.unique(key[own], return_inverse=True)
            last = np.repeat(word, n)
            seen = np.bincount(last[learnt], minlength=len(words))
            before, following = some["before"].astype(np.int64), some["next"].astype(np.int64)
            with tempfile.TemporaryFile() as scratch:
                trie = Trie(before[learnt], last[learnt], following[learnt], single, scratch)
                score = np.empty(len(last))
                for i in range(0, len(last), AT_ONCE):  # a common word may fill the piece
                    some = slice(i, i + AT_ONCE)
                    score[some] = trie.score(before[some], last[some], following[some])
            sums["tokens"] += np.bincount(place, minlength=len(sums))
            for name, values in (("known", (seen > 0)[last]), ("base", np.log10(seen + 1)[last]), ("score", score)):
                sums[name] += np.bincount(place, values, len(sums)).astype(sums[name].dtype)
        # The sums go back by block, as the tokens came.
        own = [sums[b - n:b] for b, n in zip(ends, stretch, strict=True)]
        yield out(at, [None] * len(at), [_packed_sums(x[x["tokens"] > 0]) for x in own])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: the partial sums of its block from all ranges, added up."""
    ids: dict[int, list] = {}
    sums: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for at, own, partial in zip(*[batch[c].to_pylist() for c in ("at", "ids", "sums")], strict=True):
            if own is not None:
                ids[at] = own
            else:
                sums.setdefault(at, []).append(_unpacked_sums(partial))
    for at, partials in sums.items():
        part = np.concatenate(partials)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[at], pa.int64()),
             *[pa.array(np.bincount(part["row"], part[n], len(ids[at])).astype(_SUMS[n])) for n in _SUMS.names]],
            names=["doc_id", *_SUMS.names])


def score_texts(docs: DataFrame) -> DataFrame:
    """Per document: fold, token counts, score of the base model and of the trigram model."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = materialize(
        docs.select("doc_id", "text").mapInArrow(_send_words(parts), "part int, keys binary, counts binary, followed binary, contexts binary")
        .repartitionById(parts, "part").mapInArrow(_count_words, "part int, keys binary, counts binary, tokens long, different long, spare int, "
                    "often array<long>, times array<long>"))
    n, different, spare = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("different"), F.min("spare")).first())
    often = (counted.select(F.inline(F.arrays_zip("often", "times"))).where(F.col("times") * SHARES > n)
             .orderBy(F.desc("times"), "often").select("often").toArrow()["often"].to_numpy())
    common = spark.sparkContext.broadcast(often.astype(np.int64).view(np.uint64))
    sent = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("at")).mapInArrow(
        _send_tokens(parts, spare, common),
        "part int, at long, keys binary, counts binary, near binary, common binary, grams binary, rows binary, ids array<long>")
    sums = (sent.unionByName(counted.select("part", "keys", "counts"), allowMissingColumns=True).repartitionById(parts, "part")
            .mapInArrow(_score_part(n + different + 1, spare, common), "at long, ids array<long>, sums array<binary>").repartition(parts, "at")
            .mapInArrow(_add_up, "doc_id long, tokens long, known long, base double, score double"))
    return sums.select(
        "doc_id", (F.crc32(F.coalesce("doc_id", F.lit(0)).cast("string").cast("binary")) % FOLDS == HELD_OUT).alias("held_out"),
        F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * float(np.log10(n + different + 1))).alias("base_score"), "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all ``documents``, learnt from those outside the held-out fold."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
