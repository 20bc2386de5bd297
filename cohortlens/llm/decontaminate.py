"""Benchmark decontamination with a full-text index of each shard of documents.

Every task cuts its documents into shards and builds an FM-index of each over words: a
suffix order, its Burrows-Wheeler transform in a wavelet matrix, and sampled suffix
positions. The windows of all benchmark items are then searched backwards, all at once, and
their occurrences located and merged into spans to remove. Documents are never shuffled, and
the benchmark travels in blocks of bounded size.

A window is ``width`` successive words of an item; an item of fewer words is one window.

Defined results for odd rows: NULL and empty texts have no words and no hits. An item without
words has no window. Items with equal ids count once; an item without an id marks words but
is not listed. Repeated documents are searched one by one. Documents longer than a shard are
indexed in overlapping pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm import words as W
from cohortlens.llm.bits import Bits
from cohortlens.session import materialize

WIDTH = 10
SHARD_BITS = 21  # a shard has fewer than 2**SHARD_BITS words and document ends
INDEX_BYTES = 2 << 20  # text indexed at once, or one longer text; building its index takes about 30 times as much
SAMPLE = 8  # every so many words, a suffix's position is stored
BLOCK_BYTES = 4 << 20  # benchmark text searched at once; its windows take about 20 times as much


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Code 0 ends a document; each end is unique."""
    n, shift = len(codes), np.int64(SHARD_BITS)
    mask = (np.int64(1) << shift) - 1
    ordered = np.sort((codes.astype(np.int64) << shift) | np.arange(n))
    at, group = ordered & mask, ordered >> shift
    rank, active, step = np.empty(n, np.int64), at, 1
    new = np.concatenate([[True], (group[1:] != group[:-1]) | (group[1:] == 0)])
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[at] = first
    while True:
        alone = new & np.concatenate([new[1:], [True]])
        active = at[~alone]
        if not len(active):
            break
        # Suffixes of equal rank agree on ``step`` words; the rank of what follows orders them.
        ordered = np.sort((rank[active] << (2 * shift)) | (rank[active + step] << shift) | active)
        at, pair, group = ordered & mask, ordered >> shift, ordered >> (2 * shift)
        each = np.arange(len(at))
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        same = np.concatenate([[True], group[1:] != group[:-1]])
        rank[at] = group + np.maximum.accumulate(np.where(new, each, 0)) - np.maximum.accumulate(np.where(same, each, 0))
        step *= 2
    out = np.empty(n, np.int64)
    out[rank] = np.arange(n)
    return out


class Index:
    """FM-index of a sequence of word keys cut into documents that start at ``first``."""

    def __init__(self, key: np.ndarray, first: np.ndarray) -> None:
        self.vocabulary = np.unique(key)
        ends = np.arange(1, len(first)) + first[1:] - 1  # where each document's end goes
        n = len(key) + len(ends)
        codes = np.zeros(n, np.int64)
        inside = np.ones(n, bool)
        inside[ends] = False
        codes[inside] = np.searchsorted(self.vocabulary, key) + 1
        order = suffix_order(codes)
        moved = codes[order - 1]  # the word before each suffix
        self.below = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(self.vocabulary) + 1))])
        kept = (order % SAMPLE == 0) | (moved == 0)
        self.sampled, self.positions = Bits(kept), order[kept].astype(np.int32)
        self.levels: list[tuple[int, Bits, int]] = []
        for level in reversed(range(len(self.vocabulary).bit_length())):
            bit = (moved >> level) & 1 != 0
            self.levels.append((level, Bits(bit), len(bit) - int(np.count_nonzero(bit))))
            moved = np.concatenate([moved[~bit], moved[bit]])
        self.base = self._descend(np.arange(len(self.vocabulary) + 1), np.zeros(len(self.vocabulary) + 1, np.int64))

    def _descend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((code >> level) & 1 != 0, zeros + ones, at - ones)
        return at

    def step(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes before ``at`` come to stand once ``code`` is put in front of them."""
        return self.below[code] + self._descend(code, at) - self.base[code]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and start position (document ends counted) of every occurrence."""
        place = np.minimum(np.searchsorted(self.vocabulary, phrases), max(len(self.vocabulary) - 1, 0))
        if not len(self.vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = (self.vocabulary[place] == phrases) | (np.arange(phrases.shape[1]) >= lengths[:, None])
        live = np.flatnonzero(known.all(axis=1))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.below[-1])
        for back in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero(lengths[live] >= back)
            code = place[live[on], lengths[live[on]] - back] + 1
            low[on], high[on] = self.step(code, low[on]), self.step(code, high[on])
            some = high > low
            live, low, high = live[some], low[some], high[some]
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(live, count), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        out, todo, walked = np.empty(len(row), np.int64), np.arange(len(row)), 0
        while len(todo):
            known = self.sampled[row]
            out[todo[known]] = self.positions[self.sampled.ones(row[known])] + walked
            todo, row = todo[~known], row[~known]
            code, at = np.zeros(len(row), np.int64), row
            for level, bits, zeros in self.levels:
                bit, ones = bits[at], bits.ones(at)
                code |= bit.astype(np.int64) << level
                at = np.where(bit, zeros + ones, at - ones)
            row, walked = self.below[code] + at - self.base[code], walked + 1
        return out


class Phrases(NamedTuple):
    """Windows as rows of word keys, with their lengths and the items that hold each."""

    keys: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    items: np.ndarray
    names: list[str | None]


def phrases_of(items: pa.Table, width: int = WIDTH) -> Phrases:
    """The distinct windows of benchmark items (columns ``item_id`` and ``text``)."""
    words = W.spans(W.texts_of(items["text"]), W.NOT_ALPHANUMERIC, lower=True)
    size = np.diff(words.first)
    count = np.where(size > 0, np.maximum(size - width, 0) + 1, 0)
    item = np.repeat(np.arange(len(size)), count)
    start = words.first[item] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    length = np.minimum(size, width)[item]
    keys, name = np.zeros((len(item), width), np.uint64), length.astype(np.uint64)
    for i in range(width):
        own = length > i
        keys[own, i] = words.key[start[own] + i]
        name = W.mix(name + keys[:, i])
    _, at, number = np.unique(name, return_index=True, return_inverse=True)
    held = np.unique(np.column_stack([number, item]), axis=0)  # each item once for each of its windows
    return Phrases(keys[at], length[at], np.searchsorted(held[:, 0], np.arange(len(at) + 1)), held[:, 1],
                   items["item_id"].cast(pa.string()).to_pylist())


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark's items in blocks of about :data:`BLOCK_BYTES` of text, one at least."""
    items = benchmark.select("item_id", "text")
    n = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    return [items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block) for block in range(n)]


class _Hits(NamedTuple):
    """Per document: spans of hit words, and the items found."""

    spans: list[np.ndarray]
    items: list[np.ndarray]


def _search(key: np.ndarray, first: np.ndarray, phrases: Phrases) -> _Hits:
    """Occurrences of ``phrases`` in the documents of one shard."""
    row, at = Index(key, first).find(phrases.keys, phrases.lengths)
    starts = first + np.arange(len(first))  # each document before this one has an end mark
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    cut = np.searchsorted(at, starts)
    spans, items = [], []
    for i in range(len(first) - 1):
        own = row[cut[i]:cut[i + 1]]
        spans.append(merged(at[cut[i]:cut[i + 1]] - starts[i], phrases.lengths[own]))
        items.append(np.unique(np.concatenate([phrases.items[phrases.first[x]:phrases.first[x + 1]]
                                               for x in np.unique(own)])) if len(own) else own)
    return _Hits(spans, items)


def merged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Union of word ranges, given in order of their start, as rows of (start, end)."""
    if not len(start):
        return np.zeros((0, 2), np.int64)
    end = np.maximum.accumulate(start + length)
    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
    return np.column_stack([start[new], end[np.concatenate([new[1:] - 1, [len(start) - 1]])]])


def _union(spans: list[np.ndarray]) -> np.ndarray:
    """Union of several lists of (start, end) rows."""
    both = np.concatenate(spans)
    both = both[np.argsort(both[:, 0], kind="stable")]
    return merged(both[:, 0], both[:, 1] - both[:, 0])


def _searched(batches: Iterator[pa.RecordBatch], phrases: Phrases
              ) -> Iterator[tuple[pa.RecordBatch, W.Spans, _Hits]]:
    """Batches with their words and hits, indexed shard by shard."""
    most = (1 << SHARD_BITS) - 1
    width = phrases.keys.shape[1]
    for batch in W.slices(batches, limit=INDEX_BYTES):
        words = W.spans(W.texts_of(batch["text"]), W.NOT_ALPHANUMERIC, lower=True)
        hits, at = _Hits([], []), 0
        while at < batch.num_rows:
            size = words.first[at:] - words.first[at] + np.arange(len(words.first) - at)  # words and document ends
            to = at + int(np.searchsorted(size, most, "right")) - 1
            if to > at:
                own = _search(words.key[words.first[at]:words.first[to]], words.first[at:to + 1] - words.first[at], phrases)
                hits.spans.extend(own.spans)
                hits.items.extend(own.items)
                at = to
                continue
            key, pieces = words.key[words.first[at]:words.first[at + 1]], []  # one document fills several shards
            for start in range(0, len(key), most - width):
                piece = key[start:start + most - 1]
                own = _search(piece, np.array([0, len(piece)]), phrases)
                pieces.append((own.spans[0] + start, own.items[0]))
            hits.spans.append(_union([x for x, _ in pieces]))
            hits.items.append(np.unique(np.concatenate([x for _, x in pieces])))
            at += 1
        yield batch, words, hits


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: ``n_words``, ``spans`` of hit words and ``items`` found, over all blocks."""
    schema = ("at long, doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>")
    blocks = _blocks(benchmark)
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("at"))
    if len(blocks) > 1:  # every search must see the same numbers
        numbered = materialize(numbered)

    def search(phrases: Phrases) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = np.array([*shared.value.names, None], object)
            for batch, words, hits in _searched(batches, shared.value):
                yield pa.RecordBatch.from_arrays([
                    batch["at"], batch["doc_id"].cast(pa.int64()), pa.array(np.diff(words.first)),
                    pa.array([[{"start": a, "end": b} for a, b in x.tolist()] for x in hits.spans],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([[n for n in names[x] if n is not None] for x in hits.items], pa.list_(pa.string()))],
                    names=["at", "doc_id", "n_words", "spans", "items"])

        return numbered.mapInArrow(W.releasing(run), schema)

    found = search(phrases_of(blocks[0].toArrow(), width))
    for block in blocks[1:]:
        found = materialize(found.unionByName(search(phrases_of(block.toArrow(), width))))
    return found.groupBy("at").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("at")


def _cut(batch: pa.RecordBatch, words: W.Spans, spans: list[np.ndarray]) -> pa.RecordBatch:
    """``batch`` without the words in ``spans``, and without the documents of nothing else."""
    hit = [i for i, own in enumerate(spans) if len(own)]
    if not hit:
        return batch
    data, offsets = W.texts_of(batch["text"])
    texts = batch["text"].to_pylist()
    for i in hit:
        parts, at = [], offsets[i]
        for a, b in spans[i] + words.first[i]:
            parts.append(data[at:words.start[a]].tobytes())
            at = words.end[b - 1]
        parts.append(data[at:offsets[i + 1]].tobytes())
        texts[i] = b"\n".join(parts).decode()
    columns = {n: batch[n] for n in batch.schema.names} | {"text": pa.array(texts, batch["text"].type)}
    if "n_chars" in columns:
        columns["n_chars"] = pa.array([len(x) if i in set(hit) else n for i, (x, n) in enumerate(
            zip(texts, batch["n_chars"].to_pylist(), strict=True))], batch["n_chars"].type)
    gone = {i for i in hit if not any(c.isalnum() for c in texts[i])}
    return pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema).filter(
        pa.array([i not in gone for i in range(batch.num_rows)]))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; other rows stay as they are.

    All blocks of the benchmark are searched in the whole text, one after another, and it is cut
    once after the last.
    Each cut leaves a line break, so that the words around it are not read as one passage. A
    column ``n_chars`` follows the text. A document of nothing else drops out.
    """
    schema, marks = docs.schema, "spans of earlier blocks"
    blocks = _blocks(benchmark)
    for number, block in enumerate(blocks, start=1):
        shared = docs.sparkSession.sparkContext.broadcast(phrases_of(block.toArrow(), width))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, last=number == len(blocks)) -> Iterator[pa.RecordBatch]:
            for batch, words, hits in _searched(batches, shared.value):
                spans = hits.spans
                if marks in batch.schema.names:
                    spans = [_union([np.array(old, np.int64).reshape(-1, 2), new])
                             for old, new in zip(batch[marks].to_pylist(), spans, strict=True)]
                    batch = batch.drop_columns([marks])
                yield _cut(batch, words, spans) if last else batch.append_column(
                    marks, pa.array([x.ravel().tolist() for x in spans], pa.list_(pa.int64())))

        if number == len(blocks):
            return docs.mapInArrow(W.releasing(run), schema)
        docs = materialize(docs.mapInArrow(W.releasing(run), T.StructType([*schema, T.StructField(marks, T.ArrayType(T.LongType()))])))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each of ``documents`` inside passages of ``benchmark``, and the items they are from."""
    found = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    # Spans of different blocks may overlap; in order of their start, each adds what lies past the last end.
    n_hit = F.expr("""aggregate(spans, named_struct('n', 0L, 'end', 0L), (x, s) -> named_struct(
        'n', x.n + greatest(s.end - greatest(s.start, x.end), 0L), 'end', greatest(x.end, s.end)), x -> x.n)""")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
