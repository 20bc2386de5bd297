"""Ranked lexical search with hashed max-sketches.

A term's impact in a document grows with its occurrences and falls with the document's length;
a document's score is the sum of its impacts for the query's terms, each times the term's
weight. The index keeps each document's impacts twice: as they are, by term, and folded into a
short row of bytes, the sketch. A term belongs to one coordinate of the sketch, which holds the
greatest impact of all its terms, rounded up. What a query finds there can only be too high.

A search looks up the terms of many queries at once in the sketches of many documents. The
documents are then scored exactly from the highest bound down, until no bound reaches the
score that a query already has enough documents for.

Defined results for odd rows: NULL texts and texts without terms match nothing, and queries
without terms find nothing. Repeated rows are ranked one by one. Documents without ``doc_id``
come last among equals. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import words as W
from cohortlens.session import run_dir

TOP = 10
STEP = 4096  # sketches hold impacts in steps of this size; an impact is below 1,000,000
WIDTH = 4  # coordinates of a sketch for each distinct term, or up to twice as many
TERMS_AT_ONCE = 100_000  # query terms of one search; more queries take further searches
CELLS = 1 << 22  # bounds are found for so many pairs of a query term and a document at once
INDEX = "doc_id long, terms binary, impacts binary, sketch binary"
NO_ID = np.iinfo(np.int64).max


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text by key, their numbers, where each text's begin, and all its terms' number."""
    found = W.spans(W.texts_of(texts), W.NOT_ALPHANUMERIC, lower=True)
    length = np.diff(found.first)
    row = np.repeat(np.arange(len(texts)), length)
    key = found.key.copy()
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        key[a:b].sort()
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return key[at], np.diff(at, append=len(key)), np.searchsorted(at, found.first), length


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Number of documents with a term, and of all terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        for batch in W.slices(batches):
            length = np.diff(W.spans(W.texts_of(batch["text"]), W.NOT_ALPHANUMERIC, lower=True).first)
            documents, terms = documents + int((length > 0).sum()), terms + int(length.sum())
        yield pa.RecordBatch.from_arrays([pa.array([documents]), pa.array([terms])], names=["documents", "terms"])

    sums = docs.select("text").mapInArrow(run, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return sums[0] or 0, sums[1] or 0


class Sizes(NamedTuple):
    documents: int
    terms: int


def impacts(count: np.ndarray, length: np.ndarray, corpus: Sizes) -> np.ndarray:
    """Impact of terms that occur ``count`` times in documents of ``length`` terms."""
    relative = 10 + 90 * length * corpus.documents // max(corpus.terms, 1)
    return 1_000_000_000 * count // (1000 * count + 8 * relative)


def build_index(docs: DataFrame, folder: str) -> Sizes:
    """Write the impacts and the sketch of every document of ``docs`` (``doc_id``, ``text``) to ``folder``."""
    corpus = Sizes(*corpus_size(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            term, count, first, length = terms_of(batch["text"])
            size = np.diff(first)
            impact = impacts(count, np.repeat(length, size), corpus)
            width = 1 << np.ceil(np.log2(np.maximum(WIDTH * size, 16))).astype(np.int64)
            width[size == 0] = 0
            start = np.cumsum(width) - width
            sketch = np.zeros(int(width.sum()), np.uint8)
            at = np.repeat(start, size) + (term & np.repeat(np.maximum(width, 1) - 1, size).astype(np.uint64)).astype(np.int64)
            np.maximum.at(sketch, at, (-(-impact // STEP)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], _binary(term, first), _binary(impact.astype("<u4"), first),
                 _binary(sketch, np.append(start, len(sketch)))], names=["doc_id", "terms", "impacts", "sketch"])

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX).write.parquet(folder)
    return corpus


def _binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One row of raw bytes for each stretch of ``values``."""
    bounds = (first * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))])


def _flat(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows in a row, and where each row's begin."""
    if pa.types.is_large_binary(column.type):
        column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    size = np.dtype(dtype).itemsize
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data.view(dtype), (at - at[0]) // size


class Queries(NamedTuple):
    """Terms of a block of queries: query ``i`` has ``term[first[i]:first[i + 1]]``, in order."""

    row: list
    term: np.ndarray
    first: np.ndarray


def query_blocks(items: DataFrame, key: str, limit: int = TERMS_AT_ONCE) -> Iterator[Queries]:
    """The distinct terms of ``items`` (``key``, ``text``), in blocks of at most ``limit`` terms or one query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            term, _, first, _ = terms_of(batch["text"])
            yield pa.RecordBatch.from_arrays([batch[key], _binary(term, first)], names=[key, "terms"])

    schema = f"`{key}` {items.schema[key].dataType.simpleString()}, terms binary"
    rows, terms, size = [], [], 0
    for row in items.select(key, "text").mapInArrow(run, schema).toLocalIterator():
        own = np.frombuffer(row["terms"], np.uint64)
        if not len(own):
            continue
        if rows and size + len(own) > limit:
            yield _queries(rows, terms)
            rows, terms, size = [], [], 0
        rows.append(row[key])
        terms.append(own)
        size += len(own)
    if rows:
        yield _queries(rows, terms)


def _queries(rows: list, terms: list[np.ndarray]) -> Queries:
    return Queries(rows, np.concatenate(terms), np.concatenate([[0], np.cumsum([len(t) for t in terms])]))


def term_weights(index: DataFrame, terms: np.ndarray, corpus: Sizes) -> np.ndarray:
    """Weight of each of the distinct, sorted ``terms``: the rarer in the index, the higher."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        count = np.zeros(len(own), np.int64)
        for batch in batches:
            key, _ = _flat(batch["terms"], "<u8")
            at = np.searchsorted(own, key)
            at[at == len(own)] = 0
            count += np.bincount(at[own[at] == key], minlength=len(own))
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some])], names=["term", "documents"])

    found = index.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n"))
    documents = np.zeros(len(terms), np.int64)
    for row in found.toLocalIterator():  # at most one row for each query term of the block
        documents[row["term"]] = row["n"]
    return np.floor(1000 * np.log((2 * corpus.documents + 2) / (2 * documents + 1))).astype(np.int64)


class _Top:
    """The best documents of each query so far."""

    def __init__(self, queries: int, size: int) -> None:
        self.size = size
        self.score, self.doc = np.zeros((queries, size), np.int64), np.full((queries, size), NO_ID)

    def add(self, query: int, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.concatenate([self.score[query], score]), np.concatenate([self.doc[query], doc])
        best = np.lexsort((doc, -score))[:self.size]
        self.score[query], self.doc[query] = score[best], doc[best]


def _find(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` stands in the sorted stretch ``values[low:high]`` of each; -1 if it does not."""
    end = high.copy()
    low = low.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        less = open_ & (values[np.minimum(middle, len(values) - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    at = np.minimum(low, len(values) - 1)
    return np.where((low < end) & (values[at] == wanted), at, -1)


def _search_batch(batch: pa.RecordBatch, queries: Queries, weight: np.ndarray, top: _Top) -> None:
    """Put the documents of ``batch`` that belong among the best into ``top``."""
    doc = batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
    term, first = _flat(batch["terms"], "<u8")
    impact, _ = _flat(batch["impacts"], "<u4")
    sketch, place = _flat(batch["sketch"], "u1")
    widths = np.diff(place)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        column = (queries.term & np.uint64(width - 1)).astype(np.int64)
        for at in range(0, len(rows), max(1, CELLS // len(column))):
            own = rows[at:at + max(1, CELLS // len(column))]
            folded = sketch[place[own][None, :] + np.arange(width)[:, None]]  # a line for each coordinate
            bound = np.add.reduceat(folded[column] * weight[:, None].astype(np.float64), queries.first[:-1], axis=0) * STEP
            for query in np.flatnonzero((bound.max(axis=1) >= top.score[:, -1]) & (bound.max(axis=1) > 0)):
                _score_exactly(query, bound[query], own, doc, term, first, impact, queries, weight, top)


def _score_exactly(query: int, bound: np.ndarray, rows: np.ndarray, doc: np.ndarray, term: np.ndarray, first: np.ndarray,
                   impact: np.ndarray, queries: Queries, weight: np.ndarray, top: _Top) -> None:
    """Score ``rows`` from the highest bound down, until no bound reaches the lowest score in ``top``."""
    rest = np.flatnonzero((bound >= top.score[query, -1]) & (bound > 0))
    rest = rest[np.argsort(-bound[rest], kind="stable")]
    own = slice(queries.first[query], queries.first[query + 1])
    wanted, n, step = queries.term[own], int(queries.first[query + 1] - queries.first[query]), top.size
    while len(rest) and bound[rest[0]] >= top.score[query, -1]:
        some, rest = rows[rest[:step]], rest[step:]
        at = _find(term, np.repeat(first[some], n), np.repeat(first[some + 1], n), np.tile(wanted, len(some)))
        score = np.where(at >= 0, impact[at], 0).astype(np.int64).reshape(len(some), n) @ weight[own]
        found = score > 0
        top.add(query, score[found], doc[some[found]])
        step *= 2


def search(index_folder: str, corpus: Sizes, items: DataFrame, key: str = "item_id", top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of the index for each row of ``items`` (``key``, ``text``).

    Returns ``key``, ``rank`` from 1, ``doc_id`` and ``score``, with equal scores by ascending
    ``doc_id``; documents without a score above 0 are left out. Each task sends its own best
    documents only.
    """
    spark = items.sparkSession
    index, out = spark.read.schema(INDEX).parquet(index_folder), run_dir(spark, "search")
    schema = f"`{key}` {items.schema[key].dataType.simpleString()}, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for queries in query_blocks(items, key):
        distinct, at = np.unique(queries.term, return_inverse=True)
        weight = term_weights(index, distinct, corpus)[at]
        shared = spark.sparkContext.broadcast((queries._replace(row=None), weight))  # TERMS_AT_ONCE bounds it

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, weight = shared.value
            best = _Top(len(own.first) - 1, top)
            for batch in batches:
                _search_batch(batch, own, weight, best)
            query, place = np.nonzero(best.score)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best.doc[query, place]), pa.array(best.score[query, place])],
                                             names=["query", "doc_id", "score"])

        found = index.mapInArrow(run, "query long, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame(list(enumerate(queries.row)), f"query long, `{key}` {items.schema[key].dataType.simpleString()}")
        (found.withColumn("rank", rank).where(F.col("rank") <= top).join(names, "query")
         .select(key, "rank", F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "score").write.mode("append").parquet(out))
    return spark.read.schema(schema).parquet(out)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best ``documents`` for each item of ``benchmark``."""
    index = run_dir(spark, "search-index")
    corpus = build_index(spark.read.parquet(f"{folder}/documents.parquet"), index)
    return search(index, corpus, spark.read.parquet(f"{folder}/benchmark.parquet"))
