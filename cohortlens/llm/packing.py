"""Packing by powers of two: every training sequence comes from one document and needs no padding.

A document's tokens are cut into pieces of the longest length allowed, and the rest into the
powers of two that add up to it, longest first. A piece is a sequence of its own. Pieces are
written in one folder for each length, so that a training job draws batches of equal lengths.

Defined results for odd rows: NULL and empty texts hold the end id only, which is one piece of
length 1. Repeated rows and rows without ``doc_id`` are packed like others. Other columns of
``docs`` are ignored. Without documents there are no sequences.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import pieces as P
from cohortlens.llm import words as W
from cohortlens.session import run_dir

LONGEST = 2048
END_ID = 1
SLICE_BYTES = 8 << 20  # text encoded at once
SEQUENCES = "doc_id long, start long, length int, doc_tokens long, ids binary"


def cut(n_tokens: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of every piece of documents with ``n_tokens``, in order."""
    full = n_tokens // longest
    row = [np.repeat(np.arange(len(n_tokens)), full)]
    start = [(np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)) * longest]
    length = [np.full(len(row[0]), longest)]
    size = longest >> 1
    while size:
        own = np.flatnonzero(n_tokens & size)
        row.append(own)
        start.append(n_tokens[own] & -(2 * size))  # all larger pieces stand before
        length.append(np.full(len(own), size))
        size >>= 1
    row, start, length = np.concatenate(row), np.concatenate(start), np.concatenate(length)
    order = np.lexsort((start, row))
    return row[order], start[order], length[order]


def pack(docs: DataFrame, tokenizer: str, folder: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``), write their sequences under ``folder`` and return them.

    ``tokenizer`` is a byte-level model of the ``tokenizers`` library, and ``longest`` a power of
    two. ``ids`` holds little-endian unsigned integers of 16 bits (32 when the vocabulary needs
    them); ``sequence_id`` is unique, and ``start`` is the piece's place in its document.
    """
    from tokenizers import Tokenizer

    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer, encoding="utf-8") as source:
        model = source.read()
    width = 4 if max(Tokenizer.from_str(model).get_vocab_size(), end_id + 1) > 1 << 16 else 2
    spark, version = docs.sparkSession, hashlib.sha256(model.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(model)  # a vocabulary file of a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        encoder, known = P.byte_level_encoder(Tokenizer.from_str(shared.value)), P.known_pieces(version)
        for batch in W.slices(batches, limit=SLICE_BYTES):
            ids, first = P.encode(batch["text"], encoder, spaced=True, known=known)
            ids = np.insert(ids, first[1:], end_id).astype(f"<u{width}")
            n_tokens = np.diff(first) + 1
            row, start, length = cut(n_tokens, longest)
            # Pieces lie in the order of the ids, so their bounds are all that is needed. Few rows
            # go out at once, as a message holds at most 2 GB.
            ends = np.concatenate([[0], np.cumsum(length)]) * width
            for at in range(0, len(row), 100_000):
                own = slice(at, at + 100_000)
                bounds = ends[at:at + 100_001]
                data = pa.py_buffer(ids.view(np.uint8)[bounds[0]:bounds[-1]])
                pieces = pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                               [None, pa.py_buffer((bounds - bounds[0]).astype(np.int32)), data])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row[own])), pa.array(start[own]), pa.array(length[own].astype(np.int32)),
                     pa.array(n_tokens[row[own]]), pieces], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, SEQUENCES)
    # Each length gets files of a good size, and the many sequences of common lengths are split.
    # Numbers are given after that, by the tasks that write.
    (found.hint("rebalance", "length").withColumn("sequence_id", F.monotonically_increasing_id())
     .write.partitionBy("length").parquet(folder))
    return spark.read.schema(SEQUENCES + ", sequence_id long").parquet(folder)


def checksums(sequences: DataFrame, id_bytes: int) -> DataFrame:
    """``sequences`` with ``ids_crc32``, over their ids as 32-bit integers, in place of ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.frombuffer(ids.as_buffer(), f"<u{id_bytes}").astype("<u4")) for ids in batch["ids"]]
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    rest = sequences.drop("ids")
    return sequences.select(*rest.columns, "ids").mapInArrow(run, f"{_ddl(rest)}, ids_crc32 long")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack ``documents`` and return the place and checksum of every piece, read back from the files.

    A sequence holds one piece, so ``offset`` is 0 throughout.
    """
    sequences = pack(spark.read.parquet(f"{folder}/documents.parquet"),
                     tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), run_dir(spark, "packed"))
    return checksums(sequences, 2).select("doc_id", "start", F.col("length").cast("long"), "ids_crc32", "doc_tokens",
                                          "sequence_id", F.lit(0).cast("long").alias("offset"))
