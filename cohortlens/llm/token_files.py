"""Token ids as raw binary files, with keyed access through minimal perfect hashing.

Format of a written folder:

* ``ids/``: one file per shard of documents, in ascending order of ``doc_id``. It holds the
  ids of all its documents in a row, each document closed by the end id, as little-endian
  unsigned integers of 16 bits (32 when the vocabulary needs them).
* ``places/``: a Parquet table with the shard, file, offset and length of each document. It
  names the files of the tasks that succeeded; what a failed attempt left is never read.
* ``index/``: a Parquet table of hash parts. A part maps a document's key to its own slot
  without storing keys: a slot holds a fingerprint of the key and the document's place.

Defined results for odd rows: NULL and empty texts hold the end id only. Repeated ids are
numbered as copies 0, 1 and so on, each with an entry of its own. Rows without ``doc_id``
have no key and are left out. A key that was never written is not found, but for a false
match of its 32-bit fingerprint.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import pieces as P
from cohortlens.llm import words as W
from cohortlens.llm.bits import Bits
from cohortlens.session import run_dir

END_ID = 2
SLICE_BYTES = 8 << 20  # text encoded at once
KEYS_PER_PART = 1 << 18
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` (any URI that Arrow knows) and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def key_of(doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
    return W.mix(W.mix(doc_id.astype(np.int64).view(np.uint64)) + copy.astype(np.uint64) * _GOLDEN)


class PerfectHash:
    """Maps each of a set of distinct 64-bit keys to its own slot below their number.

    Each level gives a key one bit of an array twice as long as the keys that are left. Keys
    that have a bit to themselves are settled; the others go on to the next level. A key's
    slot is the number of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, Bits(bits)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 1
            at = cls._at(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        turn = np.uint64((level + 1) * int(_GOLDEN) % (1 << 64))
        return (W.mix(keys + turn) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; any slot, or -1, for keys that are not in the set."""
        out, todo, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._at(keys[todo], level, size)
            mine = self.bits[at]
            out[todo[mine]] = self.bits.ones(at[mine])
            todo, start = todo[~mine], start + size
        return out


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write ids, places and index under ``folder``."""
    from tokenizers import Tokenizer

    with open(tokenizer, encoding="utf-8") as source:
        model = source.read()
    wide = max(Tokenizer.from_str(model).get_vocab_size(), end_id + 1) > 1 << 16
    spark, version = docs.sparkSession, hashlib.sha256(model.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(model)  # a vocabulary file of a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        encoder, known = P.byte_level_encoder(Tokenizer.from_str(shared.value)), P.known_pieces(version)
        shard = TaskContext.get().partitionId()
        name = f"ids/{shard:06d}-{uuid.uuid4().hex}.bin"
        system, path = file_system(f"{folder}/{name}")
        system.create_dir(os.path.dirname(path))
        offset, last, copies = 0, None, 0
        with system.open_output_stream(path) as out:
            for batch in W.slices(batches, limit=SLICE_BYTES):
                ids, first = P.encode(batch["text"], encoder, spaced=True, known=known)
                ids = np.insert(ids, first[1:], end_id)
                out.write(ids.astype("<u4" if wide else "<u2").tobytes())
                length, copy = np.diff(first) + 1, []
                for doc_id in batch["doc_id"].to_pylist():
                    last, copies = doc_id, copies + 1 if doc_id == last else 0
                    copy.append(copies)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(copy, pa.int32()), pa.array([shard] * len(copy), pa.int32()),
                     pa.array([name] * len(copy)), pa.array(offset + np.cumsum(length) - length), pa.array(length)],
                    names=["doc_id", "copy", "shard", "file", "offset", "length"])
                offset += int(length.sum())

    ordered = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(W.releasing(encode), "doc_id long, copy int, shard int, file string, offset long, length long"
                       ).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    parts = max(1, -(-places.count() // KEYS_PER_PART))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
    (places.select(part.alias("part"), "doc_id", "copy", "shard", "offset", "length").repartitionById(parts, "part")
     .mapInArrow(W.releasing(_index), "part int, sizes array<long>, bits binary, fingerprints binary, places binary")
     .withColumn("parts", F.lit(parts)).write.parquet(f"{folder}/index"))


_PLACE = np.dtype([("shard", "<i4"), ("offset", "<i8"), ("length", "<i8")])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The perfect hash of one part of the keys, with fingerprints and places in slot order."""
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = {c: np.concatenate([b[c].to_numpy() for b in rows]) for c in rows[0].schema.names}
    keys = key_of(table["doc_id"], table["copy"])
    found = PerfectHash.build(keys)
    slot = found.slots(keys)
    fingerprints, places = np.zeros(len(keys), "<u4"), np.zeros(len(keys), _PLACE)
    fingerprints[slot] = keys >> np.uint64(32)
    for name in _PLACE.names:
        places[name][slot] = table[name]
    bits = found.bits[np.arange(sum(found.sizes))]
    yield pa.RecordBatch.from_arrays(
        [pa.array(table["part"][:1]), pa.array([found.sizes], pa.list_(pa.int64())),
         *[pa.array([x.tobytes()], pa.binary()) for x in (np.packbits(bits), fingerprints, places)]],
        names=["part", "sizes", "bits", "fingerprints", "places"])


def find_places(keys: DataFrame, folder: str) -> DataFrame:
    """Shard, offset and length of each of ``keys`` (``doc_id``, ``copy``) that the index knows."""
    index = keys.sparkSession.read.parquet(f"{folder}/index")
    parts = (index.select("parts").first() or [1])[0]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
    asked = keys.select(part.alias("part"), F.struct("doc_id", "copy").alias("key")).groupBy("part").agg(
        F.collect_list("key").alias("keys"))  # as many as the part holds, KEYS_PER_PART on average

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch["sizes"][row].as_py()
                bits = np.unpackbits(np.frombuffer(batch["bits"][row].as_buffer(), np.uint8), count=sum(sizes))
                own = batch["keys"][row].values
                doc_id, copy = own.field("doc_id").to_numpy(), own.field("copy").to_numpy()
                key = key_of(doc_id, copy)
                slot = PerfectHash(sizes, bits.astype(bool)).slots(key)
                known = slot >= 0
                known &= np.frombuffer(batch["fingerprints"][row].as_buffer(), "<u4")[slot] == key >> np.uint64(32)
                place = np.frombuffer(batch["places"][row].as_buffer(), _PLACE)[slot[known]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id[known]), pa.array(copy[known]), *[pa.array(place[n].copy()) for n in _PLACE.names]],
                    names=["doc_id", "copy", *_PLACE.names])

    return asked.join(index.drop("parts"), "part").mapInArrow(W.releasing(run), "doc_id long, copy int, shard int, offset long, length long")


def read_ids(places: DataFrame, folder: str) -> DataFrame:
    """``places`` with ``start``, the number of ids in all files before, and ``ids`` as 32-bit integers."""
    spark = places.sparkSession
    files = (spark.read.parquet(f"{folder}/places").groupBy("shard", "file").agg(F.sum("length").alias("size"))
             .withColumn("base", F.sum("size").over(Window.orderBy("shard")) - F.col("size")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, ids = batch.slice(at, 1000), []
                for file, size, offset, length in zip(*[part[c].to_pylist() for c in ("file", "size", "offset", "length")],
                                                      strict=True):
                    if file != name:
                        if source:
                            source.close()
                        system, path = file_system(f"{folder}/{file}")
                        name, source = file, system.open_input_file(path)
                        width = source.size() // size
                    raw = source.read_at(length * width, offset * width)
                    ids.append(np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["copy"], pa.array(np.add(part["base"], part["offset"])), part["length"],
                     pa.array(ids, pa.binary())], names=["doc_id", "copy", "start", "length", "ids"])
        if source:
            source.close()

    return (places.join(files, "shard").repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
            .mapInArrow(W.releasing(run), "doc_id long, copy int, start long, length long, ids binary"))


def token_ids(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write ``docs`` as token files and read every document back by its key."""
    write_ids(docs, tokenizer, folder)
    keys = (docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long")).count()
            .select("doc_id", F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("copy")))
    return read_ids(find_places(keys, folder), folder).select(
        "doc_id", "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_file_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token files of ``documents``, read back: position, number and checksum of each document's ids."""
    return token_ids(spark.read.parquet(f"{folder}/documents.parquet"),
                     tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                     run_dir(spark, "token-files"))
