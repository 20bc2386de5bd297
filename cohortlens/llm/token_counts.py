"""Token counts with a digest cache: a text that was counted before is never encoded again.

The cache is a Parquet table of (content digest, tokenizer digest, number of tokens). Texts
are reduced to digests, which are joined to the cache. One text of each digest that is missing
is encoded, and the new counts are appended. Content is normalised only where the count cannot
change: NULL counts as an empty text.

Defined results for odd rows: NULL and empty texts have no tokens. Repeated rows return one
row each. Two runs that fill a cache at once may add equal rows, which do no harm.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import pieces as P
from cohortlens.llm import words as W
from cohortlens.session import materialize, run_dir

CACHE = "content string, tokenizer string, n_tokens long"
SLICE_BYTES = 16 << 20
LIMIT = 4096  # tokens of a context window
# A piece cannot stand alone where white space or an invisible character meets a space, nor
# beside the model's own sign for a space.
UNSAFE = r"^ | $|▁| [\x09-\x0D\x{85}\p{Z}\p{Cc}\p{Cf}\p{M}]"


def _encode(texts: DataFrame, model: bytes) -> DataFrame:
    """Number of tokens of each row's ``text``, beside its ``content`` digest."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # a vocabulary file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=shared.value)
        for batch in W.slices(batches, limit=SLICE_BYTES):
            _, first = P.encode(batch["text"], lambda x: P.flat_ids(encoder.encode(x.to_pylist(), num_threads=1)),
                                spaced=False, unsafe=UNSAFE)
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(np.diff(first))], names=["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(run, "content string, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of ``docs``, through the cache in folder ``cache``.

    ``tokenizer`` is a sentencepiece model file. Counts under another model have another
    tokenizer digest and stay apart.
    """
    with open(tokenizer, "rb") as source:
        model = source.read()
    version = hashlib.sha256(model).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)  # so that it can be read
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.coalesce("text", F.lit("")).alias("text")
                        ).withColumn("content", F.sha2("text", 256))
    digests = materialize(texts.select("doc_id", "id", "content", F.octet_length("text").cast("long").alias("n_bytes")))

    def known() -> DataFrame:
        return spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version).groupBy("content").agg(
            F.first("n_tokens").alias("n_tokens"))

    missing = digests.join(known(), "content", "left_anti").groupBy("content").agg(F.min("id").alias("id"))
    # Ids are looked up first, so that copies of a missing text are not brought together.
    chosen = texts.join(missing.hint("shuffle_hash"), ["id", "content"], "left_semi")
    (_encode(chosen, model).withColumn("tokenizer", F.lit(version)).select("content", "tokenizer", "n_tokens")
     .write.mode("append").parquet(cache))
    return digests.join(known(), "content").select("doc_id", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Tokens of every text of ``documents``, and whether they exceed a context window.

    Without a ``cache`` folder, the counts start from a new one in the shared folder.
    """
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                           tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
                           cache or run_dir(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
