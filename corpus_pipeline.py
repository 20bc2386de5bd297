"""Corpus pipeline: from raw documents to a weighted mix of clean texts in token files.

Each stage takes ``(spark, docs, folder)``: the documents its predecessor kept, and the folder
with the tables ``labels`` and ``benchmark``. All but the last return the columns of
``documents``. :func:`run` writes each stage's result to the shared folder and reads it back,
so a lost executor costs one stage's work at most.

Defined results for odd rows: the quality rules reject NULL and empty texts. Rows without
``doc_id`` pass all stages but the last, which has no key for them and leaves them out. Repeated
rows are near duplicates of each other, so one of them stays. Further columns of ``docs``, whatever
their names, travel unchanged. Without documents every stage returns an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontaminate, jaccard, mixing, quality, token_files
from cohortlens.session import materialize, run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    stats = materialize(quality.rule_statistics(docs))
    return quality.keep_good(docs, quality.fit(stats, spark.read.parquet(f"{folder}/labels.parquet")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that of lowest id; rows without an id come last.

    Rows are told apart by id and text together. Rows without words form no group, and all stay.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", F.lit("text"), "text").alias("row_key"), "doc_id", "text")
    groups = materialize(jaccard.jaccard_groups(keyed.select(F.col("row_key").alias("doc_id"), "text")).where("n_shingles > 0")
                         .groupBy(F.col("doc_id").alias("row_key"), "component_id").agg(F.count("*").alias("n")))
    several = groups.groupBy("component_id").agg(F.sum("n").alias("rows")).where("rows > 1").select("component_id")
    ids = keyed.select("row_key", "doc_id").distinct()
    grouped = materialize(groups.join(several, "component_id").join(ids, "row_key"))
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")).alias("first"))
    repeated = grouped.join(first.select("first.row_key"), "row_key", "left_semi").where("n > 1").select("row_key")
    others = grouped.join(first.select("first.row_key"), "row_key", "left_anti").select("row_key")
    once = keyed.join(others.union(repeated), "row_key", "left_anti")
    return once.unionByName(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])).select("row.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return each document's place and checksum, read back by key."""
    return token_files.token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                                 run_dir(spark, "token-files"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix_sources),
    ("token-ID output", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
