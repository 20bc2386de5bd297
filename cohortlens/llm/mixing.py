"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight (the method of
Efraimidis and Spirakis): in ascending order of the keys, good documents tend to come first.
A source whose target exceeds its size is taken whole as often as it fits. The remainder is
the run of lowest keys whose sizes add up to it. One row per source decides this and is sent
to all tasks, so texts are not shuffled; only above :data:`SENT_SOURCES` sources are they.

Defined results for odd rows: a NULL text has size 0. Documents without a source form one
more source, the last. Repeated rows share their key, so they are taken together. A source
of size 0 has target 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
MOST_EPOCHS = 3
SENT_SOURCES = 100_000  # rows of the plan sent to every task
BUCKETS = 1 << 16  # ranges of keys summed before they are ordered
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>!"


def size_of(text: str | Column = "text") -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: str = "text") -> Column:
    """Sampling weight between 0.01 and 1: the share of characters that are no symbols, squared."""
    plain = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(plain * plain, F.lit(0.0)), F.lit(0.01))


def with_keys(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``size`` and ``draw``, the sampling key with its tie-breakers."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return docs.withColumn("size", size_of()).withColumn(
        "draw", F.struct((-F.log(uniform) / quality_weight()).alias("key"), F.coalesce("doc_id", F.lit(-1)).alias("id"), "size"))


def targets(keyed: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: ``source_size`` and ``target``.

    The targets share the total size by weight, none above ``most`` times its source. The
    excess goes to the others by weight. All that stay below have ``level`` times their
    weight, and those that reach their limit have the lowest limits per weight, so
    running sums in that order find the level.
    """
    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(full), F.lit(0))
             ) / F.sum("weight").over(rest)
    ranked = sources.withColumn("level", level)
    fits = F.when(most * F.col("source_size") / F.col("weight") >= F.col("level"), F.col("level"))
    return (ranked.withColumn("level", F.first(fits, ignorenulls=True).over(everything))
            .select("source", "source_size", F.least(most * F.col("source_size").cast("double"),
                                                     F.col("level") * F.col("weight")).alias("target")))


def mixing_plan(keyed: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Per source: size, target, whole ``epochs`` and ``last``, the highest draw of the part taken once more.

    Keys are summed by range first, so that no task orders a whole source.
    """
    small = materialize(keyed.select("source", "size", "draw"))
    plan = materialize(targets(small, weights, most).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("part", F.col("target") - F.col("epochs") * F.col("source_size")))
    small = small.withColumn("bucket", F.floor((1 - F.exp(-F.col("draw.key"))) * BUCKETS))
    sums = small.groupBy("source", "bucket").agg(F.sum("size").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("source").orderBy("bucket")) - F.col("sum")
    sums = sums.withColumn("before", before)
    sums = sums.join(plan.select(F.col("source").alias("s"), "part"), F.col("source").eqNullSafe(F.col("s"))).where(
        "part > 0 and before <= part").select("s", F.col("bucket").alias("b"), "before", "part")
    own = small.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    within = F.sum("size").over(Window.partitionBy("s", "b").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0))
    # The last document comes in if that brings the sum closer to the target.
    last = (own.withColumn("middle", F.col("before") + within - F.col("size") / 2).where("middle <= part")
            .groupBy("s").agg(F.max("draw").alias("last")))
    return plan.join(last, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "epochs", "last")


def with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``keyed`` with its source's figures and ``copies``, how often the mix takes the document."""
    again = F.coalesce((F.col("draw") <= F.col("last")).cast("int"), F.lit(0))
    plan = materialize(plan.withColumnRenamed("source", "of_source"))
    if plan.count() <= SENT_SOURCES:
        plan = F.broadcast(plan)
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", (F.col("epochs") + again).cast("int")).drop("of_source", "epochs", "last"))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, all columns unchanged."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text")
    keyed = with_keys(keyed).drop("text", "doc_id")
    return (with_copies(keyed, mixing_plan(keyed)).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of ``documents`` the mix takes, beside its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    keyed = materialize(with_keys(docs).drop("text"))
    return with_copies(keyed, mixing_plan(keyed)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
