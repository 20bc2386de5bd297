"""Spelling variants: words that differ by one character, found by permuterm rotations.

A word is closed with a terminator and rotated. Rotated so that one character comes last, all
words that differ in this character alone share everything before it; a word that lacks the
character is, rotated whole, exactly that shared part. Sorted rotations therefore hold each
word's neighbours side by side, and one scan finds them. Such a run has at most one word for
each character of the alphabet, and one without it, however many words there are.

Defined results for odd rows: NULL and empty texts have no words. Repeated rows count each time.
Other columns are ignored. Without words the results are empty.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST = 6
LEAST = 5  # occurrences
TIMES = 5  # a form is so many times as frequent as its variant
TERMINATOR = "$"  # no character of a word


def words_of(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters with ``shortest`` characters or more, A-Z in lower case."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of ``word`` as ``shared`` and the ``last`` character, '' where none is skipped.

    ``once`` marks one of the characters of a run such as 'ss', as deleting any of them gives
    the same word.
    """
    i, size = F.col("i"), F.length("word")
    before, after = F.substring("word", F.lit(1), i), F.substring("word", i + 1, size)
    own = F.substring("word", i + 1, F.lit(1))
    whole = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("i")).select(
        "word", "n", F.concat(after, F.lit(TERMINATOR), before).alias("shared"), F.lit("").alias("last"), F.lit(True).alias("once"))
    after = F.substring("word", i + 2, size)
    skipped = words.select("word", "n", F.explode(F.sequence(F.lit(0), size - 1)).alias("i")).select(
        "word", "n", F.concat(after, F.lit(TERMINATOR), before).alias("shared"), own.alias("last"),
        (own != F.substring("word", i + 2, F.lit(1))).alias("once"))
    return whole.unionByName(skipped)


def neighbours(words: DataFrame) -> DataFrame:
    """Number of near words and the most frequent of them, for each of ``words`` (``word``, ``n``) that has any.

    Words are near if they differ by exactly one inserted, deleted or replaced character. Of
    equally frequent ones, the first in code-point order is taken.
    """
    run = Window.partitionBy("shared").orderBy("last")
    before, after = run.rowsBetween(Window.unboundedPreceding, -1), run.rowsBetween(1, Window.unboundedFollowing)
    both = Window.partitionBy("shared").orderBy("last").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    other = F.struct((-F.col("n")).alias("n"), "word")  # the least is the most frequent
    whole = F.col("last") == ""
    replaced, longer, shorter = F.when(~whole, other), F.when(~whole & F.col("once"), other), F.when(whole, other)
    sorted_rows = rotations(words).withColumns({
        "rows": F.count("*").over(both),
    }).where("rows > 1").withColumns({
        "replaced": F.least(F.min(replaced).over(before), F.min(replaced).over(after)),
        "longer": F.min(longer).over(after), "n_longer": F.count(longer).over(after),
        "shorter": F.min(shorter).over(before),
        "n_replaced": F.count(replaced).over(both) - 1,
    })
    is_shorter = F.col("once") & F.col("shorter").isNotNull()
    found = sorted_rows.select(
        "word", F.when(whole, F.col("n_longer")).otherwise(F.col("n_replaced") + is_shorter.cast("int")).alias("n_near"),
        F.when(whole, F.col("longer")).otherwise(F.least("replaced", F.when(is_shorter, F.col("shorter")))).alias("best"))
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``words`` (``word``, ``n``) with their near words, their form and its root.

    A word's form is its most frequent near word, if that is at least ``times`` as frequent. The
    root is the end of the chain of forms, and the word itself where it has no form.
    """
    words = materialize(words)
    near = neighbours(words)
    kept = F.col("form_n") >= times * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(kept, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(kept, F.col("form_n")).alias("form_n")))
    # Each step of a chain is `times` as frequent as the one before, so chains are short, and
    # every round doubles the steps taken.
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times)))) if most > 1 else 0):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """``word`` and its number ``n`` of rows, for words of ``shortest`` characters and ``least`` rows or more."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
