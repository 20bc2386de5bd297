"""Quality rules: an isolation forest over rule statistics of each text.

Each text is described by shares (of symbols, capitals, repeated words and so on), so that
long and short texts compare. A forest of random splits is grown on texts labelled good;
texts whose path through it is short are unlike them. How short is too short is calibrated
on all labelled rows.

Defined results for odd rows: a NULL or empty text has no words, fails the base rules and is
not kept. Repeated rows are judged one by one. Without labelled good rows the forest is
grown on all texts; without labelled bad rows it rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import words as W
from cohortlens.llm.sampling import lowest_by_hash
from cohortlens.session import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbols", "capitals", "digits", "punctuation", "word_length", "dup_lines", "repeat_words",
          "distinct_words", "line_words")
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
_KINDS = {
    "symbols": SYMBOLS,
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "punctuation": b"!\"'()+,-./:;=?@[\\]^_`{}~",
}


def _flags(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[np.frombuffer(members, np.uint8)] = 1
    return table


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def statistics(texts: W.Texts) -> dict[str, np.ndarray]:
    """Counts and shares of every text of a batch, by column name."""
    data, offsets = texts
    words = W.spans(texts)
    n_texts = len(offsets) - 1
    n_words = np.diff(words.first)
    # Characters of words: bytes that are neither white space nor inside a UTF-8 character.
    counted = np.ones(256, np.uint8)
    counted[0x80:0xC0] = 0
    chars = _per_text(counted[data], offsets)
    counted[np.frombuffer(W.WHITE_SPACE, np.uint8)] = 0
    word_chars = _per_text(counted[data], offsets)

    lines = W.spans(texts, separators=b"\n")
    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    n_lines, n_dup_lines = np.zeros(n_texts, np.int64), np.zeros(n_texts, np.int64)
    n_repeat, n_distinct = np.zeros(n_texts, np.int64), np.zeros(n_texts, np.int64)
    for i in range(n_texts):
        a, b = lines.first[i], lines.first[i + 1]
        own = lines.key[a:b][has_word[a:b]]
        n_lines[i] = len(own)
        n_dup_lines[i] = len(own) - len(np.unique(own)) if len(own) > 1 else 0
        key = words.key[words.first[i]:words.first[i + 1]]
        n_distinct[i] = len(np.unique(key))
        again = np.flatnonzero(W.repeated(W.windows(key, REPEAT_WINDOW)))
        if len(again):
            covered = np.zeros(len(key), bool)
            for j in range(REPEAT_WINDOW):
                covered[again + j] = True
            n_repeat[i] = covered.sum()

    kinds = {name: _per_text(_flags(members)[data], offsets) for name, members in _KINDS.items()}
    per_char, per_word = np.maximum(chars, 1), np.maximum(n_words, 1)
    out = {"n_words": n_words, "word_chars": word_chars, "n_symbols": kinds["symbols"],
           "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat}
    # Square roots spread small shares out.
    out |= {name: np.sqrt(n / per_char) for name, n in kinds.items()}
    return out | {
        "word_length": np.log1p(word_chars / per_word),
        "dup_lines": np.sqrt(n_dup_lines / np.maximum(n_lines, 1)),
        "repeat_words": np.sqrt(n_repeat / per_word),
        # Long texts repeat more words; the exponent makes the figure comparable.
        "distinct_words": np.log1p(n_distinct) / np.log1p(per_word),
        "line_words": np.log1p(n_words / np.maximum(n_lines, 1)),
    }


def base_failed(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or over a fifth of them in repeated five-word windows."""
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


class Forest(NamedTuple):
    """Trees as complete binary heaps: split column and value of each node, path length of each leaf."""

    column: np.ndarray
    value: np.ndarray
    path: np.ndarray
    usual: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row: near 1 for short paths, 0.5 for usual ones."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for column, value, path in zip(self.column, self.value, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[each, column[node]] >= value[node])
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.usual)


def _expected_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 200,
                subsample: int = 256, depth: int = 10, seed: int = 7) -> Forest:
    """Grow random trees, each on ``subsample`` rows, by splits of the box from ``low`` to ``high``.

    The box spans the values of all texts, so a value that the given rows never take soon
    falls on the empty side of a split, where the path ends.
    """
    random = np.random.default_rng(seed)
    subsample = min(subsample, len(rows))
    size = 2 ** (depth + 1) - 1
    column = np.zeros((trees, size), np.int64)
    value = np.full((trees, size), np.inf)
    path = np.zeros((trees, size))
    varied = np.flatnonzero(high > low)

    def split(tree: int, node: int, own: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> None:
        if level == depth or len(own) < 2 or not len(varied):
            # The rest of the way down leads left, to the leaf that holds the length.
            path[tree, (node + 1) * 2 ** (depth - level) - 1] = level + _expected_path(len(own))
            return
        column[tree, node] = c = random.choice(varied)
        value[tree, node] = v = random.uniform(low[c], high[c])
        right = own[:, c] >= v
        below, above = high.copy(), low.copy()
        below[c] = above[c] = v
        split(tree, 2 * node + 1, own[~right], low, below, level + 1)
        split(tree, 2 * node + 2, own[right], above, high, level + 1)

    for tree in range(trees):
        split(tree, 0, rows[random.choice(len(rows), subsample, replace=False)], low, high, 0)
    return Forest(column, value, path, max(_expected_path(subsample), 1.0), depth)


class QualityModel(NamedTuple):
    forest: Forest | None
    threshold: float

    def rejects(self, stats: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Whether each text is an anomaly, and its score."""
        if self.forest is None:
            return np.zeros(len(stats["n_words"]), bool), np.zeros(len(stats["n_words"]))
        score = self.forest.score(np.column_stack([stats[c] for c in SHARES]))
        return score > self.threshold, score


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the counts and shares of its whole text."""
    schema = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS],
                        *[(c, pa.float64()) for c in SHARES]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            stats = statistics(W.texts_of(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *[pa.array(stats[n]) for n in schema.names[1:]]], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        W.releasing(run), ", ".join(["doc_id bigint", *[f"{c} bigint" for c in COUNTS], *[f"{c} double" for c in SHARES]]))


def fit(stats: DataFrame, labels: DataFrame, sample: int = 20_000, good_weight: float = 5.0,
        bins: int = 2_000) -> QualityModel:
    """Grow the forest and calibrate its threshold.

    The forest is grown on at most ``sample`` rows, those of lowest id hash among the texts
    labelled good (``quality = 1``) that pass the base rules. The threshold weighs the scores
    of all labelled texts, counted in ``bins``: the share of good texts rejected counts
    ``good_weight`` times the share of bad texts kept, and the lowest sum wins.
    """
    passed = stats.where((F.col("n_words") >= MIN_WORDS) & (
        100 * F.col("n_repeat_words") <= MAX_REPEAT_PERCENT * F.col("n_words")))
    labelled = passed.join(labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")),
                           "doc_id")

    def rows(df: DataFrame) -> np.ndarray:
        return lowest_by_hash(df, "doc_id", sample, *SHARES).select(*SHARES).toPandas().to_numpy(np.float64)

    normal = rows(labelled.where("quality = 1"))
    if not len(normal):
        normal = rows(passed)
    if not len(normal):
        return QualityModel(None, 1.0)
    low, high = np.array(passed.approxQuantile(list(SHARES), [0.001, 0.999], 0.0005)).T
    forest = grow_forest(normal, np.minimum(low, normal.min(axis=0)), np.maximum(high, normal.max(axis=0)))
    scored = with_verdict(labelled, QualityModel(forest, 1.0), extra=("quality",))
    counts = (scored.groupBy(F.floor(F.col("anomaly") * bins).alias("bin"))
              .agg(F.sum((F.col("quality") == 1).cast("long")).alias("good"),
                   F.sum((F.col("quality") != 1).cast("long")).alias("bad")).toPandas())
    good, bad = np.zeros(bins + 1), np.zeros(bins + 1)
    good[counts["bin"].to_numpy(int)], bad[counts["bin"].to_numpy(int)] = counts["good"], counts["bad"]
    if not bad.sum():
        return QualityModel(forest, 1.0)
    rejected = 1 - np.cumsum(good) / max(good.sum(), 1)  # with a threshold at the end of each bin
    loss = good_weight * rejected + np.cumsum(bad) / bad.sum()
    return QualityModel(forest, (len(loss) - int(np.argmin(loss[::-1]))) / bins)


def with_verdict(stats: DataFrame, model: QualityModel, extra: tuple[str, ...] = ()) -> DataFrame:
    """Statistics rows with ``base_failed``, ``kept`` and the ``anomaly`` score."""
    shared = stats.sparkSession.sparkContext.broadcast(model)  # a few MB whatever the input
    names = ["doc_id", *COUNTS, *extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {c: batch[c].to_numpy(zero_copy_only=False) for c in (*COUNTS, *SHARES)}
            failed = base_failed(own)
            odd, score = shared.value.rejects(own)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in names], pa.array(failed), pa.array(~failed & ~odd), pa.array(score)],
                names=[*names, "base_failed", "kept", "anomaly"])

    kinds = dict(stats.dtypes)
    return stats.mapInArrow(W.releasing(run), ", ".join(
        [f"{c} {kinds[c]}" for c in names] + ["base_failed boolean", "kept boolean", "anomaly double"]))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes the rules and the forest."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            stats = statistics(W.texts_of(batch["text"]))
            yield batch.filter(pa.array(~base_failed(stats) & ~shared.value.rejects(stats)[0]))

    return docs.mapInArrow(W.releasing(run), docs.schema)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict of every text of ``documents``, calibrated with ``labels``."""
    stats = materialize(rule_statistics(spark.read.parquet(f"{folder}/documents.parquet")))
    return with_verdict(stats, fit(stats, spark.read.parquet(f"{folder}/labels.parquet")))
