"""Licence scans: a trained paragraph classifier, confirmed by comparison with templates.

A logistic regression over hashed words and word pairs names the licence family of each
paragraph (line). It is trained here, on notices made from the templates below and on a bounded
sample of ordinary paragraphs. One part of the examples is held out to calibrate its
probabilities. A paragraph that looks like a licence but fits no family with enough certainty is
reported as unknown. A named family is confirmed when the paragraph holds most of the word pairs
of one of its templates, those that no other family has among them, and no word that turns the
licence into another one, such as "Affero" or "ShareAlike". Notices may be wrapped: a line that looks like a licence but is not
confirmed by itself is also judged together with the lines around it, up to the next blank line.

Defined results for odd rows: NULL and empty texts have no paragraphs; lines without a word
are not counted. Repeated rows are scanned one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import words as W
from cohortlens.llm.sampling import lowest_by_hash

# Wording of common licence notices, by family. {v} stands for a version.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache": (
        "Licensed under the Apache License, Version {v}.",
        "Licensed under the Apache License, Version {v} (the License); you may not use this file except in "
        "compliance with the License.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version {v}.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version {v}.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version {v}.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, version {v}.",
        "Licensed under the Mozilla Public License, version {v}.",
    ),
    "CC BY": (
        "Licensed under CC BY {v}.",
        "This work is licensed under a Creative Commons Attribution {v} International License.",
    ),
    "CC BY-NC": (
        "Licensed under CC BY-NC {v}.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial {v} International License.",
    ),
    "CC BY-SA": (
        "Licensed under CC BY-SA {v}.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike {v} International License.",
    ),
}
# Identifiers of the SPDX licence list, by family.
IDENTIFIERS = {
    "MIT": ("MIT",), "Apache": ("Apache-2.0",), "BSD": ("BSD-2-Clause", "BSD-3-Clause"), "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"), "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"), "MPL": ("MPL-2.0",),
    "CC BY": ("CC-BY-4.0",), "CC BY-NC": ("CC-BY-NC-4.0",), "CC BY-SA": ("CC-BY-SA-4.0",),
}
NOTICES = {family: (*own, *(f"SPDX-License-Identifier: {x}" for x in IDENTIFIERS[family])) for family, own in TEMPLATES.items()}
# Words and word pairs that turn a licence into another one.
TURNING = ("affero", "lesser", "noncommercial", "sharealike", "noderivatives", "noderivs", "by nc", "by sa", "by nd", "nc sa", "nc nd")
# A paragraph without any of these words is not reported as an unknown licence.
LICENCE_WORDS = ("license", "licence", "licensed", "licenced", "licenses", "licences", "copyright", "reserved", "redistribute", "redistribution",
                 "permission")
VERSIONS = ("1.0", "2.0", "2.1", "3", "3.0", "4.0")
# Licence wording of no known family.
OTHER_NOTICES = (
    "All rights reserved.", "Licensed under the terms in the license file.", "Copyright by the authors.",
    "This software is licensed under a proprietary license.", "Released under its own license.",
    "Use of this work is subject to the license agreement.", "You may not redistribute this work without permission.",
)
FAMILIES = (*TEMPLATES, "unknown", "none")
UNKNOWN, NONE = len(TEMPLATES), len(TEMPLATES) + 1
FEATURES = 1 << 15
WRAPPED = 2 * max(len(t.split()) for own in NOTICES.values() for t in own)  # most words of a wrapped notice
EXAMPLE = 1000  # most characters of a paragraph used in training
MOST_NONE = 0.1  # chance of being ordinary text up to which a paragraph is reported


class Features(NamedTuple):
    """Hashed words and word pairs; those of paragraph ``i`` are at ``first[i]:first[i + 1]``."""

    column: np.ndarray
    first: np.ndarray


def features(words: W.Spans, first: np.ndarray) -> Features:
    """Features of the paragraphs whose words start at ``first``."""
    one = words.key
    two = W.mix(one + np.roll(one, -1) * np.uint64(3))
    columns = np.column_stack([one, two]) % np.uint64(FEATURES)
    ends = first[1:][np.diff(first) > 0] - 1
    columns[ends, 1] = columns[ends, 0]  # the last word has no successor
    return Features(columns.astype(np.int32).ravel(), 2 * first)


def _sums(weights: np.ndarray, own: Features) -> np.ndarray:
    """Mean weight of each paragraph's features, by family; paragraphs must have a word."""
    return np.add.reduceat(weights[own.column], own.first[:-1], axis=0) / np.sqrt(np.diff(own.first))[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def keys_of(phrases: tuple[str, ...]) -> np.ndarray:
    """Keys of single words and of word pairs, as :func:`_all_keys` gives them."""
    out = []
    for phrase in phrases:
        key = W.spans(W.texts_of(pa.array([phrase])), W.NOT_ALPHANUMERIC, lower=True).key
        out.append(key if len(key) == 1 else _pairs(key))
    return np.concatenate(out)


@cache
def turning_keys() -> np.ndarray:
    return keys_of(TURNING)


def _pairs(key: np.ndarray) -> np.ndarray:
    return W.mix(key[:-1] + key[1:] * np.uint64(3))


def _all_keys(key: np.ndarray) -> np.ndarray:
    return np.concatenate([key, _pairs(key)])


class Template(NamedTuple):
    """Word pairs of a notice, those that no other family has, and its turning words."""

    family: int
    pairs: np.ndarray
    own: np.ndarray
    turning: np.ndarray


def templates() -> list[Template]:
    turning, found = turning_keys(), []
    for family, notices in enumerate(NOTICES.values()):
        for text in notices:
            key = W.spans(W.texts_of(pa.array([text.replace("{v}", "")])), W.NOT_ALPHANUMERIC, lower=True).key
            found.append((family, np.unique(_pairs(key)), np.intersect1d(_all_keys(key), turning)))
    return [Template(f, pairs, np.setdiff1d(pairs, np.concatenate([p for g, p, _ in found if g != f])), turns) for f, pairs, turns in found]


class LicenceModel(NamedTuple):
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    least: float  # probability below which a family is not named
    templates: list[Template]

    def probabilities(self, own: Features) -> np.ndarray:
        return _softmax(self.sharpness * (_sums(self.weights, own) + self.bias))

    def agreement(self, family: int, key: np.ndarray) -> float:
        """Largest share of a template's word pairs among the words ``key`` of a paragraph.

        It is 0 where half of the pairs that only this family has are missing, or where a turning
        word stands that the template lacks.
        """
        pairs, turning = _pairs(key), np.intersect1d(_all_keys(key), turning_keys())
        return max((float(np.isin(t.pairs, pairs).mean()) for t in self.templates if t.family == family
                    and (not len(t.own) or np.isin(t.own, pairs).mean() >= 0.5) and np.isin(turning, t.turning).all()), default=0.0)


class Notice(NamedTuple):
    """Lines ``start`` to ``end`` (inclusive) that state a licence; those of most agreement and fewest lines come last."""

    agreement: float
    lines: int  # below zero
    start: int
    end: int
    family: int
    probability: float


def wrapped_notice(model: LicenceModel, words: W.Spans, first: np.ndarray, line: int, low: int, high: int, agreement: float) -> Notice | None:
    """The best confirmed notice of several lines around ``line``, none below ``low`` or from ``high`` on."""
    found = []
    for a in range(line, low - 1, -1):
        if first[line + 1] - first[a] > WRAPPED:
            break
        for b in range(max(line, a + 1), high):
            if first[b + 1] - first[a] > WRAPPED:
                break
            key = words.key[first[a]:first[b + 1]]
            own = features(words._replace(key=key), np.array([0, len(key)]))
            chance = model.probabilities(own)[0]
            family = int(chance[:NONE].argmax())
            if family != UNKNOWN and chance[NONE] < MOST_NONE and chance[family] >= model.least:
                found.append(Notice(model.agreement(family, key), a - b, a, b, family, float(chance[family])))
    return max((x for x in found if x.agreement >= agreement), default=None)


def _examples(texts: list[str]) -> Features:
    words = W.spans(W.texts_of(pa.array(texts)), W.NOT_ALPHANUMERIC, lower=True)
    return features(words, words.first)


def train(ordinary: list[str], steps: int = 150, seed: int = 5) -> LicenceModel:
    """Train on notices set among ``ordinary`` paragraphs, and calibrate on a fifth held out."""
    random = np.random.default_rng(seed)
    ordinary = [x for x in ordinary if any(c.isalnum() for c in x)] or ["text"]
    texts, family = list(ordinary), [NONE] * len(ordinary)
    notices = [(t.replace("{v}", v), f) for f, own in enumerate(NOTICES.values()) for t in own for v in VERSIONS]
    for text, f in [*notices * 4, *((t, UNKNOWN) for t in OTHER_NOTICES * 20)]:
        around = random.choice(ordinary).split()[:random.integers(0, 12)]  # notices also stand within other text
        texts.append(" ".join([*around, text] if random.random() < 0.5 else [text, *around]))
        family.append(f)
    family, held = np.array(family), random.random(len(texts)) < 0.2
    fit, check = (_examples([t for t, h in zip(texts, held, strict=True) if h == part]) for part in (False, True))
    truth = np.eye(len(FAMILIES))[family[~held]]
    share = truth / truth.sum(axis=0).clip(1) * len(truth) / len(FAMILIES)  # every family weighs the same
    weights, bias = np.zeros((FEATURES, len(FAMILIES))), np.zeros(len(FAMILIES))
    owner = np.repeat(np.arange(len(truth)), np.diff(fit.first))
    scale = 1 / np.sqrt(np.diff(fit.first))
    for _ in range(steps):
        error = (_softmax(_sums(weights, fit) + bias) - truth) * share.sum(axis=1, keepdims=True)
        for f in range(len(FAMILIES)):
            slope = np.bincount(fit.column, (error[:, f] * scale)[owner], FEATURES)
            weights[:, f] -= 20 * (slope / len(truth) + 1e-6 * weights[:, f])
        bias -= error.mean(axis=0)
    raw, truth = _sums(weights, check) + bias, family[held]

    def loss(sharpness: float) -> float:
        return -np.log(_softmax(sharpness * raw)[np.arange(len(truth)), truth].clip(1e-12)).mean()

    sharpness = min((0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0), key=loss)
    chance = _softmax(sharpness * raw)
    named = chance.argmax(axis=1)
    wrong = (named != truth) & (named < UNKNOWN)
    least = max(0.5, float(chance.max(axis=1)[wrong].max(initial=0)))
    return LicenceModel(weights.astype(np.float32), bias.astype(np.float32), sharpness, min(least, 0.99), templates())


def sample_paragraphs(docs: DataFrame, sample: int = 2_000) -> list[str]:
    """Ordinary paragraphs: one from each of at most ``sample`` documents, those of lowest id hash.

    It is any of the document's paragraphs of at most :data:`EXAMPLE` characters; paragraphs with
    words of licences are left out.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: (F.length(F.trim(x)) > 0) & (F.length(x) <= EXAMPLE)
                     & ~F.lower(x).rlike("licen[cs]|copyright|rights reserved|redistribut"))
    few = lowest_by_hash(docs.where("text is not null").select("doc_id", "text"), "doc_id", 2 * sample, "text").select(lines.alias("lines"), "doc_id")
    few = few.where("size(lines) > 0").select(F.get("lines", F.pmod(F.xxhash64("doc_id"), F.size("lines")).cast("int")).alias("line"))
    return [row["line"] for row in few.limit(sample).collect()]


def find_licences(docs: DataFrame, model: LicenceModel, agreement: float = 0.6) -> DataFrame:
    """Per document: ``n_paragraphs`` and ``licences``, its paragraphs that state a licence.

    ``line`` is the first line of a notice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights a family
    kind = pa.struct([("line", pa.int64()), ("family", pa.string()), ("probability", pa.float64()),
                      ("confirmed", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, licence_words = shared.value, keys_of(LICENCE_WORDS)
        for batch in W.slices(batches):
            texts = W.texts_of(batch["text"])
            words = W.spans(texts, W.NOT_ALPHANUMERIC, lower=True)
            breaks = np.flatnonzero(texts.data == 10)
            starts = np.union1d(texts.offsets, breaks)
            first = np.unique(np.searchsorted(words.start, starts))  # lines without a word fall away
            owner = np.searchsorted(words.first, first[:-1], "right") - 1
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            if len(first) > 1:
                own = features(words, first)
                chance = known.probabilities(own)
                number = np.searchsorted(breaks, words.start[first[:-1]])
                blank = np.flatnonzero((np.diff(number) != 1) | (np.diff(owner) != 0)) + 1  # no wrapped notice goes on here
                number = number - np.searchsorted(breaks, texts.offsets[owner])
                taken = 0  # lines before this one are part of a notice
                for i in np.flatnonzero(chance[:, NONE] < MOST_NONE).tolist():
                    if i < taken:
                        continue
                    family = int(chance[i, :NONE].argmax())
                    key = words.key[first[i]:first[i + 1]]
                    sure = family != UNKNOWN and chance[i, family] >= known.least
                    line, probability = i, float(chance[i, family])
                    confirmed = bool(sure and known.agreement(family, key) >= agreement)
                    if not confirmed:
                        at = int(np.searchsorted(blank, i, "right"))
                        low, high = int(blank[at - 1]) if at else 0, int(blank[at]) if at < len(blank) else len(owner)
                        notice = wrapped_notice(known, words, first, i, max(low, taken), high, agreement)
                        if notice:
                            line, family, probability, sure, confirmed = notice.start, notice.family, notice.probability, True, True
                            taken = notice.end + 1
                    taken = max(taken, i + 1) if confirmed else taken
                    if not confirmed and not np.isin(key, licence_words).any():
                        continue
                    if not confirmed:  # the wording fits no template of the family
                        sure = False
                    found[owner[i]].append({
                        "line": int(number[line]), "family": FAMILIES[family if sure else UNKNOWN],
                        "probability": probability, "confirmed": confirmed})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(np.bincount(owner, minlength=batch.num_rows)),
                 pa.array(found, pa.list_(kind))], names=["doc_id", "n_paragraphs", "licences"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_paragraphs long, "
             "licences array<struct<line: long, family: string, probability: double, confirmed: boolean>>")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families stated in each of ``documents``: all findings, and the confirmed families."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    confirmed = F.transform(F.filter("licences", lambda x: x["confirmed"]), lambda x: x["family"])
    return find_licences(docs, train(sample_paragraphs(docs))).withColumn(
        "families", F.array_sort(F.array_distinct(confirmed)))
