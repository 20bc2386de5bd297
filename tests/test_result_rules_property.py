"""The result rules on random texts, against a plain-Python rendering of the same rules.

Texts are drawn from a small alphabet chosen to hit every branch: digits, blanks of
several kinds, commas, points, signs, the unit and genotype markers, and letters of
both scripts. The texts are made up for the test.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.functions import results as R

ALPHABET = list("0123456789 ,.+-()<>/eEbBmMlLpPoOiIuUnNaAsStTdD") + ["\t", " ", " ", "1b", "ml",
                                                                         "IU/ml", "დ", "ა", "პ", "ო", "ზ"]
POSITIVE_MARKERS = ("po", "დად", "პოზ", "+")
PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")


def squish(t: str) -> str:
    return re.sub(r"\s+", " ", t).strip(" ")


def compact(t: str) -> str:
    return re.sub("[ ,]", "", squish(t))


def cleaned(t: str) -> str:
    return compact(t).lower().replace("1b", "")


def screening_token(t: str):
    c = cleaned(t)
    if "ml" in c:
        runs = re.findall("[0-9]+", c)
        return runs[0] if len(runs) == 1 else None
    return compact(t)


def confirmation_token(t: str):
    c = cleaned(t)
    if "ml" in c or re.search("[0-9]", c):
        m = re.search("[0-9]+", c)
        return m.group() if m else None
    return c


def classify(token) -> str:
    if token is None:
        return "Negative"
    if any(m in token for m in POSITIVE_MARKERS):
        return "Pozitive"
    if PLAIN.fullmatch(token) and float(token) > 25:
        return "Pozitive"
    return "Negative"


texts = st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=40, max_size=40))
def test_rules_match_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "result string")
    rows = df.select("result", R.screening_token("result").alias("st"), R.confirmation_token("result").alias("ct"),
                     R.screening_class("result").alias("s"), R.confirmation_class("result").alias("c")).collect()
    for r in rows:
        t = r["result"]
        want = (screening_token(t), confirmation_token(t), classify(screening_token(t)),
                classify(confirmation_token(t)))
        assert (r["st"], r["ct"], r["s"], r["c"]) == want, repr(t)
