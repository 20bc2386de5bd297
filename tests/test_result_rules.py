"""The two result-text rules on hand-made texts, including odd spellings."""

from __future__ import annotations

import pytest

from cohortlens.functions import results as R

# (text, screening class, confirmation class); texts are made up for the test.
CASES = [
    ("positive", "Pozitive", "Pozitive"),
    ("Positive", "Negative", "Pozitive"),       # the screening rule keeps case
    ("POSITIVE", "Negative", "Pozitive"),
    ("(+)", "Pozitive", "Pozitive"),
    ("3+", "Pozitive", "Negative"),             # confirmation reads the number 3
    ("540000 IU/ml", "Pozitive", "Pozitive"),
    ("1,200 IU/mL", "Pozitive", "Pozitive"),    # comma and blank removed
    ("1b 540000 IU/ml", "Pozitive", "Pozitive"),  # genotype marker removed
    ("<15 IU/ml", "Negative", "Negative"),
    ("1.2E+5 IU/ml", "Negative", "Negative"),   # three digit runs; first run is 1
    ("540 000 ME/ml", "Pozitive", "Pozitive"),  # no-break blank inside the number
    ("  30 ", "Pozitive", "Pozitive"),
    ("30d", "Negative", "Pozitive"),            # not a plain number; first run 30
    ("25", "Negative", "Negative"),             # the threshold itself is not above it
    ("NaN", "Negative", "Negative"),
    ("not detected", "Negative", "Negative"),
    ("TND", "Negative", "Negative"),
    ("NA", "Negative", "Negative"),
    ("", "Negative", "Negative"),
    ("დადებითი", "Pozitive", "Pozitive"),
    ("უარყოფითი", "Negative", "Negative"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES] + [(None,)], "result string")
    rows = df.select("result", R.screening_class("result").alias("s"),
                     R.confirmation_class("result").alias("c")).collect()
    return {r["result"]: (r["s"], r["c"]) for r in rows}


@pytest.mark.parametrize("text,screening,confirmation", CASES)
def test_classes(classified, text, screening, confirmation):
    assert classified[text] == (screening, confirmation)


def test_null_text_is_negative_under_both_rules(classified):
    assert classified[None] == ("Negative", "Negative")


def test_normalisation_stages(spark):
    df = spark.createDataFrame([(" 1b\t1,200 IU/mL ",)], "result string")
    row = df.select(*[c.alias(n) for n, c in R.normalized_columns("result").items()]).first()
    assert row["squished"] == "1b 1,200 IU/mL"
    assert row["compact"] == "1b1200IU/mL"
    assert row["lowered"] == "1b1200iu/ml"
    assert row["cleaned"] == "1200iu/ml"


def test_digits_and_na_strings(spark):
    df = spark.createDataFrame([("a1b2 3",), ("NA",), ("",), ("na",), (None,)], "result string")
    rows = df.select(R.digits_only("result").alias("d"), R.null_na_strings("result").alias("n")).collect()
    assert [r["d"] for r in rows] == ["123", "", "", "", None]
    assert [r["n"] for r in rows] == ["a1b2 3", None, None, "na", None]


def test_rules_stay_inside_the_jvm(spark):
    df = spark.createDataFrame([("x",)], "result string").select(R.confirmation_class("result"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


# (text, screening token, confirmation token): hand-worked tokens, made up for the test.
TOKENS = [
    ("( + )", "(+)", "(+)"),
    ("3+", "3+", "3"),
    ("25.5", "25.5", "25"),
    ("12,5", "125", "125"),
    ("1,200 000 IU/mL", "1200000", "1200000"),
    ("1b 540000", "1b540000", "540000"),
    ("3a 540000 IU/ml", None, "3"),
    ("1.2E+5 IU/ml", None, "1"),
    ("1.2E5", "1.2E5", "1"),
    ("<50 IU/ml", "50", "50"),
    ("positive IU/ml", None, None),
    ("not reported", "notreported", "notreported"),
    ("Detected", "Detected", "detected"),
    ("პოზიტიური", "პოზიტიური", "პოზიტიური"),
]
# Expected classes of the same texts: (screening, confirmation).
TOKEN_CLASSES = {
    "( + )": ("Pozitive", "Pozitive"), "3+": ("Pozitive", "Negative"), "25.5": ("Pozitive", "Negative"),
    "12,5": ("Pozitive", "Pozitive"), "1,200 000 IU/mL": ("Pozitive", "Pozitive"),
    "1b 540000": ("Negative", "Pozitive"), "3a 540000 IU/ml": ("Negative", "Negative"),
    "1.2E+5 IU/ml": ("Negative", "Negative"), "1.2E5": ("Pozitive", "Negative"),
    "<50 IU/ml": ("Pozitive", "Pozitive"), "positive IU/ml": ("Negative", "Negative"),
    "not reported": ("Pozitive", "Pozitive"), "Detected": ("Negative", "Negative"),
    "პოზიტიური": ("Pozitive", "Pozitive"),
}


@pytest.fixture(scope="module")
def tokens(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKENS], "result string")
    rows = df.select("result", R.screening_token("result").alias("st"), R.confirmation_token("result").alias("ct"),
                     R.screening_class("result").alias("s"), R.confirmation_class("result").alias("c")).collect()
    return {r["result"]: r for r in rows}


@pytest.mark.parametrize("text,screening,confirmation", TOKENS)
def test_tokens_and_classes(tokens, text, screening, confirmation):
    row = tokens[text]
    assert (row["st"], row["ct"]) == (screening, confirmation)
    assert (row["s"], row["c"]) == TOKEN_CLASSES[text]
