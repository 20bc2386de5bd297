"""Operators over distinct result texts: normalisation, the two classification rules
and where they disagree.

Classification is applied to distinct texts (an aggregation first), so the regular
expressions run once per text rather than once per laboratory row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import results as R


def distinct_texts(visitstandard: DataFrame, col: str = "result", keep_null: bool = False) -> DataFrame:
    texts = visitstandard.select(F.col(col).alias("result")).distinct()
    return texts if keep_null else texts.where(F.col("result").isNotNull())


def normalize_result_text(visitstandard: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The four normalisation stages of each distinct non-NULL text."""
    return distinct_texts(visitstandard).withColumns(R.normalized_columns("result", cfg))


def classify_screening_results(visitstandard: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Token and class of each distinct non-NULL text under the screening rule."""
    return (distinct_texts(visitstandard)
            .withColumn("token", R.screening_token("result", cfg))
            .withColumn("class", R.classify_token("token", cfg)))


def classify_confirmation_results(visitstandard: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Token and class of each distinct text (NULL included) under the confirmation rule."""
    return (distinct_texts(visitstandard, keep_null=True)
            .withColumn("token", R.confirmation_token("result", cfg))
            .withColumn("class", R.classify_token("token", cfg)))


def result_digits_only(visitstandard: DataFrame) -> DataFrame:
    return distinct_texts(visitstandard).withColumn("digits", R.digits_only("result"))


def result_rule_disagreement(visitstandard: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """HCV result texts the two rules classify differently, with their row counts."""
    counts = (visitstandard
              .where(F.col("investigationid").isin(*cfg.hcv_codes) & F.col("result").isNotNull())
              .groupBy("result").agg(F.count(F.lit(1)).alias("n")))
    # Exploding one struct keeps the comparison, and with it both rules, above the aggregation.
    classes = F.struct(R.screening_class("result", cfg).alias("screening_class"),
                       R.confirmation_class("result", cfg).alias("confirmation_class"))
    return (counts.select("result", "n", F.explode(F.array(classes)).alias("c")).select("result", "n", "c.*")
            .where(F.col("screening_class") != F.col("confirmation_class"))
            .select("result", "screening_class", "confirmation_class", "n"))


def na_strings_to_null(visitstandard: DataFrame, values: tuple[str, ...] = ("", "NA"),
                       col: str = "result") -> DataFrame:
    """Turn the exact strings ``values`` of ``col`` into NULL; every row is kept."""
    return visitstandard.withColumn(col, R.null_na_strings(col, values))


def result_completeness(visitstandard: DataFrame, investigation: DataFrame,
                        values: tuple[str, ...] = ("", "NA")) -> DataFrame:
    """Per test code and sample year: rows, rows without result text (NULL, blank-only or
    one of ``values``), rows with a number entered, and the share without text.

    One grouped aggregation with map-side combining; unknown test codes are kept with a
    NULL name so that they show up in the report.
    """
    text = F.trim(F.regexp_replace(F.col("result"), r"(?U)\s+", " "))
    missing = F.col("result").isNull() | text.isin(*values)
    names = investigation.select("investigationid", "name")
    counts = (visitstandard
              .groupBy("investigationid", F.year("startdate").alias("year"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(missing).alias("missing_text"),
                   F.count("result_num").alias("with_number")))
    return (counts.join(names, "investigationid", "left")
            .select("investigationid", "name", "year", "rows", "missing_text", "with_number",
                    F.round(F.col("missing_text") / F.col("rows"), 6).alias("missing_share")))
