"""New infections and deaths over the time that patients are followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, POSITIVE, StudyConfig
from cohortlens.functions import results as R
from cohortlens.operators.extracts import date_literal

DAYS_PER_YEAR = 365.25


def tested_spans(labs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """First, last and first positive day of each patient's HCV tests with result text before the cutoff."""
    tests = labs.where(F.col("id").isNotNull() & F.col("rslttxt").isNotNull() & F.col("vid").isin(*cfg.hcv_codes)
                       & (F.col("labdate") < date_literal(cfg.cutoff)))
    positive = R.screening_class("rslttxt", cfg) == POSITIVE
    return tests.groupBy("id").agg(F.min("labdate").alias("first_day"), F.max("labdate").alias("last_day"),
                                   F.min(F.when(positive, F.col("labdate"))).alias("positive_day"))


def _rate(events: str, cfg: StudyConfig) -> Column:
    return F.when(F.col("person_years") > 0, F.col(events) / F.col("person_years") * cfg.rate_per)


def infections_by_year(spans: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """New infections per person-years at risk in each calendar year, from :func:`tested_spans`.

    Patients whose first test day is positive are left out. The others are at risk from that day
    up to the day before their first positive test, or else before their last test.
    """
    at_risk = spans.where("positive_day is null or positive_day > first_day").withColumn("end", F.coalesce("positive_day", "last_day"))
    years = at_risk.withColumn("year", F.explode(F.sequence(F.year("first_day"), F.year("end"))))
    start, stop = (F.make_date(F.col("year") + k, F.lit(1), F.lit(1)) for k in (0, 1))
    years = years.withColumns({"days": F.datediff(F.least("end", stop), F.greatest("first_day", start)),
                               "infected": F.coalesce(F.year("positive_day") == F.col("year"), F.lit(False))})
    out = years.where("days > 0 or infected").groupBy("year").agg(
        F.count("*").alias("patients"), F.count_if("infected").alias("infections"), (F.sum("days") / DAYS_PER_YEAR).alias("person_years"))
    return out.withColumn("incidence_rate", _rate("infections", cfg))


def mortality_by_status(spans: DataFrame, deaths: DataFrame, cures: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Deaths per person-years while patients were HCV negative, positive and cured.

    ``spans`` comes from :func:`tested_spans`; ``deaths`` has ``id`` and ``lddate``, ``cures`` has ``id``
    and ``SVR12_date``. Patients are followed from their first test to death or the cutoff. Each
    day has one status: cured from the cure on, before that positive from the first positive test on.
    """
    cutoff = date_literal(cfg.cutoff)
    rows = spans.join(deaths, "id", "left").join(cures, "id", "left").withColumn("died", F.coalesce(F.col("lddate") < cutoff, F.lit(False)))
    rows = rows.withColumn("end", F.when(F.col("died"), F.col("lddate")).otherwise(cutoff)).where("end >= first_day")
    # Follow-up is cut where the patient turns positive and where the cure comes.
    rows = rows.withColumn("cured_from", F.greatest("first_day", F.least("SVR12_date", "end")))
    rows = rows.withColumn("positive_from", F.least("positive_day", "cured_from"))
    at_end = (F.when(F.col("SVR12_date") <= F.col("end"), "cured").when(F.col("positive_day") <= F.col("end"), "positive").otherwise("negative"))
    parts = [("negative", "first_day", "positive_from"), ("positive", "positive_from", "cured_from"), ("cured", "cured_from", "end")]
    spells = rows.withColumn("at_end", at_end).select("died", "at_end", F.inline(F.array(*[
        F.struct(F.lit(status).alias("status"), F.datediff(b, a).alias("days")) for status, a, b in parts])))
    spells = spells.withColumn("death", F.col("died") & (F.col("status") == F.col("at_end"))).where("days > 0 or death")
    out = spells.groupBy("status").agg(F.count("*").alias("patients"), F.count_if("death").alias("deaths"),
                                       (F.sum("days") / DAYS_PER_YEAR).alias("person_years"))
    return out.withColumn("death_rate", _rate("deaths", cfg))
