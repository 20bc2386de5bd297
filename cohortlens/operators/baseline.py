"""What was known of cured patients at cure, and the study's table of characteristics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, POSITIVE, StudyConfig
from cohortlens.operators.extracts import dispensing_history

BASELINE_COLUMNS = ("id", "SVR12_date", "cd4", "cd4_date", "hiv_vl", "hiv_vl_text", "hiv_vl_date", "regimen", "regimen_date")
CATEGORIES = ("sex", "trrt", "agegrl", "HCVtrt_Final", "regimen")
MEASURES = ("age", "followup_time_years", "cd4")


def baseline_at_cure(cured: DataFrame, patient: DataFrame, visit: DataFrame, visitstandard: DataFrame,
                     investigation: DataFrame, arvpatient: DataFrame, code: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Latest CD4 count, HIV viral load and antiretroviral regimen on or before ``SVR12_date``.

    ``cured`` has one row per patient (``id``, ``SVR12_date``), and each keeps its row. The date
    travels to the patient's visits, so results are compared with it where they are read, and
    each task reduces them to one candidate per patient before they are moved again.
    """
    dated = patient.join(cured.select(F.col("id").alias("regnum"), "SVR12_date"), "regnum")
    owners = visit.select("visitid", "patientid").join(dated.select("patientid", F.col("regnum").alias("id"), "SVR12_date"), "patientid")
    day = F.to_date("startdate")
    labs = (visitstandard.where(F.col("investigationid").isin(cfg.cd4_code, cfg.hiv_load_code))
            .join(investigation.select("investigationid"), "investigationid", "left_semi")
            .join(owners, "visitid").where(day <= F.col("SVR12_date")))
    count = (F.col("investigationid") == cfg.cd4_code) & F.col("result_num").isNotNull()
    last = labs.groupBy("id").agg(
        F.max(F.when(count, F.struct(day.alias("date"), F.col("result_num").alias("value")))).alias("c"),
        F.max(F.when(F.col("investigationid") == cfg.hiv_load_code, F.struct(
            day.alias("date"), F.col("result_num").alias("value"), F.col("result").alias("text")))).alias("v"))
    drugs = (dispensing_history(dated, arvpatient, code).join(cured.select("id", "SVR12_date"), "id")
             .where("arvgdate <= SVR12_date").groupBy("id").agg(F.max(F.struct("arvgdate", "arvcrdate", "comb")).alias("r")))
    return cured.select("id", "SVR12_date").join(last, "id", "left").join(drugs, "id", "left").select(
        "id", "SVR12_date", F.col("c.value").alias("cd4"), F.col("c.date").alias("cd4_date"), F.col("v.value").alias("hiv_vl"),
        F.col("v.text").alias("hiv_vl_text"), F.col("v.date").alias("hiv_vl_date"), F.col("r.comb").alias("regimen"),
        F.col("r.arvgdate").alias("regimen_date"))


def characteristics(patients: DataFrame, categories: tuple[str, ...] = CATEGORIES, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Categories and quartiles of all ``patients``, of the reinfected and of the others, in one pass.

    Categories give one row per value, NULL included, with its share of the population in
    percent. Measures give one row with the number of patients that have a value, their share,
    and the quartiles.
    """
    again = F.coalesce(F.col("lsrslt_conf") == POSITIVE, F.lit(False))
    traits = [F.struct(F.lit(c).alias("characteristic"), F.col(c).cast("string").alias("level"), F.lit(None).cast("double").alias("value"),
                       F.lit(False).alias("measured")) for c in categories]
    traits += [F.struct(F.lit(c).alias("characteristic"), F.lit(None).cast("string").alias("level"), F.col(c).cast("double").alias("value"),
                        F.lit(True).alias("measured")) for c in measures]
    population = F.explode(F.array(F.lit("all"), F.when(again, "reinfected").otherwise("not reinfected"))).alias("population")
    rows = patients.select(population, F.array(*traits).alias("t")).select("population", F.explode("t").alias("t")).select("population", "t.*")
    found = rows.groupBy("population", "characteristic", "level", "measured").agg(
        F.count("*").alias("rows"), F.when(F.col("measured"), F.count("value")).otherwise(F.count("*")).alias("n"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("q"))
    # Every patient has one row for each measure, so any of these rows counts the population.
    sizes = patients.select(population).groupBy("population").agg(F.count("*").alias("size"))
    return found.join(sizes, "population").select(
        "population", "characteristic", "level", "n", (F.col("n") / F.col("size") * 100).alias("percent"),
        *[F.get("q", i).alias(name) for i, name in enumerate(("p25", "p50", "p75"))])
