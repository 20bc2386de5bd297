"""Care cascade and the cured cohort.

The clinic summaries are merged with registry evidence; statuses use three-valued
logic, so an unknown test gives an unknown status rather than a negative one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import COMPLETE, CURED, DEFAULT, NEGATIVE, NOT_COMPLETE, POSITIVE, SVR, StudyConfig
from cohortlens.functions.dates import followup_years
from cohortlens.operators.summaries import end_date, registry_link

COHORT_COLUMNS = ("id", "SVR12", "HCVtrtEnddateF", "HCVSVR12beanch", "maxlbdt_conf", "followup_time_years",
                  "HCVtrt_Final", "lsrslt_conf", "sex", "trrt", "agegrl", "age", "REinftested")
CASCADE_COLUMNS = ("id", "ever_positive_all", "ever_viremic_all", "SRV_Final", "HCVtrt_Final",
                   "HCVtrtStdateF", "HCVtrtEnddateF", "HCVSVR12beanch")


def label3(cond: Column, yes: str, no: str) -> Column:
    """``yes`` when ``cond`` is true, ``no`` when false, NULL when unknown."""
    return F.when(cond, F.lit(yes)).when(~cond, F.lit(no))


def suffix_clashing(left: DataFrame, right: DataFrame, key: str, suffixes=("_scrn", "_conf")):
    """Rename the non-key columns both sides share, each with its side's suffix."""
    clash = (set(left.columns) & set(right.columns)) - {key}
    lmap = {c: c + suffixes[0] for c in left.columns if c in clash}
    rmap = {c: c + suffixes[1] for c in right.columns if c in clash}
    return left.withColumnsRenamed(lmap), right.withColumnsRenamed(rmap)


def treatment_status() -> Column:
    """Whether a registry course was completed in the early or the late programme."""
    return label3((F.col("CompletedTreatmentLate") == COMPLETE) | (F.col("CompletedTreatmentEarly") == COMPLETE),
                  COMPLETE, NOT_COMPLETE)


def care_cascade_rows(screening: DataFrame, confirmation: DataFrame, registry: DataFrame,
                      cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Screening summary, its confirmation summary and every linked registry course, with statuses."""
    s, c = suffix_clashing(screening, confirmation, "id")
    merged = s.join(c, "id", "left")
    rows = registry_link(merged, "pinf_scrn", registry, cfg)
    return rows.withColumns({
        "ever_positive_all": label3((F.col("ever_positive_scrn") == POSITIVE) | (F.col("EverPos") == "Yes"),
                                    POSITIVE, NEGATIVE),
        "ever_viremic_all": label3((F.col("ever_positive_conf") == POSITIVE)
                                   | (F.col("EverViremic") == "Yes"), POSITIVE, NEGATIVE),
        "SRV_Final": label3((F.col("SVRCheckLate") == "SVR Achieved")
                            | (F.col("hcvbecomenegative_conf") == "BecameNeg"), SVR, NEGATIVE),
        "HCVtrt_Final": treatment_status(),
        "HCVtrtStdateF": F.coalesce("TreatmentStartDateEarly", "TreatmentStartDateLate"),
        "HCVtrtEnddateF": end_date(rows),
    }).withColumn("HCVSVR12beanch", F.date_add("HCVtrtEnddateF", cfg.cure_wait_days))


def care_cascade(screening: DataFrame, confirmation: DataFrame, registry: DataFrame,
                 cfg: StudyConfig = DEFAULT) -> DataFrame:
    return care_cascade_rows(screening, confirmation, registry, cfg).select(*CASCADE_COLUMNS)


def cured_cohort(cascade_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cascade rows of cured patients, with follow-up from first cure to the last confirmation test.

    A patient linked to two registry courses appears twice. ``extra`` names further
    cascade columns (registry columns such as ``Genotype``) to keep at the end.
    """
    return (cascade_rows.where(F.col("SVR12") == CURED)
            .select(
                "id", "SVR12", "HCVtrtEnddateF", "HCVSVR12beanch",
                F.col("maxlbdt_conf"),
                followup_years("SVR12_date", "maxlbdt_conf").alias("followup_time_years"),
                "HCVtrt_Final",
                F.col("lsrslt_conf"),
                F.col("gender_scrn").alias("sex"),
                F.col("rrt_scrn").alias("trrt"),
                "agegrl", "age", "REinftested", *extra))


def cured_patients(screening: DataFrame, confirmation: DataFrame) -> DataFrame:
    """One row per patient of :func:`cured_cohort`, with the columns that do not depend on the registry."""
    cured = confirmation.where(F.col("SVR12") == CURED).select(
        "id", "SVR12_date", F.col("maxlbdt").alias("maxlbdt_conf"), F.col("lsrslt").alias("lsrslt_conf"), "agegrl")
    return cured.join(screening.select("id", F.col("gender").alias("sex"), F.col("rrt").alias("trrt")), "id")


def course_counts(registry: DataFrame, *keep: str) -> DataFrame:
    """Registry with one row per personal number and value of the columns ``keep``, and their number ``courses``.

    Linked to patients, it stands for all courses wherever rows are only counted or summed: many
    patients and many courses without a number then meet in a few rows, not in all pairs. The
    other columns are NULL.
    """
    counted = registry.groupBy("PID", *keep).agg(F.count("*").alias("courses"))
    return counted.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in registry.schema.fields
                                 if f.name not in ("PID", *keep)])


def weight() -> Column:
    """Number of rows that a row linked to :func:`course_counts` stands for."""
    return F.coalesce("courses", F.lit(1))


def _course_order(end: Column, status: Column) -> Column:
    """Earliest treatment end first, NULL last; ties prefer ``Complete``, then ``NotComplete``, then NULL."""
    return F.struct(end.isNull(), end, F.when(status == COMPLETE, 0).when(status == NOT_COMPLETE, 1).otherwise(2))


def first_courses(registry: DataFrame) -> DataFrame:
    """The course of each personal number that :func:`one_row_per_patient` keeps."""
    row = F.struct(_course_order(end_date(registry), treatment_status()).alias("k"), *[c for c in registry.columns if c != "PID"])
    best = registry.groupBy("PID").agg(F.min(row).alias("b"))
    return best.select("PID", *[F.col(f"b.{c}").alias(c) for c in registry.columns if c != "PID"])


def one_row_per_patient(cohort: DataFrame) -> DataFrame:
    """Keep each patient's course with the earliest treatment end (NULL latest); ties prefer
    ``Complete``, then ``NotComplete``, then NULL."""
    key = _course_order(F.col("HCVtrtEnddateF"), F.col("HCVtrt_Final"))
    rest = [c for c in COHORT_COLUMNS if c != "id"]
    best = cohort.groupBy("id").agg(F.min(F.struct(key.alias("_k"), *rest)).alias("_b"))
    return best.select("id", *[F.col(f"_b.{c}").alias(c) for c in rest])


def without_listed(cohort: DataFrame, listed: DataFrame, key: str = "id", listed_key: str = "id") -> DataFrame:
    """Drop cohort rows whose ``key`` appears in ``listed`` (for example, emigrants)."""
    ids = listed.select(F.col(listed_key).alias(key))
    return cohort.join(ids, key, "left_anti")


def registry_only_positives(cascade_rows: DataFrame) -> DataFrame:
    """Cascade rows positive only through registry evidence."""
    return (cascade_rows.where((F.col("ever_positive_all") == POSITIVE)
                               & (F.col("ever_positive_scrn") != POSITIVE))
            .select("id"))
