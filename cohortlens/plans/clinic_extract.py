"""The clinic extraction job.

Reads every source table by its declared schema (a missing or mistyped column
stops the job before anything is written), then publishes the visit, laboratory,
dispensing and HCV-screening extracts as Parquet tables under one folder.

Each extract is written with Spark's overwrite mode, so a rerun, or a run resumed
after a stop, replaces every extract whole: no rows are missing and none appear
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.operators import extracts as X
from cohortlens.session import run_dir
from cohortlens.sources.tables import ClinicTables

EXTRACTS = ("visit_history", "lab_events", "dispensing_history", "vaccination_screenings")
SOURCES = ("patient", "visit", "visitstandard", "investigation", "code", "arvpatient", "visitscreening")


def extract_frames(tables: ClinicTables, cfg: StudyConfig = DEFAULT) -> dict[str, DataFrame]:
    t = tables
    return {
        "visit_history": X.visit_history(t.patient, t.visit),
        "lab_events": X.lab_events(t.patient, t.visit, t.visitstandard, t.investigation),
        "dispensing_history": X.dispensing_history(t.patient, t.arvpatient, t.code),
        "vaccination_screenings": X.vaccination_screenings(t.patient, t.visit, t.visitscreening, t.code,
                                                           cfg.screening_code, cfg),
    }


def publish(df: DataFrame, target: str) -> None:
    """Write ``df`` as the Parquet table ``target``, replacing what a previous run wrote there."""
    df.write.mode("overwrite").parquet(target)


def clinic_extract(spark: SparkSession, folder: str, out: str | None = None,
                   cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Run the four extracts over the tables of ``folder`` and publish them under ``out``
    (by default a fresh folder inside the session's shared folder).

    Returns one row per extract with the number of rows written.
    """
    out = out or run_dir(spark, "clinic_extract")
    tables = ClinicTables(spark, folder, check=True)
    for name in SOURCES:
        tables.table(name)
    counts = []
    for name, df in extract_frames(tables, cfg).items():
        target = f"{out.rstrip('/')}/{name}"
        publish(df, target)
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "extract string, rows bigint")
