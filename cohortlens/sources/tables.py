"""Declared schemas of the clinic tables and a loader that checks them.

Each table is read by name from a folder of Parquet tables. Declared columns must
be present with the declared type; columns the study does not use pass through
untouched. A missing or mistyped column raises :class:`SchemaMismatch` before
any job writes anything.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared columns per source table, as Spark DDL.
DECLARED = {
    "patient": "patientid BIGINT, regnum BIGINT, pin STRING, fname STRING, lname STRING, genderid INT, "
               "transferid INT, birthdate DATE, regdate DATE, deathdate DATE, regionid INT, deathfixdate DATE",
    "visit": "visitid BIGINT, patientid BIGINT, visitdate TIMESTAMP_NTZ, patstatustid INT, visitcenterid INT, "
             "tocenterid INT, patient_weight DOUBLE, patient_heigth DOUBLE, doctorid INT, "
             "createdate TIMESTAMP_NTZ, personellid INT",
    "visitstandard": "visitid BIGINT, investigationid BIGINT, startdate TIMESTAMP_NTZ, result_num DOUBLE, "
                     "result STRING, centerid INT",
    "investigation": "investigationid BIGINT, name STRING",
    "code": "codeid BIGINT, code STRING",
    "arvpatient": "patientid BIGINT, arvgetdate TIMESTAMP_NTZ, createdate TIMESTAMP_NTZ, arvstatusid INT, "
                  "personellid INT, arvcombinationid BIGINT, by_effects STRING, docvisittypeid INT",
    "visitscreening": "visitid BIGINT, screeningdate TIMESTAMP_NTZ, result STRING, vaccinationid BIGINT",
    "registry": "PID STRING, EverPos STRING, EverViremic STRING, SVRCheckLate STRING, "
                "CompletedTreatmentEarly STRING, CompletedTreatmentLate STRING, TreatmentStartDateEarly DATE, "
                "TreatmentStartDateLate DATE, EndDateEarly DATE, EndDateLate DATE, End_Date DATE, Genotype STRING",
    "lftcntr": "id BIGINT",
}


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it with another type."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(DECLARED[name])


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Raise :class:`SchemaMismatch` unless ``df`` carries the declared columns of ``name``."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared_schema(name).fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, checking its declared columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return check_schema(df, name) if check and name in DECLARED else df


@dataclass
class ClinicTables:
    """Lazily loaded clinic tables of one folder.

    Tables may also be supplied directly (``overrides``), for example a registry
    read from workbooks or a stream of laboratory rows.
    """

    spark: SparkSession
    folder: str
    check: bool = True
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.overrides:
            self.overrides[name] = read_table(self.spark, self.folder, name, self.check)
        return self.overrides[name]

    def with_table(self, name: str, df: DataFrame) -> "ClinicTables":
        return ClinicTables(self.spark, self.folder, self.check, {**self.overrides, name: df})

    @property
    def patient(self) -> DataFrame:
        return self.table("patient")

    @property
    def visit(self) -> DataFrame:
        return self.table("visit")

    @property
    def visitstandard(self) -> DataFrame:
        return self.table("visitstandard")

    @property
    def investigation(self) -> DataFrame:
        return self.table("investigation")

    @property
    def code(self) -> DataFrame:
        return self.table("code")

    @property
    def arvpatient(self) -> DataFrame:
        return self.table("arvpatient")

    @property
    def visitscreening(self) -> DataFrame:
        return self.table("visitscreening")

    @property
    def registry(self) -> DataFrame:
        return self.table("registry")

    @property
    def lftcntr(self) -> DataFrame:
        return self.table("lftcntr")
