"""Record linkage: shared identifiers among patient records and registry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.graph import connected_components

REGISTRY_COLUMNS = ("PID", "EverPos", "EverViremic", "SVRCheckLate", "CompletedTreatmentEarly",
                    "CompletedTreatmentLate", "TreatmentStartDateEarly", "TreatmentStartDateLate",
                    "EndDateEarly", "EndDateLate", "End_Date", "Genotype")


def identifier_edges(patient: DataFrame, keys=("regnum", "pin")) -> DataFrame:
    """``(patientid, key, value)`` for every non-NULL identifier of a record."""
    parts = [patient.where(F.col(k).isNotNull())
             .select("patientid", F.lit(k).alias("key"), F.col(k).cast("string").alias("value"))
             for k in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_registrations(patient: DataFrame, keys=("regnum", "pin")) -> DataFrame:
    """Pairs of records sharing a registration number or a personal number (``shared``:
    ``regnum``, ``pin`` or ``both``). The output is one row per sharing pair, so its size
    is the sum over shared values of the squared group size."""
    edges = identifier_edges(patient, keys)
    a = edges.select(F.col("patientid").alias("patientid_a"), "key", "value")
    b = edges.select(F.col("patientid").alias("patientid_b"), "key", "value")
    pairs = (a.join(b, ["key", "value"], "inner")
             .where(F.col("patientid_a") < F.col("patientid_b"))
             .groupBy("patientid_a", "patientid_b")
             .agg(F.collect_set("key").alias("_keys")))
    shared = F.when(F.size("_keys") > 1, F.lit("both")).otherwise(F.get("_keys", 0))
    return pairs.select("patientid_a", "patientid_b", shared.alias("shared"))


def identity_groups(patient: DataFrame, keys=("regnum", "pin")) -> DataFrame:
    """Groups of records linked by any chain of shared identifiers; ``group_id`` is the smallest record.

    Each record is tied to the smallest record that has the same identifier value, so a
    value shared by many records gives one edge each, not all pairs.
    """
    edges = identifier_edges(patient, keys)
    least = edges.groupBy("key", "value").agg(F.min("patientid").alias("least"))
    groups = connected_components(edges.join(least, ["key", "value"]), "patientid", "least")
    return (patient.join(groups, patient["patientid"] == groups["node"], "left")
            .select("patientid", F.coalesce("component", "patientid").alias("group_id")))


def registry_duplicate_courses(registry: DataFrame) -> DataFrame:
    """Registry personal numbers (NULL a group of its own) with two or more rows, with the
    count of rows and of distinct rows."""
    cols = [c for c in REGISTRY_COLUMNS if c in registry.columns]
    per_row = registry.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("PID")
            .agg(F.sum("_n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n") >= 2))


def unlinked_registry_rows(registry: DataFrame, patient: DataFrame) -> DataFrame:
    """Registry rows whose personal number equals no patient's (NULL is unlinked)."""
    pins = patient.select(F.col("pin").alias("PID")).where(F.col("PID").isNotNull())
    return registry.join(pins, "PID", "left_anti")
