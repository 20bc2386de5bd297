"""Reading clinic tables from a relational database over JDBC, in parallel slices.

A table is read as several slices, one JDBC query (and one Spark task) each. The
slices are disjoint predicates that together cover every row exactly once,
repeated rows included: the remainder of an integer column modulo the slice
count, plus one slice for NULLs. When one key value holds a large share of the
rows (the laboratory-import placeholder visit, for example), a second column
splits that value across further slices.

Credentials are passed in as parameters, handed to the JDBC driver in memory and
never written anywhere; Spark redacts them from plans and logs.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession


def column_slices(column: str, slices: int) -> list[str]:
    """Predicates putting each value of an integer ``column`` in exactly one of ``slices + 1``
    parts (``MOD`` keeps the sign of the dividend, so ``r`` and ``-r`` share a part)."""
    if slices < 1:
        raise ValueError("slices must be positive")
    parts = [f"{column} IS NULL"]
    for r in range(slices):
        rems = f"= {r}" if r == 0 else f"IN ({r}, {-r})"
        parts.append(f"({column} IS NOT NULL AND MOD({column}, {slices}) {rems})")
    return parts


def slice_predicates(columns: dict[str, int]) -> list[str]:
    """The cross product of :func:`column_slices` over ``columns`` (column -> slice count)."""
    if not columns:
        return ["1 = 1"]
    per_column = [column_slices(c, n) for c, n in columns.items()]
    return [" AND ".join(parts) for parts in product(*per_column)]


def connection_properties(user: str, password: str, driver: str | None = None,
                          fetch_size: int = 10_000) -> dict[str, str]:
    props = {"user": user, "password": password, "fetchsize": str(fetch_size)}
    if driver:
        props["driver"] = driver
    return props


def read_table(spark: SparkSession, url: str, table: str, user: str, password: str,
               slices: dict[str, int] | None = None, driver: str | None = None) -> DataFrame:
    """The whole of ``table``, read in the slices of :func:`slice_predicates`."""
    return spark.read.jdbc(url, table, predicates=slice_predicates(slices or {}),
                           properties=connection_properties(user, password, driver))


def read_query(spark: SparkSession, url: str, query: str, user: str, password: str,
               slices: dict[str, int] | None = None, driver: str | None = None) -> DataFrame:
    """The result of ``query``, run inside the database; ``slices`` name its output columns."""
    return read_table(spark, url, f"({query}) q", user, password, slices, driver)


# The laboratory-event extract as SQL run by the database (distinct events with the
# patient's registration and personal numbers and the test name).
LAB_EVENTS_QUERY = """SELECT DISTINCT p.regnum AS id, p.pin AS pn, CAST(s.startdate AS DATE) AS labdate,
  s.result_num AS rslt, s.result AS rslttxt, s.investigationid AS vid, i.name AS vnm, s.centerid AS labcenter
FROM visitstandard s
JOIN visit v ON s.visitid = v.visitid
JOIN patient p ON v.patientid = p.patientid
JOIN investigation i ON s.investigationid = i.investigationid"""

# How each clinic table is sliced: its integer key, and for the laboratory rows a
# second column that spreads the placeholder visit's rows.
CLINIC_SLICES = {
    "patient": {"patientid": 16},
    "visit": {"visitid": 16},
    "visitstandard": {"visitid": 16, "investigationid": 4},
    "investigation": {},
}


def database_tables(spark: SparkSession, url: str, user: str, password: str,
                    driver: str | None = None) -> dict[str, DataFrame]:
    """The clinic tables read whole, plus the lab-event query run in the database."""
    out = {name: read_table(spark, url, name, user, password, slices, driver)
           for name, slices in CLINIC_SLICES.items()}
    out["lab_events_query"] = read_query(spark, url, LAB_EVENTS_QUERY, user, password, {"vid": 4}, driver)
    return out


def snapshot_tables(spark: SparkSession, url: str, tables: dict[str, dict[str, int]], user: str,
                    password: str, out: str, driver: str | None = None) -> DataFrame:
    """Copy whole reference tables (staff, regions, districts, ...) to Parquet under ``out``.

    ``tables`` maps each table name to its slices. Returns one row per table with the
    rows written.
    """
    counts = []
    for name, slices in tables.items():
        path = f"{out.rstrip('/')}/{name}"
        read_table(spark, url, name, user, password, slices, driver).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "source string, rows bigint")
