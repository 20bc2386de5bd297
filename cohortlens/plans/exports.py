"""Written outputs: tables in the shared folder and dated CSV folders.

CSV folders are written by the executors (one part file per partition), with a
header row, NULL as an empty field, RFC 4180 quoting only where a field needs it,
dates as ``YYYY-MM-DD`` and numbers in their shortest decimal form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table.

    Reading the written files back cuts the lineage, so later actions on the result
    never recompute the plan, and a lost executor costs only a re-read.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def as_text(col: str, dtype: T.DataType) -> Column:
    """Render a value the way the CSV exports show it."""
    c = F.col(col)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text, plain = c.cast("string"), r"\.?0*$"
        # Spark writes large and small numbers with an exponent; a decimal holds them in full.
        full = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), plain, "")
        return F.when(text.contains("E"), F.coalesce(full, text)).otherwise(F.regexp_replace(text, r"\.0$", ""))
    if isinstance(dtype, T.DecimalType):
        text = c.cast("string")
        return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return c.cast("string")


def render_text(df: DataFrame) -> DataFrame:
    return df.select(*[as_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def dated_folder(base: str, name: str, run_date: str) -> str:
    return f"{base.rstrip('/')}/{name}_{run_date}"


def write_dated_csv(df: DataFrame, base: str, name: str, run_date: str, compression: str = "none") -> str:
    """Write ``df`` as a CSV folder ``<base>/<name>_<run_date>``; a rerun replaces it.

    With ``compression="gzip"`` the files end in ``.csv.gz``, which Spark, R and pandas read as they are.
    """
    path = dated_folder(base, name, run_date)
    (render_text(df).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("compression", compression)
     .csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder back with every column as text; an empty field reads as NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).csv(path))
