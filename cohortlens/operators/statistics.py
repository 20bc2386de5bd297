"""Descriptive statistics and incidence.

Whole-table statistics are computed as one-row aggregates and attached to every
row through a scalar subquery, so no window over the whole table (which would move
every row to one partition) and no join is needed. The rows are materialised once
in the shared checkpoint folder first, so the subquery and the rows read the same
written data instead of computing the upstream plan twice. Person-years are summed
as decimals so the total does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, POSITIVE, RETESTED, StudyConfig
from cohortlens.functions.dates import followup_years
from cohortlens.session import materialize

INCIDENCE_COLUMNS = ("rows", "events", "person_years", "incidence_rate")


def incidence_aggregates(event: Column, time: Column, per: int = 100, weight: Column | None = None) -> list[Column]:
    """Rows, events, person-years (NULL skipped, 0 when none) and the rate per ``per`` person-years
    (NULL when person-years are 0). A row counts ``weight`` times."""
    weight = F.lit(1) if weight is None else weight
    years = time.cast("decimal(18,6)") * weight.cast("decimal(12,0)")
    person_years = F.coalesce(F.sum(years), F.lit(0)).cast("double")
    events = _total(F.when(event, weight))
    return [_total(weight).alias("rows"), events.alias("events"), person_years.alias("person_years"),
            (F.try_divide(events, person_years) * per).alias("incidence_rate")]


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")


def reinfection_event(cohort_event_col: str = "lsrslt_conf") -> Column:
    """A reinfection: the last confirmation test is positive."""
    return F.coalesce(F.col(cohort_event_col) == POSITIVE, F.lit(False))


def incidence(cohort: DataFrame, by: list[str | Column] | None = None, where: Column | None = None,
              event: Column | None = None, time: str = "followup_time_years",
              cfg: StudyConfig = DEFAULT, weight: Column | None = None) -> DataFrame:
    """Events, person-years and rate per ``cfg.rate_per`` person-years, overall or per group.

    A row counts ``weight`` times.
    """
    df = cohort if where is None else cohort.where(where)
    aggs = incidence_aggregates(reinfection_event() if event is None else event, F.col(time), cfg.rate_per, weight)
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def incidence_to_first_detection(cohort: DataFrame, detections: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Incidence with each patient's time ending at the first detection after cure.

    ``cohort`` has ``SVR12_date``; its patients count once, however many courses they have.
    """
    patients = cohort.groupBy("id").agg(F.min("SVR12_date").alias("cured"), F.max("maxlbdt_conf").alias("last"))
    rows = patients.join(detections.select("id", "detect_date"), "id", "left").withColumn(
        "years", followup_years("cured", F.coalesce("detect_date", "last")))
    return rows.agg(*incidence_aggregates(F.col("detect_date").isNotNull(), F.col("years"), cfg.rate_per)
                    ).withColumnRenamed("rows", "patients")


def retest_intervals(cohort: DataFrame, days: DataFrame, strata: tuple[str, ...] = ("sex", "trrt", "agegrl")) -> DataFrame:
    """Quartiles of days between successive test days after cure, by each of ``strata``.

    ``days`` are test days from the cure date on, with ``SVR12_date``; the first interval
    starts at that date.
    """
    before = F.coalesce(F.lag("labdate").over(Window.partitionBy("id").orderBy("labdate")), F.col("SVR12_date"))
    gaps = (days.withColumn("gap", F.datediff("labdate", before)).where("gap > 0")
            .groupBy("id").agg(F.collect_list("gap").alias("gaps")))  # at most one a day
    patients = cohort.select("id", *strata).distinct().join(gaps, "id", "left")
    named = F.array(*[F.struct(F.lit(c).alias("stratifier"), F.col(c).cast("string").alias("value")) for c in strata])
    rows = patients.select("id", "gaps", F.explode(named).alias("s")).select("id", "s.*", F.explode_outer("gaps").alias("gap"))
    return rows.groupBy("stratifier", "value").agg(
        F.count_distinct("id").alias("patients"), F.count_distinct(F.when(F.col("gap").isNotNull(), F.col("id"))).alias("retested"),
        F.count("gap").alias("intervals"), *[F.percentile("gap", p / 100).alias(f"p{p}") for p in (25, 50, 75)])


def retested() -> Column:
    return F.col("REinftested") == RETESTED


def attach(df: DataFrame, stats: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Attach every column of a one-row aggregate ``stats`` to every row of ``df``."""
    value = stats.select(F.struct(*stats.columns).alias("s")).scalar()
    names = names or {c: c for c in stats.columns}
    return df.withColumn("_s", value).withColumns(
        {out: F.col(f"_s.{src}") for src, out in names.items()}).drop("_s")


def with_incidence(cohort: DataFrame, where: Column | None = None, cfg: StudyConfig = DEFAULT,
                   written: bool = False) -> DataFrame:
    """Cohort rows (restricted by ``where``) carrying the population's incidence totals.

    ``written`` says ``cohort`` is already read from written files, so it is not
    materialised again.
    """
    rows = cohort if written else materialize(cohort)
    rows = rows if where is None else rows.where(where)
    totals = incidence(rows, cfg=cfg)
    return attach(rows, totals, {"events": "total_events", "person_years": "total_person_years",
                                 "incidence_rate": "incidence_rate"})


def incidence_by_stratum(cohort: DataFrame, stratifiers=("sex", "trrt", "agegrl"),
                         cfg: StudyConfig = DEFAULT, weight: Column | None = None) -> DataFrame:
    """Incidence per value of each stratifier, in one aggregation over grouping sets."""
    aggs = incidence_aggregates(reinfection_event(), F.col("followup_time_years"), cfg.rate_per, weight)
    cols = list(stratifiers)
    grouped = cohort.groupingSets([[c] for c in cols], *cols).agg(*aggs, F.grouping_id().alias("_g"))
    n = len(cols)
    name = None
    value = None
    for i, c in enumerate(cols):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        name = (F.when(F.col("_g") == gid, F.lit(c)) if name is None
                else name.when(F.col("_g") == gid, F.lit(c)))
        value = (F.when(F.col("_g") == gid, F.col(c).cast("string")) if value is None
                 else value.when(F.col("_g") == gid, F.col(c).cast("string")))
    return grouped.select(name.alias("stratifier"), value.alias("value"), *INCIDENCE_COLUMNS)


def incidence_by_treatment_year(cohort: DataFrame, cfg: StudyConfig = DEFAULT, weight: Column | None = None) -> DataFrame:
    return incidence(cohort, by=[F.year("HCVtrtEnddateF").alias("ty")], cfg=cfg, weight=weight)


def quartiles(col: str) -> Column:
    """Exact 25th, 50th and 75th percentiles with linear interpolation; NULL when any value is NULL.

    The exact percentile keeps one entry per distinct value, which is small for ages
    and for follow-up in tenths of a year.
    """
    return F.when(F.count(col) == F.count(F.lit(1)), F.percentile(F.col(col), [0.25, 0.5, 0.75]))


def with_median_iqr(df: DataFrame, col: str, median_name: str, iqr_name: str,
                    where: Column | None = None, written: bool = False) -> DataFrame:
    """Rows (restricted by ``where``) with the median and interquartile range of ``col`` over them."""
    rows = df if written else materialize(df)
    rows = rows if where is None else rows.where(where)
    q = rows.agg(quartiles(col).alias("q"))
    stats = q.select(F.get("q", 1).alias(median_name), (F.get("q", 2) - F.get("q", 0)).alias(iqr_name))
    return attach(rows, stats)


def approx_quantiles(df: DataFrame, col: str, probs: tuple[float, ...], names: tuple[str, ...],
                     by: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch, rank error at most 1/``accuracy`` of n)
    with the exact count of non-NULL values."""
    pa = F.percentile_approx(col, list(probs), accuracy)
    aggs = [F.count(col).alias("n"), pa.alias("_q")]
    rows = df.where(F.col(col).isNotNull())
    out = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    return out.select(*(by or []), "n", *[F.get("_q", i).alias(n) for i, n in enumerate(names)])


def ranked_quantiles(df: DataFrame, col: str, probs: tuple[float, ...], names: tuple[str, ...], weight: Column) -> DataFrame:
    """Values at the given shares of the ascending order, where a row counts ``weight`` times, and the count ``n``.

    Rows are counted by value first, so this suits columns of few distinct values, such as
    follow-up in tenths of a year.
    """
    values = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.sum(weight).alias("w"))
    upto = values.withColumns({"upto": F.sum("w").over(Window.orderBy("v")), "n": F.sum("w").over(Window.partitionBy())})
    return upto.agg(_total(F.col("w")).alias("n"), *[
        F.min(F.when(F.col("upto") >= F.ceil(F.lit(p) * F.col("n")), F.col("v"))).alias(name)
        for p, name in zip(probs, names, strict=True)])


def frequencies(df: DataFrame, col: str | list[str], ordered: bool = False, weight: Column | None = None) -> DataFrame:
    """Row count per value (NULL a value of its own); sorted ascending with NULL last when ``ordered``.

    A row counts ``weight`` times.
    """
    cols = [col] if isinstance(col, str) else list(col)
    out = df.groupBy(*cols).agg((F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("n"))
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in cols]) if ordered else out


def approx_distinct_per(df: DataFrame, key: str, value: str, name: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per ``key``."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(name))
