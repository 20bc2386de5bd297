"""Time from cure to reinfection: survival curve and adjusted rate ratios.

Both start from one row per cured patient with ``days`` at risk and whether an ``event`` ended
them (:func:`time_to_detection`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.statistics import attach
from cohortlens.session import materialize

RANGE_DAYS = 365
MOST_STEPS = 100  # a handful is enough from the usual start
SURVIVAL_COLUMNS = ("days", "at_risk", "events", "censored", "survival")
REFERENCE_VALUES = {"sex": "F", "trrt": "HETERO", "agegrl": "<40"}
RATE_RATIOS = "factor string, value string, patients bigint, events bigint, rate_ratio double"


def time_to_detection(patients: DataFrame, detections: DataFrame) -> DataFrame:
    """``patients`` (``id``, ``SVR12_date``, ``maxlbdt_conf``) with ``days`` and ``event``.

    Time runs from cure to the first detectable result, an event, or else to the last test.
    """
    found = patients.join(detections.select("id", "detect_date"), "id", "left")
    return found.withColumns({"days": F.datediff(F.coalesce("detect_date", "maxlbdt_conf"), "SVR12_date"),
                              "event": F.col("detect_date").isNotNull()}).drop("detect_date")


def survival_curve(times: DataFrame, range_days: int = RANGE_DAYS) -> DataFrame:
    """Kaplan-Meier curve of ``times`` (``days``, ``event``): one row per distinct time.

    ``survival`` is the share expected to be free of events after that day. Patients censored on
    a day are still at risk for its events. The times are cut into ranges: sums and products run
    within each range, and what the other ranges add is taken from one total for each.
    """
    span = F.floor(F.col("days") / range_days).alias("span")
    by_day = materialize(times.groupBy("days").agg(F.count("*").alias("leaving"), F.count_if("event").alias("events"))
                         .select("*", span))
    totals = by_day.groupBy("span").agg(F.sum("leaving").alias("leaving")).agg(
        F.collect_list(F.struct("span", "leaving")).alias("totals"))
    later = F.aggregate(F.filter("totals", lambda t: t["span"] > F.col("span")), F.lit(0).cast("long"), lambda n, t: n + t["leaving"])
    onward = Window.partitionBy("span").orderBy(F.desc("days"))
    at_risk = attach(by_day, totals).withColumn("at_risk", F.sum("leaving").over(onward) + later)
    steps = materialize(at_risk.withColumn("kept", 1 - F.col("events") / F.col("at_risk")).drop("totals"))
    products = steps.groupBy("span").agg(F.product("kept").alias("kept")).agg(
        F.collect_list(F.struct("span", "kept")).alias("products"))
    earlier = F.aggregate(F.array_sort(F.filter("products", lambda t: t["span"] < F.col("span"))), F.lit(1.0),
                          lambda p, t: p * t["kept"])
    upto = Window.partitionBy("span").orderBy("days")
    return (attach(steps, products).withColumn("survival", earlier * F.product("kept").over(upto))
            .withColumn("censored", F.col("leaving") - F.col("events")).select(*SURVIVAL_COLUMNS))


def fit_rates(design: np.ndarray, events: np.ndarray, time: np.ndarray, tolerance: float = 1e-10) -> np.ndarray:
    """Coefficients of a Poisson regression with a squared penalty on all but the first.

    Minimises the sum of m - events * ln(m), with m = time * exp(design @ coefficients), plus
    half the sum of the squared coefficients after the first, by Newton steps.
    """
    penalty = np.ones(design.shape[1])
    penalty[0] = 0

    def loss(b: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return float((time * np.exp(design @ b) - events * (design @ b)).sum() + (penalty * b * b).sum() / 2)

    b = np.zeros(design.shape[1])
    b[0] = np.log(events.sum() / time.sum())
    for _ in range(MOST_STEPS):
        m = time * np.exp(design @ b)
        gradient = design.T @ (m - events) + penalty * b
        if np.abs(gradient).max() <= tolerance * max(1.0, events.sum()):
            break
        step = np.linalg.solve(design.T @ (design * m[:, None]) + np.diag(penalty), gradient)
        size, limit = 1.0, loss(b)
        limit += 1e-12 * abs(limit)  # close to the minimum, differences are lost to rounding
        while not loss(b - size * step) <= limit and size > 1e-6:
            size /= 2
        b = b - size * step
    return b


def rate_ratios(times: DataFrame, reference: dict[str, str] = REFERENCE_VALUES) -> DataFrame:
    """Event rate of each value of the factors in ``reference`` against their reference value, adjusted for the others.

    ``times`` has ``days``, ``event`` and the factors, whose values are few; NULL is a value of
    its own. Patients without a day at risk are left out. The model is fitted to the sums over
    each combination of values. Ratios are drawn towards 1 where there are few events; without
    any event there are no rows.
    """
    factors, spark = list(reference), times.sparkSession
    cells = times.where("days > 0").groupBy(*factors).agg(
        F.count("*").alias("patients"), F.count_if("event").alias("events"), F.sum("days").alias("days")).collect()
    events, time = (np.array([c[k] for c in cells], float) for k in ("events", "days"))
    if not events.sum():
        return spark.createDataFrame([], RATE_RATIOS)
    levels = [(f, v) for f in factors for v in sorted({c[f] for c in cells}, key=lambda v: (v is None, v))]
    own = [x for x in levels if x[1] != reference[x[0]]]
    design = np.array([[1, *[c[f] == v for f, v in own]] for c in cells], float)
    ratio = dict(zip(own, np.exp(fit_rates(design, events, time)[1:]), strict=True))
    rows = [(f, v, sum(c.patients for c in cells if c[f] == v), sum(c.events for c in cells if c[f] == v),
             float(ratio.get((f, v), 1.0))) for f, v in levels]
    return spark.createDataFrame(rows, RATE_RATIOS)
