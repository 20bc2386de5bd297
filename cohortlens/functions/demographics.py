"""Patient attributes derived from registration codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sex_label(genderid: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """``M`` for the male code, ``F`` for any other code, NULL when unknown."""
    g = _col(genderid)
    return F.when(g == cfg.male_code, F.lit("M")).when(g != cfg.male_code, F.lit("F"))


def route_label(transferid: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """Transmission route label; separate labels for unmapped and missing codes."""
    t = _col(transferid)
    expr = F.when(t.isNull(), F.lit(cfg.route_missing))
    for code, label in cfg.route_labels:
        expr = expr.when(t == code, F.lit(label))
    return expr.otherwise(F.lit(cfg.route_other))


def age_at_reference(birthdate: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """Reference year minus the calendar year of birth."""
    return (F.lit(cfg.reference_year) - F.year(_col(birthdate))).cast("int")


def age_band(age: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """Right-closed labelled bands ``(lo, hi]``; values outside every band are NULL."""
    a = _col(age)
    expr = None
    edges = cfg.age_breaks
    for lo, hi, label in zip(edges[:-1], edges[1:], cfg.age_labels):
        cond = (a > lo) & (a <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def demographic_columns(cfg: StudyConfig = DEFAULT, genderid: str = "genderid",
                        transferid: str = "transferid", birthdate: str = "birthdate") -> dict[str, Column]:
    """``sex``, ``route``, ``age`` and ``agegr`` for a patient table."""
    age = age_at_reference(birthdate, cfg)
    return {
        "sex": sex_label(genderid, cfg),
        "route": route_label(transferid, cfg),
        "age": age,
        "agegr": age_band(age, cfg),
    }
