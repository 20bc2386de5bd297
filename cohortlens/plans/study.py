"""The HCV reinfection study as one chain of lazy DataFrames.

:class:`Study` wires the operators together once, so every derived table (lab
events, the two patient summaries, the care cascade, the cured cohort) is defined
in one place and each query reuses the same plan fragments.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.operators import cascade as C
from cohortlens.operators import extracts as X
from cohortlens.operators import summaries as S
from cohortlens.operators import survival as V
from cohortlens.sources.tables import ClinicTables


@dataclass
class Study:
    tables: ClinicTables
    cfg: StudyConfig = DEFAULT
    labs_override: DataFrame | None = None

    @cached_property
    def labs(self) -> DataFrame:
        if self.labs_override is not None:
            return self.labs_override
        t = self.tables
        return X.lab_events(t.patient, t.visit, t.visitstandard, t.investigation)

    @cached_property
    def lab_facts(self) -> DataFrame:
        """Lab events for the summaries, which repeats do not change."""
        if self.labs_override is not None:
            return self.labs_override
        t = self.tables
        return X.lab_facts(t.patient, t.visit, t.visitstandard, t.investigation)

    @cached_property
    def confirmation_days(self) -> DataFrame:
        return S.confirmation_days(self.tables.patient, self.lab_facts, self.tables.registry, self.cfg)

    @cached_property
    def screening(self) -> DataFrame:
        return S.screening_summary(self.tables.patient, self.lab_facts, self.cfg)

    @cached_property
    def response_rows(self) -> DataFrame:
        return S.treatment_response_rows(self.tables.patient, self.labs, self.tables.registry, self.cfg)

    @cached_property
    def confirmation(self) -> DataFrame:
        return S.confirmation_summary_of_days(self.tables.patient, self.confirmation_days, self.cfg)

    @cached_property
    def cascade_rows(self) -> DataFrame:
        return C.care_cascade_rows(self.screening, self.confirmation, self.tables.registry, self.cfg)

    @cached_property
    def cured_patients(self) -> DataFrame:
        return C.cured_patients(self.screening, self.confirmation)

    @cached_property
    def times_to_detection(self) -> DataFrame:
        return V.time_to_detection(self.cured_patients, S.first_detection_after_cure(self.confirmation_days))

    def counted_cascade(self, *registry_columns: str) -> DataFrame:
        """Cascade rows for counts and sums by ``registry_columns``; each stands for ``C.weight()`` rows."""
        courses = C.course_counts(self.tables.registry, *registry_columns)
        return C.care_cascade_rows(self.screening, self.confirmation, courses, self.cfg)

    def counted_cohort(self, *registry_columns: str, extra: tuple[str, ...] = ()) -> DataFrame:
        """Cured cohort for counts and sums, like :meth:`counted_cascade`."""
        return C.cured_cohort(self.counted_cascade(*registry_columns), extra=("courses", *extra))

    @cached_property
    def cohort_per_patient(self) -> DataFrame:
        """The cured cohort with each patient's earliest course only, chosen before patients are linked."""
        first = C.first_courses(self.tables.registry)
        return C.cured_cohort(C.care_cascade_rows(self.screening, self.confirmation, first, self.cfg))

    @cached_property
    def cascade(self) -> DataFrame:
        return self.cascade_rows.select(*C.CASCADE_COLUMNS)

    @cached_property
    def cohort(self) -> DataFrame:
        return self.cohort_per_patient if self.cfg.one_row_per_subject else C.cured_cohort(self.cascade_rows)


def study(spark, folder: str, cfg: StudyConfig = DEFAULT, **tables: DataFrame) -> Study:
    """A :class:`Study` over the clinic tables of ``folder``; keyword tables replace loaded ones."""
    return Study(ClinicTables(spark, folder, overrides=dict(tables)), cfg)
