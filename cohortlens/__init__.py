"""cohortlens: longitudinal cohort analysis of clinical records on Spark.

The package turns raw clinic tables (patients, visits, laboratory results,
dispensings, screenings) and a treatment registry into per-patient test
histories, a cured cohort and reinfection incidence, as DataFrame operators.

Sub-packages:

* :mod:`cohortlens.sources`   - declared schemas, table loading, workbooks, JDBC.
* :mod:`cohortlens.functions` - column expressions (result text rules, demographics, dates).
* :mod:`cohortlens.operators` - DataFrame operators (extracts, summaries, cohort, statistics, linkage).
* :mod:`cohortlens.plans`     - whole jobs (clinic extraction, the reinfection study, CSV exports).
* :mod:`cohortlens.streaming` - incremental versions of the extracts and summaries.
"""

from cohortlens.config import DEFAULT, StudyConfig

__all__ = ["DEFAULT", "StudyConfig"]
