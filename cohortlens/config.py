"""Study constants and switches.

Every operator takes a :class:`StudyConfig`; the defaults reproduce the HCV
reinfection study exactly, including its quirks. Corrections are opt-in
switches so that a silent fix never changes the study's published answer.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

# Result labels used by the study (its own spelling).
POSITIVE = "Pozitive"
NEGATIVE = "Negative"
BECAME_POSITIVE = "BecamePoz"
BECAME_NEGATIVE = "BecameNeg"
CURED = "SVR12"
NOT_CURED = "No SVR12"
RETESTED = "REinftested"
NOT_RETESTED = "Not reinftested"
SVR = "SVR"
COMPLETE = "Complete"
NOT_COMPLETE = "NotComplete"


@dataclass(frozen=True)
class StudyConfig:
    # HCV rapid (screening) test codes.
    rapid_codes: tuple[int, ...] = (234, 235, 237, 239, 240)
    # HCV confirmation (viral load / PCR) test codes.
    confirmation_codes: tuple[int, ...] = (376, 378, 379, 380)
    # Substrings that mark a positive result: Latin "po", Georgian "dad" and "poz", a plus sign.
    positive_markers: tuple[str, ...] = ("po", "დად", "პოზ", "+")
    # A numeric token strictly above this value is positive.
    positive_threshold: float = 25.0
    # Genotype marker removed from lower-cased text, and the unit marker that selects digit parsing.
    genotype_marker: str = "1b"
    unit_marker: str = "ml"
    # Confirmation tests on or after this date are censored; its year is the age reference year.
    cutoff: date = date(2024, 12, 31)
    # HIV monitoring codes: CD4 count and HIV viral load.
    cd4_code: int = 151
    hiv_load_code: int = 157
    # genderid of men; any other non-NULL code is a woman.
    male_code: int = 4
    # Transmission route labels by transferid, then the labels for other codes and for NULL.
    route_labels: tuple[tuple[int, str], ...] = ((47, "IDU"), (48, "HETERO"), (49, "HOMO"))
    route_other: str = "hhh"
    route_missing: str = "gg"
    # Right-closed age bands: (0, 39], (39, 49], (49, 59], (59, 1000].
    age_breaks: tuple[int, ...] = (0, 39, 49, 59, 1000)
    age_labels: tuple[str, ...] = ("<40", "40-49", "50-59", "60+")
    # Weeks after treatment end before a negative test counts as cure.
    cure_wait_weeks: int = 12
    # Patients younger than this are minors.
    minor_age: int = 18
    # Incidence is reported per this many person-years.
    rate_per: int = 100
    # Code of HCV screening in the screening/vaccination dictionary.
    screening_code: int = 149
    # Switch: a NULL personal number links to every NULL registry number (study behaviour).
    match_null_keys: bool = True
    # Switch: ignore confirmation tests without result text (off in the study).
    drop_missing_results: bool = False
    # Switch: keep one cohort row per patient, the registry course with the earliest
    # treatment end (off in the study, where two courses give two rows).
    one_row_per_subject: bool = False

    @property
    def hcv_codes(self) -> tuple[int, ...]:
        return self.rapid_codes + self.confirmation_codes

    @property
    def reference_year(self) -> int:
        return self.cutoff.year

    @property
    def cure_wait_days(self) -> int:
        return 7 * self.cure_wait_weeks

    def strict(self) -> "StudyConfig":
        """The opt-in corrections: NULL keys never link, missing results never cure."""
        return replace(self, match_null_keys=False, drop_missing_results=True)


DEFAULT = StudyConfig()
