"""Sign, value, unit and genotype of laboratory results typed as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.results import squish

# Parts of a measurement, in order, each with or without a space before it. The number is taken as
# long as it can be: its groups are the digits with thousands set apart, or plain digits, then
# decimals and exponent.
_GENOTYPE = "(?:([1-8][a-z]) )?"
_DETECTED = "(?:detected,? ?)?"
_SIGN = "(?:([<>]) ?)?"
_THOUSANDS = "[1-9][0-9]{0,2}(?:(?:,[0-9]{3}(?![0-9]))+|(?: [0-9]{3}(?![0-9]))+)"
_NUMBER = f"(?>(?:({_THOUSANDS})|([0-9]+))(?:[.,]([0-9]+))?(?:e([+-]?[0-9]+))?)"
_UNIT = r"(?: ?((?:\p{L}|%)[^ 0-9]*[0-9]?[^ 0-9]*))?"
MEASUREMENT = f"(?i)^{_GENOTYPE}{_DETECTED}{_SIGN}{_NUMBER}{_UNIT}$"


def measurement(text: Column | str) -> dict[str, Column]:
    """Columns ``genotype``, ``sign``, ``value`` and ``unit`` of a result such as ``3a <1,200 IU/mL``.

    A part that the text lacks is NULL; all are NULL for a text that is no measurement.
    """
    squished = squish(text)
    genotype, sign, grouped, plain, decimals, exponent, unit = (
        F.nullif(F.regexp_extract(squished, MEASUREMENT, i), F.lit("")) for i in range(1, 8))
    digits = F.coalesce(F.regexp_replace(grouped, "[ ,]", ""), plain)
    value = F.concat(digits, F.lit("."), F.coalesce(decimals, F.lit("0")), F.lit("E"), F.coalesce(exponent, F.lit("0")))
    return {"genotype": F.lower(genotype), "sign": sign, "value": value.try_cast("double"), "unit": F.lower(unit)}
