"""Free-text laboratory result rules.

Results are typed by hand in English and Georgian: words, signs and viral loads
in many spellings. The study reduces each text to a *token* and calls the token
positive when it holds a positive marker or is a number above a threshold.
Two rules exist and they deliberately differ:

* the **screening** rule keeps the case of the original text (so ``Positive``
  is not positive) and, when a unit is present, needs exactly one digit run;
* the **confirmation** rule works on the lower-cased text and reads the first
  digit run whenever the text holds a unit or any digit (so ``3+`` reads 3).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, NEGATIVE, POSITIVE, StudyConfig

# Unicode-aware white space (tab, no-break space and other blanks included).
_WHITE_SPACE = r"(?U)\s+"
# Runs of ASCII digits only; other scripts' digits are not numbers here.
_DIGITS = "[0-9]+"
# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(text: Column | str) -> Column:
    """Trim the text and collapse every inner run of white space to one space."""
    return F.trim(F.regexp_replace(_col(text), _WHITE_SPACE, " "))


def compact(text: Column | str) -> Column:
    """Squished text with every space and comma removed (``1,200 000`` -> ``1200000``)."""
    return F.regexp_replace(squish(text), "[ ,]", "")


def lowered(text: Column | str) -> Column:
    """Compact text in Unicode lower case."""
    return F.lower(compact(text))


def cleaned(text: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """Lower-cased compact text with the genotype marker removed in one left-to-right pass."""
    return F.regexp_replace(lowered(text), cfg.genotype_marker, "")


def normalized_columns(text: Column | str, cfg: StudyConfig = DEFAULT) -> dict[str, Column]:
    """The four normalisation stages as named columns, in order."""
    return {
        "squished": squish(text),
        "compact": compact(text),
        "lowered": lowered(text),
        "cleaned": cleaned(text, cfg),
    }


def digits_only(text: Column | str) -> Column:
    """The text with every character except ASCII digits removed."""
    return F.regexp_replace(_col(text), "[^0-9]", "")


def screening_token(text: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """Token of the screening rule.

    With the unit marker in the cleaned text, the token is the one digit run of
    the cleaned text (NULL when there are none or several); otherwise it is the
    compact text, case and genotype marker kept.
    """
    clean = cleaned(text, cfg)
    runs = F.regexp_extract_all(clean, F.lit(_DIGITS), 0)
    return (F.when(clean.contains(cfg.unit_marker),
                   F.when(F.size(runs) == 1, F.get(runs, 0)))
            .otherwise(compact(text)))


def confirmation_token(text: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """Token of the confirmation rule.

    With the unit marker or any digit in the cleaned text, the token is the first
    digit run (NULL when there is none); otherwise it is the cleaned text.
    """
    clean = cleaned(text, cfg)
    numeric = clean.contains(cfg.unit_marker) | clean.rlike("[0-9]")
    return F.when(numeric, F.regexp_substr(clean, F.lit(_DIGITS))).otherwise(clean)


def is_positive_token(token: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """True when the token holds a positive marker or is a plain number above the threshold.

    NULL for a NULL token. The number must look like a decimal number, so ``NaN``,
    ``Infinity`` and ``30d`` (which a bare cast accepts) are not numbers.
    """
    tok = _col(token)
    marker = F.lit(False)
    for m in cfg.positive_markers:
        marker = marker | tok.contains(m)
    number = F.when(tok.rlike(PLAIN_NUMBER), tok.try_cast("double"))
    return marker | F.coalesce(number > F.lit(cfg.positive_threshold), F.lit(False))


def classify_token(token: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """``Pozitive`` for a positive token, otherwise ``Negative`` (NULL token included)."""
    return F.when(is_positive_token(token, cfg), F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))


def screening_class(text: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """Class of a result text under the case-sensitive screening rule."""
    return classify_token(screening_token(text, cfg), cfg)


def confirmation_class(text: Column | str, cfg: StudyConfig = DEFAULT) -> Column:
    """Class of a result text under the confirmation rule (NULL text is negative)."""
    return classify_token(confirmation_token(text, cfg), cfg)


def null_na_strings(text: Column | str, values: tuple[str, ...] = ("", "NA")) -> Column:
    """Opt-in cleaning: the exact strings in ``values`` become NULL, all else passes."""
    c = _col(text)
    return F.when(~c.isin(*values) | c.isNull(), c)
