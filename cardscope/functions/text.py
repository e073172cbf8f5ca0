"""Text cleanup of report fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(col) -> Column:
    """Remove leading and trailing spaces (only the space character)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def normalize_text(col, case: str | None = None) -> Column:
    """Trim, then optionally lower- or upper-case a text field."""
    out = trimmed(col)
    if case == "lower":
        return F.lower(out)
    if case == "upper":
        return F.upper(out)
    return out


def parse_flag(col) -> Column:
    """True only for the text ``true`` in any case or padding; NULL stays NULL.

    ``t``, ``1``, ``yes`` and ``false`` are all false.  Booleans are accepted
    too, through their text form.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c.cast("string"))) == F.lit("true")
