"""Version references derived from a registry row's key parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A study reference is prefix * STUDY_MULTIPLIER + number.
STUDY_MULTIPLIER = 1_000_000


def coded_reference(software_pn: str | Column = "software_pn", version: str | Column = "version") -> Column:
    """``P/N-Version``, or the part number alone when the version is null.

    Null when the part number is null. Text is joined as it is. (``concat_ws``
    would silently skip a null part number, so it is not used.)
    """
    pn = F.col(software_pn) if isinstance(software_pn, str) else software_pn
    v = F.col(version) if isinstance(version, str) else version
    return F.when(v.isNull(), pn).otherwise(F.concat(pn, F.lit("-"), v))


def study_reference(prefix: str | Column = "prefix", number: str | Column = "number") -> Column:
    """Decimal text of ``prefix * 1000000 + number``; null when either is null.

    This is arithmetic, so a seven-digit number carries into the prefix. Both
    parts are read as 64-bit integers; text that is not an integer fails the
    job (ANSI cast) rather than being guessed at.
    """
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    n = F.col(number) if isinstance(number, str) else number
    return (p.cast("bigint") * F.lit(STUDY_MULTIPLIER) + n.cast("bigint")).cast("string")


def loose_reference(reference: str | Column) -> Column:
    """A reference without outer white space and letter case."""
    return F.lower(F.regexp_replace(reference, r"(?U)^\s+|\s+$", ""))
