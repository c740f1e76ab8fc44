"""Column expressions for the tests the lists apply to copies, shelves and records.

All tests are built from JVM-side expressions (``contains``, ``isin``,
``rlike``), so they stay inside whole-stage code generation.  A NULL input
makes every name and modifier test false, never NULL, so the tests can be
combined with ``&`` and negated safely.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shelving-location names that the consortium new-items list leaves out (exact names).
EXCLUDE_ALL = ("Magazines", "MAGAZINES", "PERIODICALS", "Periodicals", "ADULT MAGAZINES",
               "Stacks", "Storage", "CHILDREN'S MAGAZINES", "ADULTOS ESPANOL REVISTAS")

# Exact names that the system new-items list leaves out.
EXCLUDE_SYSTEM = ("Magazines", "MAGAZINES", "PERIODICALS", "ADULT MAGAZINES", "Stacks",
                  "Storage", "CHILDREN'S MAGAZINES", "ADULTOS ESPANOL REVISTAS",
                  "Adult Magazines", "Young Adult Magazines")

# Substrings that mark a young-adult shelf.
YOUNG_ADULT = ("YA", "Young Adult", "YOUNG ADULT")

# Substrings that mark a children's shelf, and exact names that still do not count.
KIDS = ("Children", "CHILDREN", "JUV", "JUVENILE", "Juvenile", "YOUTH", "Youth")
KIDS_EXCEPT = ("Juvenile Magazines", "CHILDREN'S MAGAZINES", "MAGAZINES", "Magazines")

# Substrings that mark a magazine shelf, excluded from the most-borrowed lists.
MAGAZINE = ("Magazines", "MAGAZINES", "PERIODICALS", "ADULT MAGAZINES", "CHILDREN'S MAGAZINES",
            "ADULTOS ESPANOL REVISTAS")

# The magazine substrings as the shipped non-video 90-day list spelled them: its last
# token ran over three lines, each space followed by a line feed.
MAGAZINE_AS_SHIPPED = MAGAZINE[:-1] + ("ADULTOS \nESPANOL \nREVISTAS",)

# Substrings that mark a video shelf.
VIDEO = ("DVD", "Video")

# Phrase of the large-print shelves, matched in any letter case.
LARGE_PRINT = "large print"

# Circulation modifiers (exact values) of the video and audiobook lists, and the
# substring the non-DVD list rejects.
VIDEO_MODIFIERS = ("DVD", "Bluray", "DVD Box Set")
AUDIOBOOK_MODIFIERS = ("Audiobook CD",)
DVD_TOKEN = "DVD"

# Publication years of the new-arrival lists.
DEFAULT_YEARS = (2015, 2016)

# Placeholder ids: the pre-catalogued copy.
PLACEHOLDER_COPY = -1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_true(c: str | Column) -> Column:
    """True only for a true value; NULL counts as false."""
    return F.coalesce(_col(c), F.lit(False))


def all_true(*cols: str | Column) -> Column:
    return reduce(lambda a, b: a & b, [is_true(c) for c in cols])


def full_flags(prefix: str = "") -> Column:
    """opac_visible, holdable and circulate all true."""
    return all_true(f"{prefix}opac_visible", f"{prefix}holdable", f"{prefix}circulate")


def contains_any(c: str | Column, tokens: Iterable[str]) -> Column:
    """The text contains at least one token (case-sensitive); NULL is false."""
    c = _col(c)
    return is_true(reduce(lambda a, b: a | b, [c.contains(t) for t in tokens]))


def contains_none(c: str | Column, tokens: Iterable[str]) -> Column:
    """The text is not NULL and contains none of the tokens."""
    return _col(c).isNotNull() & ~contains_any(c, tokens)


def equals_any(c: str | Column, values: Iterable[str]) -> Column:
    """The text equals one of the values exactly; NULL is false."""
    return is_true(_col(c).isin(list(values)))


def equals_none(c: str | Column, values: Iterable[str]) -> Column:
    """The text is not NULL and equals none of the values."""
    return _col(c).isNotNull() & ~equals_any(c, values)


def contains_ignore_case(c: str | Column, phrase: str) -> Column:
    return is_true(F.lower(_col(c)).contains(phrase.lower()))


def kids_name(c: str | Column) -> Column:
    return contains_any(c, KIDS) & ~equals_any(c, KIDS_EXCEPT)


def available_copy(prefix: str = "") -> Column:
    """A real copy (not the placeholder) that is visible, holdable and circulating."""
    return (F.col(f"{prefix}id") != PLACEHOLDER_COPY) & full_flags(prefix)


# MARC tests are plain regular-expression searches on the raw MARCXML text.  ``(?s)``
# lets ``.`` match line breaks; Java counts a supplementary character as one ``.``.
SERIAL_LEADER = r"(?s)<leader>.{7}[bs]"


def year_pattern(years: Iterable[int]) -> str:
    alternatives = "|".join(str(int(y)) for y in years)
    return r"(?s)<controlfield tag=.008.>.{7}(?:" + alternatives + ")"


def non_serial(marc: str | Column = "marc") -> Column:
    """No bibliographic level b or s after ``<leader>``; NULL stays NULL."""
    return ~_col(marc).rlike(SERIAL_LEADER)


def in_years(marc: str | Column = "marc", years: Iterable[int] = DEFAULT_YEARS) -> Column:
    """Control field 008 gives one of the years; NULL stays NULL."""
    return _col(marc).rlike(year_pattern(years))


def ntz(ts: str) -> Column:
    """A timestamp-without-zone literal, e.g. ``ntz('2016-07-01 00:00:00')``."""
    return F.lit(ts).cast("timestamp_ntz")


def window_start(as_of: str, days: int) -> Column:
    """``as_of`` minus ``days`` days, as a literal the optimizer folds."""
    return ntz(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")


def days_back(as_of: str, days: int | Column) -> tuple[Column, Column]:
    """The date ``days`` days before ``as_of`` as year-month-day and month-day-year text."""
    day = F.date_sub(F.to_date(ntz(as_of)), days)
    return F.date_format(day, "yyyy-MM-dd"), F.date_format(day, "MM-dd-yyyy")
