"""Parsing of raw text values into typed columns.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them raises on bad input, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A decimal or scientific number between optional surrounding white space:
# optional sign, digits with an optional fraction (or a bare fraction such as
# .5), optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The usual case of it, short enough to fit a double: no spaces, plus or exponent, and at most 300 digits before the
# point. Possessive quantifiers, as there is nothing to try again.
USUAL_NUMBER = r"^-?[0-9]{1,300}+(?:\.[0-9]*+)?+\z"

# An optional minus, ASCII digits and an optional fraction: nothing that could be a typing error.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"

# Optional sign and ASCII digits only.
DIGITS_PATTERN = r"^[+-]?[0-9]+\z"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """Text exactly ``yyyy-MM-dd`` that forms a real calendar date, else null.

    The pattern fixes the layout, so the cheap text-to-date cast (no formatter)
    only has to reject impossible days such as 2021-02-30.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_number(c) -> Column:
    """Text that, once trimmed, is a finite decimal or scientific number, else null.

    Spark's own cast also accepts ``NaN``, ``Infinity``, hexadecimal and
    type-suffixed forms; the pattern keeps only plain numbers, and the final
    check drops values whose exponent overflows a double. Usual numbers can't
    overflow, so they are matched and converted once.
    """
    c = _col(c)
    value = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(c.rlike(USUAL_NUMBER), c.try_cast("double")).otherwise(F.when(F.abs(value) != F.lit(float("inf")), value))


def parse_plain_number(c) -> Column:
    """Text that is a plain number, without outer spaces, as a double; null for all other text, and beyond a double."""
    c = _col(c)
    value = F.when(c.rlike(PLAIN_NUMBER), c.cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_digits(c) -> Column:
    """Text of an optional sign and ASCII digits (spaces trimmed) as a double, else null."""
    c = _col(c)
    text = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.when(text.rlike(DIGITS_PATTERN), text.cast("double"))


def normalize_text(c) -> Column:
    """Trim U+0020 spaces, then upper-case the first letter of each space-separated
    word and lower-case the rest; empty text becomes null.

    ASCII text takes the fast built-in ``initcap`` (for ASCII, title case and
    upper case agree). Other text is cased word by word with ``upper``, because
    ``initcap`` title-cases (``ß`` becomes ``Ss``, ``ǆ`` becomes ``ǅ``). No
    Unicode normalisation is applied, so composed and decomposed spellings stay
    apart.
    """
    c = _col(c)
    trimmed = F.trim(c)
    words = F.split(trimmed, " ", -1)
    cased = F.transform(
        words,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
    )
    ascii_only = F.octet_length(c) == F.char_length(c)
    return F.when(trimmed != "", F.when(ascii_only, F.initcap(trimmed)).otherwise(F.array_join(cased, " ")))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
