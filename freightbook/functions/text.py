"""Text normalisation and extraction over note, plate and trip-id columns.

Every function maps Column -> Column and is built from JVM-side Spark SQL
expressions, so it stays inside whole-stage code generation.  Regular
expressions are Java patterns; ``(?U)`` makes ``\\s`` match every Unicode
white-space character (no-break space included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightbook.functions.common import as_col

# Leading or trailing Unicode white space.
_OUTER_BLANKS = r"(?U)^\s+|\s+$"
# Trip number: upper-case VG (also inside a word), optional blanks, a hyphen
# or an en dash, optional blanks, then ASCII digits.
TRIP_PATTERN = r"(?U)VG\s*[-–]\s*([0-9]+)"
# Service day: a star immediately followed by DD/MM in ASCII digits.
SERVICE_DAY_PATTERN = r"\*([0-9]{2}/[0-9]{2})"
# The word standing right before a standalone VG marker word.
MARKER_WORD_PATTERN = r"(?U)(?<!\S)(\S+)\s+VG(?!\S)"
# Text a missing note turns into before the rule tests.
MISSING_NOTE = "NAN"


def strip_blanks(col) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    return F.regexp_replace(as_col(col), _OUTER_BLANKS, "")


def normalize_plate(col) -> Column:
    """Comparable plate key: NULL to '', strip, upper-case, drop spaces and hyphens.

    Dots and every other character stay.  Idempotent.
    """
    c = F.coalesce(as_col(col), F.lit(""))
    return F.translate(F.upper(strip_blanks(c)), " -", "")


def normalize_note(col) -> Column:
    """Note as the posting rules read it: upper-cased, stripped, NULL as 'NAN'."""
    c = as_col(col)
    return F.when(c.isNull(), F.lit(MISSING_NOTE)).otherwise(strip_blanks(F.upper(c)))


def extract_trip(col) -> Column:
    """Trip number after the first 'VG' + hyphen or en dash, as a long.

    Case-sensitive, no word boundary, leading zeros dropped; NULL when there is
    no such marker or the number does not fit in 64 bits.
    """
    return F.regexp_extract(as_col(col), TRIP_PATTERN, 1).try_cast("long")


def has_service_day(col) -> Column:
    """True when the note holds '*DD/MM' (digits not checked as a date); NULL note is false."""
    return F.coalesce(as_col(col).rlike(SERVICE_DAY_PATTERN), F.lit(False))


def note_service_day(col) -> Column:
    """The 'DD/MM' text of the first '*DD/MM' in the note, else NULL."""
    return F.nullif(F.regexp_extract(as_col(col), SERVICE_DAY_PATTERN, 1), F.lit(""))


def service_day(note, ts) -> Column:
    """Service day text: the note's first '*DD/MM', else the shipment's own 'dd/MM'."""
    return F.coalesce(note_service_day(note), F.date_format(as_col(ts), "dd/MM"))


def marker_word(note_key) -> Column:
    """Word right before the first standalone 'VG' word that is not the first word.

    Takes an already normalised note (see ``normalize_note``); NULL when none.
    """
    return F.nullif(F.regexp_extract(as_col(note_key), MARKER_WORD_PATTERN, 1), F.lit(""))


def tracker_trip_key(col) -> Column:
    """Exact comparable key of a trip id exported by the tracker.

    The stripped text must be a plain decimal number (ASCII digits with at most
    one '.'); anything else gives NULL.  The key is the number without leading
    zeros and trailing fractional zeros, with the decimal point removed:
    '120.0' -> '120', '1.234' -> '1234', ' 0123 ' -> '123', '0' -> '0'.
    A shipment trip matches when its decimal text equals the key.
    """
    t = strip_blanks(as_col(col))
    valid = t.rlike(r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    whole = F.regexp_replace(F.regexp_extract(t, r"^([0-9]*)", 1), r"^0+", "")
    fraction = F.regexp_replace(F.regexp_extract(t, r"\.([0-9]*)$", 1), r"0+$", "")
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(valid, F.concat(whole, fraction))


def normalize_id(col) -> Column:
    """Digit-id text for comparisons: NULL to '', strip, drop spaces, dots and hyphens.

    Commas and leading zeros stay (' 1.234-5 ' -> '12345', '007' -> '007',
    '1,5' -> '1,5').  Trip matching uses ``tracker_trip_key``, which reads the
    id as an exact number instead.
    """
    c = F.coalesce(as_col(col).cast("string"), F.lit(""))
    return F.translate(strip_blanks(c), " .-", "")


def coerce_numeric(col) -> Column:
    """An exported id as an exact number (decimal(38,6)); text that is not a number gives NULL."""
    return strip_blanks(as_col(col)).try_cast("decimal(38,6)")


def trip_text(col) -> Column:
    """Decimal text of an extracted trip number, the form tracker keys are compared with."""
    return as_col(col).cast("string")
