"""Column -> Column functions: text, money, dates and labels."""

from freightbook.functions.dates import (
    as_date,
    format_dmy,
    in_period,
    month_start,
    parse_dmy,
    parse_dmy_text,
    validate_period,
)
from freightbook.functions.labels import customer_label, full_label
from freightbook.functions.money import format_brl
from freightbook.functions.text import (
    coerce_numeric,
    extract_trip,
    has_service_day,
    marker_word,
    normalize_id,
    normalize_note,
    normalize_plate,
    note_service_day,
    service_day,
    strip_blanks,
    tracker_trip_key,
    trip_text,
)

__all__ = [
    "as_date",
    "coerce_numeric",
    "customer_label",
    "extract_trip",
    "format_brl",
    "format_dmy",
    "full_label",
    "has_service_day",
    "in_period",
    "marker_word",
    "month_start",
    "normalize_id",
    "normalize_note",
    "normalize_plate",
    "note_service_day",
    "parse_dmy",
    "parse_dmy_text",
    "service_day",
    "strip_blanks",
    "tracker_trip_key",
    "trip_text",
    "validate_period",
]
