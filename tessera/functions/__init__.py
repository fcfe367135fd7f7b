"""Column expressions that clean whole columns inside the JVM.

Each helper takes and returns a ``Column`` so it composes into a single
``select`` and stays inside whole-stage code generation.
"""

from tessera.functions.columns import (
    ACCENTED,
    COMBINING,
    UNACCENTED,
    combine_day_hour,
    cut,
    fold_accents,
    fresh,
    hours_between,
    iso_duration_seconds,
    normalize_date,
    normalize_whitespace,
    parse_decimal_comma,
    parse_tags,
    strip_html,
    decode_entities,
    utc_timestamp,
    year_month,
)

__all__ = [
    "ACCENTED",
    "COMBINING",
    "UNACCENTED",
    "combine_day_hour",
    "cut",
    "decode_entities",
    "fold_accents",
    "fresh",
    "hours_between",
    "iso_duration_seconds",
    "normalize_date",
    "normalize_whitespace",
    "parse_decimal_comma",
    "parse_tags",
    "strip_html",
    "utc_timestamp",
    "year_month",
]
