"""Column functions for access-log lines, all JVM-side (no Python UDF).

A line is split on single spaces; a field opening with ``"`` runs to the
next ``"`` that is followed by a space or the line end, and loses its quotes
(an empty quoted field is NULL). One regular expression walks the fields in
order: each match is a space and the field after it, continuing exactly where the
last match ended (``\\G``); the line gets a space in front for its first field.
Possessive repeats keep the match of a very long field off the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_PATTERN = r'\G (?:"(?:[^"]++|"(?! |\z))*+"(?= |\z)|[^ ]*+)'

# English month abbreviations accepted in the bracketed time.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
TIME_SHAPE = rf"^\d{{2}}/({MONTHS})/\d{{4}}:\d{{2}}:\d{{2}}:\d{{2}} [+-]\d{{4}}$"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def raw_tokens(line: Column) -> Column:
    """The fields of a line as matched, each with the space before it."""
    return F.regexp_extract_all(F.concat(F.lit(" "), line), F.lit(FIELD_PATTERN), 0)


def split_fields(line: Column) -> Column:
    """Array of the line's fields: separators removed, quoted fields unquoted.

    An empty line has one (empty) field. ``""`` becomes NULL, ``-`` stays.
    """
    # Cut off once, so that no later step counts characters of a token again.
    fields = F.transform(raw_tokens(line), lambda token: F.substring(token, 2, 1 << 30))

    def clean(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
        return F.when(field == '""', F.lit(None).cast("string")).when(quoted, inner).otherwise(field)

    return F.transform(fields, clean)


def log_time_text(f4: Column, f5: Column) -> Column:
    """Field 4 without its leading ``[``, a space, field 5 without its trailing ``]``."""
    return F.concat(F.regexp_replace(f4, r"^\[", ""), F.lit(" "), F.regexp_replace(f5, r"\]$", ""))


def parse_log_time(text: Column) -> Column:
    """UTC instant of a ``dd/MMM/yyyy:HH:mm:ss +hhmm`` time; NULL when invalid.

    Requires a two-digit day, an English month abbreviation and a real date
    (``31/Feb`` is NULL), and a ``+hhmm`` or ``-hhmm`` offset.
    """
    parsed = F.try_to_timestamp(text, F.lit(TIME_FORMAT))
    return F.when(text.rlike(TIME_SHAPE), parsed)


def tz_offset(f5: Column) -> Column:
    """The ``+hhmm`` offset text of field 5."""
    return F.regexp_replace(f5, r"\]$", "")


def used_device(agent: Column) -> Column:
    """The device of a user agent: its first parenthesised part.

    The text after the first ``(`` up to the next ``(`` or the end, cut
    before its first ``)``; ``''`` when there is no ``(``; ``Unknown`` for a
    NULL agent. Spaces and case are kept.
    """
    inner = F.split_part(F.split_part(agent, F.lit("("), F.lit(2)), F.lit(")"), F.lit(1))
    return F.coalesce(inner, F.lit("Unknown"))
