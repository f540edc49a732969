"""Expressions over raw purchase lines and timestamp text.

A raw line is ``product_name,product_category,product_price,tstmp,client_ip``
with no header.  Fields are split at commas outside double quotes, the
quotes around a field are dropped and an empty field is null.  Everything
is a built-in expression, so parsing runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = ("product_name", "product_category", "product_price", "tstmp", "client_ip")

# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.
QUOTE_AWARE_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'
# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
# The written local time of an event, yyyy-MM-ddTHH:mm:ss.SSS in ASCII digits.
LOCAL_TIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})"
# The same time immediately followed by a zone offset, Z or +HH:MM / -HH:MM.
ZONED_TIME = LOCAL_TIME + r"(Z|[+-][0-9]{2}:[0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Array of the raw field texts of a line, quotes still in place.

    Lines without any double quote take a plain split; only quoted lines pay
    for the quote-aware pattern.
    """
    line = _col(line)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",")).otherwise(
        F.split(line, QUOTE_AWARE_COMMA))


def field_count(line: Column | str) -> Column:
    """Number of fields in a line (an empty line has one empty field)."""
    return F.size(split_fields(line))


def clean_field(raw: Column) -> Column:
    """Drop the double quotes around a field; an empty field becomes null.

    Plain string functions, not a regular expression: this runs for every
    field of every line.
    """
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    unquoted = F.when(quoted, raw.substr(F.lit(2), F.length(raw) - F.lit(2))).otherwise(raw)
    return F.nullif(unquoted, F.lit(""))


def field(fields: Column, position: int) -> Column:
    """The cleaned field at a 0-based position; null when it is missing."""
    return clean_field(F.get(fields, position))


def parse_price(text: Column | str) -> Column:
    """A price field as double when it is a decimal number, else null."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def typed_fields(fields: Column | str) -> list[Column]:
    """The five typed purchase fields from a :func:`split_fields` array."""
    fields = _col(fields)
    name, category, price, tstmp, ip = (field(fields, i) for i in range(5))
    return [name.alias("product_name"), category.alias("product_category"),
            parse_price(price).alias("product_price"), tstmp.alias("tstmp"), ip.alias("client_ip")]


def parse_line(line: Column | str) -> list[Column]:
    """The five typed purchase fields of a line, named as in the purchase table."""
    return typed_fields(split_fields(line))


def local_event_time(text: Column | str) -> Column:
    """First ``yyyy-MM-ddTHH:mm:ss.SSS`` in the text as a zone-less timestamp.

    Any zone offset after it is ignored, so the session time zone never
    changes the value.  Null when there is no match or the first match is
    not a real calendar time.
    """
    written = F.regexp_extract(_col(text), LOCAL_TIME, 0)
    return F.when(written != "", F.translate(written, "T", " ").try_cast("timestamp_ntz"))


def first_real_local_time(text: Column | str) -> Column:
    """Like :func:`local_event_time` but skips matches that are not real times."""
    text = _col(text)
    first = local_event_time(text)
    found = F.regexp_extract_all(text, F.lit(LOCAL_TIME), 0)
    times = F.transform(found, lambda s: F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz"))
    real = F.filter(times, lambda t: t.isNotNull())
    return F.coalesce(first, F.get(real, 0))


def event_date(text: Column | str) -> Column:
    """Date part of :func:`local_event_time`."""
    return F.to_date(local_event_time(text))


def zoned_time_text(text: Column | str) -> Column:
    """The first written time immediately followed by an offset, as text ('' if none)."""
    return F.regexp_extract(_col(text), ZONED_TIME, 0)


def instant_of_zoned_text(written: Column | str) -> Column:
    """The instant of a :func:`zoned_time_text` value, read in its own offset."""
    written = _col(written)
    return F.when(written != "", F.try_to_timestamp(written, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")))
