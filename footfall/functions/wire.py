"""Wire formats of the sensor and offer topics.

Times on the wire look like ``2026-03-04 Time:09:05:07`` (UTC, whole seconds);
sensor ids look like ``Sid_7``; numbers may arrive as JSON numbers or as strings.
All helpers are built-in column expressions.  Time helpers work on epoch
microseconds or name UTC explicitly, so neither the session time zone nor its
daylight-saving gaps can shift a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The sensors' timestamp format, 'yyyy-MM-dd Time:HH:mm:ss', as a strict regex.
WIRE_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} Time:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

#: A JSON number (RFC 8259 grammar), the only text accepted as a loose number.
JSON_NUMBER_REGEX = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

#: Sensor ids are this prefix followed by the sensor number.
SENSOR_PREFIX = "Sid_"

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, computed from epoch time (no time zone rules)."""
    return F.date_from_unix_date(F.floor(_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_hour_of_day(ts: Column | str) -> Column:
    """The UTC hour of day, 0-23."""
    return F.pmod(F.floor(_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def format_wire_time(ts: Column | str) -> Column:
    """Timestamp -> ``yyyy-MM-dd Time:HH:mm:ss`` in UTC (null stays null).

    Built from epoch seconds, so the session time zone (and its daylight-saving
    gaps) never enters.
    """
    secs = F.floor(_micros(ts) / F.lit(1_000_000))
    of_day = F.pmod(secs, F.lit(86_400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(utc_date(ts).cast("string"), F.lit(" Time:"),
                    two(F.floor(of_day / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)), F.lit(":"),
                    two(F.pmod(of_day, F.lit(60))))


def parse_wire_time(text: Column | str) -> Column:
    """``yyyy-MM-dd Time:HH:mm:ss`` read as UTC -> timestamp; any other form or an
    impossible date or time -> null."""
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    made = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(17, 2), part(20, 2),
                                part(23, 2).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(t.rlike(WIRE_TIME_REGEX) & (part(17, 2) < 24) & (part(20, 2) < 60)
                  & (part(23, 2) < 60), made)


#: Characters stripped around loose numbers: space, tab, line feed, carriage return,
#: vertical tab and form feed.
WHITE_SPACE = " \t\n\r\u000b\f"


def trim_space(text: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(text), F.lit(WHITE_SPACE))


def loose_bigint(text: Column | str, trimmed: bool = False) -> Column:
    """A number given as JSON number text or a string holding one, truncated toward zero.

    Null when the text is not a number or the value does not fit a 64-bit integer.
    Pass ``trimmed=True`` when ``text`` is already stripped of white space (it is
    then referenced several times, so it should be a plain column).
    """
    t = _col(text) if trimmed else trim_space(text)
    # Cutting the digits after the point truncates however many there are; a decimal
    # would round them.
    whole = F.substring_index(t, ".", 1).try_cast("bigint")
    scientific = t.try_cast("decimal(38,18)").try_cast("bigint")
    return F.when(t.rlike(JSON_NUMBER_REGEX),
                  F.when(t.contains("e") | t.contains("E"), scientific).otherwise(whole))


def loose_int(text: Column | str, trimmed: bool = False) -> Column:
    """As :func:`loose_bigint`, for 32-bit integer fields (null when out of range)."""
    return loose_bigint(text, trimmed).try_cast("int")


def sensor_number(sensor_id: Column | str) -> Column:
    """The number in ``Sid_<digits>``; null for any other form or an overflowing number."""
    s = _col(sensor_id)
    return F.when(s.rlike(r"^Sid_[0-9]+\z"),
                  F.substring(s, len(SENSOR_PREFIX) + 1, 1 << 30).try_cast("bigint"))


def sensor_label(sensor_no: Column | str) -> Column:
    """``Sid_<n>`` for a sensor number, without leading zeros (null stays null)."""
    n = _col(sensor_no)
    return F.when(n.isNotNull(), F.concat(F.lit(SENSOR_PREFIX), n.cast("bigint").cast("string")))


def escape_non_ascii(text: Column | str) -> Column:
    """Replace every non-ASCII character by its JSON ``\\uXXXX`` escape (surrogate pairs
    for characters outside the Basic Multilingual Plane).  ASCII text is untouched,
    and only strings that contain non-ASCII characters are split at all."""
    t = _col(text)
    chars = F.regexp_extract_all(t, F.lit("(?s)."), 0)

    def escape(c: Column) -> Column:
        units = F.lower(F.hex(F.encode(c, "UTF-16BE")))
        second = F.when(F.length(units) > 4, F.concat(F.lit("\\u"), F.substring(units, 5, 4)))
        return F.when(c.rlike("^[\\x00-\\x7f]$"), c).otherwise(
            F.concat(F.lit("\\u"), F.substring(units, 1, 4), F.coalesce(second, F.lit(""))))

    return F.when(t.rlike("[^\\x00-\\x7f]"), F.array_join(F.transform(chars, escape), "")) \
            .otherwise(t)
