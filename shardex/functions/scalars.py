"""Column expressions shared by the jobs: numeric text, dates, booleans, hashing and text rendering.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text after trimming spaces: optional sign, digits with an optional point and digits,
# or a point and digits, then an optional exponent; or a signed Infinity; or NaN.  Java would
# also take suffixed ("1d") and hexadecimal ("0x1p3") forms and Spark takes "inf", so the
# pattern guards every cast.
NUMERIC_PATTERN = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)\z|^NaN\z"

# Accepted instants: yyyy-MM-dd, optionally followed by T or a space, HH:mm:ss, an optional
# fraction and an optional Z or +hh:mm / -hh:mm offset.  No zone means UTC.
INSTANT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\z"
)

INT_MIN = -2147483648
INT_MAX = 2147483647
LONG_MIN = -9223372036854775808
LONG_MAX = 9223372036854775807


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """A top-level column by its exact name, even if it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric_text(c) -> Column:
    return F.trim(col_of(c)).rlike(NUMERIC_PATTERN)


def text_to_double(c) -> Column:
    """Numeric text to double; anything else (and null) to null, never an error."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))


def text_to_float(c) -> Column:
    t = F.trim(col_of(c))
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("float"))


def double_fits_int(d: Column) -> Column:
    """True when a double is a whole number inside the 32-bit range."""
    return (~F.isnan(d)) & (d == F.floor(d)) & d.between(INT_MIN, INT_MAX)


def double_fits_long(d: Column) -> Column:
    return (~F.isnan(d)) & (d == F.floor(d)) & d.between(float(LONG_MIN), float(LONG_MAX))


def text_to_int(c) -> Column:
    """Whole numeric text inside the 32-bit range to int; other text to null."""
    d = text_to_double(c)
    return F.when(double_fits_int(d), d.cast("int"))


def text_to_long(c) -> Column:
    """Whole numeric text inside the 64-bit range to bigint, every digit kept; other text to null."""
    t = F.trim(col_of(c))
    exact = F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("decimal(38,18)"))
    wide = F.when(t.rlike(r"^[+-]?\d+\z"), t.try_cast("bigint"))
    return F.coalesce(wide, F.when(exact == F.floor(exact), exact.try_cast("bigint")))


def parse_instant(c) -> Column:
    """Date or date-time text to a UTC instant truncated to milliseconds; other text to null."""
    s = col_of(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, INSTANT_PATTERN, i)

    has = s.rlike(INSTANT_PATTERN)
    hour = F.when(part(4) == "", F.lit("00")).otherwise(part(4))
    minute = F.when(part(5) == "", F.lit("00")).otherwise(part(5))
    second = F.when(part(6) == "", F.lit("00")).otherwise(part(6))
    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.concat(second, F.lit("."), frac).cast("decimal(8,6)")
    local = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        hour.cast("int"), minute.cast("int"), seconds, F.lit("UTC"),
    )
    zone = part(8)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when(
        (zone == "") | (zone == "Z"), F.lit(0)
    ).otherwise(sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")))
    utc = F.timestamp_micros(F.unix_micros(local) - offset_min.cast("bigint") * F.lit(60_000_000))
    return F.when(has, F.date_trunc("MILLISECOND", utc))


def instant_ms(c) -> Column:
    """A timestamp column truncated to milliseconds."""
    return F.date_trunc("MILLISECOND", col_of(c))


def date_to_utc_midnight(c) -> Column:
    """A date as the instant of its midnight in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(col_of(c)).cast("bigint") * F.lit(86400))


def ntz_as_utc(c, tz: str) -> Column:
    """A timestamp without zone read as a UTC wall clock, whatever the session time zone."""
    return F.to_utc_timestamp(col_of(c).cast("timestamp"), F.lit(tz))


def iso_utc(c, tz: str) -> Column:
    """Render an instant as ISO-8601 UTC with milliseconds and a Z."""
    shown = col_of(c) if tz in ("UTC", "Etc/UTC", "Z", "GMT") else F.to_utc_timestamp(col_of(c), F.lit(tz))
    return F.date_format(shown, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def base64_flat(c) -> Column:
    """Standard base64 with padding and no line breaks."""
    return F.regexp_replace(F.base64(col_of(c)), r"[\r\n]", "")


def flag_from_text(c) -> Column:
    """Text starting with 1, t or T is true, any other text false, null stays null."""
    s = col_of(c)
    return F.when(s.isNull(), F.lit(None).cast("boolean")).otherwise(F.substring(s, 1, 1).isin("1", "t", "T"))


def shard_of(key, n: int) -> Column:
    """Stable shard number in 0..n-1 from the key text alone (first 32 bits of its MD5)."""
    h = F.conv(F.substring(F.md5(col_of(key)), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(n)).cast("int")


def row_text(cols: list[str]) -> Column:
    """A row's values in column order joined by ' | ', null written as 'null'."""
    return F.concat_ws(" | ", *[F.coalesce(quoted(c).cast("string"), F.lit("null")) for c in cols])


def lower_simple(c) -> Column:
    """Lower case, one code point per code point (dotted capital I to i, capital sigma to sigma)."""
    return F.lower(F.translate(col_of(c), "İΣ", "iσ"))
