"""Text predicates and number parsing with Java semantics, as native Columns.

The rules were written against Java's ``String.trim`` and
``Double.parseDouble``; Spark's own ``trim`` and casts differ (tabs, ``inf``,
``1d``), so the exact behaviour is restated here with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020, which Java's String.trim strips from both ends.
_JAVA_TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Unicode white space (the White_Space property plus the four separator
# controls U+001C..U+001F), used by the metadata gate's blank test.
_UNICODE_BLANK = r"^[\p{IsWhite_Space}\x{1c}-\x{1f}]*$"

# Number text that Java's Double.parseDouble reads: optional sign, then NaN,
# Infinity, or a decimal with optional fraction and exponent.
JAVA_DOUBLE = r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

# Whole-number text accepted for BIGINT and INT columns.
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"

# Record and cell time stamps: date, time, optional fraction.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# Epoch milliseconds: digits, with a leading minus before 1970.
EPOCH_MILLIS = r"\A-?[0-9]+\z"

# Time stamps are microseconds in 64 bits, so this is the greatest count of milliseconds.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def java_trim(c: Column) -> Column:
    """Strip characters up to U+0020 from both ends, as Java's trim does."""
    return F.regexp_replace(c, _JAVA_TRIM, "")


def is_blank(c: Column) -> Column:
    """NULL, empty, or only Unicode white space; never NULL itself."""
    return c.isNull() | c.rlike(_UNICODE_BLANK)


def is_present(v: Column) -> Column:
    """A value reaches the checks: not NULL and not empty after Java trim."""
    return v.isNotNull() & (java_trim(v) != F.lit(""))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as Java's String.length counts."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def java_double(t: Column) -> Column:
    """Read already-trimmed text as a Java double; NULL when Java would throw."""
    return F.when(t.rlike(JAVA_DOUBLE), t.try_cast("double"))


def is_java_double(t: Column) -> Column:
    return F.coalesce(t.rlike(JAVA_DOUBLE), F.lit(False))


def parse_timestamp_text(t: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.f]' text as timestamp_ntz, NULL when unreadable."""
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def epoch_millis_to_ntz(t: Column) -> Column:
    """Epoch milliseconds (UTC) as timestamp_ntz, NULL outside the range of time stamps."""
    millis = t.try_cast("bigint")
    return F.when(
        t.rlike(EPOCH_MILLIS) & millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
        F.timestamp_millis(millis).cast("timestamp_ntz"),
    )
