"""Named checks that ``custom`` rules refer to.

Each check maps a value Column (the cell text) to a boolean Column that is
true when the value fails.  All are native expressions; a check may also be
a ``pandas_udf`` returning booleans when no built-in expression fits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgate.functions.text import is_present, java_trim

Check = Callable[[Column], Column]

# Base64 text: groups of four from the standard alphabet, '=' padding at the end.
_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
# Control characters other than tab, line feed and carriage return.
_CONTROL = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]"
# A plain e-mail address: local part, '@', dotted domain.
_EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$"


def _base64(v: Column) -> Column:
    return ~java_trim(v).rlike(_BASE64)


def _well_formed(v: Column) -> Column:
    return v.rlike(_CONTROL) | (F.octet_length(v) > F.lit(65535))


def _email(v: Column) -> Column:
    return ~java_trim(v).rlike(_EMAIL)


def _no_padding(v: Column) -> Column:
    return v != java_trim(v)


CUSTOM_CHECKS: dict[str, Check] = {
    "base64": _base64,
    "well_formed": _well_formed,
    "email": _email,
    "no_padding": _no_padding,
}


def custom_check_failed(name: Column, value: Column, registry: dict[str, Check]) -> Column:
    """True when the check called ``name`` rejects a present value.

    Names missing from the registry fail closed: the value is reported, so a
    misspelt check name cannot let data through unnoticed.
    """
    outcome: Column = F.lit(True)
    for check_name in sorted(registry, reverse=True):
        outcome = F.when(name == F.lit(check_name), registry[check_name](value)).otherwise(outcome)
    return is_present(value) & F.coalesce(outcome, F.lit(False))
