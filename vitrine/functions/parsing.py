"""Column expressions that read the shop's loose text fields into typed values.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first sale time as the ledger stores it.
SALE_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"

# A plain decimal number with optional surrounding white space (any Unicode space):
# optional sign, digits, then optionally a point and more digits. Group 1 is the
# number itself, group 2 its whole part.
_PLAIN_NUMBER = r"(?U)^\s*(([+-]?[0-9]+)(?:\.[0-9]+)?)\s*$"

# Any character that is not white space; a name without one is blank.
_NON_BLANK = r"(?U)\S"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_price(c: Column | str) -> Column:
    """Plain decimal text rounded half away from zero to 2 places, else null.

    Comma decimals, currency signs, letters, exponents, empty text and null all give
    null, as does a value too large for ``decimal(18,2)``.
    """
    number = F.regexp_extract(_col(c), _PLAIN_NUMBER, 1)
    return F.when(number != "", number.try_cast("decimal(18,2)"))


def read_whole(c: Column | str) -> Column:
    """Plain decimal text truncated toward zero to a whole number, else null."""
    whole = F.regexp_extract(_col(c), _PLAIN_NUMBER, 2)
    return F.when(whole != "", whole.try_cast("bigint"))


def whole_id(c: Column | str) -> Column:
    """An identifier as a whole number: numeric text such as '7.0' becomes 7.

    Text goes through a decimal first (a direct cast of '7.0' to an integer is not a
    number); text that is not a number is an error, as an id must be readable.
    """
    col = _col(c)
    return col.cast("decimal(38,10)").cast("bigint")


def active_flag(status: Column | str) -> Column:
    """False only for text equal to 'false' ignoring case; anything else, null too, is true."""
    return F.coalesce(F.lower(_col(status)) != F.lit("false"), F.lit(True))


def is_named(name: Column | str) -> Column:
    """True when the name holds at least one non-white-space character."""
    return F.coalesce(_col(name).rlike(_NON_BLANK), F.lit(False))


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (tabs and Unicode spaces included)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_person_type(c: Column | str) -> Column:
    """Person type upper-cased and stripped of surrounding white space; null stays null."""
    return F.upper(strip_space(c))


def money2(c: Column | str) -> Column:
    """A double or decimal rounded half away from zero to 2 places, as ``decimal(18,2)``."""
    return _col(c).try_cast("decimal(18,2)")


def percent2(c: Column | str) -> Column:
    """A percentage rounded to 2 places, as ``decimal(5,2)``."""
    return _col(c).try_cast("decimal(5,2)")


def money6(c: Column | str) -> Column:
    """A stored line total rounded to 6 places, as ``decimal(28,6)``."""
    return _col(c).try_cast("decimal(28,6)")


def sale_time(c: Column | str) -> Column:
    """The ledger's day-first sale time text as a timestamp without time zone."""
    return F.to_timestamp_ntz(_col(c), F.lit(SALE_TIME_FORMAT))


def net_total(qty: Column | str, unit_price: Column | str, discount_pct: Column | str) -> Column:
    """qty x price x (100 - discount) / 100, exact, as ``decimal(28,6)``; null if any factor is."""
    q, p, d = _col(qty), _col(unit_price), _col(discount_pct)
    exact = q.cast("decimal(20,0)") * p * (F.lit(100).cast("decimal(3,0)") - d) / F.lit(100).cast("decimal(3,0)")
    return exact.cast("decimal(28,6)")
