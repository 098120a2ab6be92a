"""Parse exported strings into typed values. Invalid or out-of-range values become null instead of failing the job."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, regexp_extract, when
from pyspark.sql.types import DataType

from tallyband.functions.dates import iso_date

MONEY_TYPE = "decimal(18,2)"
SCIENTIFIC_NOTATION_PATTERN = r"^[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)[eE]([+-]?[0-9]++)[\x00-\x20]*+\z"


def try_bigint(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring padding and leading zeros, so ``' 007'`` and ``'7'`` yield the same key."""
    return text.try_cast("bigint")


def try_money(text: Column) -> Column:
    """Parse an amount to two decimal places, ignoring padding and rounding half away from zero.

    Spark's cast hangs or throws on extreme exponents and treats zero with a large exponent as an overflow. Exponents
    too large for the mantissa to offset are therefore handled before the cast: the amount is either 0.00 or overflows.
    """
    raw = text.cast("string")
    exponent = regexp_extract(raw, SCIENTIFIC_NOTATION_PATTERN, 1).try_cast("double")
    is_safe_exponent = F.abs(exponent) <= length(raw) + 18
    sanitised = (
        when(~raw.contains("e") & ~raw.contains("E"), raw)
        .when(exponent.isNull(), None)
        .when(~raw.rlike("^[^eE1-9]*+[1-9]"), "0")
        .when(is_safe_exponent, raw)
        .when(exponent < 0, "0")
    )
    return sanitised.try_cast(MONEY_TYPE)


def _make_regex_parser(pattern: str, type_name: str) -> Callable[[Column], Column]:
    return lambda text: when(text.rlike(rf"^(?:{pattern})\z"), text.try_cast(type_name))


# Ordered from narrowest to widest type. A plain cast would also accept padding, 'NaN', 'yes' or '2025-1'.
STRICT_PARSERS = {
    "bigint": _make_regex_parser(r"[+-]?[0-9]+", "bigint"),
    "double": _make_regex_parser(
        r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", "double"
    ),
    "boolean": _make_regex_parser(r"(?i)true|false", "boolean"),
    "date": iso_date,
}


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type`` with the type's strict parser, or with ``try_cast`` if it has none."""
    parser = STRICT_PARSERS.get(data_type.simpleString())
    return parser(text) if parser else text.try_cast(data_type)
