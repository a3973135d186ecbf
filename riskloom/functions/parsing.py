"""Strict parsers for string columns. Invalid input returns null instead of raising an error.

Spark's casts are lenient (``'1d'`` is 1.0, ``'2024'`` is a timestamp), so each parser validates the
format first. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, split, trim, when

INTEGER = r"[+-]?[0-9]+"
PLAIN_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
SCIENTIFIC_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIMESTAMP = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
DOTTED_QUAD = rf"{OCTET}(\.{OCTET}){{3}}"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return trim(text).rlike(rf"\A{pattern}\z")


def _read(text: Column, pattern: str, data_type: str) -> Column:
    return when(_matches_pattern(text, pattern), trim(text).try_cast(data_type))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null if the value overflows ``data_type``."""
    return _read(text, INTEGER, data_type)


def parse_amount(text: Column) -> Column:
    """Parse a finite number written as ASCII digits with an optional sign and fractional part."""
    amount = _read(text, PLAIN_DECIMAL, "double")
    return when(F.abs(amount) < float("inf"), amount)


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _read(text, TIMESTAMP, "timestamp_ntz")


def parse_ip_address(text: Column) -> Column:
    """Parse an IP address into a double, from a dotted quad without leading zeros or from a decimal number."""
    octets = split(trim(text), r"\.")
    address = sum(get(octets, i).try_cast("double") * 256 ** (3 - i) for i in range(4))
    return when(_matches_pattern(text, DOTTED_QUAD), address).otherwise(
        _read(text, SCIENTIFIC_DECIMAL, "double")
    )


def ip_address_to_long(address: Column) -> Column:
    """Truncate a numeric address toward zero. Return null for NaN or values outside the signed 64-bit range."""
    return when(address < float(2**63), address.try_cast("bigint"))
