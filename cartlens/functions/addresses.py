"""IPv4 address and CIDR expressions made only of built-in Spark functions.

Everything here returns a :class:`~pyspark.sql.Column`, so the work stays in
the JVM inside whole-stage code generation; no Python runs per row.

Conventions:

* An address is valid when it is exactly four decimal octets 0-255 joined by
  dots, with nothing else around it (no blanks, no trailing newline).
* The value of an address is its unsigned 32-bit number held in a ``long``.
* A block ``a.b.c.d/n`` has base value ``a.b.c.d`` (not masked) and size
  ``n`` in 0-32.  An address is inside the block when its value with the
  low ``32 - n`` bits cleared equals the base.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet, 0-255 in decimal, leading zeros allowed as in "010".
OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
ADDRESS = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}"
PREFIX = r"(?:3[0-2]|[12]?[0-9])"
# Java regular expressions: \z is the true end of input, unlike $.
ADDRESS_PATTERN = rf"^{ADDRESS}\z"
CIDR_PATTERN = rf"^{ADDRESS}/{PREFIX}\z"

ADDRESS_SPACE = 1 << 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_address(ip: Column | str) -> Column:
    """True for a well-formed address, false otherwise, null for null."""
    return _col(ip).rlike(ADDRESS_PATTERN)


def _octets_value(text: Column) -> Column:
    parts = F.split(text, r"\.")
    value = F.lit(0).cast("long")
    for i in range(4):
        value = value * F.lit(256) + F.get(parts, i).cast("long")
    return value


def address_value(ip: Column | str) -> Column:
    """Unsigned 32-bit value of a valid address; null for null or malformed."""
    ip = _col(ip)
    return F.when(is_valid_address(ip), _octets_value(ip))


def octets(ip: Column | str) -> Column:
    """The dot-separated parts of an address text, as an array of strings."""
    return F.split(_col(ip), r"\.")


def value_of_octets(ip: Column | str, parts: Column | str) -> Column:
    """Address value from a precomputed :func:`octets` column; null when invalid.

    Splitting once into a column of its own lets the four octet reads share
    one split instead of repeating it per octet.
    """
    value = F.lit(0).cast("long")
    for i in range(4):
        value = value * F.lit(256) + F.get(_col(parts), i).cast("long")
    return F.when(is_valid_address(ip), value)


def mask_for(size: int) -> int:
    """The network mask of a prefix length as an unsigned 32-bit number."""
    if not 0 <= size <= 32:
        raise ValueError(f"prefix length must be 0-32, got {size}")
    return (ADDRESS_SPACE - 1) ^ ((1 << (32 - size)) - 1)


def masked_value(value: Column | str, size: int | Column | str) -> Column:
    """Keep the top ``size`` bits of an address value; size 0 gives 0.

    ``size`` may be a Python int (folded into a literal mask) or a column.
    """
    value = _col(value)
    if isinstance(size, int):
        return value.bitwiseAND(F.lit(mask_for(size)))
    block = F.pow(F.lit(2), F.lit(32) - _col(size)).cast("long")
    return value - F.pmod(value, block)


def dotted(value: Column | str) -> Column:
    """Dotted form of an unsigned address value, without leading zeros."""
    value = _col(value)
    octets = [F.shiftright(value, shift).bitwiseAND(F.lit(255)).cast("string")
              for shift in (24, 16, 8, 0)]
    return F.when(value.isNotNull(), F.concat_ws(".", *octets))


def signed32(value: Column | str) -> Column:
    """Read an unsigned 32-bit value as a two's-complement int."""
    value = _col(value)
    return F.when(value >= F.lit(1 << 31), value - F.lit(ADDRESS_SPACE)).otherwise(value).cast("int")


def is_valid_cidr(network: Column | str) -> Column:
    """True when the text is ``a.b.c.d/n`` with a valid address and n 0-32."""
    return _col(network).rlike(CIDR_PATTERN)


def network_base_value(network: Column | str) -> Column:
    """Unsigned value of the base address of a valid CIDR; not masked."""
    network = _col(network)
    return F.when(is_valid_cidr(network), _octets_value(F.substring_index(network, "/", 1)))


def network_size(network: Column | str) -> Column:
    """Prefix length of a valid CIDR, else null."""
    network = _col(network)
    return F.when(is_valid_cidr(network), F.substring_index(network, "/", -1).cast("int"))


def range_start(network: Column | str) -> Column:
    """First address covered by a valid CIDR, ignoring host bits of its base."""
    return masked_value(network_base_value(network), network_size(network))
