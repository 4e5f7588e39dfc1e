"""IPv4 addresses and CIDR blocks as unsigned 32-bit numbers in BIGINT columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
CIDR_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}/(3[0-2]|[12]?[0-9])$"


def _number(text: Column, pattern: str) -> Column:
    octets = [F.regexp_extract(text, pattern, i).cast("bigint") for i in range(1, 5)]
    value = (
        F.shiftleft(octets[0], 24)
        + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8)
        + octets[3]
    )
    return F.when(text.rlike(pattern), value)


def ipv4_to_long(ip: Column) -> Column:
    """Dotted-quad text to its unsigned value; NULL for IPv6, host names or junk."""
    return _number(ip, IPV4_PATTERN)


def cidr_prefix(network: Column) -> Column:
    """Prefix length of ``a.b.c.d/len`` as INT; NULL when not a valid IPv4 CIDR."""
    return F.when(network.rlike(CIDR_PATTERN), F.regexp_extract(network, CIDR_PATTERN, 5).cast("int"))


def _shift(fn: str, value: Column, bits: Column) -> Column:
    # The SQL shift functions take the bit count as an expression.
    return F.call_function(fn, value, bits)


def cidr_start(network: Column) -> Column:
    """First address of the block: the written address with host bits cleared."""
    host_bits = F.lit(32) - cidr_prefix(network)
    return _shift("shiftleft", _shift("shiftright", _number(network, CIDR_PATTERN), host_bits), host_bits)


def cidr_end(network: Column) -> Column:
    """Last address of the block."""
    host_bits = F.lit(32) - cidr_prefix(network)
    return cidr_start(network) + _shift("shiftleft", F.lit(1).cast("bigint"), host_bits) - 1
