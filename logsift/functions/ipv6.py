"""IPv6 addresses and CIDR blocks as 128 bits in two BIGINT columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.ipv4 import ipv4_to_long

_GROUPS = r"(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*)?"
# Groups of hexadecimal digits with at most one "::" among them.
IPV6_PATTERN = rf"\A{_GROUPS}(?:::{_GROUPS})?\z"
# What stands before an address part written as IPv4, such as 1.2.3.4.
_IPV4_TAIL = r"(?s)\A(.*:)([0-9.]+)\z"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used.

    Written out in full, the steps below would repeat each other many times.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hex_groups(text: Column) -> Column:
    """The groups between single colons, four digits each."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.transform(F.split(text, ":"), lambda g: F.lpad(g, 4, "0")))


def _without_ipv4_tail(text: Column) -> Column:
    """The address with a last part such as ``1.2.3.4`` rewritten as two groups."""

    def groups(tail: Column) -> Column:
        return F.concat_ws(":", F.hex(F.shiftright(tail, 16)), F.hex(tail.bitwiseAND(F.lit(0xFFFF))))

    rewritten = _with(ipv4_to_long(F.regexp_extract(text, _IPV4_TAIL, 2)), lambda tail: F.when(tail.isNotNull(), F.concat(F.regexp_extract(text, _IPV4_TAIL, 1), F.lower(groups(tail)))))
    return F.when(text.contains("."), rewritten).otherwise(text)


def _digits(text: Column) -> Column:
    """All 32 digits of a lower-case address made of groups alone."""

    def filled(halves: Column) -> Column:
        left, right = halves["left"], halves["right"]
        given = F.size(left) + F.size(right)
        complete = F.when(text.contains("::"), given < 8).otherwise(given == 8)
        return F.when(complete, F.concat(F.array_join(left, ""), F.repeat(F.lit("0000"), 8 - given), F.array_join(right, "")))

    # Without "::" all groups are on the left.
    right = F.when(text.contains("::"), F.substring_index(text, "::", -1)).otherwise("")
    halves = F.struct(_hex_groups(F.substring_index(text, "::", 1)).alias("left"), _hex_groups(right).alias("right"))
    return F.when(text.rlike(IPV6_PATTERN), _with(halves, filled))


def ipv6_hex(ip: Column) -> Column:
    """The 32 hexadecimal digits of an IPv6 address, the same for all its text forms.

    Case and leading zeros don't matter, ``::`` stands for one or more zero
    groups, and the last 32 bits may be written as an IPv4 address.  Anything
    else, a zone suffix or brackets included, gives NULL.
    """
    return _with(F.lower(ip), lambda text: _with(_without_ipv4_tail(text), _digits))


def ipv6_number(ip: Column) -> Column:
    """The address as ``struct<high bigint, low bigint>``, 64 bits each; NULL when it is no IPv6 address."""

    def number(digits: Column) -> Column:
        halves = [F.conv(F.substring(digits, at, 16), 16, -10).cast("bigint") for at in (1, 17)]
        return F.when(digits.isNotNull(), F.struct(halves[0].alias("high"), halves[1].alias("low")))

    return _with(ipv6_hex(ip), number)


def network_bits(number: Column, prefix: Column) -> Column:
    """The first ``prefix`` bits of an address as a struct that is equal for all addresses of one block."""

    def first(bits: Column, count: Column) -> Column:
        # Shifting by 64 would shift by nothing.
        return F.when(count <= 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftrightunsigned", bits, 64 - F.least(count, F.lit(64))))

    return F.struct(first(number["high"], prefix).alias("high"), first(number["low"], prefix - 64).alias("low"))


def cidr6_prefix(network: Column) -> Column:
    """Prefix length of ``address/len`` as INT; NULL when it is not one of 0 to 128."""
    length = F.regexp_extract(network, r"/([0-9]{1,3})\z", 1).try_cast("int")
    return F.when(length <= 128, length)
