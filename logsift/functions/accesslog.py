"""Column expressions for the Apache combined log format.

A combined-format line looks like::

    ip ident user [dd/MMM/yyyy:HH:mm:ss -0800] "METHOD url PROTO" status size "referrer" "agent"

The grammar below accepts anything after the agent's closing quote, because
real logs often end in a space or carry extra fields.  It does not understand
backslash-escaped quotes: a ``\\"`` inside the agent simply ends the quoted
field early and the rest falls into the open tail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: ip, identity, user, time, request, status, size, referrer, agent.
# DOTALL lets the open tail also accept line terminators.
LOG_PATTERN = (
    r'(?s)^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}|-) (\d+|-) "([^"]*)" "([^"]*)".*$'
)
# A status or size of "-" is no number and becomes NULL.
LOG_SCHEMA = "ip string, identity string, user string, time_raw string, request string, status int, size bigint, referrer string, agent string"

# The older layout without referrer and agent; only spaces may follow.
COMMON_PATTERN = r'(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}|-) (\d+|-) *'
COMMON_SCHEMA = "ip string, identity string, user string, time_raw string, request string, status int, size bigint"

# Time as written in the brackets: day, English month, year, time, UTC offset.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Where a wiki page title starts inside a URL, and what ends it.
WIKIPAGE_PATTERN = r"(?:/wiki/|index\.php\?title=)([^ &]*)"


def instant(g: Column) -> Column:
    """The time of a struct of raw groups (``LOG_SCHEMA``); NULL when it is no real calendar time."""
    return F.try_to_timestamp(g["time_raw"], F.lit(TIME_FORMAT))


def _written_date(ts: Column, time_raw: Column) -> Column:
    """The date as written: the instant's date at the UTC offset that ends ``time_raw``."""
    sign = F.substring(time_raw, 22, 1)
    hours = F.substring(time_raw, 22, 3).try_cast("int")
    minutes = F.concat(sign, F.substring(time_raw, 25, 2)).try_cast("int")
    return F.date_from_unix_date(F.floor((F.unix_seconds(ts) + hours * 3600 + minutes * 60) / 86400).cast("int"))


def typed_fields(g: Column, ts: Column) -> Column:
    """Typed ``logs`` fields from a struct of raw groups (``LOG_SCHEMA``) and its :func:`instant`.

    The struct has ``is_valid`` and every field of the ``logs`` schema except
    ``line``.  A line is valid when it matches the grammar and its time is a
    real calendar time; otherwise every other field is NULL.
    """
    valid = ts.isNotNull()

    def keep(c: Column) -> Column:
        return F.when(valid, c)

    request = g["request"]
    tokens = F.split(request, " ", -1)
    has_three = F.size(tokens) >= 3
    url = F.when(has_three, F.get(tokens, 1)).otherwise(F.lit(""))
    time_raw = g["time_raw"]
    return F.struct(
        valid.alias("is_valid"),
        keep(g["ip"]).alias("ip"),
        keep(g["identity"]).alias("identity"),
        keep(g["user"]).alias("user"),
        keep(time_raw).alias("time_raw"),
        keep(request).alias("request"),
        keep(F.get(tokens, 0)).alias("method"),
        keep(url).alias("url"),
        keep(F.when(has_three, F.get(tokens, 2))).alias("protocol"),
        keep(g["status"]).alias("status"),
        keep(g["size"]).alias("size"),
        keep(g["referrer"]).alias("referrer"),
        keep(g["agent"]).alias("agent"),
        keep(ts).alias("ts"),
        keep(_written_date(ts, time_raw)).alias("log_date"),
        # A time that parsed has the fixed layout dd/MMM/yyyy:HH:mm:ss, so the
        # clock time as written is characters 13 to 20.
        keep(F.substring(time_raw, 13, 8)).alias("log_time"),
        keep(wikipage(url)).alias("wikipage"),
    )


def wikipage(url: Column) -> Column:
    """Page title after the first ``/wiki/`` or ``index.php?title=``.

    The title runs up to a space or ``&``; it is not percent-decoded and a
    ``?`` does not end it.  Missing or empty titles are NULL.
    """
    return F.nullif(F.regexp_extract(url, WIKIPAGE_PATTERN, 1), F.lit(""))


def os_family(agent: Column) -> Column:
    """Operating system named by a user agent: windows, mac, linux or ''.

    The first case-insensitive substring match wins in that priority, so an
    iPhone's "like Mac OS X" is mac and Android's "Linux" is linux.  A NULL
    agent gives NULL.
    """
    a = F.lower(agent)
    return (
        F.when(agent.isNull(), F.lit(None).cast("string"))
        .when(a.contains("windows"), F.lit("windows"))
        .when(a.contains("mac"), F.lit("mac"))
        .when(a.contains("linux"), F.lit("linux"))
        .otherwise(F.lit(""))
    )


def is_bot(agent: Column, markers: tuple[str, ...] = ("bot",)) -> Column:
    """True when the lowercased agent contains a marker (``bot`` by default).

    "Robot" and "BOT" count; a "Spider" without ``bot`` does not.  A NULL
    agent gives NULL, so callers decide how to count it.
    """
    a = F.lower(agent)
    cond = a.contains(markers[0])
    for m in markers[1:]:
        cond = cond | a.contains(m)
    return cond


def referrer_host(referrer: Column) -> Column:
    """Lowercased host of an ``http://`` or ``https://`` referrer, else NULL."""
    host = F.regexp_extract(referrer, r"^https?://([^/:?]*)", 1)
    return F.when(referrer.rlike(r"^https?://"), F.lower(host))


def file_date(file: Column) -> Column:
    """The ``yyyyMMdd`` rotation date at the end of ``access.log-yyyyMMdd``."""
    return F.try_to_date(F.regexp_extract(file, r"access\.log-(\d{8})", 1), "yyyyMMdd")


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of an instant in UTC, whatever the session time zone."""
    return F.substring(utc_day(ts).cast("string"), 1, 7)


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))
