"""Access-log parsing as DataFrame operators.

``parse_access_log`` turns a table of raw lines into the ``logs`` table::

    file, line_no, line, is_valid,
    ip, identity, user, time_raw, request, method, url, protocol,
    status INT, size BIGINT, referrer, agent,
    ts TIMESTAMP (UTC instant), log_date DATE and log_time STRING (as written),
    wikipage

Everything is one projection of built-in expressions, so Catalyst prunes the
fields a report does not read and no row ever leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsift.functions.accesslog import COMMON_PATTERN, COMMON_SCHEMA, LOG_PATTERN, LOG_SCHEMA, instant, typed_fields
from logsift.sources.regex_table import regex_table

LOG_FIELDS = (
    "ip", "identity", "user", "time_raw", "request", "method", "url", "protocol",
    "status", "size", "referrer", "agent", "ts", "log_date", "log_time", "wikipage",
)

ON_ERROR = ("null", "drop", "fail")


@dataclass(frozen=True)
class Layout:
    """How a log line is written: a pattern whose groups are the named, typed columns of ``schema``.

    The columns are among those of ``LOG_SCHEMA``; ``time_raw`` must be there.
    """

    name: str
    pattern: str
    schema: str


COMBINED = Layout("combined", LOG_PATTERN, LOG_SCHEMA)
COMMON = Layout("common", COMMON_PATTERN, COMMON_SCHEMA)


def _with_all_groups(col: str, schema: str) -> Column:
    """A struct of raw groups with every field of ``LOG_SCHEMA``, those that ``schema`` lacks as NULL."""
    if schema == LOG_SCHEMA:
        return F.col(col)
    given = StructType.fromDDL(schema).names
    return F.struct(*[(F.col(col)[f.name] if f.name in given else F.lit(None).cast(f.dataType)).alias(f.name) for f in StructType.fromDDL(LOG_SCHEMA)])


def parse_layouts(lines: DataFrame, layouts: Sequence[Layout] = (COMBINED, COMMON), line_col: str = "line") -> DataFrame:
    """Parse log lines of several layouts into one typed table.

    A line has the first layout whose pattern it matches with a real calendar
    time; ``layout`` names it, and fields that the layout lacks are NULL.  A
    line without a layout has ``is_valid`` false and NULL fields.  Later
    layouts are only tried on lines that are left over.  Other columns are
    carried through.
    """
    keep = [*(c for c in lines.columns if c != line_col), "line"]
    rows = lines.select(*keep[:-1], F.col(line_col).alias("line"))
    best: tuple[str, ...] = ()  # layout, groups and time of the lines parsed so far
    for layout in layouts:
        if best:
            rows = rows.withColumn("_left", F.when(F.col("_ts").isNull(), F.col("line")))
        grouped = regex_table(rows, layout.pattern, layout.schema, "_left" if best else "line", [*keep, *best], into="_new")
        # The time is parsed behind a generator of its own, so it is parsed once.
        timed = grouped.select(*keep, *best, "_new", F.explode(F.array(instant(F.col("_new")))).alias("_time"))
        name, groups, time = F.when(F.col("_time").isNotNull(), layout.name), _with_all_groups("_new", layout.schema), F.col("_time")
        if best:
            known = F.col("_ts").isNotNull()
            name, groups, time = F.coalesce("layout", name), F.when(known, F.col("_g")).otherwise(groups), F.coalesce("_ts", time)
        rows, best = timed.select(*keep, name.alias("layout"), groups.alias("_g"), time.alias("_ts")), ("layout", "_g", "_ts")
    parsed = rows.select(*keep, "layout", typed_fields(F.col("_g"), F.col("_ts")).alias("_p"))
    return parsed.select(*keep, "layout", "_p.is_valid", *[f"_p.{f}" for f in LOG_FIELDS])


def parse_access_log(lines: DataFrame, on_error: str = "null", line_col: str = "line") -> DataFrame:
    """Parse raw access-log lines.

    ``lines`` holds one row per line; every column other than the parsed ones
    (typically ``file`` and ``line_no``) is carried through.  ``on_error``
    decides what happens to a line that fails the grammar or has an
    impossible time:

    * ``"null"`` keeps it with ``is_valid`` false and NULL fields;
    * ``"drop"`` leaves it out (see :func:`rejects` for the other side);
    * ``"fail"`` aborts the job on the first such line.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    out = parse_layouts(lines, (COMBINED,), line_col).drop("layout")
    if on_error == "drop":
        return out.filter("is_valid")
    if on_error == "fail":
        return out.withColumn(
            "is_valid",
            F.when(F.col("is_valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid access-log line: "), F.col("line")))
            ),
        )
    return out


def valid_hits(lines: DataFrame) -> DataFrame:
    """Parsed rows of the lines that are valid, replays counting each time."""
    return parse_access_log(lines, on_error="drop")


def rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The input rows whose line the parser rejects, unchanged.

    Goes through :func:`parse_access_log`, so the grammar runs once per line.
    """
    parsed = parse_access_log(lines, on_error="null", line_col=line_col)
    original = [F.col("line").alias(c) if c == line_col else F.col(c) for c in lines.columns]
    return parsed.filter(~F.col("is_valid")).select(*original)


def exclude_urls(logs: DataFrame, text: str) -> DataFrame:
    """Drop hits whose URL contains ``text`` anywhere (case-sensitive)."""
    return logs.filter(~F.col("url").contains(text))


def for_page(logs: DataFrame, title: str) -> DataFrame:
    """Hits on one exact page title."""
    return logs.filter(F.col("wikipage") == title)


def filter_matches(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose whole value of ``col`` matches the regular expression."""
    return df.filter(F.col(col).rlike(rf"\A(?:{pattern})\z"))


def match_signature(lines: DataFrame, text: str, line_col: str = "line") -> DataFrame:
    """Raw lines containing a literal, kept before any parsing (a cheap test first)."""
    return lines.filter(F.col(line_col).contains(text))
