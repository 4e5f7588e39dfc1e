"""Article dump rows: last-updated month per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Third tab-separated field starting with yyyy-MM- ; the month is its first seven characters.
MONTH_PATTERN = r"^[^\t]*\t[^\t]*\t([0-9]{4}-[0-9]{2})-"


def article_month(line: Column) -> Column:
    """``yyyy-MM`` of the last-updated field (0-based field 2), else NULL.

    Only the first three fields are looked at, so a body of tens of kilobytes
    is never split.  Short rows, empty lines, ``\\N`` and other date layouts
    give NULL; ``0000-00`` is a month like any other.
    """
    return F.nullif(F.regexp_extract(line, MONTH_PATTERN, 1), F.lit(""))


def field_count(line: Column) -> Column:
    """Number of tab-separated fields; an empty line has one."""
    return (F.length(line) - F.length(F.replace(line, F.lit("\t"), F.lit(""))) + 1).cast("int")


def with_month(articles: DataFrame, line_col: str = "line") -> DataFrame:
    return articles.withColumn("month", article_month(F.col(line_col)))


ARTICLE_COLUMNS = ("page_id", "title", "updated", "namespace", "length", "redirect", "body")
_NUMBER = r"-?[0-9]+"
_SPACED_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def update_time(text: Column, iso: bool = False) -> Column:
    """The instant of ``yyyy-MM-dd HH:mm:ss``, or with ``iso`` also ``yyyy-MM-ddTHH:mm:ssZ``, in UTC.

    Anything else, and a date or time that does not exist, gives NULL.
    """
    known = F.when(text.rlike(_SPACED_TIME), text)
    if iso:
        known = known.when(text.rlike(_ISO_TIME), F.translate(text, "TZ", " "))
    return F.try_to_timestamp(F.concat(known, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def _dump_fields(line: Column) -> Column:
    """Page id, title, update time, namespace, length, redirect flag and body; the body may hold tabs."""
    return F.split(line, "\t", 7)


def is_article(line: Column) -> Column:
    """True for a line with all seven fields and numbers where numbers belong."""
    parts = _dump_fields(line)
    numbers = [F.get(parts, F.lit(i)) for i in (0, 3, 4)]
    sound = [F.when(n.rlike(rf"\A{_NUMBER}\z"), n.try_cast("bigint")).isNotNull() for n in numbers]
    return F.coalesce((F.size(parts) == 7) & sound[0] & sound[1] & sound[2] & F.get(parts, F.lit(5)).isin("0", "1"), F.lit(False))


def current_articles(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One typed row per page of an article dump: that of the latest update.

    An unknown update time counts as the earliest, and the greatest line (byte
    order) settles ties, so repeated lines change nothing.  Invalid lines are
    left out.  Only the winning line of each page and task is shuffled, once,
    and its fields are cut apart afterwards.
    """
    line = F.col(line_col)
    dated = lines.filter(is_article(line)).select(
        F.get(_dump_fields(line), F.lit(0)).cast("bigint").alias("page_id"), F.struct(update_time(F.get(_dump_fields(line), F.lit(2)), iso=True).alias("updated"), line.alias("line")).alias("version")
    )
    latest = dated.groupBy("page_id").agg(F.max("version").alias("version")).select("page_id", "version.updated", _dump_fields(F.col("version.line")).alias("parts"))
    part = [F.get("parts", F.lit(i)) for i in range(7)]
    return latest.select(
        "page_id", part[1].alias("title"), "updated", part[3].cast("bigint").alias("namespace"), part[4].cast("bigint").alias("length"),
        (part[5] == "1").alias("redirect"), part[6].alias("body"),
    )


def title_updates(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``title, last_updated`` of every article title, exactly as written; NULL when no line has a usable time."""
    parts = F.split(F.substring_index(F.col(line_col), "\t", 3), "\t", -1)
    titles = lines.select(F.get(parts, F.lit(1)).alias("title"), update_time(F.get(parts, F.lit(2))).alias("updated"))
    return titles.filter(F.col("title").isNotNull()).groupBy("title").agg(F.max("updated").alias("last_updated"))
