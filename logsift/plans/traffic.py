"""Traffic reports: hits by day, page, URL, hour and status.

Hits are the valid parsed access lines; replayed rows count each time.
Dates are the dates *as written* in the log (local server time); hours and
first/last instants are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.accesslog import file_date, is_bot, referrer_host, utc_day, utc_hour, wikipage
from logsift.operators.logs import exclude_urls, filter_matches, for_page, parse_access_log, rejects
from logsift.operators.relational import count_by, first_k, top_k
from logsift.plans import inputs
from logsift.sources.lines import under_folder
from logsift.sources.reports import read_keyed_json, read_tsv, write_keyed_json, write_tsv

MAIN_PAGE = "Main_Page"

# Rotation time of the daily log files, local time.
ROTATION_TIME = "06:25:00"


def parsed_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line as one typed row, invalid lines flagged with NULL fields."""
    return inputs.logs(spark, data_dir, on_error="null")


def access_log_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines the parser rejects, written to a quarantine folder (Parquet) and returned."""
    bad = rejects(inputs.access_lines(spark, data_dir)).select("file", "line_no", "line")
    out = inputs.out_folder(spark, out_dir, "access_log_rejects")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def daily_hit_counts(hits: DataFrame) -> DataFrame:
    """``log_date, hits`` over already parsed valid hits."""
    return count_by(hits, "log_date", name="hits")


def daily_hits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hits per written day, any status or method; written as keyed JSON lines."""
    daily = daily_hit_counts(inputs.hits(spark, data_dir))
    out = inputs.out_folder(spark, out_dir, "daily_hits")
    write_keyed_json(daily, "log_date", "hits", out, order=[F.col("log_date")], single_file=True)
    return read_keyed_json(spark, out, "log_date", "date", "hits", "bigint")


def daily_hits_no_special(spark: SparkSession, data_dir: str, text: str = "Special") -> DataFrame:
    """Hits per day without URLs containing ``text`` anywhere (case-sensitive)."""
    return daily_hit_counts(exclude_urls(inputs.hits(spark, data_dir), text))


def daily_hits_sorted(spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = "2") -> DataFrame:
    """Hits per written day whose ``yyyy-MM-dd`` text starts with ``prefix``; one ascending TSV file."""
    daily = daily_hit_counts(inputs.hits(spark, data_dir))
    kept = daily.filter(F.col("log_date").cast("string").startswith(prefix))
    out = inputs.out_folder(spark, out_dir, "daily_hits_sorted")
    write_tsv(kept, out, ["log_date", "hits"], order=[F.col("log_date")], single_file=True)
    return read_tsv(spark, out, "log_date date, hits bigint")


def page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per wiki page title, one NULL group for hits naming no page."""
    return count_by(inputs.hits(spark, data_dir), "wikipage", name="hits")


def top_pages_of(pages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` page groups with most hits; ties by title descending, NULL last."""
    return top_k(pages, k, F.col("hits").desc(), F.col("wikipage").desc_nulls_last()).select("hits", "wikipage")


def top_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Top page groups, NULL included, also written as keyed JSON lines."""
    top = top_pages_of(page_hits(spark, data_dir), k)
    out = inputs.out_folder(spark, out_dir, "top_pages")
    write_keyed_json(top, "wikipage", "hits", out, order=[F.col("hits").desc(), F.col("wikipage").desc_nulls_last()], single_file=True)
    return read_keyed_json(spark, out, "wikipage", "string", "hits", "bigint").select("hits", "wikipage")


def top_urls(hits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested raw URLs; ties by URL."""
    return top_k(count_by(hits, "url", name="hits"), k, F.col("hits").desc(), F.col("url").asc())


def top_urls_in_year(spark: SparkSession, data_dir: str, year: int = 2012, k: int = 20, wiki_only: bool = False) -> DataFrame:
    """The ``k`` most requested raw URLs among hits written in ``year``; ties by URL.

    ``wiki_only`` keeps only ``/wiki/`` URLs, as the old report's output did.
    """
    dated = inputs.hits(spark, data_dir).withColumn("_day", F.col("log_date").cast("string"))
    hits = filter_matches(dated, "_day", f"{year:04d}-.*")
    if wiki_only:
        hits = hits.filter(F.col("url").startswith("/wiki/"))
    return top_urls(hits, k)


def first_main_page_hits(spark: SparkSession, data_dir: str, k: int = 50, page: str = MAIN_PAGE) -> DataFrame:
    """The earliest ``k`` hits on ``page`` by UTC instant, then raw line."""
    hits = for_page(inputs.hits(spark, data_dir), page)
    return first_k(hits.select("ts", "line"), k, "ts", "line")


def hourly_hits_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and bytes per UTC hour."""
    hits = inputs.hits(spark, data_dir)
    return hits.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"), F.try_sum("size").alias("bytes")
    )


def status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per written day and HTTP status."""
    return count_by(inputs.hits(spark, data_dir), "log_date", "status", name="hits")


def bytes_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, bytes served (0 if none known, NULL beyond BIGINT) and hits of unknown size per page group."""
    hits = inputs.hits(spark, data_dir)
    return hits.groupBy("wikipage").agg(
        F.count(F.lit(1)).alias("hits"),
        F.when(F.count("size") == 0, 0).otherwise(F.try_sum("size")).cast("bigint").alias("bytes"),
        F.count_if(F.col("size").isNull()).alias("dash_sizes"),
    )


def page_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last request instants and hits of every named page."""
    hits = inputs.hits(spark, data_dir).filter(F.col("wikipage").isNotNull())
    return hits.groupBy("wikipage").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("hits")
    )


def top_referrer_hosts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` referring hosts sending most hits; ties by host."""
    hosts = inputs.hits(spark, data_dir).select(referrer_host(F.col("referrer")).alias("host"))
    counted = count_by(hosts.filter(F.col("host").isNotNull()), "host", name="hits")
    return top_k(counted, k, F.col("hits").desc(), F.col("host").asc())


def month_folder_daily_hits(spark: SparkSession, data_dir: str, folder: str = "logs/2012/12/") -> DataFrame:
    """Daily hits of the files below one folder; dates come from the rows.

    The folder filter is applied to the raw lines before parsing, so it is
    pushed into the scan and other folders' data is skipped.
    """
    lines = under_folder(inputs.access_lines(spark, data_dir), folder)
    return daily_hit_counts(parse_access_log(lines, on_error="drop"))


def late_lines_by_day(spark: SparkSession, data_dir: str, rotation: str = ROTATION_TIME) -> DataFrame:
    """Valid lines per file date and how many fall outside the file's rotation window."""
    hits = inputs.hits(spark, data_dir).withColumn("file_date", file_date(F.col("file")))
    on_time = (
        (F.col("log_date") == F.date_sub("file_date", 1)) & (F.col("log_time") >= rotation)
    ) | ((F.col("log_date") == F.col("file_date")) & (F.col("log_time") < rotation))
    return hits.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.coalesce(on_time, F.lit(False))).alias("late")
    )


def replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, by file and line number.

    A replayed row repeats its file, line number and text.  Places that occur
    more than once are found from the two short key columns alone and written;
    only the text of those few rows is then read into the count.
    """
    lines = inputs.access_lines(spark, data_dir)
    places = count_by(lines, "file", "line_no", name="copies").filter(F.col("copies") > 1).select("file", "line_no")
    repeated = inputs.written(places, "replayed_places")
    again = lines.join(repeated, lines["file"].eqNullSafe(repeated["file"]) & lines["line_no"].eqNullSafe(repeated["line_no"]), "left_semi")
    counted = count_by(again, "file", "line_no", "line", name="copies")
    return counted.filter(F.col("copies") > 1).select("file", "line_no", "copies", "line")


def approx_daily_unique_addresses(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact hits and a HyperLogLog++ estimate of distinct addresses per written day.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps it
    well inside 5%, with a sketch of a few kilobytes per day and task.
    """
    hits = inputs.hits(spark, data_dir)
    return hits.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("hits"), F.approx_count_distinct("ip", rsd).alias("addresses")
    )


def status_class_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per written day: hits, redirects (3xx), client errors (4xx) and server errors (5xx).

    A quick view of broken links and server trouble; the classes are the
    first digit of the status code.
    """
    hits = inputs.hits(spark, data_dir)
    klass = F.floor(F.col("status") / 100)
    return hits.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(klass == 3).alias("redirects"),
        F.count_if(klass == 4).alias("client_errors"),
        F.count_if(klass == 5).alias("server_errors"),
    )


def referrer_page_edges(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most followed links between wiki pages.

    An edge goes from the page named in the referrer URL (same title rule as
    the requested URL) to the requested page; hits without a title on either
    side are left out.  Ties by source page, then target page.
    """
    hits = inputs.hits(spark, data_dir).select(
        wikipage(F.col("referrer")).alias("from_page"), F.col("wikipage").alias("to_page")
    )
    edges = count_by(hits.filter(F.col("from_page").isNotNull() & F.col("to_page").isNotNull()), "from_page", "to_page", name="hits")
    return top_k(edges, k, F.col("hits").desc(), F.col("from_page").asc(), F.col("to_page").asc())


def human_top_pages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` pages with most hits from non-bot agents, with their distinct addresses.

    Crawlers are left out (agent containing ``bot``), so the ranking shows
    what people read.  Ties by page title.
    """
    hits = inputs.hits(spark, data_dir).filter(
        F.col("wikipage").isNotNull() & ~F.coalesce(is_bot(F.col("agent")), F.lit(False))
    )
    pages = hits.groupBy("wikipage").agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("addresses"))
    return top_k(pages, k, F.col("hits").desc(), F.col("wikipage").asc())


# Inactivity that ends a visit, in seconds.
VISIT_GAP_SECONDS = 1800


def visits(hits: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits: runs of one address's hits with no pause longer than ``gap_seconds``.

    Returns ``ip, start_ts, end_ts, hits`` per visit.  Hits are first folded
    into one row per address and gap-sized time bucket (two hits in the same
    bucket are never more than a gap apart, so they share a visit).  The
    window that links buckets into visits then holds at most one row per
    bucket for an address, so even an address sending a third of all hits
    is bounded by the length of the log in time, not by its number of hits.
    """
    secs = F.unix_seconds(F.col("ts"))
    per_bucket = hits.groupBy("ip", F.floor(secs / gap_seconds).alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("hits")
    )
    order = Window.partitionBy("ip").orderBy("bucket")
    prev_last = F.lag("last_ts").over(order)
    starts = F.when(
        prev_last.isNull() | (F.unix_seconds(F.col("first_ts")) - F.unix_seconds(prev_last) > gap_seconds),
        F.col("bucket"),
    )
    marked = per_bucket.withColumn("_start", starts)
    visit = F.max("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        marked.withColumn("visit", visit)
        .groupBy("ip", "visit")
        .agg(F.min("first_ts").alias("start_ts"), F.max("last_ts").alias("end_ts"), F.sum("hits").alias("hits"))
        .select("ip", "start_ts", "end_ts", "hits")
    )


def address_visits(spark: SparkSession, data_dir: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Every visit of every address: first and last request instants (UTC) and hits."""
    return visits(inputs.hits(spark, data_dir).select("ip", "ts"), gap_seconds)


def visits_daily(spark: SparkSession, data_dir: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Per UTC day on which visits start: visits, their hits, total and longest visit length in seconds."""
    v = visits(inputs.hits(spark, data_dir).select("ip", "ts"), gap_seconds)
    length = F.unix_seconds(F.col("end_ts")) - F.unix_seconds(F.col("start_ts"))
    return v.groupBy(utc_day(F.col("start_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("hits").alias("hits"),
        F.sum(length).alias("visit_seconds"),
        F.max(length).alias("longest_seconds"),
    )
