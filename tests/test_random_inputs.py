"""Randomized inputs: Spark results equal a plain-Python statement of the rules.

Every generated line is made up for the test.  Each Hypothesis example is a
batch of lines run through Spark at once, so a handful of examples covers
hundreds of lines.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsift.functions.accesslog import LOG_PATTERN
from logsift.functions.tokenize import tokens
from logsift.operators.logs import parse_access_log

_LOG = re.compile(LOG_PATTERN, re.ASCII | re.DOTALL)
_LAYOUT = re.compile(r"\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}", re.ASCII)
_PAGE = re.compile(r"(?:/wiki/|index\.php\?title=)([^ &]*)")
_NS = r"[^ \t\n\x0b\f\r]+"


def reference_parse(line: str):
    """The combined-log rules, restated with Python's re and strptime."""
    m = _LOG.match(line)
    if not m:
        return None
    ip, ident, user, t, req, status, size, ref, agent = m.groups()
    if not _LAYOUT.fullmatch(t) or int(t[18:20]) > 59 or abs(int(t[22:24])) > 18:
        return None
    try:
        local = dt.datetime.strptime(t, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    toks = req.split(" ")
    url = toks[1] if len(toks) >= 3 else ""
    page = _PAGE.search(url)
    size_v = None if size == "-" else int(size)
    return (
        ip, ident, user, t, req, toks[0], url, toks[2] if len(toks) >= 3 else None,
        None if status == "-" else int(status),
        size_v if size_v is None or size_v < 2**63 else None,
        ref, agent,
        local.astimezone(dt.timezone.utc).replace(tzinfo=None),
        local.date(), t[12:20], (page.group(1) or None) if page else None,
    )


FIELDS = ("ip", "identity", "user", "time_raw", "request", "method", "url", "protocol", "status", "size",
          "referrer", "agent", "ts", "log_date", "log_time", "wikipage")

_pieces = st.sampled_from(list('aZ09 -/.?&="[]\\\t\u0000éİ :+') + ["wiki/", "index.php?title=", "Main_Page"])
_text = st.lists(_pieces, max_size=8).map("".join)


def pick(valid: list[str], invalid: list[str]):
    """Mostly valid values, sometimes an invalid one."""
    return st.sampled_from(valid * 12 + invalid)


@st.composite
def log_lines(draw):
    """A combined-format line built from random parts, sometimes damaged."""
    day = draw(pick(["01", "31", "29", "15"], ["00", "1", "32"]))
    mon = draw(pick(["Jan", "Feb", "Dec", "Jun", "jan"], ["Foo"]))
    year = draw(pick(["2012", "2013"], ["2O12", "212"]))
    hms = draw(pick(["00:00:00", "23:59:59", "06:25:00", "06:24:59"], ["24:00:00", "12:60:00", "9:00:00"]))
    off = draw(pick(["-0800", "-0700", "+0000", "+0530"], ["+08:00", "-2500"]))
    method = draw(pick(["GET", "POST", "-"], [""]))
    url = draw(st.sampled_from(["/wiki/", "/wiki/Main_Page", "/index.php?title=A&action=edit", "/x?y=/wiki/B", ""])) + draw(_text)
    proto = draw(st.sampled_from([" HTTP/1.1", "", " HTTP/1.0 extra"]))
    request = f"{method} {url}{proto}" if method else draw(_text)
    status = draw(pick(["200", "404", "-"], ["20", "2000"]))
    size = draw(pick(["0", "512", "-", "99999999999999999999"], ["x"]))
    ip = draw(pick(["10.0.0.1", "2001:db8::1", "host.example.org"], ["", "1 2"]))
    line = (
        f'{ip} - {draw(st.sampled_from(["-", "sam"]))} [{day}/{mon}/{year}:{hms} {off}] '
        f'"{request}" {status} {size} "{draw(_text)}" "{draw(_text)}"{draw(st.sampled_from(["", " ", " tail", " \"x\""]))}'
    )
    if draw(st.integers(min_value=0, max_value=9)) == 0:
        return line[: draw(st.integers(min_value=0, max_value=len(line)))]
    return line


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(log_lines(), min_size=50, max_size=120))
def test_parser_matches_python_rules(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string")
    got = {r.line_no: r for r in parse_access_log(df).collect()}
    for i, line in enumerate(lines):
        expected = reference_parse(line)
        row = got[i]
        assert row.is_valid == (expected is not None), line
        if expected is not None:
            assert tuple(getattr(row, f) for f in FIELDS) == expected, line


def reference_tokens(text: str, mode: str, lowercase: bool = True) -> list[str]:
    """The six tokenizer rules, restated with Python's re."""
    if mode == "whitespace":
        return re.findall(_NS, text.lower())
    if mode == "punct":
        return re.findall(_NS, re.sub(r"[!-.:;?\]]", " ", text.lower()))
    if mode == "word":
        return [t.lower() for t in re.findall(r"[A-Za-z0-9_']+", text)]
    if mode == "alpha":
        return [re.sub(r"[^a-z]", "", t) for t in re.findall(_NS, text.lower())]
    if mode == "delims":
        return re.findall(r'[^ ",()*\r\n]+', text.lower() if lowercase else text)
    return re.findall(_NS, re.sub(r"[^A-Za-z0-9 \r\n]", "", text).lower())


_prose = st.text(
    alphabet=st.sampled_from(list("aAbZh09 \t\r\n'\".,;:!?-()*[]#$%&_ßİıøÅ—“ \u000b")),
    max_size=40,
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_prose, min_size=20, max_size=60))
def test_tokenizers_match_python_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    modes = [("whitespace", True), ("punct", True), ("word", True), ("alpha", True), ("delims", True), ("delims", False), ("alnum", True)]
    cols = [tokens(F.col("line"), m, lc).alias(f"{m}_{lc}") for m, lc in modes]
    for r in df.select("i", "line", *cols).collect():
        for m, lc in modes:
            assert r[f"{m}_{lc}"] == reference_tokens(r.line, m, lc), (m, lc, r.line)


_WS = " \t\n\x0b\f\r"
_count_text = st.sampled_from(["7", " 7 ", "-3", "+4", "7.5", "x", "", "007", "99999999999999999999", "9223372036854775807", "-9223372036854775808", "1e3", "٣"])
_word_text = st.sampled_from(["the", "The", "the ", "a,b", "", "ß"])


@st.composite
def shard_lines(draw):
    """A partial-count line, sometimes without a tab or with a third field."""
    word, count = draw(_word_text), draw(_count_text)
    shape = draw(st.sampled_from(["{w}\t{c}", "{w}\t{c}", " {w}\t{c}\r", "{w}{c}", "{w}\t{c}\t1"]))
    return shape.format(w=word, c=count)


def reference_merge(lines):
    totals = {}
    for line in lines:
        text = line.strip(_WS)
        if "\t" not in text:
            continue
        word, count = text.split("\t", 1)
        count = count.strip(_WS)
        if not re.fullmatch(r"[+-]?[0-9]+", count, re.ASCII) or not -(2**63) <= int(count) < 2**63:
            continue
        totals[word] = totals.get(word, 0) + int(count)
    return {w: (n if -(2**63) <= n < 2**63 else None) for w, n in totals.items()}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(shard_lines(), min_size=10, max_size=80))
def test_count_merging_matches_python_rules(spark, lines):
    from logsift.operators.relational import merge_counts

    df = spark.createDataFrame([(line,) for line in lines], "line string")
    trimmed = F.btrim(F.col("line"), F.lit(_WS))
    parts = F.split(trimmed, "\t", 2)
    pairs = df.select(F.get(parts, 0).alias("word"), F.get(parts, 1).alias("count")).filter(F.col("count").isNotNull())
    got = {r.word: r.n for r in merge_counts(pairs, "word", "count").collect()}
    assert got == reference_merge(lines)


@st.composite
def lookup_lines(draw):
    ip = draw(st.sampled_from(["10.0.0.1", " 10.0.0.1", "10.0.0.2", "ip", "", "2001:db8::1"]))
    country = draw(st.sampled_from(["Aland", "aland", "Borland\r", " Celand ", "", "Isles, Outer", "Ölçü"]))
    return draw(st.sampled_from(["{i}\t{c}", "{i}\t{c}", "{i}", "{i}\t{c}\tx"])).format(i=ip, c=country)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lookup_lines(), min_size=5, max_size=60))
def test_lookup_cleaning_matches_python_rules(spark, lines):
    from logsift.operators.geo import clean_ip_lookup

    expected = {}
    for line in lines:
        fields = line.split("\t")
        if len(fields) != 2:
            continue
        ip, country = fields[0].strip(_WS), fields[1].strip(_WS)
        if ip and country:
            best = expected.get(ip)
            if best is None or country.encode() > best.encode():
                expected[ip] = country
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.ip: r.country for r in clean_ip_lookup(df).collect()} == expected


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(
    st.lists(st.sampled_from(["1", "Title", "2012-05-09 12:00:00", "0000-00-00 00:00:00", "\\N", "2012-5-09",
                              "05/09/2012", "2012-05-09T12:00:00Z", "2012-05", "body\ttext", ""]), max_size=7).map("\t".join),
    min_size=5, max_size=60,
))
def test_article_months_match_python_rules(spark, lines):
    from logsift.operators.articles import article_month, field_count

    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [(r.m, r.f) for r in df.select(article_month(F.col("line")).alias("m"), field_count(F.col("line")).alias("f")).collect()]
    expected = []
    for line in lines:
        fields = line.split("\t")
        third = fields[2] if len(fields) > 2 else ""
        month = third[:7] if re.match(r"[0-9]{4}-[0-9]{2}-", third) else None
        expected.append((month, len(fields)))
    assert got == expected


_octet = st.sampled_from(["0", "1", "9", "10", "99", "127", "192", "255", "256", "01", "00", "1000", "", "a"])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(_octet, _octet, _octet, _octet, st.sampled_from(["", "/0", "/8", "/24", "/25", "/32", "/33", "/07", "/"])), min_size=20, max_size=80))
def test_ipv4_and_cidr_match_python_ipaddress(spark, parts):
    import ipaddress

    from logsift.functions.ipv4 import cidr_end, cidr_prefix, cidr_start, ipv4_to_long

    texts = [".".join(p[:4]) + p[4] for p in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        ipv4_to_long(F.col("t")).alias("v"), cidr_start(F.col("t")).alias("s"), cidr_end(F.col("t")).alias("e"), cidr_prefix(F.col("t")).alias("p")
    ).collect()
    for text, row in zip(texts, got):
        try:
            addr = int(ipaddress.IPv4Address(text))
        except ValueError:
            addr = None
        assert row.v == addr, text
        net = None
        if "/" in text and re.fullmatch(r"[0-9.]+/(3[0-2]|[12]?[0-9])", text):
            try:
                net = ipaddress.ip_network(text, strict=False)
            except ValueError:
                net = None
        expected = (int(net.network_address), int(net.broadcast_address), net.prefixlen) if net else (None, None, None)
        assert (row.s, row.e, row.p) == expected, text
