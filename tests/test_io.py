"""Sources and sinks make exact round trips through a new folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logsift.sources.lines import read_lines, read_tagged, tag_by_file, under_folder
from logsift.sources.reports import read_keyed_json, read_tsv, write_keyed_json, write_tsv


def test_tsv_round_trip_keeps_order_and_replaces(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 10), ("c", None)], "word string, n bigint")
    out = f"{scratch}/tsv"
    write_tsv(df, out, order=[F.col("word")], single_file=True)
    write_tsv(df, out, order=[F.col("word")], single_file=True)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(f"{out}/{parts[0]}", encoding="utf-8") as f:
        assert f.read().splitlines() == ["a\t10", "b\t2", "c\t"]
    back = read_tsv(spark, out, "word string, n bigint").collect()
    assert [(r.word, r.n) for r in back] == [("a", 10), ("b", 2), ("c", None)]


def test_keyed_json_round_trip(spark, scratch):
    # Made-up titles with quotes, backslashes, control and non-ASCII characters.
    rows = [(None, 5), ('say "hi"', 4), ("back\\slash", 3), ("tab\there", 2), ("Ölçü_ß", 1)]
    df = spark.createDataFrame(rows, "wikipage string, hits bigint")
    out = f"{scratch}/kj"
    write_keyed_json(df, "wikipage", "hits", out, order=[F.col("hits").desc()], single_file=True)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines[0] == "null\t5" and lines[1] == '"say \\"hi\\""\t4'
    back = read_keyed_json(spark, out, "wikipage", "string", "hits", "bigint").collect()
    assert sorted((r.hits, r.wikipage) for r in back) == sorted((h, w) for w, h in rows)


def test_read_lines_recursive_and_tags(spark, scratch):
    os.makedirs(f"{scratch}/tree/logs/2012/12/s1")
    os.makedirs(f"{scratch}/tree/lookup")
    with open(f"{scratch}/tree/logs/2012/12/s1/access.log-20121202", "w") as f:
        f.write("one\ntwo\n")
    with open(f"{scratch}/tree/lookup/addr-country-0001.tsv", "w") as f:
        f.write("a\tb\n")
    lines = read_lines(spark, f"{scratch}/tree", recursive=True)
    tagged = tag_by_file(lines, [("addr-country", "lookup"), ("access.log", "log")])
    got = sorted((r.tag, r.line) for r in tagged.collect())
    assert got == [("log", "one"), ("log", "two"), ("lookup", "a\tb")]
    one_scan = read_tagged(spark, f"{scratch}/tree", [("addr-country", "lookup"), ("access.log", "log")])
    assert sorted((r.tag, r.line) for r in one_scan.collect()) == got
    df = spark.createDataFrame([("logs/2012/12/s/x", 1), ("logs/2012/11/s/y", 2)], "file string, n int")
    assert [r.n for r in under_folder(df, "logs/2012/12").collect()] == [1]


def test_geolocation_csv_readers(spark, scratch):
    from logsift.sources.geodata import read_blocks, read_ip_lookup, read_locations

    os.makedirs(f"{scratch}/geo")
    with open(f"{scratch}/geo/blocks.csv", "w") as f:
        f.write("network,geoname_id,registered_country_geoname_id,represented_country_geoname_id,is_anonymous_proxy,is_satellite_provider\n")
        f.write("192.0.2.0/24,7,7,,0,0\n")
    with open(f"{scratch}/geo/locations.csv", "w") as f:
        f.write("geoname_id,locale_code,continent_code,continent_name,country_iso_code,country_name\n")
        f.write('7,en,EU,Europe,XX,"Isles, Outer"\n')
    with open(f"{scratch}/geo/addr-country-0001.tsv", "w") as f:
        f.write("ip\tcountry\n192.0.2.1\tAland\r\n192.0.2.1\tBorland\n")
    (b,) = read_blocks(spark, f"{scratch}/geo/blocks.csv").collect()
    assert (b.network, b.geoname_id, b.represented_country_geoname_id) == ("192.0.2.0/24", 7, None)
    (loc,) = read_locations(spark, f"{scratch}/geo/locations.csv").collect()
    assert loc.country_name == "Isles, Outer"
    got = {r.ip: r.country for r in read_ip_lookup(spark, f"{scratch}/geo/addr-country-0001.tsv").collect()}
    assert got == {"ip": "country", "192.0.2.1": "Borland"}


def test_article_reader_and_staging(spark, scratch):
    from logsift.sources.articles import read_articles
    from logsift.sources.staging import stage

    os.makedirs(f"{scratch}/dump")
    with open(f"{scratch}/dump/articles-00001.tsv", "w") as f:
        f.write("1\tA\t2012-05-09 12:05:27\t0\t9\t0\tbody\twith tab\n2\tB\n\n3\tC\t\\N\t0\n")
    staged = stage(read_articles(spark, f"{scratch}/dump"), "articles_view", cache=True)
    assert sorted((r.month or "-") for r in staged.collect()) == ["-", "-", "-", "2012-05"]
    assert spark.sql("SELECT count(*) AS n FROM articles_view WHERE month IS NOT NULL").first().n == 1


def test_filter_operators(spark):
    from logsift.operators.logs import exclude_urls, filter_matches, for_page, match_signature

    df = spark.createDataFrame(
        [("the", "/wiki/Specialist_x", "Main_Page", "a CHAR(1) b"), ("hat", "/wiki/special", "main_page", "x")],
        "word string, url string, wikipage string, line string",
    )
    assert [r.word for r in filter_matches(df, "word", "h.*").collect()] == ["hat"]
    assert [r.word for r in exclude_urls(df, "Special").collect()] == ["hat"]
    assert [r.word for r in for_page(df, "Main_Page").collect()] == ["the"]
    assert [r.word for r in match_signature(df, "CHAR(").collect()] == ["the"]


def test_command_line_runs_a_report(spark, sf0001, scratch):
    from logsift.__main__ import main

    main(["top_countries", sf0001, "--out", f"{scratch}/cli", "--format", "tsv"])
    lines = [r.value for r in spark.read.text(f"{scratch}/cli").collect()]
    assert 0 < len(lines) <= 10 and all(len(line.split("\t")) == 2 for line in lines)


def test_regex_table(spark):
    from logsift.sources.regex_table import regex_table

    # Made-up lines in a key=value layout, one of them malformed.
    df = spark.createDataFrame([("f", "a=1 b=x"), ("f", "a=22 b=yy"), ("f", "broken"), ("f", "a=9999999999 b=z")], "file string, line string")
    got = regex_table(df, r"a=(\d+) b=(\w+)", "a int, b string", keep=("file",)).collect()
    assert [(r.file, r.a, r.b) for r in got] == [("f", 1, "x"), ("f", 22, "yy"), ("f", None, None), ("f", None, "z")]


def test_regex_table_with_precise_types_and_into_a_struct(spark):
    from logsift.sources.regex_table import regex_table

    # Made-up price lines; one holds a NUL character.
    df = spark.createDataFrame([("tea 1.25",), ("tea",), ("t\x00 7",), (None,)], "line string")
    got = regex_table(df, r"(\S+) ([0-9.]+)", "name string, price decimal(10,2)", keep=("line",), into="sale")
    assert got.dtypes == [("line", "string"), ("sale", "struct<name:string,price:decimal(10,2)>")]
    assert [r.sale and (r.sale.name, str(r.sale.price)) for r in got.collect()] == [("tea", "1.25"), None, ("t\x00", "7.00"), None]


def test_a_leading_byte_order_mark_stays(spark, scratch):
    df = spark.createDataFrame([("\ufeffa", 2), ("\ufeffb", 1)], "word string, n bigint")
    write_tsv(df, f"{scratch}/bom", order=[F.col("n").desc()], single_file=True)
    assert [tuple(r) for r in read_tsv(spark, f"{scratch}/bom", "word string, n bigint").collect()] == [("\ufeffa", 2), ("\ufeffb", 1)]


def test_keyed_json_with_several_values(spark, scratch):
    df = spark.createDataFrame([("2012-01-01", 3, "x\"y"), (None, 1, None)], "day string, hits bigint, note string")
    out = f"{scratch}/kjv"
    write_keyed_json(df, "day", ["hits", "note"], out, order=[F.col("hits").desc()], single_file=True)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ['"2012-01-01"\t[3,"x\\"y"]', "null\t[1,null]"]


def test_read_tables_in_one_scan(spark, scratch):
    from logsift.sources.lines import read_tables

    spark.createDataFrame([("logs/a/access.log-20120101", 1, "x")], "file string, line_no bigint, line string").write.parquet(f"{scratch}/t/access_lines.parquet")
    spark.createDataFrame([("lookup/addr-country-0001.tsv", "ip\tc")], "file string, line string").write.parquet(f"{scratch}/t/ip_lookup_lines.parquet")
    df = read_tables(spark, f"{scratch}/t", ["access_lines", "ip_lookup_lines"], "file string, line_no bigint, line string")
    rows = sorted((r.file, r.line_no, r.line) for r in df.collect())
    assert rows == [("logs/a/access.log-20120101", 1, "x"), ("lookup/addr-country-0001.tsv", None, "ip\tc")]
    assert df.select("file")._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
