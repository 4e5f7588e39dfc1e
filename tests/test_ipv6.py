"""IPv6 text forms, longest-prefix blocks and the chain from lookup to block.  All rows are made up for the test."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from logsift.functions.ipv6 import ipv6_hex
from logsift.operators import geo

NOT_ADDRESSES = [
    "", ":", ":::", "1::2::3", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "1:2:3:4::5:6:7:8", "12345::", "g::", "[::1]", "fe80::1%eth0", "::1 ", "::1/64",
    "1.2.3.4", "::1.2.3", "::1.2.3.256", "::01.2.3.4", "::1.2.3.4:5", "1:2:3:4:5:6:7:1.2.3.4", ":1::", "host.example", "::1\n", None,
]


def forms(number):
    """Several ways to write one address."""
    a = ipaddress.IPv6Address(number)
    groups = [f"{number:032x}"[i : i + 4] for i in range(0, 32, 4)]
    mixed = ":".join(groups[:6]) + f":{ipaddress.IPv4Address(number & 0xFFFFFFFF)}"
    return [str(a), ":".join(groups), str(a).upper(), mixed, ":".join(f"{int(g, 16):x}" for g in groups)]


def test_all_text_forms_of_an_address_are_equal(spark):
    rng = random.Random(1)
    numbers = [sum(rng.choice([0, 0, 1, 0xAB, 0xFFFF]) << 16 * i for i in range(8)) for _ in range(200)] + [0, 1, 2**128 - 1]
    rows = [(text, f"{n:032x}") for n in numbers for text in forms(n)] + [(x, f"{int(ipaddress.IPv6Address(x)):032x}") for x in ("::1.2.3.4", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8")]
    rows += [(x, None) for x in NOT_ADDRESSES]
    got = spark.createDataFrame(rows, "ip string, expected string").withColumn("found", ipv6_hex(F.col("ip")))
    assert got.filter(~F.col("found").eqNullSafe(F.col("expected"))).collect() == []


def test_longest_prefix_wins(spark):
    rng = random.Random(2)
    base = int(ipaddress.IPv6Address("2001:db8::"))
    nets = [ipaddress.IPv6Network(("::", 0)), ipaddress.IPv6Network((base, 64)), ipaddress.IPv6Network((base, 65)), ipaddress.IPv6Network((base + 5, 128))]
    nets += list({ipaddress.IPv6Network((base + (rng.getrandbits(8) << rng.choice([0, 60, 64, 80])), p), strict=False) for p in (33, 48, 63, 80, 117, 127) for _ in range(9)})
    blocks = spark.createDataFrame([(str(n), None if i % 7 == 3 else i) for i, n in enumerate(nets)], "network string, geoname_id bigint")
    places = spark.createDataFrame([(i, f"c{i}") for i in range(0, len(nets), 2)], "geoname_id bigint, country_name string")
    addresses = [str(ipaddress.IPv6Address(base + (rng.getrandbits(8) << rng.choice([0, 60, 64, 80])))) for _ in range(200)] + ["::5", "10.0.0.1"]
    got = geo.locate_addresses_v6(spark.createDataFrame([(a,) for a in set(addresses)], "ip string"), geo.block_countries_v6(blocks, places))
    country = lambda i: f"c{i}" if i % 2 == 0 and i % 7 != 3 else None
    expected = {}
    for a in addresses[:-1]:
        n = max((n for n in nets if ipaddress.IPv6Address(a) in n), key=lambda n: n.prefixlen)
        expected[a] = (str(n), country(nets.index(n)))
    assert {r.ip: (r.network, r.country) for r in got.collect()} == expected


def test_enriched_hits_keep_every_hit(spark, scratch):
    from logsift.plans.geo import enriched_hits

    line = '{} - - [30/Nov/2012:10:00:00 -0800] "GET /wiki/A HTTP/1.1" 200 5 "-" "{}"'
    hits = [("10.0.0.1", "Windows bot"), ("10.0.0.1", "x"), ("10.0.0.2", "Linux"), ("2001:DB8::0:1", "Mac"), ("192.0.2.1", "x"), ("host", "x"), ("10.0.1.1", "x")]
    tables = {
        "access_lines": ([("f", i, line.format(*h)) for i, h in enumerate(hits)] + [("f", 9, "10.0.0.9 broken")], "file string, line_no bigint, line string"),
        "ip_lookup_lines": ([("l", "10.0.0.1\tPeru"), ("l", "host\tChile")], "file string, line string"),
        "net_blocks": ([("10.0.0.0/24", 1), ("10.0.0.0/8", 2), ("10.0.1.0/24", None)], "network string, geoname_id bigint"),
        "net_blocks_v6": ([("2001:db8::/64", 2)], "network string, geoname_id bigint"),
        "geo_locations": ([(1, "Togo"), (2, "Mali")], "geoname_id bigint, country_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    got = sorted(enriched_hits(spark, scratch).collect(), key=lambda r: r.line_no)
    assert [(r.ip, r.os, r.bot, r.country, r.located_by) for r in got] == [
        ("10.0.0.1", "windows", True, "Peru", "lookup"), ("10.0.0.1", "", False, "Peru", "lookup"), ("10.0.0.2", "linux", False, "Togo", "block"),
        ("2001:DB8::0:1", "mac", False, "Mali", "block"), ("192.0.2.1", "", False, None, "none"), ("host", "", False, "Chile", "lookup"),
        ("10.0.1.1", "", False, None, "none"),
    ]
