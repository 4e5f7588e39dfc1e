"""Reports from gzip text logs through the typed table.  All lines are made up for the test."""

from __future__ import annotations

import gzip
import os
from collections import Counter

from logsift.plans import ingest
from logsift.plans.standing import reports_from_text_logs, standing_reports

LINE = '{} - - [{}:10:00:00 -0800] "GET {} HTTP/1.1" 200 1 "-" "{}"'
FILES = {
    "2012/11/a/access.log-20121201.gz": [
        LINE.format("10.0.0.1", "30/Nov/2012", "/wiki/Main", "Windows"), LINE.format("10.0.0.1", "30/Nov/2012", "/wiki/main", "bot") + "\r",
        "carriage\rreturns end no line", LINE.format("10.0.0.2", "30/Nov/2012", "/x\rMac", "Linux\rMac"),
    ],
    "2013/01/b/c/access.log-20130102.gz": [LINE.format("10.0.0.1", "01/Jan/2013", "/late", "Macintosh"), "", LINE.format("10.0.0.9", "01/Dec/2012", "/x", "")],
}


def test_five_reports_from_text_logs(spark, scratch):
    for name, lines in FILES.items():
        os.makedirs(os.path.dirname(f"{scratch}/logs/{name}"), exist_ok=True)
        with gzip.open(f"{scratch}/logs/{name}", "wb") as f:
            f.write("".join(x + "\n" for x in lines).encode())
    lookup = spark.createDataFrame([("10.0.0.1", "Peru"), ("10.0.0.2", "Mali")], "ip string, country string")
    got = reports_from_text_logs(spark, f"{scratch}/logs", lookup, f"{scratch}/table")
    assert Counter(tuple(r) for r in got.collect()) == Counter([
        ("day", "2012-11-30", 3), ("day", "2013-01-01", 1), ("day", "2012-12-01", 1), ("page", "Main", 1), ("page", "main", 1),
        ("os", "windows", 1), ("os", "mac", 2), ("country", "Peru", 3), ("country", "Mali", 1),
        ("url", "/wiki/Main", 1), ("url", "/wiki/main", 1), ("url", "/x\rMac", 1), ("url", "/x", 1),
    ])
    assert sorted(r.line for r in ingest.read_quarantine(spark, f"{scratch}/table").collect()) == ["", "carriage\rreturns end no line"]

    urls = standing_reports(ingest.read_ingested(spark, f"{scratch}/table"), lookup).filter("report = 'url'")
    urls.collect()
    plan = spark._jvm.PythonSQLUtils.explainString(urls._jdf.queryExecution(), "formatted")
    scan = next(x for x in plan.split("\n\n") if "Scan parquet" in x and "PartitionFilters" in x)
    assert "StartsWith(month" in scan and "2012-" in scan and "ReadSchema: struct<url:string>" in scan
