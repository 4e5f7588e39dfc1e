"""Writing reports: plain TSV, keyed JSON lines, and reading them back.

TSV is written as text, not with the CSV writer, because the CSV writer
quotes empty strings, escapes quotes and trims leading spaces, all of which
change tokens.  NULL becomes the empty string.

Readers take a byte-order mark that starts a file for a signature and drop it.
A file whose first line starts with that character therefore gets a second one.

Keyed JSON lines are ``<json key>\\t<json value>``, the layout of the old
MapReduce job outputs.  Keys and values are encoded with ``to_json`` over
``VARIANT`` values and parsed back with ``parse_json``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


BYTE_ORDER_MARK = "\ufeff"


def _write(df: DataFrame, line: Column, path: str, order: Sequence[Column] | None, single_file: bool) -> None:
    """Write ``line`` of every row as text, replacing earlier output at ``path``.

    With ``order`` the rows are range-partitioned and sorted, so the part
    files hold the rows in order, part after part.  ``single_file`` is for
    small, bounded reports (a day or month per row, a top-k): everything
    upstream runs in parallel, then the few rows are gathered by one shuffle
    and sorted in the single writer task, with no sampling pass.
    """
    out = df.withColumn("_line", line)
    if single_file:
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    elif order:
        out = out.orderBy(*order)
    # The lower 33 bits number the rows of a task, which writes one file.
    marked = (F.monotonically_increasing_id() % (1 << 33) == 0) & F.startswith("_line", F.lit(BYTE_ORDER_MARK))
    out.select(F.when(marked, F.concat(F.lit(BYTE_ORDER_MARK), "_line")).otherwise(F.col("_line")).alias("value")).write.mode("overwrite").text(path)


def tsv_line(cols: Sequence[str]) -> Column:
    """The columns as text joined by tabs; NULL becomes the empty string."""
    return F.concat_ws("\t", *[_text(c) for c in cols])


def write_tsv(
    df: DataFrame,
    path: str,
    cols: Sequence[str] | None = None,
    order: Sequence[Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write rows as tab-separated text (no header, no quoting), replacing earlier output."""
    _write(df, tsv_line(list(cols or df.columns)), path, order, single_file)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read TSV written by :func:`write_tsv` with a DDL schema such as ``"word string, n bigint"``."""
    fields = [f.strip().split(None, 1) for f in schema.split(",")]
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        *[F.get(parts, i).try_cast(t).alias(n) for i, (n, t) in enumerate(fields)]
    )


def json_text(c: Column) -> Column:
    """JSON text of a value: strings quoted and escaped, NULL as ``null``."""
    return F.coalesce(F.to_json(c.cast("variant")), F.lit("null"))


def keyed_json_line(key: str, values: Sequence[str] | str) -> Column:
    """JSON key, a tab, then the JSON value (one column) or a JSON array (several)."""
    if isinstance(values, str):
        value = json_text(F.col(values))
    else:
        value = F.to_json(F.array(*[F.col(v).cast("variant") for v in values]))
    return F.concat(json_text(F.col(key)), F.lit("\t"), value)


def write_keyed_json(
    df: DataFrame,
    key: str,
    values: Sequence[str] | str,
    path: str,
    order: Sequence[Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write rows as keyed JSON lines, replacing earlier output."""
    _write(df, keyed_json_line(key, values), path, order, single_file)


def parse_keyed_json(lines: DataFrame, key: str, key_type: str, value: str, value_type: str, line_col: str = "line") -> DataFrame:
    """Split keyed JSON lines at the first tab and parse both sides to typed columns."""
    parts = F.split(F.col(line_col), "\t", 2)
    k = F.try_variant_get(F.try_parse_json(F.get(parts, 0)), "$", key_type)
    v = F.try_variant_get(F.try_parse_json(F.get(parts, 1)), "$", value_type)
    return lines.select(k.alias(key), v.alias(value))


def read_keyed_json(spark: SparkSession, path: str, key: str, key_type: str, value: str, value_type: str) -> DataFrame:
    """Read keyed JSON lines written by :func:`write_keyed_json` back into a typed table."""
    return parse_keyed_json(spark.read.text(path).withColumnRenamed("value", "line"), key, key_type, value, value_type)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of written text files, as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
