"""Typed tables from text lines and a regular expression.

The expression runs once per line: a matching line is rewritten into its groups
joined by NUL characters, and ``split`` cuts them apart.  A line that itself
holds a NUL can't be packed that way, so it takes an exact, slower path with one
``regexp_extract`` per group; such lines are rare and almost always broken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SEP = "\u0000"


def regex_table(
    lines: DataFrame, pattern: str, schema: str, line_col: str = "line", keep: Sequence[str] = (), into: str | None = None
) -> DataFrame:
    """One column per capturing group of ``pattern``, typed by a DDL ``schema``.

    ``schema`` names and types the groups in order, for example
    ``"ip string, status int, price decimal(10,2)"``.  A line that does not
    match the whole pattern gives NULL in every column; a group that does not
    convert to its type gives NULL in that column.  ``keep`` columns of
    ``lines`` are carried through.  With ``into`` the groups are fields of one
    struct column of that name, which is NULL for a line without a match.
    """
    fields = StructType.fromDDL(schema).fields
    anchored = rf"\A(?:{pattern})\z"
    replacement = "".join(f"{_SEP}${i + 1}" for i in range(len(fields)))
    line = F.col(line_col)

    def typed(groups) -> list:
        return [group.try_cast(f.dataType).alias(f.name) for f, group in zip(fields, groups)]

    # Packed line, split groups and result are columns of their own, and the
    # result comes out of a one-row ``explode``: Catalyst never pushes a filter
    # below a generator, so a later filter on a group can't copy the regular
    # expression into the scan's filter and run it a second time.
    carried = dict.fromkeys([*keep, line_col])
    packed = lines.select(*carried, F.when(F.instr(line, _SEP) == 0, F.regexp_replace(line, F.lit(anchored), F.lit(replacement))).alias("_packed"))
    split = packed.withColumn("_parts", F.when(F.startswith("_packed", F.lit(_SEP)), F.split(F.substring("_packed", 2, 1 << 30), _SEP, -1)))
    fast = F.struct(*typed(F.get("_parts", F.lit(i)) for i in range(len(fields))))
    slow = F.struct(*typed(F.regexp_extract(line, anchored, i + 1) for i in range(len(fields))))
    found = F.when(F.col("_parts").isNotNull(), fast).when(F.col("_packed").isNull() & line.rlike(anchored), slow)
    name = into or "_groups"
    table = split.select(*keep, F.explode(F.array(found)).alias(name))
    return table if into else table.select(*keep, f"{name}.*")
