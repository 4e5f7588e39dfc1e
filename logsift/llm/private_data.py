"""Find personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their
form.  Words of the same documents are weighed by what the corpus says: a
word reveals an entity to the degree that its pointwise mutual information
with the entity reaches the entity's own information content, so 1 means
that whoever reads the word can name the entity.  Words above a threshold
are marked too, wherever they occur, also in documents without the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.texts import UPPER, bound_batches, document_key, free_name, stored, words
from logsift.sources.lines import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: The second branch passes over numbers that start no address, so that long runs of digits are read once.
ADDRESS = re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(UPPER, UPPER.lower())


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by kind and then position; matches of one kind do not overlap."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    for m in ADDRESS.finditer(text):
        if m[1] and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[1].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def neighbours(text: str, found: list[tuple[str, int, int]], reach: int, width: int) -> list[tuple[str, str, str]]:
    """Contexts of the entities: ``(term, entity, context)``.

    A context is the words within ``reach`` words (and ``width`` characters) of
    the entity.  It comes once with an empty term and once with each of its words.
    """
    near = set()
    for kind, start, end in found:
        low, high = max(0, start - width), end + width
        before = [m for m in WORD.finditer(text, low, start) if m.start() > low or low == 0][-reach:]
        after = [m for m in WORD.finditer(text, end, high) if m.end() < high][:reach]
        entity, context = f"{kind}:{text[start:end]}", " ".join(m[0] for m in (*before, *after))
        near.add(("", entity, context))
        for m in (*before, *after):
            if not m[0].isdigit() and not any(s < m.end() and m.start() < e for _, s, e in found):
                near.add((m[0].translate(LOWER), entity, context))
    return sorted(near)


def without(text: str, found: list[tuple[str, int, int]]) -> str:
    """``text`` with a space in place of every entity."""
    parts, at = [], 0
    for start, end in sorted(x[1:] for x in found):
        parts.append(text[at:start])
        at = max(at, end)
    return " ".join([*parts, text[at:]])


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 5, width: int = 200) -> DataFrame:
    """``doc, found, near, rest, copies`` of every whole text.

    ``near`` are the contexts of its entities, ``rest`` is the text without its
    entities (NULL if it has none), ``copies`` counts wholly repeated rows.
    """
    kinds = "found array<struct<kind:string,start:int,end:int>>, near array<struct<term:string,entity:string,context:string>>, rest string"

    @F.pandas_udf(kinds)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end"), ("term", "entity", "context")
        for texts in batches:
            rows = []
            for text in texts:
                found = entities(text or "")
                near = neighbours(text, found, reach, width) if found else []
                places = [dict(zip(names[0], x)) for x in found], [dict(zip(names[1], x)) for x in near]
                rows.append((*places, without(text, found) if found else None))
            yield pd.DataFrame(rows, columns=["found", "near", "rest"])

    bound_batches(docs.sparkSession)
    found = docs.select(document_key(id_col, text_col).alias("doc"), search(F.col(text_col)).alias("s"))
    return found.groupBy("doc").agg(F.first("s").alias("s"), F.count("*").alias("copies")).select("doc", "s.*", "copies")


def revealing_terms(docs: DataFrame, scanned: DataFrame, text_col: str = "text", threshold: float = 0.9, support: int = 3) -> DataFrame:
    """``term, entity, disclosure`` of words that reveal an entity.

    With N documents, of which n(t) hold the word, n(e) the entity and
    n(t, e) both, at any distance, disclosure is log(N n(t,e) / n(t) n(e)) over
    log(N / n(e)).  A pair needs ``support`` different contexts of the entity, so
    copies of one passage are no evidence: one of each document that holds the
    word, and all that the word itself stands in.
    """
    near = scanned.select("doc", "copies", F.explode("near").alias("near")).select("doc", "copies", "near.*")
    # Entities with fewer contexts have no pair with enough of them.
    several = near.filter("term = ''").select("entity", "context").distinct().groupBy("entity").count().filter(F.col("count") >= support)
    near = stored(near.join(several, "entity", "left_semi"), "recurring-entities")
    held = stored(near.filter("term = ''").groupBy("doc", "entity").agg(F.min("context").alias("context"), F.first("copies").alias("copies")), "recurring-places")
    owners = held.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    terms = scanned.filter("rest IS NOT NULL").join(held, "doc", "left_semi").select("doc", F.explode(F.array_distinct(words(F.col("rest")))).alias("term"))
    together = terms.filter(~F.col("term").rlike("^[0-9]+$")).join(held, "doc").select("term", "entity", "context", "copies")
    beside = near.filter("term <> ''").select("term", "entity", "context", F.lit(0).cast("long").alias("copies"))
    together = together.union(beside).groupBy("term", "entity", "context").agg(F.sum("copies").alias("n"))
    pairs = together.groupBy("term", "entity").agg(F.count("*").alias("contexts"), F.sum("n").alias("both")).filter(F.col("contexts") >= support)
    pairs = stored(pairs, "revealing-pairs")
    wanted = stored(pairs.select("term").distinct(), "revealing-terms")
    holding = (
        docs.select(F.explode(F.array_distinct(words(F.col(text_col)))).alias("term"))
        .join(wanted, "term", "left_semi").groupBy("term").agg(F.count("*").alias("with_term"))
    )
    everything = F.lit(float(max(docs.count(), 2)))
    shared, own = F.col("both") / (F.greatest("with_term", "both") * F.col("with_entity")), 1 / F.col("with_entity")
    disclosure = F.log(everything * shared) / F.greatest(F.log(everything * own), F.lit(1e-9))
    return (
        pairs.join(holding, "term").join(owners, "entity").withColumn("disclosure", disclosure)
        .filter(F.col("disclosure") >= threshold).select("term", "entity", "disclosure")
    )


def term_places(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, terms``: the sorted places of every occurrence of ``terms`` outside entities, in all texts."""

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def places(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        out = []
        for text, terms in zip(texts, wanted):
            found, terms = entities(text), set(terms)
            marked = [m.span() for m in WORD.finditer(text) if m[0].translate(LOWER) in terms]
            out.append([{"start": a, "end": b} for a, b in marked if not any(s < b and a < e for _, s, e in found)])
        return pd.Series(out, dtype=object)

    keyed = docs.select(document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    holding = keyed.select("doc", F.explode(F.array_distinct(words(F.col("text")))).alias("term")).join(terms, "term")
    # Read back with its real size, so that Spark moves whole texts only if many hold such words.
    holding = stored(holding.groupBy("doc").agg(F.collect_set("term").alias("wanted")), "revealing-places")
    return keyed.join(holding, "doc").select("doc", places("text", "wanted").alias("terms")).dropDuplicates(["doc"]).filter(F.size("terms") > 0)


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9, support: int = 3) -> DataFrame:
    """Personal data of every document: ``doc``, ``found`` and ``terms``.

    ``found`` are the entities by kind and position, ``terms`` the sorted
    places of words that reveal an entity of any document; positions count characters from 0, ends
    are exclusive.  NULL and empty texts have none; wholly repeated rows give
    one row.
    """
    scanned = stored(scan(docs, id_col, text_col), "private-data")
    revealing = stored(revealing_terms(docs, scanned, text_col, threshold, support).select("term").distinct(), "revealing-words")
    return scanned.select("doc", "found").join(term_places(docs, revealing, id_col, text_col), "doc", "left")


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9, support: int = 3) -> DataFrame:
    """``docs`` with entities generalised to their kind, as in ``[EMAIL]``, and revealing words removed."""
    key, spans = free_name(docs, "doc"), free_name(docs, "spans")
    marks = private_spans(docs, id_col, text_col, threshold, support).select(
        F.col("doc").alias(key),
        F.concat("found", F.transform(F.coalesce("terms", F.array()), lambda t: F.struct(F.lit("").alias("kind"), t["start"].alias("start"), t["end"].alias("end")))).alias(spans),
    )

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, marked in zip(texts, spans):
            parts, at = [], 0
            for m in sorted(marked if text else (), key=lambda m: (m["start"], -m["end"])):
                if m["start"] >= at:
                    parts += [text[at : m["start"]], f"[{m['kind'].upper()}]" if m["kind"] else ""]
                at = max(at, m["end"])
            out.append(text if text is None else "".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    joined = docs.withColumn(key, document_key(id_col, text_col)).join(marks, key)
    return joined.withColumn(text_col, replaced(F.col(text_col), F.col(spans))).drop(key, spans)


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole texts of all documents.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``;
    ``base_sha256`` of these spans written as kind:start:end; ``spans``: the
    same text with revealing words (kind ``term``) after them.
    """
    found = private_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def written(spans, kind):
        return F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"]))

    base = written(F.col("found"), lambda s: s["kind"])
    terms = F.coalesce(written(F.col("terms"), lambda s: F.lit("term")), F.array().cast("array<string>"))
    return found.select(
        F.col("doc.id").alias("doc_id"),
        *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, terms), ",").alias("spans"),
    )
