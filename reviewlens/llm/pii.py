"""Personal data in texts: fixed patterns, and terms that give a protected value away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Their values are the protected entities.  A term that stands in the same texts
as a value again and again, but seldom elsewhere (a holder's name, say), reveals
it even when the value itself is removed.  How much it reveals is the pointwise
mutual information of term and value over the corpus, as a share of the value's
own information content; terms above a threshold are reported and generalised
like the values themselves, wherever they stand.  Copies and near copies of a
text count as one text, so they neither make a term revealing nor hide one.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reviewlens.llm import bit_table, simhash
from reviewlens.llm.storage import stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
#: What a span of each kind is replaced by.
PLACEHOLDERS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[TERM]")

# E-mail addresses are found by their domain; the local part is read backwards, which stays linear on long runs.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# What separates terms: the same class for Python and for Spark's split().
_BETWEEN = r"""[ \t\n\x0b\f\r.,;:!?()\[\]"'<>|]+"""
_TERM = re.compile(_BETWEEN.replace("[", "[^", 1))
#: Bits of the table of revealing terms: 2 ** 24 bits are 2 MB on each executor.
TABLE_BITS = 24


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each value in ``text``, sorted; ``kind`` is a position in ``KINDS``."""
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        at = m.start()
        while at > end and text[at - 1] in _LOCAL:
            at -= 1
        if at < m.start():
            end = m.end()
            found.append((at, 0, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _covered(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that sorted values cover together; no two stretches meet."""
    starts, ends = [], []
    for start, _, end in spans:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _terms(text: str) -> Iterator[tuple[str, int, int]]:
    """Every term outside all values, in lower case, with its start and end."""
    starts, ends = _covered(find_spans(text))
    for m in _TERM.finditer(text):
        before_end = bisect_left(starts, m.end())
        if not before_end or ends[before_end - 1] <= m.start():
            yield m[0].lower(), m.start(), m.end()


def _distinct_terms(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted({t for t, _, _ in _terms(text or "")}) for text in texts], dtype=object)


def _detect(docs: DataFrame) -> DataFrame:
    """Per row of ``(key, digest, text)``: spans as ``kind``, ``start``, ``end`` lists, and the different values."""

    def value(text: str, start: int, kind: int, end: int) -> str:
        found = text[start:end]
        return f"{KINDS[kind]}:{re.sub('[ ().-]', '', found) if kind > 1 else found.lower()}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [find_spans(t or "") for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "key": batch["key"],
                    "digest": batch["digest"],
                    "starts": [[s[0] for s in x] for x in spans],
                    "kinds": [[s[1] for s in x] for x in spans],
                    "ends": [[s[2] for s in x] for x in spans],
                    "entities": [sorted({value(t, *s) for s in x}) for t, x in zip(batch["text"], spans, strict=True)],
                }
            )

    return docs.mapInPandas(
        run, "key long, digest long, starts array<int>, kinds array<int>, ends array<int>, entities array<string>"
    )


def _revealing_terms(docs: DataFrame, found: DataFrame, least_texts: int, threshold: float) -> DataFrame | None:
    """``term`` for terms that disclose a value with which they share ``least_texts`` texts; None if no value is in so many."""
    values = found.select("digest", F.explode("entities").alias("entity")).distinct()
    repeated = values.groupBy("entity").agg(F.count("*").alias("n")).filter(F.col("n") >= least_texts)
    values = stored(values.join(repeated.select("entity"), "entity"), "repeated-values")
    if values.isEmpty():
        return None
    holders = docs.join(values.select("digest").distinct(), "digest", "left_semi").select("digest", "text")
    holders = stored(holders.dropDuplicates(["digest"]), "texts-with-repeated-values")
    groups = simhash.near_duplicate_groups(holders, "digest").select("digest", F.col("component_id").alias("group"))
    groups = stored(groups, "copied-texts")

    # Every row weighs its share of its group of copies, so that each group counts once.
    rows = found.groupBy("digest").agg(F.count("*").alias("n")).join(groups, "digest", "left")
    rows = stored(rows.withColumn("group", F.coalesce("group", "digest")), "text-groups")
    sizes = rows.groupBy("group").agg(F.sum("n").alias("rows"))
    total = float(sizes.count())
    copied = stored(rows.join(sizes.filter("rows > 1"), "group").select("digest", (1 / F.col("rows")).alias("share")), "copy-shares")

    of_entity = values.join(groups, "digest").groupBy("entity").agg(F.countDistinct("group").alias("with_entity"))
    of_entity = stored(of_entity.filter((F.col("with_entity") >= least_texts) & (F.col("with_entity") < total)), "value-counts")
    own = holders.select("digest", F.explode(F.pandas_udf(_distinct_terms, ArrayType(StringType()))("text")).alias("term"))
    own = stored(own.join(groups, "digest"), "terms-beside-values")
    wanted = own.groupBy("term").agg(F.countDistinct("group").alias("n")).filter(F.col("n") >= least_texts).select("term")
    wanted = stored(wanted, "repeated-terms")
    words = docs.join(copied, "digest", "left").select(
        F.coalesce("share", F.lit(1.0)).alias("share"), F.explode(F.array_distinct(F.split(F.lower("text"), _BETWEEN))).alias("term")
    )
    of_term = stored(words.join(wanted, "term").groupBy("term").agg(F.sum("share").alias("with_term")), "term-counts")

    # A term in more texts than this cannot reveal the value, even if it stands in all of the value's texts.
    most = F.col("with_entity") * F.pow(total / F.col("with_entity"), F.lit(1 - threshold)) * 1.000001
    beside = own.join(of_term, "term").join(values.join(of_entity, "entity"), "digest").filter(F.col("with_term") <= most)
    pairs = beside.groupBy("entity", "term").agg(
        F.countDistinct("group").alias("together"), F.first("with_term").alias("with_term"), F.first("with_entity").alias("with_entity")
    )
    content = F.log(total / F.col("with_entity"))
    information = F.log(F.col("together") * total / (F.col("with_term") * F.col("with_entity")))
    revealing = pairs.filter((F.col("together") >= least_texts) & (information >= threshold * content))
    return stored(revealing.select("term").distinct(), "revealing-terms")


def _places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(key, digest, extra)``: where any of ``terms`` stands outside values, for every text that holds one."""
    table = bit_table.build(terms.select(F.shiftleft(F.crc32("term"), 32).alias("hash")), "hash", TABLE_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, digest, text in zip(batch["key"].astype(object), batch["digest"], batch["text"], strict=True):
                found = list(_terms(text or ""))
                hashes = np.array([crc32(t.encode("utf-8", "replace")) for t, _, _ in found], dtype=np.uint64) << np.uint64(32)
                out += [(key, digest, *found[i]) for i in np.flatnonzero(bit_table.holds(shared.value, hashes))]
            places = pd.DataFrame(out, columns=["key", "digest", "term", "start", "end"])
            yield places.assign(key=places["key"].astype("Int64"))

    places = docs.select("key", "digest", "text").mapInPandas(run, "key long, digest long, term string, start int, end int")
    term = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")
    return places.join(terms, "term").groupBy("key", "digest").agg(F.collect_set(term).alias("extra"))


def find_personal_data(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least_texts: int = 3,
    threshold: float = 0.9,
) -> DataFrame:
    """``key``, ``digest`` and ``spans`` (``start``, ``kind``, ``end``; sorted) for every row of ``docs``.

    Offsets count code points, ends are exclusive, ``kind`` is a position in
    ``KINDS``.  ``digest`` is the XXH64 of the text and tells rows with the
    same key apart.  A term that discloses a value, and shares ``least_texts``
    or more different texts with it, is reported wherever it stands.  A null text is
    empty.  Repeated rows keep their own result rows.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    found = stored(_detect(rows), "personal-data")
    revealing = _revealing_terms(rows, found, least_texts, threshold)
    if revealing is None or revealing.isEmpty():
        extra = found.limit(0).select("key", "digest", F.expr("cast(null as array<struct<start: int, kind: int, end: int>>)").alias("extra"))
    else:
        extra = _places(rows, revealing)
    base = F.arrays_zip(F.col("starts").alias("start"), F.col("kinds").alias("kind"), F.col("ends").alias("end"))
    same = F.col("f.key").eqNullSafe(F.col("e.key")) & (F.col("f.digest") == F.col("e.digest"))
    return (
        found.alias("f")
        .join(extra.alias("e"), same, "left")
        .select(F.col("f.key").alias(key), "f.digest", base.alias("base"), "extra")
        .select(
            key, "digest", F.array_sort(F.concat("base", F.coalesce("extra", F.expr("filter(base, x -> false)")))).alias("spans")
        )
    )


def _masked(text: pd.Series, spans: pd.Series) -> pd.Series:
    def mask(value: str | None, extra) -> str | None:
        if value is None:
            return None
        found = find_spans(value)
        if extra is not None:
            found = sorted(found + [(s["start"], s["kind"], s["end"]) for s in extra])
        out, at = [], 0
        for start, kind, end in found:
            if start >= at:
                out += [value[at:start], PLACEHOLDERS[kind]]
            at = max(at, end)
        return "".join(out) + value[at:] if out else value

    return pd.Series([mask(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)


def mask_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with every value and revealing term replaced by its kind's placeholder; all rows stay.

    The fixed patterns are matched again while masking, so that only the
    documents with revealing terms have to be joined.
    """
    spans = find_personal_data(docs, key, text, **options)
    terms = F.filter("spans", lambda s: s["kind"] == KINDS.index("term"))
    extra = spans.select(F.col(key).alias("_key"), F.col("digest").alias("_digest"), terms.alias("_extra"))
    extra = stored(extra.filter(F.size("_extra") > 0).dropDuplicates(["_key", "_digest"]), "revealing-spans")
    same = F.col(key).cast("long").eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_digest"))
    joined, masked = docs.join(extra, same, "left"), F.pandas_udf(_masked, StringType())
    return joined.select(*(masked(F.col(text), F.col("_extra")).alias(c) if c == text else F.col(c) for c in docs.columns))
