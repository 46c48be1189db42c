"""Benchmark decontamination by winnowed k-gram fingerprints.

A benchmark item's *windows* are its runs of ``window_words`` consecutive
words (an item with fewer words is one window).  To find documents that hold a
window, both sides keep, of every run of ``w`` k-grams, the one with the
smallest hash, with ``k + w - 1`` equal to the window's length.  Any shared
window then shares a kept fingerprint, so looking only at kept fingerprints
loses nothing.  The benchmark's fingerprints go into a bit table of fixed
size, whatever the benchmark's size; documents keep the fingerprints found in
it, extend them to the windows around them, and a join on the windows' exact
words decides.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import bit_table
from reviewlens.llm.storage import stored

#: Bits of the table of benchmark fingerprints: 2 ** 23 bits are 1 MB on each executor.
TABLE_BITS = 23
#: Words handled at once.
_GROUP_WORDS = 1 << 17

# Maps each byte of a UTF-8 text to itself if it belongs to a word (A-Z to a-z), else to a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return (text or b"").translate(_WORD_BYTES).split()


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class _Words:
    """The words of several texts in a row, hashed, with the number of the text that each belongs to."""

    def __init__(self, texts: list[list[bytes]]):
        self.words = [w for words in texts for w in words]
        self.hashes = np.fromiter(map(crc32, self.words), dtype=np.uint64, count=len(self.words))
        self.owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])

    def starts(self, length: int) -> np.ndarray:
        """For each position, whether ``length`` words of the same text start there."""
        ok = np.zeros(len(self.words), dtype=bool)
        if len(ok) >= length:
            ok[: len(ok) - length + 1] = self.owner[: len(ok) - length + 1] == self.owner[length - 1 :]
        return ok

    def winnowed(self, length: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Positions and hashes of the kept k-grams for windows of ``length`` words, and the width ``w``.

        All k-grams that tie for the minimum are kept, so both sides keep the same ones.
        """
        k = (length + 1) // 2
        width = length - k + 1
        if len(self.words) < length:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), width
        n = len(self.words) - k + 1
        mixed = np.full(n, length, dtype=np.uint64)
        for i in range(k):
            mixed = (mixed ^ self.hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        mixed |= np.uint64(1)
        least = np.where(self.starts(length)[: n - width + 1], _slide(mixed, width, np.minimum), np.uint64(0))
        edge = np.zeros(width - 1, dtype=np.uint64)
        kept = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == mixed)
        return kept, mixed[kept], width


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """``(item_id, length, window, hashes)``: each distinct window of an item; its fingerprints stand with the first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = words_of(text)
                length = min(window_words, len(words))
                if length:
                    hashes = np.unique(_Words([words]).winnowed(length)[1]).view(np.int64).tolist()
                    found = {b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)}
                    for window in sorted(found):
                        rows.append((item, length, window, hashes))
                        hashes = []
            yield pd.DataFrame(rows, columns=["item", "length", "window", "hashes"])

    return items.mapInPandas(run, "item string, length int, window binary, hashes array<long>")


def _document_windows(docs: DataFrame, lengths: list[int], table: np.ndarray) -> DataFrame:
    """``(key, digest, n_words, starts, windows)``: the windows around each fingerprint found in ``table``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def candidates(texts: list[list[bytes]]) -> list[tuple[list[int], list[bytes]]]:
        joined, found = _Words(texts), [([], []) for _ in texts]
        first = np.cumsum([0, *(len(t) for t in texts)])
        for length in lengths:
            at, hashes, width = joined.winnowed(length)
            at = at[bit_table.holds(shared.value, hashes)]
            begins = np.unique((at[:, None] - np.arange(width)).ravel())
            begins = begins[begins >= 0]
            for s in begins[joined.starts(length)[begins]].tolist():
                owner = joined.owner[s]
                found[owner][0].append(s - int(first[owner]))
                found[owner][1].append(b" ".join(joined.words[s : s + length]))
        return found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, found, group, size = [], [], [], 0
            for text in batch["text"]:
                group.append(words_of(text))
                counts.append(len(group[-1]))
                size += counts[-1]
                if size >= _GROUP_WORDS:
                    found += candidates(group)
                    group, size = [], 0
            found += candidates(group) if group else []
            yield pd.DataFrame(
                {
                    "key": batch["key"],
                    "digest": batch["digest"],
                    "n_words": pd.Series(counts, dtype="int64"),
                    "starts": [x[0] for x in found],
                    "windows": [x[1] for x in found],
                }
            )

    return docs.mapInPandas(run, "key long, digest long, n_words long, starts array<int>, windows array<binary>")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int = 13,
    one_in: int = 20,
) -> DataFrame:
    """How much of each document lies in benchmark windows, and whose.

    Returns ``key``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (ids, as text, of the items with occurring windows,
    sorted) and ``contaminated``: at least one word in ``one_in`` is hit.  Null
    texts have no words; items without words or id have no windows; an empty
    benchmark contaminates nothing.  Rows that repeat both key and text give
    one result row.  Columns beside those named are ignored.
    """
    items = benchmark.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text"))
    windows = _item_windows(items.filter("item is not null"), window_words)
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    table = bit_table.build(windows.select(F.explode("hashes").alias("hash")), "hash", TABLE_BITS)
    owners = windows.groupBy("window", "length").agg(F.sort_array(F.collect_set("item")).alias("items"))

    content = F.col(text).cast("binary")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(content).alias("digest"), content.alias("text"))
    spread = F.concat(F.lit("\n"), F.col("digest").cast("string")).cast("binary")  # holds no window: joins nothing
    found = (
        _document_windows(rows, lengths, table)
        .select("key", "digest", "n_words", F.explode_outer(F.arrays_zip("starts", "windows")).alias("at"))
        .select("key", "digest", "n_words", "at.starts", F.coalesce("at.windows", spread).alias("window"))
        .join(owners, "window", "left")
    )
    span = F.when(F.col("length").isNotNull(), F.struct(F.col("starts").alias("a"), (F.col("starts") + F.col("length")).alias("b")))
    merged = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, x: F.struct(
            (acc["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(x["a"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], x["b"]).alias("end"),
        ),
        lambda acc: acc["n"].cast("long"),
    )
    return (
        found.groupBy("key", "digest")
        .agg(F.max("n_words").alias("n_words"), F.collect_set(span).alias("spans"), F.collect_set("items").alias("items"))
        .select("key", "n_words", merged.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
        .select(
            F.col("key").alias(key),
            "n_words",
            "n_hit",
            "items",
            ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"),
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the contaminated ones; rows with a null key are kept."""
    found = find_contamination(docs, benchmark, key, **options)
    dropped = stored(found.filter("contaminated").select(key).distinct(), "contaminated-keys")
    return docs.join(dropped, key, "left_anti").select(*docs.columns)
