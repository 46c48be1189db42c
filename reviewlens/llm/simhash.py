"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes of
its word shingles; similar texts get fingerprints that differ in few bits.  To
find all pairs within ``radius`` bits without comparing everything, each bit
position is given a non-zero vector of ``radius + 1`` bits, and each non-zero
vector ``v`` of that length names one table whose mask keeps the positions with
odd inner product with ``v``.  Any ``radius`` positions span too little of the
vector space to hit every ``v``, so two fingerprints that differ in at most
``radius`` positions agree under at least one mask: no pair is missed.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.storage import stored

#: Most fingerprints one task compares with each other.  Larger buckets are split by a second set of masks.
BUCKET_ROWS = 1 << 16

# The bits, lowest first, of every byte value.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased, words are runs without ASCII white space, shingles
    keep their repeats, and a text of fewer words is one shingle.  A bit is set
    if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(line, seed)]
    else:
        starts = [0, *(e + 1 for e in ends)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], seed) for a, b in zip(starts, ends[shingle_words - 1 :], strict=False)]
    octets = np.array(hashes, dtype=np.uint64).view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int, seed: int = 42) -> DataFrame:
    """``(key, print)`` per row of ``docs``; a null text counts as one without words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words, seed) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "print": pd.Series(prints, dtype="int64")})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInPandas(run, "key long, print long")


def covering_masks(radius: int, positions: list[int] | None = None) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` masks over the given bit positions (default: all 64)."""
    positions = list(range(64)) if positions is None else positions
    n = 2 ** (radius + 1) - 1
    return [sum(1 << p for i, p in enumerate(positions) if ((1 + i % n) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _spanning_links(prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links (as positions) that connect whatever the pairs within ``radius`` connect, at most one per print."""
    rest, a, b = np.arange(len(prints)), [], []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= radius
            found, rest = rest[near], rest[~near]
            a += [at] * len(found)
            b += found.tolist()
            reached += found.tolist()
    return a, b


def _bucket_links(radius: int):
    """Reads rows sorted by bucket (``part``, ``bucket``) and yields the spanning links of each bucket."""

    def whole_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows.iloc[-1] if len(rows) else None
            if last is None:
                continue
            tail = (rows["bucket"].to_numpy() == last["bucket"]) & (rows["part"].to_numpy() == last["part"])
            yield rows[~tail]
            rest = rows[tail]
        if rest is not None:
            yield rest

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_buckets(batches):
            part, bucket = rows["part"].to_numpy(), rows["bucket"].to_numpy()
            prints, nodes = rows["print"].to_numpy().view(np.uint64), rows["node"].to_numpy()
            cuts = np.flatnonzero((part[1:] != part[:-1]) | (bucket[1:] != bucket[:-1])) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(rows))
            pairs = starts[ends - starts == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius] if len(pairs) else pairs
            a, b = [nodes[pairs]], [nodes[pairs + 1]]
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
                i, j = _spanning_links(prints[s:e], radius)
                a.append(nodes[s:e][i])
                b.append(nodes[s:e][j])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def links_within(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between nodes, connecting all that pairs within ``radius`` bits connect.

    ``prints`` has distinct fingerprints ``print`` with a node number ``node``.
    Buckets above ``BUCKET_ROWS`` are first counted (a partial count per
    partition) and then split by a second set of masks over the positions that
    the first mask left free; what still shares a bucket agrees in about 48
    bits, so no bucket can outgrow ``BUCKET_ROWS``.
    """
    masks = covering_masks(radius)
    keyed = prints.select(
        "print",
        "node",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bucket"))
                    for i, m in enumerate(masks)
                )
            )
        ).alias("at"),
    ).select("print", "node", "at.part", "at.bucket")
    large = stored(keyed.groupBy("part", "bucket").count().filter(F.col("count") > BUCKET_ROWS), "large-buckets")
    if large.isEmpty():
        dealt = keyed
    else:
        free = F.array(
            *(
                F.array(*(F.lit(_signed(x)) for x in covering_masks(radius, [p for p in range(64) if not m >> p & 1])))
                for m in masks
            )
        )
        split = (
            keyed.join(large.drop("count"), ["part", "bucket"])
            .select("print", "node", "part", "bucket", F.posexplode(free[F.col("part")]).alias("second", "mask"))
            .select(
                "print",
                "node",
                (F.lit(len(masks)) * (F.col("second") + 1) + F.col("part")).cast("int").alias("part"),
                F.col("bucket").bitwiseOR(F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"),
            )
        )
        dealt = keyed.join(large, ["part", "bucket"], "left_anti").select("print", "node", "part", "bucket").union(split)
    ordered = dealt.repartition("part", "bucket").sortWithinPartitions("part", "bucket")
    return ordered.mapInPandas(_bucket_links(radius), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest key reachable over links of at most ``radius`` differing bits.
    Texts without words (null ones too) have fingerprint zero and are linked
    like any other.  Repeated rows keep their own result rows; a null key takes
    part but never names a component unless its component has no other.
    An empty table gives an empty result; other columns are ignored.
    """
    prints = stored(fingerprints(docs, key, text, shingle_words), "fingerprints")
    classes = prints.groupBy("print").agg(F.min("key").alias("node"))
    classes = stored(classes, "fingerprint-classes")
    links = links_within(classes.filter("node is not null"), radius)
    groups = connected_components(links, "a", "b")
    named = classes.join(groups, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "print", "left").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose key names their near-duplicate group: one document of each group.

    Rows with a null key are kept, since nothing can tell them apart from their group's other rows.
    """
    groups = near_duplicate_groups(docs, key, text, **options)
    dropped = stored(groups.filter(F.col(key) != F.col("component_id")).select(key).distinct(), "near-duplicate-keys")
    return docs.join(dropped, key, "left_anti").select(*docs.columns)
