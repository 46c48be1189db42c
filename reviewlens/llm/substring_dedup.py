"""Passages that documents share, exactly or nearly, by compact windows of min-hashes.

Under a hash function, all stretches of a text that share their smallest
shingle hash form a *compact window* ``(left, center, right)``: they begin in
``left..center`` and end in ``center..right``.  The windows are the nodes of the
text's Cartesian tree over its hashes, and those that hold a stretch of the
wanted length are its top part, some 2n / length nodes.  Two texts that share
such a stretch have a window with the same smallest hash, for every hash
function; nearly equal stretches have one for most functions.  Windows are
grouped by that hash and by the run of shingles to its left or to its right:
of a long enough stretch, one side always reaches that far, while a common
phrase does not.  Each window is then held against the first document of its
group, and the words of both documents decide.  A window may belong to a passage
that this first document lacks or has in another wording.  So documents held
against the same first one are grouped again, by each shingle there that it lacks:
what they share beyond it brings them together.  Windows that are still in no
passage are grouped by whole stretches of the wanted length at last, so that equal
stretches always find each other.
"""

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import bit_table
from reviewlens.llm.storage import stored

#: Words in a shingle, and the odd multipliers of the min-hash functions.
SHINGLE_WORDS = 5
FUNCTIONS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Shingles beside a smallest one that must agree as well, on either side; a power of two.
CONTEXT = 8
#: Shingles before and after an equal stretch that are judged with it; what lies further off has centres of its own.
AROUND = 512
#: Rows that a task hands to Spark at once; Spark holds each such frame outside its heap.
ROWS_AT_ONCE = 1 << 15
#: Documents that one task compares with the same first document; more are split over several tasks.
COMPARED_TOGETHER = 500
# Spreads the groups' hashes over the whole range.
_SPREAD = 0xD6E8FEB86659FD93
#: Bits of the tables of shared min-hashes and of needed documents: 2 ** 26 bits are 8 MB on each executor.
TABLE_BITS = 26


def shingles(text: bytes | None) -> np.ndarray:
    """The 64-bit hashes of a text's runs of ``SHINGLE_WORDS`` words, A-Z lower-cased."""
    words = (text or b"").lower().split()
    n = len(words) - SHINGLE_WORDS + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        mixed = (mixed ^ hashes[i : i + n]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _runs(tokens: np.ndarray, count: int) -> np.ndarray:
    """A hash of the ``count`` shingles from each position on, by doubling and a last overlapping step."""
    done = 1
    while done < count and len(tokens):
        step = min(done, count - done)
        tokens = (tokens[:-step] * np.uint64(_SPREAD)) ^ (tokens[step:] >> np.uint64(7)) ^ tokens[step:]
        done += step
    return tokens


def compact_windows(hashes: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """``(left, center, right)`` of the windows that hold at least ``length`` positions; ends are inclusive."""
    found, open_ranges = [], [(0, len(hashes) - 1)] if len(hashes) >= length else []
    while open_ranges:
        left, right = open_ranges.pop()
        center = left + int(hashes[left : right + 1].argmin())
        found.append((left, center, right))
        if center - left >= length:
            open_ranges.append((left, center - 1))
        if right - center >= length:
            open_ranges.append((center + 1, right))
    return found


def _frames(parts: Iterable[tuple[np.ndarray, ...]], columns: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    """The rows of many short column arrays, in frames of at most ``ROWS_AT_ONCE``."""
    held, size = [], 0

    def cut() -> Iterator[pd.DataFrame]:
        whole = [np.concatenate(column) for column in zip(*held, strict=True)]
        for at in range(0, size, ROWS_AT_ONCE):
            yield pd.DataFrame({c: x[at : at + ROWS_AT_ONCE] for c, x in zip(columns, whole, strict=True)})

    for part in parts:
        if size and size + len(part[0]) > ROWS_AT_ONCE:
            yield from cut()
            held, size = [], 0
        held.append(part)
        size += len(part[0])
    yield from cut()


def _windows(docs: DataFrame, length: int, table: np.ndarray | None) -> DataFrame:
    """The centre of each compact window, once for each side's group; with ``table``, only of groups in it."""
    shared = None if table is None else docs.sparkSession.sparkContext.broadcast(table)

    def sides(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
        for key, text in zip(batch["key"], batch["text"], strict=True):
            tokens = shingles(text)
            if len(tokens) < length:
                continue
            runs = _runs(tokens, CONTEXT)
            for factor in FUNCTIONS:
                hashes = tokens * np.uint64(factor)
                hashes ^= hashes >> np.uint64(31)
                hashes *= np.uint64(factor)
                at = np.array([center for _, center, _ in compact_windows(hashes, length)], dtype=np.int32)
                for start in (at, at - CONTEXT + 1):
                    whole = (start >= 0) & (start < len(runs))
                    group = (runs[start[whole]] ^ hashes[at[whole]]) * np.uint64(_SPREAD)
                    center = at[whole]
                    if shared is not None:
                        held = bit_table.holds(shared.value, group)
                        group, center = group[held], center[held]
                    yield np.full(len(group), key, dtype=np.int64), group.view(np.int64), center

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _frames(sides(batch), ("key", "hash", "center"))

    return docs.mapInPandas(run, "key long, hash long, center int")


def _aligned(own: np.ndarray, other: np.ndarray, c: int, d: int) -> tuple[int, int]:
    """How far both texts agree, position by position, before and from the centres."""
    back, on = min(c, d), min(len(own) - c, len(other) - d)
    before = own[c - back : c][::-1] != other[d - back : d][::-1]
    after = own[c : c + on] != other[d : d + on]
    return int(before.argmax()) if before.any() else back, int(after.argmax()) if after.any() else on


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    own, other = set(a.tolist()), set(b.tolist())
    both = len(own & other)
    return both / (len(own) + len(other) - both)


class Places:
    """Where each shingle of a text stands."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self._values, ids = np.unique(tokens, return_inverse=True)
        self._places = np.sort(ids * len(tokens) + np.arange(len(tokens)))  # by shingle, then by place

    def numbers(self, own: np.ndarray) -> np.ndarray:
        """The number of each shingle of another text, -1 for those that this text lacks."""
        at = np.minimum(np.searchsorted(self._values, own), len(self._values) - 1)
        return np.where(self._values[at] == own, at, -1)

    def nearest(self, numbers: np.ndarray, shift: int) -> np.ndarray:
        """For each shingle of another text, its place here that is nearest to its own place plus ``shift``; -1 without any."""
        n = len(self.tokens)
        wanted = np.clip(np.arange(len(numbers)) + shift, 0, n - 1)
        after = np.searchsorted(self._places, numbers * n + wanted)
        right, left = self._places[np.minimum(after, n - 1)], self._places[np.maximum(after - 1, 0)]
        ahead = np.where(right // n == numbers, right % n - wanted, n)
        behind = np.where(left // n == numbers, wanted - left % n, n)
        return np.where(numbers < 0, -1, np.where(ahead <= behind, right, left) % n)


def _longest(
    own: np.ndarray, other: np.ndarray, place: np.ndarray, c: int, length: int, similarity: float
) -> tuple[int, int, int, int, float] | None:
    """The longest similar stretch around ``c``, of those that begin and end where the texts begin or cease to agree.

    ``place`` has the shingles' places in the other text.  A stretch that is a
    little too short is judged with its neighbours.
    """
    held = place >= 0
    edges = np.diff(np.concatenate(([0], held.astype(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    starts, ends = starts[starts <= c], ends[ends > c]
    count = np.concatenate(([0], np.cumsum(held)))
    # In a similar stretch, that share of its own shingles is held at least.
    balance = count - similarity * np.arange(len(count))
    starts, ends = starts[balance[starts] <= balance[ends].max() + 1e-6], ends[balance[ends] >= balance[starts].min() - 1e-6]
    a, b = (x.ravel() for x in np.meshgrid(starts, ends))
    equal, across = count[b] - count[a], place[b - 1] + 1 - place[a]
    union = np.maximum(b - a, length) + np.maximum(across, length) - equal
    fit = np.flatnonzero((across > 0) & (equal >= similarity * union - 1e-6))
    fit = fit[np.argsort(a[fit] - b[fit], kind="stable")]
    # These counts are off where shingles repeat, so the shingle sets decide; ever shorter stretches follow in doubling steps.
    for i in fit[(1 << np.arange(len(fit).bit_length())) - 1].tolist():
        start, end = _widened(int(a[i]), int(b[i]), length, len(own))
        x, y = _widened(int(place[a[i]]), int(place[b[i] - 1]) + 1, length, len(other))
        jaccard = _jaccard(own[start:end], other[x:y])
        if jaccard >= similarity:
            return start, end, x, y, jaccard
    return None


def _widened(start: int, end: int, length: int, size: int) -> tuple[int, int]:
    """The stretch, with neighbours up to ``length`` if it is shorter."""
    end = min(size, max(end, start + length))
    return max(0, min(start, end - length)), end


def shared_passages(
    own: np.ndarray, other: Places, centers: list[int], length: int, similarity: float
) -> list[tuple[int, int, int, int, float]]:
    """Verified passages ``(start, end, other start, other end, similarity)`` in shingles around centres.

    The longest stretch around a centre that is equal word by word aligns both
    texts.  All stretches around it are then judged by the Jaccard similarity of
    both shingle sets, and the longest that suffices counts.
    """
    found: list[tuple[int, int, int, int, float]] = []
    if min(len(own), len(other.tokens)) < length:
        return found
    numbers = other.numbers(own)
    # Both stretches of a passage hold that many different shingles, unless they are equal and repeat themselves.
    least = similarity * length
    gaps = np.flatnonzero(np.concatenate(([True], numbers < 0, [True])))
    if len(np.unique(numbers)) - 1 < least and np.diff(gaps).max() <= length:
        return found
    tried: dict[int, int] = {}  # where the latest equal stretch ends, by the distance between both texts' positions
    for c in sorted(centers):
        if any(a <= c < b for a, b, *_ in found):
            continue
        run, begin, shift = 0, c, None  # the longest stretch around c that is equal word by word
        for d in np.flatnonzero(other.tokens == own[c]).tolist():
            if tried.get(d - c, 0) <= c:
                before, after = _aligned(own, other.tokens, c, d)
                tried[d - c] = c + after
                if before + after > run:
                    run, begin, shift = before + after, c - before, d - c
        if run == len(own):
            found.append((0, run, shift, run + shift, 1.0))
        elif shift is not None:
            near = slice(max(0, begin - AROUND), begin + run + AROUND)
            if run < length and len(np.unique(numbers[near])) < least:
                continue
            place = other.nearest(numbers[near], near.start + shift)
            passage = _longest(own[near], other.tokens, place, c - near.start, length, similarity)
            if passage:
                a, b, *rest = passage
                found.append((a + near.start, b + near.start, *rest))
    return found


def _needed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``keys`` and perhaps a few others, so that a join shuffles no text in vain."""
    table = bit_table.build(keys.select(F.xxhash64("key").alias("hash")), "hash", TABLE_BITS)
    shared = rows.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def held(hashes: pd.Series) -> pd.Series:
        return pd.Series(bit_table.holds(shared.value, hashes.to_numpy().view(np.uint64)))

    return rows.filter(held(F.xxhash64("key")))


def _side_by_side(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Each pair with both texts; a first document with very many partners is split over several tasks."""
    often = pairs.groupBy("first").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).cast("int").alias("parts")).filter("parts > 1")
    often = stored(often, "frequent-firsts")
    dealt = pairs.join(often, "first", "left").withColumn("part", F.pmod(F.hash("key"), F.coalesce("parts", F.lit(1))))
    firsts = pairs.select(F.col("first").alias("key")).distinct()
    others = (
        _needed(rows, firsts)
        .join(firsts, "key", "left_semi")
        .select(F.col("key").alias("first"), F.col("text").alias("other"))
        .join(often, "first", "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    )
    own = dealt.join(_needed(rows, pairs).withColumnRenamed("text", "own"), "key")
    return own.join(others.drop("parts"), ["first", "part"]).select("key", "first", "own", "other", "centers")


def _lacking(own: np.ndarray, other: Places, first: int, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Where ``own`` has shingles within ``spans`` that the document ``first`` lacks, and their groups."""
    within = np.zeros(len(own), dtype=bool)
    for start, end in spans:
        within[max(0, start) : end] = True
    at = np.flatnonzero(within)
    at = at[other.numbers(own[at]) < 0]
    return at, (own[at] ^ np.uint64(first * _SPREAD % 2**64)) * np.uint64(FUNCTIONS[0])


def _verified(pairs: DataFrame, rows: DataFrame, length: int, similarity: float, rounds: int) -> DataFrame:
    """The passages of each pair and, if more ``rounds`` follow, with ``run`` set the groups in which to look for others.

    These are the shingles that the first document lacks, in passages and around
    centres that lie in none, and before the last round also the stretches around these centres.
    """
    more = SHINGLE_WORDS - 1
    columns = ["key", "start", "end", "first_key", "first_start", "first_end", "similarity", "run"]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        latest, held = None, None  # pairs arrive sorted by their first document

        def compared(batch: pd.DataFrame, out: list[tuple]) -> Iterator[tuple[np.ndarray, ...]]:
            nonlocal latest, held
            for key, first, text, other, centers in batch.itertuples(index=False, name=None):
                if first != latest:
                    latest, held = first, Places(shingles(other))
                own = shingles(text)
                found = shared_passages(own, held, centers, length, similarity)
                out += [(key, a, b + more, first, x, y + more, jaccard, None) for a, b, x, y, jaccard in found]
                if not rounds:
                    continue
                open_ = np.array([c for c in centers if not any(a <= c < b for a, b, *_ in found)], dtype=np.int64)
                spans = [(a, b) for a, b, *_, jaccard in found if jaccard < 1] + [(c - length + 1, c + length) for c in open_.tolist()]
                groups = [_lacking(own, held, first, spans)]
                if rounds == 1 and len(open_):
                    starts = np.unique(np.add.outer(open_, np.arange(1 - length, 1)))
                    starts = starts[(starts >= 0) & (starts <= len(own) - length)]
                    groups.append((starts, _runs(own, length)[starts]))
                for at, group in groups:
                    yield np.full(len(at), key, dtype=np.int64), at, group.view(np.int64)

        for batch in batches:
            out: list[tuple] = []
            for rest in _frames(compared(batch, out), ("key", "start", "run")):
                yield rest.assign(**dict.fromkeys(columns[2:-1]))[columns]
            for at in range(0, len(out), ROWS_AT_ONCE):
                yield pd.DataFrame(out[at : at + ROWS_AT_ONCE], columns=columns)

    return _side_by_side(pairs, rows).mapInPandas(
        verify,
        "key long, start int, end int, first_key long, first_start int, first_end int, similarity double, run long",
    )


def repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Passages of ``least_words`` or more words that a document shares with an earlier one.

    Returns ``key``, ``start`` and ``end`` (words, end exclusive), ``first_key``
    (the document with the smaller key), ``first_start``, ``first_end`` and
    ``similarity`` (Jaccard, of 5-word shingles).  Copies of one passage all
    point to the first document that holds it, so a passage in n documents
    gives n - 1 rows, not n * n; wordings that differ from that document's can
    have rows for another one as well.  Null and shorter texts share nothing; rows
    with a null key take no part, and of several texts with the same key only
    the first in byte order does.
    """
    length = least_words - SHINGLE_WORDS + 1
    rows = docs.filter(F.col(key).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    repeated = stored(rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "repeated-keys")
    once = rows.join(repeated, "key", "left_semi").groupBy("key").agg(F.min("text").alias("text"))
    rows = rows.join(repeated, "key", "left_anti").union(once)
    holders = _windows(rows, length, None).groupBy("hash").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    shared = stored(holders.filter("first < last").select("hash", "first"), "shared-min-hashes")
    table = bit_table.build(shared, "hash", TABLE_BITS)
    windows = stored(_windows(rows, length, table), "shared-windows")

    def checked(found: DataFrame, groups: DataFrame, group: str, at: str, rounds: int) -> DataFrame:
        beside = found.join(groups, group).filter("key <> first").groupBy("key", "first")
        pairs = stored(beside.agg(F.collect_set(at).alias("centers")), "passage-pairs")
        return _verified(pairs, rows, length, similarity, rounds)

    def again(latest: DataFrame, rounds: int) -> DataFrame:
        rest = latest.filter("run is not null").select("key", "run", "start")
        groups = rest.groupBy("run").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first < last")
        return checked(rest, groups.select("run", "first"), "run", "start", rounds)

    early = stored(checked(windows, shared, "hash", "center", rounds=2), "passages")
    later = stored(again(early, rounds=1), "passages")
    found = early.union(later).union(again(later, rounds=0)).filter("run is null").drop("run").distinct()
    return found.withColumnRenamed("key", key)
