"""Documents packed into token sequences of one length, with as little room left over as possible.

How documents go together depends on their lengths alone, and there are no more
lengths than tokens in a sequence.  So one count per length is all that the
plan needs, however many documents there are:

* a document above a third of the capacity shares its sequence with one other
  such document at most; each, longest first, gets the longest partner that fits;
* shorter documents, longest first, fill the smallest gap that takes them.

Documents of one length are interchangeable.  The plan therefore speaks of runs
("the next 5,000 documents of 812 tokens go to sequences 70,000 onwards"), and
every document finds its place from its length and its number among its equals.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from reviewlens.llm.storage import stored

#: Words whose ids a task keeps at hand; some 200 bytes each.
KEPT_WORDS = 1_000_000
#: Bytes of ids that a task gathers before it passes them on.
PASSED_ON = 1 << 25
_RANK_BITS = 40


class WordIds(dict):
    """The ids of words (UTF-8, without white space) as little-endian 32-bit numbers, worked out once per word.

    For tokenizers that never join what white space parts and that ignore case,
    a text's ids are those of its words.  Most new words are known ones with a
    capital or a stop; plain lower-case Latin words go straight to the model,
    and all others through the whole tokenizer.
    """

    def __init__(self, tokenizer: str) -> None:
        self._whole = Tokenizer.from_str(tokenizer)
        self._model = self._whole.model
        self._letters = _ByteLetters()

    def __missing__(self, word: bytes) -> bytes:
        stem = word if b"<|" in word else word.lower().rstrip(b".,;:!?")
        if stem != word and stem and 97 <= stem[-1] <= 122:  # a stop after a letter is a token of its own
            ids = self[stem]
            if len(stem) < len(word):
                ids += self[word[len(stem) :]]
        else:
            text = word.decode("utf-8", "replace")
            if text.isalpha() and text == text.lower() and max(text) < "ɐ":
                found = [t.id for t in self._model.tokenize(text.translate(self._letters))]
            else:
                found = self._whole.encode(text, add_special_tokens=False).ids
            ids = _packed(found)
        self[word] = ids
        return ids


class _ByteLetters(dict):
    """How a byte-level model spells each character."""

    def __missing__(self, code: int) -> str:
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self[code] = level.pre_tokenize_str(chr(code))[0][0]
        return self[code]


def _packed(ids: list[int]) -> bytes:
    numbers = np.array(ids, dtype="<u4")
    return numbers.tobytes()


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """One per Python worker, which serves many tasks."""
    return WordIds(tokenizer)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` where they are more than that.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids`` (little-endian
    32-bit numbers), ``ids_crc32``, and the piece's number ``nth`` among those
    of its length in its ``part`` of the table.
    """
    end = _packed([end_id])
    width = 4 * capacity
    columns = ["key", "piece", "start", "length", "ids", "ids_crc32", "part", "nth"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, seen, rows, held = _word_ids(tokenizer), TaskContext.get().partitionId(), {}, [], 0
        for batch in batches:
            for doc, value in zip(batch["key"], batch["text"], strict=True):
                if len(words) > KEPT_WORDS:
                    words.clear()
                ids = b"".join(map(words.__getitem__, (value or b"").split())) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    own = ids[at : at + width]
                    length = len(own) // 4
                    seen[length] = nth = seen.get(length, -1) + 1
                    rows.append((doc, piece, at // 4, length, own, crc32(own), part, nth))
                held += len(ids)
                if held > PASSED_ON:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema[key].dataType.simpleString()
    own = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    pieces = own.mapInPandas(
        run,
        f"key {kind}, piece int, start long, length long, ids binary, ids_crc32 long, part int, nth long",
    )
    return pieces.withColumnRenamed("key", key)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as runs ``(length, first, each, sequence, offset)``.

    Piece ``first + i`` of that length goes to ``sequence + i // each`` and
    starts at ``offset + i % each * length``; a run ends where the next begins.
    """
    left, runs, gaps, room = dict(counts), [], [], {}
    sequences = 0

    def place(length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        runs.append((length, counts[length] - left[length], each, sequence, offset))
        left[length] -= pieces

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in room:
                insort(gaps, gap)
            room.setdefault(gap, []).append((sequence, n))

    large = sorted(n for n in counts if 3 * n > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect_right(large, capacity - length) - 1
        if at >= 0 and large[at] == length and left[length] == 1:
            at -= 1
        partner = large[at] if at >= 0 else None
        if partner == length:
            n = left[length] // 2
            place(length, 2 * n, 2, sequences, 0)
        else:
            n = left[length] if partner is None else min(left[length], left[partner])
            place(length, n, 1, sequences, 0)
            if partner is not None:
                place(partner, n, 1, sequences, length)
                if not left[partner]:
                    large.remove(partner)
        leave(capacity - length - (partner or 0), sequences, n)
        sequences += n

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                sequence, n = room[gap].pop()
                if not room[gap]:
                    del room[gap], gaps[at]
            else:
                gap = capacity
                sequence, n = sequences, math.ceil(left[length] / (capacity // length))
                sequences += n
            each = gap // length
            full = min(n, left[length] // each)
            rest = left[length] - full * each if full < n else 0
            place(length, full * each + rest, each, sequence, capacity - gap)
            leave(gap - each * length, sequence, full)
            leave(gap - rest * length, sequence + full, 1 if rest else 0)
            used = full + (1 if rest else 0)
            leave(gap, sequence + used, n - used)
    return runs


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document as ids in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the definition (JSON) of a byte-level tokenizer that
    ignores case and white space.  Returns a row per piece: ``key``, ``piece``
    (from 0), ``start`` (the document's ids before it), ``length``, ``ids``,
    ``ids_crc32``, ``sequence_id`` and ``offset``, the piece's place in its
    sequence.  The places in a sequence leave no gaps.

    Only documents longer than ``capacity`` are cut.  A null or empty text is
    one ``end_id``; repeated rows and rows with a null key are documents of
    their own; other columns are ignored, and an empty table gives an empty one.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, key, text), "token-pieces")
    sizes = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    plan = docs.sparkSession.sparkContext.broadcast(((runs[:, 0] << _RANK_BITS) + runs[:, 1], runs))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        firsts, all_runs = plan.value
        _, first, each, sequence, offset = all_runs[
            np.searchsorted(firsts, (length.to_numpy() << _RANK_BITS) + nth.to_numpy(), side="right") - 1
        ].T
        i = nth.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + i // each, "offset": offset + i % each * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    found = pieces.join(before, ["length", "part"]).withColumn("place", placed("length", F.col("before") + F.col("nth")))
    return found.select(key, "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset")
