"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and every run of other characters becomes one word
boundary.  Each run of one to four of these symbols inside a word, with its
boundaries, is hashed into a fixed number of buckets.  The model is the matrix
of log-probabilities (bucket x language): its size does not depend on the
data, so it is broadcast; texts are scored in batches by gathering and summing
its rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reviewlens.llm.storage import stored

#: The value predicted for a text without any letter.
UNDETERMINED = "und"
#: The n-gram lengths, and one odd multiplier for each symbol of an n-gram.
ORDERS = (1, 2, 3, 4)
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)
#: Code points handled at once.  Longer texts are scored in pieces whose sums are added.
_PIECE = 1 << 19


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Bounded groups of (row numbers, texts); each text stands between two boundaries."""
    rows, group, size = [], [], 0
    for row, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, max(len(text), 1), _PIECE):
            piece = text[at : at + _PIECE]
            if size and size + len(piece) > _PIECE:
                yield rows, group
                rows, group, size = [], [], 0
            rows.append(row)
            group.append(f"\n{piece}\n")
            size += len(piece)
    if group:
        yield rows, group


def _symbols(group: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols (0: boundary) of joined texts, and where each text starts."""
    codes = np.frombuffer("".join(group).encode("utf-32-le", "replace"), dtype=np.uint32)
    starts = np.cumsum([0, *(len(t) for t in group[:-1])])
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[starts] = True
    return np.where(letter, codes, 0)[kept], np.cumsum(kept)[starts] - 1


def _buckets(symbols: np.ndarray, order: int, bits: int) -> np.ndarray:
    """The bucket of the n-gram at each position; ``2 ** bits`` where none stands."""
    n = len(symbols) - order + 1
    out = np.full(len(symbols), 1 << bits, dtype=np.int64)
    if n <= 0:
        return out
    mixed = np.full(n, order * 0x165667B1 & 0xFFFFFFFF, dtype=np.uint32)
    for i in range(order):
        mixed = (mixed ^ symbols[i : i + n]) * _MULTIPLIERS[i]
        mixed ^= mixed >> np.uint32(15)
    if order < 3:
        whole = symbols[:n] != 0 if order == 1 else (symbols[:n] | symbols[1 : n + 1]) != 0
    else:
        whole = np.logical_and.reduce([symbols[i : i + n] != 0 for i in range(1, order - 1)])
    out[:n] = np.where(whole, mixed >> np.uint32(32 - bits), 1 << bits)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row of log-probabilities per bucket, and a last row of zeros."""

    languages: list[str]
    weights: np.ndarray
    bits: int

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log-probabilities (text x language), and whether each text has a letter."""
        total, lettered = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=bool)
        for rows, group in _pieces(texts):
            symbols, starts = _symbols(group)
            sums = sum(
                np.add.reduceat(self.weights[_buckets(symbols, order, self.bits)], starts, axis=0) for order in ORDERS
            )
            np.add.at(total, rows, sums)
            np.logical_or.at(lettered, rows, np.logical_or.reduceat(symbols != 0, starts))
        return total, lettered


def fit_language_model(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 1000,
    bits: int = 15,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fits on about ``rows_per_language`` rows of each label (all, if fewer), chosen by a hash of ``key``.

    Each row is chosen by its own hash and its label's size, so no task ranks a label's rows.
    Rows with a null key, text or label teach nothing.  The labels must be few: the
    model holds ``2 ** bits`` numbers for each.  Without any labelled row the
    model knows no language and predicts ``und``.
    """
    rows = labelled.dropna(subset=[key, text, label])
    rows = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    sizes = stored(rows.groupBy("label").agg(F.count("*").alias("n")), "label-sizes")
    place = F.shiftrightunsigned(F.xxhash64("key"), 11) / float(1 << 53)  # in [0, 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label_value, own in batch.groupby("label"):
                counts = np.zeros((1 << bits) + 1, dtype=np.int64)
                for _, group in _pieces(own["text"].tolist()):
                    symbols, _ = _symbols(group)
                    for n in ORDERS:
                        counts += np.bincount(_buckets(symbols, n, bits), minlength=len(counts))
                found = np.flatnonzero(counts[:-1])
                yield pd.DataFrame({"label": label_value, "bucket": found, "n": counts[found]})

    sample = rows.join(sizes, "label").filter(place * F.col("n") < rows_per_language).select("label", "text")
    counted = sample.mapInPandas(count, "label string, bucket long, n long").groupBy("label", "bucket").agg(
        F.sum("n").alias("n")
    )
    table = counted.toArrow().to_pandas()
    languages = sorted(table["label"].unique())
    counts = np.full((1 << bits, len(languages)), smoothing)
    counts[table["bucket"], np.searchsorted(languages, table["label"])] += table["n"]
    weights = np.log(counts / counts.sum(axis=0)) if languages else counts
    return LanguageModel([str(x) for x in languages], np.vstack([weights, np.zeros(len(languages))]), bits)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the prediction's posterior probability) for each row.

    The whole text counts, and nothing but the text.  A text that is null or
    has no letter gets ``und`` with score 0; ties go to the first language in
    alphabetical order.  Columns of ``docs`` named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            if known.languages and len(texts):
                total, lettered = known.scores(texts.tolist())
                best = np.array(known.languages, dtype=object)[total.argmax(axis=1)]
                odds = np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            else:
                lettered, best, odds = np.zeros(len(texts), dtype=bool), UNDETERMINED, 1.0
            yield pd.DataFrame(
                {"lang_pred": np.where(lettered, best, UNDETERMINED), "score": np.where(lettered, 1 / odds, 0.0)}
            )

    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    # Marked as non-deterministic so that a filter on the result does not make Spark predict twice.
    predicted = F.pandas_udf(predict, kind).asNondeterministic()
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, predicted(text).alias("_predicted")).select(*kept, "_predicted.lang_pred", "_predicted.score")
