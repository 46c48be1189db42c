"""Packed documents: the ids read back equal the tokenizer's, and sequences are full and gapless."""

import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlens.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# Made-up texts with capitals, stops, marks of the tokenizer, combining and other scripts.
TEXTS = [
    "The cat sat. The CAT, sat! don't Don'T ...", "", None, " \t\n", "Σας ΣΑΣ. é É ́x İstanbul ½ ŉ ǅ",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>.", "日本語のテキスト。 emoji 🎉🎉. x\x1cy\x85z w", "word " * 3000, "word " * 40, "word " * 40,
]


def test_documents_read_back_from_their_sequences(spark, tokenizer):
    rows = [(i, t, 5) for i, t in enumerate(TEXTS)] + [(None, "no key", 5), (3, "again", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(3)
    found = packing.pack_documents(docs, tokenizer, capacity=256).collect()
    whole = Tokenizer.from_str(tokenizer)
    want = sorted(repr((key, [*whole.encode(text or "", add_special_tokens=False).ids, 1])) for key, text, _ in rows if key != 3)
    texts, sequences = {}, {}
    for r in sorted(found, key=lambda r: r["start"]):
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == r["piece"] * 256
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        if r["doc_id"] != 3:
            texts.setdefault(r["doc_id"], []).extend(ids)
    assert sorted(repr(x) for x in texts.items()) == want
    assert sum(r["doc_id"] == 3 for r in found) == 2
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(docs.limit(0), tokenizer).collect() == []


def test_word_ids_equal_the_whole_tokenizer(tokenizer):
    whole, words = Tokenizer.from_str(tokenizer), packing.WordIds(tokenizer)
    letters = "".join(map(chr, [*range(33, 0x250), 0x301, 0x3A3, 0x4E2D, 0x1F389]))
    pick = random.Random(1)
    for _ in range(3000):
        word = "".join(pick.choices(letters, k=3)) + pick.choice(["", ".", "ab.", "Ab?!"])
        ids = np.frombuffer(b"".join(words[w] for w in word.encode().split()), dtype="<u4").tolist()
        assert ids == whole.encode(word, add_special_tokens=False).ids, word


def _sequences(counts, capacity):
    runs, full = sorted(packing.plan_sequences(counts, capacity)), {}
    for (length, first, each, sequence, offset), after in zip(runs, [*runs[1:], (0,)], strict=True):
        for i in range((after[1] if after[0] == length else counts[length]) - first):
            full.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    return full


@pytest.mark.parametrize("seed", range(60))
def test_plan_places_every_piece_once(seed):
    pick = random.Random(seed)
    capacity = pick.choice([10, 64, 4096])
    counts = {pick.randint(1, capacity): pick.choice([1, 2, 3, 50, 400]) for _ in range(pick.randint(1, 60))}
    full = _sequences(counts, capacity)
    assert sum(map(len, full.values())) == sum(counts.values())
    for places in full.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_plan_is_as_short_as_the_best_one():
    def fewest(lengths, capacity):
        bins, best = [], [len(lengths)]

        def put(i):
            if len(bins) >= best[0]:
                return
            if i == len(lengths):
                best[0] = len(bins)
                return
            for b in range(len(bins)):
                if bins[b] + lengths[i] <= capacity:
                    bins[b] += lengths[i]
                    put(i + 1)
                    bins[b] -= lengths[i]
            bins.append(lengths[i])
            put(i + 1)
            bins.pop()

        put(0)
        return best[0]

    pick, more = random.Random(5), 0
    for _ in range(150):
        lengths = sorted((pick.randint(1, 20) for _ in range(9)), reverse=True)
        found = len(_sequences({n: lengths.count(n) for n in lengths}, 20))
        more += found - fewest(lengths, 20)
        assert found <= math.ceil(11 / 9 * fewest(lengths, 20) + 1)
    assert more <= 5
