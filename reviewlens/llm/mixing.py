"""Sampling a corpus so that its sources, languages and topics meet target shares of tokens.

Iterative proportional fitting finds one factor per source, language and topic
such that the weighted tokens meet all three sets of shares at once.  A
document's weight is the product of its factors, and its probability of being
drawn grows with it.  No document is drawn twice, so probabilities end at 1.  As
long as none has to be cut there, the expected tokens of the sample meet the
targets exactly.  A tiny group with a large weight would then keep the whole
sample tiny; so the sample has a token budget, for which such groups are taken
whole and the others drawn more often, in proportion to their weights.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored


def count_words(text: Column) -> Column:
    """Runs without white space, at least 1: what a document weighs in the shares."""
    return F.greatest(F.size(F.split(F.trim(text), r"\s+")), F.lit(1)).cast("long")


def tempered(sizes: dict[str, float], power: float) -> dict[str, float]:
    """Shares that grow with ``size ** power``: below 1, large groups give way to small ones."""
    total = sum(n**power for n in sizes.values())
    return {k: n**power / total for k, n in sizes.items()}


def _lookup(factors: dict[str, float], name: str | Column) -> Column:
    if not factors:
        return F.lit(0.0)
    pairs = [F.lit(x) for k, v in sorted(factors.items()) for x in (k, v)]
    return F.create_map(*pairs)[F.col(name) if isinstance(name, str) else name]


def fit_factors(
    groups: DataFrame,
    language_shares: dict[str, float] | None = None,
    topic_shares: dict[str, float] | None = None,
    power: float = 0.8,
    rounds: int = 50,
    tolerance: float = 1e-6,
) -> tuple[DataFrame, dict[str, float], dict[str, float]]:
    """Factors of the sources (a table), languages and topics (bounded sets).

    ``groups`` has ``source``, ``language``, ``topic`` and ``tokens``.  Sources
    may be many and stay in Spark: a round updates their factors row by row and
    brings back one sum for each pair of language and topic.  Sources aim at
    ``tempered`` shares, and so do languages and topics without given shares.
    If no weighting can meet all targets (a language may occur in one source
    only), fitting ends when the shares get no closer: then sources meet theirs,
    the others come near.
    """
    cells = groups.groupBy("source", "language", "topic").agg(F.sum("tokens").alias("tokens"))
    sources = cells.groupBy("source").agg(
        F.collect_list(F.struct("language", "topic", "tokens")).alias("cells"), F.sum("tokens").alias("tokens")
    )
    sources = stored(sources, "mixing-sources")
    total = sources.agg(F.sum(F.pow("tokens", F.lit(power)))).first()[0] or 1.0
    sizes = sources.select(F.explode("cells").alias("c")).groupBy("c.language", "c.topic").agg(F.sum("c.tokens").alias("n"))
    known = {(r["language"], r["topic"]): float(r["n"]) for r in sizes.collect()}

    def shares(given: dict[str, float] | None, at: int) -> dict[str, float]:
        totals: dict[str, float] = {}
        for names, n in known.items():
            totals[names[at]] = totals.get(names[at], 0.0) + n
        if given is None:
            return tempered(totals, power)
        present = {k: given.get(k, 0.0) for k in totals}
        return {k: v / sum(present.values()) for k, v in present.items()}

    language_shares, topic_shares = shares(language_shares, 0), shares(topic_shares, 1)
    languages, topics = dict.fromkeys(language_shares, 1.0), dict.fromkeys(topic_shares, 1.0)

    def with_factor() -> DataFrame:
        weighted = F.aggregate(
            "cells",
            F.lit(0.0),
            lambda acc, c: acc + c["tokens"] * _lookup(languages, c["language"]) * _lookup(topics, c["topic"]),
        )
        target = F.pow("tokens", F.lit(power)) / total
        return sources.select("source", "cells", F.when(weighted > 0, target / weighted).otherwise(0.0).alias("factor"))

    closest = float("inf")
    for _ in range(rounds if known else 0):
        seen = with_factor().select("factor", F.explode("cells").alias("c")).groupBy("c.language", "c.topic")
        sums = {(r["language"], r["topic"]): r["n"] for r in seen.agg(F.sum(F.col("factor") * F.col("c.tokens")).alias("n")).collect()}

        def held(name: str, at: int) -> float:
            return sum(n * languages[x[0]] * topics[x[1]] for x, n in sums.items() if x[at] == name)

        off = max(abs(held(k, i) - v) for i, s in enumerate((language_shares, topic_shares)) for k, v in s.items())
        if off < tolerance or off > 0.99 * closest:
            break
        closest = off
        for _ in range(20):
            for factors, wanted, at in ((languages, language_shares, 0), (topics, topic_shares, 1)):
                for name, share in wanted.items():
                    now = held(name, at)
                    factors[name] *= share / now if now else 1.0
    return with_factor().select("source", "factor"), languages, topics


def _scale(weights: DataFrame, budget: float) -> float:
    """What to multiply weights by so that the probabilities, cut at 1, draw ``budget`` of the tokens, or more if none is cut.

    Weights that differ by less than 0.3% count as one, so that few rows are brought back however many groups there are.
    """
    level = F.floor(F.log2("weight") * 256)
    drawn = weights.filter("weight > 0").groupBy(level.alias("level")).agg(
        F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("weight")).alias("weighted"), F.max("weight").alias("most")
    )
    levels = sorted(drawn.collect(), key=lambda r: -r["level"])
    if not levels:
        return 0.0
    wanted = budget * sum(r["tokens"] for r in levels)
    rest = list(accumulate(r["weighted"] for r in reversed(levels)))[::-1]
    whole, scale = 0, 0.0
    for row, weighted in zip(levels, rest, strict=True):
        scale = (wanted - whole) / weighted
        if scale * row["weighted"] <= row["tokens"]:
            break
        whole += row["tokens"]
    return max(scale, 1 / levels[0]["most"])


def mix(
    docs: DataFrame,
    topic: Column,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    language: str = "lang",
    seed: int = 42,
    budget: float = 0.5,
    **options,
) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``weight``, ``probability`` and ``sampled`` for every row.

    ``budget`` is the least share of the tokens that the sample is expected to
    hold, not counting groups whose target is zero; it holds more where that
    meets the targets exactly.  ``options`` go to ``fit_factors``.  A row is drawn if a number in [0, 1)
    made from its key and ``seed`` is below its probability, so a second run
    draws the same rows, and rows with the same key share their fate.  Null
    sources, languages and topics form groups of their own (``unknown``); a null
    text weighs one token.  Columns of ``docs`` named like the results are replaced.
    """
    unknown = F.lit("unknown")
    results = {"topic", "n_tokens", "weight", "probability", "sampled"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in results]
    groups = {
        "_source": F.coalesce(F.col(source).cast("string"), unknown),
        "_language": F.coalesce(F.col(language).cast("string"), unknown),
        "_topic": F.coalesce(topic.cast("string"), unknown),
    }
    tokens = F.coalesce(count_words(F.col(text)), F.lit(1))
    counted = docs.select(*(c.alias(n[1:]) for n, c in groups.items()), tokens.alias("tokens"))
    cells = stored(counted.groupBy("source", "language", "topic").agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    sources, languages, topics = fit_factors(cells, **options)
    weight = F.col("factor") * _lookup(languages, "language") * _lookup(topics, "topic") if languages else F.lit(0.0)
    weights = cells.join(sources, "source").select(
        F.col("source").alias("_source"), F.col("language").alias("_language"), F.col("topic").alias("_topic"), "tokens", weight.alias("weight")
    )
    weights = stored(weights, "mixing-weights")
    scale = _scale(weights, budget)
    chance = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / float(1 << 53)
    rows = docs.select(*kept, *(c.alias(n) for n, c in groups.items()), tokens.alias("n_tokens"), chance.alias("_chance"))
    return (
        rows.join(weights.drop("tokens"), ["_source", "_language", "_topic"], "left")
        .withColumn("probability", F.least(F.col("weight") * scale, F.lit(1.0)))
        .select(*kept, F.col("_topic").alias("topic"), "n_tokens", "weight", "probability", (F.col("_chance") < F.col("probability")).alias("sampled"))
    )
