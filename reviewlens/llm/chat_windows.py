"""Chat conversations as training examples of bounded length, cut between turns.

Prefix sums of the turns' tokens place every turn in a window: a conversation's
token line is cut into slots of half a window's room, and a turn belongs to the
slot that it starts in.  A turn longer than a slot has a window of its own.
Later windows begin with the system turn and a limited history of the turns
before them; only texts of the assistant that were not shown before are
trained on.

Turns are marked ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  Where a text itself holds ``<|``, a word joiner (U+2060) is put
between the two characters, and one more where some stand there already, so
that no text can forge a mark and every text can be restored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Tokens that a turn's marks and role take.
MARK_TOKENS = 4


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; ``unescape`` restores it."""
    return F.regexp_replace(text, "<(⁠*)\\|", "<⁠$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "<⁠(⁠*)\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(END + "\n"))


def format_conversations(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 2048,
    history: int = 512,
    tokens: Column | None = None,
) -> DataFrame:
    """One row per window: ``key``, ``window``, ``formatted``, ``n_turns``, ``n_repeated`` and ``loss``.

    ``tokens`` counts a turn's tokens (default: a quarter of its characters).
    ``loss`` lists the trained stretches of ``formatted`` as ``start`` and
    ``length`` in code points.  The first ``n_repeated`` turns were shown in an
    earlier window.  A window keeps to ``budget`` unless a single turn, or the
    system turn, is too long for it: turns are never cut or dropped.  Turns are
    ordered by number, role and text, so ties and repeated rows have a fixed
    order; a null role or text is empty, and rows with a null key form one
    conversation.
    """
    size = F.ceil(F.length(text) / 4) if tokens is None else tokens
    rows = turns.select(
        F.col(key).alias("key"),
        F.col(turn).alias("turn"),
        _escape_role(F.coalesce(F.col(role), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text), F.lit(""))).alias("text"),
        (F.coalesce(size, F.lit(0)) + MARK_TOKENS).cast("long").alias("tokens"),
    )
    order = Window.partitionBy("key").orderBy("turn", "role", "text")
    rows = rows.select(
        "*",
        F.row_number().over(order).alias("at"),
        (F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")).alias("before"),
        F.first(F.when(F.col("role") == "system", F.struct("role", "text", "tokens"))).over(order).alias("system"),
    )
    room = F.greatest(F.lit(budget) - history - F.coalesce(F.col("system.tokens"), F.lit(0)), F.lit(budget // 4))
    slot = F.floor(room / 2)
    earlier = Window.partitionBy("key").orderBy("before").rangeBetween(-history, -1)
    shown = F.when((F.col("at") > 1) | F.col("system").isNull(), F.struct("at", "role", "text"))
    rows = rows.select(
        "*",
        (F.floor(F.col("before") / slot) * 2 + (F.col("tokens") > slot).cast("int")).alias("window"),
        F.collect_list(shown).over(earlier).alias("history"),
    )
    windows = rows.groupBy("key", "window").agg(
        F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("new"),
        F.min_by(F.struct("at", "history", "system"), "at").alias("first"),
    )
    unseen = F.lit(None).cast("int")
    again = F.when(
        (F.col("first.at") > 1) & F.col("first.system").isNotNull(),
        F.array(F.struct(unseen.alias("at"), F.col("first.system.role").alias("role"), F.col("first.system.text").alias("text"))),
    ).otherwise(F.filter("new", lambda t: F.lit(False)))
    repeated = F.concat(again, F.array_sort("first.history"))
    windows = windows.select("key", "window", "new", repeated.alias("repeated"))
    shown_before = F.aggregate("repeated", F.lit(0), lambda n, t: n + F.length(_rendered(t)))
    loss = F.aggregate(
        "new",
        F.struct(shown_before.alias("n"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans")),
        lambda acc, t: F.struct(
            (acc["n"] + F.length(_rendered(t))).alias("n"),
            F.when(
                t["role"] == "assistant",
                F.array_append(
                    acc["spans"],
                    F.struct(
                        (acc["n"] + len(START) + F.length(t["role"]) + 1).alias("start"), F.length(t["text"]).alias("length")
                    ),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return windows.select(
        F.col("key").alias(key),
        "window",
        F.array_join(F.transform(F.concat("repeated", "new"), _rendered), "").alias("formatted"),
        (F.size("repeated") + F.size("new")).alias("n_turns"),
        F.size("repeated").alias("n_repeated"),
        loss.alias("loss"),
    )


def read_back(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """What formatted windows say, per conversation, read from ``formatted`` alone.

    Returns ``key``, ``turns`` (``role`` and ``text`` of every turn once, in
    order), ``loss_text`` (all trained text) and ``formatted_chars``.
    """
    pieces = F.slice(F.split("formatted", r"<\|im_start\|>"), F.col("n_repeated") + 2, F.greatest(F.col("n_turns"), F.lit(1)))
    turns = F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.replace(F.substring_index(p, "\n", 1), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
            unescape(
                F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p))
            ).alias("text"),
        ),
    )
    ended = F.transform(
        turns, lambda t: F.struct(t["role"].alias("role"), F.substring(t["text"], F.lit(1), F.length(t["text"]) - len(END) - 1).alias("text"))
    )
    trained = F.array_join(
        F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), ""
    )
    read = windows.select(F.col(key).alias("key"), "window", ended.alias("turns"), trained.alias("loss_text"), "formatted")
    whole = read.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss_text"))).alias("w"),
        F.sum(F.length("formatted").cast("long")).alias("formatted_chars"),
    )
    return whole.select(
        F.col("key").alias(key),
        F.flatten("w.turns").alias("turns"),
        F.array_join("w.loss_text", "").alias("loss_text"),
        "formatted_chars",
    )
